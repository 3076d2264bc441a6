"""Model jobs: fit and save the forest, score in batch and by request, compare forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import evaluation as ev
from footfall.operators import importance, modeling, ranges, sarima
from footfall.plans.evaluation import TEST_WEEKS, features_and_cutoff
from footfall.plans.features import FEATURE_TABLE, build_features, feature_store
from footfall.schemas import CATEGORICAL_INPUTS, FEATURE_NAMES, LABEL, NUMERIC_INPUTS, WEEK_KEY
from footfall.session import cut_lineage
from footfall.sources.raw import read_table, table_path
from footfall.sources.sinks import write_csv, write_json
from footfall.sources.store import TableStore

FORECAST_TABLE = "next_week_forecasts"

# Forest defaults: 400 trees, at least 2 rows per leaf, seed 42.
FOREST_PARAMS = {"num_trees": 400, "min_rows_per_leaf": 2, "seed": 42}


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    features, cutoff = features_and_cutoff(spark, data_dir)
    model = modeling.fit_feature_pipeline(ev.train_rows(features, cutoff))
    return modeling.one_hot_positions(model, features)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features, cutoff = features_and_cutoff(spark, data_dir)
    model = modeling.fit_feature_pipeline(ev.train_rows(features, cutoff))
    return modeling.assembled(model, features)


def fit_and_save(store: TableStore, features: DataFrame, cutoff: dt.date, test_weeks: int = TEST_WEEKS, **forest_params):
    """Fit the forest on feature rows before the cutoff, score the others, and save model and metadata; returns both."""
    params = {**FOREST_PARAMS, **forest_params}
    model = modeling.fit_forest(ev.train_rows(features, cutoff), **params)
    errors = modeling.holdout_errors(modeling.predict(model, ev.test_rows(features, cutoff))).first()
    counts = features.agg(
        F.count_if(F.col("week_start") < F.lit(cutoff)).alias("train_rows"),
        F.count_if(F.col("week_start") >= F.lit(cutoff)).alias("test_rows"),
    ).first()
    metadata = {
        "feature_columns": CATEGORICAL_INPUTS + NUMERIC_INPUTS,
        "target": LABEL,
        "categorical_columns": CATEGORICAL_INPUTS,
        "numeric_columns": NUMERIC_INPUTS,
        "train_rows": counts["train_rows"],
        "test_rows": counts["test_rows"],
        "cutoff": cutoff.isoformat(),
        "test_weeks": test_weeks,
        "forest_params": params,
        "holdout_metrics": {"mae": errors["mae"], "rmse": errors["rmse"], "mape": errors["mape"]},
    }
    modeling.save_bundle(store, model, metadata)
    return model, metadata


def train_holdout(
    spark: SparkSession, data_dir: str, test_weeks: int = TEST_WEEKS, **forest_params
) -> DataFrame:
    """Fit the forest on rows before the cutoff, score the holdout, save model and metadata."""
    features, cutoff = features_and_cutoff(spark, data_dir, test_weeks)
    _, meta = fit_and_save(feature_store(spark, data_dir), features, cutoff, test_weeks, **forest_params)
    errors = meta["holdout_metrics"]
    return spark.createDataFrame(
        [(cutoff, meta["train_rows"], meta["test_rows"], errors["mae"], errors["rmse"], errors["mape"])],
        "cutoff date, train_rows bigint, test_rows bigint, mae double, rmse double, mape double",
    )


def saved_model(spark: SparkSession, data_dir: str):
    return modeling.load_bundle(feature_store(spark, data_dir))


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the saved forest; also written as headered CSV."""
    model, _ = saved_model(spark, data_dir)
    scored = modeling.predict(model, build_features(spark, data_dir)).select(
        "week_start", "city", "landmark_id", LABEL, modeling.PREDICTION
    )
    scored = cut_lineage(scored)
    write_csv(scored, feature_store(spark, data_dir).root + "/reports/batch_predictions")
    return scored


def keyed_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = saved_model(spark, data_dir)
    return modeling.keyed_predict(
        model, build_features(spark, data_dir), read_table(spark, data_dir, "forecast_requests")
    )


def latest_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = saved_model(spark, data_dir)
    return modeling.latest_week_forecast(model, build_features(spark, data_dir, keep_unlabeled=True))


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    features, cutoff = features_and_cutoff(spark, data_dir)
    return sarima.sarima_forecast(ev.train_rows(features, cutoff), ev.test_rows(features, cutoff))


def sarima_horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout MAE, RMSE and MAPE of the seasonal forecast per horizon step."""
    features, cutoff = features_and_cutoff(spark, data_dir)
    train, test = ev.train_rows(features, cutoff), ev.test_rows(features, cutoff)
    return sarima.horizon_errors(sarima.sarima_forecast(train, test), test)


def compare_models(store: TableStore, model: PipelineModel, features: DataFrame, cutoff: dt.date) -> DataFrame:
    """Holdout errors of the naive, forest and seasonal ARIMA forecasts.

    Writes the metrics document, the holdout predictions, the breakdowns by
    city and by series, and the top-series chart data next to the model.
    """
    train, test = ev.train_rows(features, cutoff), ev.test_rows(features, cutoff)
    forest = modeling.predict(model, test).select(*WEEK_KEY, F.col(modeling.PREDICTION).alias("pred_ml"))
    seasonal = sarima.sarima_forecast(train, test).select(*WEEK_KEY, "pred_sarimax")
    holdout = cut_lineage(
        test.withColumn("pred_baseline", F.col("current_week_visit_count"))
        .join(forest, WEEK_KEY, "left")
        .join(seasonal, WEEK_KEY, "left")
        .select(*FEATURE_NAMES, *ev.PREDICTIONS)
    )
    comparison = ev.model_comparison(holdout, cutoff)
    out = store.root + "/reports"
    document = comparison.groupBy().pivot("model", list(ev.MODEL_NAMES.values())).agg(
        F.first(F.struct("mae", "rmse", "mape"))
    ).select(F.lit(cutoff).cast("date").alias("cutoff"), *ev.MODEL_NAMES.values())
    write_json(document, out + "/metrics", single_file=True)
    write_csv(holdout, out + "/holdout_predictions")
    write_csv(ev.metrics_by_city(holdout), out + "/metrics_by_city")
    write_csv(ev.metrics_by_landmark(holdout), out + "/metrics_by_landmark")
    write_csv(ev.top_series_actual_vs_pred(holdout), out + "/top_series")
    return comparison


def evaluate_forecasts(
    spark: SparkSession, data_dir: str, test_weeks: int | None = None
) -> DataFrame:
    """Compare the three forecasts on the saved model's holdout; see :func:`compare_models`."""
    model, meta = saved_model(spark, data_dir)
    cutoff: dt.date = meta["cutoff"]
    features = cut_lineage(build_features(spark, data_dir))
    if test_weeks is not None:
        asked = ev.find_cutoff(features, test_weeks)
        if asked < cutoff:
            raise ValueError(
                f"test_weeks={test_weeks} gives cutoff {asked}, before the model's cutoff {cutoff}"
            )
        cutoff = asked
    return compare_models(feature_store(spark, data_dir), model, features, cutoff)


def next_week_forecasts(chosen: str, model: PipelineModel, features: DataFrame, latest: DataFrame) -> DataFrame:
    """The chosen model's forecast of the week after each series' last observed one.

    ``features`` has all labelled rows, on which the seasonal model is fitted,
    and ``latest`` the last row of each series, which has no label yet.
    """
    rows = latest.select(*WEEK_KEY, F.date_add("week_start", 7).alias("forecast_week"), F.lit(chosen).alias("model"), "current_week_visit_count")
    forecast = F.col("current_week_visit_count")
    if chosen == "random_forest":
        rows = rows.join(modeling.predict(model, latest).select(*WEEK_KEY, modeling.PREDICTION), WEEK_KEY)
        forecast = F.col(modeling.PREDICTION)
    elif chosen == "sarimax":
        rows = rows.join(sarima.sarima_forecast(features, latest).select(*WEEK_KEY, "pred_sarimax"), WEEK_KEY)
        forecast = F.col("pred_sarimax")
    return rows.select(*WEEK_KEY, "forecast_week", "model", forecast.alias(modeling.PREDICTION))


def best_model(comparison: DataFrame) -> str:
    """The model with the lowest MAE, then the lowest RMSE, then the simplest one."""
    errors = {row.model: (row.mae, row.rmse) for row in comparison.collect()}
    return min(ev.MODEL_NAMES.values(), key=lambda name: errors[name])


def forecast_run(spark: SparkSession, data_dir: str, **forest_params) -> DataFrame:
    """From raw tables to next week's forecasts, by the model that does best on the holdout.

    Builds and stores the weekly features, fits and saves the forest, compares
    it with the naive and the seasonal forecast, and stores a forecast for
    each series. Needs nothing stored before, and replaces older results.
    """
    store = feature_store(spark, data_dir)
    rows = cut_lineage(build_features(spark, data_dir, keep_unlabeled=True))
    features = rows.where(F.col(LABEL).isNotNull())
    cutoff = ev.find_cutoff(features, TEST_WEEKS)
    store.write(features, FEATURE_TABLE)
    model, _ = fit_and_save(store, features, cutoff, **forest_params)
    chosen = best_model(compare_models(store, model, features, cutoff))
    store.write(next_week_forecasts(chosen, model, features, rows.where(F.col(LABEL).isNull())), FORECAST_TABLE)
    return store.read(FORECAST_TABLE)


def demand_drivers(spark: SparkSession, data_dir: str, repeats: int = 5, seed: int = 42, **forest_params) -> DataFrame:
    """How much the holdout forecast depends on each of the forest's inputs; see :func:`importance.input_importance`."""
    features, cutoff = features_and_cutoff(spark, data_dir)
    model = modeling.fit_forest(ev.train_rows(features, cutoff), **{**FOREST_PARAMS, **forest_params})
    return importance.input_importance(model, ev.test_rows(features, cutoff), repeats, seed)


def forecast_ranges(spark: SparkSession, data_dir: str, **forest_params) -> DataFrame:
    """Next week's visits with a low and a high value, for the holdout and for each series' latest week."""
    rows = cut_lineage(build_features(spark, data_dir, keep_unlabeled=True))
    features = rows.where(F.col(LABEL).isNotNull())
    cutoff = ev.find_cutoff(features, TEST_WEEKS)
    model = modeling.fit_forest(ev.train_rows(features, cutoff), **{**FOREST_PARAMS, **forest_params})
    past = modeling.predict(model, ev.test_rows(features, cutoff))
    return ranges.forecast_ranges(past, modeling.predict(model, rows.where(F.col(LABEL).isNull())))


def latest_documents(documents: DataFrame) -> DataFrame:
    """The latest stored metrics of every workspace: ``workspace`` and ``source, cutoff, model, mae, rmse, mape``.

    A workspace's last whole evaluation counts, with one row per model, else the
    holdout metrics of its last whole training document, else it is
    ``unavailable``. Text that breaks off is passed over; a model or number that
    a whole document lacks is null. Of documents written at the same time, the
    one with the largest ``document_id`` is the last.
    """
    doc = F.try_parse_json("content")

    def errors(model: str, path: str):
        numbers = (F.try_variant_get("doc", f"$.{path}.{name}", "double").alias(name) for name in ("mae", "rmse", "mape"))
        return F.struct(F.lit(model).alias("model"), *numbers)

    evaluated = F.col("kind") == "evaluation"
    metrics = F.when(evaluated, F.array(*(errors(name, name) for name in ev.MODEL_NAMES.values())))
    metrics = metrics.otherwise(F.array(errors("random_forest", "quick_test_metrics")))
    cutoff = F.when(evaluated, F.try_variant_get("doc", "$.cutoff", "string")).otherwise(F.try_variant_get("doc", "$.split_cutoff", "string"))
    whole = F.col("doc").isNotNull() & F.col("kind").isin("evaluation", "training")
    found = F.struct(evaluated.alias("evaluated"), "written_at", "document_id", cutoff.try_cast("date").alias("cutoff"), metrics.alias("metrics"))
    last = documents.withColumn("doc", doc).select("workspace", F.when(whole, found).alias("found")).groupBy("workspace").agg(F.max("found").alias("last"))
    source = F.when(F.col("last").isNull(), "unavailable").when(F.col("last.evaluated"), "evaluation").otherwise("holdout")
    rows = last.select("workspace", source.alias("source"), F.col("last.cutoff").alias("cutoff"), F.explode_outer("last.metrics").alias("m"))
    return rows.select("workspace", "source", "cutoff", "m.model", "m.mae", "m.rmse", "m.mape")


def workspace_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest metrics of every workspace in the stored metrics documents of a data folder."""
    return latest_documents(spark.read.parquet(table_path(data_dir, "metrics_documents")))
