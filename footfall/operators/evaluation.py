"""Time-based holdout, naive forecasts, error metrics and backtests.

Everything here works on the weekly feature table (one row per series and
week), never on raw visits. Prediction columns are always carried on their
keyed row; nothing is aligned by position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.metrics import error_aggs
from footfall.operators.weekly import FEATURE_ROWS_CTES
from footfall.schemas import FEATURE_NAMES, LABEL, SERIES_KEY, WEEK_KEY

# Prediction column -> model name in the comparison report.
MODEL_NAMES = {
    "pred_baseline": "baseline",
    "pred_ml": "random_forest",
    "pred_sarimax": "sarimax",
}
PREDICTIONS = list(MODEL_NAMES)


class NotEnoughWeeks(ValueError):
    """Fewer distinct weeks than a split or backtest needs."""


def latest_weeks(features: DataFrame, n: int) -> list[dt.date]:
    """The ``n`` latest distinct ``week_start`` values, newest first (fewer if absent).

    Only these few dates reach the driver.
    """
    rows = (
        features.select("week_start").distinct().orderBy(F.col("week_start").desc()).limit(n).collect()
    )
    return [r.week_start for r in rows]


def find_cutoff(features: DataFrame, test_weeks: int = 12) -> dt.date:
    """The ``test_weeks``-th latest distinct week over all series."""
    if test_weeks < 1:
        raise ValueError("test_weeks must be at least 1")
    weeks = latest_weeks(features, test_weeks + 1)
    if len(weeks) <= test_weeks:
        raise NotEnoughWeeks(
            f"{len(weeks)} distinct weeks; a {test_weeks}-week holdout needs more than {test_weeks}"
        )
    return weeks[test_weeks - 1]


def with_split(features: DataFrame, cutoff: dt.date) -> DataFrame:
    """Adds ``split`` ('train' before the cutoff, else 'test') and ``cutoff``."""
    c = F.lit(cutoff).cast("date")
    return features.withColumns(
        {
            "split": F.when(F.col("week_start") < c, "train").otherwise("test"),
            "cutoff": c,
        }
    )


def time_split(features: DataFrame, test_weeks: int = 12) -> DataFrame:
    cutoff = find_cutoff(features, test_weeks)
    return with_split(features, cutoff).select(*WEEK_KEY, "split", "cutoff")


def test_rows(features: DataFrame, cutoff: dt.date) -> DataFrame:
    return features.filter(F.col("week_start") >= F.lit(cutoff).cast("date"))


def train_rows(features: DataFrame, cutoff: dt.date) -> DataFrame:
    return features.filter(F.col("week_start") < F.lit(cutoff).cast("date"))


def naive_forecast(features: DataFrame) -> DataFrame:
    """Next week's visits equal this week's."""
    return features.select(
        *WEEK_KEY, LABEL, F.col("current_week_visit_count").alias("pred_baseline")
    )


def with_stand_in_predictions(features: DataFrame) -> DataFrame:
    """Prediction columns computable without a fitted model.

    ``pred_baseline`` is the naive forecast; ``pred_ml`` and ``pred_sarimax``
    stand in for the fitted models with the rolling mean and the lag-2
    count, so every downstream report has an exact expected result.
    """
    return features.withColumns(
        {
            "pred_baseline": F.col("current_week_visit_count"),
            "pred_ml": F.col("rolling_mean_4w"),
            "pred_sarimax": F.col("visits_last_2_weeks"),
        }
    )


def regression_metrics(features: DataFrame, cutoff: dt.date) -> DataFrame:
    """Naive-forecast errors on train, test and all rows, in one aggregation."""
    split = with_split(features, cutoff)
    per = split.rollup("split").agg(
        F.count(F.lit(1)).alias("rows"),
        *error_aggs(LABEL, "current_week_visit_count"),
    )
    return per.select(
        F.coalesce(F.col("split"), F.lit("all")).alias("split"), "rows", "mae", "rmse", "mape"
    )


def long_predictions(df: DataFrame, ids: list[str], columns: list[str] = PREDICTIONS) -> DataFrame:
    """One row per input row and prediction column: ``model`` and ``prediction``."""
    return df.unpivot(ids, columns, "model", "prediction")


def model_comparison(test: DataFrame, cutoff: dt.date) -> DataFrame:
    """Holdout MAE, RMSE and MAPE per model name, with the cutoff."""
    names = F.create_map(*[x for k, v in MODEL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    long = long_predictions(test, [LABEL])
    return (
        long.groupBy(names[F.col("model")].alias("model"))
        .agg(*error_aggs(LABEL, "prediction"))
        .select("model", F.lit(cutoff).cast("date").alias("cutoff"), "mae", "rmse", "mape")
    )


def metrics_by(test: DataFrame, keys: list[str]) -> DataFrame:
    """Holdout metrics per prediction column name and ``keys``."""
    long = long_predictions(test, [LABEL, *keys])
    return long.groupBy("model", *keys).agg(*error_aggs(LABEL, "prediction"))


def metrics_by_city(test: DataFrame) -> DataFrame:
    return metrics_by(test, ["city"])


def metrics_by_landmark(test: DataFrame) -> DataFrame:
    return metrics_by(test, SERIES_KEY)


def holdout_predictions(test: DataFrame) -> DataFrame:
    return test.select(*FEATURE_NAMES, *PREDICTIONS)


def top_series_actual_vs_pred(test: DataFrame, n: int = 5) -> DataFrame:
    """Weekly actuals and forecasts of the ``n`` slugs with the largest holdout demand.

    Slugs are ranked with the city ignored. The ranked list holds at most
    ``n`` rows, so it is broadcast to pick the matching test rows.
    """
    ranked = (
        test.groupBy("landmark_id")
        .agg(F.sum(LABEL).alias("_total"))
        .orderBy(F.col("_total").desc(), F.col("landmark_id"))
        .limit(n)
    )
    w = Window.orderBy(F.col("_total").desc(), F.col("landmark_id"))
    top = ranked.select("landmark_id", F.row_number().over(w).cast("int").alias("rank"))
    return test.join(F.broadcast(top), "landmark_id", "inner").select(
        "city",
        "landmark_id",
        "week_start",
        "rank",
        F.col(LABEL).alias("actual"),
        *PREDICTIONS,
    )


def rolling_backtest(features: DataFrame, origins: int = 12) -> DataFrame:
    """Errors of the three forecasts at each of the latest ``origins`` weeks."""
    weeks = latest_weeks(features, origins)
    at_origin = features.filter(F.col("week_start").isin(weeks))
    names = F.create_map(*[x for k, v in MODEL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    long = long_predictions(with_stand_in_predictions(at_origin), ["week_start", LABEL])
    return long.groupBy(
        F.col("week_start").alias("origin"), names[F.col("model")].alias("model")
    ).agg(F.count(F.lit(1)).alias("rows"), *error_aggs(LABEL, "prediction"))


def forecast_fallback(features: DataFrame, cutoff: dt.date) -> DataFrame:
    """Horizon of each test row and the forecast used when no seasonal model can be fitted.

    A series without training rows falls back to the naive forecast; any
    other series repeats the label of its latest training row.
    """
    last_label = (
        train_rows(features, cutoff)
        .groupBy(*SERIES_KEY)
        .agg(F.max_by(LABEL, "week_start").alias("_last_label"))
    )
    horizon = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("week_start"))
    return (
        test_rows(features, cutoff)
        .join(last_label, SERIES_KEY, "left")
        .select(
            *WEEK_KEY,
            horizon.cast("int").alias("horizon"),
            F.when(F.col("_last_label").isNull(), "naive").otherwise("last_label").alias("method"),
            F.coalesce(F.col("_last_label"), F.col("current_week_visit_count")).alias(
                "fallback_value"
            ),
        )
    )


# Reference SQL (DuckDB). The cutoff is the 12th latest distinct week.
CUTOFF_CTES = f"""{FEATURE_ROWS_CTES},
cutoff AS (
  SELECT week_start AS cutoff FROM (SELECT DISTINCT week_start FROM features)
  ORDER BY week_start DESC LIMIT 1 OFFSET 11
),
test AS (
  SELECT f.*, current_week_visit_count AS pred_baseline, rolling_mean_4w AS pred_ml,
         visits_last_2_weeks AS pred_sarimax
  FROM features f, cutoff WHERE f.week_start >= cutoff.cutoff
)"""

ERRORS_SQL = """avg(abs(next_week_visit_count - {p})) AS mae,
       sqrt(avg((next_week_visit_count - {p}) * (next_week_visit_count - {p}))) AS rmse,
       100 * avg(abs(next_week_visit_count - {p}) / greatest(abs(next_week_visit_count), 1)) AS mape"""

TIME_SPLIT_SQL = f"""WITH {CUTOFF_CTES}
SELECT city, landmark_id, week_start,
       CASE WHEN week_start < cutoff THEN 'train' ELSE 'test' END AS split, cutoff
FROM features, cutoff
"""

NAIVE_FORECAST_SQL = f"""WITH {FEATURE_ROWS_CTES}
SELECT city, landmark_id, week_start, next_week_visit_count,
       current_week_visit_count AS pred_baseline
FROM features
"""

REGRESSION_METRICS_SQL = f"""WITH {CUTOFF_CTES},
s AS (SELECT f.*, CASE WHEN week_start < cutoff THEN 'train' ELSE 'test' END AS split
      FROM features f, cutoff)
SELECT coalesce(split, 'all') AS split, count(*)::BIGINT AS rows,
       {ERRORS_SQL.format(p='current_week_visit_count')}
FROM s GROUP BY ROLLUP (split)
"""

LONG_TEST_CTE = """long AS (
  SELECT city, landmark_id, week_start, next_week_visit_count, 'pred_baseline' AS model,
         pred_baseline AS p FROM test
  UNION ALL SELECT city, landmark_id, week_start, next_week_visit_count, 'pred_ml', pred_ml FROM test
  UNION ALL SELECT city, landmark_id, week_start, next_week_visit_count, 'pred_sarimax', pred_sarimax
  FROM test
)"""

MODEL_COMPARISON_SQL = f"""WITH {CUTOFF_CTES}, {LONG_TEST_CTE}
SELECT CASE model WHEN 'pred_baseline' THEN 'baseline' WHEN 'pred_ml' THEN 'random_forest'
                  ELSE 'sarimax' END AS model,
       (SELECT cutoff FROM cutoff) AS cutoff, {ERRORS_SQL.format(p='p')}
FROM long GROUP BY 1
"""

METRICS_BY_CITY_SQL = f"""WITH {CUTOFF_CTES}, {LONG_TEST_CTE}
SELECT model, city, {ERRORS_SQL.format(p='p')} FROM long GROUP BY 1, 2
"""

METRICS_BY_LANDMARK_SQL = f"""WITH {CUTOFF_CTES}, {LONG_TEST_CTE}
SELECT model, city, landmark_id, {ERRORS_SQL.format(p='p')} FROM long GROUP BY 1, 2, 3
"""

HOLDOUT_PREDICTIONS_SQL = f"""WITH {CUTOFF_CTES}
SELECT * FROM test
"""

TOP_SERIES_ACTUAL_VS_PRED_SQL = f"""WITH {CUTOFF_CTES},
ranked AS (
  SELECT landmark_id, row_number() OVER (ORDER BY sum(next_week_visit_count) DESC, landmark_id)::INTEGER AS rank
  FROM test GROUP BY landmark_id
)
SELECT t.city, t.landmark_id, t.week_start, r.rank, t.next_week_visit_count AS actual,
       t.pred_baseline, t.pred_ml, t.pred_sarimax
FROM test t JOIN ranked r ON t.landmark_id = r.landmark_id WHERE r.rank <= 5
"""

ROLLING_BACKTEST_SQL = f"""WITH {FEATURE_ROWS_CTES},
origins AS (SELECT week_start FROM (SELECT DISTINCT week_start FROM features)
            ORDER BY week_start DESC LIMIT 12),
test AS (
  SELECT f.*, current_week_visit_count AS pred_baseline, rolling_mean_4w AS pred_ml,
         visits_last_2_weeks AS pred_sarimax
  FROM features f WHERE week_start IN (SELECT week_start FROM origins)
),
{LONG_TEST_CTE}
SELECT week_start AS origin,
       CASE model WHEN 'pred_baseline' THEN 'baseline' WHEN 'pred_ml' THEN 'random_forest'
                  ELSE 'sarimax' END AS model,
       count(*)::BIGINT AS rows, {ERRORS_SQL.format(p='p')}
FROM long GROUP BY 1, 2
"""

FORECAST_FALLBACK_SQL = f"""WITH {CUTOFF_CTES},
last AS (
  SELECT city, landmark_id, arg_max(next_week_visit_count, week_start) AS last_label
  FROM features, cutoff WHERE week_start < cutoff GROUP BY 1, 2
)
SELECT t.city, t.landmark_id, t.week_start,
       row_number() OVER (PARTITION BY t.city, t.landmark_id ORDER BY t.week_start)::INTEGER AS horizon,
       CASE WHEN l.last_label IS NULL THEN 'naive' ELSE 'last_label' END AS method,
       coalesce(l.last_label, t.current_week_visit_count) AS fallback_value
FROM test t LEFT JOIN last l ON t.city = l.city AND t.landmark_id = l.landmark_id
"""
