import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.operators import evaluation as ev
from footfall.operators import importance
from footfall.plans import modeling as jobs
from footfall.plans.evaluation import features_and_cutoff
from footfall.plans.features import build_features
from footfall.schemas import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS
from tests.conftest import sf_dir
from tests.oracle import duck

SMALL_FOREST = {"num_trees": 12, "max_depth": 5}


def test_assembled_vector_layout(spark):
    data_dir = sf_dir("odd")
    features, cutoff = features_and_cutoff(spark, data_dir)
    out = jobs.assemble_features(spark, data_dir)
    positions = jobs.one_hot_encode(spark, data_dir)
    widths = {r.feature: r.level_count for r in positions.select("feature", "level_count").distinct().collect()}
    width = sum(widths[c] for c in CATEGORICAL_INPUTS) + len(NUMERIC_INPUTS)
    train = features.filter(F.col("week_start") < F.lit(cutoff)).toPandas()
    means = {c: (0.0 if train[c].isna().all() else float(train[c].astype(float).mean())) for c in NUMERIC_INPUTS}
    rows = out.join(features, ["city", "landmark_id", "week_start"]).collect()
    assert len(rows) == features.count()
    for r in rows[:500]:
        vec = r.features
        assert len(vec) == width
        tail = vec[-len(NUMERIC_INPUTS):]
        for c, v in zip(NUMERIC_INPUTS, tail):
            expected = means[c] if r[c] is None else float(r[c])
            assert v == pytest.approx(expected, rel=1e-9, abs=1e-9)
        assert sum(vec[: width - len(NUMERIC_INPUTS)]) <= len(CATEGORICAL_INPUTS)
        assert r.label == r[LABEL]


@pytest.fixture(scope="module")
def trained(spark):
    data_dir = sf_dir("sf0.01")
    summary = jobs.train_holdout(spark, data_dir, **SMALL_FOREST).first()
    return data_dir, summary


def test_train_holdout_summary(spark, trained):
    data_dir, summary = trained
    features, cutoff = features_and_cutoff(spark, data_dir)
    assert summary.cutoff == cutoff
    assert summary.train_rows == features.filter(F.col("week_start") < F.lit(cutoff)).count()
    assert summary.test_rows == features.filter(F.col("week_start") >= F.lit(cutoff)).count()
    labels = features.filter(F.col("week_start") < F.lit(cutoff)).agg(F.min(LABEL), F.max(LABEL)).first()
    assert 0 <= summary.mae <= labels[1] - labels[0]
    _, meta = jobs.saved_model(spark, data_dir)
    assert meta["cutoff"] == cutoff and meta["target"] == LABEL
    assert meta["categorical_columns"] == CATEGORICAL_INPUTS and meta["numeric_columns"] == NUMERIC_INPUTS


def test_latest_week_forecast(spark, trained):
    data_dir, _ = trained
    out = jobs.latest_week_forecast(spark, data_dir)
    rows = out.collect()
    assert rows and all(r.forecast_week == r.week_start + dt.timedelta(days=7) for r in rows)
    assert out.select("city", "landmark_id").distinct().count() == len(rows)
    con = duck(data_dir)
    series = con.execute(
        """WITH v AS (SELECT * FROM visits QUALIFY row_number() OVER
             (PARTITION BY visit_id ORDER BY received_at DESC) = 1)
           SELECT count(*) FROM (SELECT city, landmark_id FROM v
             WHERE city IS NOT NULL AND landmark_id IS NOT NULL AND visit_timestamp IS NOT NULL
             GROUP BY 1, 2 HAVING count(DISTINCT date_trunc('week', visit_timestamp)) >= 3)"""
    ).fetchall()[0][0]
    assert len(rows) == series


def test_evaluate_forecasts(spark, trained):
    data_dir, summary = trained
    out = {r.model: r for r in jobs.evaluate_forecasts(spark, data_dir).collect()}
    assert set(out) == {"baseline", "random_forest", "sarimax"}
    assert all(r.cutoff == summary.cutoff for r in out.values())
    assert out["random_forest"].mae == pytest.approx(summary.mae, rel=1e-9)
    with pytest.raises(ValueError):
        jobs.evaluate_forecasts(spark, data_dir, test_weeks=40)


def test_forecast_ranges_hold_most_labels(spark):
    data_dir = sf_dir("odd")
    rows = jobs.forecast_ranges(spark, data_dir, **SMALL_FOREST).collect()
    features, cutoff = features_and_cutoff(spark, data_dir)
    past = [r for r in rows if r[LABEL] is not None]
    assert {(r.city, r.landmark_id, r.week_start) for r in past} == {tuple(r) for r in ev.test_rows(features, cutoff).select("city", "landmark_id", "week_start").collect()}
    latest = build_features(spark, data_dir, keep_unlabeled=True).where(F.col(LABEL).isNull())
    assert len(rows) - len(past) == latest.count() > 0
    below, above = np.quantile([r[LABEL] / r.predicted for r in past], [0.1, 0.9])
    assert all(r.low == pytest.approx(r.predicted * below) and r.high == pytest.approx(r.predicted * above) for r in rows)
    assert 0.75 < np.mean([r.low * (1 - 1e-9) <= r[LABEL] <= r.high * (1 + 1e-9) for r in past])


def test_exchange_keeps_all_values(spark):
    table = spark.range(1_000).selectExpr("id", "id % 7 as v").repartition(5)
    pairs = importance.exchanged(table, ["id"], ["v"], repeats=3, seed=1).collect()
    for k in range(3):
        own = [(r.id, r.other.v) for r in pairs if r.repeat == k]
        assert sorted(i for i, _ in own) == list(range(1_000))
        assert sorted(v for _, v in own) == sorted(i % 7 for i in range(1_000))
        assert 50 < sum(v == i % 7 for i, v in own) < 300


def test_sarima_horizon_errors_cover_every_test_row(spark):
    data_dir = sf_dir("sf0.01")
    features, cutoff = features_and_cutoff(spark, data_dir)
    got = {r.horizon: r for r in jobs.sarima_horizon_errors(spark, data_dir).collect()}
    test_rows = features.filter(F.col("week_start") >= F.lit(cutoff)).count()
    assert sum(r.rows for r in got.values()) == test_rows
    assert sorted(got) == list(range(1, max(got) + 1))
    assert all(r.rmse >= r.mae >= 0 for r in got.values())
