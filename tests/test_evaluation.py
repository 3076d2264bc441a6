import datetime as dt

import pytest

from footfall.operators import evaluation as ev
from footfall.plans import evaluation as jobs
from tests.conftest import sf_dir
from tests.oracle import assert_same

CASES = [
    (jobs.time_split, ev.TIME_SPLIT_SQL),
    (jobs.naive_forecast, ev.NAIVE_FORECAST_SQL),
    (jobs.regression_metrics, ev.REGRESSION_METRICS_SQL),
    (jobs.model_comparison, ev.MODEL_COMPARISON_SQL),
    (jobs.metrics_by_city, ev.METRICS_BY_CITY_SQL),
    (jobs.metrics_by_landmark, ev.METRICS_BY_LANDMARK_SQL),
    (jobs.holdout_predictions, ev.HOLDOUT_PREDICTIONS_SQL),
    (jobs.top_series_actual_vs_pred, ev.TOP_SERIES_ACTUAL_VS_PRED_SQL),
    (jobs.rolling_backtest, ev.ROLLING_BACKTEST_SQL),
    (jobs.forecast_fallback, ev.FORECAST_FALLBACK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_evaluation_matches_reference_sql(spark, job, sql, folder):
    data_dir = sf_dir(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def _four_weeks(spark):
    rows = [("A", "x", dt.date(2024, 1, 15) + dt.timedelta(days=7 * i)) for i in range(4)]
    return spark.createDataFrame(rows, "city string, landmark_id string, week_start date")


def test_cutoff_example(spark):
    df = _four_weeks(spark)
    assert ev.find_cutoff(df, 2) == dt.date(2024, 1, 29)
    with pytest.raises(ev.NotEnoughWeeks):
        ev.find_cutoff(df, 4)
    with pytest.raises(ValueError):
        ev.find_cutoff(df, 0)


def test_split_partitions_rows(spark):
    df = _four_weeks(spark)
    split = ev.time_split(df, 2).collect()
    assert sorted(r.split for r in split) == ["test", "test", "train", "train"]
