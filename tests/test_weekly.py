import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.operators import weekly
from footfall.plans import features as jobs
from tests.conftest import sf_dir
from tests.oracle import assert_same

CASES = [
    (jobs.weekly_visits, weekly.WEEKLY_VISITS_SQL),
    (jobs.weekly_weather, weekly.WEEKLY_WEATHER_SQL),
    (jobs.weekly_events, weekly.WEEKLY_EVENTS_SQL),
    (jobs.holiday_weeks, weekly.HOLIDAY_WEEKS_SQL),
    (jobs.calendar_features, weekly.CALENDAR_FEATURES_SQL),
    (jobs.lag_features, weekly.LAG_FEATURES_SQL),
    (jobs.rolling_mean, weekly.ROLLING_MEAN_SQL),
    (jobs.rolling_std, weekly.ROLLING_STD_SQL),
    (jobs.lead_label, weekly.LEAD_LABEL_SQL),
    (jobs.weekly_visits_filled, weekly.WEEKLY_VISITS_FILLED_SQL),
    (jobs.build_features, weekly.WEEKLY_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_matches_reference_sql(spark, job, sql, folder):
    data_dir = sf_dir(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def _series(spark, counts_by_monday):
    rows = [("A", "x", d, float(n)) for d, n in counts_by_monday]
    return spark.createDataFrame(
        rows, "city string, landmark_id string, week_start date, current_week_visit_count double"
    )


def test_dense_series_windows(spark):
    mondays = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(7)]
    df = weekly.with_series_windows(_series(spark, zip(mondays, range(10, 80, 10))))
    got = {r["week_start"]: r for r in df.collect()}
    r = got[dt.date(2024, 1, 15)]
    assert (r.visits_last_week, r.visits_last_2_weeks, r.rolling_mean_4w) == (20, 10, 15)
    assert r.rolling_std_4w == pytest.approx(7.071068, abs=1e-6)
    assert r.next_week_visit_count == 40
    r = got[dt.date(2024, 2, 5)]
    assert r.rolling_mean_4w == 35 and r.rolling_std_4w == pytest.approx(12.909944, abs=1e-6)
    first = got[dt.date(2024, 1, 1)]
    assert first.rolling_mean_4w is None and first.rolling_std_4w == 0
    assert got[dt.date(2024, 2, 12)].next_week_visit_count is None


def test_gap_counts_observed_weeks(spark):
    weeks = [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 29), dt.date(2024, 2, 5)]
    df = weekly.with_series_windows(_series(spark, zip(weeks, [1, 2, 3, 4])))
    r = df.filter(F.col("week_start") == dt.date(2024, 1, 29)).first()
    assert (r.visits_last_week, r.visits_last_2_weeks) == (2, 1)
    assert r.rolling_mean_4w == 1.5
    assert r.rolling_std_4w == pytest.approx(0.707107, abs=1e-6)
    assert r.next_week_visit_count == 4


def test_calendar_edges(spark):
    df = spark.createDataFrame(
        [(dt.date(2022, 12, 26),), (dt.date(2024, 12, 30),)], "week_start date"
    )
    got = {r.week_start: r for r in weekly.with_calendar(df).collect()}
    assert (got[dt.date(2022, 12, 26)].week_of_year, got[dt.date(2022, 12, 26)].month) == (52, 12)
    assert got[dt.date(2022, 12, 26)].season == "winter"
    assert got[dt.date(2024, 12, 30)].week_of_year == 1


def test_stored_feature_table_replaces_old(spark):
    data_dir = sf_dir("sf0.001")
    first = jobs.weekly_features(spark, data_dir)
    second = jobs.weekly_features(spark, data_dir)
    assert first.count() == second.count() > 0
    assert second.columns[:3] == ["city", "landmark_id", "week_start"]
    assert len(second.columns) == 29
