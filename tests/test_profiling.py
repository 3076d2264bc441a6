import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.operators import profiling
from footfall.plans import profiling as jobs
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

CASES = [
    (jobs.table_shapes, profiling.TABLE_SHAPES_SQL),
    (jobs.daily_visit_profile, profiling.DAILY_VISIT_PROFILE_SQL),
    (jobs.referral_share, profiling.REFERRAL_SHARE_SQL),
    (jobs.raw_quality_checks, profiling.RAW_QUALITY_CHECKS_SQL),
    (jobs.feature_quality_checks, profiling.FEATURE_QUALITY_CHECKS_SQL),
    (jobs.visits_quarantine, profiling.VISITS_QUARANTINE_SQL),
    (jobs.orphan_landmarks, profiling.ORPHAN_LANDMARKS_SQL),
    (jobs.late_arrivals, profiling.LATE_ARRIVALS_SQL),
    (jobs.ordered_preview, profiling.ORDERED_PREVIEW_SQL),
    (jobs.returning_user_flag, profiling.RETURNING_USER_FLAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_reference_sql(spark, job, sql, folder):
    data_dir = sf_dir(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_quartiles_interpolate(spark):
    rows = [("A", dt.datetime(2024, 1, d, 10), f"v{d}-{i}") for d, n in [(1, 1), (2, 2), (3, 4), (4, 10)] for i in range(n)]
    visits = spark.createDataFrame(rows, "city string, visit_timestamp timestamp_ntz, visit_id string")
    r = profiling.daily_visit_profile(visits).first()
    assert (r.q25, r.q50, r.q75) == (1.75, 3.0, 5.5)
    assert r["count"] == 4 and r["min"] == 1 and r["max"] == 10


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_tolerance(spark, folder):
    data_dir = sf_dir(folder)
    got = {r.city: r for r in jobs.daily_visit_profile_approx(spark, data_dir).collect()}
    con = duck(data_dir)
    daily = con.execute(
        """WITH v AS (SELECT * FROM visits QUALIFY row_number() OVER
              (PARTITION BY visit_id ORDER BY received_at DESC) = 1)
           SELECT city, list(n ORDER BY n) FROM (
             SELECT city, visit_timestamp::DATE d, count(*) n FROM v
             WHERE city IS NOT NULL AND visit_timestamp IS NOT NULL GROUP BY 1, 2) GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(daily)
    for city, counts in daily:
        n = len(counts)
        tol = max(1.0, 0.01 * n)
        for p, q in [(0.25, got[city].q25), (0.5, got[city].q50), (0.75, got[city].q75)]:
            target = p * (n - 1)
            ranks = [i for i, c in enumerate(counts) if c == q]
            assert ranks and min(abs(i - target) for i in ranks) <= tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_visitors_within_error(spark, folder):
    data_dir = sf_dir(folder)
    got = jobs.weekly_unique_visitors_approx(spark, data_dir)
    exact = (
        jobs.deduplicated_visits(spark, data_dir)
        .filter("city IS NOT NULL AND landmark_id IS NOT NULL AND visit_timestamp IS NOT NULL")
        .groupBy("city", "landmark_id", F.trunc(F.to_date("visit_timestamp"), "week").alias("week_start"))
        .agg(F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    rows = got.join(exact, ["city", "landmark_id", "week_start"]).collect()
    assert len(rows) == got.count() == exact.count()
    within5 = 0
    for r in rows:
        assert r.visits == r.n and r.unique_visitors <= r.visits
        err = abs(r.unique_visitors - r.exact) / max(r.exact, 1)
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(rows)
