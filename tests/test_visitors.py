import datetime as dt

import pytest

from footfall.operators import visitors
from footfall.plans import reports
from tests.conftest import sf_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_both_equal_reference_sql(spark, folder):
    assert_same(reports.landmark_affinity(spark, sf_dir(folder)), sf_dir(folder), visitors.LANDMARK_AFFINITY_SQL)
    assert_same(reports.visitor_retention(spark, sf_dir(folder)), sf_dir(folder), visitors.VISITOR_RETENTION_SQL)


def test_affinity_of_a_small_city(spark):
    seen = [(u, "c", "a") for u in (1, 2, 3)] + [(u, "c", "b") for u in (2, 3, 4)] + [(2, "c", "a"), (1, "d", "b"), (None, "c", "b"), (4, None, "a"), (4, "c", None)]
    rows = visitors.landmark_affinity(spark.createDataFrame(seen, "user_id long, city string, landmark_id string")).collect()
    found = {(r.city, r.landmark_id, r.other_landmark_id): (r.common_visitors, round(r.share, 6), round(r.lift, 6)) for r in rows}
    assert found == {("c", "a", "b"): (2, 0.666667, 0.888889), ("c", "b", "a"): (2, 0.666667, 0.888889)}


def test_an_account_that_visits_everything(spark):
    landmarks = [f"m{k:03}" for k in range(300)]
    seen = [(user, "c", m) for user in range(3) for m in landmarks] * 2
    rows = visitors.landmark_affinity(spark.createDataFrame(seen, "user_id long, city string, landmark_id string"))
    assert rows.where("common_visitors = 3 and share = 1 and lift = 1").count() == rows.count() == 300 * 299


def test_retention_of_a_small_cohort(spark):
    times = [(1, "a", "2024-01-31 10:00:00", "ads"), (1, "b", "2024-03-01 00:00:00", None), (1, "c", "2024-03-02 00:00:00", None), (2, "e", "2024-01-01 00:00:00", None), (2, "d", "2024-01-01 00:00:00", "ads"), (3, "f", "2030-05-05 00:00:00", None), (None, "g", "2024-01-01 00:00:00", "ads")]
    rows = [(u, v, dt.datetime.fromisoformat(t), s) for u, v, t, s in times] + [(4, "h", None, "ads")]
    table = spark.createDataFrame(rows, "user_id long, visit_id string, visit_timestamp timestamp_ntz, referral_source string")
    found = sorted((tuple(r) for r in visitors.visitor_retention(table).collect()), key=str)
    january, may = dt.date(2024, 1, 1), dt.date(2030, 5, 1)
    assert found == [(january, "ads", 0, 2, 2, 1.0), (january, "ads", 2, 2, 1, 0.5), (may, None, 0, 1, 1, 1.0)]
