import datetime as dt

import pytest

from footfall.operators import presence
from footfall.plans import reports
from tests.conftest import sf_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_both_equal_reference_sql(spark, folder):
    assert_same(reports.visitor_trips(spark, sf_dir(folder)), sf_dir(folder), presence.VISITOR_TRIPS_SQL)
    assert_same(reports.landmark_crowding(spark, sf_dir(folder)), sf_dir(folder), presence.LANDMARK_CROWDING_SQL)


def test_trips_end_with_the_city_or_a_long_gap(spark):
    seen = [
        (1, "a", "A", "m", "2024-05-01 10:00"), (1, "b", "A", None, "2024-05-02 10:00"), (1, "c", "A", "m", "2024-05-06 10:00"), (1, "d", "B", "n", "2024-05-07 10:00"),
        # two cities at the same time: the order of visit_id decides
        (2, "f", "A", "m", "2024-05-01 10:00"), (2, "e", "B", "n", "2024-05-01 10:00"), (2, "g", "A", "k", "2024-05-04 23:00"),
        (None, "h", "A", "m", "2024-05-01 10:00"), (3, "i", None, "m", "2024-05-01 10:00"), (3, "j", "A", "m", None),
    ]
    rows = [(u, v, c, m, t and dt.datetime.fromisoformat(t)) for u, v, c, m, t in seen]
    found = presence.visitor_trips(spark.createDataFrame(rows, "user_id long, visit_id string, city string, landmark_id string, visit_timestamp timestamp_ntz"))
    assert sorted((r.user_id, r.trip, r.city, r.first_day.day, r.last_day.day, r.visits, r.landmarks, r.next_city) for r in found.collect()) == [
        (1, 1, "A", 1, 2, 2, 1, "A"), (1, 2, "A", 6, 6, 1, 1, "B"), (1, 3, "B", 7, 7, 1, 1, None),
        (2, 1, "B", 1, 1, 1, 1, "A"), (2, 2, "A", 1, 4, 2, 2, None),
    ]


def test_crowds_meet_and_cross_midnight(spark):
    seen = [
        ("m", 2, "2024-05-01 10:00", 3600), ("m", 3, "2024-05-01 10:30", 5400), ("m", 6, "2024-05-01 12:00", 300),
        ("n", 4, "2024-05-01 23:00", 7200), ("n", 9, "2024-05-01 23:30", 1800), ("n", None, "2024-05-02 00:30", 1800),
        ("k", 1, "2024-05-01 10:00", 299), ("k", 1, "2024-05-01 10:00", None), ("k", 1, None, 600), (None, 1, "2024-05-01 10:00", 600),
    ]
    rows = [("A", m, p, t and dt.datetime.fromisoformat(t), s) for m, p, t, s in seen]
    found = presence.landmark_crowding(spark.createDataFrame(rows, "city string, landmark_id string, party_size int, visit_timestamp timestamp_ntz, session_duration_sec int"))
    assert sorted((r.landmark_id, r.date.day, r.peak_people, r.peak_start.strftime("%d %H:%M")) for r in found.collect()) == [
        ("m", 1, 6, "01 12:00"), ("n", 1, 5, "01 23:30"), ("n", 2, 5, "02 00:30"),
    ]
