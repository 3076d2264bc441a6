import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from footfall.operators import context, sampling
from footfall.plans import context as jobs
from footfall.plans.reports import deduplicated_visits
from tests.conftest import sf_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (jobs.daily_context_grid, context.DAILY_CONTEXT_GRID_SQL),
    (jobs.demand_score, context.DEMAND_SCORE_SQL),
], ids=["daily_context_grid", "demand_score"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_context_matches_reference_sql(spark, job, sql, folder):
    data_dir = sf_dir(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_demand_score_example(spark):
    row = [(dt.date(2024, 7, 6), 7, True, "outdoor", 0.5, 0.0, 1.0, 20.0, True, 2)]
    grid = spark.createDataFrame(
        row,
        "date date, month int, is_weekend boolean, indoor_outdoor string, popularity_base_score double, "
        "ticket_price double, demand_factor double, temp_c double, is_rainy boolean, event_intensity int",
    )
    got = context.with_demand_score(grid).first().demand_score
    assert got == pytest.approx(153.427323, abs=1e-6)


def test_calendar_spine(spark):
    days = context.calendar_spine(spark, dt.date(2024, 12, 28), dt.date(2024, 12, 31)).collect()
    assert [d.date.day for d in days] == [28, 29, 30, 31]
    assert [d.is_weekend for d in days] == [True, True, False, False]
    assert [d.day_of_week for d in days] == [5, 6, 0, 1]


def test_no_events_gives_none(spark):
    landmarks = spark.createDataFrame(
        [("A", "x", "indoor", 0.5, 1.0, None)],
        "city string, landmark_id string, indoor_outdoor string, popularity_base_score double, "
        "ticket_price double, demand_factor double",
    )
    weather = spark.createDataFrame([], "city string, date date, temp_c double, precipitation_mm double, is_rainy boolean")
    events = spark.createDataFrame([], "event_id bigint, city string, date date, event_type string, event_intensity int")
    grid = context.daily_context_grid(landmarks, weather, events, dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    rows = grid.collect()
    assert len(rows) == 3 and {(r.event_intensity, r.event_type) for r in rows} == {(0, "none")}


def _population(spark):
    # Made-up weights for the test: four items, one of them heavy.
    rows = [("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 94.0), ("z", 0.0), ("n", None)]
    return spark.createDataFrame(rows, "k string, w double")


def test_weighted_sample_exact_size_and_proportions(spark):
    n = 20_000
    got = sampling.weighted_sample(_population(spark), ["k"], "w", n, seed=7, groups=4)
    rows = got.collect()
    assert len(rows) == n and sorted(r.draw_id for r in rows) == list(range(n))
    counts = {}
    for r in rows:
        counts[r.k] = counts.get(r.k, 0) + 1
    assert "z" not in counts and "n" not in counts
    for k, w in {"a": 1, "b": 2, "c": 3, "d": 94}.items():
        p = w / 100
        assert abs(counts.get(k, 0) - n * p) <= 5 * math.sqrt(n * p * (1 - p))


def test_weighted_sample_ignores_partitioning(spark):
    pop = _population(spark)
    a = sampling.weighted_sample(pop, ["k"], "w", 500, seed=3, groups=4)
    b = sampling.weighted_sample(pop.repartition(5).orderBy(F.rand(1)), ["k"], "w", 500, seed=3, groups=4)
    assert sorted(a.collect()) == sorted(b.collect())
    c = sampling.weighted_sample(pop, ["k"], "w", 500, seed=4, groups=4)
    assert sorted(a.collect()) != sorted(c.collect())


def test_weighted_sample_on_demand_scores(spark):
    data_dir = sf_dir("sf0.01")
    scores = jobs.demand_score(spark, data_dir)
    n = 20_000
    draws = jobs.weighted_sample(spark, data_dir, n)
    assert draws.count() == n
    total = scores.agg(F.sum("demand_score")).first()[0]
    for key in [["city", "landmark_id"], [F.month("date").alias("m")]]:
        share = scores.groupBy(*key).agg((F.sum("demand_score") / total).alias("p"))
        drawn = draws.groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
        names = [k if isinstance(k, str) else "m" for k in key]
        for r in share.join(drawn, names, "left").collect():
            c, p = r.c or 0, r.p or 0.0
            assert abs(c - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1e-9


def test_weighted_assign(spark):
    ids = spark.range(20_000).select(F.col("id").alias("user_id"))
    got = sampling.weighted_assign(ids.union(ids), "user_id", seed=11)
    rows = got.collect()
    assert len(rows) == 20_000
    users = len(rows)
    for name, p in sampling.DEFAULT_SEGMENTS.items():
        share = sum(r.segment == name for r in rows) / users
        assert abs(share - p) <= 5 * math.sqrt(p * (1 - p) / users)
    again = sampling.weighted_assign(ids.repartition(7), "user_id", seed=11)
    assert sorted(again.collect()) == sorted(rows)
    with pytest.raises(ValueError):
        sampling.weighted_assign(ids, "user_id", table={"a": 0.5, "b": 0.4})


def test_weights_too_small_to_draw_are_an_error(spark):
    population = spark.createDataFrame([(1, 1.0), (2, 1e-9), (3, 0.0)], "k long, w double")
    with pytest.raises(ValueError, match="1 positive weights"):
        sampling.weighted_sample(population, ["k"], "w", 10)
    assert sampling.weighted_sample(population, ["k"], "w", 10, scale=1e12).count() == 10


def test_conditional_draws_follow_each_table(spark):
    tables = {"a": {"x": 1.0, "y": 3.0}, "b": {"x": 0.1, "z": 0.2, "y": 0.7, "never": 0.0}, None: {"z": 5.0}}
    weights = spark.createDataFrame([(g, c, w) for g, own in tables.items() for c, w in own.items()], "g string, c string, weight double")
    rows = spark.range(30_000).selectExpr("id", "element_at(array('a', 'b', null, 'unknown'), int(id % 4) + 1) as g")
    got = sampling.conditional_assign(rows, ["id"], "g", weights, "c", seed=5).collect()
    assert sorted(r.id for r in got) == list(range(30_000))
    for given, own in tables.items():
        drawn = [r.c for r in got if r.g == given]
        assert set(drawn) <= {c for c, w in own.items() if w > 0}
        for name, weight in own.items():
            p = weight / sum(own.values())
            assert abs(drawn.count(name) / len(drawn) - p) <= 5 * math.sqrt(p * (1 - p) / len(drawn)) + 1e-9
    assert {r.c for r in got if r.g == "unknown"} == {None}
    again = sampling.conditional_assign(rows.repartition(7), ["id"], "g", weights, "c", seed=5)
    assert sorted(again.collect(), key=lambda r: r.id) == sorted(got, key=lambda r: r.id)


def test_missing_referral_sources_are_known_ones_of_the_city(spark):
    data_dir = sf_dir("odd")
    visits = deduplicated_visits(spark, data_dir).select("visit_id", "city", "referral_source").collect()
    known = {(r.city, r.referral_source) for r in visits if r.referral_source}
    filled = jobs.missing_referral_sources(spark, data_dir).collect()
    assert {r.visit_id for r in filled} == {r.visit_id for r in visits if r.referral_source is None} and len(filled) > 100
    assert all((r.city, r.referral_source) in known for r in filled if r.referral_source or r.city in {c for c, _ in known})
