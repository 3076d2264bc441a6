import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from footfall.operators import merging
from footfall.operators.cleaning import latest_visits
from footfall.plans import merges as jobs
from footfall.plans.features import build_features
from footfall.schemas import VISITS
from footfall.sources.raw import SchemaMismatch, read_table
from footfall.sources.store import TableStore
from tests.conftest import sf_dir
from tests.oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("job,sql", [
    (jobs.raw_load, merging.RAW_LOAD_SQL),
    (jobs.visits_merge, merging.VISITS_MERGE_SQL),
    (jobs.weather_merge, merging.WEATHER_MERGE_SQL),
], ids=["raw_load", "visits_merge", "weather_merge"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_reference_sql(spark, job, sql, folder):
    data_dir = sf_dir(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
    # Running the job again changes nothing.
    assert_same(job(spark, data_dir), data_dir, sql)


def test_raw_load_keeps_types_and_stores_nan_as_null(spark):
    data_dir = sf_dir("odd")
    jobs.raw_load(spark, data_dir)
    store = jobs.feature_store(spark, data_dir)
    weather = store.read("raw/weather_daily")
    assert weather.schema["updated_at"].dataType.simpleString() == "timestamp_ntz"
    assert weather.filter(F.isnan("temp_c") | F.isnan("precipitation_mm")).count() == 0
    assert weather.count() == spark.read.parquet(f"{data_dir}/weather_daily.parquet").count()


def test_raw_load_rejects_a_wrong_type_before_storing(spark):
    folder = tempfile.mkdtemp(prefix="footfall-bad-")
    src = sf_dir("sf0.001")
    for name in ["visits", "city_catalog", "weather_daily", "city_events", "forecast_requests"]:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(os.path.join(folder, f"{name}.parquet"))
    # Made-up holidays table with the date stored as text, to be rejected.
    spark.createDataFrame([("2024-01-01", "x")], "holiday_date string, holiday_name string").write.parquet(
        os.path.join(folder, "holidays.parquet")
    )
    with pytest.raises(SchemaMismatch):
        jobs.raw_load(spark, folder)
    assert not jobs.feature_store(spark, folder).exists("raw/visits")


def _batches(df, k=3):
    return [df.filter(F.pmod(F.xxhash64("visit_id", "received_at"), F.lit(k)) == i) for i in range(k)]


def test_upsert_any_order_and_repeats(spark):
    visits = read_table(spark, sf_dir("odd"), "visits")
    a, b, c = _batches(visits)
    expected = sorted(rows_of_spark(latest_visits(visits)))
    store = TableStore(spark, tempfile.mkdtemp(prefix="footfall-upsert-"))
    for batch in [c, a, b, b, a]:
        jobs.upsert(store, "v", batch, ["visit_id"], "received_at")
    assert sorted(rows_of_spark(store.read("v"))) == expected
    # A batch holding only older versions changes nothing.
    older = visits.join(latest_visits(visits).select("visit_id", F.col("received_at").alias("r")), "visit_id").filter(
        F.col("received_at") < F.col("r")
    ).drop("r")
    jobs.upsert(store, "v", older, ["visit_id"], "received_at")
    assert sorted(rows_of_spark(store.read("v"))) == expected


def _features_sorted(df):
    return sorted(rows_of_spark(df), key=repr)


def test_feature_refresh_equals_full_rebuild(spark):
    data_dir = sf_dir("sf0.001")
    visits = read_table(spark, data_dir, "visits")
    store = TableStore(spark, tempfile.mkdtemp(prefix="footfall-refresh-"))
    refresher = jobs.FeatureRefresher(spark, data_dir, store)
    batches = jobs.arrival_batches(visits, "quarter")
    assert len(batches) > 3
    received = None
    for i, (_, batch) in enumerate(batches):
        refresher.apply(batch)
        received = batch if received is None else received.unionByName(batch)
        if i in (1, len(batches) - 1):
            full = _full_rebuild(spark, data_dir, received)
            assert _features_sorted(refresher.features()) == _features_sorted(full)
    # Reprocessing a batch, as after a restart, changes nothing.
    refresher.apply(batches[2][1])
    assert _features_sorted(refresher.features()) == _features_sorted(build_features(spark, data_dir))


def _full_rebuild(spark, data_dir, visits):
    from footfall.operators import weekly
    from footfall.plans.features import weather_flag_rows
    from footfall.plans.reports import catalog_landmarks

    return weekly.weekly_features(
        latest_visits(visits),
        catalog_landmarks(spark, data_dir),
        weather_flag_rows(spark, data_dir),
        read_table(spark, data_dir, "city_events"),
        read_table(spark, data_dir, "holidays"),
    )


def test_redelivery_that_moves_a_visit_updates_both_series(spark):
    data_dir = sf_dir("sf0.001")
    visits = read_table(spark, data_dir, "visits")
    store = TableStore(spark, tempfile.mkdtemp(prefix="footfall-move-"))
    refresher = jobs.FeatureRefresher(spark, data_dir, store)
    refresher.apply(visits)
    busiest = (
        latest_visits(visits).filter("city IS NOT NULL AND landmark_id IS NOT NULL AND visit_timestamp IS NOT NULL")
        .groupBy("city", "landmark_id").count().orderBy(F.desc("count"), "city", "landmark_id").limit(2).collect()
    )
    src, dst = busiest[0], busiest[1]
    # Made-up corrected re-delivery: five visits of one series reassigned to another.
    moved = (
        latest_visits(visits)
        .filter((F.col("city") == src.city) & (F.col("landmark_id") == src.landmark_id))
        .orderBy("visit_id").limit(5)
        .withColumn("city", F.lit(dst.city)).withColumn("landmark_id", F.lit(dst.landmark_id))
        .withColumn("received_at", F.lit(dt.datetime(2031, 1, 1)).cast("timestamp_ntz"))
    )
    refresher.apply(moved)
    everything = visits.unionByName(moved)
    assert _features_sorted(refresher.features()) == _features_sorted(_full_rebuild(spark, data_dir, everything))


def test_incremental_upsert_rewrites_only_touched_months(spark):
    visits = read_table(spark, sf_dir("odd"), "visits")
    store = TableStore(spark, tempfile.mkdtemp(prefix="footfall-parts-"))
    table = jobs.visits_table(store)
    expected = sorted(rows_of_spark(latest_visits(visits)), key=repr)
    a, b, c = _batches(visits)
    for batch in [b, c, a, c]:
        jobs.upsert_visits(table, batch)
    assert sorted(rows_of_spark(table.read()), key=repr) == expected
    before = table.manifest()
    # Made-up late correction of one stored visit, moved to another month.
    one = latest_visits(visits).filter("visit_timestamp >= '2024-06-01' AND visit_timestamp < '2024-07-01'").orderBy("visit_id").limit(1)
    moved = one.withColumn("visit_timestamp", F.lit(dt.datetime(2024, 3, 15, 12)).cast("timestamp_ntz")).withColumn(
        "received_at", F.lit(dt.datetime(2031, 1, 1)).cast("timestamp_ntz")
    )
    jobs.upsert_visits(table, moved)
    after = table.manifest()
    changed = {p for p in set(before) | set(after) if before.get(p) != after.get(p)}
    assert changed == {"2024-03", "2024-06"}
    got = table.read()
    assert got.count() == len(expected)
    vid = one.first().visit_id
    assert got.filter(F.col("visit_id") == vid).first().visit_timestamp == dt.datetime(2024, 3, 15, 12)


def test_visits_that_arrive_again_rewrite_nothing(spark):
    # Made-up visits of three months; the second delivery brings one new visit only.
    columns = "visit_id string, city string, landmark_id string, visit_timestamp timestamp_ntz, received_at timestamp_ntz"
    rows = [(f"v{m}", "Rome", "tower", dt.datetime(2024, m, 3), dt.datetime(2024, m, 4)) for m in (1, 2, 3)]
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in VISITS.fields if f.name not in columns]
    table = jobs.visits_table(TableStore(spark, tempfile.mkdtemp(prefix="footfall-again-")))
    jobs.upsert_visits(table, spark.createDataFrame(rows, columns).select("*", *missing))
    before = table.manifest()
    assert set(before) == {"2024-01", "2024-02", "2024-03"}
    new = ("v4", "Rome", "tower", dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 6))
    jobs.upsert_visits(table, spark.createDataFrame([*rows, new], columns).select("*", *missing))
    after = table.manifest()
    assert {p for p in after if after[p] != before[p]} == {"2024-03"}
    assert sorted(r.visit_id for r in table.read().collect()) == ["v1", "v2", "v3", "v4"]


def test_newer_stored_version_without_series_beats_older_redelivery(spark):
    data_dir = sf_dir("sf0.001")
    visits = read_table(spark, data_dir, "visits")
    store = TableStore(spark, tempfile.mkdtemp(prefix="footfall-order-"))
    refresher = jobs.FeatureRefresher(spark, data_dir, store)
    base = latest_visits(visits).filter("city IS NOT NULL AND landmark_id IS NOT NULL AND visit_timestamp IS NOT NULL")
    picked = base.orderBy("visit_id").limit(3)
    # Made-up deliveries: a late version without a city arrives first, then an
    # older version of the same visits with its city.
    newer = picked.withColumn("city", F.lit(None).cast("string")).withColumn(
        "received_at", F.lit(dt.datetime(2031, 1, 1)).cast("timestamp_ntz")
    )
    older = picked.withColumn("received_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))
    refresher.apply(visits)
    refresher.apply(newer)
    refresher.apply(older)
    everything = visits.unionByName(newer).unionByName(older)
    assert _features_sorted(refresher.features()) == _features_sorted(_full_rebuild(spark, data_dir, everything))
