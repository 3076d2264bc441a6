"""Tables stored as folders, with further or missing columns, and times in zones with clock changes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.operators import profiling
from footfall.plans import merges
from footfall.plans.profiling import raw_quality_checks, table_shapes
from footfall.schemas import RAW_SCHEMAS
from footfall.sources.raw import SchemaMismatch, read_table


@pytest.fixture
def copied(spark, sf0001, tmp_path):
    """A writable copy of the raw tables, each a folder of three part files."""
    for name in RAW_SCHEMAS:
        read_table(spark, sf0001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    return tmp_path


def test_further_and_missing_columns(spark, sf0001, copied):
    visits = read_table(spark, sf0001, "visits")
    visits.withColumn("more", F.lit(1)).write.mode("overwrite").parquet(str(copied / "visits.parquet"))
    with pytest.raises(SchemaMismatch, match="unexpected column more"):
        merges.raw_load(spark, str(copied))
    assert {r.table: r["columns"] for r in table_shapes(spark, str(copied)).collect()}["visits"] == 13
    visits.drop("device").write.mode("overwrite").parquet(str(copied / "visits.parquet"))
    checks = {r.check: (r.observed, r.passed) for r in raw_quality_checks(spark, str(copied)).collect()}
    assert checks["visits_columns"] == ("1", False)


def test_delay_across_a_clock_change(spark, sf0001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    row = ("a", "c", dt.datetime(2024, 3, 9, 12, 30), dt.datetime(2024, 3, 10, 3, 0))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        visits = spark.createDataFrame([row], "visit_id string, city string, visit_timestamp timestamp_ntz, received_at timestamp_ntz")
        assert profiling.late_arrivals(visits).first().max_delay_sec == 52_200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
