import tempfile

import pytest
from pyspark.sql import functions as F

from footfall.sources.raw import SchemaMismatch, schema_problems
from footfall.sources.store import TableStore


def test_schema_problems_name_missing_and_wrong_columns(spark):
    from footfall.schemas import HOLIDAYS

    found = spark.createDataFrame([], "holiday_date string").schema
    problems = schema_problems(found, HOLIDAYS)
    assert any("missing column holiday_name" in p for p in problems)
    assert any("holiday_date" in p for p in problems)
    assert issubclass(SchemaMismatch, ValueError)


def test_store_reads_latest_committed_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="footfall-store-"))
    assert not store.exists("t")
    store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    # A version written but never committed is invisible.
    _, path = store.new_version_path("t")
    spark.range(7).write.parquet(path)
    assert store.read("t").agg(F.max("id")).first()[0] == 4
