"""Loading tables that arrive as delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.schemas import TEXT_SCHEMAS
from footfall.sources.delimited import read_csv
from footfall.sources.raw import nan_to_null
from footfall.sources.store import TableStore

TEXT_PREFIX = "text/"


def column_report(table: str, rows: DataFrame) -> DataFrame:
    """What each column holds: ``table, column, rows, nulls, characters``, in one pass.

    ``characters`` counts the code points of a text column, and is NULL for other types.
    """

    def described(field: T.StructField):
        column = F.col(f"`{field.name}`")
        text = isinstance(field.dataType, T.StringType)
        characters = F.coalesce(F.sum(F.length(column).cast("long")), F.lit(0)) if text else F.lit(None)
        return F.struct(F.lit(field.name).alias("column"), F.count("*").alias("rows"), F.count_if(column.isNull()).alias("nulls"), characters.cast("long").alias("characters"))

    columns = rows.agg(F.array(*(described(field) for field in rows.schema.fields)).alias("columns"))
    return columns.select(F.lit(table).alias("table"), F.explode("columns").alias("c")).select("table", "c.*")


def load_text_tables(store: TableStore, paths: dict[str, str]) -> DataFrame:
    """Load delimited text files, store each table under its name, and report what arrived.

    ``paths`` names the file or folder of each table of
    :data:`footfall.schemas.TEXT_SCHEMAS` to load. Each table replaces its older
    copy. Nothing is replaced unless every value of every table fits. NaN in the
    weather becomes NULL; repeated rows stay. See :func:`column_report` for the
    columns returned.
    """
    tables = {name: read_csv(store.spark, path, TEXT_SCHEMAS[name], name) for name, path in paths.items()}
    if "weather_daily" in tables:
        tables["weather_daily"] = nan_to_null(tables["weather_daily"], ["temp_c", "precipitation_mm"])
    store.write_all({TEXT_PREFIX + name: rows for name, rows in tables.items()})
    reports = [column_report(name, store.read(TEXT_PREFIX + name)) for name in tables]
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report
