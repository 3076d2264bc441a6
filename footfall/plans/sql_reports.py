"""Scripts of SQL reports over stored tables, named in the SQL as people know them.

A script holds statements separated by semicolons. Each begins with a comment line
that names its report::

    -- report: busy_days
    SELECT to_date(visit_timestamp) AS day, count(*) AS visits FROM visits GROUP BY 1;
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.cleaning import latest_weather
from footfall.plans.features import feature_store
from footfall.plans.reports import catalog_landmarks, deduplicated_visits
from footfall.sources.raw import read_table
from footfall.sources.store import TableStore

DEFAULT_SCRIPT = Path(__file__).with_name("visit_reports.sql")
TABLE_PREFIX, REPORT_PREFIX = "sql/", "sql_reports/"
#: Comments and quoted text, in which a semicolon separates nothing, or a semicolon that does.
PARTS = re.compile(r"""--[^\n]*|/\*.*?\*/|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|;""", re.DOTALL)
NAME = re.compile(r"^[ \t]*--[ \t]*report:[ \t]*(\w+)[ \t]*$", re.MULTILINE)


class ScriptError(ValueError):
    """A statement without a name of its own."""


def statements(script: str) -> dict[str, str]:
    """The script's statements by report name, in their order; text without any SQL is passed over."""
    ends = [part.start() for part in PARTS.finditer(script) if part[0] == ";"]
    found: dict[str, str] = {}
    for start, end in zip([0, *(at + 1 for at in ends)], [*ends, len(script)], strict=True):
        statement = script[start:end]
        if not PARTS.sub(lambda part: "" if part[0].startswith(("--", "/*")) else part[0], statement).strip():
            continue
        names = NAME.findall(statement)
        if len(names) != 1 or names[0] in found:
            raise ScriptError(f"needs one line '-- report: name' with a name of its own: {statement.strip()[:200]}")
        found[names[0]] = statement.strip()
    return found


def naming_session(spark: SparkSession, store: TableStore, tables: list[str]) -> SparkSession:
    """A session with ``spark``'s settings in which stored tables have their names; the caller's own views stay as they are."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for name in tables:
        session.read.parquet(store.current_path(TABLE_PREFIX + name)).createOrReplaceTempView(name)
    return session


def run_reports(spark: SparkSession, store: TableStore, tables: dict[str, DataFrame], script: str) -> DataFrame:
    """Run a script over ``tables``, store each result, and list what was produced.

    ``tables`` are stored first, so that reports share the work behind them.
    Results replace older ones of the same name once all statements have
    succeeded; a failing statement is named in the error. One row per report:
    ``position, report, rows, control_total``, the last being the sum of all
    values in its ``bigint`` columns.
    """
    reports = statements(script)
    store.write_all({TABLE_PREFIX + name: rows for name, rows in tables.items()})
    session = naming_session(spark, store, list(tables))
    results = {}
    for name, statement in reports.items():
        try:
            results[REPORT_PREFIX + name] = session.sql(statement)
        except PySparkException as error:
            raise ScriptError(f"report {name}: {error}") from error
    store.write_all(results)
    produced = []
    for position, name in enumerate(reports, 1):
        rows = store.read(REPORT_PREFIX + name)
        counted = [F.coalesce(F.sum(f"`{column}`"), F.lit(0)) for column, kind in rows.dtypes if kind == "bigint"]
        total = sum(counted, F.lit(0)).cast("long")
        produced.append(rows.agg(F.lit(position).alias("position"), F.lit(name).alias("report"), F.count("*").alias("rows"), total.alias("control_total")))
    if not produced:
        return spark.createDataFrame([], "position int, report string, rows long, control_total long")
    listed = produced[0]
    for row in produced[1:]:
        listed = listed.unionByName(row)
    return listed


def sql_reports(spark: SparkSession, data_dir: str, script: str | None = None) -> DataFrame:
    """Run a script, by default the eight reports of ``visit_reports.sql``, over a data folder's tables.

    Its SQL can name ``visits`` and ``weather_daily`` (latest versions only),
    ``landmark_meta`` and ``city_events``.
    """
    tables = {
        "visits": deduplicated_visits(spark, data_dir),
        "landmark_meta": catalog_landmarks(spark, data_dir),
        "weather_daily": latest_weather(read_table(spark, data_dir, "weather_daily")),
        "city_events": read_table(spark, data_dir, "city_events"),
    }
    return run_reports(spark, feature_store(spark, data_dir), tables, script or DEFAULT_SCRIPT.read_text())
