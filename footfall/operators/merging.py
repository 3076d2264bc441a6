"""Upserts of delivered rows and incremental refresh of the weekly feature table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.joins import broadcast_if_small
from footfall.operators import weekly
from footfall.operators.cleaning import latest_by
from footfall.operators.reports import LATEST_VISITS_CTE
from footfall.operators.weekly import WEEKLY_FEATURES_SQL
from footfall.schemas import SERIES_KEY


def upsert_latest(
    current: DataFrame | None, batch: DataFrame, keys: list[str], version: str
) -> DataFrame:
    """The stored rows after merging ``batch``: per key, the row with the greatest version.

    Merging the same batch again, or a batch holding only older versions,
    gives the same table; so does merging batches in any order.
    """
    rows = batch if current is None else current.unionByName(batch)
    return latest_by(rows, keys, version)


def month_part(ts) -> object:
    """Part label of a row: the year-month of its timestamp, ``none`` without one."""
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit("none"))


def _keyed(rows: DataFrame, keys: list[str], *more) -> DataFrame:
    return rows.select(*(F.col(k).alias(f"_{k}") for k in keys), *more)


def _same(keys: list[str]):
    """Equal keys between rows and those of :func:`_keyed`; NULL equals NULL."""
    return reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))


def upsert_parts(
    table, batch: DataFrame, keys: list[str], version: str, part_of, cut=lambda df: df, attach=None
) -> None:
    """Merge ``batch`` into a :class:`PartitionedTable`, rewriting only the parts it changes.

    Changed parts are those of the batch rows that are newer than the stored
    ones, and those holding the rows they replace (a newer version may move a
    row to another part). Of the stored table only the keys are shuffled, to
    find those delivered again; these are few, and its other rows stay where
    they are. ``cut`` materialises what is used several times. ``attach`` is
    called as in ``replace_parts``, with the newer and the replaced rows.
    """
    part = table.part_col
    fresh = cut(latest_by(batch, keys, version))
    current = table.read()
    again = cut(_keyed(current, keys).join(fresh.select(*keys), _same(keys), "left_semi"))
    stored = cut(current.join(broadcast_if_small(again), _same(keys), "left_semi"))
    versions = _keyed(stored, keys, F.col(version).alias("_stored"), F.lit(True).alias("_known"))
    compared = fresh.join(broadcast_if_small(versions), _same(keys), "left")
    newer = cut(compared.filter(F.col("_known").isNull() | (F.col("_stored") < F.col(version))).select(*current.columns))
    replaced = cut(stored.join(_keyed(newer, keys), _same(keys), "left_semi"))
    changed = newer.select(part_of(newer).alias(part)).unionByName(replaced.select(part_of(replaced).alias(part)))
    touched = sorted(r[0] for r in changed.distinct().collect())
    if not touched and (attach is None or table.manifest()):
        return
    kept = table.read_parts(touched).join(broadcast_if_small(_keyed(replaced, keys)), _same(keys), "left_anti")
    merged = kept.unionByName(newer)
    write_more = None if attach is None else lambda folder: attach(folder, newer, replaced)
    table.replace_parts(merged.withColumn(part, part_of(merged)), touched, write_more)


def refresh_weeks(stored: DataFrame, newer: DataFrame, replaced: DataFrame, cut=lambda df: df) -> tuple[DataFrame, DataFrame]:
    """The weekly sums after a visits batch, and the series that it changes.

    ``newer`` visits are added to the sums and those they replaced are taken
    off; all sums are whole numbers, so nothing is lost by rounding.
    """
    changes = cut(weekly.weekly_sums(newer).unionByName(weekly.weekly_sums(replaced, -1)))
    return weekly.added_sums(stored.unionByName(changes)), changes.select(*SERIES_KEY).distinct()


def refresh_features(stored: DataFrame | None, rebuilt: DataFrame, touched: DataFrame) -> DataFrame:
    """The stored feature table with the rows of the touched series replaced by the rebuilt ones."""
    if stored is None:
        return rebuilt
    return stored.join(touched, SERIES_KEY, "left_anti").unionByName(rebuilt)


# Reference SQL (DuckDB) of the stored tables after merging every delivered row.
VISITS_MERGE_SQL = f"WITH {LATEST_VISITS_CTE} SELECT * FROM latest_visits"

WEATHER_MERGE_SQL = """
SELECT city, date,
       CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
       CASE WHEN isnan(precipitation_mm) THEN NULL ELSE precipitation_mm END AS precipitation_mm,
       updated_at
FROM weather_daily
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY updated_at DESC) = 1
"""

RAW_LOAD_SQL = """
SELECT 'visits' AS "table", count(*)::BIGINT AS rows FROM visits
UNION ALL SELECT 'city_catalog', count(*) FROM city_catalog
UNION ALL SELECT 'weather_daily', count(*) FROM weather_daily
UNION ALL SELECT 'city_events', count(*) FROM city_events
UNION ALL SELECT 'holidays', count(*) FROM holidays
UNION ALL SELECT 'forecast_requests', count(*) FROM forecast_requests
"""

FEATURE_TABLE_MERGE_SQL = WEEKLY_FEATURES_SQL
