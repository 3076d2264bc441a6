"""Loading and upsert jobs over stored tables.

Every stored table is versioned (see :mod:`footfall.sources.store`): a job
writes a complete new version and then commits it, so a stop midway leaves
the old version in place and rerunning the job or a batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.operators import merging, weekly
from footfall.operators.cleaning import flatten_catalog, latest_weather, weather_flags
from footfall.plans.features import feature_store
from footfall.schemas import RAW_SCHEMAS, SERIES_KEY, VISITS
from footfall.session import cut_lineage
from footfall.sources.raw import read_table
from footfall.sources.store import PartitionedTable, TableStore

RAW_PREFIX = "raw/"
VISIT_COLUMNS = [f.name for f in VISITS.fields]
WEATHER_COLUMNS = ["city", "date", "temp_c", "precipitation_mm", "updated_at"]


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six raw tables with declared schemas and store each under its name.

    All schemas are checked before anything is stored. Each table replaces
    its earlier copy atomically; NaN weather values are stored as NULL.
    Returns one row per table with the stored row count.
    """
    tables = {name: read_table(spark, data_dir, name, exact=True) for name in RAW_SCHEMAS}
    store = feature_store(spark, data_dir)
    counts = []
    for name, df in tables.items():
        store.write(df, RAW_PREFIX + name)
        counts.append(
            store.read(RAW_PREFIX + name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), "rows"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def upsert(
    store: TableStore, name: str, batch: DataFrame, keys: list[str], version: str
) -> DataFrame:
    """Merge ``batch`` into stored table ``name`` and commit the result as a new version."""
    current = store.read(name) if store.exists(name) else None
    merged = cut_lineage(merging.upsert_latest(current, batch, keys, version))
    store.write(merged, name)
    return store.read(name)


def visits_table(store: TableStore) -> PartitionedTable:
    """The stored visits, one row per visit_id, in parts by visit month."""
    return PartitionedTable(store, "visits_merged", "visit_month", VISITS)


def upsert_visits(table: PartitionedTable, batch: DataFrame) -> None:
    """Merge a batch of deliveries into the stored visits, rewriting only touched months."""
    merging.upsert_parts(
        table,
        batch.select(*VISIT_COLUMNS),
        ["visit_id"],
        "received_at",
        lambda df: merging.month_part(df["visit_timestamp"]),
        cut_lineage,
    )


def visits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered visits into the stored visits table (one row per visit_id)."""
    table = visits_table(feature_store(spark, data_dir))
    upsert_visits(table, read_table(spark, data_dir, "visits"))
    return table.read()


WEATHER_SCHEMA = T.StructType([f for f in RAW_SCHEMAS["weather_daily"].fields])


def weather_table(store: TableStore) -> PartitionedTable:
    """The stored weather, one row per city and day, in parts by month."""
    return PartitionedTable(store, "weather_merged", "weather_month", WEATHER_SCHEMA)


def upsert_weather(table: PartitionedTable, batch: DataFrame) -> None:
    """Merge weather deliveries, rewriting only the months the batch touches."""
    merging.upsert_parts(
        table,
        latest_weather(batch).select(*WEATHER_COLUMNS),
        ["city", "date"],
        "updated_at",
        lambda df: merging.month_part(df["date"]),
        cut_lineage,
    )


def weather_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weather deliveries into one row per city and day, the latest version winning."""
    table = weather_table(feature_store(spark, data_dir))
    upsert_weather(table, read_table(spark, data_dir, "weather_daily"))
    return table.read()


# --------------------------------------------------------------------------
# Incremental feature table

FEATURE_STATE = "feature_state"


class FeatureRefresher:
    """Keeps a stored feature table equal to a full rebuild over all visits received so far.

    The merged visits are kept in parts by visit month, so a batch rewrites
    only the months it changes. Weekly sums are kept beside them, so the changed
    series are rebuilt without reading their visits again. Sums and the refreshed
    feature table are written into the same version and named in the same commit
    record, so visits and features can never be seen out of step. Reprocessing a batch after a stop
    gives the same state.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore | None = None):
        self.spark = spark
        self.store = store or feature_store(spark, data_dir)
        self.visits = PartitionedTable(self.store, FEATURE_STATE, "visit_month", VISITS)
        self.landmarks = flatten_catalog(read_table(spark, data_dir, "city_catalog"))
        self.weather = weather_flags(latest_weather(read_table(spark, data_dir, "weather_daily")))
        self.events = read_table(spark, data_dir, "city_events")
        self.holidays = read_table(spark, data_dir, "holidays")

    def _stored_features(self) -> DataFrame | None:
        path = self.visits.commit_info("features")
        return None if path is None else self.spark.read.parquet(path)

    def _stored_sums(self) -> DataFrame:
        """Weekly sums of the stored visits; added up anew where none are stored with them."""
        path = self.visits.commit_info("weeks")
        return weekly.weekly_sums(self.visits.read()) if path is None else self.spark.read.parquet(path)

    def features(self) -> DataFrame:
        features = self._stored_features()
        if features is None:
            raise FileNotFoundError("no feature state stored yet")
        return features

    def apply(self, batch: DataFrame) -> None:
        """Merge one batch of delivered visits and refresh the affected series."""
        features = self._stored_features()
        sums = self._stored_sums()

        def write_features(folder: str, newer: DataFrame, replaced: DataFrame) -> dict:
            weeks, touched = merging.refresh_weeks(sums, newer, replaced, cut_lineage)
            weeks.write.parquet(f"{folder}/weeks")
            series = self.spark.read.parquet(f"{folder}/weeks").join(touched, SERIES_KEY, "left_semi")
            rebuilt = weekly.features_of_weeks(
                weekly.visits_of_sums(series), self.landmarks, self.weather, self.events, self.holidays
            )
            merging.refresh_features(features, rebuilt, touched).write.parquet(f"{folder}/features")
            return {"features": f"{folder}/features", "weeks": f"{folder}/weeks"}

        merging.upsert_parts(
            self.visits,
            batch.select(*VISIT_COLUMNS),
            ["visit_id"],
            "received_at",
            lambda df: merging.month_part(df["visit_timestamp"]),
            cut_lineage,
            attach=write_features,
        )


def arrival_batches(visits: DataFrame, period: str = "quarter") -> list[tuple[object, DataFrame]]:
    """Split delivered visits into arrival batches by ``received_at`` period, oldest first.

    Only the distinct period start dates reach the driver.
    """
    start = F.trunc(F.to_date("received_at"), period)
    periods = [r[0] for r in visits.select(start.alias("p")).distinct().orderBy("p").collect()]
    return [(p, visits.filter(start == F.lit(p))) for p in periods]


def feature_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the visit deliveries in arrival order, refreshing the stored features per batch.

    After the last batch the stored table equals a full rebuild; a rerun
    replays batches that change nothing.
    """
    refresher = FeatureRefresher(spark, data_dir)
    visits = read_table(spark, data_dir, "visits")
    for _, batch in arrival_batches(visits):
        refresher.apply(batch)
    return refresher.features()
