"""Stored tables that are replaced atomically.

A stored table is a folder of immutable versions plus a commit log::

    <root>/<name>/data/<version>/   Parquet files of one complete version
    <root>/<name>/_commits/         one small JSON file per committed version

A job writes a new version into a fresh folder and only then appends its
commit record. Readers take the newest committed version, so a job stopped
midway leaves the table wholly old, and a rerun simply commits again. Old
versions are never deleted by the library; nothing outside a fresh version
folder is written.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_version_path(self, name: str) -> tuple[str, str]:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return version, f"{self._table(name)}/data/{version}"

    def commit(self, name: str, version: str, **info: object) -> None:
        record = {"version": version, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        record.update({k: str(v) for k, v in info.items()})
        (
            self.spark.createDataFrame([record])
            .coalesce(1)
            .write.mode("append")
            .json(f"{self._table(name)}/_commits")
        )

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new version of ``name``; returns the version folder."""
        version, path = self.new_version_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.commit(name, version)
        return path

    def write_all(self, tables: dict[str, DataFrame]) -> None:
        """Write new versions of several tables, and commit them only once all are complete."""
        versions = {}
        for name, df in tables.items():
            versions[name], path = self.new_version_path(name)
            df.write.mode("errorifexists").parquet(path)
        for name, version in versions.items():
            self.commit(name, version)

    def current_path(self, name: str) -> str | None:
        try:
            log = self.spark.read.json(f"{self._table(name)}/_commits")
        except AnalysisException:
            return None
        if "version" not in log.columns:
            return None
        row = log.agg(F.max("version").alias("v")).first()
        if row is None or row["v"] is None:
            return None
        return f"{self._table(name)}/data/{row['v']}"

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of stored table {name!r} in {self.root}")
        return self.spark.read.parquet(path)


class PartitionedTable:
    """A stored table split into parts, where a new version rewrites only some parts.

    Each commit records a manifest naming, for every part, the version
    folder that holds it. A version writes only the parts it changes; the
    manifest carries the other parts over from the previous commit. Commits
    stay atomic (one record per version) and no folder is ever deleted.
    """

    def __init__(self, store: TableStore, name: str, part_col: str, schema):
        self.store = store
        self.name = name
        self.part_col = part_col
        self.schema = schema

    def _latest_commit(self):
        spark = self.store.spark
        try:
            log = spark.read.json(f"{self.store.root}/{self.name}/_commits")
        except AnalysisException:
            return None
        if "manifest" not in log.columns:
            return None
        return log.orderBy(F.col("version").desc()).first()

    def manifest(self) -> dict[str, str]:
        row = self._latest_commit()
        return json.loads(row["manifest"]) if row is not None else {}

    def commit_info(self, key: str) -> str | None:
        """A value recorded with the current commit (see ``replace_parts``)."""
        row = self._latest_commit()
        if row is None or key not in row.asDict():
            return None
        return row[key]

    def read(self) -> DataFrame:
        """All rows of the current version (the part column is not included)."""
        paths = sorted(self.manifest().values())
        spark = self.store.spark
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def read_parts(self, parts: list[str]) -> DataFrame:
        manifest = self.manifest()
        paths = sorted(manifest[p] for p in parts if p in manifest)
        spark = self.store.spark
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def replace_parts(self, df: DataFrame, touched: list[str], attach=None) -> None:
        """Commit a version in which the ``touched`` parts hold exactly the rows of ``df``.

        ``df`` carries the part column; touched parts left without rows
        disappear from the manifest. ``attach``, if given, is called with a
        fresh folder of the new version before the commit and returns values
        recorded in the same commit record, so companion data written there
        becomes visible together with the parts.
        """
        version, path = self.store.new_version_path(self.name)
        df.write.partitionBy(self.part_col).parquet(path)
        extra = attach(f"{path}_attached") if attach is not None else {}
        manifest = {p: v for p, v in self.manifest().items() if p not in set(touched)}
        stored = self.store.spark.read.schema(T.StructType([T.StructField(self.part_col, T.StringType())])).parquet(path)
        written = [r[0] for r in stored.distinct().collect()]
        for part in written:
            manifest[part] = f"{path}/{self.part_col}={part}"
        self.store.commit(self.name, version, manifest=json.dumps(manifest, sort_keys=True), **extra)
