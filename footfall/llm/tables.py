"""Reading the corpus tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``embeddings`` or ``conversations``), a Parquet file or folder."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
