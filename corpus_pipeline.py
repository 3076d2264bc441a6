"""From raw documents to token ids: language, repeated lines, near duplicates, source mix, encoding.

Every stage takes the session, the documents that the stage before kept, and the
data folder, and returns documents with the same columns; the last one returns
token ids. ``run`` applies all of them, with each result stored in between.

Ids may be null or repeated, as they are in a mix that copies documents. Such
rows are documents of their own in every stage: none is lost or multiplied by
the id it lacks or shares. Only rows with the same id and the same text are one
document to the stage that deletes repeated lines, which leaves both alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import bpe, language, line_dedup, mixing, ngram_join
from footfall.llm.tables import read_corpus_table
from footfall.session import cut_lineage, store_root

#: Bits per byte beyond which a text isn't in any of the languages; written text takes under 3, random bytes about 8.
MOST_BITS = 6.0


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique number ``row``: their id, or their place by id, null last, if an id is null or repeated."""
    ids = docs.groupBy("doc_id").count()
    if ids.where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("row", F.col("doc_id"))
    placed = docs.sort(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    # stored, so that a row has the same number wherever it is read
    return cut_lineage(placed.withColumn("row", F.monotonically_increasing_id()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter and those that no language's model compresses."""
    others = [c for c in docs.columns if c != "doc_id"]
    found = language.identify(docs, language.train(docs), keep=others)
    known = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("bits_per_byte") <= MOST_BITS))
    return known.select(docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes later copies of repeated runs of lines out of the texts; drops documents of which nothing is left."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cleaned = line_dedup.delete_repeated_lines(docs, keep=others).where("n_deleted < n_lines or n_deleted = 0")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.

    Near duplicates share at least 80 percent of their runs of five words. Equal rows are near duplicates too, so one of them stays.
    """
    rows = numbered(docs)
    groups = ngram_join.near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"), threshold_pct=80, shingle_words=5)
    kept = groups.where("component_id = doc_id").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources come near their target weights."""
    rows = numbered(docs)
    mixed = mixing.mix_sources(rows.select(F.col("row").alias("doc_id"), "text", "source"))
    copies = mixed.where("copies > 0").select(F.col("doc_id").alias("row"), "copies")
    repeated = rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_documents(docs, bpe.ranks_path())


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder; each result is a Parquet table in the store."""
    folder = f"{store_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_corpus_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
