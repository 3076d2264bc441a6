"""Deleting repeated runs of lines: of every run that occurs again, the first copy stays.

A run counts from a least number of words on. Whatever its length, it is covered
by its shortest parts with that many words: the one that begins at a line, or
the one that ends there. So a line lies in a repeated run exactly if it lies in
such a shortest part that has an earlier copy, and runs need not be grown to
their full length. Parts have no more lines than the least number of words.

Each distinct part is grouped once to find its first copy, and each document is
told which of its parts are first ones. All others are deleted. No step brings
the copies of a part together, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from footfall.llm.tables import read_corpus_table

#: Words that a repeated run has at least; shorter ones, such as headings, stay.
LEAST_WORDS = 20


def shortest_parts(counts: Sequence[int], least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the shortest runs of at least ``least_words`` words start and end, by position, for lines of ``counts`` words.

    There is one from every line on and one up to every line, as far as the words suffice.
    """
    words = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
    lines = np.arange(len(counts))
    ends = np.searchsorted(words, words[:-1] + least_words)
    starts = np.searchsorted(words, words[1:] - least_words, "right") - 1
    onward, upto = ends <= len(counts), starts >= 0
    parts = np.unique(np.stack((np.concatenate((lines[onward], starts[upto])), np.concatenate((ends[onward], lines[upto] + 1)))), axis=1)
    return parts[0], parts[1]


def _worded(text: bytes | None) -> tuple[list[bytes], list[int], list[int]]:
    """All lines of a text, the numbers of those with words, and how many words these have."""
    lines = (text or b"").split(b"\n")
    counts = [len(line.split()) for line in lines]
    return lines, [k for k, count in enumerate(counts) if count], [count for count in counts if count]


def first_parts(docs: DataFrame, least_words: int) -> DataFrame:
    """Which shortest parts of each document have no earlier copy: ``doc_id, version, firsts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, places, digests = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                lines, worded, counts = _worded(text)
                lines = [lines[k] for k in worded]
                starts, ends = shortest_parts(counts, least_words)
                digests += [xxhash.xxh3_128_digest(b"\n".join(lines[a:b])) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                owners.append(np.full(len(starts), row))
                places.append(np.arange(len(starts), dtype=np.int32))
            keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            owner = pa.array(np.concatenate([np.empty(0, np.int64), *owners]))
            place = np.concatenate([np.empty(0, np.int32), *places])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(owner), "version": batch.column("version").take(owner), "place": place, "a": keys[:, 0].copy(), "b": keys[:, 1].copy()})

    parts = docs.select("doc_id", "version", "text").mapInArrow(run, "doc_id long, version long, place int, a long, b long")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "version", "place")).alias("first")
    return parts.groupBy("a", "b").agg(first).groupBy("first.doc_id", "first.version").agg(F.collect_list("first.place").alias("firsts"))


def delete_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """All documents without their later copies of repeated runs of lines: ``doc_id, text, n_lines, n_deleted``.

    ``docs`` has integer ``doc_id`` and ``text``; of its other columns, those in
    ``keep`` are returned too. Earlier means in a document with a smaller id, or
    higher up in the same one. Counts leave out blank lines, which stay. Texts
    without a repeated run come back as they are, null included. A text that is
    a copy as a whole ends up without words.

    Every row comes back once. Rows with the same id and text are one document,
    so they aren't copies of each other; rows with the same id and different
    texts are different ones. Documents without an id come after all others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keep).withColumn("version", F.xxhash64("text"))
    firsts = first_parts(docs, least_words)
    same = docs["doc_id"].eqNullSafe(firsts["doc_id"]) & (docs["version"] == firsts["version"])
    returned = ["doc_id", "text", *keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, deleted = [], [], []
            for text, firsts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("firsts"), strict=True):
                lines, worded, words = _worded(text)
                starts, ends = shortest_parts(words, least_words)
                copied = np.ones(len(starts), bool)
                if firsts.is_valid:
                    copied[firsts.values.to_numpy()] = False
                gone = np.zeros(len(worded) + 1, np.int64)
                np.add.at(gone, starts[copied], 1)
                np.add.at(gone, ends[copied], -1)
                drop = {worded[k] for k in np.flatnonzero(np.cumsum(gone[:-1]))}
                texts.append(b"\n".join(line for k, line in enumerate(lines) if k not in drop) if drop else text)
                counts.append(len(worded))
                deleted.append(len(drop))
            columns = {name: batch.column(name) for name in returned} | {"text": pa.array(texts, pa.binary()).cast(pa.string())}
            yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(counts, pa.int64()), "n_deleted": pa.array(deleted, pa.int64())})

    schema = StructType([docs.schema[name] for name in returned]).add("n_lines", LongType()).add("n_deleted", LongType())
    return docs.join(firsts, same, "left").select(*(docs[name] for name in returned), "firsts").mapInArrow(run, schema)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder without repeated runs of lines."""
    return delete_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
