"""Language identification by prediction by partial matching (PPM).

For each language a context tree says how often each byte follows the up to
three bytes before it. A byte that was never seen in a context costs an escape
and is then coded in the next shorter context. The counts stay frozen, so the
code length of a byte depends only on the bytes just before it: the trees are
flattened into one table, and a text's exact code length under every language is
a sum of table entries. The language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from footfall.llm.tables import read_corpus_table

#: Training documents per language at most, chosen by a hash.
SAMPLE_DOCS = 500
#: Bytes that a text is taken to follow; bytes scored at a time.
START, BLOCK = b"\n\n\n", 1 << 20
ASCII_LETTER = re.compile(rb"[A-Za-z]")
UNDETERMINED = "und"


class ContextTrees:
    """Code lengths of bytes after up to three others, for every language.

    ``grams`` holds the four-byte strings of the training texts as integers,
    with the index of the language and the count of each.
    """

    def __init__(self, languages: list[str], grams: np.ndarray, language: np.ndarray, counts: np.ndarray):
        self.languages = languages
        symbols = np.stack([(grams >> shift) & 0xFF for shift in (24, 16, 8, 0)], axis=1)
        known = np.unique(symbols)
        #: Bytes get small numbers; 0 stands for all that no training text has.
        self.symbol = np.zeros(256, np.int32)
        self.symbol[known] = np.arange(1, len(known) + 1)
        self.m = m = len(known) + 1
        symbols = self.symbol[symbols].astype(np.int64)

        tables = [np.full((1, m, len(languages)), 8.0, np.float32)]
        node = np.zeros(m**3, np.int32)
        parents, start = np.zeros(1, np.int64), 0
        for order in range(4):
            # contexts of this length that any language has, each beside its next shorter one
            context = sum((symbols[:, 3 - k] * m ** (k - 1) for k in range(1, order + 1)), np.zeros(len(grams), np.int64))
            contexts, row = np.unique(context, return_inverse=True)
            shorter = np.searchsorted(parents, contexts % m ** max(order - 1, 0))
            costs = tables[-1][shorter]
            for k in range(len(languages)):
                own = language == k
                seen = np.bincount(row[own] * m + symbols[own, 3], counts[own], len(contexts) * m).reshape(-1, m)
                total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
                # an escape is as likely as the number of bytes seen here, which no unknown context has
                costs[:, :, k] += np.log2(np.where(kinds > 0, (total + kinds) / np.maximum(kinds, 1), 1))
                known = seen > 0
                costs[:, :, k][known] = np.log2(((total + kinds) / np.where(known, seen, 1))[known])
            tables.append(costs)
            start += len(tables[-2])
            # all triples that end in such a context lead to it, unless a longer one follows
            ends = np.arange(m**3).reshape(-1, m**order)
            node[ends[:, contexts]] = start + np.arange(len(contexts))
            parents = contexts
        self.node = node
        self.costs = np.concatenate(tables).reshape(-1, len(languages))

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that the text takes under each language."""
        data = np.frombuffer(START + text.lower(), np.uint8)
        bits = np.zeros(len(self.languages))
        for at in range(0, len(text), BLOCK):
            s = self.symbol[data[at : at + BLOCK + 3]]
            context = self.node[(s[:-3] * self.m + s[1:-2]) * self.m + s[2:-1]]
            bits += self.costs[context * self.m + s[3:]].sum(0, dtype=np.float64)
        return bits


def train(labelled: DataFrame) -> ContextTrees | None:
    """Context trees from ``doc_id``, ``text`` and ``lang`` rows; None without a labelled text.

    At most SAMPLE_DOCS whole documents per language count.
    """
    labelled = labelled.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_DOCS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                data = np.frombuffer(START + text.lower(), np.uint8).astype(np.int64)
                grams, counts = np.unique((data[:-3] << 24) + (data[1:-2] << 16) + (data[2:-1] << 8) + data[3:], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})

    texts = labelled.select("doc_id", "text", "lang").join(chosen.select("doc_id", "lang"), ["doc_id", "lang"], "left_semi")
    grams = texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if grams.empty:
        return None
    languages = sorted(grams["lang"].unique())
    index = np.searchsorted(languages, grams["lang"].to_numpy(str))
    return ContextTrees(languages, grams["gram"].to_numpy(), index, grams["n"].to_numpy())


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def identify(docs: DataFrame, trees: ContextTrees | None, keep: Sequence[str] = ()) -> DataFrame:
    """The language of every text: ``doc_id, lang_pred, score, bits_per_byte``.

    ``docs`` has ``doc_id`` and ``text``; only the text counts. Of its columns,
    those in ``keep`` are returned too. Every row comes back once, whether its
    id is null, repeated or neither. ``score`` is the
    language's probability given equal chances beforehand. Texts that are null,
    empty or without a letter, and all texts if nothing could be learned, are
    ``und`` with score 0. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(text: bytes | None) -> tuple[str, float, float | None]:
        if not text or shared.value is None or not has_letter(text):
            return UNDETERMINED, 0.0, None
        bits = shared.value.code_lengths(text)
        best = int(bits.argmin())
        return shared.value.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()), float(bits[best] / len(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [predict(text) for text in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in returned), *columns], [*returned, "lang_pred", "score", "bits_per_byte"])

    returned = ["doc_id", *keep]
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long")).select("doc_id", *dict.fromkeys(["text", *keep]))
    schema = StructType([docs.schema[name] for name in returned]).add("lang_pred", StringType()).add("score", DoubleType()).add("bits_per_byte", DoubleType())
    return docs.mapInArrow(run, schema)


def held_out() -> Column:
    """Documents that training leaves out, a fifth by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents of a data folder, learned from those that aren't held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte")
