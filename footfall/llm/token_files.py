"""Token-id files with one shared compression dictionary and quick access to single documents.

A shard holds the documents of a stretch of ids in ascending order: a header
with the dictionary's hash, an index with every document's id, number of tokens
and offset, then each document's ids as a zstandard frame of its own. So one
document is read without its neighbours. Shards are rows of a Parquet table,
which Spark writes to and reads from any file system.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from footfall.llm.tables import read_corpus_table
from footfall.llm.vocab import PieceTable, Ragged
from footfall.session import store_root

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Documents whose ids train the dictionary, the characters of each that count for it, and its bytes.
SAMPLE, SAMPLE_CHARS, DICTIONARY_BYTES = 500, 4_000, 64_000
#: Documents in a shard at most.
SHARD_DOCS = 500
MAGIC = b"TOKS0001"
HEADER = struct.Struct("<8s32sQ")
PLAIN_WORD = re.compile(rb"([a-z]+)([.,]?)")


class WordTokenizer:
    """Encodes white-space-separated words once each; the tokenizer drops white space and lower-cases anyway."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words = PieceTable(self._encode, np.uint32)

    def _encode(self, words: list[bytes]) -> Ragged:
        model, ids, others = self.tokenizer.model, [None] * len(words), []
        ends = {mark: [t.id for t in model.tokenize(mark)] for mark in ".,"} | {"": []}
        for k, word in enumerate(words):
            if plain := PLAIN_WORD.fullmatch(word):
                # letters alone are one piece for the model, and so is the mark after them
                ids[k] = [t.id for t in model.tokenize(plain[1].decode())] + ends[plain[2].decode()]
            else:
                others.append(k)
        encoded = self.tokenizer.encode_batch_fast([words[k].decode("utf-8", "replace") for k in others], add_special_tokens=False)
        for k, encoding in zip(others, encoded, strict=True):
            ids[k] = encoding.ids
        lengths = np.array([len(i) for i in ids])
        return np.fromiter((i for part in ids for i in part), np.uint32, lengths.sum()), lengths

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text, with the end id."""
        values, counts = self.words.join([text.lower().split() for text in texts])
        ends = np.cumsum(counts)
        return [np.append(values[end - count : end], np.uint32(END_ID)) for end, count in zip(ends, counts, strict=True)]


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def serialize(ids: np.ndarray) -> bytes:
    """Two bytes an id where all fit, else four; the first byte says which."""
    return b"\2" + ids.astype("<u2").tobytes() if ids.max(initial=0) < 1 << 16 else b"\4" + ids.astype("<u4").tobytes()


def deserialize(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


def train_dictionary(docs: DataFrame, path: str) -> bytes:
    """A dictionary from a bounded sample of documents; it changes the files' size only. Empty if they are too few."""
    sample = docs.where("text is not null").select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    texts = [row.text.encode() for row in sample.orderBy(F.xxhash64("doc_id"), "text").limit(SAMPLE).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [serialize(ids) for ids in word_tokenizer(path).encode(texts)]).as_bytes()
    except zstandard.ZstdError:
        return b""


def pack_shard(doc_ids: list[int | None], ids: list[np.ndarray], dictionary: bytes) -> bytes:
    """One shard's bytes: header, index, frames. A null document id is stored as the smallest integer."""
    compressor = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    frames = [compressor.compress(serialize(i)) for i in ids]
    index = np.empty((len(ids), 3), "<i8")
    index[:, 0] = [np.iinfo(np.int64).min if d is None else d for d in doc_ids]
    index[:, 1] = [len(i) for i in ids]
    index[:, 2] = np.cumsum([0, *map(len, frames)])[:-1]
    return HEADER.pack(MAGIC, hashlib.sha256(dictionary).digest(), len(ids)) + index.tobytes() + b"".join(frames)


class Shard:
    """Reads single documents of a shard by their place in its index."""

    def __init__(self, data: bytes, dictionary: bytes):
        magic, digest, count = HEADER.unpack_from(data)
        if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError("not a token shard, or written with another dictionary")
        self.index = np.frombuffer(data, "<i8", 3 * count, HEADER.size).reshape(count, 3)
        self.frames = memoryview(data)[HEADER.size + self.index.nbytes :]
        self._decompress = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary) if dictionary else None).decompress

    def document(self, k: int) -> np.ndarray:
        end = self.index[k + 1, 2] if k + 1 < len(self.index) else len(self.frames)
        return deserialize(self._decompress(self.frames[self.index[k, 2] : end]))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> bytes:
    """Writes the shards of all documents to a new ``folder`` and returns the dictionary.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have the end id alone. Files are in ascending ``doc_id`` order,
    null first: by part, then by shard.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = start = 0
        for whole in batches:
            for at in range(0, len(whole), SHARD_DOCS):
                batch = whole.slice(at, SHARD_DOCS)
                ids = word_tokenizer(tokenizer_path).encode([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()])
                data = pack_shard(batch.column("doc_id").to_pylist(), ids, shared.value)
                tokens = sum(map(len, ids))
                yield pa.RecordBatch.from_pydict({"shard": [number], "start": [start], "tokens": [tokens], "data": pa.array([data], pa.binary())})
                number, start = number + 1, start + tokens

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(run, "shard long, start long, tokens long, data binary")
    shards.withColumn("part", F.spark_partition_id()).write.parquet(folder)
    return dictionary


def read_token_files(spark: SparkSession, folder: str, dictionary: bytes) -> DataFrame:
    """What the files hold per document: ``doc_id, start, n_tokens, ids_crc32``."""
    shared = spark.sparkContext.broadcast(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, data in zip(*(batch.column(c).to_pylist() for c in ("part", "start", "data")), strict=True):
                shard = Shard(data, shared.value)
                counts = shard.index[:, 1]
                sums = [zlib.crc32(shard.document(k)) for k in range(len(counts))]
                ids = pa.array(shard.index[:, 0], pa.int64(), mask=shard.index[:, 0] == np.iinfo(np.int64).min)
                yield pa.RecordBatch.from_pydict({"part": pa.array([part] * len(sums), pa.int32()), "doc_id": ids, "start": start + np.cumsum(counts) - counts, "n_tokens": counts, "ids_crc32": pa.array(sums, pa.int64())})

    shards = spark.read.parquet(folder)
    # one row per part of the files, not per document
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    rows = shards.select("part", "start", "data").mapInArrow(run, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(parts, "part").select("doc_id", (F.col("before") + F.col("start")).cast(LongType()).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents of a data folder as token files in the store and reads them back."""
    folder = f"{store_root(spark)}/token_files/{uuid.uuid4().hex}"
    dictionary = write_token_files(read_corpus_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), folder)
    return read_token_files(spark, folder, dictionary)
