"""Byte-level BPE encoding and decoding with a file of token ranks.

A split pattern cuts a text into pieces. The pieces that a batch of documents
brings anew are encoded together in DuckDB: a recursive query holds one row per
piece and token position, joins neighbouring tokens to the table of merges, and
contracts each piece's leftmost pair of the lowest rank until none is left.
Very long pieces are encoded as overlapping windows, which are joined where two
windows hold the same token.
Decoding joins token rows to the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import functools
import gc
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus_table
from footfall.llm.vocab import PieceTable, Ragged

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of pieces per recursive query, and documents whose pieces are looked up together.
SLICE, DOCS = 200_000, 1_000
#: Bytes from which on a piece is encoded as windows of this width.
WINDOW = 128
ADJOINING, LONE_SPACE = re.compile(r"\s\s"), re.compile(r"(?<=\S) (?=\S)")

#: ``pos`` is ordered over all pieces: a piece's number, then the place in it. ``best`` is a rank, then the place of its pair.
MERGE_SQL = """
WITH RECURSIVE state(piece, pos, token, open) AS (
  SELECT piece, piece::BIGINT * 4294967296 + place, token, true FROM letters
  UNION ALL
  (WITH pairs AS MATERIALIZED (
     SELECT piece, pos, token, before, merged::BIGINT * 4294967296 + pos % 4294967296 AS rank
     FROM (
       SELECT piece, pos, token, lead(token) OVER along AS after, lag(pos) OVER along AS before, lead(piece) OVER along AS same
       FROM state WHERE open WINDOW along AS (ORDER BY pos)
     ) LEFT JOIN merges ON token = first AND after = second AND piece = same),
   lowest AS (SELECT piece, min(rank) AS best FROM pairs GROUP BY piece)
   SELECT piece, pos, CASE WHEN rank = best THEN (best // 4294967296)::INT ELSE token END, best IS NOT NULL
   FROM pairs JOIN lowest USING (piece)
   WHERE best IS NULL OR before IS NULL OR before <> piece::BIGINT * 4294967296 + best % 4294967296)
)
SELECT piece, token FROM state WHERE NOT open ORDER BY pos
"""

DECODE_SQL = """
SELECT string_agg(hex, '' ORDER BY pos) AS hex FROM tokens JOIN vocabulary USING (token) GROUP BY piece ORDER BY piece
"""


class Codec:
    """Encodes and decodes by one rank file; ``codec(path)`` keeps one per process."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        splits = [(self.ranks.get(t[:k]), self.ranks.get(t[k:]), rank) for t, rank in self.ranks.items() for k in range(1, len(t))]
        merges = np.array([s for s in splits if None not in s[:2]], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self._table("merges", first=merges[:, 0], second=merges[:, 1], merged=merges[:, 2])
        self._table("vocabulary", token=np.array(list(self.ranks.values()), np.int32), hex=[t.hex() for t in self.ranks])
        self.spaced = np.zeros(max(self.ranks.values()) + 1, bool)
        self.spaced[[rank for token, rank in self.ranks.items() if token[:1] == b" "]] = True
        self.lengths = np.zeros(len(self.spaced), np.int64)
        self.lengths[list(self.ranks.values())] = [len(token) for token in self.ranks]
        self.pattern = regex.compile(PATTERN)
        self.pieces = PieceTable(self._encode_pieces, np.int32)
        self.chunks = PieceTable(self._encode_chunks, np.int32)
        self.runs = PieceTable(self._decode_runs, np.uint8)

    def _table(self, name: str, **columns: object) -> None:
        rows = pa.table(columns)
        self.db.register("rows", rows)
        self.db.execute(f"CREATE TABLE {name} AS FROM rows")
        self.db.unregister("rows")

    def _encode_pieces(self, pieces: list[str]) -> Ragged:
        data = [piece.encode() for piece in pieces]
        long = [k for k, piece in enumerate(data) if len(piece) > WINDOW]
        if not long:
            return self._contract(data)
        encoded = dict(zip(long, self._encode_long([data[k] for k in long]), strict=True))
        tokens, counts = self._contract([b"" if k in encoded else piece for k, piece in enumerate(data)])
        runs = _runs(tokens, counts)
        for k, run in encoded.items():
            runs[k] = run
        return np.concatenate(runs), np.array([len(run) for run in runs])

    def _contract(self, pieces: list[bytes]) -> Ragged:
        tokens, counts = [], []
        lengths = np.array([len(piece) for piece in pieces])
        slices = np.flatnonzero(np.diff(np.cumsum(lengths) // SLICE)) + 1
        for start, end in pairwise([0, *slices.tolist(), len(pieces)]):
            size = lengths[start:end]
            numbers = np.repeat(np.arange(end - start, dtype=np.int32), size)
            places = np.arange(len(numbers)) - np.repeat(np.cumsum(size) - size, size)
            letters = self.letters[np.frombuffer(b"".join(pieces[start:end]), np.uint8)]
            self.db.register("letters", pa.table({"piece": numbers, "place": places, "token": letters}))
            rows = self.db.execute(MERGE_SQL).fetchnumpy()
            tokens.append(rows["token"])
            counts.append(np.bincount(rows["piece"], minlength=end - start))
        return np.concatenate(tokens), np.concatenate(counts)

    def _encode_long(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of long pieces, in time that grows with their length.

        Tokens are the encoding of a piece exactly if each two neighbours are
        the encoding of their own bytes. So two windows can be joined at any
        token that both hold in the same place. Pieces with windows that share
        none are tried again with windows twice as wide.
        """
        encoded: dict[int, np.ndarray] = {}
        step = WINDOW // 2
        while left := [k for k in range(len(pieces)) if k not in encoded]:
            starts = [range(0, max(len(pieces[k]) - step, 1), step) for k in left]
            windows = [pieces[k][at : at + 2 * step] for k, places in zip(left, starts, strict=True) for at in places]
            different = list(dict.fromkeys(windows))
            runs = dict(zip(different, _runs(*self._contract(different)), strict=True))
            ordered = iter(windows)
            for k, places in zip(left, starts, strict=True):
                joined = self._join([runs[next(ordered)] for _ in places], step)
                if joined is not None:
                    encoded[k] = joined
            step *= 2
        return [encoded[k] for k in range(len(pieces))]

    def _join(self, windows: list[np.ndarray], step: int) -> np.ndarray | None:
        """The tokens of windows that begin every ``step`` bytes; None if two neighbours share no token."""
        joined, begin = [], 0
        window, places = windows[0], self._places(windows[0], 0)
        for number, following in enumerate(windows[1:], 1):
            next_places = self._places(following, number * step)
            shared, here, there = np.intersect1d(places, next_places, assume_unique=True, return_indices=True)
            if not len(shared):
                return None
            joined.append(window[begin : here[0] + 1])
            window, places, begin = following, next_places, there[0] + 1
        return np.concatenate([*joined, window[begin:]])

    def _places(self, tokens: np.ndarray, start: int) -> np.ndarray:
        """One number for each token and the byte at which it ends."""
        return (start + np.cumsum(self.lengths[tokens])) * len(self.lengths) + tokens

    def _encode_chunks(self, chunks: list[str | tuple[str]]) -> Ragged:
        return self.pieces.join([self.pattern.findall(c[0] if isinstance(c, tuple) else " " + c) for c in chunks])

    def encode(self, texts: list[str]) -> Ragged:
        """Token ids of the texts."""
        return self.chunks.join([chunks(text) for text in texts])

    def _decode_runs(self, runs: list[bytes]) -> Ragged:
        lengths = np.array([len(run) // 4 for run in runs])
        tokens = pa.table({"piece": np.repeat(np.arange(len(runs), dtype=np.int32), lengths), "pos": np.arange(lengths.sum()), "token": np.frombuffer(b"".join(runs), np.int32)})
        self.db.register("tokens", tokens)
        decoded = [bytes.fromhex(text) for (text,) in self.db.execute(DECODE_SQL).fetchall()]
        return np.frombuffer(b"".join(decoded), np.uint8), np.array([len(text) for text in decoded])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> Ragged:
        """The bytes that each text's token ids stand for; runs of tokens up to the next space are decoded once."""
        data, runs, end = ids.tobytes(), [], 0
        spaces = np.flatnonzero(self.spaced[ids])
        for count in counts.tolist():
            start, end = end, end + count
            inner = spaces[np.searchsorted(spaces, start + 1) : np.searchsorted(spaces, end)]
            cuts = [4 * start, *(4 * inner).tolist(), 4 * end] if count else []
            runs.append([data[a:b] for a, b in pairwise(cuts)])
        return self.runs.join(runs)


def _runs(tokens: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    return np.split(tokens, np.cumsum(counts)[:-1])


def chunks(text: str) -> list[str | tuple[str]]:
    """Cuts a text at single spaces, where the split pattern always begins a new piece.

    A space with no other white space beside it belongs to the piece that
    follows. Such parts come without it; a tuple holds a part that has none.
    Where white space adjoins, the text stays whole.
    """
    if not ADJOINING.search(text):
        first, *rest = text.split(" ")
        return [(first,), *rest]
    parts, start = [], 0
    for space in LONE_SPACE.finditer(text):
        parts.append((text[start : space.start()],))
        start = space.start()
    return [*parts, (text[start:],)]


@functools.cache
def codec(path: str) -> Codec:
    return Codec(path)


def ranks_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), DOCS):
            yield batch.slice(at, DOCS)


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every text: ``doc_id, ids``.

    ``path`` names the rank file, present on every machine. ``docs`` has
    ``doc_id`` and ``text``; other columns are ignored. Null and empty texts
    have no ids. Strings of special tokens in a text are ordinary text. A worker
    process gives the tables' memory back after each partition, as it may go on
    with other work.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in _parts(batches):
                ids, counts = codec(path).encode([text or "" for text in batch.column("text").to_pylist()])
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(_offsets(counts), ids)})
        finally:
            codec.cache_clear()
            gc.collect()
            pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """The bytes of every row's ``ids``: ``doc_id, ids, decoded``; null ids stand for no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            column = batch.column("ids")
            counts = column.value_lengths().fill_null(0).to_numpy()
            decoded, lengths = codec(path).decode(column.flatten().to_numpy(), counts)
            texts = pa.Array.from_buffers(pa.binary(), len(batch), [None, _offsets(lengths).buffers()[1], pa.py_buffer(decoded)])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": column, "decoded": texts})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Digests of every text's ids and of what they decode to: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    Both directions run in one pass, so ids never leave the worker process.
    """

    def digests(data: np.ndarray, counts: np.ndarray) -> list[str]:
        ends = np.cumsum(counts).tolist()
        return [hashlib.sha256(data[a:b]).hexdigest() for a, b in pairwise([0, *ends])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            ids, counts = codec(path).encode([text or "" for text in batch.column("text").to_pylist()])
            ends = np.cumsum(counts).tolist()
            decimal = [hashlib.sha256(" ".join(map(str, ids[a:b].tolist())).encode()).hexdigest() for a, b in pairwise([0, *ends])]
            decoded = digests(*codec(path).decode(ids, counts))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_tokens": counts, "ids_sha256": decimal, "decoded_sha256": decoded})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes all documents of a data folder."""
    return round_trip(read_corpus_table(spark, data_dir, "documents"), ranks_path())
