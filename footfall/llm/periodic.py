"""Passages that repeat themselves over and over: runs of words with a small period.

A run is a stretch of words in which words one period apart are equal, at least
four periods long, and as long as it can be. Comparing a text with itself at every
distance would take the square of its length. Instead, a synchronising set picks
positions by hashes of the words that follow them, at scales of 4, 8, 16 ... words.
The choice depends on the words alone, so the periods of a run get the same
positions, and two neighbouring ones with equal words after them are one period
apart. Every run with a period from one scale to the next has such a pair.

Regions with a period of a few words would fill the sets with positions. They are
found first, by comparison at these few distances, and left out of the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import mix, word_bounds, word_hashes

#: Periods that are found by comparing each word with the one so far ahead.
SMALL = 5
#: Periods that a run has at least; the scales rely on four.
EXPONENT = 4
#: Bytes of text that are worked on at once, except for a single longer text.
SLICE = 4 << 20

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of true values starts and ends."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], equal.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _synchronising_set(keys: np.ndarray, scale: int, left_out: np.ndarray) -> np.ndarray:
    """Positions whose key, or the key ``scale`` further, is the least of all between the two.

    ``keys`` has a hash of the ``scale`` words from each position on.
    """
    keys = np.where(left_out, _NONE, keys)
    least, width = keys, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero(((least == keys[:-scale]) | (least == keys[scale:])) & (least != _NONE))


def find_runs(words: np.ndarray, counts: np.ndarray, least_words: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of several texts: the text's number, first word, words and period of each, in this order.

    ``words`` holds the hashes of all texts' words and ``counts`` the number of
    words of each text. A run has its smallest period.
    """
    ends = np.cumsum(counts + 1)
    begins = ends - counts - 1
    # a value of its own after each text keeps runs within it
    line = np.empty(len(words) + len(counts), np.uint64)
    apart = np.zeros(len(line), bool)
    apart[ends - 1] = True
    line[~apart], line[apart] = words, mix(np.arange(len(counts), dtype=np.uint64) ^ np.uint64(0xC2B2AE3D27D4EB4F))

    found, regions = [], {}
    for period in range(1, min(SMALL, len(line) - 1) + 1):
        low, high = _stretches(line[period:] == line[:-period])
        regions[period] = (low, high)
        found.append((low, high - low + period, np.full(len(low), period)))

    proposed, scale = [], 4
    place, keys = np.arange(len(line)), line
    for width in (1, 2):
        keys = mix(keys[:-width] * _MULTIPLY + keys[width:]) if len(keys) > width else keys[:0]
    place = place[: len(keys)]
    while True:
        # only texts that can hold a run with a period of this scale
        long_enough = np.repeat(counts >= EXPONENT * max(scale, SMALL + 1), counts + 1)
        kept = long_enough[place]
        place, keys = place[kept], keys[kept]
        if len(keys) <= 2 * scale:
            break
        periodic = np.zeros(len(line) + 1, np.int64)
        for period in range(1, min(SMALL, scale // 3) + 1):
            low, high = regions[period]
            inside = high - low >= scale - period
            np.add.at(periodic, low[inside], 1)
            np.add.at(periodic, high[inside] - (scale - period) + 1, -1)
        chosen = _synchronising_set(keys, scale, np.cumsum(periodic)[place] > 0)
        longer = mix(keys[:-scale] * _MULTIPLY + keys[scale:])
        context = longer[chosen]
        order = np.argsort(context, kind="stable")
        one, other = chosen[order[:-1]], chosen[order[1:]]
        distance = place[other] - place[one]
        pair = (context[order[:-1]] == context[order[1:]]) & (distance >= max(scale, SMALL + 1)) & (distance < 2 * scale)
        texts = np.searchsorted(ends, place[one[pair]], side="right")
        proposed.append(np.unique(np.column_stack((texts, distance[pair])), axis=0))
        place, keys, scale = place[: len(longer)], longer, 2 * scale

    for text, period in np.concatenate(proposed) if proposed else ():
        own = line[begins[text] : ends[text] - 1]
        low, high = _stretches(own[period:] == own[:-period])
        found.append((low + begins[text], high - low + period, np.full(len(low), period)))

    if not found:
        return (np.zeros(0, np.int64),) * 4
    start, length, period = (np.concatenate(part) for part in zip(*found, strict=True))
    whole = length >= np.maximum(least_words, EXPONENT * period)
    start, length, period = start[whole], length[whole], period[whole]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # a multiple of the smallest period covers the same words
    first = np.concatenate(([True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])))[: len(start)]
    start, length, period = start[first], length[first], period[first]
    text = np.searchsorted(ends, start, side="right")
    order = np.lexsort((period, start, text))
    return text[order], (start - begins[text])[order], length[order], period[order]


def _slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > SLICE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _collapsed(text: bytes, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> bytes:
    """The words of a text without those that repeat a run's first period, joined by one space."""
    words = text.split()
    if len(starts):
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, starts + periods, 1)
        np.add.at(covered, starts + lengths, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least_words: int = 6) -> DataFrame:
    """The periodic runs of every text and the text without their repetitions: ``doc_id, n_words, runs, collapsed``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space. ``runs`` lists ``start, length, period`` in
    words, by start and then period: all runs of ``least_words`` words or more
    that hold their smallest period at least four times. ``collapsed`` keeps a
    run's first period, and joins the words by one space. Null, empty and blank
    texts have no words and no runs, and collapse to empty text. Every row gives
    one row, whatever its id.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _slices([text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]):
                joined = b" ".join(texts)
                starts, ends = word_bounds(joined)
                lengths = np.fromiter(map(len, texts), np.int64, len(texts))
                counts = np.diff(np.searchsorted(starts, np.cumsum(lengths + 1)), prepend=0)
                text, first, length, period = find_runs(word_hashes(joined, starts, ends), counts, least_words)
                offsets = np.searchsorted(text, np.arange(len(texts) + 1))
                parts = [(first[a:b], length[a:b], period[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                collapsed = [_collapsed(t, *part) for t, part in zip(texts, parts, strict=True)]
                runs = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.StructArray.from_arrays([first, length, period], fields=list(RUNS.value_type)))
                columns = [batch.column("doc_id").slice(done, len(texts)), pa.array(counts, pa.int64()), runs, pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])
                done += len(texts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(find, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per text its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of runs of the same length, the first counts, then the one with the smaller period.
    """

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))

    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    rows = found.withColumn("top", longest)
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
