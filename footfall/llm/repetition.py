"""Quality rules on repetition: how much of a text lies in repeated word n-grams and lines.

Every text is hashed once per word; runs of words are hashed from that for
several lengths, and the characters of all words inside later copies of a run
count. Limits per length are the widely used ones for web text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus_table
from footfall.llm.words import run_hashes, word_bounds, word_hashes

#: Largest share of a text's word characters in later copies of runs of so many words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.2
#: Characters that decorate junk text.
SYMBOLS = b"#*$%&|<>"
#: Words of the windows that n_repeat_words counts, the fewest words of a text and its largest percentage of such words.
WINDOW, LEAST_WORDS, MOST_REPEATED_PCT = 8, 20, 30

SCHEMA = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, dup_line_share double, dup_run_shares array<double>"


def repeated_words(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a run of ``length`` words that occurs at least twice, and which in a later copy of one."""
    runs = run_hashes(hashes, length)
    ordered = np.sort(runs)
    at = np.flatnonzero(np.isin(runs, ordered[1:][ordered[1:] == ordered[:-1]]))
    first = np.unique(runs[at], return_index=True)[1]

    def covered(starts: np.ndarray) -> np.ndarray:
        steps = np.zeros(len(hashes) + 1, np.int64)
        steps[starts] += 1
        steps[starts + length] -= 1
        return np.cumsum(steps[:-1]) > 0

    return covered(at), covered(np.delete(at, first))


def measure(text: bytes) -> tuple:
    """The measures of one text, in the order of SCHEMA without doc_id."""
    starts, ends = word_bounds(text)
    n = len(starts)
    if not n:
        return 0, 0, len(text) - len(text.translate(None, SYMBOLS)), 0, 0, 0.0, [0.0] * len(RUN_LIMITS)
    points = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    chars = points[ends] - points[starts]
    total = int(chars.sum())
    hashes = word_hashes(text, starts, ends)

    seen: set[bytes] = set()
    dup_lines = dup_line_chars = 0
    for line in text.split(b"\n"):
        if line in seen:
            dup_lines += 1
            dup_line_chars += len(b"".join(line.split()).decode("utf-8", "replace"))
        elif line.strip():
            seen.add(line)

    shares, repeats = [], 0
    for length in RUN_LIMITS:
        # a longer run can only occur twice if a shorter one does
        if shares and not shares[-1]:
            shares.append(0.0)
            continue
        every, later = repeated_words(hashes, length)
        shares.append(float(chars[later].sum()) / total)
        if length == WINDOW:
            repeats = int(every.sum())
    return n, total, len(text) - len(text.translate(None, SYMBOLS)), dup_lines, repeats, dup_line_chars / total, shares


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Repetition measures and verdict per document; ``docs`` has ``doc_id`` and ``text``, other columns are ignored.

    ``base_failed`` marks texts of under 20 words, or with over 30 % of their
    words in 8-word windows that occur twice or more. ``kept`` is false for
    those and for texts beyond a limit on repeated runs or lines. A null, empty
    or blank text has no words and isn't kept. Repeated rows each get a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text or b"") for text in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            types = [pa.int64()] * 5 + [pa.float64(), pa.list_(pa.float64())]
            names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_share", "dup_run_shares"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], ["doc_id", *names])

    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PCT * F.col("n_words"))
    within = [F.col("dup_run_shares")[k] <= limit for k, limit in enumerate(RUN_LIMITS.values())]
    kept = ~failed & (F.col("dup_line_share") <= LINE_LIMIT)
    for rule in within:
        kept &= rule
    return measured.withColumn("base_failed", failed).withColumn("kept", kept)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition rules over all documents of a data folder."""
    return repetition_rules(read_corpus_table(spark, data_dir, "documents"))
