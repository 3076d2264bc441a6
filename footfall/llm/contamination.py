"""Benchmark passages in documents, found by a set join on rare word shingles.

A benchmark item is cut into windows of a few words; a document that holds a
window holds all of its shingles. So it is enough to join documents and windows on
one shingle of each window, and the rarest one gives the fewest pairs. Its place in
both leaves one possible start, which has to lie within the document and is
compared word by word.

Documents are read once. A table of bits, of the same size at any number of items,
lets hardly any other shingle of a document through, and each that passes brings
the words around it for the comparison. Everything here is made of Spark's own
functions, without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus_table
from footfall.session import cut_lineage

#: What separates words once ASCII letters are lower-cased: all other ASCII characters but digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a shingle; a shorter window is a shingle itself.
SHINGLE = 4
#: Bits that tell which shingles the items have: 2 ** 20, in longs.
LONGS = 1 << 14


def words_of(text: str) -> Column:
    """The lower-cased words of a text; none if it is null."""
    words = F.array_remove(F.split(F.translate(F.col(text).cast("string"), UPPER, UPPER.lower()), SEPARATORS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _shingle(words: str, size: int = SHINGLE) -> str:
    """SQL for the hash of ``size`` words from ``i`` on; words beyond the last one don't count."""
    return f"xxhash64({', '.join(f'get({words}, i + {k})' for k in range(size))})"


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """The different windows of all items: ``window_id, window, items, shingles``.

    A window has ``length`` consecutive words, or all words of a shorter item.
    """
    words = items.select("item_id", words_of("text").alias("words")).where("size(words) > 0")
    places = words.withColumn("at", F.explode(F.expr(f"sequence(1, greatest(size(words) - {length - 1}, 1))")))
    windows = places.groupBy(F.expr(f"slice(words, at, {length})").alias("window")).agg(F.collect_set("item_id").alias("items"))
    shingles = F.expr(f"transform(sequence(0, greatest(size(window) - {SHINGLE}, 0)), i -> {_shingle('window')})")
    return cut_lineage(windows.select(F.monotonically_increasing_id().alias("window_id"), "window", "items", shingles.alias("shingles")))


def shingle_bits(windows: DataFrame) -> Column:
    """An array of longs with a bit set for every shingle of the windows."""
    places = windows.select(F.explode("shingles").alias("shingle")).select(F.pmod("shingle", F.lit(64 * LONGS)).alias("place"))
    bits = places.groupBy(F.expr("cast(place div 64 as int)").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    found = {row["at"]: row["bits"] for row in bits.collect()}
    return F.split(F.lit(",".join(str(found.get(k, 0)) for k in range(LONGS))), ",").cast("array<long>")


def marked_documents(docs: DataFrame, bits: Column, sizes: list[int], length: int) -> DataFrame:
    """Every document with the shingles that the items may have: ``row, doc_id, n_words, found``.

    ``found`` lists ``pos, token, near``: a shingle's first word, its hash, and the words of any window around it.
    """
    before = length - SHINGLE

    def passing(size: int) -> Column:
        # a name for each intermediate result, so that it is computed once for a text and not for each of its words
        hashes = f"transform(v, (x, i) -> {_shingle('v', size)})"
        marked = "filter(sequence(0, size(v) - 1), i -> getbit(get(bits, cast(pmod(get(t, i), {m}) div 64 as int)), cast(pmod(get(t, i), {m}) % 64 as int)) = 1)".format(m=64 * LONGS)
        near = f"slice(v, greatest(i - {before}, 0) + 1, {before + length})"
        rows = f"transform({marked}, i -> struct(i as pos, get(t, i) as token, {near} as near))"
        return f"if(size(v) = 0, array(), flatten(transform(array({hashes}), t -> {rows})))"

    kind = "array<struct<pos: int, token: bigint, near: array<string>>>"
    each = ", ".join(f"cast({passing(size)} as {kind})" for size in sizes) or f"cast(array() as {kind})"
    found = f"flatten(transform(array(words), v -> concat({each})))"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id"), words_of("text").alias("words"), bits.alias("bits"))
    return cut_lineage(rows.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.expr(found).alias("found")))


def find_passages(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """The benchmark passages of every document: ``doc_id, n_words, spans, items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. ``spans`` lists ``start, end`` of each place, in
    words, that equals a window of ``length`` words of an item, or all words of a
    shorter item. ``items`` has the ids of these items, each once. Null, empty
    and wordless texts have no words and match nothing. An item without id is
    found but not listed. Items may share ids and texts. Every document gives one
    row, even if its id is null or repeated.
    """
    if length < SHINGLE:
        raise ValueError(f"windows need {SHINGLE} words or more")
    windows = item_windows(items, length)
    sizes = [row[0] for row in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()]
    texts = marked_documents(docs, shingle_bits(windows), sorted(sizes), length)
    posted = texts.select("row", "n_words", F.explode("found").alias("at")).select("row", "n_words", "at.*")

    frequency = posted.groupBy("token").agg(F.count("*").alias("places"))
    shingles = windows.select("window_id", F.posexplode("shingles").alias("offset", "token")).join(frequency, "token", "left")
    rarest = shingles.groupBy("window_id").agg(F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "token", "offset")).alias("first"))
    # a shingle that no document has rules its window out
    prefixes = windows.join(rarest.where("first.places > 0"), "window_id").select("first.token", "first.offset", "window", "items")

    fits = "pos >= offset and pos - offset + size(window) <= n_words"
    equal = f"slice(near, least(pos, {length - SHINGLE}) - offset + 1, size(window)) = window"
    places = posted.join(prefixes, "token").where(fits).where(equal)
    span = F.expr("struct(pos - offset as start, pos - offset + size(window) as end)")
    passages = places.groupBy("row").agg(F.array_sort(F.collect_set(span)).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    return texts.select("row", "doc_id", "n_words").join(passages, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")).alias("spans"),
        F.coalesce("items", F.array().cast(dict(windows.dtypes)["items"])).alias("items"),
    )


def covered_words(spans: str) -> Column:
    """How many words lie in any of the spans, which are sorted."""
    more = "greatest(0, s.end - greatest(a.reach, s.start))"
    return F.expr(f"aggregate({spans}, struct(0 as reach, 0L as n), (a, s) -> struct(greatest(a.reach, s.end) as reach, a.n + {more} as n), a -> a.n)")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of the benchmark in each document of a data folder, windows having ten words."""
    found = find_passages(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
    named = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    rows = found.select("doc_id", "n_words", covered_words("spans").alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(named, 256).alias("items_sha256"))
    return rows.withColumn("contaminated", F.col("n_hit") > 0)
