"""Groups of near-duplicate documents by an exact Jaccard join on word shingles.

Tokens are hashes of word shingles. Two sets that are similar enough share one
of their first few tokens under *any* fixed order of all tokens, so a pair is a
candidate only if it does so under several different orders. Every order puts
tokens of common passages last, which keeps the groups of sets that share a
token small; a fixed-size table of counters over all documents tells how common
a token is.

Documents with equal sets are one node. Within a group that shares a token,
nodes are first compared with a few leading ones, and where this leaves different
components, with a few others; only nodes that are still in different
components are then compared pair by pair. So a group of thousands of near copies doesn't take
all its pairs, and no link between components is lost.

Every set also has a bitmap in which each of its tokens flips one bit. Two
bitmaps differ in no more bits than their sets differ in tokens, which rules out
most pairs of a large group before their texts are fetched. A large set has a
second, larger bitmap, about as many bits as tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.tables import read_corpus_table
from footfall.llm.words import mix, shingle_set
from footfall.session import cut_lineage, shuffle_cleanup

#: The counters of token frequencies: 2 ** COUNTER_BITS of them at any data size, summed in PARTS parts.
COUNTER_BITS = 22
PARTS = 16
#: Orders besides the first, each with its own seed.
OTHER_ORDERS = (0x51ED2701, 0xA3B19535)
OTHERS = [f"other{k}" for k in range(len(OTHER_ORDERS))]
#: Leading nodes of a large group, as many different ones over all the tokens that it shares: at first, and where components remain.
LEADERS, MORE_LEADERS = 4, 16
#: So many times more leading nodes are drawn, all at once, and only if nodes that share a token make more than so many pairs each.
MORE_DRAWS, FEW_PAIRS = 3, 20
#: Hashes of ids are looked up in 2 ** ID_BITS bits at any data size, summed in parts of ID_PART bits.
ID_BITS, ID_PART = 25, 1 << 15
#: Sets that a task keeps while it compares pairs, as leading nodes are in many of them.
KEPT_SETS = 16
#: Tokens just before a shared one that tell whether two nodes have met already.
BEFORE = 8
#: Columns of 64 bits that hold a set's bitmap.
BITS = [f"bits{k}" for k in range(8)]
#: SQL for the bits in which the larger bitmaps of two sets differ; the longer one is folded in half.
DIFFERING_MORE = """aggregate(zip_with(
    if(size(x_more) > size(y_more), transform(slice(x_more, 1, size(y_more)), (v, i) -> v ^ get(x_more, i + size(y_more))), x_more),
    if(size(y_more) > size(x_more), transform(slice(y_more, 1, size(x_more)), (v, i) -> v ^ get(y_more, i + size(x_more))), y_more),
    (v, w) -> bit_count(v ^ w)), 0, (total, bits) -> total + bits)"""


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def hash_counters(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How often hashes occur over all rows, by their leading bits: the bit length of each of a fixed number of counters.

    Each array that ``hashes`` yields for a batch holds distinct values.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for values in hashes(batch):
                # two values of an array that share a counter may count once, which harms neither an order nor a filter
                counters[values >> np.uint64(64 - COUNTER_BITS)] += 1
        packed = [zstandard.compress(part.tobytes(), 1) for part in np.split(counters, PARTS)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "counters": pa.array(packed, pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counters = np.frombuffer(zstandard.decompress(packed), np.uint32)
                sums[part] = sums.get(part, 0) + counters.astype(np.uint64)
        for part, total in sums.items():
            lengths = np.ceil(np.log2(total + 1.0)).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counters": pa.array([lengths.tobytes()], pa.binary())})

    schema = "part int, counters binary"
    with shuffle_cleanup(rows.sparkSession):
        # every task sends its counters, so small partitions are counted together
        tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
        parts = rows.coalesce(tasks).mapInArrow(count, schema).repartition(PARTS, "part").mapInArrow(add, schema)
        found = {row.part: np.frombuffer(row.counters, np.uint8) for row in parts.collect()}
    empty = np.zeros((1 << COUNTER_BITS) // PARTS, np.uint8)
    return np.concatenate([found.get(part, empty) for part in range(PARTS)])


def _prefix(tokens: np.ndarray, common: np.ndarray, seed: int, size: int) -> np.ndarray:
    """The first ``size`` tokens in the order of ``seed``, rare ones first."""
    shuffled = mix(tokens ^ np.uint64(seed)) if seed else tokens
    order = (common[tokens >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64) << np.uint64(56)) | (shuffled >> np.uint64(8))
    return tokens[np.argpartition(order, size - 1)[:size]]


def _prefix_size(n: int, threshold_pct: int) -> int:
    """First tokens of which two similar sets share one, for a set of ``n``."""
    return n - (threshold_pct * n + 99) // 100 + 1


def _bitmap(tokens: np.ndarray, bits: int) -> np.ndarray:
    """A bit for each place that an odd number of tokens falls on, in longs."""
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_sets(docs: DataFrame, common: Broadcast, threshold_pct: int, shingle_words: int) -> DataFrame:
    """Per document its set's size, digest, first tokens and bitmaps: ``doc_id, n_shingles, set_key, tokens, more, bits0`` to ``bits7``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, shingle_words) for text in _texts(batch)]
            keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            firsts = [_prefix(s, common.value, 0, _prefix_size(len(s), threshold_pct)).view(np.int64) if len(s) else None for s in sets]
            bitmaps = np.array([_bitmap(s, 64 * len(BITS)) for s in sets], np.int64).reshape(-1, len(BITS))
            more = [_bitmap(s, 1 << len(s).bit_length()) if len(s) > 32 * len(BITS) else None for s in sets]
            columns = {"doc_id": batch.column("doc_id"), "n_shingles": pa.array(map(len, sets), pa.int64()), "set_key": pa.array(keys, pa.binary()), "tokens": pa.array(firsts, pa.list_(pa.int64())), "more": pa.array(more, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(columns | dict(zip(BITS, map(pa.array, bitmaps.T.copy()), strict=True)))

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_key binary, tokens array<long>, more array<long>" + "".join(f", {c} long" for c in BITS))


def texts_of(docs: DataFrame, ids: DataFrame, common: Broadcast, threshold_pct: int, shingle_words: int) -> DataFrame:
    """The documents whose ``id`` is in ``ids``, with their sets' first tokens under the other orders: ``id, text, other0, other1``.

    Ids are looked up by a hash, so a few other documents may come along, and no
    text is shuffled. The tokens are cut to 32 bits: two that fall together can
    only add a candidate, never lose one.
    """
    place = F.shiftrightunsigned(F.xxhash64("id"), 64 - ID_BITS).alias("place")
    wanted = np.zeros((1 << ID_BITS) // 8, np.uint8)
    with shuffle_cleanup(docs.sparkSession):
        places = ids.select(place).select(F.expr(f"place div {ID_PART}").alias("part"), (F.col("place") % ID_PART).alias("bit"))
        for row in places.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
            wanted[row.part * ID_PART // 8 :][: len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    bits = docs.sparkSession.sparkContext.broadcast(wanted)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((bits.value[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1))
            others: list[list] = [[] for _ in OTHERS]
            for text in _texts(batch):
                tokens = shingle_set(text, shingle_words)
                for seed, prefixes in zip(OTHER_ORDERS, others, strict=True):
                    first = _prefix(tokens, common.value, seed, _prefix_size(len(tokens), threshold_pct)) if len(tokens) else tokens
                    prefixes.append(first.astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("id", "text")} | {c: pa.array(p, pa.list_(pa.int32())) for c, p in zip(OTHERS, others, strict=True)})

    return docs.select(F.col("doc_id").alias("id"), "text").select("id", "text", place).mapInArrow(select, "id long, text string" + "".join(f", {c} array<int>" for c in OTHERS))


def similar_pairs(pairs: DataFrame, texts: DataFrame, threshold_pct: int, shingle_words: int) -> DataFrame:
    """The pairs ``a, b`` of document ids whose shingle sets are similar enough, compared exactly.

    ``texts`` has the ``id`` and ``text`` of every document in a pair.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_sets: dict[int, np.ndarray] = {}

        def tokens(key: int, text: bytes) -> np.ndarray:
            if key not in kept_sets:
                if len(kept_sets) == KEPT_SETS:
                    del kept_sets[next(iter(kept_sets))]
                kept_sets[key] = shingle_set(text, shingle_words)
            return kept_sets[key]

        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("a", "b")), *(batch.column(c).cast(pa.binary()).to_pylist() for c in ("text_a", "text_b")), strict=True)
            kept = []
            for a, b, text_a, text_b in rows:
                x, y = tokens(a, text_a), tokens(b, text_b)
                both = np.sort(np.concatenate((x, y)))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                kept.append(100 * shared >= threshold_pct * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = pairs.select("a", "b").join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, threshold_pct: int = 85, shingle_words: int = 4) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, n_shingles, component_id``.

    ``docs`` has unique integer ``doc_id`` and ``text``; other columns are
    ignored. Two documents are linked if the Jaccard similarity of their sets
    of word shingles is at least ``threshold_pct`` percent; a group is what
    links connect, named by its smallest id. Null, empty and blank texts have
    no shingles and stay alone. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequencies = hash_counters(docs.select("text"), lambda batch: (shingle_set(text, shingle_words) for text in _texts(batch)))
    common = docs.sparkSession.sparkContext.broadcast(frequencies)
    sets = cut_lineage(shingle_sets(docs, common, threshold_pct, shingle_words))
    classes = sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    nodes = sets.where("set_key is not null").groupBy("set_key").agg(F.min(F.struct("doc_id", "tokens")).alias("least")).select(F.col("least.doc_id").alias("node"), "least.tokens")

    together = Window.partitionBy("token")
    lead = F.min(F.struct(F.xxhash64("node", F.pmod("token", F.lit(LEADERS))).alias("draw"), "node")).over(together)
    posted = nodes.select("node", F.explode("tokens").alias("token"))
    posted = posted.withColumn("lead", lead).withColumn("sharers", F.count("*").over(together)).where("sharers > 1")
    posted = cut_lineage(posted.select("token", "node", "sharers", F.col("lead.node").alias("lead")))

    def of(side: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"{side}_n"), *(F.col(c).alias(f"{side}_{c}") for c in ["more", *BITS]))

    differing = " + ".join(f"bit_count(x_{c} ^ y_{c})" for c in BITS)
    few = f"{100 + threshold_pct} * ({{}}) <= {100 - threshold_pct} * (x_n + y_n)"
    may_link = f"100 * least(x_n, y_n) >= {threshold_pct} * greatest(x_n, y_n) and {few.format(differing)}"
    # sets that are similar in size have larger bitmaps of one size, or of which one is twice the other
    may_link += f" and (x_more is null or y_more is null or {few.format(DIFFERING_MORE)})"

    def linked(pairs: DataFrame) -> DataFrame:
        """Of pairs that share a token under the first order, those that do so under every other and are similar enough.

        Only their texts are fetched.
        """
        texts = cut_lineage(texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), common, threshold_pct, shingle_words))
        for side in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in OTHERS)), side)
        sharing = pairs.where(" and ".join(f"arrays_overlap(a_{c}, b_{c})" for c in OTHERS)).select("a", "b")
        return cut_lineage(similar_pairs(sharing, texts, threshold_pct, shingle_words))

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()

    def likely(led: DataFrame) -> DataFrame:
        """Pairs of a ``node`` and its ``lead`` whose sizes and bitmaps let them link."""
        pairs = led.select(F.least("node", "lead").alias("x"), F.greatest("node", "lead").alias("y")).distinct()
        return pairs.join(of("x"), "x").join(of("y"), "y").where(may_link).select(F.col("x").alias("a"), F.col("y").alias("b"))

    first = cut_lineage(likely(posted.where("node != lead")))
    found = connected_components(linked(first))

    def joined(links: DataFrame) -> DataFrame:
        """The components found so far, joined by more links."""
        return connected_components(found.toDF("a", "b").unionByName(links))

    def divided(rows: DataFrame) -> DataFrame:
        """``token, node, component`` where nodes that share a token are in different components."""
        placed = rows.join(found, "node", "left").select("token", "node", F.coalesce("component", "node").alias("component"))
        return placed.withColumn("least", F.min("component").over(together)).withColumn("most", F.max("component").over(together)).where("least < most").select("token", "node", "component")

    # two nodes that share a token have been compared already, as one of them led
    apart, compared = cut_lineage(divided(posted.where("sharers > 2"))), first
    sharing = apart.groupBy("token").count().agg(F.sum("count").alias("nodes"), F.sum(F.expr("count * (count - 1) div 2")).alias("pairs")).first()
    if sharing.nodes and sharing.pairs > FEW_PAIRS * sharing.nodes:
        draws = [F.struct(F.xxhash64(F.lit(k), "node", F.pmod("token", F.lit(MORE_LEADERS))).alias("draw"), "node", "component") for k in range(1, MORE_DRAWS + 1)]
        led = apart.select("node", "component", F.array(*(F.min(drawn).over(together) for drawn in draws)).alias("leads"))
        led = led.select("node", "component", F.explode("leads").alias("lead")).where("component != lead.component").select("node", F.col("lead.node").alias("lead"))
        more = cut_lineage(likely(led).join(compared, ["a", "b"], "left_anti"))
        added, compared = linked(more), compared.unionByName(more)
        if not added.isEmpty():
            found = joined(added)
            apart = cut_lineage(divided(apart.select("token", "node")))

    # a pair meets at its first shared token and, at most, at those that follow a gap of BEFORE others
    before = F.collect_list("token").over(Window.partitionBy("x").orderBy("token").rowsBetween(-BEFORE, -1))
    apart = apart.select("token", F.col("node").alias("x"), "component").join(of("x"), "x").withColumn("x_before", before)
    apart = cut_lineage(apart)
    other = apart.select("token", F.col("x").alias("y"), F.col("component").alias("other"), *(F.col(f"x_{c}").alias(f"y_{c}") for c in ["n", "more", *BITS, "before"]))
    once = "not arrays_overlap(x_before, y_before)"
    crossing = apart.alias("l").join(other.alias("r"), F.expr(f"l.token = r.token and component < other and {may_link} and {once}"))
    second = cut_lineage(ordered(crossing).join(compared, ["a", "b"], "left_anti"))
    if not second.isEmpty():
        found = joined(linked(second))

    named = classes.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of a data folder."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
