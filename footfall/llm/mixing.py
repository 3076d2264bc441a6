"""Mixing sources to target weights by pivotal dependent rounding, with DataFrame functions only.

Every document of a source is to be copied the same fractional number of times.
The fractions are rounded in pairs: words move at random from one document to
the other until one of the two is copied a whole number of times, and the other
goes on to the next pair. Each step keeps both the total of words and every
document's expected copies. Pairs are folded within buckets of bounded size, and
the one document that each bucket leaves open is folded with those of other
buckets, level by level, until a source has a single one left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus_table
from footfall.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a bucket, on average.
BUCKET = 256

ITEM = "struct<doc_id: bigint, size: bigint, p: double>"
DONE = "struct<doc_id: bigint, size: bigint, extra: int>"

#: Folds item x into acc.open; amounts are words. `up` fills the open one from x, `down` fills x from the open one.
PAIR = f"""
aggregate(items, cast(null as struct<open: {ITEM}, done: array<{DONE}>>), (acc, x) ->
  if(acc is null, struct(x as open, cast(array() as array<{DONE}>) as done),
    transform(array(struct(
        acc.open.p * acc.open.size as a, (1 - acc.open.p) * acc.open.size as a_room,
        x.p * x.size as b, (1 - x.p) * x.size as b_room,
        (pmod(xxhash64({{seed}}, acc.open.doc_id, x.doc_id), 1000003) + 0.5) / 1000003 as draw)), m ->
      if(m.draw * (least(m.b, m.a_room) + least(m.a, m.b_room)) < least(m.a, m.b_room),
        if(m.b <= m.a_room,
          struct(struct(acc.open.doc_id, acc.open.size, least(1D, (m.a + m.b) / acc.open.size) as p) as open,
                 array_append(acc.done, struct(x.doc_id, x.size, 0 as extra)) as done),
          struct(struct(x.doc_id, x.size, (m.b - m.a_room) / x.size as p) as open,
                 array_append(acc.done, struct(acc.open.doc_id, acc.open.size, 1 as extra)) as done)),
        if(m.a <= m.b_room,
          struct(struct(x.doc_id, x.size, least(1D, (m.a + m.b) / x.size) as p) as open,
                 array_append(acc.done, struct(acc.open.doc_id, acc.open.size, 0 as extra)) as done),
          struct(struct(acc.open.doc_id, acc.open.size, (m.a - m.b_room) / acc.open.size as p) as open,
                 array_append(acc.done, struct(x.doc_id, x.size, 1 as extra)) as done))))[0]))
"""


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words per source: ``source, source_size, target``, and its number ``n`` of documents with words.

    Sources by code point, null last, take the weights in turn. A target stops
    at ``most`` times its source's size; what is over goes to the others by
    weight. One row per source is ordered here, never one per document.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    weighed = weighed.withColumn("most", F.lit(float(most)) * F.col("source_size")).withColumn("full_at", F.col("most") / F.col("weight"))
    # sources fill up in the order of full_at; the common level is where the rest needn't stop
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    stopped = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.lit(float(share)) * total - stopped) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(Window.partitionBy(F.lit(0)))["level"]
    return levels.withColumn("common", common).select("source", "source_size", "n", F.least("most", F.coalesce(F.col("common") * F.col("weight"), "most")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``size`` is the text's number of words, 0 for null. The words that are taken
    from a source come within one document of its target, and no document is
    copied more than ``most`` times, rounded up. The same rows and seed give the
    same mix. Repeated rows count as documents of their own; an empty table
    gives an empty mix.
    """
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = cut_lineage(sizes)
    targets = cut_lineage(source_targets(sizes, weights, share, most))
    known = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    known = known.withColumn("whole", F.floor("rate").cast("int"))

    same = sizes["source"].eqNullSafe(known["source"])
    rows = sizes.where("size > 0").join(known.select("source", "n", (F.col("rate") - F.col("whole")).alias("p")), same).drop(known["source"])
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("n") / BUCKET))
    level = rows.select("source", bucket.alias("bucket"), F.struct("doc_id", "size", "p").alias("item"))

    buckets = -(-(targets.agg(F.max("n")).first()[0] or 0) // BUCKET)
    settled = []
    while True:
        folded = level.groupBy("source", "bucket").agg(F.array_sort(F.collect_list("item")).alias("items"))
        folded = cut_lineage(folded.select("source", "bucket", F.expr(PAIR.format(seed=seed)).alias("pair")))
        settled.append(folded.select("source", F.explode("pair.done").alias("item")).select("source", "item.*"))
        if buckets <= 1:
            break
        level = folded.select("source", F.floor(F.col("bucket") / BUCKET).alias("bucket"), F.col("pair.open").alias("item"))
        buckets = -(-buckets // BUCKET)
    last = folded.select("source", "pair.open.doc_id", "pair.open.size", F.round("pair.open.p").cast("int").alias("extra"))
    wordless = sizes.where("size = 0").select("source", "doc_id", "size", F.lit(0).alias("extra"))
    decided = reduce(DataFrame.unionByName, [*settled, last, wordless])
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(F.lit(0))
    return (
        decided.join(known, decided["source"].eqNullSafe(known["source"]))
        .select("doc_id", "size", "source_size", "target", copies.alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents of a data folder."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))
