"""Seeded, partitioning-independent weighted sampling and category assignment.

Random numbers come from hashing (seed, row key) rather than from a random
number generator, so the same seed and input give the same result however
the rows are split into partitions or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default segment probabilities for weighted_assign.
DEFAULT_SEGMENTS = {"budget": 0.50, "comfort": 0.35, "luxury": 0.15}

UNIT_BITS = 53


def unit_draw(seed: int, *keys: Column | str) -> Column:
    """A uniform value in [0, 1) determined by ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(seed), *keys)
    return F.pmod(h, F.lit(1 << UNIT_BITS)).cast("double") / float(1 << UNIT_BITS)


def weighted_assign(
    ids: DataFrame, id_col: str, seed: int = 42, table: dict[str, float] = DEFAULT_SEGMENTS,
    out_col: str = "segment",
) -> DataFrame:
    """Give every distinct non-null id one category drawn from ``table``.

    The category is the one whose cumulative probability interval, in the
    table's order, holds the id's seeded uniform draw.
    """
    total = sum(table.values())
    if abs(total - 1.0) > 1e-9:
        raise ValueError(f"probabilities sum to {total}, not 1")
    u = unit_draw(seed, F.col(id_col))
    expr = None
    upper = 0.0
    names = list(table)
    for name in names[:-1]:
        upper += table[name]
        expr = (F.when if expr is None else expr.when)(u < upper, F.lit(name))
    expr = (expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1]))
    distinct = ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    return distinct.select(id_col, expr.alias(out_col))


def conditional_assign(
    rows: DataFrame, keys: list[str], given: str, tables: DataFrame, category: str, seed: int = 42
) -> DataFrame:
    """Give every row one category from the probability table of its own ``given`` value.

    ``tables`` has ``given``, ``category`` and a ``weight``; a category's
    probability is its share of the weights with the same ``given`` value, NULL
    being a value like any other. Output: ``keys``, ``given`` and ``category``, which is
    NULL where no table has a positive weight. The draw depends on seed and keys only.
    """
    along = Window.partitionBy(given).orderBy(category)
    upper = F.sum("weight").over(along) / F.sum("weight").over(Window.partitionBy(given))
    intervals = (
        tables.filter(F.col("weight") > 0)
        .select(F.col(given).alias("_given"), F.struct(upper.alias("upper"), F.col(category).alias("name")).alias("_interval"))
        .groupBy("_given")
        .agg(F.sort_array(F.collect_list("_interval")).alias("_intervals"))
    )
    drawn = rows.select(*keys, given, unit_draw(seed, *keys).alias("_u")).join(
        intervals, F.col(given).eqNullSafe(F.col("_given")), "left"
    )
    holding = F.get(F.filter("_intervals", lambda i: F.col("_u") < i["upper"]), F.lit(0))
    # rounding may leave the last interval's end just below 1
    found = F.coalesce(holding, F.try_element_at("_intervals", F.lit(-1)))
    return drawn.select(*keys, given, found["name"].alias(category))


def weighted_sample(
    population: DataFrame,
    keys: list[str],
    weight: str,
    n: int,
    seed: int = 42,
    scale: float = 1e6,
    groups: int = 1024,
) -> DataFrame:
    """Exactly ``n`` draws with replacement, each row picked with probability weight / total.

    Weights are scaled to integers so that every sum is exact and the result
    does not depend on summation order. Rows are laid out on a number line
    in key order: rows are hashed into ``groups`` groups, group totals give
    each group's offset, and a running sum inside each group gives each row
    its interval. The line is cut into cells of equal width; every interval
    is listed under each cell it overlaps, and every draw under the cell
    holding its point, so the interval lookup is an equi-join on the cell
    followed by an exact bounds check. Rows with NULL or non-positive weight
    are never drawn; positive weights too small for ``scale`` are an error.

    Output: ``draw_id`` 0 .. n-1, the key columns and the weight.
    """
    spark = population.sparkSession
    pop = (
        population.select(*keys, weight)
        .filter(F.col(weight).isNotNull() & (F.col(weight) > 0))
        .withColumn("_w", F.round(F.col(weight) * scale).cast("long"))
        .withColumn("_g", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    )
    group_totals = pop.groupBy("_g").agg(F.sum("_w").alias("_gw"), F.count_if(F.col("_w") == 0).alias("_lost"))
    ordered = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = group_totals.select("_g", (F.sum("_gw").over(ordered) - F.col("_gw")).alias("_off"))
    total_row = group_totals.agg(F.sum("_gw").alias("t"), F.sum("_lost").alias("lost")).first()
    if total_row["lost"]:
        raise ValueError(f"{total_row['lost']} positive weights are below {0.5 / scale}; use a larger scale")
    total = int(total_row["t"] or 0)
    if total <= 0 or n <= 0:
        return population.select(F.lit(None).cast("bigint").alias("draw_id"), *keys, weight).limit(0)
    cells = max(groups, n)
    width = -(-total // cells)
    running = Window.partitionBy("_g").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    intervals = (
        pop.withColumn("_cum", F.sum("_w").over(running))
        .join(F.broadcast(offsets), "_g")
        .select(
            *keys,
            weight,
            (F.col("_off") + F.col("_cum") - F.col("_w")).alias("_lo"),
            (F.col("_off") + F.col("_cum")).alias("_hi"),
        )
        .withColumn(
            "_cell",
            F.explode(
                F.sequence(
                    F.floor(F.col("_lo") / F.lit(width)).cast("long"),
                    F.floor((F.col("_hi") - 1) / F.lit(width)).cast("long"),
                )
            ),
        )
    )
    draws = spark.range(n).select(
        F.col("id").alias("draw_id"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)).alias("_u"),
    ).withColumn("_cell", F.floor(F.col("_u") / F.lit(width)).cast("long"))
    hits = draws.join(intervals, "_cell").filter(
        (F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))
    )
    return hits.select("draw_id", *keys, weight)
