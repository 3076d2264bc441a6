"""Which inputs a fitted model depends on, by exchanging one input's values among rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.modeling import PREDICTION, holdout_errors, predict
from footfall.schemas import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS, WEEK_KEY
from footfall.session import cut_lineage

INPUTS = CATEGORICAL_INPUTS + NUMERIC_INPUTS


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``place``, from 0, in the given order.

    Rows are sorted in ranges, and only the number of rows in each range meets in
    one place.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    kept = cut_lineage(ranged.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at")))
    before = F.sum("n").over(Window.orderBy("_range")) - F.col("n")
    starts = kept.groupBy("_range").agg(F.count("*").alias("n")).select("_range", before.alias("_start"))
    return kept.join(starts, "_range").withColumn("place", F.col("_start") + F.col("_at")).drop("_range", "_at", "_start")


def exchanged(rows: DataFrame, key: list[str], columns: list[str], repeats: int, seed: int) -> DataFrame:
    """Every row with the ``columns`` of a random row, as ``other``, once for each ``repeat``.

    In each repeat every row gives its values to exactly one row.
    """
    count = rows.count()
    repeat = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat")
    givers = rows.select(*key, repeat, F.struct(*columns).alias("other")).withColumn("_draw", F.xxhash64(F.lit(seed), "repeat", *key))
    givers = numbered(givers, "repeat", "_draw", *key).select("repeat", "other", (F.col("place") - F.col("repeat") * count).alias("place"))
    return numbered(rows, *key).join(givers, "place").drop("place")


def input_importance(model: PipelineModel, test: DataFrame, repeats: int = 5, seed: int = 42) -> DataFrame:
    """The 26 inputs by how much the test error grows when their values are exchanged.

    ``test`` has labelled feature rows. One row per input: ``feature``, ``mae``
    with the true inputs, ``shuffled_mae``, the mean over the repeats,
    ``importance``, their difference, and ``rank``. A categorical input moves as
    a whole, and NULL like any value. The model is only applied, never fitted.
    """
    true_error = F.abs(F.col(LABEL) - F.col(PREDICTION)).alias("_true_error")
    scored = predict(model, test).select(*WEEK_KEY, *INPUTS, LABEL, true_error)
    # few small rows are scored many times each, so they are dealt to all cores first
    spark = test.sparkSession
    pairs = exchanged(scored, WEEK_KEY, INPUTS, repeats, seed).repartition(4 * spark.sparkContext.defaultParallelism)
    # a row that gets an equal value keeps its forecast and need not be scored again
    changed = (F.when(~F.col(c).eqNullSafe(F.col(f"other.{c}")), F.lit(c)) for c in INPUTS)
    each = pairs.withColumn("feature", F.explode(F.array_compact(F.array(*changed))))
    mixed = each.select("feature", LABEL, "_true_error", *(F.when(F.col("feature") == c, F.col(f"other.{c}")).otherwise(F.col(c)).alias(c) for c in INPUTS))
    growth = F.sum(F.abs(F.col(LABEL) - F.col(PREDICTION)) - F.col("_true_error")) / F.lit(test.count() * repeats)
    mae = holdout_errors(predict(model, test)).first()["mae"]
    grown = predict(model, mixed).groupBy("feature").agg(growth.alias("importance"))
    found = spark.createDataFrame([(c,) for c in INPUTS], "feature string").join(grown, "feature", "left").fillna(0.0, ["importance"])
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return found.select("feature", F.lit(mae).alias("mae"), (F.lit(mae) + F.col("importance")).alias("shuffled_mae"), "importance", rank.alias("rank"))
