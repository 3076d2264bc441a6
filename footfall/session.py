"""Where jobs keep what they store, and lineage cutting.

Jobs that persist tables, models or stream progress need a folder every
executor can reach. The cluster names one in ``spark.checkpoint.dir``; jobs
use a sub-folder of it unless ``footfall.store.dir`` names another. Nothing
here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "footfall.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is set."""
    root = _conf(spark, CHECKPOINT_CONF)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder shared by all executors"
        )
    return root.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Root folder for stored tables, models and stream progress."""
    root = _conf(spark, STORE_CONF)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/footfall"


def dataset_store(spark: SparkSession, data_dir: str) -> str:
    """A store folder private to one input data folder.

    Outputs of different inputs (for instance two data sizes) never mix.
    """
    norm = os.path.normpath(str(data_dir))
    tag = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{store_root(spark)}/{tag}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


# Spark removes an action's shuffle files at its end, instead of whenever the
# session happens to collect its garbage.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this block, every new DataFrame's actions remove their shuffle files at their end."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before a job overwrites a table it has read, and around iterative
    steps, so that a lost executor recomputes from the checkpoint rather than
    from the whole history. Nothing reads the shuffle files behind a checkpoint
    again, so they are removed at once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    with shuffle_cleanup(df.sparkSession):
        # a new DataFrame, as each keeps the setting that it was made with
        return df.select("*").checkpoint(eager=True)
