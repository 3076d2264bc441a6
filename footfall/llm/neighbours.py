"""Approximate nearest neighbours by inner product, through low-dimensional stable projections.

Vectors get one more component, so that a larger inner product is a smaller
distance, and are projected at random to a few dimensions. There the squared
distance, divided by the true one, follows a chi-square distribution. Each shard
of the vectors has a kd-tree over the projections. A query visits its leaves by
projected distance and compares original vectors, until the chi-square test says
that a nearer one is unlikely to be left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus_table

#: Projected dimensions (even), vectors of a leaf at most, leaves visited between two tests, vectors of a shard on average.
DIMENSIONS, LEAF, LEAVES, SHARD = 8, 64, 8, 25_000
#: Chance that the test leaves a true neighbour unseen.
MISS = 0.03


def chi_square_quantile(p: float, degrees: int) -> float:
    """Where the chi-square distribution with an even number of degrees reaches ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


class ProjectedTree:
    """A kd-tree over the projections of one shard's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.longest = longest
        self.projection = np.random.default_rng(0).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
        filled = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        points = np.column_stack((vectors, filled)) @ self.projection
        parts, leaves = [np.arange(len(ids))], []
        while parts:
            part = parts.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            axis = np.ptp(points[part], axis=0).argmax()
            half = np.argpartition(points[part, axis], len(part) // 2)
            parts += [part[half[: len(part) // 2]], part[half[len(part) // 2 :]]]
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.bounds = np.cumsum([0, *map(len, leaves)])
        self.low = np.array([points[leaf].min(0) for leaf in leaves])
        self.high = np.array([points[leaf].max(0) for leaf in leaves])
        self.reach = chi_square_quantile(1 - MISS, DIMENSIONS)

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest that the test lets it find, without ``own_id``."""
        scaled = query * (self.longest / np.linalg.norm(query))
        point = np.append(scaled, 0.0) @ self.projection
        away = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(1)
        order = np.argsort(away, kind="stable")
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), LEAVES):
            if len(ids) == k:
                # squared distance of the k-th best between the query and vectors on one sphere
                distance = 2 * self.longest**2 - 2 * self.longest * scores[-1] / np.linalg.norm(query)
                if away[order[at]] >= self.reach * max(distance, 0.0):
                    break
            rows = np.concatenate([np.arange(self.bounds[leaf], self.bounds[leaf + 1]) for leaf in order[at : at + LEAVES]])
            rows = rows[self.ids[rows] != own_id]
            ids, scores = np.concatenate((ids, self.ids[rows])), np.concatenate((scores, self.vectors[rows] @ query))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A
    query doesn't find rows with its own id. Ties go to the smaller id. Vectors
    that are null, zero, or hold a null or non-finite component take no part,
    nor do those with another number of components than most. Every shard
    answers every query, in a stream, and holds a bounded number of vectors.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return rows.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))

    rows = usable(vectors)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    found = rows.agg(F.count("*").alias("n"), F.max(norm).alias("longest"), F.mode(F.size("v")).alias("size")).first()
    shards, longest, size = max(1, -(-found.n // SHARD)), found.longest or 1.0, found.size or 0
    posted = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "vec_id", "v")
    asked = usable(queries).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(True).alias("asks"), "vec_id", "v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, parts, tree = None, [], [], None
        for batch in batches:
            shard, asks, vec_ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "asks", "vec_id"))
            values = batch.column("v").flatten().to_numpy().reshape(-1, size)
            cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (asks[1:] != asks[:-1])) + 1
            for part in np.split(np.arange(len(batch)), cuts):
                if not len(part):
                    continue
                if shard[part[0]] != current:
                    current, ids, parts, tree = shard[part[0]], [], [], None
                if not asks[part[0]]:
                    ids.append(vec_ids[part])
                    parts.append(values[part])
                    continue
                if tree is None and ids:
                    tree = ProjectedTree(np.concatenate(ids), np.concatenate(parts), longest)
                    ids, parts = [], []
                if tree:
                    answers = [tree.search(vec_ids[row], values[row], k) for row in part]
                    counts = [len(a[0]) for a in answers]
                    yield pa.RecordBatch.from_pydict({"query_id": np.repeat(vec_ids[part], counts), "vec_id": np.concatenate([a[0] for a in answers]), "score": np.concatenate([a[1] for a in answers])})

    together = posted.unionByName(asked).where(F.size("v") == size).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
    answers = together.mapInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours among all embeddings of a data folder for those whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
