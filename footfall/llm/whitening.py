"""Whitening of vectors by the leading eigenvectors of their covariance.

The covariance matrix is never formed. A block of vectors Q is improved by passes
over the rows, each of which adds up Xᵀ(XQ) for centred rows X on the executors.
A Chebyshev polynomial of the covariance, built by its three-term recurrence, damps
the part of the spectrum that isn't wanted. Then a QR decomposition and a small
eigenvalue problem (Rayleigh-Ritz) give approximate eigenvectors. This ends when
their residuals, measured in a pass of their own, certify the accuracy asked for.

The driver holds only such blocks, whose size doesn't depend on the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus_table
from footfall.session import cut_lineage

#: Degree of the filter, and passes that estimate where the unwanted spectrum ends.
DEGREE = 10
END_STEPS = 8
#: Vectors in the block for each one asked for.
BLOCK = 4
#: Bound of an eigenvector's error: its residual over the distance to the next eigenvalue.
ACCURACY = 1e-10
MOST_ROUNDS = 100
#: Values of vectors that are stored and worked on together.
PACKED = 1 << 17
#: Partial sums that the driver adds up itself.
SUMS = 64


class NotCertified(ArithmeticError):
    """The residuals didn't become small enough."""


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: the rows' number and sums, and eigenvectors as columns with their eigenvalues."""

    count: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    total: float

    @property
    def explained(self) -> np.ndarray:
        """The share of the whole variance that each component has."""
        return self.values / self.total

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.count) @ (self.vectors / np.sqrt(self.values))


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (as doubles) of rows whose vector is neither null nor holds a null or non-finite entry."""
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """The vectors as binary blocks of a bounded size, stored for many passes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(0), size)
            step = max(1, PACKED // size)
            yield pa.RecordBatch.from_pydict({"block": pa.array([values[at : at + step].tobytes() for at in range(0, len(values), step)], pa.binary())})

    return cut_lineage(rows.select("embedding").mapInArrow(pack, "block binary"))


def summed(blocks: DataFrame, size: int, work: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``work(rows)`` over all blocks; partial sums meet on executors before the last few reach the driver."""

    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for array in arrays:
            total += array
        yield pa.RecordBatch.from_pydict({"part": pa.array([total.tobytes()], pa.binary())})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(work(np.frombuffer(block.as_buffer()).reshape(-1, size)) for batch in batches for block in batch.column(0))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(part.as_buffer()).reshape(shape) for batch in batches for part in batch.column(0))

    parts, count = blocks.mapInArrow(first, "part binary"), blocks.rdd.getNumPartitions()
    while count > SUMS:
        count = math.isqrt(count - 1) + 1
        parts = parts.repartition(count).mapInArrow(again, "part binary")
    return sum((np.frombuffer(row.part).reshape(shape) for row in parts.collect()), np.zeros(shape))


def _spectrum_start(multiply: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator) -> float:
    """A value that is hardly above the smallest eigenvalue, by a few Lanczos steps."""
    basis = [np.linalg.qr(rng.standard_normal((size, 1)))[0]]
    diagonal, beside = [], []
    for _ in range(min(END_STEPS, size)):
        image = multiply(basis[-1])
        diagonal.append((basis[-1].T @ image).item())
        for _ in range(2):
            for vector in basis:
                image = image - vector * (vector.T @ image)
        beside.append(np.linalg.norm(image))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(image / beside[-1])
    ritz = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, ritz[0] - beside[-1])


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric matrix without negative eigenvalues.

    ``multiply`` gives the matrix times a block. Each vector's residual is at
    most :data:`ACCURACY` times the distance to the nearest other eigenvalue, or
    as small as rounding lets it be, which is all that equal eigenvalues allow.
    """
    rng = np.random.default_rng(seed)
    wanted = min(wanted, size)
    width = min(size, BLOCK * wanted)
    low = _spectrum_start(multiply, size, rng) if width < size else 0.0
    block = np.linalg.qr(rng.standard_normal((size, width)))[0]
    for _ in range(MOST_ROUNDS):
        image = multiply(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)
        apart = np.abs(np.diff(values[: wanted + 1]))
        gaps = np.minimum(np.append(np.inf, apart), np.append(apart, np.inf)[: len(apart) + 1])[:wanted]
        rounding = 64 * np.finfo(float).eps * values[0] * math.sqrt(size)
        if np.all(residuals[:wanted] <= np.maximum(ACCURACY * gaps, rounding)):
            return values[:wanted], block[:, :wanted]
        # the filter is at most 1 from low to high and grows fast above
        high = max(values[-1], low + 1e-9 * values[0])
        centre, half = (high + low) / 2, (high - low) / 2
        scale = half / (values[0] - centre)
        first = scale
        before, block = block, (image - centre * block) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, block = block, (multiply(block) - centre * block) * (2 * following / half) - before * (scale * following)
            scale = following
        block = np.linalg.qr(block)[0]
    raise NotCertified(f"residuals {residuals[:wanted]} after {MOST_ROUNDS} rounds")


def fit_whitening(rows: DataFrame, components: int = 8) -> tuple[Whitening, float] | None:
    """Fits the leading components to all vectors of ``rows``, and measures the result.

    ``rows`` comes from :func:`usable_vectors`, with vectors of one size. The
    second value is the largest entry, without its sign, of the whitened rows'
    covariance minus the identity. Components without variance are left out.
    None if there is no row or no variance.
    """
    sizes = rows.agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if not sizes[1]:
        return None
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors have from {sizes[0]} to {sizes[1]} entries")
    size = sizes[1]
    blocks = _packed(rows, size)
    *sums, count = summed(blocks, size, lambda x: np.append(x.sum(0), len(x)), (size + 1,))
    sums, count = np.array(sums), int(count)
    mean = sums / count
    total = summed(blocks, size, lambda x: ((x - mean) ** 2).sum(0), (size,)).sum() / count
    if not total > 0:
        return None

    def multiply(block: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return summed(blocks, size, work, block.shape) / count

    values, vectors = leading_eigenvectors(multiply, size, components)
    varied = values > 1e-12 * total
    found = Whitening(count, sums, vectors[:, varied], values[varied], total)

    def moments(x: np.ndarray) -> np.ndarray:
        whitened = found.project(x)
        return np.vstack((whitened.T @ whitened, whitened.sum(0)))

    kept = len(found.values)
    *products, means = summed(blocks, size, moments, (kept + 1, kept)) / count
    return found, float(np.abs(np.array(products) - np.outer(means, means) - np.eye(kept)).max())


def whiten(rows: DataFrame, whitening: Whitening) -> DataFrame:
    """Every vector's whitened values: the columns of ``rows`` and ``whitened``, an array with a value for each component."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whitening.project(_matrix(batch.column("embedding"), len(whitening.sums)))
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, values.ravel())], [*batch.schema.names, "whitened"])

    return rows.mapInArrow(project, ", ".join(f"{name} {kind}" for name, kind in rows.dtypes) + ", whitened array<double>")


def embedding_components(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """The whitened embeddings of a data folder, one row for each vector and component.

    Entries are counted in steps of 1/1024, so that ``deviation``, the squared
    distance from the mean times the squared number of vectors, is exact; it is
    null beyond the range of a long. Repeated rows stay. No usable vector, or
    vectors without any variance, give no rows.
    """
    steps = F.transform("embedding", lambda c: F.floor(1024 * c) + 100_000)
    rows = usable_vectors(read_corpus_table(spark, data_dir, "embeddings")).select("vec_id", steps.cast("array<double>").alias("embedding"))
    fitted = fit_whitening(rows, components)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found, error = fitted
    sums = F.array(*(F.lit(int(s)) for s in found.sums)).cast("array<long>")
    count = F.lit(found.count).cast("long")
    away = F.zip_with(F.col("embedding").cast("array<long>"), sums, lambda x, s: F.try_subtract(F.try_multiply(count, x), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(e)) for e in found.explained))
    each = whiten(rows, found).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), count.alias("n"), "deviation", "whitened", F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error"))
