"""Whitening embeddings: their principal components, scaled to a variance of one.

Vectors are whole numbers, such as embeddings counted in steps of 1/64. Sums and products of whole numbers are exact, so
a fit doesn't depend on how the rows are spread over tasks. Each task adds up the products of its rows; only the
covariance matrix comes to the driver, where ``spectral`` splits it into components, and only the components go back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.spectral import eigenvectors
from tickwise.session import checkpoint_root

#: Directions with less than this part of all variance have none: it is a rounding error.
LEAST_SHARE = 1e-13
#: Tasks that add up what all tasks have found.
MERGE_TASKS = 8
_MOST_LONG = 2.0 ** 63 * (1 - 1e-12)


class Whitening(NamedTuple):
    """A fit: ``count`` vectors about ``center + shift / count``, in whole numbers, and their components by falling variance."""

    count: int
    center: np.ndarray
    shift: np.ndarray
    components: np.ndarray  # a unit vector per column
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float  # how far the covariance of the whitened vectors is from the identity, at most

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector on each component; not a number on components without variance."""
        scale = np.where(self.explained > LEAST_SHARE, self.variances, np.nan)
        return (vectors - self.center - self.shift / max(self.count, 1)) @ self.components / np.sqrt(scale)


def complete_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """``rows`` whose vector isn't null and holds neither nulls nor values that aren't finite."""
    def finite(c):
        return c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < F.lit(float("inf")))
    return rows.filter(F.col(column).isNotNull() & F.forall(column, finite))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(vectors: DataFrame, size: int, length: int, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the ``length`` numbers that ``add`` makes of a block of them."""
    def summed(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for part in parts:
            total += part
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total], pa.list_(pa.float64()))})

    # A row per task, then a row for each of a few tasks, whose sum is made here.
    tasks = vectors.mapInArrow(lambda bs: summed(add(_matrix(b.column(0), size)) for b in bs), "sums array<double>")
    few = tasks.repartition(MERGE_TASKS).mapInArrow(
        lambda bs: summed(_matrix(b.column(0), length).sum(axis=0) for b in bs), "sums array<double>")
    return sum((np.array(row.sums) for row in few.collect()), np.zeros(length))


def fit_whitening(rows: DataFrame, column: str = "embedding", most: int = 16) -> Whitening:
    """The ``most`` components with the largest variance over the distinct vectors of ``rows``.

    ``column`` is an array of whole numbers, not null. All vectors should have one length; those of another
    length than most of them are left out. The driver holds a square matrix of that length. No rows, or rows that are
    all equal, have components without variance.
    """
    checkpoint_root(rows.sparkSession)
    vectors = rows.select(F.col(column).cast("array<bigint>").alias("vector")).distinct().checkpoint()
    lengths = vectors.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    size, count = max(lengths.collect(), key=lambda r: (r.n, r.size), default=(0, 0))
    if not size:
        none = np.zeros(0)
        return Whitening(count, none, none, np.zeros((0, 0)), none, none, 0.0)
    vectors = vectors.filter(F.size("vector") == size)
    center = np.round(_total(vectors, size, size, lambda x: x.sum(axis=0)) / count).astype(np.int64)
    # About whole numbers next to the means, sums and products are small and exact.
    sums = _total(vectors, size, size + size * size, lambda x: np.concatenate(
        [(x - center).sum(axis=0), ((x - center).astype(float).T @ (x - center).astype(float)).ravel()]))
    shift = sums[:size]
    covariance = sums[size:].reshape(size, size) / count - np.outer(shift / count, shift / count)
    variances, components = eigenvectors(covariance)
    variances, components = variances[:most], components[:, :most]
    fit = Whitening(count, center, shift.astype(np.int64), components, variances,
                    np.maximum(variances, 0) / max(np.trace(covariance), np.finfo(float).tiny), 0.0)
    kept = fit.explained > LEAST_SHARE
    width = int(kept.sum())
    if not width:
        return fit
    products = _total(vectors, size, width * width, lambda x: (fit.whitened(x)[:, kept].T @ fit.whitened(x)[:, kept]).ravel())
    return fit._replace(identity_error=float(np.abs(products.reshape(width, width) / count - np.eye(width)).max()))


def whiten(rows: DataFrame, fit: Whitening, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key, deviation, whitened`` for each vector of the fit's length, repeated ones too.

    ``whitened`` has the vector's place on each component, null where that has no variance. ``deviation`` is the squared
    distance to the mean times the square of the fit's count, a whole number; null if it exceeds a long.
    """
    size = len(fit.center)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), size)
            apart = (vectors - fit.center) * fit.count - fit.shift
            far = (apart.astype(float) ** 2).sum(axis=1) > _MOST_LONG
            found = fit.whitened(vectors)
            places = pa.array(found.ravel(), pa.float64(), mask=np.isnan(found.ravel()))
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((apart ** 2).sum(axis=1), pa.int64(), mask=far),
                 pa.ListArray.from_arrays(ends, places)], names=["key", "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    chosen = rows.filter(F.size(column) == size) if size else rows.limit(0)
    return (chosen.select(F.col(key).alias("key"), F.col(column).cast("array<bigint>").alias("vector"))
            .mapInArrow(project, f"key {kind}, deviation long, whitened array<double>").withColumnRenamed("key", key))
