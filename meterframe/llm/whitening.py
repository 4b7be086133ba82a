"""Whitening: vectors turned and scaled so that their components are uncorrelated and have variance 1.

The directions are the leading eigenvectors of the vectors' covariance V.  They are
found without building V: each pass over the vectors, with their mean taken off,
multiplies V by a narrow block Q of directions.  One iteration applies a Chebyshev
polynomial of V to the block, which stays small over the unwanted part of the
spectrum and grows steeply above it, makes the block orthonormal by QR, and takes
the best eigenvectors within it (Rayleigh-Ritz).  It ends when the residuals
``|Vq - eq|`` certify all wanted vectors to rounding error.

Tasks pass on one partial product for each of the vector's dimensions, and Spark adds
them up; the session only sees blocks of dimensions times directions, whose size does
not depend on the number of vectors.

Vectors that are null, hold null or non-finite entries, or have another length than
most (of equally frequent lengths the largest counts) take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.llm.storage import stored

SPARE = 16  # directions carried beside the wanted ones; they make the gap that the filter works with
DEGREE = 10  # passes over the vectors for each iteration
ROUNDING = 1e-14  # residual, as a share of the largest eigenvalue, that certifies a vector
ITERATIONS = 60


def finite(vector: Column) -> Column:
    """The vector in double precision, or null if it has null or non-finite entries."""
    exact = vector.cast("array<double>")
    return F.when(F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), exact)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Rows of equally long vectors."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass(frozen=True)
class Whitening:
    """``directions`` has one unit eigenvector a column, by falling ``variances``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float  # largest entry by which the whitened vectors' covariance differs from the identity

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened rows."""
        return (vectors - self.mean) @ self.directions / np.sqrt(self.variances)


def of_usual_length(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is finite and has the most frequent length."""
    usable = vectors.withColumn(column, finite(F.col(column))).where(F.size(column) > 0)
    length = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size(column) == (length.length if length else 0))


def _added(vectors: DataFrame, column: str, width: int, part) -> np.ndarray:
    """The sum of ``part(rows)``, a matrix of as many columns, over all batches of vectors."""
    names = [f"c{i}" for i in range(width)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for rows in batches:
            if rows.num_rows:
                new = part(_matrix(rows.column(0)))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)], ["i", *names])

    schema = ", ".join(["i long", *(f"{name} double" for name in names)])
    rows = vectors.select(column).mapInArrow(partial, schema).groupBy("i").agg(*[F.sum(name) for name in names]).collect()
    return np.array([row[1:] for row in sorted(rows)], float)


def fit(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """The whitening of vectors that all have the same length (see ``of_usual_length``).

    There are fewer components if the vectors have fewer dimensions or vary in fewer directions.  ``vectors`` is read once
    for each pass, so it should be a written table.
    """
    n, sums = vectors.count(), np.zeros(0)
    if n:
        sums = _added(vectors, column, 1, lambda rows: rows.sum(axis=0)[:, None])[:, 0]
    size, mean = len(sums), sums / max(n, 1)

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def product(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ block)

        return _added(vectors, column, block.shape[1], product) / n

    total = _added(vectors, column, 1, lambda rows: ((rows - mean) ** 2).sum(axis=0)[:, None]).sum() / n if n else 0.0
    wanted, width = min(components, size), min(components + SPARE, size)
    if not total > 0:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    block = np.linalg.qr(np.random.default_rng(11).normal(size=(size, width)))[0]
    product, last = covariance_times(block), np.inf
    for _ in range(ITERATIONS):
        # Rayleigh-Ritz: eigenvectors of V as far as the block can express them, and V times these.
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-values)
        values, block, product = values[order], block @ turn[:, order], product @ turn[:, order]
        worst = np.linalg.norm(product - block * values, axis=0)[:wanted].max() / values[0]
        if worst <= ROUNDING or (worst <= 100 * ROUNDING and worst > last / 2):  # the latter: no longer gets better
            break
        last = worst
        block = np.linalg.qr(_filtered(covariance_times, block, product, max(values[-1], values[0] * 1e-12), values[0]))[0]
        product = covariance_times(block)
    else:
        raise RuntimeError(f"eigenvectors are only certified to {worst:.1e} after {ITERATIONS} iterations")
    varies = values[:wanted] > values[0] * size * 1e-14
    directions, variances = block[:, :wanted][:, varies], values[:wanted][varies]
    scale = np.sqrt(np.outer(variances, variances))
    whitened = directions.T @ product[:, :wanted][:, varies] / scale
    return Whitening(n, sums, directions, variances, float(total), float(np.abs(whitened - np.eye(len(variances))).max()))


def _filtered(times, block: np.ndarray, product: np.ndarray, bound: float, largest: float) -> np.ndarray:
    """A Chebyshev polynomial of V times the block, small for eigenvalues from 0 to ``bound``.

    ``product`` is V times the block.  The polynomial is scaled to about 1 at the largest eigenvalue.
    """
    half = bound / 2
    scale = first = half / (half - largest)
    before, now = block, (product - half * block) * (first / half)
    for _ in range(DEGREE - 1):
        next_scale = 1 / (2 / first - scale)
        before, now = now, (times(now) - half * now) * (2 * next_scale / half) - before * (scale * next_scale)
        scale = next_scale
    return now


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", out: str = "whitened") -> DataFrame:
    """The input with a further column of whitened vectors."""

    @F.arrow_udf("array<double>")
    def apply(rows: pa.Array) -> pa.Array:
        made = model.apply(_matrix(rows)) if len(rows) else np.zeros((0, len(model.variances)))
        ends = np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(made.ravel()))

    return vectors.withColumn(out, apply(F.col(column)))


def fitted(vectors: DataFrame, column: str = "embedding", components: int = 32) -> tuple[DataFrame, Whitening]:
    """The usable rows, as a written table, and their whitening."""
    rows = stored(of_usual_length(vectors, column), "usable-vectors")
    return rows, fit(rows, column, components)
