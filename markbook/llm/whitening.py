"""Whitening of vectors by shifted Cholesky QR.

The centred rows form a tall matrix that no machine holds. A pass over the rows
sums up its small Gram matrix, whose Cholesky factor makes the rows nearly
orthogonal by a triangular solve. The first factor is taken with a shift, which
keeps it defined for almost dependent columns; two more passes over the solved rows
remove the rounding errors. The product of the factors is the R of a QR
decomposition, and its singular vectors are the principal components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.store import stored

GRAM_PASSES = 3
# Components with less than this share of the total variance per dimension are rounding errors.
LEAST_SHARE = 1e-14


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, per_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``per_batch`` sums up for some of them.

    Tasks add up their own rows, and fewer tasks their sums, so that the driver gets
    about the square root of the number of tasks.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + per_batch(_matrix(batch.column(0)))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str])], ["sum", "kind"])

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [(s, k) for batch in batches for s, k in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        if sums:
            total = sum(np.frombuffer(s, k) for s, k in sums)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([sums[0][1]])], ["sum", "kind"])

    sums = rows.mapInArrow(add, "sum binary, kind string")
    fewer = math.ceil(math.sqrt(rows.rdd.getNumPartitions()))
    return sum(np.frombuffer(s, k) for s, k in sums.repartition(fewer).mapInArrow(add_sums, "sum binary, kind string").collect())


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The ``q`` with ``q @ factor = rows`` for an upper triangular factor."""
    q = np.empty_like(rows)
    for j in range(len(factor)):
        q[:, j] = (rows[:, j] - q[:, :j] @ factor[:j, j]) / factor[j, j]
    return q


def triangular_factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """An upper triangular R with R'R = ``gram``, shifted if asked for or needed."""
    shift = 4 * len(gram) * np.finfo(float).eps * np.trace(gram) * np.eye(len(gram))
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift).T


def whiten(vectors: DataFrame, components: int = 32, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Coordinates of integer vectors on their principal components, scaled to variance one.

    ``vector`` is an array of longs, such as fixed-point numbers. Returns one row per
    vector and component, numbered from 1 by falling variance:

    * ``n``: the number of vectors;
    * ``deviation``: the exact sum over dimensions of (n times the entry minus the
      dimension's sum) squared; null beyond 64 bits;
    * ``whitened``: the centred vector's length along the component, over its
      standard deviation;
    * ``explained``: the component's share of the total variance;
    * ``identity_error``: how far the covariance of all whitened rows is from the
      identity, at most, measured in a pass over them.

    Null vectors and those with null entries are left out, and so are those of
    another length than most have (the longer of equally common lengths counts).
    Repeated rows count as often as they occur. Components without variance have no
    rows: equal vectors, or a single one, give an empty result.
    """
    whole = F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull())
    rows = stored(vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<long>").alias("vector")).where(whole), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kind = dict(vectors.dtypes)[vec_id]
    schema = (f"`{vec_id}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == lengths["length"])
    only, n = rows.select("vector"), lengths["count"]
    sums = _summed(only, lambda x: x.sum(axis=0))

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # the difference is exact

    factors: list[np.ndarray] = []
    for step in range(GRAM_PASSES):
        def gram(x: np.ndarray) -> np.ndarray:
            q = centred(x)
            for factor in factors:
                q = solved(q, factor)
            return (q.T @ q).ravel()

        products = _summed(only, gram).reshape(len(sums), -1)
        if not products.any():
            return vectors.sparkSession.createDataFrame([], schema)
        factors.append(triangular_factor(products, shifted=step == 0))
    r = factors[0]
    for factor in factors[1:]:
        r = factor @ r
    _, lengths, axes = np.linalg.svd(r)
    variance = lengths**2 / n
    explained = variance / variance.sum()
    kept = np.flatnonzero(explained > LEAST_SHARE * len(sums))[:components]
    scaled = axes[kept].T / np.sqrt(variance[kept])

    def covariance_parts(x: np.ndarray) -> np.ndarray:
        w = np.c_[centred(x) @ scaled, np.ones(len(x))]
        return (w.T @ w).ravel()

    parts = _summed(only, covariance_parts).reshape(len(kept) + 1, -1) / n
    covariance = parts[:-1, :-1] - np.outer(parts[-1, :-1], parts[-1, :-1])
    identity_error = float(np.abs(covariance - np.eye(len(kept))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            exact = n * x - sums
            squares = np.einsum("nd,nd->n", exact, exact)
            beyond = (exact.astype(float) ** 2).sum(axis=1) >= 2.0**63
            place = np.repeat(np.arange(len(x)), len(kept))
            count = len(place)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(place)), pa.array(np.tile(np.arange(1, len(kept) + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(count, n)), pa.array(squares[place], mask=beyond[place]), pa.array((centred(x) @ scaled).ravel()),
                 pa.array(np.tile(explained[kept], len(x))), pa.array(np.full(count, identity_error))],
                [vec_id, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)
