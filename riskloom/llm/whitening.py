"""Whitened principal components of embeddings.

Raw embeddings crowd in a few directions, which makes every pair look alike.
Whitening projects them on the eigenvectors of their covariance and scales each
to variance one.

Tasks add up means and centred products of the distinct vectors, so only sums
of the size of one vector or one matrix leave them. The matrix is factored by a
Cholesky decomposition with pivoting. A one-sided Jacobi iteration then turns
the columns of the triangular factor until they are orthogonal: their squared
lengths are the eigenvalues and their directions the components, each accurate
to the last digits even where the eigenvalues differ by many orders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch

COMPONENTS = 16
#: Entries are rounded down to multiples of 1 / STEPS and shifted to positive integers.
STEPS, SHIFT = 64, 1_000_000
_SWEEPS = 60
_BATCH_ENTRIES = 1 << 20


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factor and order with ``matrix[order][:, order] = factor @ factor.T``.

    The factor has as many columns as the matrix has rank.
    """
    rest, size = matrix.astype(float).copy(), len(matrix)
    order, factor = np.arange(size), np.zeros((size, size))
    smallest = rest.diagonal().max(initial=0) * size * np.finfo(float).eps
    for k in range(size):
        pivot = k + int(rest.diagonal()[k:].argmax())
        if rest[pivot, pivot] <= smallest:
            return factor[:, :k], order
        swap = [pivot, k]
        order[[k, pivot]], factor[[k, pivot]] = order[swap], factor[swap]
        rest[[k, pivot]] = rest[swap]
        rest[:, [k, pivot]] = rest[:, swap]
        factor[k, k] = np.sqrt(rest[k, k])
        factor[k + 1:, k] = rest[k + 1:, k] / factor[k, k]
        rest[k + 1:, k + 1:] -= np.outer(factor[k + 1:, k], factor[k + 1:, k])
    return factor, order


def _disjoint_pairs(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All pairs of columns in rounds where no column comes twice."""
    places = np.arange(size + size % 2)
    rounds = []
    for _ in range(len(places) - 1):
        left, right = places[:len(places) // 2], places[:len(places) // 2 - 1:-1]
        real = (left < size) & (right < size)
        rounds.append((left[real], right[real]))
        places = np.concatenate([places[:1], places[-1:], places[1:-1]])
    return rounds


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi)."""
    columns = factor.copy()
    for _ in range(_SWEEPS):
        turned = False
        for left, right in _disjoint_pairs(columns.shape[1]):
            a, b = columns[:, left], columns[:, right]
            one, two, both = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            skew = np.abs(both) > 4 * np.finfo(float).eps * np.sqrt(one * two)
            if not skew.any():
                continue
            turned = True
            ratio = (two - one) / np.where(skew, 2 * both, 1)
            tangent = np.where(skew, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, left], columns[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
        if not turned:
            break
    return columns


@dataclass
class Whitening:
    """Fitted on ``count`` distinct vectors of integers with the exact ``totals`` per dimension."""

    count: int
    totals: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less the mean; whole numbers are subtracted first, so no digit is lost."""
        near = np.array([total // self.count for total in self.totals])
        return (vectors - near) - np.array([total % self.count for total in self.totals]) / self.count

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Sum over the dimensions of (count * x - total)^2, exactly."""
        near = [total // self.count for total in self.totals]
        apart = vectors - np.array(near)
        farthest = max(abs(int(apart.min(initial=0))), abs(int(apart.max(initial=0)))) + 1
        # Beyond 64 bits, Python's own integers do the same sums.
        kind = np.int64 if (self.count * farthest) ** 2 * len(near) < 1 << 63 else object
        scaled = apart.astype(kind) * self.count - np.array([t % self.count for t in self.totals], kind)
        return (scaled * scaled).sum(axis=1).tolist()


def steps(entry: Column) -> Column:
    """An entry as a positive whole number of steps."""
    return F.floor(entry.cast("double") * STEPS) + SHIFT


def whole_vectors(embeddings: DataFrame, vector_column: str) -> DataFrame:
    """Rows with a vector of finite entries, as a column ``x`` of whole numbers."""
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(vector.isNotNull() & (F.size(vector) > 0) & finite).withColumn("x", F.transform(vector, steps))


def _matrices(column: pa.Array) -> Iterator[np.ndarray]:
    size = len(column[0]) if len(column) else 1
    rows = max(1, _BATCH_ENTRIES // size)
    for start in range(0, len(column), rows):
        part = column.slice(start, rows)
        if len(part.flatten()) != size * len(part):
            raise ValueError("the vectors differ in length")
        yield part.flatten().to_numpy().reshape(len(part), size)


def _total(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``partial`` over all vectors; every task adds up its own first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for matrix in _matrices(batch["x"]):
                total = partial(matrix) if total is None else total + partial(matrix)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = vectors.select("x").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sums.orderBy("place").collect()])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors ``x``; None without any.

    There are fewer components where the vectors span fewer dimensions.
    """
    distinct = Scratch(vectors.sparkSession, "distinct-vectors").save(vectors.select("x").distinct())
    sums = _total(distinct, lambda matrix: np.append(len(matrix), matrix.sum(axis=0)), "long").tolist()
    if not sums:
        return None
    size = len(sums) - 1
    fitted = Whitening(sums[0], sums[1:], np.zeros((size, 0)), np.zeros(0), 0.0)

    def products(matrix: np.ndarray) -> np.ndarray:
        centred = fitted.centred(matrix)
        return centred.T @ centred

    covariance = _total(distinct, products, "double").reshape(size, size) / fitted.count
    factor, order = pivoted_cholesky((covariance + covariance.T) / 2)
    columns = orthogonal_columns(factor)
    eigenvalues = (columns * columns).sum(axis=0)
    largest = np.argsort(-eigenvalues)[:components]
    directions = np.zeros((size, len(largest)))
    directions[order] = columns[:, largest] / np.sqrt(eigenvalues[largest])
    # Of the two signs, the one that makes the largest entry positive.
    signs = np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(largest))]) if len(largest) else 1.0
    fitted = Whitening(fitted.count, fitted.totals, directions * signs, eigenvalues[largest], float(np.trace(covariance)))
    if len(largest):
        def whitened_products(matrix: np.ndarray) -> np.ndarray:
            whitened = fitted.whiten(matrix)
            return whitened.T @ whitened

        spread = _total(distinct, whitened_products, "double").reshape(len(largest), -1) / fitted.count
        fitted.identity_error = float(np.abs(spread - np.eye(len(largest))).max())
    return fitted


def whitened_components(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                        components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component, by falling eigenvalue from 1.

    Columns: the id, ``component``, ``n`` (distinct vectors), ``deviation`` (exact
    squared distance from the mean, times n^2), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    whitened covariance is from the identity at most). Rows whose vector is
    null, empty or not finite give none; repeated rows each give theirs but
    count once in the fit. Vectors of different lengths are an error.
    """
    vectors = whole_vectors(embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")), "vector")
    fitted = fit_whitening(vectors, components)
    schema = (f"`{id_column}` {embeddings.schema[id_column].dataType.simpleString()}, component int, n long, "
              "deviation decimal(38,0), whitened double, explained double, identity_error double")
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    kept = len(fitted.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for matrix in _matrices(batch["x"]):
                rows = np.repeat(np.arange(len(matrix)), kept)
                deviations = pa.array([Decimal(d) for d in fitted.deviations(matrix)], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_pydict({
                    id_column: batch["id"].slice(start, len(matrix)).take(pa.array(rows)),
                    "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(matrix)),
                    "n": np.full(len(rows), fitted.count), "deviation": deviations.take(pa.array(rows)),
                    "whitened": fitted.whiten(matrix).ravel(),
                    "explained": np.tile(fitted.eigenvalues / fitted.trace, len(matrix)),
                    "identity_error": np.full(len(rows), fitted.identity_error)})
                start += len(matrix)

    return vectors.select("id", "x").mapInArrow(project, schema)
