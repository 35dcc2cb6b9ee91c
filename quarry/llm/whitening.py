"""Whitening of embeddings by principal components.

The covariance is taken from the distinct vectors, so copies don't count. Its components
come from spectral divide and conquer: the polar factor of the covariance, shifted by its mean
eigenvalue, tells the subspace above the shift from the one below, and each is split
again until single components are left. The small whitening matrix is then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import ready_workers, staged

EPSILON = np.finfo(float).eps


def in_steps(vector: Column, steps: int) -> Column:
    """A real vector in whole steps of 1 / ``steps``, rounded down.

    Vectors that are null, or hold an entry that is null or not finite, become null.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps with QR."""
    size = len(matrix)
    factor, smallest = matrix / np.linalg.norm(matrix), EPSILON  # a bound below the smallest singular value
    for _ in range(30):
        square = smallest**2
        root = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        following = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        following = (following + following.T) / 2
        moved, factor = np.linalg.norm(following - factor), following
        smallest = min(1.0, smallest * (a + b * square) / (1 + c * square))
        if moved < 10 * size * EPSILON:
            break
    return factor


def spectral_split(matrix: np.ndarray, shift: float) -> tuple[np.ndarray, int]:
    """Orthonormal basis whose first columns span the eigenvectors above ``shift``, and their number."""
    projector = (polar_factor(matrix - shift * np.eye(len(matrix))) + np.eye(len(matrix))) / 2
    above = round(float(np.trace(projector)))
    basis = np.random.default_rng(above).standard_normal((len(matrix), above))
    for _ in range(2):
        basis, _ = np.linalg.qr(projector @ basis)
    basis, _ = np.linalg.qr(basis, mode="complete")
    return basis, above


def components_of(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (in columns) of a symmetric matrix."""
    scale = np.linalg.norm(matrix)

    def split(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(block)
        mean = np.trace(block) / size
        spread = np.linalg.norm(block - mean * np.eye(size)) / np.sqrt(size)
        if size == 1 or spread <= 2 * EPSILON * scale:  # one eigenvalue: any basis will do
            return np.diag(block).copy(), np.eye(size)
        best = None
        for away in (0, 0.1, -0.1, 0.3, -0.3, 0.03, -0.03):  # an eigenvalue may lie at the shift itself
            basis, above = spectral_split(block, mean + away * spread)
            if 0 < above < size:
                turned = basis.T @ block @ basis
                left = np.linalg.norm(turned[above:, :above])
                if best is None or left < best[0]:
                    best = left, turned, basis, above
                if left <= 10 * size * EPSILON * scale:
                    break
        if best is None:
            return np.diag(block).copy(), np.eye(size)
        _, turned, basis, above = best
        parts = [split((part + part.T) / 2) for part in (turned[:above, :above], turned[above:, above:])]
        vectors = np.hstack([basis[:, :above] @ parts[0][1], basis[:, above:] @ parts[1][1]])
        return np.concatenate([parts[0][0], parts[1][0]]), vectors

    values, vectors = split(matrix)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` over all vectors, which it gets as the rows of one matrix after another.

    Tasks send one number per cell of the sum, whatever the number of their rows.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total), dtype=np.int32), "total": total})

    cells = vectors.mapInArrow(added, f"cell int, total {kind}").groupBy("cell").agg(F.sum("total").alias("total"))
    return cells.orderBy("cell").toPandas()["total"].to_numpy()


@dataclass(frozen=True)
class Whitening:
    """What was learned from the distinct vectors; component k is the k-th column of ``matrix``."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vector: Column) -> Column:
        """Struct of deviation and whitened (one number for each component) of vectors like the fitted ones.

        deviation is the exact squared distance from the mean, times n squared; it is null beyond the
        range of a long. A null vector gives nulls.
        """
        n, sums, matrix = self.n, self.sums, self.matrix

        @F.pandas_udf("deviation long, whitened array<double>")
        def whitened(vectors: pd.Series) -> pd.DataFrame:
            deviations, results = [None] * len(vectors), [None] * len(vectors)
            there = np.flatnonzero(vectors.notna())
            if len(there):
                away = np.stack(vectors.iloc[there].to_list()) * n - sums
                exact = away if np.square(away.astype(float)).sum(axis=1).max() < 2.0**62 else away.astype(object)
                for at, square, result in zip(there, (exact * exact).sum(axis=1), away / n @ matrix, strict=True):
                    deviations[at], results[at] = int(square) if square < 2**63 else None, result
            return pd.DataFrame({"deviation": pd.array(deviations, "Int64"), "whitened": pd.Series(results, dtype=object)})

        return whitened(vector)


def fit_whitening(rows: DataFrame, vector_col: str, components: int) -> Whitening:
    """Learn to whiten vectors of whole numbers (``array<long>``, all of one length; see ``in_steps``).

    Every distinct vector counts once, null ones not at all. Entries are centred before they are
    multiplied, at the nearest whole number to their mean, so sums are exact and don't hang on
    the order of rows. Directions without variance give no component, so there may be
    fewer than asked for, and none for fewer than two distinct vectors.
    """
    ready_workers(rows.sparkSession)
    distinct = staged(rows.select(F.col(vector_col).alias("vector")).dropna().distinct(), "distinct-vectors")
    n = distinct.count()
    sums = summed(distinct, lambda x: x.sum(axis=0), "long")
    size = len(sums)
    if n < 2 or not size:
        return Whitening(n, sums, np.empty((size, 0)), np.empty(0), 0.0)
    centre = (2 * sums + n) // (2 * n)
    rest = (sums - n * centre) / n

    def products(vectors: np.ndarray) -> np.ndarray:
        centred = (vectors - centre).astype(float)
        return centred.T @ centred

    covariance = summed(distinct, products, "double").reshape(size, size) / n - np.outer(rest, rest)
    values, vectors = components_of(covariance)
    trace = np.trace(covariance)
    used = min(components, int((values > size * EPSILON * trace).sum()))
    matrix = vectors[:, :used] / np.sqrt(values[:used])

    def whitened_products(vectors: np.ndarray) -> np.ndarray:
        whitened = ((vectors - centre) - rest) @ matrix
        return whitened.T @ whitened

    error = summed(distinct, whitened_products, "double").reshape(used, used) / n - np.eye(used) if used else np.zeros((1, 1))
    return Whitening(n, sums, matrix, values[:used] / trace, float(np.abs(error).max()))
