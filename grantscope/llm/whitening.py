"""Whitening of embedding vectors: principal components by Golub-Kahan-Lanczos bidiagonalisation.

The vectors, less their mean, are the rows of a matrix X that never leaves the executors.  Only
products of X with a few columns travel, each as one small block of sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.session import stored

# Singular values below this share of the largest are rounding noise: squares of them get lost.
NOISE = 1e-7
# A component has settled once its residual falls below this share of the largest singular value.
SETTLED = 1e-14
# Entries count as whole steps of 1 / STEPS, so sums of them are exact in any order.
STEPS = 64
LARGEST_LEVEL = 2.0**40


def levels(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the entries of ``embedding`` in whole steps, rounded down.

    Vectors that are null or hold a null, infinite or undefined entry are left out.  Entries too
    large for exact sums count as the largest level.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    level = lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(LARGEST_LEVEL)), F.lit(-LARGEST_LEVEL)))
    return vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite)).select(
        "vec_id", F.transform("embedding", level).alias("levels")
    )


class Rows:
    """A stored table of ``levels`` seen as the matrix X: one centred row for each vector."""

    def __init__(self, table: DataFrame):
        self.table = table
        self.n, width = table.agg(F.count("*"), F.max(F.size("levels"))).first()
        self.width = width or 0
        self.sums = [0] * self.width
        self.base = np.zeros(self.width, dtype=np.int64)
        self.sums = [int(s) for s in self._total(lambda x: x.sum(axis=0), "long")]
        # The mean, as a whole number and the rest: subtracting both in turn loses no digits.
        self.base = np.array([s // max(1, self.n) for s in self.sums], dtype=np.int64)
        self.rest = np.array([s % max(1, self.n) for s in self.sums], dtype=np.int64)

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Levels less ``base``; vectors shorter than the longest are filled up with zeros."""
        lists = batch.column("levels")
        rows = np.zeros((len(lists), self.width), dtype=np.int64)
        rows[np.arange(self.width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
        return rows - self.base

    def _total(self, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
        """The sum of ``part(rows)`` over all rows: each task adds up its own, Spark the rest."""
        matrix = self.matrix

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    found = part(matrix(batch))
                    total = found if total is None else total + found
            if total is not None:
                yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

        cells = self.table.select("levels").mapInArrow(sums, f"cell long, value {kind}")
        found = cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toPandas()
        return found["value"].to_numpy()

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """(X left)ᵀ (X right) / n, from one pass over the rows."""
        mean = self.rest / self.n

        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return (centred @ left).T @ (centred @ right)

        return self._total(part, "double").reshape(left.shape[1], right.shape[1]) / self.n

    def variance(self) -> float:
        """The variances of all dimensions, added up."""
        mean = self.rest / self.n
        return float(self._total(lambda rows: ((rows - mean) ** 2).sum(keepdims=True), "double")[0]) / self.n

    def __getstate__(self) -> dict:
        # Tasks get all but the table itself.
        return {name: value for name, value in self.__dict__.items() if name != "table"}


@dataclass
class Components:
    """Unit directions as columns, and the standard deviation of the vectors along each."""

    directions: np.ndarray
    deviations: np.ndarray


def _orthonormal(columns: np.ndarray, against: np.ndarray, scale: float) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the basis ``against``."""
    for _ in range(2):
        columns = columns - against @ (against.T @ columns)
    basis, sizes, _ = np.linalg.svd(columns, full_matrices=False)
    basis = basis[:, sizes > 1e-12 * scale]
    return np.linalg.qr(basis - against @ (against.T @ basis))[0]


def _scaling(gram: np.ndarray, scale: float) -> np.ndarray:
    """The matrix that makes columns with the inner products ``gram`` orthonormal."""
    squares, turn = np.linalg.eigh((gram + gram.T) / 2)
    real = squares > (NOISE * scale) ** 2
    return turn[:, real] / np.sqrt(squares[real])


def principal_components(
    products: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int, wanted: int, block: int = 8
) -> Components:
    """The ``wanted`` largest components of the matrix X behind ``products``, largest first.

    Bidiagonalisation grows orthonormal columns V and U in turn, ``block`` columns a step: X V gives
    the next of U, Xᵀ U the next of V, and both are made orthogonal to all earlier ones.  U has a
    row for each vector, so it is never stored but kept as U = X W.  In these bases X is a small
    (block) bidiagonal matrix, whose singular values and vectors yield those of X.  Blocks find
    equal singular values together and need fewer passes.  Directions without variance are left out.
    """
    random = np.random.default_rng(0)
    v, w, pulled = (np.zeros((width, 0)) for _ in range(3))  # pulled = Xᵀ U
    new, scale, fresh = _orthonormal(random.normal(size=(width, block)), v, 1.0), 0.0, True
    while new.shape[1]:
        # X V, made orthogonal to U.
        m = w.shape[1]
        inner = products(np.hstack([w, new]), new)
        scale = max(scale, float(np.sqrt(np.trace(inner[m:]))))
        shared = inner[:m]
        next_w = (new - w @ shared) @ _scaling(inner[m:] - shared.T @ shared, scale)
        v = np.hstack([v, new])
        rest = np.zeros((width, 0))
        if next_w.shape[1]:
            # Xᵀ U, with what rounding left undone in U.
            inner = products(np.hstack([np.eye(width), w, next_w]), next_w)
            shared = inner[width : width + m]
            turn = _scaling(inner[width + m :] - shared.T @ shared, 0.0)
            next_pulled = (inner[:width] - pulled @ shared) @ turn
            w, pulled = np.hstack([w, (next_w - w @ shared) @ turn]), np.hstack([pulled, next_pulled])
            rest = next_pulled - v @ (v.T @ next_pulled)
        elif fresh:
            break  # a random direction outside V has no variance, so none has
        left, sizes, right = np.linalg.svd(pulled.T @ v, full_matrices=False)
        residuals = np.linalg.norm(rest @ left[left.shape[0] - rest.shape[1] :], axis=0)
        if len(sizes) >= wanted and (residuals[:wanted] <= SETTLED * sizes[0]).all() and not fresh:
            break
        new, fresh = _orthonormal(rest, v, scale), False
        if not new.shape[1]:
            # V holds all that its first block leads to: look for more elsewhere.
            new, fresh = _orthonormal(random.normal(size=(width, min(block, width - v.shape[1]))), v, 1.0), True
    left, sizes, right = np.linalg.svd(pulled.T @ v, full_matrices=False)
    kept = (sizes > NOISE * sizes.max(initial=0))[:wanted]
    return Components(v @ right[: len(kept)][kept].T, sizes[: len(kept)][kept])


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project ``vectors(vec_id, embedding)`` on their principal components, each scaled to variance 1.

    Returns a row for each usable vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (usable vectors), ``deviation`` (the squared distance from the mean in steps of
    1/64, times n squared: an exact whole number), ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity at most).  Vectors that are null or hold null or non-finite entries are left out, shorter
    ones are filled up with zeros, and repeated ones count each time.  Directions in which the vectors
    do not differ are no components, so equal vectors, or none, give no rows.
    """
    rows = Rows(stored(levels(vectors), "vector-levels"))
    found = Components(np.zeros((rows.width, 0)), np.zeros(0))
    if rows.n and rows.width:
        found = principal_components(rows.products, rows.width, components)
    scaled = found.directions / found.deviations
    error, shares = 0.0, []
    if scaled.shape[1]:
        error = float(np.abs(rows.products(scaled, scaled) - np.eye(scaled.shape[1])).max())
        shares = (found.deviations**2 / rows.variance()).tolist()

    n, mean = rows.n, rows.rest / max(1, rows.n)
    squared_rest = sum(int(r) ** 2 for r in rows.rest)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = rows.matrix(batch)
            # (n x - S)² added up, with x and S less their whole means, in numbers of any length.
            squares, crossed = (x * x).sum(axis=1).tolist(), (x @ rows.rest).tolist()
            deviation = [Decimal(n * n * a - 2 * n * b + squared_rest) for a, b in zip(squares, crossed)]
            whitened = pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(deviation, pa.decimal128(38, 0)), whitened],
                ["vec_id", "deviation", "whitened"],
            )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    projected = rows.table.mapInArrow(project, f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares) if shares else F.array().cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
