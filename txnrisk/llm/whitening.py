"""Whitening of embeddings with eigenvectors that are exact to double precision.

Vectors are put on a grid of whole numbers (``STEPS`` to a unit), so their sums, and the products of
what is left after centring, are whole numbers too and do not depend on how rows are
dealt to tasks. Three passes run in Spark tasks: sums, covariance, and the covariance of the
whitened vectors as a check. The driver only sees matrices as wide as a vector.

The eigenvectors of the covariance come from a single-precision solver. Steps of the
Ogita-Aishima iteration, which are matrix products alone, then double their correct digits,
first in double and last in extended precision. Eigenvalues too close to be told apart
by such a step are separated by solving the small problem that their vectors span.

Left out are vectors that are null, that hold a null or non-finite entry, or one of
``LARGEST`` or more, and those of another length than most (the longest such length on ties).
Repeated rows count. Directions without variance are no components, so equal vectors, or a single
one, give none, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.arrays import bound_batches

STEPS, SHIFT = 64, 1_000_000
LARGEST = 2.0**55
ITERATIONS = 12


def on_grid(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a list column as rows of whole numbers, and a mask of their places."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), width), False)
    flat = column.filter(fits).flatten().cast(pa.float64()).fill_null(np.nan)
    vectors = flat.to_numpy(zero_copy_only=False).reshape(-1, width)
    good = (np.abs(vectors) < LARGEST).all(axis=1)
    mask = fits.to_numpy(zero_copy_only=False).copy()
    mask[mask] = good
    return np.floor(vectors[good] * STEPS).astype(np.int64) + SHIFT, mask


def improve(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One Ogita-Aishima step: better eigenvectors, their eigenvalues by falling size, and the size of the step.

    Works in the precision of its input. Eigenvalues closer than the error of ``vectors``
    are told apart within the space of their own vectors.
    """
    overlap = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    inner = vectors.T @ matrix @ vectors
    inner = (inner + inner.T) / 2  # or rounding, divided by a small gap, would bend the vectors towards each other
    values = np.diag(inner) / (1 - np.diag(overlap))
    size = lambda m: np.linalg.norm(m.astype(np.float64))
    spread = 2 * (size(inner - np.diag(values)) + size(matrix) * size(overlap))
    gap = values[None, :] - values[:, None]
    close = np.abs(gap) <= spread
    change = np.where(close, overlap / 2, (inner + values * overlap) / np.where(close, 1, gap))
    order = np.argsort(-values)
    vectors, values = (vectors + vectors @ change)[:, order], values[order]
    ends = np.flatnonzero(-np.diff(values) > spread) + 1
    for cluster in np.split(np.arange(len(values)), ends):
        if len(cluster) > 1:
            some, middle = vectors[:, cluster], values[cluster].mean()
            part = some.T @ (matrix @ some - middle * some)
            found, turn = np.linalg.eigh(part.astype(np.float64))
            vectors[:, cluster], values[cluster] = some @ turn[:, ::-1].astype(matrix.dtype), middle + found[::-1]
    return vectors, values, size(change)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix by falling size, and its unit eigenvectors as columns."""
    scale = max(float(np.abs(matrix).max(initial=0)), np.finfo(np.float64).tiny)
    wide = matrix.astype(np.longdouble) / scale
    _, vectors = np.linalg.eigh(wide.astype(np.float32))
    for precision in (np.float64, np.longdouble):
        vectors, exact, last = vectors.astype(precision), wide.astype(precision), np.inf
        for _ in range(ITERATIONS):
            vectors, values, change = improve(exact, vectors)
            if change < 1e-15 or change > last / 2:  # settled, or down to rounding
                break
            last = change
    vectors /= np.sqrt((vectors**2).sum(axis=0))
    return (values * scale).astype(np.float64), vectors.astype(np.float64)


@dataclass
class Whitening:
    """What :func:`fit` has found. Column ``k`` of ``projection`` is an eigenvector over the root of its eigenvalue."""

    width: int
    n: int
    sums: np.ndarray          # of the vectors on the grid, per dimension
    projection: np.ndarray
    explained: list[float]    # share of the variance, per component
    identity_error: float = 0.0

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as a whole number and the rest."""
        whole = np.rint(self.sums / max(self.n, 1)).astype(np.int64)
        return whole, (self.sums - self.n * whole) / max(self.n, 1)

    def whiten(self, grid: np.ndarray) -> np.ndarray:
        whole, rest = self.centre()
        return ((grid - whole) - rest) @ self.projection

    def deviations(self, grid: np.ndarray) -> pa.Array:
        """Squared distances from the mean, times n squared; null where a long is too short.

        Whole numbers wrap around on the way, which leaves a result that fits exact.
        """
        exact = ((self.n * grid - self.sums) ** 2).sum(axis=1)
        whole, rest = self.centre()
        about = ((self.n * ((grid - whole) - rest)) ** 2).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=about > 9.2e18)


def _sums(vectors: DataFrame, width: int) -> tuple[int, np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(width + 1, np.int64)
        for batch in batches:
            grid, _ = on_grid(batch.column(0), width)
            sums += np.append(grid.sum(axis=0), len(grid))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(sums)], names=["place", "total"])

    parts = vectors.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.zeros(width + 1, np.int64)
    for row in parts.collect():
        found[row["place"]] = row["total"]
    return int(found[-1]), found[:-1]


def _products(vectors: DataFrame, width: int, size: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of ``prepare``'s rows times themselves, a matrix of ``size``.

    Every partition adds up its own matrix; the rows of these matrices are then summed in tasks of their own.
    """
    def rows(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.list_(pa.float64()))], names=["place", "totals"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            some = prepare(on_grid(batch.column(0), width)[0])
            total += some.T @ some
        yield rows(dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            totals = batch.column(1).flatten().to_numpy().reshape(-1, size)
            for place, values in zip(batch.column(0).to_pylist(), totals):
                found[place] = found[place] + values if place in found else values
        yield rows(found)

    kind = "place long, totals array<double>"
    parts = vectors.mapInArrow(multiply, kind).repartition("place").mapInArrow(add, kind)
    out = np.zeros((size, size))
    for row in parts.collect():
        out[row["place"]] = row["totals"]
    return out


def fit(rows: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """Find up to ``components`` components of the vectors in ``column``."""
    bound_batches(rows.sparkSession)
    vectors = rows.select(column).where(F.size(column) > 0)
    common = vectors.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 1
    n, sums = _sums(vectors, width)
    model = Whitening(width, n, sums, np.zeros((width, 0)), [])
    if not n:
        return model
    whole, rest = model.centre()
    products = _products(vectors, width, width, lambda grid: (grid - whole).astype(np.float64))
    covariance = products.astype(np.longdouble) / n - np.outer(rest.astype(np.longdouble), rest)
    values, found = eigenvectors(covariance)
    real = values[:components] > max(values[0], 0) * width * np.finfo(np.float64).eps
    values, found = values[:components][real], found[:, :components][:, real]
    model.projection = found / np.sqrt(values)
    model.explained = (values / float(np.trace(covariance))).tolist() if len(values) else []
    if len(values):
        again = _products(vectors, width, len(values), model.whiten) / n
        model.identity_error = float(np.abs(again - np.eye(len(values))).max())
    return model


def transform(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The rows with a usable vector, with ``whitened`` (array<double>) and ``deviation`` (long) in place of ``column``.

    Other columns stay, but for those of these two names.
    """
    bound_batches(rows.sparkSession)
    kept = [c for c in rows.columns if c not in (column, "whitened", "deviation")]
    source = rows.select(*[f"`{c}`" for c in kept], column)
    names = [*kept, "whitened", "deviation"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid, mask = on_grid(batch.column(len(kept)), model.width)
            white = np.ascontiguousarray(model.whiten(grid))
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))
            others = [c.filter(pa.array(mask)) for c in batch.columns[:len(kept)]]
            yield pa.RecordBatch.from_arrays([*others, lists, model.deviations(grid)], names=names)

    fields = [source.schema[c] for c in kept]
    return source.mapInArrow(run, T.StructType(
        [*fields, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())]))
