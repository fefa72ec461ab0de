"""Whitening of vectors along their leading principal components.

The components are found by the Jacobi-Davidson method. The covariance matrix is never built: each
step only needs its product with a few vectors, which is one distributed pass over the centred rows.
A small subspace gives the best approximations it holds (Rayleigh-Ritz). Each that isn't exact yet
gets a correction, the solution of a projected equation found by a few steps of MINRES, and the
corrections widen the subspace. All open components share their passes, and exact ones are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import stored
from taxrecon.llm.vectors import matrix

_BLOCK = 4096
_EXACT = 16 * np.finfo(float).eps  # of a residual, relative to the largest eigenvalue
_INNER, _WIDEST = 8, 48
Product = Callable[[np.ndarray], np.ndarray]


def _summed(df: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray], zero: np.ndarray) -> np.ndarray:
    """The sum of an array over all batches: tasks add up their own, then a few tasks add up those."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = zero.copy()
        for batch in batches:
            total += of_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = zero.copy()
        for batch in batches:
            for part in batch.column("part"):
                total += np.frombuffer(part.as_buffer(), zero.dtype).reshape(zero.shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

    parts = df.mapInArrow(own, "part binary").repartition(4).mapInArrow(add_up, "part binary").collect()
    return sum((np.frombuffer(r.part, zero.dtype).reshape(zero.shape) for r in parts), zero.copy())


def _corrections(product: Product, ritz: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions t of (I - QQ')(V - value I)(I - QQ') t = -residual, one per column.

    ``ritz`` is Q. The columns go through MINRES side by side and share the products with V.
    """

    def project(columns: np.ndarray) -> np.ndarray:
        return columns - ritz @ (ritz.T @ columns)

    right = project(project(-residuals))
    size = np.linalg.norm(right, axis=0)
    basis, last = right / np.maximum(size, 1e-300), np.zeros_like(right)
    found, step, step_before = (np.zeros_like(right) for _ in range(3))
    left, link = size.copy(), np.zeros_like(size)
    cos, cos_before, sin, sin_before = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(_INNER):
        new = project(product(basis) - values * basis)
        diagonal = (basis * new).sum(axis=0)
        new = project(new - diagonal * basis - link * last)
        next_link = np.linalg.norm(new, axis=0)
        pivot = cos * diagonal - cos_before * sin * link
        above, above_that = sin * diagonal + cos_before * cos * link, sin_before * link
        length = np.maximum(np.hypot(pivot, next_link), 1e-300)
        cos_before, sin_before, cos, sin = cos, sin, pivot / length, next_link / length
        step_before, step = step, (basis - above_that * step_before - above * step) / length
        found += cos * left * step
        left = -sin * left
        last, basis, link = basis, new / np.maximum(next_link, 1e-300), next_link
        if (np.abs(left) <= 0.01 * size).all():
            break
    return project(found)


def _orthonormal(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to ``basis``."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-300)
    for _ in range(3):
        columns = columns - basis @ (basis.T @ columns)
        columns, triangle = np.linalg.qr(columns)
        columns = columns[:, np.abs(np.diag(triangle)) > 1e-8]
    return columns


def leading_eigenvectors(product: Product, dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors, as columns.

    ``product`` multiplies the matrix, which has no negative eigenvalues, with some columns. The
    search goes on until every residual is as small as double precision lets it be.
    """
    count = min(count, dimensions)
    random = np.random.default_rng(11)
    basis = _orthonormal(random.normal(size=(dimensions, min(dimensions, count + 4))), np.zeros((dimensions, 0)))
    image = product(basis)
    best, idle = np.inf, 0
    while True:
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz = basis @ turn[:, :count]
        residuals = image @ turn[:, :count] - ritz * values[:count]
        sizes = np.linalg.norm(residuals, axis=0) / max(values[0], 1e-300)
        open_ = np.flatnonzero(sizes > _EXACT)
        idle = 0 if sizes.max() < best / 2 else idle + 1
        best = min(best, sizes.max())
        # Adding up very many rows leaves a little more noise than the limit allows for.
        if not len(open_) or values[0] <= 0 or idle >= 3 and best < 1e-12:
            return values[:count], ritz
        if idle >= 50:
            raise RuntimeError(f"no further progress at a residual of {best:.0e}")
        if basis.shape[1] + len(open_) > min(_WIDEST, dimensions):
            keep = min(2 * count, basis.shape[1])
            basis, image = basis @ turn[:, :keep], image @ turn[:, :keep]
        more = _orthonormal(_corrections(product, ritz, values[open_], residuals[:, open_]), basis)
        if not more.shape[1]:
            more = _orthonormal(random.normal(size=(dimensions, 1)), basis)
        basis, image = np.hstack([basis, more]), np.hstack([image, product(more)])


def _centred(df: DataFrame, total: list[int], rows: int, kind: str) -> DataFrame:
    """Blocks of rows: their ids, and their distance from the mean as doubles."""
    whole = np.array([t // rows for t in total], np.int64)
    rest = np.array([t % rows / rows for t in total])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                values = (_whole(part.column("vector")) - whole) - rest
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id"))
                yield pa.RecordBatch.from_arrays([ids, pa.array([values.tobytes()])], names=["ids", "values"])

    return df.mapInArrow(run, f"ids array<{kind}>, values binary")


def _whole(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _whiten_alike(df: DataFrame, size: int, count: int) -> DataFrame:
    """``whiten`` for vectors of one length."""
    kind = dict(df.dtypes)["id"]
    sums = _summed(df.select("vector"), lambda b: np.append(_whole(b.column("vector")).sum(axis=0), b.num_rows), np.zeros(size + 1, np.int64))
    total, rows = sums[:-1].tolist(), int(sums[-1])
    blocks = stored(_centred(df, total, rows, kind), "centred")

    def of(value) -> np.ndarray:
        return np.frombuffer(value.as_buffer()).reshape(-1, size)

    def product(columns: np.ndarray) -> np.ndarray:
        def of_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(of(v).T @ (of(v) @ columns) for v in batch.column("values"))

        return _summed(blocks.select("values"), of_batch, np.zeros(columns.shape)) / rows

    trace = _summed(
        blocks.select("values"), lambda b: sum((of(v) ** 2).sum(axis=0) for v in b.column("values")), np.zeros(size)
    ).sum() / rows
    values, vectors = leading_eigenvectors(product, size, count)
    some = values > 1e-12 * trace
    scaled = vectors[:, some] / np.sqrt(values[some])

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        white = [of(v) @ scaled for v in batch.column("values")]
        return sum(np.vstack([w.T @ w, w.sum(axis=0)]) for w in white)

    error = None
    if some.any():
        found = _summed(blocks.select("values"), moments, np.zeros((some.sum() + 1, some.sum()))) / rows
        error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(some.sum())).max())
    explained = (values / trace).tolist() if trace > 0 else [None] * len(values)
    whole, rest = np.array([t // rows for t in total]), np.array([t % rows for t in total])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, value in zip(batch.column("ids"), batch.column("values")):
                centred, n = of(value), len(ids)
                white = np.full((n, len(values)), np.nan)
                white[:, some] = centred @ scaled
                # Entries and mean are whole numbers over ``rows``, so this is exact while it fits.
                far = np.rint(centred + rest / rows).astype(np.int64) * rows - rest
                fits = ((centred * rows) ** 2).sum(axis=1) < 9.2e18
                deviation = pa.array((far**2).sum(axis=1), mask=~fits)
                at = np.repeat(np.arange(n), len(values))
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(pa.array(at)), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), n)),
                     pa.array(np.full(len(at), rows)), deviation.take(pa.array(at)),
                     pa.array(white.ravel(), from_pandas=True), pa.array(explained * n, pa.float64()),
                     pa.array([error] * len(at), pa.float64())],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return blocks.mapInArrow(
        project, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )


def whiten(df: DataFrame, id: str, vector: str, count: int = 8) -> DataFrame:
    """One row per row and leading component of its vectors, of which there are ``count`` at most.

    ``vector`` holds arrays of whole numbers, so that sums are exact in any order; scale fractions
    up first. Columns: ``id``; ``component`` from 1, by falling variance; ``n`` rows; ``deviation``,
    the squared distance from the mean times n squared (exact; null where it exceeds a long);
    ``whitened``, the coordinate along the component in standard deviations; ``explained``, the
    component's share of the variance; and ``identity_error``, how far the covariance of all
    whitened coordinates is from the identity.

    Vectors that are null, empty or hold a null are left out. Vectors of another length are whitened
    by themselves. Repeated rows count each, and null ids are kept. Along a component without
    variance ``whitened`` is null; equal vectors have no ``explained`` share either.
    """
    kind = dict(df.dtypes)[id]
    rows = df.select(F.col(id).alias("id"), F.col(vector).cast("array<long>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & ~F.exists("vector", F.isnull))
    sizes = [r[0] for r in rows.select(F.size("vector").alias("size")).distinct().orderBy("size").collect()]
    found = df.sparkSession.createDataFrame(
        [], f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    for i, size in enumerate(sizes):
        own = _whiten_alike(rows.where(F.size("vector") == size), size, count)
        found = found.unionByName(own) if i else own
    return found.withColumnRenamed("id", id)
