"""Whitened vectors from a block Jacobi-Davidson iteration that never forms the covariance.

The leading eigenvectors of the covariance come from a search space that only grows
by products of the covariance with a few vectors.  Each product is one pass
over the table: centred rows times the vectors, and back.  A new direction for
an eigenvector estimate solves the projected correction equation by some steps of
MINRES; all estimates take their steps together, so that a step is one pass.
Estimates whose residual has reached double precision are locked: they stay in
the search space but are corrected no more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.stored import stored

#: Whole-number coordinates: floor(SCALE * value) + SHIFT.
SCALE, SHIFT = 64, 1_000_000

#: Entries beyond this size are treated like non-finite ones, so that all sums stay exact.
LARGEST = 1e6

COMPONENTS = 32

#: Steps of the inner solver, and search space at most, as a multiple of the wanted components.
INNER_STEPS = 6
SPACE = 4

#: A residual of so many units in the last place of the largest eigenvalue counts as double precision.
UNITS = 64

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Directions of new outside of space, which is orthonormal; the ones inside go."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(3):
        new = new - space @ (space.T @ new)
        lengths = np.linalg.norm(new, axis=0)
        new = new[:, lengths > 1e-12] / lengths[lengths > 1e-12]
        if not new.shape[1]:
            return new
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10]
    return new


def _minres(product: Product, shifts: np.ndarray, known: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t, outside of known, of (A - shift) t = right, one for each column."""
    outside = lambda x: x - known @ (known.T @ x)
    v = outside(right)
    beta = np.linalg.norm(v, axis=0)
    live = beta > 0
    v = v / np.where(live, beta, 1)
    before, solution = np.zeros_like(v), np.zeros_like(v)
    w = w_before = np.zeros_like(v)
    rest, beta_in = beta.copy(), np.zeros_like(beta)
    c, s, c_before, s_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        p = outside(product(v) - v * shifts) - before * beta_in
        alpha = (v * p).sum(0)
        p -= v * alpha
        beta_out = np.linalg.norm(p, axis=0)
        # Two earlier plane rotations act on the new column of the tridiagonal matrix, a third clears its last entry.
        far, near = s_before * beta_in, c * c_before * beta_in + s * alpha
        corner = c * alpha - s * c_before * beta_in
        size = np.hypot(corner, beta_out)
        live &= size > 1e-14 * (np.abs(shifts) + size)
        safe = np.where(live, size, 1)
        c_before, s_before, c, s = c, s, np.where(live, corner / safe, 1), np.where(live, beta_out / safe, 0)
        w_before, w = w, (v - w * near - w_before * far) / safe
        solution += np.where(live, c * rest, 0) * w
        rest = -s * rest
        live &= beta_out > 1e-14 * (np.abs(shifts) + np.abs(alpha))
        before, v, beta_in = v, p / np.where(beta_out > 0, beta_out, 1), beta_out
        if not live.any():
            break
    return outside(solution)


def leading_eigenvectors(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their vectors, of a symmetric matrix without negative eigenvalues.

    The matrix is known by its product with a few columns only.
    """
    wanted = min(wanted, size)
    space = _orthonormal(np.random.default_rng(11).standard_normal((size, min(size, wanted + 8))), np.zeros((size, 0)))
    image = product(space)
    while True:
        inner = space.T @ image
        values, mixed = np.linalg.eigh((inner + inner.T) / 2)
        values, mixed = values[::-1], mixed[:, ::-1]
        vectors, images = space @ mixed, image @ mixed
        residuals = (images - vectors * values)[:, :wanted]
        open_ = np.linalg.norm(residuals, axis=0) > UNITS * np.finfo(float).eps * max(values[0], 0)
        if not open_.any() or space.shape[1] == size:
            return values[:wanted], vectors[:, :wanted]
        if space.shape[1] + open_.sum() > SPACE * wanted:
            space = np.linalg.qr(vectors[:, : 2 * wanted])[0]
            image = product(space)
        further = _minres(product, values[:wanted][open_], vectors[:, :wanted], -residuals[:, open_], INNER_STEPS)
        new = _orthonormal(np.concatenate([further, residuals[:, open_]], 1) if not np.isfinite(further).all() else further, space)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(space.shape[1]).standard_normal((size, 4)), space)
        space, image = np.concatenate([space, new], 1), np.concatenate([image, product(new)], 1)


def _whole(rows: DataFrame) -> DataFrame:
    """(vec_id, x) of the vectors that take part, as whole numbers."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST)
    given = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.forall("embedding", fits) & (F.size("embedding") > 0))
    return given.select("vec_id", F.transform("embedding", lambda c: (F.floor(c * SCALE) + SHIFT).cast("long")).alias("x"))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(len(batch), size)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of (vec_id, embedding) rows, a row for each vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (vectors that were
    fitted), deviation (exact squared distance from the mean of the whole-number
    coordinates, times n squared; null if no long can hold it), whitened, explained
    (share of the variance) and identity_error (how far the covariance of the
    whitened coordinates is from the identity, at most, in any entry).

    Vectors that are null or empty, hold a null, a non-finite or a huge number, or are of another
    length than most take no part.  Repeated rows count each time.
    Directions without variance are no components, so equal vectors give no rows.
    """
    rows = stored(_whole(vectors), "whitening-rows")
    lengths = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").limit(1).collect()
    out = f"vec_id {dict(rows.dtypes)['vec_id']}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], out)
    size, n = lengths[0]["size"], lengths[0]["n"]
    rows = rows.where(F.size("x") == size)

    def summed(part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
        """Sum over all rows of an array that part makes of a block of rows; tasks send one array each to the sum."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if len(batch):
                    own = part(_matrix(batch, size)).ravel()
                    total = own if total is None else total + own
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

        added = rows.select("x").mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
        table = added.toArrow().sort_by("at")
        return table.column("value").to_numpy()

    sums = summed(lambda x: x.sum(0), "long")
    centred = lambda x: (n * x - sums) / n

    def product(columns: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(columns)

        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ columns)

        return summed(part, "double").reshape(columns.shape) / n

    variance = summed(lambda x: np.square(centred(x)).sum(0), "double").sum() / n
    values, directions = leading_eigenvectors(product, size, components) if variance > 0 else (np.zeros(1), np.zeros((size, 1)))
    kept = values > 1e-12 * variance
    if not kept.any():
        return vectors.sparkSession.createDataFrame([], out)
    values, scaled = values[kept], directions[:, kept] / np.sqrt(values[kept])
    identity_error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    explained = values / variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _matrix(batch, size)
            apart = n * x - sums
            fits = np.square(apart.astype(float)).sum(1) < 2.0**62
            deviation = np.square(np.where(fits[:, None], apart, 0)).sum(1)
            columns = [
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, n)),
                pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)),
                pa.array((centred(x) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * k, identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, out)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on the 32 leading components of their covariance."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
