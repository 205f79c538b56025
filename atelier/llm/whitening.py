"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

Components are eigenvectors of the covariance, found by Jacobi-Davidson.  The covariance
itself is never formed.  It only acts on a few vectors at a time, in one pass over the
centred rows in which every task sums its own part.  All wanted components advance together:

1. Rayleigh-Ritz gives the best eigenpairs that the current subspace holds.
2. Pairs whose residual has reached double precision are locked and projected out.
3. For every other pair, a few steps of MINRES solve the projected correction equation, and
   the corrections extend the subspace.  One pass serves one step of all pairs.

So the number of passes doesn't depend on the number of rows.

Embeddings are first rounded to a grid of whole numbers, so that sums and centred values
are exact and don't depend on the order of rows.  Vectors are left out if they are null or
empty, or hold entries that are null, not finite or beyond ``FURTHEST`` steps of the grid.
Vectors of different lengths are whitened apart.  A component of no variance is left out, as it
can't be scaled; so a vector without any other has none.  Repeated rows each count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.session import checkpoint_root

#: Steps of MINRES for each correction, and corrections before giving up.
INNER_STEPS, OUTER_STEPS = 6, 200
#: Size at which the subspace starts afresh from its best vectors, in wanted components.
RESTART = 4
#: Steps of the grid from zero within which exact sums hold billions of rows.
FURTHEST = 1 << 30
#: Bytes of vectors that are stored and multiplied at a time.
BLOCK_BYTES = 8 << 20
#: Partial sums that one task or the driver adds up.
FAN_IN = 64


def on_grid(vector: Column, step: float, shift: int) -> Column:
    """An embedding in steps of ``1 / step``, rounded down, plus ``shift``; null if an entry has no such number."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * step) < FURTHEST))
    return F.when(good, F.transform(vector, lambda c: F.floor(c.cast("double") * step).cast("bigint") + shift))


@dataclass
class Covariance:
    """The covariance of stored vectors, known by what it does to others."""

    blocks: DataFrame
    rows: int
    sums: np.ndarray

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``part`` over all centred rows, a block at a time."""
        rows, sums = self.rows, self.sums

        def summed(values: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            total = None
            for value in values:
                total = value if total is None else total + value
            if total is not None:
                yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

        def of_blocks(batches):
            packed = (b.as_py() for batch in batches for b in batch.column(0))
            return summed(part(centred(np.frombuffer(b, np.int64).reshape(-1, len(sums)), rows, sums)) for b in packed)

        def of_totals(batches):
            return summed(np.frombuffer(b.as_py()) for batch in batches for b in batch.column(0))

        totals = self.blocks.mapInArrow(of_blocks, "total binary")
        if self.blocks.rdd.getNumPartitions() > FAN_IN:
            totals = totals.repartition(FAN_IN).mapInArrow(of_totals, "total binary")
        return np.sum([np.frombuffer(r.total) for r in totals.collect()], axis=0)

    def __matmul__(self, vectors: np.ndarray) -> np.ndarray:
        return self.total(lambda rows: (rows.T @ (rows @ vectors)).ravel()).reshape(vectors.shape) / self.rows


def centred(vectors: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean; whole numbers until the division, so nothing is lost to a large mean."""
    return (vectors * rows - sums) / rows


def stored(vectors: DataFrame, length: int) -> Covariance:
    """Pack vectors of one length (one column) into blocks and sum them up."""

    def packed(batches):
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
            for start in range(0, len(rows), step := max(1, BLOCK_BYTES // (8 * length))):
                part = rows[start : start + step]
                yield pa.RecordBatch.from_pydict({"block": [part.tobytes()], "rows": [len(part)], "sums": [part.sum(axis=0).tolist()]})

    blocks = vectors.mapInArrow(packed, "block binary, rows bigint, sums array<bigint>").checkpoint()
    sums = blocks.select("rows", F.posexplode("sums")).groupBy("pos").agg(F.sum("rows").alias("rows"), F.sum("col").alias("total")).orderBy("pos").collect()
    return Covariance(blocks.select("block"), sums[0].rows, np.array([r.total for r in sums], np.int64))


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column, all advanced by the same products."""
    norm = lambda columns: np.linalg.norm(columns, axis=0)
    inverse = lambda size: np.divide(1, size, out=np.zeros_like(size), where=size > 0)
    beta = norm(right)
    solution, earlier, current = np.zeros_like(right), np.zeros_like(right), right * inverse(beta)
    ahead, two_ahead = np.zeros_like(right), np.zeros_like(right)
    cosine, sine, last_cosine, last_sine = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    rest, link = beta.copy(), np.zeros_like(beta)
    for _ in range(steps):
        product = apply(current)
        alpha = (current * product).sum(axis=0)
        product = product - alpha * current - link * earlier
        following = norm(product)
        # Two old rotations and a new one turn the next column of the tridiagonal matrix into a triangular one.
        far, near = last_sine * link, last_cosine * link
        side, pivot = cosine * near + sine * alpha, cosine * alpha - sine * near
        size = np.hypot(pivot, following)
        last_cosine, last_sine, cosine, sine = cosine, sine, pivot * inverse(size), following * inverse(size)
        direction = (current - side * ahead - far * two_ahead) * inverse(size)
        solution += cosine * rest * direction
        rest = -sine * rest
        two_ahead, ahead = ahead, direction
        earlier, current, link = current, product * inverse(following), following
    return solution


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The directions that ``new`` adds to ``basis``."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    left, sizes, _ = np.linalg.svd(new, full_matrices=False)
    added = left[:, sizes > 1e-8]
    added = added - basis @ (basis.T @ added)
    return np.linalg.qr(added)[0] if added.size else added


def jacobi_davidson(matrix, length: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric positive ``matrix``, falling, and their unit vectors.

    ``matrix`` only has to support ``matrix @ vectors``.
    """
    rng = np.random.default_rng(seed)
    locked, values = np.zeros((length, 0)), np.zeros(0)
    basis = np.linalg.qr(rng.normal(size=(length, wanted)))[0]
    products = matrix @ basis
    for _ in range(OUTER_STEPS):
        small = basis.T @ products
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, basis, products = ritz[::-1], basis @ turn[:, ::-1], products @ turn[:, ::-1]
        left = wanted - len(values)
        residuals = products[:, :left] - ritz[:left] * basis[:, :left]
        residuals -= locked @ (locked.T @ residuals)
        reached = np.linalg.norm(residuals, axis=0) <= length * np.finfo(float).eps * max([ritz[0], *values[:1]])
        # Locked from the largest on, so that none is passed over for a smaller one.
        done = int(np.logical_and.accumulate(reached).sum())
        locked, values = np.column_stack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        if len(values) == wanted:
            return values, locked
        size = basis.shape[1] if basis.shape[1] <= RESTART * wanted else 2 * wanted
        basis, products = basis[:, done:size], products[:, done:size]
        aims, vectors = ritz[done:left], basis[:, : left - done]

        def projected(columns: np.ndarray) -> np.ndarray:
            columns = columns - locked @ (locked.T @ columns)
            return columns - vectors * (vectors * columns).sum(axis=0)

        def corrected(columns: np.ndarray) -> np.ndarray:
            return projected(matrix @ columns - aims * columns)

        known = np.column_stack([locked, basis])
        added = orthonormal(minres(corrected, -projected(residuals[:, done:]), INNER_STEPS), known)
        basis, products = np.column_stack([basis, added]), np.column_stack([products, matrix @ added])
    raise ArithmeticError(f"{wanted - len(values)} of {wanted} components did not converge")


def whitening_of(covariance: Covariance, wanted: int) -> tuple[np.ndarray, np.ndarray, float]:
    """What to multiply centred vectors by, the share of variance each component explains, and how far
    the whitened vectors' covariance is from the identity at most."""
    length = len(covariance.sums)
    values, vectors = jacobi_davidson(covariance, length, min(wanted, length))
    varied = values > length * np.finfo(float).eps * values[0]
    values, scaled = values[varied], vectors[:, varied] / np.sqrt(values[varied])
    trace = covariance.total(lambda rows: np.array([np.square(rows).sum()]))[0] / covariance.rows

    def moments(rows: np.ndarray) -> np.ndarray:
        white = rows @ scaled
        return np.vstack([white.T @ white, white.sum(axis=0)]).ravel()

    products, sums = np.split(covariance.total(moments).reshape(len(values) + 1, len(values)) / covariance.rows, [len(values)])
    error = np.abs(products - sums.T @ sums - np.eye(len(values))).max(initial=0)
    return scaled, values / trace if trace else values, float(error)


def _applied(vector: Column, covariance: Covariance, scaled: np.ndarray) -> Column:
    rows, sums = covariance.rows, covariance.sums

    @F.arrow_udf("deviation bigint, whitened array<double>")
    def applied(vectors: pa.Array) -> pa.Array:
        found = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(sums))
        apart = found * rows - sums
        fits = np.square(apart.astype(float)).sum(axis=1) < 2.0**63
        white = centred(found, rows, sums) @ scaled
        lists = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())
        return pa.StructArray.from_arrays([pa.array(np.square(apart).sum(axis=1), mask=~fits), lists], ["deviation", "whitened"])

    return applied(vector)


EMPTY = {"whitened": "array<double>", "explained": "array<double>", "n": "bigint", "deviation": "bigint", "identity_error": "double"}


def whiten(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", wanted: int = 32, step: float = 64.0, shift: int = 0) -> DataFrame:
    """Up to ``wanted`` whitened components of every embedding, strongest first.

    Returns ``vec_id``, the ``whitened`` components, the share of variance that each one ``explained``, and for checks
    the number of vectors ``n``, the squared ``deviation`` of ``n`` times the vector on the grid from the sum of all
    (null if beyond 64 bits), and the ``identity_error`` of the whitened vectors' covariance.
    """
    checkpoint_root(embeddings.sparkSession)
    vectors = embeddings.select(F.col(vec_id).alias("vec_id"), on_grid(F.col(vector), step, shift).alias("x")).where(F.size("x") > 0)
    parts = []
    for length in sorted(r[0] for r in vectors.select(F.size("x")).distinct().collect()):
        alike = vectors.where(F.size("x") == length)
        covariance = stored(alike.select("x"), length)
        scaled, explained, error = whitening_of(covariance, wanted)
        parts.append(alike.select("vec_id", _applied(F.col("x"), covariance, scaled).alias("done")).select(
            "vec_id", "done.whitened", F.array(*map(F.lit, explained.tolist())).cast("array<double>").alias("explained"),
            F.lit(covariance.rows).cast("bigint").alias("n"), "done.deviation", F.lit(error).alias("identity_error"),
        ))
    return reduce(DataFrame.unionByName, parts) if parts else vectors.select(
        "vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in EMPTY.items()]
    )

