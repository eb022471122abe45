"""Embeddings projected on their leading principal components, each scaled to unit variance.

The components come from subspace iteration: a polynomial of the covariance V is applied to a
block of directions, one pass over the vectors per degree.  The Chebyshev polynomial stays
small over the unwanted part of the spectrum and grows fast above it, so a few tens of passes
tell apart eigenvalues that lie close together.  The driver holds the block alone, never V or
the vectors; it stops once the residuals certify the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.sinks.interim import saved

#: Directions iterated together; more than are wanted, so that the wanted ones lie well above the rest.
BLOCK = 32
DEGREE = 10
#: Single-vector steps that find the lower end of the spectrum.
BOUND_STEPS = 8
MOST_ROUNDS = 40
#: Largest residual of a certified component, as a share of the largest eigenvalue.
TOLERANCE = 1e-12
SCALE = 256
LONG_MAX = 2.0**63


@dataclass
class Whitening:
    """What scores a vector x: count and sums of the fitted vectors, components as columns, their eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    total: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.components / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Exact squared distance from the mean, times n squared; null where a long cannot hold it."""
        apart = self.n * x - self.sums
        rough = (apart.astype(np.float64) ** 2).sum(1)
        return pa.array((apart * apart).sum(1), mask=rough >= LONG_MAX * (1 - 1e-9))


def whole_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has finite entries only, with the vector as whole numbers in ``x``."""
    finite = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return rows.filter(F.col(vector_col).isNotNull() & finite).withColumn(
        "x", F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE).cast("bigint"))
    )


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all vectors of what ``part`` gives for a block of them; added up on the cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch.column(0)).astype(np.float64)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "amount"])

    out = np.zeros(int(np.prod(shape)))
    for cell, amount in vectors.select("x").mapInArrow(run, "cell long, amount double").groupBy("cell").agg(F.sum("amount")).collect():
        out[cell] = amount
    return out.reshape(shape)


def chebyshev(apply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, applied: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """The block under a polynomial that is small from ``low`` to ``high`` and about 1 at ``top``.

    ``applied`` is the operator's result for the block, which is known already.
    """
    centre, half = (low + high) / 2, max((high - low) / 2, 1e-9 * abs(top) + 1e-300)
    sigma = first = half / (top - centre)
    before, now = block, (applied - centre * block) * (sigma / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, (apply(now) - centre * now) * (2 * following / half) - before * (sigma * following)
        sigma = following
    return now


def lowest_value(apply: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator) -> float:
    """About the least eigenvalue, from a few Lanczos steps."""
    vector = rng.standard_normal(size)
    basis = [vector / np.linalg.norm(vector)]
    along, across = [], []
    for _ in range(min(BOUND_STEPS, size)):
        new = apply(basis[-1][:, None])[:, 0]
        along.append(basis[-1] @ new)
        known = np.stack(basis)
        new -= known.T @ (known @ new)
        new -= known.T @ (known @ new)
        across.append(np.linalg.norm(new))
        if across[-1] <= 1e-12 * abs(along[0]):
            break
        basis.append(new / across[-1])
    values, vectors = np.linalg.eigh(np.diag(along) + np.diag(across[: len(along) - 1], 1) + np.diag(across[: len(along) - 1], -1))
    return max(0.0, values[0] - abs(across[-1] * vectors[-1, 0]))


def leading_components(apply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors (columns) of a symmetric operator.

    Ends once every wanted residual is below TOLERANCE, or when rounding stops any progress.
    """
    rng = np.random.default_rng(7)
    block = min(block, size)
    directions = np.eye(size) if block == size else np.linalg.qr(rng.standard_normal((size, block)))[0]
    low = 0.0 if block == size else lowest_value(apply, size, rng)
    best = np.inf
    for _ in range(MOST_ROUNDS):
        applied = apply(directions)
        inner = directions.T @ applied
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        directions, applied = directions @ turn, applied @ turn
        residual = np.linalg.norm(applied - directions * values, axis=0)[:wanted].max()
        if residual <= TOLERANCE * values[0] or block == size or (best < 1e-9 * values[0] and residual > best / 2):
            break
        best = min(best, residual)
        directions = np.linalg.qr(chebyshev(apply, directions, applied, low, values[-1], values[0]))[0]
    signs = np.sign(directions[np.abs(directions).argmax(0), np.arange(block)])
    return values[:wanted], (directions * signs)[:, :wanted]


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening:
    """Fit to the distinct vectors ``x`` of ``size`` whole numbers each."""
    fit = saved(vectors.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    entries = fit.select(F.posexplode("x").alias("place", "v")).groupBy("place")
    sums, squares = np.zeros(size, np.int64), 0
    for place, total, square in entries.agg(F.sum("v"), F.sum(F.col("v").cast("decimal(38,0)") * F.col("v"))).collect():
        sums[place] = total
        squares += int(square)
    if n == 0 or size == 0:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    mean = sums / n

    def covariance(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _summed(fit, part, block.shape) / n

    total = (n * squares - sum(int(s) ** 2 for s in sums)) / n**2
    values, found = leading_components(covariance, size, min(components, size))
    real = values > 1e-12 * max(total, 1e-300)
    model = Whitening(n, sums, found[:, real], values[real], total)
    if real.any():
        project = model.project
        spread = _summed(fit, lambda x: project(x).T @ project(x), (real.sum(), real.sum())) / n
        model.identity_error = float(np.abs(spread - np.eye(real.sum())).max())
    return model


def whiten_embeddings(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """Every usable vector on the leading components of all distinct vectors, one row per component.

    Entries are rounded down to 256ths.  Columns: id_col, component (from 1, by falling
    variance), n (distinct vectors), deviation (squared distance from the mean in whole units
    of 1/n), whitened, explained (the component's share of all variance), identity_error
    (how far the whitened covariance is from the identity at most).

    Left out are rows whose vector is null, has null or non-finite entries or fewer entries
    than the longest, and components without variance: a table with a single distinct vector
    gives no rows.  Repeated rows, also of a null id, are returned each; other columns are
    not read.
    """
    usable = whole_vectors(rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector").select("id", "x")
    size = usable.agg(F.max(F.size("x"))).first()[0] or 0
    usable = usable.filter(F.size("x") == size)
    model = fit_whitening(usable, size, components)
    kind = usable.schema["id"].dataType.simpleString()
    names = ["id", "component", "deviation", "whitened"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        for batch in batches:
            if len(batch) and k:
                x = _matrix(batch.column(1))
                each = pa.array(np.repeat(np.arange(len(x)), k))
                numbers = pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(each), numbers, model.deviation(x).take(each), pa.array(model.project(x).ravel())], names=names
                )

    out = usable.mapInArrow(run, f"id {kind}, component int, deviation long, whitened double")
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.values]) if len(model.values) else F.array(F.lit(0.0))
    return out.select(
        F.col("id").alias(id_col), "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
