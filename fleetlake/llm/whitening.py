"""Whitening of embeddings: leading principal components scaled to unit variance.

The components are eigenvectors of the covariance, which is never formed.  A Jacobi-Davidson
method needs only its products with a few vectors at a time, and each product is one pass
over the table: every task centres its rows, multiplies and returns a sum as small as the
vectors.  The small problems between the passes are solved on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored

_BLOCK_ROWS = 8192
#: Larger entries could take exact deviations beyond 38 digits.
_LARGEST = 2.0**20
#: Residual, relative to the largest eigenvalue, at which a pair has double precision.
_PRECISE = 1e-14

_RESULT = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(block: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """A basis of what the columns of ``block`` add to the orthonormal bases ``against``."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    kept = np.ones(block.shape[1], dtype=bool)
    for _ in range(3):  # repeated, as one projection leaves rounding errors behind
        for basis in against:
            block = block - basis @ (basis.T @ block)
        kept = np.linalg.norm(block, axis=0) > 1e-8
        block = block[:, kept] / np.linalg.norm(block[:, kept], axis=0)
        if not block.shape[1]:
            return block
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-8 * size[0]]
    return block


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column of ``right``, by MINRES.

    All systems take their steps together, so a step costs one product.
    """
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    v, v_old = right / np.maximum(beta, tiny), np.zeros_like(right)
    d_old, d_older, solution = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    rest, coupling = beta.copy(), np.zeros_like(beta)
    cosine, sine = np.ones_like(beta), np.zeros_like(beta)
    cosine_old, sine_old = np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        w = product(v) - coupling * v_old
        alpha = np.sum(v * w, axis=0)
        w -= alpha * v
        following = np.linalg.norm(w, axis=0)
        # the next column of the tridiagonal matrix, turned by the two rotations before
        upper, middle = sine_old * coupling, cosine_old * coupling
        above, diagonal = cosine * middle + sine * alpha, -sine * middle + cosine * alpha
        length = np.maximum(np.hypot(diagonal, following), tiny)
        cosine_old, sine_old = cosine, sine
        cosine, sine = diagonal / length, following / length
        direction = (v - above * d_old - upper * d_older) / length
        solution += cosine * rest * direction
        rest = -sine * rest
        d_older, d_old = d_old, direction
        v_old, v, coupling = v, w / np.maximum(following, tiny), following
    return solution


def leading_eigenpairs(
    product: Product, width: int, wanted: int, inner_steps: int = 3, rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix and their unit eigenvectors.

    ``product`` multiplies the matrix, which has no negative eigenvalue, with the columns of
    a block.  Each round solves the matrix on a subspace, locks the pairs whose residual has
    reached double precision, and extends the subspace by approximate solutions of the
    others' correction equations.  Ends when no eigenvalue left can exceed a locked one.
    """
    wanted = min(wanted, width)
    block = min(wanted + 4, width)
    largest = min(width, 5 * block)
    locked, images = np.zeros((width, 0)), np.zeros((width, 0))
    basis = _orthonormal(np.random.default_rng(1).standard_normal((width, block)))
    image = product(basis)
    scale = 0.0
    for _ in range(rounds):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn  # Ritz vectors, best first
        scale = max(scale, abs(values[0]))
        residual = image - basis * values
        residual -= locked @ (locked.T @ residual)
        size = np.linalg.norm(residual, axis=0)
        done = size[:block] <= _PRECISE * scale * np.sqrt(width)
        precise = np.flatnonzero(done)
        locked, images = np.hstack([locked, basis[:, precise]]), np.hstack([images, image[:, precise]])
        left = np.setdiff1d(np.arange(basis.shape[1]), precise)
        basis, image, values, residual, size = basis[:, left], image[:, left], values[left], residual[:, left], size[left]
        if locked.shape[1] == width:
            break
        if locked.shape[1] >= wanted and len(left):
            least = np.sort(np.sum(locked * images, axis=0))[-wanted]
            if values[0] + size[0] <= least:
                break
        if basis.shape[1] + block > largest:
            basis, image, values, residual = (x[..., : 2 * block] for x in (basis, image, values, residual))
        ritz, shifts = basis[:, :block], values[:block]

        def project(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - ritz * np.sum(ritz * x, axis=0)

        if locked.shape[1] + basis.shape[1] < width and len(left):
            correction = _minres(lambda x: project(product(project(x)) - shifts * x), -project(residual[:, :block]), inner_steps)
        else:
            correction = residual[:, :block]
        added = _orthonormal(correction, locked, basis)
        if not added.shape[1]:  # nothing new: start afresh beside what is known
            added = _orthonormal(np.random.default_rng(locked.shape[1]).standard_normal((width, block)), locked, basis)
        if added.shape[1]:
            basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])
        else:  # the subspace is complete; renew the products, whose rounding errors have added up
            basis = _orthonormal(basis, locked)
            image = product(basis)
    else:
        raise ArithmeticError(f"no double precision after {rounds} rounds")
    small = locked.T @ images
    values, turn = np.linalg.eigh((small + small.T) / 2)
    best = np.argsort(values)[::-1][:wanted]
    return values[best], locked @ turn[:, best]


class _FitTable:
    """Distinct integer vectors, packed in blocks, with sums over all of them."""

    def __init__(self, vectors: DataFrame, width: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for start in range(0, b.num_rows, _BLOCK_ROWS):
                    codes = b.column(0).slice(start, _BLOCK_ROWS).flatten().to_numpy(zero_copy_only=False)
                    yield pa.RecordBatch.from_arrays([pa.array([codes.tobytes()], pa.binary())], names=["codes"])

        self.width = width
        self.blocks = stored(vectors.select("x").distinct().mapInArrow(pack, "codes binary"), "fit-vectors")
        counts = self._total(lambda x: np.append(x.sum(axis=0), len(x)), "long")
        self.n, sums = counts[-1], counts[:-1]
        #: The mean is ``whole + rest / n``: centring doesn't lose digits to its whole part.
        self.whole = np.array([s // self.n for s in sums], dtype=np.int64)
        self.rest = np.array([s % self.n for s in sums], dtype=np.int64)
        self.fraction = self.rest / self.n

    def _total(self, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
        """Sum of ``part`` over all blocks; only one sum per cell reaches the driver."""
        width, arrow = self.width, pa.int64() if kind == "long" else pa.float64()

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for b in batches:
                for codes in b.column(0):
                    found = part(np.frombuffer(codes.as_buffer(), np.int64).reshape(-1, width))
                    total = found if total is None else total + found
            if total is not None:
                cells = pa.array(np.arange(len(total), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([cells, pa.array(total, arrow)], names=["cell", "value"])

        sums = self.blocks.mapInArrow(add_up, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
        return [r["value"] for r in sorted(sums.collect())]

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times the columns of ``block``, in one pass over the table."""
        whole, fraction = self.whole, self.fraction

        def part(x: np.ndarray) -> np.ndarray:
            centred = (x - whole) - fraction
            return (centred.T @ (centred @ block)).ravel()

        return np.reshape(self._total(part, "double"), block.shape) / self.n

    def variance_and_error(self, scaled: np.ndarray) -> tuple[float, float]:
        """Total variance, and how far the covariance of the projections is from the identity."""
        whole, fraction, k = self.whole, self.fraction, scaled.shape[1]

        def part(x: np.ndarray) -> np.ndarray:
            centred = (x - whole) - fraction
            z = centred @ scaled
            return np.concatenate([(z.T @ z).ravel(), z.sum(axis=0), [np.sum(centred**2)]])

        total = np.array(self._total(part, "double")) / self.n
        mean = total[k * k : -1]
        error = total[: k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)
        return total[-1], float(np.abs(error).max())


def whiten(vectors: DataFrame, components: int = 16, scale: float = 64, shift: int = 1_000_000) -> DataFrame:
    """Project every vector on the leading principal components, scaled to unit variance.

    Entries become the integers ``floor(scale * entry) + shift`` first.  Mean and covariance
    are those of the distinct integer vectors, so copies don't pull the components.  Returns,
    for each row and component (from 1, by falling variance), ``vec_id``, ``component``, ``n``
    (distinct vectors), ``deviation`` (exact sum over dimensions of ``(n*x - sum)**2``),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (largest difference between the covariance of the whitened vectors and the identity).

    Rows without a vector, or with an entry that is null, not finite or 2**20 or more in
    size, are left out.  Shorter vectors count as filled up with zeros.  Components without
    variance, beyond rounding, are left out, so an empty table or one with equal vectors
    only gives no rows.  Repeated rows and rows without an id are whitened each; columns
    besides ``vec_id`` and ``embedding`` are ignored.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LARGEST))
    rows = vectors.where(usable).select("vec_id", F.col("embedding").cast("array<double>"))
    width = rows.agg(F.max(F.array_size("embedding"))).first()[0]
    if not width:
        return spark.createDataFrame([], _RESULT)
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.array_size("embedding")))
    x = F.transform(filled, lambda c: F.floor(c * F.lit(float(scale))) + F.lit(shift).cast("long"))
    rows = rows.select(F.col("vec_id").cast("long"), x.alias("x"))
    fit = _FitTable(rows, width)
    variances, directions = leading_eigenpairs(fit.covariance_times, width, components)
    real = variances > 1e-12 * max(variances[0], 1e-9)
    if not real.any():
        return spark.createDataFrame([], _RESULT)
    variances, scaled = variances[real], directions[:, real] / np.sqrt(variances[real])
    total, identity_error = fit.variance_and_error(scaled)
    n, whole, fraction, rest = fit.n, fit.whole, fit.fraction, fit.rest
    explained, k = variances / total, len(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            x = b.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            near = x - whole
            whitened = (near - fraction) @ scaled
            fits = width * (n * (int(np.abs(near).max()) + 1)) ** 2 < 2**63
            exact = np.int64 if fits else object
            deviation = ((n * near.astype(exact) - rest.astype(exact)) ** 2).sum(axis=1)
            each = np.repeat(np.arange(len(x)), k)
            columns = [
                b.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)),
                pa.array([int(v) for v in deviation], pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(whitened.ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _RESULT.split(", ")])

    return rows.mapInArrow(project, _RESULT)
