"""Whitening of vectors: uncorrelated components of unit variance.

Spark sums the vectors and then the products of their centred components.  The
covariance matrix is split by spectral divide and conquer: the polar factor of
the matrix less a shift is the sign of its eigenvalues around that shift, which
gives projectors on the two invariant subspaces; each is split again, down to
single components.  The polar factor comes from dynamically weighted Halley
steps by QR decompositions, which need no inverse and stay accurate for
eigenvalues right beside the shift.

Only sums, one matrix as wide as the vectors, reach the driver, and one goes back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors turned into one matrix at a time.
ROWS = 2_048
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, whose eigenvalues are 1 and -1."""
    x, least, one = a / np.linalg.norm(a), EPS, np.eye(len(a))
    for _ in range(30):
        d = np.cbrt(4 * (1 - least**2) / least**4)
        u = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - least**2) / (least**2 * np.sqrt(1 + d))) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, one]))
        last, x = x, v / w * x + (u - v / w) / np.sqrt(w) * q[:len(a)] @ q[len(a):].T
        x = (x + x.T) / 2
        least = min(least * (u + v * least**2) / (1 + w * least**2), 1.0)
        if 1 - least < 10 * EPS and np.linalg.norm(x - last) < EPS ** (1 / 3):
            break
    return x


def _split(v: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, or None if all eigenvalues are equal."""
    size, dice = len(v), np.random.default_rng(0)
    middle = np.trace(v) / size
    spread = np.linalg.norm(v - middle * np.eye(size))
    if spread <= size * EPS * scale:
        return None
    best = None
    for shift in [np.median(np.diag(v)), middle, *(middle + spread / size * dice.uniform(-0.5, 0.5, 6))]:
        above = (polar_factor(v - shift * np.eye(size)) + np.eye(size)) / 2
        rank = int(round(np.trace(above)))
        if not 0 < rank < size:
            continue
        bases = []
        for projector, wide in ((above, rank), (np.eye(size) - above, size - rank)):
            basis = dice.standard_normal((size, wide))
            for _ in range(3):
                basis, _ = np.linalg.qr(projector @ basis)
            bases.append(basis)
        mixed = np.linalg.norm(bases[0].T @ v @ bases[1])
        if best is None or mixed < best[0]:
            best = mixed, tuple(bases)
        if mixed <= 10 * size * EPS * scale:
            break
    return best and best[1]


def eigenvectors(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from the largest down, and their unit vectors as columns."""
    scale, done, open_ = np.linalg.norm(v), [], [np.eye(len(v))]
    while open_:
        basis = open_.pop()
        parts = _split(basis.T @ v @ basis, scale) if basis.shape[1] > 1 else None
        if parts:
            open_ += [basis @ part for part in parts]
        else:
            done.append(basis)
    vectors, _ = np.linalg.qr(np.hstack(done))
    values = np.einsum("ij,ij->j", vectors, v @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector ``x``: ``(x - sums / n) @ directions`` over the roots of ``variances``."""

    n: int
    sums: np.ndarray
    total: float
    variances: np.ndarray
    directions: np.ndarray
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def _matrices(batches, width: int):
    """Ids and vectors of ``width`` whole numbers, some rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(-1, width)


def _mean_products(vectors: DataFrame, width: int, n: int, rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean over all vectors of the products of any two columns of ``rows(x)``."""
    def products(batches):
        total = 0
        for _, x in _matrices(batches, width):
            made = rows(x)
            total = total + made.T @ made
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    values = np.array([value for _, value in sorted(cells)]) / n
    return values.reshape(-1, int(np.sqrt(len(values))))


def _usable(vectors: DataFrame, width: int | None) -> DataFrame:
    whole = vectors.select("vec_id", "x").where(F.forall("x", lambda v: v.isNotNull()) & (F.size("x") > 0))
    return whole if width is None else whole.where(F.size("x") == width)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Find the ``components`` directions of largest variance, from all vectors.

    ``x`` holds whole numbers (array<long>); a vector that is NULL, empty or holds
    a NULL takes no part, nor does one of another width than most.  Repeated
    vectors count repeatedly.  Directions without variance are left out.  None if
    no vector is left.
    """
    widths = _usable(vectors, None).groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return None
    width, n = widths
    vectors = _usable(vectors, width)

    def sums(batches):
        total = sum(x.sum(axis=0) for _, x in _matrices(batches, width))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(width), "value": total})

    places = vectors.mapInArrow(sums, "place long, value long").groupBy("place").agg(F.sum("value")).collect()
    fit = Whitening(n, np.array([value for _, value in sorted(places)]), 0.0, np.ones(width), np.eye(width))
    covariance = _mean_products(vectors, width, n, fit.centred)
    variances, directions = eigenvectors(covariance)
    held = np.flatnonzero(variances > width * EPS * max(variances[0], 0))[:components]
    fit = replace(fit, total=np.trace(covariance), variances=variances[held], directions=directions[:, held])
    if not len(held):
        return fit
    left = _mean_products(vectors, width, n, fit.whitened) - np.eye(len(held))
    return replace(fit, identity_error=float(np.abs(left).max()))


def whiten(vectors: DataFrame, fit: Whitening | None) -> DataFrame:
    """Every component of every vector that :func:`fit_whitening` would use.

    ``n`` vectors were fitted.  ``deviation`` is the exact sum of (n x - sum)^2
    over the vector, NULL where it exceeds a long.  ``whitened`` is the
    component, ``explained`` its share of the variance, and ``identity_error``
    how far the covariance of all components is from the identity at most.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if fit is None or not len(fit.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(fit)

    def components(batches):
        fit = shared.value
        count = len(fit.variances)
        for ids, x in _matrices(batches, len(fit.sums)):
            apart = fit.n * x - fit.sums
            exact = (apart * apart).sum(axis=1)  # right whenever the true sum fits
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            row = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids.take(pa.array(row)), "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                "n": np.full(len(row), fit.n), "deviation": pa.array(exact[row], mask=~fits[row]),
                "whitened": fit.whitened(x).ravel(), "explained": np.tile(fit.variances / fit.total, len(x)),
                "identity_error": np.full(len(row), fit.identity_error)})

    return _usable(vectors, len(fit.sums)).mapInArrow(components, schema)
