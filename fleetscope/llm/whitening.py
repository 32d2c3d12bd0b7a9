"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Sums and products of whole-number vectors are added up exactly in Spark.  Only
the covariance, one number per pair of dimensions, comes to the driver, where
spectral divide and conquer splits it: the polar factor of the covariance minus
a shift is +1 on the eigenvectors above the shift and -1 on those below, which
gives two smaller covariances.  The components found go back to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix by dynamically weighted Halley iterations with QR (QDWH)."""
    x, eye, low = a / np.linalg.norm(a), np.eye(len(a)), EPS        # low: least singular value of x that counts
    while low < 1 - 4 * EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        factor, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))
        x = q / r * x + (p - q / r) / np.sqrt(r) * factor[:len(a)] @ factor[len(a):].T
        x = (x + x.T) / 2
        low = min(low * (p + q * square) / (1 + r * square), 1.0)
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the eigenvectors above and below a shift; None if the eigenvalues are all but equal."""
    d = len(a)
    mean = np.trace(a) / d
    spread = np.linalg.norm(a - mean * np.eye(d)) / np.sqrt(d)
    draw = np.random.default_rng(11).standard_normal((d, d))
    for k in range(2 * d + 2):                       # a shift that hits an eigenvalue cannot split; the next one can
        shift = mean + spread * (-1) ** k * ((k + 1) // 2) / (2 * d + 2)
        u = polar_factor(a - shift * np.eye(d))
        rank = round((np.trace(u) + d) / 2)
        if 0 < rank < d and np.linalg.norm(u @ u - np.eye(d)) < 1e-10 * d:
            above = (u + np.eye(d)) / 2
            basis, _ = np.linalg.qr(above @ draw[:, :rank])
            whole, _ = np.linalg.qr(above @ basis, mode="complete")
            return whole[:, :rank], whole[:, rank:]
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues falling, unit eigenvectors as columns) of a symmetric matrix by spectral divide and conquer."""
    tiny = len(a) * EPS * np.linalg.norm(a)

    def divide(part: np.ndarray) -> np.ndarray:
        even = np.trace(part) / len(part) * np.eye(len(part))
        parts = _split(part) if len(part) > 1 and np.linalg.norm(part - even) > tiny else None
        if parts is None:
            return np.eye(len(part))
        return np.hstack([v @ divide(v.T @ part @ v) for v in parts])

    vectors = divide(a) if len(a) else a
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector x: ``components @ (x - sums / n)``; eigenvalues' shares and the error that is left."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def transform(self, x: np.ndarray) -> np.ndarray:
        middle, rest = _centre(self)
        return ((x - middle) + rest / max(self.n, 1)) @ self.components.T

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over the dimensions of (n x - sums)^2; None beyond 64 bits."""
        middle, rest = _centre(self)
        y = x - middle
        top = int(np.abs(y).max(initial=0)) + 1
        if (self.n * top) ** 2 * len(middle) < 1 << 62:
            return ((self.n * y + rest) ** 2).sum(axis=1).tolist()
        exact = ((self.n * y.astype(object) + rest.astype(object)) ** 2).sum(axis=1)
        return [int(v) if v < 1 << 63 else None for v in exact]


def _centre(w: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """The mean in whole numbers, and n times it minus the sums."""
    middle = [(2 * s + w.n) // (2 * w.n) if w.n else 0 for s in w.sums]
    return np.array(middle, np.int64), np.array([w.n * m - s for m, s in zip(middle, w.sums, strict=True)], np.int64)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _products(y: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of columns."""
    most = int(np.abs(y).max(initial=0)) ** 2 * len(y)
    if most < 1 << 53:                               # sums that floating point holds exactly, and adds up fastest
        y = y.astype(float)
        return (y.T @ y).astype(np.int64)
    return y.T @ y if most < 1 << 63 else y.astype(object).T @ y.astype(object)


def _add_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], exact: bool = True) -> list:
    """Sum over all vectors of what ``measure`` returns for a few of them.

    Each task adds up its own, some dozen tasks add up theirs, and one adds up those.
    """
    kind = pa.list_(pa.decimal128(38, 0) if exact else pa.float64())

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        out = None
        for part in parts:
            out = part if out is None else out + part
        if out is not None:
            yield pa.RecordBatch.from_arrays([pa.array([[Decimal(int(v)) for v in out] if exact else out], kind)], ["values"])

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(measure(_matrix(b)).astype(object if exact else float) for b in batches if b.num_rows)

    def of_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(np.array([int(v) for v in row.as_py()] if exact else row.as_py(), object if exact else float)
                     for b in batches for row in b.column("values"))

    schema = f"values array<{'decimal(38,0)' if exact else 'double'}>"
    found = (vectors.select("x").mapInArrow(of_vectors, schema).repartition(32).mapInArrow(of_sums, schema)
             .repartition(1).mapInArrow(of_sums, schema).first())
    return [int(v) if exact else v for v in found["values"]] if found else []


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``(id, x)`` with x = floor(scale * entry) of vectors without null or non-finite entries, all of one length."""
    usable = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("v")).filter(
        (F.size("v") > 0) & F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    common = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return usable.filter(F.size("v") == (common.width if common else 0)).select(
        "id", F.transform("v", lambda c: F.floor(c.cast("double") * scale)).alias("x"))


def fit(vectors: DataFrame, components: int = 4) -> Whitening:
    """Components of the covariance of the distinct vectors ``x``, each counted once.

    Components without variance are left out, so there are fewer for vectors
    in a smaller space, and none for an empty table or a single vector.
    """
    checkpoint_root(vectors.sparkSession)
    once = vectors.select("x").distinct().checkpoint()
    n, *sums = _add_up(once, lambda x: np.append(len(x), x.sum(axis=0, dtype=np.int64))) or [0]
    d = len(sums)
    model = Whitening(n, tuple(sums), np.empty((0, d)), np.empty(0))
    if not n:
        return model
    middle, rest = _centre(model)
    products = np.array(_add_up(once, lambda x: _products(x - middle).ravel()), dtype=object).reshape(d, d)
    rest = rest.astype(object)                       # the sums about the whole-number mean, with the other sign
    scatter = products * n - np.outer(rest, rest)
    covariance = np.array([[float(v) for v in row] for row in scatter]) / float(n) ** 2
    values, directions = eigenvectors(covariance)
    total = values.sum()
    some = min(components, int((values > d * EPS * total).sum())) if total > 0 else 0
    model = Whitening(n, model.sums, (directions[:, :some] / np.sqrt(values[:some])).T, values[:some] / max(total, EPS))
    if not some:
        return model

    def spread(x: np.ndarray) -> np.ndarray:
        w = model.transform(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    seen = np.array(_add_up(once, spread, exact=False)) / n
    error = seen[some:].reshape(some, some) - np.outer(seen[:some], seen[:some]) - np.eye(some)
    return Whitening(n, model.sums, model.components, model.explained, float(np.abs(error).max()))


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 256.0,
           components: int = 4) -> DataFrame:
    """One row per usable vector and component: ``(id_col, component, n, deviation, whitened, explained, identity_error)``.

    Vectors are read as whole numbers, ``floor(scale * entry)``, which must stay
    below 2^40 in size.  The fit counts each distinct vector once; ``n`` is
    their number, ``explained`` a component's share of the variance and
    ``identity_error`` how far the whitened vectors' covariance is from the
    identity.  ``deviation`` is the exact sum of (n x - sum of x)^2 over the
    dimensions, null if it exceeds 64 bits.

    Vectors that are null or empty, hold a null or non-finite entry, or have
    another length than most take no part; repeated rows and rows without an id
    each get their own rows.  Vectors that are all equal have no component and
    give no rows, like an empty table.  Other columns of ``df`` are not read.
    """
    vectors = whole_vectors(df, id_col, vector_col, scale)
    shared = df.sparkSession.sparkContext.broadcast(fit(vectors, components))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        k = len(model.components)
        for batch in batches:
            if batch.num_rows and k:
                x = _matrix(batch)
                row = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * k, model.n)), pa.array(model.deviations(x), pa.int64()).take(row),
                    pa.array(model.transform(x).ravel()), pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(len(x) * k, model.identity_error))], schema.names)

    schema = vectors.select("id", F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"),
                            F.lit(0).cast("long").alias("deviation"), F.lit(0.0).alias("whitened"),
                            F.lit(0.0).alias("explained"), F.lit(0.0).alias("identity_error")).schema
    return vectors.mapInArrow(project, schema).withColumnRenamed("id", id_col)
