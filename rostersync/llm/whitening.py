"""Whitening of vectors by an incrementally built eigendecomposition.

Every partition keeps the spectrum (eigenvalues and eigenvectors) of the vectors
it has seen and updates it by centred rank-one terms, each of which takes one
secular equation per eigenvalue; eigenvalues that a term doesn't touch are
deflated, that is left out of the equations.  A batch of vectors is first
condensed to as many terms as it has dimensions.  The spectra of partitions are
combined by the same update, a term per eigenvector.  One more pass over the
data, a Rayleigh-Ritz step in the basis found, then gives the components to
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators.materialize import materialize

from .batches import map_batches

EPS = np.finfo(float).eps
MERGING_TASKS = 16  # that combine the partitions' spectra before the last one combines theirs


def _deflated(d: np.ndarray, z: np.ndarray, basis: np.ndarray, tiny: float) -> np.ndarray:
    """Turns ``z`` and ``basis`` within (nearly) equal eigenvalues ``d`` until one of them holds all of ``z``; which entries remain."""
    last = None
    for k in np.flatnonzero(np.abs(z) > tiny):
        if last is not None and d[k] - d[last] <= tiny:
            size = np.hypot(z[last], z[k])
            c, s = z[k] / size, z[last] / size
            basis[:, last], basis[:, k] = c * basis[:, last] - s * basis[:, k], s * basis[:, last] + c * basis[:, k]
            z[last], z[k] = 0.0, size
        last = k
    return np.flatnonzero(np.abs(z) > tiny)


def add_term(d: np.ndarray, basis: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of ``basis @ diag(d) @ basis.T + outer(x, x)``."""
    z, basis = basis.T @ x, basis.copy()
    tiny = 8 * EPS * max(d[-1], z @ z, np.sqrt(z @ z))
    open_ = _deflated(d, z, basis, tiny)
    if not len(open_):
        return d, basis
    e, w = d[open_], z[open_] ** 2
    gap = np.append(np.diff(e), w.sum())
    # Each root is sought from the nearer end of its interval, so that it is exact relative to its distance from there.
    middle = 1 + w @ (1 / (e[:, None] - e - gap / 2))
    from_above = np.append(middle[:-1] < 0, False)
    end, side = np.where(from_above, np.append(e[1:], 0), e), np.where(from_above, -1.0, 1.0)
    apart = e[:, None] - end  # eigenvalue i from the end where root j is sought
    high = np.append(gap[:-1] / 2, gap[-1])
    low = high * 1e-36
    for k in range(25):  # first halves the range of every root's exponent, then takes Newton steps within it
        step = np.sqrt(low) * np.sqrt(high) if k < 21 else np.clip(step - step * f / (f + step * slope), low, high)
        parts = 1 / (apart - side * step)
        f, slope = 1 + w @ parts, side * (w @ parts ** 2)
        low, high = np.where(side * f < 0, step, low), np.where(side * f < 0, high, step)
    step = side * step
    # With the terms for which these roots are exact, the eigenvectors are orthogonal whatever the roots' error.
    away = step - apart  # root j from eigenvalue i
    between = np.where(np.eye(len(e), dtype=bool), 1.0, e - e[:, None])
    exact = np.sqrt(np.prod(np.abs(away / between), axis=1)) * np.sign(z[open_])
    vectors = exact[:, None] / -away
    basis[:, open_] = basis[:, open_] @ (vectors / np.linalg.norm(vectors, axis=0))
    d = d.copy()
    d[open_] = end + step
    order = np.argsort(d, kind="stable")
    return d[order], basis[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter of vectors; the scatter by its eigenvalues and eigenvectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Spectrum":
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def add(self, n: int, mean: np.ndarray, terms: np.ndarray) -> None:
        """Takes in ``n`` more vectors, given by their mean and rows whose outer products sum to their scatter."""
        apart = (mean - self.mean) * np.sqrt(self.n * n / (self.n + n))  # nothing for the first vectors
        for x in [*terms, apart]:
            if x.any():
                self.values, self.basis = add_term(self.values, self.basis, x)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def add_vectors(self, x: np.ndarray) -> None:
        mean = x.mean(axis=0)
        self.add(len(x), mean, np.linalg.qr(x - mean, mode="r"))


_SPECTRUM = "n bigint, mean array<double>, vals array<double>, basis array<double>"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _spectra(df: DataFrame, width: int, merge: bool) -> DataFrame:
    """One spectrum for each partition of vectors (x), or of spectra."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = Spectrum.empty(width)
        for batch in batches:
            if not merge and batch.num_rows:
                whole.add_vectors(_matrix(batch["x"]).astype(float))
            for row in batch.to_pylist() if merge else ():
                basis = np.array(row["basis"]).reshape(width, width)
                whole.add(row["n"], np.array(row["mean"]), (basis * np.sqrt(np.maximum(row["vals"], 0))).T)
        if whole.n:
            yield pa.RecordBatch.from_pydict({"n": [whole.n], "mean": [whole.mean], "vals": [whole.values], "basis": [whole.basis.ravel()]})
    return df.mapInArrow(run, _SPECTRUM)


def _covariance(x: DataFrame, centre: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors after centring and projecting them, summed entry by entry over the partitions."""
    size = basis.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = (_matrix(batch["x"]) - centre) @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"entry": np.arange(size * size), "total": total.ravel()})
    sums = x.select("x").mapInArrow(run, "entry bigint, total double").groupBy("entry").agg(F.sum("total").alias("total")).collect()
    out = np.zeros(size * size)
    for r in sums:
        out[r["entry"]] = r["total"] / n
    return out.reshape(size, size)


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vectors`` with x, the components times ``scale``, rounded down.

    Rows whose embedding is null or holds a null or non-finite component are
    left out.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(usable).withColumn("x", F.transform(value, lambda c: F.floor(c * scale).cast("bigint")))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Every row of ``vectors`` (vec_id, x: array<bigint>) on the strongest components of their covariance.

    The components are fitted on the distinct vectors, each once.  Returns a
    row for each vector and component (from 1, by falling eigenvalue): vec_id,
    component, n (distinct vectors), deviation (sum of squares of n*x less the
    sums, exact; null if over 2**63), whitened (the centred vector on the
    component, divided by its standard deviation), explained (share of the
    variance) and identity_error (how far the whitened vectors' covariance is
    from the identity, at most).  Components without variance are left out, so
    fewer than two distinct vectors give no rows.  Vectors shorter or longer
    than most are left out too (ties: the longest stay).
    """
    kind = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    widths = vectors.where("size(x) > 0").groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    nothing = vectors.sparkSession.createDataFrame([], kind)
    if widths is None:
        return nothing
    width = widths["width"]
    vectors = vectors.where(F.size("x") == width).select("vec_id", "x")
    fit = materialize(vectors.select("x").distinct(), "distinct_vectors")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"), F.count("col").alias("n")).collect()
    n, total = sums[0]["n"], [int(r["s"]) for r in sorted(sums, key=lambda r: r["pos"])]
    if n < 2:
        return nothing
    centre = np.array([s / n for s in total])
    found = _spectra(_spectra(_spectra(fit, width, False).repartition(MERGING_TASKS), width, True).repartition(1), width, True).first()
    basis = np.linalg.qr(np.array(found["basis"]).reshape(width, width))[0]
    values, turn = np.linalg.eigh(_covariance(fit, centre, basis, n))
    values, turn = values[::-1], turn[:, ::-1]
    count = min(components, int((values > width * EPS * values[0]).sum()))
    share = (values[:count] / values.sum()).tolist()
    onto = (basis @ turn[:, :count]) / np.sqrt(values[:count])
    error = float(np.abs(_covariance(fit, centre, onto, n) - np.eye(count)).max())

    def rows(batch: pa.RecordBatch) -> dict:
        x, some = _matrix(batch["x"]), batch.num_rows
        whitened = (x - centre) @ onto
        size = max(max(abs(int(x.min())), abs(int(x.max()))) * n, *(abs(s) for s in total))
        exact = x if width * (2 * size) ** 2 < 1 << 63 else x.astype(object)
        deviation = ((exact * n - np.array(total, dtype=exact.dtype)) ** 2).sum(axis=1).tolist()
        return {"vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(some), count))),
                "component": np.tile(np.arange(1, count + 1), some), "n": np.full(some * count, n),
                "deviation": [v if v < 1 << 63 else None for v in deviation for _ in range(count)],
                "whitened": whitened.ravel(), "explained": share * some, "identity_error": np.full(some * count, error)}
    return map_batches(vectors.withColumn("vec_id", F.col("vec_id").cast("bigint")), kind, lambda: rows)
