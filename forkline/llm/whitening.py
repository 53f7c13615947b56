"""Whitening of embeddings by an incremental eigendecomposition.

1. Each task keeps the spectrum (eigenvalues and eigenvectors) of the scatter of its vectors around their mean. A new
   vector changes that scatter by one centred rank-one term, so the new eigenvalues are the roots of a secular equation
   and the new eigenvectors follow from them. Directions that the term leaves alone are deflated.
2. Spectra are combined in groups, level by level: those of one side are applied to the other as rank-one terms, and
   one more term accounts for the distance of the two means.
3. The result is refined once (Rayleigh-Ritz): the covariance of all vectors is projected on the combined eigenvectors
   in one distributed pass, and the small matrix that comes out is solved exactly. That removes what the many updates
   have added up in rounding errors.

What reaches the driver are matrices of the vectors' dimension squared, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from forkline.llm.tables import written
from forkline.llm.vectors import integer_vectors, matrix, rows_of, summed
from forkline.sources.tables import read_table

#: Spectra that one task combines.
FAN_IN = 16
#: Components whose variance is below this share of the largest one hold rounding errors only.
LEAST_SHARE = 1e-12
EPS = np.finfo(np.float64).eps

SPECTRUM = "part long, n long, mean array<double>, spectrum array<double>, basis array<double>"


def _roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, one above each pole, for ascending poles and positive weights.

    Returns the number of the pole that each root is counted from (the nearer one) and its distance to it, which keeps
    small differences between roots and poles exact.
    """
    m = len(poles)
    at, last = np.arange(m), m - 1
    gap = np.append(np.diff(poles), weights.sum())
    upper = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(axis=1) < 0
    upper[last] = False
    origin = at + upper
    low, high = np.where(upper, -gap / 2, 0.0), np.where(upper, 0.0, gap / 2)
    high[last] = gap[last]
    shifted = poles - poles[origin][:, None]
    pole_below, pole_above = shifted[at, at], np.append(shifted[at[:-1], at[1:]], 0.0)
    lower_side = np.tri(m)
    x = (low + high) / 2
    for _ in range(100):
        apart = shifted - x[:, None]
        terms = weights / apart
        value = 1 + terms.sum(axis=1)
        done = np.abs(value) <= 4 * EPS * m * (1 + np.abs(terms).sum(axis=1))
        if done.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # Model the terms on each side of the root by a constant and the pole next to it, equal in value and slope.
        slopes = terms / apart
        slope, slope_below = slopes.sum(axis=1), (slopes * lower_side).sum(axis=1)
        left, right = pole_below - x, pole_above - x
        c = value - left * slope_below - right * (slope - slope_below)
        a, b = (left + right) * value - left * right * slope, left * right * value
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            new = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            new[last] = x[last] + left[last] + left[last] ** 2 * slope[last] / (value[last] - left[last] * slope[last])
        x = np.where(done, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return origin, x


def rank_one_update(values: np.ndarray, basis: np.ndarray, vector: np.ndarray, weight: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of ``basis @ diag(values) @ basis.T + weight * outer(vector, vector)``, for ascending ``values``."""
    z = basis.T @ vector * np.sqrt(weight)
    length = np.sqrt(z @ z)
    small = 8 * EPS * max(values[-1], length**2)
    moved = np.abs(z) * length > small
    active = np.flatnonzero(moved)
    close = np.flatnonzero(np.diff(values[active]) <= small)
    if len(close):
        basis = basis.copy()
    for k in close:
        # Of two directions with one eigenvalue, a rotation frees the first from the new term.
        i, j = active[k], active[k + 1]
        r = np.hypot(z[i], z[j])
        basis[:, [i, j]] = basis[:, [i, j]] @ (np.array([[z[j], z[i]], [-z[i], z[j]]]) / r)
        z[j], moved[i] = r, False
    active = np.flatnonzero(moved)
    if not len(active):
        return values, basis
    poles = values[active]
    origin, distance = _roots(poles, z[active] ** 2)
    # The weights that have exactly these roots make the eigenvectors orthogonal.
    apart = poles - poles[origin][:, None] - distance[:, None]
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1.0)
    turned = np.copysign(np.sqrt(np.abs(np.prod(apart / between, axis=0))), z[active]) / apart
    turned /= np.sqrt((turned**2).sum(axis=1, keepdims=True))
    values, new = values.copy(), basis.copy()
    values[active], new[:, active] = poles[origin] + distance, basis[:, active] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], new[:, order]


class Spectrum:
    """Number, mean and scatter (as ascending eigenvalues and their eigenvectors) of the vectors seen so far."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, basis: np.ndarray):
        self.n, self.mean, self.values, self.basis = n, mean, values, basis

    def add(self, vector: np.ndarray) -> None:
        away = vector - self.mean
        if self.n and away.any():
            self.values, self.basis = rank_one_update(self.values, self.basis, away, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        """Add the vectors that ``other`` has seen."""
        for value, direction in zip(other.values, other.basis.T, strict=True):
            if value > 0:
                self.values, self.basis = rank_one_update(self.values, self.basis, direction, value)
        away, n = other.mean - self.mean, self.n + other.n
        if away.any():
            self.values, self.basis = rank_one_update(self.values, self.basis, away, self.n * other.n / n)
        self.n, self.mean = n, self.mean + away * (other.n / n)


def _spectra(vectors: DataFrame, dims: int) -> DataFrame:
    """The spectrum of each task's vectors."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum(0, np.zeros(dims), np.zeros(dims), np.eye(dims))
        for batch in batches:
            for vector in matrix(batch["vector"], np.float64) if batch.num_rows else ():
                own.add(vector)
        if own.n:
            part = TaskContext.get().partitionId()
            columns = [pa.array([part]), pa.array([own.n]), *(rows_of(x.reshape(1, -1)) for x in (own.mean, own.values, own.basis))]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "n", "mean", "spectrum", "basis"])

    return vectors.select("vector").mapInArrow(fit, SPECTRUM)


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    whole = None
    for r in rows.sort_values("part").itertuples():
        own = Spectrum(r.n, r.mean, r.spectrum, r.basis.reshape(len(r.mean), -1))
        if whole is None:
            whole = own
        else:
            whole.merge(own)
    return pd.DataFrame([(rows["part"].min() // FAN_IN, whole.n, whole.mean, whole.values, whole.basis.ravel())],
                        columns=["part", "n", "mean", "spectrum", "basis"])


@dataclass
class Whitening:
    """Mean, sums and principal components of ``n`` vectors. Components are columns, by falling ``variances``."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    def directions(self, count: int) -> np.ndarray:
        """What to multiply centred vectors by for their first whitened components; NaN where nothing varies."""
        kept = self.variances[:count]
        real = kept > LEAST_SHARE * self.variances[0]
        return self.components[:, :count] * np.where(real, 1 / np.sqrt(np.where(real, kept, 1)), np.nan)


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Principal components of the integer ``vector`` column, which must have one length; None without rows."""
    first = vectors.select(F.size("vector").alias("dims")).first()
    if first is None or not first["dims"]:
        return None
    dims = first["dims"]
    counted = summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    n, sums = int(counted[-1]), counted[:-1]
    spectra = written(_spectra(vectors, dims), "whitening-spectra")
    while spectra.count() > 1:
        groups = spectra.groupBy(F.floor(F.col("part") / FAN_IN))
        spectra = written(groups.applyInPandas(_merged, SPECTRUM), "whitening-spectra")
    basis = np.linalg.qr(np.array(spectra.first()["basis"]).reshape(dims, dims)[:, ::-1])[0]

    def projected(x: np.ndarray) -> np.ndarray:
        y = (x - sums / n) @ basis
        return (y.T @ y).ravel()

    values, turn = np.linalg.eigh(summed(vectors, projected, "double").reshape(dims, dims) / n)
    return Whitening(n, sums, np.maximum(values[::-1], 0), basis @ turn[:, ::-1])


def whitened(vectors: DataFrame, model: Whitening, count: int) -> DataFrame:
    """All columns of ``vectors`` and ``whitened``, the first ``count`` whitened components of ``vector``."""
    directions, mean = model.directions(count), model.sums / model.n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = (matrix(batch["vector"], np.float64) - mean) @ directions
                yield batch.append_column("whitened", rows_of(own))

    kept = vectors.drop("whitened")
    schema = StructType([*kept.schema.fields, StructField("whitened", ArrayType(DoubleType()))])
    return kept.mapInArrow(project, schema)


def identity_error(vectors: DataFrame, model: Whitening, count: int) -> float:
    """Largest distance of an entry of the whitened vectors' covariance from the identity, over what varies."""
    directions, mean = model.directions(count), model.sums / model.n
    directions = directions[:, ~np.isnan(directions[0])]

    def moments(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ directions
        return np.append(y.T @ y, y.sum(axis=0))

    found, k = summed(vectors, moments, "double") / model.n, directions.shape[1]
    own = found[k * k :]
    return float(np.abs(found[: k * k].reshape(k, k) - np.outer(own, own) - np.eye(k)).max(initial=0))


def embedding_whitening(spark: SparkSession, data_dir: str, count: int = 8) -> DataFrame:
    """First whitened components of all embeddings, one row each, with how well the whitening fits.

    Components are taken of ``floor(1024 * c) + 100000``. ``deviation`` sums the squares of ``n * x - sums`` (null
    beyond 64 bits) and ``explained`` is the component's share of all variance. Vectors that are null or hold null or
    non-finite components are left out, as are those whose length differs from the most frequent one. A component
    along which nothing varies has null ``whitened`` values, and both shares are null where all vectors are equal.
    """
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"), 1024, 100_000)
    lengths = vectors.groupBy(F.size("vector").alias("dims")).count().where("dims > 0").orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return spark.createDataFrame([], columns)
    vectors = vectors.where(F.size("vector") == lengths["dims"])
    model = fit_whitening(vectors)
    total = model.variances.sum()
    shares = [float(v / total) if total else None for v in model.variances[:count]]
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<long>")
    off = F.zip_with("vector", sums, lambda x, s: (x * F.lit(model.n) - s).cast("decimal(19,0)"))
    squares = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda t, d: (t + d * d).cast("decimal(38,0)"))
    rows = whitened(vectors, model, count).select(
        "vec_id", squares.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"),
        F.element_at(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at") + 1).alias("explained"),
        F.lit(identity_error(vectors, model, count)).alias("identity_error"))
