"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the spectrum of the covariance of the vectors it has seen. A
new vector changes the covariance by one centred rank-one term, whose effect
on the eigenvalues is the roots of a secular equation. Spectra of tasks are
combined by further rank-one terms. One distributed Rayleigh-Ritz step at the
end removes the rounding errors of the many updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeset.llm.jobs import checkpointed, map_batches, read_table
from mergeset.llm.vectors import complete, matrix, whole_numbers

#: Components that are returned.
COMPONENTS = 16
#: An entry c is taken as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Eigenvalues below this share of the largest one count as zero.
FLAT = 1e-12
#: Spectra that one task combines.
FAN_IN = 16
EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots r of 1 + sum(weight / (poles - r)) = 0 for rising poles and weights above zero.

    There is one root between each two poles and one after the last. Each is
    returned as the number of the closer pole and the distance from it, which
    keeps all digits of the distances that eigenvectors are made of.
    """
    n = len(poles)
    gap = np.append(np.diff(poles), weight.sum())
    middle = 1 + (weight / (poles - (poles + gap / 2)[:, None])).sum(axis=1)
    near = np.arange(n) + ((middle < 0) & (np.arange(n) < n - 1))
    away = poles - poles[near][:, None]
    low = np.where(near > np.arange(n), -gap / 2, np.where(middle < 0, gap / 2, 0))
    high = np.where(near > np.arange(n), 0, np.where(middle < 0, gap, gap / 2))
    root = (low + high) / 2
    own, after = np.arange(n), np.minimum(np.arange(n) + 1, n - 1)
    for _ in range(100):
        part = weight / (away - root[:, None])
        value = 1 + part.sum(axis=1)
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        # what the poles on each side of the root add is taken as one term at the nearest of them
        slope = part * part / weight
        left, right = away[own, own] - root, away[own, after] - root
        total = slope.sum(axis=1)
        before = np.cumsum(slope, axis=1)[own, own]
        a = (left + right) * value - left * right * total
        b = left * right * value
        c = np.where(own == n - 1, value - left * total, value - left * before - right * (total - before))
        spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a > 0, 2 * b / (a + spread), (a - spread) / (2 * c))
            step = np.where(own == n - 1, left * value / c, step)
            new = root + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        # a value within its own rounding error can't be brought closer to zero
        done = (np.abs(value) <= 2 * EPS * n * (1 + np.abs(part).sum(axis=1))) | (high - low <= 4 * EPS * np.abs(root))
        if done.all():
            break
        root = np.where(done, root, new)
    return near, root


def rank_one_update(values: np.ndarray, vectors: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding the outer product of ``term`` with itself.

    Deflation: an eigenvector that ``term`` has no part in stays, and of several
    with the same eigenvalue all but one are turned away from ``term``.
    """
    z = vectors.T @ term
    size = max(values[-1], z @ z)
    if not size:
        return values, vectors
    tiny = 8 * EPS * size
    groups = np.concatenate([[0], np.cumsum(np.diff(values) > tiny)])
    if groups[-1] + 1 < len(values):
        vectors, z = vectors.copy(), z.copy()
        for group in np.flatnonzero(np.bincount(groups) > 1):
            a, b = np.searchsorted(groups, [group, group + 1])
            length = np.linalg.norm(z[a:b])
            if length:
                # a reflection that leaves the group's last direction alone with all of term's part in it
                mirror = z[a:b].copy()
                sign = 1.0 if mirror[-1] >= 0 else -1.0
                mirror[-1] += sign * length
                vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, mirror) * (2 / (mirror @ mirror))
                z[a:b] = 0
                z[b - 1] = -sign * length
    moved = np.flatnonzero(z * z > EPS * tiny)
    moved = moved[np.concatenate([np.diff(values[moved]) > 0, [True]])] if len(moved) else moved
    if not len(moved):
        return values, vectors
    poles = values[moved]
    near, root = secular_roots(poles, z[moved] ** 2)
    # distance[i, j]: root i minus pole j
    distance = root[:, None] - (poles - poles[near][:, None])
    # the term for which these roots are exact gives orthogonal eigenvectors
    ratio = distance.copy()
    others = poles[:, None] - poles
    np.fill_diagonal(others, 1)
    ratio /= others
    exact = np.sqrt(np.abs(ratio.prod(axis=0)))
    turned = np.copysign(exact, z[moved]) / -distance
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[moved] = poles[near] + root
    vectors[:, moved] = vectors[:, moved] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number of vectors, their exact sums, and the eigendecomposition of their centred squares."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def shift(self, n: int, sums: np.ndarray) -> None:
        """Take in ``n`` equal vectors that add up to ``sums``."""
        if self.n:
            apart = sums / n - self.sums / self.n
            self.values, self.vectors = rank_one_update(self.values, self.vectors, apart * np.sqrt(self.n * n / (self.n + n)))
        self.n, self.sums = self.n + n, self.sums + sums

    def combine(self, other: Spectrum) -> None:
        """Take in the vectors of ``other``: what it has around its own mean, then the mean."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, np.sqrt(value) * vector)
        self.shift(other.n, other.sums)

    def columns(self) -> list:
        return [[self.n], *(pa.array([x.ravel().tolist()]) for x in (self.sums, self.values, self.vectors))]


SPECTRUM = "n bigint, sums array<bigint>, eigenvalues array<double>, eigenvectors array<double>"


def spectrum(fit: DataFrame) -> Spectrum | None:
    """The spectrum of all rows of ``fit`` (x); None if there are none.

    An update costs far more than reading its vector, so the rows are dealt evenly to all
    cores. Each task sends one row. These are combined in tasks, some at a time, so that the
    driver receives a single one.
    """

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        state = None
        for batch in batches:
            for x in matrix(batch.column("x")) if batch.num_rows else ():
                state = state or Spectrum.empty(len(x))
                state.shift(1, x)
        if state:
            yield state.columns()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        state = None
        for batch in batches:
            for n, sums, values, vectors in zip(*(batch.column(i).to_pylist() for i in range(4))):
                other = Spectrum(n, np.array(sums), np.array(values), np.array(vectors).reshape(len(sums), -1))
                if state:
                    state.combine(other)
                else:
                    state = other
        if state:
            yield state.columns()

    parts = fit.sparkSession.sparkContext.defaultParallelism
    states = map_batches(fit.repartition(parts), update, SPECTRUM)
    while parts > 1:
        parts = -(-parts // FAN_IN)
        states = map_batches(states.repartition(parts), combine, SPECTRUM)
    rows = states.collect()
    return Spectrum(rows[0].n, np.array(rows[0].sums), np.array(rows[0].eigenvalues), np.array(rows[0].eigenvectors).reshape(len(rows[0].sums), -1)) if rows else None


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors minus their mean, subtracted in whole numbers."""
    return (x * n - sums) / n


def covariance(fit: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors' coordinates in ``basis``; tasks send sums of products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            if batch.num_rows:
                part = centred(matrix(batch.column("x")), n, sums) @ basis
                total += part.T @ part
        yield [np.arange(total.size), total.ravel()]

    added = map_batches(fit, products, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(basis.shape[1] ** 2)
    out[added["place"].to_numpy()] = added["value"].to_numpy() / n
    return out.reshape(basis.shape[1], basis.shape[1])


OUTPUT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The whitened coordinates of each row of ``embeddings`` (vec_id, embedding): one row per component.

    Mean and components come from the distinct vectors, so copies have no weight.
    ``deviation`` is the squared distance from the mean times n squared, exact, or null
    if it doesn't fit a bigint. ``explained`` is the component's share of the total variance,
    ``identity_error`` how far the whitened covariance is from the identity at most.

    Embeddings are left out if they have missing or infinite entries or an unusual length. Repeated rows and
    rows without vec_id are returned like others. Components without variance have no
    rows, so equal vectors or an empty table give an empty result.
    """
    numbers = complete(embeddings.select("vec_id", "embedding")).select("vec_id", whole_numbers(SCALE, SHIFT).alias("x"))
    fit = checkpointed(numbers.select("x").distinct())
    state = spectrum(fit)
    if state is None:
        return map_batches(numbers, lambda batches: iter(()), OUTPUT)
    n, sums = state.n, state.sums
    found, _ = np.linalg.qr(state.vectors)
    values, turn = np.linalg.eigh(covariance(fit, n, sums, found))
    vectors = found @ turn
    kept = [i for i in np.argsort(-values)[:components] if values[i] > FLAT * values.max()]
    explained = values[kept] / values.sum()
    basis = vectors[:, kept] / np.sqrt(values[kept])
    error = float(np.abs(covariance(fit, n, sums, basis) - np.eye(len(kept))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, k = matrix(batch.column("x")), len(kept)
            apart = x * n - sums
            fits = ((apart.astype(float) ** 2).sum(axis=1) < 2.0**62).repeat(k)
            deviation = pa.array((apart * apart).sum(axis=1).repeat(k), mask=~fits)
            row = pa.array(np.arange(len(x)).repeat(k))
            yield [batch.column("vec_id").take(row), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(row), n), deviation, ((apart / n) @ basis).ravel(), np.tile(explained, len(x)), np.full(len(row), error)]

    return map_batches(numbers, project, OUTPUT)


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in up to 16 whitened coordinates."""
    return whiten(read_table(spark, folder, "embeddings"))
