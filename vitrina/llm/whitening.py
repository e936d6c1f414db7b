"""Whitening of embeddings: centred, turned to their principal components and scaled to variance 1.

The components are eigenvectors of the covariance, which is never formed. Each task keeps the
spectrum of the rows it has seen and applies further rows as rank-one updates: the new eigenvalues
are the roots of a secular equation, and what an update doesn't touch is left out (deflation).
Spectra of several tasks combine by the same updates, a few at a time. This basis is nearly
right; a last pass over the rows measures the covariance in it, and a small eigenproblem gives
the components to double precision (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import settled
from vitrina.plans.base import table

#: Steps of a vector entry's scale: 1 is as many whole numbers.
SCALE = 256
#: Rows whose scatter is brought down to as many rows as dimensions before these become updates.
BLOCK_ROWS = 1 << 14
#: Partial results that one task combines.
FAN_IN = 16
EPS = float(np.finfo(float).eps)


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - x)) = 0, and each root minus each pole (a row per root).

    ``poles`` ascend without repeats and ``weights`` are positive, so one root lies above each
    pole. It is found as its distance from the nearer neighbour, which keeps the small differences exact.
    """
    gap = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(1)
    from_above = middle < 0
    from_above[-1] = False  # no pole there
    apart = poles - np.where(from_above, poles + gap, poles)[:, None]
    upper = np.flatnonzero(from_above)
    apart[upper, upper + 1] = 0.0
    low = np.where(from_above, -gap / 2, 0.0)
    high = np.where(from_above, 0.0, gap / 2)
    low[-1], high[-1] = (gap[-1] / 2, gap[-1]) if middle[-1] < 0 else (0.0, gap[-1] / 2)
    at = (low + high) / 2
    for _ in range(1100):  # halving alone ends at the smallest number
        each = weights / (apart - at[:, None])
        value, slope = 1 + each.sum(1), (each / (apart - at[:, None])).sum(1)
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # Newton's step for x * f(x), which is smooth at the near pole.
        with np.errstate(divide="ignore", invalid="ignore"):
            step = at * value / (value + at * slope)
        after = np.where((at - step > low) & (at - step < high), at - step, (low + high) / 2)
        moving = (np.abs(step) > 4 * EPS * np.abs(at)) & (high - low > 4 * EPS * np.abs(at))
        if not moving.any():
            break
        at = np.where(moving, after, at)
    return np.where(from_above, poles + gap, poles) + at, at[:, None] - apart


def updated(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding the outer product of ``x`` with itself."""
    z = vectors.T @ x
    length = float(np.linalg.norm(z))
    tiny = 8 * EPS * max(float(values[-1]), length * length)
    if not length or length * np.abs(z).max() <= tiny:
        return values, vectors
    # Vectors of equal values may be mirrored among themselves, so that one of them takes the whole update.
    vectors, values = vectors.copy(), values.copy()
    for same in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > tiny) + 1):
        if len(same) > 1 and (size := float(np.linalg.norm(z[same]))):
            mirror, sign = z[same].copy(), np.copysign(1.0, z[same[-1]])
            mirror[-1] += sign * size
            held = vectors[:, same]
            vectors[:, same] = held - np.outer(held @ mirror, mirror * (2 / (mirror @ mirror)))
            z[same] = 0.0
            z[same[-1]] = -sign * size
    live = np.flatnonzero(length * np.abs(z) > tiny)
    poles = values[live]
    roots, beyond = secular_roots(poles, z[live] ** 2)
    # The update whose exact roots these are: its eigenvectors are orthogonal however the roots are rounded.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    exact = np.copysign(np.sqrt(np.abs(np.prod(beyond / between, axis=0))), z[live])
    turn = exact / beyond
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    vectors[:, live] = vectors[:, live] @ turn.T
    values[live] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, sums and mean of some rows, and the spectrum of their scatter around the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Takes in ``n`` more rows, given their sums and any rows with the same scatter around 0 as theirs has around their mean."""
        if self.n and n:
            rows = np.vstack([rows, np.sqrt(self.n * n / (self.n + n)) * (self.sums / self.n - sums / n)])
        for row in rows:
            self.values, self.vectors = updated(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_block(self, block: np.ndarray) -> None:
        """Takes in whole-number vectors; their triangular factor has their scatter in few rows."""
        sums = block.sum(0)
        self.add(len(block), sums, np.linalg.qr(block - sums / len(block), mode="r"))

    def scatter_rows(self) -> np.ndarray:
        live = self.values > 0
        return (self.vectors[:, live] * np.sqrt(self.values[live])).T


SPECTRUM = "n bigint, sums binary, spectrum_values binary, spectrum_vectors binary"


def _spectrum_batch(x: Spectrum) -> pa.RecordBatch:
    cells = [x.n, x.sums.tobytes(), x.values.tobytes(), x.vectors.tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(cells, [pa.int64(), *[pa.binary()] * 3])], ["n", "sums", "spectrum_values", "spectrum_vectors"])


def _spectra(rows: list[dict]) -> Iterator[Spectrum]:
    for row in rows:
        values = np.frombuffer(row["spectrum_values"])
        yield Spectrum(row["n"], np.frombuffer(row["sums"], np.int64), values, np.frombuffer(row["spectrum_vectors"]).reshape(len(values), -1))


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """The column ``vector`` as matrices of up to `BLOCK_ROWS` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch.column("vector").flatten().to_numpy().reshape(-1, size))
        n += len(held[-1])
        if n >= BLOCK_ROWS:
            yield np.vstack(held)
            held, n = [], 0
    if n:
        yield np.vstack(held)


def combined(parts: DataFrame, merge: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """One row from many by ``merge``, which makes one of several; no task takes more than about `FAN_IN`."""
    parts = settled(parts)
    left = parts.count()
    while left > 1:
        left = -(-left // FAN_IN)
        parts = parts.repartition(left).mapInArrow(merge, parts.schema)
    return parts


def fitted_spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all rows of ``vectors`` (vector: ``size`` whole numbers)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for block in _blocks(batches, size):
            found.add_block(block)
        if found.n:
            yield _spectrum_batch(found)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for each in (x for batch in batches for i in range(batch.num_rows) for x in _spectra(batch.slice(i, 1).to_pylist())):
            if found is None:
                found = each
            else:
                found.add(each.n, each.sums, each.scatter_rows())
        if found is not None:
            yield _spectrum_batch(found)

    rows = combined(vectors.mapInArrow(run, SPECTRUM), merge).collect()
    return next(_spectra([x.asDict() for x in rows]), Spectrum.empty(size))


def covariance_in(vectors: DataFrame, center: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of all rows of ``vectors`` in the columns of ``basis``, measured in one pass; ``center`` is their mean."""
    size, k = basis.shape

    def partial(n: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tobytes()], pa.binary())], ["n", "total"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((k, k))
        for block in _blocks(batches, size):
            turned = (block - center) @ basis
            n, total = n + len(block), total + turned.T @ turned
        if n:
            yield partial(n, total)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((k, k))
        for batch in batches:
            n += sum(batch.column("n").to_pylist())
            total += sum(np.frombuffer(x.as_buffer()).reshape(k, k) for x in batch.column("total"))
        if n:
            yield partial(n, total)

    row = combined(vectors.mapInArrow(run, "n bigint, total binary"), merge).first()
    return np.frombuffer(row["total"]).reshape(k, k) / row["n"]


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: ``(x - sums / n) @ turn``."""

    n: int
    sums: np.ndarray
    turn: np.ndarray  #: a column per component, the one of the greatest variance first
    explained: np.ndarray  #: each component's share of the whole variance
    identity_error: float  #: how far the whitened vectors' covariance is from the identity, at most


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``embeddings`` (with embedding) and their ``vector`` of whole numbers, steps of 1 / ``scale``, rounded down.

    Rows whose embedding is null or empty or has a null or non-finite entry are left out.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return embeddings.where((F.size("embedding") > 0) & ~odd).withColumn("vector", whole)


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learns the whitening to up to ``components`` dimensions from each distinct ``vector`` once.

    Vectors of another length than most are left out. Directions without variance are no
    components, so equal vectors give none; without any vector the result is None.
    """
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return None
    size = lengths["size"]
    distinct = settled(vectors.where(F.size("vector") == size).select("vector").distinct())
    found = fitted_spectrum(distinct, size)
    center = found.sums / found.n
    basis = np.linalg.qr(found.vectors)[0]
    variances, turn = np.linalg.eigh(covariance_in(distinct, center, basis))
    total = float(variances.sum())
    chosen = [i for i in range(size - 1, -1, -1)[:components] if variances[i] > size * EPS * total]
    turn = basis @ turn[:, chosen]
    turn = turn * np.copysign(1.0, turn[np.abs(turn).argmax(0), range(len(chosen))]) / np.sqrt(variances[chosen])
    error = float(np.abs(covariance_in(distinct, center, turn) - np.eye(len(chosen))).max()) if chosen else 0.0
    return Whitening(found.n, found.sums, turn, variances[chosen] / total if chosen else np.zeros(0), error)


def deviations(block: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each vector the sum of (n * x - sums)² over its entries, exactly; None where a long can't hold it."""
    about = ((block * float(n) - sums) ** 2).sum(1)
    if not len(about) or about.max() < 2.0**62:
        return ((block * n - sums) ** 2).sum(1).tolist()
    exact = ((block.astype(object) * n - sums.astype(object)) ** 2).sum(1)
    return [x if x < 1 << 63 else None for x in exact]


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, ``whitened`` (a number per component) and ``deviation`` (see `deviations`) of each row of ``vectors``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                turned = (block - model.sums / model.n) @ model.turn
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(list(turned), pa.list_(pa.float64())), pa.array(deviations(block, model.n, model.sums), pa.int64())], ["vec_id", "whitened", "deviation"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.where(F.size("vector") == len(model.sums)).select("vec_id", "vector").mapInArrow(run, f"vec_id {kind}, whitened array<double>, deviation bigint")


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """A row per embedding and component: the whitened value and what the fit says of the component."""
    vectors = whole_vectors(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    model = fit(vectors, components)
    if model is None:
        model = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    rows = whitened(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
