"""Whitening embeddings: projections on their main components, scaled to unit variance.

The model is fitted on every distinct vector once, so a vector that many rows
repeat does not pull the components towards itself. Tasks add up sums and
centred products; the matrix they give is small, and is split into its
components on Spark's driver (see ``spectral``). The components then go to all
tasks, which whiten their rows on their own.

Defined cases: rows whose vector is null, empty or holds a null or non-finite entry
are left out, and so are vectors of another length than most distinct ones have
(the longest of several such lengths); repeated rows are all kept; components
without variance do not exist, so fewer may come back than were asked for, and
none for equal vectors or an empty table. Columns with other names are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelscope.llm.spectral import leading_eigenvectors
from levelscope.llm.storage import stored

#: Steps per unit of an embedding's entries. Whole steps make sums, distinct vectors and distances exact.
STEPS = 256
_LOW_BITS = 32


@dataclass(frozen=True)
class Whitening:
    """A fitted model. ``sums`` are exact; the columns of ``components`` are unit vectors by falling variance."""

    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.components / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector the exact sum of ``(n * x - sum)^2``, and whether it fits in 64 bits."""
        sums = np.array([s % 2**64 for s in self.sums], np.uint64)
        # Arithmetic modulo 2^64 gives the exact result wherever that fits.
        exact = ((vectors.astype(np.uint64) * np.uint64(self.n % 2**64) - sums) ** 2).sum(axis=1).view(np.int64)
        about = ((vectors * float(self.n) - np.array(self.sums, float)) ** 2).sum(axis=1)
        return exact, about < 2.0**63 * (1 - 1e-9)


def in_steps(vector: Column, steps: int = STEPS) -> Column:
    """The vector in whole steps, or null if an entry is missing or not finite."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(vectors: DataFrame) -> list[int]:
    """The exact sum of every dimension."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"])
            halves = (x >> _LOW_BITS).sum(axis=0), (x & (2**_LOW_BITS - 1)).sum(axis=0)
            yield pa.record_batch({"dimension": pa.array(range(x.shape[1]), pa.int32()), "high": halves[0], "low": halves[1]})

    rows = vectors.select("x").mapInArrow(parts, "dimension int, high long, low long").groupBy("dimension").agg(
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]).orderBy("dimension").collect()
    return [(int(row["high"]) << _LOW_BITS) + int(row["low"]) for row in rows]


def _mean_products(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The mean of ``yᵀy`` over all vectors, with ``y`` the centred vector."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            y = centred(_matrix(batch["x"]))
            total = total + y.T @ y
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"cell": pa.array(range(total.size), pa.int32()), "value": total.ravel()})

    cells = vectors.select("x").mapInArrow(parts, "cell int, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).orderBy("cell").toPandas()["value"].to_numpy()
    return cells.reshape(round(len(cells) ** 0.5), -1) / n


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The model of all distinct vectors ``x`` (whole steps), or None if they do not vary."""
    distinct = stored(vectors.select("x").where("x is not null").distinct(), "distinct-vectors")
    sizes = distinct.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return None
    fitted, n = distinct.where(F.size("x") == most["size"]), most["n"]
    sums = _sums(fitted)
    mean = np.array([s / n for s in sums])
    covariance = _mean_products(fitted, lambda x: x - mean, n)
    variances, directions = leading_eigenvectors(covariance, components)
    varied = variances > len(covariance) * np.finfo(float).eps * np.trace(covariance)
    if not varied.any():
        return None
    model = Whitening(n, tuple(sums), variances[varied], directions[:, varied], float(np.trace(covariance)))
    error = np.abs(_mean_products(fitted, model.apply, n) - np.eye(varied.sum())).max()
    return Whitening(n, model.sums, model.variances, model.components, model.total_variance, float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` (a list, one entry per component) of all vectors ``x`` that the model fits.

    ``deviation`` is the exact squared distance from the mean, times ``n²``; null if it needs more than 64 bits.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"])
            exact, fits = model.deviations(x)
            yield pa.record_batch({"vec_id": batch["vec_id"], "deviation": pa.array(exact, mask=~fits),
                                   "whitened": pa.array(list(model.apply(x)), pa.list_(pa.float64()))})

    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").where(F.size("x") == len(model.sums))
    return usable.mapInArrow(rows, "vec_id long, deviation long, whitened array<double>")
