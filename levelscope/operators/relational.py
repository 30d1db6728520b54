"""Relational building blocks with logic beyond a single Spark call."""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest lookup, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


#: Size decisions already taken, per lookup frame and row limit. A job passes
#: the same lookup frame to several steps; it is counted once.
_DECIDED: weakref.WeakKeyDictionary[DataFrame, dict[int, bool]] = weakref.WeakKeyDictionary()


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks a lookup for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the (small, reduced)
    lookup. A larger side stays a regular shuffle join, so a lookup that grows
    with the data degrades to a sort-merge join instead of failing the job.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counting at most ``max_rows + 1``).

    The answer is kept for as long as the frame object lives, so repeated
    checks of one lookup frame within a job run one count.
    """
    decided = _DECIDED.setdefault(df, {})
    if max_rows not in decided:
        decided[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return decided[max_rows]


def dedupe(df: DataFrame, key: str | Sequence[str] | None = None) -> DataFrame:
    """Drops repeated rows; with ``key``, rows equal on it are treated as copies."""
    if key is None:
        return df.dropDuplicates()
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def latest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of ``cols`` from the row largest by ``order``.

    Implemented as ``max`` of a struct led by the ordering columns, which
    Spark aggregates partially on the map side, so a hot key (a bot account)
    never gathers its rows in one task.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.max(packed).alias("_latest")).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in cols]
    )


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group by ``order``, numbered 1..k without gaps.

    Spark plans the ``row_number() <= k`` filter as a group limit before and
    after the shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
