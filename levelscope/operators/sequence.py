"""Positions and neighbours of rows in time order, without hot partitions.

A per-player window (``row_number``, ``lag``, ``lead``) puts all rows of one
player-day in one task; one bot account can hold a large share of a day's
rounds. Here only the groups with many rows are split by time: their windows run
inside each time bucket, and a small per-bucket table (first and last row, and per
sub-group row counts) supplies what lies in earlier or later buckets. All other
groups need their own rows only. The result equals the plain windows exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width of a time bucket in minutes.
BUCKET_MINUTES = 5

#: Groups with more rows than this are split by time.
BUSY_ROWS = 1000


def time_bucket(ts: Column, minutes: int = BUCKET_MINUTES) -> Column:
    """A bucket number that never decreases as ``ts`` increases (zone-free)."""
    day_no = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return F.floor((day_no * 1440 + minute_of_day) / F.lit(minutes)).cast("long")


#: Buckets of a span before a coarser width is taken, so that no span has more than about this many.
_SPAN_BUCKETS = 1000


def span_buckets(start: Column, end: Column, minutes: int = BUCKET_MINUTES) -> Column:
    """The buckets that a span from ``start`` to ``end`` touches, for an equi-join with :func:`moment_buckets`.

    A very long span, such as one with a far-off end, gets few wide buckets
    instead of many narrow ones.
    """
    first, last = time_bucket(start, minutes), time_bucket(end, minutes)
    width = (F.when(last - first < _SPAN_BUCKETS, 1).when(last - first < _SPAN_BUCKETS**2, _SPAN_BUCKETS)
             .otherwise(_SPAN_BUCKETS**2))
    places = F.sequence(F.floor(first / width), F.floor(last / width))
    return F.transform(places, lambda place: F.struct(width.cast("long").alias("width"), place.alias("place")))


def moment_buckets(moment: Column, minutes: int = BUCKET_MINUTES) -> Column:
    """The buckets of every width that a moment lies in; a span meets it in one of them at most."""
    place = time_bucket(moment, minutes)
    return F.array(*[F.struct(F.lit(width).cast("long").alias("width"), F.floor(place / width).alias("place"))
                     for width in (1, _SPAN_BUCKETS, _SPAN_BUCKETS**2)])


def order_in_groups(df: DataFrame, group: Sequence[str], sub_group: str, ts: str, tie: str,
                    carry: Sequence[str], minutes: int = BUCKET_MINUTES, copies_of: str | None = None) -> DataFrame:
    """Adds position and neighbours of each row in ``(ts, tie)`` order.

    * ``_position``: 1 + the number of rows of the same ``group`` and
      ``sub_group`` (NULL counting as one value) ordered before the row;
    * ``_prev``/``_next``: struct of the ``carry`` columns of the row
      immediately before/after in the same ``group`` (NULL at the ends).

    ``ts`` must not be NULL; rows without a group are left out. With
    ``copies_of``, rows equal in that column are copies and count once; copies
    share their group and time, so they are dropped inside the one shuffle
    instead of in a shuffle of their own.

    Rows are shuffled once, by ``group`` and, in groups of more than
    ``BUSY_ROWS`` rows, by the bucket of ``ts``. Only these busy groups are
    broadcast (fewer than one for every ``BUSY_ROWS`` rows) and summed up per bucket.
    """
    keys = list(group)
    packed = F.struct(*[F.col(c) for c in carry])
    sub_key = F.when(F.col(sub_group).isNull(), F.lit("N")).otherwise(F.concat(F.lit("S"), F.col(sub_group)))
    known = df.dropna(subset=keys)
    busy = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BUSY_ROWS).select(
        *keys, F.lit(True).alias("_busy"))
    marked = known.join(F.broadcast(busy), keys, "left").withColumn(
        "_b", F.when(F.col("_busy"), time_bucket(F.col(ts), minutes)))

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.repartition(*keys, "_b")
        if copies_of is not None:
            rows = rows.dropDuplicates([*keys, "_b", copies_of])
        return rows.withColumns({"_sk": sub_key, "_pk": packed})

    in_bucket = Window.partitionBy(*keys, "_b").orderBy(ts, tie)
    in_sub_bucket = Window.partitionBy(*keys, "_b", "_sk").orderBy(ts, tie)
    windowed = placed(marked).withColumns(
        {
            "_rn_sub": F.row_number().over(in_sub_bucket),
            "_lag": F.lag("_pk").over(in_bucket),
            "_lead": F.lead("_pk").over(in_bucket),
        }
    )

    # One row per busy group, bucket and sub-group: its row count and first and last row.
    ordered = F.struct(F.col(ts).alias("_t"), F.col(tie).alias("_u"), F.col("_pk").alias("_v"))
    per_sub = placed(marked.where("_busy")).groupBy(*keys, "_b", "_sk").agg(
        F.count(F.lit(1)).alias("_n"), F.min(ordered).alias("_first"), F.max(ordered).alias("_last")
    ).repartition(*keys)
    running = Window.partitionBy(*keys, "_sk").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_sub = per_sub.withColumn("_off", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    per_bucket = per_sub.groupBy(*keys, "_b").agg(
        F.map_from_entries(F.collect_list(F.struct("_sk", "_off"))).alias("_offs"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
    )
    across = Window.partitionBy(*keys).orderBy("_b")
    summary = per_bucket.select(
        *keys, "_b", "_offs",
        F.lag("_last").over(across).getField("_v").alias("_prev_bucket"),
        F.lead("_first").over(across).getField("_v").alias("_next_bucket"),
    )

    joined = windowed.join(summary, [*keys, "_b"], "left")
    return joined.select(
        *df.columns,
        (F.coalesce(F.element_at("_offs", F.col("_sk")), F.lit(0)) + F.col("_rn_sub")).cast("int").alias("_position"),
        F.coalesce("_lag", "_prev_bucket").alias("_prev"),
        F.coalesce("_lead", "_next_bucket").alias("_next"),
    )
