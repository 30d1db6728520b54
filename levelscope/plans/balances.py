"""Daily item balances per account and player segment.

From the daily account snapshots of one game family over the last 90 days
(no upper bound: snapshots dated after "today" stay), without accounts
blacklisted under the blacklist family, every balance entry dated on the
snapshot's own day becomes one report row with payer, VIP and progression
segments. Nothing is aggregated.

Plan shape: one scan of ``account_activity`` with the date filter pushed to
Parquet, balance lists cut to the snapshot's own day inside the row, one
shuffle to drop repeated snapshots, a broadcast anti join with the
(size-checked) blacklist, and an ``explode`` of what is left of the lists. So
entries of other days are neither shuffled nor materialised as rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelscope import config
from levelscope.functions.columns import family_key, level_band, payer_desc, revenue_cents, text_date, vip_flag
from levelscope.functions.dates import date_range
from levelscope.operators.relational import broadcast_if_small, top_k
from levelscope.sources import sinks

SNAPSHOT_KEY = ["account_id", "activity_dt", "application_family_name"]

REPORT_COLUMNS = [
    "activity_dt", "account_id", "payer_desc", "vip_nd", "application_family", "application_version_val",
    "market_cd", "country_name", "level_bucket_desc", "resource_group_name", "resource_group_type_name",
    "usage_desc", "balance_qty",
]

FLAT_COLUMNS = [
    "account_id", "activity_dt", "payer_ind", "lifetime_iap_gros_rev_amt", "application_family",
    "application_version_val", "platform", "country_name", "max_level_cd", "group_name", "type", "usage",
    "balance", "balance_date",
]


def blacklisted_accounts(blacklist: DataFrame, family: str = config.BLACKLIST_FAMILY) -> DataFrame:
    """Accounts listed under ``family`` (upper-cased, not trimmed)."""
    return blacklist.where(family_key("application_family") == F.lit(family.upper())).select("account_id").distinct()


def with_same_day_entries(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose balance list keeps only the entries dated on the snapshot's own day."""
    same_day = F.filter("balance_lst", lambda e: text_date(e.getField("dateTime")) == F.col("activity_dt"))
    return snapshots.withColumn("balance_lst", same_day)


def eligible_accounts(activity: DataFrame, blacklist: DataFrame, today: dt.date,
                      family: str = config.BALANCE_FAMILY, days: int = config.BALANCE_LOOKBACK_DAYS,
                      blacklist_family: str = config.BLACKLIST_FAMILY) -> DataFrame:
    """Snapshots of ``family`` from ``today - days`` on, repeated rows once, blacklisted accounts removed."""
    recent = activity.where(
        (F.col("activity_dt") >= F.lit(today - dt.timedelta(days=days)))
        & (family_key("application_family_name") == F.lit(family.upper()))
    ).dropDuplicates(SNAPSHOT_KEY)
    blocked = broadcast_if_small(blacklisted_accounts(blacklist, blacklist_family))
    return recent.join(blocked, "account_id", "left_anti").select(*activity.columns)


def _flat_columns(entry: F.Column) -> list[F.Column]:
    return [
        "account_id", "activity_dt", "payer_ind",
        revenue_cents("lifetime_gross_revenue").alias("lifetime_iap_gros_rev_amt"),
        F.col("application_family_name").alias("application_family"),
        "application_version_val",
        F.col("market_cd").alias("platform"),
        F.col("country_stc.name").alias("country_name"),
        "max_level_cd",
        entry.getField("group").getField("name").alias("group_name"),
        entry.getField("group").getField("type").alias("type"),
        entry.getField("group").getField("usage").alias("usage"),
        entry.getField("balance").alias("balance"),
        text_date(entry.getField("dateTime")).alias("balance_date"),
    ]


def flatten_balances(eligible: DataFrame) -> DataFrame:
    """One row per balance entry (repeats kept) with its group, quantity and parsed date."""
    exploded = eligible.select("*", F.explode("balance_lst").alias("_entry"))
    return exploded.select(*_flat_columns(F.col("_entry")))


def same_day_balances(activity: DataFrame, blacklist: DataFrame, today: dt.date) -> DataFrame:
    """Balance entries of eligible snapshots dated on the snapshot's own day."""
    return flatten_balances(eligible_accounts(with_same_day_entries(activity), blacklist, today))


def payer_segment(eligible: DataFrame, vip_at: int = config.VIP_THRESHOLD) -> DataFrame:
    return eligible.select(
        "activity_dt", "account_id", "application_family_name",
        payer_desc("payer_ind").alias("payer_desc"),
        vip_flag("lifetime_gross_revenue", vip_at).alias("vip_nd"),
    )


def level_bucket(eligible: DataFrame, edges: tuple[int, ...] = config.LEVEL_BAND_EDGES) -> DataFrame:
    return eligible.select(
        "activity_dt", "account_id", "application_family_name", "max_level_cd",
        level_band("max_level_cd", edges).alias("level_bucket_desc"),
    )


def balance_report(activity: DataFrame, blacklist: DataFrame, today: dt.date,
                   family: str = config.BALANCE_FAMILY, days: int = config.BALANCE_LOOKBACK_DAYS,
                   blacklist_family: str = config.BLACKLIST_FAMILY, vip_at: int = config.VIP_THRESHOLD,
                   edges: tuple[int, ...] = config.LEVEL_BAND_EDGES) -> DataFrame:
    """The 13-column balance report; one row per same-day balance entry."""
    eligible = eligible_accounts(with_same_day_entries(activity), blacklist, today, family, days, blacklist_family)
    return report_from_snapshots(eligible, vip_at, edges)


def report_from_snapshots(eligible: DataFrame, vip_at: int = config.VIP_THRESHOLD,
                          edges: tuple[int, ...] = config.LEVEL_BAND_EDGES) -> DataFrame:
    """Report rows of de-duplicated snapshots with same-day entries only (shared with the streaming job)."""
    exploded = eligible.select("*", F.explode("balance_lst").alias("_entry"))
    e = F.col("_entry")
    return exploded.select(
        "activity_dt", "account_id",
        payer_desc("payer_ind").alias("payer_desc"),
        vip_flag("lifetime_gross_revenue", vip_at).alias("vip_nd"),
        F.col("application_family_name").alias("application_family"),
        "application_version_val", "market_cd",
        F.col("country_stc.name").alias("country_name"),
        level_band("max_level_cd", edges).alias("level_bucket_desc"),
        e.getField("group").getField("name").alias("resource_group_name"),
        e.getField("group").getField("type").alias("resource_group_type_name"),
        e.getField("group").getField("usage").alias("usage_desc"),
        e.getField("balance").alias("balance_qty"),
    )


def balance_by_segment(report: DataFrame) -> DataFrame:
    """Accounts, entries and total quantity per day, segment and item group."""
    return report.groupBy("activity_dt", "payer_desc", "vip_nd", "level_bucket_desc", "resource_group_name").agg(
        F.count_distinct("account_id").alias("accounts"),
        F.count(F.lit(1)).alias("entries"),
        F.sum("balance_qty").cast("bigint").alias("balance_sum"),
    )


def balance_flow_daily(report: DataFrame) -> DataFrame:
    """Item inflow and outflow per day and item group, implied by consecutive balance snapshots.

    An account's holding of a group on a day is the sum of that day's
    entries for the group. Its change from the account's previous snapshot
    with a quantity for the group (whatever the gap in days) is an inflow
    when positive and an outflow when negative. Holdings without a quantity
    are skipped; the first holding of an account and group has no change;
    ``accounts`` counts the changes.

    Rows are shuffled once, by account and group: the per-day sum and the
    previous holding both run inside that partitioning, and one partition
    key holds at most one row per snapshot day. Sums are taken as
    ``decimal(38, 0)`` so that very large balances cannot overflow.
    """
    keys = ["account_id", "resource_group_name"]
    held = (
        report.select(*keys, "activity_dt", F.col("balance_qty").cast("decimal(38,0)").alias("_qty"))
        .repartition(*keys)
        .groupBy(*keys, "activity_dt")
        .agg(F.sum("_qty").alias("_held"))
        .where(F.col("_held").isNotNull())
    )
    previous = F.lag("_held").over(Window.partitionBy(*keys).orderBy("activity_dt"))
    change = held.select("activity_dt", "resource_group_name", (F.col("_held") - previous).alias("_d")).where(
        F.col("_d").isNotNull()
    )
    d = F.col("_d")
    return change.groupBy("activity_dt", "resource_group_name").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("bigint").alias("inflow_qty"),
        F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0)).cast("bigint").alias("outflow_qty"),
        F.sum(d).cast("bigint").alias("net_qty"),
    )


def top_hoarders(report: DataFrame, k: int = 10) -> DataFrame:
    """Per day and item group, the ``k`` accounts with the largest balance."""
    per_account = (
        report.where(F.col("balance_qty").isNotNull())
        .groupBy("activity_dt", "resource_group_name", "account_id")
        .agg(F.max("balance_qty").alias("balance_qty"))
    )
    ranked = top_k(per_account, ["activity_dt", "resource_group_name"],
                   [F.col("balance_qty").desc(), F.col("account_id").asc()], k)
    return ranked.select("activity_dt", "resource_group_name", F.col("rank").cast("int"), "account_id", "balance_qty")


def balance_percentiles_approx(report: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of balances per day and item group.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    the sketches across tasks; with ``accuracy`` 1000 the rank error is at
    most 0.1% of the group's entries.
    """
    qs = F.percentile_approx("balance_qty", [0.5, 0.9, 0.99], accuracy)
    return (
        report.where(F.col("balance_qty").isNotNull())
        .groupBy("activity_dt", "resource_group_name")
        .agg(F.count(F.lit(1)).alias("entries"), qs.alias("_q"))
        .select(
            "activity_dt", "resource_group_name", "entries",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def run_balance_daily_table(spark: SparkSession, activity: DataFrame, blacklist: DataFrame, today: dt.date,
                            last_date: dt.date, path: str, table: str, chunk_size: int = 31,
                            progress_path: str | None = None, on_chunk=None,
                            days: int = config.BALANCE_LOOKBACK_DAYS) -> DataFrame:
    """Stores the balance report partitioned by ``activity_dt``, replacing each recomputed date whole.

    Recomputed dates run from ``today - days`` to ``last_date`` (the newest
    snapshot date, which may lie after ``today``). Older dates written by
    earlier runs are untouched; finished chunks are recorded for restarts.
    """
    report = balance_report(activity, blacklist, today, days=days)

    def build(chunk: list[dt.date]) -> DataFrame:
        return report.where(F.col("activity_dt").between(F.lit(min(chunk)), F.lit(max(chunk))))

    first = today - dt.timedelta(days=days)
    stored = sinks.write_dates_resumable(
        spark, build, table, path, "activity_dt", date_range(first, max(today, last_date)), chunk_size,
        progress_path, on_chunk, run=f"today {today}, {days} days",
    )
    return stored.select(*REPORT_COLUMNS)
