"""The balance report, produced incrementally as account snapshots arrive.

Snapshots outside the report window are dropped first, so the
de-duplication state only holds the keys of the window's snapshots. Repeated
snapshots are dropped across batches by streaming ``dropDuplicates``; the
report rows are appended to a Parquet table partitioned by activity date
through the file sink, whose commit log makes each batch land exactly once,
also after a restart from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope import config
from levelscope.functions.columns import family_key
from levelscope.operators.relational import broadcast_if_small
from levelscope.plans.balances import (
    REPORT_COLUMNS, SNAPSHOT_KEY, blacklisted_accounts, report_from_snapshots, with_same_day_entries,
)


def balance_report_stream(snapshots: DataFrame, blacklist: DataFrame, today: dt.date,
                          family: str = config.BALANCE_FAMILY, days: int = config.BALANCE_LOOKBACK_DAYS,
                          blacklist_family: str = config.BLACKLIST_FAMILY) -> DataFrame:
    """The streaming report frame: window filter, cross-batch de-duplication, anti join, explode."""
    recent = with_same_day_entries(snapshots).where(
        (F.col("activity_dt") >= F.lit(today - dt.timedelta(days=days)))
        & (family_key("application_family_name") == F.lit(family.upper()))
    ).dropDuplicates(SNAPSHOT_KEY)
    blocked = broadcast_if_small(blacklisted_accounts(blacklist, blacklist_family))
    eligible = recent.join(blocked, "account_id", "left_anti")
    return report_from_snapshots(eligible).select(*REPORT_COLUMNS)


def run_balance_stream(spark: SparkSession, snapshots: DataFrame, blacklist: DataFrame, today: dt.date,
                       sink_path: str, checkpoint_path: str, available_now: bool = True):
    """Starts the stream; with ``available_now`` it processes what has arrived and stops.

    Returns the streaming query (already finished when ``available_now``).
    """
    frame = balance_report_stream(snapshots, blacklist, today)
    writer = (
        frame.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("activity_dt")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(sink_path)
    if available_now:
        query.awaitTermination()
    return query
