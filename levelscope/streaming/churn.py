"""The day-7 churn report kept current while rounds arrive.

Rounds of the processing window are folded into one row per player-day (the
day's last round) by a streaming aggregation without a watermark, so rows
arriving days late still count; a copy of a round never changes a maximum,
so repeated rounds count once across batches. The state holds one row per
player-day of the 22-date window. Each micro-batch receives the complete
aggregate and republishes the report by overwriting the churn table, which
is idempotent, so a replayed batch after a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from levelscope import config
from levelscope.plans.churn import days_from_latest, latest_rounds, report_from_days, window_rounds
from levelscope.sources import sinks


def run_churn_stream(spark: SparkSession, rounds: DataFrame, levels: DataFrame, day: dt.date, table: str,
                     table_path: str, checkpoint_path: str, available_now: bool = True,
                     families=config.CHURN_FAMILIES, lookback: int = config.CHURN_LOOKBACK_DAYS):
    """Starts the streaming churn job; returns the query (finished when ``available_now``)."""
    start = day - dt.timedelta(days=lookback)
    latest = latest_rounds(window_rounds(rounds, start, day, families))

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = report_from_days(days_from_latest(batch, levels), day, day)
        # A restarted stream finds its table by path; a batch that failed is written again.
        sinks.overwrite_table(spark, report, table_path)
        sinks.register_table(spark, table, table_path, report.schema)
        spark.catalog.refreshTable(table)

    writer = (
        latest.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
