"""The per-level gameplay report kept current while rounds and sessions arrive.

Rounds and session rows are read as one stream (a union of the two sources,
so micro-batches are processed one at a time). Each micro-batch

1. lands its rows in two Parquet tables partitioned by date and batch id;
   a replayed batch rewrites exactly its own partitions, so landing is
   idempotent after a restart;
2. recomputes the report for the dates the batch touched (round dates,
   activity dates and session dates), reading the landed rows of those
   dates, and replaces those dates whole in the report table.

Late rows of either stream, even a round arriving before its session, only
trigger another recomputation of their date. Repeated rows are harmless:
the report drops repeated rounds and sessions itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from levelscope.plans.gameplay import gameplay_report, store_rounds
from levelscope.sources import sinks
from levelscope.sources.schemas import GAME_ACTIVITY, ROUNDS


def _landed(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_gameplay_stream(spark: SparkSession, rounds: DataFrame, activity: DataFrame, apps: DataFrame,
                        levels: DataFrame, catalog: DataFrame, table: str, table_path: str, landing_path: str,
                        checkpoint_path: str, available_now: bool = True):
    """Starts the streaming gameplay job; returns the query (finished when ``available_now``)."""
    envelope = rounds.select(F.lit("r").alias("_src"), F.struct(*rounds.columns).alias("_round")).unionByName(
        activity.select(F.lit("a").alias("_src"), F.struct(*activity.columns).alias("_session")),
        allowMissingColumns=True,
    )
    rounds_path = f"{landing_path.rstrip('/')}/rounds"
    sessions_path = f"{landing_path.rstrip('/')}/game_activity"
    facts_path = f"{landing_path.rstrip('/')}/round_facts"

    def process(batch: DataFrame, batch_id: int) -> None:
        new_rounds = batch.where(F.col("_src") == "r").select("_round.*").withColumn("_batch", F.lit(batch_id))
        new_sessions = batch.where(F.col("_src") == "a").select("_session.*").withColumn("_batch", F.lit(batch_id))
        touched = (
            new_rounds.select(F.col("round_start_dt").alias("d"))
            .unionByName(new_sessions.select(F.explode(F.array("activity_dt", "session_dt")).alias("d")))
            .where(F.col("d").isNotNull())
            .distinct()
        )
        dates = sorted(r.d for r in touched.collect())
        (new_rounds.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("round_start_dt", "_batch").parquet(rounds_path))
        (new_sessions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("activity_dt", "_batch").parquet(sessions_path))
        if not dates:
            return
        all_rounds = _landed(spark, rounds_path, _with_batch(ROUNDS)).drop("_batch")
        all_sessions = _landed(spark, sessions_path, _with_batch(GAME_ACTIVITY)).drop("_batch")
        for run in _runs(dates):
            facts = store_rounds(spark, all_rounds, all_sessions, apps, levels, facts_path, run[0], run[-1])
            report = gameplay_report(all_rounds, all_sessions, apps, levels, catalog, run[0], run[-1], facts=facts)
            sinks.replace_dates(spark, report, table, table_path, "round_start_dt", run)

    writer = envelope.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("_batch", LongType(), True)])


def _runs(dates: list[dt.date]) -> list[list[dt.date]]:
    """The touched dates as runs of days in a row; dates between the runs are left alone."""
    runs: list[list[dt.date]] = []
    for day in dates:
        if runs and day - runs[-1][-1] == dt.timedelta(days=1):
            runs[-1].append(day)
        else:
            runs.append([day])
    return runs
