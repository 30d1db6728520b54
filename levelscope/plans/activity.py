"""Whole-history activity and data-quality queries over rounds and sessions.

These watch the inputs of the daily reports: how many players and rounds
each app has per day, which accounts dominate a day (bots skew the reports),
how late rounds arrive, and which dates are stale because rows arrived after
the last run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelscope.operators.relational import dedupe, top_k


def dau_by_app(rounds: DataFrame) -> DataFrame:
    """Players, rounds and paying players per date, app and market.

    Counted in two partial aggregations (per account, then per key) after
    repeated rounds are dropped, instead of three distinct aggregates.
    """
    keys = ["round_start_dt", "application_cd", "market_cd"]
    unique = dedupe(rounds.select(*keys, "account_id", "round_uuid", "payer_ind"), "round_uuid")
    per_account = unique.groupBy(*keys, "account_id").agg(
        F.count(F.lit(1)).alias("_rounds"), F.max(F.when(F.col("payer_ind") == 1, 1).otherwise(0)).alias("_payer")
    )
    return per_account.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("_rounds").cast("bigint").alias("rounds"),
        F.sum("_payer").cast("bigint").alias("payers"),
    )


def dau_by_app_approx(rounds: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rounds and approximate players (HyperLogLog++) per date, app and market.

    Repeated rounds go first; an exact distinct count beside the sketch would
    make Spark keep one sketch per round.
    """
    keys = ["round_start_dt", "application_cd", "market_cd"]
    return dedupe(rounds.select(*keys, "account_id", "round_uuid"), "round_uuid").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.approx_count_distinct("account_id", rsd).alias("players_approx"),
    )


def top_accounts_by_rounds(rounds: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the ``k`` accounts with the most rounds and their share of the date's rounds."""
    unique = dedupe(rounds.select("round_start_dt", "account_id", "round_uuid"), "round_uuid")
    per_account = unique.groupBy("round_start_dt", "account_id").agg(F.count(F.lit(1)).alias("rounds"))
    totals = per_account.groupBy("round_start_dt").agg(F.sum("rounds").alias("_total"))
    ranked = top_k(per_account, ["round_start_dt"], [F.col("rounds").desc(), F.col("account_id")], k)
    return ranked.join(totals, "round_start_dt").select(
        "round_start_dt", F.col("rank").cast("int"), "account_id", "rounds",
        (F.col("rounds") / F.col("_total")).cast("double").alias("share"),
    )


def _micros_between(start: str, end: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def late_rounds_by_date(rounds: DataFrame, lateness: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Rounds, rounds arriving more than ``lateness`` after their start, and the largest delay."""
    unique = dedupe(rounds.select("round_start_dt", "round_start_dttm", "received_dttm", "round_uuid"), "round_uuid")
    delay = _micros_between("round_start_dttm", "received_dttm")
    limit = int(lateness / dt.timedelta(microseconds=1))
    return unique.groupBy("round_start_dt").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if(delay > F.lit(limit)).alias("late_rounds"),
        (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def dates_needing_rerun(rounds: DataFrame, activity: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Dates with rows received after ``watermark``, with the number of such rows.

    A session row counts once for each distinct date it names (activity and
    session date); repeated rows each count.
    """
    w = F.lit(watermark).cast("timestamp_ntz")
    from_rounds = rounds.where(F.col("received_dttm") > w).select(F.col("round_start_dt").alias("report_dt"))
    from_sessions = activity.where(F.col("received_dttm") > w).select(
        F.explode(F.array_distinct(F.array("activity_dt", "session_dt"))).alias("report_dt")
    )
    return (
        from_rounds.unionByName(from_sessions)
        .where(F.col("report_dt").isNotNull())
        .groupBy("report_dt")
        .agg(F.count(F.lit(1)).alias("new_rows"))
    )


def newest_arrival(rounds: DataFrame, activity: DataFrame) -> dt.datetime | None:
    both = rounds.select("received_dttm").unionByName(activity.select("received_dttm"))
    return both.agg(F.max("received_dttm")).first()[0]


def run_dates_needing_rerun(spark: SparkSession, rounds: DataFrame, activity: DataFrame, log_path: str,
                            default_watermark: dt.datetime) -> DataFrame:
    """Stale dates since the last recorded watermark.

    The watermark log is an append-only Parquet folder; each run reads its
    newest entry (``default_watermark`` when empty) and notes the newest arrival
    it saw next to the log. :func:`record_rerun` makes that the new watermark;
    until then, further runs list the same dates again.
    """
    schema = "watermark timestamp_ntz, recorded_at timestamp_ntz"
    try:
        last = spark.read.schema(schema).parquet(log_path).agg(F.max("watermark")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        last = None
    watermark = last or default_watermark
    result_path = f"{log_path.rstrip('/')}_result"
    dates_needing_rerun(rounds, activity, watermark).write.mode("overwrite").parquet(result_path)
    newest = newest_arrival(rounds, activity)
    seen = max(newest, watermark) if newest is not None else watermark
    spark.createDataFrame([(seen, dt.datetime.now())], schema).write.mode("overwrite").parquet(_seen_path(log_path))
    return spark.read.parquet(result_path)


def _seen_path(log_path: str) -> str:
    return f"{log_path.rstrip('/')}_seen"


def record_rerun(spark: SparkSession, log_path: str) -> None:
    """Moves the watermark to the newest arrival of the last listing, once its dates are rebuilt."""
    spark.read.parquet(_seen_path(log_path)).write.mode("append").parquet(log_path)


def round_duration_percentiles_approx(rounds: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of round duration (ms) per date and app."""
    unique = dedupe(
        rounds.where(F.col("round_seconds_qty").isNotNull()).select(
            "round_start_dt", "application_cd", "round_uuid", "round_seconds_qty"
        ),
        "round_uuid",
    )
    qs = F.percentile_approx("round_seconds_qty", [0.5, 0.9], accuracy)
    return unique.groupBy("round_start_dt", "application_cd").agg(
        F.count(F.lit(1)).alias("rounds"), qs.alias("_q")
    ).select("round_start_dt", "application_cd", "rounds", F.col("_q")[0].alias("p50_ms"),
             F.col("_q")[1].alias("p90_ms"))


def concurrent_players(activity: DataFrame) -> DataFrame:
    """The most players online at once per app and date, and when that was first so.

    Sessions are cut at every full hour, so an app's busy day is counted in 24
    parts; at a cut, a player leaves one part at the instant of entering the
    next. Overlapping sessions of a player count once. Time outside the dates on
    which sessions start is left out, so a far-off end time adds nothing.
    """
    dates = activity.select(F.col("session_dt").alias("report_dt")).distinct()
    span = dates.agg(F.min("report_dt").cast("timestamp_ntz").alias("oldest"),
                     (F.date_add(F.max("report_dt"), 1)).cast("timestamp_ntz").alias("newest"))
    hour = F.expr("INTERVAL 1 HOUR")
    full_hour = lambda ts: F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))
    online = (
        activity.select("application_cd", "account_id", "session_start_dttm", "session_end_dttm")
        .join(F.broadcast(span))  # a single row
        .select("application_cd", "account_id", F.greatest("session_start_dttm", "oldest").alias("lo"),
                F.when(F.col("session_end_dttm").isNotNull(), F.least("session_end_dttm", "newest")).alias("hi"))
        .where("lo < hi")
        .select("*", F.explode(F.sequence(full_hour(F.col("lo")), full_hour(F.col("hi")), hour)).alias("hour"))
        .select("application_cd", "account_id", "hour", F.greatest("lo", "hour").alias("lo"),
                F.least(F.col("hi"), F.col("hour") + hour).alias("hi"))
        .where("lo < hi")
        .groupBy("application_cd", "account_id", "hour", "lo").agg(F.max("hi").alias("hi"))
        .withColumn("report_dt", F.to_date("hour"))
        .join(F.broadcast(dates), "report_dt", "left_semi")
    )
    earlier = Window.partitionBy("application_cd", "account_id", "hour").orderBy("lo").rowsBetween(
        Window.unboundedPreceding, -1)
    # What a session adds to the player's earlier ones of the hour: nothing, its end, or all of it.
    online = online.withColumn("lo", F.greatest("lo", F.max("hi").over(earlier))).where("lo < hi")

    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    changes = online.select("report_dt", "application_cd", "hour", F.inline(F.array(change("lo", 1), change("hi", -1))))
    so_far = Window.partitionBy("application_cd", "hour").orderBy("at")
    peaks = (
        changes.where(F.col("at") < F.col("hour") + hour)
        .groupBy("report_dt", "application_cd", "hour", "at").agg(F.sum("change").alias("change"))
        .select("report_dt", "application_cd", F.struct((-F.sum("change").over(so_far)).alias("fewer"), "at").alias("moment"))
        .groupBy("report_dt", "application_cd").agg(F.min("moment").alias("peak"))
    )
    times = (
        online.groupBy("report_dt", "application_cd", "account_id")
        .agg(F.sum(F.timestamp_diff("MICROSECOND", F.col("lo"), F.col("hi"))).alias("micros"))
        .groupBy("report_dt", "application_cd").agg(F.count("*").alias("players"), F.sum("micros").alias("micros"))
    )
    return peaks.join(times, ["report_dt", "application_cd"]).select(
        "report_dt", "application_cd", (-F.col("peak.fewer")).alias("peak_players"), F.col("peak.at").alias("peak_dttm"),
        "players", (F.col("micros") / 3.6e9).alias("player_hours"))
