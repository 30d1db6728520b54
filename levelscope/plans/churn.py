"""Day-7 churn by level.

For a processing date D, every player-day of the trailing window D-21 .. D
(22 dates) is described by that day's last round. A player-day is churned
when the player's next active date in the window lies more than seven days
later, or, with no later date, when D+1 does. Days after D-7 can therefore
never churn: the rate of the last seven dates is censored to 0.

Plan shape: one aggregation of rounds to player-days (``max`` of a struct,
partially aggregated on the map side, so a bot account with a huge share of
rounds never lands in one task), a broadcast join of the level lookup on the
player-days (not on the rounds), one window over (app, account) for the next
active date, and one aggregation to the report. Repeated rounds need no
separate de-duplication: copies never change a day's last round, and each
player-day is counted once.

Reports for many processing dates share their player-days: each player-day
is expanded to the processing dates whose window contains it, so a history
of N dates costs one pass over the rounds instead of N.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelscope import config
from levelscope.functions.columns import family_key, moves_bucket, short_version
from levelscope.operators.levels import CHURN, enrich_levels
from levelscope.operators.relational import dedupe, latest_row
from levelscope.sources import sinks

REPORT_KEYS = [
    "date_to_process", "round_start_dt", "application_cd", "application_family", "market_cd", "room_location",
    "room_name", "room_order", "main_content_ind", "short_app_version_val", "round_result_cd",
    "moves_remaining_group", "payer_ind",
]
REPORT_COLUMNS = REPORT_KEYS + ["dau", "d7_churned"]

PLAYER_DAY_COLUMNS = [
    "application_cd", "account_id", "round_start_dt", "round_result_cd", "application_family", "market_cd",
    "room_location", "room_name", "room_order", "main_content_ind", "payer_ind", "application_version_val",
    "moves_remaining_group", "next_round_start_dt",
]


def window_rounds(rounds: DataFrame, start: dt.date, end: dt.date, families: Sequence[str]) -> DataFrame:
    return rounds.where(
        F.col("round_start_dt").between(F.lit(start), F.lit(end))
        & family_key("application_family_name").isin(list(families))
    )


def churn_rounds(rounds: DataFrame, levels: DataFrame, day: dt.date,
                 families: Sequence[str] = config.CHURN_FAMILIES,
                 lookback: int = config.CHURN_LOOKBACK_DAYS) -> DataFrame:
    """The window's rounds of the churn families, one per round, with level attributes."""
    start = day - dt.timedelta(days=lookback)
    picked = dedupe(window_rounds(rounds, start, day, families), "round_uuid")
    return enrich_levels(picked, levels, CHURN).select(
        "round_uuid", "round_start_dt", "round_start_dttm", "round_result_cd", "account_id", "application_cd",
        F.col("application_family_name").alias("application_family"), "market_cd", "payer_ind",
        "application_version_val", "room_location", "room_name", "room_order", "main_content_ind",
        F.col("round_moves_stc.remaining").alias("moves_remaining_group"),
    )


def latest_rounds(rows: DataFrame) -> DataFrame:
    """The last round of each (app, account, date): latest start, ties to the larger ``round_uuid``.

    Copies of a round never change the result, so the input need not be
    de-duplicated and the aggregation can be merged incrementally.
    """
    picked = rows.select(
        "application_cd", "account_id", "round_start_dt", "round_start_dttm", "round_uuid", "round_result_cd",
        F.col("application_family_name").alias("application_family"), "market_cd", "room_stc", "payer_ind",
        "application_version_val", F.col("round_moves_stc.remaining").alias("moves_left"),
    )
    return latest_row(
        picked,
        keys=["application_cd", "account_id", "round_start_dt"],
        order=["round_start_dttm", "round_uuid"],
        cols=["round_result_cd", "application_family", "market_cd", "room_stc", "payer_ind",
              "application_version_val", "moves_left"],
    )


def days_from_latest(last: DataFrame, levels: DataFrame) -> DataFrame:
    """Player-days from last rounds: level attributes, moves label and next active date."""
    enriched = enrich_levels(last, levels, CHURN)
    by_player = Window.partitionBy("application_cd", "account_id").orderBy("round_start_dt")
    return enriched.select(
        "application_cd", "account_id", "round_start_dt", "round_result_cd", "application_family", "market_cd",
        "room_location", "room_name", "room_order", "main_content_ind", "payer_ind", "application_version_val",
        moves_bucket("moves_left").alias("moves_remaining_group"),
        F.lead("round_start_dt").over(by_player).alias("next_round_start_dt"),
    )


def player_days(rounds: DataFrame, levels: DataFrame, start: dt.date, end: dt.date,
                families: Sequence[str] = config.CHURN_FAMILIES) -> DataFrame:
    """One row per (app, account, date) in ``start .. end`` from the day's last round.

    ``next_round_start_dt`` is the account's next active date in the same app
    within ``start .. end``.
    """
    return days_from_latest(latest_rounds(window_rounds(rounds, start, end, families)), levels)


def last_daily_round(rounds: DataFrame, levels: DataFrame, day: dt.date,
                     families: Sequence[str] = config.CHURN_FAMILIES,
                     lookback: int = config.CHURN_LOOKBACK_DAYS) -> DataFrame:
    """Player-days of the window ``D-lookback .. D`` with their next active date."""
    return player_days(rounds, levels, day - dt.timedelta(days=lookback), day, families)


def _gap(next_dt: F.Column, day_dt: F.Column, processing: F.Column) -> F.Column:
    """Days to the next active date seen by the window ending at ``processing``, else to its day after."""
    seen = F.when(next_dt <= processing, next_dt)
    return F.datediff(F.coalesce(seen, F.date_add(processing, 1)), day_dt)


def activity_gap(rounds: DataFrame, levels: DataFrame, day: dt.date,
                 families: Sequence[str] = config.CHURN_FAMILIES,
                 lookback: int = config.CHURN_LOOKBACK_DAYS) -> DataFrame:
    """Days from each player-day to the next active date, or to D+1 when there is none."""
    days = last_daily_round(rounds, levels, day, families, lookback)
    return days.select(
        "application_cd", "account_id", "round_start_dt", "next_round_start_dt",
        _gap(F.col("next_round_start_dt"), F.col("round_start_dt"), F.lit(day)).alias("days_between"),
    )


def churn_flag(rounds: DataFrame, levels: DataFrame, day: dt.date,
               threshold: int = config.CHURN_THRESHOLD_DAYS,
               families: Sequence[str] = config.CHURN_FAMILIES,
               lookback: int = config.CHURN_LOOKBACK_DAYS) -> DataFrame:
    """Flags player-days followed by more than ``threshold`` idle days, even if the player came back."""
    gaps = activity_gap(rounds, levels, day, families, lookback)
    return gaps.select(
        "application_cd", "account_id", "round_start_dt", "days_between",
        F.when(F.col("days_between") > threshold, 1).otherwise(0).cast("int").alias("churned_d07"),
    )


def churn_history_frame(rounds: DataFrame, levels: DataFrame, first: dt.date, last: dt.date,
                        threshold: int = config.CHURN_THRESHOLD_DAYS,
                        families: Sequence[str] = config.CHURN_FAMILIES,
                        lookback: int = config.CHURN_LOOKBACK_DAYS) -> DataFrame:
    """The churn reports of every processing date ``first .. last``, as one frame.

    Player-days are computed once over ``first-lookback .. last``. A
    player-day dated ``t`` belongs to the windows of processing dates
    ``max(first, t) .. min(last, t+lookback)``; the next active date is seen
    by a window only when it is not after that window's processing date.

    Within a group every account appears once (app and date are keys and a
    player-day is one row), so the distinct player count is a plain count and
    needs no distinct aggregation.
    """
    days = player_days(rounds, levels, first - dt.timedelta(days=lookback), last, families)
    return report_from_days(days, first, last, threshold, lookback)


def report_from_days(days: DataFrame, first: dt.date, last: dt.date,
                     threshold: int = config.CHURN_THRESHOLD_DAYS,
                     lookback: int = config.CHURN_LOOKBACK_DAYS) -> DataFrame:
    """Churn report rows of processing dates ``first .. last`` from player-days."""
    lo = F.greatest(F.lit(first), F.col("round_start_dt"))
    hi = F.least(F.lit(last), F.date_add(F.col("round_start_dt"), lookback))
    expanded = days.withColumn("date_to_process", F.explode(F.sequence(lo, hi)))
    flagged = expanded.select(
        "*",
        short_version("application_version_val").alias("short_app_version_val"),
        F.when(_gap(F.col("next_round_start_dt"), F.col("round_start_dt"), F.col("date_to_process")) > threshold, 1)
        .otherwise(0)
        .alias("churned_d07"),
    )
    return (
        flagged.groupBy(*REPORT_KEYS)
        .agg(F.count(F.lit(1)).alias("dau"), F.sum("churned_d07").cast("bigint").alias("d7_churned"))
        .select(*REPORT_COLUMNS)
    )


def churn_d7_report(rounds: DataFrame, levels: DataFrame, day: dt.date,
                    threshold: int = config.CHURN_THRESHOLD_DAYS,
                    families: Sequence[str] = config.CHURN_FAMILIES,
                    lookback: int = config.CHURN_LOOKBACK_DAYS) -> DataFrame:
    """Active and churned players per day of the window, by the last round's attributes."""
    return churn_history_frame(rounds, levels, day, day, threshold, families, lookback)


def churn_d7_rate(report: DataFrame) -> DataFrame:
    """Daily totals of a stored churn report and churned / active as a double."""
    return (
        report.groupBy("date_to_process", "round_start_dt")
        .agg(F.sum("dau").cast("bigint").alias("dau"), F.sum("d7_churned").cast("bigint").alias("d7_churned"))
        .withColumn("churn_rate", F.try_divide(F.col("d7_churned").cast("double"), F.col("dau").cast("double")))
    )


def level_churn_rate(report: DataFrame, day: dt.date, threshold: int = config.CHURN_THRESHOLD_DAYS) -> DataFrame:
    """Churn rate per app and level over the uncensored days (on or before D-threshold)."""
    uncensored = report.where(F.col("round_start_dt") <= F.lit(day - dt.timedelta(days=threshold)))
    return (
        uncensored.groupBy("application_cd", "room_location", "room_name", "room_order", "main_content_ind")
        .agg(F.sum("dau").cast("bigint").alias("dau"), F.sum("d7_churned").cast("bigint").alias("d7_churned"))
        .withColumn("churn_rate", F.try_divide(F.col("d7_churned").cast("double"), F.col("dau").cast("double")))
    )


def run_churn_report(spark: SparkSession, rounds: DataFrame, levels: DataFrame, day: dt.date, path: str,
                     table: str) -> DataFrame:
    """Computes the churn report of ``day``, overwrites the stored table and registers it.

    Each run replaces the table's data and schema; the table is registered
    when it does not exist. Returns the stored table.
    """
    return sinks.overwrite_table(spark, churn_d7_report(rounds, levels, day), path, table)


def run_churn_history(spark: SparkSession, rounds: DataFrame, levels: DataFrame, first: dt.date, last: dt.date,
                      path: str, table: str, chunk_size: int = 31, progress_path: str | None = None,
                      on_chunk=None) -> DataFrame:
    """Stores the churn reports of ``first .. last``, one partition per processing date.

    Dates are computed in chunks (one job each) and replaced whole; finished
    dates are recorded so a restart resumes, and other processing dates
    already in the table stay as they are.
    """
    from levelscope.functions.dates import date_range

    def build(chunk: list[dt.date]) -> DataFrame:
        frame = churn_history_frame(rounds, levels, min(chunk), max(chunk))
        return frame.where(F.col("date_to_process").isin(chunk))

    stored = sinks.write_dates_resumable(
        spark, build, table, path, "date_to_process", date_range(first, last), chunk_size, progress_path, on_chunk
    )
    return stored.select(*REPORT_COLUMNS)
