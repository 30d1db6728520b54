"""What the gameplay report drops or mislabels because a lookup or a session is missing.

Rounds and item uses are counted once per date, app and missing entry. These
small counts are all that the daily overview and the lists of missing levels and
items need, so the large tables are read once for all three.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelscope import config
from levelscope.functions.columns import clean_code
from levelscope.operators.items import consumed_resources
from levelscope.operators.levels import match_levels
from levelscope.operators.relational import broadcast_if_small, dedupe
from levelscope.plans.gameplay import daily_sessions, rounds_in_sessions

ROUND_COUNTS = ["rounds", "no_session", "no_level", "no_end"]
ITEM_COUNTS = ["items", "unknown_items"]


def round_gaps(rounds: DataFrame, activity: DataFrame, apps: DataFrame, levels: DataFrame) -> DataFrame:
    """Rounds of every date and app, apart for each level that the lookup lacks (``missing``, NULL for known levels)."""
    picked = rounds.join(broadcast_if_small(apps), "application_cd", "left_semi").select(
        "round_uuid", "application_cd", "application_family_name", "account_id", "session_uuid", "round_start_dt",
        "room_stc", F.col("round_end_dttm").isNull().alias("endless"))
    matched = match_levels(dedupe(picked, "round_uuid"), levels)
    attached = rounds_in_sessions(matched, daily_sessions(activity, apps), "left")
    unknown = F.col("known_level").isNull()
    level = F.struct(F.upper("room_stc.name").alias("level_name"),
                     F.coalesce(F.upper("room_stc.location"), F.lit("")).alias("level_location"))
    return attached.groupBy(
        F.col("round_start_dt").alias("report_dt"), "application_cd", F.when(unknown, level).alias("missing"),
    ).agg(
        F.count("*").alias("rounds"), F.count_if(F.col("session_start_dttm").isNull()).alias("no_session"),
        F.count_if(unknown).alias("no_level"), F.count_if("endless").alias("no_end"),
    )


def item_gaps(activity: DataFrame, apps: DataFrame, catalog: DataFrame,
              exclude: Sequence[str] = config.CURRENCY_CODES) -> DataFrame:
    """Consumed items of every date and app by ``code``, with ``unknown_items`` for codes that the catalog lacks."""
    used = consumed_resources(activity, apps).select(
        F.col("activity_dt").alias("report_dt"), "application_cd", F.explode("debited_resources").alias("item")
    ).groupBy("report_dt", "application_cd", clean_code("item").alias("code")).agg(F.count("*").alias("items"))
    known = catalog.select(F.col("application_cd").alias("_app"), F.col("resource_cd").alias("_code"))
    return (
        used.where(F.col("code").isNull() | ~F.col("code").isin(list(exclude)))
        .join(broadcast_if_small(known), (F.col("application_cd") == F.col("_app")) & (F.col("code") == F.col("_code")), "left")
        .select("report_dt", "application_cd", "code", "items",
                F.when(F.col("_code").isNull(), F.col("items")).otherwise(0).alias("unknown_items"))
    )


def report_input_gaps(round_counts: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Per date and app, the rounds and items that the gameplay report drops or mislabels."""
    both = round_counts.drop("missing").unionByName(item_counts.drop("code"), allowMissingColumns=True)
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ROUND_COUNTS + ITEM_COUNTS]
    return both.groupBy("report_dt", "application_cd").agg(*totals)


def missing_levels(round_counts: DataFrame) -> DataFrame:
    """Levels that were played but are not in the lookup, with their rounds."""
    return round_counts.where("no_level > 0").groupBy("application_cd", "missing.level_name", "missing.level_location").agg(
        F.sum("no_level").alias("rounds"), F.min("report_dt").alias("first_dt"), F.max("report_dt").alias("last_dt"))


def missing_items(item_counts: DataFrame) -> DataFrame:
    """Item codes that were consumed but are not in the catalog, with their uses."""
    return item_counts.where("unknown_items > 0").groupBy("application_cd", "code").agg(
        F.sum("unknown_items").alias("uses"), F.min("report_dt").alias("first_dt"), F.max("report_dt").alias("last_dt"))
