"""The level lookup and its match to rounds.

Both reports match a round's reported level to the lookup on the app, the
upper-cased level name and the upper-cased location, where a missing location
equals ``''``. Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelscope.functions.columns import content_label
from levelscope.operators.relational import fits_broadcast

GAMEPLAY = "gameplay"
CHURN = "churn"


def clean_levels(levels: DataFrame) -> DataFrame:
    """One order per (app, level name key, location key): the lowest non-NULL order.

    Rows without a level name never match a round and are left out. Repeated
    and case-variant rows collapse to one key.
    """
    return (
        levels.where(F.col("room_name").isNotNull())
        .select(
            "application_cd",
            F.upper("room_name").alias("room_name_key"),
            F.coalesce(F.upper("location_name"), F.lit("")).alias("location_key"),
            "order_num",
        )
        .groupBy("application_cd", "room_name_key", "location_key")
        .agg(F.min("order_num").alias("order_num"))
    )


def match_levels(rounds: DataFrame, levels: DataFrame) -> DataFrame:
    """Adds ``known_level``, a struct of the matched ``order_num``; NULL when the lookup lacks the round's level.

    The cleaned lookup is broadcast when the raw lookup passes the size check:
    cleaning only removes rows, so the raw count bounds it.
    """
    lookup = clean_levels(levels).select(
        F.col("application_cd").alias("_lk_app"),
        F.col("room_name_key").alias("_lk_name"),
        F.col("location_key").alias("_lk_loc"),
        F.struct("order_num").alias("known_level"),
    )
    if fits_broadcast(levels):
        lookup = F.broadcast(lookup)
    cond = (
        (F.col("application_cd") == F.col("_lk_app"))
        & (F.upper(F.col("room_stc.name")) == F.col("_lk_name"))
        & (F.coalesce(F.upper(F.col("room_stc.location")), F.lit("")) == F.col("_lk_loc"))
    )
    return rounds.join(lookup, cond, "left").drop("_lk_app", "_lk_name", "_lk_loc")


def enrich_levels(rounds: DataFrame, levels: DataFrame, variant: str = GAMEPLAY) -> DataFrame:
    """Adds ``room_location``, ``room_name``, ``room_order`` and ``main_content_ind``.

    ``room_order`` is the matched order, falling back to the round's own order.
    The content label uses only the matched order; ``variant`` chooses the
    label of orders at or below zero (NULL for gameplay, side content for
    churn).
    """
    if variant not in (GAMEPLAY, CHURN):
        raise ValueError(f"unknown variant {variant!r}")
    low_label = None if variant == GAMEPLAY else "Side Content"
    matched = F.col("known_level.order_num")
    return match_levels(rounds, levels).withColumns(
        {
            "room_location": F.col("room_stc.location"),
            "room_name": F.col("room_stc.name"),
            "room_order": F.coalesce(matched, F.col("room_stc.order")),
            "main_content_ind": content_label(matched, low_label),
        }
    ).drop("known_level")
