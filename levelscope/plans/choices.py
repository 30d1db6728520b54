"""What players choose to do: items used around events, with or without a win, and what follows a lost level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levelscope.operators.levels import match_levels
from levelscope.operators.relational import broadcast_if_small, dedupe
from levelscope.operators.sequence import order_in_groups
from levelscope.plans.gameplay import attributed_uses

#: Lowest level order of event rooms.
EVENT_ORDER = 100_001


def event_name(room_name: Column) -> Column:
    """The event a room belongs to: its name without the room's number."""
    return F.regexp_replace(F.upper(room_name), r" *[0-9]+\z", "")


def event_item_use(rounds: DataFrame, apps: DataFrame, levels: DataFrame, usage: DataFrame) -> DataFrame:
    """Per date, app and event, the items used by players who took part and by all others.

    The others are never paired with the event: their numbers are the app's
    totals of the day minus those of the participants.
    """
    picked = dedupe(rounds.join(broadcast_if_small(apps), "application_cd", "left_semi").select(
        "round_uuid", "round_start_dt", "application_cd", "account_id", "room_stc"), "round_uuid")
    day = ["round_start_dt", "application_cd"]
    event = F.when(F.col("known_level.order_num") >= EVENT_ORDER, event_name(F.col("room_stc.name")))
    played = match_levels(picked, levels).groupBy(*day, "account_id", event.alias("event")).agg(F.count("*").alias("rounds"))
    events = F.collect_list(F.when(F.col("event").isNotNull(), F.struct("event", "rounds")))
    uses = usage.groupBy(F.col("activity_dt").alias("round_start_dt"), "application_cd", "account_id").agg(
        F.count("*").alias("uses"))
    players = played.groupBy(*day, "account_id").agg(events.alias("events")).join(uses, [*day, "account_id"], "left")

    # A row without an event stands for the whole app, next to one row for each event of the player.
    everyone = F.struct(F.lit(None).cast("string").alias("event"), F.lit(0).cast("long").alias("rounds"))
    counted = (
        players.select(*day, "uses", F.inline(F.concat(F.array(everyone), "events")))
        .groupBy(*day, "event")
        .agg(F.sum("rounds").alias("rounds"), F.count("*").alias("players"),
             F.coalesce(F.sum("uses"), F.lit(0)).alias("item_uses"))
    )
    of_app = Window.partitionBy(*day)
    total = lambda name: F.max(F.when(F.col("event").isNull(), F.col(name))).over(of_app)
    return (
        counted.withColumns({"other_players": total("players") - F.col("players"),
                             "other_item_uses": total("item_uses") - F.col("item_uses")})
        .where(F.col("event").isNotNull())
        .select(*day, "event", "rounds", "players", "item_uses", "other_players", "other_item_uses",
                F.try_divide("item_uses", "players").alias("uses_per_player"),
                F.try_divide("other_item_uses", "other_players").alias("other_uses_per_player"))
    )


def _level() -> list[Column]:
    return [F.upper("room_name").alias("level_name"), F.coalesce(F.upper("room_location"), F.lit("")).alias("level_location")]


def _won() -> Column:
    return F.coalesce(F.upper("round_result_cd") == "WIN", F.lit(False))


def after_loss_choices(facts: DataFrame, attached: DataFrame, usage: DataFrame) -> DataFrame:
    """Per level, what players did next in the session after losing it: retry, play another level, or stop.

    ``facts`` are round facts, ``attached`` those with a session and ``usage``
    the item uses, all of the same dates.
    """
    with_item = attributed_uses(attached, usage).select("round_uuid").distinct().withColumn("item", F.lit(True))
    rounds = facts.where(F.col("session_uuid").isNotNull()).select(
        "application_cd", "account_id", "session_uuid", "round_start_dttm", "round_uuid", *_level(),
        _won().alias("won"), (F.upper("round_result_cd") == "LOSE").alias("lost"),
    )
    ordered = order_in_groups(rounds, ["application_cd", "account_id", "session_uuid"], "session_uuid",
                              "round_start_dttm", "round_uuid", ["level_name", "level_location", "won", "round_uuid"])
    following = F.col("_next")
    retried = F.coalesce((following["level_name"] == F.col("level_name"))
                         & (following["level_location"] == F.col("level_location")), F.lit(False))
    # Only losses are looked up among the rounds with an item; those without a retry by their own id, which spreads them.
    level = ["application_cd", "level_name", "level_location"]
    losses = ordered.where(F.col("lost") & F.col("level_name").isNotNull()).select(
        *level, retried.alias("retried"), following["won"].alias("next_won"), following.isNull().alias("stopped"),
        F.when(retried, following["round_uuid"]).otherwise(F.col("round_uuid")).alias("round_uuid"))
    return (
        losses.join(with_item, "round_uuid", "left")
        .groupBy(*level)
        .agg(
            F.count("*").alias("losses"), F.count_if("retried").alias("retried"),
            F.count_if(F.col("retried") & F.col("item")).alias("retried_with_item"),
            F.count_if(F.col("retried") & F.col("next_won")).alias("retries_won"),
            F.count_if(~F.col("stopped") & ~F.col("retried")).alias("switched"),
            F.count_if("stopped").alias("stopped"),
        )
        .withColumn("stop_rate", F.col("stopped") / F.col("losses"))
    )


def item_win_effect(attached: DataFrame, usage: DataFrame) -> DataFrame:
    """Win rates of rounds with an item next to those of rounds without any on the same levels.

    Per app, item group and moment of use: in the level (1) or just before it
    (2). Rounds on levels that were never played without an item have nothing to
    be compared with and are counted apart.
    """
    uses = attributed_uses(attached, usage).select("round_uuid", "resource_group_type_cd", "use_moment").distinct()
    uses = uses.groupBy("round_uuid").agg(F.collect_list(F.struct("resource_group_type_cd", "use_moment")).alias("uses"))
    level = ["application_cd", "level_name", "level_location"]
    rounds = attached.where(F.col("room_name").isNotNull()).select(
        "round_uuid", "application_cd", *_level(), _won().cast("long").alias("won")).join(uses, "round_uuid", "left")
    # Counted per level first, so that only sums meet the levels' plain rates.
    none = F.array(F.struct(F.lit(None).cast("string").alias("resource_group_type_cd"), F.lit(3).alias("use_moment")))
    counted = rounds.select(*level, "won", F.inline(F.coalesce("uses", none))).groupBy(
        *level, "resource_group_type_cd", "use_moment").agg(F.count("*").alias("n"), F.sum("won").alias("won"))
    plain_rate = F.max(F.when(F.col("use_moment") == 3, F.col("won") / F.col("n"))).over(Window.partitionBy(*level))
    known = F.col("plain_rate").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(known, value)), F.lit(0))
    return (
        counted.withColumn("plain_rate", plain_rate).where("use_moment < 3")
        .groupBy("application_cd", "resource_group_type_cd", "use_moment")
        .agg(total(F.col("n")).alias("rounds"), total(F.col("won")).alias("wins"),
             F.sum(F.col("n") * F.col("plain_rate")).alias("expected"),
             F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("unmatched_rounds"))
        .select("application_cd", "resource_group_type_cd", "use_moment", "rounds", "wins",
                F.try_divide("wins", "rounds").alias("win_rate"),
                F.try_divide("expected", "rounds").alias("plain_win_rate"), "unmatched_rounds")
    )
