"""Player progression, return and first payments.

Cohort retention and the level funnel read the whole round history up to a
cut-off date ``as_of`` and answer the questions the churn report raises from
the other side: of the players who started on a day, how many came back, and
on which main level do players who left stop progressing. Payer conversion
reads the daily account snapshots: how many players who had never paid made
their first payment on a day, by progression band.

Scaling choices: the round queries aggregate before they shuffle, so the
bot account's rounds collapse on the map side into one row per player (and
date or level) before any exchange; snapshots, already about one row per
account and day, are shuffled once by account. Nothing is broadcast that
grows with the data; per-player state is bounded by the calendar
(retention, conversion) or by the number of levels (funnel), not by the
number of rounds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levelscope import config
from levelscope.functions.columns import family_key, level_band
from levelscope.operators.levels import GAMEPLAY, enrich_levels
from levelscope.operators.relational import dedupe

#: Days after the first active date at which a return is counted.
RETENTION_DAYS: tuple[int, ...] = (1, 7, 30)
BASE_COUNTS = ["players", "new_players", "returned_players", "lapsed_players", "players_7d", "players_30d"]


def retention_by_cohort(rounds: DataFrame, as_of: dt.date, days: Sequence[int] = RETENTION_DAYS) -> DataFrame:
    """Players per app and first active date, and how many were active again ``n`` days later.

    A player's cohort is the first date with a round in the app, up to
    ``as_of``; ``retained_d<n>`` counts the cohort's players with a round in
    the app exactly ``n`` days after it. A return that would fall after
    ``as_of`` cannot be observed yet, so its count is NULL rather than 0.

    One shuffle of per-player date sets: ``collect_set`` is aggregated
    partially before the exchange and holds at most one entry per calendar
    day, however many rounds a player (or a bot) has.
    """
    per_player = (
        rounds.where(F.col("round_start_dt") <= F.lit(as_of))
        .groupBy("application_cd", "account_id")
        .agg(F.collect_set("round_start_dt").alias("_days"))
    )
    cohort = F.array_min("_days")
    flags = per_player.select(
        "application_cd",
        cohort.alias("cohort_dt"),
        *[F.array_contains("_days", F.date_add(cohort, n)).cast("int").alias(f"_r{n}") for n in days],
    )
    observed = {n: F.date_add(F.col("cohort_dt"), n) <= F.lit(as_of) for n in days}
    return flags.groupBy("application_cd", "cohort_dt").agg(
        F.count(F.lit(1)).alias("cohort_players"),
        *[F.when(observed[n], F.sum(f"_r{n}")).cast("bigint").alias(f"retained_d{n}") for n in days],
    )


def level_funnel(rounds: DataFrame, levels: DataFrame, as_of: dt.date,
                 idle_days: int = config.CHURN_THRESHOLD_DAYS) -> DataFrame:
    """Per app and main-content level: players, winners, and players who stopped there.

    Over rounds up to ``as_of``, a level is main content by the level lookup
    (as in the gameplay report). ``players`` played it, ``winners`` won it
    (result ``win`` in any case), and ``stopped_players`` have it as their
    furthest main level and have not played the app for more than
    ``idle_days`` days before ``as_of``. ``stop_rate`` is stopped over players.

    Rounds are first reduced to one row per player and level (main level or
    NULL for any other round) with a map-side partial aggregate; a window per
    player over those rows, at most one per level, finds the furthest level.
    """
    picked = rounds.where(F.col("round_start_dt") <= F.lit(as_of)).select(
        "application_cd", "account_id", "round_start_dt", "room_stc", "round_result_cd"
    )
    enriched = enrich_levels(picked, levels, GAMEPLAY)
    main = F.col("main_content_ind") == F.lit("Main Content")
    per_level = enriched.groupBy(
        "application_cd", "account_id", F.when(main, F.col("room_order")).alias("level")
    ).agg(
        F.max(F.when(F.upper("round_result_cd") == "WIN", 1).otherwise(0)).alias("_won"),
        F.max("round_start_dt").alias("_last"),
    )
    player = Window.partitionBy("application_cd", "account_id")
    ranked = per_level.withColumns(
        {"_top": F.max("level").over(player), "_player_last": F.max("_last").over(player)}
    ).where(F.col("level").isNotNull())
    gone = F.datediff(F.lit(as_of), F.col("_player_last")) > idle_days
    stopped = (F.col("level") == F.col("_top")) & gone
    return ranked.groupBy("application_cd", F.col("level").alias("room_order")).agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("_won").cast("bigint").alias("winners"),
        F.sum(stopped.cast("int")).cast("bigint").alias("stopped_players"),
    ).withColumn("stop_rate", F.col("stopped_players").cast("double") / F.col("players").cast("double"))


def payer_conversion(activity: DataFrame, edges: tuple[int, ...] = config.LEVEL_BAND_EDGES) -> DataFrame:
    """First payments per game family, date and progression band.

    Per family (compared upper-cased) and account, the first payment date is
    the first snapshot with ``payer_ind = 1``. On each date, the accounts
    active that day that had not paid before it are at risk
    (``active_non_payers``); ``new_payers`` made their first payment that
    day. An account that already pays in its first snapshot paid at an unknown
    earlier time, so it is never at risk. The band is that day's highest level reached.

    Snapshots are shuffled once, by family and account: the per-day
    reduction of repeated snapshots and the per-account first payment date
    both run inside that partitioning. An account holds at most one row per
    day, so no task gathers more than an account's history.
    """
    family = family_key("application_family_name")
    days = (
        activity.select(family.alias("family"), "account_id", "activity_dt", "payer_ind", "max_level_cd")
        .repartition("family", "account_id")
        .groupBy("family", "account_id", "activity_dt")
        .agg(
            F.max(F.when(F.col("payer_ind") == 1, 1).otherwise(0)).alias("_paid"),
            F.max("max_level_cd").alias("_level"),
        )
    )
    account = Window.partitionBy("family", "account_id")
    first_pay = F.min(F.when(F.col("_paid") == 1, F.col("activity_dt"))).over(account)
    seen = days.withColumns({"_first_pay": first_pay, "_first_seen": F.min("activity_dt").over(account)})
    at_risk = seen.where(F.col("_first_pay").isNull() | (
        (F.col("_first_pay") >= F.col("activity_dt")) & (F.col("_first_pay") > F.col("_first_seen"))))
    return at_risk.groupBy("family", "activity_dt", level_band("_level", edges).alias("level_bucket_desc")).agg(
        F.count(F.lit(1)).alias("active_non_payers"),
        F.count_if(F.col("_first_pay") == F.col("activity_dt")).alias("new_payers"),
    ).withColumn("conversion_rate", F.col("new_payers").cast("double") / F.col("active_non_payers").cast("double"))


def player_base_daily(rounds: DataFrame) -> DataFrame:
    """Per app and date: active, new, returned and lapsed players, and those of the last 7 and 30 days.

    Each active date of a player adds them to the counts of some dates and takes
    them out later, at the latest on their next active date. So every player
    gives a few changes per active date, and running sums over the calendar
    do the rest, also for dates without rounds.
    """
    newest = rounds.agg(F.max("round_start_dt")).first()[0]
    players = rounds.groupBy("application_cd", "account_id").agg(F.sort_array(F.collect_set("round_start_dt")).alias("days"))

    def change(date: Column, **counts: Column | int) -> Column:
        return F.struct(date.alias("report_dt"), *[
            (counts[name] if isinstance(counts.get(name), Column) else F.lit(counts.get(name, 0))).cast("int").alias(name)
            for name in BASE_COUNTS])

    def changes(day: Column, i: Column) -> Column:
        before, after = F.when(i > 0, F.get("days", i - 1)), F.get("days", i + 1)
        week, month = F.date_add(day, 7), F.date_add(day, 30)
        return F.array(
            change(day, players=1, new_players=i == 0, players_7d=1, players_30d=1,
                   returned_players=F.coalesce(F.datediff(day, before) > 7, F.lit(False))),
            change(week, lapsed_players=F.coalesce(after > week, F.lit(True))),
            change(F.least(week, after), players_7d=-1), change(F.least(month, after), players_30d=-1))

    daily = players.select("application_cd", F.inline(F.flatten(F.transform("days", changes)))).groupBy(
        "application_cd", "report_dt").agg(*[F.sum(c).alias(c) for c in BASE_COUNTS])
    calendar = daily.groupBy("application_cd").agg(F.min("report_dt").alias("first")).select(
        "application_cd", F.explode(F.sequence("first", F.lit(newest).cast("date"))).alias("report_dt"))
    so_far = Window.partitionBy("application_cd").orderBy("report_dt")
    filled = calendar.join(daily, ["application_cd", "report_dt"], "left").fillna(0, BASE_COUNTS)
    running = filled.withColumns({c: F.sum(c).over(so_far) for c in ("players_7d", "players_30d")})
    return running.where("players_30d > 0").select("report_dt", "application_cd", *BASE_COUNTS)


def level_changes_by_version(rounds: DataFrame) -> DataFrame:
    """Each level's win rate per app version, against the version before in which it was played.

    Versions are compared by their first two numbers, so 1.9 comes before 1.10.
    ``z_score`` is the change in standard errors of the two versions' joint win rate.
    """
    version = F.col("application_version_val")
    parts = F.split(version, r"\.")
    numbered = dedupe(rounds.where(version.rlike(r"^\d+(\.\d+)*\z") & F.col("room_stc.name").isNotNull()), "round_uuid")
    level = ["application_cd", "level_name", "level_location"]
    per_version = numbered.groupBy(
        "application_cd", F.upper("room_stc.name").alias("level_name"),
        F.coalesce(F.upper("room_stc.location"), F.lit("")).alias("level_location"),
        parts[0].cast("decimal(38,0)").alias("major"), F.coalesce(F.get(parts, F.lit(1)), F.lit("0")).cast("decimal(38,0)").alias("minor"),
    ).agg(F.count("*").alias("rounds"), F.count_if(F.upper("round_result_cd") == "WIN").alias("wins"))
    named = per_version.withColumn("app_version", F.concat_ws(".", F.col("major").cast("string"), F.col("minor").cast("string")))
    named = named.withColumn("win_rate", F.col("wins") / F.col("rounds"))
    order = Window.partitionBy(*level).orderBy("major", "minor")
    before = F.lag(F.struct("app_version", "rounds", "wins", "win_rate")).over(order)
    joint = (F.col("wins") + F.col("before.wins")) / (F.col("rounds") + F.col("before.rounds"))
    error = F.sqrt(joint * (1 - joint) * (1 / F.col("rounds") + 1 / F.col("before.rounds")))
    change = F.col("win_rate") - F.col("before.win_rate")
    mixed = (F.col("wins") + F.col("before.wins")).between(1, F.col("rounds") + F.col("before.rounds") - 1)
    return named.withColumn("before", before).select(
        *level, "app_version", "rounds", "wins", "win_rate", F.col("before.app_version").alias("previous_version"),
        change.alias("win_rate_change"), F.when(mixed, change / error).alias("z_score"))


def revenue_by_cohort(snapshots: DataFrame, as_of: dt.date, ages: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """What the accounts first seen on a date have spent on average some days later, per game family.

    An account keeps its last known lifetime revenue when it stops playing. An
    age that falls after ``as_of`` is not reached yet and gives NULL.
    """
    known = F.when(F.col("lifetime_gross_revenue").isNotNull(), F.struct("activity_dt", "lifetime_gross_revenue"))
    accounts = snapshots.groupBy("account_id", F.upper("application_family_name").alias("application_family")).agg(
        F.min("activity_dt").alias("cohort_dt"), F.collect_set(known).alias("values"))

    def value(age: int) -> Column:
        seen = F.filter("values", lambda x: x["activity_dt"] <= F.date_add("cohort_dt", age))
        return F.coalesce(F.array_max(seen)["lifetime_gross_revenue"], F.lit(0))

    valued = accounts.select("application_family", "cohort_dt", *[value(age).alias(f"ltv_d{age}") for age in ages])
    return valued.groupBy("application_family", "cohort_dt").agg(F.count("*").alias("accounts"), *[
        F.when(F.date_add("cohort_dt", age) <= F.lit(as_of), F.sum(f"ltv_d{age}").cast("double") / F.count("*")).alias(f"ltv_d{age}")
        for age in ages])


def revenue_daily(snapshots: DataFrame) -> DataFrame:
    """Revenue per date, game family and country, from the growth of each account's lifetime revenue.

    What an account had spent before its first known value is its opening
    revenue. A date without a value adds nothing; the next value is compared
    with the last known one. Falling values count as negative revenue.
    """
    days = snapshots.groupBy(
        "activity_dt", family_key("application_family_name").alias("application_family"), "account_id",
    ).agg(F.max("lifetime_gross_revenue").alias("value"), F.max(F.upper(F.trim("country_stc.name"))).alias("country_name"))
    earlier = Window.partitionBy("account_id", "application_family").orderBy("activity_dt").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.last("value", ignorenulls=True).over(earlier)
    growth = days.withColumn("before", before).withColumns({
        "revenue": F.coalesce(F.col("value") - F.col("before"), F.lit(0)),
        "opening": F.when(F.col("before").isNull(), F.col("value")),
    })
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,4)")
    return (
        growth.groupBy("activity_dt", "application_family", "country_name")
        .agg(F.count("*").alias("accounts"), F.count_if(F.col("revenue") > 0).alias("paying_accounts"),
             total("revenue").alias("revenue"), total("opening").alias("opening_revenue"))
        .withColumn("revenue_per_account", F.col("revenue").cast("double") / F.col("accounts"))
    )
