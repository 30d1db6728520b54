"""What is known of each account: its profile, its segment, and how its item balances add up."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levelscope import config
from levelscope.functions.columns import clean_code, family_key
from levelscope.operators.items import consumed_codes
from levelscope.operators.relational import broadcast_if_small, dedupe
from levelscope.session import work_path

FEATURES = ["intensity", "success", "item_use", "regularity", "spend"]


def _round_states(rounds: DataFrame) -> DataFrame:
    """Per account its rounds, wins, minutes, main app and active dates.

    Rounds are shuffled by account and date, where their copies meet too, so
    that a bot account spreads over many tasks; what follows moves sums only.
    """
    unique = (
        rounds.select("account_id", "round_start_dt", "round_uuid", "application_cd", "round_result_cd", "round_seconds_qty")
        .repartition("account_id", "round_start_dt")
        .dropDuplicates(["account_id", "round_start_dt", "round_uuid"])
    )
    per_day = unique.groupBy("account_id", "round_start_dt", "application_cd").agg(
        F.count("*").alias("rounds"), F.count_if(F.upper("round_result_cd") == "WIN").alias("wins"),
        F.sum("round_seconds_qty").alias("millis"))
    per_app = per_day.groupBy("account_id", "application_cd").agg(
        F.sum("rounds").alias("rounds"), F.sum("wins").alias("wins"), F.sum("millis").alias("millis"),
        F.collect_set("round_start_dt").alias("days"))
    return per_app.groupBy("account_id").agg(
        F.sum("rounds").alias("rounds"), F.sum("wins").alias("wins"), F.sum("millis").alias("millis"),
        F.max(F.struct("rounds", (-F.col("application_cd")).alias("app"))).alias("main"),
        F.flatten(F.collect_list("days")).alias("round_days"))


def _session_states(activity: DataFrame, apps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per account its sessions, catalogued items used and active dates, from one pass over the sessions."""
    known = catalog.join(broadcast_if_small(apps), "application_cd", "left_semi").where(
        ~F.col("resource_cd").isin(list(config.CURRENCY_CODES))).select("application_cd", F.col("resource_cd").alias("code"), F.lit(1).alias("known"))
    sessions = dedupe(
        activity.select("account_id", "activity_dt", "session_uuid", "application_cd", consumed_codes().alias("codes")), "session_uuid")
    uses = sessions.select("account_id", "activity_dt", "application_cd", F.posexplode_outer("codes").alias("place", "code"))
    return uses.join(broadcast_if_small(known), ["application_cd", "code"], "left").groupBy("account_id").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("sessions"), F.count("known").alias("items_used"),
        F.collect_set("activity_dt").alias("session_days"))


def _snapshot_states(snapshots: DataFrame) -> DataFrame:
    """Per account its highest level, lifetime revenue over all families, and active dates."""
    revenue = F.when(F.col("lifetime_gross_revenue").isNotNull(), F.struct("activity_dt", "lifetime_gross_revenue"))
    per_family = snapshots.groupBy("account_id", family_key("application_family_name").alias("family")).agg(
        F.max("max_level_cd").alias("max_level"), F.max(revenue).alias("latest"), F.collect_set("activity_dt").alias("days"))
    return per_family.groupBy("account_id").agg(
        F.max("max_level").alias("max_level"), F.sum("latest.lifetime_gross_revenue").alias("lifetime_revenue"),
        F.flatten(F.collect_list("days")).alias("snapshot_days"))


def player_profile(rounds: DataFrame, activity: DataFrame, snapshots: DataFrame, apps: DataFrame, catalog: DataFrame,
                   day: dt.date) -> DataFrame:
    """One row per account with its activity, progress, item use and revenue up to ``day``.

    Each history is reduced to one state per account before the three meet.
    """
    def until(frame: DataFrame, column: str) -> DataFrame:
        return frame.where(F.col(column) <= F.lit(day))

    states = (
        _round_states(until(rounds, "round_start_dt"))
        .join(_session_states(until(activity, "activity_dt"), apps, catalog), "account_id", "full")
        .join(_snapshot_states(until(snapshots, "activity_dt")), "account_id", "full")
    )
    none = F.array().cast("array<date>")
    days = F.array_distinct(F.concat(*[F.coalesce(c, none) for c in ("round_days", "session_days", "snapshot_days")]))

    def count(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("bigint").alias(column)

    return states.withColumn("days", days).select(
        "account_id", F.array_min("days").alias("first_active_dt"), F.array_max("days").alias("last_active_dt"),
        F.size("days").cast("bigint").alias("active_days"), F.datediff(F.lit(day), F.array_max("days")).alias("idle_days"),
        count("rounds"), count("wins"), (F.coalesce("millis", F.lit(0)) / 60000.0).cast("double").alias("play_minutes"),
        (-F.col("main.app")).cast("int").alias("main_application_cd"), count("sessions"), count("items_used"), "max_level",
        F.col("lifetime_revenue").cast("decimal(28,4)").alias("lifetime_revenue"))


def _standardised(features: DataFrame) -> DataFrame:
    """Each feature minus its mean, in standard deviations; 0 where all rows are equal."""
    bounds = features.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd"), (F.max(c) == F.min(c)).alias("flat"))
                            .alias(c) for c in FEATURES]).first()
    return features.select("account_id", *[
        (F.lit(0.0) if bounds[c].flat or not bounds[c].sd else (F.col(c) - bounds[c].mean) / bounds[c].sd).alias(c)
        for c in FEATURES])


def player_segments(profiles: DataFrame, k: int = 6, starts: Sequence[int] = range(8)) -> DataFrame:
    """Groups the players who played rounds by five standardised habits; segment 1 is the largest.

    The grouping is that of the best of several k-means runs, each from well-spread
    starting centres. With fewer than ``k`` different players each kind is a
    segment. No players give no rows.
    """
    spark = profiles.sparkSession
    active = F.col("active_days")
    span = F.datediff("last_active_dt", "first_active_dt") + 1
    revenue = F.greatest(F.coalesce(F.col("lifetime_revenue").cast("double"), F.lit(0.0)), F.lit(0.0))
    raw = profiles.where("rounds > 0").select(
        "account_id", F.log1p(F.col("rounds") / active).alias("intensity"), (F.col("wins") / F.col("rounds")).alias("success"),
        F.log1p(F.col("items_used") / active).alias("item_use"), (active / span).alias("regularity"), F.log1p(revenue).alias("spend"))
    path = work_path(spark, "player-features")
    raw.write.parquet(f"{path}/raw")
    _standardised(spark.read.parquet(f"{path}/raw")).withColumn("features", F.array(*FEATURES)).write.parquet(f"{path}/standardised")
    players = spark.read.parquet(f"{path}/standardised")

    kinds = players.select("features").distinct().limit(k + 1).collect()
    if len(kinds) <= k:
        numbered = spark.createDataFrame([(row.features, i) for i, row in enumerate(kinds)], "features array<double>, cluster int")
        grouped = players.join(F.broadcast(numbered), "features")
    else:
        vectors = players.withColumn("vector", array_to_vector("features"))
        models = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, featuresCol="vector", predictionCol="cluster").fit(vectors)
                  for seed in starts]
        grouped = min(models, key=lambda model: (len(set(map(tuple, model.clusterCenters()))) < k, model.summary.trainingCost)
                      ).transform(vectors)
    by_size = Window.orderBy(F.desc("size"), "cluster")  # one row per segment
    sizes = grouped.groupBy("cluster").agg(F.count("*").alias("size")).select(
        "cluster", F.row_number().over(by_size).alias("segment"))
    return grouped.join(F.broadcast(sizes), "cluster").select("account_id", *FEATURES, "segment")


def _item_code(code: str | Column) -> Column:
    """An item as both histories write it: upper case, inner spaces as underscores."""
    return F.replace(clean_code(code), F.lit(" "), F.lit("_"))


def balance_readings(snapshots: DataFrame) -> DataFrame:
    """Every timed item balance of an account; of several at one time the largest."""
    at = F.col("entry.dateTime")
    timed = at.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    return (
        snapshots.select("account_id", family_key("application_family_name").alias("application_family"), F.explode("balance_lst").alias("entry"))
        .select("account_id", "application_family", _item_code("entry.group.name").alias("item"),
                F.when(timed, at.try_cast("timestamp_ntz")).alias("at"), F.col("entry.balance").alias("balance"))
        .dropna()
        .groupBy("account_id", "application_family", "item", "at").agg(F.max("balance").alias("balance"))
    )


def item_flows(activity: DataFrame) -> DataFrame:
    """Per account, item and time, the items credited minus those debited by the actions at that time."""
    lines = F.flatten(F.transform(
        F.filter("resource_action_lst", lambda e: e["actions"].isNotNull() & e["dateTime"].isNotNull()),
        lambda e: F.transform(e["actions"], lambda x: F.struct(
            x["resourceId"].alias("code"), e["dateTime"].cast("timestamp_ntz").alias("at"),
            (F.coalesce(x["credits"], F.lit(0)).cast("decimal(38,0)") - F.coalesce(x["debits"], F.lit(0))).alias("quantity")))))
    sessions = dedupe(activity.select("account_id", "application_family_name", "session_uuid", lines.alias("lines")), "session_uuid")
    flows = sessions.select("account_id", family_key("application_family_name").alias("application_family"), F.inline("lines"))
    return flows.withColumn("item", _item_code("code")).where("item is not null and application_family is not null").groupBy(
        "account_id", "application_family", "item", "at").agg(F.sum("quantity").cast("decimal(38,0)").alias("quantity"))


def balance_reconciliation(snapshots: DataFrame, activity: DataFrame) -> DataFrame:
    """Each change between two balance readings, next to the item actions logged in between.

    Readings and flows are put in time order per account, item *and day*, so that a
    bot's actions spread over many tasks; one row per day carries the running
    sum and the last reading on to later days.
    """
    item = ["account_id", "application_family", "item"]
    flows, readings = item_flows(activity), balance_readings(snapshots)
    traded = flows.select("application_family", "item").distinct()
    readings = readings.join(broadcast_if_small(traded), ["application_family", "item"], "left_semi")
    nothing = F.lit(None)
    events = (
        readings.select(*item, "at", "balance", nothing.cast("decimal(38,0)").alias("quantity"))
        .union(flows.select(*item, "at", nothing.cast("bigint"), "quantity"))
        .withColumn("day", F.to_date("at"))
        .groupBy(*item, "day", "at").agg(F.max("balance").alias("balance"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    )
    in_day = Window.partitionBy(*item, "day").orderBy("at")
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    running = events.withColumn("total", F.sum("quantity").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    reading = F.when(F.col("balance").isNotNull(), F.struct("at", "balance", "total"))
    running = running.withColumn("reading", reading).withColumn("previous", F.last("reading", ignorenulls=True).over(before))

    earlier = Window.partitionBy(*item).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = running.groupBy(*item, "day").agg(F.sum("quantity").alias("day_total"), F.max("reading").alias("last"))
    days = days.withColumn("carried", F.coalesce(F.sum("day_total").over(earlier), F.lit(0)))
    last = F.when(F.col("last").isNotNull(), F.struct(
        F.col("last.at").alias("at"), F.col("last.balance").alias("balance"), (F.col("last.total") + F.col("carried")).alias("total")))
    days = days.withColumn("last", last).select(*item, "day", "carried", F.last("last", ignorenulls=True).over(earlier).alias("older"))

    found = running.where("reading is not null").join(days, [*item, "day"])
    same_day = F.col("previous").isNotNull()
    flow = F.when(same_day, F.col("total") - F.col("previous.total")).otherwise(F.col("total") + F.col("carried") - F.col("older.total"))
    change = F.col("balance").cast("decimal(38,0)") - F.coalesce("previous.balance", "older.balance")
    return found.where(same_day | F.col("older").isNotNull()).select(
        *item, F.col("at").alias("reading_dttm"), F.coalesce("previous.at", "older.at").alias("previous_dttm"),
        change.cast("bigint").alias("balance_change"), flow.cast("bigint").alias("flow_qty"),
        (change - flow).cast("bigint").alias("unexplained_qty"))
