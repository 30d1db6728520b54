"""The item catalog and the items players consume.

The catalog gives every app and cleaned item code one standard group: the
declared group when there is one, otherwise a group inferred from the code.
Buy and use actions of the activity table say which items a player consumed;
those items, matched against the catalog, are the item uses that the gameplay
report attributes to rounds.

Action lists are cut inside the row to the actions and fields a step needs,
before repeated sessions are dropped and before they are exploded, so neither
the shuffle nor the rows carry the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelscope import config
from levelscope.functions.columns import clean_code, family_key
from levelscope.operators.relational import broadcast_if_small, top_k

ITEM_USAGE_COLUMNS = [
    "application_cd", "account_id", "activity_dt", "action", "operation_moment", "debited_resource_col",
    "resource_cd", "resource_group_type_cd",
]


def game_scope(games: DataFrame, families: Sequence[str] = config.GAMEPLAY_FAMILIES) -> DataFrame:
    """Distinct apps with at least one listing in ``families`` (upper-cased, not trimmed)."""
    return games.where(family_key("application_family_name").isin([f.upper() for f in families])).select(
        "application_cd"
    ).distinct()


def normalize_resources(resources: DataFrame) -> DataFrame:
    """Item codes and declared groups with spaces trimmed and upper-cased; repeats kept."""
    return resources.select(
        "application_cd",
        clean_code("resource_cd").alias("resource_cd"),
        clean_code("resource_group_type_cd").alias("resource_group_type_cd"),
    )


def _any_like(code: Column, patterns: Sequence[str]) -> Column:
    cond = None
    for p in patterns:
        cond = code.like(p) if cond is None else cond | code.like(p)
    return cond


def classify_resources(normalized: DataFrame) -> DataFrame:
    """Gives each catalog row a standard group: declared, or inferred from the code.

    Rules are tested in order and the first match wins; LIKE patterns are
    case-sensitive on the normalised code and a NULL code matches none.
    """
    code = F.col("resource_cd")
    group = F.col("resource_group_type_cd")
    declared = F.when(
        F.col("application_cd").isin(list(config.EXTRA_MOVES_APPS)) & code.like(config.EXTRA_MOVES_DECLARED_PATTERN),
        F.lit(config.EXTRA_MOVES_DECLARED_LABEL),
    ).otherwise(group)
    inferred = None
    for label, patterns in config.INFERRED_GROUP_RULES:
        cond = _any_like(code, patterns)
        if label == config.INFERRED_NULL_CODE_LABEL:
            cond = code.isNull() | cond
        inferred = F.when(cond, F.lit(label)) if inferred is None else inferred.when(cond, F.lit(label))
    inferred = inferred.otherwise(F.lit(config.INFERRED_FALLBACK_LABEL))
    return normalized.select(
        "application_cd", "resource_cd",
        F.when(group.isNotNull(), 1).otherwise(0).cast("int").alias("declared"),
        F.when(group.isNotNull(), declared).otherwise(inferred).alias("resource_group_type_cd"),
    )


def resource_catalog(classified: DataFrame) -> DataFrame:
    """One group per (app, code): declared groups first, then the smallest group.

    Taken as the minimum of ``(not declared, group)``, which Spark aggregates
    partially before the shuffle.
    """
    rank = F.struct((F.lit(1) - F.col("declared")).alias("_inferred"), F.col("resource_group_type_cd").alias("_g"))
    return classified.groupBy("application_cd", "resource_cd").agg(F.min(rank).alias("_best")).select(
        "application_cd", "resource_cd", F.col("_best._g").alias("resource_group_type_cd")
    )


def catalog_from_resources(resources: DataFrame) -> DataFrame:
    return resource_catalog(classify_resources(normalize_resources(resources)))


def _consumed(actions: Column) -> Column:
    """Items consumed by one action: every credited item when any credit is for immediate use,
    otherwise the items debited without a credit."""
    immediate = F.exists(
        actions, lambda x: (x.getField("credits") > 0) & (x.getField("group").getField("usage") == "IMMEDIATE")
    )
    credited = F.transform(F.filter(actions, lambda x: x.getField("credits") > 0), lambda x: x.getField("resourceId"))
    debited = F.transform(
        F.filter(actions, lambda x: (x.getField("debits") > 0) & (x.getField("credits") == 0)),
        lambda x: x.getField("resourceId"),
    )
    return F.when(actions.isNull(), F.lit(None).cast("array<string>")).when(immediate, credited).otherwise(debited)


def consumed_codes(actions: Sequence[str] = config.CONSUMING_ACTIONS) -> Column:
    """The cleaned codes of all items that a session's buy and use actions consumed, in one list."""
    picked = F.filter("resource_action_lst", lambda e: F.upper(e["action"]).isin([a.upper() for a in actions]))
    consumed = F.transform(picked, lambda e: F.coalesce(_consumed(e["actions"]), F.array().cast("array<string>")))
    return F.transform(F.flatten(consumed), clean_code)


def scoped_activity(activity: DataFrame, apps: DataFrame, day: dt.date | None = None,
                    date_col: str = "activity_dt", hi: dt.date | None = None) -> DataFrame:
    """Activity rows of in-scope apps, repeated rows once.

    ``day`` keeps one date, or the dates ``day .. hi`` when ``hi`` is given;
    ``None`` keeps every date.
    """
    if day is None:
        rows = activity
    elif hi is None or hi == day:
        rows = activity.where(F.col(date_col) == F.lit(day))
    else:
        rows = activity.where(F.col(date_col).between(F.lit(day), F.lit(hi)))
    rows = rows.join(broadcast_if_small(apps), "application_cd", "left_semi")
    return rows.dropDuplicates(["session_uuid"])


def consumed_resources(activity: DataFrame, apps: DataFrame, day: dt.date | None = None,
                       actions: Sequence[str] = config.CONSUMING_ACTIONS, hi: dt.date | None = None) -> DataFrame:
    """One row per buy or use action of in-scope apps with the items it consumed.

    ``day`` restricts to one activity date (or ``day .. hi``); ``None`` keeps every date.
    """
    wanted = [a.upper() for a in actions]
    picked = F.filter("resource_action_lst", lambda e: F.upper(e.getField("action")).isin(wanted))
    consuming = F.transform(picked, lambda e: F.struct(
        e.getField("action").alias("action"),
        e.getField("dateTime").alias("operation_moment"),
        _consumed(e.getField("actions")).alias("debited_resources"),
    ))
    rows = scoped_activity(activity.withColumn("resource_action_lst", consuming), apps, day, hi=hi)
    return rows.select("application_cd", "account_id", "activity_dt", F.inline("resource_action_lst"))


def item_usage(consumed: DataFrame, catalog: DataFrame,
               exclude: Sequence[str] = config.CURRENCY_CODES) -> DataFrame:
    """One row per catalogued consumed item (repeats kept), currency excluded.

    The consumed code is trimmed of spaces and upper-cased before it is
    matched against the broadcast catalog.
    """
    items = consumed.select(
        "application_cd", "account_id", "activity_dt", "action", "operation_moment",
        F.explode("debited_resources").alias("_item"),
    ).withColumn("debited_resource_col", clean_code("_item"))
    items = items.where(F.col("debited_resource_col").isNotNull() & ~F.col("debited_resource_col").isin(list(exclude)))
    lookup = broadcast_if_small(
        catalog.select(
            F.col("application_cd").alias("_c_app"), F.col("resource_cd"), F.col("resource_group_type_cd")
        ).where(F.col("resource_cd").isNotNull())
    )
    joined = items.join(
        lookup,
        (F.col("application_cd") == F.col("_c_app")) & (F.col("debited_resource_col") == F.col("resource_cd")),
        "inner",
    )
    return joined.select(*ITEM_USAGE_COLUMNS)


def item_flow_daily(activity: DataFrame) -> DataFrame:
    """Daily inflow (credits) and outflow (debits) per app, item and action, over all actions."""
    with_lines = F.filter("resource_action_lst", lambda e: e.getField("actions").isNotNull())
    lines = F.flatten(F.transform(with_lines, lambda e: F.transform(
        F.filter(e.getField("actions"), lambda x: x.getField("resourceId").isNotNull()),
        lambda x: F.struct(
            clean_code(x.getField("resourceId")).alias("resource_cd"),
            F.upper(e.getField("action")).alias("action"),
            x.getField("credits").alias("credits"),
            x.getField("debits").alias("debits"),
        ),
    )))
    return (
        activity.select("application_cd", "account_id", "activity_dt", "session_uuid", lines.alias("_lines"))
        .dropDuplicates(["session_uuid"])
        .select("activity_dt", "application_cd", "account_id", F.inline("_lines"))
        .groupBy("activity_dt", "application_cd", "resource_cd", "action")
        .agg(
            F.sum("credits").cast("bigint").alias("inflow_qty"),
            F.sum("debits").cast("bigint").alias("outflow_qty"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )


def item_usage_by_group(usage: DataFrame) -> DataFrame:
    """Consumed items and consuming players per day, app and standard group."""
    return usage.groupBy("activity_dt", "application_cd", "resource_group_type_cd").agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("account_id").alias("accounts")
    )


def top_item_users(usage: DataFrame, k: int = 10) -> DataFrame:
    """Per day and app, the ``k`` accounts with the most consumed items."""
    per_account = usage.groupBy("activity_dt", "application_cd", "account_id").agg(F.count(F.lit(1)).alias("uses"))
    ranked = top_k(per_account, ["activity_dt", "application_cd"], [F.col("uses").desc(), F.col("account_id")], k)
    return ranked.select("activity_dt", "application_cd", F.col("rank").cast("int"), "account_id", "uses")
