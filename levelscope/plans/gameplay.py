"""Daily per-level gameplay report.

For each processing date the report counts, per level and eleven keys, the
rounds whose player used an item inside the level (in level), just before
it (pre level) or neither (other), with effort sums, means and distinct
players. Every function here takes a date range ``lo .. hi`` and keeps the
date as a key, so one job computes one date (``lo == hi``) or a whole
backfill range with the same plan.

Scaling choices:

* rounds are de-duplicated once (by ``round_uuid``), then enriched with the
  broadcast level lookup;
* a round's position in its session and its neighbours are computed by
  :func:`levelscope.operators.sequence.order_in_groups`, which splits a
  player-day into time buckets so a bot account never fills one task;
* item uses are attributed to rounds with a range join bucketed by time: a
  round is replicated only into the buckets its attribution interval covers,
  and only uses inside that interval are kept, so no job pairs every round
  with every use of a session;
* the two aggregates (level metrics and daily players) are joined with
  null-safe equality on their nine shared keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelscope import config
from levelscope.functions.columns import (
    attempts_to_win,
    duration_minutes,
    family_key,
    items_cleared,
    mean_fps,
    moves_bucket,
    reshuffle,
)
from levelscope.operators.items import consumed_resources, item_usage
from levelscope.operators.levels import GAMEPLAY, enrich_levels
from levelscope.operators.relational import broadcast_if_small, dedupe
from levelscope.operators.sequence import BUCKET_MINUTES, moment_buckets, order_in_groups, span_buckets

FACT_COLUMNS = [
    "application_cd", "application_family_name", "market_cd", "round_start_dt", "round_start_dttm",
    "round_end_dttm", "daily_round_number", "account_id", "payer_ind", "round_uuid", "session_uuid",
    "room_location", "room_name", "room_order", "main_content_ind", "round_result_cd", "attempts_to_win",
    "moves_remaining_group", "moves_used", "items_cleared", "reshuffle", "mean_fps", "round_duration_min",
]

LEVEL_KEYS = [
    "application_cd", "application_family_name", "market_cd", "round_start_dt", "payer_ind", "room_location",
    "room_name", "room_order", "main_content_ind",
]
REPORT_KEYS = LEVEL_KEYS + ["round_result_cd", "moves_remaining_group"]
MEASURES = [
    "pre_level_rounds", "in_level_rounds", "other_rounds", "total_rounds", "attempts_to_win", "moves_used",
    "moves_remaining", "items_cleared", "reshuffle", "mean_fps", "round_duration_min",
]
REPORT_COLUMNS = REPORT_KEYS + MEASURES + ["daily_level_players"]

IN_LEVEL, PRE_LEVEL, OTHER = 1, 2, 3


def round_measures(rounds: DataFrame, cap: int = config.ATTEMPT_CAP) -> DataFrame:
    """Per-round measures cleaned from the round's structs and telemetry map."""
    return rounds.withColumns(
        {
            "attempts_to_win": attempts_to_win("round_result_cd", "attempt_num", cap),
            "items_cleared": items_cleared("application_family_name", "round_end_map"),
            "moves_remaining": F.col("round_moves_stc.remaining"),
            "moves_used": F.col("round_moves_stc.used"),
            "reshuffle": reshuffle("round_end_map"),
            "mean_fps": mean_fps("round_end_map"),
            "round_duration_min": duration_minutes("round_seconds_qty"),
        }
    )


def _in_range(col: str, lo: dt.date | None, hi: dt.date | None) -> Column:
    if lo is None:
        return F.lit(True)
    return F.col(col).between(F.lit(lo), F.lit(hi)) if lo != hi else (F.col(col) == F.lit(lo))


def day_rounds(rounds: DataFrame, apps: DataFrame, levels: DataFrame, lo: dt.date, hi: dt.date | None = None,
               cap: int = config.ATTEMPT_CAP) -> DataFrame:
    """The in-scope rounds of ``lo .. hi`` with level attributes and per-round measures.

    Repeated rounds are not dropped here: distinct-player counts do not need
    it, and :func:`round_facts` drops them inside its own shuffle.
    """
    hi = hi or lo
    picked = rounds.where(_in_range("round_start_dt", lo, hi)).join(
        broadcast_if_small(apps), "application_cd", "left_semi"
    )
    enriched = round_measures(enrich_levels(picked, levels, GAMEPLAY), cap)
    return enriched.select(
        "application_cd", "application_family_name", "market_cd", "round_start_dt", "round_start_dttm",
        "round_end_dttm", "account_id", "payer_ind", "round_uuid", "session_uuid", "room_location", "room_name",
        "room_order", "main_content_ind", "round_result_cd", "attempts_to_win",
        F.col("moves_remaining").alias("moves_remaining_group"), "moves_used", "items_cleared", "reshuffle",
        "mean_fps", "round_duration_min",
    )


def round_facts(rounds: DataFrame, apps: DataFrame, levels: DataFrame, lo: dt.date, hi: dt.date | None = None,
                cap: int = config.ATTEMPT_CAP, bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """The in-scope rounds of ``lo .. hi`` with level attributes, measures and neighbours.

    Besides the stored fact columns the result carries ``previous_round_*``
    (the player's preceding round in the app that day, across sessions) and
    ``next_round_*`` (the following one).
    """
    ordered = order_in_groups(
        day_rounds(rounds, apps, levels, lo, hi, cap), ["application_cd", "account_id", "round_start_dt"],
        "session_uuid", "round_start_dttm", "round_uuid", ["round_start_dttm", "round_end_dttm"], bucket_minutes,
        copies_of="round_uuid",
    )
    return ordered.select(
        *[F.col("_position").alias("daily_round_number") if c == "daily_round_number" else F.col(c)
          for c in FACT_COLUMNS],
        F.col("_prev.round_start_dttm").alias("previous_round_start_dttm"),
        F.col("_prev.round_end_dttm").alias("previous_round_end_dttm"),
        F.col("_next.round_start_dttm").alias("next_round_start_dttm"),
        F.col("_next.round_end_dttm").alias("next_round_end_dttm"),
    )


def daily_sessions(activity: DataFrame, apps: DataFrame, lo: dt.date | None = None,
                   hi: dt.date | None = None) -> DataFrame:
    """Sessions of in-scope apps that start on ``lo .. hi`` (every date without ``lo``), repeated rows once."""
    hi = hi or lo
    rows = activity.where(_in_range("session_dt", lo, hi)).join(
        broadcast_if_small(apps), "application_cd", "left_semi"
    )
    return dedupe(
        rows.select("account_id", "session_dt", "application_family_name", "session_uuid", "session_start_dttm",
                    "session_end_dttm", "application_cd"),
        "session_uuid",
    )


def rounds_in_sessions(facts: DataFrame, sessions: DataFrame, how: str = "inner") -> DataFrame:
    """Attaches session bounds; rounds without a same-date session of the same family drop out.

    With ``how="left"`` they stay, without bounds and without ``in_session``.

    Matched on account, session id, date and upper-cased family; the app is
    not compared. Skewed sessions are split by adaptive execution.
    """
    s = sessions.select(
        F.col("account_id").alias("_s_account"), F.col("session_uuid").alias("_s_uuid"),
        F.col("session_dt").alias("_s_dt"), family_key("application_family_name").alias("_s_family"),
        "session_start_dttm", "session_end_dttm", F.lit(True).alias("in_session"),
    )
    cond = (
        (F.col("account_id") == F.col("_s_account"))
        & (F.col("session_uuid") == F.col("_s_uuid"))
        & (F.col("round_start_dt") == F.col("_s_dt"))
        & (family_key("application_family_name") == F.col("_s_family"))
    )
    return facts.join(s, cond, how).drop("_s_account", "_s_uuid", "_s_dt", "_s_family")


def attributed_uses(rounds: DataFrame, usage: DataFrame, previous: str = "previous",
                    bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Item uses inside a round's level (moment 1) or just before it (moment 2).

    A use at time ``t`` of the same app, account and date, inside the round's
    session (ends included), is in level when ``start < t < end``; it is pre
    level when ``session_start <= t <= start`` and the round is first in its
    session or ``t`` is after the previous round (its end, or its start when
    the end is missing). ``previous`` names the neighbour used as the
    previous round: ``"previous"``, or ``"next"`` for the published variant.

    The join is an equi-join on (app, account, date, time bucket): each round
    is replicated into the buckets of its attribution interval only.
    """
    prev_start, prev_end = f"{previous}_round_start_dttm", f"{previous}_round_end_dttm"
    r = rounds.where(F.col("session_end_dttm").isNotNull() & F.col("session_start_dttm").isNotNull())
    first = F.col("daily_round_number") == 1
    floor_ts = F.coalesce(F.col(prev_end), F.col(prev_start))
    pre_lo = F.when(first, F.col("session_start_dttm")).otherwise(F.greatest("session_start_dttm", floor_ts))
    lo = F.greatest(F.col("session_start_dttm"), F.least(pre_lo, F.col("round_start_dttm")))
    hi = F.least(F.col("session_end_dttm"), F.greatest(F.col("round_start_dttm"),
                                                       F.coalesce("round_end_dttm", "round_start_dttm")))
    spans = r.withColumns({"_lo": lo, "_hi": hi}).where(F.col("_lo") <= F.col("_hi")).select(
        "round_uuid", "application_cd", "account_id", "round_start_dt", "round_start_dttm", "round_end_dttm",
        "session_start_dttm", "session_end_dttm", "daily_round_number", "room_location", "room_name", "room_order",
        F.col(prev_start).alias("_p_start"), F.col(prev_end).alias("_p_end"),
        F.explode(span_buckets(F.col("_lo"), F.col("_hi"), bucket_minutes)).alias("_b"),
    )
    uses = usage.where(F.col("operation_moment").isNotNull()).select(
        F.col("application_cd").alias("_u_app"), F.col("account_id").alias("_u_account"),
        F.col("activity_dt").alias("_u_dt"), F.col("operation_moment").alias("t"),
        "debited_resource_col", "resource_group_type_cd",
        F.explode(moment_buckets(F.col("operation_moment"), bucket_minutes)).alias("_u_b"),
    )
    joined = spans.join(
        uses,
        (F.col("application_cd") == F.col("_u_app")) & (F.col("account_id") == F.col("_u_account"))
        & (F.col("round_start_dt") == F.col("_u_dt")) & (F.col("_b") == F.col("_u_b")),
        "inner",
    )
    t = F.col("t")
    inside_session = (t >= F.col("session_start_dttm")) & (t <= F.col("session_end_dttm"))
    in_level = (F.col("round_start_dttm") < t) & (t < F.col("round_end_dttm"))
    after_previous = (
        (F.col("daily_round_number") == 1)
        | (t > F.col("_p_end"))
        | (F.col("_p_end").isNull() & (t > F.col("_p_start")))
    )
    pre_level = (t <= F.col("round_start_dttm")) & after_previous
    moment = F.when(F.coalesce(in_level, F.lit(False)), F.lit(IN_LEVEL)).when(
        F.coalesce(pre_level, F.lit(False)), F.lit(PRE_LEVEL)
    )
    return joined.where(inside_session).select(
        "round_uuid", "application_cd", "account_id", "room_location", "room_name", "room_order",
        F.col("t").alias("operation_moment"), "debited_resource_col", "resource_group_type_cd",
        moment.alias("use_moment"),
    ).where(F.col("use_moment").isNotNull())


def round_moment(rounds: DataFrame, usage: DataFrame, previous: str = "previous",
                 bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """``rounds`` with ``moment``: the lowest moment of its uses, 3 (other) when none."""
    best = attributed_uses(rounds, usage, previous, bucket_minutes).groupBy("round_uuid").agg(
        F.min("use_moment").alias("_m")
    )
    return rounds.join(best, "round_uuid", "left").withColumn(
        "moment", F.coalesce(F.col("_m"), F.lit(OTHER)).cast("int")
    ).drop("_m")


def level_metrics(rounds_with_moment: DataFrame) -> DataFrame:
    """Round counts per moment, effort sums and means by the eleven report keys."""
    keyed = rounds_with_moment.withColumn("_bucket", moves_bucket("moves_remaining_group"))
    m = F.col("moment")
    return (
        keyed.groupBy(*LEVEL_KEYS, "round_result_cd", "_bucket")
        .agg(
            F.count_if(m == PRE_LEVEL).alias("pre_level_rounds"),
            F.count_if(m == IN_LEVEL).alias("in_level_rounds"),
            F.count_if(m == OTHER).alias("other_rounds"),
            F.count(F.lit(1)).alias("total_rounds"),
            F.sum("attempts_to_win").cast("bigint").alias("attempts_to_win"),
            F.sum("moves_used").cast("bigint").alias("moves_used"),
            F.sum("moves_remaining_group").cast("bigint").alias("moves_remaining"),
            F.sum("items_cleared").alias("items_cleared"),
            F.sum("reshuffle").cast("bigint").alias("reshuffle"),
            F.avg("mean_fps").alias("mean_fps"),
            F.avg("round_duration_min").alias("round_duration_min"),
        )
        .withColumnRenamed("_bucket", "moves_remaining_group")
        .select(*REPORT_KEYS, *MEASURES)
    )


def daily_level_players(facts: DataFrame) -> DataFrame:
    """Distinct players per level key, over all in-scope rounds (sessions not required).

    Takes round facts or :func:`day_rounds`; repeated rounds do not change a
    distinct count.
    """
    return facts.groupBy(*LEVEL_KEYS).agg(F.count_distinct("account_id").alias("daily_level_players"))


def daily_level_players_approx(facts: DataFrame, size_bits: int = 14) -> DataFrame:
    """Approximate distinct players per level key (relative std. error below 1 % with 14 bits).

    The sketch stays a short list while a level has few players, as most do.
    """
    return facts.groupBy(*LEVEL_KEYS).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("account_id").cast("bigint"), size_bits))
        .alias("daily_level_players_approx")
    )


def attach_players(metrics: DataFrame, players: DataFrame) -> DataFrame:
    """Adds the player count whose nine keys equal the row's, NULL equal to NULL."""
    p = players.select(*[F.col(k).alias(f"_p_{k}") for k in LEVEL_KEYS], "daily_level_players")
    cond = None
    for k in LEVEL_KEYS:
        c = F.col(k).eqNullSafe(F.col(f"_p_{k}"))
        cond = c if cond is None else cond & c
    return metrics.join(p, cond, "left").select(*REPORT_COLUMNS)


def attach_players_as_written(metrics: DataFrame, players: DataFrame) -> DataFrame:
    """The published pairing: seven keys, plain equality, unmatched rows dropped, pairs multiplied."""
    seven = ["application_cd", "round_start_dt", "payer_ind", "room_location", "room_name", "room_order",
             "main_content_ind"]
    p = players.select(*[F.col(k).alias(f"_p_{k}") for k in seven], "daily_level_players")
    cond = None
    for k in seven:
        c = F.col(k) == F.col(f"_p_{k}")
        cond = c if cond is None else cond & c
    return metrics.join(p, cond, "inner").select(*REPORT_COLUMNS)


#: What later steps need of a round once it has its neighbours and its session.
_STORED_COLUMNS = LEVEL_KEYS + [
    "account_id", "round_start_dttm", "round_end_dttm", "daily_round_number", "previous_round_start_dttm",
    "previous_round_end_dttm", "session_start_dttm", "session_end_dttm", "in_session", "round_result_cd",
]
_STORED_MEASURES = ["moves_remaining_group", "attempts_to_win", "moves_used", "items_cleared", "reshuffle", "mean_fps",
                    "round_duration_min"]


def store_rounds(spark, rounds: DataFrame, activity: DataFrame, apps: DataFrame, levels: DataFrame, path: str,
                 lo: dt.date, hi: dt.date, columns: Sequence[str] = _STORED_MEASURES) -> DataFrame:
    """Stores the round facts of ``lo .. hi`` with their sessions, for all steps that follow.

    Every later step reads these rows, so they are ordered and matched to
    sessions once. Numbers take the place of the long round ids where ``columns``
    does not ask for them: the steps only tell rounds apart.
    """
    from levelscope.sources import sinks

    facts = rounds_in_sessions(round_facts(rounds, apps, levels, lo, hi), daily_sessions(activity, apps, lo, hi), "left")
    if "round_uuid" not in columns:
        facts = facts.withColumn("round_uuid", F.monotonically_increasing_id())
        columns = ["round_uuid", *columns]
    return sinks.materialize(spark, facts.select(*_STORED_COLUMNS, *columns), path)


def gameplay_frames(rounds: DataFrame, activity: DataFrame, apps: DataFrame, levels: DataFrame,
                    catalog: DataFrame, lo: dt.date, hi: dt.date | None = None,
                    facts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The intermediate frames of the report for ``lo .. hi``, keyed by name.

    ``facts`` may pass stored round facts to continue from, with or without sessions.
    """
    hi = hi or lo
    facts = facts if facts is not None else round_facts(rounds, apps, levels, lo, hi)
    sessions = daily_sessions(activity, apps, lo, hi)
    attached = facts.where("in_session") if "in_session" in facts.columns else rounds_in_sessions(facts, sessions)
    usage = item_usage(consumed_resources(activity, apps, lo, hi=hi), catalog)
    return {"facts": facts, "sessions": sessions, "attached": attached, "usage": usage}


def gameplay_report(rounds: DataFrame, activity: DataFrame, apps: DataFrame, levels: DataFrame,
                    catalog: DataFrame, lo: dt.date, hi: dt.date | None = None,
                    as_written: bool = False, facts: DataFrame | None = None) -> DataFrame:
    """The report for every date of ``lo .. hi``.

    ``as_written`` keeps the published defects: the following round is used
    as the previous one, and players are attached on seven keys with plain
    equality. ``facts`` may pass stored round facts to continue from.
    """
    frames = gameplay_frames(rounds, activity, apps, levels, catalog, lo, hi, facts)
    with_moment = round_moment(frames["attached"], frames["usage"], "next" if as_written else "previous")
    metrics = level_metrics(with_moment)
    players = daily_level_players(facts if facts is not None else day_rounds(rounds, apps, levels, lo, hi))
    if as_written:
        return attach_players_as_written(metrics, players)
    return attach_players(metrics, players)


def item_use_by_level(attributed: DataFrame) -> DataFrame:
    """Items used in or just before a level: uses, rounds and players per level, group and moment."""
    return attributed.groupBy(
        "application_cd", "room_location", "room_name", "room_order", "resource_group_type_cd", "use_moment"
    ).agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("round_uuid").alias("rounds"),
        F.count_distinct("account_id").alias("players"),
    )


def session_summary(sessions: DataFrame, rounds: DataFrame, usage: DataFrame,
                    bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """One row per session: attached rounds, wins, playing minutes and items used inside it.

    ``rounds`` are round facts or :func:`day_rounds` (repeated rounds count
    once). Rounds attach to a session as in :func:`rounds_in_sessions`
    (account, session id, date and upper-cased family); they are summed per
    those keys first, so only one row per session meets the sessions.
    Item uses are matched to sessions of the same account and app by a
    time-bucketed range join over the session span, ends included.
    """
    per_round = dedupe(rounds, "round_uuid").groupBy(
        F.col("account_id").alias("_r_account"), F.col("session_uuid").alias("_r_session"),
        F.col("round_start_dt").alias("_r_dt"), family_key("application_family_name").alias("_r_family"),
    ).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if(F.col("round_result_cd") == "win").alias("wins"),
        F.sum("round_duration_min").alias("play_minutes"),
    )
    spans = sessions.where(F.col("session_end_dttm").isNotNull() & (F.col("session_start_dttm") <= F.col("session_end_dttm"))).select(
        F.col("session_uuid").alias("_x_session"), F.col("account_id").alias("_x_account"),
        F.col("application_cd").alias("_x_app"), F.col("session_start_dttm").alias("_x_start"),
        F.col("session_end_dttm").alias("_x_end"),
        F.explode(span_buckets(F.col("session_start_dttm"), F.col("session_end_dttm"), bucket_minutes)).alias("_x_b"),
    )
    uses = usage.where(F.col("operation_moment").isNotNull()).select(
        "account_id", "application_cd", "operation_moment",
        F.explode(moment_buckets(F.col("operation_moment"), bucket_minutes)).alias("_u_b"),
    )
    matched = spans.join(
        uses,
        (F.col("_x_account") == F.col("account_id")) & (F.col("_x_app") == F.col("application_cd"))
        & (F.col("_x_b") == F.col("_u_b")),
        "inner",
    ).where(F.col("operation_moment").between(F.col("_x_start"), F.col("_x_end")))
    items = matched.groupBy(F.col("_x_session").alias("_i_session")).agg(F.count(F.lit(1)).alias("items_used"))
    attach = (
        (F.col("account_id") == F.col("_r_account")) & (F.col("session_uuid") == F.col("_r_session"))
        & (F.col("session_dt") == F.col("_r_dt"))
        & (family_key("application_family_name") == F.col("_r_family"))
    )
    out = (
        sessions.join(per_round, attach, "left")
        .join(items, sessions.session_uuid == items._i_session, "left")
    )
    return out.select(
        "session_uuid", "account_id", "application_cd", "session_start_dttm", "session_end_dttm",
        F.coalesce("rounds", F.lit(0)).cast("bigint").alias("rounds"),
        F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"),
        "play_minutes",
        F.coalesce("items_used", F.lit(0)).cast("bigint").alias("items_used"),
    )


def level_win_rate(rows: DataFrame) -> DataFrame:
    """Rounds, wins, players and win rate per level, names and results compared upper-cased.

    Takes round facts or :func:`day_rounds`; repeated rounds count once.
    """
    return (
        dedupe(rows, "round_uuid").groupBy(
            "application_cd", F.upper("room_name").alias("level_name"),
            F.upper("room_location").alias("level_location"), "room_order",
        )
        .agg(
            F.count(F.lit(1)).alias("rounds"),
            F.count_if(F.upper("round_result_cd") == "WIN").alias("wins"),
            F.count_distinct("account_id").alias("players"),
        )
        .withColumn("win_rate", F.col("wins").cast("double") / F.col("rounds").cast("double"))
    )


def run_gameplay_report(spark, rounds: DataFrame, activity: DataFrame, apps: DataFrame, levels: DataFrame,
                        catalog: DataFrame, day: dt.date, path: str, table: str, facts_path: str,
                        facts_table: str) -> DataFrame:
    """The daily job: stores the day's round facts, then replaces the day in the report table.

    The round facts are written as an intermediate table and the report
    continues from the stored copy. The day's partition of the report is
    replaced whole (an empty result clears it); other dates are untouched.
    """
    from levelscope.sources import sinks

    facts = sinks.materialize(spark, round_facts(rounds, apps, levels, day), facts_path, facts_table)
    report = gameplay_report(rounds, activity, apps, levels, catalog, day, facts=facts)
    sinks.replace_dates(spark, report, table, path, "round_start_dt", [day])
    return spark.table(table).where(F.col("round_start_dt") == F.lit(day)).select(*REPORT_COLUMNS)


def run_gameplay_backfill(spark, rounds: DataFrame, activity: DataFrame, apps: DataFrame, levels: DataFrame,
                          catalog: DataFrame, first: dt.date, last: dt.date, path: str, table: str,
                          chunk_size: int = 31, progress_path: str | None = None, on_chunk=None) -> DataFrame:
    """Builds or rebuilds the report for ``first .. last``, chunk by chunk and resumably.

    Each chunk's rounds are stored once, with their sessions, under ``path`` (next
    to the report) and the chunk's report continues from the stored copy, since
    the report reads them in three places.
    """
    from levelscope.functions.dates import date_range
    from levelscope.sources import sinks

    facts_path = f"{path.rstrip('/')}_round_facts"

    def build(chunk: list[dt.date]) -> DataFrame:
        lo, hi = min(chunk), max(chunk)
        facts = store_rounds(spark, rounds, activity, apps, levels, facts_path, lo, hi)
        return gameplay_report(rounds, activity, apps, levels, catalog, lo, hi, facts=facts)

    shape = gameplay_report(rounds, activity, apps, levels, catalog, first).schema
    stored = sinks.write_dates_resumable(
        spark, build, table, path, "round_start_dt", date_range(first, last), chunk_size, progress_path, on_chunk,
        schema=shape,
    )
    return stored.select(*REPORT_COLUMNS)
