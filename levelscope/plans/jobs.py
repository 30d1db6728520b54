"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. Each opens the tables with
their declared schemas, resolves its run parameters once, and returns the
result as a DataFrame (jobs that store a table return the stored rows).

Defaults when no parameter is given:

* the processing date D is the day before the newest round date in
  ``rounds`` (the last complete day of the data);
* "today" T of the balance report is the newest snapshot date of
  ``account_activity``;
* multi-date jobs cover every date from the oldest round date to D.

A job given a ``table`` name stores under that table's fixed place in the
warehouse, so later runs update it; without one it stores to a new folder
under the shared checkpoint folder (see :mod:`levelscope.session`). A streaming
job keeps its tables next to its ``checkpoint_path`` and so can be restarted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.functions.columns import moves_bucket
from levelscope.functions.dates import process_date
from levelscope.operators import items
from levelscope.operators.levels import CHURN, GAMEPLAY, clean_levels, enrich_levels
from levelscope.operators.relational import dedupe
from levelscope.plans import activity, balances, choices, churn, gameplay, gaps, nightly, players, progression
from levelscope.session import work_path
from levelscope.sources import sinks
from levelscope.sources.tables import Tables


def newest_round_date(tables: Tables) -> dt.date:
    return tables.rounds.agg(F.max("round_start_dt")).first()[0]


def oldest_round_date(tables: Tables) -> dt.date:
    return tables.rounds.agg(F.min("round_start_dt")).first()[0]


def default_process_date(tables: Tables) -> dt.date:
    """The day before the newest round date: the last complete day of data. Yesterday if there are no rounds."""
    newest = newest_round_date(tables)
    return process_date() if newest is None else newest - dt.timedelta(days=1)


def default_today(tables: Tables) -> dt.date:
    """The newest account snapshot date, or yesterday if there are no snapshots."""
    return tables.account_activity.agg(F.max("activity_dt")).first()[0] or process_date()


def _given_date(value: object, tables: Tables) -> dt.date:
    """The run's date: ``'null'`` means yesterday, anything but a date fails, None is the last complete day of data."""
    return default_process_date(tables) if value is None else process_date(value)


def _place(spark: SparkSession, prefix: str, table: str | None, path: str | None) -> tuple[str, str]:
    """Where a job stores its table and the table's name.

    A table given by name alone lives at its own fixed place, so later runs
    find and update it; without a name the run gets a table of its own.
    """
    name = table or f"{prefix}_{uuid.uuid4().hex[:10]}"
    if path is None:
        path = sinks.table_location(spark, name) if table else work_path(spark, prefix)
    return path, name


# ---------------------------------------------------------------- lookups


def clean_levels_job(spark: SparkSession, base: str) -> DataFrame:
    return clean_levels(Tables(spark, base).levels)


def enrich_levels_gameplay_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    rounds = dedupe(t.rounds.select("round_uuid", "application_cd", "room_stc"), "round_uuid")
    return enrich_levels(rounds, t.levels, GAMEPLAY).select(
        "round_uuid", "room_location", "room_name", "room_order", "main_content_ind"
    )


def enrich_levels_churn_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    rounds = dedupe(t.rounds.select("round_uuid", "application_cd", "room_stc"), "round_uuid")
    return enrich_levels(rounds, t.levels, CHURN).select(
        "round_uuid", "room_location", "room_name", "room_order", "main_content_ind"
    )


def round_moves_bucket_job(spark: SparkSession, base: str) -> DataFrame:
    rounds = dedupe(Tables(spark, base).rounds.select("round_uuid", "round_moves_stc"), "round_uuid")
    return rounds.select("round_uuid", moves_bucket(F.col("round_moves_stc.remaining")).alias("moves_remaining_group"))


# ------------------------------------------------------------------ churn


def churn_rounds_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    return churn.churn_rounds(t.rounds, t.levels, _given_date(day, t))


def last_daily_round_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    return churn.last_daily_round(t.rounds, t.levels, _given_date(day, t))


def activity_gap_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    return churn.activity_gap(t.rounds, t.levels, _given_date(day, t))


def churn_flag_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    return churn.churn_flag(t.rounds, t.levels, _given_date(day, t))


def churn_d7_report_job(spark: SparkSession, base: str, day: dt.date | None = None,
                        table: str | None = None, path: str | None = None) -> DataFrame:
    """Computes the day-7 churn report, overwrites the stored table and registers it."""
    t = Tables(spark, base)
    d = _given_date(day, t)
    return churn.run_churn_report(
        spark, t.rounds, t.levels, d, *_place(spark, "churn_d7", table, path)
    )


def churn_d7_rate_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    """Runs the churn job, then the control query over the stored churn table."""
    stored = churn_d7_report_job(spark, base, day)
    return churn.churn_d7_rate(stored)


def level_churn_rate_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    d = _given_date(day, t)
    return churn.level_churn_rate(churn.churn_d7_report(t.rounds, t.levels, d), d)


def churn_d7_history_job(spark: SparkSession, base: str, first: dt.date | None = None,
                         last: dt.date | None = None, table: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Stores churn reports for every processing date ``first .. last`` (default: the whole history)."""
    t = Tables(spark, base)
    hi = _given_date(last, t)
    lo = first or oldest_round_date(t) or hi
    return churn.run_churn_history(
        spark, t.rounds, t.levels, lo, hi, *_place(spark, "churn_d7_history", table, path),
    )


# ---------------------------------------------------------------- nightly


def nightly_reports_job(spark: SparkSession, base: str, run_date: str | dt.date | None = None,
                        since: dt.datetime | str | None = None, prefix: str = "nightly") -> DataFrame:
    """Brings the stored gameplay, churn and balance tables up to date for ``run_date`` (default: yesterday).

    The tables are called ``<prefix>_gameplay`` and so on in every run. ``since``
    is the time up to which they already cover arriving rows: a timestamp,
    ``'last'`` for what the last complete run covered, or None to rebuild
    every date.
    """
    day = process_date(run_date)
    t = Tables(spark, base)
    places = {name: _place(spark, "", f"{prefix}_{name}", None) for name in ("gameplay", "churn", "balance")}
    log = nightly.RunLog(spark, sinks.table_location(spark, f"{prefix}_run_log"))
    inputs = nightly.Inputs(t.rounds, t.game_activity, items.game_scope(t.games), t.levels,
                            items.catalog_from_resources(t.resources), t.account_activity, t.blacklist)
    covered = log.covered() if since == "last" else dt.datetime.fromisoformat(since) if isinstance(since, str) else since
    return nightly.run_nightly(spark, inputs, day, covered, places, log)


# ---------------------------------------------------------------- balances


def _eligible(spark: SparkSession, base: str, today: dt.date | None) -> DataFrame:
    t = Tables(spark, base)
    return balances.eligible_accounts(t.account_activity, t.blacklist, today or default_today(t))


def blacklisted_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    return balances.blacklisted_accounts(Tables(spark, base).blacklist)


def eligible_accounts_job(spark: SparkSession, base: str, today: dt.date | None = None) -> DataFrame:
    return _eligible(spark, base, today)


def flatten_balances_job(spark: SparkSession, base: str, today: dt.date | None = None) -> DataFrame:
    return balances.flatten_balances(_eligible(spark, base, today))


def same_day_balances_job(spark: SparkSession, base: str, today: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    return balances.same_day_balances(t.account_activity, t.blacklist, today or default_today(t))


def payer_segment_job(spark: SparkSession, base: str, today: dt.date | None = None) -> DataFrame:
    return balances.payer_segment(_eligible(spark, base, today))


def level_bucket_job(spark: SparkSession, base: str, today: dt.date | None = None) -> DataFrame:
    return balances.level_bucket(_eligible(spark, base, today))


def balance_report_job(spark: SparkSession, base: str, today: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    return balances.balance_report(t.account_activity, t.blacklist, today or default_today(t))


def balance_by_segment_job(spark: SparkSession, base: str, today: dt.date | None = None) -> DataFrame:
    return balances.balance_by_segment(balance_report_job(spark, base, today))


def balance_flow_daily_job(spark: SparkSession, base: str, today: dt.date | None = None) -> DataFrame:
    return balances.balance_flow_daily(balance_report_job(spark, base, today))


def top_hoarders_job(spark: SparkSession, base: str, today: dt.date | None = None, k: int = 10) -> DataFrame:
    return balances.top_hoarders(balance_report_job(spark, base, today), k)


def balance_percentiles_approx_job(spark: SparkSession, base: str, today: dt.date | None = None) -> DataFrame:
    return balances.balance_percentiles_approx(balance_report_job(spark, base, today))


def balance_daily_table_job(spark: SparkSession, base: str, today: dt.date | None = None,
                            table: str | None = None, path: str | None = None) -> DataFrame:
    """Stores the balance report by activity date, replacing the recomputed dates."""
    t = Tables(spark, base)
    newest = default_today(t)
    return balances.run_balance_daily_table(
        spark, t.account_activity, t.blacklist, today or newest, newest,
        *_place(spark, "balance_daily", table, path),
    )


# ------------------------------------------------------------------ items


def game_scope_job(spark: SparkSession, base: str) -> DataFrame:
    return items.game_scope(Tables(spark, base).games)


def normalize_resources_job(spark: SparkSession, base: str) -> DataFrame:
    return items.normalize_resources(Tables(spark, base).resources)


def classify_resources_job(spark: SparkSession, base: str) -> DataFrame:
    return items.classify_resources(items.normalize_resources(Tables(spark, base).resources))


def resource_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    return items.catalog_from_resources(Tables(spark, base).resources)


def consumed_resources_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    return items.consumed_resources(t.game_activity, items.game_scope(t.games), _given_date(day, t))


def item_usage_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    consumed = items.consumed_resources(t.game_activity, items.game_scope(t.games), _given_date(day, t))
    return items.item_usage(consumed, items.catalog_from_resources(t.resources))


def _all_item_usage(t: Tables) -> DataFrame:
    consumed = items.consumed_resources(t.game_activity, items.game_scope(t.games), None)
    return items.item_usage(consumed, items.catalog_from_resources(t.resources))


def item_flow_daily_job(spark: SparkSession, base: str) -> DataFrame:
    return items.item_flow_daily(Tables(spark, base).game_activity)


def item_usage_by_group_job(spark: SparkSession, base: str) -> DataFrame:
    return items.item_usage_by_group(_all_item_usage(Tables(spark, base)))


def top_item_users_job(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return items.top_item_users(_all_item_usage(Tables(spark, base)), k)


# --------------------------------------------------------------- gameplay


def _unique_rounds(t: Tables) -> DataFrame:
    return dedupe(t.rounds, "round_uuid")


def round_attempts_to_win_job(spark: SparkSession, base: str) -> DataFrame:
    from levelscope.functions.columns import attempts_to_win

    return _unique_rounds(Tables(spark, base)).select("round_uuid", attempts_to_win().alias("attempts_to_win"))


def round_items_cleared_job(spark: SparkSession, base: str) -> DataFrame:
    from levelscope.functions.columns import items_cleared

    return _unique_rounds(Tables(spark, base)).select("round_uuid", items_cleared().alias("items_cleared"))


def round_telemetry_job(spark: SparkSession, base: str) -> DataFrame:
    measured = gameplay.round_measures(_unique_rounds(Tables(spark, base)))
    return measured.select("round_uuid", "moves_remaining", "moves_used", "reshuffle", "mean_fps",
                           "round_duration_min")


class _Day:
    """The inputs and frames of one gameplay date, built lazily."""

    def __init__(self, spark: SparkSession, base: str, day: dt.date | None):
        self.t = Tables(spark, base)
        self.day = _given_date(day, self.t)
        self.apps = items.game_scope(self.t.games)
        self.catalog = items.catalog_from_resources(self.t.resources)

    def frames(self) -> dict[str, DataFrame]:
        return gameplay.gameplay_frames(self.t.rounds, self.t.game_activity, self.apps, self.t.levels,
                                        self.catalog, self.day)


def round_facts_job(spark: SparkSession, base: str, day: dt.date | None = None, table: str | None = None,
                    path: str | None = None) -> DataFrame:
    """Stores the day's round facts as the gameplay job's intermediate table and registers it."""
    d = _Day(spark, base, day)
    facts = gameplay.round_facts(d.t.rounds, d.apps, d.t.levels, d.day).select(*gameplay.FACT_COLUMNS)
    return sinks.materialize(spark, facts, *_place(spark, "round_facts", table, path))


def previous_round_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    d = _Day(spark, base, day)
    return d.frames()["facts"].select("round_uuid", "previous_round_start_dttm", "previous_round_end_dttm")


def previous_round_as_written_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    d = _Day(spark, base, day)
    return d.frames()["facts"].select(
        "round_uuid", F.col("next_round_start_dttm").alias("previous_round_start_dttm"),
        F.col("next_round_end_dttm").alias("previous_round_end_dttm"),
    )


def daily_sessions_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    d = _Day(spark, base, day)
    return gameplay.daily_sessions(d.t.game_activity, d.apps, d.day).drop("application_cd")


def rounds_in_sessions_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    d = _Day(spark, base, day)
    return d.frames()["attached"].select("round_uuid", "session_start_dttm", "session_end_dttm")


def round_moment_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    d = _Day(spark, base, day)
    f = d.frames()
    return gameplay.round_moment(f["attached"], f["usage"]).select("round_uuid", "moment")


def level_metrics_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    d = _Day(spark, base, day)
    f = d.frames()
    return gameplay.level_metrics(gameplay.round_moment(f["attached"], f["usage"]))


def daily_level_players_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    d = _Day(spark, base, day)
    return gameplay.daily_level_players(gameplay.day_rounds(d.t.rounds, d.apps, d.t.levels, d.day))


def daily_level_players_approx_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    d = _Day(spark, base, day)
    return gameplay.daily_level_players_approx(gameplay.day_rounds(d.t.rounds, d.apps, d.t.levels, d.day))


def gameplay_level_report_job(spark: SparkSession, base: str, day: dt.date | None = None,
                              table: str | None = None, path: str | None = None) -> DataFrame:
    """Runs the daily gameplay job: stores round facts, replaces the day in the report table."""
    d = _Day(spark, base, day)
    return gameplay.run_gameplay_report(
        spark, d.t.rounds, d.t.game_activity, d.apps, d.t.levels, d.catalog, d.day,
        *_place(spark, "gameplay_report", table, path),
        *_place(spark, "round_facts", None, None),
    )


def gameplay_level_report_as_written_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    d = _Day(spark, base, day)
    return gameplay.gameplay_report(d.t.rounds, d.t.game_activity, d.apps, d.t.levels, d.catalog, d.day,
                                    as_written=True)


def gameplay_backfill_job(spark: SparkSession, base: str, first: dt.date | None = None,
                          last: dt.date | None = None, table: str | None = None,
                          path: str | None = None) -> DataFrame:
    """Builds the report table for ``first .. last`` (default: every round date up to D)."""
    t = Tables(spark, base)
    hi = _given_date(last, t)
    lo = first or oldest_round_date(t) or hi
    return gameplay.run_gameplay_backfill(
        spark, t.rounds, t.game_activity, items.game_scope(t.games), t.levels,
        items.catalog_from_resources(t.resources), lo, hi,
        *_place(spark, "gameplay_backfill", table, path),
    )


def attributed_item_uses_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    """Item uses inside a round's level or just before it, one row per round and use."""
    d = _Day(spark, base, day)
    f = d.frames()
    return gameplay.attributed_uses(f["attached"], f["usage"])


def item_use_by_level_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    d = _Day(spark, base, day)
    f = d.frames()
    return gameplay.item_use_by_level(gameplay.attributed_uses(f["attached"], f["usage"]))


def session_summary_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    d = _Day(spark, base, day)
    sessions = gameplay.daily_sessions(d.t.game_activity, d.apps, d.day)
    rounds = gameplay.day_rounds(d.t.rounds, d.apps, d.t.levels, d.day)
    usage = items.item_usage(items.consumed_resources(d.t.game_activity, d.apps, d.day), d.catalog)
    return gameplay.session_summary(sessions, rounds, usage)


def level_win_rate_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    d = _Day(spark, base, day)
    return gameplay.level_win_rate(gameplay.day_rounds(d.t.rounds, d.apps, d.t.levels, d.day))


# --------------------------------------------------------------- activity


def dau_by_app_job(spark: SparkSession, base: str) -> DataFrame:
    return activity.dau_by_app(Tables(spark, base).rounds)


def dau_by_app_approx_job(spark: SparkSession, base: str) -> DataFrame:
    return activity.dau_by_app_approx(Tables(spark, base).rounds)


def top_accounts_by_rounds_job(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return activity.top_accounts_by_rounds(Tables(spark, base).rounds, k)


def late_rounds_by_date_job(spark: SparkSession, base: str) -> DataFrame:
    return activity.late_rounds_by_date(Tables(spark, base).rounds)


def round_duration_percentiles_approx_job(spark: SparkSession, base: str) -> DataFrame:
    return activity.round_duration_percentiles_approx(Tables(spark, base).rounds)


def dates_needing_rerun_job(spark: SparkSession, base: str, log_path: str | None = None) -> DataFrame:
    """Dates stale since the last recorded run; the first run assumes reports were brought up to date
    at midnight after the newest round date."""
    t = Tables(spark, base)
    first_watermark = dt.datetime.combine(default_process_date(t) + dt.timedelta(days=2), dt.time())
    return activity.run_dates_needing_rerun(
        spark, t.rounds, t.game_activity, log_path or _rerun_log(spark), first_watermark
    )


def _rerun_log(spark: SparkSession) -> str:
    return sinks.table_location(spark, "rerun_watermark")


def record_rerun(spark: SparkSession, log_path: str | None = None) -> None:
    """To be called once the listed dates' reports are rebuilt: the next listing then starts after them."""
    activity.record_rerun(spark, log_path or _rerun_log(spark))


# -------------------------------------------------------------- streaming


def balance_report_streaming_job(spark: SparkSession, base: str, today: dt.date | None = None,
                                 sink_path: str | None = None, checkpoint_path: str | None = None) -> DataFrame:
    """Streams the account snapshots through the balance report into a date-partitioned table."""
    from levelscope.plans.balances import REPORT_COLUMNS
    from levelscope.streaming.balances import run_balance_stream
    from levelscope.streaming.sources import stream_table

    t = Tables(spark, base)
    sink = sink_path or work_path(spark, "balance_stream")
    run_balance_stream(spark, stream_table(spark, base, "account_activity"), t.blacklist,
                       today or default_today(t), sink, checkpoint_path or f"{sink}_checkpoint")
    return spark.read.parquet(sink).select(*REPORT_COLUMNS)


def churn_d7_streaming_job(spark: SparkSession, base: str, day: dt.date | None = None,
                           table: str | None = None, checkpoint_path: str | None = None) -> DataFrame:
    """Streams rounds into the day-7 churn report and publishes it as the churn table."""
    from levelscope.streaming.churn import run_churn_stream
    from levelscope.streaming.sources import stream_table

    t = Tables(spark, base)
    path, name = _stream_place(spark, "churn_d7_stream", table, checkpoint_path)
    run_churn_stream(spark, stream_table(spark, base, "rounds"), t.levels, _given_date(day, t), name,
                     path, checkpoint_path or f"{path}_checkpoint")
    return spark.read.parquet(path).select(*churn.REPORT_COLUMNS)


def gameplay_level_streaming_job(spark: SparkSession, base: str, table: str | None = None,
                                 checkpoint_path: str | None = None) -> DataFrame:
    """Streams rounds and sessions into the gameplay report, revising every touched date."""
    from levelscope.streaming.gameplay import run_gameplay_stream
    from levelscope.streaming.sources import stream_table

    t = Tables(spark, base)
    path, name = _stream_place(spark, "gameplay_stream", table, checkpoint_path)
    run_gameplay_stream(
        spark, stream_table(spark, base, "rounds"), stream_table(spark, base, "game_activity"),
        items.game_scope(t.games), t.levels, items.catalog_from_resources(t.resources), name, path,
        f"{path}_landing", checkpoint_path or f"{path}_checkpoint",
    )
    return spark.read.parquet(path).select(*gameplay.REPORT_COLUMNS)


def _stream_place(spark: SparkSession, prefix: str, table: str | None, checkpoint_path: str | None) -> tuple[str, str]:
    """A restarted stream finds what it stored: the table lies next to the given checkpoint."""
    return _place(spark, prefix, table, f"{checkpoint_path.rstrip('/')}_table" if checkpoint_path else None)


# ----------------------------------------------------------------- models


def level_difficulty_estimates_job(spark: SparkSession, base: str) -> DataFrame:
    from levelscope.plans.models import level_difficulty_estimates

    return level_difficulty_estimates(spark, Tables(spark, base).rounds)


def churn_propensity_model_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    """Trains the churn model on the labelled history and scores the processing date's players."""
    from levelscope.plans.models import churn_propensity

    t = Tables(spark, base)
    newest = newest_round_date(t)
    return churn_propensity(t.rounds, _given_date(day, t), newest)


# ------------------------------------------------------------ progression


def retention_by_cohort_job(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    """Cohort retention up to ``as_of`` (default: the day before the newest round date)."""
    t = Tables(spark, base)
    return progression.retention_by_cohort(t.rounds, _given_date(as_of, t))


def level_funnel_job(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    """Level funnel up to ``as_of`` (default: the day before the newest round date)."""
    t = Tables(spark, base)
    return progression.level_funnel(t.rounds, t.levels, _given_date(as_of, t))


def payer_conversion_job(spark: SparkSession, base: str) -> DataFrame:
    """First payments per family, date and progression band over all snapshots."""
    return progression.payer_conversion(Tables(spark, base).account_activity)


def player_base_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """How each app's player base grows or shrinks from day to day."""
    return progression.player_base_daily(Tables(spark, base).rounds)


def level_changes_by_version_job(spark: SparkSession, base: str) -> DataFrame:
    """Levels that an app update made easier or harder."""
    return progression.level_changes_by_version(Tables(spark, base).rounds)


def revenue_by_cohort_job(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime value of each first-day cohort after 7, 30 and 90 days."""
    t = Tables(spark, base)
    return progression.revenue_by_cohort(t.account_activity, default_today(t))


# ---------------------------------------------------------------- players


def player_profile_job(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    """Every account's activity, progress, item use and revenue up to ``day``."""
    t = Tables(spark, base)
    return players.player_profile(t.rounds, t.game_activity, t.account_activity, items.game_scope(t.games),
                                  items.catalog_from_resources(t.resources), _given_date(day, t))


def player_segments_job(spark: SparkSession, base: str, day: dt.date | None = None, k: int = 6) -> DataFrame:
    """The players of the profile in ``k`` groups that play, spend and use items alike."""
    return players.player_segments(player_profile_job(spark, base, day), k)


def balance_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    """Balance changes that the logged item actions do and do not explain."""
    t = Tables(spark, base)
    return players.balance_reconciliation(t.account_activity, t.game_activity)


# ------------------------------------------------- choices and missing input


def _all_rounds(spark: SparkSession, t: Tables, *columns: str) -> dict[str, DataFrame]:
    """The gameplay report's intermediate frames for every date; the rounds, which all others read, are stored."""
    apps, oldest = items.game_scope(t.games), oldest_round_date(t) or process_date()
    newest = newest_round_date(t) or oldest
    facts = gameplay.store_rounds(
        spark, t.rounds, t.game_activity, apps, t.levels, work_path(spark, "round-facts"), oldest, newest, columns)
    return gameplay.gameplay_frames(t.rounds, t.game_activity, apps, t.levels,
                                    items.catalog_from_resources(t.resources), oldest, newest, facts)


def report_input_gaps_job(spark: SparkSession, base: str, prefix: str = "missing") -> DataFrame:
    """Rounds and items that the gameplay report drops or mislabels, per day and app.

    What the lookups lack is stored as tables ``<prefix>_levels`` and
    ``<prefix>_items``, to complete the lookups from.
    """
    t = Tables(spark, base)
    apps = items.game_scope(t.games)
    rounds = gaps.round_gaps(t.rounds, t.game_activity, apps, t.levels)
    used = gaps.item_gaps(t.game_activity, apps, items.catalog_from_resources(t.resources))
    rounds = sinks.materialize(spark, rounds, work_path(spark, "round-gaps"))
    used = sinks.materialize(spark, used, work_path(spark, "item-gaps"))
    for kind, rows in (("levels", gaps.missing_levels(rounds)), ("items", gaps.missing_items(used))):
        path, name = _place(spark, "", f"{prefix}_{kind}", None)
        sinks.overwrite_table(spark, rows, path, name)
    return gaps.report_input_gaps(rounds, used)


def event_item_use_job(spark: SparkSession, base: str) -> DataFrame:
    """Items used by players who took part in an event and by those who did not."""
    t = Tables(spark, base)
    return choices.event_item_use(t.rounds, items.game_scope(t.games), t.levels, _all_item_usage(t))


def after_loss_choices_job(spark: SparkSession, base: str) -> DataFrame:
    """What players do after losing a level: retry, with or without an item, play another, or stop."""
    frames = _all_rounds(spark, Tables(spark, base), "round_uuid", "session_uuid")
    return choices.after_loss_choices(frames["facts"], frames["attached"], frames["usage"])


def item_win_effect_job(spark: SparkSession, base: str) -> DataFrame:
    """Win rates of rounds played with an item against those without one on the same levels."""
    frames = _all_rounds(spark, Tables(spark, base))
    return choices.item_win_effect(frames["attached"], frames["usage"])


def concurrent_players_job(spark: SparkSession, base: str) -> DataFrame:
    """The most players online at once per app and day, and when."""
    return activity.concurrent_players(Tables(spark, base).game_activity)


def revenue_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue per game family and country."""
    return progression.revenue_daily(Tables(spark, base).account_activity)
