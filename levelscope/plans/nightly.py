"""The nightly run: one pass that brings three stored reports up to date.

A run rebuilds the gameplay report of its date and of every earlier date that
received rows since the last run, replaces the churn report, and renews the trailing
dates of the balance table. Each finished step is noted in a run log next to the
tables. A run that was stopped continues behind its last finished step; the time up
to which arrivals are covered moves on only when all three tables are written, so
a date is never left out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope import config
from levelscope.plans import activity, balances, churn, gameplay
from levelscope.sources import sinks

#: Dates of the gameplay report that are computed in one job.
CHUNK_DAYS = 31


@dataclass(frozen=True)
class Inputs:
    """The tables that the three reports read; ``apps`` and ``catalog`` are derived lookups."""

    rounds: DataFrame
    activity: DataFrame
    apps: DataFrame
    levels: DataFrame
    catalog: DataFrame
    account_activity: DataFrame
    blacklist: DataFrame


class RunLog:
    """Finished steps of nightly runs, appended one by one."""

    SCHEMA = "attempt int, run string, step string, arrived timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except Exception as err:  # no run has been logged yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], self.SCHEMA)
            raise

    def covered(self) -> dt.datetime | None:
        """The newest arrival that a complete run has seen."""
        done = self._rows().where("step = 'complete'")
        newest = done.orderBy(F.desc("attempt")).first()
        return newest and newest.arrived

    def attempt(self, run: str, arrived: dt.datetime | None) -> tuple[int, dt.datetime | None, set[str]]:
        """The attempt to work on, the arrivals it covers and its finished steps.

        Only the newest attempt can go on, since a later run has changed the tables.
        """
        rows = self._rows()
        newest = rows.agg(F.max("attempt")).first()[0] or 0
        steps = rows.where(F.col("attempt") == newest).collect()
        if steps and all(row.run == run and row.step != "complete" for row in steps):
            return newest, steps[0].arrived, {row.step for row in steps}
        self.note(newest + 1, run, "start", arrived)
        return newest + 1, arrived, set()

    def note(self, attempt: int, run: str, step: str, arrived: dt.datetime | None) -> None:
        row = self.spark.createDataFrame([(attempt, run, step, arrived)], self.SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)


def runs_of_days(dates: Sequence[dt.date], longest: int = CHUNK_DAYS) -> Iterator[list[dt.date]]:
    """Consecutive dates together, at most ``longest`` at a time."""
    run: list[dt.date] = []
    for day in sorted(set(dates)):
        if run and (len(run) == longest or day - run[-1] != dt.timedelta(days=1)):
            yield run
            run = []
        run.append(day)
    if run:
        yield run


def _gameplay_dates(t: Inputs, day: dt.date, since: dt.datetime | None, until: dt.datetime | None) -> list[dt.date]:
    """The run's date and the earlier ones with rows that arrived after ``since``; there is one row per date."""
    if until is None:
        return [day]
    arrived = F.col("received_dttm") <= F.lit(until).cast("timestamp_ntz")
    stale = activity.dates_needing_rerun(t.rounds.where(arrived), t.activity.where(arrived), since or dt.datetime.min)
    rows = stale.where(F.col("report_dt") <= F.lit(day)).select("report_dt").collect()
    return sorted({day, *(row.report_dt for row in rows)})


def run_nightly(spark: SparkSession, t: Inputs, day: dt.date, since: dt.datetime | None, places: dict[str, tuple[str, str]],
                log: RunLog, after_step: Callable[[str], None] = lambda step: None) -> DataFrame:
    """Brings the tables at ``places`` (path and name of gameplay, churn and balance) up to date for ``day``.

    ``since`` is the time up to which arrivals are in the tables already, None if
    none are. ``after_step`` is called after each finished step. Returns
    ``report, report_dt, rows`` of all rebuilt dates.
    """
    run = f"{day} since {since}"
    attempt, arrived, done = log.attempt(run, activity.newest_arrival(t.rounds, t.activity))
    dates = _gameplay_dates(t, day, since, arrived)
    gameplay_path, gameplay_table = places["gameplay"]

    def build_gameplay(days: list[dt.date]) -> None:
        lo, hi = days[0], days[-1]
        facts = gameplay.store_rounds(
            spark, t.rounds, t.activity, t.apps, t.levels, f"{gameplay_path}_round_facts", lo, hi)
        report = gameplay.gameplay_report(t.rounds, t.activity, t.apps, t.levels, t.catalog, lo, hi, facts=facts)
        sinks.replace_dates(spark, report, gameplay_table, gameplay_path, "round_start_dt", days)

    steps: list[tuple[str, Callable[[], object]]] = [
        (f"gameplay {days[0]} to {days[-1]}", lambda days=days: build_gameplay(days)) for days in runs_of_days(dates)]
    steps.append(("churn", lambda: churn.run_churn_report(spark, t.rounds, t.levels, day, *places["churn"])))
    today = day + dt.timedelta(days=1)
    steps.append(("balance", lambda: balances.run_balance_daily_table(
        spark, t.account_activity, t.blacklist, today, _newest(t.account_activity) or today, *places["balance"])))
    for step, build in steps:
        if step not in done:
            build()
            log.note(attempt, run, step, arrived)
            after_step(step)
    log.note(attempt, run, "complete", arrived)
    return _stored_rows(spark, day, dates, places)


def _newest(snapshots: DataFrame) -> dt.date | None:
    return snapshots.agg(F.max("activity_dt")).first()[0]


def _stored_rows(spark: SparkSession, day: dt.date, dates: list[dt.date], places: dict[str, tuple[str, str]]) -> DataFrame:
    """What the tables now hold for the rebuilt dates."""
    expected = spark.createDataFrame([("gameplay", d) for d in dates] + [("churn", day)], "report string, report_dt date")
    stored = {name: spark.table(table) for name, (_, table) in places.items()}
    first = day - dt.timedelta(days=config.BALANCE_LOOKBACK_DAYS - 1)
    counts = [
        frame.groupBy(F.lit(name).alias("report"), date.alias("report_dt")).agg(F.count("*").alias("rows"))
        for name, frame, date in (
            ("gameplay", stored["gameplay"], F.col("round_start_dt")), ("churn", stored["churn"], F.lit(day)))
    ]
    rebuilt = expected.join(counts[0].union(counts[1]), ["report", "report_dt"], "left").select(
        "report", "report_dt", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    balance = stored["balance"].where(F.col("activity_dt") >= F.lit(first)).groupBy("activity_dt").agg(F.count("*").alias("rows"))
    return rebuilt.union(balance.select(F.lit("balance"), "activity_dt", "rows"))
