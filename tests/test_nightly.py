"""The nightly run: the same tables with and without a stop, and only the dates that need it."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from builders import levels_df, round_row, rounds_df, session_row, sessions_df, use_action

from levelscope.plans import nightly
from levelscope.session import work_path
from levelscope.sources import sinks
from levelscope.sources.schemas import ACCOUNT_ACTIVITY, BLACKLIST

DAY = dt.date(2024, 3, 10)
SEEN = dt.datetime(2024, 3, 9, 18)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def inputs(spark, days) -> nightly.Inputs:
    rounds = [round_row(1, day(n), session=f"s{n}") for n in days]
    sessions = [session_row(1, day(n), f"s{n}", r["round_start_dttm"], r["round_end_dttm"],
                            actions=[use_action(r["round_start_dttm"])]) for n, r in zip(days, rounds, strict=True)]
    snapshots = [{"activity_dt": day(n), "account_id": 1, "application_family_name": "Game 1", "balance_lst": [
        {"group": None, "balance": 5, "dateTime": day(n).isoformat()}]} for n in days]
    return nightly.Inputs(
        rounds_df(spark, rounds), sessions_df(spark, sessions), spark.createDataFrame([(1111,)], "application_cd int"),
        levels_df(spark), spark.createDataFrame([(1111, "BOMB", "x")], "application_cd int, resource_cd string, resource_group_type_cd string"),
        spark.createDataFrame([tuple(s.get(f.name) for f in ACCOUNT_ACTIVITY.fields) for s in snapshots], ACCOUNT_ACTIVITY),
        spark.createDataFrame([], BLACKLIST))


def places(spark) -> tuple[dict, nightly.RunLog]:
    mark = uuid.uuid4().hex[:8]
    names = {name: (work_path(spark, name), f"{name}_{mark}") for name in ("gameplay", "churn", "balance")}
    return names, nightly.RunLog(spark, work_path(spark, "run-log"))


def content(spark, names) -> dict:
    return {name: sorted(map(str, spark.table(table).collect())) for name, (_, table) in names.items()}


class Stop(Exception):
    pass


def test_a_stopped_run_goes_on_and_ends_with_the_same_tables(spark):
    t = inputs(spark, [-5, -4, 0])
    whole, log = places(spark)
    rows = sorted(map(tuple, nightly.run_nightly(spark, t, DAY, None, whole, log).collect()))
    assert [r for r in rows if r[0] != "balance"] == [
        ("churn", DAY, len(content(spark, whole)["churn"])), ("gameplay", day(-5), 1), ("gameplay", day(-4), 1), ("gameplay", DAY, 1)]
    assert [r[1:] for r in rows if r[0] == "balance"] == [(day(-5), 1), (day(-4), 1), (DAY, 1)]

    for stop_after in ("gameplay 2024-03-05 to 2024-03-06", "churn"):
        names, log = places(spark)
        steps = []

        def stop(step, wanted=stop_after, steps=steps):
            steps.append(step)
            if step == wanted:
                raise Stop

        with pytest.raises(Stop):
            nightly.run_nightly(spark, t, DAY, None, names, log, stop)
        assert log.covered() is None  # nothing counts as covered before all tables are written
        before = list(steps)
        again = nightly.run_nightly(spark, t, DAY, None, names, log, steps.append)
        assert sorted(map(tuple, again.collect())) == rows and content(spark, names) == content(spark, whole)
        assert len(steps) == len(set(steps)) == 4 and steps[:len(before)] == before
        assert log.covered() is not None


def test_only_dates_with_new_rows_are_rebuilt(spark):
    names, log = places(spark)
    nightly.run_nightly(spark, inputs(spark, [-5, -4, -3]), day(-1), None, names, log)
    kept = content(spark, names)["gameplay"]
    steps = []
    late = inputs(spark, [-5, 0])  # the rows of day -4 and -3 are gone, but no row of theirs is new
    nightly.run_nightly(spark, late, DAY, SEEN, names, log, steps.append)
    assert steps == ["gameplay 2024-03-10 to 2024-03-10", "churn", "balance"]
    assert set(kept) < set(content(spark, names)["gameplay"])


def test_days_are_taken_together_only_without_gaps():
    assert list(nightly.runs_of_days([day(3), day(0), day(1), day(1), day(2)], 3)) == [[day(0), day(1), day(2)], [day(3)]]
    assert list(nightly.runs_of_days([day(0), day(2)])) == [[day(0)], [day(2)]]


def test_a_failed_write_leaves_the_old_table(spark):
    name, path = f"t_{uuid.uuid4().hex[:8]}", work_path(spark, "versions")
    sinks.overwrite_table(spark, spark.range(3), path, name)
    with pytest.raises(Exception, match="stop here"):
        sinks.overwrite_table(spark, spark.range(5).selectExpr("if(id = 4, raise_error('stop here'), id) AS id"), path, name)
    assert spark.table(name).count() == 3
    sinks.overwrite_table(spark, spark.range(4), sinks.table_location(spark, name), name)
    assert spark.table(name).count() == 4
    assert sinks.overwrite_table(spark, spark.range(2).selectExpr("'x' AS other"), path, name).columns == ["other"]
