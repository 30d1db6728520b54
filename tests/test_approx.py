"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from conftest import data_root
from levelscope.plans import activity, balances, jobs
from levelscope.sources.tables import Tables


def within(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_dau_approx(spark):
    t = Tables(spark, str(data_root() / "sf0.01"))
    exact = {(r.round_start_dt, r.application_cd, r.market_cd): (r.players, r.rounds)
             for r in activity.dau_by_app(t.rounds).collect()}
    approx = activity.dau_by_app_approx(t.rounds).collect()
    assert len(approx) == len(exact)
    for r in approx:
        players, rounds = exact[(r.round_start_dt, r.application_cd, r.market_cd)]
        assert r.rounds == rounds and within(r.players_approx, players)


def test_daily_level_players_approx(spark):
    base = str(data_root() / "odd")
    exact = jobs.daily_level_players_job(spark, base).collect()
    approx = jobs.daily_level_players_approx_job(spark, base).collect()
    lookup = {tuple(r[:9]): r.daily_level_players for r in exact}
    assert len(approx) == len(exact)
    assert all(within(r.daily_level_players_approx, lookup[tuple(r[:9])]) for r in approx)


def _check_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    assert positions and min(abs(p - target) for p in positions) <= slack


def test_balance_percentiles(spark):
    t = Tables(spark, str(data_root() / "sf0.01"))
    today = jobs.default_today(t)
    report = balances.balance_report(t.account_activity, t.blacklist, today)
    groups = defaultdict(list)
    for r in report.where(F.col("balance_qty").isNotNull()).collect():
        groups[(r.activity_dt, r.resource_group_name)].append(r.balance_qty)
    for r in balances.balance_percentiles_approx(report).collect():
        values = groups[(r.activity_dt, r.resource_group_name)]
        assert r.entries == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _check_rank(values, q, got)


def test_duration_percentiles(spark):
    t = Tables(spark, str(data_root() / "sf0.01"))
    groups = defaultdict(list)
    rows = t.rounds.dropDuplicates(["round_uuid"]).where(F.col("round_seconds_qty").isNotNull()).collect()
    for r in rows:
        groups[(r.round_start_dt, r.application_cd)].append(r.round_seconds_qty)
    for r in activity.round_duration_percentiles_approx(t.rounds).collect():
        values = groups[(r.round_start_dt, r.application_cd)]
        assert r.rounds == len(values)
        _check_rank(values, 0.5, r.p50_ms)
        _check_rank(values, 0.9, r.p90_ms)
