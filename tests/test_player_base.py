"""Player base, level changes and cohort revenue on made-up rows, by brute force or by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from builders import round_row, rounds_df

from levelscope.plans import progression

DAY = dt.date(2024, 3, 10)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_player_base_counts_each_player_once_a_day(spark):
    rng = random.Random(6)
    active = {(app, account): {rng.randrange(90) for _ in range(rng.randint(1, 6))} for app in (1, 2) for account in range(12)}
    active[3, 1] = {0}  # an app that is left after its first day
    rows = [round_row(account, day(n), app=app) for (app, account), days in active.items() for n in days for _ in range(2)]
    last = max(max(days) for days in active.values())
    expected = {}
    for app in (1, 2, 3):
        people = [days for (a, _), days in active.items() if a == app]
        for d in range(last + 1):
            def count(test, people=people):
                return sum(map(test, people))

            def within(days, lo, hi):
                return any(lo <= x <= hi for x in days)

            counts = (count(lambda p: d in p), count(lambda p: min(p) == d),
                      count(lambda p: d in p and min(p) < d - 7 and not within(p, d - 7, d - 1)),
                      count(lambda p: d - 7 in p and not within(p, d - 6, d)),
                      count(lambda p: within(p, d - 6, d)), count(lambda p: within(p, d - 29, d)))
            if counts[-1]:
                expected[day(d), app] = counts
    got = {(r[0], r[1]): tuple(r)[2:] for r in progression.player_base_daily(rounds_df(spark, rows)).collect()}
    assert got == expected
    assert progression.player_base_daily(rounds_df(spark, [])).count() == 0


def test_versions_are_compared_as_numbers(spark):
    def played(version, wins, losses, name="Level 1"):
        return [round_row(1, DAY, version=version, level=name, location=None, result=result)
                for result in ["WIN"] * wins + ["lose"] * losses]

    rows = played("1.10.3", 3, 1) + played("1.9", 1, 3, "LEVEL 1") + played("2", 1, 0) + played("1..9", 5, 5) + played("1.9\n", 5, 5)
    got = {r.app_version: tuple(r)[4:] for r in progression.level_changes_by_version(rounds_df(spark, rows + rows[:1])).collect()}
    assert got["1.9"] == (4, 1, 0.25, None, None, None)
    # Joint win rate 1/2, so the standard error is sqrt(1/4 * (1/4 + 1/4)).
    assert got["1.10"] == (4, 3, 0.75, "1.9", 0.5, pytest.approx(0.5 / 0.125**0.5))
    assert got["2.0"][:5] == (1, 1, 1.0, "1.10", 0.25) and len(got) == 3


def test_accounts_keep_their_last_known_revenue(spark):
    rows = [(1, day(0), "Game 1", Decimal(1)), (1, day(5), "GAME 1", Decimal(4)), (1, day(5), "GAME 1", Decimal(3)), (1, day(6), "Game 1", None),
            (1, day(20), "Game 1", Decimal(10)), (2, day(0), "Game 1", None), (3, day(40), "Game 1", Decimal(7))]
    snapshots = spark.createDataFrame(rows, "account_id long, activity_dt date, application_family_name string, lifetime_gross_revenue decimal(18,4)")
    got = sorted(tuple(r) for r in progression.revenue_by_cohort(snapshots, day(50)).collect())
    assert got == [("GAME 1", day(0), 2, 2.0, 5.0, None), ("GAME 1", day(40), 1, 7.0, None, None)]
