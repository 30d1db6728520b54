"""Profiles, segments and balance reconciliation on made-up accounts, worked by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import numpy as np
from builders import round_row, rounds_df, session_row, sessions_df, use_action

from levelscope.plans import players
from levelscope.sources.schemas import ACCOUNT_ACTIVITY

DAY = dt.date(2024, 3, 10)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def at(n: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime.combine(day(n), dt.time(hour, minute))


def snapshot(spark, rows):
    """Rows of ``(date, account, family, level, revenue, balances)``; a balance is ``(item, quantity, time text)``."""
    def full(date, account, family, level, revenue, balances):
        known = {"activity_dt": date, "account_id": account, "application_family_name": family, "max_level_cd": level,
                 "lifetime_gross_revenue": revenue, "balance_lst": balances and [
                     {"group": {"name": n, "type": None, "usage": None}, "balance": q, "dateTime": t} for n, q, t in balances]}
        return tuple(known.get(f.name) for f in ACCOUNT_ACTIVITY.fields)
    return spark.createDataFrame([full(*row) for row in rows], ACCOUNT_ACTIVITY)


def test_profile_joins_three_histories(spark):
    first = round_row(1, day(-5), app=7, result="WIN", round_uuid="a")
    rounds = rounds_df(spark, [first, first, round_row(1, day(-4), app=3, result="lose"), round_row(1, day(-4), app=3),
                               round_row(1, day(-3), app=7), round_row(1, day(1)), round_row(2, DAY, minutes=3)])
    uses = [use_action(at(-2, 9)), use_action(at(-2, 9), " bomb "), use_action(at(-2, 9), "COINS"), use_action(at(-2, 9), "unknown")]
    session = session_row(1, day(-2), "s1", at(-2, 8), at(-2, 10), app=3, actions=uses)
    activity = sessions_df(spark, [session, session, session_row(3, day(-7), "s2", at(-7, 8), None, app=9, actions=uses),
                                   session_row(1, day(2), "s3", at(2, 8), None, app=3, actions=uses)])
    snapshots = snapshot(spark, [
        (day(-5), 1, "Game 1", 4, Decimal("2.5"), None), (day(-4), 1, "GAME 1", 9, None, None),
        (day(-4), 1, "Mahjong", 2, Decimal(3), None), (day(-9), 4, "Mahjong", None, None, []), (day(1), 1, "Mahjong", 50, Decimal(99), None)])
    apps = spark.createDataFrame([(3,), (7,)], "application_cd int")
    catalog = spark.createDataFrame([(3, "BOMB", "x"), (3, "COINS", "x"), (9, "BOMB", "x")],
                                    "application_cd int, resource_cd string, resource_group_type_cd string")
    got = {r.account_id: tuple(r)[1:] for r in players.player_profile(rounds, activity, snapshots, apps, catalog, DAY).collect()}
    assert got == {
        # Two apps with two rounds each: the smaller code is the main one.
        1: (day(-5), day(-2), 4, 2, 4, 3, 8.0, 3, 1, 2, 9, Decimal("5.5000")),
        2: (DAY, DAY, 1, 0, 1, 1, 3.0, 1111, 0, 0, None, None),
        3: (day(-7), day(-7), 1, 7, 0, 0, 0.0, None, 1, 0, None, None),
        4: (day(-9), day(-9), 1, 9, 0, 0, 0.0, None, 0, 0, None, None),
    }


def profiles(spark, rows):
    filled = [(i, DAY, DAY + dt.timedelta(days=span - 1), active, rounds, wins, used, revenue)
              for i, (span, active, rounds, wins, used, revenue) in enumerate(rows)]
    return spark.createDataFrame(filled, """account_id long, first_active_dt date, last_active_dt date, active_days long,
        rounds long, wins long, items_used long, lifetime_revenue decimal(28,4)""")


def test_segments_are_close_to_the_best_grouping(spark):
    rng = np.random.default_rng(4)
    rows = [(10, int(rng.integers(1, 11)), int(rng.integers(1, 90)), 1, int(rng.integers(0, 9)), Decimal(int(rng.integers(0, 50))))
            for _ in range(9)]
    got = players.player_segments(profiles(spark, rows), k=3).toPandas().sort_values("account_id")
    x = got[players.FEATURES].to_numpy()
    np.testing.assert_allclose(x.mean(axis=0), 0, atol=1e-12)

    def cost(labels):
        return sum(((x[labels == i] - x[labels == i].mean(axis=0)) ** 2).sum() for i in set(labels))

    best = min(cost(np.array(labels)) for labels in itertools.product(range(3), repeat=9) if len(set(labels)) == 3)
    assert cost(got.segment.to_numpy()) <= 1.1 * best
    assert got.segment.value_counts().sort_index().is_monotonic_decreasing and set(got.segment) == {1, 2, 3}


def test_few_kinds_of_players_are_a_segment_each(spark):
    rows = [(1, 1, 5, 1, 0, None)] * 3 + [(1, 1, 5, 5, 0, Decimal(-4))] * 2 + [(1, 1, 0, 0, 0, None)]
    got = players.player_segments(profiles(spark, rows), k=4).collect()
    assert sorted((r.account_id, r.segment) for r in got) == [(0, 1), (1, 1), (2, 1), (3, 2), (4, 2)]
    assert players.player_segments(profiles(spark, []), k=4).count() == 0


def test_balances_reconcile_with_the_actions_between_them(spark):
    def text(n, hour):
        return at(n, hour).strftime("%Y-%m-%d %H:%M:%S")

    snapshots = snapshot(spark, [
        (day(0), 1, "Game 1", 1, None, [(" Color Bomb", 10, text(0, 9)), ("color bomb", 8, text(0, 9)), ("Color Bomb", 12, text(0, 12)),
                                        ("never traded", 1, text(0, 9)), ("Color Bomb", 99, "2024-03-10"), ("Color Bomb", None, text(0, 13))]),
        (day(0), 1, "never traded", 1, None, [("Color Bomb", 1, text(0, 9)), ("Color Bomb", 2, text(1, 9))]),
        (day(3), 1, "GAME 1", 1, None, [("COLOR BOMB", 5, text(3, 9))]),
        (day(3), 2, "GAME 1", 1, None, [("COLOR BOMB", 5, text(3, 9)), ("COLOR BOMB", 6, text(4, 9))]),
    ])

    def line(n, hour, credits, debits, item="color_bomb"):
        return {"action": "any", "dateTime": at(n, hour), "actions": [
            {"resourceId": item, "credits": credits, "debits": debits, "group": None}]}

    session = session_row(1, day(0), "s1", at(0, 8), None, actions=[
        line(0, 9, 50, 0),  # at the first reading, so part of it
        line(0, 10, 3, None), line(0, 12, None, 1), line(0, 14, 0, 2), {"action": "any", "dateTime": None, "actions": None}])
    activity = sessions_df(spark, [session, session, session_row(1, day(1), "s2", at(1, 8), None, actions=[line(1, 9, 0, 4)]),
                                   session_row(1, day(4), "s3", at(4, 8), None, actions=[line(4, 9, 7, 0)])])
    got = sorted(tuple(r) for r in players.balance_reconciliation(snapshots, activity).collect())
    assert got == [
        (1, "GAME 1", "COLOR_BOMB", at(0, 12), at(0, 9), 2, 2, 0),
        (1, "GAME 1", "COLOR_BOMB", at(3, 9), at(0, 12), -7, -6, -1),
        (2, "GAME 1", "COLOR_BOMB", at(4, 9), at(3, 9), 1, 0, 1),
    ]
