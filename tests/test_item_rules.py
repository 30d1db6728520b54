"""Item groups, consumed items and the moment of item use, with expected values worked out by hand.

All players, sessions and items are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from builders import levels_df, round_row, rounds_df, session_row, sessions_df, use_action
from levelscope.operators import items
from levelscope.plans import gameplay
from levelscope.sources.schemas import GAMES, RESOURCES

DAY = dt.date(2024, 1, 10)


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 10, 12) + dt.timedelta(minutes=minute)


def catalog(spark, *rows):
    return items.catalog_from_resources(spark.createDataFrame(list(rows), RESOURCES))


@pytest.fixture(scope="module")
def apps(spark):
    return items.game_scope(spark.createDataFrame([(1111, "Game 1"), (9999, "Other")], GAMES))


def test_item_groups(spark):
    cases = {
        (1111, "plus_5_moves", "booster"): "EXTRA MOVES",
        (5555, "plus_5_moves", "booster"): "BOOSTER",
        (1111, "  hammer ", " tool "): "TOOL",
        (1111, "keep_playing", None): "EXTRA_MOVE",
        (1111, "extra_bubbles", None): "EXTRA_MOVE",
        (1111, "extra_move", None): "EXTRA_MOVE",
        (1111, "lives_and_moves", None): "EXTRA_MOVE",
        (1111, "full_life", None): "LIVE",
        (1111, "heart_lives", None): "LIVE",
        (1111, "heart", None): "OTHERS",
        (1111, None, None): "OTHERS",
        (1111, "rocket", None): "POWER_UP",
    }
    found = {(r[0], r[1]): r[2] for r in catalog(spark, *cases).collect()}
    assert found == {(app, code and code.strip().upper()): group for (app, code, _), group in cases.items()}


def test_a_declared_group_wins_over_an_inferred_one(spark):
    found = catalog(spark, (1111, "rocket", None), (1111, "ROCKET", "tool"), (1111, "rocket", "booster")).collect()
    assert [tuple(r) for r in found] == [(1111, "ROCKET", "BOOSTER")]


def test_consumed_items(spark, apps):
    def action(name, *lines):
        return {"action": name, "dateTime": at(1), "actions": [
            {"resourceId": item, "credits": credits, "debits": debits, "group": {"usage": usage}}
            for item, credits, debits, usage in lines]}

    cases = [
        (action("Use", ("hammer", 0, 3, "STORED")), ["HAMMER"]),
        (action("BuyWithGameCurrency", ("coins", 0, 90, "STORED"), ("rocket", 1, 0, "IMMEDIATE"),
                ("hammer", 1, 0, "STORED")), ["HAMMER", "ROCKET"]),
        (action("BuyWithGameCurrency", ("coins", 0, 90, "STORED"), ("hammer", 1, 0, "STORED")), []),
        (action("Use", ("hammer", None, 1, "STORED")), []),
        (action("Use", ("unlisted", 0, 1, "STORED")), []),
        (action("Earn", ("hammer", 1, 0, "IMMEDIATE")), []),
        ({"action": "Use", "dateTime": at(1), "actions": None}, []),
    ]
    rows = [session_row(i, DAY, f"s{i}", at(0), at(70), actions=[a]) for i, (a, _) in enumerate(cases)]
    activity = sessions_df(spark, rows + rows[:1] + [session_row(99, DAY, "s99", at(0), at(70))])
    known = catalog(spark, (1111, "hammer", "tool"), (1111, "rocket", None), (1111, "coins", "currency"))
    usage = items.item_usage(items.consumed_resources(activity, apps, DAY), known).collect()
    for i, (_, expected) in enumerate(cases):
        assert sorted(r.debited_resource_col for r in usage if r.account_id == i) == expected, i
    assert len(usage) == 3


def test_item_flow_counts_every_action_of_a_session_once(spark):
    lines = [{"resourceId": " coins", "credits": 5, "debits": 0, "group": None},
             {"resourceId": None, "credits": 7, "debits": 0, "group": None}]
    actions = [{"action": "Earn", "dateTime": at(1), "actions": lines}, {"action": "earn", "dateTime": at(2), "actions": lines},
               {"action": "Earn", "dateTime": at(3), "actions": None}]
    session = session_row(1, DAY, "s1", at(0), at(70), actions=actions)
    activity = sessions_df(spark, [session, session, session_row(2, DAY, "s2", at(0), at(70))])
    assert [tuple(r) for r in items.item_flow_daily(activity).collect()] == [(DAY, 1111, "COINS", "EARN", 10, 0, 2, 1)]


def test_moment_of_item_use(spark, apps):
    """A session of 70 minutes with rounds at 10 to 20, at 30 without an end, and at 50 to 60."""
    cases = {
        (): [3, 3, 3],
        (5,): [2, 3, 3],
        (10,): [2, 3, 3],
        (15,): [1, 3, 3],
        (5, 15): [1, 3, 3],
        (20,): [3, 3, 3],
        (25,): [3, 2, 3],
        (35,): [3, 3, 2],
        (55,): [3, 3, 1],
        (65,): [3, 3, 3],
    }
    rounds, sessions = [], []
    for i, uses in enumerate(cases):
        key = f"s{i}"
        rounds += [round_row(i, DAY, 12, start, session=key, minutes=10, round_uuid=f"{key} {start}")
                   for start in (10, 30, 50)]
        rounds[-2]["round_end_dttm"] = None
        sessions.append(session_row(i, DAY, key, at(0), at(70), actions=[use_action(at(m)) for m in uses]))
    activity = sessions_df(spark, sessions)
    facts = gameplay.round_facts(rounds_df(spark, rounds), apps, levels_df(spark), DAY)
    attached = gameplay.rounds_in_sessions(facts, gameplay.daily_sessions(activity, apps, DAY))
    usage = items.item_usage(items.consumed_resources(activity, apps, DAY), catalog(spark, (1111, "bomb", None)))
    found = {r.round_uuid: r.moment for r in gameplay.round_moment(attached, usage).collect()}
    assert {uses: [found[f"s{i} {start}"] for start in (10, 30, 50)] for i, uses in enumerate(cases)} == cases
