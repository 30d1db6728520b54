"""Choices after a loss, items and events, missing lookup entries, concurrency and revenue, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from builders import levels_df, round_row, rounds_df, session_row, sessions_df, use_action

from levelscope.operators.items import consumed_resources, item_usage
from levelscope.plans import activity, choices, gameplay, gaps, progression

DAY = dt.date(2024, 3, 10)


def at(hour, minute=0, day=DAY):
    return dt.datetime.combine(day, dt.time(hour, minute))


@pytest.fixture(scope="module")
def lookups(spark):
    apps = spark.createDataFrame([(1111,)], "application_cd int")
    levels = levels_df(spark, [(1111, "Level 1", "World 1", 1), (1111, "Sky Race 4", None, 100_001),
                               (1111, "SKY RACE 12", None, 100_002), (1111, "Level 9", None, None)])
    catalog = spark.createDataFrame([(1111, "BOMB", "BOOSTER")],
                                    "application_cd int, resource_cd string, resource_group_type_cd string")
    return apps, levels, catalog


def used(spark, lookups, sessions):
    return item_usage(consumed_resources(sessions, lookups[0]), lookups[2])


def test_gaps_count_what_the_lookups_lack(spark, lookups):
    rounds = [round_row(1, DAY), round_row(1, DAY, session=None), round_row(1, DAY, level="Level 7", session="gone"),
              round_row(1, DAY, level="LEVEL 7"), round_row(1, DAY, level=None), round_row(1, DAY, level="level 9", location=None),
              round_row(1, DAY, app=5)]
    rounds[0]["round_end_dttm"] = None
    items = ["bomb ", " Coins", None, "promo", "PROMO"]
    sessions = sessions_df(spark, [
        session_row(1, DAY, "s1", at(11), at(13), actions=[use_action(at(12), item) for item in items]),
        session_row(2, DAY + dt.timedelta(1), "s2", at(11), at(13), actions=[use_action(at(12))])])
    apps, levels, catalog = lookups
    by_level = gaps.round_gaps(rounds_df(spark, rounds + rounds[:2]), sessions, apps, levels)
    by_item = gaps.item_gaps(sessions, apps, catalog)
    found = sorted(tuple(r) for r in gaps.report_input_gaps(by_level, by_item).collect())
    assert found == [(DAY, 1111, 6, 2, 3, 1, 4, 3), (DAY + dt.timedelta(1), 1111, 0, 0, 0, 0, 1, 0)]
    missing = {(r.level_name, r.level_location): r.rounds for r in gaps.missing_levels(by_level).collect()}
    assert missing == {("LEVEL 7", "WORLD 1"): 2, (None, "WORLD 1"): 1}
    assert {r.code: r.uses for r in gaps.missing_items(by_item).collect()} == {None: 1, "PROMO": 2}


def test_events_are_compared_with_everyone_else(spark, lookups):
    rounds = [round_row(1, DAY, level="sky race 4", location=None), round_row(1, DAY, level="Sky Race 12", location=None),
              round_row(1, DAY), round_row(2, DAY), round_row(3, DAY)]
    sessions = sessions_df(spark, [session_row(who, DAY, f"s{who}", at(11), at(13), actions=[use_action(at(12))] * n)
                                   for who, n in ((1, 2), (2, 3), (4, 9))])
    got = choices.event_item_use(rounds_df(spark, rounds + rounds[:1]), *lookups[:2], used(spark, lookups, sessions))
    assert [tuple(r) for r in got.collect()] == [(DAY, 1111, "SKY RACE", 2, 1, 2, 2, 3, 2.0, 1.5)]
    alone = choices.event_item_use(rounds_df(spark, rounds[:1]), *lookups[:2], used(spark, lookups, sessions))
    assert tuple(alone.first())[6:] == (0, 0, 2.0, None)


def test_what_follows_a_loss_and_whether_items_help(spark, lookups):
    plan = [("LOSE", "Level 1"), ("lose", "LEVEL 1"), ("win", "Level 1"), ("lose", "Level 1"), ("lose", "Level 2"),
            ("lose", None), ("lose", "Level 1")]
    rounds = [round_row(1, DAY, 12, 10 * i, result=result, level=level) if i < 6 else
              round_row(1, DAY, 13, 0, result=result, level=level) for i, (result, level) in enumerate(plan)]
    rounds.append(round_row(1, DAY, 14, session="s2"))
    # In the second round and just before the fifth, which is the only one on its level.
    sessions = sessions_df(spark, [session_row(1, DAY, "s1", at(11), at(13, 30), actions=[use_action(at(12, 11)), use_action(at(12, 39))]),
                                   session_row(1, DAY, "s2", at(14), at(15))])
    apps, levels, _ = lookups
    facts = gameplay.round_facts(rounds_df(spark, rounds), apps, levels, DAY)
    attached = gameplay.rounds_in_sessions(facts, gameplay.daily_sessions(sessions, apps, DAY))
    usage = used(spark, lookups, sessions)
    # The start of the second round is 12:10 and it ends at 12:12.
    got = {r.level_name: tuple(r)[3:] for r in choices.after_loss_choices(facts, attached, usage).collect()}
    assert got == {"LEVEL 1": (4, 2, 1, 1, 1, 1, 0.25), "LEVEL 2": (1, 0, 0, 0, 1, 0, 0.0)}
    effect = {r.use_moment: tuple(r)[3:] for r in choices.item_win_effect(attached, usage).collect()}
    assert effect == {1: (1, 0, 0.0, 0.4, 0), 2: (0, 0, None, None, 1)}


def test_concurrent_players_match_a_count_at_every_start(spark):
    rng = random.Random(3)
    rows = []
    for i in range(120):
        start = at(0) + dt.timedelta(minutes=rng.randrange(2 * 1440))
        end = start + dt.timedelta(minutes=rng.choice([-5, 0, 20, 60, 300, 1500]))
        rows.append((rng.randint(1, 9), start, None if i % 17 == 0 else end))
    rows.append((10, at(23), dt.datetime(9999, 12, 31)))
    sessions = sessions_df(spark, [session_row(who, start.date(), f"s{i}", start, end) for i, (who, start, end) in enumerate(rows)])
    got = {r.report_dt: tuple(r)[2:] for r in activity.concurrent_players(sessions).collect()}
    for day in (DAY, DAY + dt.timedelta(1)):
        minutes = [at(0, day=day) + dt.timedelta(minutes=m) for m in range(1440)]
        online = [{who for who, start, end in rows if end and start <= m < end} for m in minutes]
        peak = max(map(len, online))
        first = minutes[[len(o) for o in online].index(peak)]
        assert got.pop(day) == (peak, first, len(set().union(*online)), pytest.approx(sum(map(len, online)) / 60))
    assert not got


def test_revenue_is_the_growth_since_the_last_known_value(spark):
    day = lambda n: DAY + dt.timedelta(n)
    rows = [(1, day(0), "Game 1", 5, "Spain "), (1, day(1), "GAME 1", None, "SPAIN"), (1, day(2), "Game 1", 9, None),
            (1, day(2), "GAME 1", 8, None), (1, day(3), "Game 1", 7, "spain"), (2, day(3), "Game 1", 2, "Spain")]
    schema = """account_id long, activity_dt date, application_family_name string, lifetime_gross_revenue decimal(18,4),
        country_stc struct<name string>"""
    snapshots = spark.createDataFrame(
        [(a, d, f, None if v is None else Decimal(v), (c,)) for a, d, f, v, c in rows], schema)
    got = sorted(tuple(r) for r in progression.revenue_daily(snapshots).collect())
    assert got == [(day(0), "GAME 1", "SPAIN", 1, 0, 0, 5, 0.0), (day(1), "GAME 1", "SPAIN", 1, 0, 0, 0, 0.0),
                   (day(2), "GAME 1", None, 1, 1, 4, 0, 4.0), (day(3), "GAME 1", "SPAIN", 2, 0, -2, 2, -1.0)]
