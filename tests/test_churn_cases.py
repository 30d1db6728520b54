"""Hand-worked day-7 churn cases for a processing date of January 30."""

from __future__ import annotations

import datetime as dt

from levelscope.plans import churn
from builders import levels_df, round_row, rounds_df

D = dt.date(2024, 1, 30)


def jan(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def gaps(spark, rows):
    out = churn.churn_flag(rounds_df(spark, rows), levels_df(spark), D)
    return {(r.account_id, r.round_start_dt.day): (r.days_between, r.churned_d07) for r in out.collect()}


def test_gap_examples(spark):
    rows = [
        round_row(1, jan(23)),
        round_row(2, jan(24)),
        round_row(3, jan(10)), round_row(3, jan(17)), round_row(3, jan(25)),
        round_row(4, jan(8)), round_row(4, jan(9)),
    ]
    got = gaps(spark, rows)
    assert got[(1, 23)] == (8, 1)
    assert got[(2, 24)] == (7, 0)
    assert got[(3, 10)] == (7, 0) and got[(3, 17)] == (8, 1) and got[(3, 25)] == (6, 0)
    # The 8th lies outside the window; the 9th sees no later date and is flagged.
    assert (4, 8) not in got and got[(4, 9)] == (22, 1)


def test_last_round_of_day_and_copies(spark):
    early = round_row(7, jan(20), hour=9, result="win", level="LEVEL 1", moves_left=0)
    late = round_row(7, jan(20), hour=21, result="lose", level="LEVEL 2", moves_left=-1, order=2)
    rows = [early, late, dict(late)]
    days = churn.last_daily_round(rounds_df(spark, rows), levels_df(spark), D).collect()
    assert len(days) == 1
    d = days[0]
    assert (d.round_result_cd, d.room_name, d.moves_remaining_group, d.room_order) == ("lose", "LEVEL 2", "11+", 2)
    assert d.main_content_ind == "Side Content"  # LEVEL 2 is not in the lookup


def test_report_laws(spark):
    rows = [round_row(a, jan(d)) for a in range(1, 6) for d in (9, 10, 15, 27) if (a + d) % 3]
    rows += [round_row(9, jan(12), app=2222, family="GAME 2")]
    report = churn.churn_d7_report(rounds_df(spark, rows), levels_df(spark), D).collect()
    days = churn.last_daily_round(rounds_df(spark, rows), levels_df(spark), D).count()
    assert sum(r.dau for r in report) == days
    for r in report:
        assert 0 <= r.d7_churned <= r.dau
        if r.round_start_dt > D - dt.timedelta(days=7):
            assert r.d7_churned == 0
    rate = churn.churn_d7_rate(churn.churn_d7_report(rounds_df(spark, rows), levels_df(spark), D)).collect()
    assert all(0.0 <= r.churn_rate <= 1.0 for r in rate)


def test_other_families_are_ignored(spark):
    rows = [round_row(1, jan(20), family="Mahjong"), round_row(2, jan(20), family="game 4", app=4444)]
    days = churn.last_daily_round(rounds_df(spark, rows), levels_df(spark), D).collect()
    assert [r.account_id for r in days] == [2]


def test_history_equals_daily_reports(spark):
    rows = [round_row(a, jan(d)) for a in range(1, 4) for d in range(1, 31) if (a * d) % 4 == 1]
    r, lv = rounds_df(spark, rows), levels_df(spark)
    history = churn.churn_history_frame(r, lv, jan(26), jan(30))
    for day in (jan(26), jan(28), jan(30)):
        single = churn.churn_d7_report(r, lv, day)
        part = history.where(history.date_to_process == day)
        assert sorted(map(tuple, single.collect())) == sorted(map(tuple, part.collect()))
