"""Hand-worked cases for cohort retention and the level funnel, as of January 30."""

from __future__ import annotations

import datetime as dt

from levelscope.plans import progression
from builders import levels_df, round_row, rounds_df

AS_OF = dt.date(2024, 1, 30)
LEVELS = ((1111, "Level 1", "World 1", 1), (1111, "Level 2", "World 1", 2), (1111, "Level 3", "World 1", 3),
          (1111, "Level 3", "World 1", 3), (1111, "Bonus", None, 0))


def jan(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def test_retention_counts_and_censoring(spark):
    rows = [
        round_row(1, jan(1)), round_row(1, jan(2)), round_row(1, jan(8)),
        round_row(2, jan(1)), round_row(2, jan(31)),                    # after the cut-off: ignored
        round_row(3, jan(2), app=2222), round_row(3, jan(3), app=2222),
        round_row(4, jan(29)), round_row(4, jan(30)),
    ]
    copy = round_row(5, jan(1), round_uuid="same")
    rows += [copy, dict(copy)]
    rows += [round_row(6, jan(1), hour=h % 24, minute=h % 60) for h in range(60)] + [round_row(6, jan(31))]
    rows += [round_row(7, dt.date(2023, 12, 31)), round_row(7, jan(30))]
    got = {(r.application_cd, r.cohort_dt): r for r in progression.retention_by_cohort(
        rounds_df(spark, rows), AS_OF).collect()}
    jan1 = got[(1111, jan(1))]
    assert (jan1.cohort_players, jan1.retained_d1, jan1.retained_d7, jan1.retained_d30) == (4, 1, 1, None)
    assert (got[(2222, jan(2))].retained_d1, got[(2222, jan(2))].retained_d30) == (1, None)
    late = got[(1111, jan(29))]
    assert (late.cohort_players, late.retained_d1, late.retained_d7) == (1, 1, None)
    dec31 = got[(1111, dt.date(2023, 12, 31))]
    assert (dec31.cohort_players, dec31.retained_d1, dec31.retained_d7, dec31.retained_d30) == (1, 0, 0, 1)
    assert len(got) == 4


def test_level_funnel_players_winners_and_stops(spark):
    rows = [
        # Player 1 reached level 3 and left three weeks ago: stopped at 3.
        round_row(1, jan(2), level="LEVEL 1"), round_row(1, jan(3), level="level 2", result="WIN"),
        round_row(1, jan(4), level="Level 3", result="lose"),
        # Player 2 is still playing: never stopped.
        round_row(2, jan(5), level="LEVEL 1", result="lose"), round_row(2, jan(28), level="LEVEL 2", result="lose"),
        # Player 3 played only a side room after level 1 and left: stopped at 1.
        round_row(3, jan(2), level="LEVEL 1", result=None), round_row(3, jan(3), level="BONUS", location=None),
        # Player 4 played an unknown level only: counts nowhere.
        round_row(4, jan(2), level="LEVEL 99"),
    ]
    got = {r.room_order: r for r in progression.level_funnel(
        rounds_df(spark, rows), levels_df(spark, LEVELS), AS_OF).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1].players, got[1].winners, got[1].stopped_players) == (3, 1, 1)
    assert (got[2].players, got[2].winners, got[2].stopped_players) == (2, 1, 0)
    assert (got[3].players, got[3].winners, got[3].stopped_players, got[3].stop_rate) == (1, 0, 1, 1.0)


def test_payer_conversion_first_payment_and_at_risk(spark):
    from levelscope.sources.schemas import ACCOUNT_ACTIVITY

    def snap(account, day, payer, family="Game 1", level=10):
        row = {f.name: None for f in ACCOUNT_ACTIVITY.fields}
        row.update(activity_dt=jan(day), account_id=account, payer_ind=payer, application_family_name=family,
                   max_level_cd=level)
        return tuple(row[f.name] for f in ACCOUNT_ACTIVITY.fields)

    rows = [
        snap(1, 1, 0), snap(1, 2, 1, family="GAME 1"), snap(1, 3, 1),       # converts on the 2nd
        snap(2, 1, 0), snap(2, 2, 0), snap(2, 2, 0),                         # never pays; a copy on the 2nd
        snap(3, 1, 1, level=None), snap(3, 2, 0),                            # already paying when first seen: no conversion
        snap(4, 2, 2, level=-1),                                             # payer code 2 is not a payment
        snap(5, 2, None, family="Mahjong", level=700),
    ]
    df = spark.createDataFrame(rows, ACCOUNT_ACTIVITY)
    got = {(r.family, r.activity_dt.day, r.level_bucket_desc): (r.active_non_payers, r.new_payers)
           for r in progression.payer_conversion(df).collect()}
    assert got == {
        ("GAME 1", 1, "Levels 1 - 60"): (2, 0),
        ("GAME 1", 2, "Levels 1 - 60"): (2, 1),
        ("GAME 1", 2, "No Level"): (1, 0),
        ("MAHJONG", 2, "Levels 501 - 1000"): (1, 0),
    }
