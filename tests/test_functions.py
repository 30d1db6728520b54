"""Hand-worked cases for the column rules, including their boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from levelscope.functions import columns as C
from levelscope.functions.dates import date_range, process_date


def one_col(spark, rows, ddl, expr):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_moves_bucket(spark):
    values = [None, -1, 0, 1, 2, 3, 4, 5, 6, 10, 11, 500]
    got = one_col(spark, [(v,) for v in values], "m int", C.moves_bucket("m"))
    assert got == ["Not Informed", "11+", "0", "1", "2", "3", "4-5", "4-5", "6-10", "6-10", "11+", "11+"]


def test_level_band_edges(spark):
    values = [None, -1, 0, 1, 60, 61, 120, 121, 180, 181, 500, 501, 1000, 1001, 2000, 2001, 3000, 3001, 4000,
              4001, 5000, 5001]
    got = one_col(spark, [(v,) for v in values], "m int", C.level_band("m"))
    assert got == [
        "Others", "No Level", "No Level", "Levels 1 - 60", "Levels 1 - 60", "Levels 61 - 120", "Levels 61 - 120",
        "Levels 121 - 180", "Levels 121 - 180", "Levels 181 - 500", "Levels 181 - 500", "Levels 501 - 1000",
        "Levels 501 - 1000", "Levels 1001 - 2000", "Levels 1001 - 2000", "Levels 2001 - 3000",
        "Levels 2001 - 3000", "Levels 3001 - 4000", "Levels 3001 - 4000", "Levels 4001 - 5000",
        "Levels 4001 - 5000", "Levels 5000+",
    ]


def test_attempts_to_win(spark):
    rows = [("win", 199), ("win", 200), ("WIN", 3), ("lose", 3), ("win", None), (None, 5)]
    assert one_col(spark, rows, "r string, a int", C.attempts_to_win("r", "a")) == [199, 0, 0, 0, 0, 0]


def test_items_cleared_encodings(spark):
    rows = [
        ("Game 1", {"explosiveness": "7"}),
        ("GAME 2", {"exploded": "[3, 4,5]"}),
        ("game 3", {"items_cleared_per_move": "[]"}),
        ("Game 3", {"items_cleared_per_move": "[1,x]"}),
        ("Game 2", {"exploded": "[1.5]"}),
        ("Game 4", {"pieces_cleared": "12"}),
        ("Game 5", {"pieces_cleared": "12"}),
        ("Game 1", None),
        (None, {"explosiveness": "1"}),
        ("Game 2", {"exploded": "[ 2 ,3 ]"}),
    ]
    got = one_col(spark, rows, "f string, m map<string,string>", C.items_cleared("f", "m"))
    assert got == [7.0, 12.0, None, None, None, 12.0, None, None, None, 5.0]


def test_reshuffle_and_fps(spark):
    rows = [({"shuffle": "2", "avg_fps": "58.5", "fps": "30"},), ({"fps": "30"},), ({"shuffle": "x", "avg_fps": "n/a"},),
            (None,)]
    df = spark.createDataFrame(rows, "m map<string,string>")
    got = [(r[0], r[1]) for r in df.select(C.reshuffle("m"), C.mean_fps("m")).collect()]
    assert got == [(2, 58.5), (0, 30.0), (None, None), (0, None)]


def test_duration_minutes(spark):
    got = one_col(spark, [(90000,), (100000,), (30,), (None,)], "ms bigint", C.duration_minutes("ms"))
    assert got == [1.5, 1.667, 0.001, None]


def test_vip_and_payer(spark):
    rows = [(0, Decimal("499.9949")), (1, Decimal("499.9950")), (2, None), (None, Decimal("10"))]
    df = spark.createDataFrame(rows, "p int, rev decimal(18,4)")
    got = [(r[0], r[1]) for r in df.select(C.payer_desc("p"), C.vip_flag("rev")).collect()]
    assert got == [("Non-Payer", 0), ("Payer", 1), (None, 0), (None, 0)]


def test_text_date(spark):
    rows = [("2026-10-02 07:30:41",), ("2026-10-02",), ("2026-10-02T01:00:00",), ("n/a",), (None,), ("2026-13-01",)]
    got = one_col(spark, rows, "t string", C.text_date("t"))
    assert got == [dt.date(2026, 10, 2), dt.date(2026, 10, 2), dt.date(2026, 10, 2), None, None, None]


def test_short_version_and_trim(spark):
    rows = [("1.47.2",), ("7",), ("1.2.3.4",), (None,)]
    assert one_col(spark, rows, "v string", C.short_version("v")) == ["1.47", "7", "1.2", None]
    rows = [("  ab ",), ("ab\t",), (None,), ("",)]
    assert one_col(spark, rows, "v string", C.clean_code("v")) == ["AB", "AB\t", None, ""]


def test_content_labels(spark):
    rows = [(None,), (-1,), (0,), (1,), (100000,), (100001,)]
    assert one_col(spark, rows, "o int", C.content_label("o", None)) == [
        "Side Content", None, None, "Main Content", "Main Content", "Side Content"]
    assert one_col(spark, rows, "o int", C.content_label("o", "Side Content")) == [
        "Side Content", "Side Content", "Side Content", "Main Content", "Main Content", "Side Content"]


def test_process_date():
    today = dt.date(2024, 1, 31)
    assert process_date(None, today) == dt.date(2024, 1, 30)
    assert process_date("null", today) == dt.date(2024, 1, 30)
    assert process_date("NULL", today) == dt.date(2024, 1, 30)
    assert process_date("2024-01-05", today) == dt.date(2024, 1, 5)
    assert process_date(dt.date(2024, 1, 7), today) == dt.date(2024, 1, 7)
    with pytest.raises(ValueError):
        process_date("2024-02-30", today)
    with pytest.raises(ValueError):
        process_date(20240101, today)
    assert len(date_range(dt.date(2024, 1, 1), dt.date(2024, 1, 22))) == 22
