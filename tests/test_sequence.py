"""Bucketed ordering equals plain window functions, across bucket edges and ties."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from levelscope.operators import sequence
from levelscope.operators.sequence import order_in_groups


def test_matches_plain_windows(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1, 23, 40)
    rows = []
    for i in range(400):
        account = rng.choice([1, 1, 1, 2, 3])
        start = base + dt.timedelta(seconds=rng.choice([0, 30, 60]) * rng.randint(0, 60))
        session = rng.choice(["a", "b", None])
        end = None if rng.random() < 0.2 else start + dt.timedelta(minutes=1)
        rows.append((account, session, start, end, f"u{i:04d}"))
    df = spark.createDataFrame(rows, "account_id long, session string, ts timestamp_ntz, te timestamp_ntz, u string")
    got = order_in_groups(df, ["account_id"], "session", "ts", "u", ["ts", "te"], minutes=5)
    w = Window.partitionBy("account_id").orderBy("ts", "u")
    ws = Window.partitionBy("account_id", "session").orderBy("ts", "u")
    ref = df.select(
        "u", F.row_number().over(ws).alias("pos"),
        F.lag(F.struct("ts", "te")).over(w).alias("prev"), F.lead(F.struct("ts", "te")).over(w).alias("next"),
    )
    a = {r.u: (r._position, r._prev, r._next) for r in got.collect()}
    b = {r.u: (r.pos, r.prev, r.next) for r in ref.collect()}
    assert a == b


def test_copies_count_once(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1, 23, 50)
    rows = []
    for i in range(300):
        start = base + dt.timedelta(seconds=20 * rng.randint(0, 60))
        row = (rng.choice([1, 1, 2]), rng.choice(["a", None]), start, start + dt.timedelta(seconds=30), f"u{i:04d}")
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)
    df = spark.createDataFrame(rows, "account_id long, session string, ts timestamp_ntz, te timestamp_ntz, u string")
    got = order_in_groups(df, ["account_id"], "session", "ts", "u", ["ts", "te"], minutes=5, copies_of="u")
    unique = df.dropDuplicates(["u"])
    w = Window.partitionBy("account_id").orderBy("ts", "u")
    ws = Window.partitionBy("account_id", "session").orderBy("ts", "u")
    ref = unique.select(
        "u", F.row_number().over(ws).alias("pos"),
        F.lag(F.struct("ts", "te")).over(w).alias("prev"), F.lead(F.struct("ts", "te")).over(w).alias("next"),
    )
    a = [(r.u, r._position, r._prev, r._next) for r in got.collect()]
    assert len(a) == unique.count()
    assert {x[0]: x[1:] for x in a} == {r.u: (r.pos, r.prev, r.next) for r in ref.collect()}


def test_one_busy_player_day_is_spread_over_several_tasks(spark):
    # As at scale: partitions are not merged and the rows are too large to broadcast.
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        base = dt.datetime(2024, 1, 1, 8, 0)
        # A made-up bot: one account playing a round every 20 seconds for ten hours.
        rows = [(1, "s", base + dt.timedelta(seconds=20 * i), None, f"u{i:05d}") for i in range(1800)]
        df = spark.createDataFrame(rows, "account_id long, session string, ts timestamp_ntz, "
                                         "te timestamp_ntz, u string")
        got = order_in_groups(df, ["account_id"], "session", "ts", "u", ["ts", "te"], minutes=5)
        placed = got.select("_position", F.spark_partition_id().alias("task")).collect()
        tasks = len({r.task for r in placed})
        positions = sorted(r._position for r in placed)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert tasks > 1
    assert positions == list(range(1, 1801))


def test_busy_groups_match_plain_windows(spark, monkeypatch):
    monkeypatch.setattr(sequence, "BUSY_ROWS", 90)
    test_matches_plain_windows(spark)
    test_copies_count_once(spark)


def test_ordinary_groups_stay_together(spark, monkeypatch):
    monkeypatch.setattr(sequence, "BUSY_ROWS", 20)
    base = dt.datetime(2024, 1, 1, 8, 0)
    rows = [(who, "s", base + dt.timedelta(minutes=10 * i), f"u{who}-{i}") for who in range(9) for i in range(40 if who == 0 else 20)]
    df = spark.createDataFrame(rows, "account_id long, session string, ts timestamp_ntz, u string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = order_in_groups(df, ["account_id"], "session", "ts", "u", ["ts"])
        tasks = {r.account_id: r.n for r in got.groupBy("account_id", F.spark_partition_id().alias("task")).count()
                 .groupBy("account_id").agg(F.count("*").alias("n")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert tasks.pop(0) > 1
    assert set(tasks.values()) == {1}
