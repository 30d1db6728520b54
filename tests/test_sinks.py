"""Date-partition replacement: reruns, empty dates, untouched dates and resumption."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest

from levelscope.sources import sinks

SCHEMA = "v int, d date"


def jan(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def table(spark):
    root = tempfile.mkdtemp(prefix="levelscope-sink-")
    return f"t_{uuid.uuid4().hex[:8]}", f"{root}/t"


def rows_of(spark, name):
    spark.catalog.refreshTable(name)
    return sorted((r.v, r.d) for r in spark.table(name).collect())


def test_intermediate_rows_are_written_where_they_are(spark):
    _, path = table(spark)
    rows = spark.range(30).repartition(3)
    stored = sinks.materialize(spark, rows, path)
    assert len(stored.inputFiles()) == 3
    assert stored.count() == 30


def test_replace_keeps_other_dates_and_clears_empty(spark):
    name, path = table(spark)
    first = spark.createDataFrame([(1, jan(1)), (2, jan(2)), (3, jan(3))], SCHEMA)
    sinks.replace_dates(spark, first, name, path, "d", [jan(1), jan(2), jan(3)])
    second = spark.createDataFrame([(20, jan(2)), (99, jan(9))], SCHEMA)
    sinks.replace_dates(spark, second, name, path, "d", [jan(2), jan(3)])
    assert rows_of(spark, name) == [(1, jan(1)), (20, jan(2))]
    sinks.replace_dates(spark, second, name, path, "d", [jan(2), jan(3)])
    assert rows_of(spark, name) == [(1, jan(1)), (20, jan(2))]


class Stop(Exception):
    pass


def test_resume_after_stop_gives_same_table(spark):
    dates = [jan(d) for d in range(1, 11)]

    def build(chunk):
        return spark.createDataFrame([(d.day * 10 + i, d) for d in chunk for i in range(d.day % 3)], SCHEMA)

    name, path = table(spark)
    clean = sorted((r.v, r.d) for r in sinks.write_dates_resumable(spark, build, name, path, "d", dates, 3).collect())

    name2, path2 = table(spark)
    calls = []

    def stop_after_two(chunk):
        calls.append(chunk)
        if len(calls) == 2:
            raise Stop()

    with pytest.raises(Stop):
        sinks.write_dates_resumable(spark, build, name2, path2, "d", dates, 3, on_chunk=stop_after_two)
    built = []

    def count_builds(chunk):
        built.append(chunk)

    resumed = sinks.write_dates_resumable(spark, build, name2, path2, "d", dates, 3, on_chunk=count_builds)
    assert sorted((r.v, r.d) for r in resumed.collect()) == clean
    assert sum(len(c) for c in built) == 4  # the six finished dates were not redone
    again = sinks.write_dates_resumable(spark, build, name2, path2, "d", dates, 3)
    assert sorted((r.v, r.d) for r in again.collect()) == clean


def test_a_run_with_other_parameters_does_not_resume_a_stopped_one(spark):
    dates = [jan(1), jan(2), jan(3)]
    name, path = table(spark)

    def build(value):
        return lambda chunk: spark.createDataFrame([(value, d) for d in chunk], SCHEMA)

    def stop(chunk):
        raise Stop()

    with pytest.raises(Stop):
        sinks.write_dates_resumable(spark, build(1), name, path, "d", dates, 1, on_chunk=stop, run="threshold 7")
    stored = sinks.write_dates_resumable(spark, build(2), name, path, "d", dates, 1, run="threshold 8")
    assert sorted((r.v, r.d) for r in stored.collect()) == [(2, d) for d in dates]


def test_each_date_is_written_as_few_files_not_one_per_task(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        name, path = table(spark)
        df = spark.createDataFrame([(i, jan(1 + i % 3)) for i in range(600)], SCHEMA).repartition(24)
        sinks.replace_dates(spark, df, name, path, "d", [jan(1), jan(2), jan(3)])
        files = spark.table(name).inputFiles()
        assert len(files) == 3
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(rows_of(spark, name)) == 600
