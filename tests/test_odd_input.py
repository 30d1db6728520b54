"""Values that are not what they should be: they give NULL or few rows and never stop a report."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import round_row, rounds_df, session_row, sessions_df
from pyspark.sql import functions as F

from levelscope.functions.columns import items_cleared, mean_fps, text_date
from levelscope.operators.sequence import moment_buckets, span_buckets
from levelscope.plans import gameplay, jobs
from levelscope.sources.schemas import TABLE_SCHEMAS


@pytest.mark.parametrize(("text", "value"), [
    ("60", 60.0), (" 59.5 ", 59.5), ("-1e2", -100.0), ("NaN", None), ("Infinity", None), ("12d", None), ("1e999", None), ("", None)])
def test_only_numbers_are_read(spark, text, value):
    row = spark.createDataFrame([("Game 1", {"avg_fps": text, "explosiveness": text})], "f string, m map<string,string>")
    assert row.select(mean_fps("m"), items_cleared("f", "m")).first()[:] == (value, value)


@pytest.mark.parametrize(("text", "value"), [("[3, 4]", 7.0), ("[9223372036854775807,1]", None), ("[1,x]", None)])
def test_a_large_list_does_not_stop_the_job(spark, text, value):
    row = spark.createDataFrame([("Game 2", {"exploded": text})], "f string, m map<string,string>")
    assert row.select(items_cleared("f", "m")).first()[0] == value


def test_a_date_with_a_line_break_is_not_a_date(spark):
    rows = spark.createDataFrame([("2024-03-10",), ("2024-03-10\n",), ("2024-03-10 10:00:00\n",)], "t string")
    assert [r[0] for r in rows.select(text_date("t")).collect()] == [dt.date(2024, 3, 10), None, None]


def test_a_far_off_end_costs_no_more_rows(spark):
    start = dt.datetime(2024, 3, 10, 12)
    ends = [start, start + dt.timedelta(hours=3), start + dt.timedelta(days=400), dt.datetime(9999, 12, 31)]
    spans = spark.createDataFrame([(start, end) for end in ends], "a timestamp_ntz, b timestamp_ntz").select(
        "b", span_buckets(F.col("a"), F.col("b")).alias("buckets"))
    assert max(len(r.buckets) for r in spans.collect()) <= 1001
    moments = spark.createDataFrame([(start + dt.timedelta(minutes=7),)], "t timestamp_ntz").select(
        moment_buckets(F.col("t")).alias("at"))
    met = spans.join(moments, F.arrays_overlap("buckets", "at")).select(F.size(F.array_intersect("buckets", "at"))).collect()
    assert [r[0] for r in met] == [1, 1, 1]

    day = start.date()
    sessions = sessions_df(spark, [session_row(1, day, "s1", start, ends[-1])])
    usage = spark.createDataFrame([(1, 1111, start + dt.timedelta(days=3))], "account_id long, application_cd int, operation_moment timestamp_ntz")
    rounds = rounds_df(spark, [round_row(1, day)]).withColumn("round_duration_min", F.lit(2.0))
    row = gameplay.session_summary(sessions, rounds, usage).first()
    assert (row.rounds, row.items_used) == (1, 1)


def test_empty_tables_give_empty_reports(spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.churn_d7_report_job, jobs.round_facts_job, jobs.balance_report_job, jobs.dates_needing_rerun_job,
                jobs.retention_by_cohort_job, jobs.player_segments_job, jobs.balance_reconciliation_job):
        assert job(spark, str(tmp_path)).count() == 0
