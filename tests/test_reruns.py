"""Jobs run again: by table name on another date, and streams from their checkpoint."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from levelscope.plans import jobs

FIRST, SECOND = dt.date(2026, 12, 20), dt.date(2026, 12, 30)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_churn_table_is_replaced_by_a_later_run(spark, small_dir):
    table = f"churn_{uuid.uuid4().hex[:8]}"
    jobs.churn_d7_report_job(spark, small_dir, FIRST, table=table)
    again = jobs.churn_d7_report_job(spark, small_dir, SECOND, table=table)
    assert rows(again) == rows(jobs.churn_d7_report_job(spark, small_dir, SECOND))
    assert rows(spark.table(table)) == rows(again)


def test_gameplay_table_keeps_earlier_dates(spark, medium_dir):
    table = f"gameplay_{uuid.uuid4().hex[:8]}"
    first = rows(jobs.gameplay_level_report_job(spark, medium_dir, FIRST, table=table))
    second = rows(jobs.gameplay_level_report_job(spark, medium_dir, SECOND, table=table))
    assert first and second == rows(jobs.gameplay_level_report_job(spark, medium_dir, SECOND))
    days = {r.round_start_dt for r in spark.table(table).select("round_start_dt").distinct().collect()}
    assert days == {FIRST, SECOND}


@pytest.mark.parametrize("job", [jobs.churn_d7_streaming_job, jobs.gameplay_level_streaming_job])
def test_stream_restarts_from_its_checkpoint(spark, small_dir, tmp_path, job):
    place = str(tmp_path / "checkpoint")
    before = rows(job(spark, small_dir, checkpoint_path=place))
    assert before and rows(job(spark, small_dir, checkpoint_path=place)) == before


def test_dates_are_listed_until_their_rebuild_is_recorded(spark, small_dir, tmp_path):
    log = str(tmp_path / "log")
    first = rows(jobs.dates_needing_rerun_job(spark, small_dir, log))
    assert first and rows(jobs.dates_needing_rerun_job(spark, small_dir, log)) == first
    jobs.record_rerun(spark, log)
    assert rows(jobs.dates_needing_rerun_job(spark, small_dir, log)) == []


def test_a_bad_date_fails_before_any_table_is_read(spark):
    with pytest.raises(ValueError, match="not a processing date"):
        jobs.churn_d7_report_job(spark, "/no/such/folder", "2026-13-01")
