"""Plan checks: pushed date filters, broadcast lookups, no Python UDF and no cartesian product."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_root
from levelscope.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_churn_plan(spark):
    text = plan_text(jobs.level_churn_rate_job(spark, str(data_root() / "sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "GreaterThanOrEqual(round_start_dt" in text
    assert "round_end_map" not in text.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", [
    "churn_flag", "balance_report", "item_usage", "round_moment", "gameplay_level_report_as_written",
    "session_summary", "dau_by_app", "top_accounts_by_rounds", "item_flow_daily", "retention_by_cohort",
    "level_funnel", "payer_conversion", "balance_flow_daily", "attributed_item_uses", "level_win_rate",
])
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, str(data_root() / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_size_check_marks_only_small_lookups(spark):
    from levelscope.operators.relational import broadcast_if_small, fits_broadcast

    lookup = spark.range(10)
    assert fits_broadcast(lookup, max_rows=10) and not fits_broadcast(lookup, max_rows=9)
    big = spark.range(100).toDF("id")
    joined = spark.range(1000).join(broadcast_if_small(big, max_rows=50), "id")
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()
    small = spark.range(1000).join(broadcast_if_small(spark.range(5), max_rows=50), "id")
    assert "broadcast" in small._jdf.queryExecution().optimizedPlan().toString().lower()


def test_history_queries_read_only_the_columns_they_use(spark):
    text = plan_text(jobs.retention_by_cohort_job(spark, str(data_root() / "sf0.001")))
    read = text.split("ReadSchema: ")[1].split("\n")[0]
    assert read == "struct<application_cd:int,round_start_dt:date,account_id:bigint>"
    assert "LessThanOrEqual(round_start_dt" in text


def test_conversion_shuffles_snapshots_once(spark):
    text = plan_text(jobs.payer_conversion_job(spark, str(data_root() / "sf0.001")))
    shuffles = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert len(shuffles) == 2
    assert sum("account_id" in line for line in shuffles) == 1


def test_balance_flow_shuffles_holdings_once(spark):
    text = plan_text(jobs.balance_flow_daily_job(spark, str(data_root() / "sf0.001")))
    shuffles = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert sum("resource_group_name" in line and "account_id" in line for line in shuffles) == 1
    assert len(shuffles) == 4


def test_top_accounts_limit_each_task_before_the_shuffle(spark):
    text = plan_text(jobs.top_accounts_by_rounds_job(spark, str(data_root() / "sf0.001")))
    limits = [line for line in text.splitlines() if line.startswith("Arguments: [round_start_dt")]
    assert any(line.endswith("10, Partial") for line in limits)
    assert any(line.endswith("10, Final") for line in limits)


@pytest.mark.parametrize(("name", "column"), [
    ("balance_report", "balance_lst"), ("same_day_balances", "balance_lst"), ("item_usage", "resource_action_lst"),
    ("item_flow_daily", "resource_action_lst"),
])
def test_nested_lists_are_cut_before_repeats_are_dropped(spark, name, column):
    plan = getattr(jobs, f"{name}_job")(spark, str(data_root() / "sf0.001"))._jdf.queryExecution().optimizedPlan()
    lines = plan.toString().split("\n")
    without_repeats = [i for i, line in enumerate(lines) if "Aggregate [" in line and "first(" in line]
    cuts = [i for i, line in enumerate(lines) if f"filter({column}#" in line]
    assert len(without_repeats) == 1 and cuts and min(cuts) > without_repeats[0]
