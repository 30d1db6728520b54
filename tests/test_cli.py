"""The command-line runner: job lookup, typed arguments and output."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from conftest import data_root
from levelscope.__main__ import _value, job_names, main


def test_values_are_typed():
    assert _value("2026-12-30") == dt.date(2026, 12, 30)
    assert _value("10") == 10
    assert _value("GAME 1") == "GAME 1"


def test_every_registered_job_name_is_listed():
    names = job_names()
    assert "churn_d7_report" in names and "retention_by_cohort" in names


def test_runs_a_job_with_an_argument_and_writes_it(spark, capsys):
    base = str(data_root() / "sf0.001")
    out = tempfile.mkdtemp(prefix="levelscope-cli-") + "/retention"
    assert main(["retention_by_cohort", base, "--param", "as_of=2026-10-31", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0
    assert written.agg({"cohort_dt": "max"}).first()[0] <= dt.date(2026, 10, 31)
    assert main(["dau_by_app", base]) == 0
    assert "dau_by_app:" in capsys.readouterr().out


def test_unknown_job_or_argument_is_refused():
    base = str(data_root() / "sf0.001")
    with pytest.raises(SystemExit):
        main(["no_such_query", base])
    with pytest.raises(SystemExit):
        main(["dau_by_app", base, "--param", "day=2026-10-01"])
