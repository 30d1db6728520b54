"""Every query with reference SQL returns the same rows as the SQL on DuckDB.

Runs on the smallest tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from levelscope.plans import jobs
from oracle import PACKAGE, assert_same_rows

NAMES = sorted(p.stem for p in PACKAGE.rglob("*.sql"))
FOLDERS = ["sf0.001", "odd"]


def test_every_sql_has_a_job():
    missing = [n for n in NAMES if not hasattr(jobs, f"{n}_job")]
    assert not missing


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, folder):
    from conftest import data_root

    base = str(data_root() / folder)
    result = getattr(jobs, f"{name}_job")(spark, base)
    assert_same_rows(result, base, name)
