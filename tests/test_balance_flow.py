"""Hand-worked cases for item flows implied by consecutive balance snapshots.

All accounts, groups and quantities are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from levelscope.plans.balances import balance_flow_daily


def jan(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def test_changes_between_snapshots(spark):
    rows = [
        (1, "BOOSTER", jan(1), 10), (1, "BOOSTER", jan(2), 4), (1, "BOOSTER", jan(2), 3),  # two entries: 7
        (1, "BOOSTER", jan(5), 12),                                                        # gap of 3 days
        (2, "BOOSTER", jan(2), 5), (2, "BOOSTER", jan(3), None),                           # skipped
        (2, "BOOSTER", jan(5), 1),
        (3, None, jan(1), 2), (3, None, jan(2), 2),                                        # NULL group
        (4, "LIVES", jan(2), 9_000_000_000_000_000_000 // 1000),                           # first holding only
    ]
    report = spark.createDataFrame(rows, "account_id long, resource_group_name string, activity_dt date, "
                                         "balance_qty long")
    got = {(r.activity_dt.day, r.resource_group_name): (r.accounts, r.inflow_qty, r.outflow_qty, r.net_qty)
           for r in balance_flow_daily(report).collect()}
    assert got == {
        (2, "BOOSTER"): (1, 0, 3, -3),
        (5, "BOOSTER"): (2, 5, 4, 1),
        (2, None): (1, 0, 0, 0),
    }
