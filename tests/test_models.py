"""Model queries: the difficulty fit against a dense Newton solve, and the churn model's output."""

from __future__ import annotations

import numpy as np

from conftest import data_root
from levelscope.plans import jobs
from levelscope.plans.models import difficulty_pairs, expected_wins
from levelscope.sources.tables import Tables


def newton_difficulty(pairs):
    accounts = {a: i for i, a in enumerate(sorted({p.account_id for p in pairs}))}
    levels = {k: i for i, k in enumerate(sorted({(p.application_cd, p.level_name, p.level_location) for p in pairs}))}
    na, nl = len(accounts), len(levels)
    ai = np.array([accounts[p.account_id] for p in pairs])
    li = np.array([na + levels[(p.application_cd, p.level_name, p.level_location)] for p in pairs])
    n = np.array([p.rounds for p in pairs], float)
    w = np.array([p.wins for p in pairs], float)
    theta = np.zeros(na + nl)
    for _ in range(100):
        prob = 1 / (1 + np.exp(-(theta[ai] - theta[li])))
        resid = n * prob - w
        grad = theta.copy()
        np.add.at(grad, ai, resid)
        np.add.at(grad, li, -resid)
        h = n * prob * (1 - prob)
        hess = np.eye(na + nl)
        np.add.at(hess, (ai, ai), h)
        np.add.at(hess, (li, li), h)
        np.add.at(hess, (ai, li), -h)
        np.add.at(hess, (li, ai), -h)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return {k: theta[na + i] for k, i in levels.items()}


def test_difficulty_matches_exact_minimiser(spark):
    base = str(data_root() / "sf0.001")
    got = jobs.level_difficulty_estimates_job(spark, base).collect()
    pairs = difficulty_pairs(Tables(spark, base).rounds).collect()
    exact = newton_difficulty(pairs)
    assert len(got) == len(exact)
    for r in got:
        ref = exact[(r.application_cd, r.level_name, r.level_location)]
        assert abs(r.difficulty - ref) <= 1e-3 * max(1.0, abs(ref))
        assert 0 <= r.wins <= r.rounds


def test_skills_never_pass_through_the_driver(spark):
    pairs = spark.createDataFrame([(1, 5, "A", "", 4.0, 1.0)], """account_id long, application_cd int, level_name string,
        level_location string, n double, w double""")
    skills = spark.createDataFrame([(1, 0.0)], "account_id long, skill double")
    difficulty = spark.createDataFrame([(5, "A", "", 0.0)], """application_cd int, level_name string, level_location string,
        difficulty double""")
    rows = expected_wins(pairs, skills, difficulty)
    assert [(r._np, r._h) for r in rows.collect()] == [(2.0, 1.0)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [account_id" in plan and "BroadcastHashJoin [account_id" not in plan


def test_churn_model_scores_current_players(spark):
    base = str(data_root() / "sf0.01")
    scored = jobs.churn_propensity_model_job(spark, base).collect()
    day = jobs.default_process_date(Tables(spark, base))
    assert scored and all(r.round_start_dt == day for r in scored)
    assert all(0.0 <= r.churn_probability <= 1.0 for r in scored)
    assert scored[0].holdout_auc is not None and 0.0 <= scored[0].holdout_auc <= 1.0
