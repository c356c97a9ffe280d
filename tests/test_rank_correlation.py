"""Rank correlations against pandas, on metrics that are missing on different rows."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from scorewright.operators import fit


def test_every_pair_is_ranked_on_its_own_rows(spark):
    pick = random.Random(6)
    rows = []
    for i in range(400):
        a, b = pick.randint(0, 9), pick.random()
        gone, late = i % 5 == 0, i % 7 == 0
        rows.append((i, float(a), b + a / 9, None if gone else a - b, None if gone else float(a % 2), float("nan") if late else b, 1.0, None))
    names = ["whole", "mixed", "gone1", "gone2", "late", "flat", "never"]
    table = spark.createDataFrame(rows, "loan_id long, " + ", ".join(f"{n} double" for n in names)).repartition(3)
    found = fit.rank_correlation(table, names).collect()
    assert [(r.metric_a, r.metric_b) for r in found] == fit.metric_pairs(names)
    frame = pd.DataFrame(rows, columns=["loan_id", *names])
    for r in found:
        both = frame[[r.metric_a, r.metric_b]].astype(float).dropna().rank()
        expected = both[r.metric_a].corr(both[r.metric_b]) if len(both) > 1 else 0.0
        assert r.n == len(both)
        assert r.spearman == pytest.approx(0.0 if pd.isna(expected) else expected, abs=1e-12)
    assert fit.rank_correlation(table.limit(0), names[:2]).collect()[0][2:] == (0, 0.0)
    assert fit.rank_correlation(table, names[:1]).count() == 0


def test_ranks_of_a_loan_stand_in_one_row(spark):
    table = spark.range(50).selectExpr("id AS loan_id", "id * 1.0 AS a", "id % 7 * 1.0 AS b", "id % 3 * 1.0 AS c")
    plan = fit.rank_correlation(table, ["a", "b", "c"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate inline") <= 4 and plan.count("covar_pop(") == 3
