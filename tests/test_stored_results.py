"""Results that readers find in storage: replaced when inputs change, and models that score again."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from scorewright.operators import checks, fit
from scorewright.plans import jobs
from scorewright.plans.workspace import latest_result
from scorewright.sources.tables import BANK_TABLES


def bank_copy():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in BANK_TABLES:
        shutil.copyfile(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"), f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def bank():
    """A copy of the small bank tables, for tests that read."""
    return bank_copy()


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_overall_figures_and_groups_add_up(spark, bank):
    scored = jobs.score_loans(spark, bank).collect()
    k = jobs.learned_score_kpis(spark, bank).first()
    approved = [r for r in scored if r.approved]
    assert (k.n, k.n_bad) == (len(scored), sum(r.is_bad for r in scored))
    assert k.approval_rate == pytest.approx(len(approved) / k.n)
    assert k.bad_rate_approved == pytest.approx(sum(r.is_bad for r in approved) / len(approved))
    assert k.approval_rate * k.bad_rate_approved + (1 - k.approval_rate) * k.bad_rate_rejected == pytest.approx(k.bad_rate)
    review = jobs.fair_lending_review(spark, bank).collect()
    for attribute in ("gender", "age", "region"):
        own = [r for r in review if r.attribute == attribute]
        assert sum(r.n for r in own) == k.n
        assert sum(r.n * r.approval_rate for r in own) == pytest.approx(len(approved))
        assert max(r.approval_ratio for r in own) == 1
    ids = [r.loan_id for r in scored[:3]]
    assert {r.loan_id for r in jobs.review_loans_by_id(spark, bank, [*ids, ids[0], -1]).collect()} == set(ids)
    assert jobs.review_loans_by_id(spark, bank).count() == 2


def test_changed_loans_replace_features_and_scores(spark):
    bank = bank_copy()
    before = jobs.build_loan_features(spark, bank).count()
    loans = pq.read_table(f"{bank}/loan.parquet")
    pq.write_table(loans.slice(0, len(loans) - 10), f"{bank}/loan.parquet")
    features = jobs.build_loan_features(spark, bank)
    assert before - 10 <= features.count() < before
    assert rows(latest_result(spark, bank, "loan_features")) == rows(features)
    scores = jobs.score_loans(spark, bank)
    assert scores.count() == features.count()
    assert rows(latest_result(spark, bank, "loan_score").drop("score_raw")) == rows(scores)
