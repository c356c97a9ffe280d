"""Late postings, refits after a drift and the comparison of both scorecards, against plain versions."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from scorewright.operators import features as feat
from scorewright.operators.backtest import grade_shift, recheck_and_refit
from scorewright.operators.scoring import score_loans
from scorewright.operators.validation import scorecard_comparison
from scorewright.plans import jobs
from scorewright.plans.workspace import workspace

LATE = """
SELECT DISTINCT l.loan_id, l.account_id, t.trans_id FROM '{0}/loan.parquet' l JOIN '{0}/trans.parquet' t USING (account_id)
WHERE t.trans_date >= l.loan_date - 365 AND t.trans_date < l.loan_date AND t.trans_id >
  (SELECT min(o.trans_id) FROM '{0}/trans.parquet' o WHERE o.account_id = l.account_id AND o.trans_date >= l.loan_date)
"""


def test_late_rows_are_left_out_per_loan(spark, sf001):
    late = duckdb.sql(LATE.format(sf001)).fetchall()
    found = {r.loan_id: r for r in jobs.late_posting_impact(spark, sf001).collect()}
    ws = workspace(spark, sf001)
    assert found.keys() == {r.loan_id for r in ws.scored().collect()}
    count = lambda loan: sum(1 for row in late if row[0] == loan)
    for loan, r in found.items():
        assert r.late_rows == count(loan)
        if not r.late_rows:
            assert (r.score, r.grade, r.approved) == (r.known_score, r.known_grade, r.known_approved)
    # Score some loans again, one per account, from a ledger that lacks their late rows.
    chosen = {account: loan for loan, account, _ in late if loan in found}
    gone = [(trans,) for loan, account, trans in late if chosen.get(account) == loan]
    assert gone
    t = ws.tables
    loans = t.loan.where(F.col("loan_id").isin(list(chosen.values())))
    ledger = t.ledger.join(spark.createDataFrame(gone, "trans_id long"), "trans_id", "left_anti")
    features = feat.loan_features(loans, t.bank_account, t.disposition, t.bank_client, t.card, t.district, ledger)
    again = {r.loan_id: (r.score, r.grade) for r in score_loans(features, ws.model()).collect()}
    assert again == {loan: (found[loan].known_score, found[loan].known_grade) for loan in chosen.values() if found[loan].known_score is not None}


def test_shift_weighs_grades_held_by_both():
    # Grade A moves by 0.2 for half of the loans; C was never seen before.
    assert grade_shift({"A": (10, 3), "C": (10, 5)}, {"A": (100, 10), "B": (7, 7)}) == pytest.approx(0.1)


def test_refits_follow_a_drift_and_ignore_later_loans(spark, sf001):
    features = workspace(spark, sf001).features()
    stored: list = []
    rows = recheck_and_refit(features, stored.append).collect()
    assert sum(r.n for r in rows) == features.count() and sum(r.n_bad for r in rows) == features.where("is_bad").count()
    fits = sorted({r.fitted_at for r in rows if r.fitted_at})
    assert len(stored) == len(fits) and fits
    for before, now in zip(rows, rows[1:]):
        assert (now.shift is None) == (now.fitted_at is None)
        assert now.drifted == (now.shift is not None and now.shift > 0.05)
        if before.fitted_at and not before.drifted:
            assert now.fitted_at == before.fitted_at
    cut = rows[len(rows) // 2].half_year
    assert recheck_and_refit(features.where(F.col("loan_date") < F.lit(cut)), stored.append).collect() == [r for r in rows if r.half_year < cut]
    assert recheck_and_refit(features.where("false"), stored.append).count() == 0


def test_comparison_equals_counting_pairs(spark):
    rows = [("expert", "train", i % 3 == 0, float(i * 7 % 5), i % 4 > 0) for i in range(23)] + [("learned", "test", False, 1.0, True)]
    frame = spark.createDataFrame(rows, "scorecard string, split string, is_bad boolean, score double, approved boolean")
    found = {r.scorecard: r for r in scorecard_comparison(frame).collect()}
    good, bad = ([r[3] for r in rows[:23] if r[2] is x] for x in (False, True))
    auc = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    e = found["expert"]
    assert e.gini == pytest.approx(2 * auc - 1) and (e.n, e.n_bad) == (23, 8)
    for rate, group in ((e.bad_rate_approved, True), (e.bad_rate_rejected, False)):
        held = [r[2] for r in rows[:23] if r[4] is group]
        assert rate == pytest.approx(sum(held) / len(held))
    assert found["learned"].gini is None and found["learned"].bad_rate_rejected is None


def test_both_scorecards_see_the_same_loans(spark, sf001):
    rows = jobs.compare_scorecards(spark, sf001).collect()
    held = {name: {r.split: (r.n, r.n_bad) for r in rows if r.scorecard == name} for name in ("expert", "learned")}
    assert held["expert"] == held["learned"] and held["expert"]


def test_balances_of_another_day_leave_stored_weeks_alone(spark, odd_dir):
    first = jobs.account_balance_history(spark, odd_dir, dt.date(1996, 6, 30))
    before = {tuple(r) for r in first.collect()}
    later = {tuple(r) for r in jobs.account_balance_history(spark, odd_dir, dt.date(1996, 7, 14)).collect()}
    assert before < later
