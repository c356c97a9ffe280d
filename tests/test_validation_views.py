"""Validation views recomputed in plain Python from the scored loans."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from scorewright.plans import jobs
from scorewright.plans.workspace import workspace


def r4(x):
    return float(Decimal(x).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)) if x is not None else None


def gini(rows):
    good = [r["score"] for r in rows if not r["is_bad"]]
    bad = [r["score"] for r in rows if r["is_bad"]]
    if not good or not bad:
        return None
    w2 = sum(2 * (g > b) + (g == b) for g in good for b in bad)
    return r4(Decimal(w2 - len(good) * len(bad)) / Decimal(len(good) * len(bad)))


@pytest.fixture(scope="module")
def scored(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ws = workspace(spark, data_dir)
    feats = {r["loan_id"]: r for r in ws.features().collect()}
    rows = [dict(r.asDict(), history_months=feats[r["loan_id"]]["history_months"]) for r in ws.scored().collect()]
    return data_dir, rows


def test_summary_and_grades(spark, scored):
    data_dir, rows = scored
    summary = {r["split"]: r for r in jobs.validation_summary(spark, data_dir).collect()}
    for split in {r["split"] for r in rows}:
        rs = [r for r in rows if r["split"] == split]
        app = [r for r in rs if r["approved"]]
        rej = [r for r in rs if not r["approved"]]
        got = summary[split]
        assert got["n"] == len(rs) and got["n_bad"] == sum(r["is_bad"] for r in rs)
        assert got["gini"] == gini(rs)
        assert got["approval_rate"] == r4(Decimal(len(app)) / Decimal(len(rs)))
        assert got["bad_rate_approved"] == (r4(Decimal(sum(r["is_bad"] for r in app)) / Decimal(len(app))) if app else None)
        assert got["bad_rate_rejected"] == (r4(Decimal(sum(r["is_bad"] for r in rej)) / Decimal(len(rej))) if rej else None)
    by_grade = {(r["split"], r["grade"]): r for r in jobs.validation_by_grade(spark, data_dir).collect()}
    for (split, grade), got in by_grade.items():
        rs = [r for r in rows if r["split"] == split and r["grade"] == grade]
        assert got["n"] == len(rs)
        assert got["share"] == r4(Decimal(len(rs)) / Decimal(sum(r["split"] == split for r in rows)))


def test_history_and_deciles_and_histogram(spark, scored):
    data_dir, rows = scored
    hist = {r["history_bucket"]: r for r in jobs.validation_history(spark, data_dir).collect()}
    for r in rows:
        h = r["history_months"]
        r["bucket"] = "<6" if h < 6 else ("6-12" if h < 12 else "12+")
    for b, got in hist.items():
        rs = [r for r in rows if r["bucket"] == b]
        mean = Decimal(sum(round(r["score"] * 100) for r in rs)) / Decimal(len(rs) * 100)
        assert got["n"] == len(rs)
        assert got["avg_score"] == float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    train = sorted((r for r in rows if r["split"] == "train"), key=lambda r: (-r["score"], r["loan_id"]))
    n = len(train)
    q, rem = divmod(n, 10)
    tiles, i = {}, 0
    for t in range(1, 11):
        size = q + (1 if t <= rem else 0)
        if size:
            tiles[t] = train[i:i + size]
        i += size
    dec = {r["tenth"]: r for r in jobs.score_deciles(spark, data_dir).collect()}
    assert set(dec) == set(tiles)
    for t, rs in tiles.items():
        assert dec[t]["n"] == len(rs) and dec[t]["lo"] == min(r["score"] for r in rs) and dec[t]["hi"] == max(r["score"] for r in rs)
    bins = {}
    for r in rows:
        key = (int(math.floor(r["score"] / 5) * 5), "approved" if r["approved"] else "rejected")
        bins[key] = bins.get(key, 0) + 1
    assert {(r["bin"], r["decision"]): r["n"] for r in jobs.score_histogram(spark, data_dir).collect()} == bins


def test_score_gini_by_quarter(spark, scored):
    data_dir, rows = scored
    ws = workspace(spark, data_dir)
    dates = {r["loan_id"]: r["loan_date"] for r in ws.features().select("loan_id", "loan_date").collect()}
    groups = {}
    for r in rows:
        d = dates[r["loan_id"]]
        key = (r["split"], d.replace(month=3 * ((d.month - 1) // 3) + 1, day=1))
        groups.setdefault(key, []).append(r)
    got = {(r["split"], r["quarter"]): r for r in jobs.score_gini_by_quarter(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, rs in groups.items():
        assert got[key]["n"] == len(rs)
        assert got[key]["n_bad"] == sum(r["is_bad"] for r in rs)
        assert got[key]["gini"] == gini(rs)
