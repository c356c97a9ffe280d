"""The distributed fit and scoring agree with a plain single-machine version."""

from __future__ import annotations

import os

import pytest

from scorewright.plans import jobs
from scorewright.plans.workspace import workspace
from tests import bruteforce


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fit_and_scores_match_plain_version(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ws = workspace(spark, data_dir)
    feats = ws.features().toPandas()
    names = ws.params.metric_names
    want = bruteforce.fit(feats, names)
    model = ws.model()
    assert {e["metric"]: e["verdict"] for e in model.evidence} == want["verdict"]
    assert {mm.name: mm.weight for mm in model.metrics} == pytest.approx(want["weight"])
    assert {mm.name: [(b.lower, b.upper, b.points) for b in mm.bands] for mm in model.metrics} == want["bands"]
    assert model.params["shrink_k"] == want["k"]
    for g in "ABCD":
        assert model.params[f"grade_{g}"] == pytest.approx(want["cuts"][g], abs=1e-9)
    scored = jobs.score_loans(spark, data_dir).toPandas().set_index("loan_id")
    raw = want["score"](feats)
    for loan_id, s in zip(feats.loan_id, raw):
        assert scored.loc[loan_id, "score"] == pytest.approx(round(s + 1e-12, 2), abs=0.0051)
