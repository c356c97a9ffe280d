"""Values of reports, checks and exports, recomputed in plain Python from stored scores and the model."""

from __future__ import annotations

import copy
import csv
import datetime as dt
import glob
import os
import statistics
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from scorewright.operators import checks
from scorewright.operators.catalogue import CRITERIA
from scorewright.plans import jobs, pipeline
from scorewright.plans.workspace import workspace


@pytest.fixture(scope="module")
def bank(spark):
    """The small bank's folder, model, features and scores by loan, and shrunk points by loan and metric."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ws = workspace(spark, data)
    rows = lambda df: {r.loan_id: r for r in df.collect()}
    points = {(r.loan_id, r.metric): r.points for r in ws.points().collect()}
    return data, ws.model(), rows(ws.features()), rows(ws.scored()), points


def gini(rows):
    good, bad = [r.score for r in rows if not r.is_bad], [r.score for r in rows if r.is_bad]
    return sum((g > b) - (g < b) for g in good for b in bad) / (len(good) * len(bad)) if good and bad else None


def test_settled_cohorts(spark, bank):
    data, _, features, scored, _ = bank
    cohorts = {
        "finished_A_vs_B": [r for r in scored.values() if r.status in "AB"],
        "issued_12m_before_data_end": [r for i, r in scored.items() if features[i].loan_date <= dt.date(1997, 12, 31)],
    }
    expected = {}
    for name, rows in cohorts.items():
        for split in {r.split for r in rows}:
            own = [r for r in rows if r.split == split]
            expected[name, split] = (gini(own), len(own), sum(r.is_bad for r in own))
    found = {(r.view_name, r.split): (r.gini, r.n, r.n_bad) for r in jobs.validation_finished(spark, data).collect()}
    assert found.keys() == expected.keys()
    for key, (g, *counts) in expected.items():
        assert list(found[key][1:]) == counts and found[key][0] == (None if g is None else pytest.approx(g, abs=0.000051))


def test_criterion_points_and_means_by_grade(spark, bank):
    data, model, _, scored, points = bank
    found = {r.loan_id: r for r in jobs.criterion_points(spark, data).collect()}
    assert found.keys() == scored.keys()
    by_grade, by_metric = defaultdict(list), defaultdict(list)
    for loan, row in found.items():
        for criterion in CRITERIA:
            own = [m for m in model.metrics if m.criterion == criterion]
            value = row[f"{criterion}_points"]
            if not own:
                assert value is None
                continue
            assert value == pytest.approx(sum(m.weight * points[loan, m.name] for m in own) / sum(m.weight for m in own), abs=0.00501)
            by_grade[scored[loan].grade, criterion].append(value)
        for m in model.metrics:
            by_metric[scored[loan].grade, m.name].append(points[loan, m.name])
    means = {(r.grade, r.criterion): r.avg_points for r in jobs.criterion_points_by_grade(spark, data).collect()}
    assert means == {k: pytest.approx(statistics.fmean(v)) for k, v in by_grade.items()}
    means = {(r.grade, r.metric): r.avg_points for r in jobs.metric_points_by_grade(spark, data).collect()}
    assert means == {k: pytest.approx(statistics.fmean(v)) for k, v in by_metric.items()}


def test_explanations_add_up_to_the_score(spark, bank):
    data, model, features, scored, points = bank
    total = defaultdict(float)
    metrics = {m.name: m for m in model.metrics}
    for r in jobs.explain_scores(spark, data).collect():
        band = metrics[r.metric].bands[r.band]
        assert (r.lower, r.upper, r.band_points) == (band.lower, band.upper, band.points)
        value = features[r.loan_id][r.metric]
        assert r.raw_value == (None if value is None else pytest.approx(float(value)))
        assert value is None or ((band.lower is None or value > band.lower) and (band.upper is None or value <= band.upper))
        assert r.points == points[r.loan_id, r.metric] and r.contribution == pytest.approx(r.weight * r.points)
        assert r.riskiest == (r.band_points == min(b.points for b in metrics[r.metric].bands))
        total[r.loan_id] += r.contribution
    assert total == {i: pytest.approx(r.score_raw) for i, r in scored.items()}


def test_exemplars_and_scorecard_table(spark, bank):
    data, model, _, scored, _ = bank
    low = min(scored.values(), key=lambda r: (r.score_raw, r.loan_id))
    high = min(scored.values(), key=lambda r: (-r.score_raw, r.loan_id))
    low_c = min((r for r in scored.values() if r.grade == "C"), key=lambda r: (r.score_raw, r.loan_id), default=None)
    expected = {"highest": high.loan_id, "lowest": low.loan_id} | ({"lowest_c": low_c.loan_id} if low_c else {})
    assert {r.role: r.loan_id for r in jobs.exemplar_loans(spark, data).collect()} == expected
    bands = {(m.name, b.band): (m.criterion, m.weight, b.lower, b.upper, b.points, b.n_bad / b.n, b.n) for m in model.metrics for b in m.bands}
    table = jobs.scorecard_table(spark, data).collect()
    assert {(r.metric, r.band): tuple(r)[2:9] for r in table} == bands
    assert all((f"{r.upper:g}" in r.range_label if r.upper is not None else "<" not in r.range_label) for r in table)


def test_evidence_and_correlations(spark, bank):
    data, model, *_ = bank
    names = workspace(spark, data).params.metric_names
    evidence = {r.metric: r for r in jobs.metric_evidence(spark, data).collect()}
    ginis = {r.metric: r for r in jobs.metric_gini(spark, data).collect()}
    quartiles = {r.metric: r for r in jobs.quartile_bad_rates(spark, data).collect()}
    for m in names:
        assert evidence[m].gini_train == pytest.approx(ginis[m].gini_train, abs=0.000501)
        assert evidence[m].gini_all == pytest.approx(ginis[m].gini_all, abs=0.000501)
        for q in range(1, 5):
            rate = quartiles[m][f"bad_rate_q{q}"]
            assert evidence[m][f"bad_rate_q{q}"] == (None if rate is None else pytest.approx(rate, abs=0.000501))
    kept = [m for m in names if evidence[m].verdict == "kept"]
    assert kept == [m for m in names if m in {x.name for x in model.metrics}]
    ranks = sorted(names, key=lambda m: (-abs(evidence[m].gini_train), names.index(m)))
    profile = jobs.evidence_profile(spark, data).collect()
    assert {(r.metric, r.quartile): r.bad_rate for r in profile} == {(m, q): v for m in names for q in range(1, 5) if (v := evidence[m][f"bad_rate_q{q}"]) is not None}
    assert all(r.strength == abs(evidence[r.metric].gini_train) and r.strength_rank == ranks.index(r.metric) + 1 for r in profile)
    rho = {frozenset(r[:2]): r.spearman for r in jobs.rank_correlation(spark, data).collect()}
    report = jobs.correlation_report(spark, data).collect()
    assert len(report) == len(names) * (len(names) - 1)
    for r in report:
        others = [m for m in kept if m != r.metric_a]
        closest = max(others, key=lambda m: (abs(rho[frozenset((r.metric_a, m))]), -names.index(m)), default=None)
        value = rho[frozenset(r[:2])]
        assert (r.spearman, r.strong, r.closest_kept) == (pytest.approx(value), abs(value) >= 0.5, r.metric_b == closest)


def test_expert_scores_beside_earlier_ones(spark, bank):
    data = bank[0]
    new = {r.customer_id: r for r in jobs.expert_scorecard(spark, data).collect()}
    old = {r.customer_id: r for r in jobs.latest_past_score(spark, data).collect()}
    counts = defaultdict(int)
    for customer, r in new.items():
        counts[r.calculated_risk_grade, old[customer].risk_grade if customer in old else None] += 1
    assert {tuple(r)[:2]: r.customers for r in jobs.grade_crosstab(spark, data).collect()} == counts
    pairs = [(r.calculated_score_value, old[c].score_value) for c, r in new.items() if c in old and r.calculated_score_value is not None]
    found = jobs.score_agreement(spark, data).first()
    assert found.n_customers_compared == len(pairs) and found.correlation == pytest.approx(statistics.correlation(*zip(*pairs)))


def test_model_and_score_checks_notice_each_fault(spark, bank):
    data, model, _, scored, _ = bank
    assert checks.check_model(model).first()[1:] == (True,) * 6
    bent = copy.deepcopy(model)
    bent.metrics[0].weight += 0.1
    bent.metrics[0].strength = 0.01
    bent.metrics[0].bands = bent.metrics[0].bands[:1]
    bent.params.popitem()
    found = checks.check_model(bent).first()
    assert not (found.weights_sum_ok or found.two_bands_ok or found.strength_ok or found.params_ok)
    ws = workspace(spark, data)
    found = jobs.check_scores(spark, data).first()
    assert found.rows_ok and found.range_ok and found.sum_ok and found.gini_matches_fit_ok and found.grade_counts_match_fit_ok
    train = [r for r in scored.values() if r.split == "train"]
    rates = [sum(r.is_bad for r in own) / len(own) for g in "ABCDE" if (own := [r for r in train if r.grade == g])]
    assert found.grade_monotonic_ok == (rates == sorted(rates))
    raised = ws.scored().withColumn("score", F.col("score") + 60).withColumn("grade", F.lit("A"))
    found = checks.check_scores(raised, ws.points(), model, len(scored) + 1, 0.0).first()
    assert not (found.rows_ok or found.range_ok or found.sum_ok or found.grade_counts_match_fit_ok or found.gini_matches_fit_ok)


def test_checked_run_publishes_when_all_checks_pass_and_stops_at_the_first_that_fails(spark, bank, monkeypatch):
    """The small bank's grades are not in order, so the run passes only once that check is made to hold."""
    data, out = bank[0], tempfile.mkdtemp(prefix="run-", dir="/tmp")
    suite = pipeline.checks.check_scores
    with monkeypatch.context() as passing:
        passing.setattr(pipeline.checks, "check_scores", lambda *a: suite(*a).withColumn("grade_monotonic_ok", F.lit(True)))
        summary = pipeline.run_checked_scorecard(spark, data, out)
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, jobs.validation_summary(spark, data).collect()))
    assert len(glob.glob(f"{out}/version=*/_PUBLISHED")) == 1
    monkeypatch.setattr(pipeline.checks, "check_model", lambda *a: spark.createDataFrame([(True, None)], "a_ok boolean, b_ok boolean"))
    with pytest.raises(checks.CheckFailed, match="check_model.*b_ok"):
        pipeline.run_checked_scorecard(spark, data, out)
    stopped = max(glob.glob(f"{out}/version=*"))
    assert os.path.isdir(f"{stopped}/check_model") and not os.path.exists(f"{stopped}/loan_score") and not os.path.exists(f"{stopped}/_PUBLISHED")


def test_exported_files_hold_scores_and_nothing_personal(spark, bank):
    data, _, _, scored, _ = bank
    loans = {r.loan_id: r for r in workspace(spark, data).tables.loan.collect()}
    back = {r.loan_id: r for r in jobs.export_result_tables(spark, data).collect()}
    assert back.keys() == scored.keys()
    for i, r in back.items():
        assert (r.score, r.grade, r.approved, r.is_bad, r.amount, r.loan_date) == (*(scored[i][c] for c in ("score", "grade", "approved", "is_bad")), loans[i].amount, loans[i].loan_date)
    root = spark.conf.get("spark.checkpoint.dir")
    files = [f for f in glob.glob(f"{root}/**/*.csv", recursive=True) if os.path.isfile(f)]
    headers = {tuple(next(csv.reader(open(f, encoding="utf-8")), ())) for f in files}
    assert len(headers) == 7
    assert not {"birth_number", "birth_date", "gender", "age_at_loan", "bank", "partner_account", "trans_id"} & {c for h in headers for c in h}
