"""The checked learned-scorecard flow.

features -> check -> fit -> check -> score -> validate -> check. Each stage's table is
written to the output folder before its check runs, a failed or NULL check stops the
run with :class:`~scorewright.operators.checks.CheckFailed`, and a rerun overwrites
every stage's output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators import checks, validation
from scorewright.operators.features import LEDGER_COLUMNS, loan_features
from scorewright.operators.fit import fit_scorecard
from scorewright.operators.scoring import score_loans, shrink_points
from scorewright.plans.workspace import Workspace, write_stage
from scorewright.session import mark_published, publish_root, shared_dir
from scorewright.sources.model_store import model_tables
from scorewright.sources.tables import BankTables


def validation_views(ws: Workspace) -> dict[str, DataFrame]:
    """Writes the four validation views of the workspace's scores and returns them."""
    scored = ws.scored()
    feats = ws.features()
    rpr = ws.params.rows_per_range
    views = {
        "validation_summary": validation.validation_summary(scored, rpr),
        "validation_by_grade": validation.validation_by_grade(scored),
        "validation_finished": validation.validation_finished(scored.join(feats.select("loan_id", "loan_date"), "loan_id"), rows_per_range=rpr),
        "validation_history": validation.validation_history(scored.join(feats.select("loan_id", "history_months"), "loan_id")),
    }
    return {name: ws.stage(name, lambda df=df: df) for name, df in views.items()}


def score_checks(ws: Workspace) -> DataFrame:
    """The score check suite of a workspace."""
    summary = validation.validation_summary(ws.scored(), ws.params.rows_per_range)
    row = summary.where("split = 'train'").select("gini").first()
    train_gini = row["gini"] if row else None
    n = ws.features().count()
    return checks.check_scores(ws.scored(), ws.points(), ws.model(), n, train_gini)


def run_checked_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole checked flow over the tables in ``data_dir``; returns the validation summary.

    ``out_dir`` defaults to a folder of the shared working folder named after the input.
    Each run writes a new version folder under it and marks it published once every
    check has passed, so a rerun replaces what readers of the latest version see.
    """
    if out_dir is None:
        tag = os.path.basename(os.path.normpath(data_dir)) or "data"
        out_dir = os.path.join(shared_dir(spark).rstrip("/"), "scorewright", "checked_scorecard", tag)
    version = publish_root(spark, out_dir)
    t = BankTables(spark, data_dir)
    ws = Workspace(spark, data_dir)

    def stage(name: str) -> str:
        return os.path.join(version, name)

    feats = write_stage(
        loan_features(
            t.loan, t.bank_account, t.disposition, t.bank_client, t.card, t.district,
            t.ledger_columns(*LEDGER_COLUMNS), rows_per_range=ws.params.rows_per_range,
        ),
        stage("loan_features"),
    )
    checks.assert_checks("check_features", write_stage(checks.check_features(feats), stage("check_features")))

    model = fit_scorecard(feats, ws.params)
    for name, df in model_tables(spark, model).items():
        write_stage(df.coalesce(1), stage(f"model/{name}"))
    checks.assert_checks("check_model", write_stage(checks.check_model(model, ws.params.min_gini), stage("check_model")))

    scored = write_stage(score_loans(feats, model, keep_raw=True), stage("loan_score"))
    points = write_stage(shrink_points(feats, model), stage("loan_metric_points"))
    rpr = ws.params.rows_per_range
    summary = write_stage(validation.validation_summary(scored, rpr), stage("validation_summary"))
    write_stage(validation.validation_by_grade(scored), stage("validation_by_grade"))
    write_stage(validation.validation_finished(scored.join(feats.select("loan_id", "loan_date"), "loan_id"), rows_per_range=rpr), stage("validation_finished"))
    write_stage(validation.validation_history(scored.join(feats.select("loan_id", "history_months"), "loan_id")), stage("validation_history"))

    row = summary.where("split = 'train'").select("gini").first()
    suite = checks.check_scores(scored, points, model, feats.count(), row["gini"] if row else None)
    checks.assert_checks("check_scores", write_stage(suite, stage("check_scores")))
    mark_published(spark, version)
    return summary
