"""Applications score like the loans they ask for; the yearly backtest looks only backwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scorewright.operators.backtest import yearly_refit_backtest
from scorewright.operators.features import account_owner
from scorewright.plans.workspace import workspace
from scorewright.sources.tables import BankTables
from scorewright.streaming.application_stream import score_applications


def test_an_application_scores_like_the_same_loan(spark, sf001):
    ws = workspace(spark, sf001)
    tables = BankTables(spark, sf001)
    owner = account_owner(tables.disposition).select("account_id", F.col("owner_client_id").alias("customer_id"))
    single = owner.groupBy("customer_id").agg(F.count("*").alias("k")).where("k = 1").select("customer_id")
    loans = tables.loan.join(owner, "account_id").join(single, "customer_id")
    # Made-up applications: every loan asked for again, as a product with that loan's term.
    tables._cache["loan_product"] = loans.select(F.col("loan_id").alias("product_id"), F.col("duration_months").alias("tenor_months"))
    asked = loans.select(
        F.col("loan_id").alias("application_id"),
        "customer_id",
        F.col("loan_id").alias("product_id"),
        F.col("loan_date").alias("application_date"),
        F.col("amount").alias("requested_amount"),
    )
    nobody = asked.limit(1).withColumn("application_id", F.lit(-1).cast("long")).withColumn("customer_id", F.lit(-1).cast("long"))
    found = {r["application_id"]: r for r in score_applications(asked.unionByName(nobody), tables, ws.history(), ws.model()).collect()}
    expected = {r["loan_id"]: (r["score"], r["grade"]) for r in ws.scored().collect()}
    assert len(found) == loans.count() + 1
    unscored = found.pop(-1)
    assert unscored["score"] is None and unscored["decision_two_way"] is None
    scored = {k: (r["score"], r["grade"]) for k, r in found.items() if r["score"] is not None}
    assert scored and scored == {k: v for k, v in expected.items() if k in found}


def test_backtest_of_a_year_ignores_later_loans(spark, sf001):
    features = workspace(spark, sf001).features()
    rows = {r["year"]: r for r in yearly_refit_backtest(features).collect()}
    assert sum(r["n"] for r in rows.values()) == features.count()
    assert all(r["n_train"] == sum(o["n"] for y, o in rows.items() if y < year) for year, r in rows.items())
    assert rows[min(rows)]["gini"] is None and any(r["gini"] is not None for r in rows.values())
    cut = max(rows)
    earlier = yearly_refit_backtest(features.where(F.col("loan_date") < dt.date(cut, 1, 1))).collect()
    assert {r["year"]: r for r in earlier} == {y: r for y, r in rows.items() if y < cut}


def test_backtest_without_loans_is_empty(spark, sf001):
    assert yearly_refit_backtest(workspace(spark, sf001).features().where("false")).count() == 0
