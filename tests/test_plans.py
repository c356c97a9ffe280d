"""Physical plans: no Python evaluation, partitioned ranking windows, pushed-down ledger scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from scorewright.functions.ranking import row_numbers
from scorewright.operators import features as feat
from scorewright.operators.expert import account_months
from scorewright.operators.monitoring import approx_income_sources
from scorewright.operators.quality import repeated_values
from scorewright.plans import jobs
from scorewright.plans.workspace import workspace
from scorewright.sources.tables import BankTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["build_loan_features", "score_loans", "explain_scores", "validation_summary", "expert_scorecard",
     "recent_transactions", "late_posting_report", "check_constraints", "transaction_behavior_points"],
)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_ranked_scan_windows_are_partitioned_when_split(spark):
    df = spark.range(2000).select(F.col("id"), (F.col("id") % 37).alias("v"))
    plan = plan_of(row_numbers(df, ["v", "id"], rows_per_range=100))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    # The row-level running sum is partitioned by the range id; only the small table of
    # per-range totals may be ordered without a partition key.
    assert any("_range" in w.split("], [")[1] for w in windows if "], [" in w)


def test_window_scan_pushes_date_bound_and_prunes_columns(spark, sf001):
    t = BankTables(spark, sf001)
    win = feat.lookback_window(t.loan.select("loan_id", "account_id", "loan_date"), t.ledger_columns("trans_id", "account_id", "trans_date", "balance"))
    plan = plan_of(win)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "trans.parquet" in line)
    assert "GreaterThanOrEqual(trans_date" in scan and "LessThan(trans_date" in scan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "partner_account" not in schema and "k_symbol" not in schema


def test_window_summary_joins_before_it_removes_repeats_and_never_sorts(spark, sf001):
    months = feat.loan_month_summary(workspace(spark, sf001).window())
    plan = plan_of(months)
    assert "SortAggregate" not in plan
    join = plan.index("Join")
    assert "HashAggregate" in plan[:join] and "HashAggregate" not in plan[join:]


def test_recent_rows_take_one_pass_over_the_ledger(spark, sf001):
    assert plan_of(jobs.recent_transactions(spark, sf001)).count("trans.parquet") == 1


def test_repeated_ids_are_counted_without_shuffling_them(spark):
    ids = [None, None, 0, -1, -1, 32768, 32769, 10**12, 10**12, 10**12]
    table = spark.createDataFrame([(i, str(i)) for i in ids], "id long, name string").repartition(4)
    assert repeated_values(table, "id").first()[0] == repeated_values(table.where("id IS NOT NULL"), "id").first()[0] + 2 == 5
    assert repeated_values(table, "name").first()[0] == 4 and repeated_values(table.limit(0), "id").first()[0] == 0
    plan = plan_of(repeated_values(table, "id"))
    assert not re.search(r"Exchange hashpartitioning\(id#", plan)


def test_monthly_totals_move_the_ledger_once(spark, sf001):
    ledger = workspace(spark, sf001).tables.trans
    plan = plan_of(account_months(ledger))
    assert plan.count("Exchange") == 1, plan
    # Copies are looked for after the shuffle, not in a hash table of a whole file's rows before it.
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_accounts_with_few_partners_have_small_sketches(spark):
    # Made-up transfers: account i has i partners, one account has 3,000, and each row is repeated.
    partners = spark.range(60).select(F.col("id").alias("account_id"), F.explode(F.sequence(F.lit(0), F.col("id"))).alias("n"))
    busy = spark.range(3000).select(F.lit(999).cast("long").alias("account_id"), F.col("id").alias("n"))
    ledger = partners.union(busy).union(partners).select(
        "account_id", F.lit("transfer_in ").alias("operation"), F.lit(None).cast("string").alias("bank"), (F.col("n") + 1).cast("string").alias("partner_account")
    )
    found = approx_income_sources(ledger)
    assert {r.account_id: r.estimate for r in found.where("account_id < 60").collect()} == {i: i + 1 for i in range(60)}
    assert abs(found.where("account_id = 999").first().estimate - 3000) <= 150
    # The older kind of sketch holds all its registers for every account from the first row on.
    assert "hll_sketch_agg" in plan_of(found)
