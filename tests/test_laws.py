"""Laws the jobs promise, checked on the test tables with rows added by the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from scorewright.operators import features as feat
from scorewright.sources.tables import BankTables
from tests.frames import same_rows


def _features(tables: BankTables, ledger, rows_per_range=2_000_000):
    return feat.loan_features(
        tables.loan, tables.bank_account, tables.disposition, tables.bank_client, tables.card, tables.district,
        ledger, rows_per_range=rows_per_range,
    )


def test_no_feature_changes_when_rows_on_or_after_the_loan_date_are_added(spark, sf001):
    t = BankTables(spark, sf001)
    base = t.ledger_columns(*feat.LEDGER_COLUMNS)
    loans = t.loan.groupBy("account_id").agg(F.max("loan_date").alias("loan_date"), F.max("loan_id").alias("loan_id"))
    # Rows made up for the test: for every account, a penalty row overdrawing it on its latest
    # loan date and a large credit a day later, with fresh trans_ids. Being on or after every
    # loan date of the account, they lie outside every window.
    extra = loans.select(
        (F.lit(10**12) + F.col("loan_id") * 2).alias("trans_id"),
        "account_id",
        F.col("loan_date").alias("trans_date"),
        F.lit("withdrawal").alias("type"),
        F.lit(None).cast("string").alias("operation"),
        F.lit(999.0).cast("decimal(12,2)").alias("amount"),
        F.lit(-99999.0).cast("decimal(12,2)").alias("balance"),
        F.lit("penalty_interest").alias("k_symbol"),
        F.lit(None).cast("string").alias("bank"),
        F.lit(None).cast("string").alias("partner_account"),
    ).unionByName(
        loans.select(
            (F.lit(10**12) + F.col("loan_id") * 2 + 1).alias("trans_id"),
            "account_id",
            F.date_add("loan_date", 1).alias("trans_date"),
            F.lit("credit").alias("type"),
            F.lit("transfer_in").alias("operation"),
            F.lit(50000.0).cast("decimal(12,2)").alias("amount"),
            F.lit(50000.0).cast("decimal(12,2)").alias("balance"),
            F.lit(None).cast("string").alias("k_symbol"),
            F.lit("XY").alias("bank"),
            F.lit("123").alias("partner_account"),
        )
    )
    before = [tuple(r) for r in _features(t, base).collect()]
    after = [tuple(r) for r in _features(t, base.unionByName(extra)).collect()]
    ok, why = same_rows(before, after, rel=0, abs_tol=0)
    assert ok, why


def test_features_do_not_depend_on_range_partitioning(spark, odd_dir):
    t = BankTables(spark, odd_dir)
    ledger = t.ledger_columns(*feat.LEDGER_COLUMNS)
    one = [tuple(r) for r in _features(t, ledger).collect()]
    many = [tuple(r) for r in _features(t, ledger.repartition(7), rows_per_range=5).collect()]
    ok, why = same_rows(one, many, rel=0, abs_tol=0)
    assert ok, why


def test_split_law_every_train_date_precedes_every_test_date(spark, sf001):
    t = BankTables(spark, sf001)
    split = feat.time_split(feat.anchored_loans(t.loan, t.bank_account), rows_per_range=7)
    row = split.agg(
        F.max(F.when(F.col("split") == "train", F.col("loan_date"))).alias("last_train"),
        F.min(F.when(F.col("split") == "test", F.col("loan_date"))).alias("first_test"),
        F.count_distinct("rank").alias("ranks"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row["last_train"] <= row["first_test"]
    assert row["ranks"] == row["n"]
    assert os.path.isdir(sf001)
