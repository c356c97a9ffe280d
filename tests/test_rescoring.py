"""Looking back over stored monthly totals equals reading the ledger; scores at other days follow."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scorewright.operators import features as feat
from scorewright.plans.workspace import workspace
from scorewright.session import new_run_dir
from scorewright.sources.account_history import look_back, write_account_history


def rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_totals_equal_the_ledger(spark, folder):
    ws = workspace(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    days = F.array(*[F.lit(d) for d in (dt.date(1996, 2, 29), dt.date(1997, 1, 1), dt.date(1997, 12, 31), dt.date(1993, 1, 1))])
    loans = ws.loan_keys().withColumn("loan_date", F.explode(F.array_append(days, F.col("loan_date"))))
    loans = loans.withColumn("loan_id", F.struct("loan_id", "loan_date")).distinct()
    months, sources = look_back(loans, ws.history())
    window = feat.lookback_window(loans, ws.tables.ledger)
    assert rows(months) == rows(feat.loan_month_summary(window))
    # Loans whose window has rows but no partner count zero sources, or have no row.
    expected = {tuple(r) for r in feat.income_sources(window).collect() if r.income_sources}
    assert {tuple(r) for r in sources.collect() if r.income_sources} == expected and expected


def test_repeated_ledger_rows_count_once_in_the_history(spark, sf001):
    ledger = workspace(spark, sf001).tables.trans.where("account_id % 50 = 0")
    once, twice = [write_account_history(rows, new_run_dir(spark, "history")) for rows in (ledger.distinct(), ledger.union(ledger))]
    assert rows(once.months) == rows(twice.months) and rows(once.partners) == rows(twice.partners)
    assert once.ledger.count() == twice.ledger.count() > 0
