"""Weekly balances of every account, without gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.operators.features import closing_balance

WEEK = 7


def _snapshot(date: Column, as_of: dt.date) -> Column:
    """The first snapshot date on or after a date; snapshots lie whole weeks before ``as_of``."""
    return F.date_sub(F.lit(as_of), (F.floor(F.datediff(F.lit(as_of), date) / WEEK) * WEEK).cast("int"))


def weekly_balances(accounts: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """``account_id, snapshot_date, closing_balance`` for each week since an account was opened.

    A week without ledger rows repeats the balance before it; before the first row the balance is
    NULL. The ledger is first reduced to one balance per account and active week, and each of
    these is then repeated until the next, so a busy account weighs no more than any other.
    """
    opened = accounts.where(F.col("open_date") <= F.lit(as_of)).select("account_id", _snapshot(F.col("open_date"), as_of).alias("first"))
    week = _snapshot(F.col("trans_date"), as_of).alias("week")
    active = ledger.where(F.col("trans_date") <= F.lit(as_of)).groupBy("account_id", week).agg(closing_balance().alias("closing_balance"))
    following = F.lead("week").over(Window.partitionBy("account_id").orderBy("week"))
    held = active.withColumn("until", F.coalesce(F.date_sub(following, WEEK), F.lit(as_of)))
    held = held.join(opened, "account_id").select("account_id", F.greatest("week", "first").alias("since"), "until", "closing_balance")
    before = opened.join(active.groupBy("account_id").agg(F.min("week").alias("week")), "account_id", "left").select(
        "account_id", F.col("first").alias("since"), F.coalesce(F.date_sub("week", WEEK), F.lit(as_of)).alias("until"), F.lit(None).cast("decimal(12,2)").alias("closing_balance")
    )
    spans = held.unionByName(before).where(F.col("since") <= F.col("until"))
    dates = F.sequence("since", "until", F.expr(f"INTERVAL {WEEK} DAYS"))
    return spans.select("account_id", F.explode(dates).alias("snapshot_date"), "closing_balance")
