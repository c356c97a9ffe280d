"""The ledger by calendar month with monthly totals per account, to look back a year from any day.

Features of a loan need the 365 days before it. Most of these days lie in whole calendar
months, whose totals are stored once for all loans to come. Only the days before the first
whole month and after the last one are read from the ledger itself, and only the folders of
their months are opened.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.dates import month_start
from scorewright.operators import features as feat
from scorewright.sources.tables import exact_copies_removed

FILES_PER_MONTH = 8
PARTNER_COLUMNS = ("account_id", "month", "operation", "bank", "partner_account")


@dataclass(frozen=True)
class AccountHistory:
    """``ledger`` rows with their ``month``, ``months`` of totals and paying ``partners`` per account and month."""

    ledger: DataFrame
    months: DataFrame
    partners: DataFrame


def write_account_history(ledger: DataFrame, path: str) -> AccountHistory:
    """Store the history of a ledger, which may repeat rows, at a new ``path``, each ``trans_id`` once.

    Ledger rows move once: dealt by month and a hash of the account, copies meet, each month gets
    few files, and an account's month lies in one of them, so its totals are nearly complete
    when they are shuffled. Partners are rows, not lists, so an account may have any number of them.
    """
    spark = ledger.sparkSession

    def store(df: DataFrame, name: str, *by: str) -> DataFrame:
        df.write.partitionBy(*by).parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    part = F.pmod(F.xxhash64("account_id"), F.lit(FILES_PER_MONTH)).alias("part")
    rows = ledger.select(*feat.LEDGER_COLUMNS, month_start(F.col("trans_date")).alias("month"), part)
    stored = store(exact_copies_removed(rows, together=["month", "part"]).drop("part"), "ledger", "month")
    transfers = feat.incoming_transfers(stored).withColumn("month", month_start(F.col("trans_date")))
    return AccountHistory(
        stored,
        store(feat.loan_month_summary(stored, "account_id"), "months"),
        store(transfers.select(*PARTNER_COLUMNS).distinct(), "partners"),
    )


def edge_rows(months: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows in the parts of a window that are no whole month, with ``loan_id`` and ``loan_date``.

    The calendar months that occur, at most a few hundred, go to the scan as a list.
    """
    wanted = [r[0] for r in months.select("month").distinct().collect()]
    dated = ledger.where(F.col("month").isin(wanted)) if wanted else ledger.where(F.lit(False))
    inside = (F.col("trans_date") >= F.col("since")) & (F.col("trans_date") < F.col("loan_date"))
    return dated.join(months, ["account_id", "month"]).where(inside)


def look_back(loans: DataFrame, history: AccountHistory, days: int = feat.WINDOW_DAYS) -> tuple[DataFrame, DataFrame]:
    """Monthly summary and income sources of every loan's window, as from the ledger alone.

    ``loans`` needs ``loan_id, account_id, loan_date``. The results equal
    :func:`~scorewright.operators.features.loan_month_summary` and
    :func:`~scorewright.operators.features.income_sources` over the lookback window.
    """
    since = F.date_sub("loan_date", days)
    touched = F.sequence(month_start(since), month_start(F.date_sub("loan_date", 1)), F.expr("INTERVAL 1 MONTH"))
    months = loans.select("loan_id", "account_id", "loan_date", since.alias("since"), F.explode(touched).alias("month"))
    whole: Column = (F.col("month") >= F.col("since")) & (F.add_months("month", 1) <= F.col("loan_date"))
    full = months.where(whole).select("loan_id", "account_id", "month")
    edges = edge_rows(months.where(~whole), history.ledger)
    totals = full.join(history.months, ["account_id", "month"])
    summary = feat.loan_month_summary(edges)
    partners = full.join(history.partners, ["account_id", "month"]).select("loan_id", *PARTNER_COLUMNS[2:])
    return (
        totals.select(*summary.columns).unionByName(summary),
        feat.income_sources(partners.unionByName(edges.select("loan_id", *PARTNER_COLUMNS[2:]))),
    )


def features_at(loans: DataFrame, tables, history: AccountHistory) -> DataFrame:
    """The feature table of loans that no model is fitted on, from stored monthly totals.

    ``tables`` are the :class:`~scorewright.sources.tables.BankTables`. ``loan_id`` may be of
    any type that tells the rows apart, such as a struct of a loan and a day.
    """
    months, sources = look_back(loans, history)
    return feat.loan_features(
        loans,
        tables.bank_account,
        tables.disposition,
        tables.bank_client,
        tables.card,
        tables.district,
        history.ledger,
        months=months,
        sources=sources,
        split=loans.select("loan_id", F.lit("new").alias("split")),
    )
