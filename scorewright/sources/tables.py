"""Typed bank tables stored as Parquet, one file or folder per table.

``BankTables`` reads each table lazily from ``{root}/{name}.parquet``. Reads stay
lazy DataFrames, so filters and column choices of the consuming job reach the
Parquet scan. The ledger can hold repeated rows (same ``trans_id``, equal in every
column), and so can the payment record; :func:`distinct_by_key` removes them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The twelve tables of the bank data set, in load order.
BANK_TABLES = (
    "district",
    "bank_account",
    "bank_client",
    "disposition",
    "card",
    "loan",
    "trans",
    "income_source",
    "loan_product",
    "loan_application",
    "payment_history",
    "risk_score",
)


# The date from which a row of a table exists.
KNOWN_SINCE = {
    "bank_account": "open_date",
    "card": "issued_date",
    "loan": "loan_date",
    "trans": "trans_date",
    "income_source": "effective_date",
    "loan_application": "application_date",
    "payment_history": "due_date",
    "risk_score": "score_date",
}


class BankTables:
    """Lazy access to the bank tables under one folder.

    With ``as_of``, rows dated later don't exist, nor do the holders of accounts opened later.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | None = None):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            table = self.spark.read.parquet(self.path(name))
            if self.as_of and name in KNOWN_SINCE:
                table = table.where(F.col(KNOWN_SINCE[name]) <= F.lit(self.as_of))
            if self.as_of and name == "disposition":
                table = table.join(self.table("bank_account").select("account_id"), "account_id", "left_semi").select(*table.columns)
            self._cache[name] = table
        return self._cache[name]

    def known_at(self, as_of: dt.date) -> BankTables:
        """The same tables as they stood at the end of a day."""
        return BankTables(self.spark, self.root, as_of)

    def __getattr__(self, name: str) -> DataFrame:
        if name in BANK_TABLES:
            return self.table(name)
        raise AttributeError(name)

    @property
    def ledger(self) -> DataFrame:
        """The ledger with each ``trans_id`` once."""
        return exact_copies_removed(self.table("trans"))

    def ledger_columns(self, *cols: str) -> DataFrame:
        """Chosen ledger columns (``trans_id`` among them) with each ``trans_id`` once."""
        return exact_copies_removed(self.table("trans"), cols)

    @property
    def payments(self) -> DataFrame:
        """The payment record with each ``payment_id`` once."""
        return exact_copies_removed(self.table("payment_history"))


# Rows whose hash table stays well within a task's share of memory.
ROWS_PER_TASK = 250_000


def exact_copies_removed(df: DataFrame, cols: Sequence[str] | None = None, together: Sequence[str] | None = None) -> DataFrame:
    """Rows of a table whose repeated keys are exact copies, each once.

    Because copies agree in every column, a ``distinct`` over the chosen columns
    (which must include the key) keeps one row per key, and lets filters on any column reach
    the Parquet scan. Rows are shuffled first: copies are few, so a hash table of nearly all
    rows of a large file before the shuffle would only spill. By default rows are dealt by all
    columns, so one busy account cannot overload a task. Rows equal in the columns ``together``
    share a partition, and grouping by them needs no further shuffle. Rows are counted for this,
    since partitions sized by their compressed bytes hold millions of rows, whose hash tables spill.
    """
    rows = df.select(*cols) if cols else df
    if together is None:
        return rows.repartition(*rows.columns).distinct()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
    return rows.repartition(tasks, *together).distinct()


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows sharing a key may differ."""
    return df.dropDuplicates(list(keys))


def clean_code(col: Column) -> Column:
    """A coded text value trimmed of spaces; blank becomes NULL. Case is kept."""
    t = F.trim(col)
    return F.when(t != "", t)
