"""Data-quality reports over the bank tables.

Parquet enforces no keys, references or code domains, so these jobs measure them:
constraint violations, repeated identifiers, raw code values, months missing from a
ledger, rows posted late, and a client view without personal birth numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Code domains of the coded columns: (table, column) -> allowed values. The ledger's
# operation and purpose codes are profiled, not enforced.
CODE_DOMAINS = {
    ("bank_account", "frequency"): ("monthly", "weekly", "after_transaction"),
    ("disposition", "type"): ("OWNER", "DISPONENT"),
    ("card", "type"): ("junior", "classic", "gold"),
    ("loan", "status"): ("A", "B", "C", "D"),
    ("trans", "type"): ("credit", "withdrawal"),
    ("trans", "operation"): ("cash_deposit", "transfer_in", "cash_withdrawal", "card_withdrawal", "transfer_out"),
    ("trans", "k_symbol"): ("interest", "pension", "household", "insurance", "loan_payment", "statement_fee", "penalty_interest"),
    ("income_source", "income_type"): ("salary", "business", "rental", "other"),
    ("loan_application", "status"): ("approved", "rejected", "pending"),
    ("payment_history", "status"): ("on_time", "late", "missed"),
    ("risk_score", "risk_grade"): ("A", "B", "C", "D", "E"),
}

# Columns allowed to be NULL.
NULLABLE = {
    ("district", "inhabitants"),
    ("district", "avg_salary"),
    ("district", "unemployment_95"),
    ("district", "unemployment_96"),
    ("district", "entrepreneurs_per_1000"),
    ("district", "crimes_95"),
    ("district", "crimes_96"),
    ("trans", "operation"),
    ("trans", "k_symbol"),
    ("trans", "bank"),
    ("trans", "partner_account"),
    ("risk_score", "application_id"),
}

# References: (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("bank_account", "district_id", "district", "district_id"),
    ("bank_client", "district_id", "district", "district_id"),
    ("disposition", "client_id", "bank_client", "client_id"),
    ("disposition", "account_id", "bank_account", "account_id"),
    ("card", "disp_id", "disposition", "disp_id"),
    ("loan", "account_id", "bank_account", "account_id"),
    ("trans", "account_id", "bank_account", "account_id"),
    ("income_source", "customer_id", "bank_client", "client_id"),
    ("loan_application", "customer_id", "bank_client", "client_id"),
    ("loan_application", "product_id", "loan_product", "product_id"),
    ("payment_history", "loan_id", "loan", "loan_id"),
    ("risk_score", "customer_id", "bank_client", "client_id"),
    ("risk_score", "application_id", "loan_application", "application_id"),
)

UNIQUE_COLUMNS = (("loan", "account_id"),)

# Coded columns whose values must lie in their domain.
ENUM_COLUMNS = ("frequency", "type", "status", "income_type", "risk_grade")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """``violations``: rows of ``df`` beyond the first of each value of ``column``; NULL is no value.

    Whole numbers are marked in bitmaps of 32,768 neighbouring values, which tasks fill on their
    own and merge, so no single id is shuffled. That suits ids given out in sequence.
    """
    value = F.col(column)
    if not isinstance(df.schema[column].dataType, T.IntegralType):
        return df.agg((F.count(F.lit(1)) - F.count_distinct(value)).alias("violations"))
    marked = df.groupBy(F.bitmap_bucket_number(value).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(value))).alias("_values")
    )
    return marked.agg(F.coalesce(F.sum(F.col("_rows") - F.col("_values")), F.lit(0)).cast("long").alias("violations"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule, column): keys, NULLs, references, uniqueness, codes, ranges.

    Every rule on single rows is part of one aggregate per table. Repeated keys are counted
    with :func:`repeated_values`. Each reference is one anti-join of the child's distinct values
    (pre-aggregated, so a busy account is one row) against the parent's keys.
    """
    parts: list[DataFrame] = []
    for table, df in tables.items():
        key = df.columns[0]
        alone = [("primary_key", key, df)] + [("unique", c, df.where(F.col(c).isNotNull())) for t, c in UNIQUE_COLUMNS if t == table]
        for rule, column, rows in alone:
            names = [F.lit(v).alias(n) for n, v in (("table_name", table), ("rule", rule), ("column_name", column))]
            parts.append(repeated_values(rows, column).select(*names, "violations"))
        checks: list[tuple[str, str, Column]] = [("not_null", c, F.count_if(F.col(c).isNull())) for c in df.columns if (table, c) not in NULLABLE]
        for (t, c), domain in CODE_DOMAINS.items():
            if t == table and c in ENUM_COLUMNS:
                checks.append(("enum", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*domain))))
        checks += [("range", c, F.count_if(cond)) for t, c, cond in range_rules() if t == table]
        wide = df.agg(*[expr.cast("long").alias(f"_{i}") for i, (_, _, expr) in enumerate(checks)])
        entries = [
            F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"_{i}").alias("violations"))
            for i, (rule, col, _) in enumerate(checks)
        ]
        parts.append(wide.select(F.inline(F.array(*entries))))
    for child, col, parent, pkey in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        values = tables[child].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        keys = tables[parent].select(F.col(pkey).alias(col)).distinct()
        missing = values.join(keys, col, "left_anti")
        parts.append(
            missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(child).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(col).alias("column_name"), "violations"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def range_rules() -> list[tuple[str, str, Column]]:
    """Value ranges: past scores on the 300-850 scale, incomes not negative."""
    return [
        ("risk_score", "score_value", (F.col("score_value") < 300) | (F.col("score_value") > 850)),
        ("income_source", "monthly_income", F.col("monthly_income") < 0),
    ]


def duplicate_id_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Identifiers (first column) that occur in more than one row, and their distinct full rows.

    Repeated ids are found from the key column alone; only their rows are compared in full.
    """
    parts = []
    for table, df in tables.items():
        key = df.columns[0]
        repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
        rows = df.join(repeated, key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = rows.groupBy(F.col(key).cast("long").alias("id")).agg(
            F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_variants")
        )
        parts.append(per_id.select(F.lit(table).alias("table_name"), "id", "n_rows", "n_variants"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_consistency_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw values of every coded column with counts and a valid/untrimmed/blank/unknown status."""
    parts = []
    for (table, col), domain in CODE_DOMAINS.items():
        if table not in tables:
            continue
        raw = F.col(col)
        g = tables[table].where(raw.isNotNull()).groupBy(raw.alias("raw_value")).agg(F.count(F.lit(1)).cast("long").alias("n"))
        v = F.col("raw_value")
        status = (
            F.when(v.isin(*domain), F.lit("valid"))
            .when(F.trim(v) == "", F.lit("blank"))
            .when(F.trim(v).isin(*domain), F.lit("untrimmed"))
            .otherwise(F.lit("unknown"))
        )
        parts.append(g.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "raw_value", "n", status.alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def balance_snapshot_gaps(ledger: DataFrame) -> DataFrame:
    """Months with no ledger row between each account's first and last active month.

    Works on the distinct ``(account, month)`` pairs, at most one row per account per
    calendar month, so even the busiest account's window partition stays small.
    """
    months = ledger.select("account_id", F.trunc("trans_date", "month").alias("month")).distinct()
    w = Window.partitionBy("account_id").orderBy("month")
    nxt = months.withColumn("_next", F.lead("month").over(w))
    gap_months = F.months_between(F.col("_next"), F.col("month")).cast("int") - 1
    gaps = nxt.where(F.col("_next").isNotNull() & (gap_months > 0)).select("account_id", "month", gap_months.alias("gap_length"))
    return gaps.select(
        "account_id",
        F.explode(F.sequence(F.lit(1), F.col("gap_length"))).alias("_i"),
        "month",
        "gap_length",
    ).select("account_id", F.add_months(F.col("month"), F.col("_i")).alias("month"), F.col("gap_length").cast("int").alias("gap_length"))


def masked_client_view(clients: DataFrame) -> DataFrame:
    """Clients with the birth number masked to its year: ``YY****`` and ``1900 + YY``."""
    bn = F.trim(F.col("birth_number"))
    yy = F.substring(bn, 1, 2)
    return clients.select(
        "client_id",
        "district_id",
        F.concat(yy, F.lit("****")).alias("masked_birth_number"),
        (F.lit(1900) + yy.try_cast("int")).cast("int").alias("birth_year"),
    )


def late_posting_report(ledger: DataFrame, block_ids: int = 1_000_000) -> DataFrame:
    """Rows posted after rows with later dates on the same account, with their lag in days.

    The running maximum of earlier-posted dates is computed in two levels: within
    blocks of ``block_ids`` consecutive ``trans_id`` values per account, then across
    an account's blocks. Neither window partition grows with the busiest account's
    whole ledger.
    """
    t = ledger.select("trans_id", "account_id", "trans_date").withColumn(
        "_blk", F.floor(F.col("trans_id") / F.lit(block_ids)).cast("long")
    )
    within = Window.partitionBy("account_id", "_blk").orderBy("trans_id").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_in_block", F.max("trans_date").over(within))
    blocks = t.groupBy("account_id", "_blk").agg(F.max("trans_date").alias("_bmax"))
    across = Window.partitionBy("account_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_bmax").over(across)).drop("_bmax")
    j = t.join(blocks, ["account_id", "_blk"])
    prev = F.greatest(F.col("_in_block"), F.col("_before"))
    return j.where(prev > F.col("trans_date")).select(
        "trans_id", "account_id", "trans_date", F.datediff(prev, F.col("trans_date")).cast("int").alias("lag_days")
    )
