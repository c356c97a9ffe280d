"""Loading the bank's raw delimited export into typed tables.

The export is Latin-1 text with ``;`` separators, a header and quoted fields. Dates
are ``YYMMDD`` text of the 1900s, codes are the bank's native (Czech) code words,
and missing district figures are ``?``. Every step is a column expression over a
text DataFrame read with an explicit all-string schema; nothing is parsed row by row
in Python.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scorewright.functions.dates import birth_number_parts, yymmdd_to_date
from scorewright.operators.features import is_bad
from scorewright.session import mark_published, publish_root
from scorewright.sources.tables import distinct_by_key

# Native code words of the export and their English codes.
FREQUENCY_CODES = {
    "POPLATEK MESICNE": "monthly",
    "POPLATEK TYDNE": "weekly",
    "POPLATEK PO OBRATU": "after_transaction",
}
TYPE_CODES = {
    "PRIJEM": "credit",
    "VYDAJ": "withdrawal",
    "VYBER": "withdrawal",
}
OPERATION_CODES = {
    "VKLAD": "cash_deposit",
    "PREVOD Z UCTU": "transfer_in",
    "VYBER": "cash_withdrawal",
    "VYBER KARTOU": "card_withdrawal",
    "PREVOD NA UCET": "transfer_out",
}
K_SYMBOL_CODES = {
    "POJISTNE": "insurance",
    "SLUZBY": "statement_fee",
    "UROK": "interest",
    "SANKC. UROK": "penalty_interest",
    "SIPO": "household",
    "DUCHOD": "pension",
    "UVER": "loan_payment",
    "LEASING": "leasing",
}

# Columns read from each raw file, in the order of the typed table.
RAW_COLUMNS = {
    "district": ("A1", "A2", "A3", "A4", "A11", "A12", "A13", "A14", "A15", "A16"),
    "account": ("account_id", "district_id", "frequency", "date"),
    "client": ("client_id", "birth_number", "district_id"),
    "disp": ("disp_id", "client_id", "account_id", "type"),
    "card": ("card_id", "disp_id", "type", "issued"),
    "loan": ("loan_id", "account_id", "date", "amount", "duration", "payments", "status"),
    "trans": ("trans_id", "account_id", "date", "type", "operation", "amount", "balance", "k_symbol", "bank", "account"),
    "order": ("order_id", "account_id", "bank_to", "account_to", "amount", "k_symbol"),
}


def ingest_delimited(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a ``;``-separated Latin-1 file with a header as all-text columns."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (
        spark.read.option("header", True)
        .option("sep", ";")
        .option("encoding", "ISO-8859-1")
        .option("quote", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
        .schema(schema)
        .csv(path)
    )


def clean_text(col: Column) -> Column:
    """Trimmed text; blank becomes NULL."""
    t = F.trim(col)
    return F.when(t != "", t)


def clean_number(col: Column, type_name: str) -> Column:
    """Trimmed number text cast to ``type_name``; blank and ``?`` become NULL."""
    t = clean_text(col)
    return F.when(t != "?", t).try_cast(type_name)


def translate_codes(col: Column, codes: dict[str, str]) -> Column:
    """Native code word to English code; blank is NULL, unknown words pass through trimmed."""
    t = clean_text(col)
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, t), t)


def decode_dates(col: Column) -> Column:
    """``YYMMDD`` text (any suffix ignored) as a 19xx date."""
    return yymmdd_to_date(col)


def label_outcomes(loans: DataFrame) -> DataFrame:
    """Adds ``is_bad``: status B (finished, unpaid) or D (running, in debt)."""
    return loans.withColumn("is_bad", is_bad(F.col("status")))


def typed_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight typed tables from the raw text tables (keyed by raw file name)."""
    d = raw["district"]
    district = d.select(
        clean_number(F.col("A1"), "long").alias("district_id"),
        clean_text(F.col("A2")).alias("name"),
        clean_text(F.col("A3")).alias("region"),
        clean_number(F.col("A4"), "int").alias("inhabitants"),
        clean_number(F.col("A11"), "decimal(10,2)").alias("avg_salary"),
        clean_number(F.col("A12"), "decimal(5,2)").alias("unemployment_95"),
        clean_number(F.col("A13"), "decimal(5,2)").alias("unemployment_96"),
        clean_number(F.col("A14"), "int").alias("entrepreneurs_per_1000"),
        clean_number(F.col("A15"), "int").alias("crimes_95"),
        clean_number(F.col("A16"), "int").alias("crimes_96"),
    )
    a = raw["account"]
    account = a.select(
        clean_number(F.col("account_id"), "long").alias("account_id"),
        clean_number(F.col("district_id"), "long").alias("district_id"),
        translate_codes(F.col("frequency"), FREQUENCY_CODES).alias("frequency"),
        decode_dates(F.col("date")).alias("open_date"),
    )
    c = raw["client"]
    birth, gender = birth_number_parts(F.col("birth_number"))
    client = c.select(
        clean_number(F.col("client_id"), "long").alias("client_id"),
        clean_text(F.col("birth_number")).alias("birth_number"),
        clean_number(F.col("district_id"), "long").alias("district_id"),
        birth.alias("birth_date"),
        gender.alias("gender"),
    )
    dp = raw["disp"]
    disposition = dp.select(
        clean_number(F.col("disp_id"), "long").alias("disp_id"),
        clean_number(F.col("client_id"), "long").alias("client_id"),
        clean_number(F.col("account_id"), "long").alias("account_id"),
        clean_text(F.col("type")).alias("type"),
    )
    cd = raw["card"]
    card = cd.select(
        clean_number(F.col("card_id"), "long").alias("card_id"),
        clean_number(F.col("disp_id"), "long").alias("disp_id"),
        clean_text(F.col("type")).alias("type"),
        decode_dates(F.col("issued")).alias("issued_date"),
    )
    ln = raw["loan"]
    loan = label_outcomes(
        ln.select(
            clean_number(F.col("loan_id"), "long").alias("loan_id"),
            clean_number(F.col("account_id"), "long").alias("account_id"),
            decode_dates(F.col("date")).alias("loan_date"),
            clean_number(F.col("amount"), "decimal(12,2)").alias("amount"),
            clean_number(F.col("duration"), "int").alias("duration_months"),
            clean_number(F.col("payments"), "decimal(12,2)").alias("monthly_payment"),
            clean_text(F.col("status")).alias("status"),
        )
    )
    t = raw["trans"]
    partner = clean_text(F.col("account"))
    trans = t.select(
        clean_number(F.col("trans_id"), "long").alias("trans_id"),
        clean_number(F.col("account_id"), "long").alias("account_id"),
        decode_dates(F.col("date")).alias("trans_date"),
        translate_codes(F.col("type"), TYPE_CODES).alias("type"),
        translate_codes(F.col("operation"), OPERATION_CODES).alias("operation"),
        clean_number(F.col("amount"), "decimal(12,2)").alias("amount"),
        clean_number(F.col("balance"), "decimal(12,2)").alias("balance"),
        translate_codes(F.col("k_symbol"), K_SYMBOL_CODES).alias("k_symbol"),
        clean_text(F.col("bank")).alias("bank"),
        F.when(partner != "0", partner).alias("partner_account"),
    )
    order = raw["order"].select(
        clean_number(F.col("order_id"), "long").alias("order_id"),
        clean_number(F.col("account_id"), "long").alias("account_id"),
        clean_text(F.col("bank_to")).alias("bank_to"),
        clean_text(F.col("account_to")).alias("account_to"),
        clean_number(F.col("amount"), "decimal(12,2)").alias("amount"),
        translate_codes(F.col("k_symbol"), K_SYMBOL_CODES).alias("k_symbol"),
    )
    return {
        "district": distinct_by_key(district, ["district_id"]),
        "bank_account": distinct_by_key(account, ["account_id"]),
        "bank_client": distinct_by_key(client, ["client_id"]),
        "disposition": distinct_by_key(disposition, ["disp_id"]),
        "card": distinct_by_key(card, ["card_id"]),
        "loan": distinct_by_key(loan, ["loan_id"]),
        "trans": distinct_by_key(trans, ["trans_id"]),
        "standing_order": distinct_by_key(order, ["order_id"]),
    }


def load_bank_tables(spark: SparkSession, raw_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Read ``{raw_dir}/{name}.asc`` for the eight files and publish typed Parquet tables.

    Each run writes a new version folder under ``out_dir``, published once all eight
    tables are written; the newest published version replaces earlier output for
    readers, and rerunning gives the same tables. A version folder is a data folder that
    every job can read. Returns the stored typed tables.
    """
    raw = {name: ingest_delimited(spark, os.path.join(raw_dir, f"{name}.asc"), cols) for name, cols in RAW_COLUMNS.items()}
    version = publish_root(spark, out_dir)
    out = {}
    for name, df in typed_tables(raw).items():
        path = os.path.join(version, f"{name}.parquet")
        df.write.mode("errorifexists").parquet(path)
        out[name] = spark.read.parquet(path)
    mark_published(spark, version)
    return out
