"""Whitespace-separated credit-application records.

Each line holds 21 fields separated by runs of white space. Zero-based fields 1, 4,
12 and 20 are the duration in months, the amount, the applicant's age in years and
the class (2 = bad). Lines with another number of fields are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Number of fields of a record and the positions read from it.
N_FIELDS = 21
DURATION_FIELD = 1
AMOUNT_FIELD = 4
AGE_FIELD = 12
CLASS_FIELD = 20
BAD_CLASS = 2


def split_records(lines: DataFrame) -> DataFrame:
    """``value`` lines to ``fields`` arrays split on runs of white space, with ``n_fields``."""
    fields = F.split(F.trim(F.col("value")), r"\s+")
    cleaned = F.when(F.trim(F.col("value")) == "", F.array()).otherwise(fields)
    return lines.select("value", cleaned.alias("fields")).withColumn("n_fields", F.size("fields"))


def parse_credit_applications(lines: DataFrame, key_prefix: str = "") -> tuple[DataFrame, DataFrame]:
    """``(records, rejected)``: typed records and the lines without 21 fields.

    ``records`` has ``record_key`` (field 0 without ``key_prefix``, as a long when
    numeric), ``duration_months``, ``amount``, ``age_years`` and ``is_bad``.
    """
    s = split_records(lines)
    ok = s.where(F.col("n_fields") == N_FIELDS)
    rejected = s.where(F.col("n_fields") != N_FIELDS).select("value", "n_fields")
    key = F.col("fields")[0]
    if key_prefix:
        key = F.when(key.startswith(key_prefix), F.substring(key, len(key_prefix) + 1, 1 << 20))
    records = ok.select(
        key.try_cast("long").alias("record_key"),
        F.col("fields")[DURATION_FIELD].try_cast("int").alias("duration_months"),
        F.col("fields")[AMOUNT_FIELD].try_cast("long").alias("amount"),
        F.col("fields")[AGE_FIELD].try_cast("int").alias("age_years"),
        (F.col("fields")[CLASS_FIELD].try_cast("int") == BAD_CLASS).alias("is_bad"),
    )
    return records, rejected


def ingest_credit_applications(spark: SparkSession, path: str, key_prefix: str = "") -> DataFrame:
    """Read the text file(s) at ``path`` and return the typed records."""
    records, _ = parse_credit_applications(spark.read.text(path), key_prefix)
    return records
