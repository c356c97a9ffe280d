"""Exporting scorecard results as header CSV files without personal data.

Seven tables are exported, each as a folder of UTF-8 CSV parts with a header: loan
scores, metrics per loan, points per loan and metric, bands, weights, metric
evidence and results by grade. Each file keeps an explicit allow-list of columns,
and a guard refuses any column that could carry ledger rows or personal data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from scorewright.session import mark_published, publish_root

# Columns that must never leave the bank in an export.
FORBIDDEN_COLUMNS = frozenset(
    {"birth_number", "birth_date", "age_at_loan", "age", "gender", "bank", "partner_account", "trans_id", "balance"}
)

# Column allow-list of each exported file.
EXPORT_COLUMNS = {
    "loan_scores": (
        "loan_id", "split", "score", "grade", "approved", "status", "is_bad",
        "loan_date", "amount", "duration_months", "monthly_payment",
    ),
    "loan_metrics": (
        "loan_id", "split", "months_observed", "history_months", "penalty_events", "negative_balance_events",
        "monthly_inflow", "income_sources", "dti", "min_balance", "balance_volatility", "balance_trend",
        "spend_to_income", "has_card", "joint_account", "district_unemployment",
    ),
    "loan_points": ("loan_id", "metric", "band_points", "avg_points", "points"),
    "bands": ("metric", "band", "lower", "upper", "points", "bad_rate", "n_train"),
    "weights": ("metric", "criterion", "strength", "weight", "null_band", "window_metric"),
    "evidence": ("metric", "criterion", "gini_train", "gini_all", "bad_rate_q1", "bad_rate_q2", "bad_rate_q3", "bad_rate_q4", "verdict", "reason"),
    "results_by_grade": ("split", "grade", "n", "n_bad", "bad_rate", "share"),
}

LOAN_SCORES_SCHEMA = StructType(
    [
        StructField("loan_id", LongType()),
        StructField("split", StringType()),
        StructField("score", DoubleType()),
        StructField("grade", StringType()),
        StructField("approved", BooleanType()),
        StructField("status", StringType()),
        StructField("is_bad", BooleanType()),
        StructField("loan_date", DateType()),
        StructField("amount", DecimalType(12, 2)),
        StructField("duration_months", IntegerType()),
        StructField("monthly_payment", DecimalType(12, 2)),
    ]
)


def export_tables(results: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each result with its allow-listed columns as header CSV; returns the paths.

    The seven files go to a new version folder under ``out_dir``, published when all
    are written.
    """
    spark = next(iter(results.values())).sparkSession
    version = publish_root(spark, out_dir)
    paths = {}
    for name, columns in EXPORT_COLUMNS.items():
        bad = FORBIDDEN_COLUMNS.intersection(columns)
        if bad:
            raise ValueError(f"export {name} would expose {sorted(bad)}")
        path = os.path.join(version, name)
        (
            results[name]
            .select(*columns)
            .write.mode("errorifexists")
            .option("header", True)
            .option("encoding", "UTF-8")
            .csv(path)
        )
        paths[name] = path
    mark_published(spark, version)
    return paths


def read_loan_scores(spark: SparkSession, path: str) -> DataFrame:
    """The exported loan-scores file read back with explicit types."""
    return spark.read.option("header", True).schema(LOAN_SCORES_SCHEMA).option("enforceSchema", False).csv(path)
