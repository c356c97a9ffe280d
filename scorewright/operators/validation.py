"""Out-of-time validation of scored loans.

Scored loans carry ``split, is_bad, score`` (rounded to 2 decimals), ``grade`` and
``approved``. A Gini here is positive when good loans score higher, the opposite sign
of the metric Gini of the fit. All rates are exact ratios rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.numeric import round_ratio
from scorewright.functions.ranking import DEFAULT_ROWS_PER_RANGE, auc_parts, gini_from_parts, ntile, row_numbers, value_histogram

# Loans issued at least a year before the data ends form the settled cohort.
SETTLED_BY = dt.date(1997, 12, 31)
# Statuses of finished loans (A paid, B unpaid).
FINISHED_STATUSES = ("A", "B")


def score_gini(scored: DataFrame, by: Sequence[str] = ("split",), score_col: str = "score", rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Grouped Gini of the score, 4 dp; NULL when good or bad loans are absent."""
    hist = value_histogram(scored, list(by), score_col, "is_bad")
    parts = auc_parts(hist, list(by), score_col, positive="n_good", negative="n_bad", rows_per_range=rows_per_range)
    den = F.col("n_pos").cast("decimal(38,0)") * F.col("n_neg").cast("decimal(38,0)")
    gini = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), round_ratio(F.col("pairs2") - den, den, 4))
    return parts.select(*by, gini.alias("gini"))


def validation_summary(scored: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Per split: Gini, loans, bad loans, approval rate, bad rate among approved and rejected."""
    counts = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_bad")).alias("n_bad"),
        F.count_if(F.col("approved")).alias("n_app"),
        F.count_if(F.col("approved") & F.col("is_bad")).alias("n_app_bad"),
        F.count_if(~F.col("approved") & F.col("is_bad")).alias("n_rej_bad"),
    )
    g = score_gini(scored, ["split"], rows_per_range=rows_per_range)
    j = counts.join(g, "split", "left")
    n_rej = F.col("n") - F.col("n_app")
    return j.select(
        "split",
        "gini",
        F.col("n").cast("long").alias("n"),
        F.col("n_bad").cast("long").alias("n_bad"),
        round_ratio(F.col("n_app"), F.col("n"), 4).alias("approval_rate"),
        F.when(F.col("n_app") > 0, round_ratio(F.col("n_app_bad"), F.col("n_app"), 4)).alias("bad_rate_approved"),
        F.when(n_rej > 0, round_ratio(F.col("n_rej_bad"), n_rej, 4)).alias("bad_rate_rejected"),
    )


def validation_by_grade(scored: DataFrame) -> DataFrame:
    """Per split and grade: loans, bad loans, bad rate and share of the split."""
    g = scored.groupBy("split", "grade").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_bad")).alias("n_bad"))
    total = F.sum("n").over(Window.partitionBy("split"))
    return g.select(
        "split",
        "grade",
        F.col("n").cast("long").alias("n"),
        F.col("n_bad").cast("long").alias("n_bad"),
        round_ratio(F.col("n_bad"), F.col("n"), 4).alias("bad_rate"),
        round_ratio(F.col("n"), total, 4).alias("share"),
    )


def validation_finished(scored: DataFrame, settled_by: dt.date = SETTLED_BY, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Gini, loans and bad loans per split for finished loans and for early-issued loans.

    ``scored`` needs ``loan_date`` besides the scored columns.
    """
    cohorts = scored.withColumn(
        "view_name",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("status").isin(*FINISHED_STATUSES), F.lit("finished_A_vs_B")),
                    F.when(F.col("loan_date") <= F.lit(settled_by), F.lit("issued_12m_before_data_end")),
                ),
                lambda c: c.isNotNull(),
            )
        ),
    )
    counts = cohorts.groupBy("view_name", "split").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.count_if(F.col("is_bad")).cast("long").alias("n_bad")
    )
    g = score_gini(cohorts, ["view_name", "split"], rows_per_range=rows_per_range)
    return counts.join(g, ["view_name", "split"], "left").select("view_name", "split", "gini", "n", "n_bad")


def history_bucket(history_months: F.Column) -> F.Column:
    return F.when(history_months < 6, F.lit("<6")).when(history_months < 12, F.lit("6-12")).otherwise(F.lit("12+"))


def validation_history(scored: DataFrame) -> DataFrame:
    """By account history ``<6``, ``6-12``, ``12+`` months: loans, bad rate, mean score, approval.

    ``scored`` needs ``history_months``.
    """
    b = scored.withColumn("history_bucket", history_bucket(F.col("history_months")))
    hundredths = F.round(F.col("score") * 100).cast("long")
    agg = b.groupBy("history_bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_bad")).alias("n_bad"),
        F.count_if(F.col("approved")).alias("n_app"),
        F.sum(hundredths).alias("score_sum"),
    )
    return agg.select(
        "history_bucket",
        F.col("n").cast("long").alias("n"),
        round_ratio(F.col("n_bad"), F.col("n"), 4).alias("bad_rate"),
        round_ratio(F.col("score_sum"), F.col("n") * 100, 2).alias("avg_score"),
        round_ratio(F.col("n_app"), F.col("n"), 4).alias("approval_rate"),
    )


def score_deciles(scored: DataFrame, tiles: int = 10, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Ten equal-count train groups by ``(score desc, loan_id)`` with score range and bad rate.

    ``flagged`` marks the groups before the first whose bad rate reaches the train rate.
    """
    train = scored.where(F.col("split") == "train").select("loan_id", "score", "is_bad", (-F.col("score")).alias("_neg"))
    totals = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_bad")).alias("nb")).first()
    numbered = row_numbers(train, ["_neg", "loan_id"], rows_per_range=rows_per_range, max_rows=totals["n"])
    tiled = numbered.withColumn("tenth", ntile(F.col("row_number"), F.lit(totals["n"]), tiles))
    tiled = tiled.withColumns({"_n": F.lit(totals["n"]), "_nb": F.lit(totals["nb"])})
    g = tiled.groupBy("tenth", "_n", "_nb").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("score").alias("lo"),
        F.max("score").alias("hi"),
        F.count_if(F.col("is_bad")).alias("n_bad"),
    )
    g = g.withColumn("bad_rate", F.col("n_bad") / F.col("n"))
    at_or_above = F.col("n_bad") * F.col("_n") >= F.col("_nb") * F.col("n")
    first_bad = F.min(F.when(at_or_above, F.col("tenth"))).over(Window.partitionBy(F.lit(0)))
    return g.select(
        F.col("tenth").cast("int").alias("tenth"),
        F.col("n").cast("long").alias("n"),
        "lo",
        "hi",
        F.col("n_bad").cast("long").alias("n_bad"),
        "bad_rate",
        (F.coalesce(first_bad, F.lit(tiles + 1)) > F.col("tenth")).alias("flagged"),
    )


def scorecard_comparison(scored: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Gini, approval rate and bad rates per scorecard and split, unrounded.

    ``scored`` has one row per scorecard and loan: ``scorecard, split, is_bad, score, approved``.
    Rates of an empty group, and the Gini where good or bad loans are absent, are NULL.
    """
    by = ["scorecard", "split"]
    rate = lambda part, whole: F.try_divide(F.count_if(part & whole), F.count_if(whole))
    approved, bad = F.col("approved"), F.col("is_bad")
    counts = scored.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if(bad).alias("n_bad"),
        F.try_divide(F.count_if(approved), F.count("*")).alias("approval_rate"),
        rate(bad, approved).alias("bad_rate_approved"),
        rate(bad, ~approved).alias("bad_rate_rejected"),
    )
    parts = auc_parts(value_histogram(scored, by, "score", "is_bad"), by, "score", positive="n_good", negative="n_bad", rows_per_range=rows_per_range)
    gini = parts.select(*by, gini_from_parts(F.col("pairs2"), F.col("n_pos"), F.col("n_neg")).alias("gini"))
    return counts.join(gini, by).select(*by, "n", "n_bad", "gini", "approval_rate", "bad_rate_approved", "bad_rate_rejected")
