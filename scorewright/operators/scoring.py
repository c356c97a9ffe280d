"""Applying a fitted scorecard.

Scoring is a projection: the model's bands, points, weights and cutoffs are compiled
into column expressions, so scoring any number of loans needs no shuffle and no
Python. Functions here take the feature table (or any rows with the kept metrics and
``months_observed``) and a :class:`~scorewright.operators.fit.Scorecard`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.numeric import round_half_away
from scorewright.operators.catalogue import CRITERIA
from scorewright.operators.fit import Scorecard, grade_expr, score_expr, shrunk_points, with_band_points


def lookup_bands(features: DataFrame, model: Scorecard) -> DataFrame:
    """``loan_id, metric, raw_value, band, band_points`` per loan and kept metric."""
    staged = with_band_points(features, model.metrics)
    entries = [
        F.struct(
            F.lit(mm.name).alias("metric"),
            F.col(f"_v_{mm.name}").alias("raw_value"),
            F.col(f"_b_{mm.name}").alias("band"),
            F.col(f"_bp_{mm.name}").alias("band_points"),
        )
        for mm in model.metrics
    ]
    return staged.select("loan_id", F.inline(F.array(*entries)))


def with_points(features: DataFrame, model: Scorecard) -> DataFrame:
    """Features with staged band points and shrunk points ``_p_<m>`` of every kept metric."""
    staged = with_band_points(features, model.metrics)
    k = model.params["shrink_k"]
    return staged.withColumns({f"_p_{mm.name}": shrunk_points(mm, k) for mm in model.metrics})


def shrink_points(features: DataFrame, model: Scorecard) -> DataFrame:
    """``loan_id, metric, band_points, avg_points, points`` per loan and kept metric."""
    staged = with_points(features, model)
    entries = [
        F.struct(
            F.lit(mm.name).alias("metric"),
            F.col(f"_bp_{mm.name}").alias("band_points"),
            F.lit(float(mm.avg_points)).alias("avg_points"),
            F.col(f"_p_{mm.name}").alias("points"),
        )
        for mm in model.metrics
    ]
    return staged.select("loan_id", F.inline(F.array(*entries)))


def score_raw_column(model: Scorecard) -> F.Column:
    """The unrounded score from the staged ``_p_<m>`` columns of :func:`with_points`."""
    return score_expr([F.lit(mm.weight) * F.col(f"_p_{mm.name}") for mm in model.metrics])


def criterion_columns(model: Scorecard) -> list[F.Column]:
    """One ``<criterion>_points`` column per criterion, 2 dp; NULL with no kept metric.

    Reads the staged ``_p_<m>`` columns of :func:`with_points`.
    """
    cols = []
    for c in CRITERIA:
        members = [mm for mm in model.metrics if mm.criterion == c]
        if not members:
            cols.append(F.lit(None).cast("double").alias(f"{c}_points"))
            continue
        total_w = sum(mm.weight for mm in members)
        num = score_expr([F.lit(mm.weight) * F.col(f"_p_{mm.name}") for mm in members])
        cols.append(round_half_away(num / F.lit(total_w), 2).alias(f"{c}_points"))
    return cols


def criterion_points(features: DataFrame, model: Scorecard) -> DataFrame:
    """``loan_id`` and weighted points per criterion."""
    return with_points(features, model).select("loan_id", *criterion_columns(model))


def score_loans(features: DataFrame, model: Scorecard, keep_raw: bool = False) -> DataFrame:
    """``loan_id, split, is_bad, status, score, grade, approved`` per loan.

    ``score`` is rounded to 2 decimals; grade and approval use the unrounded score.
    """
    staged = with_points(features, model)
    p = model.params
    scored = staged.select("loan_id", "split", "is_bad", "status", score_raw_column(model).alias("score_raw"))
    out = scored.select(
        "loan_id",
        "split",
        "is_bad",
        "status",
        round_half_away(F.col("score_raw"), 2).alias("score"),
        grade_expr(F.col("score_raw"), p).alias("grade"),
        (F.col("score_raw") >= F.lit(p["approve_cutoff"])).alias("approved"),
        "score_raw",
    )
    return out if keep_raw else out.drop("score_raw")


# Two-way and three-way decisions per grade.
TWO_WAY = {"A": "approve", "B": "approve", "C": "approve", "D": "reject", "E": "reject"}
THREE_WAY = {"A": "approve", "B": "approve", "C": "review", "D": "reject", "E": "reject"}


def _lookup(mapping: dict[str, str], key: F.Column) -> F.Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr


def decision_policy(graded: DataFrame, grade_col: str = "grade") -> DataFrame:
    """Adds ``decision_two_way`` (A-C approve) and ``decision_three_way`` (C to review).

    The grade is trimmed and compared case-sensitively; anything else gives NULL.
    """
    g = F.trim(F.col(grade_col))
    return graded.withColumns(
        {"decision_two_way": _lookup(TWO_WAY, g), "decision_three_way": _lookup(THREE_WAY, g)}
    )
