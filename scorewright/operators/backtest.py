"""Refitting over time: every year on all earlier loans, or whenever the scorecard has drifted."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.operators.catalogue import FitParams
from scorewright.operators.fit import Scorecard, fit_scorecard
from scorewright.operators.scoring import score_loans
from scorewright.operators.validation import validation_summary
from scorewright.session import run_concurrently

MEASURES = ("gini", "approval_rate", "bad_rate_approved", "bad_rate_rejected")


def yearly_refit_backtest(features: DataFrame, params: FitParams | None = None) -> DataFrame:
    """Per calendar year of ``loan_date``: fit on all earlier loans, validate on that year's.

    The four measures are NULL where nothing can be fitted: no earlier loans, only good or
    only bad ones, or no metric strong enough. Later loans never change a year's row.
    Only the counts per year and one validation row per year reach the driver.
    """
    params = params or FitParams()
    counts = features.groupBy(F.year("loan_date").alias("year")).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_bad").alias("n_bad"))
    years = sorted((r["year"], r["n"], r["n_bad"]) for r in counts.collect())

    def backtest(year: int) -> tuple:
        start, end = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year + 1, 1, 1))
        split = F.when(F.col("loan_date") < start, "train").otherwise("test")
        known = features.where(F.col("loan_date") < end).withColumn("split", split)
        model = fit_scorecard(known, params)
        if not model.metrics:
            return (None,) * len(MEASURES)
        scored = score_loans(known.where(F.col("split") == "test"), model)
        return tuple(validation_summary(scored, params.rows_per_range).select(*MEASURES).first())

    steps, before = [], []
    n_train = n_train_bad = 0
    for year, n, n_bad in years:
        before.append(n_train)
        can_fit = 0 < n_train_bad < n_train
        steps.append((lambda y=year: backtest(y)) if can_fit else (lambda: (None,) * len(MEASURES)))
        n_train, n_train_bad = n_train + n, n_train_bad + n_bad
    found = run_concurrently(*steps) if steps else []
    rows = [(year, trained, n, n_bad, *measures) for (year, n, n_bad), trained, measures in zip(years, before, found)]
    return features.sparkSession.createDataFrame(
        rows, "year int, n_train long, n long, n_bad long, " + ", ".join(f"{m} double" for m in MEASURES)
    )


def _grade_rates(scored: DataFrame) -> dict[str, tuple[int, int]]:
    """Loans and bad loans per grade."""
    rows = scored.groupBy("grade").agg(F.count("*").alias("n"), F.count_if("is_bad").alias("n_bad")).collect()
    return {r["grade"]: (r["n"], r["n_bad"]) for r in rows}


def grade_shift(now: dict[str, tuple[int, int]], then: dict[str, tuple[int, int]]) -> float:
    """Mean change of the bad rate over the loans of ``now``, each compared with its grade in ``then``."""
    total = sum(n for n, _ in now.values())
    common = sorted(now.keys() & then.keys())
    return sum(now[g][0] / total * abs(now[g][1] / now[g][0] - then[g][1] / then[g][0]) for g in common)


def recheck_and_refit(features: DataFrame, store: Callable[[Scorecard], object], limit: float = 0.05, params: FitParams | None = None) -> DataFrame:
    """Check the scorecard in force on each half-year's loans; fit it again after one that drifted.

    A half-year has drifted when the bad rates per grade have moved by more than ``limit`` from
    those of the loans the scorecard was fitted on. The next half-year then starts with a
    scorecard fitted on all loans before it, which goes to ``store``. Where nothing can be fitted
    the old scorecard stays. Only counts per half-year and grade reach the driver.
    """
    params = params or FitParams()
    half = F.add_months(F.trunc("loan_date", "year"), F.when(F.month("loan_date") > 6, 6).otherwise(0))
    dated = features.withColumn("half_year", half)
    counts = dated.groupBy("half_year").agg(F.count("*").alias("n"), F.count_if("is_bad").alias("n_bad"))
    rows: list[tuple] = []
    model, fitted_at, at_fit, drifted = None, None, {}, False
    seen = seen_bad = 0
    for day, n, n_bad in sorted(tuple(r) for r in counts.collect()):
        if (model is None or drifted) and 0 < seen_bad < seen:
            train = dated.where(F.col("half_year") < F.lit(day)).withColumn("split", F.lit("train"))
            fitted = fit_scorecard(train, params)
            if fitted.metrics:
                model, fitted_at, at_fit = fitted, day, _grade_rates(score_loans(train, fitted))
                store(fitted)
        shift = None
        if model is not None:
            shift = grade_shift(_grade_rates(score_loans(dated.where(F.col("half_year") == F.lit(day)), model)), at_fit)
        drifted = shift is not None and shift > limit
        rows.append((day, fitted_at, n, n_bad, shift, drifted))
        seen, seen_bad = seen + n, seen_bad + n_bad
    return features.sparkSession.createDataFrame(rows, "half_year date, fitted_at date, n long, n_bad long, shift double, drifted boolean")
