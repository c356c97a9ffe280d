"""Data checks between the stages of the learned-scorecard flow.

Each check suite returns one row of measured values and boolean ``*_ok`` columns.
:func:`assert_checks` turns a suite into a gate: any ``*_ok`` that is false or NULL
stops the run with an error naming the failed checks, and a suite without any
``*_ok`` column fails too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.numeric import round_ratio
from scorewright.operators.features import WINDOW_DAYS
from scorewright.operators.fit import GRADES, Scorecard


class CheckFailed(RuntimeError):
    """A check stage had a false or NULL ``*_ok`` column."""

    def __init__(self, stage: str, failed: list[str]):
        super().__init__(f"check stage {stage} failed: {', '.join(failed)}")
        self.stage = stage
        self.failed = failed


def assert_checks(stage: str, checks: DataFrame) -> dict:
    """Collect the one-row suite and raise :class:`CheckFailed` unless every ``*_ok`` is true."""
    row = checks.first()
    ok_cols = [c for c in checks.columns if c.endswith("_ok")]
    if row is None or not ok_cols:
        raise CheckFailed(stage, ["no *_ok column" if not ok_cols else "no rows"])
    failed = [c for c in ok_cols if row[c] is not True]
    if failed:
        raise CheckFailed(stage, failed)
    return row.asDict()


def check_features(features: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Counts, required columns, leakage, penalty prevalence and months observed."""
    leak = (F.col("last_trans_date") >= F.col("loan_date")) | (F.col("first_trans_date") < F.date_sub(F.col("loan_date"), days))
    null_req = (
        F.col("months_observed").isNull()
        | F.col("penalty_events").isNull()
        | F.col("min_balance").isNull()
        | F.col("history_months").isNull()
    )
    pen = F.col("penalty_events") > 0
    agg = features.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_bad")).alias("n_bad"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(null_req).alias("null_required"),
        F.count_if(leak).alias("leak"),
        F.count_if(pen).alias("pen_any"),
        F.count_if(pen & F.col("is_bad")).alias("_pen_bad"),
        F.min("months_observed").alias("months_min"),
        F.max("months_observed").alias("months_max"),
    )
    return agg.select(
        *[F.col(c).cast("long").alias(c) for c in ("n", "n_bad", "n_train", "null_required", "leak", "pen_any")],
        F.when(F.col("pen_any") > 0, round_ratio(F.col("_pen_bad") * 100, F.col("pen_any"), 1)).alias("bad_rate_pen"),
        "months_min",
        "months_max",
        (F.col("null_required") == 0).alias("nulls_ok"),
        (F.col("leak") == 0).alias("no_leak_ok"),
        ((F.col("months_min") > 0) & (F.col("months_max") <= 12)).alias("months_ok"),
    )


def check_model(model: Scorecard, min_gini: float = 0.10) -> DataFrame:
    """Weights sum to one, two or more monotonic bands, fifteen parameters, strength, points."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    ms = model.metrics

    def all_or_null(values: list[bool]) -> bool | None:
        return all(values) if values else None

    def monotonic(rates: list[float]) -> bool:
        up = all(a <= b for a, b in zip(rates, rates[1:]))
        down = all(a >= b for a, b in zip(rates, rates[1:]))
        return up or down

    pts = [b.points for mm in ms for b in mm.bands]
    row = (
        len(ms),
        (abs(sum(mm.weight for mm in ms) - 1) < 0.001) if ms else None,
        all_or_null([len(mm.bands) >= 2 for mm in ms]),
        all_or_null([monotonic([b.n_bad / b.n for b in mm.bands]) for mm in ms]),
        len(model.params) == 15,
        all_or_null([mm.strength >= min_gini for mm in ms]),
        (max(pts) == 100 and min(pts) == 10) if pts else None,
    )
    return spark.createDataFrame(
        [row],
        "n_kept long, weights_sum_ok boolean, two_bands_ok boolean, monotonic_ok boolean, params_ok boolean, "
        "strength_ok boolean, points_ok boolean",
    )


def check_scores(scored: DataFrame, points: DataFrame, model: Scorecard, n_features: int, train_gini: float | None) -> DataFrame:
    """Row count, range, recomputation, grade monotonicity and agreement with the fit.

    ``scored`` is the score table with ``score``; ``points`` the per-metric shrunk
    points; ``train_gini`` the train Gini of the validation summary.
    """
    weights = {mm.name: mm.weight for mm in model.metrics}
    w = F.create_map(*[x for m, wt in weights.items() for x in (F.lit(m), F.lit(wt))])
    recomputed = points.groupBy("loan_id").agg(F.sum(w[F.col("metric")] * F.col("points")).alias("_sum"))
    joined = scored.join(recomputed, "loan_id", "left")
    base = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("score") < 0) | (F.col("score") > 100) | F.col("score").isNull()).alias("out_of_range"),
        F.count_if(~(F.abs(F.col("score") - F.col("_sum")) < 0.01) | F.col("_sum").isNull()).alias("bad_sum"),
    ).first()
    by_grade = {
        r["grade"]: (r["n"], r["n_bad"])
        for r in scored.where(F.col("split") == "train")
        .groupBy("grade")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_bad")).alias("n_bad"))
        .collect()
    }
    rates = [(g, by_grade[g][1] / by_grade[g][0]) for g in GRADES if g in by_grade]
    monotonic = all(b[1] >= a[1] for a, b in zip(rates, rates[1:]))
    listing = ", ".join(f"{g}: {r:.3f}" for g, r in rates)
    counts_ok = all(by_grade.get(g, (0, 0))[0] == int(model.params[f"n_train_grade_{g}"]) for g in GRADES)
    gini_ok = None if train_gini is None or model.params.get("train_gini") is None else abs(train_gini - model.params["train_gini"]) < 0.005
    spark = scored.sparkSession
    return spark.createDataFrame(
        [(base["n"] == n_features, base["out_of_range"] == 0, base["bad_sum"] == 0, monotonic, gini_ok, counts_ok, listing)],
        "rows_ok boolean, range_ok boolean, sum_ok boolean, grade_monotonic_ok boolean, gini_matches_fit_ok boolean, "
        "grade_counts_match_fit_ok boolean, train_bad_rate_by_grade string",
    )
