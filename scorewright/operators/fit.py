"""Fitting the learned scorecard.

Every pass over loans is a Spark aggregation over a value histogram or the ranked
scan; only per-metric and per-band summaries (a few dozen rows) come back to the
driver, where the greedy selection, band merging and cutoff search run on them.

Steps, each also available on its own:

* :func:`metric_gini` - AUC-based Gini of each metric, train and all loans.
* :func:`rank_correlation` - Spearman for each pair, on rows where both are present.
* :func:`quantile_cuts` - up to three cuts per metric with no empty band.
* :func:`band_column` / :func:`assign_bands` - the quartile band of each loan.
* :func:`band_counts` - loans and bad loans per band, NULLs flagged.
* :func:`select_metrics` - weak and duplicate metrics dropped.
* :func:`merge_monotonic` and :func:`band_points` - monotonic bands and their points.
* :func:`metric_weights` - strength shares per metric and criterion.
* :func:`tune_shrinkage` - the short-history constant k.
* :func:`grade_cutoffs` - approval line and A-D thresholds from deciles.
* :func:`fit_scorecard` - all of it, returning a :class:`Scorecard`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.numeric import finite_or_null
from scorewright.functions.ranking import auc_parts, gini_from_parts, nth_value, prefix_counts, value_histogram
from scorewright.operators.catalogue import CRITERIA, FitParams, MetricSpec
from scorewright.session import run_concurrently

VERDICT_KEPT = "kept"
VERDICT_WEAK = "dropped_weak"
VERDICT_DUPLICATE = "dropped_duplicate"


# ---------------------------------------------------------------------------
# Long form


def metric_long(features: DataFrame, metrics: Sequence[str], with_split: bool = True) -> DataFrame:
    """``loan_id, [split], is_bad, metric, value`` with non-finite values as NULL."""
    wanted = ["loan_id", "is_bad"] + (["split"] if with_split else [])
    ids = [c for c in wanted if c in features.columns]
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), finite_or_null(F.col(m)).alias("value")) for m in metrics])
    return features.select(*ids, F.inline(entries))


# ---------------------------------------------------------------------------
# M1: Gini


def metric_gini(features: DataFrame, metrics: Sequence[str], rows_per_range: int = 2_000_000, max_rows: int | None = None) -> DataFrame:
    """``metric, n_train, n_bad_train, gini_train, gini_all``.

    AUC counts (bad, good) pairs where the bad loan has the higher value, ties half;
    Gini = 2 AUC - 1, positive when higher values are riskier, NULL with one class.
    """
    long = metric_long(features, metrics)
    scoped = long.withColumn(
        "scope", F.explode(F.when(F.col("split") == "train", F.array(F.lit("all"), F.lit("train"))).otherwise(F.array(F.lit("all"))))
    )
    hist = value_histogram(scoped, ["scope", "metric"], "value", "is_bad")
    bound = None if max_rows is None else 2 * max_rows * len(metrics)
    parts = auc_parts(hist, ["scope", "metric"], "value", rows_per_range=rows_per_range, max_rows=bound)
    g = parts.select(
        "scope", "metric", "n_pos", "n_neg", gini_from_parts(F.col("pairs2"), F.col("n_pos"), F.col("n_neg")).alias("gini")
    )
    train = F.col("scope") == "train"
    wide = g.groupBy("metric").agg(
        F.max(F.when(train, F.col("n_pos") + F.col("n_neg"))).alias("n_train"),
        F.max(F.when(train, F.col("n_pos"))).alias("n_bad_train"),
        F.max(F.when(train, F.col("gini"))).alias("gini_train"),
        F.max(F.when(~train, F.col("gini"))).alias("gini_all"),
    )
    order = F.create_map(*[x for i, m in enumerate(metrics) for x in (F.lit(m), F.lit(i))])
    names = features.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    out = names.join(wide, "metric", "left")
    return out.select(
        "metric",
        F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_train"),
        F.coalesce(F.col("n_bad_train"), F.lit(0)).cast("long").alias("n_bad_train"),
        "gini_train",
        "gini_all",
    ).orderBy(order[F.col("metric")])


# ---------------------------------------------------------------------------
# M2: Spearman


def metric_pairs(metrics: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(metrics) for b in metrics[i + 1 :]]


def _null_patterns(train: DataFrame, metrics: Sequence[str]) -> dict[str, str | None]:
    """For each metric the first one that is NULL on the same rows; None for metrics never NULL."""
    missing = {m: finite_or_null(F.col(m)).isNull() for m in metrics}
    apart = {(a, b): F.count_if(missing[a] != missing[b]) for a, b in metric_pairs(metrics)}
    row = train.agg(*[F.count_if(missing[m]) for m in metrics], *apart.values()).first()
    nulls, differ = dict(zip(metrics, row)), dict(zip(apart, row[len(metrics) :]))
    return {
        m: next(o for o in metrics if o == m or not differ.get((o, m), 1)) if nulls[m] else None for m in metrics
    }


def rank_correlation(train: DataFrame, metrics: Sequence[str], rows_per_range: int = 2_000_000, max_rows: int | None = None) -> DataFrame:
    """``metric_a, metric_b, n, spearman`` for every unordered pair, in catalogue order.

    Each pair is ranked on its own rows (both values present), ties taking mid-ranks;
    Spearman is the Pearson correlation of the two ranks, 0 when a side is constant or
    fewer than two rows remain.

    Pairs whose values are present on the same rows share their ranks, so a metric is ranked
    once, and again only on the rows of metrics that are NULL elsewhere. All ranks of a loan
    then stand in one row, and a single aggregate gives every pair.
    """
    pairs = metric_pairs(metrics)
    pattern = _null_patterns(train, metrics)
    rows_of = {(a, b): tuple(sorted({pattern[a], pattern[b]} - {None})) for a, b in pairs}
    ranked_on = list(dict.fromkeys((m, rows_of[pair]) for pair in pairs for m in pair))
    rank_of = {key: f"r{i}" for i, key in enumerate(ranked_on)}
    entries = []
    for i, (m, others) in enumerate(ranked_on):
        present = F.lit(True)
        for other in others:
            present &= finite_or_null(F.col(other)).isNotNull()
        value = finite_or_null(F.col(m))
        entries.append(F.when(present & value.isNotNull(), F.struct(F.lit(i).alias("i"), value.alias("value"))))
    long = train.select("loan_id", F.inline(F.array_compact(F.array(*entries)))) if entries else None
    spark = train.sparkSession
    if long is None:
        return spark.createDataFrame([], "metric_a string, metric_b string, n long, spearman double")
    hist = long.groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
    bound = None if max_rows is None else len(entries) * max_rows
    ranked = prefix_counts(hist, ["i"], ["value"], "n", rows_per_range, max_rows=bound)
    ranks = ranked.select("i", "value", (F.col("below") + (F.col("n") + 1) / 2.0).alias("rank"))
    per_loan = long.join(ranks, ["i", "value"]).groupBy("loan_id").agg(
        *[F.max(F.when(F.col("i") == i, F.col("rank"))).alias(f"r{i}") for i in range(len(entries))]
    )
    spread = [F.stddev_pop(r).alias(f"s_{r}") for r in rank_of.values()]
    sides = [(rank_of[a, rows_of[a, b]], rank_of[b, rows_of[a, b]]) for a, b in pairs]
    both = [F.covar_pop(x, y).alias(f"c_{x}_{y}") for x, y in sides]
    stats = per_loan.agg(*[F.count(r).alias(f"n_{r}") for r in rank_of.values()], *spread, *both)

    def result(place: int, names: tuple[str, str], x: str, y: str) -> Column:
        n, sx, sy = F.col(f"n_{x}"), F.col(f"s_{x}"), F.col(f"s_{y}")
        rho = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"c_{x}_{y}") / (sx * sy)))
        return F.struct(
            F.lit(place).alias("place"), F.lit(names[0]).alias("metric_a"), F.lit(names[1]).alias("metric_b"), n.alias("n"),
            F.coalesce(F.when((n >= 2) & (sx > 0) & (sy > 0), rho), F.lit(0.0)).alias("spearman"),
        )

    found = stats.select(F.inline(F.array(*[result(i, pair, *side) for i, (pair, side) in enumerate(zip(pairs, sides))])))
    return found.orderBy("place").drop("place")


# ---------------------------------------------------------------------------
# M3: quantile cuts


def quantile_cut_candidates(
    train: DataFrame, metrics: Sequence[str], bands: int = 4, rows_per_range: int = 2_000_000, max_rows: int | None = None
) -> DataFrame:
    """``metric, k, value, max_value`` - the ``ceil(k n / bands)``-th smallest value, k < bands."""
    long = metric_long(train, metrics, with_split=False).where(F.col("value").isNotNull())
    hist = long.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("n"))
    bound = None if max_rows is None else max_rows * len(metrics)
    ranked = prefix_counts(hist, ["metric"], ["value"], "n", rows_per_range, max_rows=bound)
    totals = hist.groupBy("metric").agg(F.sum("n").alias("total"), F.max("value").alias("max_value"))
    ks = F.explode(F.sequence(F.lit(1), F.lit(bands - 1))).alias("k")
    targets = totals.select("metric", "total", "max_value", ks).select(
        "metric",
        "k",
        "max_value",
        F.greatest(F.lit(1), F.call_function("div", F.col("k") * F.col("total") + F.lit(bands - 1), F.lit(bands))).alias("r"),
    )
    return nth_value(ranked, targets, ["metric"], "value").select("metric", "k", "value", "max_value")


def cuts_from_candidates(rows: Sequence, metrics: Sequence[str], specs: dict[str, MetricSpec] | None = None) -> dict[str, list[float]]:
    """Distinct candidate values below the maximum, ascending, per metric."""
    cuts: dict[str, list[float]] = {m: [] for m in metrics}
    by_metric: dict[str, list] = {}
    for r in rows:
        by_metric.setdefault(r["metric"], []).append(r)
    for m in metrics:
        if specs and specs[m].binary:
            cuts[m] = [0.0]
            continue
        vals = sorted({r["value"] for r in by_metric.get(m, []) if r["value"] != r["max_value"]})
        cuts[m] = vals
    return cuts


def quantile_cuts(train: DataFrame, metrics: Sequence[str], bands: int = 4, rows_per_range: int = 2_000_000) -> DataFrame:
    """``metric, cut_index, cut``: distinct quartile cuts per metric, the maximum removed."""
    cand = quantile_cut_candidates(train, metrics, bands, rows_per_range)
    kept = cand.where(F.col("value") != F.col("max_value")).select("metric", F.col("value").alias("cut")).distinct()
    from pyspark.sql import Window

    w = Window.partitionBy("metric").orderBy("cut")
    return kept.select("metric", (F.row_number().over(w) - 1).cast("int").alias("cut_index"), "cut")


# ---------------------------------------------------------------------------
# M4: bands


def band_column(value: Column, cuts: Sequence[float], null_band: int) -> Column:
    """First i with ``value <= cuts[i]``, else ``len(cuts)``; NULL goes to ``null_band``."""
    expr = None
    for i, c in enumerate(cuts):
        cond = value <= F.lit(float(c))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    top = F.lit(len(cuts))
    expr = top if expr is None else expr.otherwise(top)
    return F.when(value.isNull(), F.lit(null_band)).otherwise(expr).cast("int")


def null_band_for(gini_train: float | None, n_cuts: int) -> int:
    """NULLs go to the riskier end: the top band when higher values are riskier."""
    return n_cuts if (gini_train is not None and gini_train > 0) else 0


def assign_bands(train: DataFrame, cuts: dict[str, list[float]], ginis: dict[str, float | None]) -> DataFrame:
    """``loan_id, metric, band`` for every loan of ``train`` and metric of ``cuts``."""
    entries = []
    for m, cs in cuts.items():
        v = finite_or_null(F.col(m))
        entries.append(F.struct(F.lit(m).alias("metric"), band_column(v, cs, null_band_for(ginis.get(m), len(cs))).alias("band")))
    return train.select("loan_id", F.inline(F.array(*entries)))


def band_counts(train: DataFrame, cuts: dict[str, list[float]], ginis: dict[str, float | None]) -> DataFrame:
    """``metric, band, is_null, n, n_bad`` over train loans - one small aggregate."""
    entries = []
    for m, cs in cuts.items():
        v = finite_or_null(F.col(m))
        entries.append(
            F.struct(
                F.lit(m).alias("metric"),
                band_column(v, cs, null_band_for(ginis.get(m), len(cs))).alias("band"),
                v.isNull().alias("is_null"),
            )
        )
    long = train.select("is_bad", F.inline(F.array(*entries)))
    return long.groupBy("metric", "band", "is_null").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_bad")).alias("n_bad")
    )


# ---------------------------------------------------------------------------
# M6-M9 on small summaries


@dataclass
class Band:
    band: int
    lower: float | None
    upper: float | None
    n: int
    n_bad: int
    points: int
    originals: tuple[int, ...] = ()

    @property
    def bad_rate(self) -> float:
        return self.n_bad / self.n if self.n else float("nan")


def select_metrics(
    metrics: Sequence[str],
    ginis: dict[str, float | None],
    rho: dict[tuple[str, str], float],
    min_gini: float = 0.10,
    max_correlation: float = 0.5,
) -> dict[str, tuple[str, str | None, float | None]]:
    """``metric -> (verdict, twin, strength)``: weak metrics first, then greedy by strength."""
    out: dict[str, tuple[str, str | None, float | None]] = {}
    strength = {m: (abs(ginis[m]) if ginis.get(m) is not None and not math.isnan(ginis[m]) else None) for m in metrics}
    candidates = []
    for i, m in enumerate(metrics):
        s = strength[m]
        if s is None or s < min_gini:
            out[m] = (VERDICT_WEAK, None, s)
        else:
            candidates.append((-s, i, m))
    kept: list[str] = []
    for _, _, m in sorted(candidates):
        twin = next((k for k in kept if abs(rho.get((m, k), rho.get((k, m), 0.0))) >= max_correlation), None)
        if twin is None:
            kept.append(m)
            out[m] = (VERDICT_KEPT, None, strength[m])
        else:
            out[m] = (VERDICT_DUPLICATE, twin, strength[m])
    return out


def merge_monotonic(counts: Sequence[tuple[int, int, int]]) -> list[tuple[tuple[int, ...], int, int]]:
    """Isotonic regression of the bad rate over bands, by pooling neighbours that are out of order.

    ``counts`` are ``(original_band, n, n_bad)`` in band order; empty bands are left out. Rates
    shall rise if the last is at least the first, else fall. Each band joins those before it
    for as long as they break that order, so one pass is enough. Equal rates stay apart. Rates
    are compared as fractions, without rounding.
    """
    bands = [((band,), n, n_bad) for band, n, n_bad in counts if n]
    sign = -1 if bands and bands[-1][2] * bands[0][1] < bands[0][2] * bands[-1][1] else 1
    pooled: list[tuple[tuple[int, ...], int, int]] = []
    for members, n, n_bad in bands:
        while pooled and sign * (pooled[-1][2] * n - n_bad * pooled[-1][1]) > 0:
            before, more, more_bad = pooled.pop()
            members, n, n_bad = before + members, more + n, more_bad + n_bad
        pooled.append((members, n, n_bad))
    return pooled


def band_points(rates: Sequence[float]) -> list[int]:
    """Points for bands whose rates are in order: even steps from 100 for the safest to 10.

    Halves are rounded up, in whole numbers. A single band gets the middle of the scale.
    """
    steps = len(rates) - 1
    if not steps:
        return [55]
    scale = [(201 * steps - 180 * place) // (2 * steps) for place in range(steps + 1)]
    return scale if rates[0] <= rates[-1] else scale[::-1]


def final_bands(
    merged: list[tuple[tuple[int, ...], int, int]], cuts: Sequence[float]
) -> list[Band]:
    """Number merged groups from 0 with bounds ``(lower, upper]`` and points."""
    rates = [nb / n for _, n, nb in merged]
    pts = band_points(rates)
    out = []
    for i, ((orig, n, nb), p) in enumerate(zip(merged, pts)):
        lo_orig, hi_orig = min(orig), max(orig)
        lower = float(cuts[lo_orig - 1]) if (i > 0 and lo_orig > 0) else None
        upper = float(cuts[hi_orig]) if (i < len(merged) - 1 and hi_orig < len(cuts)) else None
        out.append(Band(i, lower, upper, n, nb, p, tuple(orig)))
    return out


def null_final_band(bands: Sequence[Band], original_null_band: int) -> int:
    """The final band holding the original band NULLs were sent to."""
    for b in bands:
        if original_null_band in b.originals:
            return b.band
    best = min(bands, key=lambda b: min(abs(o - original_null_band) for o in b.originals))
    return best.band


# ---------------------------------------------------------------------------
# The model


@dataclass
class MetricModel:
    name: str
    criterion: str
    window: bool
    strength: float
    weight: float
    null_band: int
    avg_points: float
    bands: list[Band]


@dataclass
class Scorecard:
    """A fitted scorecard: kept metrics with bands, weights, and fitted parameters."""

    catalogue: tuple[MetricSpec, ...]
    metrics: list[MetricModel]
    criterion_weights: dict[str, float]
    params: dict[str, float]
    evidence: list[dict] = field(default_factory=list)
    correlations: list[dict] = field(default_factory=list)
    all_bands: dict[str, list[Band]] = field(default_factory=dict)
    cuts: dict[str, list[float]] = field(default_factory=dict)
    selection: dict[str, tuple[str, str | None, float | None]] = field(default_factory=dict)
    shrink_ginis: dict[int, float | None] = field(default_factory=dict)
    ginis: dict[str, float | None] = field(default_factory=dict)

    @property
    def kept(self) -> list[str]:
        return [m.name for m in self.metrics]

    def metric(self, name: str) -> MetricModel:
        for m in self.metrics:
            if m.name == name:
                return m
        raise KeyError(name)


PARAM_NAMES = (
    "shrink_k",
    "approve_cutoff",
    "grade_A",
    "grade_B",
    "grade_C",
    "grade_D",
    "train_gini",
    "portfolio_bad_rate",
    "n_train",
    "n_train_bad",
    "n_train_grade_A",
    "n_train_grade_B",
    "n_train_grade_C",
    "n_train_grade_D",
    "n_train_grade_E",
)

GRADES = ("A", "B", "C", "D", "E")


# ---------------------------------------------------------------------------
# Scoring expressions shared by fit and apply


def metric_band(mm: MetricModel, value: Column) -> Column:
    """Final band of ``value``: ``lower < v <= upper``, NULL values take the null band."""
    expr = None
    for b in mm.bands:
        cond = F.lit(True)
        if b.lower is not None:
            cond = cond & (value > F.lit(b.lower))
        if b.upper is not None:
            cond = cond & (value <= F.lit(b.upper))
        expr = F.when(cond, F.lit(b.band)) if expr is None else expr.when(cond, F.lit(b.band))
    return F.when(value.isNull(), F.lit(mm.null_band)).otherwise(expr).cast("int")


def metric_band_points(mm: MetricModel, band: Column) -> Column:
    expr = None
    for b in mm.bands:
        expr = F.when(band == b.band, F.lit(b.points)) if expr is None else expr.when(band == b.band, F.lit(b.points))
    return expr.cast("int")


def shrink(points: Column, avg: float, months: Column, k: float, window: bool) -> Column:
    """``avg + (points - avg) * months / (months + k)`` for window metrics."""
    if not window:
        return points.cast("double")
    a = F.lit(float(avg))
    m = months.cast("double")
    return a + (points.cast("double") - a) * F.try_divide(m, m + F.lit(float(k)))


def score_expr(terms: Sequence[Column]) -> Column:
    """Sum of weighted points in a fixed order, so ties never depend on the plan."""
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def grade_expr(score_raw: Column, params: dict[str, float]) -> Column:
    return (
        F.when(score_raw >= F.lit(params["grade_A"]), F.lit("A"))
        .when(score_raw >= F.lit(params["grade_B"]), F.lit("B"))
        .when(score_raw >= F.lit(params["grade_C"]), F.lit("C"))
        .when(score_raw >= F.lit(params["grade_D"]), F.lit("D"))
        .otherwise(F.lit("E"))
    )


def with_band_points(df: DataFrame, metrics: Sequence[MetricModel]) -> DataFrame:
    """Adds ``_v_<m>`` (finite value), ``_b_<m>`` (band) and ``_bp_<m>`` (band points).

    Each step is its own projection, so every band chain is evaluated once per row
    and the generated code stays small however many metrics and bands there are.
    """
    if not metrics:
        raise ValueError("the scorecard has no metric to score with: every candidate was weak or a duplicate")
    staged = df.withColumns({f"_v_{mm.name}": finite_or_null(F.col(mm.name)) for mm in metrics})
    staged = staged.withColumns({f"_b_{mm.name}": metric_band(mm, F.col(f"_v_{mm.name}")) for mm in metrics})
    return staged.withColumns({f"_bp_{mm.name}": metric_band_points(mm, F.col(f"_b_{mm.name}")) for mm in metrics})


def shrunk_points(mm: MetricModel, k: float) -> Column:
    """Shrunk points of one metric from the staged ``_bp_<m>`` column."""
    return shrink(F.col(f"_bp_{mm.name}"), mm.avg_points, F.col("months_observed"), k, mm.window)


def score_from_points(metrics: Sequence[MetricModel], k: float) -> Column:
    """The unrounded score from staged band points, summed in catalogue order."""
    return score_expr([F.lit(mm.weight) * shrunk_points(mm, k) for mm in metrics])


# ---------------------------------------------------------------------------
# M10, M11


def score_auc_gini(
    scored: DataFrame, score_col: str, group_cols: Sequence[str] = (), rows_per_range: int = 2_000_000, max_rows: int | None = None
) -> DataFrame:
    """Per group: Gini where good loans scoring higher is positive (ties half)."""
    hist = value_histogram(scored, list(group_cols), score_col, "is_bad")
    parts = auc_parts(hist, list(group_cols), score_col, positive="n_good", negative="n_bad", rows_per_range=rows_per_range, max_rows=max_rows)
    return parts.select(*group_cols, "pairs2", "n_pos", "n_neg", gini_from_parts(F.col("pairs2"), F.col("n_pos"), F.col("n_neg")).alias("gini"))


def tune_shrinkage(
    train: DataFrame,
    metrics: Sequence[MetricModel],
    grid: Sequence[int],
    margin: float = 1e-9,
    rows_per_range: int = 2_000_000,
    max_rows: int | None = None,
) -> tuple[int, dict[int, float | None]]:
    """Train Gini of the raw score for each k; the first k wins unless beaten by ``margin``."""
    staged = with_band_points(train, metrics)
    scores = staged.select("is_bad", *[score_from_points(metrics, k).alias(f"_s{k}") for k in grid])
    entries = [F.struct(F.lit(k).alias("k"), F.col(f"_s{k}").alias("score_raw")) for k in grid]
    long = scores.select("is_bad", F.inline(F.array(*entries)))
    bound = None if max_rows is None else max_rows * len(grid)
    g = {r["k"]: r["gini"] for r in score_auc_gini(long, "score_raw", ["k"], rows_per_range, bound).collect()}
    chosen, best = grid[0], g.get(grid[0])
    for k in grid[1:]:
        gk = g.get(k)
        if gk is not None and (best is None or gk > best + margin):
            chosen, best = k, gk
    return chosen, {k: g.get(k) for k in grid}


def _ceil_div(a: int, b: int) -> int:
    return -(-a // b)


def grade_cutoffs(scores: DataFrame, bad_rate: float, rows_per_range: int = 2_000_000, max_rows: int | None = None) -> dict[str, float]:
    """Approval line and A-D thresholds from train deciles of ``score_raw``.

    ``scores`` has ``score_raw`` and ``is_bad`` for train loans. ``Q(X, q)`` is the
    ``ceil(q |X|)``-th highest value. Starting from the top score, deciles are
    approved until the first whose bad rate reaches ``bad_rate``; A and B split the
    approved thirds, D is the rejected median, and each cut then moves halfway to the
    next lower distinct score.
    """
    spark = scores.sparkSession
    hist = scores.groupBy("score_raw").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_bad")).alias("n_bad"))
    hist = hist.withColumn("_neg", -F.col("score_raw")).persist()
    ranked = None
    try:
        ranked = prefix_counts(hist, [], ["_neg"], "n", rows_per_range, out="above", max_rows=max_rows).persist()
        total = hist.agg(F.sum("n")).first()[0] or 0
        if total == 0:
            raise ValueError("no train scores to set grade cutoffs from")

        def nth_highest(ranks: dict[str, int]) -> dict[str, float]:
            targets = spark.createDataFrame([(name, int(r)) for name, r in ranks.items()], "name string, r long")
            rows = nth_value(ranked, targets, [], "score_raw", below_col="above").collect()
            return {r["name"]: r["score_raw"] for r in rows}

        q_ranks = {f"q{d}": max(1, _ceil_div(d * total, 10)) for d in range(0, 11)}
        q = nth_highest(q_ranks)
        top = q["q0"]
        s = F.col("score_raw")
        aggs = []
        for d in range(1, 11):
            cond = s >= F.lit(q[f"q{d}"])
            if d > 1:
                cond = cond & (s < F.lit(q[f"q{d - 1}"]))
            aggs.append(F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(f"n{d}"))
            aggs.append(F.sum(F.when(cond, F.col("n_bad")).otherwise(0)).alias(f"b{d}"))
        dec = hist.agg(*aggs).first()
        approve = top
        for d in range(1, 11):
            n_d, b_d = dec[f"n{d}"], dec[f"b{d}"]
            if not n_d:
                continue
            if b_d / n_d >= bad_rate:
                break
            approve = q[f"q{d}"]
        n_approved = hist.agg(F.sum(F.when(s >= F.lit(approve), F.col("n")).otherwise(0))).first()[0]
        n_rejected = total - n_approved
        ranks = {
            "A": max(1, _ceil_div(n_approved, 3)),
            "B": max(1, _ceil_div(2 * n_approved, 3)),
        }
        if n_rejected > 0:
            ranks["D"] = n_approved + max(1, _ceil_div(n_rejected, 2))
        cut = nth_highest(ranks)
        cut["C"] = approve
        if "D" not in cut:
            cut["D"] = approve
        lower = hist.agg(
            *[F.max(F.when(s < F.lit(cut[g]), s)).alias(g) for g in ("A", "B", "C", "D")]
        ).first()
        moved = {g: ((cut[g] + lower[g]) / 2 if lower[g] is not None else cut[g]) for g in ("A", "B", "C", "D")}
        moved["D"] = min(moved["D"], moved["C"])
        return {
            "grade_A": moved["A"],
            "grade_B": moved["B"],
            "grade_C": moved["C"],
            "grade_D": moved["D"],
            "approve_cutoff": moved["C"],
        }
    finally:
        hist.unpersist()
        if ranked is not None:
            ranked.unpersist()


# ---------------------------------------------------------------------------
# M13


def _r3(x: float | None) -> float | None:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return math.copysign(math.floor(abs(x) * 1000 + 0.5 + 1e-7) / 1000, x) if x != 0 else 0.0


def _reason(verdict: str, twin: str | None, strength: float | None, n_bands: int, min_gini: float) -> str:
    if verdict == VERDICT_DUPLICATE:
        return f"rank correlation with kept metric {twin} is too high"
    if verdict == VERDICT_WEAK and strength is not None and strength >= min_gini and n_bands <= 1:
        return "bands merge into one when made monotonic"
    if verdict == VERDICT_WEAK:
        s = "undefined" if strength is None else f"{strength:.3f}"
        return f"strength {s} is below {min_gini:.2f}"
    return f"strength {strength:.3f}, {n_bands} monotonic bands"


def fit_scorecard(features: DataFrame, params: FitParams | None = None) -> Scorecard:
    """Learn the scorecard from the train rows of ``features``.

    ``features`` is the point-in-time table (one row per loan with ``split``,
    ``is_bad``, ``months_observed`` and the catalogue's metrics). When every metric is
    weak or a duplicate, the result has the evidence but no metrics and no parameters,
    and scoring with it raises.
    """
    params = params or FitParams()
    spark: SparkSession = features.sparkSession
    names = params.metric_names
    specs = {m.name: m for m in params.catalogue}
    rpr = params.rows_per_range
    train = features.where(F.col("split") == "train")
    n_rows = features.count()

    gini_rows, corr_rows, cand = run_concurrently(
        lambda: metric_gini(features, names, rpr, n_rows).collect(),
        lambda: rank_correlation(train, names, rpr, n_rows).collect(),
        lambda: quantile_cut_candidates(train, names, params.bands, rpr, n_rows).collect(),
    )
    ginis = {r["metric"]: r["gini_train"] for r in gini_rows}
    gini_all = {r["metric"]: r["gini_all"] for r in gini_rows}
    rho = {(r["metric_a"], r["metric_b"]): r["spearman"] for r in corr_rows}
    cuts = cuts_from_candidates(cand, names, specs)

    counts, tot = run_concurrently(
        lambda: band_counts(train, cuts, ginis).collect(),
        lambda: train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_bad")).alias("n_bad")).first(),
    )
    by_band: dict[str, dict[int, list[int]]] = {m: {} for m in names}
    nonnull: dict[str, dict[int, list[int]]] = {m: {} for m in names}
    for r in counts:
        slot = by_band[r["metric"]].setdefault(r["band"], [0, 0])
        slot[0] += r["n"]
        slot[1] += r["n_bad"]
        if not r["is_null"]:
            s2 = nonnull[r["metric"]].setdefault(r["band"], [0, 0])
            s2[0] += r["n"]
            s2[1] += r["n_bad"]

    selection = select_metrics(names, ginis, rho, params.min_gini, params.max_correlation)
    all_bands: dict[str, list[Band]] = {}
    null_bands: dict[str, int] = {}
    for m in names:
        cs = cuts[m]
        rows = [(b, by_band[m][b][0], by_band[m][b][1]) for b in sorted(by_band[m])]
        merged = merge_monotonic(rows)
        all_bands[m] = final_bands(merged, cs) if merged else []
        if all_bands[m]:
            null_bands[m] = null_final_band(all_bands[m], null_band_for(ginis.get(m), len(cs)))

    evidence = []
    final_verdict = {}
    for m in names:
        verdict, twin, strength = selection[m]
        if verdict == VERDICT_KEPT and len(all_bands[m]) < 2:
            verdict = VERDICT_WEAK
        final_verdict[m] = (verdict, twin)
        q = []
        for b in range(4):
            slot = nonnull[m].get(b)
            q.append(_r3(slot[1] / slot[0]) if slot and slot[0] else None)
        evidence.append(
            {
                "metric": m,
                "criterion": specs[m].criterion,
                "gini_train": _r3(ginis.get(m)),
                "gini_all": _r3(gini_all.get(m)),
                "bad_rate_q1": q[0],
                "bad_rate_q2": q[1],
                "bad_rate_q3": q[2],
                "bad_rate_q4": q[3],
                "verdict": verdict,
                "reason": _reason(verdict, twin, strength, len(all_bands[m]), params.min_gini),
            }
        )

    kept = [m for m in names if final_verdict[m][0] == VERDICT_KEPT]
    found = {
        "catalogue": params.catalogue,
        "evidence": evidence,
        "correlations": [r.asDict() for r in corr_rows],
        "all_bands": all_bands,
        "cuts": cuts,
        "selection": dict(selection),
        "ginis": dict(ginis),
    }
    if not kept:
        return Scorecard(metrics=[], criterion_weights={}, params={}, **found)
    total_strength = sum(selection[m][2] for m in kept)
    metric_models = []
    for m in kept:
        bands = all_bands[m]
        n_total = sum(b.n for b in bands)
        avg = sum(b.n * b.points for b in bands) / n_total
        metric_models.append(
            MetricModel(
                name=m,
                criterion=specs[m].criterion,
                window=specs[m].window,
                strength=selection[m][2],
                weight=selection[m][2] / total_strength,
                null_band=null_bands[m],
                avg_points=avg,
                bands=bands,
            )
        )
    crit_w = {c: sum(mm.weight for mm in metric_models if mm.criterion == c) for c in CRITERIA}

    chosen_k, k_ginis = tune_shrinkage(train, metric_models, params.shrink_grid, params.tie_margin, rpr, n_rows)

    train_scores = with_band_points(train, metric_models).select("is_bad", score_from_points(metric_models, chosen_k).alias("score_raw"))
    n_train, n_bad = tot["n"], tot["n_bad"]
    bad_rate = n_bad / n_train
    cut = grade_cutoffs(train_scores, bad_rate, rpr, n_rows)
    p = {"shrink_k": float(chosen_k), **cut}
    grade_counts = {
        r["g"]: r["n"]
        for r in train_scores.select(grade_expr(F.col("score_raw"), p).alias("g")).groupBy("g").count().withColumnRenamed("count", "n").collect()
    }
    p.update(
        {
            "train_gini": k_ginis[chosen_k],
            "portfolio_bad_rate": bad_rate,
            "n_train": float(n_train),
            "n_train_bad": float(n_bad),
        }
    )
    for g in GRADES:
        p[f"n_train_grade_{g}"] = float(grade_counts.get(g, 0))
    ordered = {name: p[name] for name in PARAM_NAMES}
    return Scorecard(metrics=metric_models, criterion_weights=crit_w, params=ordered, shrink_ginis=k_ginis, **found)
