"""Portfolio analytics and score explanations.

These are the tables behind dashboards, reports and slides. Single-loan lookups are
expressed over any set of loans, so the same code serves one loan or all of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.ranking import DEFAULT_ROWS_PER_RANGE, nth_value, prefix_counts
from scorewright.operators.catalogue import CRITERIA
from scorewright.operators.features import is_bad
from scorewright.operators.fit import Scorecard
from scorewright.sources.tables import clean_code, exact_copies_removed

# ---------------------------------------------------------------------------
# Exact order statistics


def exact_percentiles(
    df: DataFrame, col: str, fractions: Sequence[float], rows_per_range: int = DEFAULT_ROWS_PER_RANGE, max_rows: int | None = None
) -> dict[float, float | None]:
    """Linearly interpolated percentiles of a non-NULL column, exactly.

    Position ``h = (n - 1) p + 1``; the value interpolates between the ``floor(h)``-th
    and ``ceil(h)``-th smallest. Built on a value histogram and the ranked scan, so no
    task holds all values.
    """
    spark = df.sparkSession
    hist = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    n = hist.agg(F.sum("n")).first()[0] or 0
    if n == 0:
        return {p: None for p in fractions}
    ranked = prefix_counts(hist, [], [col], "n", rows_per_range, max_rows=max_rows if max_rows is not None else n)
    ranks = {}
    for p in fractions:
        h = (n - 1) * p + 1
        lo, hi = int(h // 1), int(-(-h // 1))
        ranks[f"{p}_lo"] = lo
        ranks[f"{p}_hi"] = hi
    targets = spark.createDataFrame([(k, v) for k, v in ranks.items()], "name string, r long")
    got = {r["name"]: float(r[col]) for r in nth_value(ranked, targets, [], col).collect()}
    out = {}
    for p in fractions:
        h = (n - 1) * p + 1
        lo = int(h // 1)
        a, b = got[f"{p}_lo"], got[f"{p}_hi"]
        out[p] = a + (h - lo) * (b - a)
    return out


# ---------------------------------------------------------------------------
# Data set and outcomes


def dataset_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and the date ranges of ledger rows and loans."""
    date_cols = {"trans": "trans_date", "loan": "loan_date"}
    parts = []
    for name, df in tables.items():
        dc = date_cols.get(name)
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).cast("long").alias("n_rows"),
                (F.min(dc) if dc else F.lit(None).cast("date")).alias("min_date"),
                (F.max(dc) if dc else F.lit(None).cast("date")).alias("max_date"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outcome_mix(loans: DataFrame) -> DataFrame:
    """Loans per status and whether the status counts as bad."""
    return loans.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("n")).select(
        "status", "n", is_bad(F.col("status")).alias("is_bad")
    )


def history_profile(features: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """History and months-observed ranges and medians, split dates, mean amount, median term."""
    spark = features.sparkSession
    base = features.agg(
        F.min("history_months").alias("min_history"),
        F.max("history_months").alias("max_history"),
        F.min("months_observed").alias("min_months_observed"),
        F.max(F.when(F.col("split") == "train", F.col("loan_date"))).alias("last_train_date"),
        F.min(F.when(F.col("split") == "test", F.col("loan_date"))).alias("first_test_date"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
    ).first()
    med_h = exact_percentiles(features, "history_months", [0.5], rows_per_range)[0.5]
    med_m = exact_percentiles(features, "months_observed", [0.5], rows_per_range)[0.5]
    med_d = exact_percentiles(features.select(F.col("duration_months").cast("double").alias("d")), "d", [0.5], rows_per_range)[0.5]
    row = (
        base["min_history"],
        med_h,
        base["max_history"],
        base["min_months_observed"],
        med_m,
        base["last_train_date"],
        base["first_test_date"],
        base["mean_amount"],
        med_d,
    )
    return spark.createDataFrame(
        [row],
        "min_history double, median_history double, max_history double, min_months_observed double, "
        "median_months_observed double, last_train_date date, first_test_date date, mean_amount double, median_duration double",
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key (ties on later ``order`` columns).

    Planned as a grouped ``max_by`` over a struct of the row, which aggregates
    partially before the shuffle, so a customer with very many records is reduced on
    the map side.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*[F.col(c) for c in order])
    g = df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_row"))
    return g.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def portfolio_kpis(scores: DataFrame, loans: DataFrame, dispositions: DataFrame, as_of: dt.date, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Headline figures of the latest past score per customer, repeat and first-time borrowers."""
    spark = scores.sparkSession
    latest = latest_per_key(scores.where(F.col("score_date") <= F.lit(as_of)), ["customer_id"], ["score_date", "score_id"])
    borrowers = (
        dispositions.where(F.col("type") == "OWNER")
        .join(loans.select("account_id").distinct(), "account_id", "left_semi")
        .select(F.col("client_id").alias("customer_id"))
        .distinct()
    )
    flagged = latest.join(borrowers.withColumn("_b", F.lit(True)), "customer_id", "left")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score_value").alias("mean_score"),
        F.min("score_value").alias("min_score"),
        F.max("score_value").alias("max_score"),
        F.count_if(F.col("_b").isNotNull()).alias("repeat"),
    ).first()
    med = exact_percentiles(latest.select(F.col("score_value").cast("double").alias("v")), "v", [0.5], rows_per_range)[0.5]
    row = (agg["n"], agg["mean_score"], med, agg["min_score"], agg["max_score"], agg["repeat"], agg["n"] - agg["repeat"])
    return spark.createDataFrame(
        [row],
        "n_customers long, mean_score double, median_score double, min_score int, max_score int, repeat_borrowers long, first_time long",
    )


def grade_distribution(scores: DataFrame) -> DataFrame:
    """Customers per grade and decision from each customer's latest past score."""
    latest = latest_per_key(scores, ["customer_id"], ["score_date", "score_id"])
    g = F.trim(F.col("risk_grade"))
    decision = F.when(g.isin("A", "B", "C"), F.lit("approve")).when(g.isin("D", "E"), F.lit("reject"))
    return latest.groupBy("risk_grade", decision.alias("decision")).agg(F.count(F.lit(1)).cast("long").alias("n"))


# ---------------------------------------------------------------------------
# Model reports


def correlation_report(model: Scorecard, metrics: Sequence[str]) -> list[tuple]:
    """Ordered pairs with Spearman, a strong flag and each metric's closest kept twin."""
    rho = {(c["metric_a"], c["metric_b"]): c["spearman"] for c in model.correlations}
    for a, b in list(rho):
        rho[(b, a)] = rho[(a, b)]
    kept = [e["metric"] for e in model.evidence if e["verdict"] == "kept"]
    order = {m: i for i, m in enumerate(metrics)}
    rows = []
    for a in metrics:
        others = [k for k in kept if k != a]
        closest = None
        if others:
            closest = sorted(others, key=lambda k: (-abs(rho.get((a, k), 0.0)), order[k]))[0]
        for b in metrics:
            if a == b:
                continue
            r = rho.get((a, b), 0.0)
            rows.append((a, b, r, abs(r) >= 0.5, b == closest))
    return rows


def evidence_profile(model: Scorecard, metrics: Sequence[str]) -> list[tuple]:
    """Quartile bad rates in long form, ranked by strength (NULL strength last)."""
    ev = {e["metric"]: e for e in model.evidence}
    order = {m: i for i, m in enumerate(metrics)}

    def key(m):
        g = ev[m]["gini_train"]
        return (g is None, -(abs(g) if g is not None else 0.0), order[m])

    ranked = sorted(metrics, key=key)
    rows = []
    for rank, m in enumerate(ranked, start=1):
        g = ev[m]["gini_train"]
        for q in range(1, 5):
            v = ev[m][f"bad_rate_q{q}"]
            if v is not None:
                rows.append((m, q, v, abs(g) if g is not None else None, rank))
    return rows


def range_label(lower: float | None, upper: float | None) -> str:
    """The range ``(lower, upper]`` in words, from those bounds that exist."""
    bounds = [f"{sign} {bound:g}" for sign, bound in ((">", lower), ("<=", upper)) if bound is not None]
    return " to ".join(bounds) or "any value"


def scorecard_table(model: Scorecard) -> list[tuple]:
    """Kept metrics' bands with bounds, points, weight and a readable range label."""
    return [
        (m.name, b.band, m.criterion, m.weight, b.lower, b.upper, int(b.points), b.bad_rate, int(b.n), range_label(b.lower, b.upper))
        for m in sorted(model.metrics, key=lambda m: -m.weight)
        for b in m.bands
    ]


def score_histogram(scored: DataFrame, width: int = 5) -> DataFrame:
    """Loans per ``floor(score / width) * width`` bin and decision."""
    b = (F.floor(F.col("score") / F.lit(width)) * F.lit(width)).cast("int")
    d = F.when(F.col("approved"), F.lit("approved")).otherwise(F.lit("rejected"))
    return scored.groupBy(b.alias("bin"), d.alias("decision")).agg(F.count(F.lit(1)).cast("long").alias("n"))


def metric_points_by_grade(points: DataFrame, scored: DataFrame) -> DataFrame:
    """Mean shrunk points of each kept metric within each grade."""
    j = points.join(scored.select("loan_id", "grade"), "loan_id")
    return j.groupBy("grade", "metric").agg(F.avg("points").alias("avg_points"))


def criterion_points_by_grade(criteria: DataFrame, scored: DataFrame) -> DataFrame:
    """Mean points of each criterion within each grade, all-NULL criteria left out."""
    j = criteria.join(scored.select("loan_id", "grade"), "loan_id")
    long = j.select("grade", F.inline(F.array(*[F.struct(F.lit(c).alias("criterion"), F.col(f"{c}_points").alias("p")) for c in CRITERIA])))
    return long.where(F.col("p").isNotNull()).groupBy("grade", "criterion").agg(F.avg("p").alias("avg_points"))


def exemplar_loans(scored: DataFrame) -> DataFrame:
    """Highest-scoring, lowest-scoring and lowest grade C loan (ties by lowest loan_id)."""
    def pick(df: DataFrame, role: str, descending: bool) -> DataFrame:
        order = [F.col("score_raw").desc() if descending else F.col("score_raw").asc(), F.col("loan_id").asc()]
        return df.orderBy(*order).limit(1).select(F.lit(role).alias("role"), "loan_id", "score", "grade")

    return (
        pick(scored, "highest", True)
        .unionByName(pick(scored, "lowest", False))
        .unionByName(pick(scored.where(F.col("grade") == "C"), "lowest_c", False))
    )


def _outcome_rates() -> list[F.Column]:
    approved, bad = F.col("approved"), F.col("is_bad")
    share = lambda part, whole: F.try_divide(F.count_if(part).cast("double"), F.count_if(whole))
    return [
        share(approved, F.lit(True)).alias("approval_rate"),
        share(approved & bad, approved).alias("bad_rate_approved"),
        share(~approved & bad, ~approved).alias("bad_rate_rejected"),
    ]


def learned_score_kpis(scored: DataFrame) -> DataFrame:
    """One row of overall figures; a group without loans has a NULL bad rate."""
    n, n_bad = F.count(F.lit(1)), F.count_if("is_bad")
    return scored.agg(n.alias("n"), n_bad.alias("n_bad"), F.try_divide(n_bad.cast("double"), n).alias("bad_rate"), *_outcome_rates())


REVIEW_COLUMNS = (
    "loan_id", "split", "months_observed", "negative_balance_events", "dti", "income_sources", "balance_volatility", "balance_trend", "joint_account",
)


def review_loans(features: DataFrame, loan_ids: list[int]) -> DataFrame:
    """Review columns of the listed loans; repeated and unknown ids add nothing."""
    return features.where(F.col("loan_id").isin(sorted(set(loan_ids)))).select(*REVIEW_COLUMNS)


def fair_lending_review(scored: DataFrame, people: DataFrame, districts: DataFrame) -> DataFrame:
    """Approval and bad rates per value of three attributes of each loan's borrower.

    ``approval_ratio`` compares a group with the most approved group of the same attribute.
    """
    home = districts.select(F.col("district_id").alias("home_district_id"), F.trim("region").alias("region"))
    known = people.select("loan_id", "gender", "age_at_loan", "home_district_id").join(home, "home_district_id", "left")
    decade = (F.floor(F.col("age_at_loan") / 10) * 10).cast("string")
    values = {"gender": F.col("gender"), "age": decade, "region": F.col("region")}
    each = F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("value")) for name, value in values.items()])
    groups = scored.join(known, "loan_id").select("approved", "is_bad", F.inline(each)).groupBy("attribute", "value")
    rates = groups.agg(F.count(F.lit(1)).alias("n"), *_outcome_rates()).drop("bad_rate_rejected")
    best = F.max("approval_rate").over(Window.partitionBy("attribute"))
    return rates.withColumn("approval_ratio", F.try_divide("approval_rate", best))


def explain_scores(features: DataFrame, model: Scorecard) -> DataFrame:
    """Per loan and kept metric: value, band and bounds, points, weight and contribution."""
    from scorewright.operators.scoring import with_points

    staged = with_points(features, model)
    entries = []
    for mm in model.metrics:
        band = F.col(f"_b_{mm.name}")
        bounds = F.create_map(
            *[x for b in mm.bands for x in (F.lit(b.band), F.struct(F.lit(b.lower).cast("double").alias("lo"), F.lit(b.upper).cast("double").alias("hi")))]
        )
        pts = F.col(f"_p_{mm.name}")
        lowest = min(b.points for b in mm.bands)
        entries.append(
            F.struct(
                F.lit(mm.name).alias("metric"),
                F.col(f"_v_{mm.name}").alias("raw_value"),
                band.alias("band"),
                bounds[band]["lo"].alias("lower"),
                bounds[band]["hi"].alias("upper"),
                F.col(f"_bp_{mm.name}").alias("band_points"),
                pts.alias("points"),
                F.lit(float(mm.weight)).alias("weight"),
                (F.lit(float(mm.weight)) * pts).alias("contribution"),
                (F.col(f"_bp_{mm.name}") == F.lit(lowest)).alias("riskiest"),
            )
        )
    return staged.select("loan_id", F.inline(F.array(*entries)))


# ---------------------------------------------------------------------------
# Ledger views per loan


def monthly_cash_flow(months: DataFrame) -> DataFrame:
    """Per loan and month of its window: money in, money out and closing balance.

    ``months`` is the per-loan, per-month window summary.
    """
    zero = F.lit(0).cast("decimal(22,2)")
    return months.select(
        "loan_id",
        "month",
        F.coalesce(F.col("credits"), zero).cast("decimal(22,2)").alias("money_in"),
        F.coalesce(F.col("withdrawals"), zero).cast("decimal(22,2)").alias("money_out"),
        F.col("month_end_balance").alias("closing_balance"),
    )


def warning_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows that charge penalty interest or leave a negative balance.

    Filtering before the window join keeps only the few warning rows in the join.
    """
    return ledger.where((clean_code(F.col("k_symbol")) == "penalty_interest") | (F.col("balance") < 0))


def warning_events(win: DataFrame) -> DataFrame:
    """Window rows that charge penalty interest or leave a negative balance."""
    pen = clean_code(F.col("k_symbol")) == "penalty_interest"
    neg = F.col("balance") < 0
    return win.where(pen | neg).select(
        "loan_id", "trans_id", "trans_date", "amount", "balance", "k_symbol",
        F.coalesce(pen, F.lit(False)).alias("is_penalty"), neg.alias("is_negative"),
    )


RECENT_COLUMNS = ("trans_id", "trans_date", "type", "operation", "amount", "balance", "k_symbol")


def recent_transactions(anchors: DataFrame, ledger: DataFrame, months: DataFrame, n: int = 6, gap_days: int = 7) -> DataFrame:
    """Each loan's last ``n`` rows dated before ``loan_date - gap_days``, oldest first.

    ``months`` has the number of ledger rows (``n``) per account and month. It tells which months
    hold the wanted rows, however far back, so the ledger is read once and only those months of
    the loans' accounts are kept. Repeated rows, of which ``months`` knows nothing, go afterwards.
    """
    until = F.date_sub(F.col("loan_date"), gap_days)
    last = F.trunc(until, "month")
    held = anchors.select("loan_id", "account_id", until.alias("_until"), last.alias("_last")).join(
        months.select("account_id", "month", F.col("n").alias("_n")), "account_id"
    ).where(F.col("month") <= F.col("_last"))
    newer = Window.partitionBy("loan_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    # The last month may go on after the cutoff, so its rows don't count as found.
    found = F.sum(F.when(F.col("month") < F.col("_last"), F.col("_n")).otherwise(0)).over(newer)
    wanted = held.withColumn("_found", found).where(F.coalesce("_found", F.lit(0)) < n).select("loan_id", "account_id", "month", "_until")
    rows = ledger.select("account_id", F.trunc("trans_date", "month").alias("month"), *RECENT_COLUMNS).join(wanted, ["account_id", "month"])
    rows = exact_copies_removed(rows.where(F.col("trans_date") < F.col("_until")), ["loan_id", *RECENT_COLUMNS])
    newest = Window.partitionBy("loan_id").orderBy(F.desc("trans_date"), F.desc("trans_id"))
    top = rows.withColumn("_k", F.row_number().over(newest)).where(F.col("_k") <= n)
    place = F.max("_k").over(Window.partitionBy("loan_id")) - F.col("_k") + 1
    return top.select("loan_id", place.cast("int").alias("position"), *RECENT_COLUMNS)


def review_sample(loans: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` loans with the smallest ``loan_id``."""
    return loans.orderBy("loan_id").limit(n)


def default_rate_by_factor(win_flags: DataFrame) -> DataFrame:
    """Loans, bad loans and bad rate per yes/no value of each borrower factor.

    ``win_flags`` has one row per loan with ``is_bad`` and boolean factor columns.
    """
    factors = [c for c in win_flags.columns if c not in ("loan_id", "is_bad")]
    long = win_flags.select(
        "is_bad",
        F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.when(F.col(f), F.lit("yes")).otherwise(F.lit("no")).alias("value")) for f in factors])),
    )
    g = long.groupBy("factor", "value").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_bad")).alias("n_bad"))
    return g.select("factor", "value", F.col("n").cast("long").alias("n"), F.col("n_bad").cast("long").alias("n_bad"), (F.col("n_bad") / F.col("n")).alias("bad_rate"))

