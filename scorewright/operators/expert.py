"""The judgement-based customer scorecard.

Each customer (a client owning an account) gets five criteria of 0-100 points:
payment behaviour, income capacity, transaction behaviour, account relationship and
demographics. Most sub-metrics are scored by population quartile: SQL ``NTILE(4)``
over ``(value, customer_id)`` among non-NULL values, computed exactly with the ranked
scan rather than a single-partition window. The composite weights the criteria
0.35/0.25/0.20/0.10/0.10 and maps to a 300-850 score and a grade A-E.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.dates import birth_number_parts, completed_years
from scorewright.functions.numeric import WIDE, cents, round_half_away, round_ratio, safe_ratio
from scorewright.functions.ranking import DEFAULT_ROWS_PER_RANGE, ntile, row_numbers
from scorewright.operators.features import closing_balance
from scorewright.operators.reports import exact_percentiles, latest_per_key
from scorewright.session import cut_lineage
from scorewright.sources.tables import exact_copies_removed

# Points per quartile when a low value is best, and when a high value is best.
LOW_IS_BEST = (100, 70, 40, 10)
HIGH_IS_BEST = (10, 40, 70, 100)
# Points for an undefined quartile metric.
UNDEFINED_POINTS = 55
# Criterion weights: payment, income, transaction, relationship, demographics.
CRITERION_WEIGHTS = (0.35, 0.25, 0.20, 0.10, 0.10)
# Share of the weight left when there is no payment record.
WITHOUT_PAYMENT = 0.65
# Score scale and grade floors on the 300-850 scale.
SCORE_BASE = 300
SCORE_SPAN_PER_POINT = 5.5
GRADE_FLOORS = (("A", 750), ("B", 680), ("C", 600), ("D", 500))
# Reference age of the demographic criterion.
REFERENCE_AGE = 42
# Past-due thresholds in days and the event each marks.
DPD_THRESHOLDS = ((30, "30dpd"), (60, "60dpd"), (90, "90dpd"), (180, "write_off"))


def owners(dispositions: DataFrame) -> DataFrame:
    """``customer_id, account_id`` for every OWNER disposition."""
    return dispositions.where(F.col("type") == "OWNER").select(F.col("client_id").alias("customer_id"), "account_id")


def customers(dispositions: DataFrame) -> DataFrame:
    """Distinct customers: clients that own an account."""
    return owners(dispositions).select("customer_id").distinct()


def quartile_points(
    df: DataFrame,
    value_col: str,
    points: Sequence[int],
    out: str,
    id_col: str = "customer_id",
    default: int | None = UNDEFINED_POINTS,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Adds ``out``: points of the NTILE(4) quartile of ``value_col`` by ``(value, id)``.

    Rows with a NULL value get ``default``. Equal values can land in different
    quartiles, as with SQL NTILE.
    """
    present = df.where(F.col(value_col).isNotNull()).select(id_col, value_col)
    n = present.count()
    numbered = row_numbers(present, [value_col, id_col], rows_per_range=rows_per_range, out="_rn")
    q = numbered.select(id_col, ntile(F.col("_rn"), F.lit(n), 4).alias("_q"))
    pts = F.lit(default)
    for quartile in range(len(points), 0, -1):
        pts = F.when(F.col("_q") == quartile, F.lit(points[quartile - 1])).otherwise(pts)
    joined = df.join(q, id_col, "left")
    return joined.withColumn(out, pts.cast("int")).drop("_q")


# ---------------------------------------------------------------------------
# Latest records


def latest_income_per_type(incomes: DataFrame) -> DataFrame:
    """Current income per customer and type: newest date, then highest ``income_id``."""
    return latest_per_key(incomes, ["customer_id", "income_type"], ["effective_date", "income_id"]).select(
        "customer_id", "income_type", "income_id", "monthly_income", "effective_date"
    )


def latest_application(applications: DataFrame) -> DataFrame:
    """Each customer's newest application: newest date, then highest ``application_id``."""
    return latest_per_key(applications, ["customer_id"], ["application_date", "application_id"]).select(
        "customer_id", "application_id", "product_id", "application_date", "requested_amount", "status"
    )


def latest_past_score(scores: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Each customer's newest past score on or before ``as_of`` (all when ``None``)."""
    s = scores if as_of is None else scores.where(F.col("score_date") <= F.lit(as_of))
    return latest_per_key(s, ["customer_id"], ["score_date", "score_id"]).select(
        "customer_id", "score_id", "score_value", "risk_grade", "score_date"
    )


# ---------------------------------------------------------------------------
# Criteria


def first_missed(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per loan with payment rows due by ``as_of``: rows, on-time rows, paid, earliest missed date."""
    due = payments.where(F.col("due_date") <= F.lit(as_of))
    return due.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n_due"),
        F.count_if(F.col("status") == "on_time").alias("n_on_time"),
        F.sum("amount_paid").alias("paid"),
        F.min(F.when(F.col("status") == "missed", F.col("due_date"))).alias("first_missed"),
    )


def worst_threshold(days_past_due: Column) -> Column:
    """Largest of 30, 60, 90, 180 reached, else 0."""
    expr = F.lit(0)
    for t, _ in DPD_THRESHOLDS:
        expr = F.when(days_past_due >= t, F.lit(t)).otherwise(expr)
    return expr


def payment_behavior_points(payments: DataFrame, loans: DataFrame, dispositions: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of instalments paid on time and worst delinquency reached, per repeat borrower."""
    per_loan = first_missed(payments, as_of)
    dpd = F.coalesce(F.datediff(F.lit(as_of), F.col("first_missed")), F.lit(0))
    per_loan = per_loan.withColumn("_worst", worst_threshold(dpd))
    cust = (
        per_loan.join(loans.select("loan_id", "account_id"), "loan_id")
        .join(owners(dispositions), "account_id")
        .groupBy("customer_id")
        .agg(F.sum("n_due").alias("rows"), F.sum("n_on_time").alias("on_time"), F.max("_worst").alias("worst"))
    )
    pct = F.col("on_time") * 100.0 / F.col("rows")
    p_on = F.when(pct >= 95, 100).when(pct >= 85, 70).when(pct >= 70, 40).otherwise(10)
    p_del = F.when(F.col("worst") == 0, 100).when(F.col("worst") == 30, 60).when(F.col("worst") == 60, 30).otherwise(0)
    out = cust.select(
        "customer_id",
        pct.alias("pct_on_time"),
        p_on.cast("int").alias("points_on_time"),
        F.col("worst").cast("int").alias("worst_days_past_due"),
        p_del.cast("int").alias("points_delinquency"),
    )
    return out.withColumn("payment_behavior_points", (F.col("points_on_time") + F.col("points_delinquency")) / 2.0)


def income_capacity_points(incomes: DataFrame, applications: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Income level by quartile, diversification, and requested amount over income by quartile."""
    cur = latest_income_per_type(incomes)
    tot = cur.groupBy("customer_id").agg(
        F.sum("monthly_income").cast("decimal(22,2)").alias("total_income"),
        F.count_distinct("income_type").cast("int").alias("n_types"),
    )
    app = latest_application(applications).select("customer_id", "requested_amount")
    j = tot.join(app, "customer_id", "left")
    j = j.withColumn("ratio", F.when(F.col("total_income") != 0, safe_ratio(F.col("requested_amount"), F.col("total_income"))))
    j = cut_lineage(j)
    n = j.count()
    j = quartile_points(j, "total_income", HIGH_IS_BEST, "points_income_level", rows_per_range=rows_per_range)
    j = quartile_points(j, "ratio", LOW_IS_BEST, "points_ratio", rows_per_range=rows_per_range)
    j = j.withColumn("points_diversification", F.when(F.col("n_types") >= 2, 100).otherwise(60).cast("int"))
    mean = (F.col("points_income_level") + F.col("points_diversification") + F.col("points_ratio")) / 3.0
    return j.select(
        "customer_id", "total_income", "n_types", "points_income_level", "points_diversification", "ratio", "points_ratio",
        mean.alias("income_capacity_points"),
    )


def declared_income_check(
    incomes: DataFrame, dispositions: DataFrame, accounts: DataFrame, ledger: DataFrame, as_of: dt.date, days: int = 365
) -> DataFrame:
    """Declared monthly income of each customer against what reached their accounts.

    ``observed_income`` is the money credited to the customer's own accounts in the ``days``
    before ``as_of``, per month that the oldest of them was open in that time; it is NULL
    without such an account. ``coverage`` is the unrounded observed income over the declared
    one. ``ledger`` has one row per ``trans_id``; it is summed per account before it meets
    the owners, so a busy account reaches the join as one row.
    """
    start, end = F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of)
    declared = latest_income_per_type(incomes).groupBy("customer_id").agg(F.sum("monthly_income").cast("decimal(22,2)").alias("declared_income"))
    recent = ledger.where((F.col("type") == "credit") & (F.col("trans_date") >= start) & (F.col("trans_date") < end))
    credits = recent.groupBy("account_id").agg(F.sum("amount").alias("credits"))
    owned = owners(dispositions).distinct().join(accounts.select("account_id", "open_date"), "account_id").join(credits, "account_id", "left")
    seen = owned.groupBy("customer_id").agg(
        F.coalesce(F.sum("credits"), F.lit(0)).alias("credits"), F.datediff(end, F.greatest(F.min("open_date"), start)).alias("n_days")
    )
    # A month has 30.44 days; scaled to whole numbers, so that rounding is exact.
    money = cents(F.col("credits")) * F.lit(3044).cast(WIDE)
    n_days = F.when(F.col("n_days") > 0, F.col("n_days")).cast(WIDE)
    return declared.join(seen, "customer_id", "left").select(
        "customer_id",
        "declared_income",
        round_ratio(money, n_days * 10_000, 2).alias("observed_income"),
        round_ratio(money, n_days * 100 * cents(F.col("declared_income")), 4).alias("coverage"),
    )


def account_months(ledger: DataFrame) -> DataFrame:
    """One row per account and month: ledger rows, money in and out, closing balance and last date.

    ``ledger`` may repeat rows; each ``trans_id`` counts once. Rows move once, dealt by account
    and month. Joins to owners then never carry a busy account's raw rows.
    """
    dated = ledger.withColumn("month", F.trunc("trans_date", "month"))
    return exact_copies_removed(dated, together=["account_id", "month"]).groupBy("account_id", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("type") == "credit", F.col("amount"))).alias("cr"),
        F.sum(F.when(F.col("type") == "withdrawal", F.col("amount"))).alias("wd"),
        closing_balance().alias("close"),
        F.max("trans_date").alias("trans_date"),
    )


def transaction_behavior_points(months: DataFrame, dispositions: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Activity against the population median, spending over income, and balance trend.

    ``months`` come from :func:`account_months`. Per customer those of every owned account are
    pooled. Month-end balances are regressed on the month's last day in epoch seconds.
    """
    pooled = months.join(owners(dispositions), "account_id")
    x = (F.unix_date(F.last_day(F.col("month"))).cast("double") * 86400.0)
    cust = pooled.groupBy("customer_id").agg(
        F.sum("n").alias("n_rows"),
        F.count_distinct("month").alias("n_months"),
        F.sum("cr").alias("credits"),
        F.sum("wd").alias("withdrawals"),
        F.regr_slope(F.col("close").cast("double"), x).alias("slope"),
    )
    cust = cust.select(
        "customer_id",
        (F.col("n_rows") / F.col("n_months")).alias("activity"),
        F.when(F.col("credits") > 0, safe_ratio(F.coalesce(F.col("withdrawals"), F.lit(0)), F.col("credits"))).alias("spend_ratio"),
        "slope",
    )
    cust = cut_lineage(cust)
    n = cust.count()
    median = exact_percentiles(cust, "activity", [0.5], rows_per_range)[0.5]
    cust = cust.withColumn("_dist", F.abs(F.col("activity") - F.lit(median)))
    cust = quartile_points(cust, "_dist", LOW_IS_BEST, "points_activity", rows_per_range=rows_per_range)
    cust = quartile_points(cust, "spend_ratio", LOW_IS_BEST, "points_spend", rows_per_range=rows_per_range)
    cust = quartile_points(cust, "slope", HIGH_IS_BEST, "points_slope", rows_per_range=rows_per_range)
    mean = (F.col("points_activity") + F.col("points_spend") + F.col("points_slope")) / 3.0
    return cust.select(
        "customer_id", "activity", "spend_ratio", "slope", "points_activity", "points_spend", "points_slope",
        mean.alias("transaction_behavior_points"),
    )


def account_relationship_points(
    accounts: DataFrame, dispositions: DataFrame, ledger: DataFrame, as_of: dt.date, active_days: int = 365,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Tenure by quartile of earliest opening and the share of active accounts.

    The bank tables carry no account status, so an account counts as active when it
    has a ledger row in the ``active_days`` up to ``as_of``; of each month, ``ledger`` needs
    only the last row. Quartiles order by earliest
    open date descending (newest first, worth 10) and customer ascending.
    """
    since = F.date_sub(F.lit(as_of), active_days)
    active = (
        ledger.where((F.col("trans_date") > since) & (F.col("trans_date") <= F.lit(as_of)))
        .select("account_id")
        .distinct()
        .withColumn("_active", F.lit(True))
    )
    own = owners(dispositions).join(accounts.select("account_id", "open_date"), "account_id").join(active, "account_id", "left")
    agg = own.groupBy("customer_id").agg(
        F.min("open_date").alias("earliest_open_date"),
        F.count(F.lit(1)).alias("n_accounts"),
        F.count_if(F.col("_active").isNotNull()).alias("n_active"),
    )
    agg = cut_lineage(agg.withColumn("_newest_first", -F.unix_date(F.col("earliest_open_date"))))
    agg = quartile_points(agg, "_newest_first", HIGH_IS_BEST, "points_tenure", default=None, rows_per_range=rows_per_range)
    status = F.when(F.col("n_active") == F.col("n_accounts"), 100).when(F.col("n_active") > 0, 40).otherwise(0)
    return agg.select(
        "customer_id",
        "earliest_open_date",
        round_half_away(F.datediff(F.lit(as_of), F.col("earliest_open_date")) / 365.25, 1).alias("tenure_years"),
        F.col("n_accounts").cast("int").alias("n_accounts"),
        F.col("n_active").cast("int").alias("n_active"),
        "points_tenure",
        status.cast("int").alias("points_status"),
        ((F.col("points_tenure") + status) / 2.0).alias("account_relationship_points"),
    )


def demographic_points(
    clients: DataFrame, dispositions: DataFrame, applications: DataFrame, products: DataFrame, as_of: dt.date,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Age distance from 42 by quartile and the latest request's place in its product's range."""
    birth, _ = birth_number_parts(F.col("birth_number"))
    c = customers(dispositions).join(
        clients.select(F.col("client_id").alias("customer_id"), birth.alias("birth_date")), "customer_id"
    )
    c = c.withColumn("age", completed_years(F.col("birth_date"), F.lit(as_of)))
    app = latest_application(applications).select("customer_id", "product_id", "requested_amount")
    prod = products.select("product_id", "min_amount", "max_amount")
    app = app.join(prod, "product_id", "left")
    pos = F.when(
        F.col("max_amount") > F.col("min_amount"),
        safe_ratio(F.col("requested_amount") - F.col("min_amount"), F.col("max_amount") - F.col("min_amount")),
    )
    c = c.join(app.select("customer_id", pos.alias("position")), "customer_id", "left")
    c = cut_lineage(c.withColumn("_dist", F.abs(F.col("age") - F.lit(REFERENCE_AGE))))
    n = c.count()
    c = quartile_points(c, "_dist", LOW_IS_BEST, "points_age", rows_per_range=rows_per_range)
    c = quartile_points(c, "position", LOW_IS_BEST, "points_range", rows_per_range=rows_per_range)
    return c.select(
        "customer_id", "age", "points_age", "position", "points_range",
        ((F.col("points_age") + F.col("points_range")) / 2.0).alias("demographic_points"),
    )


CRITERION_COLUMNS = (
    "payment_behavior_points",
    "income_capacity_points",
    "transaction_behavior_points",
    "account_relationship_points",
    "demographic_points",
)


def composite_score(criteria: DataFrame) -> Column:
    """Weighted composite; without a payment criterion the rest are divided by 0.65.

    NULL when any of the other four criteria is missing.
    """
    pay = F.col(CRITERION_COLUMNS[0])
    rest = [F.lit(w) * F.col(c) for w, c in zip(CRITERION_WEIGHTS[1:], CRITERION_COLUMNS[1:])]
    rest_sum = rest[0]
    for r in rest[1:]:
        rest_sum = rest_sum + r
    return F.when(pay.isNull(), rest_sum / F.lit(WITHOUT_PAYMENT)).otherwise(F.lit(CRITERION_WEIGHTS[0]) * pay + rest_sum)


def expert_grade(scaled: Column) -> Column:
    expr = None
    for g, floor in GRADE_FLOORS:
        expr = F.when(scaled >= floor, F.lit(g)) if expr is None else expr.when(scaled >= floor, F.lit(g))
    return F.when(scaled.isNotNull(), expr.otherwise(F.lit("E")))


def expert_scorecard(criteria: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: criteria and composite (2 dp), 300-850 score and grade.

    ``criteria`` has ``customer_id`` and the five criterion columns (NULL when absent).
    The grade uses the unrounded scaled composite.
    """
    comp = composite_score(criteria)
    scaled = F.lit(float(SCORE_BASE)) + comp * F.lit(SCORE_SPAN_PER_POINT)
    return criteria.select(
        "customer_id",
        *[round_half_away(F.col(c), 2).alias(c) for c in CRITERION_COLUMNS],
        round_half_away(comp, 2).alias("composite_score"),
        round_half_away(scaled, 0).cast("int").alias("calculated_score_value"),
        expert_grade(scaled).alias("calculated_risk_grade"),
        F.lit(as_of).alias("calculated_date"),
    )


def dated_scores(criteria: DataFrame, as_of: dt.date) -> DataFrame:
    """``as_of, customer_id, score_value, risk_grade`` of customers whose criteria were computed as of a date.

    Criteria are halves or thirds of whole points, so six times their weighted sum is a whole
    number and the score is rounded (half away from zero) and graded on its exact value.
    """
    parts = [F.round(F.col(c) * 6).cast("long") * round(100 * w) for w, c in zip(CRITERION_WEIGHTS, CRITERION_COLUMNS)]
    rest = parts[1] + parts[2] + parts[3] + parts[4]
    paid = F.col(CRITERION_COLUMNS[0]).isNotNull()
    below = F.when(paid, F.lit(600)).otherwise(F.lit(round(600 * WITHOUT_PAYMENT))).cast("long") * 10
    above = F.coalesce(parts[0] + rest, rest) * round(10 * SCORE_SPAN_PER_POINT) + below * SCORE_BASE
    grade = F.coalesce(*[F.when(above >= below * floor, F.lit(g)) for g, floor in GRADE_FLOORS], F.lit("E"))
    return criteria.select(
        F.lit(as_of).alias("as_of"), "customer_id", round_ratio(above, below, 0).cast("int").alias("score_value"),
        F.when(rest.isNotNull(), grade).alias("risk_grade"),
    )


def grade_crosstab(scored: DataFrame, past: DataFrame) -> DataFrame:
    """Customers by computed grade and latest earlier grade; never scored is a NULL group."""
    j = scored.select("customer_id", "calculated_risk_grade").join(
        past.select("customer_id", F.col("risk_grade").alias("past_risk_grade")), "customer_id", "left"
    )
    return j.groupBy("calculated_risk_grade", "past_risk_grade").agg(F.count(F.lit(1)).cast("long").alias("customers"))


def score_agreement(scored: DataFrame, past: DataFrame) -> DataFrame:
    """Pearson correlation of computed and latest earlier score, with the number compared.

    NULL when either side is constant (or fewer than two customers).
    """
    j = scored.select("customer_id", F.col("calculated_score_value").cast("double").alias("x")).join(
        past.select("customer_id", F.col("score_value").cast("double").alias("y")), "customer_id"
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = j.agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("c"), F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy")
    )
    corr = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("c") / (F.col("sx") * F.col("sy")))
    return agg.select(corr.alias("correlation"), F.col("n").cast("long").alias("n_customers_compared"))
