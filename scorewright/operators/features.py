"""Point-in-time loan features.

Every loan is scored as of its start date, so each feature may only look at ledger
rows dated strictly before the loan: the 365 days ``loan_date - 365 <= trans_date <
loan_date`` form the loan's window.

Scale notes:

* The window is an interval join. It is planned as an equi-join on
  ``(account_id, block)``, where ``block`` numbers fixed spans of days. Each loan is
  repeated once per block its window touches and each ledger row joins only the
  loans whose window covers its block, so one very busy account is spread over many
  join keys instead of landing in one task. The residual date predicate keeps the
  result exact.
* The ledger scan gets a literal date bound taken from the loans, which reaches the
  Parquet reader as a pushed filter.
* All per-loan features are aggregations with partial (map-side) stages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.dates import birth_number_parts, completed_years, month_index, month_start
from scorewright.functions.numeric import WIDE, cents, round_half_away, round_ratio
from scorewright.functions.ranking import DEFAULT_ROWS_PER_RANGE, row_numbers
from scorewright.sources.tables import clean_code

# Length of the lookback window, in days.
WINDOW_DAYS = 365
# Average days per month (30.44) in hundredths of a day, for exact integer arithmetic.
DAYS_PER_MONTH_X100 = 3044
# Share of loans, by date, that form the training set.
TRAIN_SHARE_TENTHS = 7
# Days per join block of the lookback window.
BLOCK_DAYS = 32
# Ledger columns the window features read.
LEDGER_COLUMNS = ("trans_id", "account_id", "trans_date", "type", "operation", "amount", "balance", "k_symbol", "bank", "partner_account")
# Loan statuses that mark a bad loan: B = finished unpaid, D = running in debt.
BAD_STATUSES = ("B", "D")


def is_bad(status: Column) -> Column:
    """True for bad loans (status B or D)."""
    return status.isin(*BAD_STATUSES)


def _block(date: Column, block_days: int) -> Column:
    return F.floor(F.unix_date(date) / F.lit(block_days)).cast("long")


def date_bounds(anchors: DataFrame, days: int = WINDOW_DAYS) -> tuple[dt.date, dt.date] | None:
    """Earliest window start and latest loan date over all anchors (one small aggregate)."""
    row = anchors.agg(F.min("loan_date").alias("lo"), F.max("loan_date").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"] - dt.timedelta(days=days), row["hi"]


def lookback_window(
    anchors: DataFrame,
    ledger: DataFrame,
    days: int = WINDOW_DAYS,
    block_days: int = BLOCK_DAYS,
    bound_scan: bool = True,
) -> DataFrame:
    """Ledger rows of each anchor's account with ``loan_date - days <= trans_date < loan_date``.

    ``anchors`` has ``loan_id, account_id, loan_date``; ``ledger`` has one row per
    ``trans_id``. The result keeps every ledger column plus ``loan_id`` and ``loan_date``.
    """
    a = anchors.select("loan_id", "account_id", "loan_date")
    if bound_scan:
        bounds = date_bounds(a, days)
        if bounds is None:
            return ledger.join(a, "account_id").where(F.lit(False))
        ledger = ledger.where((F.col("trans_date") >= F.lit(bounds[0])) & (F.col("trans_date") < F.lit(bounds[1])))
    start = F.date_sub(F.col("loan_date"), days)
    a = a.withColumn(
        "_blk",
        F.explode(F.sequence(_block(start, block_days), _block(F.date_sub(F.col("loan_date"), 1), block_days))),
    )
    t = ledger.withColumn("_blk", _block(F.col("trans_date"), block_days))
    joined = t.join(a, on=["account_id", "_blk"], how="inner")
    return joined.where(
        (F.col("trans_date") >= F.date_sub(F.col("loan_date"), days)) & (F.col("trans_date") < F.col("loan_date"))
    ).drop("_blk")


def anchored_loans(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Loans whose account exists, with the account's ``open_date``."""
    return loans.join(accounts.select("account_id", "open_date"), "account_id", "inner")


def time_split(
    anchors: DataFrame, train_share_tenths: int = TRAIN_SHARE_TENTHS, rows_per_range: int = DEFAULT_ROWS_PER_RANGE
) -> DataFrame:
    """Number loans by ``(loan_date, loan_id)``; the first ``floor(share * n)`` are train.

    Returns ``loan_id, loan_date, split, rank``. The ranks come from the distributed
    ranked scan, so no single task sees all loans.
    """
    base = anchors.select("loan_id", "loan_date")
    n = base.count()
    ranked = row_numbers(base, ["loan_date", "loan_id"], rows_per_range=rows_per_range, out="rank", max_rows=n)
    cut = F.lit((n * train_share_tenths) // 10)
    return ranked.select(
        "loan_id",
        "loan_date",
        F.when(F.col("rank") <= cut, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.col("rank").cast("long").alias("rank"),
    )


def _window_days(open_date: Column, loan_date: Column, days: int) -> Column:
    start = F.greatest(open_date, F.date_sub(loan_date, days))
    return F.datediff(loan_date, start)


def observed_months(anchors: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """``months_observed`` (2 dp) and ``history_months`` (1 dp) per loan.

    ``anchors`` needs ``loan_id, loan_date, open_date``. Days are turned into months
    at 30.44 days a month and rounded exactly, half away from zero.
    """
    m_days = _window_days(F.col("open_date"), F.col("loan_date"), days)
    h_days = F.datediff(F.col("loan_date"), F.col("open_date"))
    return anchors.select(
        "loan_id",
        round_ratio(m_days * F.lit(100), F.lit(DAYS_PER_MONTH_X100), 2).alias("months_observed"),
        round_ratio(h_days * F.lit(100), F.lit(DAYS_PER_MONTH_X100), 1).alias("history_months"),
    )


def payment_to_income(payment: Column, days: Column, credits: Column) -> Column:
    """Monthly payment over monthly credits (4 dp), both in cents; NULL without days or credits."""
    ratio = round_ratio(payment * days * F.lit(100), credits * F.lit(DAYS_PER_MONTH_X100), 4)
    return F.when((days > 0) & (credits > 0), ratio)


def cash_flow_ratios(flows: DataFrame, anchors: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """``monthly_inflow`` (2 dp), ``dti`` and ``spend_to_income`` (4 dp) per loan.

    ``flows`` comes from :func:`window_flows`; ``anchors`` needs ``loan_id, loan_date,
    open_date, monthly_payment``. With ``m`` the window in months (days / 30.44):
    inflow = credits / m, dti = payment / (credits / m), spend = withdrawals / credits.
    All are computed as exact ratios of cents and days.
    """
    a = anchors.select(
        "loan_id",
        _window_days(F.col("open_date"), F.col("loan_date"), days).alias("_days"),
        cents(F.col("monthly_payment")).alias("_pay"),
    )
    j = flows.join(a, "loan_id", "inner")
    c = cents(F.col("credits"))
    w = cents(F.coalesce(F.col("withdrawals"), F.lit(0)))
    d = F.col("_days")
    has_credit = F.col("credits").isNotNull() & (F.col("credits") > 0)
    positive_m = d > 0
    inflow = F.when(~positive_m, F.lit(None).cast("double")).when(~has_credit, F.lit(0.0)).otherwise(
        round_ratio(c * F.lit(DAYS_PER_MONTH_X100), d * F.lit(10000), 2)
    )
    dti = payment_to_income(F.col("_pay"), d, c)
    spend = F.when(positive_m & has_credit, round_ratio(w, c, 4))
    return j.select(
        "loan_id",
        inflow.alias("monthly_inflow"),
        dti.alias("dti"),
        spend.alias("spend_to_income"),
    )


def income_sources(win: DataFrame) -> DataFrame:
    """Distinct ``(bank or '', partner_account)`` pairs of incoming transfers per loan."""
    partner = F.trim(F.col("partner_account"))
    bank = F.coalesce(F.trim(F.col("bank")), F.lit(""))
    qualifies = (clean_code(F.col("operation")) == "transfer_in") & partner.isNotNull() & (partner != "0")
    return win.groupBy("loan_id").agg(
        F.count_distinct(F.when(qualifies, F.struct(bank.alias("b"), partner.alias("p")))).cast("int").alias("income_sources")
    )


def month_end_balances(win: DataFrame, key: str = "loan_id") -> DataFrame:
    """Closing balance and row count of every calendar month with rows, per ``key``.

    The closing balance is that of the month's last row by ``(trans_date, trans_id)``.
    """
    return win.groupBy(key, month_start(F.col("trans_date")).alias("month")).agg(
        closing_balance().alias("month_end_balance"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
    )


def balance_shape(month_ends: DataFrame, key: str = "loan_id") -> DataFrame:
    """``months``, ``balance_volatility`` and ``balance_trend`` per ``key``.

    Volatility is the sample standard deviation of month-end balances over their mean
    (0 for one month, NULL when the mean is not positive). Trend is the least-squares
    slope against ``year * 12 + month`` over the absolute mean (0 for one month, NULL
    when the mean is 0). Both are rounded to 4 decimals.
    """
    b = F.col("month_end_balance").cast("double")
    agg = month_ends.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg(b).alias("_mean"),
        F.stddev_samp(b).alias("_sd"),
        F.regr_slope(b, month_index(F.col("month")).cast("double")).alias("_slope"),
    )
    one = F.col("months") == 1
    sd = F.when(one, F.lit(0.0)).otherwise(F.col("_sd"))
    slope = F.when(one, F.lit(0.0)).otherwise(F.col("_slope"))
    vol = F.when(F.col("_mean") > 0, round_half_away(sd / F.col("_mean"), 4))
    trend = F.when(F.col("_mean") != 0, round_half_away(slope / F.abs(F.col("_mean")), 4))
    return agg.select(key, "months", vol.alias("balance_volatility"), trend.alias("balance_trend"))


def account_holders(dispositions: DataFrame) -> DataFrame:
    """Each OWNER disposition with its account's number of users and joint flag."""
    users = dispositions.groupBy("account_id").agg(F.count(F.lit(1)).cast("int").alias("n_users"))
    owners = dispositions.where(F.col("type") == "OWNER").select("account_id", "disp_id", "client_id")
    return owners.join(users, "account_id", "inner").select(
        "account_id",
        "disp_id",
        "client_id",
        "n_users",
        F.when(F.col("n_users") > 1, 1).otherwise(0).alias("joint_account"),
    )


def account_owner(dispositions: DataFrame) -> DataFrame:
    """One owner per account: the OWNER disposition with the lowest ``disp_id``."""
    holders = account_holders(dispositions)
    return holders.groupBy("account_id").agg(
        F.min_by(F.struct("disp_id", "client_id", "n_users", "joint_account"), F.col("disp_id")).alias("o")
    ).select(
        "account_id",
        F.col("o.disp_id").alias("owner_disp_id"),
        F.col("o.client_id").alias("owner_client_id"),
        F.col("o.n_users").alias("n_users"),
        F.col("o.joint_account").alias("joint_account"),
    )


def prior_card_flag(loans: DataFrame, owners: DataFrame, cards: DataFrame) -> DataFrame:
    """``has_card`` = 1 when the owner's disposition had a card issued before the loan."""
    first_card = cards.groupBy("disp_id").agg(F.min("issued_date").alias("_first_card"))
    j = loans.select("loan_id", "account_id", "loan_date").join(owners, "account_id", "inner")
    j = j.join(first_card, j["owner_disp_id"] == first_card["disp_id"], "left")
    flag = F.when(F.col("_first_card") < F.col("loan_date"), 1).otherwise(0)
    return j.select("loan_id", flag.cast("int").alias("has_card"))


def borrower_demographics(loans: DataFrame, owners: DataFrame, clients: DataFrame, districts: DataFrame) -> DataFrame:
    """Owner's birth date, gender, completed years at the loan and home-district unemployment.

    One row per loan with an owner, even when the owner's client row is missing. The
    district table is a fixed 77-row dimension, so it is broadcast.
    """
    birth_date, gender = birth_number_parts(F.col("birth_number"))
    c = clients.select(
        F.col("client_id").alias("owner_client_id"),
        birth_date.alias("birth_date"),
        gender.alias("gender"),
        F.col("district_id"),
    )
    d = districts.select(
        "district_id", F.coalesce(F.col("unemployment_96"), F.col("unemployment_95")).alias("district_unemployment")
    )
    j = loans.select("loan_id", "account_id", "loan_date").join(owners.select("account_id", "owner_client_id"), "account_id")
    j = j.join(c, "owner_client_id", "left").join(F.broadcast(d), "district_id", "left")
    return j.select(
        "loan_id",
        "birth_date",
        "gender",
        completed_years(F.col("birth_date"), F.col("loan_date")).alias("age_at_loan"),
        "district_unemployment",
        F.col("district_id").alias("home_district_id"),
    )


FEATURE_COLUMNS = (
    "loan_id",
    "account_id",
    "loan_date",
    "is_bad",
    "status",
    "split",
    "first_trans_date",
    "last_trans_date",
    "months_observed",
    "history_months",
    "penalty_events",
    "negative_balance_events",
    "monthly_inflow",
    "income_sources",
    "dti",
    "min_balance",
    "balance_volatility",
    "balance_trend",
    "spend_to_income",
    "has_card",
    "joint_account",
    "age_at_loan",
    "district_unemployment",
    "amount",
    "duration_months",
    "monthly_payment",
)


def closing_balance() -> Column:
    """Balance of the last ledger row by date and ``trans_id``.

    Date and id form one number, since Spark sorts all rows before it can keep a maximum
    of a struct, but not of a number.
    """
    place = F.unix_date("trans_date").cast(WIDE) * F.lit(str(10**19)).cast(WIDE) + F.col("trans_id")
    return F.max_by("balance", place)


def loan_month_summary(win: DataFrame, key: str = "loan_id") -> DataFrame:
    """One row per loan (or other ``key``) and calendar month of its window, with every additive statistic.

    Counts, sums, extremes and the month's closing balance are all that the window
    features need, so the raw window rows never have to be stored: this aggregate
    (about thirteen rows per loan) is combined map-side straight out of the join.
    """
    k = clean_code(F.col("k_symbol"))
    return win.groupBy(key, month_start(F.col("trans_date")).alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.count_if(k == "penalty_interest").alias("penalties"),
        F.count_if(F.col("balance") < 0).alias("negatives"),
        F.min("balance").alias("min_balance"),
        F.min("trans_date").alias("first_date"),
        F.max("trans_date").alias("last_date"),
        F.sum(F.when(F.col("type") == "credit", F.col("amount"))).alias("credits"),
        F.sum(F.when(F.col("type") == "withdrawal", F.col("amount"))).alias("withdrawals"),
        closing_balance().alias("month_end_balance"),
    )


def summary_distress(months: DataFrame) -> DataFrame:
    """Distress signals per loan rolled up from :func:`loan_month_summary`."""
    return months.groupBy("loan_id").agg(
        F.sum("penalties").cast("int").alias("penalty_events"),
        F.sum("negatives").cast("int").alias("negative_balance_events"),
        F.min("min_balance").alias("min_balance"),
        F.min("first_date").alias("first_trans_date"),
        F.max("last_date").alias("last_trans_date"),
    )


def summary_flows(months: DataFrame) -> DataFrame:
    """Credits and withdrawals per loan (NULL when none) from :func:`loan_month_summary`."""
    return months.groupBy("loan_id").agg(
        F.sum("credits").cast("decimal(22,2)").alias("credits"),
        F.sum("withdrawals").cast("decimal(22,2)").alias("withdrawals"),
    )


def incoming_transfers(ledger: DataFrame) -> DataFrame:
    """Ledger rows that can name a paying partner: incoming transfers with a partner."""
    partner = F.trim(F.col("partner_account"))
    return ledger.where(
        (clean_code(F.col("operation")) == "transfer_in") & partner.isNotNull() & (partner != "0")
    ).select("account_id", "trans_id", "trans_date", "operation", "bank", "partner_account")


def first_later_posting(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per loan, the lowest ``trans_id`` of its account among rows dated on or after the loan.

    Ids follow the order of posting, so rows with a higher id were not posted on the loan date.
    Months after the loan's own come as one row each, whatever the account's activity.
    """
    keys = loans.select("loan_id", "account_id", "loan_date", month_start(F.col("loan_date")).alias("month"))
    dated = ledger.select("account_id", "trans_id", "trans_date", month_start(F.col("trans_date")).alias("month"))
    lowest = dated.groupBy("account_id", F.col("month").alias("later")).agg(F.min("trans_id").alias("trans_id"))
    after = keys.join(lowest, "account_id").where(F.col("later") > F.col("month"))
    same = keys.join(dated, ["account_id", "month"]).where(F.col("trans_date") >= F.col("loan_date"))
    found = after.select("loan_id", "trans_id").unionByName(same.select("loan_id", "trans_id"))
    return found.groupBy("loan_id").agg(F.min("trans_id").alias("first_later"))


def loan_features(
    loans: DataFrame,
    accounts: DataFrame,
    dispositions: DataFrame,
    clients: DataFrame,
    cards: DataFrame,
    districts: DataFrame,
    ledger: DataFrame,
    days: int = WINDOW_DAYS,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    months: DataFrame | None = None,
    sources: DataFrame | None = None,
    split: DataFrame | None = None,
) -> DataFrame:
    """The point-in-time feature table: one row per loan, 26 columns.

    The split is assigned over every loan with an account; loans without an owner,
    without a home district or with an empty window drop out afterwards. ``months``
    (from :func:`loan_month_summary`) and ``sources`` (from :func:`income_sources`) may
    pass precomputed stages; otherwise they are derived from ``ledger``. ``split`` (``loan_id``,
    ``split``) replaces the split by time, for loans that no model is fitted on.
    """
    anchors = anchored_loans(loans, accounts)
    if split is None:
        split = time_split(anchors, rows_per_range=rows_per_range).select("loan_id", "split")
    keys = loans.select("loan_id", "account_id", "loan_date")
    if months is None:
        months = loan_month_summary(lookback_window(keys, ledger, days))
    if sources is None:
        sources = income_sources(lookback_window(keys, incoming_transfers(ledger), days))
    distress = summary_distress(months)
    shape = balance_shape(months.select("loan_id", "month", "month_end_balance"))
    obs = observed_months(anchors, days)
    ratios = cash_flow_ratios(summary_flows(months), anchors, days)
    owners = account_owner(dispositions)
    cards_flag = prior_card_flag(anchors, owners, cards)
    demo = borrower_demographics(anchors, owners, clients, districts)
    d_ids = districts.select(F.col("district_id").alias("home_district_id"))
    base = anchors.select(
        "loan_id",
        "account_id",
        "loan_date",
        is_bad(F.col("status")).alias("is_bad"),
        "status",
        "amount",
        "duration_months",
        "monthly_payment",
    )
    j = (
        base.join(split, "loan_id")
        .join(distress, "loan_id")
        .join(sources, "loan_id", "left")
        .join(obs, "loan_id")
        .join(ratios, "loan_id")
        .join(shape.drop("months"), "loan_id")
        .join(owners.select("account_id", "joint_account"), "account_id")
        .join(cards_flag, "loan_id")
        .join(demo, "loan_id")
        .join(F.broadcast(d_ids), "home_district_id", "left_semi")
        .withColumn("income_sources", F.coalesce(F.col("income_sources"), F.lit(0)))
    )
    return j.select(*FEATURE_COLUMNS)
