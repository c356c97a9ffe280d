"""Jobs: each takes a session and the folder holding the bank tables, returns a DataFrame.

These are the entry points a data team schedules. Each reads the tables it needs
from ``{data_dir}/{table}.parquet`` (or a stored stage of the shared workspace) and
composes the operators of :mod:`scorewright.operators`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import backtest, balances, checks, expert, fit, monitoring, quality, reports, rescoring, scoring, servicing, validation
from scorewright.operators import features as feat
from scorewright.operators.catalogue import FULL_CATALOGUE, FitParams
from scorewright.plans import pipeline
from scorewright.plans.workspace import Workspace, results_dir, workspace
from scorewright.session import cut_lineage, latest_published, run_concurrently
from scorewright.sources import export, model_store, raw_files
from scorewright.sources.parted_table import PartedTable
from scorewright.sources.tables import BANK_TABLES, BankTables

# As-of date of the customer-level jobs when none is given: the last day of the ledger.
AS_OF = dt.date(1998, 12, 31)
YEAR_ENDS = tuple(dt.date(year, 12, 31) for year in range(1995, 1999))


def _known(ws: Workspace, as_of: dt.date | None) -> tuple[BankTables, dt.date]:
    """The bank tables and the as-of date: all rows as of ``AS_OF``, or those known on a given day."""
    return (ws.tables, AS_OF) if as_of is None else (ws.tables.known_at(as_of), as_of)


# ---------------------------------------------------------------------------
# Point-in-time features


def lookback_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan's ledger rows in the 365 days before the loan date."""
    win = workspace(spark, data_dir).window(("trans_id", "account_id", "trans_date", "amount", "balance"))
    return win.select("loan_id", "trans_id", "account_id", "trans_date", "amount", "balance")


def loan_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with an account, numbered by date; the earliest 70% are train."""
    ws = workspace(spark, data_dir)
    return feat.time_split(ws.anchors(), rows_per_range=ws.params.rows_per_range)


def observed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of history in each loan's window and the account's age at the loan."""
    return feat.observed_months(workspace(spark, data_dir).anchors())


def distress_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty and overdraft counts and lowest balance in each loan's window."""
    return feat.summary_distress(workspace(spark, data_dir).months())


def cash_flow_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inflow, payment-to-income and spend-to-income from each loan's window."""
    ws = workspace(spark, data_dir)
    return feat.cash_flow_ratios(feat.summary_flows(ws.months()), ws.anchors())


def distinct_income_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paying partners of incoming transfers in each loan's window."""
    ws = workspace(spark, data_dir)
    loans = ws.months().select("loan_id").distinct()
    found = loans.join(ws.income_sources(), "loan_id", "left")
    return found.select("loan_id", F.coalesce(F.col("income_sources"), F.lit(0)).alias("income_sources"))


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balance of every month with rows in each loan's window."""
    return workspace(spark, data_dir).months().select("loan_id", "month", "month_end_balance", "n_rows")


def balance_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variation of month-end balances relative to their mean, per loan."""
    shape = feat.balance_shape(workspace(spark, data_dir).months())
    return shape.select("loan_id", "months", "balance_volatility")


def balance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend of month-end balances relative to their mean, per loan."""
    shape = feat.balance_shape(workspace(spark, data_dir).months())
    return shape.select("loan_id", "balance_trend")


def account_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's owner and whether the account has more than one user."""
    return feat.account_holders(workspace(spark, data_dir).tables.disposition)


def prior_card_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose owner held a card issued strictly before the loan date."""
    t = workspace(spark, data_dir).tables
    return feat.prior_card_flag(t.loan, feat.account_owner(t.disposition), t.card)


def borrower_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner's age at the loan and the home district's unemployment rate."""
    t = workspace(spark, data_dir).tables
    out = feat.borrower_demographics(t.loan, feat.account_owner(t.disposition), t.bank_client, t.district)
    return out.drop("home_district_id")


def build_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored point-in-time feature table, one row per loan."""
    return workspace(spark, data_dir).features()


# ---------------------------------------------------------------------------
# Fitting the learned scorecard


def _names(ws) -> list[str]:
    return ws.params.metric_names


def metric_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate metric's Gini on train loans and on all loans."""
    ws = workspace(spark, data_dir)
    return fit.metric_gini(ws.features(), _names(ws), ws.params.rows_per_range)


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of every pair of candidate metrics on train loans."""
    ws = workspace(spark, data_dir)
    return fit.rank_correlation(ws.train(), _names(ws), ws.params.rows_per_range)


def quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three quartile cuts per candidate metric with no empty band."""
    ws = workspace(spark, data_dir)
    return fit.quantile_cuts(ws.train(), _names(ws), ws.params.bands, ws.params.rows_per_range)


def assign_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quartile band of every train loan for every candidate metric."""
    ws = workspace(spark, data_dir)
    m = ws.model()
    return fit.assign_bands(ws.train(), m.cuts, m.ginis)


def quartile_bad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rate per quartile group of each metric before merging; NULL values left out."""
    ws = workspace(spark, data_dir)
    m = ws.model()
    counts = fit.band_counts(ws.train(), m.cuts, m.ginis).where(~F.col("is_null"))
    wide = counts.groupBy("metric").pivot("band", [0, 1, 2, 3]).agg(F.sum("n_bad") / F.sum("n"))
    names = spark.createDataFrame([(n,) for n in _names(ws)], "metric string")
    return names.join(wide, "metric", "left").select(
        "metric", *[F.col(str(b)).cast("double").alias(f"bad_rate_q{b + 1}") for b in range(4)]
    )


def select_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength and verdict of each candidate: kept, too weak, or a duplicate of a kept metric."""
    ws = workspace(spark, data_dir)
    m = ws.model()
    rows = [(n, m.selection[n][2], m.selection[n][0], m.selection[n][1]) for n in _names(ws)]
    return spark.createDataFrame(rows, "metric string, strength double, verdict string, twin string")


def monotonic_band_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metric's merged monotonic bands with bounds, counts, bad rate and points."""
    ws = workspace(spark, data_dir)
    m = ws.model()
    rows = [
        (n, b.band, b.lower, b.upper, int(b.n), b.n_bad / b.n, int(b.points))
        for n in _names(ws)
        for b in m.all_bands.get(n, [])
    ]
    return spark.createDataFrame(rows, "metric string, band int, lower double, upper double, n long, bad_rate double, points int")


def metric_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each kept metric and the summed weight of its criterion."""
    m = workspace(spark, data_dir).model()
    rows = [(mm.name, mm.criterion, mm.weight, m.criterion_weights[mm.criterion]) for mm in m.metrics]
    return spark.createDataFrame(rows, "metric string, criterion string, weight double, criterion_weight double")


def metric_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate's Gini, quartile bad rates, criterion, verdict and reason."""
    m = workspace(spark, data_dir).model()
    return model_store.model_tables(spark, m)["metric_evidence"]


def tune_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train score Gini for each shrinkage constant k and the chosen k."""
    m = workspace(spark, data_dir).model()
    k = m.params.get("shrink_k")
    rows = [(kk, g, kk == k) for kk, g in m.shrink_ginis.items()]
    return spark.createDataFrame(rows, "k int, train_gini double, chosen boolean")


def grade_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval line and A-D grade thresholds."""
    p = workspace(spark, data_dir).model().params
    names = ("grade_A", "grade_B", "grade_C", "grade_D", "approve_cutoff")
    return spark.createDataFrame([(n, float(p[n])) for n in names if n in p], "name string, value double")


def fit_learned_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scorecard, store its tables as a new model version, return the parameters."""
    ws = workspace(spark, data_dir)
    version = model_store.save_model(spark, ws.model(), f"{results_dir(spark, data_dir)}/models")
    return spark.read.parquet(f"{version}/scorecard_param")


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model as a new version and read the parameters of the latest complete one."""
    ws = workspace(spark, data_dir)
    root = ws.stage_path("model_store")
    model_store.save_model(spark, ws.model(), root)
    return model_store.load_model_tables(spark, root)["scorecard_param"]


# ---------------------------------------------------------------------------
# Applying the learned scorecard


def lookup_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan and kept metric: raw value, fitted band and band points."""
    ws = workspace(spark, data_dir)
    return scoring.lookup_bands(ws.features(), ws.model())


def shrink_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan and kept metric: band points pulled toward the train average."""
    ws = workspace(spark, data_dir)
    return scoring.shrink_points(ws.features(), ws.model())


def criterion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan: weighted points of each criterion."""
    ws = workspace(spark, data_dir)
    return scoring.criterion_points(ws.features(), ws.model())


def score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, grade and approval of every loan; points and scores are stored."""
    ws = workspace(spark, data_dir)
    ws.points()
    return ws.scored().drop("score_raw")


def score_raw_export(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """From the bank's raw export files to scored loans: publish typed tables, then fit and score on them."""
    raw_files.load_bank_tables(spark, raw_dir, out_dir)
    tables = latest_published(spark, out_dir)
    fit_learned_scorecard(spark, tables)
    return score_loans(spark, tables)


def score_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every loan with the latest stored model version, without fitting; fails if there is none."""
    model = model_store.load_model(spark, f"{results_dir(spark, data_dir)}/models")
    scored = scoring.score_loans(workspace(spark, data_dir).features(), model)
    return scored.select("loan_id", "split", "score", "grade", "approved")


def rescore_running_loans(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every running loan scored anew at each month end, beside its grade on the loan date.

    A borrower whose grade falls shows up before a payment is missed. The stored model is used
    as it is. Scores are kept in a table by month end, of which a run replaces those it computes.
    """
    ws = workspace(spark, data_dir)
    root = results_dir(spark, data_dir)
    model = model_store.load_model(spark, f"{root}/models")
    scores = rescoring.rescored_loans(ws.tables.loan, ws.tables, ws.history(), model, as_of or AS_OF)
    first = scoring.score_loans(ws.features(), model).select("loan_id", F.col("grade").alias("grade_at_loan"))
    table = PartedTable(spark, f"{root}/monthly_loan_scores")
    written = table.replace(scores.join(first, "loan_id", "left"), F.col("month_end"))
    return table.read(written)


def preapproved_limits(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The largest amount of each loan product that the stored model would approve for each customer."""
    ws = workspace(spark, data_dir)
    model = model_store.load_model(spark, f"{results_dir(spark, data_dir)}/models")
    owners = ws.tables.disposition.where("type = 'OWNER'").groupBy(F.col("client_id").alias("customer_id"))
    customers = owners.agg(F.min_by("account_id", "disp_id").alias("account_id"))
    return rescoring.preapproved_limits(customers, ws.tables.loan_product, ws.tables, ws.history(), model, as_of or AS_OF)


def decision_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way and three-way decisions for the past grades in ``risk_score``."""
    rs = workspace(spark, data_dir).tables.risk_score.select("score_id", "risk_grade")
    return scoring.decision_policy(rs, "risk_grade")


# ---------------------------------------------------------------------------
# Validation


def _scored_with(ws, *cols: str) -> DataFrame:
    s = ws.scored()
    if not cols:
        return s
    return s.join(ws.features().select("loan_id", *cols), "loan_id")


def score_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini of the rounded score per split."""
    ws = workspace(spark, data_dir)
    return validation.score_gini(ws.scored(), ["split"], rows_per_range=ws.params.rows_per_range)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: Gini, loans, bad loans, approval rate and bad rates of approved and rejected."""
    ws = workspace(spark, data_dir)
    return validation.validation_summary(ws.scored(), ws.params.rows_per_range)


def validation_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and grade: loans, bad loans, bad rate and share."""
    return validation.validation_by_grade(workspace(spark, data_dir).scored())


def validation_finished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini on finished loans and on loans issued a year before the data ends."""
    ws = workspace(spark, data_dir)
    return validation.validation_finished(_scored_with(ws, "loan_date"), rows_per_range=ws.params.rows_per_range)


def validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, bad rate, mean score and approval rate by length of account history."""
    ws = workspace(spark, data_dir)
    return validation.validation_history(_scored_with(ws, "history_months"))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-count train groups by score with score range and bad rate."""
    ws = workspace(spark, data_dir)
    return validation.score_deciles(ws.scored(), rows_per_range=ws.params.rows_per_range)


def validate_learned_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-time validation: writes the grade, cohort and history views, returns the summary."""
    ws = workspace(spark, data_dir)
    views = pipeline.validation_views(ws)
    return views["validation_summary"]


# ---------------------------------------------------------------------------
# Checks and the checked pipeline


def check_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, required columns, leakage and months observed of the feature table."""
    return checks.check_features(workspace(spark, data_dir).features())


def check_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights, bands, monotonicity, parameters, strength and points of the fitted model."""
    ws = workspace(spark, data_dir)
    return checks.check_model(ws.model(), ws.params.min_gini)


def check_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, recomputation, grade order and agreement of the scores with the fit."""
    return pipeline.score_checks(workspace(spark, data_dir))


def run_checked_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, checks, fit, checks, scoring, validation and checks, stopping at a failure."""
    return pipeline.run_checked_scorecard(spark, data_dir)


# ---------------------------------------------------------------------------
# Reports


def _bank_tables(ws) -> dict[str, DataFrame]:
    return {name: ws.tables.table(name) for name in BANK_TABLES}


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every table and the date ranges of ledger rows and loans."""
    return reports.dataset_profile(_bank_tables(workspace(spark, data_dir)))


def outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per repayment status and which statuses count as bad."""
    return reports.outcome_mix(workspace(spark, data_dir).tables.loan)


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """History length, months observed, split dates, mean amount and median term of the loans."""
    ws = workspace(spark, data_dir)
    return reports.history_profile(ws.features(), ws.params.rows_per_range)


def portfolio_kpis(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Headline figures of the existing score book."""
    ws = workspace(spark, data_dir)
    t, day = _known(ws, as_of)
    return reports.portfolio_kpis(t.risk_score, t.loan, t.disposition, day, ws.params.rows_per_range)


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per past grade and decision, from each customer's latest past score."""
    return reports.grade_distribution(workspace(spark, data_dir).tables.risk_score)


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symmetric rank-correlation matrix with strong pairs and closest kept twins."""
    ws = workspace(spark, data_dir)
    rows = reports.correlation_report(ws.model(), _names(ws))
    return spark.createDataFrame(rows, "metric_a string, metric_b string, spearman double, strong boolean, closest_kept boolean")


def evidence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile bad rates in long form, ranked by metric strength."""
    ws = workspace(spark, data_dir)
    rows = reports.evidence_profile(ws.model(), _names(ws))
    return spark.createDataFrame(rows, "metric string, quartile int, bad_rate double, strength double, strength_rank int")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per 5-point score bin and decision."""
    return reports.score_histogram(workspace(spark, data_dir).scored())


def metric_points_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shrunk points of each kept metric per grade."""
    ws = workspace(spark, data_dir)
    return reports.metric_points_by_grade(ws.points(), ws.scored())


def criterion_points_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean criterion points per grade."""
    ws = workspace(spark, data_dir)
    return reports.criterion_points_by_grade(scoring.criterion_points(ws.features(), ws.model()), ws.scored())


def exemplar_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example loans: highest score, lowest score, lowest-scoring grade C."""
    return reports.exemplar_loans(workspace(spark, data_dir).scored())


def learned_score_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate and bad rates of approved and rejected loans over all scored loans."""
    return reports.learned_score_kpis(workspace(spark, data_dir).scored())


def review_loans_by_id(spark: SparkSession, data_dir: str, loan_ids: list[int] | None = None) -> DataFrame:
    """Features of chosen loans; by default of the highest- and the lowest-scoring one."""
    if loan_ids is None:
        ends = exemplar_loans(spark, data_dir).where("role IN ('highest', 'lowest')")
        loan_ids = [r["loan_id"] for r in ends.collect()]
    return reports.review_loans(workspace(spark, data_dir).features(), loan_ids)


def fair_lending_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval and bad rates by the borrower's gender, age band and home region."""
    ws = workspace(spark, data_dir)
    t = ws.tables
    people = feat.borrower_demographics(t.loan, feat.account_owner(t.disposition), t.bank_client, t.district)
    return reports.fair_lending_review(ws.scored(), people, t.district)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan's score explained metric by metric."""
    ws = workspace(spark, data_dir)
    return reports.explain_scores(ws.features(), ws.model())


def scorecard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard as a readable table of bands, points and weights."""
    rows = reports.scorecard_table(workspace(spark, data_dir).model())
    return spark.createDataFrame(
        rows,
        "metric string, band int, criterion string, weight double, lower double, upper double, points int, "
        "bad_rate double, n_train long, range_label string",
    )


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money in, money out and closing balance per loan and month of its window."""
    return reports.monthly_cash_flow(workspace(spark, data_dir).months())


def warning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty and overdraft rows in each loan's window."""
    ws = workspace(spark, data_dir)
    warnings = reports.warning_rows(ws.tables.ledger_columns("trans_id", "account_id", "trans_date", "amount", "balance", "k_symbol"))
    return reports.warning_events(feat.lookback_window(ws.loan_keys(), warnings))


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's last six ledger rows dated more than a week before the loan."""
    ws = workspace(spark, data_dir)
    return reports.recent_transactions(ws.tables.loan, ws.tables.trans, _account_months(ws, None))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty loans in key order."""
    return reports.review_sample(workspace(spark, data_dir).tables.loan, 20)


def default_rate_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad-loan rates by overdraft history, prior card and joint account."""
    ws = workspace(spark, data_dir)
    t = ws.tables
    overdrawn = ws.months().groupBy("loan_id").agg((F.sum("negatives") > 0).alias("overdrawn"))
    owner = feat.account_owner(t.disposition)
    card = feat.prior_card_flag(t.loan, owner, t.card)
    base = t.loan.select("loan_id", "account_id", feat.is_bad(F.col("status")).alias("is_bad"))
    j = (
        base.join(overdrawn, "loan_id")
        .join(owner.select("account_id", "joint_account"), "account_id")
        .join(card, "loan_id")
        .select("loan_id", "is_bad", "overdrawn", (F.col("has_card") == 1).alias("has_card"), (F.col("joint_account") == 1).alias("joint_account"))
    )
    return reports.default_rate_by_factor(j)


# ---------------------------------------------------------------------------
# Expert scorecard


def latest_income_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's current income per income type."""
    return expert.latest_income_per_type(workspace(spark, data_dir).tables.income_source)


def latest_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's newest loan application."""
    return expert.latest_application(workspace(spark, data_dir).tables.loan_application)


def latest_past_score(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each customer's newest past risk score on or before the as-of date."""
    return expert.latest_past_score(workspace(spark, data_dir).tables.risk_score, as_of or AS_OF)


def payment_behavior_points(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Repayment record points of each repeat borrower."""
    t, day = _known(workspace(spark, data_dir), as_of)
    return expert.payment_behavior_points(t.payments, t.loan, t.disposition, day)


def income_capacity_points(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Income level, diversification and request-to-income points."""
    ws = workspace(spark, data_dir)
    t, _ = _known(ws, as_of)
    return expert.income_capacity_points(t.income_source, t.loan_application, ws.params.rows_per_range)


def declared_income_check(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Declared incomes against the money that reached each customer's accounts in the year before."""
    t = workspace(spark, data_dir).tables
    ledger = t.ledger_columns("trans_id", "account_id", "trans_date", "type", "amount")
    return expert.declared_income_check(t.income_source, t.disposition, t.bank_account, ledger, as_of)


def _account_months(ws: Workspace, as_of: dt.date | None) -> DataFrame:
    """The ledger by account and month, as known on a day.

    The summary of all whole months is stored once for every date; only the ledger rows of a
    month that had not ended by then are read again.
    """
    columns = ("trans_id", "account_id", "trans_date", "type", "amount", "balance")
    stored = ws.stage("account_month", lambda: expert.account_months(ws.tables.trans.select(*columns)))
    if as_of is None:
        return stored
    month = (as_of + dt.timedelta(days=1)).replace(day=1)
    whole = stored.where(F.col("month") < F.lit(month))
    if month > as_of:
        return whole
    begun = ws.tables.known_at(as_of).trans.where(F.col("trans_date") >= F.lit(month))
    return whole.unionByName(expert.account_months(begun.select(*columns)))


def transaction_behavior_points(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Ledger activity, spending and balance-trend points."""
    ws = workspace(spark, data_dir)
    t, _ = _known(ws, as_of)
    return expert.transaction_behavior_points(_account_months(ws, as_of), t.disposition, ws.params.rows_per_range)


def account_relationship_points(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Tenure and active-account points."""
    ws = workspace(spark, data_dir)
    t, day = _known(ws, as_of)
    months = _account_months(ws, as_of)
    return expert.account_relationship_points(t.bank_account, t.disposition, months, day, rows_per_range=ws.params.rows_per_range)


def demographic_points(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Age and request-position points."""
    ws = workspace(spark, data_dir)
    t, day = _known(ws, as_of)
    return expert.demographic_points(t.bank_client, t.disposition, t.loan_application, t.loan_product, day, ws.params.rows_per_range)


def _expert_criteria(ws: Workspace, as_of: dt.date | None = None) -> DataFrame:
    """The five criteria per customer, each computed concurrently, stored, then joined."""
    criteria = (
        (payment_behavior_points, "payment_behavior_points"),
        (income_capacity_points, "income_capacity_points"),
        (transaction_behavior_points, "transaction_behavior_points"),
        (account_relationship_points, "account_relationship_points"),
        (demographic_points, "demographic_points"),
    )

    def one(job, col):
        return lambda: cut_lineage(job(ws.spark, ws.data_dir, as_of).select("customer_id", col))

    def build() -> DataFrame:
        _account_months(ws, None)  # stored before two criteria ask for it at once
        out = expert.customers(_known(ws, as_of)[0].disposition)
        for part in run_concurrently(*[one(job, col) for job, col in criteria]):
            out = out.join(part, "customer_id", "left")
        return out

    return ws.stage(f"expert_criteria_{as_of}" if as_of else "expert_criteria", build)


def composite_expert_score(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The five criteria per customer and their weighted composite."""
    crit = _expert_criteria(workspace(spark, data_dir), as_of)
    return crit.select("customer_id", *expert.CRITERION_COLUMNS, expert.composite_score(crit).alias("composite_score"))


def expert_scorecard(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every customer scored 300-850 with grade A-E by the judgement-based scorecard."""
    ws = workspace(spark, data_dir)
    name = f"expert_scorecard_{as_of}" if as_of else "expert_scorecard"
    return ws.stage(name, lambda: expert.expert_scorecard(_expert_criteria(ws, as_of), as_of or AS_OF))


def expert_score_history(spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = YEAR_ENDS) -> DataFrame:
    """Every customer's expert score and grade as of each date, kept in a table by date.

    Only what was known on a date counts, so rows dated later never change its scores. A run
    replaces the dates it computes and leaves all others in the table, which
    :func:`stored_expert_scores` returns whole.
    """
    ws = workspace(spark, data_dir)
    scored = [expert.dated_scores(_expert_criteria(ws, day), day) for day in sorted(set(dates))]
    table = PartedTable(spark, f"{results_dir(spark, data_dir)}/expert_score_history")
    table.replace(reduce(DataFrame.unionByName, scored), F.col("as_of"))
    return table.read([str(day) for day in dates])


def stored_expert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expert scores of all dates computed so far."""
    table = PartedTable(spark, f"{results_dir(spark, data_dir)}/expert_score_history").read()
    if table is None:
        raise FileNotFoundError("no expert scores are stored yet")
    return table


def grade_crosstab(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers by new expert grade and latest earlier grade."""
    ws = workspace(spark, data_dir)
    past = expert.latest_past_score(ws.tables.risk_score, as_of or AS_OF)
    return expert.grade_crosstab(expert_scorecard(spark, data_dir, as_of), past)


def score_agreement(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Correlation of the new expert score with the latest earlier score."""
    ws = workspace(spark, data_dir)
    past = expert.latest_past_score(ws.tables.risk_score, as_of or AS_OF)
    return expert.score_agreement(expert_scorecard(spark, data_dir, as_of), past)


# ---------------------------------------------------------------------------
# Loan servicing


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest-tenor catalogue product of every loan, with the amount clamped to it."""
    t = workspace(spark, data_dir).tables
    return servicing.match_products(t.loan, t.loan_product)


def decide_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade, decision and payout date of each scored application."""
    t = workspace(spark, data_dir).tables
    return servicing.decide_applications(t.loan_application, t.risk_score)


def installment_schedule(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every loan's instalments due up to the as-of date."""
    t, day = _known(workspace(spark, data_dir), as_of)
    return servicing.installment_schedule(t.loan, day)


def loan_servicing_status(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Outstanding balance, days past due and status of every loan."""
    t, day = _known(workspace(spark, data_dir), as_of)
    return servicing.loan_status(t.loan, t.payments, day)


def delinquency_events(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Delinquency events for each past-due threshold reached."""
    return servicing.delinquency_events(loan_servicing_status(spark, data_dir, as_of))


def vintage_delinquency(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Share of each quarter's new loans past due by 30 to 180 days, by month after payout."""
    loans = workspace(spark, data_dir).tables.loan
    return servicing.vintage_delinquency(loans, delinquency_events(spark, data_dir, as_of), as_of or AS_OF)


def account_balance_history(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every account's balance at the end of each week, kept in a table by date.

    A run replaces the dates it computes and leaves all others.
    """
    ws = workspace(spark, data_dir)
    table = PartedTable(spark, f"{results_dir(spark, data_dir)}/account_balances")
    snapshots = balances.weekly_balances(ws.tables.bank_account, ws.tables.trans, as_of or AS_OF)
    return table.read(table.replace(snapshots, F.col("snapshot_date")))


def offer_scan(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers eligible for a proactive loan offer."""
    t, day = _known(workspace(spark, data_dir), as_of)
    return servicing.offer_scan(t.risk_score, t.loan_application, t.loan_product, day)


# ---------------------------------------------------------------------------
# Data quality


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of keys, required columns, references, codes and ranges in every table."""
    return quality.check_constraints(_bank_tables(workspace(spark, data_dir)))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers occurring more than once, and whether their rows are exact copies."""
    return quality.duplicate_id_report(_bank_tables(workspace(spark, data_dir)))


def category_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values of every coded column classified as valid, untrimmed, blank or unknown."""
    return quality.category_consistency_report(_bank_tables(workspace(spark, data_dir)))


def balance_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months without ledger rows inside each account's active span."""
    return quality.balance_snapshot_gaps(workspace(spark, data_dir).tables.trans)


def masked_client_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client table with birth numbers masked to the birth year."""
    return quality.masked_client_view(workspace(spark, data_dir).tables.bank_client)


def late_posting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows posted after rows with later dates, with their lag."""
    return quality.late_posting_report(workspace(spark, data_dir).tables.ledger_columns("trans_id", "account_id", "trans_date"))


# ---------------------------------------------------------------------------
# Monitoring and benchmarks


def approx_quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartile cuts of each candidate metric within a small rank error."""
    ws = workspace(spark, data_dir)
    return monitoring.approx_quantile_cuts(ws.train(), _names(ws))


def approx_income_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying partners of incoming transfers per account."""
    return monitoring.approx_income_sources(workspace(spark, data_dir).tables.trans)


def metric_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band shares of each candidate metric among train and test loans."""
    ws = workspace(spark, data_dir)
    cuts = {n: ws.model().cuts[n] for n in _names(ws)}
    return monitoring.metric_drift(ws.features(), cuts)


def logistic_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression benchmark on the candidate metrics: Gini per split."""
    ws = workspace(spark, data_dir)
    pred, _ = monitoring.logistic_scorecard(ws.features(), _names(ws))
    scored = pred.withColumn("score", -F.col("p_bad"))
    gini = validation.score_gini(scored, ["split"], rows_per_range=ws.params.rows_per_range)
    counts = scored.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.count_if(F.col("is_bad")).cast("long").alias("n_bad")
    )
    return counts.join(gini, "split", "left")


def export_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export scores, metrics, points, bands, weights, evidence and results by grade as CSV."""
    ws = workspace(spark, data_dir)
    model = ws.model()
    tables = model_store.model_tables(spark, model)
    loans = ws.tables.loan.select("loan_id", "loan_date", "amount", "duration_months", "monthly_payment")
    results = {
        "loan_scores": ws.scored().join(loans, "loan_id"),
        "loan_metrics": ws.features(),
        "loan_points": ws.points(),
        "bands": tables["scorecard_band"],
        "weights": tables["scorecard_weight"],
        "evidence": tables["metric_evidence"],
        "results_by_grade": validation.validation_by_grade(ws.scored()),
    }
    paths = export.export_tables(results, ws.stage_path("export"))
    return export.read_loan_scores(spark, paths["loan_scores"])


# ---------------------------------------------------------------------------
# The scorecard over every candidate metric of the feature table

FULL_PARAMS = FitParams(catalogue=FULL_CATALOGUE)


def full_catalogue_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence of all fourteen candidate metrics when the scorecard may choose among them."""
    return model_store.model_tables(spark, workspace(spark, data_dir, FULL_PARAMS).model())["metric_evidence"]


def full_catalogue_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-split validation of the scorecard fitted over all fourteen candidate metrics."""
    ws = workspace(spark, data_dir, FULL_PARAMS)
    return validation.validation_summary(ws.scored(), ws.params.rows_per_range)


def yearly_refit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a scorecard refitted every year on all earlier loans does on that year's loans."""
    ws = workspace(spark, data_dir)
    return backtest.yearly_refit_backtest(ws.features(), ws.params)


def recheck_and_refit(spark: SparkSession, data_dir: str, limit: float = 0.05) -> DataFrame:
    """Half-yearly checks of the scorecard in force; each refit after a drift is stored as a new version."""
    ws = workspace(spark, data_dir)
    root = f"{results_dir(spark, data_dir)}/refitted_models"
    return backtest.recheck_and_refit(ws.features(), lambda model: model_store.save_model(spark, model, root), limit, ws.params)


def compare_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The judgement-based and the learned scorecard on the same loans, per split.

    A loan's expert score is its borrower's at the end of the year before. Loans without one are
    left out for both scorecards.
    """
    ws = workspace(spark, data_dir)
    loans = ws.scored().join(ws.features().select("loan_id", "account_id", F.year("loan_date").alias("year")), "loan_id")
    loans = loans.join(feat.account_owner(ws.tables.disposition).select("account_id", F.col("owner_client_id").alias("customer_id")), "account_id")
    ends = [dt.date(r["year"] - 1, 12, 31) for r in loans.select("year").distinct().collect()]
    known = expert_score_history(spark, data_dir, ends).where("score_value IS NOT NULL")
    pairs = loans.join(known.withColumn("year", F.year("as_of") + 1), ["customer_id", "year"])
    views = F.array(
        F.struct(F.lit("expert").alias("scorecard"), F.col("score_value").cast("double").alias("score"), F.col("risk_grade").isin("A", "B", "C").alias("approved")),
        F.struct(F.lit("learned").alias("scorecard"), F.col("score"), F.col("approved")),
    )
    return validation.scorecard_comparison(pairs.select("split", "is_bad", F.inline(views)), ws.params.rows_per_range)


def late_posting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's score beside the one that the rows posted by its date would have given."""
    ws = workspace(spark, data_dir)
    t = ws.tables
    later = feat.first_later_posting(ws.loan_keys(), t.trans)
    posted = ws.window().join(later, "loan_id", "left").where("first_later IS NULL OR trans_id < first_later")
    months = ws.stage("posted_loan_month", lambda: feat.loan_month_summary(posted))
    split = ws.features().select("loan_id", "split")
    known = feat.loan_features(
        t.loan, t.bank_account, t.disposition, t.bank_client, t.card, t.district, t.trans, months=months, sources=feat.income_sources(posted), split=split
    )
    known = scoring.score_loans(known, ws.model()).select("loan_id", *[F.col(c).alias(f"known_{c}") for c in ("score", "grade", "approved")])
    rows = ws.months().groupBy("loan_id").agg(F.sum("n_rows").alias("n"))
    rows = rows.join(months.groupBy("loan_id").agg(F.sum("n_rows").alias("n_posted")), "loan_id", "left")
    late = rows.select("loan_id", (F.col("n") - F.coalesce("n_posted", F.lit(0))).cast("int").alias("late_rows"))
    return ws.scored().join(late, "loan_id").join(known, "loan_id", "left").select("loan_id", "late_rows", "score", "grade", "approved", *known.columns[1:])


def score_gini_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini of the rounded score per split and calendar quarter of the loan date, with counts."""
    ws = workspace(spark, data_dir)
    scored = ws.scored().join(ws.features().select("loan_id", "loan_date"), "loan_id")
    scored = scored.withColumn("quarter", F.trunc("loan_date", "quarter"))
    gini = validation.score_gini(scored, ["split", "quarter"], rows_per_range=ws.params.rows_per_range)
    counts = scored.groupBy("split", "quarter").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.count_if(F.col("is_bad")).cast("long").alias("n_bad")
    )
    return counts.join(gini, ["split", "quarter"], "left").select("split", "quarter", "n", "n_bad", "gini")
