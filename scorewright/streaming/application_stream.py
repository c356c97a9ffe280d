"""Scores for loan applications as they arrive, from a stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorewright.functions.numeric import cents, round_ratio
from scorewright.operators.fit import Scorecard
from scorewright.operators.scoring import decision_policy, score_loans
from scorewright.session import cut_lineage, new_run_dir
from scorewright.sources.account_history import AccountHistory, features_at
from scorewright.sources.tables import BankTables
from scorewright.streaming.ledger_streams import start_stream, upsert_sink


def applications_as_loans(applications: DataFrame, dispositions: DataFrame, products: DataFrame) -> DataFrame:
    """Each application as the loan it asks for, on the account that its customer owns.

    Of several owned accounts the one with the lowest ``disp_id`` counts; applications of
    customers without one are left out. The payment is NULL without a product or term.
    """
    owned = dispositions.where(F.col("type") == "OWNER").groupBy(F.col("client_id").alias("customer_id"))
    owned = owned.agg(F.min_by("account_id", "disp_id").alias("account_id"))
    terms = products.select("product_id", F.when(F.col("tenor_months") > 0, F.col("tenor_months")).alias("duration_months"))
    payment = round_ratio(cents(F.col("requested_amount")), F.col("duration_months") * 100, 2)
    return applications.join(owned, "customer_id").join(terms, "product_id", "left").select(
        F.col("application_id").alias("loan_id"),
        "account_id",
        F.col("application_date").alias("loan_date"),
        F.col("requested_amount").alias("amount"),
        "duration_months",
        payment.cast("decimal(12,2)").alias("monthly_payment"),
        F.lit(None).cast("string").alias("status"),
    )


def score_applications(applications: DataFrame, tables: BankTables, history: AccountHistory, model: Scorecard) -> DataFrame:
    """Score, grade and decisions of each application, from what the bank knew the day before.

    Whole months come from the stored totals of ``history``; the ledger is read only for the
    days at both ends of each application's year. Applications that cannot be scored (no owned
    account, no ledger rows in the year before, no home district) stay, with NULL in these columns.
    """
    applications = cut_lineage(applications)
    loans = cut_lineage(applications_as_loans(applications, tables.disposition, tables.loan_product))
    scored = score_loans(features_at(loans, tables, history), model).select(F.col("loan_id").alias("application_id"), "score", "grade")
    return decision_policy(applications.select("application_id", "customer_id").join(scored, "application_id", "left"))


def application_scores_stream(
    application_stream: DataFrame,
    tables: BankTables,
    history: AccountHistory,
    model: Scorecard,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a table of scored applications, each scored once, the first time it arrives.

    Repeats are recognised by ``application_id`` however late they come. A retried batch
    changes nothing, so restarts neither lose nor repeat an application.
    """
    unique = application_stream.dropDuplicates(["application_id"])
    spark = application_stream.sparkSession
    save = upsert_sink(spark, table_root, ["application_id"])

    def score(batch: DataFrame, batch_id: int) -> None:
        # Read back in the caller's session: a stream's own session plans joins without looking at sizes.
        path = new_run_dir(spark, "arrived_applications")
        batch.write.parquet(path)
        save(score_applications(spark.read.schema(batch.schema).parquet(path), tables, history, model), batch_id)

    return start_stream(spark, unique.writeStream.outputMode("append").foreachBatch(score), checkpoint, available_now)
