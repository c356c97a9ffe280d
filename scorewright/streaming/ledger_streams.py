"""Structured Streaming jobs over the ledger and the feature table.

Ledger rows can arrive in any order, however late, and repeated. Every job here:

* removes repeated rows by ``trans_id`` across the whole stream. No watermark ends that
  memory, since any limit would lose later rows; its state lives in RocksDB, in one store per
  core, and jobs that need only some ledger rows filter before they remember an id;
* keeps its progress in a checkpoint folder, so a restart neither loses nor
  double-counts rows;
* writes to a sink that tolerates retried micro-batches: an append-only file sink,
  or a keyed table upserted per batch (see :func:`upsert_sink`) for aggregates that
  are revised when late rows arrive.

The final tables equal the batch results over the whole input, whatever the batch
boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorewright.operators.features import closing_balance
from scorewright.operators.fit import Scorecard
from scorewright.operators.scoring import score_loans
from scorewright.session import RECOMMENDED_CONF
from scorewright.sources.ledger_merge import current_table, merge_batches
from scorewright.sources.tables import clean_code

# Stores write what a batch changed; whole snapshots follow in the background. Counting a store's
# rows would look up every key a second time.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"],
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def upsert_sink(spark: SparkSession, root: str, keys: Sequence[str]):
    """A ``foreachBatch`` function that upserts each batch into the keyed table at ``root``.

    Each batch is computed and written once, as a new layer committed by batch id; a retried
    batch id is skipped, so the table never applies a batch twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batches(spark, [(batch_id, batch)], root, keys)

    return write


def start_stream(spark: SparkSession, writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that ends with its input (``available_now``) or runs every 30 seconds.

    Every batch writes files for each state store, even for one without new rows, so the stream
    gets one store per core instead of one per shuffle partition. A checkpoint keeps the number
    it was started with. The session's own settings are back in place once the stream has started.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    settings = {**STATE_CONF, "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return w.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_keyed_table(spark: SparkSession, root: str, schema_like: DataFrame | None = None) -> DataFrame:
    """The latest committed version of an upserted table (empty when nothing arrived)."""
    t = current_table(spark, root)
    if t is None:
        if schema_like is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema_like.schema)
    return t


def distress_signals_stream(
    ledger_stream: DataFrame,
    loans: DataFrame,
    table_root: str,
    checkpoint: str,
    days: int = 365,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each loan's window distress signals up to date as ledger rows stream in."""
    spark = ledger_stream.sparkSession
    anchors = loans.select("loan_id", "account_id", "loan_date")
    inside = (F.col("trans_date") >= F.date_sub(F.col("loan_date"), days)) & (F.col("trans_date") < F.col("loan_date"))
    win = ledger_stream.join(anchors, "account_id").where(inside).dropDuplicates(["loan_id", "trans_id"])
    k = clean_code(F.col("k_symbol"))
    agg = win.groupBy("loan_id").agg(
        F.count_if(k == "penalty_interest").cast("int").alias("penalty_events"),
        F.count_if(F.col("balance") < 0).cast("int").alias("negative_balance_events"),
        F.min("balance").alias("min_balance"),
        F.min("trans_date").alias("first_trans_date"),
        F.max("trans_date").alias("last_trans_date"),
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(upsert_sink(spark, table_root, ["loan_id"]))
    return start_stream(ledger_stream.sparkSession, writer, checkpoint, available_now)


def account_statements_stream(
    ledger_stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep monthly statements per account (in, out, closing balance, rows) up to date."""
    spark = ledger_stream.sparkSession
    rows = ledger_stream.dropDuplicates(["trans_id"])
    zero = F.lit(0).cast("decimal(22,2)")
    agg = rows.groupBy("account_id", F.trunc("trans_date", "month").alias("month")).agg(
        F.sum(F.when(F.col("type") == "credit", F.col("amount"))).alias("_in"),
        F.sum(F.when(F.col("type") == "withdrawal", F.col("amount"))).alias("_out"),
        closing_balance().alias("closing_balance"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    out = agg.select(
        "account_id",
        "month",
        F.coalesce(F.col("_in"), zero).cast("decimal(22,2)").alias("money_in"),
        F.coalesce(F.col("_out"), zero).cast("decimal(22,2)").alias("money_out"),
        "closing_balance",
        F.col("n_rows").cast("long").alias("n_rows"),
    )
    writer = out.writeStream.outputMode("update").foreachBatch(upsert_sink(spark, table_root, ["account_id", "month"]))
    return start_stream(ledger_stream.sparkSession, writer, checkpoint, available_now)


def warning_alerts_stream(
    ledger_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Alert once per ``trans_id`` that charges penalty interest or leaves a negative balance."""
    pen = F.coalesce(clean_code(F.col("k_symbol")) == "penalty_interest", F.lit(False))
    neg = F.col("balance") < 0
    alerts = ledger_stream.where(pen | neg).dropDuplicates(["trans_id"]).select(
        "trans_id", "account_id", "trans_date", "amount", "balance", pen.alias("is_penalty"), neg.alias("is_negative")
    )
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", sink)
    return start_stream(ledger_stream.sparkSession, writer, checkpoint, available_now)


def scored_feature_stream(
    feature_stream: DataFrame, model: Scorecard, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score feature rows as they arrive, each loan once, with a model fitted beforehand.

    Scoring is a stateless projection; only the per-loan deduplication keeps state.
    """
    unique = feature_stream.dropDuplicates(["loan_id"])
    scored = score_loans(unique, model)
    writer = scored.writeStream.outputMode("append").format("parquet").option("path", sink)
    return start_stream(feature_stream.sparkSession, writer, checkpoint, available_now)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
