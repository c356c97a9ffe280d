"""Tables replaced part by part, and batches merged by key in layers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scorewright.sources.ledger_merge import current_table, merge_batches


def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_small_batch_writes_few_buckets_and_restarts_apply_nothing_twice(spark):
    where = root()
    ledger = spark.range(5000).select(F.col("id").alias("account"), (F.col("id") % 7).alias("month"), F.lit(0).alias("n"))
    few = ledger.where("account < 10").withColumn("n", F.lit(1)).union(spark.createDataFrame([(3, 99, 5), (3, 99, 5)], ledger.schema))
    batches = [(0, ledger), (1, few), (2, few.limit(0))]
    merge_batches(spark, batches, where, ["account", "month"], stop_after=0)
    merge_batches(spark, batches, where, ["account", "month"], stop_after=1)
    written = [d for d in os.listdir(where) if d.startswith("version=000000001")]
    assert len(written) == 1 and len([d for d in os.listdir(f"{where}/{written[0]}") if d.startswith("_part=")]) <= 10
    found = merge_batches(spark, batches, where, ["account", "month"])
    assert rows(found) == sorted([(i, i % 7, int(i < 10)) for i in range(5000)] + [(3, 99, 5)])
    assert rows(current_table(spark, where)) == rows(found)


def test_a_batch_that_touches_every_key_is_written_once(spark):
    where = root()
    batches = [(i, spark.range(1000).select("id", F.lit(i).alias("n"))) for i in range(4)]
    found = merge_batches(spark, batches, where, ["id"])
    assert rows(found) == [(i, 3) for i in range(1000)]
    written = [spark.read.parquet(f"{where}/{d}").count() for d in os.listdir(where) if d.startswith("version=")]
    assert written == [1000] * 4
