import tempfile

from pyspark.sql import functions as F

from scorewright.llm.sharding import assign_shards, write_shards
from tests.llm.samples import documents, odd_documents, prose


def check(rows, most):
    """Every shard states its bytes and fits, no name is the start of another, and none split too early."""
    held = {}
    for r in rows:
        held.setdefault(r.shard, []).append(r.text_bytes)
        assert r.shard_bytes >= r.text_bytes
    for r in rows:
        assert r.shard_bytes == sum(held[r.shard])
        assert r.shard_bytes <= most or len(held[r.shard]) == 1
    for name in held:
        assert not any(other != name and other.startswith(name) for other in held)
        if name:
            around = sum(sum(b) for other, b in held.items() if other.startswith(name[:-1]))
            assert around > most
    return held


def test_buckets_split_only_while_they_are_too_large(spark):
    docs = documents(spark, [prose(i, 20 + i % 90) for i in range(400)])
    for most in (10**9, 5000, 700):
        rows = assign_shards(docs, max_bytes=most).collect()
        assert sorted(r.doc_id for r in rows) == list(range(400))
        check(rows, most)


def test_repeated_ids_and_rows_are_split_too(spark):
    same = documents(spark, ["same text"] * 300).withColumn("doc_id", F.lit(5).cast("long"))
    rows = assign_shards(same, max_bytes=100).collect()
    assert len(rows) == 300
    held = {}
    for r in rows:
        held[r.shard] = held.get(r.shard, 0) + r.text_bytes
    assert max(held.values()) <= 100


def test_odd_rows_empty_table_and_written_folders(spark):
    docs = odd_documents(spark)
    check(assign_shards(docs, max_bytes=20_000).collect(), 20_000)
    assert assign_shards(docs.limit(0)).count() == 0
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards"
    assert write_shards(docs, path, max_bytes=50_000) == "shard"
    back = spark.read.parquet(path)
    assert back.count() == docs.count() and set(docs.columns) < set(back.columns)


def test_written_shards_fit_and_hold_every_row(spark):
    docs = documents(spark, [prose(i, 20 + i % 90) for i in range(200)]).withColumn("shard", F.lit("own"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards"
    name = write_shards(docs, path, max_bytes=9000)
    back = spark.read.parquet(path)
    assert name == "shard_" and back.where("shard = 'own'").count() == 200
    sizes = [r[0] for r in back.groupBy(name).agg(F.sum(F.octet_length("text"))).select(F.col("sum(octet_length(text))")).collect()]
    assert len(sizes) > 5 and max(sizes) <= 9000
    assert sorted(map(str, back.drop(name).collect())) == sorted(map(str, docs.collect()))


def test_main_path_has_no_python(spark):
    plan = assign_shards(documents(spark, ["a", "b"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan
