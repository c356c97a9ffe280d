"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.tables import read_table, stored
from scorewright.session import new_run_dir

SHARD_BYTES = 64 << 20
SPARE_BITS = 4


def _top_bits(value: Column, bits: int) -> Column:
    return F.shiftrightunsigned(value, 64 - bits) if bits else F.lit(0).cast("long")


def _directory(rows: DataFrame, bits: int, limit: int) -> DataFrame:
    """Which bucket each hash prefix of ``bits`` bits belongs to, under every ``root``.

    A bucket is the shortest prefix whose rows fit ``limit`` or are a single row. Prefixes
    that don't fit even with all bits have ``fits`` false. One row per used prefix: ``root``,
    ``cell``, ``depth``, ``shard_bytes``, ``fits``.
    """
    cells = stored(
        rows.groupBy("root", _top_bits(F.col("hash"), bits).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")), "shards"
    )
    levels = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    prefix = F.call_function("shiftrightunsigned", F.col("cell"), F.lit(bits) - F.col("depth"))
    nodes = levels.groupBy("root", "depth", prefix.alias("prefix")).agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("n"))
    good = stored(nodes.where((F.col("shard_bytes") <= limit) | (F.col("n") == 1)).drop("n"), "shards")
    fitting = levels.select("root", "cell", "depth", prefix.alias("prefix")).join(good, ["root", "depth", "prefix"])
    chosen = fitting.groupBy("root", "cell").agg(F.min(F.struct("depth", "shard_bytes")).alias("best"))
    return cells.join(chosen, ["root", "cell"], "left").select(
        "root", "cell", F.coalesce("best.depth", F.lit(bits)).alias("depth"), "best.shard_bytes", F.col("best").isNotNull().alias("fits")
    )


def assign_shards(
    df: DataFrame, keep: Sequence[str] = ("doc_id",), id_column: str = "doc_id", text: str = "text", max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """``keep`` columns of every row, with the shard that holds it.

    Shards are buckets of a hash directory: a bucket is named by the first bits of its rows'
    hash and splits on the next bit only while its texts exceed ``max_bytes``. Adds ``shard``
    (the bits as text, empty for a single bucket), ``text_bytes`` and ``shard_bytes``. Only a
    single text longer than ``max_bytes`` makes a larger shard, which holds nothing else.
    Null texts count no bytes; null ids hash like any value.

    The first bits come from the id. Buckets that they cannot split, because an id repeats,
    go on with bits of a hash of the row, its text and its place in the input, so even
    repeated rows part. That hash is stored once and never computed again.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    row_hash = F.xxhash64(id_column, text, F.monotonically_increasing_id())
    rows = df.select(F.struct(*keep).alias("row"), F.xxhash64(id_column).alias("hash"), row_hash.alias("row_hash"), size.alias("bytes"))
    rows = stored(rows.withColumn("root", F.lit("")), "shards", "zstd")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    bits = min(40, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS)
    done: DataFrame | None = None
    step = 0
    while True:
        directory = stored(_directory(rows, bits, max_bytes), "shards")
        cell = _top_bits(F.col("hash"), bits)
        placed = rows.withColumn("cell", cell).join(directory, ["root", "cell"])
        path = F.concat("root", F.expr(f"left(lpad(bin(cell), {bits}, '0'), depth)") if bits else F.lit(""))
        final = placed.where("fits").select("row.*", path.alias("shard"), F.col("bytes").alias("text_bytes"), "shard_bytes")
        done = final if done is None else done.unionByName(final)
        if directory.where("NOT fits").isEmpty():
            return done
        step += 1
        rest = placed.where("NOT fits").select("row", F.xxhash64("row_hash", F.lit(step)).alias("hash"), "row_hash", "bytes", path.alias("root"))
        rows, bits = stored(rest, "shards"), 2 * SPARE_BITS


def write_shards(df: DataFrame, path: str, id_column: str = "doc_id", text: str = "text", max_bytes: int = SHARD_BYTES) -> str:
    """Write all columns of ``df`` as Parquet under ``path``, one folder per shard.

    Folders are called ``shard=b`` and the shard's bits. A table with a ``shard`` column of its
    own keeps it, and an underscore is added to the folders' name; the name used is returned. A
    task writes a few shards. Null texts, null ids and repeated rows are written as they are; an
    empty table has no folders.
    """
    name = "shard"
    while name in df.columns:
        name += "_"
    own = df.select(F.struct("*").alias("own"), F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    wide = assign_shards(own, ["own"], "id", "text", max_bytes)
    named = wide.select("own.*", F.concat(F.lit("b"), F.col("shard")).alias(name))
    tasks = max(1, math.ceil((wide.agg(F.sum("text_bytes")).first()[0] or 0) / max_bytes))
    named.repartition(tasks, name).write.option("compression", "zstd").partitionBy(name).parquet(path)
    return name


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in shards of at most 64 MB of text, and list what each shard holds.

    Returns ``doc_id``, ``shard``, ``text_bytes`` and ``shard_bytes`` as read from the files.
    """
    docs = read_table(spark, data_dir, "documents")
    path = new_run_dir(spark, "document-shards")
    name = write_shards(docs, path)
    written = spark.read.schema(docs.schema.add(name, "string")).parquet(path)
    rows = written.select("doc_id", F.substring(name, 2, 64).alias("shard"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("text_bytes"))
    sizes = rows.groupBy("shard").agg(F.sum("text_bytes").alias("shard_bytes"))
    return rows.join(sizes, "shard").select("doc_id", "shard", "text_bytes", "shard_bytes")
