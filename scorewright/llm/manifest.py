"""Merkle manifest of a table: one digest for all rows, and a proof for each that it belongs.

Rows are leaves of a hash tree per group, and the group's roots are leaves of a last tree. A
proof holds the digests beside a row's way up, so anyone with the root can check one row alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.ranking import ordered_ranks
from scorewright.llm.tables import read_table, stored

FAN = 8
DIGITS = ("d0", "d1", "d2")  # last places of a node's rank, in base FAN, lowest first
BLOCK = FAN ** len(DIGITS)


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def _hashes(children: Column) -> Column:
    return F.transform(children, lambda c: c["digest"])


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes of equal height rolled up by blocks: ``tree``, ``block``, ``total``, ``digest``, ``held``.

    Rows are dealt by block once. Then one digit of the rank after another is grouped away, and
    every group nests its children, so a row ends up holding the small tree of a whole block.
    Levels above a tree's root are passed unhashed.
    """
    digits = [(F.call_function("div", F.col("rank"), F.lit(FAN**i)) % FAN).cast("int").alias(d) for i, d in enumerate(DIGITS)]
    block = F.call_function("div", F.col("rank"), F.lit(BLOCK)).alias("block")
    level = nodes.select("tree", block, "total", *digits, "digest", "held").repartition("tree", "block")
    for height, digit in enumerate(DIGITS):
        children = F.sort_array(F.collect_list(F.struct(digit, "digest", "held"))).alias("held")
        level = level.groupBy("tree", "block", "total", *DIGITS[height + 1 :]).agg(children)
        hashed = F.when(F.col("total") > FAN**height, F.sha2(F.array_join(_hashes(F.col("held")), ""), 256))
        level = level.withColumn("digest", F.coalesce(hashed, F.col("held")[0]["digest"]))
    return level


def _children(node: Column, inner: Column) -> Column:
    """The nodes below one, each with its proof: the digests beside it, if ``inner``, and what was above."""
    digests = _hashes(node["held"])

    def child(c: Column, i: Column) -> Column:
        before, after = F.slice(digests, F.lit(1), i), F.slice(digests, i + 2, F.lit(FAN))
        beside = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
        path = F.when(inner, F.concat(F.array(beside), node["path"])).otherwise(node["path"])
        return F.struct(c["held"].alias("held"), path.alias("path"))

    return F.transform(node["held"], child)


def _unrolled(held: Column, above: Column, total: Column) -> Column:
    """All leaves of a block with their proofs, given the proof of the block's own digest."""
    found = F.array(F.struct(held.alias("held"), above.alias("path")))
    for inner in [total > FAN**height for height in reversed(range(len(DIGITS)))]:
        found = F.flatten(F.transform(found, lambda node: _children(node, inner)))
    return found


def _proofs(nodes: DataFrame, last: bool = False) -> DataFrame:
    """Proofs of all nodes: ``tree``, ``held``, ``subroot``, ``root`` and ``path``.

    ``nodes`` have ``tree``, ``rank``, ``total`` (nodes of the tree), ``digest`` and ``held``.
    Blocks of a tree with several become the nodes of the next round. Once each tree is a single
    block, their roots are the nodes of the last tree. What is above a block reaches it by
    grouping, two rows to a block.
    """
    blocks = stored(_blocks(nodes), "manifest")
    most = blocks.agg(F.max("total")).first()[0] or 0
    if most > BLOCK:
        upper = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("total") / BLOCK).alias("total"), "digest", F.col("block").alias("held"))
        above = _proofs(upper, last).withColumnRenamed("held", "block")
    elif last:
        above = blocks.select("tree", "block", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.expr("CAST(array() AS array<struct<before string, after string>>)").alias("path"))
    else:
        roots = ordered_ranks(blocks.select("tree", "digest"), [], ["tree"])
        crown = _proofs(roots.select(F.lit(0).alias("tree"), "rank", "total", "digest", F.struct("tree", "digest").alias("held")), last=True)
        above = crown.select("held.tree", F.lit(0).cast("long").alias("block"), F.col("held.digest").alias("subroot"), "root", "path")
    both = blocks.select("tree", "block", "total", "held").unionByName(above, allowMissingColumns=True)
    one = both.groupBy("tree", "block").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("total", "held", "subroot", "root", "path")])
    leaves = one.select("tree", "subroot", "root", F.explode(_unrolled(F.col("held"), F.col("path"), F.col("total"))).alias("leaf"))
    return leaves.select("tree", "leaf.held", "subroot", "root", "leaf.path")


def merkle_manifest(df: DataFrame, digest: str, group: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each row's proof under one root: ``group``, ``order``, ``digest``, ``keep``, ``subroot``, ``root``, ``path``.

    Rows of a group follow ``order`` (null first, ties by digest). While several nodes remain,
    every eight in a row become the digest of their digests; the last few do too, even a single
    one. Roots of groups, ordered by ``group`` (null first), make the last tree in the same way.
    ``path`` has an entry per level: the joined digests before and after the row's own. Repeated
    rows are leaves of their own. An empty table gives no rows.
    """
    names = list(dict.fromkeys([order, digest, *keep]))
    held = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    leaves = df.select(F.col(f"`{group}`").alias("tree"), F.col(f"`{order}`").alias("place"), F.col(f"`{digest}`").alias("digest"), held.alias("held"))
    proofs = _proofs(ordered_ranks(leaves, ["tree"], ["place", "digest"]))
    return proofs.select(F.col("tree").alias(group), *[F.col(f"held.c{i}").alias(c) for i, c in enumerate(names)], "subroot", "root", "path")


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, and whether copies that lost their capital letters are found out.

    Every third document, by a checksum of its id, is checked with its text in lower case (A-Z
    only), as a careless copy would have it. All others are checked as they are.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", row_digest([F.col(c) for c in fields]).alias("leaf"),
        F.when(altered, row_digest([*map(F.col, fields[:-1]), lowered])).alias("claimed"),
    )
    proofs = merkle_manifest(docs, "leaf", "lang", "doc_id", ["claimed"])
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    found = proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded_root(F.coalesce("claimed", "leaf"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
