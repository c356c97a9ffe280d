"""Near-duplicate groups by SimHash fingerprints compared at the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.llm.components import connected_components
from scorewright.llm.tables import map_text, read_table, stored

MAX_DISTANCE = 2
# Bit k of a position's number, gathered over the 64 positions: the parity checks of the code.
CHECKS = [sum(1 << p for p in range(64) if p >> k & 1) for k in range(6)]


def simhash(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer (0 without words)."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))[: len(words) - size + 1].tolist()
    ends = np.concatenate((gaps, [len(joined)]))[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, ends)], dtype=np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i : i + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def add_fingerprints(df: DataFrame, keep: Sequence[str], text: str = "text", shingle: int = 3) -> DataFrame:
    """``keep`` columns plus ``simhash`` (long), computed over each whole text."""

    def start():
        return lambda texts: [[simhash(t, shingle) for t in texts]]

    return map_text(df, text, keep, [("simhash", T.LongType())], start)


def anchors_within_two(fingerprint: Column) -> Column:
    """All anchors at most two bits from a fingerprint: 33, or 2 for an anchor itself.

    Anchors are the words whose set positions XOR to zero. ``s`` is that XOR for the
    fingerprint; flipping the bits at any two positions whose XOR is ``s``, or the single
    bit at position ``s``, gives an anchor.
    """
    one = F.lit(1).cast("long")
    s = sum(
        (F.shiftleft(F.bit_count(fingerprint.bitwiseAND(F.lit(_signed(mask)))) % 2, k) for k, mask in enumerate(CHECKS)),
        F.lit(0),
    )

    def anchors(s: Column) -> Column:
        flip = lambda p: F.call_function("shiftleft", one, p)
        pairs = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda p: p < p.bitwiseXOR(s))
        two = F.transform(pairs, lambda p: fingerprint.bitwiseXOR(flip(p)).bitwiseXOR(flip(p.bitwiseXOR(s))))
        rest = F.when(s == 0, F.array(fingerprint, fingerprint.bitwiseXOR(one))).otherwise(F.array(fingerprint.bitwiseXOR(flip(s))))
        return F.concat(two, rest)

    return F.flatten(F.transform(F.array(s.cast("int")), anchors))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _star_links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links that join each anchor's fingerprints as pairwise comparison would, without all pairs."""
    for batch in batches:
        a: list[int] = []
        b: list[int] = []
        for values in batch.column(0).to_pylist():
            left = np.array(values, dtype=np.int64)
            while len(left) > 1:  # grow one connected set at a time from its first member
                frontier, left = left[:1], left[1:]
                while len(frontier) and len(left):
                    near = np.bitwise_count((left ^ frontier[0]).view(np.uint64)) <= max_distance
                    a.extend([int(frontier[0])] * int(near.sum()))
                    b.extend(left[near].tolist())
                    frontier, left = np.concatenate((frontier[1:], left[near])), left[~near]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that differ in at most ``max_distance`` bits.

    The links connect the same fingerprints as all close pairs would; pairs already
    connected through another member of their anchor are left out.

    Anchors form a code of covering radius one: every 64-bit word is at most one bit from
    an anchor. For two fingerprints at most two bits apart, take the word halfway between
    them: its anchor lies within radius one plus half the threshold, two bits, of both. So
    each fingerprint is copied to every anchor within two bits, and comparing the members
    of each anchor finds every close pair. An anchor has at most 1 + 64 + 2016 distinct
    members, whatever the corpus, and with 2**58 anchors unrelated fingerprints rarely meet.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    distinct = fingerprints.select("simhash").distinct()
    members = (
        distinct.select("simhash", F.explode(anchors_within_two(F.col("simhash"))).alias("anchor"))
        .groupBy("anchor")
        .agg(F.collect_set("simhash").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
    return members.mapInArrow(lambda batches: _star_links(batches, max_distance), "a long, b long").distinct()


def near_duplicate_groups(
    df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked: ``(id, simhash, component_id)``.

    One row per input row. Texts are lower-cased (A-Z), cut at white space and hashed as
    runs of ``shingle`` words, repeats included; a shorter text is one run. Null and empty
    texts have fingerprint 0 and link like any other. ``component_id`` is the smallest id
    reachable over links, itself included; it ignores null ids, and is null where a group
    has no other. Repeated rows stay repeated. Other columns are ignored.
    """
    prints = stored(add_fingerprints(df, [id_column], text, shingle), "simhash")
    classes = fingerprint_classes(prints, id_column, max_distance)
    return prints.join(classes, "simhash").select(id_column, "simhash", "component_id")


def fingerprint_classes(prints: DataFrame, id_column: str, max_distance: int) -> DataFrame:
    """Class of every fingerprint: ``simhash``, ``root`` (one of the class) and ``component_id``."""
    per_print = stored(prints.groupBy("simhash").agg(F.min(id_column).alias("least_id")), "simhash")
    roots = connected_components(link_fingerprints(per_print, max_distance), "simhash")
    rooted = stored(
        per_print.join(roots.select(F.col("node").alias("simhash"), "component"), "simhash", "left").select(
            "simhash", "least_id", F.coalesce("component", "simhash").alias("root")
        ),
        "simhash",
    )
    least = stored(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "simhash")
    return stored(rooted.join(least, "root").select("simhash", "root", "component_id"), "simhash")


def drop_near_duplicates(
    df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """The rows of ``df``, with its columns, that stand for their near-duplicate group.

    Of each group the document with the smallest id stays. Rows that repeat an id are one
    document. Rows with a null id stay only in groups without any id, one per group.
    """
    prints = stored(add_fingerprints(df, [id_column], text, shingle), "simhash")
    classes = fingerprint_classes(prints, id_column, max_distance)
    dropped = stored(prints.join(classes, "simhash").where(F.col(id_column) != F.col("component_id")).select(id_column).distinct(), "simhash")
    kept = df.where(F.col(id_column).isNotNull()).join(dropped, id_column, "left_anti").select(*[F.col(f"`{c}`") for c in df.columns])
    if not prints.where(F.col(id_column).isNotNull()).groupBy(id_column).count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([id_column])
    if prints.where(F.col(id_column).isNull()).isEmpty():
        return kept
    nameless = add_fingerprints(df.where(F.col(id_column).isNull()).select(F.struct("*").alias("own"), text), ["own"], text, shingle)
    alone = nameless.join(classes.where("component_id IS NULL"), "simhash").dropDuplicates(["root"])
    return kept.unionByName(alone.select("own.*"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two differing bits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
