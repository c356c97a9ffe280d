"""Exact global ranks without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` makes Spark move every row into one
task. The scorecard needs exact order statistics over all loans or customers (row
numbers, mid-ranks, quantile cuts, AUC, NTILE), so this module computes them in a
distributed way:

1. Split the sort key into contiguous ranges using boundaries sampled once and
   frozen as literals, so the range of a row never changes on recomputation.
2. Total the weight of each range per group. That table has at most
   ``groups x ranges`` rows, so the prefix sums over it and the broadcast back are bounded.
3. Inside each ``(group, range)`` a windowed running sum adds the local part.

The result, ``below``, is the total weight of rows of the same group that sort
strictly before the row. Everything else follows from it: row numbers, mid-ranks
of a value histogram, the r-th smallest value, and the pair counts behind an AUC.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.numeric import WIDE
from scorewright.session import cut_lineage

# Rows a single sort range may hold before the key space is split further.
DEFAULT_ROWS_PER_RANGE = 2_000_000
# Upper bound on ranges, and so on the rows of the broadcast offset table per group.
MAX_RANGES = 2048
# Sampled keys per range used to place the boundaries.
SAMPLES_PER_RANGE = 20


def _struct_of(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)])


def _literal_struct(values: Sequence, types: Sequence[str]) -> Column:
    return F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(values, types))])


def range_ids(
    df: DataFrame,
    key_cols: Sequence[str],
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    seed: int = 7,
    max_rows: int | None = None,
) -> Column:
    """A column numbering contiguous ranges of the lexicographic key ``key_cols``.

    Runs one count and, when the data needs more than one range, one bounded sample
    of keys. The boundaries are literals in the returned expression. A known upper
    bound ``max_rows`` that fits one range skips the count.
    """
    if max_rows is not None and max_rows <= rows_per_range:
        return F.lit(0)
    n = df.count()
    n_ranges = max(1, min(MAX_RANGES, math.ceil(n / max(1, rows_per_range))))
    if n_ranges == 1:
        return F.lit(0)
    fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / n)
    sample = [tuple(r) for r in df.select(*key_cols).sample(False, fraction, seed).collect()]
    sample = sorted(s for s in sample if all(v is not None for v in s))
    if not sample:
        return F.lit(0)
    step = len(sample) / n_ranges
    bounds = []
    for i in range(1, n_ranges):
        b = sample[min(len(sample) - 1, int(i * step))]
        if not bounds or b > bounds[-1]:
            bounds.append(b)
    types = [df.schema[c].dataType.simpleString() for c in key_cols]
    return _search_tree(_struct_of(key_cols), [_literal_struct(b, types) for b in bounds], 0, len(bounds))


def _search_tree(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Number of ``bounds`` (sorted) that are <= ``key``, as a balanced binary search.

    Each row evaluates about log2(len(bounds)) comparisons along one path.
    """
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key >= bounds[mid], _search_tree(key, bounds, mid + 1, hi)).otherwise(_search_tree(key, bounds, lo, mid))


def ordered_ranks(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], out: str = "rank", total: str = "total") -> DataFrame:
    """Add ``out``, each row's place in its group from 0, and ``total``, the rows of the group.

    Order is ascending, nulls first; equal rows take any order among themselves. Spark's range
    partitioner deals out the sorted rows, so a task holds one stretch of them however many there
    are. Only the number of rows per group and stretch is needed to number them throughout.
    """
    keys = [*group_cols, *order_cols]
    dealt = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = cut_lineage(dealt.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)))
    parts = placed.groupBy(*group_cols, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    all_of = Window.partitionBy(*group_cols)
    before = F.coalesce(F.sum("_n").over(all_of.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    names = {c: f"_g{i}" for i, c in enumerate(group_cols)}
    offsets = parts.select(
        *[F.col(c).alias(n) for c, n in names.items()], F.col("_part").alias("_p"), (F.col("_first") - before).alias("_shift"), F.sum("_n").over(all_of).alias(total)
    )
    same = F.col("_part") == F.col("_p")
    for column, name in names.items():
        same &= F.col(column).eqNullSafe(F.col(name))
    ranked = placed.join(offsets, same).withColumn(out, F.col("_at") - F.col("_shift"))
    return ranked.drop("_at", "_part", "_p", "_shift", *names.values())


def prefix_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str | None = None,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    out: str = "below",
    max_rows: int | None = None,
) -> DataFrame:
    """Add ``out``: summed weight of same-group rows that sort strictly before this one.

    ``(group_cols, order_cols)`` must be unique and non-NULL; order is ascending and
    lexicographic. ``group_cols`` should have few distinct values (metrics, splits),
    since their offsets are broadcast. ``max_rows`` is an optional known upper bound
    on the rows of ``df``.
    """
    weight = F.col(weight_col).cast(WIDE) if weight_col else F.lit(1).cast(WIDE)
    data = df.withColumn("_w", weight)
    rid = range_ids(data, list(group_cols) + list(order_cols), rows_per_range, max_rows=max_rows)
    data = data.withColumn("_range", rid)
    totals = data.groupBy(*group_cols, "_range").agg(F.sum("_w").alias("_t"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_range", F.coalesce(F.sum("_t").over(before), F.lit(0).cast(WIDE)).alias("_offset")
    )
    local = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = data.join(F.broadcast(offsets), on=[*group_cols, "_range"], how="inner")
    return joined.withColumn(
        out, (F.col("_offset") + F.coalesce(F.sum("_w").over(local), F.lit(0).cast(WIDE))).cast("long")
    ).drop("_w", "_range", "_offset")


def row_numbers(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    out: str = "row_number",
    max_rows: int | None = None,
) -> DataFrame:
    """Exact ``ROW_NUMBER()`` by ascending ``order_cols`` (which must be unique)."""
    ranked = prefix_counts(df, group_cols, order_cols, None, rows_per_range, out="_below", max_rows=max_rows)
    return ranked.withColumn(out, F.col("_below") + 1).drop("_below")


def ntile(row_number: Column, n: Column, k: int) -> Column:
    """SQL ``NTILE(k)`` of 1-based ``row_number`` among ``n`` rows.

    The first ``n mod k`` tiles get one row more. Tiles are 1-based.
    """
    q = F.call_function("div", n, F.lit(k))
    r = n % F.lit(k)
    big = r * (q + 1)
    in_big = row_number <= big
    return F.when(
        in_big, F.call_function("div", row_number - 1, q + 1) + 1
    ).otherwise(r + F.call_function("div", row_number - big - 1, F.greatest(q, F.lit(1))) + 1).cast("int")


def value_histogram(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    label_col: str,
) -> DataFrame:
    """``(group, value) -> n, n_bad, n_good`` over non-NULL values; the label is boolean."""
    return (
        long_df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(label_col)).alias("n_bad"),
        )
        .withColumn("n_good", F.col("n") - F.col("n_bad"))
    )


def auc_parts(
    hist: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positive: str = "n_bad",
    negative: str = "n_good",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    max_rows: int | None = None,
) -> DataFrame:
    """Per group: ``pairs2`` = 2 x (pairs where the positive value is larger, ties half),
    and ``n_pos``, ``n_neg``. ``AUC = pairs2 / (2 * n_pos * n_neg)``, in exact integers.
    """
    ranked = prefix_counts(hist, group_cols, [value_col], negative, rows_per_range, out="_neg_below", max_rows=max_rows)
    term = F.col(positive).cast(WIDE) * (
        F.lit(2).cast(WIDE) * F.col("_neg_below").cast(WIDE) + F.col(negative).cast(WIDE)
    )
    return ranked.groupBy(*group_cols).agg(
        F.sum(term).alias("pairs2"),
        F.sum(F.col(positive).cast("long")).alias("n_pos"),
        F.sum(F.col(negative).cast("long")).alias("n_neg"),
    )


def gini_from_parts(pairs2: Column, n_pos: Column, n_neg: Column) -> Column:
    """Gini = 2 AUC - 1 as a double; NULL when a class is absent."""
    den = n_pos.cast(WIDE) * n_neg.cast(WIDE)
    return F.when(
        (n_pos > 0) & (n_neg > 0),
        (pairs2.cast(WIDE) - den).cast("double") / den.cast("double"),
    )


def nth_value(
    ranked_hist: DataFrame,
    targets: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str = "n",
    below_col: str = "below",
    rank_col: str = "r",
) -> DataFrame:
    """The value holding rank ``r`` (1-based) of each target row.

    ``ranked_hist`` has one row per ``(group, value)`` with its count and the count of
    smaller values; ``targets`` is a small table of ``(group, ..., r)``. The value
    with ``below < r <= below + n`` holds rank r.
    """
    t = targets.select(*[F.col(c).alias(f"_t_{c}") for c in targets.columns])
    h = ranked_hist.select(*group_cols, value_col, count_col, below_col)
    cond = [F.col(g) == F.col(f"_t_{g}") for g in group_cols]
    cond.append(F.col(below_col) < F.col(f"_t_{rank_col}"))
    cond.append(F.col(f"_t_{rank_col}") <= F.col(below_col) + F.col(count_col))
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    joined = h.join(F.broadcast(t), on=on, how="inner")
    keep = [F.col(f"_t_{c}").alias(c) for c in targets.columns if c != value_col] + [F.col(value_col)]
    return joined.select(*keep)
