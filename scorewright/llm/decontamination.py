"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.llm.tables import map_text, read_table, stored

WINDOW = 13
MAX_WINDOWS = 200_000
# Lower-cases A-Z, keeps a-z, 0-9 and every byte of other scripts, and blanks the rest.
NORMAL = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WindowIndex:
    """Hash set of benchmark windows, with the items of each."""

    def __init__(self, rows: Sequence[tuple[bytes, str | None]]):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], list[str]] = {}
        for window, item in rows:
            ids = tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in window.split())
            self.items.setdefault(ids, []).extend([item] if item is not None else [])
        self.hashes: dict[int, np.ndarray] = {}
        for size in {len(ids) for ids in self.items}:
            table = np.array([ids for ids in self.items if len(ids) == size], dtype=np.uint64)
            self.hashes[size] = np.unique(self._hash(table.ravel(), np.arange(len(table)) * size, size))

    @staticmethod
    def _hash(ids: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(len(at), np.uint64)
        for j in range(size):
            total = (total + ids[at + j]) * FACTOR
        return total

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by benchmark windows, and the items they come from."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        known = np.concatenate(([0], np.cumsum(ids > 0)))
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        for size, hashes in self.hashes.items():
            at = np.flatnonzero(known[size:] - known[:-size] == size) if len(words) >= size else []
            if not len(at):
                continue
            for i in at[np.isin(self._hash(ids, at, size), hashes)].tolist():
                found = self.items.get(tuple(ids[i : i + size].tolist()))
                if found is not None:
                    ranges.append((i, i + size))
                    items.update(found)
        return ranges, items


def merge_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of ranges as sorted, separate ranges."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def benchmark_windows(benchmark: DataFrame, id_column: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct ``(window, item)`` rows: every run of ``window`` words, or a shorter item whole."""

    def start():
        def cut(texts):
            out = []
            for t in texts:
                words = (t or b"").translate(NORMAL).split()
                out.append([b" ".join(words[i : i + window]) for i in range(max(1, len(words) - window + 1))] if words else [])
            return [out]

        return cut

    named = benchmark.select(F.col(id_column).cast("string").alias("item"), F.col(text).alias("text"))
    cut = map_text(named, "text", ["item"], [("windows", T.ArrayType(T.BinaryType()))], start)
    return cut.select(F.explode("windows").alias("window"), "item").distinct()


def find_contamination(
    df: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str],
    text: str = "text",
    window: int = WINDOW,
    max_windows: int = MAX_WINDOWS,
) -> DataFrame:
    """``keep`` columns plus what each row's whole text shares with the benchmark.

    Adds ``n_words``, ``hit_ranges`` (word ranges as start, end, start, end, ...), ``n_hit``
    (words inside them), ``items`` (ids of the items found, as strings) and ``contaminated``
    (hits make up a twentieth of the words or more). Words are runs of letters and digits,
    A-Z lower-cased. Null and empty texts have no words. Items without id count as hits but
    are not listed; repeated items count once.

    The benchmark's windows go to the tasks as a hash set of at most about ``max_windows``
    entries. A larger benchmark is searched for in several such sets, one pass over the
    texts each, and every pass adds its hits to those before.
    """
    windows = stored(benchmark_windows(benchmark, text="text", window=window), "benchmark-windows")
    passes = max(1, -(-windows.count() // max_windows))
    fields = [("n_words", T.LongType()), ("hit_ranges", T.ArrayType(T.IntegerType())), ("items", T.ArrayType(T.StringType()))]
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in fields[1:]]
    found = df.select(F.struct(*keep).alias("row"), F.col(text).alias("text"), *empty)
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i).collect()
        index = df.sparkSession.sparkContext.broadcast([(bytes(r[0]), r[1]) for r in part])

        def start(index=index):
            search = WindowIndex(index.value)

            def scan(texts, ranges, items):
                counts, all_ranges, all_items = [], [], []
                for t, r, known in zip(texts, ranges, items):
                    words = (t or b"").translate(NORMAL).split()
                    hits, names = search.find(words)
                    r = r or []
                    merged = merge_ranges([*hits, *zip(r[::2], r[1::2])])
                    counts.append(len(words))
                    all_ranges.append([x for pair in merged for x in pair])
                    all_items.append(sorted(names.union(known or [])))
                return counts, all_ranges, all_items

            return scan

        last = i == passes - 1
        found = map_text(found, "text", ["row"] if last else ["row", "text"], fields, start, ["hit_ranges", "items"])
        found = found if last else stored(found, "contamination")
    n_hit = F.aggregate(
        F.transform("hit_ranges", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0), lambda a, x: a + x
    ).cast("long")
    found = found.select("row.*", "n_words", "hit_ranges", n_hit.alias("n_hit"), "items")
    return found.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def remove_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text", spans_only: bool = False) -> DataFrame:
    """``df`` without contaminated documents, or with only the shared passages cut out of them.

    Documents that share less than a twentieth of their words stay as they are. With
    ``spans_only`` every document stays, and contaminated ones lose the text from the first
    to the last character of each shared word range.
    """
    wide = df.select(F.struct("*").alias("own"), F.col(text).alias("text"))
    found = find_contamination(wide, benchmark, ["own", "text"] if spans_only else ["own"])
    if not spans_only:
        return found.where("NOT contaminated").select("own.*")

    def start():
        return lambda texts, ranges, dirty: [[cut_words(t, r) if d else t for t, r, d in zip(texts, ranges, dirty)]]

    cut = map_text(found, "text", ["own"], [("cut", T.BinaryType())], start, ["hit_ranges", "contaminated"])
    clean = F.col("cut").cast("string")
    return cut.select(*[clean.alias(c) if c == text else F.col(f"own.`{c}`") for c in df.columns])


def cut_words(text: bytes, ranges: Sequence[int]) -> bytes:
    """A text without the words of the given ranges and what stands between them."""
    letters = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([0], letters.view(np.int8), [0]))))
    kept, at = [], 0
    for start, end in zip(ranges[::2], ranges[1::2]):
        kept.append(text[at : edges[2 * start]])
        at = edges[2 * end - 1]
    return b"".join([*kept, text[at:]])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark items, by windows of thirteen words."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated"
    )
