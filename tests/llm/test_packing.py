import os
import random

from pyspark.sql import functions as F

from scorewright.llm import packing
from scorewright.llm.tokens import tokenizer_json
from tests.llm.samples import documents, odd_documents, odd_texts


def best_fit_by_hand(pieces, capacity):
    """Scan all bins for the fullest one with room and no conflict."""
    bins, placed = [], [None] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        size, source, cluster = pieces[i]
        fits = [b for b in bins if b[0] >= size and not (source is not None and source in b[1]) and not (cluster is not None and cluster in b[2])]
        target = min(fits, key=lambda b: b[0], default=None)
        if target is None:
            target = [capacity, set(), set()]
            bins.append(target)
        placed[i] = target[0] - size
        target[0] -= size
        target[1].add(source)
        target[2].add(cluster)
    return placed, len(bins)


def test_every_piece_goes_to_the_tightest_compatible_bin():
    pick = random.Random(4)
    for _ in range(60):
        pieces = [(pick.randint(1, 50), pick.choice((None, *"abcdef")), pick.choice((None, None, 1, 2, 3))) for _ in range(80)]
        found = packing.pack_group(pieces, 50)
        rooms, bins = best_fit_by_hand([p for p in pieces if p[1] is None and p[2] is None], 50)
        alone = packing.pack_group([p for p in pieces if p[1] is None and p[2] is None], 50)
        assert [50 - o - p[0] for (_, o), p in zip(alone, [p for p in pieces if p[1] is None and p[2] is None])] == rooms
        assert len({b for b, _ in alone}) == bins
        valid([(b, o, *p) for (b, o), p in zip(found, pieces)], 50)


def valid(rows, capacity):
    """Pieces of a bin lie side by side, fit, and share neither source nor cluster."""
    bins = {}
    for number, offset, size, source, cluster in rows:
        bins.setdefault(number, []).append((offset, size, source, cluster))
    for held in bins.values():
        held.sort(key=lambda r: r[0])
        assert held[0][0] == 0 and all(a[0] + a[1] == b[0] for a, b in zip(held, held[1:])) and held[-1][0] + held[-1][1] <= capacity
        for k in (2, 3):
            named = [r[k] for r in held if r[k] is not None]
            assert len(named) == len(set(named))


def test_all_tokens_are_packed_once(spark):
    pick = random.Random(8)
    rows = [(i, pick.choice((None, 0, -3, 5, 100, 2500, 4096)), pick.choice((None, "a", "b", "c")), pick.choice((None, 1, 2))) for i in range(500)]
    docs = spark.createDataFrame([*rows, rows[3], (None, 7, "a", 1)], "doc_id long, n_tokens long, source string, cluster long")
    packed = packing.best_fit_pack(docs, pieces_per_group=60)
    assert packed.count() >= docs.count()
    sizes = {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    assert all(sizes[i] == (2 if i == rows[3][0] else 1) * max(0, n or 0) for i, n, _, _ in rows)
    named = {r[0]: (r[2], r[3]) for r in rows} | {None: ("a", 1)}
    valid([(r.bin_id, r.bin_offset, r.n_tokens, *named[r.doc_id]) for r in packed.collect() if r.bin_id is not None], packing.CAPACITY)
    assert packed.where("n_tokens = 0 AND bin_id IS NOT NULL OR n_tokens > 0 AND bin_id IS NULL").count() == 0


def test_documents_are_measured_and_copies_kept_apart(spark):
    tokenizer = tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = {r.doc_id: r for r in packing.token_lengths(documents(spark, odd_texts()), tokenizer).collect()}
    assert sizes[0].n_tokens == sizes[1].n_tokens == 1 and sizes[0].cluster is None
    assert sizes[6].cluster == sizes[7].cluster == sizes[8].cluster == sizes[9].cluster != sizes[10].cluster
    docs = odd_documents(spark)
    assert packing.pack_documents(docs, tokenizer).where("piece = 0").count() == docs.count()
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0
