import random
import re

import xxhash
from pyspark.sql import functions as F

from scorewright.llm import simhash
from scorewright.llm.components import connected_components
from tests.llm.samples import documents, odd_documents, odd_texts, prose


def by_hand(text, size=3):
    """Fingerprint counted bit by bit."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints, distance=2):
    """Smallest id reachable over all pairs of close fingerprints."""
    group = dict.fromkeys(prints)
    for start in sorted(prints):
        if group[start] is None:
            group[start], todo = start, [start]
            while todo:
                here = prints[todo.pop()]
                for other in prints:
                    if group[other] is None and (prints[other] ^ here).bit_count() <= distance:
                        group[other] = start
                        todo.append(other)
    return group


def test_fingerprints_and_groups_equal_all_pairs(spark):
    texts = odd_texts() + [prose(7, 300) + " w" * (i % 3) for i in range(12)]
    expected = {i: by_hand(t) for i, t in enumerate(texts)}
    found = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.simhash % (1 << 64) for r in found} == expected
    assert {r.doc_id: r.component_id for r in found} == groups_by_hand(expected)


def test_links_join_chains_of_close_fingerprints(spark):
    pick = random.Random(3)
    prints = []
    for _ in range(60):
        value = pick.getrandbits(64)
        for _ in range(pick.randrange(1, 6)):
            prints.append(value)
            value ^= 1 << pick.randrange(64) | 1 << pick.randrange(64)
            value ^= pick.choice((0, 0, 0, 1 << pick.randrange(64)))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    for distance in (0, 1, 2):
        classes = simhash.fingerprint_classes(spark.createDataFrame(signed, "id long, simhash long"), "id", distance)
        by_print = {r.simhash % (1 << 64): r.component_id for r in classes.collect()}
        assert {i: by_print[p] for i, p in enumerate(prints)} == groups_by_hand(dict(enumerate(prints)), distance)


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7), (None, 8), (9, None), (3, 2), (2, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 540)} | {2: 2, 3: 2}
    assert found == expected


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.drop_near_duplicates(docs)
    rows = kept.collect()
    groups = simhash.near_duplicate_groups(docs).where("doc_id IS NOT NULL")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in rows) == sorted({r.component_id for r in groups.collect()} & {r.doc_id for r in rows})
    assert len(rows) == len({r.doc_id for r in rows})
    empty = simhash.drop_near_duplicates(docs.limit(0))
    assert empty.columns == docs.columns and empty.count() == 0
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    prints = {i: by_hand(r.text) for i, r in enumerate(docs.select("text").collect())}
    assert simhash.drop_near_duplicates(nameless).count() == len(set(groups_by_hand(prints).values()))
