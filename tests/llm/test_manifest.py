import hashlib
import random
import string
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from scorewright.llm import manifest
from tests.llm.samples import odd_documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root of a list of digests, and the siblings beside each leaf's way, level by level."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for path, at in zip(paths, places):
            run = level[at // 8 * 8 : at // 8 * 8 + 8]
            path.append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        level = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
        places = [at // 8 for at in places]
    return level[0], paths


def by_hand(rows):
    """``(group, order, digest)`` rows to their subroot, root and path, as a list in any order."""
    first = lambda v: (v is not None, v if v is not None else 0)
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([r[2] for r in sorted(groups[g], key=lambda r: (first(r[1]), r[2]))]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    found = []
    for g, over in zip(names, above):
        ordered = sorted(groups[g], key=lambda r: (first(r[1]), r[2]))
        found += [(*r, trees[g][0], root, [*path, *over]) for r, path in zip(ordered, trees[g][1])]
    return found


def found_by(spark, rows):
    table = spark.createDataFrame(rows, "part string, place long, digest string").withColumn("rank", F.lit(1)).repartition(5)
    proofs = manifest.merkle_manifest(table.withColumn("sum", F.col("digest")), "sum", "part", "place")
    return [(r.part, r.place, r["sum"], r.subroot, r.root, [tuple(x) for x in r.path]) for r in proofs.collect()]


@pytest.mark.parametrize("sizes", [[1], [8], [9, 1], [64, 65, 7], [513, 2, 0, 100], [1] * 70, [4200, 600, 3]])
def test_proofs_equal_a_tree_built_by_hand(spark, sizes):
    pick = random.Random(1)
    names = [None, *(f"{'é' if i % 3 else 'Z'}{i}" for i in range(len(sizes)))]
    rows = [(names[g], pick.randint(0, 10**6), digest(str(g), str(i))) for g, n in enumerate(sizes) for i in range(n)]
    key = lambda r: (str(r[0]), str(r[1]), r[2], r[5])
    assert sorted(found_by(spark, rows), key=key) == sorted(by_hand(rows), key=key)


def test_repeated_rows_null_places_and_an_empty_table(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", None, "y"), (None, None, "z"), ("b", 1, "x")] * 3
    key = lambda r: (str(r[0]), str(r[1]), r[2], r[5])
    assert sorted(found_by(spark, rows), key=key) == sorted(by_hand(rows), key=key)
    assert found_by(spark, []) == []


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = odd_documents(spark)
    leaf = manifest.row_digest([F.col("doc_id"), F.col("text"), F.col("lang")])
    first = docs.where("doc_id = 3").select(leaf.alias("leaf")).first().leaf
    assert first == digest("1:3", "1:a", "2:en") and docs.where("doc_id IS NULL AND text IS NULL").select(leaf).first()[0] == digest("---")
    proofs = manifest.merkle_manifest(docs.withColumn("leaf", leaf), "leaf", "lang", "doc_id")
    kept = manifest.folded_root(F.col("leaf"), F.col("path")) == F.col("root")
    changed = manifest.folded_root(F.sha2("leaf", 256), F.col("path")) == F.col("root")
    assert proofs.where(kept & ~changed).count() == docs.count()


def test_documents_that_lost_their_capitals_are_found_out(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = odd_documents(spark)
    docs.write.parquet(f"{folder}/documents.parquet")
    small = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def leaf(r, text):
        values = [None if v is None else str(v) for v in (r.doc_id, r.source, r.lang, r.n_chars, text)]
        return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    claims = {}
    for r in docs.collect():
        altered = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0
        claims[leaf(r, r.text)] = leaf(r, r.text and r.text.translate(small) if altered else r.text)
    expected = []
    for _, doc, own, subroot, root, path in by_hand([(r.lang, r.doc_id, leaf(r, r.text)) for r in docs.collect()]):
        folded = claims[own]
        for before, after in path:
            folded = digest(before, folded, after)
        expected.append((doc, own, subroot, root, digest(*(a + b for a, b in path)), folded, folded == root))
    found = [tuple(r) for r in manifest.audited_documents(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and {r[-1] for r in found} == {True, False}
