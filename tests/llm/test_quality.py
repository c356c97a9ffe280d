import itertools
import re

import numpy as np
from pyspark.sql import functions as F

from scorewright.llm import quality
from tests.llm.samples import documents, odd_documents, odd_texts, prose


def by_hand(text):
    """The measures, counted on characters instead of bytes."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 3000 else {w for w in set(windows) if windows[windows.index(w) + 1 :].count(w)}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated), failed


def test_measures_equal_a_count_by_hand(spark):
    texts = [t for t in odd_texts() if len(t or "") < 60_000]
    found = quality.measure_quality(documents(spark, texts), ["doc_id"], quality.LineModel()).collect()
    assert len(found) == len(texts)
    for row in found:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert got == by_hand(texts[row.doc_id])
        assert not (row.kept and row.base_failed)


def test_viterbi_finds_the_best_of_all_label_sequences():
    pick = np.random.default_rng(5)
    for n in (1, 2, 7):
        for _ in range(20):
            evidence, pairs = pick.normal(size=n).tolist(), tuple(pick.normal(size=4).tolist())

            def score(labels):
                return sum(e for e, y in zip(evidence, labels) if y) + sum(pairs[2 * a + b] for a, b in zip(labels, labels[1:]))

            best = max(itertools.product((0, 1), repeat=n), key=score)
            assert abs(score(quality.viterbi(evidence, pairs)) - score(best)) < 1e-9


def boilerplate(seed):
    """Made-up menu text with shouting and symbols."""
    return "\n".join(f"HOME | {w.upper()} | LOGIN >> !!! $$$ {i}" for i, w in enumerate(prose(seed, 40).split()))


def test_learned_labeller_drops_boilerplate_and_keeps_prose(spark):
    texts = [prose(i, 200) if i % 2 else boilerplate(i) for i in range(60)]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 40").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(1, 60, 2))


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(6, 1), (6, 0), (None, 1), (5, None)], "doc_id long, quality int")
    assert quality.measure_quality(docs, ["doc_id"], quality.train_line_model(docs, labels)).count() == docs.count()
    none = quality.keep_good_documents(docs.limit(0), labels.limit(0))
    assert none.columns == docs.columns and none.count() == 0
