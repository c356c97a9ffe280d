import re

from scorewright.llm import decontamination as dc
from tests.llm.samples import documents, odd_documents, odd_texts, prose


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, size=13):
    """Hit words and items found, by comparing every position with every item window."""
    words, hit, found = words_of(text), set(), set()
    for item, content in items:
        own = words_of(content)
        windows = {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
        length = min(size, len(own))
        for i in range(len(words) - length + 1 if own else 0):
            if tuple(words[i : i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(item)
    return len(words), len(hit), sorted(i for i in found if i is not None), bool(hit) and 20 * len(hit) >= len(words)


def items_and_texts():
    items = [("b2", prose(50, 40)), ("b10", prose(51, 13)), ("c", "Tiny, item!"), ("d", None), ("e", "?!"), (None, prose(52, 20)), ("b2", prose(50, 40))]
    passage = lambda seed, n, a, b: " ".join(prose(seed, n).split()[a:b])
    texts = [t for t in odd_texts() if len(t or "") < 50_000]
    texts += [prose(60, 30) + " " + passage(50, 40, 5, 30).upper(), prose(61, 500) + " " + passage(51, 13, 0, 13), passage(50, 40, 0, 12), "a tiny item"]
    return items, texts + [passage(52, 20, 0, 20), passage(50, 40, 0, 40).replace(" ", ", ") + " " + passage(50, 40, 0, 40)]


def test_hits_equal_a_search_by_hand_in_one_pass_and_in_many(spark):
    items, texts = items_and_texts()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for most in (dc.MAX_WINDOWS, 20):
        rows = dc.find_contamination(documents(spark, texts), benchmark, ["doc_id"], max_windows=most).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n_words, r.n_hit, r["items"], r.contaminated) == by_hand(texts[r.doc_id], items)


def test_documents_or_passages_are_removed(spark):
    items, texts = items_and_texts()
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")
    dirty = {i for i, t in enumerate(texts) if by_hand(t, items)[3]}
    clean = dc.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(len(texts))) - dirty
    cut = {r.doc_id: r.text for r in dc.remove_contaminated(docs, benchmark, spans_only=True).collect()}
    assert len(cut) == len(texts)
    for i, text in enumerate(texts):
        if i not in dirty:
            assert cut[i] == text
        else:
            assert len(words_of(cut[i])) == len(words_of(text)) - by_hand(text, items)[1]


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    benchmark = spark.createDataFrame([("a", None)], "item_id string, text string")
    assert dc.remove_contaminated(docs, benchmark).count() == docs.count()
    assert dc.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert dc.remove_contaminated(docs.limit(0), benchmark).columns == docs.columns
