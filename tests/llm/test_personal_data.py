import re

from pyspark.sql import functions as F

from scorewright.llm import personal_data as pd
from tests.llm.samples import PRIVATE, documents, odd_documents, odd_texts, prose

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def by_hand(text):
    """Leftmost matches of every format, those that fail their check dropped."""
    found = [(m.start(), i, m.end()) for i, (k, p) in enumerate(FORMATS.items()) for m in re.finditer(p, text or "") if valid(k, m[0])]
    return sorted(found)


# Made-up values, valid and nearly valid, alone and run together.
TRICKY = [
    PRIVATE, "a@b.c@d.e x@y z@q. p@q-r.s-t..u é@ü.de ñandu.x@mail.example", "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.4 1.2.3 .9.8.7.6",
    "4111-1111-1111-1111 41111111111111112 4111  1111 4111 1111 1111 1111 4111 1111 1111 1111", "+1 (555) 010-9999. +4 4 +49 30 1234567 8901234567 +1-2",
    "++49 30 123456789 +49..30..1234567", "😀 +44 20 7946 0958 漢 10.0.0.1 😀 ada@example.org", "6011 0009 9013 9424-", "0" * 16 + " " + "0" * 14 + " " + "1" * 3000,
    "a" * 5000 + "@", "@@a@b.cc", "1-2 3-4 5-6 7-8 9-0 1-2 3-4", "007.8.9.10 1.1.1.1. 300.1.1.1.1", "+1234567890", "+123456789", "378282246310005 3782 822463 10005",
]


def test_fixed_formats_equal_plain_matching(spark):
    texts = TRICKY + odd_texts()
    rows = pd.find_personal_data(documents(spark, texts), ["doc_id"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.base_spans] == by_hand(texts[r.doc_id]), texts[r.doc_id][:80]
        assert set(map(tuple, r.base_spans)) <= set(map(tuple, r.spans))


def test_labelers_add_keys_and_numbers_but_no_ordinary_words(spark):
    key = lambda i: f"ghp_{'aB3dE5gH7jK9' * 3}{i:02d}"  # made-up key
    texts = [f"{prose(i, 30)} token = {key(i)} {prose(i + 100, 30)}" for i in range(30)]
    texts += [f"{prose(i, 30)} ssn 123-45-67{i:02d} {prose(i, 9)}" for i in range(10, 30)] + [prose(i, 80) for i in range(30)]
    rows = pd.find_personal_data(documents(spark, texts), ["doc_id"]).collect()
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in rows}
    for i, text in enumerate(texts):
        assert found[i] == ([key(i)] if i < 30 else re.findall(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", text))


def test_masking_replaces_spans_and_keeps_all_rows(spark):
    docs = odd_documents(spark)
    masked = pd.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = {r.doc_id: r.text for r in masked.where("doc_id <> 6").collect()}
    for i, text in enumerate(odd_texts()):
        if i != 6:
            assert texts[i] == ("Write to <EMAIL> or <PHONE>, host <IP>, card <CARD>." if text == PRIVATE else text)
    assert pd.mask_personal_data(docs.limit(0)).count() == 0


def test_main_path_has_no_python(spark):
    plan = pd.mask_personal_data(documents(spark, TRICKY)).withColumn("n", F.length("text"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan
