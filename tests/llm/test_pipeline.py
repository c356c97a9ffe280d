"""The corpus pipeline on documents built so that every stage has something to do."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from tests.llm.samples import PRIVATE, prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, texts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, t, "en", f"site{i}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, len(texts), 5)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b", prose(900, 60))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_acts_on_what_the_one_before_kept(spark):
    clean = [prose(i, 150) for i in range(8)]
    copy, leak, private, short = clean[0] + " ", prose(900, 60) + " " + prose(901, 60), prose(20, 100) + " " + PRIVATE, "too short"
    folder = tables(spark, [*clean, copy, leak, private, short, None])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept[name] = {r.doc_id for r in docs.collect()}
        if name == "personal data":
            text = docs.where("doc_id = 10").first()
            assert "ada@example.org" not in text.text and "<EMAIL>" in text.text and text.n_chars == len(text.text)
        if name != "packing":
            assert docs.columns == columns
    everything = set(range(8))
    assert list(kept.values()) == [everything | {8, 9, 10}, everything | {9, 10}, everything | {10}, everything | {10}, everything | {10}]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == everything | {10}


def test_empty_documents_pass_through(spark):
    assert corpus_pipeline.run(spark, tables(spark, [None])).count() == 0
