"""Text mapping: long batches in slices, kept texts unchanged."""

from __future__ import annotations

from pyspark.sql import types as T

from scorewright.llm.tables import map_text


def test_long_texts_are_not_all_held_at_once(spark):
    # Made-up texts of 5 MB each, with a null and an accented one.
    df = spark.range(0, 4, 1, 1).selectExpr("id", "repeat('words ', 833334) AS text").unionByName(
        spark.createDataFrame([(4, None), (5, "déjà vu")], "id long, text string")
    )

    def start():
        return lambda texts: [[len(texts)] * len(texts)]

    found = {r["id"]: r for r in map_text(df.coalesce(1), "text", ["id", "text"], [("together", T.LongType())], start).collect()}
    assert [found[i]["together"] for i in range(3)] == [1, 1, 1]
    assert [len(found[i]["text"]) for i in range(4)] == [5_000_004] * 4
    assert (found[4]["text"], found[5]["text"]) == (None, "déjà vu")
