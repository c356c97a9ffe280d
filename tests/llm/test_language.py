import random

import numpy as np
from pyspark.sql import functions as F

from scorewright.llm import language as lg
from tests.llm.samples import documents, odd_documents

# Made-up words in the letters of three languages.
SYLLABLES = {"xa": ["tho", "ing", "wer", "ck"], "xb": ["ção", "lhe", "nho", "ei"], "xc": ["жи", "щё", "ра", "ть"]}


def text_in(name, seed, n=30):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[name], k=pick.randint(1, 3))) for _ in range(n))


def test_held_back_texts_are_recognised_with_sound_scores(spark):
    names = [pick for pick in SYLLABLES for _ in range(80)]
    docs = documents(spark, [text_in(name, i) for i, name in enumerate(names)]).drop("lang")
    labels = spark.createDataFrame(list(enumerate(names)), "doc_id long, lang string")
    labelled = docs.join(labels, "doc_id")
    model = lg.train_language_model(labelled.where("doc_id % 4 > 0"))
    rows = lg.identify_language(docs.where("doc_id % 4 = 0"), model, ["doc_id"]).collect()
    assert len(rows) == 60 and all(r.lang_pred == names[r.doc_id] and 0.5 < r.score <= 1 for r in rows)
    assert (model.weights == 0).mean() > 0.9


def test_texts_without_letters_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark)
    model = lg.train_language_model(docs)
    assert model.languages == ("en",)
    found = {r.doc_id: r for r in lg.identify_language(docs, model, ["doc_id"]).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 15)] == ["und", "und", "und", "en", "und"]
    assert lg.identify_language(docs, model, ["doc_id"]).count() == docs.count()
    blank = lg.train_language_model(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in lg.identify_language(docs, blank, ["doc_id"]).collect()} == {"und"}
    assert lg.identify_language(docs.limit(0), lg.train_language_model(docs.limit(0)), ["doc_id"]).count() == 0


def test_ngram_counts_equal_counting_by_hand():
    assert lg.ngram_counts("abABab")[1].sum() == 6 + 5 + 4
    assert lg.ngram_counts("")[0].size == 0 and lg.ngram_counts("é")[1].tolist() == [1]
    assert np.array_equal(lg.ngram_counts("ÀB")[0], lg.ngram_counts("àb")[0])


def test_temperature_lowers_confidence_of_wrong_scores():
    labels = np.array([0, 1] * 20)
    scores = np.eye(2)[labels] * 9
    scores[:10] = scores[:10, ::-1]
    assert lg.fit_temperature(scores, labels) > lg.fit_temperature(np.eye(2)[labels] * 9, labels)
