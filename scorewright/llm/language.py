"""Language identification by a sparse linear model on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.llm.tables import map_text, read_table

BUCKETS = 1 << 14
LONGEST = 3
MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
LOWER = np.array([ord(c) if len(c := chr(i).lower()) == 1 and not 0xD800 <= i < 0xE000 else i for i in range(1 << 16)], dtype=np.uint32)
UNKNOWN = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of a text's lower-case character 1- to 3-grams, and how often each occurs."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    points = np.where(points < len(LOWER), LOWER[np.minimum(points, len(LOWER) - 1)], points)
    counts = np.zeros(BUCKETS, np.int64)
    mixed = np.zeros(len(points), np.uint32)
    for n in range(min(LONGEST, len(points))):
        mixed = (mixed[: len(points) - n] + points[n:]) * MULTIPLIERS[n]
        counts += np.bincount(mixed >> np.uint32(18), minlength=BUCKETS)
        mixed = mixed ^ (mixed >> np.uint32(15))
    used = np.flatnonzero(counts)
    return used, counts[used]


def tf_idf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Damped counts times inverse document frequency, scaled to length one."""
    values = (1 + np.log(counts)) * idf[buckets]
    length = np.sqrt((values**2).sum())
    return values / length if length else values


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their weights per bucket, inverse document frequencies and temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray  # buckets x languages
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated probability; ``und`` and 0 for a text without letters."""
        if not self.languages or text is None or not any(c.isalpha() for c in text):
            return UNKNOWN, 0.0
        buckets, counts = ngram_counts(text)
        odds = softmax(tf_idf(buckets, counts, self.idf) @ self.weights[buckets] / self.temperature)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(
    examples: list[tuple[int, np.ndarray, np.ndarray]],
    classes: int,
    epochs: int = 4,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
) -> np.ndarray:
    """Multinomial logistic regression by follow-the-regularised-leader with elastic net.

    ``examples`` are ``(class, buckets, values)``. Weights whose gathered gradient stays within
    ``l1`` are exactly zero.
    """
    z = np.zeros((BUCKETS, classes))
    n = np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for label, at, values in examples:
            w = weights(z[at], n[at])
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            more = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(more) - np.sqrt(n[at])) / alpha * w
            n[at] = more
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Temperature under which the scores' probabilities fit held-back labels best."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.02, 10, 120)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def _document_frequencies(df: DataFrame, text: str) -> np.ndarray:
    """Documents per bucket, summed within tasks first; the last entry counts all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total[ngram_counts(value.as_py() or "")[0]] += 1
            total[BUCKETS] += len(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], names=["bucket", "n"])

    summed = df.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(BUCKETS + 1)
    for bucket, n in summed.collect():
        found[bucket] = n
    return found


def train_language_model(
    df: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang", per_language: int = 800
) -> LanguageModel:
    """Learn languages from the labelled rows of ``df``; rows with null text or label are ignored.

    Document frequencies count every labelled row. Weights are fitted on about
    ``per_language`` rows of each language, chosen by a hash of their id; a fifth of those is
    kept back to fit the temperature. Only n-gram counts of these rows reach the driver.
    Without labelled rows the model knows no language.
    """
    rows = df.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(language).alias("language")
    )
    sizes = {r[0]: r[1] for r in rows.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)
    languages = tuple(sorted(sizes))
    frequencies = _document_frequencies(rows, "text")
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    place = F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, per_language / n * 1_000_000)])
    sample = rows.where(place < F.element_at(share, F.col("language"))).withColumn("place", place)

    def start():
        def features(texts):
            found = [ngram_counts((t or b"").decode("utf-8", "replace")) for t in texts]
            return [b.astype("<i4").tobytes() for b, _ in found], [c.astype("<i4").tobytes() for _, c in found]

        return features

    table = map_text(sample, "text", ["place", "id", "language"], [("buckets", T.BinaryType()), ("counts", T.BinaryType())], start)
    examples = []
    for row in sorted(table.collect(), key=lambda r: (r["place"], str(r["id"]))):
        buckets, counts = (np.frombuffer(row[c], "<i4") for c in ("buckets", "counts"))
        examples.append((languages.index(row["language"]), buckets, tf_idf(buckets, counts, idf)))
    kept_back, fitted = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    weights = fit_ftrl(fitted or examples, len(languages))
    scores = np.array([values @ weights[at] for _, at, values in kept_back]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, np.array([label for label, _, _ in kept_back], dtype=int))
    return LanguageModel(languages, idf, weights, temperature)


def identify_language(df: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns plus ``lang_pred`` and ``score`` of every row's whole text.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter.
    """
    parts = (model.languages, model.idf, model.weights, model.temperature)
    shared = df.sparkSession.sparkContext.broadcast(parts)

    def start():
        predict = LanguageModel(*shared.value).predict
        return lambda texts: list(zip(*[predict(None if t is None else t.decode("utf-8", "replace")) for t in texts])) or [[], []]

    return map_text(df, text, keep, [("lang_pred", T.StringType()), ("score", T.DoubleType())], start)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = train_language_model(documents.where("NOT held_out"))
    return identify_language(documents, model, ["doc_id", "held_out"])
