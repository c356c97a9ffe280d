"""Quality rules: repetition and length checks, and a line labeller that finds boilerplate.

A linear-chain conditional random field labels every line of a text as content or
boilerplate (menus, shouting, symbol noise, repeated lines). A text whose words lie mostly
in boilerplate lines is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.llm.tables import map_text, read_table

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_A_CODE_POINT = bytes(range(0x80, 0xC0))

LINE_FEATURES = ("bias", "symbols", "exclamations", "capitals", "repeated_words", "repeated_line", "few_words", "digits")
# Weights towards boilerplate used where no labelled text is given; fitting starts from them.
DEFAULT_WEIGHTS = (-3.0, 6.0, 4.0, 4.0, 4.0, 3.0, 0.0, 1.0)
DEFAULT_SWITCH_COST = 1.0


@dataclass(frozen=True)
class LineModel:
    """Weights of the line labeller: evidence for boilerplate, and scores of label pairs."""

    weights: tuple[float, ...] = DEFAULT_WEIGHTS
    # Scores of content-content, content-boilerplate, boilerplate-content, boilerplate-boilerplate.
    pairs: tuple[float, float, float, float] = (0.0, -DEFAULT_SWITCH_COST, -DEFAULT_SWITCH_COST, 0.0)


def line_features(text: bytes) -> tuple[list[list[float]], list[int]]:
    """Features and word count of every line that has a word."""
    rows: list[list[float]] = []
    sizes: list[int] = []
    seen: set[bytes] = set()
    for line in text.split(b"\n"):
        words = line.split()
        n = len(words)
        if not n:
            continue
        size = len(line)
        rows.append(
            [
                1.0,
                min(1.0, (size - len(line.translate(None, SYMBOLS))) / n),
                min(1.0, line.count(b"!") / n),
                (size - len(line.translate(None, UPPER))) / size,
                1.0 - len(set(words)) / n if n > 3 else 0.0,
                float(line in seen),
                float(n < 4),
                (size - len(line.translate(None, b"0123456789"))) / size,
            ]
        )
        sizes.append(n)
        seen.add(line)
    return rows, sizes


def viterbi(evidence: Sequence[float], pairs: tuple[float, float, float, float]) -> list[int]:
    """Best label sequence (0 content, 1 boilerplate) for the lines' evidence for boilerplate."""
    cc, cb, bc, bb = pairs
    content, boiler = 0.0, evidence[0]
    back: list[tuple[int, int]] = []
    for e in evidence[1:]:
        to_content = (content + cc, 0) if content + cc >= boiler + bc else (boiler + bc, 1)
        to_boiler = (content + cb, 0) if content + cb >= boiler + bb else (boiler + bb, 1)
        back.append((to_content[1], to_boiler[1]))
        content, boiler = to_content[0], to_boiler[0] + e
    label = int(boiler > content)
    labels = [label]
    for step in reversed(back):
        label = step[label]
        labels.append(label)
    return labels[::-1]


def content_share(text: bytes, model: LineModel) -> float:
    """Share of a text's words that lie in lines labelled as content (0 without words)."""
    rows, sizes = line_features(text)
    if not rows:
        return 0.0
    labels = viterbi((np.array(rows) @ np.array(model.weights)).tolist(), model.pairs)
    return sum(n for n, label in zip(sizes, labels) if not label) / sum(sizes)


def repeated_window_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def _log_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logaddexp(a, b)


def fit_line_model(documents: list[tuple[int, np.ndarray]], steps: int = 150, rate: float = 0.1, penalty: float = 0.01) -> LineModel:
    """Fit the labeller by maximum likelihood on ``(label, line features)`` per document.

    Every line starts with its document's label (1 boilerplate). After half of the steps,
    lines of rejected documents that the model finds to be content are relabelled, since
    such documents hold ordinary lines too. The penalty pulls weights to the defaults, which
    are returned unchanged when only one label, or none, is given.
    """
    if len({label for label, _ in documents}) < 2:
        return LineModel()
    documents = sorted(documents, key=lambda d: -len(d[1]))
    lengths = np.array([len(x) for _, x in documents])
    longest, n = int(lengths[0]), len(documents)
    x = np.zeros((longest, n, len(LINE_FEATURES)))
    for i, (_, rows) in enumerate(documents):
        x[: len(rows), i] = rows
    active = [int((lengths > t).sum()) for t in range(longest)]
    here = np.arange(longest)[:, None] < lengths[None, :]
    y = np.tile(np.array([float(label) for label, _ in documents]), (longest, 1)) * here
    bad = y > 0
    start_w, start_p = np.array(DEFAULT_WEIGHTS), np.array(LineModel().pairs)
    w, p = start_w.copy(), start_p.copy()
    moments = [np.zeros(len(w) + 4), np.zeros(len(w) + 4)]
    for step in range(steps):
        e = x @ w
        if step == steps // 2:
            y = np.where(bad & (e < 0), 0.0, y)
        forward = np.zeros((longest, n, 2))
        forward[0, :, 1] = e[0]
        for t in range(1, longest):
            k = active[t]
            c, b = forward[t - 1, :k, 0], forward[t - 1, :k, 1]
            forward[t, :k, 0] = _log_sum(c + p[0], b + p[2])
            forward[t, :k, 1] = _log_sum(c + p[1], b + p[3]) + e[t, :k]
        backward = np.zeros((longest, n, 2))
        for t in range(longest - 2, -1, -1):
            k = active[t + 1]
            c, b = backward[t + 1, :k, 0], backward[t + 1, :k, 1] + e[t + 1, :k]
            backward[t, :k, 0] = _log_sum(c + p[0], b + p[1])
            backward[t, :k, 1] = _log_sum(c + p[2], b + p[3])
        both = forward + backward
        total = _log_sum(both[0, :, 0], both[0, :, 1])
        marginal = np.exp(both[:, :, 1] - total) * here
        gradient_w = np.einsum("tn,tnf->f", y - marginal, x)
        gradient_p = np.zeros(4)
        pair_here = here[1:]
        for i, (a, b) in enumerate(((0, 0), (0, 1), (1, 0), (1, 1))):
            score = forward[:-1, :, a] + p[i] + backward[1:, :, b] + (e[1:] if b else 0.0) - total
            seen = (y[:-1] == a) & (y[1:] == b) & pair_here
            gradient_p[i] = seen.sum() - np.exp(np.where(pair_here, score, -np.inf)).sum()
        gradient = np.concatenate((gradient_w, gradient_p)) / here.sum()
        gradient -= penalty * np.concatenate((w - start_w, p - start_p)) / len(w)
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        update = rate * (moments[0] / (1 - 0.9 ** (step + 1))) / (np.sqrt(moments[1] / (1 - 0.99 ** (step + 1))) + 1e-8)
        w, p = w + update[:-4], p + update[-4:]
    return LineModel(tuple(w.tolist()), tuple(p.tolist()))


def train_line_model(
    df: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", per_label: int = 1000, max_lines: int = 400
) -> LineModel:
    """Fit the labeller on a bounded sample of labelled documents.

    ``labels`` has ``id_column`` and ``quality`` (1 good, 0 bad; null ignored). Of each
    label, the ``per_label`` documents with the smallest id hash are used, without those of
    more than ``max_lines`` lines. Only line features reach the driver.
    """
    rated = labels.select(id_column, F.col("quality").cast("int").alias("quality"))
    order = (F.xxhash64(id_column), F.col(id_column))
    sample = rated.where("quality = 1").orderBy(*order).limit(per_label)
    sample = sample.unionByName(rated.where("quality = 0").orderBy(*order).limit(per_label))
    chosen = df.select(id_column, F.col(text).alias("text")).join(F.broadcast(sample), id_column)

    def start():
        def features(texts):
            rows = [line_features(t or b"")[0] for t in texts]
            return [[[v for row in r for v in row] if len(r) <= max_lines else [] for r in rows]]

        return features

    found = map_text(chosen, "text", [id_column, "quality"], [("features", T.ArrayType(T.FloatType()))], start).collect()
    found = sorted(found, key=lambda r: (str(r[0]), r[1], len(r[2])))
    return fit_line_model([(1 - r[1], np.array(r[2]).reshape(-1, len(LINE_FEATURES))) for r in found if r[2]])


def measure_quality(
    df: DataFrame, keep: Sequence[str], model: LineModel, text: str = "text", min_words: int = 50, min_content: float = 0.5
) -> DataFrame:
    """``keep`` columns plus the quality measures and verdict of every row's whole text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines equal to an earlier one), ``n_repeat_words`` (words in three-word windows found
    twice or more), ``content_share``, ``base_failed`` (under ``min_words`` words, or over
    half of them repeated) and ``kept``. Null and empty texts have no words and fail.
    """
    fields = [(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    fields += [("content_share", T.DoubleType()), ("base_failed", T.BooleanType()), ("kept", T.BooleanType())]

    def measure(value: bytes | None) -> tuple:
        value = value or b""
        words = value.split()
        lines = [line for line in value.split(b"\n") if line.strip()]
        repeats = repeated_window_words(words)
        share = content_share(value, model)
        failed = len(words) < min_words or 100 * repeats > 50 * len(words)
        return (
            len(words),
            len(value.translate(None, SPACE + NOT_A_CODE_POINT)),
            len(value) - len(value.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeats,
            share,
            failed,
            not failed and share >= min_content,
        )

    def start():
        return lambda texts: list(zip(*map(measure, texts))) or [[]] * len(fields)

    return map_text(df, text, keep, fields, start)


def keep_good_documents(df: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df``, with its columns, whose text passes the quality rules."""
    wide = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns if c != text]).alias("row"), F.col(f"`{text}`").alias("text"))
    good = measure_quality(wide, ["row", "text"], train_line_model(df, labels, id_column, text)).where("kept")
    return good.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in df.columns])


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with a labeller fitted on the rated ones."""
    documents = read_table(spark, data_dir, "documents")
    model = train_line_model(documents, read_table(spark, data_dir, "labels"))
    return measure_quality(documents, ["doc_id"], model)
