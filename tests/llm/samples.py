"""Documents made up for the tests: ordinary prose, and rows that are odd in some way."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "su", "tra") for b in ("n", "r", "st", "l") for c in ("a", "e", "o", "ing", "ur")]
# Not real people, numbers or addresses.
PRIVATE = "Write to ada@example.org or +44 20 7946 0958, host 192.168.0.1, card 4111 1111 1111 1111."
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, simhash string, row int, own int, `a.b` int"


def prose(seed: int, n: int) -> str:
    """``n`` made-up words with a line break after about every twelfth."""
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + ("\n" if pick.random() < 0.08 else " ") for _ in range(n)).strip()


def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny, repeated, non-Latin, badly spaced and very long texts."""
    plain = prose(1, 120)
    return [
        None, "", " \t\r\n\x0b\x0c ", "a", "Émile était là   ça", "漢字 かな 😀 text", plain, plain, plain.upper(),
        plain.replace(" ", "  "), plain + " end", " lead " + plain, "x" * 40_000, "word " * 20_000, "\n".join(["same line here"] * 60),
        "# * $ % & | < > " * 30, PRIVATE, prose(2, 30_000), "\x00\x7f nul", "<|endoftext|> Ġ",
    ]


def documents(spark: SparkSession, texts: list[str | None], more: list[tuple] = ()) -> DataFrame:
    """A document table with columns that clash with names the operators use themselves."""
    rows = [(i, t, "en", f"site{i % 3}" if i % 7 else None, len(t or ""), "own", 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *more], COLUMNS)


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd texts, a repeated row, a repeated id, null ids and a row of nulls."""
    texts = odd_texts()
    again = (6, texts[6], "en", "site0", len(texts[6]), "own", 1, 2, 3)
    other = (6, "another text under a known id", None, None, None, None, None, None, None)
    nameless = (None, texts[6], "en", "site1", None, None, None, None, None)
    return documents(spark, texts, [again, again, other, nameless, (None,) * 9])
