"""Find and mask personal data: fixed formats, and spans that several weak labelers agree on.

Everything that touches the texts is a DataFrame expression. Only a table of vote and shape
combinations, whose size does not depend on the corpus, reaches the driver to be fitted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.tables import read_table, stored

# Formats that always count. Each pattern starts only where its leftmost match can start, so
# long runs of letters or digits are read once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "account", "national_id", "secret")

# Loose formats that the labelers judge.
CANDIDATE = "|".join(
    [
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    ]
)
KIND_OF_CANDIDATE = (
    ("account", r"^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{12,}$"),
    ("national_id", r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
    ("phone", r"^\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$"),
)
STRICT_FORMAT = {
    "account": r"^[A-Z]{2}(?!00|01|99)[0-9]{2}[A-Z0-9 ]{11,}$",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "phone": r"^\(?[2-9][0-9]{2}\)?[ .-]?[2-9]",
    "secret": r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]{24,})$",
}
# Country codes of bank account numbers, key prefixes and digest lengths in common use.
GAZETTEER = {
    "account": r"^(?:AT|BE|BG|CH|CY|CZ|DE|DK|EE|ES|FI|FR|GB|GR|HR|HU|IE|IS|IT|LI|LT|LU|LV|MT|NL|NO|PL|PT|RO|SE|SI|SK)",
    "secret": r"^(?:AKIA|ghp_|glpat-|sk_|sk-|xox)|^(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})$",
}
CUES = {
    "account": r"iban|account|konto|compte|cuenta",
    "national_id": r"ssn|social|security|national|passport",
    "phone": r"phone|tel|call|mobile|fax|anruf|appel",
    "secret": r"token|key|secret|password|passwd|auth",
}
CONTEXT = 24
SHAPES = ("length", "digits", "quoted")
VOTES = ("format", "listed", "cued")


def find_spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern as ``(start, end, value)``, in code points, end exclusive.

    The pieces between the matches give their places.
    """
    kind = "array<struct<start:int,end:int,value:string>>"
    regex = F.lit(pattern)
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("value"))
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())

    def add(found: Column, pair: Column) -> Column:
        start = found["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(found["spans"], span).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))
    return F.aggregate(pairs, empty, add, lambda found: found["spans"])


def _named(spans: Column, kind: str) -> Column:
    order = KINDS.index(kind)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end")))


def fixed_format_spans(text: Column, has_digit: Column) -> Column:
    """E-mail and IP addresses, payment cards and international phone numbers in a text."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    digits = lambda value: F.length(F.regexp_replace(value, "[^0-9]", ""))
    byte = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"
    emails = F.when(F.contains(text, F.lit("@")), find_spans(text, EMAIL)).otherwise(none)
    ips = F.when(has_digit, F.filter(find_spans(text, IP), lambda s: s["value"].rlike(rf"^{byte}(?:\.{byte}){{3}}$"))).otherwise(none)
    cards = F.when(has_digit, F.filter(find_spans(text, CARD), lambda s: F.call_function("luhn_check", F.translate(s["value"], " -", "")))).otherwise(none)
    phones = F.when(F.contains(text, F.lit("+")) & has_digit, F.filter(find_spans(text, PHONE), lambda s: digits(s["value"]).between(10, 15))).otherwise(none)
    return F.concat(_named(emails, "email"), _named(ips, "ip"), _named(cards, "card"), _named(phones, "phone"))


def _by_kind(kind: Column, patterns: dict[str, str], value: Column) -> Column:
    """1 or 0 by the kind's pattern, and -1 (no vote) for kinds without one."""
    chosen = F.lit(-1)
    for name, pattern in patterns.items():
        chosen = F.when(kind == name, value.rlike(pattern).cast("int")).otherwise(chosen)
    return chosen


def candidate_spans(text: Column) -> Column:
    """Loosely matching spans with each labeler's vote and the shape of the span."""
    named = F.lit("secret")
    spans = F.transform(
        find_spans(text, CANDIDATE),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["value"].alias("value"),
            F.lower(F.substring(text, F.greatest(s["start"] - CONTEXT + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT)))).alias("before"),
            _first_kind(s["value"], named).alias("kind"),
        ),
    )
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["kind"].alias("kind"),
            _by_kind(s["kind"], STRICT_FORMAT, s["value"]).alias("format"),
            _by_kind(s["kind"], GAZETTEER, s["value"]).alias("listed"),
            _by_kind(s["kind"], CUES, s["before"]).alias("cued"),
            F.least(F.floor(F.length(s["value"]) / 8), F.lit(8)).cast("int").alias("length"),
            F.floor(4 * F.length(F.regexp_replace(s["value"], "[^0-9]", "")) / F.length(s["value"])).cast("int").alias("digits"),
            s["before"].rlike("[\"'=:]\\s*$").cast("int").alias("quoted"),
        ),
    )


def _first_kind(value: Column, other: Column) -> Column:
    for name, pattern in reversed(KIND_OF_CANDIDATE):
        other = F.when(value.rlike(pattern), name).otherwise(other)
    return other


@dataclass(frozen=True)
class SpanModel:
    """Log-odds that a candidate is personal data: per kind, plus one term per shape value."""

    prior: dict[str, float] = field(default_factory=dict)
    terms: dict[tuple[str, int], float] = field(default_factory=dict)
    reliability: dict[str, tuple[float, float]] = field(default_factory=dict)


def fit_span_model(combinations: list[dict], rounds: int = 50) -> SpanModel:
    """Estimate labeler reliabilities by expectation-maximisation, then train the classifier.

    ``combinations`` are rows of kind, votes, shape and their count ``n``. Starting from the
    share of yes votes, every round estimates how often each labeler says yes to personal and
    to other spans, and from that how likely each combination is personal. The classifier is
    a naive Bayes model of those likelihoods over kind, votes and shape. Without candidates
    it is empty.
    """
    if not combinations:
        return SpanModel()

    def share(votes: list[int]) -> float:
        return (0.5 + sum(votes)) / (1 + len(votes))

    chance = [share([r[v] for v in VOTES if r[v] >= 0]) for r in combinations]
    prior: dict[str, float] = {}
    yes: dict[str, tuple[float, float]] = {}
    for _ in range(rounds):
        for vote in VOTES:
            cast = [(r[vote], r["n"], c) for r, c in zip(combinations, chance) if r[vote] >= 0]
            personal = (4 + sum(n * c for v, n, c in cast if v)) / (5 + sum(n * c for _, n, c in cast))
            other = (1 + sum(n * (1 - c) for v, n, c in cast if v)) / (5 + sum(n * (1 - c) for _, n, c in cast))
            yes[vote] = personal, other
        for kind in {r["kind"] for r in combinations}:
            own = [(r["n"], c) for r, c in zip(combinations, chance) if r["kind"] == kind]
            rate = (1 + sum(n * c for n, c in own)) / (2 + sum(n for n, _ in own))
            prior[kind] = math.log(rate / (1 - rate))
        chance = []
        for r in combinations:
            odds = prior[r["kind"]]
            for vote, (personal, other) in yes.items():
                if r[vote] >= 0:
                    odds += math.log(personal / other) if r[vote] else math.log((1 - personal) / (1 - other))
            chance.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    terms: dict[tuple[str, int], float] = {}
    personal_all = sum(r["n"] * c for r, c in zip(combinations, chance))
    other_all = sum(r["n"] * (1 - c) for r, c in zip(combinations, chance))
    for name in (*VOTES, *SHAPES):
        values = {r[name] for r in combinations}
        for value in values:
            personal = sum(r["n"] * c for r, c in zip(combinations, chance) if r[name] == value)
            other = sum(r["n"] * (1 - c) for r, c in zip(combinations, chance) if r[name] == value)
            even = len(values)
            terms[name, value] = math.log((personal + 1) / (personal_all + even)) - math.log((other + 1) / (other_all + even))
    for vote, (personal, other) in yes.items():  # what few spans say about votes yields to the reliabilities
        terms[vote, 1], terms[vote, 0] = math.log(personal / other), math.log((1 - personal) / (1 - other))
    return SpanModel(prior, terms, yes)


def is_personal(span: Column, model: SpanModel) -> Column:
    """Whether the model takes a candidate for personal data."""
    odds = F.lit(0.0)
    for kind, value in sorted(model.prior.items()):
        odds = odds + F.when(span["kind"] == kind, value).otherwise(0.0)
    for name in (*VOTES, *SHAPES):
        known = {value: term for (n, value), term in model.terms.items() if n == name}
        if known:
            table = F.create_map(*[F.lit(x) for pair in sorted(known.items()) for x in pair])
            odds = odds + F.coalesce(F.element_at(table, span[name]), F.lit(0.0))
    return odds > 0


def find_personal_data(df: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """``keep`` columns plus ``base_spans`` and ``spans`` of every row's whole text.

    Spans are structs ``(start, kind, end)`` in code points, sorted; ``kind`` numbers
    ``KINDS``. ``base_spans`` are the fixed formats. ``spans`` adds candidates that overlap
    none of those and that the fitted model takes for personal data. Null and empty texts
    have none.
    """
    rows = df.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("has_digit", F.col("text").rlike("[0-9]"))
    rows = rows.select("row", F.array_sort(fixed_format_spans(F.col("text"), F.col("has_digit"))).alias("base_spans"), F.when(F.col("has_digit"), candidate_spans(F.col("text"))).alias("loose"))
    found = stored(rows, "personal-data")
    apart = lambda c: ~F.exists("base_spans", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    free = F.filter(F.coalesce("loose", F.array().cast(found.schema["loose"].dataType)), apart)
    found = found.withColumn("loose", F.when(F.size("loose") > 0, free))
    counts = found.where("size(loose) > 0").select(F.explode("loose").alias("s")).groupBy(*[f"s.{c}" for c in ("kind", *VOTES, *SHAPES)])
    model = fit_span_model([r.asDict() for r in counts.agg(F.count("*").alias("n")).collect()])
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    added = F.transform(
        F.filter("loose", lambda s: is_personal(s, model)),
        lambda s: F.struct(s["start"].alias("start"), F.element_at(order, s["kind"]).alias("kind"), s["end"].alias("end")),
    )
    spans = F.when(F.size("loose") > 0, F.array_sort(F.concat("base_spans", added))).otherwise(F.col("base_spans"))
    return found.select("row.*", "base_spans", spans.alias("spans"))


def mask_text(text: Column, spans: Column) -> Column:
    """A text with every span replaced by its kind in angle brackets; of overlapping spans, the first."""
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        masked = F.struct(span["end"].alias("at"), F.array_append(done["parts"], F.concat(gap, F.get(names, span["kind"]))).alias("parts"))
        return F.when(span["start"] >= done["at"], masked).otherwise(
            F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["parts"].alias("parts"))
        )

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, empty, add, rest)).otherwise(text)


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with personal data in the text column replaced by its kind; no row is dropped."""
    found = find_personal_data(df.select(F.struct("*").alias("own"), text), ["own"], text)
    masked = mask_text(F.col(f"own.`{text}`"), F.col("spans"))
    return found.select(*[masked.alias(c) if c == text else F.col(f"own.`{c}`") for c in df.columns])


def _listing(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts per fixed format, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), ["doc_id"])
    count = lambda i: F.size(F.filter("base_spans", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])],
        F.sha2(_listing(F.col("base_spans")), 256).alias("base_sha256"),
        _listing(F.col("spans")).alias("spans"),
    )
