"""Personal data in texts, found with DataFrame functions only.

Regular expressions propose spans, validators confirm them (byte range, digit
counts, the Luhn and mod-97 checksums), and words nearby raise the score of
kinds that a pattern alone cannot settle.

Positions count code points.  Spark returns the matches of a pattern but not
where they stand, so the text is also split at the matches: the lengths of the
parts between them give the positions.

The patterns are written without repeated groups, which the Java matcher works
through recursively, and every attempt starts where a run of characters starts.
So a text of a million digits costs one pass and no stack.  Where a rule allows
a separator only between two characters, such separators are first replaced by
``MARK``, one character for one, and a plain character class does the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.tables import documents

# A private-use character.  One that stands in the text itself is first replaced by another.
MARK, OTHER = "", ""

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "ssn", "local_phone")

# Characters before a span in which context words are looked for, and what they add to the score.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4
MIN_SCORE = 0.5

# Score of a span that passed its validator, before its context counts.
KIND_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.9, "phone": 0.7, "iban": 0.95, "ssn": 0.3, "local_phone": 0.3}
CONTEXT_WORDS = {
    "email": "e-?mail|mail|contact",
    "ip": "ip|host|server|address",
    "card": "card|visa|credit|debit|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank",
    "ssn": "ssn|social security",
    "local_phone": "phone|call|tel|mobile|fax",
}

_SPAN = "struct<kind:string,start:int,end:int,hit:string>"


def _spans(kind: str, text: Column, pattern: str) -> Column:
    """Every match of the pattern with its position, leftmost first and without overlaps."""
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(gaps, 1, F.greatest(F.size(gaps) - 1, F.lit(0))), hits,
                       lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    return F.aggregate(pairs, begin, add, lambda done: done["found"])


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    doubled = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
                          lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                          .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number's remainder modulo 97 is 1, letters counting from 10."""
    moved = F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4))
    values = F.transform(F.regexp_extract_all(moved, F.lit("[0-9A-Z]"), F.lit(0)),
                         lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _found(kind: str, text: Column) -> Column:
    """Confirmed spans of one kind.  The first test of each is cheap and passes over most texts."""
    none = F.array().cast(f"array<{_SPAN}>")
    clean = F.replace(text, F.lit(MARK), F.lit(OTHER))
    if kind == "email":
        dotted = F.regexp_replace(clean, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", MARK)
        name = f"[A-Za-z0-9._%+{MARK}-]"
        spans = _spans(kind, dotted, rf"(?:\G|(?<!{name})){name}++@[A-Za-z0-9-]++{MARK}[A-Za-z0-9{MARK}-]++")
        return F.when(F.contains(text, F.lit("@")), spans).otherwise(none)
    if kind == "ip":
        spans = _spans(kind, text, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
        spans = F.filter(spans, lambda s: s["hit"].rlike(
            r"^(0*+([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])?(\.|$)){4}$"))
        return F.when(text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), spans).otherwise(none)
    if kind == "card":
        joined = F.regexp_replace(clean, r"(?<=[0-9])[\x20-](?=[0-9])", MARK)
        spans = _spans(kind, joined, f"[0-9][0-9{MARK}]++")
        spans = F.filter(spans, lambda s: F.length(_digits(s["hit"])).between(16, 19) & luhn(_digits(s["hit"])))
        return F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), spans).otherwise(none)
    if kind == "phone":
        spans = _spans(kind, text, r"\+[0-9][\x20().0-9-]+[0-9]")
        spans = F.filter(spans, lambda s: F.length(_digits(s["hit"])).between(8, 15))
        return F.when(text.rlike(r"\+[0-9]"), spans).otherwise(none)
    if kind == "iban":
        pattern = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
        spans = F.filter(_spans(kind, text, pattern), lambda s: mod97(F.replace(s["hit"], F.lit(" "), F.lit(""))))
        return F.when(text.rlike("[A-Z]{2}[0-9]{2}\\x20?[A-Z0-9]"), spans).otherwise(none)
    if kind == "ssn":
        pattern = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
        return F.when(text.rlike(pattern), _spans(kind, text, pattern)).otherwise(none)
    if kind == "local_phone":
        pattern = r"(?<![0-9+.-]|[0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])"
        return F.when(text.rlike(pattern), _spans(kind, text, pattern)).otherwise(none)
    raise ValueError(f"unknown kind of personal data: {kind}")


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii``: array<struct<kind, start, end, score>> of every whole text, by kind and then by start.

    Spans of the base kinds always stay; context only moves their score.  The
    other kinds stay where the score reaches MIN_SCORE.  A null or empty text
    has an empty array.  Spans of different kinds may overlap.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "pii"]

    def scored(kind: str) -> Callable[[Column], Column]:
        def with_score(span: Column) -> Column:
            before = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
            near = F.substr(whole, before + 1, span["start"] - before)
            bonus = F.when(near.rlike(rf"(?i)\b(?:{CONTEXT_WORDS[kind]})\b"), CONTEXT_BONUS).otherwise(0.0)
            score = F.least(F.lit(1.0), F.lit(KIND_SCORE[kind]) + bonus)
            return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

        return with_score

    found = []
    for kind in (*BASE_KINDS, *ADDED_KINDS):
        spans = F.transform(_found(kind, whole), scored(kind))
        found.append(spans if kind in BASE_KINDS else F.filter(spans, lambda s: s["score"] >= MIN_SCORE))
    return docs.select(*kept, F.concat(*found).alias("pii"))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("pii", lambda s: s["kind"].isin(*kinds))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets.  Overlapping spans are replaced once."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        piece = F.concat(F.substr(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(state["done"], piece)).otherwise(state["done"]).alias("done"))

    rest = F.aggregate(ordered, begin, add, lambda s: F.concat(s["done"], F.substr(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document; an empty text has none."""
    found = with_personal_data(documents(spark, base_dir).select("doc_id", "text"))
    base = _of_kinds(*BASE_KINDS)
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("pii")).alias("spans"))
