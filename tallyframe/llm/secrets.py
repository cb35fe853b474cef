"""Finding secrets: known patterns, and strings whose characters are too evenly spread to be words.

Everything is column expressions over the whole text. Positions count code
points, ends are exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tables import read_table

#: Assignments such as ``api_key = "..."``; the value is group 2 and needs 8 characters.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Access key ids of 16 or more characters, and hexadecimal strings of 32 or more.
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")


@dataclass(frozen=True)
class CharacterClass:
    """Candidate strings of one alphabet: flagged when any ``window`` characters reach ``bits`` of Shannon entropy."""

    alphabet: str
    window: int
    bits: float

    @property
    def pattern(self) -> str:
        inside = self.alphabet.replace("-", "") + ("-" if "-" in self.alphabet else "")
        return f"[{inside}]{{{self.window},}}"


UPPER_HEX = CharacterClass("0123456789ABCDEF", 24, 3.0)
LOWER_HEX = CharacterClass("0123456789abcdef", 24, 3.0)
BASE64 = CharacterClass("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 24, 4.0)

#: Candidates that look random but are not secret: UUIDs, alphabets written out, paths of words, documented sample keys.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)abcdefgh|01234567",
    r"^/?(?:[A-Za-z]++[/_-])++[A-Za-z]*+[0-9]*+$",
    r"(?i)example|placeholder|your[_-]?(key|token|secret)",
)


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as an array of ``(start, end, text)``, from the lengths of matches and gaps."""
    found = F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )
    none = F.expr("cast(array() as array<struct<start: int, end: int, text: string>>)")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["match"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["text"].isNotNull())).otherwise(none)


def top_entropy(text: Column, kind: CharacterClass) -> Column:
    """The largest Shannon entropy, in bits, of any window of ``text``.

    The window moves one character at a time: the count of the character that
    enters goes up, that of the one that leaves goes down, and the sum of
    ``c * log2(c)`` over the counts follows from those two changes.
    """
    w = kind.window
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(w + 2)])
    code = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(kind.alphabet), c))
    code = F.filter(code, lambda k: k > 0)
    start = F.struct(
        F.array_repeat(F.lit(0), len(kind.alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(float(w * 99)).alias("least")
    )
    moves = F.transform(
        F.array(code),
        lambda a: F.transform(a, lambda k, i: F.struct(k.alias("enter"), F.when(i >= w, F.get(a, i - w)).otherwise(0).alias("leave"), i.alias("i"))),
    )[0]

    def step(s: Column, m: Column) -> Column:
        up = F.get(s["counts"], m["enter"] - 1)
        more = s["sum"] + F.get(weight, up + 1) - F.get(weight, up)
        down = F.get(s["counts"], m["leave"] - 1) + F.when(m["leave"] == m["enter"], 1).otherwise(0)
        total = F.when(m["leave"] > 0, more - F.get(weight, down) + F.get(weight, down - 1)).otherwise(more)
        counts = F.transform(
            s["counts"],
            lambda c, k: c + F.when(k + 1 == m["enter"], 1).otherwise(0) - F.when(k + 1 == m["leave"], 1).otherwise(0),
        )
        least = F.when(m["i"] >= w - 1, F.least(s["least"], total)).otherwise(s["least"])
        return F.struct(counts.alias("counts"), total.alias("sum"), least.alias("least"))

    return F.aggregate(moves, start, step, lambda s: F.lit(math.log2(w)) - s["least"] / F.lit(float(w)))


def tagged(spans: Column, kind: str) -> Column:
    number = F.lit(KINDS.index(kind))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number.alias("kind"), s["end"].alias("end")))


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    classes: tuple[CharacterClass, ...] = (BASE64, UPPER_HEX, LOWER_HEX),
    allowed: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``base`` and ``spans``, arrays of ``(start, kind, end)`` in text order.

    ``kind`` is the place in ``KINDS``. ``base`` holds the pattern matches;
    ``spans`` adds strings of even character spread that touch no pattern
    match and are on no allow-list. NULL texts count as empty and have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(located(text, ASSIGNMENT), lambda s: F.length(F.regexp_extract(s["text"], ASSIGNMENT, 2)) >= 8)
    known = F.concat(
        tagged(assigned, "assign"), tagged(located(text, ACCESS_KEY), "access"), tagged(located(text, HEX_STRING), "hex")
    )
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"), F.array_sort(known).alias("base"))

    def clear(s: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

    def spread(kind: CharacterClass) -> Column:
        found = F.filter(located(F.col("_text"), kind.pattern), clear)
        if allowed:
            found = F.filter(found, lambda s: ~s["text"].rlike("|".join(f"({p})" for p in allowed)))
        return F.filter(found, lambda s: top_entropy(s["text"], kind) >= kind.bits)

    added = F.array_distinct(F.concat(*[tagged(spread(k), "entropy") for k in classes]))

    def inside(s: Column, other: Column) -> Column:
        return (other["start"] <= s["start"]) & (s["end"] <= other["end"]) & (other != s)

    # One string may be found in several classes; its longest span stays.
    found = rows.select("doc_id", "base", added.alias("added"))
    longest = F.filter("added", lambda s: ~F.exists("added", lambda other: inside(s, other)))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", longest)).alias("spans"))


def number_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document, counted by kind and listed by position."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    counts = [number_of(F.col("base"), k).alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
