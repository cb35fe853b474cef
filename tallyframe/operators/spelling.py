"""Places whose counts are split because their name is spelled in several ways.

Distinct spellings are compared, not rows. Names that differ in one letter are
found through what is left when a letter is taken out, so no two names are
compared that do not share it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.linking import linked_groups
from tallyframe.session import reliable_checkpoint

LEAST_CHARS = 8


def core(text: str) -> str:
    """The letters and digits of a name, in lower case and without accents."""
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if c.isalpha() or c.isdecimal())


def without_one_letter(text: str) -> list[tuple[int, str]]:
    """What is left of a long name for each letter taken out, with the letter's place."""
    if len(text) < LEAST_CHARS:
        return []
    return [(i, text[:i] + text[i + 1 :]) for i, c in enumerate(text) if c.isalpha()]


def with_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds each spelling's ``core`` and what is left of it without one letter."""
    for frame in frames:
        cores = frame["spelling"].map(core)
        shorter = cores.map(lambda c: [{"place": i, "rest": r} for i, r in without_one_letter(c)])
        yield frame.assign(core=cores, shorter=shorter)


def similar_names(reports: DataFrame, column: str) -> DataFrame:
    """``(spelling, place, count, place_count)`` for every value of ``column`` that is not NULL.

    Spellings are of one place if their letters and digits are equal, or if
    these have at least 8 characters and one letter more, less or changed makes
    them equal; also through other spellings. ``place`` is its most frequent
    spelling, the smallest of equals, and ``place_count`` its rows in all.
    """
    counts = reports.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("count"))
    named = reliable_checkpoint(counts.mapInPandas(with_parts, "spelling string, count long, core string, shorter array<struct<place: int, rest: string>>"))
    cores = named.groupBy("core").agg(F.any_value("shorter").alias("shorter"))
    rests = cores.select("core", F.explode("shorter").alias("_s")).select("core", "_s.place", "_s.rest")
    changed = rests.groupBy("place", "rest").agg(F.min("core").alias("_least"), F.collect_list("core").alias("_cores")).where(F.size("_cores") > 1)
    changed = changed.select(F.explode("_cores").alias("a"), F.col("_least").alias("b"))
    long = cores.where(F.length("core") >= LEAST_CHARS).select(F.col("core").alias("b"))
    added = rests.join(long, F.col("rest") == F.col("b")).select(F.col("core").alias("a"), "b")
    heads = linked_groups(changed.unionByName(added))
    grouped = named.join(heads, F.col("core") == F.col("value"), "left").select("spelling", "count", F.coalesce("head", "core").alias("_g"))
    places = grouped.groupBy(F.col("_g").alias("_p")).agg(
        F.min(F.struct((-F.col("count")).alias("n"), F.col("spelling").alias("s"))).alias("_best"), F.sum("count").alias("place_count")
    )
    return grouped.join(places, F.col("_g") == F.col("_p")).select("spelling", F.col("_best.s").alias("place"), "count", "place_count")
