"""Unusual bursts of an offence in a district, against the same days in the whole city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.clock import clock_day


def offence_bursts(reports: DataFrame, longest: int = 28, category: str = "primary_type", area: str = "district", time: str = "date") -> DataFrame:
    """Per category and area, the days on which its reports exceed what the whole city would suggest the most.

    Returns ``category``, ``area``, ``first_day``, ``last_day``, ``reports``,
    ``expected`` and ``score``, the log-likelihood ratio of a scan over all
    windows of 1 to ``longest`` days; ties go to the shorter, then the earlier
    window. Groups without a window above its expectation are left out.

    A window that begins or ends on a day without reports scores no better
    than without that day, so only days with reports are tried as borders.
    Numbers in a window are differences of running totals per day.
    """
    kind, place = F.col(category).alias("kind"), F.col(area).alias("place")
    days = reports.groupBy(kind, place, F.unix_date(clock_day(F.col(time))).alias("day")).agg(F.count(F.lit(1)).alias("c")).where("day is not null")
    city = days.groupBy(F.col("kind").alias("_k"), F.col("day").alias("_d")).agg(F.sum("c").alias("all_c"))
    by_kind = Window.partitionBy("_k")
    city = city.select("*", F.sum("all_c").over(by_kind.orderBy("_d")).alias("all_to"), F.sum("all_c").over(by_kind).alias("n"))
    group = Window.partitionBy("kind", "place")
    ahead = group.orderBy("day").rangeBetween(0, longest - 1)
    known = days.join(city, F.col("kind").eqNullSafe(F.col("_k")) & (F.col("day") == F.col("_d"))).select(
        "*", F.sum("c").over(group.orderBy("day")).alias("c_to"), F.sum("c").over(group).alias("c_all")
    )
    known = known.select("*", F.collect_list(F.struct("day", "c_to", "all_to")).over(ahead).alias("ends"))
    windows = known.select("*", F.explode("ends").alias("end")).select(
        "kind", "place", "day", F.col("end.day").alias("last"), "n",
        (F.col("end.c_to") - F.col("c_to") + F.col("c")).alias("c"),
        (F.col("c_all") * (F.col("end.all_to") - F.col("all_to") + F.col("all_c")) / F.col("n")).alias("e"),
    )
    c, e, n = F.col("c"), F.col("e"), F.col("n")
    score = c * F.log(c / e) + F.when(c < n, (n - c) * F.log((n - c) / (n - e))).otherwise(0.0)
    rank = F.struct(score.alias("score"), (F.col("day") - F.col("last")).alias("shorter"), (-F.col("day")).alias("earlier"))
    best = windows.where(c > e).groupBy("kind", "place").agg(F.max_by(F.struct("day", "last", "c", "e", score.alias("score")), rank).alias("b"))
    return best.select(
        F.col("kind").alias(category), F.col("place").alias(area), F.date_from_unix_date("b.day").alias("first_day"), F.date_from_unix_date("b.last").alias("last_day"),
        F.col("b.c").alias("reports"), F.col("b.e").alias("expected"), "b.score",
    )
