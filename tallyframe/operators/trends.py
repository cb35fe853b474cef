"""How counts develop from month to month: by time of incident, and as published at each month's end.

Months are whole numbers, year * 12 + month - 1, so that steps and gaps are
plain arithmetic. What is summed over months is one row per category and
month, however many reports there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.versions import REPORT_TIME, time_order
from tallyframe.session import reliable_checkpoint


def month_number(text: Column) -> Column:
    """Month of a time like ``08/25/2015 08:00:00 PM``; NULL if it isn't one."""
    year, month = (F.regexp_extract(text, REPORT_TIME, i).try_cast("int") for i in (3, 1))
    return year * 12 + month - 1


def month_name(number: Column) -> Column:
    """A month number as ``2015-08``."""
    return F.format_string("%04d-%02d", F.floor(number / 12), F.pmod(number, F.lit(12)) + 1)


def monthly_trend(reports: DataFrame, category: str = "primary_type", time: str = "date") -> DataFrame:
    """``(category, month, count, change, year_to_date)`` for every category and every month of the reports.

    Months without reports are included with count 0. ``change`` is NULL in
    the first month. Reports whose time can't be read are left out.
    """
    counts = reports.groupBy(F.col(category).alias("_c"), month_number(F.col(time)).alias("_m")).count().where("_m is not null")
    counts = reliable_checkpoint(counts)
    first, last = counts.agg(F.min("_m"), F.max("_m")).first()
    months = F.explode(F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))).alias("_m")
    empty = counts.select("_c").distinct().select("_c", months, F.lit(0).alias("count"))
    full = counts.unionByName(empty).groupBy("_c", "_m").agg(F.sum("count").alias("count"))
    before = Window.partitionBy("_c").orderBy("_m")
    this_year = Window.partitionBy("_c", F.floor(F.col("_m") / 12)).orderBy("_m")
    return full.select(
        F.col("_c").alias(category),
        month_name(F.col("_m")).alias("month"),
        "count",
        (F.col("count") - F.lag("count").over(before)).alias("change"),
        F.sum("count").over(this_year).alias("year_to_date"),
    )


def month_end_counts(versions: DataFrame, category: str = "primary_type", key: str = "id", version: str = "updated_on") -> DataFrame:
    """``(month, category, count)``: reports per category under the latest version published by each month's end.

    A version that takes over from another moves its report between
    categories: one up, one down. The moves are summed per month and added up
    over the months. Rows whose version time can't be read are left out.
    """
    month = month_number(F.col(version))
    latest = versions.where(month.isNotNull()).groupBy(F.col(key).alias("_id"), month.alias("_m")).agg(
        F.max_by(F.struct(F.col(category).alias("c")), time_order(F.col(version))).alias("_v")
    )
    spans = latest.select("_v", "_m", F.lead("_m").over(Window.partitionBy("_id").orderBy("_m")).alias("_until"))
    up, down = (F.struct(F.col(m).alias("m"), F.lit(d).alias("d")) for m, d in (("_m", 1), ("_until", -1)))
    moves = spans.select("_v", F.explode(F.array(up, down)).alias("_e"))
    moves = moves.where("_e.m is not null").groupBy(F.col("_v.c").alias("_c"), F.col("_e.m").alias("_m")).agg(F.sum("_e.d").alias("_d"))
    moves = reliable_checkpoint(moves)
    last = moves.agg(F.max("_m")).first()[0]
    over = Window.partitionBy("_c").orderBy("_m")
    constant = moves.select(
        "_c", "_m", F.sum("_d").over(over).alias("count"), F.coalesce(F.lead("_m").over(over) - 1, F.lit(last).cast("int")).alias("_to")
    ).where("count > 0")
    return constant.select(F.explode(F.sequence("_m", "_to")).alias("_month"), "_c", "count").select(
        month_name(F.col("_month")).alias("month"), F.col("_c").alias(category), F.col("count").cast("long")
    )
