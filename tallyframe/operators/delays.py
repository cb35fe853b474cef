"""How many incidents recent months will have once all their reports are published.

Reports come in months after the incident. How much a month's number grew
from one month of age to the next, over all older months, tells how much the
recent ones have still to grow. What is combined are numbers per month and
delay, at most a few thousand rows however many reports there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.trends import month_name, month_number
from tallyframe.operators.versions import time_order


def expected_month_totals(versions: DataFrame, until: str = "2016-01", key: str = "id", time: str = "date", version: str = "updated_on") -> DataFrame:
    """``(month, reported, expected, final_total)`` for every month before ``until`` from the first known report on.

    Known are reports dated and first published before ``until``. ``expected``
    is their number times the growth still to come; ``final_total`` counts all
    reports of the month, whenever published.
    """
    end = int(until[:4]) * 12 + int(until[5:]) - 1
    firsts = versions.groupBy(key).agg(F.min_by(F.struct(month_number(F.col(time)).alias("m"), month_number(F.col(version)).alias("p")), time_order(F.col(version))).alias("_f"))
    cells = firsts.groupBy(F.col("_f.m").alias("m"), F.col("_f.p").alias("p")).agg(F.count(F.lit(1)).alias("n")).where("m is not null")
    known = cells.where((F.col("m") < end) & (F.col("p") < end)).select("m", (F.lit(end - 1) - F.col("m")).alias("age"), F.greatest(F.col("p") - F.col("m"), F.lit(0)).alias("delay"), "n")
    # What was reported of a month by age k counts below, and by age k + 1 above, for all months older than k.
    step = F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1)).alias("k")
    growth = (
        known.where("age > 0 and delay <= age").select("delay", "n", step)
        .groupBy("k").agg(F.sum("n").alias("above"), F.sum(F.when(F.col("delay") <= F.col("k"), F.col("n"))).alias("below"))
        .select("k", F.when(F.col("below") > 0, F.col("above") / F.col("below")).otherwise(1.0).alias("f"))
    )
    factors = growth.agg(F.array_sort(F.collect_list(F.struct("k", "f"))).alias("factors"))
    span = known.agg(F.min("m").alias("first")).where("first is not null")
    months = span.select(F.explode(F.sequence(F.col("first"), F.lit(end - 1))).alias("m"))
    reported = known.groupBy(F.col("m").alias("_m")).agg(F.sum("n").alias("reported"))
    final = cells.groupBy(F.col("m").alias("_t")).agg(F.sum("n").alias("final_total"))
    ahead = F.filter("factors", lambda x: x["k"] >= F.lit(end - 1) - F.col("m"))
    grown = F.aggregate(ahead, F.coalesce("reported", F.lit(0)).cast("double"), lambda total, x: total * x["f"])
    return (
        months.join(reported, F.col("m") == F.col("_m"), "left").join(final, F.col("m") == F.col("_t"), "left").join(F.broadcast(factors))
        .select(month_name(F.col("m")).alias("month"), F.coalesce("reported", F.lit(0)).cast("long").alias("reported"), grown.alias("expected"), F.coalesce("final_total", F.lit(0)).cast("long").alias("final_total"))
    )
