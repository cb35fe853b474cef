"""Daily totals from a live feed of report versions, final once a day's reporting period is over.

Every report counts once, on the day of its incident, by its first version to
arrive. One that is published more than the period after that day is late: it
is listed apart and never changes the day's total. Each micro-batch writes what
it adds under one folder:

* ``seen``: the ids of the reports that arrived first in the batch,
* ``days``: how many reports of each day it added, late ones apart,
* ``late``: the late reports themselves,
* ``closed``: the final totals of the days whose period ended with the batch.

A batch that is run again after a failure writes the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.clock import clock_day
from tallyframe.operators.versions import time_order

SCHEMAS = {
    "seen": "id long, epoch long",
    "days": "day date, count long, late long, reached date, epoch long",
    "late": "id long, day date, published date, epoch long",
    "closed": "day date, count long, epoch long",
}
PERIOD_DAYS = 90


def earlier(spark: SparkSession, folder: str, name: str, epoch: int) -> DataFrame:
    """What the batches before ``epoch`` wrote."""
    if not epoch:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}").where(F.col("epoch") < epoch)


def start_daily_counts(
    reports: DataFrame, folder: str, checkpoint_location: str, period_days: int = PERIOD_DAYS, available_now: bool = True, processing_time: str = "1 hour"
) -> StreamingQuery:
    """Start the stream of ``reports`` (``id``, ``date``, ``updated_on``), which arrive in order of ``updated_on``.

    Each batch is compared with the ids seen so far, so few large batches cost
    less than many small ones. Reports without a readable date have no day;
    they count under NULL.
    """

    def publish(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        first = batch.groupBy("id").agg(F.min_by(F.struct("date", "updated_on"), time_order(F.col("updated_on"))).alias("_r"))
        first = first.select("id", clock_day(F.col("_r.date")).alias("day"), clock_day(F.col("_r.updated_on")).alias("published"))
        new = first.join(earlier(spark, folder, "seen", epoch).select("id"), "id", "left_anti")
        reached = batch.agg(F.max(clock_day(F.col("updated_on")))).first()[0]
        new = new.withColumn("late", F.coalesce(F.datediff("published", "day") > period_days, F.lit(False))).persist()
        try:
            new.select("id").write.mode("overwrite").parquet(f"{folder}/seen/epoch={epoch}")
            new.where("late").select("id", "day", "published").write.mode("overwrite").parquet(f"{folder}/late/epoch={epoch}")
            added = new.groupBy("day").agg(F.count_if(~F.col("late")).alias("count"), F.count_if("late").alias("late"))
            added.withColumn("reached", F.lit(reached).cast("date")).write.mode("overwrite").parquet(f"{folder}/days/epoch={epoch}")
        finally:
            new.unpersist()
        before = earlier(spark, folder, "days", epoch)
        days = before.unionByName(spark.read.parquet(f"{folder}/days/epoch={epoch}"), allowMissingColumns=True)
        had_reached = before.agg(F.max("reached")).first()[0]
        over = F.date_add("day", period_days) < F.lit(reached).cast("date")
        if had_reached is not None:
            over &= F.date_add("day", period_days) >= F.lit(had_reached)
        days.where(over).groupBy("day").agg(F.sum("count").alias("count")).write.mode("overwrite").parquet(f"{folder}/closed/epoch={epoch}")

    writer = reports.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def read_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``day``, ``count`` and ``late`` for every day that has a report, days still open included."""
    days = spark.read.schema(SCHEMAS["days"]).parquet(f"{folder}/days")
    return days.groupBy("day").agg(F.sum("count").alias("count"), F.sum("late").alias("late"))


def read_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """The final totals published so far: ``day`` and ``count``, each day once."""
    return spark.read.schema(SCHEMAS["closed"]).parquet(f"{folder}/closed").select("day", "count")
