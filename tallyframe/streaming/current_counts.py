"""Counts of current reports kept right while report versions arrive in any order.

The latest version received of every report id is kept in a table beside the
stream's progress. Each micro-batch is compared with it in one aggregate per
id: a later version takes the report out of its old group and puts it into
the new one, and the result table takes in these changes. A batch writes only
the versions it brought; every ``WHOLE_EVERY`` batches the table is written
anew, so that reading it never takes more than that many parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators.categories import quoted
from tallyframe.operators.versions import time_order

#: Every so many micro-batches all latest versions are written, not only the new ones.
WHOLE_EVERY = 50


def keep_latest(versions: DataFrame, folder: str, epoch: int) -> DataFrame:
    """Take a batch of ``id``, ``version`` and ``group`` into the table of latest versions under ``folder``.

    Returns the rows written for the batch: ``before`` and ``group`` are the
    group a report was in and the one it is in now, ``moved`` says whether the
    batch brought a later version, and ``known`` whether the id was there. An
    older version than the latest received changes nothing, nor does a
    repeated row. Only earlier batches are read, so a batch may run again.
    """
    spark = versions.sparkSession
    rows = versions.withColumn("new", F.lit(True))
    if epoch:
        since = (epoch - 1) // WHOLE_EVERY * WHOLE_EVERY
        earlier = spark.read.parquet(*[f"{folder}/epoch={e}" for e in range(since, epoch)])
        rows = rows.unionByName(earlier.select("id", "version", "group", F.lit(False).alias("new")))
    old, new = F.when(~F.col("new"), F.col("version")), F.when(F.col("new"), F.col("version"))
    latest = rows.groupBy("id").agg(
        F.max(old).alias("_old"), F.max_by("group", old).alias("before"), F.max(new).alias("_new"), F.max_by("group", new).alias("_group")
    )
    moved = F.col("_new").isNotNull() & (F.col("_old").isNull() | (F.col("_new") > F.col("_old")))
    latest = latest.select(
        "id",
        F.when(moved, F.col("_new")).otherwise(F.col("_old")).alias("version"),
        F.when(moved, F.col("_group")).otherwise(F.col("before")).alias("group"),
        "before",
        F.col("_old").isNotNull().alias("known"),
        moved.alias("moved"),
    )
    path = f"{folder}/epoch={epoch}"
    (latest if epoch % WHOLE_EVERY == 0 else latest.where("moved")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def start_current_counts(
    reports: DataFrame, keys: Sequence[str], result_path: str, checkpoint_location: str, available_now: bool = True, processing_time: str = "10 seconds"
) -> StreamingQuery:
    """Start the stream; each micro-batch adds a new state of the counts under ``result_path``.

    A batch that is run again after a failure starts from the counts before
    it, so nothing is counted twice. Read the newest state with
    ``read_current_counts``; older ones may be removed while it is kept. The
    latest versions lie under ``checkpoint_location``, in ``latest``.
    """
    names = [f"k{i}" for i in range(len(keys))]
    group = F.struct(*[quoted(k).cast("string").alias(n) for k, n in zip(keys, names)])
    versions = reports.select(F.col("id"), time_order(F.col("updated_on")).alias("version"), group.alias("group"))

    def publish(batch: DataFrame, epoch: int) -> None:
        latest = keep_latest(batch, f"{checkpoint_location}/latest", epoch).where("moved")
        # A report leaves the group it was in and enters the one it is in now.
        steps = F.array(F.struct("group", F.lit(1).alias("change")), F.struct(F.col("before").alias("group"), F.when(F.col("known"), -1).alias("change")))
        changes = latest.select(F.inline(steps)).where("change is not null").select(*[F.col("group")[n].alias(k) for n, k in zip(names, keys)], F.col("change").cast("long"))
        if epoch:
            before = batch.sparkSession.read.parquet(f"{result_path}/epoch={epoch - 1}")
            changes = changes.unionByName(before.withColumnRenamed("count", "change"))
        counts = changes.groupBy(*[quoted(k) for k in keys]).agg(F.sum("change").alias("count")).where(F.col("count") > 0)
        counts.write.mode("overwrite").parquet(f"{result_path}/epoch={epoch}")

    writer = versions.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def read_current_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest counts: the keys and ``count``. Once reports have arrived, no state is without rows."""
    states = spark.read.parquet(result_path)
    newest = states.agg(F.max("epoch")).first()[0]
    return states.where(F.col("epoch").eqNullSafe(F.lit(newest))).drop("epoch")
