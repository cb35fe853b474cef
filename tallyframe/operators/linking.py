"""Groups of values that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import reliable_checkpoint


def linked_groups(links: DataFrame) -> DataFrame:
    """``value`` and ``head``, the smallest value of its group, for every value of ``links`` (``a``, ``b``).

    Each round a value takes the smallest head among its neighbours, and then
    that head's own head, so chains shorten quickly. Rounds end when no head
    changes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = reliable_checkpoint(both.where("a is not null and b is not null"))
    heads = reliable_checkpoint(both.groupBy(F.col("a").alias("value")).agg(F.least(F.first("a"), F.min("b")).alias("head")))
    while True:
        offered = both.join(heads, F.col("b") == F.col("value")).groupBy(F.col("a").alias("_a")).agg(F.min("head").alias("_offer"))
        nearer = heads.join(offered, F.col("value") == F.col("_a")).select("value", F.col("head").alias("before"), F.least("head", "_offer").alias("head"))
        above = heads.select(F.col("value").alias("_v"), F.col("head").alias("_top"))
        moved = nearer.join(above, F.col("head") == F.col("_v")).select("value", "before", F.least("head", "_top").alias("head"))
        moved = reliable_checkpoint(moved)
        heads = moved.drop("before")
        if moved.where("head <> before").isEmpty():
            return heads
