"""Running totals looked up at given times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(events: DataFrame, lookups: DataFrame, keys: Sequence[str], inclusive: bool = False) -> DataFrame:
    """``lookups`` with ``before``, what the events of the same keys sum to before the time ``at``, and ``total``, their whole sum.

    ``events`` has the ``keys``, ``at`` and ``n``; ``lookups`` has the keys,
    ``at`` and any other columns. With ``inclusive``, events at the same time
    count as before. Events and lookups of a key are sorted together once, so
    the work does not depend on how many events a lookup covers. Keep groups
    bounded: sum up events of equal times first, and make a span of time part
    of the keys.
    """
    others = [c for c in lookups.columns if c not in (*keys, "at")]
    carried = F.struct(*[F.col(c) for c in others]).alias("_row") if others else F.struct(F.lit(0).alias("_")).alias("_row")
    asked = lookups.select(*keys, "at", F.lit(0).cast("long").alias("n"), carried, F.lit(1 if inclusive else -1).alias("_turn"))
    told = events.select(*keys, "at", F.col("n").cast("long").alias("n"), F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), F.lit(0).alias("_turn"))
    group = Window.partitionBy(*keys)
    in_order = group.orderBy("at", "_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = told.unionByName(asked).select("*", F.sum("n").over(in_order).alias("before"), F.sum("n").over(group).alias("total"))
    return both.where("_turn <> 0").select(*keys, "at", *[F.col("_row")[c].alias(c) for c in others], "before", "total")
