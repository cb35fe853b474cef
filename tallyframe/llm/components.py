"""Connected components of a link table of any size: union-find as rounds of joins.

Each round hangs the neighbours of every node under the smallest of them,
first the larger neighbours, then the smaller ones and the node itself. The
links become stars whose centre is the component's smallest id, in a number
of rounds that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tables import stored


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = stored(both.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.first("a")).alias("least")), "least-neighbours")
    to_least = both.join(least, F.col("a") == F.col("_a"))
    if larger:
        hung = to_least.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = to_least.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("_a").alias("a"), F.col("least").alias("b"))
        )
    return stored(hung.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every id that a link names.

    ``links`` has the columns ``a`` and ``b``; direction, repeats, links of an
    id to itself and links with a NULL end don't matter. The smallest id of a
    component is not listed itself.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = state
        links = _hang(_hang(links, larger=True), larger=False)
