"""Approximate counts: distinct values per column and heavy hitters.

``approx_distinct`` is one aggregate of HyperLogLog sketches (Apache
DataSketches, ``hll_sketch_agg``), one per column, merged across tasks: a
single pass and no data shuffle; each task ships one compact sketch per column.

``heavy_hitters`` is one aggregate as well, with a frequent-items sketch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.categories import check_names, quoted


def approx_distinct(df: DataFrame, columns: Sequence[str], lg_k: int = 14) -> DataFrame:
    """``(category, approx_distinct)``: estimated distinct non-NULL values per column.

    ``lg_k`` is the log2 of the sketch's register count; 14 gives a relative
    standard error near 0.8%, well inside 5% of the exact number. Values
    compare exactly (bytes), and a column of only NULLs gives 0.
    """
    cols = list(columns)
    check_names(df.columns, cols)

    def has_empty(c: str):  # the sketch leaves out empty strings
        return F.coalesce(F.max((quoted(c).cast("string") == "").cast("int")), F.lit(0))

    one = df.agg(
        *[(F.hll_sketch_estimate(F.hll_sketch_agg(quoted(c), lg_k)) + has_empty(c)).alias(f"_d{i}") for i, c in enumerate(cols)]
    )
    return one.select(
        F.stack(
            F.lit(len(cols)),
            *[x for i, c in enumerate(cols) for x in (F.lit(c), F.col(f"_d{i}").cast("double"))],
        ).alias("category", "approx_distinct")
    )


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values whose count may reach ``support * N``, with estimated counts; NULL is a value.

    Every value with a true count of at least ``support * N`` is returned, and
    none whose true count is below ``(support - error) * N``. One aggregate
    with a frequent-items sketch of fixed size and a row count.
    """
    check_names(df.columns, [column])
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    top = F.expr(f"approx_top_k(_v, {math.ceil(2 / support)}, {math.ceil(10 / error)})")
    found = df.select(quoted(column).cast("string").alias("_v")).agg(top.alias("_top"), F.count(F.lit(1)).alias("_n"))
    item = found.select("_n", F.explode("_top").alias("_i"))
    return item.where(F.col("_i.count") >= F.col("_n") * F.lit(support)).select(
        F.col("_i.item").alias(column), F.col("_i.count").cast("long").alias("est_count")
    )
