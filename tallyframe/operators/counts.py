"""Exact row counts by one or more categories, and the long tables built from them.

Every count is a ``groupBy(...).count()``: a partial hash aggregate in each
map task, one hash exchange on the keys and a final aggregate. A hot value
(say one block holding a tenth of all rows) collapses to one row per task
before the shuffle, so skew does not concentrate rows in one reducer.
Values compare exactly (binary, code-point order) and NULL is a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.categories import check_names, quoted


def count_by_positional(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per observed combination of ``columns`` (in the given order): ``_k0.., _n``."""
    agg = df.groupBy(*[quoted(k).alias(f"_k{i}") for i, k in enumerate(columns)])
    return agg.agg(F.count(F.lit(1)).alias("_n"))


def result_names(keys: Sequence[str]) -> list[str]:
    """What the key columns of a count result are called: as before, but ``count`` becomes ``count_value``.

    Spark does not tell cases apart, so ``Count`` becomes ``Count_value``. A
    name that is taken gets the ending again.
    """
    taken = {k.lower() for k in keys}
    names = []
    for key in keys:
        name = key
        while name.lower() == "count" or (name != key and name.lower() in taken):
            name += "_value"
        names.append(name)
    return names


def named_result(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A count result by position (``_k0.., _n``) with the columns of ``result_names`` and ``count``."""
    return counts.select(*[F.col(f"_k{i}").alias(k) for i, k in enumerate(result_names(keys))], F.col("_n").alias("count"))


def count_by(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows per observed combination of the named columns.

    Key columns come in code-point order of their names, each once, then
    ``count``; a key that is itself named so is called ``count_value``.
    Argument order does not matter. Unknown names or none raise before any
    data is read.
    """
    keys = sorted(set(check_names(df.columns, names)))
    return named_result(count_by_positional(df, keys), keys)


def positional(counts: DataFrame, n_keys: int) -> DataFrame:
    """A count result (keys, then count) with columns renamed by position: ``_k0.., _n``.

    Renaming by position works even when a key is itself named ``count``.
    """
    return counts.toDF(*[f"_k{i}" for i in range(n_keys)], "_n")


def positional_label(names: Sequence[str], column_of=None):
    """Label of a group: values in sorted-name order joined by ', ', NULL as ''.

    For a ``positional`` frame of ``key_columns(names, column_of)``, where
    ``column_of`` maps a category name to the column holding it.
    """
    col = column_of or (lambda n: n)
    keys = key_columns(names, column_of)
    return F.concat_ws(
        ", ", *[F.coalesce(F.col(f"_k{keys.index(col(n))}").cast("string"), F.lit("")) for n in sorted(names)]
    )


def key_columns(names: Sequence[str], column_of=None) -> list[str]:
    """Distinct key columns in the order of their sorted names."""
    col = column_of or (lambda n: n)
    out: list[str] = []
    for n in sorted(names):
        if col(n) not in out:
            out.append(col(n))
    return out


def labelled_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(category, count)``, one row per real group."""
    names = check_names(df.columns, names)
    counts = count_by_positional(df, key_columns(names))
    return counts.select(positional_label(names).alias("category"), F.col("_n").alias("count"))


def label_collisions(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Labels carried by two or more distinct groups: ``(category, groups, total)``."""
    return (
        labelled_counts(df, names)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("groups"), F.sum("count").alias("total"))
        .where(F.col("groups") >= 2)
    )


def value_counts_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-column counts for several columns at once: ``(category, value, count)``.

    One scan: each row is expanded into one ``(category, value)`` pair per
    column by ``stack`` and counted in a single aggregate.
    """
    cols = list(columns)
    check_names(df.columns, cols)
    pairs = F.stack(
        F.lit(len(cols)),
        *[x for c in cols for x in (F.lit(c), quoted(c).cast("string"))],
    ).alias("category", "value")
    return (
        df.select(pairs)
        .groupBy("category", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def pair_counts_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Two-column counts for every unordered pair of distinct names, in one scan.

    ``(category1, category2, value1, value2, count)`` where ``category1`` is the
    name first in code-point order.
    """
    cols = sorted(set(check_names(df.columns, columns)))
    pairs = list(combinations(cols, 2))
    if not pairs:
        raise ValueError("need at least two distinct columns")
    stacked = F.stack(
        F.lit(len(pairs)),
        *[
            x
            for a, b in pairs
            for x in (F.lit(a), F.lit(b), quoted(a).cast("string"), quoted(b).cast("string"))
        ],
    ).alias("category1", "category2", "value1", "value2")
    return (
        df.select(stacked)
        .groupBy("category1", "category2", "value1", "value2")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def category_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: distinct non-NULL values, NULL rows, '' rows, commonest value.

    Built on ``value_counts_long``; the second aggregate runs over the already
    counted values. The commonest value is the smallest struct
    ``(-count, value)``, so ties go to the smallest value in code-point order.
    """
    vc = value_counts_long(df, columns)
    v = F.col("value")
    best = F.min(F.when(v.isNotNull(), F.struct((-F.col("count")).alias("n"), v.alias("v"))))
    prof = vc.groupBy("category").agg(
        F.count(v).alias("distinct_values"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("count"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(v == F.lit(""), F.col("count"))), F.lit(0)).alias("empty_rows"),
        best.alias("_best"),
    )
    return prof.select(
        "category",
        F.col("distinct_values").cast("long"),
        F.col("null_rows").cast("long"),
        F.col("empty_rows").cast("long"),
        F.col("_best.v").alias("top_value"),
        (-F.col("_best.n")).cast("long").alias("top_count"),
    )


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the string columns, in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in skip]


def padded_code_counts(df: DataFrame, code: str, other: str, digits: int = 4) -> DataFrame:
    """Counts by ``code`` and ``other``, reading codes of fewer ``digits`` as if they had their leading zeros.

    Returns both columns, ``count``, ``written_forms`` (distinct stored codes
    in the group, NULL being one; above 1, missing zeros had split it) and
    ``short_rows`` (rows whose code lacked zeros). Other codes stay as stored.
    """
    stored = df.groupBy(quoted(code).alias("_s"), quoted(other).alias("_o")).agg(F.count(F.lit(1)).alias("_n"))
    short = F.coalesce(F.col("_s").rlike(f"^[0-9]{{1,{digits - 1}}}\\z"), F.lit(False))
    read = F.when(short, F.lpad("_s", digits, "0")).otherwise(F.col("_s"))
    return stored.groupBy(read.alias(code), F.col("_o").alias(other)).agg(
        F.sum("_n").alias("count"),
        F.count(F.lit(1)).alias("written_forms"),
        F.sum(F.when(short, F.col("_n")).otherwise(0)).cast("long").alias("short_rows"),
    )
