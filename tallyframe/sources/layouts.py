"""Extract files whose headers differ: fields are bound by the names in each file's own header.

The line table is the same as for ``csv_scan``. A file's header is its line 1,
read by ordinary CSV decoding. Only the distinct column names, which the
result's schema needs anyway, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import decode_field, split_standard, trim_chars
from tallyframe.sources.extract import ColumnNameClash, Header


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_name``, ``header`` (trimmed line) and ``names`` of each file."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", trim_chars("line").alias("header"), F.transform(split_standard("line"), decode_field).alias("names")
    )


def layout_changes(lines: DataFrame) -> DataFrame:
    """Per file, how its header differs from that of the file whose name sorts first.

    ``lacks`` and ``adds`` list column names, ``moves`` those of the shared
    names that stand in another order.
    """
    heads = file_headers(lines)
    first = heads.agg(F.min_by("names", "file_name").alias("_first"))
    here = F.filter("names", lambda n: F.array_contains("_first", n))
    there = F.filter("_first", lambda n: F.array_contains("names", n))
    # One row joined to the headers: the first file's names.
    return heads.join(F.broadcast(first)).select(
        "file_name",
        F.array_except("_first", "names").alias("lacks"),
        F.array_except("names", "_first").alias("adds"),
        F.filter(here, lambda n, i: ~n.eqNullSafe(F.get(there, i))).alias("moves"),
    )


def rows_by_name(lines: DataFrame) -> DataFrame:
    """All files as one table: ``file_name`` and a text column for every name that any header has.

    A column that a file lacks is NULL, an empty or missing field is ``''``.
    Columns come in the order of the first file, then of the files that add
    them. Blank lines and lines that repeat their file's header are skipped;
    lines of a file without a line 1 can't be bound and raise an error.
    If a header names a column twice, the first one counts.
    """
    heads = file_headers(lines)
    seen = heads.select("file_name", F.posexplode("names").alias("at", "name")).groupBy("name").agg(F.min(F.struct("file_name", "at")).alias("seen"))
    names = [r["name"] for r in seen.orderBy("seen").collect()]
    columns = [Header.column(n) for n in names]
    if len({c.lower() for c in columns}) < len(columns):
        raise ColumnNameClash(f"header names that become one column: {names}")
    places = F.array(*[F.nullif(F.array_position("names", F.lit(n)), F.lit(0)).cast("int") - 1 for n in names])
    bound = heads.select(F.col("file_name").alias("_file"), "header", places.alias("_places"))
    text = trim_chars("line")
    rows = (
        lines.where(text != "")
        .join(bound, F.col("file_name") == F.col("_file"), "left")
        .where(F.when(F.col("header").isNull(), F.raise_error(F.concat(F.lit("no header line in "), "file_name"))).otherwise(text != F.col("header")))
    )
    # The outer transform has one element, the line's fields, so that they are split once.
    ordered = F.transform(
        F.array(split_standard("line")),
        lambda fields: F.transform("_places", lambda place: F.when(place.isNotNull(), F.coalesce(F.get(fields, place), F.lit("")))),
    )[0]
    return rows.select("file_name", ordered.alias("_f")).select("file_name", *[decode_field(F.get("_f", i)).alias(c) for i, c in enumerate(columns)])
