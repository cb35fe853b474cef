"""Publishing reports as CSV extract files that the counting jobs can load again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.categories import quoted
from tallyframe.sources.extract import csv_scan, header_from_line


def publish_extracts(reports: DataFrame, names: Sequence[str], folder: str, split_by: str = "year") -> None:
    """Write ``reports`` under the new ``folder`` as CSV files, each for one value of ``split_by``.

    ``names`` are the header names of the columns, in order; every file starts
    with them. Fields holding a comma or a quote are wrapped in quotes, NULL
    becomes an empty field and line breaks inside values become spaces. A
    value of ``split_by`` with many rows is spread over several files; rows
    without a value share theirs.
    """
    fields = [F.translate(quoted(c).cast("string"), "\r\n", "  ").alias(n) for c, n in zip(reports.columns, names, strict=True)]
    (
        reports.select(*fields, quoted(split_by).alias("_split"))
        .hint("rebalance", "_split")
        .write.partitionBy("_split")
        .options(header=True, quote='"', escape='"', nullValue="", emptyValue="")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(folder)
    )


def published_rows(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """The rows of all published files by the standard reading; columns are the ``names`` with underscores."""
    lines = spark.read.text(folder).select(F.col("value").alias("line"))
    return csv_scan(lines, header_from_line(spark, ",".join(names)))
