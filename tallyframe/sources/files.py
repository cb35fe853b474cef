"""CSV files on disk as an extract: the same readings as for a line table.

``spark.read.text`` gives one row per physical line with its file; the header
is the first line of the file whose name sorts first (one line reaches the
driver). Line numbers are not known for text files read in splits, so
``line_no`` is NULL; the header rows are still dropped by their first value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import spread
from tallyframe.sources.extract import Header, csv_scan, header_from_line, verbatim_rows


def read_lines(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, Header]:
    """``(lines, header)`` for the CSV files at ``path`` (a file, folder or glob)."""
    raw = spark.read.text(path)
    files = sorted(raw.inputFiles())
    if not files:
        raise ValueError(f"no CSV files at {path!r}")
    first = spark.read.text(files[0]).limit(1).collect()
    if not first:
        raise ValueError(f"the first file {files[0]!r} is empty")
    header = header_from_line(spark, first[0]["value"])
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
    return spread(lines), header


def read_csv(spark: SparkSession, path: str | list[str], mode: str = "standard") -> DataFrame:
    """CSV files as a table of text columns named by the header.

    ``standard`` decodes quotes and fills missing fields with ''; ``verbatim``
    keeps quotes and leaves missing fields NULL, as the counting service does.
    """
    lines, header = read_lines(spark, path)
    if mode == "standard":
        return csv_scan(lines, header)
    if mode == "verbatim":
        return verbatim_rows(lines, header).drop("file_name", "line_no")
    raise ValueError(f"mode must be 'standard' or 'verbatim', not {mode!r}")


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of CSV files arriving under ``path``, each file whole.

    Columns as for a line table (``line_no`` NULL); pass the header of the
    extract, e.g. from ``read_lines`` on the first file, to the readings.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
