"""Batch jobs over an extract: the pair reports, ingest with rejects, report files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.categories import check_names
from tallyframe.operators.counts import count_by
from tallyframe.plans.report import report_lines, report_title, write_report
from tallyframe.plans.store import CountStore
from tallyframe.sources.extract import SCANNED_STATUSES, Header, validated_rows, verbatim_rows

PLACE = "Location Description"
OFFENCE = "Primary Type"
REJECTED_STATUSES = ("blank", "id_clash", "odd_quotes", "short", "long")


def pair_report(rows: DataFrame, header: Header, names: Sequence[str] = (PLACE, OFFENCE)) -> DataFrame:
    """``(position, line)`` from 1, ``'place, type: count'``, most frequent first.

    Counts rows (either reading of the extract) by header names; ties by the
    values in sorted-name order; no title line.
    """
    key = check_names(header.names, names)
    counts = count_by(rows, [Header.column(n) for n in key])
    return report_lines(counts, key, title=None, start=1, column_of=Header.column)


def verbatim_split(
    lines: DataFrame, header: Header, names: Sequence[str] = (PLACE, OFFENCE)
) -> tuple[DataFrame, DataFrame]:
    """Verbatim rows split into ``(counted, quarantined)``.

    A kept line lacking one of the named columns (too few fields, blank lines
    included) is quarantined with ``file_name``, ``line_no`` and its raw line,
    where the counting service would have failed the whole request. Both
    parts come from one slim frame (a flag, the named columns, and the raw
    line only for quarantined lines); persist it when both parts are used,
    so the extract is parsed once.
    """
    slim = verbatim_slim(lines, header, names)
    return slim.where(~F.col("_missing")).drop("_missing", "line"), slim.where("_missing").select(
        "file_name", "line_no", "line"
    )


def verbatim_slim(lines: DataFrame, header: Header, names: Sequence[str] = (PLACE, OFFENCE)) -> DataFrame:
    """The named verbatim columns of each kept line, a ``_missing`` flag, and the raw line where missing."""
    key = check_names(header.names, names)
    cols = [Header.column(n) for n in key]
    bound = verbatim_rows(lines, header, keep_line=True)
    missing = F.lit(False)
    for c in cols:
        missing = missing | F.col(f"`{c}`").isNull()
    return bound.select(
        "file_name",
        "line_no",
        F.when(missing, F.col("line")).alias("line"),
        *[F.col(f"`{c}`") for c in dict.fromkeys(cols)],
        missing.alias("_missing"),
    )


def write_text_lines(report: DataFrame, path: str) -> None:
    """Write numbered ``(position, line)`` rows as text, in position order.

    ``report`` comes from ``report_lines``, whose partitions already hold
    consecutive position ranges in order, so sorting within each partition
    gives part files that read in order, without another shuffle.
    """
    report.sortWithinPartitions("position").select("line").write.mode("overwrite").text(path)



def ingest(lines: DataFrame, header: Header, report_path: str, rejects_path: str) -> tuple[DataFrame, DataFrame]:
    """Load an extract into a report table with provenance and a rejects table.

    The report table holds the standard reading with ``file_name`` and
    ``line_no``; blank, id-clashing, odd-quoted, short and long lines also go
    to the rejects table with their status and raw line. Both tables come
    from one split of each line (kept while both are written). Both writes
    replace earlier contents of their folders. Returns both tables read back.
    """
    parsed = validated_rows(lines, header).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.where(F.col("status").isin(*SCANNED_STATUSES)).drop("line", "status").write.mode("overwrite").parquet(
            report_path
        )
        parsed.where(F.col("status").isin(*REJECTED_STATUSES)).select("file_name", "line_no", "status", "line").write.mode(
            "overwrite"
        ).parquet(rejects_path)
    finally:
        parsed.unpersist()
    spark = lines.sparkSession
    return spark.read.parquet(report_path), spark.read.parquet(rejects_path)


def report_files(store: CountStore, requests: Sequence[Sequence[str]], folder: str) -> list[tuple[str, int]]:
    """Write one text report per request under ``folder``: ``(title, lines_written)``.

    Each report folder holds the title, then one ``label: count`` line per
    group in reply order, in part files read in name order.
    """
    out = []
    for i, names in enumerate(requests):
        key = store.validate(names)
        title = report_title(key)
        n = write_report(store.counts(key), key, f"{folder}/report-{i:04d}", title=title, column_of=store.column_of)
        out.append((title, n))
    return out


class MissingFieldError(ValueError):
    """A verbatim count met lines that lack a requested column."""


def verbatim_reply(lines: DataFrame, header: Header, names: Sequence[str]) -> DataFrame:
    """The reply to a count request on verbatim fields: a title, then one line per group.

    Raises ``MissingFieldError`` when a line lacks one of the columns, and
    ``ValueError`` for names that the header doesn't have.
    """
    key = check_names(header.names, names)
    counted, lacking = verbatim_split(lines, header, key)
    if not lacking.isEmpty():
        raise MissingFieldError(f"lines lack a value for one of {', '.join(key)}")
    counts = count_by(counted, [Header.column(n) for n in key])
    return report_lines(counts, key, title=report_title(key), start=1, column_of=Header.column)
