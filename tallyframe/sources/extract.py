"""Reading CSV extracts that arrive as a table of physical lines.

An extract is a set of files sharing one layout; the table holds one row per
physical line: ``file_name``, ``line_no`` (1-based) and ``line`` (without its
line break). Two readings are offered:

* **standard** (``csv_scan``): ordinary CSV decoding. Quotes are removed,
  doubled quotes unescaped, values trimmed, missing fields are ``''``.
* **verbatim** (``split_fields`` → ``drop_header_rows`` → ``bind_columns``): the
  counting service's own reading. A comma separates fields exactly when an even
  number of quotes follows it; quotes stay in the values and missing fields
  are absent (NULL).

Files are bound by position to the header of the first file, so every file
must share its layout; ``header_consistency`` checks that. All parsing is
column expressions over the line, so each line is parsed where it is read
and the work spreads over as many tasks as the table has splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.categories import UnknownCategoryError
from tallyframe.session import spread
from tallyframe.functions.text import (
    decode_field,
    first_field_is,
    first_value_is,
    quote_count,
    split_standard,
    split_verbatim,
    trim_chars,
)

LINE_COLUMNS = ("file_name", "line_no", "line")


class ColumnNameClash(ValueError):
    """Different header names would become the same column."""


@dataclass(frozen=True)
class Header:
    """The header line of an extract: its names in file order."""

    line: str
    """The header line, trimmed of U+0000..U+0020 at both ends."""
    names: tuple[str, ...]
    """Names by the verbatim split, each trimmed; case and inner spaces kept."""
    standard_names: tuple[str, ...]
    """Names by ordinary CSV decoding (equal to ``names`` unless quoted)."""

    @property
    def first(self) -> str:
        return self.names[0]

    @staticmethod
    def column(name: str) -> str:
        """Column name of a header name: spaces become underscores."""
        return name.replace(" ", "_")

    def field(self, name: str) -> str:
        """Column of a header name in ``csv_scan(..., by_position=True)``; the later of equal names wins."""
        names = self.standard_names
        if name not in names:
            raise UnknownCategoryError([name], names)
        return f"f{len(names) - 1 - names[::-1].index(name)}"

    def positions(self, standard: bool = False) -> list[tuple[str, int]]:
        """``(column, position)`` per distinct name; the later of equal names wins.

        Different names that become one column, such as ``A B`` and ``A_B`` or
        ``Kind`` and ``kind``, raise ``ColumnNameClash``.
        """
        last = {n: i for i, n in enumerate(self.standard_names if standard else self.names)}
        named: dict[str, str] = {}
        for n in last:
            other = named.setdefault(self.column(n).lower(), n)
            if other != n:
                raise ColumnNameClash(f"header names {other!r} and {n!r} become one column; read the extract by position")
        return [(self.column(n), i) for n, i in last.items()]

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.positions(standard=True)]


def discover_header(lines: DataFrame) -> Header:
    """Header of an extract: line 1 of the file with the smallest name.

    Only that one line reaches the driver. The filter on ``line_no`` is pushed
    to the scan, and taking the smallest file name is a per-task top-1.
    """
    row = (
        lines.where(F.col("line_no") == 1)
        .select("file_name", "line")
        .orderBy("file_name")
        .limit(1)
        .select(
            trim_chars("line").alias("line"),
            F.transform(split_verbatim("line"), trim_chars).alias("names"),
            F.transform(split_standard("line"), decode_field).alias("standard_names"),
        )
        .collect()
    )
    if not row:
        raise ValueError("the extract has no header line: it is empty")
    r = row[0]
    return Header(line=r["line"], names=tuple(r["names"]), standard_names=tuple(r["standard_names"]))


def header_from_line(spark, line: str) -> Header:
    """Header from a known header line, without reading any data."""
    df = spark.createDataFrame([("", 1, line)], "file_name string, line_no long, line string")
    return discover_header(df)


def list_categories(header: Header, spark) -> DataFrame:
    """``(position, category)`` for each header name, in file order."""
    return spark.createDataFrame(
        [(i, n) for i, n in enumerate(header.names)], "position int, category string"
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Verbatim fields of every line, header and blank lines included."""
    fields = split_verbatim("line")
    return lines.select("file_name", "line_no", fields.alias("fields")).withColumn(
        "n_fields", F.size("fields")
    )


def drop_header_rows(lines: DataFrame, header: Header, keep_line: bool = False) -> DataFrame:
    """Trimmed verbatim fields of every line whose first field is not the first header name.

    This drops each file's header, headers repeated inside files and data lines
    whose first field happens to equal it; blank, short and long lines stay.
    With ``keep_line`` the raw ``line`` is kept too.
    """
    kept = lines.where(~first_field_is("line", header.first))
    return kept.select(
        "file_name",
        "line_no",
        *(["line"] if keep_line else []),
        F.transform(split_verbatim("line"), trim_chars).alias("fields"),
    )


def bind_columns(kept: DataFrame, header: Header) -> DataFrame:
    """Name verbatim fields by header position; a missing field is NULL."""
    cols = [F.get("fields", i).alias(c) for c, i in header.positions()]
    extra = ["line"] if "line" in kept.columns else []
    return kept.select("file_name", "line_no", *extra, *cols)


def verbatim_rows(lines: DataFrame, header: Header, keep_line: bool = False) -> DataFrame:
    """``bind_columns`` of ``drop_header_rows``: the verbatim reading of an extract.

    Equal to composing the two, but each bound field is trimmed on its own
    (plain expressions inside generated code) instead of trimming the whole
    field array with a higher-order function first.
    """
    kept = lines.where(~first_field_is("line", header.first))
    raw = kept.select("file_name", "line_no", "line", split_verbatim("line").alias("_v"))
    cols = [trim_chars(F.get("_v", i)).alias(c) for c, i in header.positions()]
    return raw.select("file_name", "line_no", *(["line"] if keep_line else []), *cols)


def csv_scan(
    lines: DataFrame, header: Header | None = None, provenance: bool = False, by_position: bool = False
) -> DataFrame:
    """Standard reading of an extract: one row of trimmed text per data line.

    Lines empty after trimming are skipped, and every record whose first value
    equals the first header name is dropped (headers, repeated headers and
    clashing data lines). Surplus fields are dropped, missing ones are ``''``.
    With ``provenance`` the rows keep ``file_name`` and ``line_no``. With
    ``by_position`` the columns are ``f0``, ``f1``, ... (see ``Header.field``),
    for headers whose names don't make distinct column names.
    """
    h = header or discover_header(lines)
    keep = ["file_name", "line_no"] if provenance else []
    kept = lines.where((trim_chars("line") != F.lit("")) & ~first_value_is("line", h.standard_names[0]))
    split = kept.select(*keep, split_standard("line").alias("_f"))
    if by_position:
        return split.select(*keep, *[_value(F.col("_f"), i).alias(f"f{i}") for i in range(len(h.standard_names))])
    return split.select(*keep, *[col.alias(name) for name, col in _named_values(F.col("_f"), h)])


LINE_STATUSES = ("blank", "header", "id_clash", "odd_quotes", "short", "long", "ok")


def _status(header: Header, fields: Column) -> Column:
    n = len(header.standard_names)
    t = trim_chars("line")
    return (
        F.when(t == F.lit(""), "blank")
        .when(t == F.lit(header.line), "header")
        .when(first_value_is("line", header.standard_names[0]), "id_clash")
        .when((quote_count("line") % 2) == 1, "odd_quotes")
        .when(F.size(fields) < n, "short")
        .when(F.size(fields) > n, "long")
        .otherwise("ok")
    )


def line_validation(lines: DataFrame, header: Header, keep_line: bool = False) -> DataFrame:
    """Classify every raw line: ``(file_name, line_no, status, n_fields)``.

    The status is the first that holds of: blank, header, id_clash (first
    value is the first header name), odd_quotes, short, long (field count of
    the standard reading against the header's), else ok.
    """
    f = F.col("_f")
    t = trim_chars("line")
    return lines.select("file_name", "line_no", "line", split_standard("line").alias("_f")).select(
        "file_name",
        "line_no",
        _status(header, f).alias("status"),
        F.when(t == F.lit(""), F.lit(0)).otherwise(F.size(f)).cast("int").alias("n_fields"),
        *(["line"] if keep_line else []),
    )


# Statuses of the lines the standard reading keeps (all others are skipped or dropped).
SCANNED_STATUSES = ("odd_quotes", "short", "long", "ok")


def validated_rows(lines: DataFrame, header: Header) -> DataFrame:
    """Every line with its ``status``, raw ``line`` and standard values, from one split.

    The rows whose status is in ``SCANNED_STATUSES`` are exactly the rows of
    ``csv_scan`` (with provenance); the others are blank, header and
    id-clashing lines, whose value columns are left NULL.
    """
    split = lines.select("file_name", "line_no", "line", split_standard("line").alias("_f"))
    status = _status(header, F.col("_f"))
    scanned = status.isin(*SCANNED_STATUSES)
    return split.select(
        "file_name",
        "line_no",
        "line",
        status.alias("status"),
        *[F.when(scanned, col).alias(name) for name, col in _named_values(F.col("_f"), header)],
    )


def _value(fields: Column, position: int) -> Column:
    return F.coalesce(decode_field(F.get(fields, position)), F.lit(""))


def _named_values(fields: Column, header: Header) -> list[tuple[str, Column]]:
    return [(c, _value(fields, i)) for c, i in header.positions(standard=True)]


def read_mode_disagreements(lines: DataFrame, header: Header) -> DataFrame:
    """Per line and column, where the standard and verbatim readings differ.

    Both readings are computed from the same row, so no join is needed. Only
    lines kept by both readings count; a column a verbatim line lacks has a
    NULL ``verbatim_value``.
    """
    sf = F.col("_s")
    vf = F.col("_v")
    kept = lines.where(
        (trim_chars("line") != F.lit(""))
        & ~first_value_is("line", header.standard_names[0])
        & ~first_field_is("line", header.first)
    ).select(
        "file_name",
        "line_no",
        split_standard("line").alias("_s"),
        F.transform(split_verbatim("line"), trim_chars).alias("_v"),
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("category"),
                F.coalesce(decode_field(F.get(sf, i)), F.lit("")).alias("standard_value"),
                F.get(vf, i).alias("verbatim_value"),
            )
            for c, i in header.positions()
        ]
    )
    diffs = F.filter(pairs, lambda x: ~x["standard_value"].eqNullSafe(x["verbatim_value"]))
    return kept.select("file_name", "line_no", F.inline(diffs))


def header_consistency(lines: DataFrame) -> DataFrame:
    """Per file: its trimmed header, whether it equals the first file's, repeats and line count.

    The header lines (``line_no = 1``, pushed to the scan) are joined with all
    other lines on file and trimmed text; what matches repeats the header.
    """
    ref = discover_header(lines).line
    t = trim_chars("line").alias("header")
    heads = lines.where(F.col("line_no") == 1).select("file_name", t)
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    repeats = lines.where(F.col("line_no") != 1).select("file_name", t).join(heads, ["file_name", "header"], "left_semi")
    inner = repeats.groupBy("file_name").agg(F.count(F.lit(1)).alias("inner_headers"))
    return (
        heads.join(per_file, "file_name", "left")
        .join(inner, "file_name", "left")
        .select(
            "file_name",
            "header",
            (F.col("header") == F.lit(ref)).alias("matches"),
            F.coalesce(F.col("inner_headers"), F.lit(0)).cast("long").alias("inner_headers"),
            F.col("lines").cast("long").alias("lines"),
        )
    )


def read_extract_table(spark, path: str) -> DataFrame:
    """The line table of an extract, as stored in Parquet, dealt out for parsing if the session asks for it (see ``tallyframe.session.spread``)."""
    return spread(spark.read.parquet(path).select(*LINE_COLUMNS), "file_name", "line_no")


def open_extract(spark, path: str) -> tuple[DataFrame, Header]:
    """``(lines, header)`` of a stored line table.

    The header is read from the table as stored (one pushed-down filter and a
    top-1), before the lines are spread for parsing.
    """
    raw = spark.read.parquet(path).select(*LINE_COLUMNS)
    return spread(raw, "file_name", "line_no"), discover_header(raw)
