"""Cleaning text fields of a report table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import trim_chars
from tallyframe.operators.categories import quoted


def trim_fields(df: DataFrame) -> DataFrame:
    """Trim U+0000..U+0020 from both ends of every string column; NULL becomes ''.

    Other columns are unchanged. U+00A0, inner spaces and case are kept, and
    trimming twice equals trimming once.
    """
    cols = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if f.dataType.simpleString() == "string":
            c = trim_chars(F.coalesce(c, F.lit("")))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def folded(col_name: str):
    """A text column trimmed of U+0000..U+0020 and upper-cased; NULL stays NULL."""
    return F.upper(trim_chars(quoted(col_name)))
