"""Checking requested category names and projecting them as grouping keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UnknownCategoryError(ValueError):
    """A requested category is not a column of the input (names match exactly)."""

    def __init__(self, missing: Sequence[str], available: Sequence[str]):
        self.missing = list(missing)
        super().__init__(
            f"unknown category {', '.join(repr(m) for m in self.missing)}; "
            f"available: {', '.join(repr(a) for a in available)}"
        )


def quoted(name: str) -> Column:
    """Column reference that takes the name literally (dots, spaces, backticks)."""
    return F.col("`" + name.replace("`", "``") + "`")


def check_names(available: Iterable[str], names: Sequence[str]) -> list[str]:
    """Validate names exactly (case and spaces matter) and return them sorted.

    Runs on the driver against the schema only, so an unknown name fails
    before any data is read. Repeats are kept.
    """
    names = list(names)
    if not names:
        raise ValueError("no category names given")
    avail = list(available)
    known = set(avail)
    missing = [n for n in names if n not in known]
    if missing:
        raise UnknownCategoryError(missing, avail)
    return sorted(names)


def select_categories(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The distinct requested columns in code-point order, values unchanged."""
    keys = sorted(set(check_names(df.columns, names)))
    return df.select(*[quoted(k).alias(k) for k in keys])
