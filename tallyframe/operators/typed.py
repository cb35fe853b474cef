"""The report table with real types, and the values that do not fit them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.clock import clock_time
from tallyframe.operators.places import whole_number

TIMES = ("date", "updated_on")
FLAGS = ("arrest", "domestic")
WHOLE = ("ward", "community_area", "x_coordinate", "y_coordinate", "year")
DECIMAL = ("latitude", "longitude")
UPPER = ("primary_type",)
BEAT_DIGITS = 4


def typed(name: str) -> Column:
    """The value of a trimmed text column in its type; NULL if it is empty or not of its form."""
    text = F.nullif(F.col(name), F.lit(""))
    if name in TIMES:
        return clock_time(text)
    if name in FLAGS:
        return F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)
    if name in WHOLE:
        return whole_number(text)
    if name in DECIMAL:
        number = text.try_cast("double")
        return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z") & (F.abs(number) < float("inf")), number)
    if name in UPPER:
        return F.upper(text)
    if name == "beat":  # read as a four-digit code when its leading zeros are missing
        return F.when(text.rlike(f"^[0-9]{{1,{BEAT_DIGITS - 1}}}\\z"), F.lpad(text, BEAT_DIGITS, "0")).otherwise(text)
    return text


def typed_reports(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reports with typed columns, and ``(id, column, value)`` for each value that does not fit.

    ``reports`` has trimmed text columns beside ``id``. Times become
    ``timestamp_ntz``, flags booleans, coordinates and numbers longs or
    doubles; offence categories are put in upper case. Empty values are NULL
    and no problem; a row stays whatever its values are.
    """
    checked = [c for c in (*TIMES, *FLAGS, *WHOLE, *DECIMAL) if c in reports.columns]
    rows = reports.select(*[F.col(c) if c == "id" else typed(c).alias(c) for c in reports.columns])
    unfit = F.array(*[F.when((F.col(c) != "") & typed(c).isNull(), F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))) for c in checked])
    problems = reports.select("id", F.explode(F.filter(unfit, lambda p: p.isNotNull())).alias("_p")).select("id", "_p.column", "_p.value")
    return rows, problems
