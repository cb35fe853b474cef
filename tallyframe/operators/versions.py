"""Current versions of revised reports.

A report id is published again when it is revised; ``updated_on`` tells the
versions apart. The latest version per id is one ``max_by`` aggregate over a
struct of the row, which is partially aggregated in every task, so an id
published very many times never concentrates in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.categories import quoted

#: Month, day, year, hour, minutes with seconds, and half of the day.
REPORT_TIME = r"^\s*(\d\d)/(\d\d)/(\d{4}) (\d\d)(:\d\d:\d\d) ([AP]M)\s*$"


def time_order(text: Column) -> Column:
    """Text that sorts as the times ``MM/DD/YYYY hh:mm:ss AM`` do, in no time zone; other text sorts first."""
    month, day, year, hour, rest, half = (F.regexp_extract(text, REPORT_TIME, i) for i in range(1, 7))
    return F.coalesce(F.concat(year, month, day, half, F.when(hour == "12", "00").otherwise(hour), rest), F.lit(""))


def latest_versions(
    reports: DataFrame, key: str = "id", version: str = "updated_on", columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row whose ``version`` time is latest, columns unchanged.

    ``version`` holds text like ``08/25/2015 08:00:00 PM``. Rows sharing key and
    version are identical, so any of them may be returned.
    """
    cols = list(columns or reports.columns)
    ts = time_order(quoted(version))
    row = F.struct(*[quoted(c).alias(c) for c in cols if c != key])
    return (
        reports.groupBy(quoted(key).alias(key))
        .agg(F.max_by(row, ts).alias("_r"))
        .select(key, *[F.col("_r")[c].alias(c) for c in cols if c != key])
        .select(*cols)
    )


def upsert_latest(current: DataFrame | None, batch: DataFrame, key: str = "id", version: str = "updated_on") -> DataFrame:
    """Apply a batch to the current table: per key, the later version wins.

    New keys are inserted; an existing row is replaced only by a later
    version. As a union followed by ``latest_versions`` it needs one shuffle
    and no join, and its result does not depend on the order of batches.
    """
    merged = batch if current is None else current.unionByName(batch)
    return latest_versions(merged, key, version, columns=batch.columns)


def year_of(version: Column) -> Column:
    """Calendar year of a version time; NULL when it does not parse."""
    return F.substring(time_order(version), 1, 4).try_cast("int")


def upsert_by_year(reports: DataFrame, folder: str, key: str = "id", version: str = "updated_on") -> DataFrame:
    """Apply ``reports`` in batches by the year of ``version``, oldest first, and return the final table.

    One pass over ``reports`` writes the batches under the new ``folder``,
    one partition a year (rows without a readable time come first). Each
    upsert adds the latest rows of its batch to the table there and lists the
    keys whose earlier rows they replace, so it writes no row again that stays
    as it was. ``table_after`` reads the table as it stood after any batch.
    """
    dated = reports.withColumn("_year", year_of(quoted(version)))
    dated.write.partitionBy("_year").parquet(f"{folder}/batches")
    spark = reports.sparkSession
    batches = spark.read.schema(dated.schema).parquet(f"{folder}/batches")
    years = [r["_year"] for r in batches.select("_year").distinct().collect()]
    for step, year in enumerate(sorted(years, key=lambda y: -1 if y is None else y)):
        batch = batches.where(F.col("_year").eqNullSafe(F.lit(year))).drop("_year")
        latest_versions(batch, key, version).write.parquet(f"{folder}/rows/_step={step}")
        rows = spark.read.schema(f"`{key}` {batch.schema[key].dataType.simpleString()}, _step int").parquet(f"{folder}/rows")
        came, were = rows.where(F.col("_step") == step), rows.where(F.col("_step") < step)
        replaced = came.select(quoted(key).alias("_key")).join(were, F.col("_key").eqNullSafe(quoted(key))).select("_key").distinct()
        replaced.write.parquet(f"{folder}/replaced/_by={step}")
    return table_after(reports, folder, len(years) - 1, key) if years else reports.limit(0)


def table_after(reports: DataFrame, folder: str, step: int, key: str = "id") -> DataFrame:
    """The table that ``upsert_by_year`` keeps under ``folder`` for ``reports``, as it stood after batch ``step`` (from 0)."""
    spark = reports.sparkSession
    rows = spark.read.schema(reports.withColumn("_step", F.lit(0)).schema).parquet(f"{folder}/rows").where(F.col("_step") <= step)
    replaced = spark.read.parquet(f"{folder}/replaced").where(F.col("_by") <= step)
    gone = quoted(key).eqNullSafe(F.col("_key")) & (F.col("_step") < F.col("_by"))
    return rows.join(replaced, gone, "left_anti").drop("_step")


def revision_changes(reports: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Per column: how many report ids hold more than one value across their rows.

    ``(category, reports_changed)``; NULL counts as a value, so a field going
    from NULL to a value is a change. One aggregate per id: a column changed
    if its smallest and largest values differ or only some of its rows are
    NULL. Columns no revision changes give 0.
    """
    cols = list(columns)

    def changed(c: str) -> Column:
        some_null = (F.count(quoted(c)) > 0) & (F.count(quoted(c)) < F.count(F.lit(1)))
        return F.coalesce(F.min(quoted(c)) != F.max(quoted(c)), F.lit(False)) | some_null

    per_id = reports.groupBy(quoted(key).alias("_id")).agg(*[changed(c).alias(f"_c{i}") for i, c in enumerate(cols)])
    totals = per_id.agg(*[F.count_if(F.col(f"_c{i}")).alias(f"_c{i}") for i in range(len(cols))])
    return totals.select(
        F.stack(F.lit(len(cols)), *[x for i, c in enumerate(cols) for x in (F.lit(c), F.col(f"_c{i}"))]).alias("category", "reports_changed")
    )
