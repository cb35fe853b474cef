"""Where and when reports cluster: near repeats of an offence, and hot spots on a grid.

Points are whole map units. Neighbours are found through the cells of a grid,
never by comparing all points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe.functions.clock import DAY, clock_seconds


def whole_number(text: Column) -> Column:
    """Digits, perhaps after a minus sign, as a number; other text and numbers beyond 64 bits are NULL."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("long"))


def around(cell: Column) -> Column:
    """A cell's number and those beside it."""
    return F.explode(F.array(cell - 1, cell, cell + 1))


def earlier_events(x: np.ndarray, y: np.ndarray, at: np.ndarray, asked: np.ndarray, span: int, distance: int, pairs: int = 2_000_000) -> np.ndarray:
    """For each ``asked`` event, how many events lie within ``distance`` and happened before it, at most ``span`` earlier.

    Events lie sorted by span, strip of width ``distance``, place and time. The
    places near an event are then six ranges of places, and what happened at one
    of them in time is a range of events. At most about ``pairs`` places are
    looked at together.
    """
    x, y = x - x.min(), y - y.min()
    turn, time = np.divmod(at, span)
    width, height = x.max() // distance + 3, y.max() + 2 * distance + 1
    strip = (turn - turn.min()) * width + x // distance + 1
    order = np.lexsort((time, x, y, strip))
    x, y, time, strip = x[order], y[order], time[order], strip[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(strip) != 0) | (np.diff(y) != 0) | (np.diff(x) != 0)]))
    end = np.append(first[1:], len(x))
    moment = np.repeat(np.arange(len(first)), end - first) * span + time
    place = strip[first] * height + y[first] + distance
    events = np.flatnonzero(asked[order])
    found = np.zeros(len(x), "int64")
    for back in (0, 1):
        for side in (-1, 0, 1):
            lowest = (strip[events] - back * width + side) * height + y[events]
            begin = np.searchsorted(place, lowest)
            sizes = np.searchsorted(place, lowest + 2 * distance, "right") - begin
            upto = np.cumsum(sizes)
            for part in np.split(np.arange(len(events)), np.flatnonzero(np.diff(upto // pairs)) + 1):
                n = sizes[part]
                i = np.repeat(events[part], n)
                p = np.arange(n.sum()) + np.repeat(begin[part] - np.cumsum(n) + n, n)
                near = (x[first[p]] - x[i]) ** 2 + (y[first[p]] - y[i]) ** 2 <= distance**2
                i, p = i[near], p[near]
                now = np.searchsorted(moment, p * span + time[i])
                found += np.bincount(i, end[p] - now if back else now - first[p], len(x)).astype("int64")
    result = np.empty_like(found)
    result[order] = found
    return result[asked]


def near_repeats(
    reports: DataFrame, days: int = 14, distance: int = 1000, key: str = "id", category: str = "primary_type", time: str = "date", x: str = "x_coordinate", y: str = "y_coordinate"
) -> DataFrame:
    """``key`` and ``earlier_nearby``: earlier reports of the same category within ``days`` and ``distance``, for every report.

    Both limits are included; reports at the same second do not count. The
    result is NULL for reports without whole numbers as coordinates or without
    a readable time, and these count for no other report.

    Reports are dealt out by category, square of ten distances and period of
    six times ``days``, and reports near an edge also go to the neighbour. So
    each report moves once or a few times, however many others are near it.
    """
    span, side = days * DAY, 10 * distance
    rows = reports.select(
        F.col(key).alias("id"),
        F.col(category).alias("kind"),
        whole_number(F.col(x)).alias("x"),
        whole_number(F.col(y)).alias("y"),
        clock_seconds(F.col(time)).alias("at"),
    )
    known = F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("at").isNotNull()

    def reached(c: str, before: int, after: int, size: int) -> Column:
        value = F.col(c).cast("double")
        return F.explode(F.sequence(F.floor((value - before) / size), F.floor((value + after) / size)))

    dealt = rows.where(known).select("*", reached("x", distance, distance, side).alias("sx"))
    dealt = dealt.select("*", reached("y", distance, distance, side).alias("sy")).select("*", reached("at", 0, span, 6 * span).alias("period"))
    home = [F.col(to) == F.floor(F.col(c).cast("double") / size) for to, c, size in (("sx", "x", side), ("sy", "y", side), ("period", "at", 6 * span))]

    def count(square: pa.Table) -> pa.Table:
        asked = square["asked"].to_numpy()
        n = earlier_events(*[square[c].to_numpy() for c in ("x", "y", "at")], asked, span, distance)
        return pa.table({"id": square["id"].filter(square["asked"]), "n": n})

    squares = dealt.withColumn("asked", home[0] & home[1] & home[2]).groupBy("kind", "sx", "sy", "period")
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("n", LongType())])
    found = squares.applyInArrow(count, schema).unionByName(rows.where(~known).select("id", F.lit(None).cast("long").alias("n")))
    return found.select(F.col("id").alias(key), F.col("n").alias("earlier_nearby"))


def hot_spots(reports: DataFrame, cell: int = 1000, category: str = "primary_type", x: str = "x_coordinate", y: str = "y_coordinate") -> DataFrame:
    """Per category and grid cell with reports of it: ``reports``, ``nearby`` (with the eight cells around) and ``score``.

    The score compares ``nearby`` with what the category's mean per cell of the
    study area would give, in standard deviations; the study area is all cells
    with a report of any category. It is NULL where the reports of a category
    do not vary between cells, or all cells of the area are near. Reports
    without whole numbers as coordinates are left out. Only counts per cell are
    joined and summed, however many reports there are.
    """
    points = reports.select(F.col(category).alias("kind"), F.floor(whole_number(F.col(x)) / cell).alias("cx"), F.floor(whole_number(F.col(y)) / cell).alias("cy"))
    counts = points.where("cx is not null and cy is not null").groupBy("kind", "cx", "cy").agg(F.count(F.lit(1)).alias("c"))
    area = counts.select("cx", "cy").distinct()
    cells = area.agg(F.count(F.lit(1)).alias("n"))
    spread = area.select(around(F.col("cx")).alias("_x"), "cy").select("_x", around(F.col("cy")).alias("_y")).groupBy("_x", "_y").agg(F.count(F.lit(1)).alias("w"))
    sums = counts.groupBy(F.col("kind").alias("_k")).agg(F.sum("c").alias("s1"), F.sum(F.col("c").cast("decimal(38,0)") * F.col("c")).alias("s2"))
    # A cell's count is added to the cells around it; those without reports of the category fall out.
    moved = counts.select("kind", around(F.col("cx")).alias("x"), "cx", "cy", "c").select("kind", "x", around(F.col("cy")).alias("y"), "cx", "cy", "c")
    own = F.when((F.col("x") == F.col("cx")) & (F.col("y") == F.col("cy")), F.col("c"))
    near = moved.groupBy("kind", "x", "y").agg(F.sum(own).alias("reports"), F.sum("c").alias("nearby")).where("reports is not null")
    n, w = F.col("n").cast("double"), F.col("w").cast("double")
    deviation = F.sqrt(F.greatest(F.lit(0.0), (F.col("n") * F.col("s2") - F.col("s1").cast("decimal(19,0)") * F.col("s1")).cast("double"))) / n
    divisor = deviation * F.sqrt((n * w - w * w) / (n - 1))
    score = F.when((F.col("n") > 1) & (divisor != 0), (F.col("nearby") - F.col("s1") / n * w) / divisor)
    return (
        near.join(spread, (F.col("x") == F.col("_x")) & (F.col("y") == F.col("_y")))
        .join(sums, F.col("kind").eqNullSafe(F.col("_k")))
        .join(F.broadcast(cells))
        .select(F.col("kind").alias(category), F.col("x").alias("cell_x"), F.col("y").alias("cell_y"), "reports", "nearby", score.alias("score"))
    )
