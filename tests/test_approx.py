"""Approximate counts against exact ones: error bounds and guaranteed members."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyframe.operators.approx import approx_distinct, heavy_hitters
from tallyframe.operators.counts import count_by, text_columns


def test_heavy_hitters_bounds(spark, sf001):
    df = spark.read.parquet(f"{sf001}/crime_reports.parquet")
    n = df.count()
    exact = {r["block"]: r["count"] for r in count_by(df, ["block"]).collect()}
    got = {r["block"]: r["est_count"] for r in heavy_hitters(df.repartition(7), "block").collect()}
    for value, c in exact.items():
        if c >= 0.01 * n:
            assert value in got
    for value, est in got.items():
        assert exact[value] >= 0.005 * n
        assert abs(est - exact[value]) <= 0.001 * n


def test_heavy_hitters_count_null_and_skew(spark):
    # Made-up column: one value holds a third of the rows, NULL another sixth.
    rows = [("hot",)] * 3000 + [(None,)] * 1500 + [(f"v{i}",) for i in range(4500)]
    df = spark.createDataFrame(rows, "k string").repartition(9)
    got = {r["k"]: r["est_count"] for r in heavy_hitters(df, "k").collect()}
    assert set(got) == {"hot", None}
    assert abs(got["hot"] - 3000) <= 9 and abs(got[None] - 1500) <= 9


def test_approx_distinct_within_five_percent(spark, sf001):
    df = spark.read.parquet(f"{sf001}/crime_reports.parquet")
    cols = text_columns(df, exclude=("id",))
    exact = df.agg(*[F.countDistinct(c).alias(c) for c in cols]).first().asDict()
    for r in approx_distinct(df, cols).collect():
        e = exact[r["category"]]
        assert abs(r["approx_distinct"] - e) <= 0.05 * e


def test_approx_distinct_all_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x string")
    assert approx_distinct(df, ["x"]).first()["approx_distinct"] == 0.0
