"""Laws of the counting operators, on the report export and small made-up rows."""

from __future__ import annotations

import pytest

from tallyframe.operators.categories import UnknownCategoryError, check_names, select_categories
from tallyframe.operators.counts import (
    category_profile,
    count_by,
    label_collisions,
    labelled_counts,
    pair_counts_long,
    value_counts_long,
)
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def reports(spark, sf001):
    df = spark.read.parquet(f"{sf001}/crime_reports.parquet").cache()
    yield df
    df.unpersist()


def test_counts_sum_to_rows(reports):
    total = reports.count()
    for names in (["primary_type"], ["primary_type", "location_description"], ["arrest", "domestic", "year"]):
        assert count_by(reports, names).agg(F.sum("count")).first()[0] == total


def test_argument_order_does_not_matter(reports):
    a = count_by(reports, ["primary_type", "location_description"])
    b = count_by(reports, ["location_description", "primary_type"])
    assert a.columns == b.columns == ["location_description", "primary_type", "count"]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_two_key_marginal_equals_one_key(reports):
    two = count_by(reports, ["primary_type", "location_description"]).groupBy("primary_type").agg(
        F.sum("count").alias("count")
    )
    one = count_by(reports, ["primary_type"])
    assert two.exceptAll(one).count() == 0 and one.exceptAll(two).count() == 0


def test_repartitioning_changes_nothing(reports):
    a = count_by(reports, ["block"])
    b = count_by(reports.repartition(13, "id"), ["block"])
    assert a.exceptAll(b).count() == 0


def test_unknown_or_wrong_case_names_fail_before_reading(reports):
    with pytest.raises(UnknownCategoryError):
        count_by(reports, ["Primary_Type"])
    with pytest.raises(ValueError):
        count_by(reports, [])
    with pytest.raises(UnknownCategoryError):
        check_names(["Year", "Arrest"], ["year"])


def test_null_and_empty_are_separate_groups_but_share_a_label(spark):
    df = spark.createDataFrame([(None, "T"), ("", "T"), ("", "T"), ("a, b", "c"), ("a", "b, c")], "p string, t string")
    counts = {(r["p"], r["t"]): r["count"] for r in count_by(df, ["t", "p"]).collect()}
    assert counts == {(None, "T"): 1, ("", "T"): 2, ("a, b", "c"): 1, ("a", "b, c"): 1}
    labels = sorted(tuple(r) for r in labelled_counts(df, ["p", "t"]).collect())
    assert labels == [(", T", 1), (", T", 2), ("a, b, c", 1), ("a, b, c", 1)]
    coll = sorted(tuple(r) for r in label_collisions(df, ["p", "t"]).collect())
    assert coll == [(", T", 2, 3), ("a, b, c", 2, 2)]


def test_name_given_twice_labels_twice(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",)], "a string")
    assert sorted(tuple(r) for r in labelled_counts(df, ["a", "a"]).collect()) == [("x, x", 2), ("y, y", 1)]


def test_awkward_column_names(spark):
    df = spark.createDataFrame([("1", "v", "w")], "`a.b` string, count string, Year string")
    got = count_by(df, ["count", "a.b", "Year"])
    assert got.columns == ["Year", "a.b", "count_value", "count"]
    assert select_categories(df, ["Year", "a.b"]).columns == ["Year", "a.b"]


def test_long_tables_match_single_counts(reports):
    cols = ["primary_type", "ward", "beat"]
    long = value_counts_long(reports, cols)
    for c in cols:
        one = count_by(reports, [c]).select(F.lit(c).alias("category"), F.col(c).alias("value"), "count")
        mine = long.where(F.col("category") == c)
        assert one.exceptAll(mine).count() == 0 and mine.exceptAll(one).count() == 0
    pairs = pair_counts_long(reports, ["year", "arrest", "district"])
    assert pairs.select("category1", "category2").distinct().count() == 3
    assert pairs.groupBy("category1", "category2").agg(F.sum("count").alias("n")).where(
        F.col("n") != reports.count()
    ).count() == 0


def test_profile_ties_and_all_null(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("", None), ("", None)], "x string, y string")
    got = {r["category"]: tuple(r)[1:] for r in category_profile(df, ["x", "y"]).collect()}
    assert got["x"] == (3, 0, 2, "", 2)
    assert got["y"] == (0, 4, 0, None, None)
