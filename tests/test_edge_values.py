"""Values that are easy to get wrong: skipped hours, empty strings, columns named ``count``, unusual line ends."""

from __future__ import annotations

import pytest

from conftest import lines_frame
from tallyframe.functions.text import first_field_is, first_value_is
from tallyframe.operators.approx import approx_distinct
from tallyframe.operators.counts import label_collisions, labelled_counts
from tallyframe.operators.versions import latest_versions, revision_changes
from tallyframe.plans.batch import MissingFieldError, verbatim_reply
from tallyframe.sources.extract import csv_scan, discover_header


def test_latest_version_ignores_the_session_time_zone(spark):
    """02:30 does not exist on this day in Chicago; it still comes before 03:10, and 12 AM before 1 AM."""
    rows = [(1, "03/08/2015 02:30:00 AM", "old"), (1, "03/08/2015 03:10:00 AM", "new"), (2, "01/01/2015 12:30:00 AM", "old")]
    rows += [(2, "01/01/2015 01:00:00 AM", "new"), (3, "12/31/2014 11:00:00 PM", "old"), (3, "01/01/2015 12:00:00 AM", "new"), (4, None, "new")]
    df = spark.createDataFrame(rows, "id long, updated_on string, v string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert {r.id: r.v for r in latest_versions(df).collect()} == {1: "new", 2: "new", 3: "new", 4: "new"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_revision_changes_of_known_rows(spark):
    rows = [(1, "a", None, "x"), (1, "b", None, "x"), (2, "a", "q", "x"), (2, "a", None, "x"), (3, None, "q", "y")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    got = {r.category: r.reports_changed for r in revision_changes(df, ["a", "b", "c"]).collect()}
    assert got == {"a": 1, "b": 1, "c": 0}


def test_column_named_count(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), (None, 1)], "count string, other int")
    assert sorted((r["category"], r["count"]) for r in labelled_counts(df, ["count"]).collect()) == [("", 1), ("x", 2)]
    assert label_collisions(df, ["count", "other"]).count() == 0


def test_empty_string_is_a_distinct_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "x string")
    assert round(approx_distinct(df, ["x"]).first()["approx_distinct"]) == 3


def test_line_ends_inside_the_first_field(spark):
    df = spark.createDataFrame([("ID",), ("ID\u0085",), ("ID\u2028",), ("ID,x",)], "line string")
    got = df.select(first_value_is("line", "ID").alias("s"), first_field_is("line", "ID").alias("v")).collect()
    assert [(r.s, r.v) for r in got] == [(True, True), (False, False), (False, False), (True, True)]


def test_verbatim_request_fails_when_a_line_lacks_the_column(spark):
    whole = lines_frame(spark, {"f.csv": ["ID,Kind,Place", "1,a,x", "2,a,x", "3,b,y"]})
    reply = verbatim_reply(whole, discover_header(whole), ["Place", "Kind"])
    assert [r.line for r in reply.orderBy("position").collect()] == ["Kind x Place", "a, x: 2", "b, y: 1"]
    short = lines_frame(spark, {"f.csv": ["ID,Kind,Place", "1,a,x", "2,a"]})
    with pytest.raises(MissingFieldError):
        verbatim_reply(short, discover_header(short), ["Place"])


def test_quotes_inside_and_around_fields(spark):
    """Made-up lines: a stray quote, one never closed, doubled quotes at the end, text after a closing quote."""
    lines = ["ID,A,B,C", '1,ab"c,Z,w', '2,"b,Z,w', '3, "x ""y""" ,"",""""', '4,"a"b,c,"q""']
    df = lines_frame(spark, {"f.csv": lines})
    assert [tuple(r) for r in csv_scan(df).orderBy("ID").collect()] == [
        ("1", 'ab"c', "Z", "w"),
        ("2", "b,Z,w", "", ""),
        ("3", 'x "y"', "", '"'),
        ("4", '"a"b', "c", 'q"'),
    ]
