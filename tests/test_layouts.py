"""Files with headers of their own, and reports published as files."""

from __future__ import annotations

import pytest
from conftest import lines_frame

from tallyframe.plans.publish import publish_extracts, published_rows
from tallyframe.sources.extract import ColumnNameClash
from tallyframe.sources.layouts import layout_changes, rows_by_name

# Made-up extract files in three layouts, with a repeated header, a blank line, a short line and quotes.
FILES = {
    "a.csv": ["ID,Primary Type,Ward", '1,"THEFT, ""BIG""",4', "", "ID,Primary Type,Ward", "2,ARSON"],
    "b.csv": ["Ward,Primary Type,ID", "5, THEFT ,3", "5, THEFT ,3"],
    "c.csv": ["ID,Ward,Source\r", "ID,6,import\r"],
}


def test_fields_follow_the_names_of_their_own_header(spark):
    rows = rows_by_name(lines_frame(spark, FILES))
    assert rows.columns == ["file_name", "ID", "Primary_Type", "Ward", "Source"]
    assert sorted(map(tuple, rows.collect())) == [
        ("a.csv", "1", 'THEFT, "BIG"', "4", None),
        ("a.csv", "2", "ARSON", "", None),
        ("b.csv", "3", "THEFT", "5", None),
        ("b.csv", "3", "THEFT", "5", None),
        ("c.csv", "ID", None, "6", "import"),
    ]


def test_layout_changes_against_the_first_file(spark):
    got = {r["file_name"]: (r["lacks"], r["adds"], r["moves"]) for r in layout_changes(lines_frame(spark, FILES)).collect()}
    assert got == {
        "a.csv": ([], [], []),
        "b.csv": ([], [], ["Ward", "ID"]),
        "c.csv": (["Primary Type"], ["Source"], []),
    }


def test_files_that_cannot_be_bound_raise(spark):
    lines = lines_frame(spark, {"a.csv": ["ID,A B", "1,x"], "b.csv": ["ID,A_B", "2,y"]})
    with pytest.raises(ColumnNameClash):
        rows_by_name(lines)
    headless = lines_frame(spark, {"a.csv": ["ID,A", "1,x"], "b.csv": ["ID,A", "2,y"]}).where("file_name = 'a.csv' or line_no > 1")
    with pytest.raises(Exception, match="no header line in b.csv"):
        rows_by_name(headless).collect()


def test_published_files_read_back(spark, tmp_path):
    rows = [
        (1, 'SAY "HI", TWICE', "2015"),
        (2, "two\r\nlines", "2015"),
        (3, " padded\t", "2014"),
        (4, None, None),
        (5, "back\\slash", ""),
        (6, '"', "2014"),
        (7, "#,", "2014"),
    ]
    reports = spark.createDataFrame(rows, "id long, note string, year string")
    publish_extracts(reports, ["ID", "Some Note", "Year"], str(tmp_path / "out"))
    got = published_rows(spark, str(tmp_path / "out"), ["ID", "Some Note", "Year"])
    assert got.columns == ["ID", "Some_Note", "Year"]
    expected = [(str(i), (n or "").replace("\r", " ").replace("\n", " ").strip(), y or "") for i, n, y in rows]
    assert sorted(map(tuple, got.collect())) == expected
    for file in (tmp_path / "out").rglob("*.csv"):
        head, *body = file.read_text().splitlines()
        assert head == "ID,Some Note,Year" and len({line.rsplit(",", 1)[1] for line in body}) == 1


def test_nothing_to_publish_gives_no_rows(spark, tmp_path):
    reports = spark.createDataFrame([], "id long, year string")
    publish_extracts(reports, ["ID", "Year"], str(tmp_path / "none"))
    assert published_rows(spark, str(tmp_path / "none"), ["ID", "Year"]).collect() == []
