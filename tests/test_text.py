"""Field splitting, decoding and trimming on small made-up extract lines."""

from __future__ import annotations

import pytest
from conftest import lines_frame

from tallyframe.sources.extract import (
    LINE_STATUSES,
    bind_columns,
    csv_scan,
    discover_header,
    drop_header_rows,
    line_validation,
    read_mode_disagreements,
    split_fields,
)

# A small made-up extract with padded names and values, quoted commas, a
# space before a quote, both spellings of empty, doubled quotes, a repeated
# header, a data row whose first field is ID, a long row and case differences.
EDGE = [
    "ID, Kind ,Place",
    "1,THEFT,STREET",
    "2, THEFT ,STREET",
    '3,THEFT,"SCHOOL, PUBLIC"',
    '4,THEFT, "SCHOOL, PUBLIC"',
    "5,BATTERY,",
    '6,BATTERY,""',
    '7,"say ""hi""",STREET',
    "ID, Kind ,Place",
    "ID,THEFT,STREET",
    "8,theft,STREET,extra",
    '9,"THEFT",STREET',
]


def counts(df, col):
    return sorted(((r[col], r["count"]) for r in df.groupBy(col).count().collect()), key=lambda x: (-x[1], x[0]))


@pytest.fixture(scope="module")
def edge(spark):
    lines = lines_frame(spark, {"edge.csv": EDGE})
    return lines, discover_header(lines)


def test_header_names_trimmed(edge):
    _, header = edge
    assert header.names == ("ID", "Kind", "Place")
    assert header.first == "ID"


def test_standard_reading(edge):
    lines, header = edge
    rows = csv_scan(lines, header)
    assert rows.columns == ["ID", "Kind", "Place"]
    assert rows.count() == 9
    assert counts(rows, "Kind") == [("THEFT", 5), ("BATTERY", 2), ('say "hi"', 1), ("theft", 1)]
    assert counts(rows, "Place") == [("STREET", 5), ("", 2), ("SCHOOL, PUBLIC", 2)]


def test_verbatim_reading(edge):
    lines, header = edge
    rows = bind_columns(drop_header_rows(lines, header), header)
    assert rows.count() == 9
    assert counts(rows, "Kind") == [("THEFT", 4), ("BATTERY", 2), ('"THEFT"', 1), ('"say ""hi"""', 1), ("theft", 1)]
    assert counts(rows, "Place") == [("STREET", 5), ('"SCHOOL, PUBLIC"', 2), ("", 1), ('""', 1)]


def test_split_keeps_everything(spark):
    lines = lines_frame(spark, {"f.csv": ["a, b ,,", "", 'x,"y,z"\r', "solo"]})
    got = {r["line_no"]: (r["fields"], r["n_fields"]) for r in split_fields(lines).collect()}
    assert got[1] == (["a", " b ", "", ""], 4)
    assert got[2] == ([""], 1)
    assert got[3] == (["x", '"y,z"\r'], 2)
    assert got[4] == (["solo"], 1)


def test_odd_quotes_follow_the_lookahead_rule(spark):
    # Verbatim: a comma separates only when an even number of quotes follows it.
    lines = lines_frame(spark, {"f.csv": ["ID,A,B", '1,"open,Z']})
    fields = split_fields(lines).where("line_no = 2").first()["fields"]
    assert fields == ['1,"open', "Z"]
    # Standard: the unclosed quote takes the rest of the line.
    header = discover_header(lines)
    row = csv_scan(lines, header).first()
    assert (row["ID"], row["A"], row["B"]) == ("1", "open,Z", "")


def test_short_blank_and_long_lines(spark):
    lines = lines_frame(spark, {"f.csv": ["ID,A,B", "1,x", "", "   ", "2,y,z,w"]})
    header = discover_header(lines)
    std = {r["ID"]: (r["A"], r["B"]) for r in csv_scan(lines, header).collect()}
    assert std == {"1": ("x", ""), "2": ("y", "z")}
    verb = {r["line_no"]: (r["ID"], r["A"], r["B"]) for r in bind_columns(drop_header_rows(lines, header), header).collect()}
    assert verb[2] == ("1", "x", None)
    assert verb[3] == ("", None, None)
    assert verb[5] == ("2", "y", "z")
    status = {r["line_no"]: (r["status"], r["n_fields"]) for r in line_validation(lines, header).collect()}
    assert status == {1: ("header", 3), 2: ("short", 2), 3: ("blank", 0), 4: ("blank", 0), 5: ("long", 4)}
    assert {s for s, _ in status.values()} <= set(LINE_STATUSES)


def test_duplicate_header_name_later_wins(spark):
    lines = lines_frame(spark, {"f.csv": ["ID,A,A", "1,x,y"]})
    header = discover_header(lines)
    assert csv_scan(lines, header).first()["A"] == "y"
    assert bind_columns(drop_header_rows(lines, header), header).first()["A"] == "y"


def test_header_from_smallest_file_and_carriage_returns(spark):
    lines = lines_frame(spark, {"b.csv": ["ID,A\r", "2,y\r"], "a.csv": ["ID,A", "1,x"]})
    header = discover_header(lines)
    assert header.names == ("ID", "A")
    assert sorted((r["ID"], r["A"]) for r in csv_scan(lines, header).collect()) == [("1", "x"), ("2", "y")]


def test_long_field_is_split_whole(spark):
    # One field of 120,000 characters holding many commas inside quotes.
    big = '"' + "x," * 60000 + '"'
    lines = lines_frame(spark, {"f.csv": ["ID,A,B", f"1,{big},z"]})
    header = discover_header(lines)
    row = csv_scan(lines, header).first()
    assert len(row["A"]) == 120000 and row["B"] == "z"


def test_disagreements_only_where_readings_differ(spark):
    lines = lines_frame(spark, {"f.csv": ["ID,A,B", "1,x,y", '2,"q",y', "3,x"]})
    header = discover_header(lines)
    got = sorted(tuple(r) for r in read_mode_disagreements(lines, header).collect())
    assert got == [("f.csv", 3, "A", "q", '"q"'), ("f.csv", 4, "B", "", None)]


def test_csv_files_both_modes(spark, tmp_path):
    from tallyframe.sources.files import read_csv

    (tmp_path / "edge.csv").write_text("\n".join(EDGE) + "\n", encoding="utf-8")
    std = read_csv(spark, str(tmp_path))
    assert std.columns == ["ID", "Kind", "Place"] and std.count() == 9
    assert counts(std, "Kind") == [("THEFT", 5), ("BATTERY", 2), ('say "hi"', 1), ("theft", 1)]
    verb = read_csv(spark, str(tmp_path), mode="verbatim")
    assert counts(verb, "Place") == [("STREET", 5), ('"SCHOOL, PUBLIC"', 2), ("", 1), ('""', 1)]


def test_empty_csv_file_fails(spark, tmp_path):
    from tallyframe.sources.files import read_csv

    (tmp_path / "empty.csv").write_text("", encoding="utf-8")
    with pytest.raises(ValueError):
        read_csv(spark, str(tmp_path / "empty.csv"))


def test_header_only_gives_no_rows(spark):
    lines = lines_frame(spark, {"f.csv": ["ID,A,B"]})
    assert csv_scan(lines, discover_header(lines)).count() == 0


def test_verbatim_rows_equal_bind_of_drop(edge):
    from tallyframe.sources.extract import verbatim_rows

    lines, header = edge
    a = verbatim_rows(lines, header)
    b = bind_columns(drop_header_rows(lines, header), header)
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_header_consistency_flags_other_layouts(spark):
    from tallyframe.sources.extract import header_consistency

    lines = lines_frame(
        spark,
        {
            "a.csv": ["ID,A,B", "1,x,y", " ID,A,B\r", "ID,A,B"],
            "b.csv": ["ID,B,A", "2,y,x", "ID,A,B", "ID,B,A"],
            "c.csv": ["ID,A,B "],
        },
    )
    got = {r["file_name"]: tuple(r)[1:] for r in header_consistency(lines).collect()}
    assert got == {
        "a.csv": ("ID,A,B", True, 2, 4),
        "b.csv": ("ID,B,A", False, 1, 4),
        "c.csv": ("ID,A,B", True, 0, 1),
    }
