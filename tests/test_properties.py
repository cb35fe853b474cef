"""Properties: the splitting rules against their definitions, version laws, trimming."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.text import first_standard, first_verbatim, split_standard, split_verbatim
from tallyframe.operators import versions
from tallyframe.operators.cleaning import trim_fields
from tallyframe.operators.versions import latest_versions, upsert_latest, year_of

lines = st.lists(st.text(alphabet='ab ,"\t', max_size=30), min_size=1, max_size=25)


def verbatim_by_definition(line: str) -> list[str]:
    """Split at commas with an even number of quotes after them."""
    cuts = [i for i, ch in enumerate(line) if ch == "," and line[i:].count('"') % 2 == 0]
    return [line[a + 1 : b] for a, b in zip([-1, *cuts], [*cuts, len(line)])]


def standard_by_definition(line: str) -> list[str]:
    """Read character by character: a quote opens a field only before any text, a doubled quote is text."""
    out, cur, state, i = [], "", "start", 0
    while i < len(line):
        ch = line[i]
        if state == "quoted" and line[i : i + 2] == '""':
            cur += '"'
            i += 1
        elif state == "quoted" and ch == '"':
            state = "text"
        elif state != "quoted" and ch == ",":
            out.append(cur)
            cur, state, i = "", "start", i + 1
            continue
        elif state == "start" and ch > " ":
            state = "quoted" if ch == '"' else "text"
        cur += ch
        i += 1
    return [*out, cur]


@settings(max_examples=10, deadline=None)
@given(lines)
def test_splits_follow_their_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = df.select(
        "line",
        split_verbatim("line").alias("v"),
        split_standard("line").alias("s"),
        first_verbatim("line").alias("fv"),
        first_standard("line").alias("fs"),
    ).collect()
    for r in got:
        assert r["v"] == verbatim_by_definition(r["line"])
        assert r["s"] == standard_by_definition(r["line"])
        assert r["fv"] == r["v"][0] and r["fs"] == r["s"][0]


def test_upsert_order_does_not_matter(spark, sf001):
    df = spark.read.parquet(f"{sf001}/crime_reports.parquet")
    years = sorted({r[0] for r in df.select(year_of(F.col("updated_on"))).collect()})
    forward = backward = None
    for y in years:
        forward = upsert_latest(forward, df.where(year_of(F.col("updated_on")) == y))
    for y in reversed(years):
        backward = upsert_latest(backward, df.where(year_of(F.col("updated_on")) == y))
    latest = latest_versions(df)
    assert forward.exceptAll(latest).count() == 0 and latest.exceptAll(forward).count() == 0
    assert backward.exceptAll(latest).count() == 0
    assert latest.count() == df.select("id").distinct().count()


def test_trimming_twice_equals_once(spark, sf001):
    df = spark.read.parquet(f"{sf001}/crime_reports.parquet")
    once = trim_fields(df)
    twice = trim_fields(once)
    assert once.exceptAll(twice).count() == 0
    assert once.count() == df.count()
    assert once.where(F.col("location_description").isNull()).count() == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet='IDa ,"\t', max_size=12), min_size=1, max_size=40))
def test_first_value_checks_equal_the_general_path(spark, texts):
    from tallyframe.functions.text import decode_field, first_field_is, first_value_is, trim_chars

    df = spark.createDataFrame([(t,) for t in texts], "line string")
    for value in ("ID", "a", "I D"):
        rows = df.select(
            first_value_is("line", value).alias("fast_s"),
            (decode_field(first_standard("line")) == F.lit(value)).alias("slow_s"),
            first_field_is("line", value).alias("fast_v"),
            (trim_chars(first_verbatim("line")) == F.lit(value)).alias("slow_v"),
        ).collect()
        for r in rows:
            assert r["fast_s"] == r["slow_s"] and r["fast_v"] == r["slow_v"]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.lists(st.text(alphabet="ab c\t", max_size=5), min_size=3, max_size=3),
        min_size=1,
        max_size=20,
    )
)
def test_both_readings_agree_without_quotes(spark, rows):
    from conftest import lines_frame

    from tallyframe.sources.extract import csv_scan, discover_header, verbatim_rows

    # Made-up rectangular lines without quotes; each starts with r<i>, so none is blank or ID.
    body = [",".join(["r" + str(i)] + r[1:]) for i, r in enumerate(rows)]
    lines = lines_frame(spark, {"f.csv": ["ID,A,B"] + body})
    header = discover_header(lines)
    std = csv_scan(lines, header, provenance=True)
    verb = verbatim_rows(lines, header)
    assert std.count() == len(body)
    assert std.exceptAll(verb).count() == 0 and verb.exceptAll(std).count() == 0


def test_upserts_by_year_keep_every_state_and_write_only_what_changes(spark, tmp_path):
    """Made-up versions: revisions over several years, repeated rows, a missing id and an unreadable time."""
    times = {1: "01/05/2014 01:00:00 AM", 2: "01/05/2015 01:00:00 AM", 3: "07/05/2015 01:00:00 PM", 4: "01/05/2016 01:00:00 AM"}
    rows = [(i, times[v], f"{i} in {v}") for i in range(200) for v in times if v == 2 or (i + v) % 40 == 0]
    rows += [(None, times[1], "a"), (None, times[4], "b"), (7, "soon", "c"), (900, "soon", "d"), rows[0]]
    df = spark.createDataFrame(rows, "id long, updated_on string, place string")
    final = versions.upsert_by_year(df, f"{tmp_path}/t")
    for step, until in enumerate((0, 2014, 2015, 2016)):
        so_far = df.where(F.coalesce(year_of(F.col("updated_on")), F.lit(0)) <= until)
        table = versions.table_after(df, f"{tmp_path}/t", step)
        assert sorted(table.collect(), key=str) == sorted(latest_versions(so_far).collect(), key=str)
    assert sorted(final.collect(), key=str) == sorted(table.collect(), key=str) and final.columns == df.columns
    written = sum(spark.read.option("recursiveFileLookup", "true").parquet(str(p)).count() for p in (tmp_path / "t").iterdir() if p.name != "batches")
    assert written < 1.2 * len(rows)
