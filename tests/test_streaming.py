"""Streaming jobs: results after a stop and restart equal the batch results."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter

from conftest import lines_frame
from pyspark.sql import functions as F

from tallyframe.operators.counts import count_by
from tallyframe.sources.extract import csv_scan, discover_header
from tallyframe.streaming.pair_counts import start_pair_counts

# Made-up extract files: padded, quoted, blank, repeated-header, carriage-return and long lines.
FILES = {
    "a.csv": ["ID,Primary Type,Location Description", "1,THEFT,STREET", '2,THEFT,"SCHOOL, PUBLIC"', ""],
    "b.csv": ["ID,Primary Type,Location Description", "3, THEFT ,STREET", "ID,x,y", "4,BATTERY,"],
    "c.csv": ["ID,Primary Type,Location Description\r", "5,BATTERY,\r", "6,THEFT,STREET,extra\r"],
}
REQ_SCHEMA = (
    "request_id long, server_run long, ts timestamp_ntz, method string, path string, cats array<string>, save string"
)


def test_pair_counts_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-pairs-")
    lines = lines_frame(spark, FILES)
    header = discover_header(lines)
    schema = "line_no long, line string, file_name string"
    for names in (["a.csv"], ["b.csv", "c.csv"]):
        part = lines.where(F.col("file_name").isin(names))
        part.repartition("file_name").write.mode("append").partitionBy("file_name").parquet(f"{root}/in")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        start_pair_counts(stream, header, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{root}/out")
    expected = count_by(csv_scan(lines, header), ["Location_Description", "Primary_Type"])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.agg(F.sum("count")).first()[0] == 6


def test_pair_counts_from_arriving_csv_files(spark, tmp_path):
    from tallyframe.sources.files import read_csv, read_lines, read_lines_stream

    landing = tmp_path / "landing"
    landing.mkdir()
    for name, body in FILES.items():
        (landing / name).write_text("\n".join(body) + "\n", encoding="utf-8")
    _, header = read_lines(spark, str(landing))
    stream = read_lines_stream(spark, str(landing), max_files_per_trigger=1)
    start_pair_counts(stream, header, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    expected = count_by(read_csv(spark, str(landing)), ["Location_Description", "Primary_Type"])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_current_counts_follow_revisions_in_any_order(spark):
    from tallyframe.streaming.current_counts import read_current_counts, start_current_counts

    root = tempfile.mkdtemp(prefix="stream-current-")
    schema = "id long, updated_on string, place string, kind string"
    batches = [
        [(1, "03/02/2015 01:00:00 PM", "STREET", "THEFT"), (2, "03/01/2015 01:00:00 AM", None, "THEFT"), (3, "03/01/2015 01:00:00 AM", "PARK", "ARSON")],
        # An older version, a repeated row, and a revision that empties its group.
        [(1, "03/02/2015 11:00:00 AM", "ALLEY", "THEFT"), (2, "03/01/2015 01:00:00 AM", None, "THEFT"), (3, "01/01/2016 01:00:00 AM", "STREET", "THEFT")],
        # Two versions at once, and one that stays in its group.
        [(4, "03/02/2015 01:00:00 AM", "A", "B"), (4, "03/03/2015 01:00:00 AM", None, "THEFT"), (1, "03/05/2015 01:00:00 PM", "STREET", "THEFT")],
    ]
    expected = [
        {("STREET", "THEFT", 1), (None, "THEFT", 1), ("PARK", "ARSON", 1)},
        {("STREET", "THEFT", 2), (None, "THEFT", 1)},
        {("STREET", "THEFT", 2), (None, "THEFT", 2)},
    ]
    for rows, now in zip(batches, expected):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(schema).parquet(f"{root}/in")
        start_current_counts(stream, ["place", "kind"], f"{root}/out", f"{root}/ckpt").awaitTermination()
        assert {tuple(r) for r in read_current_counts(spark, f"{root}/out").collect()} == now


def test_current_counts_of_many_reports_in_many_batches(spark, monkeypatch):
    """Every batch revises a third of the reports; the table of latest versions is written anew every other batch."""
    from tallyframe.streaming import current_counts

    monkeypatch.setattr(current_counts, "WHOLE_EVERY", 2)
    root = tempfile.mkdtemp(prefix="stream-many-")
    for day in range(1, 6):
        ids = spark.range(60_000).where(f"id % 3 = {day} % 3 or {day} = 1")
        rows = ids.selectExpr("id", f"'01/0{day}/2015 01:00:00 AM' AS updated_on", f"concat('P', (id + {day}) % 7) AS place")
        rows.write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(rows.schema).parquet(f"{root}/in")
        query = current_counts.start_current_counts(stream, ["place"], f"{root}/out", f"{root}/ckpt")
        query.awaitTermination()
        assert query.lastProgress["batchDuration"] < 10_000
    last = {1: 4, 2: 5, 0: 3}  # the last day that revised an id, by its remainder
    expected = Counter(f"P{(i + last[i % 3]) % 7}" for i in range(60_000))
    assert {r["place"]: r["count"] for r in current_counts.read_current_counts(spark, f"{root}/out").collect()} == expected
