"""Batch jobs that write: ordered text reports, ingest with rejects, quarantine."""

from __future__ import annotations

import glob
import os
import tempfile

from conftest import lines_frame

from tallyframe.plans.batch import ingest, pair_report, verbatim_split, write_text_lines
from tallyframe.sources.extract import csv_scan, discover_header, read_extract_table

# Made-up extract lines with one of each defect the ingest sets aside.
LINES = {
    "x_0.csv": [
        "ID,Primary Type,Location Description",
        "1,THEFT,STREET",
        "2,THEFT,STREET",
        "3,BATTERY,STREET",
        "",
        "ID,THEFT,ALLEY",
        '4,THEFT,"ALLEY',
        "5,THEFT",
        "6,ASSAULT,ALLEY,extra",
        "ID,Primary Type,Location Description",
    ]
}


def read_text_folder(path: str) -> list[str]:
    out: list[str] = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_written_report_reads_in_order(spark, sf001):
    lines = read_extract_table(spark, f"{sf001}/extract_lines.parquet")
    header = discover_header(lines)
    report = pair_report(csv_scan(lines, header), header)
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "out")
    write_text_lines(report, path)
    expected = [r["line"] for r in report.orderBy("position").collect()]
    assert read_text_folder(path) == expected
    assert [r["position"] for r in report.orderBy("position").collect()] == list(range(1, len(expected) + 1))


def test_ingest_sets_defects_aside(spark):
    lines = lines_frame(spark, LINES)
    header = discover_header(lines)
    folder = tempfile.mkdtemp(prefix="ingest-")
    report, rejects = ingest(lines, header, f"{folder}/r", f"{folder}/x")
    assert sorted(r["line_no"] for r in report.collect()) == [2, 3, 4, 7, 8, 9]
    assert sorted((r["line_no"], r["status"]) for r in rejects.collect()) == [
        (5, "blank"), (6, "id_clash"), (7, "odd_quotes"), (8, "short"), (9, "long")
    ]
    again, _ = ingest(lines.where("line_no < 5"), header, f"{folder}/r", f"{folder}/x")
    assert again.count() == 3


def test_verbatim_quarantine(spark):
    lines = lines_frame(spark, LINES)
    header = discover_header(lines)
    counted, quarantined = verbatim_split(lines, header)
    assert sorted(r["line_no"] for r in quarantined.collect()) == [5, 7, 8]
    assert sorted(r["line_no"] for r in counted.collect()) == [2, 3, 4, 9]
    lines_out = [r["line"] for r in pair_report(counted, header).orderBy("position").collect()]
    assert lines_out == ["STREET, THEFT: 2", "ALLEY, ASSAULT: 1", "STREET, BATTERY: 1"]
