"""Results that are brought up to date: counts of redelivered files and daily totals of a live feed."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from conftest import lines_frame

from tallyframe.plans.incremental import IncrementalCounts
from tallyframe.sources.extract import csv_scan, discover_header
from tallyframe.streaming.daily_counts import read_closed_days, read_daily_counts, start_daily_counts

HEADER = "ID,Kind,Place Name"
REQUESTS = (["Kind"], ["Place Name", "Kind"])


def full_counts(rows) -> dict:
    found = {}
    for row in csv_scan(*rows).collect():
        for key, values in (("Kind", (row["Kind"],)), ("Kind Place Name", (row["Kind"], row["Place_Name"]))):
            found[key, values] = found.get((key, values), 0) + 1
    return found


def stored(counts: IncrementalCounts) -> dict:
    return {(r["categories"], tuple(r["values"])): r["count"] for r in counts.results().collect()}


def test_deliveries_bring_stored_counts_up_to_date(spark, tmp_path):
    files = {f"f{i}.csv": [HEADER, *[f"{i}{k},{'AB'[k % 2]},P{(i + k) % 3}" for k in range(6)]] for i in range(4)}
    header = discover_header(lines_frame(spark, files))
    counts = IncrementalCounts(spark, str(tmp_path / "counts"), header, REQUESTS)
    assert stored(counts) == {}

    def deliver(part: dict) -> set:
        return {r["file_name"] for r in counts.take_in(lines_frame(spark, part)).collect()}

    wrong = {"f0.csv": files["f0.csv"], "f1.csv": [HEADER, "1,ONLY HERE,P0"]}
    assert deliver(wrong) == {"f0.csv", "f1.csv"}
    assert stored(counts) == full_counts((lines_frame(spark, wrong), header))
    assert deliver(files) == {"f1.csv", "f2.csv", "f3.csv"}  # f0 is unchanged and not counted again
    assert stored(counts) == full_counts((lines_frame(spark, files), header))
    assert deliver(files) == set()
    again = IncrementalCounts(spark, str(tmp_path / "counts"), header, REQUESTS)
    assert stored(again) == full_counts((lines_frame(spark, files), header))
    moved = {"f2.csv": [HEADER, *reversed(files["f2.csv"][1:])]}
    assert deliver(moved) == {"f2.csv"}
    assert stored(counts) == full_counts((lines_frame(spark, files), header))


def text(time: datetime) -> str:
    return time.strftime("%m/%d/%Y %I:%M:%S %p")


@pytest.mark.parametrize("parts", [1, 5])
def test_daily_totals_close_after_their_period(spark, tmp_path, parts):
    rng = random.Random(1)
    reports = []
    for i in range(300):
        happened = datetime(2015, 1, 1) + timedelta(hours=rng.randrange(24 * 60))
        for _ in range(rng.choice([1, 1, 2])):
            reports.append((i, text(happened), happened + timedelta(days=rng.choice([0, 1, 5, 9, 10, 11, 40]), hours=rng.randrange(3))))
    reports.sort(key=lambda r: r[2])
    first = {}
    for i, happened, published in reports:
        first.setdefault(i, (datetime.strptime(happened, "%m/%d/%Y %I:%M:%S %p").date(), published.date()))
    expected = {}
    for day, published in first.values():
        on_time, late = expected.get(day, (0, 0))
        expected[day] = (on_time, late + 1) if (published - day).days > 10 else (on_time + 1, late)
    size = -(-len(reports) // parts)
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "result")
    for k in range(parts):
        part = [(i, happened, text(published)) for i, happened, published in reports[k * size : (k + 1) * size]]
        frame = spark.createDataFrame(part, "id long, date string, updated_on string")
        frame.coalesce(1).write.mode("append").parquet(landing)
        start_daily_counts(spark.readStream.schema(frame.schema).parquet(landing), folder, str(tmp_path / "ckpt"), period_days=10).awaitTermination()
    assert {r["day"]: (r["count"], r["late"]) for r in read_daily_counts(spark, folder).collect()} == expected
    reached: date = reports[-1][2].date()
    closed = [tuple(r) for r in read_closed_days(spark, folder).collect()]
    assert len(closed) == len(dict(closed))
    due = {day: n for day, (n, _) in expected.items() if day + timedelta(days=10) < reached}
    assert {d: n for d, n in closed if n} == {d: n for d, n in due.items() if n}
