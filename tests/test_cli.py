"""The command-line entry point lists jobs and writes a job's result."""

from __future__ import annotations

import os

from tallyframe.__main__ import available, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("crime_pair_report", "count_by_one", "serve_count_requests"):
        assert f"{name}:" in out
    assert len(available()) == 60
    listed = dict(line.split(": ", 1) for line in out.splitlines())
    assert set(listed) == set(available()) and all(listed.values())


def test_writes_a_result(spark, data_root, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["count_by_one", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["primary_type", "count"]
    assert written.agg({"count": "sum"}).first()[0] == spark.read.parquet(
        os.path.join(data_root, "sf0.001", "crime_reports.parquet")
    ).count()
