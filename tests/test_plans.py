"""Physical plans: pruned scans, partial aggregation, no Python in the hot path."""

from __future__ import annotations

from tallyframe.operators.counts import count_by
from tallyframe.operators.versions import latest_versions
from tallyframe.sources.extract import csv_scan, discover_header


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_count_reads_only_its_column_and_aggregates_partially(spark, sf001):
    spark.catalog.clearCache()
    df = spark.read.parquet(f"{sf001}/crime_reports.parquet")
    plan = plan_text(count_by(df, ["primary_type"]))
    assert "ReadSchema: struct<primary_type:string>" in plan
    assert plan.count("HashAggregate") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_extract_count_scans_only_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet")
    header = discover_header(lines)
    plan = plan_text(count_by(csv_scan(lines, header), ["Primary_Type"]))
    assert "ReadSchema: struct<line:string>" in plan
    assert "Python" not in plan


def test_latest_versions_aggregates_without_window(spark, sf001):
    df = spark.read.parquet(f"{sf001}/crime_reports.parquet")
    plan = plan_text(latest_versions(df))
    assert "Window" not in plan
    assert plan.count("Exchange") >= 1
