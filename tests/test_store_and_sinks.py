"""Result reuse, persistence across sessions, and JDBC sinks (embedded Derby)."""

from __future__ import annotations

import uuid

import pytest

from tallyframe.operators.categories import UnknownCategoryError
from tallyframe.plans.store import CountStore
from tallyframe.session import scratch_path


def derby() -> str:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


@pytest.fixture(scope="module")
def reports(spark, sf001):
    return spark.read.parquet(f"{sf001}/crime_reports.parquet")


def test_repeat_is_served_from_the_store(spark, reports, sf001):
    store = CountStore(spark, scratch_path(spark, "t-store"), source=reports)
    first = store.counts(["year", "arrest"])
    second = store.counts(["arrest", "year"])
    assert second.columns == ["arrest", "year", "count"]
    assert not any("crime_reports" in f for f in second.inputFiles())
    assert first.exceptAll(second).count() == 0
    assert store.computed() == ["arrest year"]


def test_unknown_names_store_nothing(spark, reports):
    store = CountStore(spark, scratch_path(spark, "t-store"), source=reports)
    with pytest.raises(UnknownCategoryError):
        store.counts(["no_such_column"])
    store.counts(["primary_type"])
    store.counts(["primary_type", "primary_type"])
    assert store.computed() == ["primary_type", "primary_type primary_type"]


def test_empty_results_are_not_stored(spark):
    empty = spark.createDataFrame([], "a string, b string")
    store = CountStore(spark, scratch_path(spark, "t-store"), source=empty)
    assert store.counts(["a"]).count() == 0
    assert store.computed() == []


def test_new_session_reads_the_persisted_store(spark, reports):
    folder = scratch_path(spark, "t-store")
    first = CountStore(spark, folder, source=reports)
    first.counts(["primary_type"])
    expected = first.counts(["arrest", "domestic"])
    later = CountStore(spark.newSession(), folder)
    got = later.counts(["domestic", "arrest"])
    assert not any("crime_reports" in f for f in got.inputFiles())
    assert expected.exceptAll(got).count() == 0
    assert later.computed() == ["primary_type", "arrest domestic"]
