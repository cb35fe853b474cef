"""Each job against the DuckDB SQL that states its result, on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest
from conftest import duck_for, rows_of

from tallyframe import jobs

CASES = [
    ("count_by_one_job", "COUNT_BY_ONE_SQL"),
    ("count_by_two_job", "COUNT_BY_TWO_SQL"),
    ("count_by_many_job", "COUNT_BY_MANY_SQL"),
    ("labelled_counts_job", "LABELLED_COUNTS_SQL"),
    ("counts_descending_job", "COUNTS_DESCENDING_SQL"),
    ("top_k_counts_job", "TOP_K_COUNTS_SQL"),
    ("all_single_counts_job", "ALL_SINGLE_COUNTS_SQL"),
    ("category_profile_job", "CATEGORY_PROFILE_SQL"),
    ("label_collisions_job", "LABEL_COLLISIONS_SQL"),
    ("trim_fields_job", "TRIM_FIELDS_SQL"),
    ("report_lines_job", "REPORT_LINES_SQL"),
    ("latest_report_versions_job", "LATEST_REPORT_VERSIONS_SQL"),
    ("report_version_upsert_job", "REPORT_VERSION_UPSERT_SQL"),
    ("publish_extracts_job", "PUBLISH_EXTRACTS_SQL"),
    ("current_type_counts_job", "CURRENT_TYPE_COUNTS_SQL"),
    ("materialized_counts_job", "MATERIALIZED_COUNTS_SQL"),
    ("list_computed_job", "LIST_COMPUTED_SQL"),
    ("store_restart_reuse_job", "STORE_RESTART_REUSE_SQL"),
    ("csv_scan_job", "CSV_SCAN_SQL"),
    ("split_fields_job", "SPLIT_FIELDS_SQL"),
    ("list_categories_job", "LIST_CATEGORIES_SQL"),
    ("drop_header_rows_job", "DROP_HEADER_ROWS_SQL"),
    ("bind_columns_job", "BIND_COLUMNS_SQL"),
    ("select_categories_job", "SELECT_CATEGORIES_SQL"),
    ("line_validation_job", "LINE_VALIDATION_SQL"),
    ("header_consistency_job", "HEADER_CONSISTENCY_SQL"),
    ("read_mode_disagreements_job", "READ_MODE_DISAGREEMENTS_SQL"),
    ("extract_ingest_job", "EXTRACT_INGEST_SQL"),
    ("crime_pair_report_job", "CRIME_PAIR_REPORT_SQL"),
    ("verbatim_pair_report_job", "VERBATIM_PAIR_REPORT_SQL"),
    ("category_listing_job", "CATEGORY_LISTING_SQL"),
    ("report_title_job", "REPORT_TITLE_SQL"),
    ("count_request_job", "COUNT_REQUEST_SQL"),
    ("verbatim_count_request_job", "VERBATIM_COUNT_REQUEST_SQL"),
    ("computed_listing_job", "COMPUTED_LISTING_SQL"),
    ("count_table_job", "COUNT_TABLE_SQL"),
    ("jdbc_replace_job", "JDBC_REPLACE_SQL"),
    ("save_all_job", "SAVE_ALL_SQL"),
    ("save_request_job", "SAVE_REQUEST_SQL"),
    ("report_files_job", "REPORT_FILES_SQL"),
    ("report_files_single_job", "REPORT_FILES_SINGLE_SQL"),
    ("popular_category_sets_job", "POPULAR_CATEGORY_SETS_SQL"),
    ("folded_type_counts_job", "FOLDED_TYPE_COUNTS_SQL"),
    ("revision_changes_job", "REVISION_CHANGES_SQL"),
    ("monthly_trend_job", "MONTHLY_TREND_SQL"),
    ("month_end_counts_job", "MONTH_END_COUNTS_SQL"),
    ("count_by_ward_beat_job", "COUNT_BY_WARD_BEAT_SQL"),
]

ORDERED = {"counts_descending_job": ("count", "block")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_its_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    expected = duck_for(tables).execute(getattr(jobs, sql)).fetchdf()
    got = getattr(jobs, job)(spark, tables).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert rows_of(got) == rows_of(expected)


def test_counts_descending_keeps_order(spark, sf001):
    got = [tuple(r) for r in jobs.counts_descending_job(spark, sf001).collect()]
    expected = [tuple(r) for r in duck_for(sf001).execute(jobs.COUNTS_DESCENDING_SQL).fetchall()]
    assert got == expected
