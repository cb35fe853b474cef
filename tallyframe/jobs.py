"""Ready-made jobs over a folder of tables, one function per job.

Each job takes a ``SparkSession`` and the folder holding the tables as
Parquet (``extract_lines``, ``crime_reports``, ``count_requests``) and
returns a DataFrame. Jobs that write (tables, text reports, stores) write
under a new folder inside the session's checkpoint folder; jobs that save
JDBC tables write them to a new in-memory Derby database (local mode). On a
cluster, call the functions they are built from with a real JDBC URL.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.approx import approx_distinct, heavy_hitters
from tallyframe.operators.categories import check_names
from tallyframe.operators.cleaning import folded, trim_fields
from tallyframe.operators.counts import (
    category_profile,
    count_by,
    label_collisions,
    labelled_counts,
    padded_code_counts,
    pair_counts_long,
    text_columns,
    value_counts_long,
)
from tallyframe.operators.ordering import counts_descending, top_k
from tallyframe.operators.trends import month_end_counts, monthly_trend
from tallyframe.operators.versions import latest_versions, revision_changes, upsert_by_year
from tallyframe.plans.batch import (
    MissingFieldError,
    verbatim_reply,
    ingest,
    pair_report,
    report_files,
    verbatim_slim,
    write_text_lines,
)
from tallyframe.plans.publish import publish_extracts, published_rows
from tallyframe.plans.replies import (
    category_reply,
    computed_reply,
    count_reply,
    extract_store,
    handle_count_request,
)
from tallyframe.plans.report import INVALID_CATEGORY, read_report_file, report_lines, report_title, single_line, write_report_file
from tallyframe.plans.service import outcome_summary, popular_category_sets, replay_saves, serve_requests
from tallyframe.plans.sinks import DERBY_DRIVER, count_table, read_table, save_all, table_name, write_table
from tallyframe.plans.store import CountStore
from tallyframe.session import scratch_path, spread
from tallyframe.sources.extract import (
    Header,
    csv_scan,
    drop_header_rows,
    header_consistency,
    line_validation,
    list_categories,
    open_extract,
    read_mode_disagreements,
    split_fields,
    verbatim_rows,
)

PLACE = "Location Description"
OFFENCE = "Primary Type"


# -- expected results in SQL (DuckDB) ----------------------------------------------
# Each *_SQL constant states in DuckDB SQL what the job beside it returns, over
# the tables registered as views under their names. The extract is parsed
# with the same rules: RE2 needs no possessive quantifiers for the pattern.

# The 22 header names of the crime extracts, in file order.
EXTRACT_HEADER = (
    "ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description",
    "Location Description", "Arrest", "Domestic", "Beat", "District", "Ward",
    "Community Area", "FBI Code", "X Coordinate", "Y Coordinate", "Year",
    "Updated On", "Latitude", "Longitude", "Location",
)
# The 21 text columns of the report export, in table order.
REPORT_TEXT_COLUMNS = (
    "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location",
)


def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _odd_sql(x: str) -> str:
    return f"((length({x}) - length(replace({x}, '\"', ''))) % 2 = 1)"


_FIELD_RE = "'((?:\"[^\"]*\"|[^,\"]+)*),'"


_STANDARD_FIELD_RE = "',([\\x00-\\x20]*\"(?:[^\"]|\"\")*(?:\"[^,]*)?|[^,]*)'"


def _split_standard_sql(x: str) -> str:
    return f"regexp_extract_all(',' || {x}, {_STANDARD_FIELD_RE}, 1)"


def _split_verbatim_sql(x: str) -> str:
    raw = f"regexp_extract_all(CASE WHEN {_odd_sql(x)} THEN '\"' || {x} ELSE {x} END || ',', {_FIELD_RE}, 1)"
    return (
        f"CASE WHEN {_odd_sql(x)} THEN list_transform({raw}, lambda f, i: CASE WHEN i = 1 THEN f[2:] ELSE f END) "
        f"ELSE {raw} END"
    )


_QUOTED_RE = "'^\"((?:[^\"]|\"\")*)\"?$'"


def _decode_sql(x: str) -> str:
    t = _trim_sql(x)
    inner = f"replace(regexp_extract({t}, {_QUOTED_RE}, 1), chr(34) || chr(34), chr(34))"
    return f"CASE WHEN regexp_matches({t}, {_QUOTED_RE}) THEN {_trim_sql(inner)} ELSE {t} END"


def _col(name: str) -> str:
    return '"' + name.replace(" ", "_") + '"'


_HEADER_CTE = (
    "hdr AS (SELECT "
    f"{_trim_sql('line')} AS line, "
    f"list_transform({_split_verbatim_sql('line')}, lambda f: {_trim_sql('f')}) AS vnames, "
    f"list_transform({_split_standard_sql('line')}, lambda f: {_decode_sql('f')}) AS snames "
    "FROM extract_lines WHERE line_no = 1 ORDER BY file_name LIMIT 1)"
)
_STANDARD_CTE = (
    "std AS (SELECT file_name, line_no, line, "
    f"list_transform({_split_standard_sql('line')}, lambda f: {_decode_sql('f')}) AS v FROM extract_lines)"
)
_VERBATIM_CTE = (
    "verb AS (SELECT file_name, line_no, line, "
    f"list_transform({_split_verbatim_sql('line')}, lambda f: {_trim_sql('f')}) AS v FROM extract_lines)"
)
_SCAN_WHERE = f"{_trim_sql('line')} <> '' AND v[1] <> (SELECT snames[1] FROM hdr)"
_STD_COLUMNS = ", ".join(f"coalesce(v[{i + 1}], '') AS {_col(n)}" for i, n in enumerate(EXTRACT_HEADER))
_VERB_COLUMNS = ", ".join(f"v[{i + 1}] AS {_col(n)}" for i, n in enumerate(EXTRACT_HEADER))
# The standard reading of the extract, as a CTE named "rows" (with provenance).
EXTRACT_ROWS_CTE = (
    f"WITH {_HEADER_CTE}, {_STANDARD_CTE}, "
    f"rows AS (SELECT file_name, line_no, {_STD_COLUMNS} FROM std WHERE {_SCAN_WHERE})"
)
# The verbatim reading, as a CTE named "vrows": kept lines bound by position.
VERBATIM_ROWS_CTE = (
    f"WITH {_HEADER_CTE}, {_VERBATIM_CTE}, "
    f"vrows AS (SELECT file_name, line_no, line, {_VERB_COLUMNS} FROM verb WHERE v[1] <> (SELECT vnames[1] FROM hdr))"
)
_LATEST_CTE = (
    "WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
    "strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) AS rn FROM crime_reports) WHERE rn = 1)"
)
_UNPIVOT_REPORTS = (
    "crime_reports UNPIVOT INCLUDE NULLS (value FOR category IN ("
    + ", ".join(REPORT_TEXT_COLUMNS) + "))"
)


def _reply_sql(source: str, key_cols: list[str], title: str | None, start: int = 1) -> str:
    label = " || ', ' || ".join(f"coalesce({c}, '')" for c in key_cols)
    order = ", ".join([f"n DESC"] + [f"{c} ASC NULLS FIRST" for c in key_cols])
    body = (
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) + {start - 1} AS BIGINT) AS position, "
        f"{label} || ': ' || CAST(n AS VARCHAR) AS line FROM "
        f"(SELECT {', '.join(key_cols)}, count(*) AS n FROM {source} GROUP BY ALL)"
    )
    if title is None:
        return body
    return f"SELECT CAST({start - 1} AS BIGINT) AS position, '{title}' AS line UNION ALL {body}"


# -- inputs -----------------------------------------------------------------
def reports(spark: SparkSession, tables: str, heavy: bool = False) -> DataFrame:
    """The report export; for CPU-heavy jobs, spread over the cores when read as few partitions."""
    df = spark.read.parquet(f"{tables}/crime_reports.parquet")
    return spread(df) if heavy else df


def extract(spark: SparkSession, tables: str) -> tuple[DataFrame, Header]:
    return open_extract(spark, f"{tables}/extract_lines.parquet")


def requests_log(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/count_requests.parquet")


def memory_database(name: str) -> tuple[str, dict]:
    """URL and properties of a new in-memory Derby database (local mode only)."""
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:10]};create=true", {"driver": DERBY_DRIVER}


def report_columns(df: DataFrame) -> list[str]:
    """The text columns of the report export: every column but ``id``."""
    return text_columns(df, exclude=("id",))


# -- counts over the report export ------------------------------------------
COUNT_BY_ONE_SQL = "SELECT primary_type, count(*) AS count FROM crime_reports GROUP BY primary_type"


def count_by_one_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per primary_type."""
    return count_by(reports(spark, tables), ["primary_type"])


COUNT_BY_TWO_SQL = (
    "SELECT location_description, primary_type, count(*) AS count FROM crime_reports GROUP BY ALL"
)


def count_by_two_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per observed (location_description, primary_type)."""
    return count_by(reports(spark, tables), ["primary_type", "location_description"])


COUNT_BY_MANY_SQL = (
    "SELECT arrest, domestic, primary_type, count(*) AS count FROM crime_reports GROUP BY ALL"
)


def count_by_many_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per observed (arrest, domestic, primary_type)."""
    return count_by(reports(spark, tables), ["primary_type", "arrest", "domestic"])


LABELLED_COUNTS_SQL = (
    "SELECT coalesce(location_description, '') || ', ' || coalesce(primary_type, '') AS category, count(*) AS count "
    "FROM crime_reports GROUP BY location_description, primary_type"
)


def labelled_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """``(category, count)`` labelled 'place, type'."""
    return labelled_counts(reports(spark, tables), ["primary_type", "location_description"])


COUNTS_DESCENDING_SQL = (
    "SELECT block, count(*) AS count FROM crime_reports GROUP BY block ORDER BY count DESC, block ASC NULLS FIRST"
)


def counts_descending_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every block with its count, most frequent first."""
    return counts_descending(count_by(reports(spark, tables), ["block"]), ["block"])


TOP_K_COUNTS_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY count DESC, block ASC NULLS FIRST) AS INT) AS rank, "
    "block, count FROM (SELECT block, count(*) AS count FROM crime_reports GROUP BY block)) WHERE rank <= 10"
)


def top_k_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most frequent blocks, ranked."""
    return top_k(count_by(reports(spark, tables), ["block"]), ["block"], 10)


ALL_SINGLE_COUNTS_SQL = f"SELECT category, value, count(*) AS count FROM {_UNPIVOT_REPORTS} GROUP BY ALL"


def all_single_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """One-column counts of every text column, in one long table."""
    df = reports(spark, tables, heavy=True)
    return value_counts_long(df, report_columns(df))


PAIR_COLUMNS = ("primary_type", "location_description", "arrest", "domestic", "district", "year")


def pair_counts_for_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    """Two-column counts for the 15 pairs of six columns, in one long table."""
    return pair_counts_long(reports(spark, tables, heavy=True), PAIR_COLUMNS)


CATEGORY_PROFILE_SQL = (
    f"WITH vc AS (SELECT category, value, count(*) AS n FROM {_UNPIVOT_REPORTS} GROUP BY ALL) "
    "SELECT category, CAST(count(value) AS BIGINT) AS distinct_values, "
    "CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS null_rows, "
    "CAST(coalesce(sum(n) FILTER (WHERE value = ''), 0) AS BIGINT) AS empty_rows, "
    "first(value ORDER BY n DESC, value ASC) FILTER (WHERE value IS NOT NULL) AS top_value, "
    "CAST(max(n) FILTER (WHERE value IS NOT NULL) AS BIGINT) AS top_count FROM vc GROUP BY category"
)


def category_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct values, gaps and commonest value of every text column."""
    df = reports(spark, tables, heavy=True)
    return category_profile(df, report_columns(df))


LABEL_COLLISIONS_SQL = (
    "SELECT category, count(*) AS groups, CAST(sum(n) AS BIGINT) AS total FROM ("
    "SELECT coalesce(location_description, '') || ', ' || coalesce(primary_type, '') AS category, count(*) AS n "
    "FROM crime_reports GROUP BY location_description, primary_type) GROUP BY category HAVING count(*) >= 2"
)


def label_collisions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Labels shared by several (place, type) groups."""
    return label_collisions(reports(spark, tables), ["location_description", "primary_type"])


def approx_heavy_hitters_job(spark: SparkSession, tables: str) -> DataFrame:
    """Blocks holding at least 1% of rows, with counts within 0.1% of all rows."""
    return heavy_hitters(reports(spark, tables, heavy=True), "block", support=0.01, error=0.001)


def approx_distinct_per_column_job(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct values of every text column."""
    df = reports(spark, tables, heavy=True)
    return approx_distinct(df, report_columns(df))


TRIM_FIELDS_SQL = "SELECT id, " + ", ".join(
    f"{_trim_sql(f'coalesce({c}, {chr(39) * 2})')} AS {c}" for c in REPORT_TEXT_COLUMNS
) + " FROM crime_reports"


FOLDED_TYPE_COUNTS_SQL = (
    f"SELECT upper({_trim_sql('primary_type')}) AS primary_type, count(*) AS count FROM crime_reports GROUP BY 1"
)


def folded_type_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per offence category with padding, tabs and case differences folded."""
    df = reports(spark, tables)
    return count_by(df.select(folded("primary_type").alias("primary_type")), ["primary_type"])


REVISION_CHANGES_SQL = (
    "WITH u AS (SELECT DISTINCT id, category, value FROM crime_reports UNPIVOT INCLUDE NULLS (value FOR category IN ("
    + ", ".join(REPORT_TEXT_COLUMNS) + "))), "
    "per AS (SELECT id, category, count(*) AS n FROM u GROUP BY ALL) "
    "SELECT category, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS reports_changed FROM per GROUP BY category"
)


def revision_changes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per text column, how many reports changed it across their published versions."""
    df = reports(spark, tables, heavy=True)
    return revision_changes(df, report_columns(df))


def trim_fields_job(spark: SparkSession, tables: str) -> DataFrame:
    """The report export with every text field trimmed and NULL as ''."""
    return trim_fields(reports(spark, tables))


REPORT_LINES_SQL = _reply_sql(
    "crime_reports", ["location_description", "primary_type"], "location_description x primary_type"
)


def report_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """Reply lines of the (place, type) counts under their title."""
    names = ["location_description", "primary_type"]
    counts = count_by(reports(spark, tables), names)
    return report_lines(counts, names, title=report_title(names), start=1)


# -- current versions ---------------------------------------------------------
LATEST_REPORT_VERSIONS_SQL = f"{_LATEST_CTE} SELECT * FROM latest"


def latest_report_versions_job(spark: SparkSession, tables: str) -> DataFrame:
    """The current version of every report, written as the current-version table."""
    path = scratch_path(spark, "current-reports")
    latest_versions(reports(spark, tables, heavy=True)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


REPORT_VERSION_UPSERT_SQL = LATEST_REPORT_VERSIONS_SQL


def report_version_upsert_job(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the reports batch by batch (one batch per year of publication)."""
    return upsert_by_year(reports(spark, tables, heavy=True), scratch_path(spark, "current-by-batch"))


def _one_line_sql(x: str) -> str:
    return f"translate({x}::VARCHAR, chr(13) || chr(10), '  ')"


PUBLISH_EXTRACTS_SQL = (
    f"{_LATEST_CTE} SELECT "
    + ", ".join(
        f"coalesce({_trim_sql(_one_line_sql(c))}, '') AS {_col(n)}" for c, n in zip(("id", *REPORT_TEXT_COLUMNS), EXTRACT_HEADER)
    )
    + " FROM latest"
)


def publish_extracts_job(spark: SparkSession, tables: str) -> DataFrame:
    """The current reports as yearly CSV extract files, read back as the counting service would load them."""
    folder = scratch_path(spark, "published-extracts")
    current = latest_versions(reports(spark, tables, heavy=True)).select("id", *REPORT_TEXT_COLUMNS)
    publish_extracts(current, EXTRACT_HEADER, folder)
    return published_rows(spark, folder, EXTRACT_HEADER)


CURRENT_TYPE_COUNTS_SQL = f"{_LATEST_CTE} SELECT primary_type, count(*) AS count FROM latest GROUP BY ALL"

STREAMING_CURRENT_COUNTS_SQL = (
    f"{_LATEST_CTE} SELECT location_description, primary_type, count(*) AS count FROM latest GROUP BY ALL"
)


def current_type_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Current reports per primary_type, each report once in its latest version."""
    return count_by(latest_versions(reports(spark, tables, heavy=True), columns=["id", "primary_type"]), ["primary_type"])


_TIME = "'%m/%d/%Y %I:%M:%S %p'"
MONTHLY_TREND_SQL = (
    f"{_LATEST_CTE}, typed AS (SELECT {_trim_sql("coalesce(primary_type, '')")} AS primary_type, "
    f"date_trunc('month', strptime(date, {_TIME})) AS m FROM latest), "
    "grid AS (SELECT * FROM (SELECT DISTINCT primary_type FROM typed), "
    "(SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM typed)), "
    "full_grid AS (SELECT primary_type, m, count(t.m) AS n FROM grid LEFT JOIN (FROM typed) t USING (primary_type, m) GROUP BY ALL) "
    "SELECT primary_type, strftime(m, '%Y-%m') AS month, n AS count, n - lag(n) OVER (PARTITION BY primary_type ORDER BY m) AS change, "
    "CAST(sum(n) OVER (PARTITION BY primary_type, year(m) ORDER BY m) AS BIGINT) AS year_to_date FROM full_grid"
)


def monthly_trend_job(spark: SparkSession, tables: str) -> DataFrame:
    """Current reports per offence category and month of the incident, with change and running yearly total."""
    current = latest_versions(reports(spark, tables, heavy=True), columns=["id", "primary_type", "date"])
    return monthly_trend(trim_fields(current))


MONTH_END_COUNTS_SQL = (
    f"WITH v AS (SELECT DISTINCT id, primary_type, strptime(updated_on, {_TIME}) AS t FROM crime_reports), "
    "months AS (SELECT unnest(generate_series(date_trunc('month', min(t)), max(t), INTERVAL 1 MONTH)) AS m FROM v), "
    "by_then AS (SELECT m, id, arg_max_null(primary_type, t) AS primary_type FROM months JOIN v ON t < m + INTERVAL 1 MONTH GROUP BY ALL) "
    "SELECT strftime(m, '%Y-%m') AS month, primary_type, count(*) AS count FROM by_then GROUP BY ALL"
)


def month_end_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Offence totals as they stood at each month's end, from the versions published by then."""
    return month_end_counts(reports(spark, tables, heavy=True).select("id", "primary_type", "updated_on"))


COUNT_BY_WARD_BEAT_SQL = (
    "SELECT CASE WHEN regexp_full_match(beat, '[0-9]{1,3}') THEN lpad(beat, 4, '0') ELSE beat END AS beat, ward, count(*) AS count, "
    "count(DISTINCT coalesce('=' || beat, '')) AS written_forms, "
    "count(*) FILTER (regexp_full_match(beat, '[0-9]{1,3}')) AS short_rows FROM crime_reports GROUP BY 1, 2"
)


def count_by_ward_beat_job(spark: SparkSession, tables: str) -> DataFrame:
    """Report rows per beat and ward, beats without their leading zero counted with the others."""
    return padded_code_counts(reports(spark, tables), "beat", "ward")



# -- stores over the report export --------------------------------------------
MATERIALIZED_COUNTS_SQL = "SELECT arrest, year, count(*) AS count FROM crime_reports GROUP BY ALL"


def materialized_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ask (year, arrest) then (arrest, year); the second is served from the store."""
    store = CountStore(spark, scratch_path(spark, "store"), source=reports(spark, tables))
    store.counts(["year", "arrest"])
    return store.counts(["arrest", "year"])


LIST_COMPUTED_SQL = (
    "SELECT * FROM (VALUES ('primary_type'), ('arrest'), ('location_description primary_type')) t(categories)"
)


def list_computed_job(spark: SparkSession, tables: str) -> DataFrame:
    """The stored results after five requests, one with an unknown name."""
    store = CountStore(spark, scratch_path(spark, "store"), source=reports(spark, tables))
    for names in (["primary_type"], ["arrest"], ["primary_type", "location_description"], ["arrest"], ["no_such_column"]):
        try:
            store.counts(names)
        except ValueError:
            pass
    return store.computed_frame()


STORE_RESTART_REUSE_SQL = "SELECT arrest, domestic, count(*) AS count FROM crime_reports GROUP BY ALL"


def store_restart_reuse_job(spark: SparkSession, tables: str) -> DataFrame:
    """A new session serves a stored result from the persisted store alone."""
    folder = scratch_path(spark, "store")
    first = CountStore(spark, folder, source=reports(spark, tables))
    first.counts(["primary_type"])
    first.counts(["arrest", "domestic"])
    later = CountStore(spark.newSession(), folder, source=None)
    return later.counts(["domestic", "arrest"])


# -- the extract ----------------------------------------------------------------
CSV_SCAN_SQL = f"{EXTRACT_ROWS_CTE} SELECT * EXCLUDE (file_name, line_no) FROM rows"


def csv_scan_job(spark: SparkSession, tables: str) -> DataFrame:
    """Standard reading of the extract."""
    lines, header = extract(spark, tables)
    return csv_scan(lines, header)


SPLIT_FIELDS_SQL = (
    f"SELECT file_name, line_no, fields, CAST(len(fields) AS INT) AS n_fields FROM "
    f"(SELECT file_name, line_no, {_split_verbatim_sql('line')} AS fields FROM extract_lines)"
)


def split_fields_job(spark: SparkSession, tables: str) -> DataFrame:
    """Verbatim fields of every extract line."""
    lines, _ = extract(spark, tables)
    return split_fields(lines)


LIST_CATEGORIES_SQL = (
    f"WITH {_HEADER_CTE} SELECT CAST(i - 1 AS INT) AS position, vnames[i] AS category "
    "FROM hdr, range(1, len(vnames) + 1) r(i)"
)


def list_categories_job(spark: SparkSession, tables: str) -> DataFrame:
    """Header names of the extract with their positions."""
    _, header = extract(spark, tables)
    return list_categories(header, spark)


DROP_HEADER_ROWS_SQL = (
    f"WITH {_HEADER_CTE}, {_VERBATIM_CTE} SELECT file_name, line_no, v AS fields FROM verb "
    "WHERE v[1] <> (SELECT vnames[1] FROM hdr)"
)


def drop_header_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    """Verbatim lines without header rows."""
    lines, header = extract(spark, tables)
    return drop_header_rows(lines, header)


BIND_COLUMNS_SQL = f"{VERBATIM_ROWS_CTE} SELECT * EXCLUDE (line) FROM vrows"


def bind_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    """Verbatim lines bound to the header's columns."""
    lines, header = extract(spark, tables)
    return verbatim_rows(lines, header)


SELECT_CATEGORIES_SQL = f"{EXTRACT_ROWS_CTE} SELECT \"Arrest\", \"Year\" FROM rows"


def select_categories_job(spark: SparkSession, tables: str) -> DataFrame:
    """The Year and Arrest columns of the standard reading, checked and sorted."""
    lines, header = extract(spark, tables)
    key = sorted(set(check_names(header.names, ["Year", "Arrest"])))
    rows = csv_scan(lines, header)
    return rows.select(*[F.col(f"`{Header.column(n)}`") for n in key])


LINE_VALIDATION_SQL = (
    f"WITH {_HEADER_CTE}, {_STANDARD_CTE} SELECT file_name, line_no, CASE "
    f"WHEN {_trim_sql('line')} = '' THEN 'blank' "
    f"WHEN {_trim_sql('line')} = (SELECT line FROM hdr) THEN 'header' "
    "WHEN v[1] = (SELECT snames[1] FROM hdr) THEN 'id_clash' "
    f"WHEN {_odd_sql('line')} THEN 'odd_quotes' "
    "WHEN len(v) < 22 THEN 'short' WHEN len(v) > 22 THEN 'long' ELSE 'ok' END AS status, "
    f"CAST(CASE WHEN {_trim_sql('line')} = '' THEN 0 ELSE len(v) END AS INT) AS n_fields FROM std"
)


def line_validation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Status of every extract line."""
    lines, header = extract(spark, tables)
    return line_validation(lines, header)


HEADER_CONSISTENCY_SQL = (
    f"WITH t AS (SELECT file_name, line_no, {_trim_sql('line')} AS t FROM extract_lines), "
    "h AS (SELECT file_name, t AS header FROM t WHERE line_no = 1), "
    "ref AS (SELECT header FROM h ORDER BY file_name LIMIT 1) "
    "SELECT h.file_name, h.header, h.header = (SELECT header FROM ref) AS matches, "
    "CAST((SELECT count(*) FROM t WHERE t.file_name = h.file_name AND t.line_no <> 1 AND t.t = h.header) AS BIGINT) "
    "AS inner_headers, CAST((SELECT count(*) FROM t WHERE t.file_name = h.file_name) AS BIGINT) AS lines FROM h"
)


def header_consistency_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per extract file: header, agreement with the first file, repeats, lines."""
    lines, _ = extract(spark, tables)
    return header_consistency(lines)


READ_MODE_DISAGREEMENTS_SQL = (
    f"WITH {_HEADER_CTE}, {_STANDARD_CTE}, {_VERBATIM_CTE}, "
    "both_ AS (SELECT std.file_name, std.line_no, std.v AS s, verb.v AS w FROM std JOIN verb "
    "USING (file_name, line_no) "
    f"WHERE {_trim_sql('std.line')} <> '' AND std.v[1] <> (SELECT snames[1] FROM hdr) "
    "AND verb.v[1] <> (SELECT vnames[1] FROM hdr)), "
    "pairs AS (SELECT file_name, line_no, unnest([" + ", ".join(
        f"{{'category': '{n.replace(' ', '_')}', 'sv': coalesce(s[{i + 1}], ''), 'vv': w[{i + 1}]}}"
        for i, n in enumerate(EXTRACT_HEADER)
    ) + "]) AS p FROM both_) "
    "SELECT file_name, line_no, p.category AS category, p.sv AS standard_value, p.vv AS verbatim_value "
    "FROM pairs WHERE p.sv IS DISTINCT FROM p.vv"
)


def read_mode_disagreements_job(spark: SparkSession, tables: str) -> DataFrame:
    """Where the standard and verbatim readings differ, per line and column."""
    lines, header = extract(spark, tables)
    return read_mode_disagreements(lines, header)


EXTRACT_INGEST_SQL = f"{EXTRACT_ROWS_CTE} SELECT * FROM rows"


def extract_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load the extract into a report table with provenance, rejects aside."""
    lines, header = extract(spark, tables)
    folder = scratch_path(spark, "ingest")
    report, _ = ingest(lines, header, f"{folder}/reports", f"{folder}/rejects")
    return report


CRIME_PAIR_REPORT_SQL = f"{EXTRACT_ROWS_CTE} " + _reply_sql(
    "rows", ['"Location_Description"', '"Primary_Type"'], None
)


# The streamed pair counts equal the two-column count of the standard reading.
STREAMING_PAIR_COUNTS_SQL = (
    f"{EXTRACT_ROWS_CTE} SELECT \"Location_Description\", \"Primary_Type\", count(*) AS count FROM rows GROUP BY ALL"
)


def crime_pair_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Counts by place and type as report lines, written as text."""
    lines, header = extract(spark, tables)
    report = pair_report(csv_scan(lines, header), header)
    path = scratch_path(spark, "pair-report")
    write_text_lines(report, path)
    return report


VERBATIM_PAIR_REPORT_SQL = f"{VERBATIM_ROWS_CTE} " + _reply_sql(
    "(SELECT * FROM vrows WHERE \"Location_Description\" IS NOT NULL AND \"Primary_Type\" IS NOT NULL)",
    ['"Location_Description"', '"Primary_Type"'],
    None,
)


def verbatim_pair_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """The pair report on verbatim fields; lines lacking a counted column set aside."""
    lines, header = extract(spark, tables)
    folder = scratch_path(spark, "verbatim-report")
    # Both parts read one slim parse of the extract; keep it while they are computed.
    parsed = verbatim_slim(lines, header).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.where("_missing").select("file_name", "line_no", "line").write.mode("overwrite").parquet(
            f"{folder}/quarantine"
        )
        report = pair_report(parsed.where(~F.col("_missing")), header)
        write_text_lines(report, f"{folder}/report")
    finally:
        parsed.unpersist()
    return report


# -- the service's replies ------------------------------------------------------
CATEGORY_LISTING_SQL = (
    f"WITH {_HEADER_CTE} SELECT 'Aspects of Crimes! ' || array_to_string(vnames, ', ') AS reply FROM hdr"
)


def category_listing_job(spark: SparkSession, tables: str) -> DataFrame:
    """Reply to a category query."""
    _, header = extract(spark, tables)
    return spark.createDataFrame([(category_reply(header),)], "reply string")


REPORT_TITLE_SQL = "SELECT 'Location Description x Primary Type' AS title"


def report_title_job(spark: SparkSession, tables: str) -> DataFrame:
    """Title of a reply for Primary Type and Location Description."""
    _, header = extract(spark, tables)
    names = check_names(header.names, [OFFENCE, PLACE])
    return spark.createDataFrame([(report_title(names),)], "title string")


COUNT_REQUEST_SQL = f"{EXTRACT_ROWS_CTE} " + _reply_sql(
    "rows", ['"Location_Description"', '"Primary_Type"'], "Location Description x Primary Type"
)


def count_request_job(spark: SparkSession, tables: str) -> DataFrame:
    """Reply to a count request for Primary Type and Location Description."""
    lines, header = extract(spark, tables)
    store = extract_store(spark, scratch_path(spark, "store"), csv_scan(lines, header), header)
    return count_reply(store, [OFFENCE, PLACE])


VERBATIM_COUNT_REQUEST_SQL = (
    f"{VERBATIM_ROWS_CTE}, r AS ("
    + _reply_sql("vrows", ['"Location_Description"', '"Primary_Type"'], "Location Description x Primary Type")
    + ") SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM vrows "
    "WHERE \"Location_Description\" IS NULL OR \"Primary_Type\" IS NULL)"
)


def verbatim_count_request_job(spark: SparkSession, tables: str) -> DataFrame:
    """Reply to a count request on verbatim fields; no rows when the request fails because a line lacks a column."""
    lines, header = extract(spark, tables)
    try:
        return verbatim_reply(lines, header, [OFFENCE, PLACE])
    except MissingFieldError:
        return spark.createDataFrame([], "position long, line string")
    except ValueError:
        return single_line(spark, INVALID_CATEGORY)


COMPUTED_LISTING_SQL = "SELECT 'Performed counts for Primary Type, Arrest Year' AS reply"


def computed_listing_job(spark: SparkSession, tables: str) -> DataFrame:
    """Reply listing stored results after four requests."""
    lines, header = extract(spark, tables)
    store = extract_store(spark, scratch_path(spark, "store"), csv_scan(lines, header), header)
    for names in ([OFFENCE], ["Arrest", "Year"], ["Year", "Arrest"], ["primary type"]):
        count_reply(store, names)
    return spark.createDataFrame([(computed_reply(store),)], "reply string")


COUNT_TABLE_SQL = (
    f"{EXTRACT_ROWS_CTE} SELECT \"Location_Description\" || ', ' || \"Primary_Type\" "
    "AS Location_Description_Primary_Type_category, count(*) AS Location_Description_Primary_Type_count "
    "FROM rows GROUP BY \"Location_Description\", \"Primary_Type\""
)


def count_table_job(spark: SparkSession, tables: str) -> DataFrame:
    """The (place, type) result shaped as a table to save."""
    lines, header = extract(spark, tables)
    key = check_names(header.names, [OFFENCE, PLACE])
    counts = count_by(csv_scan(lines, header), [Header.column(n) for n in key])
    return count_table(counts, key, Header.column)


JDBC_REPLACE_SQL = (
    f"{EXTRACT_ROWS_CTE} SELECT \"Year\" AS Year_category, count(*) AS Year_count FROM rows GROUP BY ALL"
)


def jdbc_replace_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the Year count table twice to a database, then read it back."""
    lines, header = extract(spark, tables)
    # Counted once, by all tasks; the writers, few so as not to flood the database, read the result.
    path = scratch_path(spark, "year-counts")
    count_by(csv_scan(lines, header), ["Year"]).write.parquet(path)
    table = count_table(spark.read.parquet(path), ["Year"], Header.column)
    url, props = memory_database("replace")
    write_table(table, url, table_name(["Year"]), props)
    write_table(table, url, table_name(["Year"]), props)
    return read_table(spark, url, table_name(["Year"]), props)


SAVE_ALL_SQL = (
    f"{EXTRACT_ROWS_CTE} SELECT 'Primary Type' AS categories, count(DISTINCT \"Primary_Type\") AS rows_written "
    "FROM rows UNION ALL SELECT 'Arrest', count(DISTINCT \"Arrest\") FROM rows UNION ALL "
    "SELECT 'Location Description Primary Type', count(*) FROM "
    "(SELECT DISTINCT \"Location_Description\", \"Primary_Type\" FROM rows)"
)


def save_all_job(spark: SparkSession, tables: str) -> DataFrame:
    """Save the three stored results and report rows written per table."""
    lines, header = extract(spark, tables)
    store = extract_store(spark, scratch_path(spark, "store"), csv_scan(lines, header), header)
    for names in ([OFFENCE], ["Arrest"], [OFFENCE, PLACE]):
        store.counts(names)
    url, props = memory_database("save_all")
    return save_all(store, url, props)


SAVE_REQUEST_SQL = (
    f"{EXTRACT_ROWS_CTE} SELECT 'Arrest' AS table_name, count(DISTINCT \"Arrest\") AS rows_written FROM rows "
    "UNION ALL SELECT 'Location_Description_Primary_Type', count(*) FROM "
    "(SELECT DISTINCT \"Location_Description\", \"Primary_Type\" FROM rows)"
)


def save_request_job(spark: SparkSession, tables: str) -> DataFrame:
    """One run: ask Arrest, then Primary Type x Location Description with save=true."""
    lines, header = extract(spark, tables)
    store = extract_store(spark, scratch_path(spark, "store"), csv_scan(lines, header), header)
    url, props = memory_database("save_request")
    handle_count_request(store, ["Arrest"], None, url, props)
    _, saved = handle_count_request(store, [OFFENCE, PLACE], "true", url, props)
    return spark.createDataFrame([(t, n) for _, t, n in saved or []], "table_name string, rows_written long")


REPORT_FILES_SQL = (
    f"{EXTRACT_ROWS_CTE} SELECT 'Primary Type' AS title, count(DISTINCT \"Primary_Type\") AS lines_written "
    "FROM rows UNION ALL SELECT 'Arrest x Domestic', count(*) FROM "
    "(SELECT DISTINCT \"Arrest\", \"Domestic\" FROM rows) UNION ALL "
    "SELECT 'Location Description x Primary Type', count(*) FROM "
    "(SELECT DISTINCT \"Location_Description\", \"Primary_Type\" FROM rows)"
)


def report_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write three text reports and list them with their line counts."""
    lines, header = extract(spark, tables)
    store = extract_store(spark, scratch_path(spark, "store"), csv_scan(lines, header), header)
    written = report_files(store, [[OFFENCE], ["Arrest", "Domestic"], [OFFENCE, PLACE]], scratch_path(spark, "reports"))
    return spark.createDataFrame(written, "title string, lines_written long")


_SINGLE = [
    f"SELECT '{' x '.join(names)}' AS title, * FROM ({{{i}}})" for i, names in enumerate((["Primary Type"], ["Arrest", "Domestic"], ["Location Description", "Primary Type"]))
]
REPORT_FILES_SINGLE_SQL = f"{EXTRACT_ROWS_CTE} " + " UNION ALL ".join(_SINGLE).format(
    _reply_sql("rows", ['"Primary_Type"'], "Primary Type"),
    _reply_sql("rows", ['"Arrest"', '"Domestic"'], "Arrest x Domestic"),
    _reply_sql("rows", ['"Location_Description"', '"Primary_Type"'], "Location Description x Primary Type"),
)


def report_files_single_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write three reports as one plain text file each, and read the files back."""
    lines, header = extract(spark, tables)
    store = extract_store(spark, scratch_path(spark, "store"), csv_scan(lines, header), header)
    folder = scratch_path(spark, "report-files")
    found = []
    for names in ([OFFENCE], ["Arrest", "Domestic"], [OFFENCE, PLACE]):
        title, path = report_title(names), f"{folder}/{table_name(names)}.txt"
        write_report_file(store.counts(names), names, path, title, Header.column)
        found.append(read_report_file(spark, path).select(F.lit(title).alias("title"), "position", "line"))
    return found[0].unionByName(found[1]).unionByName(found[2])


# -- the request log ------------------------------------------------------------
POPULAR_CATEGORY_SETS_SQL = (
    "SELECT array_to_string(list_sort(cats), ' ') AS categories, count(*) AS requests, "
    "count(DISTINCT server_run) AS runs FROM (SELECT DISTINCT * FROM count_requests) "
    "WHERE method = 'POST' AND starts_with(path, '/spark') AND len(cats) BETWEEN 1 AND 2 GROUP BY 1"
)


def popular_category_sets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Requested category sets ranked by requests."""
    return popular_category_sets(requests_log(spark, tables))


def serve_count_requests_job(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the request log against the extract, saving tables per run."""
    lines, header = extract(spark, tables)
    tag = uuid.uuid4().hex[:10]
    return serve_requests(
        requests_log(spark, tables),
        csv_scan(lines, header),
        header.names,
        Header.column,
        jdbc_url_of_run=lambda run: f"jdbc:derby:memory:serve_{tag}_{run};create=true",
        jdbc_properties={"driver": DERBY_DRIVER},
    )


def save_log_job(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the request log with its saves: one row for every table that a request wrote."""
    lines, header = extract(spark, tables)
    tag = uuid.uuid4().hex[:10]
    return replay_saves(
        requests_log(spark, tables),
        csv_scan(lines, header),
        header.names,
        Header.column,
        jdbc_url_of_run=lambda run: f"jdbc:derby:memory:saves_{tag}_{run};create=true",
        jdbc_properties={"driver": DERBY_DRIVER},
    )


def request_outcome_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and outcome, requests and saves."""
    lines, header = extract(spark, tables)
    replies = serve_requests(requests_log(spark, tables), csv_scan(lines, header), header.names, Header.column)
    return outcome_summary(replies)
