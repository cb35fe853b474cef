"""Ready-made analyses of the report export, one ``(spark, tables_dir)`` job each.

They start from the current version of every report with trimmed fields. The
SQL beside a job states the same result in DuckDB SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs import LATEST_REPORT_VERSIONS_SQL, REPORT_TEXT_COLUMNS, extract, reports, requests_log
from tallyframe.operators.bursts import offence_bursts
from tallyframe.operators.cleaning import folded, trim_fields
from tallyframe.operators.delays import expected_month_totals
from tallyframe.operators.places import hot_spots, near_repeats
from tallyframe.operators.spelling import similar_names
from tallyframe.operators.typed import typed_reports
from tallyframe.operators.versions import latest_versions
from tallyframe.plans.staleness import state_at_request
from tallyframe.session import scratch_path


def current_reports(spark: SparkSession, tables: str, columns: list[str] | None = None) -> DataFrame:
    """The current version of every report with trimmed fields; only the ``columns`` named."""
    df = reports(spark, tables, heavy=True)
    wanted = {"id", "updated_on", *(columns or df.columns)}
    return trim_fields(latest_versions(df.select(*[c for c in df.columns if c in wanted])))


_TRIMMED = ", ".join(f"regexp_replace(coalesce({c}, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS {c}" for c in REPORT_TEXT_COLUMNS)


def _time(column: str) -> str:
    return f"try_strptime({column}, '%m/%d/%Y %I:%M:%S %p')"


_WHOLE = "'^-?[0-9]+$'"
#: The reports as the analyses see them, with their time ``t`` and whole coordinates ``x`` and ``y``.
CURRENT_CTE = (
    f"WITH newest AS ({LATEST_REPORT_VERSIONS_SQL}), cur AS (SELECT id, {_TRIMMED} FROM newest), "
    f"rep AS (SELECT *, {_time('date')} AS t, CASE WHEN regexp_matches(x_coordinate, {_WHOLE}) THEN try_cast(x_coordinate AS BIGINT) END AS x, "
    f"CASE WHEN regexp_matches(y_coordinate, {_WHOLE}) THEN try_cast(y_coordinate AS BIGINT) END AS y FROM cur)"
)

NEAR_REPEATS_SQL = (
    f"{CURRENT_CTE} SELECT a.id, CASE WHEN a.x IS NOT NULL AND a.y IS NOT NULL THEN count(b.id) END AS earlier_nearby "
    "FROM rep a LEFT JOIN rep b ON a.primary_type = b.primary_type AND b.t < a.t AND b.t >= a.t - INTERVAL 336 HOUR "
    "AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000 GROUP BY a.id, a.x, a.y"
)


def near_repeats_job(spark: SparkSession, tables: str) -> DataFrame:
    """For each report, how many of its category happened within 1,000 map units in the 14 days before."""
    return near_repeats(current_reports(spark, tables, ["primary_type", "date", "x_coordinate", "y_coordinate"]))


HOT_SPOTS_SQL = (
    f"{CURRENT_CTE}, cell AS (SELECT upper(primary_type) AS k, CAST(floor(x / 1000) AS BIGINT) AS cx, CAST(floor(y / 1000) AS BIGINT) AS cy, count(*) AS c "
    "FROM rep WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL), area AS (SELECT DISTINCT cx, cy FROM cell), "
    "size AS (SELECT count(*)::DOUBLE AS n FROM area), "
    "sums AS (SELECT k, sum(c) / any_value(n) AS m, sqrt((any_value(n) * sum(c * c) - sum(c) * sum(c))::DOUBLE) / any_value(n) AS s FROM cell, size GROUP BY k), "
    "near AS (SELECT a.k, a.cx, a.cy, a.c, (SELECT sum(b.c) FROM cell b WHERE b.k = a.k AND abs(b.cx - a.cx) <= 1 AND abs(b.cy - a.cy) <= 1) AS nearby, "
    "(SELECT count(*) FROM area b WHERE abs(b.cx - a.cx) <= 1 AND abs(b.cy - a.cy) <= 1)::DOUBLE AS w FROM cell a) "
    "SELECT k AS primary_type, cx AS cell_x, cy AS cell_y, c AS reports, CAST(nearby AS BIGINT) AS nearby, "
    "CASE WHEN n > 1 AND s * sqrt((n * w - w * w) / (n - 1)) <> 0 THEN (nearby - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS score "
    "FROM near JOIN sums USING (k), size"
)


def hot_spots_job(spark: SparkSession, tables: str) -> DataFrame:
    """Grid cells of 1,000 map units whose surroundings hold more reports of an offence than chance would give."""
    found = current_reports(spark, tables, ["primary_type", "x_coordinate", "y_coordinate"])
    return hot_spots(found.withColumn("primary_type", folded("primary_type")))


_TYPED = {
    "date": _time("date"),
    "updated_on": _time("updated_on"),
    "primary_type": "upper(nullif(primary_type, ''))",
    "beat": "CASE WHEN regexp_matches(beat, '^[0-9]{1,3}$') THEN lpad(beat, 4, '0') ELSE nullif(beat, '') END",
    **{c: f"CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END" for c in ("arrest", "domestic")},
    **{
        c: f"CASE WHEN regexp_matches({c}, {_WHOLE}) THEN try_cast({c} AS BIGINT) END"
        for c in ("ward", "community_area", "x_coordinate", "y_coordinate", "year")
    },
    **{c: f"CASE WHEN regexp_matches({c}, '^-?[0-9]+(\\.[0-9]+)?$') THEN try_cast({c} AS DOUBLE) END" for c in ("latitude", "longitude")},
}
TYPED_REPORTS_SQL = f"{CURRENT_CTE} SELECT id, " + ", ".join(f"{_TYPED.get(c, f'nullif({c}, {chr(39) * 2})')} AS {c}" for c in REPORT_TEXT_COLUMNS) + " FROM cur"


def typed_reports_job(spark: SparkSession, tables: str) -> DataFrame:
    """The current reports with real types, written as a table; values that do not fit go to a table of their own."""
    folder = scratch_path(spark, "typed-reports")
    current_reports(spark, tables).write.parquet(f"{folder}/text")
    rows, problems = typed_reports(spark.read.parquet(f"{folder}/text"))
    rows.write.parquet(f"{folder}/reports")
    problems.write.parquet(f"{folder}/problems")
    return spark.read.parquet(f"{folder}/reports")


EXPECTED_MONTH_TOTALS_SQL = (
    f"WITH v AS (SELECT id, {_time('date')} AS t, {_time('updated_on')} AS u FROM crime_reports), "
    "f AS (SELECT id, arg_min(year(t) * 12 + month(t) - 1, u) AS m, min(year(u) * 12 + month(u) - 1) AS p FROM v GROUP BY id), "
    "k AS (SELECT m, greatest(p - m, 0) AS d FROM f WHERE m < 24192 AND p < 24192), "
    "months AS (SELECT unnest(generate_series((SELECT min(m) FROM k), 24191)) AS m), ages AS (SELECT m, 24191 - m AS age FROM months), "
    "c AS (SELECT a.m, a.age, s.age AS k, (SELECT count(*) FROM k WHERE k.m = a.m AND d <= s.age) AS n, "
    "(SELECT count(*) FROM k WHERE k.m = a.m AND d <= s.age + 1) AS n1 FROM ages a, ages s WHERE a.age > s.age), "
    "g AS (SELECT k, CASE WHEN sum(n) > 0 THEN sum(n1) / sum(n) ELSE 1 END AS f FROM c GROUP BY k) "
    "SELECT format('{:04d}-{:02d}', m // 12, m % 12 + 1) AS month, (SELECT count(*) FROM k WHERE k.m = a.m) AS reported, "
    "(SELECT count(*) FROM k WHERE k.m = a.m) * coalesce((SELECT product(f) FROM g WHERE g.k >= a.age), 1) AS expected, "
    "(SELECT count(*) FROM f WHERE f.m = a.m) AS final_total FROM ages a"
)


def expected_month_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    """What each month's number of incidents, as known at the end of 2015, should grow to, and what it grew to."""
    return expected_month_totals(reports(spark, tables))


OFFENCE_BURSTS_SQL = (
    f"{CURRENT_CTE}, d AS (SELECT upper(primary_type) AS k, district AS p, CAST(t AS DATE) AS day, count(*) AS c FROM rep GROUP BY ALL), "
    "n AS (SELECT k, sum(c) AS n FROM d GROUP BY k), a AS (SELECT k, p, sum(c) AS all_c FROM d GROUP BY k, p), "
    "w AS (SELECT f.k, f.p, f.day AS first_day, l.day AS last_day FROM d f JOIN d l ON f.k = l.k AND f.p = l.p AND l.day BETWEEN f.day AND f.day + 27), "
    "s AS (SELECT w.*, (SELECT sum(c) FROM d WHERE d.k = w.k AND d.p = w.p AND d.day BETWEEN first_day AND last_day) AS c, "
    "(SELECT sum(c) FROM d WHERE d.k = w.k AND d.day BETWEEN first_day AND last_day) AS city FROM w), "
    "e AS (SELECT s.*, n.n, all_c * city / n.n AS e FROM s JOIN n USING (k) JOIN a USING (k, p)), "
    "r AS (SELECT *, c * ln(c / e) + CASE WHEN c < n THEN (n - c) * ln((n - c) / (n - e)) ELSE 0 END AS score FROM e WHERE c > e) "
    "SELECT k AS primary_type, p AS district, first_day, last_day, CAST(c AS BIGINT) AS reports, e AS expected, score FROM r "
    "QUALIFY row_number() OVER (PARTITION BY k, p ORDER BY score DESC, last_day - first_day, first_day) = 1"
)


def offence_bursts_job(spark: SparkSession, tables: str) -> DataFrame:
    """The most unusual burst of each offence in each district, against the same days in the whole city."""
    found = current_reports(spark, tables, ["primary_type", "district", "date"])
    return offence_bursts(found.withColumn("primary_type", folded("primary_type")))


def similar_place_names_job(spark: SparkSession, tables: str) -> DataFrame:
    """Spellings of place names that mean one place, with their joint totals."""
    return similar_names(reports(spark, tables), "location_description")


_KNOWN_NAMES = "(SELECT list_transform(string_split(line, ','), lambda f: trim(f)) FROM extract_lines WHERE line_no = 1 ORDER BY file_name LIMIT 1)"
STATE_AT_REQUEST_SQL = (
    f"WITH pub AS (SELECT DISTINCT id, {_time('updated_on')} AS u FROM crime_reports), firsts AS (SELECT id, min(u) AS u FROM pub GROUP BY id), "
    "q AS (SELECT DISTINCT request_id, server_run, ts, list_sort(cats) AS k FROM count_requests WHERE method = 'POST' AND starts_with(path, '/spark') "
    f"AND len(cats) BETWEEN 1 AND 2 AND list_has_all({_KNOWN_NAMES}, cats)), "
    "c AS (SELECT *, first_value(ts) OVER (PARTITION BY server_run, k ORDER BY request_id) AS computed_at FROM q) "
    "SELECT request_id, server_run, array_to_string(k, ' ') AS categories, computed_at, (SELECT count(*) FROM firsts WHERE u <= ts) AS known_reports, "
    "(SELECT count(*) FROM pub WHERE u > computed_at AND u <= ts) AS missed_versions FROM c"
)


def state_at_request_job(spark: SparkSession, tables: str) -> DataFrame:
    """How outdated each reply of the counting service was when it was given."""
    _, header = extract(spark, tables)
    return state_at_request(requests_log(spark, tables), reports(spark, tables), header.names)
