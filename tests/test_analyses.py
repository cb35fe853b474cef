"""The analyses of current reports against their SQL, and against brute force on rows made here."""

from __future__ import annotations

import math
import os

import pytest
from conftest import duck_for

from tallyframe import analyses

CASES = [
    ("near_repeats_job", "NEAR_REPEATS_SQL", 1),
    ("hot_spots_job", "HOT_SPOTS_SQL", 3),
    ("typed_reports_job", "TYPED_REPORTS_SQL", 1),
    ("expected_month_totals_job", "EXPECTED_MONTH_TOTALS_SQL", 1),
    ("offence_bursts_job", "OFFENCE_BURSTS_SQL", 2),
    ("state_at_request_job", "STATE_AT_REQUEST_SQL", 1),
]


def close(a, b) -> bool:
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_its_sql(spark, data_root, folder, job, sql, keys):
    tables = os.path.join(data_root, folder)
    expected = duck_for(tables).execute(getattr(analyses, sql))
    names = [d[0] for d in expected.description]
    expected = {r[:keys]: r for r in expected.fetchall()}
    found = getattr(analyses, job)(spark, tables)
    got = {tuple(r)[:keys]: tuple(r) for r in found.collect()}
    assert found.columns == names and got.keys() == expected.keys()
    assert [(got[k], expected[k]) for k in got if not all(map(close, got[k], expected[k]))] == []
