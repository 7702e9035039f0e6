"""The weekly runs over the exports: totals against DuckDB SQL, and namesakes told apart."""

from __future__ import annotations

from datetime import datetime

import pytest
from oracle import compare
from punchcard.plans import history_queries_sql as sql
from punchcard.plans import jobs
from punchcard.sources.tables import study_rules

CASES = [
    ("weekly_attendance_job", sql.WEEKLY_ATTENDANCE_JOB_SQL),
    ("identified_attendance_job", sql.IDENTIFIED_ATTENDANCE_JOB_SQL),
]


@pytest.mark.parametrize("tables", ["tiny", "odd"])
@pytest.mark.parametrize("name,text", CASES, ids=[c[0] for c in CASES])
def test_weekly_job_matches_sql(spark, request, tables, name, text):
    base = request.getfixturevalue(tables)
    compare(getattr(jobs, name)(spark, base), text, base)


def _at(clock: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-05 {clock}")
