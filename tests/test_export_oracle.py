"""Export ingest stages and export-based reports against DuckDB SQL."""

from __future__ import annotations

import pytest
from oracle import compare

from punchcard.plans import export_queries as q
from punchcard.plans import export_queries_sql as sql

CASES = [
    ("export_header_columns", sql.EXPORT_HEADER_COLUMNS_SQL),
    ("export_student_rows", sql.EXPORT_STUDENT_ROWS_SQL),
    ("export_cells", sql.EXPORT_CELLS_SQL),
    ("latest_export_cells", sql.LATEST_EXPORT_CELLS_SQL),
    ("nonempty_cells", sql.NONEMPTY_CELLS_SQL),
    ("cell_time_tokens", sql.CELL_TIME_TOKENS_SQL),
    ("parse_punch_times", sql.PARSE_PUNCH_TIMES_SQL),
    ("export_rejects", sql.EXPORT_REJECTS_SQL),
    ("export_ingest_job", sql.EXPORT_INGEST_JOB_SQL),
    ("export_sessions", sql.EXPORT_SESSIONS_SQL),
    ("attach_roster", sql.ATTACH_ROSTER_SQL),
    ("unmatched_sessions", sql.UNMATCHED_SESSIONS_SQL),
    ("names_not_on_roster", sql.NAMES_NOT_ON_ROSTER_SQL),
    ("students_missing_from_exports", sql.STUDENTS_MISSING_FROM_EXPORTS_SQL),
    ("missing_export_days", sql.MISSING_EXPORT_DAYS_SQL),
    ("name_near_matches", sql.NAME_NEAR_MATCHES_SQL),
]


@pytest.mark.parametrize("name,text", CASES, ids=[c[0] for c in CASES])
def test_export_query_matches_sql(spark, small, name, text):
    compare(getattr(q, name)(spark, small), text, small)


@pytest.mark.parametrize("name,text", CASES, ids=[c[0] for c in CASES])
def test_export_query_matches_sql_on_odd_rows(spark, odd, name, text):
    compare(getattr(q, name)(spark, odd), text, odd)
