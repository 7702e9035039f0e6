"""Roster cleaning and roster-matched feed reports against DuckDB SQL."""

from __future__ import annotations

import pytest
from oracle import compare

from punchcard.plans import roster_queries as q
from punchcard.plans import roster_queries_sql as sql

CASES = [
    ("clean_names", sql.CLEAN_NAMES_SQL),
    ("clean_roster", sql.CLEAN_ROSTER_SQL),
    ("roster_rejects", sql.ROSTER_REJECTS_SQL),
    ("shared_roster_names", sql.SHARED_ROSTER_NAMES_SQL),
    ("punch_feed_weekly_job", sql.PUNCH_FEED_WEEKLY_JOB_SQL),
    ("complete_weekly_totals", sql.COMPLETE_WEEKLY_TOTALS_SQL),
    ("cohort_weekly_summary", sql.COHORT_WEEKLY_SUMMARY_SQL),
    ("zero_valid_students", sql.ZERO_VALID_STUDENTS_SQL),
    ("weekly_rank_in_cohort", sql.WEEKLY_RANK_IN_COHORT_SQL),
    ("top_students_by_cohort", sql.TOP_STUDENTS_BY_COHORT_SQL),
    ("week_over_week_change", sql.WEEK_OVER_WEEK_CHANGE_SQL),
    ("attendance_calendar", sql.ATTENDANCE_CALENDAR_SQL),
    ("attendance_trend_slope", sql.ATTENDANCE_TREND_SLOPE_SQL),
]


@pytest.mark.parametrize("name,text", CASES, ids=[c[0] for c in CASES])
def test_roster_query_matches_sql(spark, small, name, text):
    compare(getattr(q, name)(spark, small), text, small)


@pytest.mark.parametrize("name,text", CASES, ids=[c[0] for c in CASES])
def test_roster_query_matches_sql_on_odd_rows(spark, odd, name, text):
    compare(getattr(q, name)(spark, odd), text, odd)
