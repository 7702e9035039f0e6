"""Punch-feed queries against independent DuckDB SQL at the small scale."""

from __future__ import annotations

import pytest
from oracle import compare

from punchcard.plans import feed_queries as q
from punchcard.plans import feed_queries_sql as sql

CASES = [
    ("punch_sessions", sql.PUNCH_SESSIONS_SQL),
    ("session_bounds", sql.SESSION_BOUNDS_SQL),
    ("invalid_sessions", sql.INVALID_SESSIONS_SQL),
    ("threshold_sweep", sql.THRESHOLD_SWEEP_SQL),
    ("student_session_totals", sql.STUDENT_SESSION_TOTALS_SQL),
    ("cohort_session_totals", sql.COHORT_SESSION_TOTALS_SQL),
    ("overall_session_totals", sql.OVERALL_SESSION_TOTALS_SQL),
    ("weekly_student_totals", sql.WEEKLY_STUDENT_TOTALS_SQL),
    ("invalid_reason_counts", sql.INVALID_REASON_COUNTS_SQL),
    ("first_punch_of_day", sql.FIRST_PUNCH_OF_DAY_SQL),
    ("weekday_period_rates", sql.WEEKDAY_PERIOD_RATES_SQL),
    ("arrival_histogram", sql.ARRIVAL_HISTOGRAM_SQL),
    ("cohort_week_rollup", sql.COHORT_WEEK_ROLLUP_SQL),
    ("duration_median_exact", sql.DURATION_MEDIAN_EXACT_SQL),
    ("full_study_days", sql.FULL_STUDY_DAYS_SQL),
    ("longest_valid_streak", sql.LONGEST_VALID_STREAK_SQL),
    ("session_gap_check", sql.SESSION_GAP_CHECK_SQL),
    ("period_edge_variants", sql.PERIOD_EDGE_VARIANTS_SQL),
    ("distinct_punches", sql.DISTINCT_PUNCHES_SQL),
    ("label_periods", sql.LABEL_PERIODS_SQL),
    ("out_of_period_punches", sql.OUT_OF_PERIOD_PUNCHES_SQL),
    ("repeated_deliveries", sql.REPEATED_DELIVERIES_SQL),
    ("late_records", sql.LATE_RECORDS_SQL),
    ("manual_entry_share", sql.MANUAL_ENTRY_SHARE_SQL),
    ("late_punch_drops", sql.LATE_PUNCH_DROPS_SQL),
    ("device_daily_load", sql.DEVICE_DAILY_LOAD_SQL),
    ("punch_gap_sessions", sql.PUNCH_GAP_SESSIONS_SQL),
    ("buddy_punch_pairs", sql.BUDDY_PUNCH_PAIRS_SQL),
    ("period_headcount", sql.PERIOD_HEADCOUNT_SQL),
]


@pytest.mark.parametrize("name,text", CASES, ids=[c[0] for c in CASES])
def test_feed_query_matches_sql(spark, small, name, text):
    compare(getattr(q, name)(spark, small), text, small)


@pytest.mark.parametrize("name,text", CASES, ids=[c[0] for c in CASES])
def test_feed_query_matches_sql_on_odd_rows(spark, odd, name, text):
    compare(getattr(q, name)(spark, odd), text, odd)


def test_present_counts_keep_their_bound(spark, small):
    exact = {(r.cohort, r.study_date, r.period): r.present for r in q.period_headcount(spark, small).collect()}
    counted = q.approx_daily_present(spark, small).collect()
    assert len(counted) == len(exact)
    assert all(abs(r.present - exact[r.cohort, r.study_date, r.period]) <= 0.05 * exact[r.cohort, r.study_date, r.period] for r in counted)
