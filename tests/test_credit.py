"""Crediting records to students, and finding the student behind an export row; all rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

from punchcard.operators import credit
from punchcard.operators.rules import Rules

RECORD = "cohort string, student_no string, name string, punch_ts timestamp_ntz"


def _at(day: int, clock: str) -> datetime:
    return datetime.fromisoformat(f"2024-09-{day:02} {clock}")


def test_a_students_week_meets_the_roster_as_one_row(spark):
    """Number 1 is missing on one record; the class has two students named Li and one record of a stranger."""
    roster = spark.createDataFrame([("a", "1", "Wu"), ("a", "2", "Li"), ("a", "3", "Li")], "cohort string, student_no string, name string")
    records = [("a", "1", "Wu", _at(day, clock)) for day in (2, 3, 8) for clock in ("07:00", "07:50", "19:00")]
    records += [("a", None, "Wu", _at(2, "20:00")), ("a", None, "Li", _at(2, "07:00")), ("a", "9", "Xu", _at(2, "07:00"))]
    records += [("a", "2", "Li", _at(9, "07:00"))]
    feed, rules = spark.createDataFrame(records, RECORD), Rules.default()
    weeks = credit.credited_weeks(feed, roster, rules).collect()
    assert sorted((r.student_no, r.week_start.day) for r in weeks) == [("1", 2), ("1", 2), ("2", 9)]
    sessions = credit.credited_sessions(feed, roster, rules).collect()
    assert sorted((r.student_no, r.study_date.day, r.period, r.duration_min) for r in sessions) == [
        ("1", 2, "evening", 60), ("1", 2, "morning", 50), ("1", 3, "evening", 0), ("1", 3, "morning", 50),
        ("1", 8, "evening", 0), ("1", 8, "morning", 50), ("2", 9, "morning", 0),
    ]
    reasons = credit.unmatched_records(feed.selectExpr("*", "hash(punch_ts, name) punch_id"), roster, rules).collect()
    assert sorted((r.name, r.reason) for r in reasons) == [("Li", "shared_name"), ("Xu", "number_not_on_roster")]
