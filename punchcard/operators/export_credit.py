"""Crediting export punches to roster students when a class has namesakes.

An export carries names only. The row as a whole tells more: its punch times
agree with one student's records in the feed. A row is therefore credited once,
by the number found for it or else by a name that only one student of the class
carries, and all of its punches follow it. Only the small table of rows meets
the roster; punches are reduced to session bounds before they meet the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.operators.credit import sessions_from_minutes, with_roster_student
from punchcard.operators.feed import label_minutes, session_minutes
from punchcard.operators.rules import Rules

ROW = ["source", "row_no"]


def students_of_rows(row_students: DataFrame, roster: DataFrame) -> DataFrame:
    """Who each export row is credited to: ``source, row_no, cohort, student_no, roster_name, status``.

    ``row_students`` holds each row's cohort, cleaned name and the number
    found for it, if any. ``status`` is null for a credited row, otherwise
    ``not_on_roster``, ``shared_name`` or ``number_not_on_roster``.
    """
    rows = row_students.select(*ROW, "cohort", "student_no", F.when(F.col("student_no").isNull(), F.col("name")).alias("clean_name"))
    return with_roster_student(rows, roster).select(*ROW, "cohort", "student_no", "roster_name", "status")


def identified_sessions(punches: DataFrame, owners: DataFrame, rules: Rules) -> DataFrame:
    """Judged sessions of the credited rows; a student's punches count together over all rows and files."""
    parts = session_minutes(label_minutes(punches.select(*ROW, "punch_ts"), rules), ROW)
    credited = owners.where(F.col("status").isNull()).select(*ROW, "cohort", "student_no", F.col("roster_name").alias("name"))
    return sessions_from_minutes(parts.join(credited, ROW), rules)


def uncredited_punches(punches: DataFrame, owners: DataFrame) -> DataFrame:
    """Every punch credited to nobody, with its place in the export and the reason."""
    left_over = owners.where(F.col("status").isNotNull()).select(*ROW, "student_no", F.col("status").alias("reason"))
    return punches.join(left_over, ROW).select(*ROW, "col", "seq", "cohort", "name", "student_no", "punch_ts", "reason")
