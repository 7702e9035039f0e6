"""Weekly totals of the export-based run, for every roster student.

Export sessions are credited by name: a session belongs to the one clean
roster student of its class with the same cleaned name. The weeks of a class
are the Mondays of the days its accepted exports cover, so a class gets a
row for every student in every week it exported, even with no sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions.timeparts import week_monday
from punchcard.operators.roster import match_by_name
from punchcard.operators.totals import MEASURES, complete_totals, weekly_totals


def credit_export_sessions(sessions: DataFrame, roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export sessions into credited ones (with ``student_no``) and unmatched ones (with ``reason``)."""
    matched = match_by_name(sessions, roster, "name")
    credited = matched.where(F.col("matched_no").isNotNull()).withColumnRenamed("matched_no", "student_no").drop(
        "match_reason"
    )
    unmatched = matched.where(F.col("match_reason").isNotNull()).select(
        "cohort", "name", "study_date", "period", "is_valid", F.col("match_reason").alias("reason")
    )
    return credited, unmatched


def cohort_weeks(headers: DataFrame) -> DataFrame:
    """Mondays of every day that an accepted export of the class covers."""
    return (
        headers.where(F.col("accepted") & (F.col("role") == "date"))
        .select("cohort", week_monday("study_date").alias("week_start"))
        .distinct()
    )


def file_weeks(headers: DataFrame) -> DataFrame:
    """Each accepted export file with the class and the Mondays of the days it covers."""
    return (
        headers.where(F.col("accepted") & (F.col("role") == "date"))
        .select("source", "cohort", week_monday("study_date").alias("week_start"))
        .distinct()
    )


def roster_weekly_totals(credited: DataFrame, roster: DataFrame, weeks: DataFrame) -> DataFrame:
    """One row per roster student and week of the class, zeros where nothing was credited."""
    totals = weekly_totals(credited, ["cohort", "student_no"])
    grid = roster.join(weeks, "cohort")
    return complete_totals(totals, grid).select("cohort", "student_no", "name", "week_start", *MEASURES)
