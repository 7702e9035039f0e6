"""Counting judged sessions: per student, week, class or overall.

The five measures are the valid morning and evening sessions, their sum, the
invalid sessions and the minutes of the valid sessions. They are plain
conditional sums, so every grouping is a partial (map-side) aggregate
followed by one shuffle on the grouping keys.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.functions.timeparts import week_monday

MEASURES = ("valid_morning", "valid_evening", "valid_total", "invalid_total", "valid_minutes")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def measure_aggs() -> list[Column]:
    valid = F.col("is_valid")
    return [
        _count_if(valid & (F.col("period") == "morning")).alias("valid_morning"),
        _count_if(valid & (F.col("period") == "evening")).alias("valid_evening"),
        _count_if(valid).alias("valid_total"),
        _count_if(~valid).alias("invalid_total"),
        F.sum(F.when(valid, F.col("duration_min")).otherwise(F.lit(0))).cast("bigint").alias("valid_minutes"),
    ]


def session_totals(sessions: DataFrame, by: list[str] | tuple[str, ...]) -> DataFrame:
    """The five measures per group of ``by`` (all sessions when ``by`` is empty)."""
    if by:
        return sessions.groupBy(*by).agg(*measure_aggs())
    return sessions.agg(*measure_aggs())


def with_week(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("week_start", week_monday("study_date"))


def weekly_totals(sessions: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """The five measures per key and Monday-started week."""
    return session_totals(with_week(sessions), [*keys, "week_start"])


def span_weeks(first_day: date, last_day: date) -> Column:
    """Array of the Mondays of the weeks touching ``first_day`` .. ``last_day``.

    The span is a parameter of the run, so the array is bounded by its length
    in weeks; exploding it next to each student builds the student-by-week
    grid row by row, without a join.
    """
    start = first_day - timedelta(days=first_day.weekday())
    return F.sequence(F.lit(start), F.lit(last_day), F.expr("INTERVAL 7 DAYS"))


def span_dates(first_day: date, last_day: date) -> Column:
    """Array of every calendar day of the span."""
    return F.sequence(F.lit(first_day), F.lit(last_day))


def with_span_weeks(students: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """One row per student and week of the span."""
    return students.withColumn("week_start", F.explode(span_weeks(first_day, last_day)))


def complete_totals(totals: DataFrame, grid: DataFrame, *more: str) -> DataFrame:
    """Give every student-week of ``grid`` its totals, zeros where nothing was recorded.

    ``grid`` holds ``cohort, student_no, name, week_start``; ``totals`` rows
    outside the grid are dropped, so callers pass only credited sessions.
    Columns ``more`` of both belong to the key as well.
    """
    joined = grid.join(
        totals.drop("name") if "name" in totals.columns else totals,
        ["cohort", "student_no", "week_start", *more],
        "left",
    )
    return joined.select(
        "cohort",
        "student_no",
        "name",
        "week_start",
        *more,
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
    )
