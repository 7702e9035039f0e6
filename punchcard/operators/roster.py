"""Class rosters: cleaning, rejects and matching names to student numbers.

A roster line gives a student's name and number. Lines come from CSV files
that users type by hand, so names carry invisible characters, numbers carry
spaces, lines are repeated and two students of a class may share a name.

Everything is a grouped aggregate over ``(cohort, student_no)`` joined back
to the lines: no window puts a whole class, or a run of identical lines, in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions.text import clean_text, strip_all_space

ROSTER_COLUMNS = ("cohort", "student_no", "name")


def cleaned_lines(roster_lines: DataFrame) -> DataFrame:
    """Roster lines with ``name`` cleaned and ``student_no`` stripped of white space."""
    return roster_lines.select(
        "cohort",
        "roster_file",
        "line_no",
        clean_text("name").alias("name"),
        strip_all_space("student_no").alias("student_no"),
    )


def _number_summary(lines: DataFrame) -> DataFrame:
    usable = lines.where(F.col("name").isNotNull() & F.col("student_no").isNotNull())
    return usable.groupBy("cohort", "student_no").agg(
        F.min("name").alias("name_lo"),
        F.max("name").alias("name_hi"),
        F.min(F.struct("roster_file", "line_no")).alias("first_line"),
    )


def clean_roster(roster_lines: DataFrame) -> DataFrame:
    """One row per class and student number with its cleaned name.

    Lines without a name or number are left out; a number that carries two
    different names in its class is left out entirely. Two numbers may share
    a name.
    """
    summary = _number_summary(cleaned_lines(roster_lines))
    return summary.where(F.col("name_lo") == F.col("name_hi")).select(
        "cohort", "student_no", F.col("name_lo").alias("name")
    )


def roster_rejects(roster_lines: DataFrame) -> DataFrame:
    """Every roster line left out of ``clean_roster`` or merged into another.

    The first matching reason applies: ``no_name``, ``no_number``,
    ``conflicting_number`` (the number has two names in the class), then
    ``repeated`` (the same line appears earlier by file, then line number).
    """
    lines = cleaned_lines(roster_lines)
    summary = _number_summary(lines)
    joined = lines.join(summary, ["cohort", "student_no"], "left")
    reason = (
        F.when(F.col("name").isNull(), F.lit("no_name"))
        .when(F.col("student_no").isNull(), F.lit("no_number"))
        .when(F.col("name_lo") != F.col("name_hi"), F.lit("conflicting_number"))
        .when(F.struct("roster_file", "line_no") != F.col("first_line"), F.lit("repeated"))
    )
    return (
        joined.select("roster_file", "line_no", "cohort", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def shared_names(roster: DataFrame) -> DataFrame:
    """Names held by two or more student numbers of one class, with those numbers."""
    return (
        roster.groupBy("cohort", "name")
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.array_sort(F.collect_list("student_no")).alias("student_nos"),
        )
        .where(F.col("students") >= 2)
    )


def name_index(roster: DataFrame) -> DataFrame:
    """Per class and name: how many students carry it, and the number if one does."""
    return roster.groupBy("cohort", "name").agg(
        F.count(F.lit(1)).alias("holders"),
        F.min("student_no").alias("only_student_no"),
    )


def match_by_name(df: DataFrame, roster: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``matched_no`` and ``match_reason`` to rows carrying a cohort and cleaned name.

    A name matches when exactly one roster student of the class carries it;
    otherwise ``match_reason`` says ``not_on_roster`` or ``shared_name``.
    """
    idx = name_index(roster).select(
        F.col("cohort").alias("_idx_cohort"),
        F.col("name").alias("_idx_name"),
        "holders",
        "only_student_no",
    )
    joined = df.join(
        idx,
        (F.col("cohort") == F.col("_idx_cohort")) & (F.col(name_col) == F.col("_idx_name")),
        "left",
    ).drop("_idx_cohort", "_idx_name")
    holders = F.coalesce(F.col("holders"), F.lit(0))
    return (
        joined.withColumn(
            "matched_no", F.when(holders == 1, F.col("only_student_no"))
        )
        .withColumn(
            "match_reason",
            F.when(holders == 0, F.lit("not_on_roster")).when(holders >= 2, F.lit("shared_name")),
        )
        .drop("holders", "only_student_no")
    )
