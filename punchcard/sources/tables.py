"""Readers for the stored attendance tables.

Each table is one Parquet dataset under a base folder. Readers only name the
table; column pruning and filter pushdown are left to Catalyst, which narrows
each scan to the columns and predicates the query actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PUNCH_LOG = "punch_log"
STUDENT_ROSTER = "student_roster"
EXPORT_ROWS = "export_rows"
STUDY_RULES = "study_rules"
ROSTER_VERSIONS = "roster_versions"
PROPOSED_RULES = "proposed_rules"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def punch_log(spark: SparkSession, base: str) -> DataFrame:
    """The app's punch feed: one row per delivered record (copies share punch_id)."""
    return read_table(spark, base, PUNCH_LOG)


def student_roster(spark: SparkSession, base: str) -> DataFrame:
    """Parsed roster CSV lines: cohort, roster_file, line_no, name, student_no."""
    return read_table(spark, base, STUDENT_ROSTER)


def export_rows(spark: SparkSession, base: str) -> DataFrame:
    """Worksheet rows of the downloaded exports, one row per sheet row."""
    return read_table(spark, base, EXPORT_ROWS)


def study_rules(spark: SparkSession, base: str) -> DataFrame:
    """The study periods: window in minutes after midnight and least length."""
    return read_table(spark, base, STUDY_RULES)


def roster_versions(spark: SparkSession, base: str) -> DataFrame:
    """Parsed lines of the successive roster files of each class, with the day each was saved."""
    return read_table(spark, base, ROSTER_VERSIONS)


def proposed_rules(spark: SparkSession, base: str) -> DataFrame:
    """Study rules proposed for single classes, at most one per class and period."""
    return read_table(spark, base, PROPOSED_RULES)
