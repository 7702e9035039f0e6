"""Queries over the spreadsheet exports, each a function of ``(spark, base)``.

They expose the stages of the export ingest (header roles, student rows,
cells, newest-download selection, tokens, parsed punches, rejects), the
ingest job itself, the sessions judged from the exports, and the reports
that compare exports with the roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.text import strip_all_space
from punchcard.functions.timeparts import week_monday
from punchcard.operators import exports, feed, roster
from punchcard.operators.names import near_matches
from punchcard.plans.feed_queries import load_rules
from punchcard.plans.term import AUTUMN_2024, Term
from punchcard.plans.workspace import RunFolder
from punchcard.sources import tables

CELL_COLUMNS = ("source", "row_no", "col", "cohort", "name", "study_date", "cell")


def stages(spark: SparkSession, base: str) -> exports.ExportStages:
    return exports.ingest(tables.export_rows(spark, base))


def export_header_columns(spark: SparkSession, base: str) -> DataFrame:
    """Role of every header cell of every export, and whether the file is usable."""
    h = stages(spark, base).headers
    return h.select("source", "col", "label", "role", "study_date", "accepted")


def export_student_rows(spark: SparkSession, base: str) -> DataFrame:
    """Student rows of accepted exports with names filled inside vertical merges."""
    s = stages(spark, base).students
    return s.select("source", "row_no", "cohort", "raw_name", "name", "filled")


def export_cells(spark: SparkSession, base: str) -> DataFrame:
    """One row per student row and day of each accepted export (the melt)."""
    return stages(spark, base).cells.select(*CELL_COLUMNS)


def latest_export_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells of the newest download per class folder and day, blanks included."""
    return stages(spark, base).latest.select(*CELL_COLUMNS)


def nonempty_cells(spark: SparkSession, base: str) -> DataFrame:
    """Newest-download cells that hold anything after cleaning."""
    return exports.nonempty(stages(spark, base).latest).select(*CELL_COLUMNS)


def cell_time_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Clock-time tokens of every non-empty cell, numbered in order."""
    return stages(spark, base).tokens


def parse_punch_times(spark: SparkSession, base: str) -> DataFrame:
    """Each token as a punch timestamp, or rejected as an impossible time."""
    return stages(spark, base).parsed.select(
        "source", "row_no", "col", "seq", "cohort", "name", "punch_ts", "reason"
    )


def export_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Unusable export files, rows and tokens with the reason."""
    return stages(spark, base).rejects


def export_ingest_job(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Read the exports into one clean punch per row.

    Writes the punches (partitioned by date) and the rejects; returns the
    punches as written.
    """
    st = stages(spark, base)
    run = RunFolder(spark, "export_ingest_job", run_id)
    run.write_once("rejects", lambda: st.rejects)
    punches = st.punches.withColumn("punch_date", F.to_date("punch_ts"))
    written = run.write_once("punches", lambda: punches, partition_by=["punch_date"])
    return written.select("cohort", "name", "punch_ts", "source")


def sessions_of_exports(spark: SparkSession, base: str) -> DataFrame:
    """Judged sessions per class, cleaned name, day and period from the exports."""
    rules = load_rules(spark, base)
    return feed.sessions_from_clock(stages(spark, base).parsed, rules, ("cohort", "name"))


def export_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Judged study sessions from the exports, one per class member name, day and period."""
    s = sessions_of_exports(spark, base)
    return s.select("cohort", "name", "study_date", "period", "start_ts", "end_ts", "duration_min", "is_valid", "reason")


def superseded_export_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells of downloads replaced by a newer file for the same days, and whether they changed."""
    st = stages(spark, base)
    cells = st.cells
    old = cells.join(st.latest.select("source", "row_no", "col"), ["source", "row_no", "col"], "left_anti")
    old = old.withColumn("folder", exports.folder_of(F.col("source")))
    old = old.join(st.winners, ["folder", "study_date"])
    newer = (
        st.latest.where(F.col("cell").isNotNull())
        .groupBy("source", "name", "study_date")
        .agg(F.array_sort(F.collect_list(F.struct("row_no", "cell"))).alias("parts"))
        .select(
            F.col("source").alias("winner"),
            "name",
            "study_date",
            F.array_join(F.transform("parts", lambda p: p["cell"]), "\n").alias("newer_cell"),
        )
    )
    joined = old.join(newer, ["winner", "name", "study_date"], "left")

    def squeeze(c):
        return F.coalesce(strip_all_space(c), F.lit(""))

    return joined.select(
        "source",
        "row_no",
        "col",
        "name",
        "study_date",
        "cell",
        F.col("winner").alias("newer_source"),
        "newer_cell",
        (squeeze(F.col("cell")) != squeeze(F.col("newer_cell"))).alias("changed"),
    )


def export_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """One line per downloaded export file with what the ingest made of it."""
    rows = tables.export_rows(spark, base)
    st = exports.ingest(rows)
    files = rows.groupBy("source").agg(
        F.any_value("cohort").alias("cohort"), F.any_value("modified_at").alias("modified_at")
    )
    acc = st.headers.groupBy("source").agg(F.bool_or("accepted").alias("accepted"))
    dates = (
        st.headers.where(F.col("accepted") & (F.col("role") == "date"))
        .groupBy("source")
        .agg(
            F.min("study_date").alias("first_date"),
            F.max("study_date").alias("last_date"),
            F.count_distinct("study_date").alias("days"),
        )
    )
    students = st.students.groupBy("source").agg(F.count(F.lit(1)).alias("student_rows"))
    filled = st.cells.where(F.col("cell").isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("nonempty_cells")
    )
    rej = st.rejects.groupBy("source").agg(F.count(F.lit(1)).alias("rejects"))
    covered = (
        st.headers.where(F.col("accepted") & (F.col("role") == "date"))
        .select("source", "study_date")
        .distinct()
        .withColumn("folder", exports.folder_of(F.col("source")))
        .join(st.winners, ["folder", "study_date"])
        .groupBy("source")
        .agg(F.bool_and(F.col("winner") != F.col("source")).alias("superseded"))
    )
    out = (
        files.join(acc, "source", "left")
        .join(dates, "source", "left")
        .join(students, "source", "left")
        .join(filled, "source", "left")
        .join(rej, "source", "left")
        .join(covered, "source", "left")
    )
    return out.select(
        "source",
        "cohort",
        "modified_at",
        F.coalesce("accepted", F.lit(False)).alias("accepted"),
        "first_date",
        "last_date",
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        F.coalesce("student_rows", F.lit(0)).cast("bigint").alias("student_rows"),
        F.coalesce("nonempty_cells", F.lit(0)).cast("bigint").alias("nonempty_cells"),
        F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects"),
        F.coalesce("superseded", F.lit(False)).alias("superseded"),
    )


def missing_export_days_for(spark: SparkSession, base: str, term: Term = AUTUMN_2024) -> DataFrame:
    """Days of ``term`` that no accepted export of a class folder covers."""
    h = stages(spark, base).headers.where(F.col("accepted"))
    folders = h.select(exports.folder_of(F.col("source")).alias("folder"), "cohort").distinct()
    covered = (
        h.where(F.col("role") == "date")
        .select(exports.folder_of(F.col("source")).alias("folder"), "study_date")
        .distinct()
    )
    days = folders.withColumn("study_date", F.explode(F.sequence(F.lit(term.first_day), F.lit(term.last_day))))
    return days.join(covered, ["folder", "study_date"], "left_anti").select(
        "folder", "cohort", "study_date", week_monday("study_date").alias("week_start")
    )


def missing_export_days(spark: SparkSession, base: str) -> DataFrame:
    """Days of the term that no accepted export of a class folder covers."""
    return missing_export_days_for(spark, base)


def _clean_roster(spark: SparkSession, base: str) -> DataFrame:
    return roster.clean_roster(tables.student_roster(spark, base))


def matched_export_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Export sessions with ``matched_no`` and ``match_reason`` from the clean roster."""
    return roster.match_by_name(sessions_of_exports(spark, base), _clean_roster(spark, base), "name")


def attach_roster(spark: SparkSession, base: str) -> DataFrame:
    """Export sessions credited to the one roster student of the class with the name."""
    m = matched_export_sessions(spark, base).where(F.col("matched_no").isNotNull())
    return m.select(
        "cohort",
        F.col("matched_no").alias("student_no"),
        "name",
        "study_date",
        "period",
        "duration_min",
        "is_valid",
    )


def unmatched_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Export sessions credited to nobody, with why."""
    m = matched_export_sessions(spark, base).where(F.col("match_reason").isNotNull())
    return m.select("cohort", "name", "study_date", "period", "is_valid", F.col("match_reason").alias("reason"))


def names_not_on_roster(spark: SparkSession, base: str) -> DataFrame:
    """Export names no roster student of the class carries, with the attendance at stake."""
    u = unmatched_sessions(spark, base).where(F.col("reason") == "not_on_roster")
    return u.groupBy("cohort", "name").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("is_valid").cast("int")).cast("bigint").alias("valid"),
        F.min("study_date").alias("first_date"),
        F.max("study_date").alias("last_date"),
    )


def students_missing_from_exports(spark: SparkSession, base: str) -> DataFrame:
    """Roster students whose name appears in no accepted export of their class."""
    seen = stages(spark, base).students.where(F.col("name").isNotNull()).select("cohort", "name").distinct()
    return _clean_roster(spark, base).join(seen, ["cohort", "name"], "left_anti").select(
        "cohort", "student_no", "name"
    )


def name_near_matches(spark: SparkSession, base: str) -> DataFrame:
    """Roster students one edit away from an export name that is not on the roster."""
    names = names_not_on_roster(spark, base).select("cohort", "name")
    return near_matches(names, _clean_roster(spark, base))
