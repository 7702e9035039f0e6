"""The weekly attendance run over the exports, its reports and its stored totals.

``weekly_attendance_job`` reads the exports and the roster, judges sessions,
credits them to roster students by name and writes, each as an atomically
committed table or file set of its run: the credited sessions, the weekly
totals of every roster student, the rejects, the unmatched sessions, one
Markdown report and one Excel workbook per class and week. It then merges
the totals into the stored totals table, replacing the class-weeks it
covers, so a rerun replaces rather than adds. Started again with the same
``run_id`` after a stop, it skips every table already committed.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.timeparts import week_monday
from punchcard.operators import audits, credit, export_credit, exports, feed, weekly
from punchcard.operators.roster import clean_roster
from punchcard.operators.totals import MEASURES, complete_totals, weekly_totals
from punchcard.plans.feed_queries import load_rules, sessions_of_feed
from punchcard.plans.week_store import WeekStore
from punchcard.plans.workspace import RunFolder, shared_folder, stored
from punchcard.sinks.files import safe_name, write_files
from punchcard.sinks.markdown import weekly_reports
from punchcard.sinks.workbook_reports import stats_workbooks
from punchcard.sources import tables

TOTALS_KEY = ["cohort", "student_no", "week_start"]
TOTALS_SCHEMA = "cohort string, student_no string, name string, week_start date, " + ", ".join(f"{m} bigint" for m in MEASURES)
#: Feed records whose students one task totals as of every day, which takes many times the memory of their weeks.
RECORDS_A_TASK = 200_000


@dataclass
class WeeklyRun:
    """The lazily built results of one weekly run over a set of export rows."""

    stages: exports.ExportStages
    roster: DataFrame
    sessions: DataFrame
    credited: DataFrame
    unmatched: DataFrame
    weeks: DataFrame
    totals: DataFrame


def build_weekly(spark: SparkSession, rows: DataFrame, roster_lines: DataFrame, rules) -> WeeklyRun:
    st = exports.ingest(rows)
    roster = clean_roster(roster_lines)
    sessions = feed.sessions_from_clock(st.parsed, rules, ("cohort", "name"))
    credited, unmatched = weekly.credit_export_sessions(sessions, roster)
    weeks = weekly.cohort_weeks(st.headers)
    totals = weekly.roster_weekly_totals(credited, roster, weeks)
    return WeeklyRun(st, roster, sessions, credited, unmatched, weeks, totals)


def weekly_of(spark: SparkSession, base: str) -> WeeklyRun:
    return build_weekly(
        spark, tables.export_rows(spark, base), tables.student_roster(spark, base), load_rules(spark, base)
    )


def totals_store(spark: SparkSession, path: str | None = None) -> WeekStore:
    """The stored weekly totals, by default the ones that the weekly run keeps in the shared folder."""
    return WeekStore(spark, path or f"{shared_folder(spark)}/punchcard-store/weekly_totals", TOTALS_SCHEMA)


def _documents(reports: DataFrame, suffix: str) -> DataFrame:
    rel = F.concat_ws(
        "/", safe_name(F.col("cohort")), F.concat(F.col("week_start").cast("string"), F.lit(suffix))
    )
    return reports.select(rel.alias("rel_path"), "content")


def weekly_attendance_job_run(
    spark: SparkSession, base: str, run_id: str | None = None, store_path: str | None = None
) -> DataFrame:
    """Run the whole weekly job and return the weekly totals as written.

    Each table is derived from the one written before it (punches, then
    sessions, then totals, then reports), so every stage reads committed
    data and the export ingest runs once for the punches and once for the
    rejects.
    """
    rules = load_rules(spark, base)
    rows = tables.export_rows(spark, base)
    roster = clean_roster(tables.student_roster(spark, base))
    st = exports.ingest(rows)
    run = RunFolder(spark, "weekly_attendance_job", run_id)
    punches = run.write_once(
        "punches",
        lambda: st.punches.withColumn("punch_date", F.to_date("punch_ts")),
        partition_by=["punch_date"],
    )
    run.write_once("rejects", lambda: st.rejects)
    judged = feed.sessions_from_punches(punches, rules, ("cohort", "name"))
    credited, unmatched = weekly.credit_export_sessions(judged, roster)
    sessions = run.write_once(
        "sessions",
        lambda: credited.select(
            "cohort", "student_no", "name", "study_date", "period", "start_ts", "end_ts",
            "duration_min", "min_minutes", "is_valid", "reason",
        ),
        partition_by=["study_date"],
    )
    run.write_once("unmatched", lambda: unmatched)
    weeks = weekly.cohort_weeks(exports.header_columns(rows))
    totals = run.write_once("weekly_totals", lambda: weekly.roster_weekly_totals(sessions, roster, weeks))
    reports_root = f"{run.path}/reports"
    run.write_once(
        "markdown_files",
        lambda: write_files(_documents(weekly_reports(totals, sessions), ".md"), f"{reports_root}/markdown"),
    )
    run.write_once(
        "workbook_files",
        lambda: write_files(_documents(stats_workbooks(totals, sessions), ".xlsx"), f"{reports_root}/workbooks"),
    )
    totals_store(spark, store_path).merge(totals, weeks, ["cohort", "week_start"])
    return totals


def weekly_attendance_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole weekly run from exports and roster to totals, sessions, rejects and reports."""
    return weekly_attendance_job_run(spark, base)


def identified_attendance_job(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """The weekly run from the exports with namesakes told apart by their punch times in the feed.

    Writes the export punches, the student behind each export row, the
    sessions, the punches credited to nobody and the weekly totals of every
    roster student; returns the totals as written.
    """
    rules = load_rules(spark, base)
    rows = tables.export_rows(spark, base)
    roster = clean_roster(tables.student_roster(spark, base))
    run = RunFolder(spark, "identified_attendance_job", run_id)
    punches = run.write_once(
        "punches",
        lambda: exports.ingest(rows).parsed.where(F.col("punch_ts").isNotNull()).select(
            "source", "row_no", "col", "seq", "cohort", "name", "punch_ts"
        ),
    )
    owners = run.write_once(
        "row_students",
        lambda: export_credit.students_of_rows(audits.export_row_students(punches, tables.punch_log(spark, base)), roster),
    )
    run.write_once("uncredited_punches", lambda: export_credit.uncredited_punches(punches, owners))
    sessions = run.write_once(
        "sessions", lambda: export_credit.identified_sessions(punches, owners, rules), partition_by=["study_date"]
    )
    weeks = weekly.cohort_weeks(exports.header_columns(rows))
    return run.write_once("weekly_totals", lambda: weekly.roster_weekly_totals(sessions, roster, weeks))


def _reported_tables(spark: SparkSession, base: str, run: RunFolder) -> tuple[DataFrame, DataFrame]:
    """Weekly totals and credited sessions for reports, each written once, the totals from the written sessions."""
    w = weekly_of(spark, base)
    sessions = run.write("sessions", w.credited)
    return run.write("weekly_totals", weekly.roster_weekly_totals(sessions, w.roster, w.weeks)), sessions


def weekly_markdown_reports(spark: SparkSession, base: str) -> DataFrame:
    """One Markdown report per class and week, also written as ``.md`` files."""
    run = RunFolder(spark, "weekly_markdown_reports")
    reports = run.write("reports", weekly_reports(*_reported_tables(spark, base, run)))
    run.write_once("files", lambda: write_files(_documents(reports, ".md"), f"{run.path}/markdown"))
    return reports


def weekly_stats_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """One Excel statistics workbook per class and week, also written as ``.xlsx`` files."""
    run = RunFolder(spark, "weekly_stats_workbooks")
    books = run.write("workbooks", stats_workbooks(*_reported_tables(spark, base, run)))
    run.write_once("files", lambda: write_files(_documents(books, ".xlsx"), f"{run.path}/workbooks"))
    return books


def apply_export_batch(
    spark: SparkSession, store: WeekStore, seen_rows: DataFrame, batch_rows: DataFrame, roster_lines: DataFrame, rules
) -> None:
    """Upsert the totals of the class-weeks a batch of new export files covers.

    ``seen_rows`` are the worksheet rows of every file received so far (the
    batch included); the totals of the batch's class-weeks are recomputed
    from them and merged by (cohort, student_no, week_start).

    A class-week's totals depend only on the accepted files of that class
    covering a day of that week (they decide the newest download of each
    day), so only those files are read again: a batch costs the files of the
    weeks it touches, not everything received so far.
    """
    touched = weekly.cohort_weeks(exports.header_columns(batch_rows))
    relevant = (
        weekly.file_weeks(exports.header_columns(seen_rows))
        .join(touched, ["cohort", "week_start"], "left_semi")
        .select("source")
        .distinct()
    )
    # The ingest reads its rows in several branches; checkpoint the selection once.
    rows = seen_rows.join(relevant, "source", "left_semi").checkpoint()
    w = build_weekly(spark, rows, roster_lines, rules)
    new = stored(w.totals.join(touched, ["cohort", "week_start"], "left_semi"))
    store.merge(new, new, TOTALS_KEY)


def export_log_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Days and periods where export sessions and feed sessions of a roster student disagree."""
    w = weekly_of(spark, base)
    keys = ["cohort", "student_no", "study_date", "period"]
    ex = w.credited.select(
        *keys,
        F.col("start_ts").alias("export_start"),
        F.col("end_ts").alias("export_end"),
        F.col("is_valid").alias("export_valid"),
    )
    covered = (
        w.stages.headers.where(F.col("accepted") & (F.col("role") == "date"))
        .select("cohort", "study_date")
        .distinct()
    )
    fd = sessions_of_feed(spark, base).join(covered, ["cohort", "study_date"], "left_semi").select(
        *keys,
        F.col("start_ts").alias("feed_start"),
        F.col("end_ts").alias("feed_end"),
        F.col("is_valid").alias("feed_valid"),
    )
    j = ex.join(fd, keys, "full_outer")
    status = (
        F.when(F.col("feed_start").isNull(), F.lit("export_only"))
        .when(F.col("export_start").isNull(), F.lit("feed_only"))
        .when(
            (F.col("export_start") != F.col("feed_start"))
            | (F.col("export_end") != F.col("feed_end"))
            | (F.col("export_valid") != F.col("feed_valid")),
            F.lit("differs"),
        )
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *keys, "export_start", "export_end", "export_valid", "feed_start", "feed_end", "feed_valid", "status"
    )


def apply_feed_days(store: WeekStore, records: DataFrame, roster: DataFrame, rules, first_day, last_day) -> None:
    """Bring the stored complete weekly totals up to date with the feed, one batch per day of arrival.

    Days up to the last one recorded in the store are skipped, so the job
    goes on where it stopped. An empty store is filled with every student of
    the clean ``roster`` and every week of the span; afterwards a day replaces
    only the weeks in which it brought a punch, computed from all records
    received until then. Weeks outside the span have no rows.

    The records are read and credited once for all days. A student's week is
    then totalled as of each day that touches it, and the days take effect in
    the order of arrival.
    """
    monday = first_day - timedelta(days=first_day.weekday())
    span = [monday + timedelta(days=d) for d in range(0, (last_day - monday).days + 1, 7)]
    records = records.withColumn("arrived", F.to_date("received_at"))
    touched, received = defaultdict(set), 0
    for day, week, count in records.groupBy("arrived", week_monday(F.to_date("punch_ts"))).count().collect():
        touched[day].add(week)
        received += count
    days = sorted(d for d in touched if store.last_label is None or d.isoformat() > store.last_label)
    if store.last_label is None and days:
        touched[days[0]].update(span)
    days_of = {week: [d for d in days if week in touched[d]] for week in span}
    weeks = [w for w in span if days_of[w]]
    written = {}
    if weeks:
        # The outer bounds let the scan skip other records by their statistics.
        start, end = (F.lit(d).cast("timestamp_ntz") for d in (weeks[0], weeks[-1] + timedelta(days=7)))
        seen = records.where((F.col("arrived") <= F.lit(days[-1])) & (F.col("punch_ts") >= start) & (F.col("punch_ts") < end))
        parts = credit.credited_weeks(seen, roster, rules, "arrived")
        grid = roster.withColumn("week_start", F.explode(F.array(*map(F.lit, weeks))))
        steps = F.create_map(*[x for w in weeks for x in (F.lit(w), F.array(*map(F.lit, days_of[w])))])[F.col("week_start")]
        as_of = (
            parts.repartition(received // RECORDS_A_TASK + 1, "cohort", "student_no")
            .withColumn("day", F.explode(F.filter(steps, lambda d: d >= F.col("arrived"))))
            .drop("arrived")
        )
        totals = weekly_totals(credit.sessions_of_weeks(as_of, rules, "day"), [*credit.CREDITED_KEYS, "day"])
        written = store.write_steps(complete_totals(totals, grid.withColumn("day", F.explode(steps)), "day"), "day")
    for day in days:
        store.commit({w: written.get((day, w)) for w in weeks if w in touched[day]}, day.isoformat())
