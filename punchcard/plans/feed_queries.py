"""Queries over the punch feed, each a function of ``(spark, base)``.

``base`` is the folder that holds the stored tables. Queries that the
attendance office runs as jobs write their results through a ``RunFolder``;
the others return a lazy DataFrame for the caller to show, save or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.text import trimmed_or_null
from punchcard.operators import analytics, feed
from punchcard.operators.rules import Rules
from punchcard.operators.totals import weekly_totals
from punchcard.plans.workspace import RunFolder
from punchcard.sources import tables


def load_rules(spark: SparkSession, base: str) -> Rules:
    return Rules.from_table(tables.study_rules(spark, base))


def sessions_of_feed(spark: SparkSession, base: str) -> DataFrame:
    """Judged sessions of the feed, lazily (see ``punch_sessions`` for the written table)."""
    return feed.feed_sessions(tables.punch_log(spark, base), load_rules(spark, base))


def distinct_punches(spark: SparkSession, base: str) -> DataFrame:
    """One row per punch record, with how many times the feed delivered it."""
    return feed.distinct_punches(tables.punch_log(spark, base))


def label_periods(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct punch labelled morning, evening or neither by its minute of the day."""
    return feed.labelled_punches(tables.punch_log(spark, base), load_rules(spark, base))


def punch_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Judged study sessions, written as a table partitioned by study date."""
    run = RunFolder(spark, "punch_sessions")
    return run.write("sessions", sessions_of_feed(spark, base), partition_by=["study_date"])


def session_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Session start, end, record count and length, before judging."""
    return feed.feed_session_bounds(tables.punch_log(spark, base), load_rules(spark, base))


def invalid_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Invalid sessions with their shortfall; valid and invalid are written as two tables."""
    sessions = sessions_of_feed(spark, base)
    valid, invalid = feed.split_sessions(sessions)
    run = RunFolder(spark, "split_sessions")
    run.write("valid_sessions", valid, partition_by=["study_date"])
    written = run.write("invalid_sessions", invalid, partition_by=["study_date"])
    return feed.invalid_sessions(written)


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Valid-session counts per period for least lengths 30, 35, ..., 90 minutes."""
    return analytics.threshold_sweep(sessions_of_feed(spark, base))


def period_edge_variants(spark: SparkSession, base: str) -> DataFrame:
    """Session and valid counts under three readings of the period end."""
    records = feed.bound_records(tables.punch_log(spark, base).select("cohort", "student_no", "punch_ts"))
    return analytics.period_edge_variants(records, load_rules(spark, base))


def out_of_period_punches(spark: SparkSession, base: str) -> DataFrame:
    """Per student and day, the distinct punches outside every study period."""
    rules = load_rules(spark, base)
    log = tables.punch_log(spark, base).select("punch_id", "cohort", "student_no", "punch_ts")
    outside = log.where(rules.period_of(feed.minute_of_day("punch_ts")).isNull()).dropDuplicates(["punch_id"])
    return (
        outside.withColumn("student_no", trimmed_or_null("student_no"))
        .withColumn("study_date", F.to_date("punch_ts"))
        .groupBy("cohort", "student_no", "study_date")
        .agg(
            F.count(F.lit(1)).alias("punches"),
            F.min("punch_ts").alias("first_ts"),
            F.max("punch_ts").alias("last_ts"),
        )
    )


def student_session_totals(spark: SparkSession, base: str) -> DataFrame:
    """The five measures per student over the whole feed."""
    return analytics.student_totals(sessions_of_feed(spark, base))


def cohort_session_totals(spark: SparkSession, base: str) -> DataFrame:
    """Students with a session and the five measures per class."""
    return analytics.cohort_totals(sessions_of_feed(spark, base))


def overall_session_totals(spark: SparkSession, base: str) -> DataFrame:
    """One row of grand totals over every session of the feed."""
    return analytics.overall_totals(sessions_of_feed(spark, base))


def weekly_student_totals(spark: SparkSession, base: str) -> DataFrame:
    """The five measures per student and Monday-started week, without a roster."""
    return weekly_totals(sessions_of_feed(spark, base), ["cohort", "student_no"])


def invalid_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per class, week and period: sessions by reason."""
    return analytics.invalid_reason_counts(sessions_of_feed(spark, base))


def first_punch_of_day(spark: SparkSession, base: str) -> DataFrame:
    """Arrival minute of every session and how long after the period start it was."""
    rules = load_rules(spark, base)
    return analytics.first_punch_of_day(feed.feed_sessions(tables.punch_log(spark, base), rules), rules)


def session_gap_check(spark: SparkSession, base: str) -> DataFrame:
    """Longest gap between consecutive distinct punch minutes of each session."""
    return analytics.session_gaps(tables.punch_log(spark, base), load_rules(spark, base))


def weekday_period_rates(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, valid share and mean length per class, weekday and period."""
    return analytics.weekday_period_rates(sessions_of_feed(spark, base))


def arrival_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Session starts in ten-minute bins for each period."""
    return analytics.arrival_histogram(sessions_of_feed(spark, base))


def cohort_week_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Valid and invalid totals by class-week-period, class-week, class and overall."""
    return analytics.cohort_week_rollup(sessions_of_feed(spark, base))


def duration_median_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank median and upper quartile of session length."""
    return analytics.duration_quantiles_exact(sessions_of_feed(spark, base))


def approx_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of session length."""
    return analytics.duration_quantiles_approx(sessions_of_feed(spark, base))


def full_study_days(spark: SparkSession, base: str) -> DataFrame:
    """Per student and week, days with both a valid morning and a valid evening."""
    return analytics.full_study_days(sessions_of_feed(spark, base))


def longest_valid_streak(spark: SparkSession, base: str) -> DataFrame:
    """Longest run of consecutive days with a valid session, per student and period."""
    return analytics.longest_valid_streak(sessions_of_feed(spark, base))


def repeated_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered more than once, per class and punch date."""
    return analytics.repeated_deliveries(tables.punch_log(spark, base))


def late_records(spark: SparkSession, base: str) -> DataFrame:
    """Records that reached the feed after their week had ended."""
    late = tables.punch_log(spark, base).where(analytics.after_week())
    return analytics.late_records(feed.distinct_punches(late))


def manual_entry_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of in-period punches entered by staff, per class and week."""
    return analytics.manual_entry_share(distinct_punches(spark, base), load_rules(spark, base))


def late_punch_drops(spark: SparkSession, base: str) -> DataFrame:
    """Records more than 48 hours late, which live totals leave out."""
    late = tables.punch_log(spark, base).where(analytics.too_late())
    return analytics.late_punch_drops(feed.distinct_punches(late))


def feed_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 99th percentile of feed delay per source type and day."""
    return analytics.feed_lag_quantiles(distinct_punches(spark, base))


def device_daily_load(spark: SparkSession, base: str) -> DataFrame:
    """Per device and day: records, students and the busiest ten minutes."""
    return analytics.device_daily_load(distinct_punches(spark, base))


def punch_gap_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sittings: each student's punches split where more than 30 minutes pass."""
    return analytics.gap_sittings(distinct_punches(spark, base))


def buddy_punch_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Student pairs punching on one device within ten seconds on at least three days."""
    return analytics.buddy_punch_pairs(distinct_punches(spark, base))


def _present_records(spark: SparkSession, base: str) -> DataFrame:
    rules = load_rules(spark, base)
    log = tables.punch_log(spark, base).select("punch_id", "cohort", "student_no", "punch_ts")
    labelled = feed.label_minutes(log, rules)
    return feed.in_period(labelled).withColumn("student_no", trimmed_or_null("student_no"))


def approx_daily_present(spark: SparkSession, base: str) -> DataFrame:
    """Distinct students present per class, day and period, as a double.

    A group has some dozens of students, too few for a sketch to keep its
    error bound; they are counted exactly after a map-side distinct.
    """
    recs = _present_records(spark, base)
    return recs.groupBy("cohort", "study_date", "period").agg(
        F.count_distinct("student_no").cast("double").alias("present")
    )


def approx_weekly_active(spark: SparkSession, base: str) -> DataFrame:
    """Students with a valid session per class and week, as a double; counted exactly, like the daily figure."""
    sessions = sessions_of_feed(spark, base).where(F.col("is_valid"))
    return (
        sessions.withColumn("week_start", F.trunc("study_date", "week"))
        .groupBy("cohort", "week_start")
        .agg(F.count_distinct("student_no").cast("double").alias("active"))
    )


def period_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct students present and unbound records per class, day and period."""
    recs = _present_records(spark, base)
    return recs.groupBy("cohort", "study_date", "period").agg(
        F.count_distinct("student_no").alias("present"),
        F.count_distinct(F.when(F.col("student_no").isNull(), F.col("punch_id"))).alias("unbound_records"),
    )
