"""Roster cleaning and the roster-matched weekly reports of the punch feed.

Each public function takes ``(spark, base)``; ``base`` is the folder with the
stored tables. ``punch_feed_weekly_job`` is the weekly job itself and writes
its tables; the rest are reports a class teacher reads from the same logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punchcard.functions.text import clean_text
from punchcard.operators import credit, forecast, graph, patterns, roster
from punchcard.operators.totals import (
    MEASURES,
    complete_totals,
    span_dates,
    weekly_totals,
    with_span_weeks,
)
from punchcard.plans.feed_queries import load_rules
from punchcard.plans.term import AUTUMN_2024, Term
from punchcard.plans.workspace import RunFolder, shared_folder
from punchcard.sources import tables


def clean_names(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw name text of rosters, feed and export name cells, with its cleaned form."""
    raw = (
        tables.student_roster(spark, base).select(F.col("name").alias("raw"))
        .unionByName(tables.punch_log(spark, base).select(F.col("name").alias("raw")))
        .unionByName(
            tables.export_rows(spark, base)
            .where(F.col("row_no") > 4)
            .select(F.get(F.col("cells"), 0).alias("raw"))
        )
    )
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", clean_text("raw").alias("clean"))


def clean_roster(spark: SparkSession, base: str) -> DataFrame:
    """One clean roster row per class and student number."""
    return roster.clean_roster(tables.student_roster(spark, base))


def roster_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Roster lines left out or merged, with the reason."""
    return roster.roster_rejects(tables.student_roster(spark, base))


def shared_roster_names(spark: SparkSession, base: str) -> DataFrame:
    """Names that two or more students of one class carry."""
    return roster.shared_names(clean_roster(spark, base))


def credited_feed_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Feed sessions credited to roster students (lazily)."""
    return credit.credited_sessions(tables.punch_log(spark, base), clean_roster(spark, base), load_rules(spark, base))


def punch_feed_weekly_job(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """The weekly job over the punch feed.

    Writes the credited sessions (partitioned by date), the weekly totals per
    roster student and week with a session, and the records credited to
    nobody with the reason; returns the weekly totals as written.
    """
    rules = load_rules(spark, base)
    feed, students = tables.punch_log(spark, base), clean_roster(spark, base)
    run = RunFolder(spark, "punch_feed_weekly_job", run_id)
    sessions = run.write_once(
        "sessions", lambda: credit.credited_sessions(feed, students, rules), partition_by=["study_date"]
    )
    run.write_once("unmatched_records", lambda: credit.unmatched_records(feed, students, rules))
    return run.write_once(
        "weekly_totals", lambda: weekly_totals(sessions, list(credit.CREDITED_KEYS)).select(
            "cohort", "student_no", "name", "week_start", *MEASURES
        )
    )


def complete_weekly_totals_for(spark: SparkSession, base: str, term: Term = AUTUMN_2024) -> DataFrame:
    """Weekly totals for every roster student and every week of ``term``."""
    sessions = credited_feed_sessions(spark, base)
    totals = weekly_totals(sessions, list(credit.CREDITED_KEYS))
    grid = with_span_weeks(clean_roster(spark, base), term.first_day, term.last_day)
    return complete_totals(totals, grid)


def complete_weekly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Weekly totals for every roster student and week of the term, zeros where nothing was recorded."""
    return complete_weekly_totals_for(spark, base)


def cohort_weekly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per class and week: roster size, students with a valid session, valid sessions and minutes."""
    ct = complete_weekly_totals(spark, base)
    return ct.groupBy("cohort", "week_start").agg(
        F.count(F.lit(1)).alias("roster_size"),
        F.sum(F.when(F.col("valid_total") > 0, 1).otherwise(0)).cast("bigint").alias("active"),
        F.sum("valid_total").cast("bigint").alias("valid_total"),
        F.sum("valid_minutes").cast("bigint").alias("valid_minutes"),
    ).select(
        "cohort",
        "week_start",
        "roster_size",
        "active",
        (F.col("active") / F.col("roster_size")).cast("double").alias("active_share"),
        "valid_total",
        "valid_minutes",
    )


def zero_valid_students(spark: SparkSession, base: str) -> DataFrame:
    """Roster students with no valid session in a week."""
    ct = complete_weekly_totals(spark, base)
    return ct.where(F.col("valid_total") == 0).select("cohort", "student_no", "name", "week_start", "invalid_total")


def weekly_rank_in_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Competition rank of each roster student in the class each week.

    Students are first counted per distinct score (valid sessions, valid
    minutes) of a class and week; the window then runs over those scores,
    whose number a week's minutes bound, not over the class's students.
    """
    ct = complete_weekly_totals(spark, base).select("cohort", "student_no", "week_start", "valid_total", "valid_minutes")
    scores = ct.groupBy("cohort", "week_start", "valid_total", "valid_minutes").agg(F.count(F.lit(1)).alias("n"))
    w = (
        Window.partitionBy("cohort", "week_start")
        .orderBy(F.col("valid_total").desc(), F.col("valid_minutes").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = scores.withColumn("rank", (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int")).drop("n")
    return ct.join(ranked, ["cohort", "week_start", "valid_total", "valid_minutes"]).select(
        "cohort", "student_no", "week_start", "valid_total", "valid_minutes", "rank"
    )


def top_students_by_cohort(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` roster students of each class with the most valid minutes over the term.

    The filter on ``row_number`` lets Spark keep only each class's top rows
    in every task before the shuffle, so a large class costs ``k`` rows per
    task downstream.
    """
    ct = complete_weekly_totals(spark, base)
    per_student = ct.groupBy("cohort", "student_no", "name").agg(
        F.sum("valid_minutes").cast("bigint").alias("valid_minutes"),
        F.sum("valid_total").cast("bigint").alias("valid_total"),
    )
    w = Window.partitionBy("cohort").orderBy(
        F.col("valid_minutes").desc(), F.col("valid_total").desc(), F.col("student_no").asc()
    )
    return (
        per_student.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("cohort", F.col("position").cast("int"), "student_no", "name", "valid_minutes", "valid_total")
    )


def week_over_week_change(spark: SparkSession, base: str, term: Term = AUTUMN_2024) -> DataFrame:
    """Change in valid sessions and minutes against the week before, per roster student."""
    ct = complete_weekly_totals_for(spark, base, term)
    w = Window.partitionBy("cohort", "student_no").orderBy("week_start")
    return (
        ct.withColumn("prev_valid", F.lag("valid_total").over(w))
        .withColumn("prev_minutes", F.lag("valid_minutes").over(w))
        .where(F.col("week_start") > F.lit(term.first_monday))
        .select(
            "cohort",
            "student_no",
            "week_start",
            "valid_total",
            (F.col("valid_total") - F.col("prev_valid")).cast("bigint").alias("delta_valid"),
            (F.col("valid_minutes") - F.col("prev_minutes")).cast("bigint").alias("delta_minutes"),
        )
    )


def attendance_calendar(spark: SparkSession, base: str, term: Term = AUTUMN_2024) -> DataFrame:
    """Status of every roster student for every day and period of the term."""
    rules = load_rules(spark, base)
    sessions = credited_feed_sessions(spark, base).select(
        "cohort", "student_no", "study_date", "period", "is_valid", "duration_min"
    )
    grid = (
        clean_roster(spark, base)
        .withColumn("study_date", F.explode(span_dates(term.first_day, term.last_day)))
        .withColumn("period", F.explode(F.array(*[F.lit(p) for p in rules.periods])))
    )
    joined = grid.join(sessions, ["cohort", "student_no", "study_date", "period"], "left")
    status = (
        F.when(F.col("is_valid").isNull(), F.lit("absent"))
        .when(F.col("is_valid"), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    return joined.select("cohort", "student_no", "study_date", "period", status.alias("status"), "duration_min")


def attendance_trend_slope(spark: SparkSession, base: str, term: Term = AUTUMN_2024) -> DataFrame:
    """Least-squares trend of weekly valid sessions per roster student, with the recent level."""
    ct = complete_weekly_totals_for(spark, base, term)
    x = (F.datediff(F.col("week_start"), F.lit(term.first_monday)) / 7).cast("double")
    y = F.col("valid_total").cast("double")
    last4 = term.weeks - 4
    agg = ct.withColumn("x", x).withColumn("y", y).groupBy("cohort", "student_no", "name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.when(F.col("x") >= last4, F.col("valid_total")).otherwise(0)).cast("bigint").alias("last4_valid"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return agg.select(
        "cohort",
        "student_no",
        "name",
        slope.cast("double").alias("slope"),
        (F.col("sy") / F.col("n")).cast("double").alias("mean_valid"),
        "last4_valid",
    )


def weekly_absence_forecast(spark: SparkSession, base: str, term: Term = AUTUMN_2024) -> DataFrame:
    """Chance of a week without valid study per roster student, from earlier weeks only."""
    from datetime import timedelta

    ct = complete_weekly_totals_for(spark, base, term)
    first_week = term.first_monday + timedelta(days=28)
    return forecast.absence_forecast(ct, first_week)


def identity_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of student numbers and names that roster lines and records link."""
    shared_folder(spark)
    return graph.identity_components(tables.student_roster(spark, base), tables.punch_log(spark, base))


def attendance_pattern_clusters(spark: SparkSession, base: str, term: Term = AUTUMN_2024, k: int = 4) -> DataFrame:
    """Roster students grouped into ``k`` habits by weekday-and-period attendance over the term."""
    shared_folder(spark)
    rules = load_rules(spark, base)
    periods = list(rules.periods)
    features = patterns.weekly_pattern_features(
        credited_feed_sessions(spark, base), clean_roster(spark, base), periods, term.first_day, term.last_day
    )
    return patterns.pattern_clusters(features, periods, k=k)
