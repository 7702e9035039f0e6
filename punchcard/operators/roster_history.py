"""Successive roster files of a class: what changed, and who was listed when.

A version of a class's roster is everything the class saved on one day, in
however many files. A version is in force from its day until the next one;
the first also covers the days before it. Student numbers link records to
versions, so a student who changes class is followed from day to day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.text import strip_all_space
from punchcard.operators.feed import (
    SESSION_COLUMNS,
    SESSION_KEYS,
    bound_records,
    bounds_from_minutes,
    judge,
    label_minutes,
    session_minutes,
)
from punchcard.operators.rules import Rules
from punchcard.operators.totals import measure_aggs, with_week


def versions(lines: DataFrame) -> DataFrame:
    """Each class's versions with the days of the one before and the one after.

    The window runs over one row per class and version day, not over lines.
    """
    by_day = Window.partitionBy("cohort").orderBy("saved_on")
    return (
        lines.select("cohort", "saved_on")
        .distinct()
        .withColumn("previous_on", F.lag("saved_on").over(by_day))
        .withColumn("next_on", F.lead("saved_on").over(by_day))
    )


def listings(lines: DataFrame) -> DataFrame:
    """One row per version and student number, with its name if all its lines agree on one."""
    return (
        lines.select(
            "cohort",
            "saved_on",
            strip_all_space("student_no").alias("student_no"),
            strip_all_space("name").alias("name"),
        )
        .where(F.col("student_no").isNotNull())
        .groupBy("cohort", "saved_on", "student_no")
        .agg(F.min("name").alias("name"), F.max("name").alias("other_name"))
        .withColumn("name", F.when(F.col("name") == F.col("other_name"), F.col("name")))
        .drop("other_name")
    )


def roster_changes(lines: DataFrame) -> DataFrame:
    """Students added, removed or renamed from one version of a class to the next.

    Every listing counts once for its own version and once, as the earlier
    state, for the next; one aggregate then compares the two without joining
    the roster to itself.
    """
    listed = listings(lines).join(versions(lines), ["cohort", "saved_on"])
    later = listed.where(F.col("previous_on").isNotNull()).select(
        "cohort", "saved_on", "student_no", F.lit(True).alias("is_later"), "name"
    )
    earlier = listed.where(F.col("next_on").isNotNull()).select(
        "cohort", F.col("next_on").alias("saved_on"), "student_no", F.lit(False).alias("is_later"), "name"
    )
    compared = later.unionByName(earlier).groupBy("cohort", "saved_on", "student_no").agg(
        F.bool_or("is_later").alias("in_later"),
        F.bool_or(~F.col("is_later")).alias("in_earlier"),
        F.max(F.when(~F.col("is_later"), F.col("name"))).alias("old_name"),
        F.max(F.when(F.col("is_later"), F.col("name"))).alias("new_name"),
    )
    change = (
        F.when(~F.col("in_earlier"), F.lit("added"))
        .when(~F.col("in_later"), F.lit("removed"))
        .when(F.col("old_name") != F.col("new_name"), F.lit("renamed"))
    )
    return (
        compared.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("cohort", "saved_on", "student_no", "change", "old_name", "new_name")
    )


def memberships(lines: DataFrame) -> DataFrame:
    """Spans of days (``from_day`` up to but not including ``until_day``) in which a class lists a number.

    A null bound is open: the first version covers all days before it, the
    last all days after it.
    """
    return listings(lines).join(versions(lines), ["cohort", "saved_on"]).select(
        F.col("cohort").alias("listed_cohort"),
        "student_no",
        F.when(F.col("previous_on").isNotNull(), F.col("saved_on")).alias("from_day"),
        F.col("next_on").alias("until_day"),
    )


def _listed_on(days: DataFrame, spans: DataFrame, how: str, *more) -> DataFrame:
    """Join ``days`` (``student_no``, ``study_date``) with the classes listing the number that day."""
    s = spans.withColumnRenamed("student_no", "listed_no")
    on = (
        (F.col("student_no") == F.col("listed_no"))
        & (F.col("from_day").isNull() | (F.col("study_date") >= F.col("from_day")))
        & (F.col("until_day").isNull() | (F.col("study_date") < F.col("until_day")))
    )
    for condition in more:
        on = on & condition
    return days.join(s, on, how)


def class_of_day(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per student number and day with a record: the class that lists it, or why there is no single one.

    ``home`` is null and ``reason`` is ``no_class`` or ``several_classes``
    when not exactly one class lists the number on that day.
    """
    days = (
        bound_records(feed.select("student_no", "punch_ts"))
        .select("student_no", F.to_date("punch_ts").alias("study_date"))
        .distinct()
    )
    found = _listed_on(days, memberships(lines), "left").groupBy("student_no", "study_date").agg(
        F.count("listed_cohort").alias("classes"), F.min("listed_cohort").alias("listed_cohort")
    )
    return found.select(
        "student_no",
        "study_date",
        F.when(F.col("classes") == 1, F.col("listed_cohort")).alias("home"),
        F.when(F.col("classes") == 0, F.lit("no_class"))
        .when(F.col("classes") > 1, F.lit("several_classes"))
        .alias("reason"),
    )


def sessions_by_listed_class(feed: DataFrame, homes: DataFrame, rules: Rules) -> DataFrame:
    """Judged sessions under the class that lists the student that day.

    Records are first reduced to the first and last minute per carried class,
    so only these small rows meet ``homes``. ``other_class_records`` counts
    the session's records that carry another class.
    """
    records = bound_records(feed.select("punch_id", "cohort", "student_no", "punch_ts"))
    parts = session_minutes(
        label_minutes(records, rules), SESSION_KEYS, [F.count_distinct("punch_id").alias("records")]
    )
    placed = parts.join(homes.where(F.col("home").isNotNull()).drop("reason"), ["student_no", "study_date"])
    elsewhere = F.when(F.col("cohort") != F.col("home"), F.col("records")).otherwise(F.lit(0))
    whole = (
        placed.withColumn("elsewhere", elsewhere)
        .groupBy(F.col("home").alias("cohort"), "student_no", "study_date", "period")
        .agg(
            F.min("first_minute").alias("first_minute"),
            F.max("last_minute").alias("last_minute"),
            F.sum("elsewhere").cast("bigint").alias("other_class_records"),
        )
    )
    return judge(bounds_from_minutes(whole), rules).select(*SESSION_KEYS, *SESSION_COLUMNS, "other_class_records")


def weekly_totals_by_listed_class(sessions: DataFrame) -> DataFrame:
    return with_week(sessions).groupBy(*SESSION_KEYS, "week_start").agg(
        *measure_aggs(), F.sum("other_class_records").cast("bigint").alias("other_class_records")
    )


def records_without_class(feed: DataFrame, homes: DataFrame) -> DataFrame:
    """Records, once per punch_id, that no class or several classes list, with the reason."""
    records = bound_records(feed.select("punch_id", "cohort", "student_no", "name", "punch_ts")).withColumn(
        "study_date", F.to_date("punch_ts")
    )
    return (
        records.join(homes.where(F.col("home").isNull()).drop("home"), ["student_no", "study_date"])
        .dropDuplicates(["punch_id"])
        .select("punch_id", "cohort", "student_no", "name", "punch_ts", "reason")
    )


def misplaced_records(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Records whose class does not list the student that day while another class does.

    ``moved`` means that the record's class lists the number in some version,
    so the student changed class; otherwise the record carries a wrong class.
    """
    spans = memberships(lines)
    days = (
        bound_records(feed.select("punch_id", "cohort", "student_no", "punch_ts"))
        .groupBy("cohort", "student_no", F.to_date("punch_ts").alias("study_date"))
        .agg(F.count_distinct("punch_id").alias("records"))
    )
    strays = _listed_on(days, spans, "left_anti", F.col("cohort") == F.col("listed_cohort"))
    misplaced = _listed_on(strays, spans, "inner").groupBy("cohort", "student_no", "listed_cohort").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.min("study_date").alias("first_date"),
        F.max("study_date").alias("last_date"),
    )
    ever = (
        listings(lines).select("cohort", "student_no").distinct().withColumn("reason", F.lit("moved"))
    )
    return misplaced.join(ever, ["cohort", "student_no"], "left").select(
        "cohort",
        "student_no",
        "listed_cohort",
        F.coalesce("reason", F.lit("wrong_class")).alias("reason"),
        "records",
        "first_date",
        "last_date",
    )
