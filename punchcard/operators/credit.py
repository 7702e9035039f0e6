"""Crediting punch-feed sessions to roster students.

A record bound to a student number belongs to that number. A record without
one takes the number of the one roster student of its class whose cleaned
name equals the record's cleaned name; with no such student, or several, the
record is set aside with the reason. Only students on the clean roster are
credited, under their roster name.

Records are first reduced to one row per number (or name) and week, with the
first and last minute of each day and period; copies do not change those, and
only this small result meets the roster. Records themselves are looked at once
more, without copies, only to list those that are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions.text import clean_text, trimmed_or_null
from punchcard.functions.timeparts import week_monday
from punchcard.operators.feed import (
    SESSION_COLUMNS,
    bounds_from_minutes,
    in_period,
    judge,
    label_minutes,
)
from punchcard.operators.roster import name_index
from punchcard.operators.rules import Rules

CREDITED_KEYS = ("cohort", "student_no", "name")


def _in_period_records(feed: DataFrame, rules: Rules, *more: str) -> DataFrame:
    """In-period records with a trimmed ``student_no``, or else a ``clean_name`` to find one by."""
    labelled = in_period(label_minutes(feed.select("cohort", "student_no", "name", "punch_ts", *more), rules))
    return labelled.withColumn("student_no", trimmed_or_null("student_no")).withColumn(
        "clean_name", F.when(F.col("student_no").isNull(), clean_text("name"))
    )


def with_roster_student(rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the ``roster_name`` and a ``status`` to rows with a ``student_no`` or ``clean_name``.

    ``status`` is null for a row credited to a roster student, otherwise
    ``not_on_roster`` or ``shared_name`` (name matching failed) or
    ``number_not_on_roster`` (the bound number has no roster row).

    Every row is looked up once, by its number or else by its name. So rows
    spread over all tasks by student; a join on the name alone would bring
    all rows of a class that carry a number, and so no name, into one task.
    """
    numbers = roster.select(
        "cohort", F.lit(False).alias("by_name"), F.col("student_no").alias("sought"),
        F.lit(1).cast("long").alias("holders"), F.col("student_no").alias("found_no"), F.col("name").alias("roster_name"),
    )
    only = F.col("holders") == 1
    names = name_index(roster).select(
        "cohort", F.lit(True).alias("by_name"), F.col("name").alias("sought"),
        "holders", F.when(only, F.col("only_student_no")).alias("found_no"), F.when(only, F.col("name")).alias("roster_name"),
    )
    by_name = F.col("student_no").isNull()
    sought = rows.withColumn("by_name", by_name).withColumn("sought", F.coalesce("student_no", "clean_name"))
    found = sought.join(numbers.unionByName(names), ["cohort", "by_name", "sought"], "left")
    status = (
        F.when(F.col("holders") >= 2, F.lit("shared_name"))
        .when(F.col("holders").isNull() & F.col("by_name"), F.lit("not_on_roster"))
        .when(F.col("holders").isNull(), F.lit("number_not_on_roster"))
    )
    return found.withColumn("student_no", F.coalesce("student_no", "found_no")).withColumn("status", status).drop(
        "by_name", "sought", "holders", "found_no"
    )


def _slots(rules: Rules) -> list[tuple[int, str, str, str]]:
    """Day of the week, period, and the two columns for its first and last minute in a row of ``student_weeks``."""
    places = [(day, period) for day in range(7) for period in rules.periods]
    return [(day, period, f"first_{i}", f"last_{i}") for i, (day, period) in enumerate(places)]


def student_weeks(records: DataFrame, rules: Rules, keys: list[str]) -> DataFrame:
    """One row per ``keys`` and week with the first and last minute of each of its days and periods.

    A student's week has many sessions, so joins and shuffles handle far
    fewer rows than with a row per session.
    """
    here = {(day, period): (F.weekday("study_date") == day) & (F.col("period") == period) for day, period, *_ in _slots(rules)}
    return records.groupBy(*keys, week_monday("study_date").alias("week_start")).agg(
        *[
            side(F.when(here[day, period], F.col("minute"))).alias(column)
            for day, period, first, last in _slots(rules)
            for side, column in ((F.min, first), (F.max, last))
        ]
    )


def credited_weeks(feed: DataFrame, roster: DataFrame, rules: Rules, *more: str) -> DataFrame:
    """The ``student_weeks`` of credited records, under the roster's number and name.

    A student has several rows for a week in which records carry the number
    only in part. Columns ``more`` of the feed keep rows apart as well.
    """
    weeks = student_weeks(_in_period_records(feed, rules, *more), rules, ["cohort", "student_no", "clean_name", *more])
    return with_roster_student(weeks, roster).where(F.col("status").isNull()).drop("clean_name", "status").withColumnRenamed(
        "roster_name", "name"
    )


def sessions_of_weeks(weeks: DataFrame, rules: Rules, *more: str) -> DataFrame:
    """Judged sessions from the rows of ``credited_weeks``, those of one student, week and ``more`` put together."""
    slots = _slots(rules)
    whole = weeks.groupBy(*CREDITED_KEYS, "week_start", *more).agg(
        *[F.min(first).alias(first) for *_, first, _ in slots], *[F.max(last).alias(last) for *_, last in slots]
    )
    sessions = [
        F.struct(
            F.date_add("week_start", day).alias("study_date"), F.lit(period).alias("period"),
            F.col(first).alias("first_minute"), F.col(last).alias("last_minute"),
        )
        for day, period, first, last in slots
    ]
    held = whole.select(*CREDITED_KEYS, *more, F.inline(F.array(*sessions))).where(F.col("first_minute").isNotNull())
    return judge(bounds_from_minutes(held), rules).select(*CREDITED_KEYS, *more, *SESSION_COLUMNS)


def sessions_from_minutes(minutes: DataFrame, rules: Rules) -> DataFrame:
    """Judged sessions from first and last minutes per student, day and period, of which a session may have several rows."""
    whole = minutes.groupBy(*CREDITED_KEYS, "study_date", "period").agg(
        F.min("first_minute").alias("first_minute"), F.max("last_minute").alias("last_minute")
    )
    return judge(bounds_from_minutes(whole), rules).select(*CREDITED_KEYS, *SESSION_COLUMNS)


def credited_sessions(feed: DataFrame, roster: DataFrame, rules: Rules) -> DataFrame:
    """Judged sessions of the feed's credited records, with the roster name."""
    return sessions_of_weeks(credited_weeks(feed, roster, rules), rules)


def unmatched_records(feed: DataFrame, roster: DataFrame, rules: Rules) -> DataFrame:
    """In-period records credited to nobody, once per punch_id, with the reason, for the class to resolve."""
    rows = with_roster_student(_in_period_records(feed, rules, "punch_id"), roster).where(F.col("status").isNotNull())
    return rows.dropDuplicates(["punch_id"]).select(
        "punch_id", "cohort", "student_no", "name", "punch_ts", F.col("status").alias("reason")
    )
