"""From the punch feed to judged study sessions.

The feed delivers some records twice and some late. A session's start and end
are the earliest and latest punch minute of one student, day and period, and
``min``/``max`` do not care about copies or arrival order, so the session path
needs no de-duplication shuffle: every aggregation below is partial on the map
side, which also keeps a hot class, day or repeated record from landing whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.functions.text import trimmed_or_null
from punchcard.functions.timeparts import minute_of_day, ntz_at_minute
from punchcard.operators.rules import Rules

SESSION_KEYS = ("cohort", "student_no")
FEED_COLUMNS = (
    "punch_id",
    "cohort",
    "student_no",
    "name",
    "punch_ts",
    "received_at",
    "source_type",
    "device_id",
    "remark",
)


def distinct_punches(feed: DataFrame) -> DataFrame:
    """One row per punch_id with all its columns and how many rows carried it.

    Copies of a punch_id are identical, so any copy will do; the aggregate is
    combined map-side before the shuffle, so a record delivered a million
    times costs one row per map task.
    """
    others = [c for c in FEED_COLUMNS if c != "punch_id"]
    return feed.groupBy("punch_id").agg(
        *[F.any_value(c).alias(c) for c in others],
        F.count(F.lit(1)).alias("deliveries"),
    ).select(*FEED_COLUMNS, "deliveries")


def bound_records(feed: DataFrame) -> DataFrame:
    """Records bound to a student number, the number trimmed."""
    return feed.withColumn("student_no", trimmed_or_null("student_no")).where(
        F.col("student_no").isNotNull()
    )


def label_minutes(df: DataFrame, rules: Rules, ts_col: str = "punch_ts") -> DataFrame:
    """Add ``study_date``, ``minute`` (of the day, seconds dropped) and ``period``."""
    minute = minute_of_day(ts_col)
    return (
        df.withColumn("study_date", F.to_date(F.col(ts_col)))
        .withColumn("minute", minute)
        .withColumn("period", rules.period_of(F.col("minute")))
    )


def in_period(df: DataFrame) -> DataFrame:
    return df.where(F.col("period").isNotNull())


def judge(bounds: DataFrame, rules: Rules) -> DataFrame:
    """Add ``min_minutes``, ``is_valid`` and ``reason`` to session bounds.

    A session is valid when it lasts at least the period's least length,
    equality passing. An invalid session is a ``single_punch`` when it has no
    length at all, otherwise ``too_short``.
    """
    dur = F.col("duration_min")
    threshold = rules.min_minutes_of(F.col("period"))
    return (
        bounds.withColumn("min_minutes", threshold)
        .withColumn("is_valid", dur >= F.col("min_minutes"))
        .withColumn(
            "reason",
            F.when(F.col("is_valid"), F.lit("ok"))
            .when(dur == 0, F.lit("single_punch"))
            .otherwise(F.lit("too_short")),
        )
    )


def session_minutes(
    labelled: DataFrame, keys: tuple[str, ...] | list[str], extra: list[Column] | None = None
) -> DataFrame:
    """Earliest and latest in-period minute per key, day and period.

    The result keeps minutes as integers: the day is part of the key, so the
    minute of the day orders punches within a session.
    """
    aggs = [F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute")]
    if extra:
        aggs.extend(extra)
    return in_period(labelled).groupBy(*keys, "study_date", "period").agg(*aggs)


def bounds_from_minutes(df: DataFrame) -> DataFrame:
    """Turn first/last minutes into ``start_ts``, ``end_ts`` and ``duration_min``."""
    return (
        df.withColumn("start_ts", ntz_at_minute("study_date", "first_minute"))
        .withColumn("end_ts", ntz_at_minute("study_date", "last_minute"))
        .withColumn("duration_min", (F.col("last_minute") - F.col("first_minute")).cast("bigint"))
    )


SESSION_COLUMNS = (
    "study_date",
    "period",
    "start_ts",
    "end_ts",
    "duration_min",
    "min_minutes",
    "is_valid",
    "reason",
)


def sessions_from_punches(
    punches: DataFrame, rules: Rules, keys: tuple[str, ...] | list[str] = SESSION_KEYS
) -> DataFrame:
    """Judged sessions, one per key, day and period with an in-period punch.

    ``punches`` needs the key columns and ``punch_ts``; punch minutes drop
    seconds, so 07:00:50 to 07:45:10 is 45 minutes.
    """
    return _judged_sessions(label_minutes(punches.select(*keys, "punch_ts"), rules), rules, keys)


def sessions_from_clock(clock: DataFrame, rules: Rules, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """As ``sessions_from_punches``, for punches given by ``study_date`` and ``minute`` of the day.

    Copies of a punch do not change its session, so they need not be removed.
    """
    labelled = clock.select(*keys, "study_date", "minute").withColumn("period", rules.period_of(F.col("minute")))
    return _judged_sessions(labelled, rules, keys)


def _judged_sessions(labelled: DataFrame, rules: Rules, keys: tuple[str, ...] | list[str]) -> DataFrame:
    bounds = bounds_from_minutes(session_minutes(labelled, keys))
    return judge(bounds, rules).select(*keys, *SESSION_COLUMNS)


def feed_sessions(feed: DataFrame, rules: Rules) -> DataFrame:
    """Judged sessions of the punch feed for records bound to a student number."""
    return sessions_from_punches(bound_records(feed.select("cohort", "student_no", "punch_ts")), rules)


def feed_session_bounds(feed: DataFrame, rules: Rules) -> DataFrame:
    """Session start, end, distinct record count and length, before judging."""
    recs = bound_records(feed.select("punch_id", "cohort", "student_no", "punch_ts"))
    labelled = label_minutes(recs, rules)
    mins = session_minutes(
        labelled, SESSION_KEYS, [F.count_distinct("punch_id").alias("punches")]
    )
    return bounds_from_minutes(mins).select(
        *SESSION_KEYS,
        "study_date",
        "period",
        "start_ts",
        "end_ts",
        "punches",
        "duration_min",
    )


def labelled_punches(feed: DataFrame, rules: Rules) -> DataFrame:
    """One row per distinct punch with its minute, period and period label."""
    recs = feed.select("punch_id", "punch_ts").dropDuplicates(["punch_id"])
    labelled = label_minutes(recs, rules)
    return labelled.select(
        "punch_id",
        ntz_at_minute("study_date", "minute").alias("punch_minute"),
        "period",
        rules.label_of(F.col("period")).alias("label"),
    )


def invalid_sessions(sessions: DataFrame) -> DataFrame:
    """Invalid sessions with the minutes each one lacks (at least 1)."""
    return sessions.where(~F.col("is_valid")).select(
        *SESSION_KEYS,
        "study_date",
        "period",
        "duration_min",
        "reason",
        (F.col("min_minutes") - F.col("duration_min")).cast("bigint").alias("shortfall_min"),
    )


def split_sessions(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and invalid sessions; together exactly the input, never overlapping."""
    return sessions.where(F.col("is_valid")), sessions.where(~F.col("is_valid"))
