"""Summaries over judged sessions and the raw feed.

Every grouping here is a partial aggregate. Windows appear only where the
rows of one window partition are bounded by the calendar rather than by the
data volume: the distinct minutes of one session (at most 1,440), the days
or weeks of one student, or the distinct score pairs of one class and week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.text import trimmed_or_null
from punchcard.functions.timeparts import (
    iso_weekday,
    minute_of_day,
    ntz_at_minute,
    seconds_between,
    week_monday,
)
from punchcard.operators.feed import (
    SESSION_KEYS,
    bounds_from_minutes,
    bound_records,
    judge,
    label_minutes,
    session_minutes,
)
from punchcard.operators.rules import Rules
from punchcard.operators.totals import MEASURES, session_totals, with_week


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


# ---------------------------------------------------------------- thresholds


SWEEP_THRESHOLDS = tuple(range(30, 91, 5))


def threshold_sweep(sessions: DataFrame, thresholds: tuple[int, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Valid-session counts per period for each candidate least length.

    One aggregation computes every threshold's count side by side; the wide
    row is then unpivoted, so the sweep costs one pass however many
    thresholds are tried.
    """
    aggs = [F.count(F.lit(1)).alias("sessions")] + [
        _count_if(F.col("duration_min") >= t).alias(f"v{t}") for t in thresholds
    ]
    wide = sessions.groupBy("period").agg(*aggs)
    stacked = wide.select(
        "period",
        "sessions",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("min_minutes"), F.col(f"v{t}").alias("valid")) for t in thresholds])
        ).alias("t"),
    )
    return stacked.select(
        "period",
        F.col("t.min_minutes").cast("int").alias("min_minutes"),
        "sessions",
        F.col("t.valid").cast("bigint").alias("valid"),
        (F.col("t.valid") / F.col("sessions")).cast("double").alias("valid_share"),
    )


EDGE_VARIANTS = ("half_open", "end_minute", "end_hour")


def period_edge_variants(records: DataFrame, rules: Rules) -> DataFrame:
    """Session and valid counts under three readings of the period end.

    Each punch is labelled under every reading at once and exploded into one
    row per reading it falls in, so the feed is scanned and shuffled once.
    """
    minute = minute_of_day("punch_ts")
    tags = F.array(
        *[
            F.struct(F.lit(v).alias("variant"), rules.widened(v).period_of(minute).alias("period"))
            for v in EDGE_VARIANTS
        ]
    )
    tagged = (
        records.select(*SESSION_KEYS, "punch_ts")
        .withColumn("study_date", F.to_date("punch_ts"))
        .withColumn("minute", minute)
        .select(*SESSION_KEYS, "study_date", "minute", F.explode(tags).alias("t"))
        .select(*SESSION_KEYS, "study_date", "minute", "t.variant", "t.period")
    )
    mins = session_minutes(tagged, [*SESSION_KEYS, "variant"])
    judged = judge(bounds_from_minutes(mins), rules)
    return judged.groupBy("variant", "period").agg(
        F.count(F.lit(1)).alias("sessions"), _count_if(F.col("is_valid")).alias("valid")
    )


# ---------------------------------------------------------------- totals


def student_totals(sessions: DataFrame) -> DataFrame:
    return session_totals(sessions, list(SESSION_KEYS))


def cohort_totals(sessions: DataFrame) -> DataFrame:
    """Per class: students with a session and the five measures.

    Students are counted from the per-student totals, so no distinct
    aggregate is needed.
    """
    per_student = student_totals(sessions)
    return per_student.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("students"), *[F.sum(m).cast("bigint").alias(m) for m in MEASURES]
    )


def overall_totals(sessions: DataFrame) -> DataFrame:
    per_student = student_totals(sessions)
    return per_student.agg(
        F.sum(F.col("valid_total") + F.col("invalid_total")).cast("bigint").alias("sessions"),
        F.count(F.lit(1)).alias("students"),
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("sessions", "students", *MEASURES)]
    )


def invalid_reason_counts(sessions: DataFrame) -> DataFrame:
    return with_week(sessions).groupBy("cohort", "week_start", "period").agg(
        F.count(F.lit(1)).alias("sessions"),
        _count_if(F.col("reason") == "ok").alias("ok"),
        _count_if(F.col("reason") == "single_punch").alias("single_punch"),
        _count_if(F.col("reason") == "too_short").alias("too_short"),
    )


def first_punch_of_day(sessions: DataFrame, rules: Rules) -> DataFrame:
    arrival = minute_of_day("start_ts").cast("int")
    return sessions.select(
        *SESSION_KEYS,
        "study_date",
        "period",
        arrival.alias("arrival_minute"),
        (arrival - rules.start_minute_of(F.col("period"))).cast("int").alias("minutes_after_start"),
    )


def weekday_period_rates(sessions: DataFrame) -> DataFrame:
    return (
        sessions.withColumn("weekday", iso_weekday("study_date"))
        .groupBy("cohort", "weekday", "period")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            _count_if(F.col("is_valid")).alias("valid"),
            F.avg("duration_min").cast("double").alias("mean_duration"),
        )
        .select(
            "cohort",
            "weekday",
            "period",
            "sessions",
            "valid",
            (F.col("valid") / F.col("sessions")).cast("double").alias("valid_share"),
            "mean_duration",
        )
    )


def arrival_histogram(sessions: DataFrame) -> DataFrame:
    bin_start = (F.floor(minute_of_day("start_ts") / 10) * 10).cast("int")
    return (
        sessions.withColumn("bin_start_minute", bin_start)
        .groupBy("period", "bin_start_minute")
        .agg(F.count(F.lit(1)).alias("sessions"), _count_if(F.col("is_valid")).alias("valid"))
    )


def cohort_week_rollup(sessions: DataFrame) -> DataFrame:
    """Valid and invalid totals at every level of class, week and period."""
    gid = F.grouping_id("cohort", "week_start", "period")
    g = F.col("_gid")
    level = (
        F.when(g == 0, F.lit("cohort_week_period"))
        .when(g == 1, F.lit("cohort_week"))
        .when(g == 3, F.lit("cohort"))
        .otherwise(F.lit("all"))
    )
    return (
        with_week(sessions)
        .rollup("cohort", "week_start", "period")
        .agg(
            _count_if(F.col("is_valid")).alias("valid"),
            _count_if(~F.col("is_valid")).alias("invalid"),
            F.sum(F.when(F.col("is_valid"), F.col("duration_min")).otherwise(0)).cast("bigint").alias("valid_minutes"),
            gid.alias("_gid"),
        )
        .select(level.alias("level"), "cohort", "week_start", "period", "valid", "invalid", "valid_minutes")
    )


def duration_quantiles_exact(sessions: DataFrame) -> DataFrame:
    """Nearest-rank median and upper quartile of session length.

    ``percentile_disc`` returns the value at position ceil(p * n) of the
    sorted lengths. Its buffer is a value-to-count map, and lengths are whole
    minutes within one day, so a class's buffer stays small however many
    sessions it has.
    """
    return sessions.groupBy("cohort", "period").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_min)").cast("bigint").alias("p50"),
        F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY duration_min)").cast("bigint").alias("p75"),
    )


def duration_quantiles_approx(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile (rank error at most n / accuracy)."""
    q = F.percentile_approx("duration_min", [0.5, 0.9], accuracy)
    return sessions.groupBy("cohort", "period").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("q")
    ).select(
        "cohort",
        "period",
        "sessions",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


def full_study_days(sessions: DataFrame) -> DataFrame:
    """Days with a valid morning and a valid evening session, per student and week."""
    valid = sessions.where(F.col("is_valid"))
    days = valid.groupBy(*SESSION_KEYS, "study_date").agg(
        _count_if(F.col("period") == "morning").alias("m"),
        _count_if(F.col("period") == "evening").alias("e"),
        F.sum("duration_min").cast("bigint").alias("minutes"),
    )
    full = days.where((F.col("m") > 0) & (F.col("e") > 0))
    return with_week(full).groupBy(*SESSION_KEYS, "week_start").agg(
        F.count(F.lit(1)).alias("full_days"), F.sum("minutes").cast("bigint").alias("full_day_minutes")
    )


def longest_valid_streak(sessions: DataFrame) -> DataFrame:
    """Longest run of consecutive days with a valid session, per student and period.

    Consecutive days share ``day number - rank``; the window runs over one
    student's valid days of one period, which the calendar bounds.
    """
    days = sessions.where(F.col("is_valid")).select(*SESSION_KEYS, "period", "study_date").distinct()
    w = Window.partitionBy(*SESSION_KEYS, "period").orderBy("study_date")
    islands = days.withColumn(
        "island", F.date_sub(F.col("study_date"), F.row_number().over(w))
    ).groupBy(*SESSION_KEYS, "period", "island").agg(
        F.count(F.lit(1)).cast("int").alias("streak_days"), F.min("study_date").alias("streak_start")
    )
    best = islands.groupBy(*SESSION_KEYS, "period").agg(
        F.min(F.struct((-F.col("streak_days")).alias("neg"), F.col("streak_start"))).alias("b")
    )
    return best.select(
        *SESSION_KEYS,
        "period",
        (-F.col("b.neg")).cast("int").alias("streak_days"),
        F.col("b.streak_start").alias("streak_start"),
    )


def session_gaps(records: DataFrame, rules: Rules) -> DataFrame:
    """Longest gap between consecutive distinct punch minutes of each session.

    A session's distinct minutes lie within one day, at most 1,440 of them,
    so the window over one session is bounded whatever the feed holds.
    """
    labelled = label_minutes(bound_records(records.select("cohort", "student_no", "punch_ts")), rules)
    minutes = labelled.where(F.col("period").isNotNull()).select(
        *SESSION_KEYS, "study_date", "period", "minute"
    ).distinct()
    w = Window.partitionBy(*SESSION_KEYS, "study_date", "period").orderBy("minute")
    gaps = minutes.withColumn("gap", F.col("minute") - F.lag("minute").over(w))
    return (
        gaps.groupBy(*SESSION_KEYS, "study_date", "period")
        .agg(
            F.count(F.lit(1)).alias("punches"),
            (F.max("minute") - F.min("minute")).cast("bigint").alias("duration_min"),
            F.max("gap").cast("bigint").alias("max_gap_min"),
        )
        .where(F.col("punches") >= 2)
    )


# ---------------------------------------------------------------- feed health


def repeated_deliveries(feed: DataFrame) -> DataFrame:
    per_id = feed.groupBy("punch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.any_value("cohort").alias("cohort"),
        F.any_value(F.to_date("punch_ts")).alias("punch_date"),
    )
    return (
        per_id.where(F.col("rows") >= 2)
        .groupBy("cohort", "punch_date")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("rows") - 1).cast("bigint").alias("extra_rows"))
    )


def after_week() -> Column:
    """Records received at or after the Monday that follows their punch's week."""
    return F.col("received_at") >= F.date_add(week_monday("punch_ts"), 7).cast("timestamp_ntz")


def late_records(distinct: DataFrame) -> DataFrame:
    """Distinct records that reached the feed after their week, with the delay."""
    week = week_monday("punch_ts")
    return distinct.where(after_week()).select(
        "punch_id",
        "cohort",
        "student_no",
        "source_type",
        "punch_ts",
        "received_at",
        week.alias("week_start"),
        (seconds_between("punch_ts", "received_at") / 3600.0).alias("delay_hours"),
    )


def manual_entry_share(distinct: DataFrame, rules: Rules) -> DataFrame:
    inside = distinct.where(rules.period_of(minute_of_day("punch_ts")).isNotNull())
    return (
        inside.withColumn("week_start", week_monday("punch_ts"))
        .groupBy("cohort", "week_start")
        .agg(F.count(F.lit(1)).alias("punches"), _count_if(F.col("source_type") == "manual").alias("manual"))
        .select(
            "cohort", "week_start", "punches", "manual", (F.col("manual") / F.col("punches")).cast("double").alias("manual_share")
        )
    )


LATE_LIMIT_HOURS = 48


def lateness_hours() -> Column:
    return seconds_between("punch_ts", "received_at") / 3600.0


def too_late(limit_hours: int = LATE_LIMIT_HOURS) -> Column:
    """Records that reached the feed more than ``limit_hours`` after the punch."""
    return F.col("received_at") > F.col("punch_ts") + F.make_dt_interval(
        F.lit(0), F.lit(limit_hours), F.lit(0), F.lit(0)
    )


def late_punch_drops(distinct: DataFrame, limit_hours: int = LATE_LIMIT_HOURS) -> DataFrame:
    return distinct.where(too_late(limit_hours)).select(
        "punch_id",
        "cohort",
        "student_no",
        "punch_ts",
        "received_at",
        "source_type",
        lateness_hours().alias("lateness_hours"),
    )


def feed_lag_quantiles(distinct: DataFrame, accuracy: int = 10000) -> DataFrame:
    lag = seconds_between("punch_ts", "received_at")
    q = F.percentile_approx("lag_sec", [0.5, 0.99], accuracy)
    return (
        distinct.select("source_type", F.to_date("punch_ts").alias("punch_date"), lag.alias("lag_sec"))
        .groupBy("source_type", "punch_date")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"), F.max("lag_sec").alias("max_lag_sec"))
        .select(
            "source_type",
            "punch_date",
            "records",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p99"),
            F.col("max_lag_sec").cast("double").alias("max_lag_sec"),
        )
    )


def device_daily_load(distinct: DataFrame) -> DataFrame:
    """Per device and day: main source type, records, students and the busiest 10 minutes."""
    recs = distinct.where(F.col("device_id").isNotNull()).select(
        "device_id",
        F.to_date("punch_ts").alias("punch_date"),
        (F.floor(minute_of_day("punch_ts") / 10) * 10).cast("int").alias("bin_minute"),
        "source_type",
        "cohort",
        trimmed_or_null("student_no").alias("student_no"),
    )
    keys = ["device_id", "punch_date"]
    by_type = recs.groupBy(*keys, "source_type").agg(F.count(F.lit(1)).alias("n")).groupBy(*keys).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("source_type"))).alias("t")
    )
    by_bin = recs.groupBy(*keys, "bin_minute").agg(F.count(F.lit(1)).alias("n")).groupBy(*keys).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("bin_minute"))).alias("b")
    )
    students = recs.where(F.col("student_no").isNotNull()).select(*keys, "cohort", "student_no").distinct()
    student_counts = students.groupBy(*keys).agg(F.count(F.lit(1)).alias("students"))
    totals = recs.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))
    return (
        totals.join(by_type, keys)
        .join(by_bin, keys)
        .join(student_counts, keys, "left")
        .select(
            "device_id",
            "punch_date",
            F.col("t.source_type").alias("source_type"),
            "records",
            F.coalesce(F.col("students"), F.lit(0)).cast("bigint").alias("students"),
            ntz_at_minute("punch_date", F.col("b.bin_minute")).alias("peak_bin"),
            (-F.col("b.neg")).cast("bigint").alias("peak_records"),
        )
    )


# ---------------------------------------------------------------- sittings


def gap_sittings(distinct: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each student's punches into sittings split by gaps over ``gap_minutes``.

    A sitting starts at a punch whose previous distinct punch time is more
    than the gap earlier, and ends at a punch whose next one is more than the
    gap later; the k-th start pairs with the k-th end. Windows run over one
    student's day of punch times, or over the student's days and sitting
    boundaries, which are spaced more than the gap apart, so no window grows
    with the student's record count.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    recs = bound_records(distinct.select("cohort", "student_no", "punch_ts"))
    keys = list(SESSION_KEYS)
    times = recs.groupBy(*keys, "punch_ts").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "day", F.to_date("punch_ts")
    )
    w_day = Window.partitionBy(*keys, "day").orderBy("punch_ts")
    times = (
        times.withColumn("prev_in_day", F.lag("punch_ts").over(w_day))
        .withColumn("next_in_day", F.lead("punch_ts").over(w_day))
        .withColumn("cum_in_day", F.sum("n").over(w_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    w_days = Window.partitionBy(*keys).orderBy("day")
    daily = (
        times.groupBy(*keys, "day")
        .agg(F.min("punch_ts").alias("day_first"), F.max("punch_ts").alias("day_last"), F.sum("n").alias("day_n"))
        .withColumn("prev_day_last", F.lag("day_last").over(w_days))
        .withColumn("next_day_first", F.lead("day_first").over(w_days))
        .withColumn(
            "before_day",
            F.coalesce(
                F.sum("day_n").over(w_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
    )
    t = times.join(daily, [*keys, "day"])
    prev = F.coalesce(F.col("prev_in_day"), F.col("prev_day_last"))
    nxt = F.coalesce(F.col("next_in_day"), F.col("next_day_first"))
    t = t.withColumn("cum", F.col("before_day") + F.col("cum_in_day")).withColumn(
        "is_start", prev.isNull() | (F.timestamp_diff("MICROSECOND", prev, F.col("punch_ts")) > gap_us)
    ).withColumn(
        "is_end", nxt.isNull() | (F.timestamp_diff("MICROSECOND", F.col("punch_ts"), nxt) > gap_us)
    )
    w_b = Window.partitionBy(*keys)
    starts = t.where("is_start").select(
        *keys,
        F.col("punch_ts").alias("start_ts"),
        (F.col("cum") - F.col("n")).alias("cum_before"),
    ).withColumn("k", F.row_number().over(w_b.orderBy("start_ts")))
    ends = t.where("is_end").select(
        *keys, F.col("punch_ts").alias("end_ts"), F.col("cum").alias("cum_end")
    ).withColumn("k", F.row_number().over(w_b.orderBy("end_ts")))
    return starts.join(ends, [*keys, "k"]).select(
        *keys,
        "start_ts",
        "end_ts",
        (F.col("cum_end") - F.col("cum_before")).cast("bigint").alias("punches"),
        (F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts"))).cast("bigint").alias("span_sec"),
    )


# ---------------------------------------------------------------- co-punches


def buddy_punch_pairs(distinct: DataFrame, window_seconds: int = 10, min_days: int = 3) -> DataFrame:
    """Pairs of students punching on one device within seconds on several days.

    Each record looks ahead over the records of its device in the same hour,
    sorted by time, so only records that are close are ever paired, and each
    pair once. Records of an hour's first seconds are also shown to the hour
    before. The pairs per record are bounded by how many punches one device
    takes in a few seconds.
    """
    recs = bound_records(
        distinct.where(F.col("device_id").isNotNull() & F.col("punch_ts").isNotNull()).select(
            "punch_id", "cohort", "student_no", "device_id", "punch_ts"
        )
    )
    width, hour = window_seconds * 1_000_000, 3_600_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    recs = recs.withColumn("micros", F.timestamp_diff("MICROSECOND", epoch, F.col("punch_ts"))).drop("punch_ts")
    # From its own hour a record looks ahead; an earlier one only sees it.
    slices = F.sequence(F.floor((F.col("micros") - width) / hour), F.floor(F.col("micros") / hour))
    sliced = recs.withColumn("slice", F.explode(slices))
    ahead = Window.partitionBy("device_id", "slice").orderBy("micros").rangeBetween(0, width)
    student = F.struct("cohort", "student_no")
    near = F.collect_list(F.struct("micros", "punch_id", student.alias("student"))).over(ahead)
    later = F.filter(near, lambda r: F.struct(r["micros"], r["punch_id"]) > F.struct("micros", "punch_id"))
    day = F.date_from_unix_date(F.floor(F.col("micros") / (24 * hour)).cast("int"))
    met = sliced.withColumn("later", later).where(F.col("slice") == F.floor(F.col("micros") / hour)).select(
        student.alias("x"), F.explode("later.student").alias("y"), day.alias("day")
    )

    def before(a: str, b: str) -> Column:
        same_class = F.col(f"{a}.cohort") == F.col(f"{b}.cohort")
        return (F.col(f"{a}.cohort") < F.col(f"{b}.cohort")) | (same_class & (F.col(f"{a}.student_no") < F.col(f"{b}.student_no")))

    first = F.when(before("x", "y"), F.col("x")).otherwise(F.col("y"))
    second = F.when(before("x", "y"), F.col("y")).otherwise(F.col("x"))
    pair = ["cohort_a", "student_no_a", "cohort_b", "student_no_b"]
    pairs = met.where(before("x", "y") | before("y", "x")).select(first.alias("a"), second.alias("b"), "day").select(
        *[F.col(f"{side}.{part}").alias(f"{part}_{side}") for side in "ab" for part in ("cohort", "student_no")], "day"
    )
    # Brought together by pair at once, both counts need no further shuffle.
    per_day = pairs.repartition(*pair).groupBy(*pair, "day").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_day.groupBy(*pair)
        .agg(F.count(F.lit(1)).alias("days"), F.sum("n").cast("bigint").alias("co_punches"))
        .where(F.col("days") >= min_days)
    )
