"""Who was there when: rooms filled at once, evidence for manual entries, students who come back.

Each report keys its work by student, or by class and minute, so that a class
with a large part of all students is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.text import trimmed_or_null
from punchcard.functions.timeparts import week_monday

#: Size of a week's student sketch, as a power of two; its standard error is 0.4 %.
SKETCH_BITS = 16


def peak_occupancy(sessions: DataFrame) -> DataFrame:
    """The most students of a class present at once on each day, since when, and for how many minutes.

    A student is present from the first to the last minute of a session, both
    included. Arrivals and departures are summed by minute first, so the
    running count of a class and day passes over a day's minutes, however
    many students there are.
    """
    minute = F.expr("INTERVAL 1 MINUTE")
    changes = sessions.select(
        "cohort", "study_date",
        F.inline(F.array(
            F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("change")),
            F.struct((F.col("end_ts") + minute).alias("at"), F.lit(-1).alias("change")),
        )),
    ).groupBy("cohort", "study_date", "at").agg(F.sum("change").alias("change"))
    by_time = Window.partitionBy("cohort", "study_date").orderBy("at")
    levels = changes.select(
        "cohort", "study_date", "at",
        F.sum("change").over(by_time).alias("present"),
        F.timestamp_diff("MINUTE", F.col("at"), F.lead("at").over(by_time)).alias("minutes"),
    )
    highest = F.max("present").over(Window.partitionBy("cohort", "study_date"))
    peaks = levels.withColumn("peak", highest).where(F.col("present") == F.col("peak"))
    return peaks.groupBy("cohort", "study_date").agg(
        F.max("peak").cast("bigint").alias("peak"),
        F.min("at").alias("peak_from"),
        F.sum("minutes").cast("bigint").alias("peak_minutes"),
    )


def manual_entry_evidence(feed: DataFrame) -> DataFrame:
    """Each punch entered by staff, with the student's last own punch before it.

    A student's records are put in order once, and the latest own punch is
    carried along; no pairs are formed. At equal times a manual entry comes
    first, since only earlier punches count. Entries without a student number
    have no evidence and stay out of the ordering.
    """
    manual = F.col("source_type") == "manual"
    records = feed.select("punch_id", "cohort", trimmed_or_null("student_no").alias("student_no"), "punch_ts", "source_type")
    entries = records.where(manual).dropDuplicates(["punch_id"])
    known = entries.where("student_no is not null").unionByName(records.where(~manual & F.col("student_no").isNotNull()))
    own = F.when(~manual, F.struct("punch_id", "punch_ts", "source_type"))
    so_far = Window.partitionBy("cohort", "student_no").orderBy("punch_ts", ~manual, "punch_id")
    last = F.last(own, ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = known.withColumn("last", last).where(manual)
    unknown = entries.where("student_no is null").withColumn("last", F.lit(None).cast(found.schema["last"].dataType))
    return found.unionByName(unknown).select(
        "punch_id", "cohort", "student_no", "punch_ts",
        F.col("last.punch_id").alias("last_punch_id"),
        F.col("last.punch_ts").alias("last_ts"),
        F.col("last.source_type").alias("last_source_type"),
        F.timestamp_diff("SECOND", F.col("last.punch_ts"), F.col("punch_ts")).alias("gap_sec"),
    )


def weekly_active_summaries(sessions: DataFrame) -> DataFrame:
    """One sketch per week of the students with a valid session in it; its size does not depend on their number."""
    student = F.to_json(F.struct("cohort", "student_no"))
    return sessions.where("is_valid").groupBy(week_monday("study_date").alias("week_start")).agg(
        F.hll_sketch_agg(student, SKETCH_BITS).alias("students")
    )


def returning_students(summaries: DataFrame) -> DataFrame:
    """Estimated students active in both of any two weeks, from the weekly summaries alone.

    Students in both weeks are those of each week less those of either; the
    three estimates err by 0.4 % on average, so the result stays well within
    5 % of the students active in at least one of the weeks. There is one
    small row per week, whatever the size of the feed.
    """
    a, b = (summaries.toDF(f"week_{x}", f"students_{x}") for x in "ab")
    def size(sketch):
        return F.hll_sketch_estimate(sketch).cast("double")

    pairs = a.join(b, F.col("week_a") < F.col("week_b")).select(
        "week_a", "week_b", size("students_a").alias("active_a"), size("students_b").alias("active_b"),
        size(F.hll_union("students_a", "students_b")).alias("either"),
    )
    both = F.col("active_a") + F.col("active_b") - F.col("either")
    return pairs.select(
        "week_a", "week_b", "active_a", "active_b",
        F.greatest(F.lit(0.0), F.least(both, "active_a", "active_b")).alias("returning"),
    )
