"""Forecasting a week without valid study, from earlier weeks only.

For each student and week the forecast blends the student's own history with
the absence rate of the whole school in earlier weeks:

    p = (recency-weighted absences + m * school rate) / (recency weight + m)

The student's past weeks are weighted by ``decay`` per week of age, so a
recent change of habit counts more than the start of term. Every input comes
from weeks strictly before the predicted one: the student's history is a
window ending one row before the current week, and the school rate is a
cumulative sum over the weeks before it. Windows run over one student's
weeks and over the weekly school totals, both bounded by the term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def absence_forecast(
    weekly: DataFrame, first_week, decay: float = 0.6, prior_weight: float = 1.0
) -> DataFrame:
    """``weekly`` holds one row per student and week (``valid_total`` included).

    Returns ``cohort, student_no, week_start, p_absent, absent`` for weeks on
    or after ``first_week``.
    """
    rows = weekly.select(
        "cohort", "student_no", "week_start", (F.col("valid_total") == 0).alias("absent")
    )
    school = rows.groupBy("week_start").agg(
        F.sum(F.col("absent").cast("int")).alias("a"), F.count(F.lit(1)).alias("n")
    )
    w_school = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    school = school.select(
        "week_start",
        F.sum("a").over(w_school).alias("past_absent"),
        F.sum("n").over(w_school).alias("past_rows"),
    ).withColumn(
        "school_rate",
        F.when(
            F.col("past_rows") > 0,
            (F.col("past_absent") + F.lit(0.5)) / (F.col("past_rows") + F.lit(1.0)),
        ).otherwise(F.lit(0.5)),
    )
    w_student = Window.partitionBy("cohort", "student_no").orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hist = rows.withColumn(
        "past", F.collect_list(F.col("absent").cast("double")).over(w_student)
    )
    weighted = F.aggregate(
        "past", F.lit(0.0), lambda acc, x: acc * F.lit(decay) + x
    )
    weight = F.aggregate("past", F.lit(0.0), lambda acc, x: acc * F.lit(decay) + F.lit(1.0))
    scored = hist.join(F.broadcast(school.select("week_start", "school_rate")), "week_start")
    p = (weighted + F.lit(prior_weight) * F.col("school_rate")) / (weight + F.lit(prior_weight))
    return scored.where(F.col("week_start") >= F.lit(first_week)).select(
        "cohort",
        "student_no",
        "week_start",
        F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4)).cast("double").alias("p_absent"),
        "absent",
    )
