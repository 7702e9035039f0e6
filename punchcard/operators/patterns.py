"""Weekly attendance habits: students grouped by when in the week they study.

Each roster student becomes one vector with an entry per weekday and period:
the share of that weekday's term days on which the student had a valid
session in that period (Monday mornings attended on 15 of the 19 term
Mondays gives 0.79). Students with no session at all are all-zero vectors, so
the group of students who never come is a habit too.

The vectors are clustered with Spark ML's distributed k-means (k-means||
start, a fixed seed), fitted on all classes together so the habits of
different classes are comparable; the report then says, per class, what
share of its students follows each habit. Cluster numbers are ordered by how
much study the centre holds (0 = most), so they are stable between runs.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def weekday_counts(first_day: date, last_day: date) -> list[int]:
    """How many days of each weekday (Monday first) the span holds."""
    counts = [0] * 7
    day = first_day
    while day <= last_day:
        counts[day.weekday()] += 1
        day += timedelta(days=1)
    return counts


def feature_names(periods: list[str]) -> list[str]:
    return [f"{period}_{wd}" for period in periods for wd in WEEKDAYS]


def weekly_pattern_features(
    sessions: DataFrame, students: DataFrame, periods: list[str], first_day: date, last_day: date
) -> DataFrame:
    """One row per roster student with the valid-session share of every weekday and period.

    ``sessions`` holds credited sessions (``cohort, student_no, study_date,
    period, is_valid``); ``students`` the clean roster (``cohort,
    student_no, name``). Sessions outside the span do not count.
    """
    names = feature_names(periods)
    per_day = weekday_counts(first_day, last_day)
    valid = sessions.where(
        F.col("is_valid") & F.col("study_date").between(F.lit(first_day), F.lit(last_day))
    ).select(
        "cohort",
        "student_no",
        F.concat_ws("_", "period", F.element_at(F.array(*[F.lit(w) for w in WEEKDAYS]), F.weekday("study_date") + 1)).alias("slot"),
    )
    counts = valid.groupBy("cohort", "student_no").pivot("slot", names).count()
    joined = students.select("cohort", "student_no", "name").join(counts, ["cohort", "student_no"], "left")
    shares = []
    for name in names:
        days = per_day[WEEKDAYS.index(name.rsplit("_", 1)[1])]
        share = F.coalesce(F.col(name), F.lit(0)).cast("double") / F.lit(float(days)) if days else F.lit(0.0)
        shares.append(share.alias(name))
    period_rates = [
        (sum((F.coalesce(F.col(f"{p}_{w}"), F.lit(0)) for w in WEEKDAYS), F.lit(0)).cast("double")
         / F.lit(float(max(1, sum(per_day))))).alias(f"{p}_rate")
        for p in periods
    ]
    return joined.select("cohort", "student_no", "name", *shares, *period_rates)


def pattern_clusters(features: DataFrame, periods: list[str], k: int = 4, seed: int = 7) -> DataFrame:
    """Assign every student of ``features`` to one of ``k`` attendance habits.

    Returns ``cohort, student_no, name, cluster, <period>_rate..., distance,
    center_<period>_rate..., cohort_students, cluster_share``, where
    ``distance`` is the Euclidean distance to the habit's centre and
    ``cluster_share`` the share of the class's students with that habit.
    """
    names = feature_names(periods)
    # k-means passes over its input many times and the report reads it again:
    # checkpoint the per-student vectors once instead of re-running the session plan.
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(features).checkpoint()
    model = KMeans(k=k, seed=seed, maxIter=40, featuresCol="features", predictionCol="raw_cluster").fit(assembled)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    order = sorted(range(len(centers)), key=lambda i: (-sum(centers[i]), centers[i]))
    relabel = {raw: rank for rank, raw in enumerate(order)}
    cluster_of = F.create_map(*[x for raw, rank in relabel.items() for x in (F.lit(raw), F.lit(rank))])
    center_cols = []
    for p in periods:
        idx = [names.index(f"{p}_{w}") for w in WEEKDAYS]
        by_raw = {raw: sum(centers[raw][i] for i in idx) / len(idx) for raw in relabel}
        center_cols.append(
            F.create_map(*[x for raw, v in by_raw.items() for x in (F.lit(raw), F.lit(v))])[F.col("raw_cluster")]
            .alias(f"center_{p}_rate")
        )
    center_vec = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers])
    own_center = F.element_at(center_vec, F.col("raw_cluster") + 1)
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(F.array(*[F.col(n) for n in names]), own_center, lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    scored = model.transform(assembled).select(
        "cohort",
        "student_no",
        "name",
        cluster_of[F.col("raw_cluster")].alias("cluster"),
        *[f"{p}_rate" for p in periods],
        distance.alias("distance"),
        *center_cols,
    )
    sizes = scored.groupBy("cohort", "cluster").agg(F.count(F.lit(1)).alias("cluster_students"))
    roster_sizes = scored.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_students"))
    return (
        scored.join(sizes, ["cohort", "cluster"])
        .join(roster_sizes, ["cohort"])
        .select(
            "cohort",
            "student_no",
            "name",
            "cluster",
            *[f"{p}_rate" for p in periods],
            "distance",
            *[f"center_{p}_rate" for p in periods],
            "cohort_students",
            (F.col("cluster_students") / F.col("cohort_students")).alias("cluster_share"),
        )
    )
