"""Attendance habit clusters: features against a pandas recount, clusters on planted habits."""

from __future__ import annotations

from datetime import date, timedelta

import pandas as pd

from punchcard.operators import patterns
from punchcard.plans import roster_queries as q

FIRST, LAST = date(2024, 9, 2), date(2024, 9, 29)
PERIODS = ["morning", "evening"]


def _sessions(spark, rows):
    return spark.createDataFrame(
        rows, "cohort string, student_no string, study_date date, period string, is_valid boolean"
    )


def _planted(spark):
    """Nine students of two classes: three come every morning, three every evening, three never."""
    students = [("A", f"{i:03d}", f"s{i}") for i in range(6)] + [("B", f"{i:03d}", f"t{i}") for i in range(3)]
    rows = []
    days = [FIRST + timedelta(days=d) for d in range((LAST - FIRST).days + 1)]
    for cohort, no, _ in students:
        kind = int(no) % 3
        for day in days:
            if kind == 0:
                rows.append((cohort, no, day, "morning", True))
            elif kind == 1:
                rows.append((cohort, no, day, "evening", True))
    # odd rows: an invalid session, a session after the span, a null validity
    rows.append(("A", "002", FIRST, "morning", False))
    rows.append(("A", "002", LAST + timedelta(days=1), "morning", True))
    rows.append(("A", "002", FIRST, "evening", None))
    roster = spark.createDataFrame(students, "cohort string, student_no string, name string")
    return _sessions(spark, rows), roster


def test_features_count_only_valid_sessions_inside_span(spark):
    sessions, roster = _planted(spark)
    feats = patterns.weekly_pattern_features(sessions, roster, PERIODS, FIRST, LAST).toPandas()
    assert len(feats) == 9
    never = feats[(feats.cohort == "A") & (feats.student_no == "002")].iloc[0]
    assert all(never[n] == 0.0 for n in patterns.feature_names(PERIODS))
    morning = feats[(feats.cohort == "B") & (feats.student_no == "000")].iloc[0]
    assert morning["morning_rate"] == 1.0 and morning["evening_rate"] == 0.0
    assert all(morning[f"morning_{w}"] == 1.0 for w in patterns.WEEKDAYS)


def test_planted_habits_form_their_own_clusters(spark):
    sessions, roster = _planted(spark)
    feats = patterns.weekly_pattern_features(sessions, roster, PERIODS, FIRST, LAST)
    out = patterns.pattern_clusters(feats, PERIODS, k=3).toPandas()
    assert len(out) == 9
    out["kind"] = out.student_no.astype(int) % 3
    assert out.groupby("kind").cluster.nunique().eq(1).all()
    assert out.groupby("cluster").kind.nunique().eq(1).all()
    assert out[out.kind == 2].cluster.iloc[0] == 2
    assert (out.distance.abs() < 1e-9).all()
    a = out[out.cohort == "A"]
    assert (a.cohort_students == 6).all() and (abs(a.cluster_share - 1 / 3) < 1e-9).all()


def test_features_match_pandas_recount(spark, tiny):
    got = (
        patterns.weekly_pattern_features(
            q.credited_feed_sessions(spark, tiny), q.clean_roster(spark, tiny), PERIODS,
            date(2024, 9, 2), date(2025, 1, 12),
        )
        .toPandas()
        .set_index(["cohort", "student_no"])
        .sort_index()
    )
    sessions = q.credited_feed_sessions(spark, tiny).toPandas()
    sessions = sessions[sessions.is_valid.fillna(False).astype(bool)]
    sessions["study_date"] = pd.to_datetime(sessions.study_date)
    sessions = sessions[(sessions.study_date >= "2024-09-02") & (sessions.study_date <= "2025-01-12")]
    sessions["slot"] = sessions.period + "_" + sessions.study_date.dt.weekday.map(dict(enumerate(patterns.WEEKDAYS)))
    counts = sessions.groupby(["cohort", "student_no", "slot"]).size().unstack(fill_value=0)
    assert len(got) == q.clean_roster(spark, tiny).count()
    for name in patterns.feature_names(PERIODS):
        expected = counts[name] / 19.0 if name in counts else pd.Series(dtype=float)
        expected = expected.reindex(got.index, fill_value=0.0)
        assert (abs(got[name] - expected) < 1e-12).all(), name


def test_every_roster_student_gets_one_habit_and_shares_add_up(spark, tiny):
    out = q.attendance_pattern_clusters(spark, tiny).toPandas()
    assert len(out) == q.clean_roster(spark, tiny).count()
    assert out.cluster.between(0, 3).all()
    shares = out.groupby(["cohort", "cluster"]).cluster_share.first().groupby("cohort").sum()
    assert (abs(shares - 1.0) < 1e-9).all()


def test_odd_rows_give_one_habit_per_clean_roster_student(spark, odd):
    out = q.attendance_pattern_clusters(spark, odd)
    roster = q.clean_roster(spark, odd)
    assert out.count() == roster.count()
    assert out.select("cohort", "student_no").distinct().count() == roster.count()
    assert out.where("distance IS NULL OR cluster IS NULL").count() == 0
