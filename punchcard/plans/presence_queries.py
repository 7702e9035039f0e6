"""Reports on presence and habits, each a function of ``(spark, base)`` over the stored tables in ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchcard.operators import breaks, presence
from punchcard.plans.feed_queries import sessions_of_feed
from punchcard.plans.roster_queries import complete_weekly_totals
from punchcard.plans.week_store import WeekStore
from punchcard.plans.workspace import RunFolder, stored
from punchcard.sources import tables


def peak_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """The most students of each class studying at once on each day, to plan rooms."""
    return presence.peak_occupancy(sessions_of_feed(spark, base))


def manual_entry_evidence(spark: SparkSession, base: str) -> DataFrame:
    """For each punch entered by staff, the student's last own punch before it."""
    return presence.manual_entry_evidence(tables.punch_log(spark, base))


def attendance_breaks(spark: SparkSession, base: str) -> DataFrame:
    """The weeks in which roster students changed their attendance habit."""
    return breaks.attendance_breaks(complete_weekly_totals(spark, base))


def approx_returning_students(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Students active in both of any two weeks, estimated from one stored summary per week."""
    run = RunFolder(spark, "approx_returning_students", run_id)
    store = WeekStore(spark, f"{run.path}/weekly_active", "week_start date, students binary")
    summaries = stored(presence.weekly_active_summaries(sessions_of_feed(spark, base)))
    store.merge(summaries, summaries, ["week_start"])
    return presence.returning_students(store.rows())
