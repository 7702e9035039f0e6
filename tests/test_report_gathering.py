"""Reports are put together from sorted rows, whose order and number per batch do not matter to the result."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from punchcard.sinks.markdown import weekly_reports
from punchcard.sinks.workbook_reports import stats_workbooks

WEEK, START = date(2024, 9, 2), datetime(2024, 9, 3, 7, 5)


@pytest.fixture
def tables(spark):
    """Three classes of five students made up for the test, each with a valid and an invalid session."""
    students = spark.range(15).select(
        F.concat(F.lit("class "), (F.col("id") % 3).cast("string")).alias("cohort"),
        F.col("id").cast("string").alias("student_no"), F.lit("A|B & C").alias("name"),
    )
    totals = students.select("*", F.lit(WEEK).alias("week_start"), *[
        F.lit(n).cast("long").alias(m)
        for m, n in {"valid_morning": 1, "valid_evening": 0, "valid_total": 1, "invalid_total": 1, "valid_minutes": 50}.items()
    ])
    held = spark.createDataFrame(
        [
            (START.date(), "morning", START, START + timedelta(minutes=50), 50, True, "ok"),
            (START.date(), "evening", START + timedelta(hours=12), START + timedelta(hours=12), 0, False, "single_punch"),
        ],
        "study_date date, period string, start_ts timestamp_ntz, end_ts timestamp_ntz, duration_min long, is_valid boolean, reason string",
    )
    return totals, students.crossJoin(held)


@pytest.fixture
def small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "4")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("build", [weekly_reports, stats_workbooks])
def test_rows_are_sorted_where_they_can_spill(tables, build, capsys):
    """No aggregate holds the rows of all reports of a task in memory."""
    build(*tables).explain()
    plan = capsys.readouterr().out
    assert "collect_list" not in plan and "Sort" in plan
