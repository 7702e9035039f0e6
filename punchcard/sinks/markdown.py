"""The Markdown weekly report, one document per class and week.

Each report has three parts: a table of every roster student with the five
weekly counts, then the week's valid sessions, then the invalid ones with
the reason, ordered by student number and start time. Every line is
formatted by Spark expressions and sorted by report; a small step then joins
the lines of one report after the other. A report holds one line per student
and session of one class-week, so its size is that of the document itself.

Names are escaped so that ``|``, ``<`` and ``&`` cannot break the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.sinks.class_weeks import class_weeks, sorted_by_class_week
from punchcard.workers import ship_by_value

ship_by_value(__name__)

PERIOD_LABELS = {"morning": "早自习", "evening": "晚自习"}
REASON_LABELS = {"single_punch": "单次打卡", "too_short": "时长不足", "ok": "有效"}


def md_escape(c: Column) -> Column:
    """Escape text for a Markdown table cell."""
    plain = ~c.rlike(r"[&<>|\r\n]")
    s = F.regexp_replace(c, "&", "&amp;")
    s = F.regexp_replace(s, "<", "&lt;")
    s = F.regexp_replace(s, ">", "&gt;")
    s = F.regexp_replace(s, r"\|", r"\\|")
    return F.coalesce(F.when(plain, c).otherwise(F.regexp_replace(s, r"[\r\n]+", " ")), F.lit(""))


def _mapped(c: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return F.coalesce(expr, c)


def _hhmm(c: Column) -> Column:
    return F.date_format(c, "HH:mm")


TOTALS_HEAD = "| 学号 | 姓名 | 早自习有效 | 晚自习有效 | 有效合计 | 无效 | 有效分钟 |\n| --- | --- | ---: | ---: | ---: | ---: | ---: |"
VALID_HEAD = "| 学号 | 姓名 | 日期 | 时段 | 开始 | 结束 | 分钟 |\n| --- | --- | --- | --- | --- | --- | ---: |"
INVALID_HEAD = "| 学号 | 姓名 | 日期 | 时段 | 开始 | 结束 | 分钟 | 原因 |\n| --- | --- | --- | --- | --- | --- | ---: | --- |"


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each report that has a title."""
    for report in class_weeks(batches):
        if report.column("part")[0].as_py() == 0:
            content = "\n".join(report.column("line").to_pylist()) + "\n"
            yield report.slice(0, 1).select(["cohort", "week_start"]).append_column("content", pa.array([content]))


def weekly_reports(totals: DataFrame, sessions: DataFrame) -> DataFrame:
    """``cohort, week_start, content`` from roster totals and credited sessions.

    ``totals``: cohort, student_no, name, week_start and the five counts.
    ``sessions``: cohort, student_no, name, study_date, period, start_ts,
    end_ts, duration_min, is_valid, reason.
    """
    keys = ["cohort", "week_start"]
    weeks = totals.select(*keys).dropna().distinct()
    title = weeks.select(
        *keys,
        F.lit(0).alias("part"),
        F.lit("").alias("k1"),
        F.lit(None).cast("timestamp_ntz").alias("k2"),
        F.format_string(
            "# 自习周报 %s（%s 起）\n\n## 每人合计\n\n%s",
            md_escape(F.col("cohort")),
            F.col("week_start").cast("string"),
            F.lit(TOTALS_HEAD),
        ).alias("line"),
    )
    total_lines = totals.select(
        *keys,
        F.lit(1).alias("part"),
        F.col("student_no").alias("k1"),
        F.lit(None).cast("timestamp_ntz").alias("k2"),
        F.format_string(
            "| %s | %s | %d | %d | %d | %d | %d |",
            md_escape(F.col("student_no")),
            md_escape(F.col("name")),
            "valid_morning",
            "valid_evening",
            "valid_total",
            "invalid_total",
            "valid_minutes",
        ).alias("line"),
    )
    heads = weeks.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit(2).alias("part"), F.lit(f"\n## 有效记录\n\n{VALID_HEAD}").alias("line")),
                F.struct(F.lit(4).alias("part"), F.lit(f"\n## 无效记录\n\n{INVALID_HEAD}").alias("line")),
            )
        ).alias("h"),
    ).select(
        *keys,
        F.col("h.part").alias("part"),
        F.lit("").alias("k1"),
        F.lit(None).cast("timestamp_ntz").alias("k2"),
        F.col("h.line").alias("line"),
    )
    s = sessions.withColumn("week_start", F.trunc("study_date", "week"))
    common = [
        md_escape(F.col("student_no")),
        md_escape(F.col("name")),
        F.col("study_date").cast("string"),
        _mapped(F.col("period"), PERIOD_LABELS),
        _hhmm(F.col("start_ts")),
        _hhmm(F.col("end_ts")),
        F.col("duration_min"),
    ]
    valid = F.col("is_valid")
    session_lines = s.where(valid.isNotNull()).select(
        *keys,
        F.when(valid, F.lit(3)).otherwise(F.lit(5)).alias("part"),
        F.col("student_no").alias("k1"),
        F.col("start_ts").alias("k2"),
        F.concat(
            F.format_string("| %s | %s | %s | %s | %s | %s | %d |", *common),
            F.when(valid, F.lit("")).otherwise(F.format_string(" %s |", _mapped(F.col("reason"), REASON_LABELS))),
        ).alias("line"),
    )
    lines = title.unionByName(total_lines).unionByName(heads).unionByName(session_lines)
    ordered = sorted_by_class_week(lines, "part", "k1", "k2", "line").select(*keys, "part", "line")
    return ordered.mapInArrow(_documents, "cohort string, week_start date, content string")
