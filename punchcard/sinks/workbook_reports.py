"""The Excel statistics workbook, one per class and week.

Three sheets: the weekly counts of every roster student, the valid sessions
and the invalid sessions with the reason. Spark sorts the rows by class and
week, then by student number and start time; a ``mapInArrow`` step turns them
into workbook bytes, one class-week after the other, so a task holds the rows
and text of one workbook however many class-weeks it receives.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.operators.totals import MEASURES
from punchcard.sinks.class_weeks import class_weeks, sorted_by_class_week
from punchcard.sinks.markdown import PERIOD_LABELS, REASON_LABELS
from punchcard.sinks.xlsx import table_sheet_xml, workbook_bytes

from punchcard.workers import ship_by_value

ship_by_value(__name__)

TOTALS_HEADER = ["学号", "姓名", "早自习有效", "晚自习有效", "有效合计", "无效", "有效分钟"]
SESSION_HEADER = ["学号", "姓名", "日期", "时段", "开始", "结束", "分钟", "原因"]
SESSION_ORDER = ("student_no", "start_ts", "name", "study_date", "period", "end_ts", "duration_min", "is_valid", "reason")
OUT_SCHEMA = "cohort string, week_start date, content binary"


def _labelled(values: pa.Array, labels: dict[str, str]) -> pa.Array:
    """Known values by their label, others as they are."""
    known = pa.array(labels.values()).take(pc.index_in(values, pa.array(labels.keys())))
    return pc.coalesce(known, values)


def _hhmm(times: pa.Array) -> pa.Array:
    return pc.fill_null(pc.strftime(times, "%H:%M"), "")


def _totals_sheet(totals: pa.RecordBatch) -> str:
    return table_sheet_xml(TOTALS_HEADER, [totals.column(c) for c in ("student_no", "name", *MEASURES)])


def _session_columns(s: pa.RecordBatch) -> list[pa.Array]:
    return [
        s.column("student_no"), s.column("name"), s.column("study_date"), _labelled(s.column("period"), PERIOD_LABELS),
        _hhmm(s.column("start_ts")), _hhmm(s.column("end_ts")), s.column("duration_min"),
    ]


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in class_weeks(batches):
        is_total = rows.column("is_total")
        totals = rows.filter(is_total)
        if not totals.num_rows:
            continue
        sessions = rows.filter(pc.invert(is_total))
        valid = sessions.filter(sessions.column("is_valid"))
        invalid = sessions.filter(pc.invert(sessions.column("is_valid")))
        reasons = _labelled(invalid.column("reason"), REASON_LABELS)
        content = workbook_bytes(
            [
                ("统计", _totals_sheet(totals)),
                ("有效记录", table_sheet_xml(SESSION_HEADER[:-1], _session_columns(valid))),
                ("无效记录", table_sheet_xml(SESSION_HEADER, [*_session_columns(invalid), reasons])),
            ]
        )
        yield totals.slice(0, 1).select(["cohort", "week_start"]).append_column("content", pa.array([content], pa.binary()))


def stats_workbooks(totals: DataFrame, sessions: DataFrame) -> DataFrame:
    """``cohort, week_start, content`` (xlsx bytes) per class and week of ``totals``."""
    keys = ["cohort", "week_start"]
    t = totals.select(*keys, "student_no", "name", *MEASURES, F.lit(True).alias("is_total"))
    s = sessions.select("cohort", F.trunc("study_date", "week").alias("week_start"), *SESSION_ORDER, F.lit(False).alias("is_total"))
    rows = t.unionByName(s.dropna(subset=keys), allowMissingColumns=True)
    return sorted_by_class_week(rows, *SESSION_ORDER, *MEASURES).mapInArrow(_build, OUT_SCHEMA)
