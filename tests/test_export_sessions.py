"""Sessions judged from the exports without handling single cells or punches more than once."""

from __future__ import annotations

from punchcard.operators import exports, feed
from punchcard.operators.rules import Rules


def test_sessions_need_no_join_of_single_cells(spark):
    """The newest download is chosen by file and day, and copies of a punch need no step of their own."""
    rows = spark.createDataFrame(
        [
            (f"exports/k/{name}.xlsx", "k", at, row, cells, [])
            for name, at, time in (("a", 1, "07:00\n09:00"), ("b", 2, "07:00\n07:00\n07:50"))
            for row, cells in ((4, ["姓名", "2024-09-02"]), (5, ["Li", time]))
        ],
        "source string, cohort string, modified_at long, row_no int, cells array<string>, merged_up array<int>",
    )
    sessions = feed.sessions_from_clock(exports.ingest(rows).parsed, Rules.default(), ("cohort", "name"))
    assert [(r.name, r.period, r.duration_min, r.is_valid) for r in sessions.collect()] == [("Li", "morning", 50, True)]
    plan = sessions._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1
