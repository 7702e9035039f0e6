"""Students who punch on one device within seconds of each other, against a comparison of all records."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

from punchcard.operators.analytics import buddy_punch_pairs

#: Seconds after midnight made up for the test: equal times, exactly ten seconds, just more, across an hour and across midnight.
TIMES = {"1": (3600, 7195, 50000, 86398), "2": (3600, 7205, 50011, 86405), "3": (3609, 7206, 50020)}


def test_close_punches_are_paired_once_also_across_hours_and_days(spark):
    start = datetime(2024, 9, 2)
    students = [(cohort, no) for cohort in "ab" for no in TIMES]
    times = [(c, no, device, start + timedelta(days=d, seconds=s)) for c, no in students for d in range(4) for s in TIMES[no] for device in ("x", "y")[: 1 + d % 2]]
    records = [(i, *r) for i, r in enumerate(times)]
    days, count = defaultdict(set), defaultdict(int)
    for (_, c, n, device, at), (_, c2, n2, device2, at2) in combinations(records, 2):
        if device == device2 and (c, n) != (c2, n2) and abs(at - at2) <= timedelta(seconds=10):
            pair = (*min((c, n), (c2, n2)), *max((c, n), (c2, n2)))
            days[pair].add(min(at, at2).date())
            count[pair] += 1
    frame = spark.createDataFrame(records, "punch_id long, cohort string, student_no string, device_id string, punch_ts timestamp_ntz")
    got = buddy_punch_pairs(frame)
    assert sorted(map(tuple, got.collect())) == sorted((*p, len(d), count[p]) for p, d in days.items() if len(d) >= 3)
    # Records travel once and pairs once.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") <= 2
