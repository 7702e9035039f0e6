"""Weeks in which a student's attendance habit changed.

A student's weekly counts are divided into stretches of steady habit. The best
division is found exactly by dynamic programming: every stretch costs the
squared distance of its weeks from their mean, and every change of habit a
fixed penalty, so a single odd week starts no new stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.workers import ship_by_value

ship_by_value(__name__)


@lru_cache(maxsize=50_000)
def stretch_starts(counts: tuple[int, ...], penalty: int, shortest: int) -> tuple[int, ...]:
    """Where the stretches of the cheapest division start.

    Among equal costs, the division with fewer stretches wins, then the one
    whose first differing start is earlier. Costs are compared as whole
    numbers, scaled by a common multiple of all lengths. A series too short
    for ``shortest`` is one stretch.
    """
    n, scale = len(counts), lcm(*range(1, len(counts) + 1))
    total = [0, *accumulate(counts)]
    squares = [0, *accumulate(c * c for c in counts)]
    best: list[tuple | None] = [(0, 0, ())] + [None] * n
    for end in range(shortest, n + 1):
        ways = []
        for start in range(end - shortest + 1):
            if best[start] is None:
                continue
            cost, stretches, starts = best[start]
            length = end - start
            spread = (squares[end] - squares[start]) * scale - (total[end] - total[start]) ** 2 * (scale // length)
            ways.append((cost + spread + (penalty * scale if start else 0), stretches + 1, (*starts, start)))
        best[end] = min(ways)
    return best[n][2] if best[n] else (0,)


def attendance_breaks(totals: DataFrame, penalty: int = 20, shortest: int = 3) -> DataFrame:
    """One row per student and stretch of weeks with a steady number of valid sessions.

    ``totals`` has a row per student and week without gaps: ``cohort``,
    ``student_no``, ``week_start``, ``valid_total``. The result names each
    stretch by its first week, with its length, its mean and the ``change``
    from the stretch before (null for the first).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for cohort, student, series in batch.itertuples(index=False):
                counts = tuple(int(week["valid_total"]) for week in series)
                starts, before = stretch_starts(counts, penalty, shortest), None
                for start, end in zip(starts, (*starts[1:], len(counts)), strict=True):
                    mean = sum(counts[start:end]) / (end - start)
                    rows.append((cohort, student, series[start]["week_start"], end - start, mean, None if before is None else mean - before))
                    before = mean
            yield pd.DataFrame(rows, columns=["cohort", "student_no", "week_start", "weeks", "mean_valid", "change"])

    series = totals.groupBy("cohort", "student_no").agg(
        F.array_sort(F.collect_list(F.struct("week_start", "valid_total"))).alias("series")
    )
    return series.mapInPandas(
        run, "cohort string, student_no string, week_start date, weeks int, mean_valid double, change double"
    )
