"""Presence reports against DuckDB SQL, exact counts and all possible divisions."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from oracle import compare, duck

from punchcard.operators import breaks
from punchcard.plans import presence_queries as q
from punchcard.plans import presence_queries_sql as sql
from punchcard.plans.feed_queries_sql import FEED_CTE
from punchcard.plans.roster_queries import complete_weekly_totals

CASES = [("peak_occupancy", sql.PEAK_OCCUPANCY_SQL), ("manual_entry_evidence", sql.MANUAL_ENTRY_EVIDENCE_SQL)]


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("name,text", CASES, ids=[c[0] for c in CASES])
def test_presence_query_matches_sql(spark, request, tables, name, text):
    base = request.getfixturevalue(tables)
    compare(getattr(q, name)(spark, base), text, base)


def test_returning_students_within_the_stated_bound(spark, small):
    exact = duck(small).execute(f"""
        WITH {FEED_CTE}, active AS (SELECT DISTINCT week_start, cohort, student_no FROM judged WHERE is_valid),
        sizes AS (SELECT week_start, count(*) AS n FROM active GROUP BY 1)
        SELECT a.week_start, b.week_start, a.n, b.n,
               (SELECT count(*) FROM active x JOIN active y USING (cohort, student_no)
                WHERE x.week_start = a.week_start AND y.week_start = b.week_start)
        FROM sizes a JOIN sizes b ON a.week_start < b.week_start""").fetchall()
    got = {(r.week_a, r.week_b): r for r in q.approx_returning_students(spark, small).collect()}
    assert set(got) == {row[:2] for row in exact} and exact
    for week_a, week_b, n_a, n_b, both in exact:
        r = got[week_a, week_b]
        assert abs(r.active_a - n_a) <= 0.05 * n_a and abs(r.active_b - n_b) <= 0.05 * n_b
        assert abs(r.returning - both) <= 0.05 * (n_a + n_b - both)


def _divisions(n, first=0):
    """All ways to cut weeks ``first`` to ``n`` into stretches of at least three."""
    if n - first >= 3:
        yield (first,)
        for start in range(first + 3, n - 2):
            yield from ((first, *rest) for rest in _divisions(n, start))


def _cheapest(counts):
    def cost(starts):
        total = Fraction(20 * (len(starts) - 1))
        for a, b in zip(starts, (*starts[1:], len(counts))):
            mean = Fraction(sum(counts[a:b]), b - a)
            total += sum((c - mean) ** 2 for c in counts[a:b])
        return total, len(starts), starts

    return min(map(cost, _divisions(len(counts))))[2]


def test_stretches_against_all_divisions():
    rng = random.Random(4)
    series = [tuple(rng.choice([0, 5, 10]) + rng.randint(0, 2) for _ in range(rng.randint(3, 13))) for _ in range(150)]
    series += [(0,) * 6 + (9,) * 6, (9,) * 5 + (0,) + (9,) * 6, (0, 0, 0, 4, 4, 4, 8, 8, 8)]
    for counts in series:
        assert breaks.stretch_starts(counts, 20, 3) == _cheapest(counts)
    assert breaks.stretch_starts((0,) * 6 + (9,) * 6, 20, 3) == (0, 6)  # a planted change
    assert breaks.stretch_starts((5, 6), 20, 3) == (0,)


def test_breaks_cover_every_student_and_week(spark, tiny):
    counts = {}
    for r in complete_weekly_totals(spark, tiny).collect():
        counts.setdefault((r.cohort, r.student_no), {})[r.week_start] = r.valid_total
    found = {}
    for r in q.attendance_breaks(spark, tiny).collect():
        found.setdefault((r.cohort, r.student_no), []).append((r.week_start, r.weeks, r.mean_valid, r.change))
    assert set(found) == set(counts)
    for student, weeks in counts.items():
        order = sorted(weeks)
        series, before = tuple(weeks[w] for w in order), None
        starts = _cheapest(series)
        for (week, length, mean, change), a, b in zip(sorted(found[student]), starts, (*starts[1:], len(series)), strict=True):
            assert (week, length) == (order[a], b - a) and mean == pytest.approx(sum(series[a:b]) / (b - a))
            assert change == (None if before is None else pytest.approx(mean - before))
            before = mean
