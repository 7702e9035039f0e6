"""The table kept by week: untouched weeks keep their files, steps may be repeated, and a stopped step changes nothing."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from punchcard.operators import credit
from punchcard.operators.roster import clean_roster
from punchcard.operators.rules import Rules
from punchcard.plans.feed_queries import load_rules
from punchcard.plans.jobs import apply_feed_days, totals_store
from punchcard.plans.roster_queries import complete_weekly_totals
from punchcard.plans.term import AUTUMN_2024
from punchcard.plans.week_store import WeekStore
from punchcard.plans.workspace import shared_folder, stored
from punchcard.sources import tables

WEEKS = [date(2024, 9, 2) + timedelta(days=7 * i) for i in range(3)]
SCHEMA = "who string, week_start date, n long"


@pytest.fixture
def path(spark, request):
    return f"{shared_folder(spark)}/week-store-test/{request.node.name}-{id(request)}"


def _content(store):
    return sorted(map(tuple, store.rows().collect()))


def test_merge_keeps_other_weeks_and_repeats_safely(spark, path):
    store = WeekStore(spark, path, SCHEMA)
    assert _content(store) == []
    first = spark.createDataFrame([(w, week, 1) for w in "ab" for week in WEEKS], SCHEMA)
    store.merge(first, first, ["who", "week_start"], "one")
    before = dict(store.folders)
    change = spark.createDataFrame([("a", WEEKS[1], 5), ("c", WEEKS[1], 7)], SCHEMA)
    for _ in range(2):
        store.merge(change, change, ["who", "week_start"], "two")
        expected = sorted([*((w, week, 1) for w in "ab" for week in WEEKS if (w, week) != ("a", WEEKS[1])), *map(tuple, change.collect())])
        assert _content(store) == expected
    assert {w for w in WEEKS if store.folders[w] != before[w]} == {WEEKS[1]}
    # Written but never committed, as after a stop: readers don't see it.
    store.write(WEEKS, first.limit(0))
    again = WeekStore(spark, path, SCHEMA)
    assert (_content(again), again.last_label, again.folders) == (expected, "two", store.folders)
    again.commit(again.write([WEEKS[0]], first.limit(0)), "three")
    assert {r[1] for r in _content(WeekStore(spark, path, SCHEMA))} == set(WEEKS[1:])


def test_feed_days_equal_one_run_and_go_on_after_a_stop(spark, tiny, path):
    feed = tables.punch_log(spark, tiny)
    roster, rules = stored(clean_roster(tables.student_roster(spark, tiny))), load_rules(spark, tiny)
    span = AUTUMN_2024.first_day, AUTUMN_2024.last_day
    stop = date(2024, 12, 20)
    apply_feed_days(totals_store(spark, path), feed.where(F.to_date("received_at") <= F.lit(stop)), roster, rules, *span)
    store = totals_store(spark, path)
    assert store.last_label <= stop.isoformat()
    before = dict(store.folders)
    apply_feed_days(store, feed, roster, rules, *span)
    assert _content(store) == sorted(map(tuple, complete_weekly_totals(spark, tiny).collect()))
    assert store.folders[WEEKS[0]] == before[WEEKS[0]]
    steps = store.step
    apply_feed_days(store, feed, roster, rules, *span)
    assert store.step == steps


def test_feed_is_credited_once_for_all_days(spark, path):
    """Three days of arrival, the last one late for the first week; all records are made up for the test."""
    arrivals = [(2, 2), (9, 9), (3, 10)]
    feed = spark.createDataFrame(
        [("a", "1", "Wu", datetime(2024, 9, on, 7, m), datetime(2024, 9, at, 12)) for on, at in arrivals for m in (0, 50)],
        "cohort string, student_no string, name string, punch_ts timestamp_ntz, received_at timestamp_ntz",
    )
    roster = spark.createDataFrame([("a", "1", "Wu")], "cohort string, student_no string, name string")
    store = totals_store(spark, path)
    with patch.object(credit, "credited_weeks", wraps=credit.credited_weeks) as credited:
        apply_feed_days(store, feed, roster, Rules.default(), date(2024, 9, 2), date(2024, 9, 15))
    assert (credited.call_count, store.step, store.last_label) == (1, 3, "2024-09-10")
    assert [(r.week_start.day, r.valid_total) for r in store.rows().orderBy("week_start").collect()] == [(2, 2), (9, 1)]
