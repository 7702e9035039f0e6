"""Reference SQL for the presence queries, for DuckDB over the stored tables; tests run both and compare."""

from punchcard.plans.feed_queries_sql import FEED_CTE

# Every minute of every session, counted one by one.
PEAK_OCCUPANCY_SQL = f"""
WITH {FEED_CTE},
minutes AS (
  SELECT cohort, study_date, student_no, unnest(generate_series(start_ts, end_ts, INTERVAL 1 MINUTE)) AS moment FROM judged),
present AS (SELECT cohort, study_date, moment, count(DISTINCT student_no) AS n FROM minutes GROUP BY ALL),
peaks AS (SELECT *, max(n) OVER (PARTITION BY cohort, study_date) AS peak FROM present)
SELECT cohort, study_date, CAST(peak AS BIGINT) AS peak, min(moment) AS peak_from, CAST(count(*) AS BIGINT) AS peak_minutes
FROM peaks WHERE n = peak GROUP BY cohort, study_date, peak
"""

# All earlier own punches of each entry's student, ranked.
MANUAL_ENTRY_EVIDENCE_SQL = f"""
WITH {FEED_CTE},
feed AS (SELECT DISTINCT punch_id, r.cohort, r.student_no, punch_ts, source_type FROM recs r JOIN punch_log USING (punch_id, punch_ts)),
pairs AS (
  SELECT m.punch_id, m.cohort, m.student_no, m.punch_ts, o.punch_id AS last_punch_id, o.punch_ts AS last_ts,
         o.source_type AS last_source_type,
         row_number() OVER (PARTITION BY m.punch_id ORDER BY o.punch_ts DESC NULLS LAST, o.punch_id DESC) AS place
  FROM (SELECT * FROM feed WHERE source_type = 'manual') m
  LEFT JOIN (SELECT * FROM feed WHERE source_type <> 'manual') o
    ON o.cohort = m.cohort AND o.student_no = m.student_no AND o.punch_ts < m.punch_ts)
SELECT punch_id, cohort, student_no, punch_ts, last_punch_id, last_ts, last_source_type,
       CAST(floor(epoch_us(punch_ts - last_ts) / 1000000) AS BIGINT) AS gap_sec
FROM pairs WHERE place = 1
"""
