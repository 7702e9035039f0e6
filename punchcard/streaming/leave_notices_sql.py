"""Reference SQL for the early-leave notices, for DuckDB over the stored tables; tests run both and compare."""

from punchcard.plans.feed_queries_sql import FEED_CTE

EARLY_LEAVE_NOTICES_SQL = f"""
WITH {FEED_CTE},
in_time AS (
  SELECT l.* FROM labelled l JOIN punch_log p USING (punch_id, punch_ts) JOIN rules u USING (period)
  WHERE p.received_at < CAST(study_date AS TIMESTAMP) + to_minutes(u.end_minute)),
stays AS (
  SELECT cohort, student_no, study_date, period, max(m) AS last, max(m) - min(m) AS minutes, any_value(min_minutes) AS least
  FROM in_time GROUP BY cohort, student_no, study_date, period)
SELECT cohort, student_no, study_date, period, CAST(study_date AS TIMESTAMP) + to_minutes(last) AS last_ts,
       CAST(minutes AS BIGINT) AS duration_min, CAST(least - minutes AS BIGINT) AS short_min
FROM stays WHERE minutes < least
"""
