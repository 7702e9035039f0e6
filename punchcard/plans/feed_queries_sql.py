"""Reference SQL for the punch-feed queries, for DuckDB over the stored tables.

Each constant states in plain SQL what the query of the same name returns,
with the tables registered as views under their own names. Tests run both
and compare; the SQL is written independently of the DataFrame code (a join
against the rules table instead of literal period expressions, window
functions instead of aggregates), so a mistake in one is unlikely to repeat
in the other.
"""

# Records with a trimmed student number, their date, minute of day and period.
FEED_CTE = r"""
rules AS (SELECT period, label, start_minute, end_minute, min_minutes FROM study_rules),
recs AS (
  SELECT punch_id, cohort,
         NULLIF(regexp_replace(student_no, '^[\s\p{Z}\p{Cc}\p{Cf}]+|[\s\p{Z}\p{Cc}\p{Cf}]+$', '', 'g'), '') AS student_no,
         punch_ts, CAST(punch_ts AS DATE) AS study_date,
         hour(punch_ts) * 60 + minute(punch_ts) AS m
  FROM punch_log),
labelled AS (
  SELECT r.*, u.period, u.min_minutes, u.start_minute
  FROM recs r JOIN rules u ON r.m >= u.start_minute AND r.m < u.end_minute
  WHERE r.student_no IS NOT NULL),
sessions AS (
  SELECT cohort, student_no, study_date, period,
         CAST(study_date AS TIMESTAMP) + to_minutes(min(m)) AS start_ts,
         CAST(study_date AS TIMESTAMP) + to_minutes(max(m)) AS end_ts,
         CAST(max(m) - min(m) AS BIGINT) AS duration_min,
         CAST(any_value(min_minutes) AS INTEGER) AS min_minutes,
         count(DISTINCT punch_id) AS punches
  FROM labelled GROUP BY cohort, student_no, study_date, period),
judged AS (
  SELECT *, duration_min >= min_minutes AS is_valid,
         CASE WHEN duration_min >= min_minutes THEN 'ok'
              WHEN duration_min = 0 THEN 'single_punch' ELSE 'too_short' END AS reason,
         CAST(date_trunc('week', study_date) AS DATE) AS week_start
  FROM sessions)
"""

MEASURES_SQL = """
  CAST(count(*) FILTER (WHERE is_valid AND period = 'morning') AS BIGINT) AS valid_morning,
  CAST(count(*) FILTER (WHERE is_valid AND period = 'evening') AS BIGINT) AS valid_evening,
  CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid_total,
  CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalid_total,
  CAST(coalesce(sum(duration_min) FILTER (WHERE is_valid), 0) AS BIGINT) AS valid_minutes
"""

PUNCH_SESSIONS_SQL = f"""
WITH {FEED_CTE}
SELECT cohort, student_no, study_date, period, start_ts, end_ts, duration_min,
       min_minutes, is_valid, reason
FROM judged
"""

SESSION_BOUNDS_SQL = f"""
WITH {FEED_CTE}
SELECT cohort, student_no, study_date, period, start_ts, end_ts, punches, duration_min
FROM judged
"""

INVALID_SESSIONS_SQL = f"""
WITH {FEED_CTE}
SELECT cohort, student_no, study_date, period, duration_min, reason,
       CAST(min_minutes - duration_min AS BIGINT) AS shortfall_min
FROM judged WHERE NOT is_valid
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {FEED_CTE}, t AS (SELECT CAST(range AS INTEGER) AS min_minutes FROM range(30, 91, 5))
SELECT period, t.min_minutes, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE duration_min >= t.min_minutes) AS BIGINT) AS valid,
       count(*) FILTER (WHERE duration_min >= t.min_minutes) / count(*) AS valid_share
FROM judged, t GROUP BY period, t.min_minutes
"""

STUDENT_SESSION_TOTALS_SQL = f"""
WITH {FEED_CTE}
SELECT cohort, student_no, {MEASURES_SQL}
FROM judged GROUP BY cohort, student_no
"""

COHORT_SESSION_TOTALS_SQL = f"""
WITH {FEED_CTE}
SELECT cohort, CAST(count(DISTINCT student_no) AS BIGINT) AS students, {MEASURES_SQL}
FROM judged GROUP BY cohort
"""

OVERALL_SESSION_TOTALS_SQL = f"""
WITH {FEED_CTE}
SELECT CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT (cohort, student_no)) AS BIGINT) AS students, {MEASURES_SQL}
FROM judged
"""

WEEKLY_STUDENT_TOTALS_SQL = f"""
WITH {FEED_CTE}
SELECT cohort, student_no, week_start, {MEASURES_SQL}
FROM judged GROUP BY cohort, student_no, week_start
"""

INVALID_REASON_COUNTS_SQL = f"""
WITH {FEED_CTE}
SELECT cohort, week_start, period, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE reason = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE reason = 'single_punch') AS BIGINT) AS single_punch,
       CAST(count(*) FILTER (WHERE reason = 'too_short') AS BIGINT) AS too_short
FROM judged GROUP BY cohort, week_start, period
"""

FIRST_PUNCH_OF_DAY_SQL = f"""
WITH {FEED_CTE}
SELECT j.cohort, j.student_no, j.study_date, j.period,
       CAST(hour(j.start_ts) * 60 + minute(j.start_ts) AS INTEGER) AS arrival_minute,
       CAST(hour(j.start_ts) * 60 + minute(j.start_ts) - r.start_minute AS INTEGER) AS minutes_after_start
FROM judged j JOIN rules r USING (period)
"""

WEEKDAY_PERIOD_RATES_SQL = f"""
WITH {FEED_CTE}
SELECT cohort, CAST(isodow(study_date) AS INTEGER) AS weekday, period,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid,
       count(*) FILTER (WHERE is_valid) / count(*) AS valid_share,
       avg(duration_min) AS mean_duration
FROM judged GROUP BY ALL
"""

ARRIVAL_HISTOGRAM_SQL = f"""
WITH {FEED_CTE}
SELECT period, CAST((hour(start_ts) * 60 + minute(start_ts)) // 10 * 10 AS INTEGER) AS bin_start_minute,
       CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid
FROM judged GROUP BY ALL
"""

COHORT_WEEK_ROLLUP_SQL = f"""
WITH {FEED_CTE}
SELECT CASE grouping(cohort, week_start, period)
         WHEN 0 THEN 'cohort_week_period' WHEN 1 THEN 'cohort_week'
         WHEN 3 THEN 'cohort' ELSE 'all' END AS level,
       cohort, week_start, period,
       CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalid,
       CAST(coalesce(sum(duration_min) FILTER (WHERE is_valid), 0) AS BIGINT) AS valid_minutes
FROM judged GROUP BY ROLLUP (cohort, week_start, period)
"""

DURATION_MEDIAN_EXACT_SQL = f"""
WITH {FEED_CTE}, ranked AS (
  SELECT cohort, period, duration_min,
         row_number() OVER (PARTITION BY cohort, period ORDER BY duration_min) AS pos,
         count(*) OVER (PARTITION BY cohort, period) AS n
  FROM judged)
SELECT cohort, period, CAST(any_value(n) AS BIGINT) AS sessions,
       CAST(max(duration_min) FILTER (WHERE pos = ceil(0.5 * n)) AS BIGINT) AS p50,
       CAST(max(duration_min) FILTER (WHERE pos = ceil(0.75 * n)) AS BIGINT) AS p75
FROM ranked GROUP BY cohort, period
"""

FULL_STUDY_DAYS_SQL = f"""
WITH {FEED_CTE}, days AS (
  SELECT cohort, student_no, study_date, week_start, sum(duration_min) AS minutes
  FROM judged WHERE is_valid GROUP BY ALL
  HAVING count(*) FILTER (WHERE period = 'morning') > 0 AND count(*) FILTER (WHERE period = 'evening') > 0)
SELECT cohort, student_no, week_start, CAST(count(*) AS BIGINT) AS full_days,
       CAST(sum(minutes) AS BIGINT) AS full_day_minutes
FROM days GROUP BY ALL
"""

LONGEST_VALID_STREAK_SQL = f"""
WITH {FEED_CTE}, d AS (
  SELECT DISTINCT cohort, student_no, period, study_date FROM judged WHERE is_valid),
islands AS (
  SELECT *, study_date - CAST(row_number() OVER (PARTITION BY cohort, student_no, period ORDER BY study_date) AS INTEGER) AS grp
  FROM d),
runs AS (
  SELECT cohort, student_no, period, count(*) AS len, min(study_date) AS start
  FROM islands GROUP BY cohort, student_no, period, grp)
SELECT cohort, student_no, period, CAST(max(len) AS INTEGER) AS streak_days,
       arg_min(start, (-len, start)) AS streak_start
FROM runs GROUP BY cohort, student_no, period
"""

SESSION_GAP_CHECK_SQL = f"""
WITH {FEED_CTE}, mins AS (
  SELECT DISTINCT cohort, student_no, study_date, period, m FROM labelled),
gaps AS (
  SELECT *, m - lag(m) OVER (PARTITION BY cohort, student_no, study_date, period ORDER BY m) AS gap FROM mins)
SELECT cohort, student_no, study_date, period, CAST(count(*) AS BIGINT) AS punches,
       CAST(max(m) - min(m) AS BIGINT) AS duration_min, CAST(max(gap) AS BIGINT) AS max_gap_min
FROM gaps GROUP BY ALL HAVING count(*) >= 2
"""

PERIOD_EDGE_VARIANTS_SQL = r"""
WITH v AS (SELECT * FROM (VALUES ('half_open', 0), ('end_minute', 1), ('end_hour', 60)) t(variant, extra)),
recs AS (
  SELECT cohort,
         NULLIF(regexp_replace(student_no, '^[\s\p{Z}\p{Cc}\p{Cf}]+|[\s\p{Z}\p{Cc}\p{Cf}]+$', '', 'g'), '') AS student_no,
         CAST(punch_ts AS DATE) AS study_date, hour(punch_ts) * 60 + minute(punch_ts) AS m
  FROM punch_log),
s AS (
  SELECT v.variant, u.period, r.cohort, r.student_no, r.study_date,
         max(r.m) - min(r.m) AS duration_min, any_value(u.min_minutes) AS min_minutes
  FROM recs r JOIN study_rules u ON r.m >= u.start_minute
  JOIN v ON r.m < u.end_minute + v.extra
  WHERE r.student_no IS NOT NULL
  GROUP BY ALL)
SELECT variant, period, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE duration_min >= min_minutes) AS BIGINT) AS valid
FROM s GROUP BY ALL
"""

DISTINCT_PUNCHES_SQL = """
SELECT punch_id, any_value(cohort) AS cohort, any_value(student_no) AS student_no,
       any_value(name) AS name, any_value(punch_ts) AS punch_ts, any_value(received_at) AS received_at,
       any_value(source_type) AS source_type, any_value(device_id) AS device_id,
       any_value(remark) AS remark, CAST(count(*) AS BIGINT) AS deliveries
FROM punch_log GROUP BY punch_id
"""

LABEL_PERIODS_SQL = """
WITH d AS (SELECT DISTINCT punch_id, punch_ts FROM punch_log)
SELECT d.punch_id, date_trunc('minute', d.punch_ts) AS punch_minute, r.period, r.label
FROM d LEFT JOIN study_rules r
  ON hour(d.punch_ts) * 60 + minute(d.punch_ts) >= r.start_minute
 AND hour(d.punch_ts) * 60 + minute(d.punch_ts) < r.end_minute
"""

OUT_OF_PERIOD_PUNCHES_SQL = r"""
WITH d AS (SELECT DISTINCT punch_id, cohort, student_no, punch_ts FROM punch_log),
o AS (
  SELECT d.* FROM d WHERE NOT EXISTS (
    SELECT 1 FROM study_rules r
    WHERE hour(d.punch_ts) * 60 + minute(d.punch_ts) >= r.start_minute
      AND hour(d.punch_ts) * 60 + minute(d.punch_ts) < r.end_minute))
SELECT cohort,
       NULLIF(regexp_replace(student_no, '^[\s\p{Z}\p{Cc}\p{Cf}]+|[\s\p{Z}\p{Cc}\p{Cf}]+$', '', 'g'), '') AS student_no,
       CAST(punch_ts AS DATE) AS study_date, CAST(count(*) AS BIGINT) AS punches,
       min(punch_ts) AS first_ts, max(punch_ts) AS last_ts
FROM o GROUP BY ALL
"""

REPEATED_DELIVERIES_SQL = """
WITH ids AS (
  SELECT punch_id, any_value(cohort) AS cohort, any_value(CAST(punch_ts AS DATE)) AS punch_date, count(*) AS n
  FROM punch_log GROUP BY punch_id HAVING count(*) >= 2)
SELECT cohort, punch_date, CAST(count(*) AS BIGINT) AS records, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM ids GROUP BY ALL
"""

LATE_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT punch_id, cohort, student_no, source_type, punch_ts, received_at FROM punch_log)
SELECT punch_id, cohort, student_no, source_type, punch_ts, received_at,
       CAST(date_trunc('week', punch_ts) AS DATE) AS week_start,
       epoch_us(received_at - punch_ts) / 3600e6 AS delay_hours
FROM d WHERE received_at >= date_trunc('week', punch_ts) + INTERVAL 7 DAY
"""

MANUAL_ENTRY_SHARE_SQL = """
WITH d AS (SELECT DISTINCT punch_id, cohort, source_type, punch_ts FROM punch_log),
i AS (
  SELECT d.* FROM d JOIN study_rules r
    ON hour(d.punch_ts) * 60 + minute(d.punch_ts) >= r.start_minute
   AND hour(d.punch_ts) * 60 + minute(d.punch_ts) < r.end_minute)
SELECT cohort, CAST(date_trunc('week', punch_ts) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS punches,
       CAST(count(*) FILTER (WHERE source_type = 'manual') AS BIGINT) AS manual,
       count(*) FILTER (WHERE source_type = 'manual') / count(*) AS manual_share
FROM i GROUP BY ALL
"""

LATE_PUNCH_DROPS_SQL = """
WITH d AS (SELECT DISTINCT punch_id, cohort, student_no, punch_ts, received_at, source_type FROM punch_log)
SELECT punch_id, cohort, student_no, punch_ts, received_at, source_type,
       epoch_us(received_at - punch_ts) / 3600e6 AS lateness_hours
FROM d WHERE received_at - punch_ts > INTERVAL 48 HOUR
"""

DEVICE_DAILY_LOAD_SQL = r"""
WITH d AS (
  SELECT DISTINCT punch_id, device_id, source_type, cohort,
         NULLIF(regexp_replace(student_no, '^[\s\p{Z}\p{Cc}\p{Cf}]+|[\s\p{Z}\p{Cc}\p{Cf}]+$', '', 'g'), '') AS student_no,
         punch_ts
  FROM punch_log WHERE device_id IS NOT NULL),
t AS (
  SELECT device_id, CAST(punch_ts AS DATE) AS punch_date, source_type, count(*) AS n
  FROM d GROUP BY ALL),
b AS (
  SELECT device_id, CAST(punch_ts AS DATE) AS punch_date,
         date_trunc('hour', punch_ts) + to_minutes(minute(punch_ts) // 10 * 10) AS bin, count(*) AS n
  FROM d GROUP BY ALL)
SELECT device_id, punch_date,
       (SELECT arg_min(source_type, (-n, source_type)) FROM t WHERE t.device_id = g.device_id AND t.punch_date = g.punch_date) AS source_type,
       records, students,
       (SELECT arg_min(bin, (-n, bin)) FROM b WHERE b.device_id = g.device_id AND b.punch_date = g.punch_date) AS peak_bin,
       (SELECT CAST(max(n) AS BIGINT) FROM b WHERE b.device_id = g.device_id AND b.punch_date = g.punch_date) AS peak_records
FROM (
  SELECT device_id, CAST(punch_ts AS DATE) AS punch_date, CAST(count(*) AS BIGINT) AS records,
         CAST(count(DISTINCT (cohort, student_no)) FILTER (WHERE student_no IS NOT NULL) AS BIGINT) AS students
  FROM d GROUP BY ALL) g
"""

PUNCH_GAP_SESSIONS_SQL = r"""
WITH d AS (
  SELECT DISTINCT punch_id, cohort,
         NULLIF(regexp_replace(student_no, '^[\s\p{Z}\p{Cc}\p{Cf}]+|[\s\p{Z}\p{Cc}\p{Cf}]+$', '', 'g'), '') AS student_no,
         punch_ts
  FROM punch_log),
f AS (
  SELECT *, CASE WHEN lag(punch_ts) OVER w IS NULL OR punch_ts - lag(punch_ts) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_sitting
  FROM d WHERE student_no IS NOT NULL
  WINDOW w AS (PARTITION BY cohort, student_no ORDER BY punch_ts)),
g AS (
  SELECT *, sum(new_sitting) OVER (PARTITION BY cohort, student_no ORDER BY punch_ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sitting
  FROM f)
SELECT cohort, student_no, min(punch_ts) AS start_ts, max(punch_ts) AS end_ts,
       CAST(count(*) AS BIGINT) AS punches,
       CAST(date_diff('second', min(punch_ts), max(punch_ts)) AS BIGINT) AS span_sec
FROM g GROUP BY cohort, student_no, sitting
"""

BUDDY_PUNCH_PAIRS_SQL = r"""
WITH d AS (
  SELECT DISTINCT punch_id, cohort,
         NULLIF(regexp_replace(student_no, '^[\s\p{Z}\p{Cc}\p{Cf}]+|[\s\p{Z}\p{Cc}\p{Cf}]+$', '', 'g'), '') AS student_no,
         device_id, punch_ts
  FROM punch_log WHERE device_id IS NOT NULL),
r AS (SELECT * FROM d WHERE student_no IS NOT NULL),
p AS (
  SELECT a.cohort AS cohort_a, a.student_no AS student_no_a, b.cohort AS cohort_b, b.student_no AS student_no_b,
         CAST(least(a.punch_ts, b.punch_ts) AS DATE) AS day
  FROM r a JOIN r b ON a.device_id = b.device_id
   AND abs(epoch_us(a.punch_ts) - epoch_us(b.punch_ts)) <= 10000000
   AND (a.cohort < b.cohort OR (a.cohort = b.cohort AND a.student_no < b.student_no)))
SELECT cohort_a, student_no_a, cohort_b, student_no_b,
       CAST(count(DISTINCT day) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS co_punches
FROM p GROUP BY ALL HAVING count(DISTINCT day) >= 3
"""

PERIOD_HEADCOUNT_SQL = r"""
WITH recs AS (
  SELECT punch_id, cohort,
         NULLIF(regexp_replace(student_no, '^[\s\p{Z}\p{Cc}\p{Cf}]+|[\s\p{Z}\p{Cc}\p{Cf}]+$', '', 'g'), '') AS student_no,
         CAST(punch_ts AS DATE) AS study_date, hour(punch_ts) * 60 + minute(punch_ts) AS m
  FROM punch_log)
SELECT r.cohort, r.study_date, u.period,
       CAST(count(DISTINCT r.student_no) AS BIGINT) AS present,
       CAST(count(DISTINCT r.punch_id) FILTER (WHERE r.student_no IS NULL) AS BIGINT) AS unbound_records
FROM recs r JOIN study_rules u ON r.m >= u.start_minute AND r.m < u.end_minute
GROUP BY ALL
"""
