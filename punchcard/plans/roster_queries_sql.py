"""Reference SQL for the roster queries and the roster-matched feed reports.

Written for DuckDB over the stored tables registered under their own names.
The cleaning rules are restated as regular expressions, and the grouping
logic with window functions, independently of the DataFrame code.
"""

from punchcard.plans.feed_queries_sql import MEASURES_SQL

# Clean roster: cleaned names, numbers without white space, one row per class
# and number whose lines all carry one name.
ROSTER_CTE = r"""
lines AS (
  SELECT cohort, roster_file, line_no,
         NULLIF(trim(regexp_replace(regexp_replace(name, '\p{Cf}', '', 'g'), '[\p{Z}\p{Cc}]+', ' ', 'g')), '') AS name,
         NULLIF(regexp_replace(student_no, '[\s\p{Z}\p{Cc}\p{Cf}]+', '', 'g'), '') AS student_no
  FROM student_roster),
roster AS (
  SELECT cohort, student_no, min(name) AS name
  FROM lines WHERE name IS NOT NULL AND student_no IS NOT NULL
  GROUP BY cohort, student_no HAVING count(DISTINCT name) = 1)
"""

CLEAN_ROSTER_SQL = f"""
WITH {ROSTER_CTE}
SELECT cohort, student_no, name FROM roster
"""

ROSTER_REJECTS_SQL = f"""
WITH {ROSTER_CTE}, marked AS (
  SELECT *,
         count(DISTINCT name) OVER (PARTITION BY cohort, student_no) AS names,
         row_number() OVER (PARTITION BY cohort, student_no, name ORDER BY roster_file, line_no) AS rn
  FROM lines WHERE name IS NOT NULL AND student_no IS NOT NULL)
SELECT roster_file, line_no, cohort,
       CASE WHEN name IS NULL THEN 'no_name' ELSE 'no_number' END AS reason
FROM lines WHERE name IS NULL OR student_no IS NULL
UNION ALL
SELECT roster_file, line_no, cohort,
       CASE WHEN names >= 2 THEN 'conflicting_number' ELSE 'repeated' END AS reason
FROM marked WHERE names >= 2 OR rn > 1
"""

SHARED_ROSTER_NAMES_SQL = f"""
WITH {ROSTER_CTE}
SELECT cohort, name, CAST(count(*) AS BIGINT) AS students, list_sort(list(student_no)) AS student_nos
FROM roster GROUP BY cohort, name HAVING count(*) >= 2
"""

CLEAN_NAMES_SQL = r"""
WITH raw AS (
  SELECT name AS raw FROM student_roster
  UNION SELECT name FROM punch_log
  UNION SELECT cells[1] FROM export_rows WHERE row_no > 4)
SELECT raw, NULLIF(trim(regexp_replace(regexp_replace(raw, '\p{Cf}', '', 'g'), '[\p{Z}\p{Cc}]+', ' ', 'g')), '') AS clean
FROM raw WHERE raw IS NOT NULL
"""

# Feed sessions credited to clean-roster students: a record without a number
# takes the number of the one roster student of its class with its name.
CREDITED_CTE = ROSTER_CTE + r""",
unique_names AS (
  SELECT cohort, name, min(student_no) AS only_no FROM roster GROUP BY cohort, name HAVING count(*) = 1),
recs AS (
  SELECT DISTINCT punch_id, cohort,
         NULLIF(regexp_replace(student_no, '^[\s\p{Z}\p{Cc}\p{Cf}]+|[\s\p{Z}\p{Cc}\p{Cf}]+$', '', 'g'), '') AS student_no,
         NULLIF(trim(regexp_replace(regexp_replace(name, '\p{Cf}', '', 'g'), '[\p{Z}\p{Cc}]+', ' ', 'g')), '') AS clean_name,
         punch_ts
  FROM punch_log),
resolved AS (
  SELECT r.punch_id, r.cohort, coalesce(r.student_no, u.only_no) AS student_no,
         CAST(r.punch_ts AS DATE) AS study_date, hour(r.punch_ts) * 60 + minute(r.punch_ts) AS m
  FROM recs r LEFT JOIN unique_names u ON r.student_no IS NULL AND u.cohort = r.cohort AND u.name = r.clean_name),
credited AS (
  SELECT x.*, ro.name, p.period, p.min_minutes
  FROM resolved x JOIN roster ro USING (cohort, student_no)
  JOIN study_rules p ON x.m >= p.start_minute AND x.m < p.end_minute),
judged AS (
  SELECT cohort, student_no, any_value(name) AS name, study_date, period,
         CAST(max(m) - min(m) AS BIGINT) AS duration_min,
         max(m) - min(m) >= any_value(min_minutes) AS is_valid,
         CAST(date_trunc('week', study_date) AS DATE) AS week_start
  FROM credited GROUP BY cohort, student_no, study_date, period),
weekly AS (
  SELECT cohort, student_no, any_value(name) AS name, week_start, """ + MEASURES_SQL + r"""
  FROM judged GROUP BY cohort, student_no, week_start),
weeks AS (
  SELECT CAST(generate_series AS DATE) AS week_start
  FROM generate_series(TIMESTAMP '2024-09-02', TIMESTAMP '2025-01-06', INTERVAL 7 DAY)),
complete AS (
  SELECT ro.cohort, ro.student_no, ro.name, w.week_start,
         CAST(coalesce(t.valid_morning, 0) AS BIGINT) AS valid_morning,
         CAST(coalesce(t.valid_evening, 0) AS BIGINT) AS valid_evening,
         CAST(coalesce(t.valid_total, 0) AS BIGINT) AS valid_total,
         CAST(coalesce(t.invalid_total, 0) AS BIGINT) AS invalid_total,
         CAST(coalesce(t.valid_minutes, 0) AS BIGINT) AS valid_minutes
  FROM roster ro CROSS JOIN weeks w
  LEFT JOIN weekly t ON t.cohort = ro.cohort AND t.student_no = ro.student_no AND t.week_start = w.week_start)
"""

PUNCH_FEED_WEEKLY_JOB_SQL = f"""
WITH {CREDITED_CTE}
SELECT cohort, student_no, name, week_start, valid_morning, valid_evening, valid_total,
       invalid_total, valid_minutes
FROM weekly
"""

COMPLETE_WEEKLY_TOTALS_SQL = f"""
WITH {CREDITED_CTE}
SELECT * FROM complete
"""

COHORT_WEEKLY_SUMMARY_SQL = f"""
WITH {CREDITED_CTE}
SELECT cohort, week_start, CAST(count(*) AS BIGINT) AS roster_size,
       CAST(count(*) FILTER (WHERE valid_total > 0) AS BIGINT) AS active,
       count(*) FILTER (WHERE valid_total > 0) / count(*) AS active_share,
       CAST(sum(valid_total) AS BIGINT) AS valid_total, CAST(sum(valid_minutes) AS BIGINT) AS valid_minutes
FROM complete GROUP BY cohort, week_start
"""

ZERO_VALID_STUDENTS_SQL = f"""
WITH {CREDITED_CTE}
SELECT cohort, student_no, name, week_start, invalid_total FROM complete WHERE valid_total = 0
"""

WEEKLY_RANK_IN_COHORT_SQL = f"""
WITH {CREDITED_CTE}
SELECT cohort, student_no, week_start, valid_total, valid_minutes,
       CAST(rank() OVER (PARTITION BY cohort, week_start ORDER BY valid_total DESC, valid_minutes DESC) AS INTEGER) AS rank
FROM complete
"""

TOP_STUDENTS_BY_COHORT_SQL = f"""
WITH {CREDITED_CTE}, s AS (
  SELECT cohort, student_no, any_value(name) AS name,
         CAST(sum(valid_minutes) AS BIGINT) AS valid_minutes, CAST(sum(valid_total) AS BIGINT) AS valid_total
  FROM complete GROUP BY cohort, student_no),
r AS (
  SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY valid_minutes DESC, valid_total DESC, student_no) AS position
  FROM s)
SELECT cohort, CAST(position AS INTEGER) AS position, student_no, name, valid_minutes, valid_total
FROM r WHERE position <= 10
"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH {CREDITED_CTE}, d AS (
  SELECT cohort, student_no, week_start, valid_total,
         valid_total - lag(valid_total) OVER w AS delta_valid,
         valid_minutes - lag(valid_minutes) OVER w AS delta_minutes
  FROM complete WINDOW w AS (PARTITION BY cohort, student_no ORDER BY week_start))
SELECT cohort, student_no, week_start, valid_total, CAST(delta_valid AS BIGINT) AS delta_valid,
       CAST(delta_minutes AS BIGINT) AS delta_minutes
FROM d WHERE week_start > DATE '2024-09-02'
"""

ATTENDANCE_CALENDAR_SQL = f"""
WITH {CREDITED_CTE}, days AS (
  SELECT CAST(generate_series AS DATE) AS study_date
  FROM generate_series(TIMESTAMP '2024-09-02', TIMESTAMP '2025-01-12', INTERVAL 1 DAY))
SELECT ro.cohort, ro.student_no, d.study_date, p.period,
       CASE WHEN j.is_valid IS NULL THEN 'absent' WHEN j.is_valid THEN 'valid' ELSE 'invalid' END AS status,
       j.duration_min
FROM roster ro CROSS JOIN days d CROSS JOIN study_rules p
LEFT JOIN judged j ON j.cohort = ro.cohort AND j.student_no = ro.student_no
  AND j.study_date = d.study_date AND j.period = p.period
"""

ATTENDANCE_TREND_SLOPE_SQL = f"""
WITH {CREDITED_CTE}, xy AS (
  SELECT cohort, student_no, name, CAST(date_diff('day', DATE '2024-09-02', week_start) / 7 AS DOUBLE) AS x,
         CAST(valid_total AS DOUBLE) AS y
  FROM complete)
SELECT cohort, student_no, any_value(name) AS name, coalesce(regr_slope(y, x), 0.0) AS slope, avg(y) AS mean_valid,
       CAST(sum(y) FILTER (WHERE x >= 15) AS BIGINT) AS last4_valid
FROM xy GROUP BY cohort, student_no
"""
