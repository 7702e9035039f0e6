"""Reference SQL for the roster-history and audit queries, for DuckDB over the stored tables."""

from punchcard.plans.export_queries_sql import EXPORT_CTE, MATCHED_CTE
from punchcard.plans.feed_queries_sql import MEASURES_SQL
from punchcard.plans.roster_queries_sql import ROSTER_CTE

TRIMMED_NO = r"NULLIF(regexp_replace(student_no, '^[\s\p{Z}\p{Cc}\p{Cf}]+|[\s\p{Z}\p{Cc}\p{Cf}]+$', '', 'g'), '')"

# Versions, the numbers each one lists, and the days on which it is in force.
VERSIONS_CTE = r"""
vlines AS (
  SELECT cohort, saved_on,
         NULLIF(regexp_replace(student_no, '[\s\p{Z}\p{Cc}\p{Cf}]+', '', 'g'), '') AS student_no,
         NULLIF(regexp_replace(name, '[\s\p{Z}\p{Cc}\p{Cf}]+', '', 'g'), '') AS name
  FROM roster_versions),
ordered AS (
  SELECT cohort, saved_on, row_number() OVER (PARTITION BY cohort ORDER BY saved_on) AS n
  FROM (SELECT DISTINCT cohort, saved_on FROM roster_versions)),
listed AS (
  SELECT o.cohort, o.saved_on, o.n, l.student_no,
         CASE WHEN count(DISTINCT l.name) = 1 THEN min(l.name) END AS name
  FROM ordered o JOIN vlines l USING (cohort, saved_on)
  WHERE l.student_no IS NOT NULL GROUP BY ALL),
calendar AS (
  SELECT DISTINCT CAST(punch_ts AS DATE) AS day FROM punch_log),
in_force AS (
  SELECT cohort, day, coalesce(max(saved_on) FILTER (WHERE saved_on <= day), min(saved_on)) AS saved_on
  FROM ordered, calendar GROUP BY cohort, day),
members AS (
  SELECT f.day, f.cohort AS listed_cohort, l.student_no
  FROM in_force f JOIN listed l USING (cohort, saved_on))
"""

ROSTER_CHANGES_SQL = f"""
WITH {VERSIONS_CTE}
SELECT coalesce(b.cohort, a.cohort) AS cohort, o.saved_on, coalesce(b.student_no, a.student_no) AS student_no,
       CASE WHEN a.cohort IS NULL THEN 'added' WHEN b.cohort IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       a.name AS old_name, b.name AS new_name
FROM listed a FULL JOIN listed b ON b.cohort = a.cohort AND b.student_no = a.student_no AND b.n = a.n + 1
JOIN ordered o ON o.cohort = coalesce(b.cohort, a.cohort) AND o.n = coalesce(b.n, a.n + 1)
WHERE o.n > 1 AND (a.cohort IS NULL OR b.cohort IS NULL OR a.name <> b.name)
"""

DATED_ROSTER_WEEKLY_JOB_SQL = f"""
WITH {VERSIONS_CTE}, recs AS (
  SELECT DISTINCT punch_id, cohort, {TRIMMED_NO} AS student_no, CAST(punch_ts AS DATE) AS study_date,
         hour(punch_ts) * 60 + minute(punch_ts) AS m
  FROM punch_log),
homes AS (
  SELECT day, student_no, min(listed_cohort) AS home FROM members GROUP BY ALL HAVING count(*) = 1),
judged AS (
  SELECT h.home AS cohort, r.student_no, r.study_date, p.period, max(m) - min(m) AS duration_min,
         max(m) - min(m) >= any_value(p.min_minutes) AS is_valid,
         count(*) FILTER (WHERE r.cohort <> h.home) AS others
  FROM recs r JOIN homes h ON h.day = r.study_date AND h.student_no = r.student_no
  JOIN study_rules p ON r.m >= p.start_minute AND r.m < p.end_minute
  GROUP BY ALL)
SELECT cohort, student_no, CAST(date_trunc('week', study_date) AS DATE) AS week_start, {MEASURES_SQL},
       CAST(sum(others) AS BIGINT) AS other_class_records
FROM judged GROUP BY ALL
"""

WRONG_CLASS_RECORDS_SQL = f"""
WITH {VERSIONS_CTE}, recs AS (
  SELECT DISTINCT punch_id, cohort, {TRIMMED_NO} AS student_no, CAST(punch_ts AS DATE) AS day FROM punch_log)
SELECT r.cohort, r.student_no, m.listed_cohort,
       CASE WHEN EXISTS (SELECT 1 FROM listed l WHERE l.cohort = r.cohort AND l.student_no = r.student_no)
            THEN 'moved' ELSE 'wrong_class' END AS reason,
       count(*) AS records, min(r.day) AS first_date, max(r.day) AS last_date
FROM recs r JOIN members m ON m.day = r.day AND m.student_no = r.student_no
WHERE NOT EXISTS (
  SELECT 1 FROM members o WHERE o.day = r.day AND o.student_no = r.student_no AND o.listed_cohort = r.cohort)
GROUP BY r.cohort, r.student_no, m.listed_cohort
"""

LATE_CREDIT_AUDIT_SQL = f"""
WITH recs AS (
  SELECT cohort, {TRIMMED_NO} AS student_no, CAST(punch_ts AS DATE) AS study_date,
         hour(punch_ts) * 60 + minute(punch_ts) AS m, received_at - punch_ts <= INTERVAL 48 HOUR AS live
  FROM punch_log),
in_period AS (
  SELECT r.*, p.period, p.min_minutes FROM recs r
  JOIN study_rules p ON r.m >= p.start_minute AND r.m < p.end_minute WHERE r.student_no IS NOT NULL),
full_result AS (
  SELECT cohort, student_no, study_date, period, max(m) - min(m) >= any_value(min_minutes) AS ok
  FROM in_period GROUP BY ALL),
live_result AS (
  SELECT cohort, student_no, study_date, period, max(m) - min(m) >= any_value(min_minutes) AS live_ok
  FROM in_period WHERE live GROUP BY ALL)
SELECT cohort, CAST(date_trunc('week', study_date) AS DATE) AS week_start, count(*) AS sessions,
       count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE live_ok) AS live_valid,
       count(*) FILTER (WHERE ok AND NOT live_ok) AS made_valid,
       count(*) FILTER (WHERE ok AND live_ok IS NULL) AS unseen_valid,
       count(DISTINCT student_no) AS students
FROM full_result LEFT JOIN live_result USING (cohort, student_no, study_date, period)
GROUP BY ALL
"""

RULE_CHANGE_IMPACT_SQL = f"""
WITH recs AS (
  SELECT cohort, {TRIMMED_NO} AS student_no, CAST(punch_ts AS DATE) AS study_date,
         hour(punch_ts) * 60 + minute(punch_ts) AS m
  FROM punch_log),
new_rules AS (
  SELECT c.cohort, s.period, coalesce(p.start_minute, s.start_minute) AS start_minute,
         coalesce(p.end_minute, s.end_minute) AS end_minute, coalesce(p.min_minutes, s.min_minutes) AS min_minutes
  FROM (SELECT DISTINCT cohort FROM punch_log) c CROSS JOIN study_rules s
  LEFT JOIN proposed_rules p ON p.cohort = c.cohort AND p.period = s.period),
old_result AS (
  SELECT r.cohort, student_no, study_date, period, max(m) - min(m) >= any_value(min_minutes) AS old_ok
  FROM recs r JOIN study_rules s ON m >= start_minute AND m < end_minute WHERE student_no IS NOT NULL GROUP BY ALL),
new_result AS (
  SELECT r.cohort, student_no, study_date, period, max(m) - min(m) >= any_value(min_minutes) AS new_ok
  FROM recs r JOIN new_rules s ON s.cohort = r.cohort AND m >= start_minute AND m < end_minute
  WHERE student_no IS NOT NULL GROUP BY ALL)
SELECT cohort, CAST(date_trunc('week', study_date) AS DATE) AS week_start,
       count(*) FILTER (WHERE old_ok) AS valid_now, count(*) FILTER (WHERE new_ok) AS valid_proposed,
       count(*) FILTER (WHERE new_ok AND NOT coalesce(old_ok, false)) AS gained,
       count(*) FILTER (WHERE old_ok AND NOT coalesce(new_ok, false)) AS lost
FROM old_result FULL JOIN new_result USING (cohort, student_no, study_date, period)
GROUP BY ALL
"""

EXPORT_ROW_STUDENTS_SQL = rf"""
WITH {EXPORT_CTE}, mins AS (
  SELECT DISTINCT source, row_no, cohort, name, punch_ts FROM parsed WHERE punch_ts IS NOT NULL),
feed AS (
  SELECT DISTINCT cohort, {TRIMMED_NO} AS student_no,
         regexp_replace(name, '[\s\p{{Z}}\p{{Cc}}\p{{Cf}}]+', '', 'g') AS key, date_trunc('minute', punch_ts) AS at
  FROM punch_log WHERE {TRIMMED_NO} IS NOT NULL),
cand AS (
  SELECT DISTINCT r.source, r.row_no, r.cohort, f.student_no
  FROM (SELECT DISTINCT source, row_no, cohort, name FROM mins) r
  JOIN feed f ON f.cohort = r.cohort AND f.key = regexp_replace(r.name, '[\s\p{{Z}}\p{{Cc}}\p{{Cf}}]+', '', 'g')),
scored AS (
  SELECT c.source, c.row_no, c.student_no, count(DISTINCT f.at) AS hits
  FROM cand c JOIN mins m ON m.source = c.source AND m.row_no = c.row_no
  LEFT JOIN feed f ON f.cohort = c.cohort AND f.student_no = c.student_no AND f.at = m.punch_ts
  GROUP BY ALL),
ranked AS (
  SELECT *, max(hits) OVER (PARTITION BY source, row_no) AS top FROM scored),
best AS (
  SELECT source, row_no, count(*) AS candidates, any_value(top) AS matched,
         count(*) FILTER (WHERE hits = top) AS holders, min(student_no) FILTER (WHERE hits = top) AS student_no
  FROM ranked GROUP BY ALL)
SELECT r.source, r.row_no, r.cohort, r.name, r.minutes, coalesce(b.candidates, 0) AS candidates,
       coalesce(b.matched, 0) AS matched,
       CASE WHEN b.holders = 1 AND 2 * b.matched > r.minutes THEN b.student_no END AS student_no
FROM (SELECT source, row_no, cohort, name, count(*) AS minutes FROM mins GROUP BY ALL) r
LEFT JOIN best b USING (source, row_no)
"""

# Every roster student in every week of the class's exports; ``judged`` holds the credited sessions.
EXPORT_WEEKS_SELECT = f"""
SELECT ro.cohort, ro.student_no, ro.name, w.week_start, {{measures}}
FROM roster ro
JOIN (SELECT DISTINCT cohort, CAST(date_trunc('week', study_date) AS DATE) AS week_start
      FROM headers WHERE accepted AND role = 'date') w ON w.cohort = ro.cohort
LEFT JOIN (
  SELECT cohort, student_no, CAST(date_trunc('week', study_date) AS DATE) AS week_start, {MEASURES_SQL}
  FROM judged GROUP BY ALL) t
  ON t.cohort = ro.cohort AND t.student_no = ro.student_no AND t.week_start = w.week_start
""".format(
    measures=", ".join(
        f"coalesce(t.{m}, 0) AS {m}"
        for m in ("valid_morning", "valid_evening", "valid_total", "invalid_total", "valid_minutes")
    )
)

WEEKLY_ATTENDANCE_JOB_SQL = f"""
WITH {MATCHED_CTE}, judged AS (SELECT * FROM matched WHERE n = 1)
{EXPORT_WEEKS_SELECT}
"""

IDENTIFIED_ATTENDANCE_JOB_SQL = f"""
WITH {EXPORT_CTE}, {ROSTER_CTE}, owners AS ({EXPORT_ROW_STUDENTS_SQL}),
credited AS (
  SELECT p.cohort, p.punch_ts, hour(p.punch_ts) * 60 + minute(p.punch_ts) AS m,
         coalesce(o.student_no, (
           SELECT min(r.student_no) FROM roster r WHERE r.cohort = p.cohort AND r.name = p.name HAVING count(*) = 1
         )) AS student_no
  FROM parsed p JOIN owners o ON o.source = p.source AND o.row_no = p.row_no
  WHERE p.punch_ts IS NOT NULL),
judged AS (
  SELECT c.cohort, c.student_no, CAST(c.punch_ts AS DATE) AS study_date, s.period, max(m) - min(m) AS duration_min,
         max(m) - min(m) >= any_value(s.min_minutes) AS is_valid
  FROM credited c JOIN study_rules s ON c.m >= s.start_minute AND c.m < s.end_minute
  GROUP BY ALL)
{EXPORT_WEEKS_SELECT}
"""
