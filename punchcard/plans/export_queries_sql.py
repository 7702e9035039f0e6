"""Reference SQL for the export queries, for DuckDB over the stored tables.

The stages are restated with DuckDB's list functions and window functions:
header cells unnested with their positions, merged names filled with
``last_value(... IGNORE NULLS)``, and the newest download found with
``arg_max``. Regular expressions are rewritten for RE2 (no look-ahead, no
class intersection), so they are an independent statement of the rules.
"""

from punchcard.plans.roster_queries_sql import ROSTER_CTE

CLEAN = r"NULLIF(trim(regexp_replace(regexp_replace({x}, '\p{{Cf}}', '', 'g'), '[\p{{Z}}\p{{Cc}}]+', ' ', 'g')), '')"
CLEAN_CELL = (
    r"NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_replace({x}, '\p{{Cf}}', '', 'g'),"
    r" '[\p{{Z}}\p{{Cc}}]*[\r\n][\p{{Z}}\p{{Cc}}]*', chr(10), 'g'),"
    r" '[\p{{Z}}\x00-\x09\x0B-\x1F\x7F-\x9F]+', ' ', 'g'), '^[ \n]+|[ \n]+$', '', 'g'), '')"
)


def _clean(x: str) -> str:
    return CLEAN.format(x=x)


# Every stage of the export ingest as a chain of CTEs.
EXPORT_CTE = rf"""
hdr_raw AS (
  SELECT source, cohort, modified_at, generate_subscripts(cells, 1) - 1 AS col, unnest(cells) AS raw
  FROM export_rows WHERE row_no = 4),
hdr_lab AS (
  SELECT *, {_clean('raw')} AS label FROM hdr_raw),
hdr_dates AS (
  SELECT *,
    coalesce(
      CASE WHEN regexp_matches(label, '^([0-9]{{4}}|[0-9]{{2}})-([0-9]{{1,2}})-([0-9]{{1,2}})([^0-9]|$)') THEN
        try_strptime(
          CASE WHEN length(regexp_extract(label, '^([0-9]{{4}}|[0-9]{{2}})-', 1)) = 2
               THEN '20' ELSE '' END || regexp_extract(label, '^([0-9]{{4}}|[0-9]{{2}})-([0-9]{{1,2}})-([0-9]{{1,2}})', 1)
          || '-' || regexp_extract(label, '^([0-9]{{4}}|[0-9]{{2}})-([0-9]{{1,2}})-([0-9]{{1,2}})', 2)
          || '-' || regexp_extract(label, '^([0-9]{{4}}|[0-9]{{2}})-([0-9]{{1,2}})-([0-9]{{1,2}})', 3), '%Y-%m-%d') END,
      CASE WHEN regexp_matches(label, '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})([^0-9]|$)') THEN
        try_strptime(regexp_extract(label, '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})', 1)
          || '-' || regexp_extract(label, '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})', 2)
          || '-' || regexp_extract(label, '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})', 3), '%Y-%m-%d') END
    ) AS parsed
  FROM hdr_lab),
headers AS (
  SELECT source, cohort, modified_at, CAST(col AS INTEGER) AS col, label,
         CASE WHEN label = '姓名' THEN 'name' WHEN label = '部门' THEN 'dept'
              WHEN parsed IS NOT NULL THEN 'date' ELSE 'other' END AS role,
         CASE WHEN label NOT IN ('姓名', '部门') OR label IS NULL THEN CAST(parsed AS DATE) END AS study_date,
         bool_or(label = '姓名') OVER (PARTITION BY source) AS accepted,
         min(CASE WHEN label = '姓名' THEN col END) OVER (PARTITION BY source) AS name_col
  FROM hdr_dates),
files AS (SELECT DISTINCT source, name_col FROM headers WHERE accepted),
body AS (
  SELECT e.source, e.row_no, e.cohort, e.modified_at, e.cells, e.merged_up, f.name_col,
         list_transform(e.cells, lambda x: {_clean('x')}) AS clean
  FROM export_rows e JOIN files f USING (source) WHERE e.row_no > 4),
body2 AS (
  SELECT *, clean[name_col + 1] AS raw_name,
         clean[name_col + 1] IS NULL AND list_contains(merged_up, CAST(name_col AS INTEGER)) AS continues
  FROM body WHERE list_bool_or(list_transform(clean, lambda x: x IS NOT NULL))),
students AS (
  SELECT *,
    CASE WHEN continues THEN
      last_value(CASE WHEN NOT continues THEN {{'n': raw_name}} END IGNORE NULLS)
        OVER (PARTITION BY source ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW).n
    ELSE raw_name END AS name
  FROM body2),
cells AS (
  SELECT s.source, s.row_no, h.col, s.cohort, s.name, h.study_date,
         {CLEAN_CELL.format(x='s.cells[h.col + 1]')} AS cell
  FROM students s JOIN headers h ON h.source = s.source AND h.role = 'date'
  WHERE s.name IS NOT NULL),
winners AS (
  SELECT regexp_extract(source, '^(.*)/[^/]*$', 1) AS folder, study_date,
         arg_max(source, (modified_at, source)) AS winner
  FROM headers WHERE accepted AND role = 'date' GROUP BY ALL),
latest AS (
  SELECT c.* FROM cells c JOIN winners w
    ON w.winner = c.source AND w.study_date = c.study_date),
tokens AS (
  SELECT source, row_no, col, cohort, name, study_date,
         CAST(generate_subscripts(toks, 1) AS INTEGER) AS seq, unnest(toks) AS token
  FROM (SELECT *, list_filter(regexp_extract_all(cell, '[0-9:]+'), lambda t: regexp_matches(t, '[0-9]:[0-9]')) AS toks
        FROM latest WHERE cell IS NOT NULL)),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(token, '([0-9]{{1,2}}):([0-9]{{2}})(:([0-9]{{2}}))?')
          AND CAST(split_part(token, ':', 1) AS INTEGER) <= 23
          AND CAST(split_part(token, ':', 2) AS INTEGER) <= 59
          AND coalesce(TRY_CAST(NULLIF(split_part(token, ':', 3), '') AS INTEGER), 0) <= 59
         THEN CAST(study_date AS TIMESTAMP)
              + to_minutes(CAST(split_part(token, ':', 1) AS INTEGER) * 60 + CAST(split_part(token, ':', 2) AS INTEGER))
    END AS punch_ts
  FROM tokens),
punches AS (
  SELECT cohort, name, punch_ts, max(source) AS source FROM parsed WHERE punch_ts IS NOT NULL GROUP BY ALL),
xsessions AS (
  SELECT p.cohort, p.name, CAST(p.punch_ts AS DATE) AS study_date, r.period,
         min(p.punch_ts) AS start_ts, max(p.punch_ts) AS end_ts,
         CAST(date_diff('minute', min(p.punch_ts), max(p.punch_ts)) AS BIGINT) AS duration_min,
         date_diff('minute', min(p.punch_ts), max(p.punch_ts)) >= any_value(r.min_minutes) AS is_valid
  FROM punches p JOIN study_rules r
    ON hour(p.punch_ts) * 60 + minute(p.punch_ts) >= r.start_minute
   AND hour(p.punch_ts) * 60 + minute(p.punch_ts) < r.end_minute
  GROUP BY ALL)
"""

EXPORT_HEADER_COLUMNS_SQL = f"""
WITH {EXPORT_CTE}
SELECT source, col, label, role, study_date, accepted FROM headers
"""

EXPORT_STUDENT_ROWS_SQL = f"""
WITH {EXPORT_CTE}
SELECT source, CAST(row_no AS INTEGER) AS row_no, cohort, raw_name, name,
       raw_name IS NULL AND name IS NOT NULL AS filled
FROM students
"""

EXPORT_CELLS_SQL = f"""
WITH {EXPORT_CTE}
SELECT source, row_no, col, cohort, name, study_date, cell FROM cells
"""

LATEST_EXPORT_CELLS_SQL = f"""
WITH {EXPORT_CTE}
SELECT source, row_no, col, cohort, name, study_date, cell FROM latest
"""

NONEMPTY_CELLS_SQL = f"""
WITH {EXPORT_CTE}
SELECT source, row_no, col, cohort, name, study_date, cell FROM latest WHERE cell IS NOT NULL
"""

CELL_TIME_TOKENS_SQL = f"""
WITH {EXPORT_CTE}
SELECT source, row_no, col, seq, cohort, name, study_date, token FROM tokens
"""

PARSE_PUNCH_TIMES_SQL = f"""
WITH {EXPORT_CTE}
SELECT source, row_no, col, seq, cohort, name, punch_ts,
       CASE WHEN punch_ts IS NULL THEN 'bad_time' END AS reason
FROM parsed
"""

EXPORT_REJECTS_SQL = f"""
WITH {EXPORT_CTE}
SELECT DISTINCT source, 4 AS row_no, CAST(NULL AS INTEGER) AS col, CAST(NULL AS VARCHAR) AS value, 'no_header' AS reason
FROM export_rows WHERE source NOT IN (SELECT source FROM files)
UNION ALL
SELECT source, row_no, CAST(NULL AS INTEGER), array_to_string(list_filter(clean, lambda x: x IS NOT NULL), '|'), 'no_name'
FROM students WHERE name IS NULL
UNION ALL
SELECT source, row_no, col, token, 'bad_time' FROM parsed WHERE punch_ts IS NULL
"""

EXPORT_INGEST_JOB_SQL = f"""
WITH {EXPORT_CTE}
SELECT cohort, name, punch_ts, source FROM punches
"""

EXPORT_SESSIONS_SQL = f"""
WITH {EXPORT_CTE}
SELECT cohort, name, study_date, period, start_ts, end_ts, duration_min, is_valid,
       CASE WHEN is_valid THEN 'ok' WHEN duration_min = 0 THEN 'single_punch' ELSE 'too_short' END AS reason
FROM xsessions
"""

MATCHED_CTE = f"""{EXPORT_CTE}, {ROSTER_CTE},
holders AS (SELECT cohort, name, count(*) AS n, min(student_no) AS only_no FROM roster GROUP BY ALL),
matched AS (
  SELECT x.*, coalesce(h.n, 0) AS n, CASE WHEN h.n = 1 THEN h.only_no END AS student_no
  FROM xsessions x LEFT JOIN holders h ON h.cohort = x.cohort AND h.name = x.name)
"""

ATTACH_ROSTER_SQL = f"""
WITH {MATCHED_CTE}
SELECT cohort, student_no, name, study_date, period, duration_min, is_valid FROM matched WHERE n = 1
"""

UNMATCHED_SESSIONS_SQL = f"""
WITH {MATCHED_CTE}
SELECT cohort, name, study_date, period, is_valid,
       CASE WHEN n = 0 THEN 'not_on_roster' ELSE 'shared_name' END AS reason
FROM matched WHERE n <> 1
"""

NAMES_NOT_ON_ROSTER_SQL = f"""
WITH {MATCHED_CTE}
SELECT cohort, name, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid,
       min(study_date) AS first_date, max(study_date) AS last_date
FROM matched WHERE n = 0 GROUP BY cohort, name
"""

STUDENTS_MISSING_FROM_EXPORTS_SQL = f"""
WITH {EXPORT_CTE}, {ROSTER_CTE}
SELECT cohort, student_no, name FROM roster r
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.cohort = r.cohort AND s.name = r.name)
"""

MISSING_EXPORT_DAYS_SQL = f"""
WITH {EXPORT_CTE},
acc AS (SELECT DISTINCT regexp_extract(source, '^(.*)/[^/]*$', 1) AS folder, cohort FROM headers WHERE accepted),
days AS (SELECT CAST(generate_series AS DATE) AS study_date
         FROM generate_series(TIMESTAMP '2024-09-02', TIMESTAMP '2025-01-12', INTERVAL 1 DAY))
SELECT a.folder, a.cohort, d.study_date, CAST(date_trunc('week', d.study_date) AS DATE) AS week_start
FROM acc a CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.folder = a.folder AND w.study_date = d.study_date)
"""

NAME_NEAR_MATCHES_SQL = f"""
WITH {MATCHED_CTE},
lost AS (SELECT DISTINCT cohort, name FROM matched WHERE n = 0),
pairs AS (
  SELECT l.cohort, l.name, r.student_no, r.name AS roster_name
  FROM lost l JOIN roster r ON r.cohort = l.cohort AND levenshtein(l.name, r.name) = 1)
SELECT cohort, name, student_no, roster_name,
       CAST(count(*) OVER (PARTITION BY cohort, name) AS BIGINT) AS candidates
FROM pairs
"""
