"""Reference SQL (DuckDB dialect) for the landing-zone reports, used by the tests."""

from fitforge.plans.member_profiles_sql import RANGE_PASS_SQL, TYPED_MEMBERS_SQL
from fitforge.sources.exercises import RECORD_COLUMNS
from fitforge.sources.members import MEMBER_COLUMNS

_MATCHED = """
WITH f AS (SELECT file_id, any_value(file_path) AS file_path, any_value(size_bytes) AS size_bytes,
             any_value(modified_at) AS modified_at, count(*) AS listings FROM landed_files GROUP BY file_id),
d AS (SELECT f.*, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
             regexp_extract(file_path, '([^/]*)$', 1) AS fname FROM f),
m AS (SELECT d.*, ds.dataset_id, ds.file_format FROM d LEFT JOIN datasets ds
      ON d.folder = 'landing/' || ds.slug OR d.folder = 'landing/kaggle/' || ds.slug)
"""

FILE_VALIDATION_SQL = _MATCHED + """
SELECT file_id, file_path, dataset_id,
  CASE WHEN starts_with(file_path, 'landing/tmp/') THEN 'partial_upload'
       WHEN dataset_id IS NULL THEN 'unknown_location'
       WHEN starts_with(fname, '.~lock.') THEN 'lock_file'
       WHEN NOT ends_with(fname, '.' || file_format) THEN 'unsupported_format'
       ELSE 'ok' END AS status,
  CAST(listings AS BIGINT) AS listings
FROM m
"""

INVENTORY_SQL = _MATCHED + """,
k AS (SELECT *, ends_with(fname, '.' || file_format) AS ok FROM m WHERE dataset_id IS NOT NULL)
SELECT ds.dataset_id, ds.slug,
  CAST(count(k.file_id) FILTER (WHERE k.ok) AS BIGINT) AS files,
  CAST(coalesce(sum(k.size_bytes) FILTER (WHERE k.ok), 0) AS BIGINT) AS bytes,
  max(k.modified_at) FILTER (WHERE k.ok) AS newest_modified_at,
  CAST(count(k.file_id) FILTER (WHERE NOT k.ok) AS BIGINT) AS other_files
FROM datasets ds LEFT JOIN k USING (dataset_id) GROUP BY ds.dataset_id, ds.slug
"""

FILE_QUALITY_SQL = f"""
WITH ex AS (
  SELECT file_id, 'exercises' AS kind, count(*) AS rows, count(DISTINCT pos) AS distinct_rows,
    count(DISTINCT pos) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL) AS valid_rows
  FROM exercise_feed GROUP BY file_id),
mt AS (SELECT *, {RANGE_PASS_SQL} AS ok FROM ({TYPED_MEMBERS_SQL}) t),
mb AS (
  SELECT file_id, 'members' AS kind, count(*) AS rows, count(DISTINCT line_no) AS distinct_rows,
    count(DISTINCT line_no) FILTER (WHERE ok) AS valid_rows
  FROM mt GROUP BY file_id),
u AS (SELECT * FROM ex UNION ALL SELECT * FROM mb),
f AS (SELECT DISTINCT file_id, file_path FROM landed_files)
SELECT u.file_id, kind, f.file_path, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
  CAST(valid_rows AS BIGINT) AS valid_rows, CAST(distinct_rows - valid_rows AS BIGINT) AS invalid_rows,
  (distinct_rows - valid_rows) / distinct_rows AS invalid_share
FROM u LEFT JOIN f USING (file_id)
"""

def _row(columns) -> str:
    return "CAST(to_json({" + ", ".join(f"'{c}': {c}" for c in columns) + "}) AS VARCHAR)"


RELANDED_SQL = f"""
WITH r AS (SELECT file_id, 'exercises' AS kind, {_row(('pos', *RECORD_COLUMNS))} AS line FROM exercise_feed
  UNION ALL SELECT file_id, 'members', {_row(('line_no', *MEMBER_COLUMNS))} FROM member_rows),
c AS (SELECT file_id, kind, list_sort(list(DISTINCT line)) AS content FROM r GROUP BY file_id, kind),
f AS (SELECT DISTINCT file_id, file_path, modified_at FROM landed_files),
o AS (SELECT file_id, kind, len(content) AS records, first_value(file_id) OVER (
        PARTITION BY kind, content ORDER BY file_path IS NULL, modified_at, file_path, file_id) AS original_file_id
      FROM c LEFT JOIN f USING (file_id))
SELECT *, CASE WHEN file_id = original_file_id THEN 'new' ELSE 'repeat' END AS status FROM o
"""

DAILY_ARRIVALS_SQL = _MATCHED + """
SELECT CAST(modified_at AS DATE) AS day, dataset_id, CAST(count(*) AS BIGINT) AS files,
  CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM m GROUP BY ALL
"""

_RULE_FAILURES = """
exercises AS (SELECT DISTINCT file_id, pos, id IS NULL AS missing_id, name IS NULL AS missing_name,
    coalesce(level NOT IN ('beginner', 'intermediate', 'expert'), true) AS level_replaced,
    coalesce(category NOT IN ('strength', 'cardio', 'plyometrics', 'powerlifting', 'olympic weightlifting', 'stretching', 'strongman'), true) AS category_replaced
  FROM exercise_feed),
members AS (SELECT DISTINCT file_id, line_no, coalesce(age NOT BETWEEN 15 AND 100, true) AS age_range,
    coalesce(weight_kg NOT BETWEEN 30 AND 200, true) AS weight_range, coalesce(height_m NOT BETWEEN 1.2 AND 2.2, true) AS height_range,
    coalesce(bmi NOT BETWEEN 10 AND 50, true) AS bmi_range, coalesce(max_bpm NOT BETWEEN 40 AND 220, true) AS max_bpm_range,
    coalesce(avg_bpm NOT BETWEEN 40 AND 220, true) AS avg_bpm_range
  FROM typed),
failed AS (
  SELECT 'exercises' AS source, file_id, rule, broken FROM (UNPIVOT exercises ON missing_id, missing_name, level_replaced, category_replaced INTO NAME rule VALUE broken)
  UNION ALL
  SELECT 'members', file_id, rule, broken FROM (UNPIVOT members ON age_range, weight_range, height_range, bmi_range, max_bpm_range, avg_bpm_range INTO NAME rule VALUE broken))
"""

DAILY_FAILURES_SQL = f"""
WITH typed AS ({TYPED_MEMBERS_SQL}), {_RULE_FAILURES},
files AS (SELECT DISTINCT file_id, CAST(modified_at AS DATE) AS day FROM landed_files)
SELECT day, source, rule, count(*) AS records, count(*) FILTER (WHERE broken) AS failures
FROM failed LEFT JOIN files USING (file_id) GROUP BY ALL
"""
