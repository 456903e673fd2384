"""Reference SQL (DuckDB dialect) for the catalog reports, used by the tests."""

from fitforge.plans.exercise_catalog_sql import _WS, CATALOG_SQL, CLEANED_EXERCISES_SQL

LEVEL_MIX_SQL = f"""
SELECT level, category, CAST(count(*) AS BIGINT) AS exercises,
  avg(complexity_score) AS avg_complexity_score,
  avg(CAST(requires_equipment AS DOUBLE)) AS equipment_share
FROM ({CATALOG_SQL}) c GROUP BY level, category
"""

_MUSCLES = f"""
SELECT id, primaryMuscles, secondaryMuscles, unnest(list_distinct(all_muscles)) AS muscle
FROM ({CATALOG_SQL}) c
"""

MUSCLE_COVERAGE_SQL = f"""
SELECT muscle,
  CAST(count(*) FILTER (WHERE list_contains(primaryMuscles, muscle)) AS BIGINT) AS primary_exercises,
  CAST(count(*) FILTER (WHERE list_contains(secondaryMuscles, muscle)) AS BIGINT) AS secondary_exercises,
  CAST(count(*) AS BIGINT) AS exercises
FROM ({_MUSCLES}) m WHERE muscle IS NOT NULL GROUP BY muscle
"""

MUSCLE_INDEX_SQL = f"""
SELECT muscle, CAST(count(DISTINCT id) AS BIGINT) AS exercise_count,
  list_sort(list(DISTINCT id)) AS exercise_ids
FROM ({_MUSCLES}) m WHERE muscle IS NOT NULL GROUP BY muscle
"""

EQUIPMENT_USAGE_SQL = f"""
SELECT equipment, CAST(count(*) AS BIGINT) AS exercises, bool_or(requires_equipment) AS requires_equipment,
  avg(difficulty_score) AS avg_difficulty_score
FROM ({CATALOG_SQL}) c GROUP BY equipment
"""

NAME_COLLISIONS_SQL = f"""
SELECT name, CAST(count(DISTINCT id) AS BIGINT) AS ids, list_sort(list(DISTINCT id)) AS id_list
FROM ({CLEANED_EXERCISES_SQL}) c WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT id) >= 2
"""

_PAYLOAD = ("name, level, category, equipment, primaryMuscles, secondaryMuscles, instructions, "
            "images, force, mechanic")

PAYLOAD_DRIFT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM exercise_feed WHERE id IS NOT NULL),
f AS (SELECT DISTINCT file_id, modified_at FROM landed_files),
v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT id, {_PAYLOAD} FROM r) x GROUP BY id),
a AS (SELECT id, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT r.file_id) AS BIGINT) AS files,
        min(f.modified_at) AS first_seen, max(f.modified_at) AS last_seen
      FROM r LEFT JOIN f USING (file_id) GROUP BY id)
SELECT a.id, records, files, CAST(versions AS BIGINT) AS versions, first_seen, last_seen
FROM a JOIN v USING (id)
"""

NAME_SEARCH_SQL = f"""
SELECT id, name, level, category, equipment, movement_type FROM ({CATALOG_SQL}) c
WHERE contains(name, lower(trim('press', {_WS})))
"""

_LEVELS = "'beginner','intermediate','expert'"
_CATS = ("'strength','cardio','plyometrics','powerlifting','olympic weightlifting',"
         "'stretching','strongman'")

ALLOWED_VALUE_AUDIT_SQL = f"""
WITH r AS (SELECT DISTINCT file_id, pos, level, category FROM exercise_feed
           WHERE id IS NOT NULL AND name IS NOT NULL)
SELECT 'level' AS field, level AS raw_value, 'intermediate' AS replacement, CAST(count(*) AS BIGINT) AS rows
FROM r WHERE level IS NULL OR level NOT IN ({_LEVELS}) GROUP BY level
UNION ALL
SELECT 'category', category, 'strength', CAST(count(*) AS BIGINT)
FROM r WHERE category IS NULL OR category NOT IN ({_CATS}) GROUP BY category
"""


def _domain(expr: str) -> str:
    return (f"(SELECT coalesce(list_sort(list(DISTINCT v)), []::VARCHAR[]) FROM ({expr}) d "
            f"WHERE v IS NOT NULL AND v <> '')")


SNAPSHOT_METADATA_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_exercises,
  {_domain('SELECT unnest(primaryMuscles) AS v FROM exercise_feed')} AS body_parts,
  {_domain('SELECT equipment AS v FROM exercise_feed')} AS equipment,
  {_domain('SELECT category AS v FROM exercise_feed')} AS targets
FROM exercise_feed
"""

SNAPSHOT_TOTAL_MISMATCH_SQL = """
SELECT s.file_id, s.metadata.total_exercises AS declared, CAST(coalesce(a.actual, 0) AS BIGINT) AS actual
FROM exercise_snapshots s
LEFT JOIN (SELECT file_id, count(DISTINCT pos) AS actual FROM exercise_feed GROUP BY file_id) a USING (file_id)
WHERE s.metadata.total_exercises IS NULL OR s.metadata.total_exercises <> coalesce(a.actual, 0)
"""

_RAW = "s.metadata.scraped_at"
_ISO = (f"CASE WHEN regexp_full_match({_RAW}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({_RAW}, '%Y-%m-%d %H:%M:%S') END")
_DMY = (f"CASE WHEN regexp_full_match({_RAW}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({_RAW}, '%d/%m/%Y %H:%M') END")

SCRAPED_AT_SQL = f"""
SELECT file_id, {_RAW} AS scraped_at_raw, coalesce({_ISO}, {_DMY}) AS scraped_at,
  CASE WHEN {_ISO} IS NOT NULL THEN 'iso' WHEN {_DMY} IS NOT NULL THEN 'dmy' ELSE 'unparsed' END AS format
FROM exercise_snapshots s
"""

LATE_SNAPSHOT_SQL = f"""
WITH n AS ({SCRAPED_AT_SQL}),
f AS (SELECT DISTINCT file_id, modified_at FROM landed_files)
SELECT n.file_id, n.scraped_at, f.modified_at,
  (epoch_us(f.modified_at) - epoch_us(n.scraped_at)) / 3.6e9 AS lag_hours
FROM n JOIN f USING (file_id)
WHERE n.scraped_at IS NOT NULL AND (epoch_us(f.modified_at) - epoch_us(n.scraped_at)) / 3.6e9 > 168
"""

DOMAINS_DRIFT_SQL = """
WITH lf AS (SELECT DISTINCT ON (file_id) file_id, file_path, modified_at FROM landed_files),
files AS (SELECT s.file_id, lf.file_path, lf.modified_at FROM (SELECT DISTINCT file_id FROM exercise_snapshots) s
          JOIN lf USING (file_id)),
pairs AS (SELECT file_id, lag(file_id) OVER (ORDER BY modified_at, file_path, file_id) AS prev_file_id FROM files),
feed AS (SELECT e.* FROM exercise_feed e JOIN files USING (file_id)),
vals AS (
  SELECT DISTINCT file_id, domain, value FROM (
    SELECT file_id, 'body_parts' AS domain, unnest(primaryMuscles) AS value FROM feed
    UNION ALL SELECT file_id, 'equipment', equipment FROM feed
    UNION ALL SELECT file_id, 'targets', category FROM feed) x
  WHERE value IS NOT NULL AND value <> '')
SELECT p.file_id, p.prev_file_id, v.domain, v.value, 'appeared' AS change
FROM pairs p JOIN vals v ON v.file_id = p.file_id
WHERE NOT EXISTS (SELECT 1 FROM vals o WHERE o.file_id = p.prev_file_id AND o.domain = v.domain AND o.value = v.value)
UNION ALL
SELECT p.file_id, p.prev_file_id, v.domain, v.value, 'disappeared' AS change
FROM pairs p JOIN vals v ON v.file_id = p.prev_file_id
WHERE NOT EXISTS (SELECT 1 FROM vals n WHERE n.file_id = p.file_id AND n.domain = v.domain AND n.value = v.value)
"""
