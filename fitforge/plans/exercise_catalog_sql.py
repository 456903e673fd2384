"""Reference SQL (DuckDB dialect) stating what the exercise stages return.

Each constant runs over views named like the landed tables and is used by
the test-suite to check the Spark plans row for row.  Run time stamps are
left out of these statements.
"""

from fitforge.functions.text import WHITESPACE

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def _clean(x: str) -> str:
    return f"lower(trim({x}, {_WS}))"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


_FEED = ("file_id, pos, id, name, level, category, equipment, primaryMuscles, "
         "secondaryMuscles, instructions, images, force, mechanic")
_EXTRA = ("all_muscles, muscle_count, exercise_type, difficulty_score, instruction_count, "
          "complexity_score, requires_equipment, movement_type")

VALIDATED_EXERCISES_SQL = f"""
SELECT file_id, pos, id, name,
  CASE WHEN level IN ('beginner','intermediate','expert') THEN level ELSE 'intermediate' END AS level,
  CASE WHEN category IN ('strength','cardio','plyometrics','powerlifting','olympic weightlifting',
                         'stretching','strongman') THEN category ELSE 'strength' END AS category,
  equipment,
  coalesce(primaryMuscles, []::VARCHAR[]) AS primaryMuscles,
  coalesce(secondaryMuscles, []::VARCHAR[]) AS secondaryMuscles,
  coalesce(instructions, []::VARCHAR[]) AS instructions,
  images, force, mechanic
FROM exercise_feed
WHERE id IS NOT NULL AND name IS NOT NULL
"""

CLEANED_EXERCISES_SQL = f"""
SELECT file_id, pos, id, {_clean('name')} AS name, level, {_clean('category')} AS category,
  {_clean('equipment')} AS equipment, primaryMuscles, secondaryMuscles, instructions, images,
  {_clean('force')} AS force, {_clean('mechanic')} AS mechanic
FROM ({VALIDATED_EXERCISES_SQL}) v
"""

_RECODE = ("CASE lower(x) WHEN 'abs' THEN 'abdominals' WHEN 'quads' THEN 'quadriceps' "
           "WHEN 'traps' THEN 'trapezius' ELSE lower(x) END")

NORMALIZED_MUSCLES_SQL = f"""
WITH m AS (
  SELECT * REPLACE (
    list_transform(list_filter(primaryMuscles, lambda x: x IS NOT NULL), lambda x: {_RECODE}) AS primaryMuscles,
    list_transform(list_filter(secondaryMuscles, lambda x: x IS NOT NULL), lambda x: {_RECODE}) AS secondaryMuscles)
  FROM ({CLEANED_EXERCISES_SQL}) c
), a AS (
  SELECT *, list_concat(primaryMuscles, secondaryMuscles) AS _both FROM m
), d AS (
  SELECT * EXCLUDE (_both),
    list_filter(_both, lambda x, i: list_position(_both, x) = i) AS all_muscles FROM a
)
SELECT {_FEED}, all_muscles, CAST(len(all_muscles) AS INTEGER) AS muscle_count,
  CASE WHEN len(all_muscles) > 2 THEN 'compound' ELSE 'isolation' END AS exercise_type
FROM d
"""



def _HAS(words) -> str:
    return " OR ".join(f"contains(coalesce(name, ''), '{w}')" for w in words)


ENRICHED_EXERCISES_SQL = f"""
WITH n AS ({NORMALIZED_MUSCLES_SQL}),
s AS (
  SELECT *,
    CAST(CASE level WHEN 'beginner' THEN 1 WHEN 'intermediate' THEN 2 WHEN 'expert' THEN 3 END AS INTEGER)
      AS difficulty_score,
    CAST(len(instructions) AS INTEGER) AS instruction_count
  FROM n
)
SELECT *,
  difficulty_score + CAST(instruction_count AS DOUBLE) / CAST(10 AS DOUBLE) AS complexity_score,
  NOT coalesce(equipment IN ('body only', 'none'), true) AS requires_equipment,
  CASE WHEN {_HAS(('push', 'press', 'chest', 'triceps', 'shoulders'))} THEN 'push'
       WHEN {_HAS(('pull', 'row', 'back', 'biceps', 'lats'))} THEN 'pull'
       WHEN category IN ('cardio', 'stretching') THEN category
       ELSE 'other' END AS movement_type
FROM s
"""

STRICT_EXERCISES_SQL = f"""
SELECT * FROM ({ENRICHED_EXERCISES_SQL}) e
WHERE {_strip('id')} <> '' AND {_strip('name')} <> ''
"""

_FILES = "SELECT DISTINCT file_id, file_path, modified_at FROM landed_files"

# Catalog rows without processed_at (a run time stamp); scraped_at falls
# back to the run time stamp only for files without a scrape time.
CATALOG_SQL = f"""
WITH e AS ({ENRICHED_EXERCISES_SQL}),
o AS (SELECT e.*, f.file_path AS _p, f.modified_at AS _m FROM e LEFT JOIN ({_FILES}) f USING (file_id)),
by_id AS (
  SELECT * FROM o
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY (_p IS NULL), _m, _p, file_id, pos) = 1
),
by_name AS (
  SELECT * FROM by_id
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY (_p IS NULL), _m, _p, file_id, pos) = 1
)
SELECT {_FEED}, {_EXTRA},
  coalesce(s.metadata.source, 'ExerciseDB') AS data_source,
  s.metadata.scraped_at AS scraped_at
FROM by_name LEFT JOIN exercise_snapshots s USING (file_id)
"""

RUN_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT file_id, pos, (id IS NOT NULL AND name IS NOT NULL) AS ok FROM exercise_feed),
c AS (SELECT count(*) AS n FROM ({CATALOG_SQL}) x)
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS invalid,
  CAST(count(*) FILTER (WHERE ok) - (SELECT n FROM c) AS BIGINT) AS duplicates_removed,
  CAST(5 AS INTEGER) AS fields_cleaned
FROM r
"""

QUARANTINE_SQL = f"""
WITH r AS (SELECT DISTINCT file_id, pos, id, name FROM exercise_feed),
cl AS ({CLEANED_EXERCISES_SQL}),
o AS (SELECT cl.*, f.file_path AS _p, f.modified_at AS _m FROM cl LEFT JOIN ({_FILES}) f USING (file_id)),
by_id AS (SELECT * FROM o
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY (_p IS NULL), _m, _p, file_id, pos) = 1),
by_name AS (SELECT * FROM by_id
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY (_p IS NULL), _m, _p, file_id, pos) = 1)
SELECT r.file_id, r.pos, r.id, r.name,
  CASE WHEN r.id IS NULL OR r.name IS NULL THEN
         list_filter([CASE WHEN r.id IS NULL THEN 'missing_id' END,
                      CASE WHEN r.name IS NULL THEN 'missing_name' END], lambda x: x IS NOT NULL)
       WHEN b.file_id IS NULL THEN ['duplicate_id']
       ELSE ['duplicate_name'] END AS reasons
FROM r
LEFT JOIN (SELECT DISTINCT file_id, pos FROM by_id) b USING (file_id, pos)
LEFT JOIN (SELECT DISTINCT file_id, pos FROM by_name) n USING (file_id, pos)
WHERE n.file_id IS NULL
"""

# (file_id, id) of the catalog that each file gives alone.
FILE_BATCHES_SQL = f"""
WITH by_id AS (
  SELECT DISTINCT file_id, pos, id, name FROM ({CLEANED_EXERCISES_SQL}) c
  QUALIFY row_number() OVER (PARTITION BY file_id, id ORDER BY pos) = 1
)
SELECT file_id, id FROM by_id QUALIFY row_number() OVER (PARTITION BY file_id, name ORDER BY pos) = 1
"""

FILE_DOCUMENTS_SQL = f"""
WITH files AS (SELECT file_id FROM exercise_snapshots UNION SELECT file_id FROM exercise_feed),
n AS (SELECT file_id, count(DISTINCT pos) AS total,
        count(DISTINCT pos) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL) AS valid FROM exercise_feed GROUP BY file_id),
b AS (SELECT file_id, count(*) AS kept FROM ({FILE_BATCHES_SQL}) x GROUP BY file_id),
m AS (SELECT file_id, list_sort(list(DISTINCT v)) AS vs
      FROM (SELECT file_id, unnest(primaryMuscles) AS v FROM exercise_feed) u WHERE v <> '' GROUP BY file_id),
d AS (SELECT file_id, list_sort(list(DISTINCT equipment) FILTER (WHERE equipment <> '')) AS equipment,
        list_sort(list(DISTINCT category) FILTER (WHERE category <> '')) AS targets FROM exercise_feed GROUP BY file_id)
SELECT file_id, s.metadata.source AS source, s.metadata.url AS url, s.metadata.total_exercises AS total_exercises,
  s.metadata.scraped_at AS scraped_at, coalesce(m.vs, []) AS body_parts, coalesce(d.equipment, []) AS equipment,
  coalesce(d.targets, []) AS targets, coalesce(total, 0) AS total, coalesce(valid, 0) AS valid,
  coalesce(total - valid, 0) AS invalid, coalesce(valid, 0) - coalesce(kept, 0) AS duplicates_removed, 5 AS fields_cleaned,
  coalesce(kept, 0) AS total_processed_exercises
FROM files LEFT JOIN exercise_snapshots s USING (file_id) LEFT JOIN n USING (file_id) LEFT JOIN b USING (file_id)
  LEFT JOIN m USING (file_id) LEFT JOIN d USING (file_id)
"""

LIST_ELEMENTS_SQL = f"WITH c AS ({CATALOG_SQL})" + " UNION ALL ".join(
    f" SELECT id, '{c}' AS list, CAST(i AS INTEGER) AS position, {c}[i] AS value "
    f"FROM (SELECT id, {c}, unnest(range(1, len({c}) + 1)) AS i FROM c) {c}_elements"
    for c in ("primaryMuscles", "secondaryMuscles", "instructions", "images"))

_WS_CLASS = "'[' || " + _WS + " || ']+'"

# Brute force over all catalog pairs (small test tables only).
NEAR_DUPLICATE_NAMES_SQL = f"""
WITH c AS ({CATALOG_SQL}),
w AS (SELECT id, list_distinct(list_filter(regexp_split_to_array(name, {_WS_CLASS}), lambda x: x <> '')) AS ws
      FROM c)
SELECT a.id AS id_a, b.id AS id_b,
  len(list_intersect(a.ws, b.ws)) / len(list_distinct(list_concat(a.ws, b.ws))) AS similarity
FROM w a JOIN w b ON a.id < b.id
WHERE len(a.ws) > 0 AND len(b.ws) > 0
  AND len(list_intersect(a.ws, b.ws)) * 5 >= len(list_distinct(list_concat(a.ws, b.ws))) * 4
"""

# Connected components by transitive closure (small test tables only).
ENTITY_GROUPS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT id, name FROM ({CLEANED_EXERCISES_SQL}) c WHERE name IS NOT NULL),
p AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM e a JOIN e b USING (name)),
r(src, dst) AS (SELECT src, dst FROM p UNION SELECT r.src, p.dst FROM r JOIN p ON r.dst = p.src)
SELECT src AS id, min(dst) AS group_id, CAST(count(DISTINCT dst) AS BIGINT) AS group_ids FROM r GROUP BY src
"""
