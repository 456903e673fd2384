"""Reference SQL (DuckDB dialect) for the history queries, used by the tests."""

from fitforge.plans.exercise_catalog_sql import ENRICHED_EXERCISES_SQL, _EXTRA, _FEED
from fitforge.plans.member_profiles_sql import ENRICHED_MEMBERS_SQL

_PAYLOAD = ("id, name, level, category, equipment, primaryMuscles, secondaryMuscles, instructions, images, "
            "force, mechanic, all_muscles, muscle_count, exercise_type, difficulty_score, instruction_count, "
            "complexity_score, requires_equipment, movement_type")
_STRUCT = "struct_pack(" + ", ".join(f"{c} := {c}" for c in _PAYLOAD.split(", ")) + ")"

VERSION_HISTORY_SQL = f"""
WITH e AS ({ENRICHED_EXERCISES_SQL}),
f AS (SELECT DISTINCT file_id, file_path, modified_at FROM landed_files),
x AS (SELECT e.*, f.file_path AS _p, f.modified_at AS _m FROM e JOIN f USING (file_id)),
fr AS (SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY file_id, id ORDER BY pos) = 1),
l AS (SELECT *, {_STRUCT} AS cur,
        lag({_STRUCT}) OVER (PARTITION BY id ORDER BY _m, _p, file_id) AS prev FROM fr),
s AS (SELECT * FROM l WHERE prev IS NULL OR prev IS DISTINCT FROM cur),
v AS (SELECT *, _m AS valid_from, lead(_m) OVER (PARTITION BY id ORDER BY _m, _p, file_id) AS valid_to FROM s)
SELECT {_FEED}, {_EXTRA}, valid_from, valid_to, valid_to IS NULL AS is_current FROM v
"""

SNAPSHOT_DIFF_SQL = f"""
WITH fr AS (SELECT DISTINCT file_id FROM exercise_feed),
f AS (SELECT DISTINCT l.file_id, l.file_path, l.modified_at FROM landed_files l JOIN fr USING (file_id)),
top AS (SELECT file_id, row_number() OVER (ORDER BY modified_at DESC, file_path DESC, file_id DESC) AS rk FROM f),
e AS (SELECT x.*, top.rk, {_STRUCT} AS p FROM ({ENRICHED_EXERCISES_SQL}) x JOIN top USING (file_id) WHERE top.rk <= 2),
k AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY file_id, id ORDER BY pos) = 1),
nw AS (SELECT * FROM k WHERE rk = 1),
od AS (SELECT * FROM k WHERE rk = 2)
SELECT coalesce(od.id, nw.id) AS id,
  CASE WHEN od.id IS NULL THEN 'added' WHEN nw.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  od.file_id AS old_file_id, nw.file_id AS new_file_id
FROM od FULL OUTER JOIN nw ON od.id = nw.id
WHERE od.id IS NULL OR nw.id IS NULL OR od.p IS DISTINCT FROM nw.p
"""

_EX_FILES = ("SELECT DISTINCT file_id, file_path, modified_at FROM landed_files "
             "WHERE starts_with(file_path, 'landing/exercise-api-dump/') AND ends_with(file_path, '.json')")
_MB_FILES = ("SELECT DISTINCT file_id, file_path, modified_at FROM landed_files "
             "WHERE starts_with(file_path, 'landing/kaggle/gym-member-sessions/') AND ends_with(file_path, '.csv')")

EXERCISE_FILE_BATCHES_SQL = f"""
WITH x AS (SELECT e.*, f.file_path AS _p, f.modified_at AS _m FROM ({ENRICHED_EXERCISES_SQL}) e
           JOIN ({_EX_FILES}) f USING (file_id)),
i AS (SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY file_id, id ORDER BY pos) = 1),
n AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY file_id, name ORDER BY pos) = 1)
SELECT n.*, coalesce(s.metadata.source, 'ExerciseDB') AS data_source, s.metadata.scraped_at AS scraped_at
FROM n LEFT JOIN exercise_snapshots s USING (file_id)
"""

EXERCISE_UPSERT_SQL = f"""
SELECT {_FEED}, {_EXTRA}, data_source, scraped_at FROM ({EXERCISE_FILE_BATCHES_SQL}) b
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _m DESC, _p DESC, file_id DESC) = 1
"""

EXERCISE_LOAD_SQL = f"""
SELECT {_FEED}, {_EXTRA}, data_source, scraped_at FROM ({EXERCISE_FILE_BATCHES_SQL}) b
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _m, _p, file_id) = 1
"""

MEMBER_FILE_BATCHES_SQL = f"""
WITH x AS (SELECT e.*, f.file_path AS _p, f.modified_at AS _m FROM ({ENRICHED_MEMBERS_SQL}) e
           JOIN ({_MB_FILES}) f USING (file_id))
SELECT *, 'Kaggle - Gym Members Exercise Dataset' AS data_source FROM x
QUALIFY row_number() OVER (PARTITION BY file_id, age, gender, weight_kg, height_m ORDER BY line_no) = 1
"""

MEMBER_UPSERT_SQL = f"""
SELECT * EXCLUDE (_p, _m) FROM ({MEMBER_FILE_BATCHES_SQL}) b
QUALIFY row_number() OVER (PARTITION BY age, gender, weight_kg, height_m ORDER BY _m DESC, _p DESC, file_id DESC) = 1
"""

MEMBER_LOAD_SQL = f"""
SELECT * EXCLUDE (_p, _m) FROM ({MEMBER_FILE_BATCHES_SQL}) b
QUALIFY row_number() OVER (PARTITION BY age, gender, weight_kg, height_m ORDER BY _m, _p, file_id) = 1
"""
