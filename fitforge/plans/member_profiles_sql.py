"""Reference SQL (DuckDB dialect) stating what the member stages return.

Used by the test-suite to check the Spark plans; run time stamps are left
out of these statements.
"""

from fitforge.functions.numbers import DECIMAL_PATTERN, NA_TOKENS
from fitforge.functions.text import WHITESPACE

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)
_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_MEASURES = ("age", "weight_kg", "height_m", "max_bpm", "avg_bpm", "resting_bpm",
             "session_duration_hours", "calories_burned", "body_fat_pct",
             "water_intake_liters", "workout_frequency_days_week", "bmi")
_COLUMNS = ("age", "gender", "weight_kg", "height_m", "max_bpm", "avg_bpm", "resting_bpm",
            "session_duration_hours", "calories_burned", "workout_type", "body_fat_pct",
            "water_intake_liters", "workout_frequency_days_week", "experience_level", "bmi")


def _typed(c: str) -> str:
    if c in _MEASURES:
        t = f"trim(CASE WHEN {c} IN ({_NA}) THEN NULL ELSE {c} END, {_WS})"
        return f"CASE WHEN regexp_matches({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END AS {c}"
    return f"CASE WHEN {c} IN ({_NA}) THEN NULL ELSE {c} END AS {c}"


def _clean(x: str) -> str:
    return f"lower(trim({x}, {_WS}))"


TYPED_MEMBERS_SQL = f"""
SELECT file_id, line_no, {', '.join(_typed(c) for c in _COLUMNS)}
FROM member_rows
"""

_RULES = (("age", 15, 100), ("weight_kg", 30, 200), ("height_m", 1.2, 2.2), ("bmi", 10, 50),
          ("max_bpm", 40, 220), ("avg_bpm", 40, 220))
RANGE_PASS_SQL = " AND ".join(
    f"coalesce({c} BETWEEN CAST({lo} AS DOUBLE) AND CAST({hi} AS DOUBLE), false)" for c, lo, hi in _RULES)

VALIDATED_MEMBERS_SQL = f"SELECT * FROM ({TYPED_MEMBERS_SQL}) t WHERE {RANGE_PASS_SQL}"

RECODED_MEMBERS_SQL = f"""
SELECT * REPLACE (
  CASE {_clean('gender')} WHEN 'male' THEN 'M' WHEN 'm' THEN 'M' WHEN 'female' THEN 'F' WHEN 'f' THEN 'F'
       ELSE {_clean('gender')} END AS gender,
  {_clean('workout_type')} AS workout_type,
  CASE {_clean('experience_level')} WHEN '1' THEN 'beginner' WHEN '2' THEN 'intermediate'
       WHEN '3' THEN 'expert' ELSE {_clean('experience_level')} END AS experience_level)
FROM ({VALIDATED_MEMBERS_SQL}) v
"""


def _bucket(x: str, bounds, labels) -> str:
    parts = " ".join(f"WHEN {x} < CAST({b} AS DOUBLE) THEN '{lab}'" for b, lab in zip(bounds, labels))
    return f"CASE {parts} ELSE '{labels[-1]}' END"


_FAT = ("essential", "athletic", "fit", "average", "obese")

ENRICHED_MEMBERS_SQL = f"""
SELECT *,
  {_bucket('bmi', (18.5, 25, 30), ('underweight', 'normal', 'overweight', 'obese'))} AS bmi_category,
  {_bucket('age', (25, 35, 45, 55), ('18-24', '25-34', '35-44', '45-54', '55+'))} AS age_group,
  round_even((max_bpm / 220.0e0 * 20.0e0 + calories_burned / 100.0e0 * 30.0e0
              + workout_frequency_days_week * 10.0e0) * 100.0e0, 0) / 100.0e0 AS fitness_score,
  max_bpm - avg_bpm AS heart_rate_reserve,
  CASE WHEN session_duration_hours = 0 THEN NULL
       ELSE round_even(calories_burned / session_duration_hours * 100.0e0, 0) / 100.0e0 END AS calorie_burn_rate,
  CASE WHEN gender = 'M' THEN {_bucket('body_fat_pct', (6, 14, 18, 25), _FAT)}
       ELSE {_bucket('body_fat_pct', (14, 21, 25, 32), _FAT)} END AS body_fat_category,
  CAST(CASE experience_level WHEN 'beginner' THEN 1 WHEN 'intermediate' THEN 2 WHEN 'expert' THEN 3 END
       AS INTEGER) AS experience_score
FROM ({RECODED_MEMBERS_SQL}) r
"""

_FILES = "SELECT DISTINCT file_id, file_path, modified_at FROM landed_files"

PROFILES_SQL = f"""
WITH e AS ({ENRICHED_MEMBERS_SQL}),
o AS (SELECT e.*, f.file_path AS _p, f.modified_at AS _m FROM e LEFT JOIN ({_FILES}) f USING (file_id))
SELECT * EXCLUDE (_p, _m), 'Kaggle - Gym Members Exercise Dataset' AS data_source FROM o
QUALIFY row_number() OVER (PARTITION BY age, gender, weight_kg, height_m
                           ORDER BY (_p IS NULL), _m, _p, file_id, line_no) = 1
"""

MOST_RECENT_SQL = f"""
WITH e AS ({ENRICHED_MEMBERS_SQL}),
o AS (SELECT e.*, f.file_path AS _p, f.modified_at AS _m FROM e LEFT JOIN ({_FILES}) f USING (file_id))
SELECT * EXCLUDE (_p, _m) FROM o
QUALIFY row_number() OVER (PARTITION BY age, gender, weight_kg, height_m
                           ORDER BY (_p IS NOT NULL) DESC, _m DESC, _p DESC, file_id DESC, line_no DESC) = 1
"""

PROGRESSION_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({ENRICHED_MEMBERS_SQL}) x WHERE fitness_score IS NOT NULL),
o AS (SELECT e.*, row_number() OVER (ORDER BY file_path IS NOT NULL, modified_at, file_path, file_id, line_no) AS place
      FROM e LEFT JOIN ({_FILES}) f USING (file_id)),
p AS (SELECT age_group, gender, arg_max(fitness_score, place) - arg_min(fitness_score, place) AS change
      FROM o GROUP BY age, gender, weight_kg, height_m, age_group HAVING count(*) > 1)
SELECT age_group, gender, count(*) AS members, count(*) FILTER (WHERE change > 0) AS progressed,
  count(*) FILTER (WHERE change > 0) / count(*) AS progression_rate, avg(change) AS avg_change
FROM p GROUP BY age_group, gender
"""

RUN_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT file_id, line_no, {RANGE_PASS_SQL} AS ok FROM ({TYPED_MEMBERS_SQL}) t),
c AS (SELECT count(*) AS n FROM ({PROFILES_SQL}) x)
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS invalid,
  CAST(count(*) FILTER (WHERE ok) - (SELECT n FROM c) AS BIGINT) AS duplicates_removed,
  CAST(3 AS INTEGER) AS fields_cleaned
FROM r
"""

_REASONS = ", ".join(
    f"CASE WHEN NOT coalesce({c} BETWEEN CAST({lo} AS DOUBLE) AND CAST({hi} AS DOUBLE), false) "
    f"THEN '{n}' END"
    for (c, lo, hi), n in zip(_RULES, ("age_range", "weight_range", "height_range", "bmi_range",
                                       "max_bpm_range", "avg_bpm_range")))

QUARANTINE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM ({TYPED_MEMBERS_SQL}) x),
p AS (SELECT file_id, line_no FROM ({PROFILES_SQL}) y)
SELECT file_id, line_no,
  CASE WHEN {RANGE_PASS_SQL} THEN ['duplicate_profile']
       ELSE list_filter([{_REASONS}], lambda x: x IS NOT NULL) END AS reasons
FROM t ANTI JOIN p USING (file_id, line_no)
"""
