"""Reference SQL (DuckDB dialect) for the member reports, used by the tests."""

from fitforge.plans.member_profiles_sql import (
    _NA, ENRICHED_MEMBERS_SQL, PROFILES_SQL, TYPED_MEMBERS_SQL,
    VALIDATED_MEMBERS_SQL,
)

DISTRIBUTION_SQL = f"""
SELECT age_group, gender, bmi_category, workout_type, CAST(count(*) AS BIGINT) AS members,
  avg(fitness_score) AS avg_fitness_score, avg(calories_burned) AS avg_calories_burned,
  avg(session_duration_hours) AS avg_session_hours
FROM ({PROFILES_SQL}) p GROUP BY ALL
"""

RANKING_SQL = f"""
WITH g AS (SELECT workout_type, count(*) AS sessions, avg(calorie_burn_rate) AS avg_calorie_burn_rate
           FROM ({PROFILES_SQL}) p GROUP BY workout_type)
SELECT CAST(rank() OVER (ORDER BY sessions DESC) AS INTEGER) AS rank, workout_type,
  CAST(sessions AS BIGINT) AS sessions, sessions / sum(sessions) OVER () AS share, avg_calorie_burn_rate
FROM g QUALIFY rank() OVER (ORDER BY sessions DESC) <= 10
"""

INTENSITY_SQL = f"""
SELECT workout_type, experience_level, CAST(count(*) AS BIGINT) AS members,
  avg(heart_rate_reserve) AS avg_heart_rate_reserve, avg(calorie_burn_rate) AS avg_calorie_burn_rate,
  avg(max_bpm) AS avg_max_bpm, avg(resting_bpm) AS avg_resting_bpm
FROM ({PROFILES_SQL}) p GROUP BY ALL
"""

_FILES = "SELECT DISTINCT file_id, modified_at FROM landed_files"

RECURRENCE_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({ENRICHED_MEMBERS_SQL}) x)
SELECT age, gender, weight_kg, height_m, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(DISTINCT e.file_id) AS BIGINT) AS files, min(f.modified_at) AS first_seen,
  max(f.modified_at) AS last_seen
FROM e LEFT JOIN ({_FILES}) f USING (file_id) GROUP BY age, gender, weight_kg, height_m
"""

BMI_CONSISTENCY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({VALIDATED_MEMBERS_SQL}) x)
SELECT file_id, line_no, bmi, weight_kg, height_m, weight_kg / (height_m * height_m) AS computed_bmi,
  bmi - weight_kg / (height_m * height_m) AS difference
FROM v WHERE abs(bmi - weight_kg / (height_m * height_m)) > 0.5e0
"""

LEADERBOARD_SQL = f"""
SELECT workout_type, CAST(rank() OVER (PARTITION BY workout_type ORDER BY fitness_score DESC) AS INTEGER) AS rank,
  file_id, line_no, fitness_score, age, gender
FROM ({PROFILES_SQL}) p WHERE fitness_score IS NOT NULL
QUALIFY rank() OVER (PARTITION BY workout_type ORDER BY fitness_score DESC) <= 10
"""

MONTHLY_TREND_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({ENRICHED_MEMBERS_SQL}) x)
SELECT strftime(f.modified_at, '%Y-%m') AS month, workout_type, CAST(count(*) AS BIGINT) AS sessions,
  avg(calories_burned) AS avg_calories_burned, avg(session_duration_hours) AS avg_session_hours,
  avg(fitness_score) AS avg_fitness_score
FROM e JOIN ({_FILES}) f USING (file_id) GROUP BY ALL
"""

_COLUMNS = ("age", "gender", "weight_kg", "height_m", "max_bpm", "avg_bpm", "resting_bpm",
            "session_duration_hours", "calories_burned", "workout_type", "body_fat_pct",
            "water_intake_liters", "workout_frequency_days_week", "experience_level", "bmi")
_TEXT = ("gender", "workout_type", "experience_level")
_BOUNDS = {"age": (15, 100), "weight_kg": (30, 200), "height_m": (1.2, 2.2), "bmi": (10, 50),
           "max_bpm": (40, 220), "avg_bpm": (40, 220)}


def _profile(c: str) -> str:
    unp = "0" if c in _TEXT else f"count(*) FILTER (WHERE r.{c} IS NOT NULL AND r.{c} NOT IN ({_NA}) AND t.{c} IS NULL)"
    if c in _BOUNDS:
        lo, hi = _BOUNDS[c]
        oor = (f"count(*) FILTER (WHERE t.{c} IS NOT NULL AND NOT "
               f"(t.{c} BETWEEN CAST({lo} AS DOUBLE) AND CAST({hi} AS DOUBLE)))")
    else:
        oor = "0"
    return (f"SELECT '{c}' AS column, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE r.{c} IS NULL OR r.{c} IN ({_NA})) AS BIGINT) AS missing, "
            f"CAST({unp} AS BIGINT) AS unparsable, CAST({oor} AS BIGINT) AS out_of_range "
            f"FROM r JOIN t USING (file_id, line_no)")


FIELD_PROFILE_SQL = (
    f"WITH r AS (SELECT DISTINCT * FROM member_rows), t AS (SELECT DISTINCT * FROM ({TYPED_MEMBERS_SQL}) x) "
    + " UNION ALL ".join(_profile(c) for c in _COLUMNS)
)


INTENSITY_BANDS_SQL = f"""
WITH p AS (SELECT *, avg_bpm / max_bpm AS r FROM ({PROFILES_SQL}) x WHERE max_bpm > 0),
g AS (SELECT workout_type,
        CASE WHEN r < 0.6e0 THEN 'light' WHEN r < 0.7e0 THEN 'moderate' WHEN r < 0.8e0 THEN 'vigorous'
             ELSE 'peak' END AS intensity_band,
        count(*) AS sessions, avg(calorie_burn_rate) AS avg_calorie_burn_rate
      FROM p GROUP BY ALL)
SELECT workout_type, intensity_band, CAST(sessions AS BIGINT) AS sessions,
  sessions / sum(sessions) OVER (PARTITION BY workout_type) AS share, avg_calorie_burn_rate
FROM g
"""
