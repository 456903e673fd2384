"""Reference SQL (DuckDB dialect) for the engagement reports, used by the tests."""

DAILY_ACTIVE_USERS_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, user_id, event_type, value, props FROM events WHERE ts IS NOT NULL)
SELECT CAST(ts AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
  CAST(count(*) AS BIGINT) AS events
FROM e GROUP BY CAST(ts AS DATE)
"""

RETENTION_SQL = """
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT user_id, min(ts) AS t0 FROM e WHERE event_type = 'signup' GROUP BY user_id),
c AS (SELECT CAST(date_trunc('week', t0) AS DATE) AS cohort_week, count(*) AS cohort_users FROM s GROUP BY ALL),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', t0) AS DATE) AS cohort_week, CAST(date_trunc('week', ts) AS DATE) AS week
      FROM e JOIN s USING (user_id) WHERE ts >= t0)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, cohort_users, count(*) AS active_users,
  count(*) / cohort_users AS retention
FROM a JOIN c USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""

CONVERSION_SQL = """
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
s AS (SELECT user_id, min(ts) AS first_signup FROM e WHERE event_type = 'signup' GROUP BY user_id),
c AS (SELECT DISTINCT s.user_id FROM s JOIN e ON e.user_id = s.user_id
      WHERE e.event_type = 'purchase' AND e.ts >= s.first_signup)
SELECT CAST((SELECT count(*) FROM s) AS BIGINT) AS signup_users,
  CAST((SELECT count(*) FROM c) AS BIGINT) AS converted_users,
  CASE WHEN (SELECT count(*) FROM s) > 0
       THEN (SELECT count(*) FROM c) / (SELECT count(*) FROM s) END AS conversion_rate
"""
