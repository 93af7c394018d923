"""What the control group returns, as DuckDB SQL."""

from campusflow.plans.analytics_sql import _PILOT_FILTER, _PROFILE_CTE

PILOT_CONTROL_GROUP_SQL = f"""
WITH {_PROFILE_CTE},
latest AS (
  SELECT DISTINCT ON (student_id, course_id) student_id, course_id, unit_name, stage, funding_class, payment_status,
         md5('0|' || student_id || '|' || course_id) AS digest
  FROM enrolment_profile ORDER BY student_id, course_id, semester DESC NULLS LAST),
pilots AS (
  SELECT *, row_number() OVER (PARTITION BY stage, funding_class, payment_status ORDER BY digest, student_id, course_id) AS n
  FROM latest WHERE {_PILOT_FILTER}),
candidates AS (
  SELECT *, row_number() OVER (PARTITION BY stage, funding_class, payment_status ORDER BY digest, student_id, course_id) AS n
  FROM latest WHERE unit_name IS NOT NULL AND student_id NOT IN (SELECT student_id FROM pilots))
SELECT p.student_id, p.course_id, p.stage, p.funding_class, p.payment_status,
       c.student_id AS control_student_id, c.course_id AS control_course_id
FROM pilots p LEFT JOIN candidates c
  ON c.n = p.n AND c.stage = p.stage AND c.funding_class = p.funding_class
 AND c.payment_status IS NOT DISTINCT FROM p.payment_status
"""
