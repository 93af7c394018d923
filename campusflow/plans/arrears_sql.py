"""The payment status transitions as standalone DuckDB SQL."""

from campusflow.plans.analytics_sql import INSTALMENT_FLAGS_SQL

PAYMENT_STATUS_TRANSITIONS_SQL = f"""
WITH sums AS (
  SELECT student_id, course_id, due_month, sum(valid) AS v, sum(paid) AS p, sum(unpaid) AS u
  FROM billing JOIN ({INSTALMENT_FLAGS_SQL}) USING (instalment_id)
  WHERE due_month IS NOT NULL GROUP BY ALL),
monthly AS (
  SELECT student_id, course_id, due_month,
         CASE WHEN v > 0 AND p = v THEN 'Adimplente' WHEN v > 0 AND u = v THEN 'Inadimplente'
              ELSE 'Parcialmente inadimplente' END AS status
  FROM sums)
SELECT a.due_month, a.status AS from_status, b.status AS to_status, count(*) AS enrolment_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.due_month, a.status) AS share
FROM monthly a LEFT JOIN monthly b
  ON b.student_id = a.student_id AND b.course_id = a.course_id AND b.due_month = a.due_month + 1
GROUP BY a.due_month, a.status, b.status
"""
