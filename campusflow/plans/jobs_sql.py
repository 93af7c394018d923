"""What the whole-run jobs write, as standalone DuckDB SQL over the raw
tables (registered as views under their names), for cross-checking."""

from campusflow.plans import analytics_sql as A
from campusflow.plans import reconciliation_sql as R

ANALYTICS_RESUME_FROM_CHECKPOINT_SQL = A.ENROLMENT_PROFILE_SQL

STUDENT_ANALYTICS_RUN_SQL = f"""
WITH {A._PROFILE_CTE}
SELECT 'enrolment_profile' AS report, CAST(count(*) AS BIGINT) AS row_count
FROM enrolment_profile
UNION ALL SELECT 'unit_scorecard', count(DISTINCT unit_name) FROM enrolment_profile
UNION ALL SELECT 'pilot_students', count(*) FROM enrolment_profile
  WHERE unit_name IN ('[Aurora] - VALE DO SOL/SP', '[Horizonte] - SERRA ALTA/MG - CENTRO')
UNION ALL SELECT 'graduated_students_export', count(*) FROM enrolment_profile
  WHERE stage = 'FORMADO'
"""

REGISTRY_ACTIVATE_SQL = f"""
WITH {R._RECORDS_CTE}
SELECT r.* REPLACE (
         CASE WHEN EXISTS (SELECT 1 FROM snapshot s
                           WHERE s.tax_id IS NOT DISTINCT FROM r.tax_id
                             AND s.ceremony_date IS DISTINCT FROM '')
              THEN 1 ELSE r.active END AS active)
FROM registry r
"""

REMOTE_DELETE_APPLY_SQL = f"""
WITH {R._CONFORMED_CTE}, {R._RECORDS_CTE}
SELECT s.* FROM snapshot s
WHERE s.ceremony_date IS DISTINCT FROM ''
   OR EXISTS (SELECT 1 FROM conformed c WHERE c.remote_key IS NOT DISTINCT FROM s.remote_key)
"""

GRADUATION_SYNC_RUN_SQL = f"""
WITH {R._NEW_CTE}, {R._RECORDS_CTE},
appended AS (
  SELECT tax_id FROM registry UNION ALL SELECT tax_id FROM new_registrations)
SELECT 'registered' AS action, CAST(count(*) AS BIGINT) AS row_count FROM new_registrations
UNION ALL SELECT 'import_file', count(*) FROM new_registrations n
  WHERE NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.remote_key IS NOT DISTINCT FROM n.remote_key)
UNION ALL SELECT 'deleted', count(*) FROM snapshot s WHERE s.ceremony_date = ''
  AND NOT EXISTS (SELECT 1 FROM conformed c WHERE c.remote_key IS NOT DISTINCT FROM s.remote_key)
UNION ALL SELECT 'activated', count(*) FROM appended a
  JOIN snapshot s ON a.tax_id IS NOT DISTINCT FROM s.tax_id
  WHERE s.ceremony_date IS DISTINCT FROM ''
UNION ALL SELECT 'archived', count(*) FROM snapshot
"""

GRADUATION_SYNC_RESTART_SQL = GRADUATION_SYNC_RUN_SQL
