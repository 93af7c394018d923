"""The audit reports as standalone DuckDB SQL, for cross-checking the Spark
plans. Tables are registered as views under their own names."""

from campusflow.plans import analytics_sql as A
from campusflow.plans import reconciliation_sql as R

BILLING_TIED_GROUPS_SQL = A.BILLING_TIED_GROUPS_SQL

ENGAGEMENT_REPEATED_KEYS_SQL = """
WITH p AS (SELECT * FROM engagement WHERE modality = 'Presencial'),
d AS (SELECT DISTINCT * FROM p)
SELECT k.student_id, k.course_code, k.row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT student_id, course_code, CAST(count(*) AS BIGINT) AS row_count
      FROM p GROUP BY 1, 2 HAVING count(*) >= 2) k
JOIN d USING (student_id, course_code)
GROUP BY k.student_id, k.course_code, k.row_count
"""

SCHOLARSHIP_SEMESTER_FANOUT_SQL = f"""
WITH s AS ({A.SCHOLARSHIP_STATUS_SQL})
SELECT student_id, course_id, CAST(count(DISTINCT semester) AS BIGINT) AS semester_count,
       list_sort(list(DISTINCT semester)) AS semesters
FROM s GROUP BY student_id, course_id HAVING count(DISTINCT semester) >= 2
"""

ENROLMENTS_WITHOUT_BILLING_SQL = f"""
WITH {A._BILLING_RANK_CTE},
tied AS (
  SELECT r.student_id, r.course_id FROM ranked r
  JOIN (SELECT student_id, course_id, max(avg_ticket) AS m FROM ranked GROUP BY 1, 2) t
    ON r.student_id = t.student_id AND r.course_id = t.course_id AND r.avg_ticket = t.m
  GROUP BY 1, 2 HAVING count(*) >= 2),
keys AS (SELECT DISTINCT student_id, course_id FROM enrolments
         WHERE tax_id IS DISTINCT FROM '')
SELECT k.student_id, k.course_id,
       CASE WHEN EXISTS (SELECT 1 FROM tied t WHERE t.student_id = k.student_id
                           AND t.course_id = k.course_id) THEN 'tied'
            WHEN EXISTS (SELECT 1 FROM billing b WHERE b.student_id = k.student_id
                           AND b.course_id = k.course_id)
             AND NOT EXISTS (SELECT 1 FROM billing_summary s WHERE s.student_id = k.student_id
                           AND s.course_id = k.course_id) THEN 'no_summary'
            ELSE 'not_billed' END AS reason
FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM strict_top s WHERE s.student_id = k.student_id
                    AND s.course_id = k.course_id)
"""

ENROLMENTS_UNKNOWN_UNIT_SQL = """
SELECT e.student_id, e.course_id, e.unit_id,
       CASE WHEN e.unit_id IS NULL THEN 'null_unit'
            WHEN u.unit_id IS NULL THEN 'unknown_unit' ELSE 'unnamed_unit' END AS reason
FROM enrolments e LEFT JOIN units u ON u.unit_id = e.unit_id
WHERE e.tax_id IS DISTINCT FROM '' AND u.unit_name IS NULL
"""

CALLS_UNMATCHED_CONTACTS_SQL = f"""
WITH cpc AS ({A.CALLS_PER_CONTACT_SQL})
SELECT * FROM cpc
WHERE NOT EXISTS (SELECT 1 FROM enrolments e WHERE e.tax_id = cpc.contact_id)
"""

_WHITE = ("'^[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
          "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*$'")


def _quality(table: str, column: str, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS null_count, "
            f"CAST(count(*) FILTER (WHERE regexp_matches({column}, {_WHITE})) AS BIGINT) "
            f"AS blank_count FROM {source}")


BLANK_KEY_AUDIT_SQL = f"""
WITH {R._CONFORMED_CTE}, {R._RECORDS_CTE}
{_quality('enrolments', 'tax_id', 'enrolments')}
UNION ALL {_quality('calls', 'contact_id', 'calls')}
UNION ALL {_quality('graduates_conformed', 'reg_no', 'conformed')}
UNION ALL {_quality('graduates_conformed', 'tax_id', 'conformed')}
UNION ALL {_quality('graduates_conformed', 'remote_key', 'conformed')}
UNION ALL {_quality('registry', 'reg_no', 'registry')}
UNION ALL {_quality('registry', 'tax_id', 'registry')}
UNION ALL {_quality('remote_snapshot', 'tax_id', 'snapshot')}
UNION ALL {_quality('remote_snapshot', 'remote_key', 'snapshot')}
"""

NUMERIC_PROFILE_SQL = A.NUMERIC_PROFILE_SQL

SOURCE_INGEST_SQL = """
SELECT 'units' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(0 AS BIGINT) AS nan_count FROM units
UNION ALL SELECT 'enrolments', count(*), 0 FROM enrolments
UNION ALL SELECT 'calls', count(*), 0 FROM calls
UNION ALL SELECT 'billing', count(*), 0 FROM billing
UNION ALL SELECT 'scholarships', count(*), 0 FROM scholarships
UNION ALL SELECT 'engagement', count(*), count(*) FILTER (WHERE isnan(attendance_pct))
  FROM engagement
UNION ALL SELECT 'grads_campus', count(*), 0 FROM grads_campus
UNION ALL SELECT 'grads_online_prev', count(*), 0 FROM grads_online_prev
UNION ALL SELECT 'grads_online_curr', count(*), 0 FROM grads_online_curr
UNION ALL SELECT 'registry', count(*), 0 FROM registry
UNION ALL SELECT 'remote_pages', count(*), 0 FROM remote_pages
"""

QUEUE_MATCH_RATE_SQL = """
WITH c AS (SELECT DISTINCT queue, contact_id, call_id FROM calls),
ids AS (SELECT DISTINCT tax_id FROM enrolments
        WHERE tax_id IS DISTINCT FROM '' AND tax_id IS NOT NULL)
SELECT queue, CAST(count(*) AS BIGINT) AS call_count,
       CAST(count(*) FILTER (WHERE contact_id IN (SELECT tax_id FROM ids)) AS BIGINT)
         AS matched_calls,
       CAST(count(*) FILTER (WHERE contact_id IN (SELECT tax_id FROM ids)) AS DOUBLE)
         / count(*) AS match_rate
FROM c GROUP BY queue
"""
