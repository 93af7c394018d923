"""The list of delivered changes as standalone DuckDB SQL."""

from campusflow.plans import reconciliation_sql as R

GRADUATION_SYNC_DELIVERY_SQL = f"""
WITH {R._NEW_CTE}, {R._RECORDS_CTE},
after_inserts AS (SELECT tax_id FROM registry UNION ALL SELECT tax_id FROM new_registrations)
SELECT 'registry' AS target, 'insert' AS action, reg_no AS record_key, 1 AS affected_rows FROM new_registrations
UNION ALL
SELECT 'remote', 'delete', record_id, 1 FROM snapshot s
WHERE ceremony_date = '' AND NOT EXISTS (SELECT 1 FROM conformed c WHERE c.remote_key IS NOT DISTINCT FROM s.remote_key)
UNION ALL
SELECT 'registry', 'release', tax_id, count(*) FROM after_inserts a
WHERE EXISTS (SELECT 1 FROM snapshot s WHERE s.tax_id IS NOT DISTINCT FROM a.tax_id AND s.ceremony_date IS DISTINCT FROM '')
GROUP BY tax_id
"""
