"""The reconciliation reports as standalone DuckDB SQL.

Each constant computes one report from the raw tables (registered as views
under their own names) independently of the Spark plans; the tests run both
and compare. Key equality is ``IS NOT DISTINCT FROM`` wherever NULL must
match NULL.
"""

_GRAD_COLS = ("student_code, reg_no, full_name, tax_id, course_id, course, unit, unit_address, "
              "company_tax_id, company_id, brand, director, registrar, venue, source_system, "
              "degree, ceremony_date, active, period, imported_at, remote_key")

_CONFORMED_CTE = f"""
stacked AS (
  SELECT {_GRAD_COLS} FROM grads_campus
  UNION ALL SELECT {_GRAD_COLS} FROM grads_online_prev
  UNION ALL SELECT {_GRAD_COLS} FROM grads_online_curr),
conformed AS (
  SELECT * REPLACE (
    CASE course WHEN 'ENFERMAGEM' THEN ' de ENGERMAGEM'
                WHEN 'ENGENHARIA CIVIL' THEN 'de ENGENHARIA CIVIL'
                WHEN 'ENGENHARIA DE COMPUTAÇÃO' THEN 'de ENGENHARIA DE COMPUTAÇÃO'
                WHEN 'ENGENHARIA DE PRODUÇÃO' THEN 'de ENGENHARIA DE PRODUÇÃO'
                ELSE course END AS course)
  FROM (SELECT DISTINCT * FROM stacked))"""

_RECORDS_CTE = """
pages AS (
  SELECT fetch_id, fetched_at, http_status,
         json_extract(body, '$.result') AS result
  FROM remote_pages),
elems AS (
  SELECT fetch_id, fetched_at, CAST(i - 1 AS INTEGER) AS position,
         json_extract(result, '$[' || (i - 1) || ']') AS r
  FROM pages, range(1, CAST(json_array_length(result) AS BIGINT) + 1) t(i)
  WHERE http_status = 200 AND json_type(result) = 'ARRAY'),
records AS (
  SELECT fetch_id, fetched_at, position,
         json_extract_string(r, '$.sys_id') AS record_id,
         json_extract_string(r, '$.u_ra') AS remote_key,
         json_extract_string(r, '$.u_cpf') AS tax_id,
         json_extract_string(r, '$.u_data_colacao_digital') AS ceremony_date,
         TRY_CAST(json_extract_string(r, '$.sys_created_on') AS TIMESTAMP) AS created_at,
         json_extract_string(r, '$.u_curso.codigo') AS course_code,
         json_extract_string(r, '$.u_curso.nome') AS course_name,
         json_extract_string(r, '$.u_polo') AS hub
  FROM elems),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id
                               ORDER BY fetched_at DESC, fetch_id DESC, position DESC) AS rn
  FROM records),
snapshot AS (
  SELECT record_id, remote_key, tax_id, ceremony_date, created_at, course_code, course_name,
         hub
  FROM ranked WHERE rn = 1)"""

REMOTE_PAGE_RECORDS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT fetch_id, position, record_id, remote_key, tax_id, ceremony_date, created_at,
       course_code, course_name, hub
FROM records
"""

REMOTE_SNAPSHOT_SQL = f"""
WITH {_RECORDS_CTE}
SELECT * FROM snapshot
"""

REMOTE_PAGE_INGEST_SQL = f"""
WITH {_RECORDS_CTE},
firsts AS (
  SELECT record_id, arg_min(fetch_id, (fetched_at, fetch_id)) AS first_fetch
  FROM records GROUP BY record_id),
new AS (
  SELECT r.fetch_id, count(*) AS n FROM records r JOIN firsts f
    ON r.record_id IS NOT DISTINCT FROM f.record_id AND r.fetch_id = f.first_fetch
  GROUP BY r.fetch_id)
SELECT p.fetch_id, p.page_offset, p.http_status,
       CAST(CASE WHEN json_type(json_extract(p.body, '$.result')) = 'ARRAY'
                 THEN json_array_length(json_extract(p.body, '$.result')) ELSE 0 END
            AS INTEGER) AS record_count,
       (p.http_status = 200 AND json_type(json_extract(p.body, '$.result')) = 'ARRAY')
         AS accepted,
       CAST(CASE WHEN p.http_status = 200
                      AND json_type(json_extract(p.body, '$.result')) = 'ARRAY'
                 THEN coalesce(new.n, 0) ELSE 0 END AS INTEGER) AS new_records
FROM remote_pages p LEFT JOIN new USING (fetch_id)
"""

GRADUATES_CONFORMED_SQL = f"""
WITH {_CONFORMED_CTE}
SELECT * FROM conformed
"""

_NEW_CTE = f"""{_CONFORMED_CTE},
unregistered AS (
  SELECT c.* FROM conformed c
  WHERE NOT EXISTS (SELECT 1 FROM registry r WHERE r.reg_no IS NOT DISTINCT FROM c.reg_no)),
new_registrations AS (SELECT * FROM unregistered WHERE registrar IS NOT NULL)"""

NEW_REGISTRATIONS_SQL = f"""
WITH {_NEW_CTE}
SELECT * FROM new_registrations
"""

GRADUATES_MISSING_REGISTRAR_SQL = f"""
WITH {_NEW_CTE}
SELECT * FROM unregistered WHERE registrar IS NULL
"""

REGISTRY_DUPLICATE_REG_NO_SQL = """
SELECT reg_no, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(CASE WHEN active = 1 THEN 1 END) AS BIGINT) AS active_rows
FROM registry GROUP BY reg_no HAVING count(*) >= 2
"""

REMOTE_DUPLICATE_KEYS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT remote_key, CAST(count(*) AS BIGINT) AS record_count,
       list_sort(list(record_id)) AS record_ids
FROM snapshot GROUP BY remote_key HAVING count(*) >= 2
"""

REMOTE_CEREMONY_STATUS_COUNTS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT CASE WHEN ceremony_date IS NULL THEN 'missing' WHEN ceremony_date = '' THEN 'blank'
            ELSE 'dated' END AS status,
       CAST(count(*) AS BIGINT) AS record_count
FROM snapshot GROUP BY 1
"""

REMOTE_IMPORTS_SQL = f"""
WITH {_NEW_CTE}, {_RECORDS_CTE}
SELECT n.remote_key AS reg_no, n.tax_id, n.source_system
FROM new_registrations n
WHERE NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.remote_key IS NOT DISTINCT FROM n.remote_key)
"""

REMOTE_DELETES_SQL = f"""
WITH {_CONFORMED_CTE}, {_RECORDS_CTE}
SELECT s.* FROM snapshot s
WHERE s.ceremony_date = ''
  AND NOT EXISTS (SELECT 1 FROM conformed c WHERE c.remote_key IS NOT DISTINCT FROM s.remote_key)
"""

ACTIVATIONS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT r.reg_no, r.tax_id, s.record_id, s.ceremony_date, 1 AS active
FROM registry r JOIN snapshot s ON r.tax_id IS NOT DISTINCT FROM s.tax_id
WHERE s.ceremony_date IS DISTINCT FROM ''
"""

REGISTRY_REMOTE_MATCHES_SQL = f"""
WITH {_RECORDS_CTE}
SELECT r.reg_no, r.tax_id, r.active, s.record_id, s.remote_key, s.ceremony_date
FROM registry r JOIN snapshot s ON r.tax_id IS NOT DISTINCT FROM s.tax_id
"""

GRADUATE_REMOTE_DIFF_SQL = f"""
WITH {_CONFORMED_CTE}, {_RECORDS_CTE}
SELECT coalesce(c.remote_key, s.remote_key) AS remote_key, c.reg_no, s.record_id,
       s.ceremony_date,
       CASE WHEN c.m IS NOT NULL AND s.m IS NOT NULL THEN 'both'
            WHEN c.m IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS tag
FROM (SELECT remote_key, reg_no, 1 AS m FROM conformed) c
FULL OUTER JOIN (SELECT remote_key, record_id, ceremony_date, 1 AS m FROM snapshot) s
  ON c.remote_key IS NOT DISTINCT FROM s.remote_key
"""

REMOTE_RECENT_RECORDS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT * FROM snapshot WHERE created_at > TIMESTAMP '2020-01-01 00:00:00'
"""

GRADUATES_CONFLICTING_ROWS_SQL = f"""
WITH {_CONFORMED_CTE},
g AS (
  SELECT reg_no, count(*) AS n,
         {", ".join(f"count(DISTINCT {c}) AS d_{c}, count({c}) AS nn_{c}"
                    for c in _GRAD_COLS.split(", "))}
  FROM conformed WHERE reg_no IS NOT NULL GROUP BY reg_no HAVING count(*) >= 2)
SELECT reg_no, CAST(n AS BIGINT) AS row_count,
       list_filter([{", ".join(f"CASE WHEN d_{c} > 1 OR (nn_{c} > 0 AND nn_{c} < n) THEN '{c}' END"
                              for c in _GRAD_COLS.split(", "))}], lambda x: x IS NOT NULL)
         AS differing_columns
FROM g
"""

SYNC_DRY_RUN_SQL = f"""
WITH {_NEW_CTE}, {_RECORDS_CTE},
imports AS (
  SELECT 1 FROM new_registrations n
  WHERE NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.remote_key IS NOT DISTINCT FROM n.remote_key)),
deletes AS (
  SELECT 1 FROM snapshot s WHERE s.ceremony_date = ''
    AND NOT EXISTS (SELECT 1 FROM conformed c
                    WHERE c.remote_key IS NOT DISTINCT FROM s.remote_key)),
acts AS (
  SELECT 1 FROM registry r JOIN snapshot s ON r.tax_id IS NOT DISTINCT FROM s.tax_id
  WHERE s.ceremony_date IS DISTINCT FROM '')
SELECT 'stacked' AS action, CAST(count(*) AS BIGINT) AS row_count FROM stacked
UNION ALL SELECT 'conformed', count(*) FROM conformed
UNION ALL SELECT 'new_registrations', count(*) FROM new_registrations
UNION ALL SELECT 'remote_imports', count(*) FROM imports
UNION ALL SELECT 'remote_deletes', count(*) FROM deletes
UNION ALL SELECT 'activations', count(*) FROM acts
UNION ALL SELECT 'remote_records', count(*) FROM snapshot
"""

GRADUATE_STATUS_SQL = f"""
WITH {_CONFORMED_CTE}, {_RECORDS_CTE},
flags AS (
  SELECT c.reg_no, c.remote_key, c.tax_id, c.source_system, c.registrar,
         EXISTS (SELECT 1 FROM registry r WHERE r.reg_no IS NOT DISTINCT FROM c.reg_no)
           AS registered,
         EXISTS (SELECT 1 FROM snapshot s WHERE s.remote_key IS NOT DISTINCT FROM c.remote_key)
           AS in_remote,
         EXISTS (SELECT 1 FROM snapshot s WHERE s.tax_id = c.tax_id AND trim(c.tax_id) <> ''
                   AND s.ceremony_date IS DISTINCT FROM '') AS released
  FROM conformed c)
SELECT reg_no, remote_key, tax_id, source_system, registered, in_remote, released,
       CASE WHEN NOT registered AND registrar IS NULL THEN 'held'
            WHEN NOT registered THEN 'new'
            WHEN released THEN 'released' ELSE 'registered' END AS status
FROM flags
"""
