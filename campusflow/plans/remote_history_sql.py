"""The reports on repeated remote reads as standalone DuckDB SQL."""

_READS_CTE = """
requests AS (
  SELECT *, json_extract(try_cast(body AS JSON), '$.result') AS result,
         list_distinct([coalesce(h.value, '') FOR h IN headers IF lower(h.name) = 'x-total-count']) AS totals
  FROM remote_reads),
judged AS (
  SELECT *, http_status = 200 AND coalesce(json_type(result) = 'ARRAY', false) AS accepted,
         CASE WHEN len(totals) = 1 AND regexp_full_match(totals[1], '[0-9]+')
              THEN CAST(totals[1] AS BIGINT) END AS total
  FROM requests),
elements AS (
  SELECT table_id, run_id, requested_at, request_id, i, json_extract(result, '$[' || i || ']') AS r
  FROM judged, range(0, CAST(json_array_length(result) AS BIGINT)) t(i) WHERE accepted),
records AS (
  SELECT * EXCLUDE (r), json_extract_string(r, '$.sys_id') AS record_id, json_extract_string(r, '$.u_ra') AS remote_key,
         json_extract_string(r, '$.u_cpf') AS tax_id, json_extract_string(r, '$.u_data_colacao_digital') AS ceremony_date
  FROM elements WHERE json_extract_string(r, '$.sys_id') IS NOT NULL),
runs AS (
  SELECT table_id, run_id, min(requested_at) AS started_at, count(*) AS request_count,
         count(*) FILTER (NOT accepted) AS failed_count,
         CASE WHEN bool_and(total IS NOT NULL) FILTER (accepted) AND count(DISTINCT total) FILTER (accepted) = 1
              THEN min(total) FILTER (accepted) END AS reported_total
  FROM judged GROUP BY ALL),
counted AS (
  SELECT r.table_id, r.run_id, count(DISTINCT record_id) AS record_count, count(record_id) AS elements
  FROM runs r LEFT JOIN records e USING (table_id, run_id) GROUP BY ALL),
audit AS (
  SELECT table_id, run_id, started_at, request_count, failed_count, record_count,
         elements - record_count AS repeated_count, reported_total,
         coalesce(reported_total = record_count, false) AS complete
  FROM runs JOIN counted USING (table_id, run_id))"""

REMOTE_READ_AUDIT_SQL = f"""
WITH {_READS_CTE}
SELECT * FROM audit
"""

REMOTE_CHANGE_HISTORY_SQL = f"""
WITH {_READS_CTE},
whole AS (
  SELECT *, row_number() OVER w AS nth, lead(started_at) OVER w AS next_start
  FROM audit WHERE complete WINDOW w AS (PARTITION BY table_id ORDER BY started_at, run_id)),
states AS (
  SELECT table_id, run_id, nth, started_at, next_start, record_id, remote_key, tax_id, ceremony_date
  FROM records JOIN whole USING (table_id, run_id)
  QUALIFY row_number() OVER (PARTITION BY table_id, run_id, record_id
                             ORDER BY requested_at DESC, request_id DESC, i DESC) = 1),
islands AS (
  SELECT *, nth - row_number() OVER (PARTITION BY table_id, record_id, remote_key, tax_id, ceremony_date
                                     ORDER BY nth) AS island
  FROM states)
SELECT table_id, record_id, arg_min(run_id, nth) AS first_run_id, remote_key, tax_id, ceremony_date,
       min(started_at) AS valid_from, arg_max_null(next_start, nth) AS valid_to
FROM islands GROUP BY table_id, record_id, remote_key, tax_id, ceremony_date, island
"""
