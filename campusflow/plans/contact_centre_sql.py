"""The contact centre reports as standalone DuckDB SQL."""

from campusflow.plans.analytics_sql import INSTALMENT_FLAGS_SQL

QUEUE_HOURLY_LOAD_SQL = """
WITH once AS (SELECT DISTINCT call_id, queue, started_at, duration_s FROM calls WHERE duration_s > 0),
spans AS (SELECT queue, started_at AS b, started_at + to_seconds(duration_s) AS e FROM once),
parts AS (
  SELECT queue, h AS hour, greatest(b, h) AS b, least(e, h + INTERVAL 1 HOUR) AS e
  FROM spans, unnest(range(date_trunc('hour', b), e, INTERVAL 1 HOUR)) t(h)),
peaks AS (  -- the most calls in progress are reached as some call begins
  SELECT p.queue, p.hour, p.b, count(*) AS n
  FROM (SELECT DISTINCT queue, hour, b FROM parts) p
  JOIN parts o ON o.queue = p.queue AND o.hour = p.hour AND o.b <= p.b AND o.e > p.b GROUP BY ALL)
SELECT hour, queue, (SELECT max(n) FROM peaks k WHERE k.queue = p.queue AND k.hour = p.hour) AS peak_calls,
       sum(epoch_us(e) - epoch_us(b)) / 3600000000.0 AS mean_calls
FROM parts p GROUP BY hour, queue
"""

PAYMENTS_AFTER_CALLS_SQL = rf"""
WITH late AS (
  SELECT b.* FROM billing b JOIN ({INSTALMENT_FLAGS_SQL}) f USING (instalment_id)
  WHERE f.valid = 1 AND CAST(paid_at AS DATE) > due_date),
found AS (
  SELECT l.instalment_id, c.call_id, c.started_at, c.queue
  FROM late l JOIN enrolments e USING (student_id) JOIN calls c ON c.contact_id = e.tax_id
  WHERE e.tax_id <> '00000000000' AND NOT regexp_full_match(e.tax_id, '[\s\p{{Z}}\x{{85}}]*')
    AND CAST(c.started_at AS DATE) > l.due_date AND c.started_at <= l.paid_at),
credited AS (
  SELECT instalment_id, count(DISTINCT call_id) AS call_count, max((started_at, call_id, queue)) AS last
  FROM found GROUP BY instalment_id)
SELECT instalment_id, student_id, amount, coalesce(call_count, 0) AS call_count, last[2] AS call_id, last[3] AS queue
FROM late LEFT JOIN credited USING (instalment_id)
"""

CALLER_ID_REPAIR_SQL = """
WITH enrolled AS (
  SELECT DISTINCT tax_id FROM enrolments
  WHERE regexp_full_match(tax_id, '[0-9]{11}') AND tax_id <> '00000000000'),
typed AS (
  SELECT contact_id, regexp_replace(contact_id, '[^0-9]', '', 'g') AS digits, count(DISTINCT call_id) AS call_count
  FROM calls WHERE regexp_matches(contact_id, '[0-9]') AND contact_id NOT IN (SELECT tax_id FROM enrolled)
  GROUP BY ALL HAVING digits <> '00000000000'),
fits AS (
  SELECT contact_id, tax_id, damerau_levenshtein(digits, tax_id) AS errors
  FROM typed JOIN enrolled ON damerau_levenshtein(digits, tax_id) <= 1),
best AS (
  SELECT contact_id, errors, count(*) AS candidate_count, min(tax_id) AS tax_id
  FROM fits GROUP BY contact_id, errors QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY errors) = 1)
SELECT contact_id, call_count, CAST(errors AS INTEGER) AS errors, coalesce(candidate_count, 0) AS candidate_count,
       CASE WHEN candidate_count = 1 THEN tax_id END AS tax_id
FROM typed LEFT JOIN best USING (contact_id)
"""
