"""What the call streams and incremental merges end with, as standalone
DuckDB SQL over the whole tables (registered as views under their names).

A stream or a series of merges must end exactly where one batch query over
all rows ends, whatever the batch sizes, order or restarts; the tests
compare both.
"""

from campusflow.plans import analytics_sql, reconciliation_sql

CALLS_PER_CONTACT_STREAM_SQL = analytics_sql.CALLS_PER_CONTACT_SQL

CALLS_DAILY_STREAM_SQL = """
WITH c AS (
  SELECT call_id, min(started_at) AS started_at, min(ingested_at) AS ingested_at,
         min(queue) AS queue
  FROM calls GROUP BY call_id)
SELECT CAST(started_at AS DATE) AS day, queue,
       CAST(count(*) FILTER (WHERE ingested_at <= started_at + INTERVAL 48 HOUR) AS BIGINT)
         AS call_count,
       CAST(count(*) FILTER (WHERE ingested_at > started_at + INTERVAL 48 HOUR) AS BIGINT)
         AS late_count
FROM c GROUP BY 1, 2
"""

BILLING_SUMMARY_UPSERT_SQL = analytics_sql.BILLING_SUMMARY_SQL

REMOTE_SNAPSHOT_INCREMENTAL_SQL = reconciliation_sql.REMOTE_SNAPSHOT_SQL
