"""Crawl bookkeeping over the fetch-attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators.attempts import resolve_attempts
from tradelake.sources.tables import read_table


def attempt_status(log: DataFrame, limit: int = 5) -> DataFrame:
    """Outcome of each fetch key under a retry limit: 'Done', 'Error' or 'Pending'."""
    return resolve_attempts(log, limit)


def attempt_status_job(spark: SparkSession, base: str) -> DataFrame:
    return attempt_status(read_table(spark, base, "attempt_log"))


# --- reference SQL (DuckDB over the landed tables) ------------------------------------------

ATTEMPT_STATUS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM attempt_log),
keys AS (SELECT DISTINCT key FROM lines),
task AS (SELECT key, task FROM (
  SELECT key, task, row_number() OVER (PARTITION BY key ORDER BY ts DESC, attempt DESC) AS rn FROM lines) WHERE rn = 1),
ok AS (SELECT key, min(attempt) AS first_ok FROM lines WHERE attempt <= 5 AND ok GROUP BY key),
fail AS (SELECT key, error FROM (
  SELECT key, error, row_number() OVER (PARTITION BY key ORDER BY attempt DESC, ts DESC) AS rn
  FROM lines WHERE attempt <= 5 AND ok IS NOT TRUE) WHERE rn = 1),
mx AS (SELECT key, max(attempt) FILTER (WHERE attempt <= 5) AS max_attempt, bool_or(attempt >= 5) AS exhausted
       FROM lines GROUP BY key)
SELECT k.key, t.task,
       CASE WHEN o.first_ok IS NOT NULL THEN 'Done' WHEN m.exhausted THEN 'Error' ELSE 'Pending' END AS status,
       (CASE WHEN o.first_ok IS NOT NULL THEN o.first_ok WHEN m.exhausted THEN 5
             ELSE coalesce(m.max_attempt, 0) END)::INTEGER AS attempts,
       CASE WHEN o.first_ok IS NULL AND m.exhausted THEN f.error END AS error
FROM keys k JOIN task t USING (key) JOIN mx m USING (key) LEFT JOIN ok o USING (key) LEFT JOIN fail f USING (key)
"""
