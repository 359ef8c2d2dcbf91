"""Fetch outcomes from an attempt log under a retry limit.

The outcome of a key is a fold of mergeable aggregates (first success, last failure,
highest attempt, latest task), so the batch job is one map-side-combined hash
aggregation and the streaming job keeps exactly these aggregates as its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attempt_aggregates(limit: int):
    """Aggregate expressions over attempt lines whose merge gives the key's outcome."""
    considered = F.col("attempt") <= limit
    success = considered & F.coalesce(F.col("ok"), F.lit(False))
    failed = considered & ~F.coalesce(F.col("ok"), F.lit(False))
    return [
        F.min(F.when(success, F.col("attempt"))).alias("first_ok"),
        F.max_by(F.struct("error"), F.when(failed, F.struct("attempt", "ts"))).alias("last_failure"),
        F.max(F.when(considered, F.col("attempt"))).alias("max_attempt"),
        F.max(F.col("attempt") >= limit).alias("exhausted"),
        F.max_by(F.col("task"), F.struct("ts", "attempt")).alias("task"),
    ]


def outcome_from_aggregates(agg: DataFrame, limit: int) -> DataFrame:
    """Turn per-key aggregates into ``(key, task, status, attempts, error)``."""
    done = F.col("first_ok").isNotNull()
    exhausted = F.coalesce(F.col("exhausted"), F.lit(False))
    status = F.when(done, F.lit("Done")).when(exhausted, F.lit("Error")).otherwise(F.lit("Pending"))
    attempts = (
        F.when(done, F.col("first_ok"))
        .when(exhausted, F.lit(limit))
        .otherwise(F.coalesce(F.col("max_attempt"), F.lit(0)))
    )
    error = F.when(~done & exhausted, F.col("last_failure.error"))
    return agg.select(
        "key", "task", status.alias("status"), attempts.cast("int").alias("attempts"), error.alias("error")
    )


def resolve_attempts(log: DataFrame, limit: int = 5) -> DataFrame:
    """Done (first success within the limit), Error (limit reached, last message) or Pending per key.

    Exact repeats of a line cannot change any of the aggregates, so no de-duplication
    shuffle is needed before the one grouped aggregation.
    """
    agg = log.groupBy("key").agg(*attempt_aggregates(limit))
    return outcome_from_aggregates(agg, limit)
