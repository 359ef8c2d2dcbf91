"""Row-set helpers: flagged subsets, batch unions and applying results onto a work table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_flagged(df: DataFrame, flag: str, columns: Sequence[str] | None = None,
                   renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rows whose ``flag`` is true, with the chosen columns, renamed."""
    kept = df.where(F.coalesce(F.col(flag), F.lit(False)))
    cols = list(columns or kept.columns)
    renames = dict(renames or {})
    return kept.select(*[F.col(c).alias(renames.get(c, c)) for c in cols])


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name, tagged with ``batch_no`` (the batch's place in the list).

    Columns a batch lacks are NULL.
    """
    tagged = [b.withColumn("batch_no", F.lit(i).cast("int")) for i, b in enumerate(batches)]
    out = tagged[0]
    for b in tagged[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def apply_results(work: DataFrame, results: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Write result columns onto matching work rows; other rows and columns stay as they were.

    A result that is NULL leaves the old value (so a success that carries no message
    does not clear an earlier error message). ``results`` must hold one row per key.
    """
    res = results.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in columns])
    joined = work.join(res, list(keys), "left")
    return joined.select(*[F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c) if c in columns else F.col(c)
                           for c in work.columns])
