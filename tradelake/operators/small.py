"""Size-checked broadcast: broadcast a lookup side only when it is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows, else leave the choice to AQE.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however large the
    table turns out to be; beyond the bound the join falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
