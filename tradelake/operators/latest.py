"""Keyed "latest reading wins" merges: the Spark form of row-by-row MERGE statements.

All merges here are hash aggregations with ``max_by`` over an ordering struct. Unlike a
``row_number`` window they combine map-side, so a key that holds a large share of the
rows is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What decides which rows of a key stay: called like ``latest_by_key``.
Merge = Callable[[DataFrame, Sequence[str], Sequence[str], Sequence[str]], DataFrame]


def _order_struct(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*cols)


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` supplies every column.

    Rows tied on ``order`` must be equal (copies), so the result does not depend on
    partitioning. ``columns`` defaults to every non-key column.
    """
    keys = list(keys)
    cols = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols]).alias("__row")
    ordered = df.select(*keys, packed, _order_struct(order).alias("__ord"))
    merged = ordered.groupBy(*keys).agg(F.max_by("__row", "__ord").alias("__row"))
    return merged.select(*keys, *[F.col("__row")[c].alias(c) for c in cols])


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Merge ``batch`` into ``target``: a key present in both keeps the row with the greater order.

    New keys are inserted and target keys absent from the batch are kept. Merging the
    same batch twice gives the same table, because equal orders carry equal rows.
    """
    return latest_by_key(target.unionByName(batch), keys, order, columns=target.columns)


def merge_child_items(
    parents: DataFrame,
    parent_key: str,
    array_col: str,
    child_key: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    item_filter: Column | None = None,
    merge: Merge | None = None,
) -> DataFrame:
    """Apply every parent reading's child array as keyed upserts, in reading order.

    Items are keyed by ``(parent_key, *child_key)``; within one array later items win,
    across readings the greater ``order`` wins, and keys absent from later readings
    stay. Null arrays and items failing ``item_filter`` add nothing. ``merge`` can take the
    place of ``latest_by_key``.
    """
    exploded = parents.select(
        parent_key, *order, F.posexplode(array_col).alias("__pos", "__item")
    ).where(F.col("__item").isNotNull())
    flat = exploded.select(
        parent_key, *order, "__pos", *[F.col("__item")[c].alias(c) for c in _item_fields(exploded)]
    )
    if item_filter is not None:
        flat = flat.where(item_filter)
    for k in child_key:
        flat = flat.where(F.col(k).isNotNull())
    return (merge or latest_by_key)(flat, [parent_key, *child_key], [*order, "__pos"], list(value_cols))


def _item_fields(exploded: DataFrame) -> list[str]:
    item_type = exploded.schema["__item"].dataType
    return [f.name for f in item_type.fields]
