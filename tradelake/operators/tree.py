"""Reachability over a parent-pointer tree by pointer jumping.

Each round halves the way that is left to the roots and is stored in the session's reliable checkpoint
folder, so lineage stays short and a lost executor costs one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.session import checkpoint_dir

OUTPUT_COLUMNS = ["node_id", "country", "parent_id", "sibling_index", "code", "depth", "root_id"]


def expand_tree(spark: SparkSession, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(reached, unreached)`` for a node table with one row per ``node_id``.

    Roots (NULL ``parent_id``) have depth 0. A node is reached when its parent is a
    reached node of the same country whose ``has_children`` is true.

    Every node first points at its parent; each round then points it at what that one points at, so
    the distance doubles and a tree of any depth takes as many rounds as its depth has binary
    digits. A round that brings no node to its root is the last: what is left hangs in a cycle.
    """
    checkpoint_dir(spark)
    base = nodes.select("node_id", "country", "parent_id", "sibling_index", "code", "has_children")
    parents = base.where("has_children").select(F.col("node_id").alias("up"), F.col("country").alias("__country"))
    links = base.join(parents, (base["parent_id"] == parents["up"]) & (base["country"] == parents["__country"]), "left")
    state = links.where("parent_id is null or up is not null").select(
        "node_id", "up", F.col("up").isNotNull().cast("int").alias("depth"), F.when(F.col("up").isNull(), F.col("node_id")).alias("root_id")
    ).checkpoint()
    known = state.where("up is null").count()
    while True:
        ahead = state.select(F.col("node_id").alias("up"), F.col("up").alias("__up"), F.col("depth").alias("__depth"), F.col("root_id").alias("__root"))
        moved = state.where("up is not null").drop("root_id").join(ahead, "up").select(
            "node_id", F.col("__up").alias("up"), (F.col("depth") + F.col("__depth")).alias("depth"), F.col("__root").alias("root_id")
        )
        state = state.where("up is null").unionByName(moved).checkpoint()
        now = state.where("up is null").count()
        if now == known:
            break
        known = now
    found = state.where("up is null").select("node_id", "depth", "root_id")
    reached = base.join(found, "node_id").select(*OUTPUT_COLUMNS)
    unreached = base.join(found, "node_id", "left_anti").select("node_id", "country", "parent_id", "sibling_index", "code")
    return reached, unreached
