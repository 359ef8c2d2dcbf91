"""National tariff code trees: repair, profiling, crawl bookkeeping and reachability.

``tariff_nodes`` holds one row per landed tree node; a node may land twice (copies),
so every job first reduces to one row per ``node_id`` with a map-side-combined
``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.codes import fix_code, heading_of, pad_request_key
from tradelake.functions.json_shapes import body_kind
from tradelake.operators.tree import expand_tree
from tradelake.plans.sqlparts import fixed_code
from tradelake.sources.tables import read_table


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.dropDuplicates(["node_id"])


def normalize_tariff_codes(nodes: DataFrame) -> DataFrame:
    """Codes that lost a leading zero get it back; the heading is formatted ``NN.NN``."""
    fixed = distinct_nodes(nodes.select("node_id", "code")).withColumn("fixed_code", fix_code("code"))
    return fixed.select("node_id", "code", "fixed_code", heading_of("fixed_code").alias("heading"))


def tariff_code_lengths(nodes: DataFrame) -> DataFrame:
    """Distinct code lengths per country with the number of nodes of each length."""
    d = distinct_nodes(nodes.select("node_id", "country", "code"))
    return d.groupBy("country", F.length("code").alias("code_length")).agg(
        F.count(F.lit(1)).alias("n_nodes")
    )


def tariff_code_range(nodes: DataFrame, lo: str = "8471", hi: str = "847330") -> DataFrame:
    """Lines from ``lo`` up to ``hi`` and its descendants, comparing repaired codes as text."""
    d = distinct_nodes(nodes.select("node_id", "country", "code")).withColumn("fixed_code", fix_code("code"))
    cond = (
        (F.col("fixed_code") != "")
        & (F.col("fixed_code") >= F.lit(lo))
        & (F.substring("fixed_code", 1, len(hi)) <= F.lit(hi))
    )
    return d.where(cond).select("node_id", "country", "fixed_code")


def tariff_progress(nodes: DataFrame) -> DataFrame:
    """Per country: total, done, failed, untouched and pending (expandable, not done) nodes."""
    d = distinct_nodes(nodes.select("node_id", "country", "crawled", "has_children"))
    crawled = F.col("crawled")
    return d.groupBy("country").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(crawled == "Done").alias("done"),
        F.count_if(crawled == "Error").alias("failed"),
        F.count_if(crawled.isNull() | (crawled == "")).alias("untouched"),
        F.count_if(F.col("has_children") & ~F.coalesce(crawled == "Done", F.lit(False))).alias("pending"),
    )


def pending_tree_nodes(nodes: DataFrame) -> DataFrame:
    """Expandable nodes whose children are still to fetch: crawled NULL, '' or 'Error'."""
    crawled = F.col("crawled")
    cond = F.col("has_children") & (crawled.isNull() | crawled.isin("", "Error"))
    return distinct_nodes(nodes.where(cond)).select("node_id", "country", "code", "crawled", "error_message")


def tariff_tree_paths(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Every node reachable from a chapter root, with its depth and root id."""
    reached, _ = expand_tree(spark, distinct_nodes(nodes))
    return reached


def tariff_tree_unreached(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Side output: nodes that no root reaches (parent never landed, unreached or cyclic)."""
    _, unreached = expand_tree(spark, distinct_nodes(nodes))
    return unreached


def tariff_crawl_status(nodes: DataFrame, payloads: DataFrame) -> DataFrame:
    """Selectable nodes with their measure status after applying stored measure responses.

    A node becomes 'Done' when a stored 'measures' response for its padded code and
    country decodes as a JSON array; otherwise it keeps its own value.
    """
    sel = distinct_nodes(nodes.where(F.col("selectable")))
    sel = sel.withColumn("fixed_code", fix_code("code")).withColumn("request_key", pad_request_key("fixed_code"))
    answered = (
        payloads.where((F.col("source") == "measures") & (body_kind("body") == "array"))
        .select(F.col("request_key").alias("rk"), F.col("country").alias("rc"))
        .distinct()
        .withColumn("answered", F.lit(True))
    )
    joined = sel.join(
        answered, (sel["request_key"] == answered["rk"]) & (sel["country"] == answered["rc"]), "left"
    )
    status = F.when(F.col("answered"), F.lit("Done")).otherwise(F.col("tariff_crawled"))
    return joined.select(
        "node_id", "country", "fixed_code", "request_key", status.alias("tariff_crawled"), "error_message"
    )


def normalize_tariff_codes_job(spark: SparkSession, base: str) -> DataFrame:
    return normalize_tariff_codes(read_table(spark, base, "tariff_nodes"))


def tariff_code_lengths_job(spark: SparkSession, base: str) -> DataFrame:
    return tariff_code_lengths(read_table(spark, base, "tariff_nodes"))


def tariff_code_range_job(spark: SparkSession, base: str) -> DataFrame:
    return tariff_code_range(read_table(spark, base, "tariff_nodes"))


def tariff_progress_job(spark: SparkSession, base: str) -> DataFrame:
    return tariff_progress(read_table(spark, base, "tariff_nodes"))


def pending_tree_nodes_job(spark: SparkSession, base: str) -> DataFrame:
    return pending_tree_nodes(read_table(spark, base, "tariff_nodes"))


def tariff_tree_paths_job(spark: SparkSession, base: str) -> DataFrame:
    return tariff_tree_paths(spark, read_table(spark, base, "tariff_nodes"))


def tariff_crawl_status_job(spark: SparkSession, base: str) -> DataFrame:
    return tariff_crawl_status(read_table(spark, base, "tariff_nodes"), read_table(spark, base, "api_payloads"))


# --- reference SQL (DuckDB over the landed tables) ------------------------------------------

_NODES = "(SELECT DISTINCT ON (node_id) * FROM tariff_nodes)"

NORMALIZE_TARIFF_CODES_SQL = f"""
SELECT node_id, code, fixed_code,
       CASE WHEN length(fixed_code) >= 4 THEN substr(fixed_code, 1, 2) || '.' || substr(fixed_code, 3, 2) END AS heading
FROM (SELECT node_id, code, {fixed_code('code')} AS fixed_code FROM {_NODES})
"""

TARIFF_CODE_LENGTHS_SQL = f"""
SELECT country, length(code)::INTEGER AS code_length, count(*)::BIGINT AS n_nodes FROM {_NODES} GROUP BY ALL
"""

TARIFF_CODE_RANGE_SQL = f"""
SELECT node_id, country, fixed_code FROM (SELECT node_id, country, {fixed_code('code')} AS fixed_code FROM {_NODES})
WHERE fixed_code <> '' AND fixed_code >= '8471' AND left(fixed_code, 6) <= '847330'
"""

TARIFF_PROGRESS_SQL = f"""
SELECT country, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE crawled = 'Done')::BIGINT AS done,
       count(*) FILTER (WHERE crawled = 'Error')::BIGINT AS failed,
       count(*) FILTER (WHERE crawled IS NULL OR crawled = '')::BIGINT AS untouched,
       count(*) FILTER (WHERE has_children AND crawled IS DISTINCT FROM 'Done')::BIGINT AS pending
FROM {_NODES} GROUP BY country
"""

PENDING_TREE_NODES_SQL = f"""
SELECT node_id, country, code, crawled, error_message FROM {_NODES}
WHERE has_children AND (crawled IS NULL OR crawled IN ('', 'Error'))
"""

TARIFF_TREE_PATHS_SQL = f"""
WITH RECURSIVE nodes AS {_NODES},
reached(node_id, country, parent_id, sibling_index, code, has_children, depth, root_id) AS (
  SELECT node_id, country, parent_id, sibling_index, code, has_children, 0, node_id FROM nodes WHERE parent_id IS NULL
  UNION ALL
  SELECT n.node_id, n.country, n.parent_id, n.sibling_index, n.code, n.has_children, r.depth + 1, r.root_id
  FROM nodes n JOIN reached r ON n.parent_id = r.node_id AND n.country = r.country AND r.has_children
)
SELECT node_id, country, parent_id, sibling_index, code, depth::INTEGER AS depth, root_id FROM reached
"""

TARIFF_CRAWL_STATUS_SQL = f"""
WITH sel AS (
  SELECT node_id, country, {fixed_code('code')} AS fixed_code, tariff_crawled, error_message
  FROM {_NODES} WHERE selectable
), keyed AS (
  SELECT *, CASE WHEN length(fixed_code) >= 10 THEN fixed_code ELSE rpad(fixed_code, 10, '0') END AS request_key
  FROM sel
)
SELECT node_id, country, fixed_code, request_key,
       CASE WHEN EXISTS (
         SELECT 1 FROM api_payloads p
         WHERE p.source = 'measures' AND p.request_key = k.request_key AND p.country = k.country
           AND json_valid(p.body) AND json_type(p.body) = 'ARRAY'
       ) THEN 'Done' ELSE tariff_crawled END AS tariff_crawled,
       error_message
FROM keyed k
"""
