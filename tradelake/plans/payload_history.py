"""What changed between stored API responses, and which pages of an open-ended listing are real."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.json_shapes import RULING_IDS_SCHEMA, parse_body
from tradelake.operators.latest import latest_by_key
from tradelake.plans.payloads import good_payloads
from tradelake.plans.sqlparts import latest as sql_latest
from tradelake.sources.tables import read_table

# The fields of a measure whose change is reported.
COMPARED = ["measureType", "dutyExpression", "geographicalArea", "validityStart", "legalBase"]

_MEASURES = f"array<struct<measures: array<struct<id: string, {', '.join(f'{name}: string' for name in COMPARED)}>>>>"


def tariff_measure_changes(payloads: DataFrame) -> DataFrame:
    """Measures added, removed or changed from one stored response to the next for a tariff code and country.

    Only ids and times are put in order per code, so a code that is requested very often costs one task little. Each
    response's measures then meet those of the response before it under the later one's id.
    """
    good = good_payloads(payloads, "measures")
    in_order = Window.partitionBy("request_key", "country").orderBy("fetched_at", "payload_id")
    order = good.select(
        "payload_id",
        F.lag("payload_id").over(in_order).alias("before"),
        F.lead("payload_id").over(in_order).alias("after"),
    )
    measures = F.get(parse_body("body", _MEASURES), 0)["measures"]
    items = good.join(order, "payload_id").select(
        F.col("request_key").alias("code"), "country", "payload_id", "before", "after", F.posexplode(measures).alias("pos", "m")
    )
    compared = F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("payload_id")).alias("payload_id"), F.lit(True).alias("is_new")),
        F.struct(F.col("after").alias("payload_id"), F.lit(False).alias("is_new")),
    )
    sides = items.where("m.id is not null").select(
        "code", "country", F.col("m.id").alias("measure_ref"), "pos", F.struct(*[F.col(f"m.{c}") for c in COMPARED]).alias("m"), F.inline(compared)
    )
    pairs = sides.where("payload_id is not null").groupBy("code", "country", "payload_id", "measure_ref").agg(
        F.max_by("m", F.when(~F.col("is_new"), F.col("pos"))).alias("old"),
        F.max_by("m", F.when(F.col("is_new"), F.col("pos"))).alias("new"),
    )
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    return pairs.select(
        "code", "country", "payload_id", "measure_ref", change.alias("change"),
        F.col("old.dutyExpression").alias("old_duty"), F.col("new.dutyExpression").alias("new_duty"),
    ).where("change is not null")


def listing_pages_before_empty(payloads: DataFrame) -> DataFrame:
    """Stored pages of each ruling listing that come before its first empty page, with their number of items.

    For listings that state no total. The latest response for a page counts. A page without a usable response
    neither appears nor ends the listing.
    """
    good = good_payloads(payloads, "ruling_ids").where(F.col("request_key").rlike(r"\A[^|]*\|[^|]*\|[0-9]+\z"))
    items = parse_body("body", RULING_IDS_SCHEMA)["uls_dmst"]["itemList"]
    counted = good.select("request_key", "fetched_at", "payload_id", F.coalesce(F.size(items), F.lit(0)).alias("items"))
    latest = latest_by_key(counted, ["request_key"], ["fetched_at", "payload_id"], columns=["items"])
    parts = F.split("request_key", r"\|")
    pages = latest.select(
        parts[0].alias("prefix"), parts[1].alias("kind"), parts[2].try_cast("int").alias("page"),
        F.greatest("items", F.lit(0)).cast("bigint").alias("items"),
    )
    first_empty = F.min(F.when(F.col("items") == 0, F.col("page"))).over(Window.partitionBy("prefix", "kind"))
    return pages.withColumn("end", first_empty).where("end is null or page < end").drop("end")


def tariff_measure_changes_job(spark: SparkSession, base: str) -> DataFrame:
    return tariff_measure_changes(read_table(spark, base, "api_payloads"))


def listing_pages_before_empty_job(spark: SparkSession, base: str) -> DataFrame:
    return listing_pages_before_empty(read_table(spark, base, "api_payloads"))


# --- reference SQL (DuckDB over the landed tables) ------------------------------------------

_FIELDS = ", ".join(f"json_extract_string(m, '$.{name}')" for name in COMPARED)

TARIFF_MEASURE_CHANGES_SQL = f"""
WITH good AS (
  SELECT request_key, country, payload_id, body,
         lag(payload_id) OVER (PARTITION BY request_key, country ORDER BY fetched_at, payload_id) AS before
  FROM api_payloads WHERE source = 'measures' AND json_valid(body) AND json_type(body) = 'ARRAY'
), lists AS (SELECT payload_id, json_extract(body, '$[0].measures[*]') AS ms FROM good),
items AS (SELECT payload_id, generate_subscripts(ms, 1) AS pos, unnest(ms) AS m FROM lists),
measures AS (
  SELECT payload_id, json_extract_string(m, '$.id') AS ref, arg_max(row({_FIELDS}), pos) AS fields,
         arg_max(struct_pack(duty := json_extract_string(m, '$.dutyExpression')), pos) AS duty
  FROM items WHERE json_extract_string(m, '$.id') IS NOT NULL GROUP BY ALL
), later AS (
  SELECT g.payload_id, ref, fields, duty FROM good g JOIN measures m ON m.payload_id = g.payload_id WHERE before IS NOT NULL
), earlier AS (
  SELECT g.payload_id, ref, fields, duty FROM good g JOIN measures m ON m.payload_id = g.before
), pairs AS (
  SELECT coalesce(l.payload_id, e.payload_id) AS payload_id, coalesce(l.ref, e.ref) AS measure_ref,
         CASE WHEN e.ref IS NULL THEN 'added' WHEN l.ref IS NULL THEN 'removed'
              WHEN l.fields IS DISTINCT FROM e.fields THEN 'changed' END AS change,
         e.duty.duty AS old_duty, l.duty.duty AS new_duty
  FROM later l FULL JOIN earlier e ON l.payload_id = e.payload_id AND l.ref = e.ref
)
SELECT request_key AS code, country, p.* FROM pairs p JOIN good USING (payload_id) WHERE change IS NOT NULL
"""

_LISTED = """(
  SELECT * FROM api_payloads WHERE source = 'ruling_ids' AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND regexp_full_match(request_key, '[^|]*\\|[^|]*\\|[0-9]+'))"""

LISTING_PAGES_BEFORE_EMPTY_SQL = f"""
WITH pages AS (
  SELECT split_part(request_key, '|', 1) AS prefix, split_part(request_key, '|', 2) AS kind,
         split_part(request_key, '|', 3)::INTEGER AS page,
         coalesce(json_array_length(body, '$.uls_dmst.itemList'), 0)::BIGINT AS items
  FROM {sql_latest(_LISTED, 'request_key', 'fetched_at DESC, payload_id DESC')}
)
SELECT prefix, kind, page, items FROM pages p
WHERE NOT EXISTS (SELECT 1 FROM pages e WHERE e.prefix = p.prefix AND e.kind = p.kind AND e.items = 0 AND e.page <= p.page)
"""
