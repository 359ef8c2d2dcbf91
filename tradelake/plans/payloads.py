"""Jobs over stored API responses: rejects, measure tables, case reports, listings and ruling ids.

Bodies are JSON text. Each job first classifies the body (not JSON, JSON null, or
its top-level kind) so that truncated bodies and HTML error pages go to a reject
table instead of silently becoming NULL rows, then decodes only the good bodies
with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.json_shapes import (
    DEFENCE_CASE_SCHEMA,
    DRIVE_LISTING_SCHEMA,
    EXPECTED_KIND,
    MEASURES_SCHEMA,
    RULING_IDS_SCHEMA,
    body_kind,
    parse_body,
)
from tradelake.functions.text import extension
from tradelake.operators.dense_ids import assign_dense_ids
from tradelake.operators.latest import latest_by_key
from tradelake.plans.sqlparts import latest as sql_latest
from tradelake.session import scratch_dir
from tradelake.sources.tables import read_table


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Responses that cannot be decoded into their source's shape, with the reason."""
    kind = body_kind("body")
    expected = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in EXPECTED_KIND.items() for x in kv]), F.col("source")),
        F.lit("object"),
    )
    error = (
        F.when(kind == "not_json", F.lit("not_json"))
        .when(kind == "null", F.lit("null_body"))
        .when(kind != expected, F.lit("wrong_shape"))
    )
    out = payloads.select("payload_id", "source", "request_key", error.alias("error"))
    return out.where(F.col("error").isNotNull())


def good_payloads(payloads: DataFrame, source: str) -> DataFrame:
    """Rows of one source whose body decodes with the expected top-level kind."""
    return payloads.where(
        (F.col("source") == source) & (body_kind("body") == EXPECTED_KIND[source])
    )


# --- measures ---------------------------------------------------------------------------

def current_responses(payloads: DataFrame) -> DataFrame:
    """The latest good measure response per (request_key, country)."""
    good = good_payloads(payloads.select("payload_id", "source", "request_key", "country", "fetched_at", "body"),
                         "measures")
    return latest_by_key(good, ["request_key", "country"], ["fetched_at", "payload_id"], columns=["fetched_at", "payload_id", "body"])


def current_measures(payloads: DataFrame, *kept: str) -> DataFrame:
    """One row per measure (``m``, at ``pos``) of each current response, with columns of the response to be ``kept``."""
    items = current_responses(payloads).select(
        "request_key", "country", *kept,
        F.posexplode(F.get(parse_body("body", MEASURES_SCHEMA), 0)["measures"]).alias("pos", "m"),
    )
    return items.withColumn("pos", F.col("pos").cast("int"))


def _measures_with_ids(payloads: DataFrame) -> DataFrame:
    return assign_dense_ids(current_measures(payloads), ["request_key", "country", "pos"], id_col="measure_id")


def tariff_measures(payloads: DataFrame) -> DataFrame:
    """Flat measures per tariff code and country with gap-free ids."""
    m = _measures_with_ids(payloads)
    return m.select(
        "measure_id", F.col("request_key").alias("code"), "country", "pos",
        F.col("m.id").alias("measure_ref"), F.col("m.measureType").alias("measure_type"),
        F.col("m.dutyExpression").alias("duty_expression"),
        F.col("m.geographicalArea").alias("geographical_area"),
        F.col("m.validityStart").alias("validity_start"), F.col("m.legalBase").alias("legal_base"),
    )


def tariff_measure_footnotes(payloads: DataFrame) -> DataFrame:
    """Footnotes of each measure, keyed by the measure's dense id and the footnote position."""
    m = _measures_with_ids(payloads)
    f = m.select("measure_id", F.posexplode("m.footnotes").alias("pos", "f"))
    return f.select("measure_id", F.col("pos").cast("int").alias("pos"),
                    F.col("f.code").alias("code"), F.col("f.description").alias("description"))


CONDITION_TEXT = ["type", "description", "actionDescription", "certificateType", "certificateNumber",
                  "certificateDescription", "conditionExpression", "tariffFormula"]


def tariff_measure_conditions(payloads: DataFrame) -> DataFrame:
    """Conditions of each measure; the source's own measure reference is replaced by the dense id."""
    m = _measures_with_ids(payloads)
    c = m.select("measure_id", F.posexplode("m.conditions").alias("pos", "c"))
    return c.select(
        "measure_id", F.col("pos").cast("int").alias("pos"), F.col("c.type").alias("type"),
        F.col("c.sequenceNumber").try_cast("int").alias("sequenceNumber"),
        *[F.col(f"c.{name}").alias(name) for name in CONDITION_TEXT[1:]],
    )


NULL_MARK = "\\N"
EMPTY_FOLDER = "\\E"

# Fields keep their spaces and line breaks.
_WHOLE_FIELDS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_flat_export(df: DataFrame, path: str, by: str | None = None, fmt: str = "csv") -> None:
    """Write rows as flat text files, one folder per ``by`` value: CSV with a header (``csv``), JSON
    lines (``json``) or a key list with one value per line (``text``, for a single value column)."""
    if fmt == "text":
        values = [c for c in df.columns if c != by]
        if len(values) != 1:
            raise ValueError(f"a key-list export takes one value column, got {values}")
        df = df.select(F.col(values[0]).cast("string"), *([by] if by else []))
    if by and fmt == "csv":  # folder names can't be empty
        df = df.withColumn(by, F.when(F.col(by) == "", EMPTY_FOLDER).otherwise(F.col(by)))
    writer = df.write.mode("errorifexists")
    if by:
        writer = writer.partitionBy(by)
    if fmt == "csv":
        # NULL is written as \N and '' as a quoted empty field, so both survive a round trip.
        writer.option("header", True).option("escape", '"').option("nullValue", NULL_MARK).option(
            "emptyValue", '""'
        ).options(quoteAll=True, **_WHOLE_FIELDS).csv(path)
    elif fmt == "text":
        writer.text(path)
    else:
        writer.option("ignoreNullFields", False).json(path)


def read_flat_export(spark: SparkSession, path: str, schema: str, by: str | None = None) -> DataFrame:
    """Read a flat CSV export back with every column as text, so codes keep their leading zeros."""
    back = (
        spark.read.schema(schema).option("header", True).option("escape", '"')
        .option("nullValue", NULL_MARK).option("emptyValue", "").options(multiLine=True, **_WHOLE_FIELDS).csv(path)
    )
    return back.withColumn(by, F.when(F.col(by) == EMPTY_FOLDER, "").otherwise(F.col(by))) if by else back


FLAT_EXPORT_SCHEMA = "code string, measure_type string, duty_expression string, country string"


def flat_tariff_export(spark: SparkSession, payloads: DataFrame, path: str) -> DataFrame:
    """Write measure rows as CSV per country under ``path`` and return them as read back."""
    rows = tariff_measures(payloads).select("code", "country", "measure_type", "duty_expression")
    write_flat_export(rows, path, by="country")
    back = read_flat_export(spark, path, FLAT_EXPORT_SCHEMA, by="country")
    return back.select("code", "country", "measure_type", "duty_expression")


# --- trade defence, drive listings ----------------------------------------------------------

def trade_defence_report(payloads: DataFrame) -> DataFrame:
    """One report row per case: product, countries, proceeding, measure, status and related cases."""
    good = good_payloads(payloads, "defence_cases")
    latest = latest_by_key(good, ["request_key"], ["fetched_at", "payload_id"], columns=["body"])
    c = latest.select(F.col("request_key").alias("case_key"), parse_body("body", DEFENCE_CASE_SCHEMA).alias("c"))
    countries = F.transform("c.caseCountries", lambda x: x["countryName"])
    related = F.transform(
        "c.relatedCases",
        lambda x: F.concat(F.when(x["ongoing"], F.lit("Ongoing: ")).otherwise(F.lit("")), x["caseNumber"]),
    )

    def joined(arr):
        return F.when(F.size(arr) > 0, F.array_join(arr, "\n"))

    return c.select(
        "case_key", F.col("c.shortName").alias("product"), joined(countries).alias("countries"),
        F.col("c.caseCategory").alias("proceeding"), F.col("c.measureStatus").alias("measure"),
        F.col("c.ongoingInvestigation").alias("status"), joined(related).alias("related_cases"),
    )


def drive_listing_items(payloads: DataFrame) -> DataFrame:
    """Items of stored drive folder listings: id, name, kind (MIME type or 'Folder') and download URL."""
    good = good_payloads(payloads, "drive_listing")
    items = good.select("payload_id", F.posexplode(parse_body("body", DRIVE_LISTING_SCHEMA)["value"]).alias("pos", "it"))
    return items.select(
        "payload_id", F.col("pos").cast("int").alias("pos"), F.col("it.id").alias("id"),
        F.col("it.name").alias("name"),
        F.when(F.col("it.file").isNull(), F.lit("Folder")).otherwise(F.col("it.file.mimeType")).alias("kind"),
        F.col("it").getField("@microsoft.graph.downloadUrl").alias("url"),
    )


# Content type stored with an uploaded file, by lower-cased extension.
CONTENT_TYPES = {
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "png": "image/png",
    "gif": "image/gif",
    "bmp": "image/bmp",
    "pdf": "application/pdf",
}


def content_type_of(path_col) -> F.Column:
    ext = F.lower(extension(path_col))
    mapping = F.create_map(*[F.lit(x) for kv in CONTENT_TYPES.items() for x in kv])
    return F.coalesce(F.element_at(mapping, ext), F.lit("application/octet-stream"))


def asset_upload_plan(assets: DataFrame, payloads: DataFrame, prefix: str = "assets/") -> DataFrame:
    """Stored files whose ``prefix + path`` is not yet a remote key; names compare, content does not."""
    remote = drive_listing_items(payloads).select(F.col("name").alias("remote_key")).where(
        F.col("remote_key").isNotNull()
    ).distinct()
    local = assets.select("path", F.concat(F.lit(prefix), F.col("path")).alias("key"))
    missing = local.join(remote, local["key"] == remote["remote_key"], "left_anti")
    return missing.select("path", "key", content_type_of(F.col("path")).alias("content_type"))


# --- ruling id listings -----------------------------------------------------------------------

def _ruling_listing(payloads: DataFrame) -> DataFrame:
    rows = payloads.where(F.col("source") == "ruling_ids").select(
        "payload_id", "request_key", "fetched_at", "body", body_kind("body").alias("kind")
    )
    parts = F.split("request_key", r"\|")
    return rows.select(
        "payload_id", "fetched_at", "body", "kind",
        F.get(parts, 0).alias("prefix"), F.get(parts, 1).alias("kind_code"),
        F.get(parts, 2).try_cast("int").alias("page"),
    )


def ruling_id_items(payloads: DataFrame, with_time: bool = False) -> DataFrame:
    """Ruling ids listed in stored ruling-list responses, tagged with prefix, kind and page."""
    listing = _ruling_listing(payloads).where(F.col("kind") == "object")
    items = listing.select(
        "payload_id", "prefix", F.col("kind_code").alias("kind"), "page", "fetched_at",
        F.posexplode(parse_body("body", RULING_IDS_SCHEMA)["uls_dmst"]["itemList"]).alias("pos", "it"),
    )
    cols = ["payload_id", "prefix", "kind", "page", F.col("pos").cast("int").alias("pos"),
            F.col("it.RRDC_NO").alias("ruling_id")]
    if with_time:
        cols.append("fetched_at")
    return items.select(*cols)


def ruling_id_rejects(payloads: DataFrame) -> DataFrame:
    """Ruling-list responses whose body is not a JSON object."""
    listing = _ruling_listing(payloads).where(F.col("kind") != "object")
    return listing.select("payload_id", F.col("kind").alias("error"))


def new_ruling_ids(payloads: DataFrame, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Distinct ids listed at or after ``cutoff`` that no listing before it carried."""
    items = ruling_id_items(payloads, with_time=True).where(F.col("ruling_id").isNotNull())
    t = F.to_timestamp_ntz(F.lit(cutoff))
    current = items.where(F.col("fetched_at") >= t).select("ruling_id").distinct()
    previous = items.where(F.col("fetched_at") < t).select("ruling_id").distinct()
    return current.join(previous, "ruling_id", "left_anti")


def ruling_listing_pages(payloads: DataFrame, page_size: int = 50) -> DataFrame:
    """Pages 0 .. ceil(total / page_size) - 1 per (prefix, kind), from the latest reported total."""
    listing = _ruling_listing(payloads).where(F.col("kind") == "object").select(
        "prefix", F.col("kind_code").alias("kind"), "fetched_at", "payload_id",
        parse_body("body", RULING_IDS_SCHEMA)["paginationInfo"]["totalRecordCount"].alias("total"),
    )
    latest = latest_by_key(listing, ["prefix", "kind"], ["fetched_at", "payload_id"], columns=["total"])
    n_pages = F.ceil(F.col("total") / F.lit(page_size)).cast("int")
    pages = latest.where(F.col("total") > 0).select(
        "prefix", "kind", F.explode(F.sequence(F.lit(0), n_pages - 1)).alias("page")
    )
    return pages.select("prefix", "kind", F.col("page").cast("int").alias("page"))


# Ruling kinds requested for every code prefix.
RULING_KINDS = ["01", "03", "04"]


def ruling_request_grid(spark: SparkSession, first: int = 100, last: int = 999) -> DataFrame:
    """Every three-digit code prefix with every ruling kind, generated without a join."""
    return spark.range(first, last + 1).select(
        F.lpad(F.col("id").cast("string"), 3, "0").alias("prefix"),
        F.explode(F.array(*[F.lit(k) for k in RULING_KINDS])).alias("kind"),
    )


def missing_ruling_requests(spark: SparkSession, payloads: DataFrame) -> DataFrame:
    """Planned (prefix, kind) requests with no stored response that decodes as a JSON object."""
    answered = (
        _ruling_listing(payloads).where(F.col("kind") == "object")
        .select("prefix", F.col("kind_code").alias("kind")).distinct()
    )
    return ruling_request_grid(spark).join(answered, ["prefix", "kind"], "left_anti")


# --- jobs -------------------------------------------------------------------------------------

def _payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_payloads")


def payload_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return payload_rejects(_payloads(spark, base))


def tariff_measures_job(spark: SparkSession, base: str) -> DataFrame:
    return tariff_measures(_payloads(spark, base))


def tariff_measure_footnotes_job(spark: SparkSession, base: str) -> DataFrame:
    return tariff_measure_footnotes(_payloads(spark, base))


def tariff_measure_conditions_job(spark: SparkSession, base: str) -> DataFrame:
    return tariff_measure_conditions(_payloads(spark, base))


def flat_tariff_export_job(spark: SparkSession, base: str) -> DataFrame:
    return flat_tariff_export(spark, _payloads(spark, base), scratch_dir(spark, "flat-tariff-export") + "/out")


def trade_defence_report_job(spark: SparkSession, base: str) -> DataFrame:
    return trade_defence_report(_payloads(spark, base))


def drive_listing_items_job(spark: SparkSession, base: str) -> DataFrame:
    return drive_listing_items(_payloads(spark, base))


def asset_upload_plan_job(spark: SparkSession, base: str) -> DataFrame:
    return asset_upload_plan(read_table(spark, base, "asset_files").select("path"), _payloads(spark, base))


def ruling_id_items_job(spark: SparkSession, base: str) -> DataFrame:
    return ruling_id_items(_payloads(spark, base))


def new_ruling_ids_job(spark: SparkSession, base: str) -> DataFrame:
    return new_ruling_ids(_payloads(spark, base))


def ruling_listing_pages_job(spark: SparkSession, base: str) -> DataFrame:
    return ruling_listing_pages(_payloads(spark, base))


def missing_ruling_requests_job(spark: SparkSession, base: str) -> DataFrame:
    return missing_ruling_requests(spark, _payloads(spark, base))


# --- reference SQL (DuckDB over the landed tables) ------------------------------------------

PAYLOAD_REJECTS_SQL = """
SELECT payload_id, source, request_key, error FROM (
  SELECT payload_id, source, request_key,
         CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body) = 'NULL' THEN 'null_body'
              WHEN json_type(body) <> (CASE WHEN source = 'measures' THEN 'ARRAY' ELSE 'OBJECT' END)
                THEN 'wrong_shape' END AS error
  FROM api_payloads
) WHERE error IS NOT NULL
"""


def _good(source: str, kind: str) -> str:
    return (f"(SELECT * FROM api_payloads WHERE source = '{source}' AND body IS NOT NULL AND json_valid(body) "
            f"AND json_type(body) = '{kind}')")


_MEASURE_ITEMS = f"""
WITH latest AS {sql_latest(_good('measures', 'ARRAY'), 'request_key, country', 'fetched_at DESC, payload_id DESC')},
lists AS (SELECT request_key, country, json_extract(body, '$[0].measures[*]') AS ms FROM latest),
items AS (
  SELECT request_key, country, (generate_subscripts(ms, 1) - 1)::INTEGER AS pos, unnest(ms) AS m FROM lists
),
measures AS (
  SELECT row_number() OVER (ORDER BY request_key, country NULLS FIRST, pos)::BIGINT AS measure_id, * FROM items
)
"""

TARIFF_MEASURES_SQL = _MEASURE_ITEMS + """
SELECT measure_id, request_key AS code, country, pos,
       json_extract_string(m, '$.id') AS measure_ref, json_extract_string(m, '$.measureType') AS measure_type,
       json_extract_string(m, '$.dutyExpression') AS duty_expression,
       json_extract_string(m, '$.geographicalArea') AS geographical_area,
       json_extract_string(m, '$.validityStart') AS validity_start, json_extract_string(m, '$.legalBase') AS legal_base
FROM measures
"""

TARIFF_MEASURE_FOOTNOTES_SQL = _MEASURE_ITEMS + """
, f AS (SELECT measure_id, json_extract(m, '$.footnotes[*]') AS fs FROM measures)
SELECT measure_id, pos, json_extract_string(fn, '$.code') AS code, json_extract_string(fn, '$.description') AS description
FROM (SELECT measure_id, (generate_subscripts(fs, 1) - 1)::INTEGER AS pos, unnest(fs) AS fn FROM f)
"""

TARIFF_MEASURE_CONDITIONS_SQL = _MEASURE_ITEMS + """
, c AS (SELECT measure_id, json_extract(m, '$.conditions[*]') AS cs FROM measures)
SELECT measure_id, pos, json_extract_string(x, '$.type') AS type,
       TRY_CAST(json_extract_string(x, '$.sequenceNumber') AS INTEGER) AS sequenceNumber,
       json_extract_string(x, '$.description') AS description,
       json_extract_string(x, '$.actionDescription') AS actionDescription,
       json_extract_string(x, '$.certificateType') AS certificateType,
       json_extract_string(x, '$.certificateNumber') AS certificateNumber,
       json_extract_string(x, '$.certificateDescription') AS certificateDescription,
       json_extract_string(x, '$.conditionExpression') AS conditionExpression,
       json_extract_string(x, '$.tariffFormula') AS tariffFormula
FROM (SELECT measure_id, (generate_subscripts(cs, 1) - 1)::INTEGER AS pos, unnest(cs) AS x FROM c)
"""

FLAT_TARIFF_EXPORT_SQL = f"SELECT code, country, measure_type, duty_expression FROM ({TARIFF_MEASURES_SQL})"

TRADE_DEFENCE_REPORT_SQL = f"""
WITH latest AS {sql_latest(_good('defence_cases', 'OBJECT'), 'request_key', 'fetched_at DESC, payload_id DESC')},
parts AS (
  SELECT request_key AS case_key, body,
         list_transform(json_extract(body, '$.caseCountries[*]'),
                        lambda x: json_extract_string(x, '$.countryName')) AS countries,
         list_transform(json_extract(body, '$.relatedCases[*]'),
                        lambda x: CASE WHEN TRY_CAST(json_extract_string(x, '$.ongoing') AS BOOLEAN)
                                       THEN 'Ongoing: ' ELSE '' END || json_extract_string(x, '$.caseNumber')) AS related
  FROM latest
)
SELECT case_key, json_extract_string(body, '$.shortName') AS product,
       CASE WHEN len(countries) > 0 THEN array_to_string(countries, chr(10)) END AS countries,
       json_extract_string(body, '$.caseCategory') AS proceeding,
       json_extract_string(body, '$.measureStatus') AS measure,
       json_extract_string(body, '$.ongoingInvestigation') AS status,
       CASE WHEN len(related) > 0 THEN array_to_string(related, chr(10)) END AS related_cases
FROM parts
"""

DRIVE_LISTING_ITEMS_SQL = f"""
WITH lists AS (SELECT payload_id, json_extract(body, '$.value[*]') AS items FROM {_good('drive_listing', 'OBJECT')}),
items AS (SELECT payload_id, (generate_subscripts(items, 1) - 1)::INTEGER AS pos, unnest(items) AS it FROM lists)
SELECT payload_id, pos, json_extract_string(it, '$.id') AS id, json_extract_string(it, '$.name') AS name,
       CASE WHEN json_type(it, '$.file') IS NULL OR json_type(it, '$.file') = 'NULL' THEN 'Folder'
            ELSE json_extract_string(it, '$.file.mimeType') END AS kind,
       json_extract_string(it, '$."@microsoft.graph.downloadUrl"') AS url
FROM items
"""

ASSET_UPLOAD_PLAN_SQL = f"""
SELECT path, 'assets/' || path AS key,
       CASE lower(regexp_extract(path, '\\.([^.]*)$', 1))
         WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg' WHEN 'png' THEN 'image/png'
         WHEN 'gif' THEN 'image/gif' WHEN 'bmp' THEN 'image/bmp' WHEN 'pdf' THEN 'application/pdf'
         ELSE 'application/octet-stream' END AS content_type
FROM asset_files a
WHERE NOT EXISTS (SELECT 1 FROM ({DRIVE_LISTING_ITEMS_SQL}) d WHERE d.name = 'assets/' || a.path)
"""

_RULING_LISTS = f"""
  SELECT payload_id, fetched_at, body, split_part(request_key, '|', 1) AS prefix,
         split_part(request_key, '|', 2) AS kind, TRY_CAST(split_part(request_key, '|', 3) AS INTEGER) AS page
  FROM {_good('ruling_ids', 'OBJECT')}
"""

RULING_ID_ITEMS_SQL = f"""
WITH lists AS (SELECT *, json_extract(body, '$.uls_dmst.itemList[*]') AS items FROM ({_RULING_LISTS})),
items AS (SELECT payload_id, prefix, kind, page, fetched_at, (generate_subscripts(items, 1) - 1)::INTEGER AS pos,
                 unnest(items) AS it FROM lists)
SELECT payload_id, prefix, kind, page, pos, json_extract_string(it, '$.RRDC_NO') AS ruling_id FROM items
"""

NEW_RULING_IDS_SQL = f"""
WITH lists AS (SELECT *, json_extract(body, '$.uls_dmst.itemList[*]') AS items FROM ({_RULING_LISTS})),
ids AS (SELECT fetched_at, json_extract_string(unnest(items), '$.RRDC_NO') AS ruling_id FROM lists)
SELECT DISTINCT ruling_id FROM ids WHERE ruling_id IS NOT NULL AND fetched_at >= TIMESTAMP '2024-07-01 00:00:00'
EXCEPT
SELECT ruling_id FROM ids WHERE fetched_at < TIMESTAMP '2024-07-01 00:00:00'
"""

STREAM_NEW_RULING_IDS_SQL = f"""
WITH lists AS (SELECT *, json_extract(body, '$.uls_dmst.itemList[*]') AS items FROM ({_RULING_LISTS})),
ids AS (SELECT json_extract_string(unnest(items), '$.RRDC_NO') AS ruling_id FROM lists)
SELECT DISTINCT ruling_id FROM ids WHERE ruling_id IS NOT NULL
"""

RULING_LISTING_PAGES_SQL = f"""
WITH latest AS {sql_latest(f'({_RULING_LISTS})', 'prefix, kind', 'fetched_at DESC, payload_id DESC')},
totals AS (SELECT prefix, kind, TRY_CAST(json_extract(body, '$.paginationInfo.totalRecordCount') AS BIGINT) AS total
           FROM latest)
SELECT prefix, kind, unnest(range(0, CAST(ceil(total / 50) AS BIGINT)))::INTEGER AS page FROM totals WHERE total > 0
"""

MISSING_RULING_REQUESTS_SQL = f"""
WITH grid AS (
  SELECT lpad(CAST(p AS VARCHAR), 3, '0') AS prefix, k AS kind
  FROM range(100, 1000) AS r(p), (VALUES ('01'), ('03'), ('04')) AS ks(k)
)
SELECT prefix, kind FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM ({_RULING_LISTS}) a WHERE a.prefix = g.prefix AND a.kind = g.kind)
"""
