"""Decoding stored API responses: validity, top-level shape and typed views of each source."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.text import col_of


def body_kind(body: str | Column) -> Column:
    """Top-level JSON kind of a response body.

    'not_json' when it does not parse (truncated, HTML error pages, text behind the value), 'null' for the
    JSON literal null, else 'array', 'object' or 'scalar'. A body is valid when it can stand as a
    member of an object that has another member behind it; this holds for bodies of any size and
    for objects that repeat a key.
    """
    b = col_of(body)
    members = F.json_object_keys(F.concat(F.lit('{"b":'), b, F.lit(',"end":0}')))
    valid = F.coalesce(members == F.array(F.lit("b"), F.lit("end")), F.lit(False))
    first = F.substring(F.regexp_replace(b, r"^\s+", ""), 1, 1)
    return (
        F.when(~valid, F.lit("not_json"))
        .when(first == "n", F.lit("null"))
        .when(first == "[", F.lit("array"))
        .when(first == "{", F.lit("object"))
        .otherwise(F.lit("scalar"))
    )


# Typed views of the stored response bodies, one per source.
MEASURES_SCHEMA = (
    "array<struct<measures: array<struct<id: string, hsCode: string, measureType: string, "
    "dutyExpression: string, geographicalArea: string, validityStart: string, legalBase: string, "
    "footnotes: array<struct<code: string, description: string>>, "
    "conditions: array<struct<type: string, sequenceNumber: string, description: string, "
    "actionDescription: string, certificateType: string, certificateNumber: string, "
    "certificateDescription: string, conditionExpression: string, tariffFormula: string, "
    "measureID: string>>>>>>"
)

DEFENCE_CASE_SCHEMA = (
    "struct<shortName: string, caseCategory: string, measureStatus: string, "
    "ongoingInvestigation: string, caseCountries: array<struct<countryName: string>>, "
    "relatedCases: array<struct<caseNumber: string, ongoing: boolean>>>"
)

RULING_IDS_SCHEMA = (
    "struct<paginationInfo: struct<totalRecordCount: bigint>, "
    "uls_dmst: struct<itemList: array<struct<RRDC_NO: string>>>>"
)

DRIVE_LISTING_SCHEMA = (
    "struct<value: array<struct<id: string, name: string, file: struct<mimeType: string>, "
    "`@microsoft.graph.downloadUrl`: string>>>"
)

# The JSON shape each source must have at top level.
EXPECTED_KIND = {
    "measures": "array",
    "defence_cases": "object",
    "ruling_ids": "object",
    "drive_listing": "object",
}


def parse_body(body: str | Column, schema: str) -> Column:
    return F.from_json(col_of(body), schema)
