"""Staged fee invoices, and migration of staged tables whose nested columns were saved as Python literal text.

Each listed column is parsed back into its declared type (``python_literal_to_json``
then ``from_json``): row-local expressions, so the job is one narrow pass over the
staged table. A non-blank value that does not decode becomes NULL and its column name
is listed in ``undecodable`` so the row can be routed to a reject table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.literals import python_literal_to_json
from tradelake.sources.staged_import import StagedTable

# Nested columns of the staged certificate table and the types they restore to.
CERTIFICATE_LITERAL_COLUMNS = {
    "declarations": "array<struct<item_num:int,invoice_number:string,invoice_date:string,invoice_link:string>>",
    "goods": "array<array<string>>",
    "consigned_from": "array<string>",
    "consigned_to": "array<string>",
    "attached_invoices": "array<string>",
    "remarks": "array<struct<label:string,checked:boolean>>",
}

# Columns of staged fee invoices: all text but the fee grid.
INVOICE_STAGING_COLUMNS = {
    "doc_id": "string", "status": "string", "ordercode": "string", "companyname": "string", "companytaxcode": "string",
    "companyaddress": "string", "companyemail": "string", "amount": "string", "co_info": "array<array<string>>",
    "invoice_code": "string", "invoice_receip_no": "string", "invoice_address_label": "string", "another_email": "string",
    "created_at": "string", "last_modified_at": "string",
}


def staged_invoices(spark: SparkSession, path: str) -> StagedTable:
    """The table at ``path`` that staged fee invoices are appended to."""
    return StagedTable(spark, path, INVOICE_STAGING_COLUMNS)


def restore_python_literals(staged: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The staged table with each listed column parsed into its type, plus ``undecodable``.

    Blank text restores to NULL. ``undecodable`` lists the columns whose non-blank
    text did not parse (empty when all did).
    """
    tmp = {f"__json_{name}": python_literal_to_json(F.col(name)) for name in columns}
    step = staged.withColumns(tmp)
    step = step.withColumns({name: F.from_json(F.col(f"__json_{name}"), schema)
                             for name, schema in columns.items()})
    failed = [F.when(F.col(f"__json_{name}").isNotNull() & F.col(name).isNull(), F.lit(name)) for name in columns]
    step = step.withColumn("undecodable", F.array_compact(F.array(*failed)))
    return step.drop(*tmp)


def literal_rejects(restored: DataFrame, key: str) -> DataFrame:
    """``(key, column)`` for every value that did not decode."""
    return restored.select(key, F.explode("undecodable").alias("column"))
