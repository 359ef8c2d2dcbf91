"""Readers for the landed corpus: one Parquet table per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The landed tables this library works from.
CORPUS_TABLES = (
    "co_records",
    "fee_invoices",
    "tariff_nodes",
    "api_payloads",
    "ruling_sheets",
    "ruling_links",
    "nation_names",
    "legal_pages",
    "note_lines",
    "attempt_log",
    "asset_files",
    "schedule_pages",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a landed table. Filters and projections applied later are pushed into the scan."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Stream a Parquet table as its files land, whether ``path`` is one file or a folder of part files.

    The schema is taken from the files already there. File streams take a plain path for a folder; a
    pattern that matches only ``path`` itself serves both kinds.
    """
    table = spark.read.parquet(path)
    schema = (table.select(*columns) if columns else table).schema
    path = path.rstrip("/")
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")
