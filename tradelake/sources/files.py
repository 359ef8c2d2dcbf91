"""File sources and sinks: JSON-lines shards, text CSV, file inventories, exported sheet rows,
and appends.

Every reader is a Spark data source over a path or glob, so files are split across
tasks and never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradelake.functions.text import extension

CORRUPT = "_corrupt_record"


def scan_jsonl_shards(spark: SparkSession, paths: str | list[str], schema: StructType | str,
                      file_column: str | None = None) -> DataFrame:
    """All JSON-lines shards as one table with a declared schema.

    Shards are read as text lines (splittable) and each line is decoded with
    ``from_json``. Keys a record lacks are NULL. A line that is not a JSON object (a
    failed extraction written as ``null``, a truncated line) keeps its text in
    ``_corrupt_record`` so that ``split_rejects`` can route it; good lines have NULL there.
    Blank lines are skipped. ``file_column`` names a column for the path of each line's file.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    lines = spark.read.text(paths).where(F.trim("value") != "")
    parsed = F.from_json("value", with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    source = [F.col("_metadata.file_path").alias(file_column)] if file_column else []
    rows = lines.select("value", parsed.alias("r"), *source)
    corrupt = F.when(F.col("r").isNull(), F.col("value")).otherwise(F.col(f"r.{CORRUPT}"))
    return rows.select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields], corrupt.alias(CORRUPT),
                       *([file_column] if file_column else []))


def split_rejects(df: DataFrame, reason: F.Column) -> tuple[DataFrame, DataFrame]:
    """``(good, rejects)``: rows whose ``reason`` is NULL, and the others with ``error`` set to it.

    Good plus rejected is the input, row for row.
    """
    tagged = df.withColumn("error", reason)
    return tagged.where(F.col("error").isNull()).drop("error"), tagged.where(F.col("error").isNotNull())


def scan_csv_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """UTF-8 CSV with a header, every column read as text (codes keep leading zeros).

    Quoted cells may hold commas, doubled quotes and line breaks; a byte-order mark
    before the header is dropped.
    """
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("inferSchema", False).option("encoding", "UTF-8").csv(paths))
    return df.toDF(*[c.lstrip("\ufeff") for c in df.columns])


def scan_file_inventory(spark: SparkSession, root: str, extensions: Sequence[str] | None = None) -> DataFrame:
    """Every file under ``root`` as ``(rel_path, name, size, modified)``, optionally only the given
    extensions (any case). File contents are never read."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    root_norm = "/" + root.split("://")[-1].split(":", 1)[-1].strip("/") + "/"
    norm = F.regexp_replace(F.col("path"), "^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")
    rel = F.when(norm.startswith(root_norm), F.substring(norm, len(root_norm) + 1, 1 << 30)).otherwise(norm)
    out = df.select(rel.alias("rel_path"), F.substring_index("path", "/", -1).alias("name"),
                    F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
    if extensions:
        wanted = [e.lower().lstrip(".") for e in extensions]
        out = out.where(F.lower(extension("name")).isin(wanted))
    return out


def scan_sheet_range(rows: DataFrame, skip: int, columns: Sequence[int], names: Sequence[str],
                     row_col: str = "row_no", cells_col: str = "cells") -> DataFrame:
    """Exported sheet rows past the first ``skip`` (banner rows and the header), with the cells at
    ``columns`` (0-based) named ``names``; a missing or NULL cell is ''."""
    kept = rows.where(F.col(row_col) > skip)
    return kept.select(row_col, *[F.coalesce(F.get(F.col(cells_col), i), F.lit("")).alias(n)
                                  for i, n in zip(columns, names)])


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Insert every row into the table at ``path``, creating it when absent. Not idempotent:
    running it twice stores the rows twice (use ``upsert_by_key`` for reloads)."""
    df.write.mode("append").format(fmt).save(path)
