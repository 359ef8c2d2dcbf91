"""Stored-file audits: inventory, PDF and image integrity, and document-to-file matching.

All checks read bytes with native binary expressions (prefix and suffix slices,
an ISO-8859-1 view for the trailer search), so file content never crosses into
Python and every file is checked whole. Files are only reported, never changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.text import base_name, extension
from tradelake.sources.tables import read_table

DEFAULT_EXTS = ("pdf", "jpg", "jpeg", "png", "gif", "bmp")
IMAGE_EXTS = ("jpg", "jpeg", "png", "gif", "bmp")


def asset_inventory(assets: DataFrame, exts: Sequence[str] = DEFAULT_EXTS) -> DataFrame:
    """Listing of stored files with relative path, name and size, filtered by extension (any case)."""
    rel = F.replace(F.col("path"), F.lit("\\"), F.lit("/"))
    listed = assets.select(rel.alias("rel_path"), F.col("length").alias("size"))
    listed = listed.where(F.lower(extension("rel_path")).isin([e.lower() for e in exts]))
    return listed.select("rel_path", base_name("rel_path").alias("name"), "size")


def _starts_with(content: Column, hex_bytes: str) -> Column:
    n = len(hex_bytes) // 2
    return F.substring(content, 1, n) == F.unhex(F.lit(hex_bytes))


def _ends_with(content: Column, hex_bytes: str) -> Column:
    n = len(hex_bytes) // 2
    return (F.length(content) >= n) & (F.substring(content, -n, n) == F.unhex(F.lit(hex_bytes)))


# A file key drops a trailing "_<digits>.pdf" copy number.
_COPY_SUFFIX = r"(?i)_\d+\.pdf$"


def pdf_file_key(name: Column) -> Column:
    """File name minus ``_<digits>.pdf`` (any case), else minus its extension."""
    return F.when(name.rlike(_COPY_SUFFIX), F.regexp_replace(name, _COPY_SUFFIX, "")).otherwise(
        F.regexp_replace(name, r"\.[^.]*$", "")
    )


def audit_pdf_assets(assets: DataFrame) -> DataFrame:
    """Flag empty, non-PDF and truncated PDFs; a valid file ends in ``%%EOF`` after trailing blanks."""
    pdfs = assets.where(F.lower(F.col("path")).endswith(".pdf"))
    content = F.col("content")
    # ISO-8859-1 maps every byte to one character, so a regex over it is a byte regex.
    latin = F.decode(content, "ISO-8859-1")
    problem = (
        F.when(F.length(content) == 0, F.lit("empty"))
        .when(~_starts_with(content, "255044462D"), F.lit("not_pdf"))
        .when(~latin.rlike(r"%%EOF[ \r\n\t]*\z"), F.lit("truncated"))
    )
    out = pdfs.select("path", base_name("path").alias("name"), "length", problem.alias("problem"))
    return out.select(
        "path", "name", pdf_file_key(F.col("name")).alias("file_key"), "length",
        F.col("problem").isNull().alias("valid"), "problem",
    )


def _bmp_declared_size(content: Column) -> Column:
    h = F.hex(F.substring(content, 3, 4))
    le = F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))
    return F.conv(le, 16, 10).cast("bigint")


def audit_image_assets(assets: DataFrame) -> DataFrame:
    """Image format from leading bytes, validity from trailer or declared size, and extension match."""
    ext = F.lower(extension("path"))
    images = assets.where(ext.isin(list(IMAGE_EXTS))).withColumn("extension", ext)
    c = F.col("content")
    fmt = (
        F.when(_starts_with(c, "FFD8FF"), F.lit("jpeg"))
        .when(_starts_with(c, "89504E470D0A1A0A"), F.lit("png"))
        .when(_starts_with(c, "474946383761") | _starts_with(c, "474946383961"), F.lit("gif"))
        .when(_starts_with(c, "424D"), F.lit("bmp"))
    )
    images = images.withColumn("format", fmt)
    f = F.col("format")
    valid = (
        F.when(f == "jpeg", _ends_with(c, "FFD9"))
        .when(f == "png", _ends_with(c, "49454E44AE426082"))
        .when(f == "gif", _ends_with(c, "3B"))
        .when(f == "bmp", F.coalesce(_bmp_declared_size(c) == F.col("length"), F.lit(False)))
        .otherwise(F.lit(False))
    )
    declared = F.when(F.col("extension") == "jpg", F.lit("jpeg")).otherwise(F.col("extension"))
    matches = F.coalesce(f == declared, F.lit(False))
    return images.select("path", "extension", "format", valid.alias("valid"), matches.alias("matches_extension"))


def document_key(doc_no: Column, doc_date: Column) -> Column:
    """Number and date joined by '_', with '/' and '-' turned into '_'."""
    return F.translate(F.concat(doc_no, F.lit("_"), doc_date), "/-", "__")


def legal_document_files(documents: DataFrame, assets: DataFrame) -> DataFrame:
    """Left join of documents to stored PDFs on the number-and-date key; NULL path when none."""
    docs = documents.where(F.col("doc_no").isNotNull() & F.col("doc_date").isNotNull()).select(
        "link", document_key(F.col("doc_no"), F.col("doc_date")).alias("doc_key")
    )
    pdfs = assets.where(F.lower(F.col("path")).endswith(".pdf")).select(
        "path", F.regexp_replace(base_name("path"), _COPY_SUFFIX, "").alias("file_key")
    )
    joined = docs.join(pdfs, docs["doc_key"] == pdfs["file_key"], "left")
    return joined.select("link", "doc_key", "path")


def asset_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    return asset_inventory(read_table(spark, base, "asset_files"))


def audit_pdf_assets_job(spark: SparkSession, base: str) -> DataFrame:
    return audit_pdf_assets(read_table(spark, base, "asset_files"))


def audit_image_assets_job(spark: SparkSession, base: str) -> DataFrame:
    return audit_image_assets(read_table(spark, base, "asset_files"))


# --- reference SQL (DuckDB over the landed tables) ------------------------------------------

ASSET_INVENTORY_SQL = """
SELECT replace(path, '\\', '/') AS rel_path, string_split(replace(path, '\\', '/'), '/')[-1] AS name, length AS size
FROM asset_files
WHERE contains(path, '.')
  AND lower(string_split(path, '.')[-1]) IN ('pdf', 'jpg', 'jpeg', 'png', 'gif', 'bmp')
"""
