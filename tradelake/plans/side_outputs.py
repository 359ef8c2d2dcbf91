"""Reject and side-output tables of the main jobs, as jobs over a landed corpus folder.

Every extraction that can fail on dirty input routes the failing rows here with a
reason instead of dropping them, so good rows plus rejects account for the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.plans import certificates, invoices, legal, payloads, tariff_tree
from tradelake.sources.tables import read_table


def certificate_goods_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    """Goods grid rows with fewer than seven cells."""
    return certificates.certificate_goods_rejects(read_table(spark, base, "co_records"))


def fee_invoice_line_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    """Fee grid rows with fewer than four cells."""
    return invoices.fee_invoice_line_rejects(read_table(spark, base, "fee_invoices"))


def tariff_tree_unreached_job(spark: SparkSession, base: str) -> DataFrame:
    """Tree nodes no chapter root reaches."""
    return tariff_tree.tariff_tree_unreached(spark, read_table(spark, base, "tariff_nodes"))


def ruling_id_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    """Ruling-list responses that are not JSON objects."""
    return payloads.ruling_id_rejects(read_table(spark, base, "api_payloads"))


def legal_page_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    """Legal pages without letterhead and body tables."""
    return legal.legal_page_paragraph_rejects(read_table(spark, base, "legal_pages").select("page_id", "html"))


def classification_notice_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    """Classification notices with no decided code or an impossible date."""
    return legal.classification_notice_rejects(read_table(spark, base, "legal_pages"))


def advance_ruling_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    """Advance rulings with no decided code or an impossible date."""
    return legal.advance_ruling_rejects(read_table(spark, base, "legal_pages"))


def circular_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    """Circulars with no closing line or an impossible date."""
    return legal.circular_rejects(read_table(spark, base, "legal_pages"))
