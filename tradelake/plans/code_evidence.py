"""How often each HS subheading is used by certificates, rulings, notices and measures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.latest import latest_by_key
from tradelake.plans import legal, payloads
from tradelake.plans.certificate_reports import HS_CELL
from tradelake.sources.tables import read_table


def subheading(code: Column) -> Column:
    """The first six digits of a code, or null when it has fewer."""
    digits = F.regexp_replace(code, "[^0-9]", "")
    return F.when(F.length(digits) >= 6, F.left(digits, F.lit(6)))


def hs_code_evidence(co: DataFrame, sheets: DataFrame, notices: DataFrame, rulings: DataFrame, measures: DataFrame) -> DataFrame:
    """One row per subheading with the number of certificates, foreign rulings, notices, advance rulings and measures.

    A certificate counts once for each subheading among the goods of its current reading. Repeated ruling rows count once,
    and notices and advance rulings count by ``link``. Each source is counted before the sources meet.
    """
    goods = F.slice("goods", 2, F.greatest(F.size("goods") - 1, F.lit(0)))
    codes = F.array_distinct(F.transform(goods, lambda cells: subheading(F.get(cells, HS_CELL))))
    used = {
        "certificates": latest_by_key(co, ["doc_id"], ["seq"], columns=["goods"]).select(F.explode(codes).alias("hs6")),
        "foreign_rulings": sheets.distinct().select(subheading(F.col("hs_code_eng")).alias("hs6")),
        "notices": notices.select(subheading(F.col("hs")).alias("hs6"), "link").where("link is not null").distinct(),
        "advance_rulings": rulings.select(subheading(F.col("hs")).alias("hs6"), "link").where("link is not null").distinct(),
        "measures": measures.select(subheading(F.col("code")).alias("hs6")),
    }
    counts = [
        rows.where("hs6 is not null").groupBy("hs6").agg(F.count("*").alias("n")).withColumn("source", F.lit(source))
        for source, rows in used.items()
    ]
    each = [F.coalesce(F.sum(F.when(F.col("source") == source, F.col("n"))), F.lit(0)).alias(source) for source in used]
    return reduce(DataFrame.unionByName, counts).groupBy("hs6").agg(*each)


def hs_code_evidence_job(spark: SparkSession, base: str) -> DataFrame:
    return hs_code_evidence(
        read_table(spark, base, "co_records"),
        read_table(spark, base, "ruling_sheets"),
        legal.classification_notices_job(spark, base),
        legal.advance_rulings_job(spark, base),
        payloads.current_measures(read_table(spark, base, "api_payloads")).select(F.col("request_key").alias("code")),
    )
