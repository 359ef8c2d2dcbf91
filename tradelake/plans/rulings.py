"""Foreign classification rulings: harmonized language rows, search documents, link snapshots,
rich-text cleanup and image manifests.

A ruling sheet row carries every field three times (original language, English,
Korean). The sheet is joined to its links once, on ``(batch_no, stt)``, before the
row is split into languages, so the join moves a third of the rows it would after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.text import base_name, col_of, is_empty, utrim
from tradelake.operators.dense_ids import assign_dense_ids
from tradelake.operators.small import broadcast_if_small
from tradelake.sources.tables import read_table

LANGS = ("org", "eng", "kor")
SHEET_LABELS = ("year", "ref_no", "hs_code", "product", "eff_date", "agency", "customs_office",
                "description", "material", "class_reason", "combined_reason", "images")


def _else_if_empty(primary: str, fallback: str) -> Column:
    return F.when(is_empty(primary), F.col(fallback)).otherwise(F.col(primary))


def ruling_language_rows(sheets: DataFrame, links: DataFrame, nations: DataFrame) -> DataFrame:
    """One row per sheet row, language and matching link, with field fallbacks and the nation name."""
    return _per_language(_with_nation(sheets, links, nations))


def ruling_texts(sheets: DataFrame) -> DataFrame:
    """One row per sheet row and language, with field fallbacks; ``nation`` is blank."""
    none = F.lit(None).cast("string")
    return _per_language(sheets.withColumns({"eng_name": none, "kr_name": none}))


def _with_nation(sheets: DataFrame, links: DataFrame, nations: DataFrame) -> DataFrame:
    link_cols = links.select(
        F.col("batch_no").alias("l_batch"), F.col("stt").alias("l_stt"), "cnty_cd"
    )
    nat = broadcast_if_small(nations.select(F.col("code").alias("n_code"), "eng_name", "kr_name"), 10_000)
    link_nat = link_cols.join(nat, link_cols["cnty_cd"] == nat["n_code"], "left")
    return sheets.join(
        link_nat,
        (sheets["batch_no"] == link_nat["l_batch"]) & (sheets["stt"] == link_nat["l_stt"]),
        "left",
    )


def _per_language(wide: DataFrame) -> DataFrame:
    per_lang = F.array(*[
        F.struct(F.lit(lang).alias("lang"), *[F.col(f"{label}_{lang}").alias(label) for label in SHEET_LABELS])
        for lang in LANGS
    ])
    long = wide.select("batch_no", "stt", "eng_name", "kr_name", F.inline(per_lang))
    nation = F.when(F.col("lang") == "kor", F.col("kr_name")).otherwise(F.col("eng_name"))
    out = long.select(
        "batch_no", "stt", "lang", F.col("year"), F.col("ref_no").alias("doc_no"),
        F.coalesce(F.col("eff_date"), F.col("year")).alias("doc_date"),
        _else_if_empty("agency", "customs_office").alias("agency"),
        F.col("hs_code").alias("hs"), "product",
        _else_if_empty("description", "material").alias("description"),
        _else_if_empty("class_reason", "combined_reason").alias("reason"),
        "images", nation.alias("nation"),
    )
    text_cols = [c for c in out.columns if c not in ("batch_no", "stt")]
    return out.select("batch_no", "stt", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text_cols])


# Marks a run of break tokens while text is split; never present in landed text.
_SEP = "\u0001"
_BR = "<br/>"


def split_break_text(c: str | Column) -> Column:
    """Normalize break-separated text to one ``\\u0001`` separator per run of ``<br/>`` tokens.

    Newlines become ``<br/>``, NBSP is deleted, breaks at either end are removed with
    their white space, and each inner run of breaks with surrounding white space
    becomes one separator.
    """
    s = F.regexp_replace(col_of(c), r"\r\n|\r|\n", _BR)
    s = F.replace(s, F.lit("\u00a0"), F.lit(""))
    s = F.regexp_replace(s, r"(?U)^\s*+(?:<br/>\s*+)++", "")
    s = F.regexp_replace(s, r"(?U)\s*+(?:<br/>\s*+)++", _SEP)
    return F.regexp_replace(s, _SEP + r"\z", "")


def _split_parts(c: Column, lead_space: bool) -> Column:
    parts = F.split(c, _SEP)
    if lead_space:
        return F.transform(parts, lambda x, i: F.when(i > 0, F.concat(F.lit(" "), x)).otherwise(x))
    return parts


def ruling_search_documents(rows: DataFrame, order: tuple[str, ...] = ("batch_no", "stt")) -> DataFrame:
    """English and Korean search documents numbered 1..n per language by ``order``."""
    docs = rows.where(F.col("lang").isin("eng", "kor"))
    numbered = assign_dense_ids(docs, list(order), group=["lang"], id_col="id")
    img = F.filter(F.transform(F.split("images", ","), lambda x: utrim(x)), lambda x: x != "")
    return numbered.select(
        "id", "lang", "doc_no", "doc_date", F.col("agency").alias("implementing_organization"),
        F.replace(split_break_text("hs"), F.lit(_SEP), F.lit(" ")).alias("hs"),
        _split_parts(split_break_text("product"), False).alias("product_name"),
        _split_parts(split_break_text("description"), True).alias("product_properties"),
        _split_parts(split_break_text("reason"), True).alias("decision_reason"),
        img.alias("img_links"), "nation",
    )


def write_search_documents(docs: DataFrame, path: str) -> None:
    """One JSON record per document, arrays kept and NULL fields written, one folder per language."""
    docs.write.mode("errorifexists").partitionBy("lang").option("ignoreNullFields", False).json(path)


def ruling_corpus_with_legacy(rows: DataFrame, legacy: DataFrame, path: str) -> DataFrame:
    """Search documents of new rulings and, numbered after them, of legacy ones; both have the columns of language rows.

    The documents are written under ``path`` as JSON, one folder per language, and returned as read back.
    """
    both = rows.withColumn("legacy", F.lit(0)).unionByName(legacy.withColumn("legacy", F.lit(1)))
    docs = ruling_search_documents(both, ("legacy", "batch_no", "stt", "doc_no", "doc_date"))
    write_search_documents(docs, path)
    return docs.sparkSession.read.schema(docs.schema).json(path).select(docs.columns)


_LINK_KEY = ["area", "cnty_cd", "base_yy", "reff_no_nm", "prlst_clsf_srno"]


def new_ruling_links(links: DataFrame) -> DataFrame:
    """Link rows whose five-column key no earlier batch listed; NULLs compare equal, repeats stay.

    The first batch per key is an aggregate (map-side combined), joined back null-safely,
    so a key repeated across many rows never has to be buffered as one window group.
    """
    first = links.groupBy(*_LINK_KEY).agg(F.min("batch_no").alias("first_batch"))
    first = first.select(*[F.col(k).alias(f"f_{k}") for k in _LINK_KEY], "first_batch")
    cond = [links[k].eqNullSafe(first[f"f_{k}"]) for k in _LINK_KEY]
    cond.append(links["batch_no"] == first["first_batch"])
    joined = links.join(first, cond, "inner")
    return joined.select("batch_no", "stt", *_LINK_KEY)


def clean_rich_text(
    c: str | Column, origin: str = "https://unipass.example.test", strip_breaks: bool = False,
    only_onclick: bool = False,
) -> Column:
    """Replace anchors by their text, keep other markup, and make site-relative paths absolute.

    With ``strip_breaks`` CR, LF and TAB are also deleted. With ``only_onclick`` only anchors
    that carry an ``onclick`` handler are unwrapped; other anchors stay as they are.
    """
    if only_onclick:
        anchor = r"(?is)<a\b[^>]*?\sonclick\s*=[^>]*>(.*?)</a\s*>"
    else:
        anchor = r"(?is)<a\b[^>]*>(.*?)</a\s*>"
    s = F.regexp_replace(col_of(c), anchor, "$1")
    s = F.regexp_replace(s, r"(?i)(\b(?:src|href)\s*=\s*[\"'])/(?!/)", "$1" + origin.rstrip("/") + "/")
    if strip_breaks:
        s = F.translate(s, "\r\n\t", "")
    return s


def rich_text_cleanup(rows: DataFrame, origin: str = "https://unipass.example.test") -> DataFrame:
    """Description and reason of every ruling language row with anchors unwrapped and paths absolute."""
    return rows.select(
        "batch_no", "stt", "lang",
        clean_rich_text("description", origin).alias("description"),
        clean_rich_text("reason", origin).alias("reason"),
    )


def image_file_name(url: Column) -> Column:
    """Stored name of an image: ``<file id>.jpg`` for download links carrying ``attchFileId=``,
    else the URL's last path segment."""
    file_id = F.regexp_extract(url, r"attchFileId=([^&#]+)", 1)
    return F.when(file_id != "", F.concat(file_id, F.lit(".jpg"))).otherwise(base_name(url))


def ruling_image_manifest(
    rows: DataFrame, assets: DataFrame, host: str = "https://files.example.test/"
) -> DataFrame:
    """Per ruling row: each image's stored file name and hosted link (or an error marker), in order.

    The file name is ``image_file_name`` of the image URL. A file is hosted when a
    stored asset has that exact name; the lookup side is one row per name.
    """
    imgs = rows.select(
        "batch_no", "stt", "lang",
        F.posexplode(F.filter(F.transform(F.split("images", ","), lambda x: utrim(x)), lambda x: x != "")).alias(
            "pos", "url"
        ),
    ).withColumn("file_name", image_file_name(F.col("url")))
    stored = assets.select(base_name("path").alias("stored_name"), "path").groupBy("stored_name").agg(
        F.min("path").alias("stored_path")
    )
    joined = imgs.join(stored, imgs["file_name"] == stored["stored_name"], "left")
    link = F.when(F.col("stored_path").isNotNull(), F.concat(F.lit(host), F.col("stored_path"))).otherwise(
        F.lit("ERROR: file not stored")
    )
    per = joined.groupBy("batch_no", "stt", "lang").agg(
        F.array_sort(F.collect_list(F.struct("pos", "file_name", link.alias("link")))).alias("items"),
        F.count_if(F.col("stored_path").isNull()).alias("n_missing"),
    )
    return per.select(
        "batch_no", "stt", "lang",
        F.array_join(F.transform("items", lambda x: x["file_name"]), ", ").alias("file_names"),
        F.array_join(F.transform("items", lambda x: x["link"]), ", ").alias("hosted_links"),
        F.size("items").alias("n_images"), "n_missing",
    )


def _language_rows(spark: SparkSession, base: str) -> DataFrame:
    return ruling_language_rows(
        read_table(spark, base, "ruling_sheets"), read_table(spark, base, "ruling_links"),
        read_table(spark, base, "nation_names"),
    )


def ruling_language_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return _language_rows(spark, base)


def ruling_search_documents_job(spark: SparkSession, base: str) -> DataFrame:
    return ruling_search_documents(_language_rows(spark, base))


def new_ruling_links_job(spark: SparkSession, base: str) -> DataFrame:
    return new_ruling_links(read_table(spark, base, "ruling_links"))


def rich_text_cleanup_job(spark: SparkSession, base: str) -> DataFrame:
    return rich_text_cleanup(ruling_texts(read_table(spark, base, "ruling_sheets")))


def ruling_image_manifest_job(spark: SparkSession, base: str) -> DataFrame:
    sheets, assets = read_table(spark, base, "ruling_sheets"), read_table(spark, base, "asset_files")
    return ruling_image_manifest(ruling_texts(sheets), assets.select("path"))


# --- reference SQL (DuckDB over the landed tables) ------------------------------------------

def _lang_select(lang: str) -> str:
    def c(label: str) -> str:
        return f"s.{label}_{lang}"

    def filled(primary: str, fallback: str) -> str:
        return f"CASE WHEN {c(primary)} IS NULL OR {c(primary)} = '' THEN {c(fallback)} ELSE {c(primary)} END"

    nation = "n.kr_name" if lang == "kor" else "n.eng_name"
    cols = {
        "year": c("year"), "doc_no": c("ref_no"), "doc_date": f"coalesce({c('eff_date')}, {c('year')})",
        "agency": filled("agency", "customs_office"), "hs": c("hs_code"), "product": c("product"),
        "description": filled("description", "material"), "reason": filled("class_reason", "combined_reason"),
        "images": c("images"), "nation": nation,
    }
    body = ", ".join(f"coalesce({expr}, '') AS {name}" for name, expr in cols.items())
    return (f"SELECT s.batch_no, s.stt, '{lang}' AS lang, {body} FROM ruling_sheets s "
            "LEFT JOIN ruling_links l ON l.batch_no = s.batch_no AND l.stt = s.stt "
            "LEFT JOIN nation_names n ON n.code = l.cnty_cd")


RULING_LANGUAGE_ROWS_SQL = "\nUNION ALL\n".join(_lang_select(lang) for lang in LANGS)

NEW_RULING_LINKS_SQL = """
SELECT * FROM ruling_links r
WHERE NOT EXISTS (
  SELECT 1 FROM ruling_links o
  WHERE o.batch_no < r.batch_no AND o.area IS NOT DISTINCT FROM r.area AND o.cnty_cd IS NOT DISTINCT FROM r.cnty_cd
    AND o.base_yy IS NOT DISTINCT FROM r.base_yy AND o.reff_no_nm IS NOT DISTINCT FROM r.reff_no_nm
    AND o.prlst_clsf_srno IS NOT DISTINCT FROM r.prlst_clsf_srno
)
"""
