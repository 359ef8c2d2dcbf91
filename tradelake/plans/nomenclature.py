"""Bilingual HS nomenclature: sections, chapters and headings with English and Korean text.

Input is one stored note response per heading and language (``request_key`` is the
heading, ``lang`` is ``eng`` or ``kor``, ``body`` the JSON). Each language side is
de-duplicated before the two are paired by an inner join on the heading, so a response
stored many times never multiplies rows. Sections and chapters are then distinct
projections of the paired rows, and every note text is split into lines and blocks
with array expressions (no Python).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.text import col_of, utrim

# Fields of a note response: section, chapter and heading codes with their note texts.
NOTE_SCHEMA = "sctCd string, sctManl string, hstdCd string, hstdManl string, hsfdCd string, hsfdManl string"
FIELDS = (("sctCd", "section"), ("sctManl", "section_note"), ("hstdCd", "chapter"),
          ("hstdManl", "chapter_notes"), ("hsfdCd", "heading"), ("hsfdManl", "heading_notes"))

# Lines opening the notes block ("Notes." or "주:") and the general block ("GENERAL" or "총설").
NOTES_LINE = r"^(?:Notes?\.|주:\s*)$"
GENERAL_LINE = r"^(?:GENERAL\.*|총설\s*)$"
# A subheading line such as "0101.21 - ..." in a heading's text.
SUBHEADING_LINE = r"^\d{4}\.\d{2}\s*-*"


class Nomenclature(NamedTuple):
    sections: DataFrame
    chapters: DataFrame
    headings: DataFrame


def note_lines(c: str | Column) -> Column:
    """A note text as lines: ``\\n \\n`` and ``_x000D__x000D_`` become breaks and runs of
    breaks collapse before splitting. NULL text gives an empty array."""
    t = F.replace(col_of(c), F.lit("\n \n"), F.lit("\n\n"))
    t = F.replace(t, F.lit("_x000D__x000D_"), F.lit("\n"))
    t = F.regexp_replace(t, r"\n{2,}", "\n")
    return F.coalesce(F.split(t, "\n"), F.array().cast("array<string>"))


def _first(lines: Column, pattern: str) -> Column:
    """0-based index of the first line whose trimmed text matches, else -1."""
    return (F.array_position(F.transform(lines, lambda x: utrim(x).rlike(pattern)), True) - 1).cast("int")


def _slice0(lines: Column, start: Column, end: Column) -> Column:
    """Lines ``start`` (inclusive) to ``end`` (exclusive), 0-based; empty when ``end <= start``."""
    return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))


def note_blocks(c: str | Column) -> Column:
    """Struct of ``name`` (line 0), ``description``, ``notes`` and ``general`` line arrays.

    Notes run from the first notes line up to the first general line (or the end);
    general runs from the first general line. Description is everything between the
    name and the notes line, or every line after the name when there is no notes line.
    """
    lines = note_lines(c)
    n = F.size(lines)
    ni, gi = _first(lines, NOTES_LINE), _first(lines, GENERAL_LINE)
    empty = F.array().cast("array<string>")
    return F.struct(
        F.get(lines, 0).alias("name"),
        F.when(ni >= 0, _slice0(lines, F.lit(1), ni)).otherwise(_slice0(lines, F.lit(1), n)).alias("description"),
        F.when(ni < 0, empty).when(gi >= 0, _slice0(lines, ni, gi)).otherwise(_slice0(lines, ni, n)).alias("notes"),
        F.when(gi >= 0, _slice0(lines, gi, n)).otherwise(empty).alias("general"),
    )


def fix_anchors(c: str | Column, origin: str = "https://unipass.example.test") -> Column:
    """Anchors around images keep their markup without ``rel``, ``href`` and ``title`` (and their
    images lose ``alt``); other anchors are replaced by their content; ``"/clip/`` paths
    become absolute."""

    def fixed(piece: Column) -> Column:
        # Each piece but the first begins with an anchor's start tag.
        start, content, end, rest = (F.regexp_extract(piece, r"(?is)^(<a\b[^>]*>)(.*?)(</a\s*>|\z)(.*)\z", i) for i in range(1, 5))
        kept = F.regexp_replace(start, r"(?i)\s+(?:rel|href|title)\s*=\s*\"[^\"]*\"", "")
        images = F.regexp_replace(content, r"(?i)(<img\b[^>]*?)\s+alt\s*=\s*\"[^\"]*\"", "$1")
        return (
            F.when(start == "", piece)
            .when(content.rlike(r"(?i)<img\b"), F.concat(kept, images, end, rest))
            .when(end != "", F.concat(content, rest))
            .otherwise(piece)
        )

    s = F.array_join(F.transform(F.split(col_of(c), r"(?i)(?=<a\b)"), fixed), "")
    return F.replace(s, F.lit('"/clip/'), F.lit('"' + origin.rstrip("/") + "/clip/"))


def _fixed(lines: Column, origin: str) -> Column:
    return F.transform(lines, lambda x: fix_anchors(x, origin))


def roman(n: Column) -> Column:
    """Roman numeral of 1 to 3999 from its digits; NULL otherwise."""
    ones = ["", "I", "II", "III", "IV", "V", "VI", "VII", "VIII", "IX"]
    tens = ["", "X", "XX", "XXX", "XL", "L", "LX", "LXX", "LXXX", "XC"]
    hundreds = ["", "C", "CC", "CCC", "CD", "D", "DC", "DCC", "DCCC", "CM"]
    thousands = ["", "M", "MM", "MMM"]

    def digit(table, place):
        d = (F.floor(n / place) % 10).cast("int")
        return F.element_at(F.array(*[F.lit(x) for x in table]), d + 1)

    ok = n.between(1, 3999)
    return F.when(ok, F.concat(digit(thousands, 1000), digit(hundreds, 100), digit(tens, 10), digit(ones, 1)))


def heading_code(c: str | Column) -> Column:
    """``NN.NN`` for a four-digit heading; a three-digit one lost its leading zero and is padded."""
    h = col_of(c)
    digits = F.length(F.regexp_replace(h, r"\P{N}", ""))
    return (F.when(digits == 4, F.concat(F.substring(h, 1, 2), F.lit("."), F.substring(h, 3, 100)))
            .when(digits == 3, F.concat(F.lit("0"), F.substring(h, 1, 1), F.lit("."), F.substring(h, 2, 100))))


def paired_notes(payloads: DataFrame) -> DataFrame:
    """English and Korean responses of each heading side by side (``en…`` and ``ko…`` columns).

    A response that does not decode to a heading code (truncated, ``null`` or an error
    page) is skipped, so its heading pairs only if another response decodes.
    """
    def side(lang: str, prefix: str) -> DataFrame:
        rows = payloads.where(F.col("lang") == lang).select("request_key", "body").distinct()
        parsed = rows.select("request_key", F.from_json("body", NOTE_SCHEMA).alias("j"))
        return parsed.where(F.col("j.hsfdCd").isNotNull()).select(
            "request_key", *[F.col(f"j.{src}").alias(f"{prefix}{dst}") for src, dst in FIELDS])

    return side("eng", "en").join(side("kor", "ko"), "request_key", "inner")


def bilingual_nomenclature(payloads: DataFrame, origin: str = "https://unipass.example.test") -> Nomenclature:
    """Sections, chapters and headings with English and Korean text, notes and parent codes."""
    wide = paired_notes(payloads)

    sections = wide.select("ensection_note", "kosection_note").distinct()
    en, ko = note_blocks("ensection_note"), note_blocks("kosection_note")
    sections = sections.select(
        F.element_at(F.split(en["name"], " "), -1).alias("hs"), en["name"].alias("section_name"),
        en["description"].alias("en_description"), _fixed(ko["description"], origin).alias("ko_description"),
        _fixed(en["notes"], origin).alias("en_notes"), _fixed(ko["notes"], origin).alias("ko_notes"),
        _fixed(en["general"], origin).alias("en_general"), _fixed(ko["general"], origin).alias("ko_general"),
    )

    chapters = wide.select("ensection", "enchapter", "enchapter_notes", "kochapter_notes").distinct()
    en, ko = note_blocks("enchapter_notes"), note_blocks("kochapter_notes")
    chapters = chapters.select(
        F.col("enchapter").alias("hs"), en["name"].alias("chapter_name"),
        _fixed(en["description"], origin).alias("en_description"), _fixed(ko["description"], origin).alias("ko_description"),
        _fixed(en["notes"], origin).alias("en_notes"), _fixed(ko["notes"], origin).alias("ko_notes"),
        _fixed(en["general"], origin).alias("en_general"), _fixed(ko["general"], origin).alias("ko_general"),
        roman(F.expr("try_cast(ensection AS INT)")).alias("parent"),
    )

    headings = wide.select("enchapter", "enheading", "enheading_notes", "koheading_notes").distinct()
    headings = headings.select(
        heading_code("enheading").alias("hs"),
        _heading_description("enheading_notes").alias("en_description"),
        _heading_description("koheading_notes").alias("ko_description"),
        _heading_notes("enheading_notes").alias("en_notes"),
        _heading_notes("koheading_notes").alias("ko_notes"),
        F.col("enchapter").alias("parent"),
    )
    return Nomenclature(sections, chapters, headings)


def _heading_description(c: str) -> Column:
    """Line 0 trimmed, from three characters after its first space (the code and dash go)."""
    first = utrim(F.get(note_lines(c), 0))
    return first.substr(F.instr(first, " ") + 3, F.lit(1 << 30))


def _heading_notes(c: str) -> Column:
    """Lines after the last subheading line, or every line after line 0 when there is none."""
    lines = note_lines(c)
    idx = F.transform(lines, lambda x, i: F.when(x.rlike(SUBHEADING_LINE), i))
    last = F.array_max(idx)
    start = F.coalesce(last + 1, F.lit(1))
    return F.slice(lines, start + 1, F.greatest(F.size(lines) - start, F.lit(0)))


def nomenclature_rows(n: Nomenclature) -> DataFrame:
    """The three levels in one table: ``level, hs, parent, name`` and the text arrays."""
    one = F.array().cast("array<string>")
    s = n.sections.select(F.lit("section").alias("level"), "hs", F.lit(None).cast("string").alias("parent"),
                          F.col("section_name").alias("name"), "en_description", "ko_description", "en_notes",
                          "ko_notes", "en_general", "ko_general")
    c = n.chapters.select(F.lit("chapter").alias("level"), "hs", "parent", F.col("chapter_name").alias("name"),
                          "en_description", "ko_description", "en_notes", "ko_notes", "en_general", "ko_general")
    h = n.headings.select(F.lit("heading").alias("level"), "hs", "parent", F.lit(None).cast("string").alias("name"),
                          F.array("en_description").alias("en_description"),
                          F.array("ko_description").alias("ko_description"), "en_notes", "ko_notes",
                          one.alias("en_general"), one.alias("ko_general"))
    return s.unionByName(c).unionByName(h)
