"""Remove lines that repeat an earlier line of the corpus, word for word or but for one word.

Near repeats are found by a deletion neighbourhood: two lines within one word edit (a word replaced, added or
left out) become equal when the right word is deleted, so lines are joined on hashes of their variants. A line
of n words has n variants, so only lines that can have a partner emit them: with one edit, two lines
still share their first or their last half. Variants of replaced words also carry the place of the word.
All lines that share such a variant are within one edit of each other, so each needs to be held against the
earliest of them only, and no group of lines is ever expanded into pairs.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.common import join_on_id, lower_ascii, stored
from tradelake.operators.small import broadcast_if_small
from tradelake.sources.tables import read_table

#: Up to so many lines that may have a near repeat are sent to every executor as hashes; beyond, Spark shuffles.
BROADCAST_ROWS = 1_000_000


def _lines(docs: DataFrame) -> DataFrame:
    """Each line that isn't blank: ``doc_id``, ``pos`` (from 0), ``line`` (white space and case evened out)."""
    lines = docs.select("doc_id", F.posexplode(F.split(lower_ascii(F.col("text")), "\n")).alias("pos", "line"))
    line, odd = F.col("line"), ["  ", "\t", "\r", "\f", "\x0b"]
    uneven = reduce(or_, [F.contains(line, F.lit(space)) for space in odd])
    even = F.trim(F.when(uneven, F.regexp_replace(line, r"[ \t\r\f\x0B]+", " ")).otherwise(line))
    return lines.select("doc_id", "pos", even.alias("line")).where("line <> ''")


def _key(line: Column) -> Column:
    return F.unhex(F.md5(line))


def _halves(words: Column) -> Column:
    """Hashes of the first and the last half. A line of even length also has halves for partners one word shorter."""
    n = F.size(words)
    sizes = F.array_distinct(F.array(F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")))
    return F.concat(
        F.transform(sizes, lambda h: F.xxhash64(F.lit("first"), F.slice(words, 1, h))),
        F.transform(sizes, lambda h: F.xxhash64(F.lit("last"), F.slice(words, n - h + 1, h))),
    )


def _variants(lines: DataFrame) -> DataFrame:
    """Keys (``variant``) under which a line meets those within one word edit, and the ``role`` it has there.

    ``lines``: ``key``, ``first`` and ``words``. Role 0 is a line under itself, 1 a line without one word; a partner must
    have the other one. Role 2 is a line without the word at a given place; all of those are partners.
    """
    n = F.size("words")
    rest = F.transform(
        F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.concat(F.slice("words", 1, i - 1), F.slice("words", i + 1, n)))
    )

    def row(key: Column, role: int) -> Column:
        return F.struct(key.alias("variant"), F.lit(role).alias("role"))

    return lines.select("key", "first", F.xxhash64("words").alias("whole"), rest.alias("rest")).select(
        "key",
        "first",
        F.inline(
            F.concat(
                F.array(row(F.col("whole"), 0)),
                F.transform("rest", lambda h: row(h, 1)),
                F.transform("rest", lambda h, i: row(F.xxhash64(h, i), 2)),
            )
        ),
    )


def within_one_edit(one: Column, two: Column) -> Column:
    """Whether two arrays of words differ by at most one word replaced, added or left out."""
    differs = F.array_position(F.zip_with(one, two, lambda x, y: F.coalesce(x != y, F.lit(True))), True).cast("int")
    n, m, rest = F.size(one), F.size(two), F.greatest(F.size(one), F.size(two))
    return (
        F.when(differs == 0, True)
        .when(n == m, F.slice(one, differs + 1, rest) == F.slice(two, differs + 1, rest))
        .when(n == m + 1, F.slice(one, differs + 1, rest) == F.slice(two, differs, rest))
        .when(n + 1 == m, F.slice(one, differs, rest) == F.slice(two, differs + 1, rest))
        .otherwise(False)
    )


def near_repeats(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Keys of the distinct lines that are one word edit away from an earlier line.

    ``distinct`` has ``key``, ``first`` (where the line stands first) and ``halves`` (null: too short to compare).
    """
    halves = distinct.where("halves is not null").select("key", "first.doc_id", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg((F.min("key") != F.max("key")).alias("shared")).where("shared").select("half")
    partners = halves.join(shared, "half", "left_semi").select("key", "doc_id").distinct()
    partners = stored(partners, "line-partners")
    # Only the documents in which such lines stand first are read again.
    holders = broadcast_if_small(partners.select("doc_id").distinct(), BROADCAST_ROWS)
    lines = _lines(join_on_id(docs.select("doc_id", "text"), holders, how="left_semi")).withColumn("key", _key(F.col("line")))
    lines = lines.join(broadcast_if_small(partners.select("key"), BROADCAST_ROWS), "key", "left_semi")
    lines = stored(
        lines.groupBy("key").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.any_value("line").alias("line")), "line-texts"
    )
    # Hashes of the words are enough to build variants from.
    hashed = lines.select("key", "first", F.transform(F.split("line", " "), lambda w: F.xxhash64(w)).alias("words"))
    variants = stored(_variants(hashed), "line-variants")
    earliest = variants.groupBy("variant").agg(
        F.count("*").alias("n"), *(F.min(F.when(F.col("role") == r, F.struct("first", "key"))).alias(f"r{r}") for r in range(3))
    )
    earliest = stored(earliest.where("n > 1").drop("n"), "line-earliest")
    other = F.when(F.col("role") == 0, F.col("r1")).when(F.col("role") == 1, F.col("r0")).otherwise(F.col("r2"))
    pairs = (
        variants.join(earliest, "variant")
        .select("key", "first", other.alias("other"))
        .where("other.first < first")
        .select("key", F.col("other.key").alias("other"))
        .distinct()
    )
    texts = lines.select("key", F.split("line", " ").alias("words"))
    return (
        pairs.join(texts, "key")
        .join(texts.select(F.col("key").alias("other"), F.col("words").alias("others")), "other")
        .where(within_one_edit(F.col("words"), F.col("others")))
        .select("key")
        .distinct()
    )


def repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines`` (that aren't blank), ``repeats`` (numbers of the lines to drop, from 0).

    A line is dropped if the same line stands earlier in the corpus (by ``doc_id``, null first, then by place),
    or if it has at least ``min_words`` words and is one word edit away from an earlier line, dropped or not.
    Case of A-Z and white space don't count. Blank lines are never dropped. Null and empty texts have no
    lines. Rows that repeat a ``doc_id`` with the same text keep their lines together.
    """
    lines = _lines(docs).select(
        "doc_id", "pos", _key(F.col("line")).alias("key"), F.transform(F.split("line", " "), lambda w: F.xxhash64(w)).alias("words")
    )
    halves = F.when(F.size("words") >= min_words, _halves(F.col("words")))
    all_lines = stored(lines.select("doc_id", "pos", "key", halves.alias("halves")), "lines")
    distinct = stored(
        all_lines.groupBy("key").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.any_value("halves").alias("halves"), F.count("*").alias("n")),
        "distinct-lines",
    )
    near = near_repeats(docs, distinct).withColumn("near", F.lit(True))
    # Lines that stand once and have no near repeat need no look at their group.
    drop = distinct.join(near, "key", "left").where("near or n > 1").select("key", "first", "near")
    drop = stored(drop, "repeated-lines")
    repeats = (
        all_lines.select("doc_id", "pos", "key")
        .join(drop, "key")
        .where(F.coalesce("near", F.lit(False)) | (F.struct("doc_id", "pos") > F.col("first")))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("pos")).alias("repeats"))
    )
    counts = all_lines.groupBy("doc_id").agg(F.countDistinct("pos").alias("n_lines"))
    found = join_on_id(counts, repeats)
    return join_on_id(docs.select("doc_id"), found).select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats")
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """The documents with all their columns, their ``text`` without the lines that ``repeated_lines`` names."""
    found = repeated_lines(docs, min_words).where(F.size("repeats") > 0).select("doc_id", F.col("repeats").alias("__repeats"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.coalesce("__repeats", F.array().cast("array<int>")), i))
    joined = join_on_id(docs, found.dropDuplicates(["doc_id"]))
    return joined.withColumn("text", F.when(F.col("text").isNotNull(), F.array_join(kept, "\n"))).drop("__repeats")


def document_line_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Which lines of every row of ``documents`` repeat an earlier line of the table."""
    return repeated_lines(read_table(spark, base, "documents"))
