"""Column expressions and storage helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.session import scratch_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: The characters of ASCII that stand between words. Java looks characters that are listed one by one up in a table, but
#: compares each character of a text with one range after the other, which takes several times as long.
_BETWEEN_WORDS = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())

#: A word: letters and digits of ASCII, and every character beyond ASCII.
WORD = f"[^{_BETWEEN_WORDS}]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` does the same for a text of ASCII characters only, and much faster than
    ``translate``; a text is such a one when it has as many characters as bytes.
    """
    return F.when(F.char_length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def words(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case. A null text has none."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def count_words(text: Column) -> Column:
    """How many words ``words`` finds."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD))


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    This cuts lineage: what follows survives the loss of any executor without
    computing ``df`` again, and every branch that reads the table sees the same rows.
    Parquet writers and readers hold many rows at once; where rows have megabytes each, ``rows_per_file`` limits them.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_on_id(left: DataFrame, right: DataFrame, id_col: str = "doc_id", how: str = "left") -> DataFrame:
    """Join ``right``, which has one row for each id, to every row of ``left``. A null id matches a null id."""
    key = f"__{id_col}"
    joined = left.join(right.withColumnRenamed(id_col, key), left[id_col].eqNullSafe(F.col(key)), how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(key)
