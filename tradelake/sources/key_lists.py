"""Key lists: plain-text files holding one id or URL per line, or ids separated by white space.

Reading is ``spark.read.text`` (splittable, one row per line); cleanup is native
expressions on those rows, so a list of any size is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.text import utrim


def scan_key_list(lines: DataFrame, split: bool = False, value_col: str = "value") -> DataFrame:
    """Keys of text lines: one per line, or one per white-space token with ``split``.

    Keys are trimmed of Unicode white space; blanks are dropped and duplicates kept.
    Other columns of ``lines`` (such as the file a line came from) are carried along.
    """
    others = [c for c in lines.columns if c != value_col]
    if split:
        tokens = F.split(utrim(F.col(value_col)), r"(?U)\s+")
        keyed = lines.select(*others, F.explode(tokens).alias("key"))
    else:
        keyed = lines.select(*others, utrim(F.col(value_col)).alias("key"))
    return keyed.where(F.col("key").isNotNull() & (F.col("key") != ""))


def read_key_list(spark: SparkSession, paths: str | list[str], split: bool = False) -> DataFrame:
    """Read key-list files into ``(file_path, key)`` rows."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_path"), "value")
    return scan_key_list(lines, split=split)
