"""A stored table that staged CSV files and JSON-lines shards are appended to, each file once.

Every import writes its records to a folder of its own, good and rejected ones apart, and then, as its last step, the list of files it took.
Readers only see imports that have such a list. So an import that fails halfway leaves no trace in the table, and the next
one takes its files again. Run one import at a time.

    <path>/records/load=<import>/rejected=<yes or no>/...
    <path>/files/load=<import>/...
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradelake.functions.literals import python_literal_to_json
from tradelake.sources.files import CORRUPT, scan_jsonl_shards

def _by_header(spark: SparkSession, files: Iterable[str]) -> dict[tuple[str, ...], list[str]]:
    """The CSV files by their column names. Spark gives all files of one read the same columns in the same order."""
    start = spark.read.text(list(files)).where("_metadata.file_block_start = 0 and value <> ''")
    lines = start.select(F.col("_metadata.file_path").alias("staged_file"), "value", F.monotonically_increasing_id().alias("place"))
    first = lines.groupBy("staged_file").agg(F.min_by("value", "place").alias("line"))
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, line in first.collect():  # one line a file
        groups.setdefault(tuple(next(csv.reader([line.lstrip("\ufeff")]))), []).append(unquote(file))
    return groups


def _csv_records(spark: SparkSession, header: tuple[str, ...], files: list[str], columns: Mapping[str, str]) -> DataFrame:
    """Records of files with one header. Nested values are Python literals; one that doesn't decode makes its record a reject."""
    schema = StructType([StructField(name, StringType()) for name in (*header, CORRUPT)])
    options = {"header": True, "multiLine": True, "escape": '"', "columnNameOfCorruptRecord": CORRUPT, "columnPruning": False}
    found = spark.read.schema(schema).options(**options).csv(files).select("*", F.col("_metadata.file_path").alias("staged_file"))
    nested = [name for name, kind in columns.items() if kind != "string" and name in header]
    found = found.withColumns({f"__{name}": python_literal_to_json(F.col(name)) for name in nested})
    values = {name: F.from_json(f"__{name}", columns[name]) for name in nested}
    broken = [F.when(F.col(f"__{name}").isNotNull() & value.isNull(), F.col(name)) for name, value in values.items()]
    line = F.coalesce(F.col(CORRUPT), *broken).alias("line")
    kept = [values.get(name, F.col(name) if name in header else F.lit(None)).cast(kind).alias(name) for name, kind in columns.items()]
    return found.select(F.lit("csv").alias("staged_as"), "staged_file", line, *kept)


def staged_records(spark: SparkSession, csv_files: list[str], jsonl_files: list[str], columns: Mapping[str, str]) -> DataFrame:
    """All records of the files, with the given columns (name and type) matched by name.

    Text is taken as it stands, and missing text is ''. ``line`` has the text of a record that doesn't decode, else NULL.
    """
    parts = [_csv_records(spark, header, files, columns) for header, files in (_by_header(spark, csv_files) if csv_files else {}).items()]
    if jsonl_files:
        schema = ", ".join(f"`{name}` {kind}" for name, kind in columns.items())
        shards = scan_jsonl_shards(spark, jsonl_files, schema, file_column="staged_file")
        parts.append(shards.select(F.lit("jsonl").alias("staged_as"), "staged_file", F.col(CORRUPT).alias("line"), *columns))
    if not parts:
        return spark.createDataFrame([], "staged_as string, staged_file string, line string, " + ", ".join(f"`{n}` {k}" for n, k in columns.items()))
    found = reduce(DataFrame.unionByName, parts)
    return found.withColumns({name: F.coalesce(name, F.lit("")) for name, kind in columns.items() if kind == "string"})


class StagedTable:
    """The table at ``path`` with the given columns (name and type, ``string`` or a nested one)."""

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self.spark, self.path, self.columns = spark, path.rstrip("/"), dict(columns)

    def _part(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def files(self) -> DataFrame:
        """The imported files, with the ``load`` that took them."""
        return self._part("files", "staged_file string, load string")

    def _records(self, rejected: str) -> DataFrame:
        columns = ", ".join(f"`{name}` {kind}" for name, kind in self.columns.items())
        found = self._part("records", f"staged_as string, staged_file string, line string, {columns}, load string, rejected string")
        return found.where(F.col("rejected") == rejected).join(self.files().select("load").distinct(), "load", "left_semi")

    def read(self) -> DataFrame:
        """All imported records: ``staged_as`` (``csv`` or ``jsonl``), ``staged_file`` and the table's columns."""
        return self._records("no").select("staged_as", "staged_file", *self.columns)

    def rejects(self) -> DataFrame:
        """The records of imported files that don't decode: ``staged_as``, ``staged_file`` and ``line``."""
        return self._records("yes").select("staged_as", "staged_file", "line")

    def _new(self, paths: str | list[str] | None) -> list[str]:
        """The files under the paths that no import has taken. Spark lists them on its driver for every read, too."""
        found = self.spark.read.text(paths).inputFiles() if paths else []
        if not found:
            return []
        listed = self.spark.createDataFrame([(unquote(file),) for file in found], "staged_file string")
        return [file for file, in listed.join(self.files(), "staged_file", "left_anti").collect()]

    def append(self, csv_paths: str | list[str] | None = None, jsonl_paths: str | list[str] | None = None) -> int:
        """Import the files that aren't in the table yet, and return how many these are."""
        csv_files, jsonl_files = self._new(csv_paths), self._new(jsonl_paths)
        files = csv_files + jsonl_files
        if files:
            load = f"load=import-{uuid.uuid4().hex}"
            found = staged_records(self.spark, csv_files, jsonl_files, self.columns)
            found = found.withColumn("rejected", F.when(F.col("line").isNull(), "no").otherwise("yes"))
            found.write.partitionBy("rejected").parquet(f"{self.path}/records/{load}")
            taken = self.spark.createDataFrame([(file,) for file in files], "staged_file string")
            taken.coalesce(1).write.parquet(f"{self.path}/files/{load}")
        return len(files)
