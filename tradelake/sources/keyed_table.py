"""A stored table with one row for each key, kept in buckets, so that a merge rewrites only the buckets it changes.

Keys are hashed to a fixed number of buckets. A merge writes the changed buckets to a new folder, then a new version:
one small file that names the folder of each bucket. Files of earlier versions are never changed, so a merge that fails
leaves the table as it was, and any version can still be read.

    <path>/data/<load>/bucket=<n>/...    rows
    <path>/versions/version=<n>/...      which folder holds each bucket, and the last load merged
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION_COLUMNS = "load string, columns string, buckets int, folders string"


def _folder_numbers(files: Iterable[str], name: str) -> set[int]:
    """The numbers of the folders ``<name>=<number>`` that hold files."""
    return {int(found[1]) for file in files if (found := re.search(rf"/{name}=(\d+)/", file))}


@dataclass(frozen=True)
class Version:
    """State of the table after a merge: ``folders`` has the folder of each bucket that holds rows."""

    number: int = 0
    load: str | None = None
    columns: str | None = None
    buckets: int = 0
    folders: dict[int, str] = field(default_factory=dict)

    def changed_since(self, earlier: Version) -> list[int]:
        """The buckets that were written after ``earlier``."""
        return sorted(b for b, folder in self.folders.items() if earlier.folders.get(b) != folder)


class KeyedTable:
    """The table at ``path``: ``keys`` name a row, and of two rows with one key the greater ``order`` stays.

    Rows of equal key and order must be copies. ``buckets`` counts for a new table only, and is by default the session's
    number of shuffle partitions. One task writes one bucket, so choose it for the grown table: a few hundred MB each.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], buckets: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.order = list(keys), list(order)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def version(self, number: int | None = None) -> Version:
        """A version by its number, by default the last one; version 0 is the empty table before any merge."""
        if number != 0:
            try:
                files = self.spark.read.schema(_VERSION_COLUMNS).parquet(f"{self.path}/versions").inputFiles()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                files = []
            known = _folder_numbers(files, "version")
            number = max(known, default=0) if number is None else number
            if number and number not in known:
                raise ValueError(f"{self.path} has no version {number}")
        if not number:
            return Version()
        row = self.spark.read.schema(_VERSION_COLUMNS).parquet(f"{self.path}/versions/version={number}").head()
        return Version(number, row.load, row.columns, row.buckets, {int(b): f for b, f in json.loads(row.folders).items()})

    def read(self, version: Version | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """Rows of a version (by default the last), of all buckets or of some."""
        version = version or self.version()
        if version.columns is None:
            raise ValueError(f"{self.path} has no rows yet")
        wanted = version.folders if buckets is None else [b for b in buckets if b in version.folders]
        schema = StructType.fromJson(json.loads(version.columns))
        paths = [f"{self.path}/data/{version.folders[b]}/bucket={b}" for b in wanted]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, rows: DataFrame, load: str | None = None, within: Sequence[str] = ()) -> Version:
        """Merge rows into the table and return the version that holds them.

        New keys are added, and known keys take the row of greater order. Only buckets where that changes a row are
        written. A load named like the last one merged is a repetition and is skipped; an unnamed one that brings nothing
        new leaves the version as it is.

        A load may hold any number of rows for a key. Where its rows of equal key and order differ, the columns ``within``
        tell them apart: the greatest stays. They are not stored.
        """
        last = self.version()
        if load is not None and load == last.load:
            return last
        count = last.buckets or self.buckets
        folder = uuid.uuid4().hex
        if last.columns is None:
            latest = self._latest(rows, count, within)
            self._write(latest, folder)
            return self._commit(last, latest.drop("bucket").schema.json(), count, load, folder, self._buckets_in(folder))
        # The load is written once, as it comes: finding what it changes and merging it both read it.
        staged = f"{self.path}/data/{folder}-load"
        rows.withColumn("bucket", self._bucket(count)).write.parquet(staged)
        new = self.spark.read.parquet(staged)
        arrived = [row.bucket for row in new.select("bucket").distinct().collect()]  # at most all buckets
        if arrived:
            stored = self.read(last, arrived)
            known = stored.select(*self.keys, F.struct(*self.order).alias("__known"))
            same_key = [new[k].eqNullSafe(known[k]) for k in self.keys]
            newer = new.join(known, same_key, "left").where(F.col("__known").isNull() | (F.struct(*(new[c] for c in self.order)) > F.col("__known")))
            changed = [row.bucket for row in newer.select(new["bucket"]).distinct().collect()]  # at most all buckets
            if changed:
                kept = self.read(last, changed).withColumns({c: F.lit(None) for c in within})
                both = kept.unionByName(new.where(F.col("bucket").isin(changed)).drop("bucket"))
                self._write(self._latest(both, count, within), folder)
                return self._commit(last, last.columns, count, load, folder, changed)
        return last if load is None else self._commit(last, last.columns, count, load, folder, [])

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(count)).cast("int")

    def _latest(self, rows: DataFrame, count: int, within: Sequence[str] = ()) -> DataFrame:
        """The latest row of each key with its bucket, in the task that writes the bucket.

        Rows move once, and one sort serves both the choice and the files.
        """
        newest_first = Window.partitionBy("bucket", *self.keys).orderBy(*(F.desc(c) for c in (*self.order, *within)))
        placed = rows.withColumn("bucket", self._bucket(count)).repartitionById(count, "bucket")
        latest = placed.withColumn("__nth", F.row_number().over(newest_first)).where("__nth = 1").drop("__nth", *within)
        return latest.select(*self.keys, *(c for c in latest.columns if c not in self.keys))

    def _write(self, latest: DataFrame, folder: str) -> None:
        latest.write.partitionBy("bucket").parquet(f"{self.path}/data/{folder}")

    def _buckets_in(self, folder: str) -> list[int]:
        """The buckets that a write has filled, from the names of its files."""
        return sorted(_folder_numbers(self.spark.read.schema("bucket int").parquet(f"{self.path}/data/{folder}").inputFiles(), "bucket"))

    def _commit(self, last: Version, columns: str, count: int, load: str | None, folder: str, changed: list[int]) -> Version:
        """Write the next version. Where another merge has written it meanwhile, this fails and the table stays as it is."""
        done = Version(last.number + 1, load, columns, count, last.folders | {b: folder for b in changed})
        values = (F.lit(load).cast("string"), F.lit(columns), F.lit(count), F.lit(json.dumps(done.folders)))
        names = ("load", "columns", "buckets", "folders")
        row = self.spark.range(1, numPartitions=1).select(*(value.alias(name) for value, name in zip(values, names)))
        row.write.parquet(f"{self.path}/versions/version={done.number}")
        return done
