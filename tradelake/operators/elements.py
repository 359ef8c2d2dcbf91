"""Pages as their elements: one nested array a page, or one row an element.

Pages are tokenized in Arrow batches with ``mapInArrow``, where they are read. ``with_elements`` keeps all elements of a
page on its row, so that what a job asks of one page needs no exchange. ``element_table`` spreads them to rows. Filter
pages and select columns before calling: Catalyst cannot push work through the Python stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions import html_elements
from tradelake.session import scratch_dir

# Ship the tokenizer by value so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(html_elements)

_FIELDS = {
    "pos": pa.int32(),
    "end_pos": pa.int32(),
    "parent_pos": pa.int32(),
    "depth": pa.int32(),
    "path": pa.list_(pa.int32()),
    "path_tags": pa.list_(pa.string()),
    "tag": pa.string(),
    "attrs": pa.map_(pa.string(), pa.string()),
    "text_nodes": pa.list_(pa.string()),
    "inner_html": pa.string(),
    "own_text": pa.list_(pa.string()),
}
_FIELDS_SQL = {
    "pos": "int", "end_pos": "int", "parent_pos": "int", "depth": "int", "path": "array<int>", "path_tags": "array<string>", "tag": "string",
    "attrs": "map<string,string>", "text_nodes": "array<string>", "inner_html": "string", "own_text": "array<string>",
}

# Pages are handed back to Spark once they have so many elements together.
ELEMENTS_PER_BATCH = 50_000


def _tokenizer(html_col: str, tags, text_tags, html_tags, own_text: bool, names: Iterable[str] = tuple(_FIELDS)):
    """A function from Arrow batches of pages to runs of pages: their rows, elements a page, and element columns."""
    tag_set = None if tags is None else frozenset(tags)
    html_set = frozenset(html_tags or ())
    text_set = None if text_tags is None else frozenset(text_tags)
    extract, fields, enough = html_elements.element_columns, {name: _FIELDS[name] for name in names}, ELEMENTS_PER_BATCH

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int], list[pa.Array]]]:
        for batch in batches:
            start, found, counts, total = 0, {name: [] for name in fields}, [], 0
            for row, html in enumerate(batch.column(html_col), 1):
                elements = extract(html.as_py(), tag_set, text_set, html_set, False, own_text, fields)
                for name, values in elements.items():
                    found[name] += values
                counts.append(len(values))
                total += len(values)
                if total >= enough or row == batch.num_rows:
                    if "attrs" in found:
                        found["attrs"] = [list(attrs.items()) for attrs in found["attrs"]]
                    yield batch.slice(start, row - start), counts, [pa.array(found[name], kind) for name, kind in fields.items()]
                    start, found, counts, total = row, {name: [] for name in fields}, [], 0

    return tokenize


def with_elements(
    pages: DataFrame,
    tags: Iterable[str] | None = None,
    text_tags: Iterable[str] | None = None,
    html_tags: Iterable[str] | None = None,
    own_text: bool = False,
    html_col: str = "html",
    fields: Iterable[str] = tuple(_FIELDS),
) -> DataFrame:
    """``pages`` with the column ``elements`` in place of the markup: the page's elements in document order.

    An element has its position and that of its last descendant and parent, its ancestor path, tag, attributes and text
    nodes. ``tags`` limits the elements, ``text_tags`` those that carry text
    (text is repeated on every requesting ancestor, so ask only for what is read), and
    ``html_tags`` those that carry their re-serialized inner HTML. ``own_text`` adds every
    element's direct text children, which (unlike descendant text) never repeats. ``fields`` names
    what is kept of an element: most time goes into what it holds, so ask only for what is read. A null page has no elements.
    """
    names = list(fields)
    tokenize = _tokenizer(html_col, tags, text_tags, html_tags, own_text, names)
    kept = [c for c in pages.columns if c != html_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, counts, columns in tokenize(batches):
            ends = pa.array([0, *accumulate(counts)], pa.int32())
            elements = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, names=names))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), elements], names=[*kept, "elements"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != html_col]
    element = ", ".join(f"{name}: {_FIELDS_SQL[name]}" for name in names)
    return pages.mapInArrow(run, ", ".join([*schema, f"elements array<struct<{element}>>"]))


def element_table(
    pages: DataFrame,
    tags: Iterable[str] | None = None,
    text_tags: Iterable[str] | None = None,
    html_tags: Iterable[str] | None = None,
    own_text: bool = False,
    id_col: str = "page_id",
    html_col: str = "html",
) -> DataFrame:
    """One row per element of every page, with the page's id as ``page_id``; arguments as for ``with_elements``."""
    tokenize = _tokenizer(html_col, tags, text_tags, html_tags, own_text)
    names = ["page_id", *_FIELDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, counts, columns in tokenize(batches):
            own = pa.array([row for row, n in enumerate(counts) for _ in range(n)], pa.int32())
            yield pa.RecordBatch.from_arrays([rows.column("page_id").take(own), *columns], names=names)

    schema = ", ".join(f"{name}: {kind}" for name, kind in _FIELDS_SQL.items())
    return pages.select(F.col(id_col).alias("page_id"), html_col).mapInArrow(run, f"page_id: bigint, {schema}")


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once a row.

    Catalyst may put the expression of a column where it is used. Inside the function of ``filter`` or ``transform`` it
    would then be evaluated again for every item; it doesn't move expressions out of a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*(column.alias(name) for name, column in columns.items())))))


# The columns that table extraction and page windows read.
TABLE_COLUMNS = ("page_id", "pos", "path", "path_tags", "tag", "attrs", "text_nodes")

# About so many elements go to one task, so that its windows need no more memory as the pages grow in number.
ELEMENTS_PER_TASK = 200_000


def stored_once(el: DataFrame, key: str = "page_id", columns: tuple[str, ...] | None = None) -> DataFrame:
    """An element table written once to reliable storage and hash-partitioned by page.

    For jobs whose branches each read the element table: Catalyst cannot share the
    Python stage between branches that filter it differently, so without this every
    branch would tokenize the pages again. The copy lives in the session's checkpoint
    folder (``spark.checkpoint.dir``, shared storage on a cluster), which also cuts the
    lineage so a lost executor costs a re-read, not a re-parse. Partitioning by page
    lets per-page windows and aggregates run without another shuffle; there are more partitions the more elements there
    are. ``columns`` keeps only the columns the job reads, so less is written and read back.
    """
    spark = el.sparkSession
    if columns is not None:
        el = el.select(*columns)
    path = scratch_dir(spark, "elements")
    el.write.parquet(path)
    el = spark.read.schema(el.schema).parquet(path)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), el.count() // ELEMENTS_PER_TASK)
    return el.repartition(tasks, key)
