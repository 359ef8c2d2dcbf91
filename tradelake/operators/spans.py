"""Assign ordered lines to marker spans without gathering a whole document into one task.

A span is ``[start, end)`` in line positions of one document. Spans are cut into
fixed-width position bins and lines are equi-joined to them on ``(doc_id, bin)``, then
filtered to the span. This spreads one very long document over many tasks, and the
candidate pairs per bin are bounded by the bin width times the spans overlapping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BIN = 32


def assign_lines_to_spans(
    lines: DataFrame,
    spans: DataFrame,
    bin_width: int = DEFAULT_BIN,
    doc_col: str = "doc_id",
) -> DataFrame:
    """Join ``lines(doc_id, pos, ...)`` to ``spans(doc_id, start, end, ...)`` where start <= pos < end.

    ``end`` must be set (use the document's last position + 1 for open spans).
    Returns the span columns plus the line's ``pos`` and other columns.
    """
    span_bins = spans.withColumn(
        "__bin",
        F.explode(F.sequence(F.floor(F.col("start") / bin_width), F.floor((F.col("end") - 1) / bin_width))),
    )
    line_cols = [c for c in lines.columns if c != doc_col]
    binned = lines.select(
        F.col(doc_col).alias("__doc"), *line_cols, F.floor(F.col("pos") / bin_width).alias("__lbin")
    )
    joined = span_bins.join(
        binned,
        (span_bins[doc_col] == binned["__doc"]) & (span_bins["__bin"] == binned["__lbin"]),
        "inner",
    ).where((F.col("pos") >= F.col("start")) & (F.col("pos") < F.col("end")))
    return joined.drop("__doc", "__bin", "__lbin")
