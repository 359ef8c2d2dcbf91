"""Tariff code repair and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.text import col_of


def fix_code(c: str | Column) -> Column:
    """Repair a code that lost its leading zero: NULL becomes '', odd lengths get one '0'."""
    c = F.coalesce(col_of(c), F.lit(""))
    return F.when(F.length(c) % 2 == 1, F.concat(F.lit("0"), c)).otherwise(c)


def heading_of(c: str | Column) -> Column:
    """First four characters as ``NN.NN``; NULL when the code is shorter than four characters."""
    c = col_of(c)
    return F.when(
        F.length(c) >= 4, F.concat(F.substring(c, 1, 2), F.lit("."), F.substring(c, 3, 2))
    )


def pad_request_key(c: str | Column, width: int = 10) -> Column:
    """Right-pad a code with '0' to the width used as a measure request key (never truncates)."""
    c = col_of(c)
    return F.when(F.length(c) >= width, c).otherwise(F.rpad(c, width, "0"))
