"""Text cleanup expressions, all native Spark so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Java regex with UNICODE_CHARACTER_CLASS, so \s also matches NBSP and other Unicode spaces.
_ANY_SPACE_RUN = r"(?U)\s+"
# The characters that it matches.
_SPACES = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Trim Unicode white space (NBSP included) from both ends; Spark's trim only removes spaces."""
    return F.btrim(col_of(c), F.lit(_SPACES))


def collapse_space(c: str | Column) -> Column:
    """Turn every run of Unicode white space into one space, then trim."""
    return utrim(F.regexp_replace(col_of(c), _ANY_SPACE_RUN, " "))


def strip_controls(c: str | Column) -> Column:
    """Delete CR, LF, TAB and NBSP, then trim."""
    return utrim(F.translate(col_of(c), "\r\n\t\u00a0", ""))


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL, '' or all-white-space text; the trimmed value otherwise."""
    t = utrim(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def is_empty(c: str | Column) -> Column:
    """True when the value is NULL or ''."""
    c = col_of(c)
    return c.isNull() | (c == "")


def first_filled(*cols: str | Column) -> Column:
    """The first value that is neither NULL nor '', else NULL."""
    return F.coalesce(*[F.nullif(col_of(c), F.lit("")) for c in cols])


def extension(path: str | Column) -> Column:
    """Text after the last '.', or NULL when there is no dot."""
    p = col_of(path)
    return F.when(F.instr(p, ".") > 0, F.substring_index(p, ".", -1))


def base_name(path: str | Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_of(path), "/", -1)
