"""Date and timestamp parsing for landed text, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.text import col_of, utrim

_AUDIT_TS = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
_PROSE_DATE = r"(?U)([0-9]{1,2})\s*tháng\s*([0-9]{1,2})\s*năm\s*([0-9]{4})"


def parse_dmy(c: str | Column) -> Column:
    """Day/month/four-digit-year text to a date.

    The text is trimmed of Unicode white space first; one or two digits are accepted
    for day and month. Blank, malformed and impossible dates (31/02/2024) give NULL.
    """
    text = utrim(c)
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(text, "d/M/yyyy"))


def parse_audit_timestamp(c: str | Column) -> Column:
    """Audit time such as ``04/04/2023 20:46:18 PM`` to TIMESTAMP_NTZ.

    The trailing AM/PM marker is meaningless (the clock is already 24-hour), so the
    last three characters are dropped before parsing. Invalid text gives NULL.
    """
    c = col_of(c)
    text = F.left(c, F.greatest(F.length(c) - 3, F.lit(0)))
    parts = [F.regexp_extract(text, _AUDIT_TS, i) for i in range(1, 7)]
    ok = text.rlike(_AUDIT_TS)
    y, mo, d, h, mi, s = [p.cast("int") for p in (parts[2], parts[1], parts[0], parts[3], parts[4], parts[5])]
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    return F.when(ok & (s < 60), ts)


def prose_date(c: str | Column) -> Column:
    """First ``D tháng M năm YYYY`` in the text, formatted ``dd-MM-yyyy``.

    NULL when there is no match or the match is not a real date; use
    :func:`prose_date_found` to tell those two apart.
    """
    c = col_of(c)
    d = F.regexp_extract(c, _PROSE_DATE, 1).cast("int")
    m = F.regexp_extract(c, _PROSE_DATE, 2).cast("int")
    y = F.regexp_extract(c, _PROSE_DATE, 3).cast("int")
    day = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(prose_date_found(c), F.date_format(day, "dd-MM-yyyy"))


def prose_date_found(c: str | Column) -> Column:
    """True when the text holds a ``D tháng M năm YYYY`` pattern, valid or not."""
    return F.coalesce(col_of(c).rlike(_PROSE_DATE), F.lit(False))
