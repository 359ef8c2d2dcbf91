"""Shared DuckDB expressions for the reference SQL kept beside each job.

The reference SQL states what a job returns over the landed tables (registered as
views under their table names), independently of the Spark plan, so tests can
compare the two.
"""


def utrim(x: str) -> str:
    """Trim Unicode white space from both ends."""
    return rf"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def dmy(x: str) -> str:
    """Trimmed day/month/four-digit-year text as DATE; NULL when blank, malformed or impossible."""
    t = utrim(x)
    return rf"(CASE WHEN {t} ~ '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$' THEN try_strptime({t}, '%d/%m/%Y')::DATE END)"


def audit_ts(x: str) -> str:
    """Audit time with its last three characters dropped, read as d/M/yyyy H:m:s."""
    t = f"left({x}, greatest(length({x}) - 3, 0))"
    pattern = r"'^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$'"
    return f"(CASE WHEN {t} ~ {pattern} THEN try_strptime({t}, '%d/%m/%Y %H:%M:%S') END)"


def fixed_code(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN '' WHEN length({x}) % 2 = 1 THEN '0' || {x} ELSE {x} END)"


def latest(table: str, keys: str, order: str, cols: str = "*") -> str:
    """Rows of ``table`` that are first per ``keys`` under ``order`` (descending for latest)."""
    return (
        f"(SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS __rn "
        f"FROM {table}) WHERE __rn = 1)"
    )
