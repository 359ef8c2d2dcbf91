"""Python literal text (``repr`` of lists, dicts, strings, numbers, ``None``/``True``/``False``) as JSON.

Staged tables saved nested values with Python's ``str()``, for example
``[{'label': 'Exhibition', 'checked': True}, ['a', "it's"]]``. Spark's ``from_json`` takes
single-quoted strings but not ``None``, ``True``, ``False`` or ``\\xNN`` escapes, and
those words may also appear inside strings. So the text is cut into quoted strings and
the stretches between them (one regex, native), each string is rewritten as a JSON
string and the keywords are replaced only between strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.text import col_of

# A single- or double-quoted Python string (with backslash escapes), or a run outside strings.
_TOKEN = r"""(?s)'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|[^'"]+"""
# Stands in for an escaped backslash while other escapes are rewritten; a Unicode noncharacter.
_HOLD = "\uffff"


def _string_to_json(tok: Column) -> Column:
    """A quoted Python string token as a double-quoted JSON string."""
    inner = F.substring(tok, F.lit(2), F.length(tok) - 2)
    s = F.replace(inner, F.lit("\\\\"), F.lit(_HOLD))
    s = F.replace(s, F.lit("\\'"), F.lit("'"))
    s = F.regexp_replace(s, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    s = F.regexp_replace(s, '(?<!\\\\)"', '\\\\"')
    s = F.replace(s, F.lit(_HOLD), F.lit("\\\\"))
    return F.concat(F.lit('"'), s, F.lit('"'))


def _bare_to_json(tok: Column) -> Column:
    s = F.regexp_replace(tok, r"\bNone\b", "null")
    s = F.regexp_replace(s, r"\bTrue\b", "true")
    return F.regexp_replace(s, r"\bFalse\b", "false")


def _keyword_outside_strings(word: str) -> str:
    """A regex for ``word`` outside quoted strings. ``\\G`` chains each match to the previous
    one and the possessive prefix steps over whole strings, so one pass is linear."""
    head, rest = word[0], word[1:]
    return (r"\G((?:'[^']*'|\"[^\"]*\"|[^'\"" + head + r"]|" + head + r"(?!" + rest + r"\b))*+)\b" + word + r"\b")


def _simple_to_json(text: Column) -> Column:
    """Text with no backslash: its strings hold no escapes, and ``from_json`` reads single- and
    double-quoted strings as they are, so only the keywords between strings change."""
    s = text
    for word, value in (("None", "null"), ("True", "true"), ("False", "false")):
        s = F.regexp_replace(s, _keyword_outside_strings(word), "$1" + value)
    return s


def python_literal_to_json(c: str | Column) -> Column:
    """JSON text for a Python literal; NULL for NULL or blank text.

    Text without backslashes (nearly all of it) takes three linear regex passes; the rest
    is cut into string and non-string tokens that are rewritten one by one.
    """
    text = col_of(c)
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    as_json = F.transform(tokens, lambda t: F.when(F.substring(t, 1, 1).isin("'", '"'), _string_to_json(t))
                          .otherwise(_bare_to_json(t)))
    blank = text.isNull() | (F.regexp_replace(text, r"(?U)\s", "") == "")
    general = F.when(F.contains(text, F.lit("\\")), F.array_join(as_json, "")).otherwise(_simple_to_json(text))
    return F.when(~blank, general)


def restore_literal(c: str | Column, schema: str) -> Column:
    """Parse a Python literal column into ``schema``; NULL when blank or undecodable."""
    return F.from_json(python_literal_to_json(c), schema)
