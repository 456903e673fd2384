"""Text cleaning on Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters that Python's str.strip() removes (str.isspace):
# tab, newline, vertical tab, form feed, carriage return, the four information
# separators U+001C..U+001F, space, NEL U+0085, no-break space U+00A0, Ogham
# space U+1680, the spaces U+2000..U+200A, line and paragraph separators
# U+2028 and U+2029, narrow no-break space U+202F, medium math space U+205F and
# ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex class for the same set, used where a split on white space is needed.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE) + "]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner space is kept."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Trim Unicode white space, then lower-case by full Unicode rules.

    Null stays null and '' stays ''.  Idempotent.
    """
    return F.lower(strip_ws(c))


def is_blank(c: Column | str) -> Column:
    """True when the text is null or holds only white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def contains_any(c: Column | str, words: list[str] | tuple[str, ...]) -> Column:
    """True when the text contains any of ``words`` as a substring."""
    c = _col(c)
    out = F.lit(False)
    for w in words:
        out = out | c.contains(w)
    return out


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values in ``columns``: equal for equal rows, nulls and list order included."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def word_set(c: Column | str) -> Column:
    """Distinct non-empty pieces of the text split on white space."""
    parts = F.split(_col(c), WHITESPACE_CLASS + "+")
    return F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))
