"""Numeric parsing, rounding and bucketing on Columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitforge.functions.text import strip_ws

# Missing-value tokens of a CSV field, compared exactly (pandas' default set):
# '', NA, N/A, n/a, NaN, nan, -NaN, -nan, null, NULL, None, <NA>, #N/A,
# #N/A N/A, #NA, 1.#IND, -1.#IND, 1.#QNAN, -1.#QNAN
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "null", "NULL",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# A decimal number: optional sign, digits with an optional '.' fraction, an
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def null_if_missing(c: Column) -> Column:
    """Null when the field is null or one of the missing-value tokens."""
    return F.when(c.isin(list(NA_TOKENS)), F.lit(None).cast("string")).otherwise(c)


def is_missing(c: Column) -> Column:
    return c.isNull() | c.isin(list(NA_TOKENS))


def parse_decimal(c: Column) -> Column:
    """Read text as a double: missing tokens and non-numbers become null.

    No missing-value token matches the decimal pattern, so the pattern test
    alone turns them to null.
    """
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, ties to even, on the binary value."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def bucketize(c: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed buckets: below bounds[0] -> labels[0], ..., else labels[-1].

    Null falls through to the last label, like an if/elif chain with an else.
    """
    assert len(labels) == len(bounds) + 1
    out = None
    for b, lab in zip(bounds, labels):
        cond = c < F.lit(float(b))
        out = F.when(cond, F.lit(lab)) if out is None else out.when(cond, F.lit(lab))
    return out.otherwise(F.lit(labels[-1]))
