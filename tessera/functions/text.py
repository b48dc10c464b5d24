"""String expressions shared by the line parsers and the text distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white space trimmed from fields and used to split texts:
# space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WS = " \t\n\x0b\f\r"
ASCII_WS_CLASS = r"[ \t\n\x0B\f\r]"


def trim_ascii(c: Column) -> Column:
    """Trim ASCII white space (and nothing else) from both ends."""
    return F.btrim(c, F.lit(ASCII_WS))


def is_digits(c: Column) -> Column:
    """True for a non-empty string of decimal digits."""
    return c.rlike(r"^[0-9]+$")


def bigint_digits(c: Column) -> Column:
    """A digit string as BIGINT; NULL unless it is all digits and fits a BIGINT."""
    return F.when(is_digits(c), c.try_cast("bigint"))


def decimal_number(c: Column) -> Column:
    """A finite decimal number (optional sign, digits, optional fraction) as DOUBLE."""
    v = F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), c.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def strip_trailing_ws(text: Column) -> Column:
    """The text without its trailing ASCII white space."""
    return F.regexp_replace(text, ASCII_WS_CLASS + r"+\z", "")


def token_set(text: Column, stripped: Column | None = None) -> Column:
    """The distinct white-space separated tokens of a text, in binary order.

    Every single separator splits, so leading or doubled white space yields an
    empty-string token, while empty tokens at the very end are dropped.  Text
    made only of separators gives the empty set and the empty text gives {''}.
    Case, punctuation and non-ASCII characters are kept as they are.
    ``stripped`` may pass ``strip_trailing_ws(text)`` computed in an earlier
    projection, so it is evaluated once.
    """
    if stripped is None:
        stripped = strip_trailing_ws(text)
    parts = F.split(stripped, ASCII_WS_CLASS, -1)
    only_ws = (F.length(text) > 0) & (F.length(stripped) == 0)
    return F.when(text.isNull(), F.lit(None)).when(
        only_ws, F.array().cast("array<string>")
    ).otherwise(F.array_sort(F.array_distinct(parts)))
