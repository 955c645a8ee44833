"""Lenient reading of numbers that arrive as text.

A value counts as a number only when, after surrounding white space is
removed, it is a finite decimal literal (an exponent is allowed). Anything
else, including 'NaN', 'Infinity', '0,512' or '3:35', reads as NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.functions.text import strip_space

# A decimal literal: optional sign, digits with an optional point (or a point
# and digits), optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """NULL, or empty once surrounding white space is removed."""
    c = _as_col(col)
    return c.isNull() | (strip_space(c) == "")


def parse_decimal(col: Column | str) -> Column:
    """The value of a decimal literal, else NULL; may be infinite when it overflows.

    :func:`finite` finishes the reading. Kept apart so a projection of many
    columns can parse each one once and check finiteness in a second
    projection, instead of evaluating the pattern and the cast twice.
    """
    text = strip_space(_as_col(col))
    return F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double"))


def finite(col: Column | str) -> Column:
    """The value when finite, else NULL."""
    c = _as_col(col)
    return F.when(F.abs(c) < F.lit(_INF), c).cast("double")


def round_to_int(col: Column | str) -> Column:
    """A double rounded to the nearest integer, halves away from zero; NULL outside int range."""
    return F.round(_as_col(col), 0).try_cast("int")


def lenient_double(col: Column | str) -> Column:
    """The value of a finite decimal literal, else NULL."""
    return finite(parse_decimal(col))


def lenient_int(col: Column | str) -> Column:
    """A finite decimal literal rounded to the nearest integer, halves away from zero.

    Values outside the integer range read as NULL.
    """
    return round_to_int(lenient_double(col))


def is_unparsable(col: Column | str) -> Column:
    """Present and not blank, yet not a finite decimal literal."""
    c = _as_col(col)
    return ~is_blank(c) & lenient_double(c).isNull()


def has_fraction(col: Column | str) -> Column:
    """Parsable with a non-zero fractional part."""
    d = lenient_double(col)
    return d.isNotNull() & (d != F.floor(d))


def decade_of(year: Column | str) -> Column:
    """The decade of an integer year: 10 * floor(year / 10); NULL stays NULL."""
    y = _as_col(year)
    return (F.floor(y / F.lit(10)) * 10).cast("int")
