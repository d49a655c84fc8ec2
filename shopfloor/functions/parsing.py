"""Strict parsing of text fields into typed values, as column expressions.

Every parser returns null instead of failing, so callers can route bad values
to a quarantine and keep the good rows. All of them run inside the JVM as
built-in expressions: a regular expression gates the text, then ``try_cast``
converts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits only, spanning the whole text.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optional sign, digits with an optional point and fraction (at least one
# digit in all), and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Leading or trailing white space: space, tab, line breaks, form feed.
OUTER_SPACE = r"^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """``text`` without leading and trailing white space, tabs included."""
    return F.regexp_replace(text, OUTER_SPACE, "")


def parse_int(text: Column) -> Column:
    """A 32-bit integer from text that is exactly a sign and digits, else null.

    The text is not trimmed, so ``' 5'`` fails; values beyond 32 bits fail too.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """A finite double from trimmed decimal text, else null.

    ``NaN``, infinities, ``'12,50'`` and numbers that overflow a double fail.
    """
    trimmed = strip_space(text)
    value = trimmed.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(trimmed.rlike(DECIMAL_TEXT) & finite, value)


def parse_yes_no(text: Column) -> Column:
    """True for ``y`` and false for ``n`` after trimming and lower-casing, else null."""
    answer = F.lower(strip_space(text))
    return F.when(answer == "y", F.lit(True)).when(answer == "n", F.lit(False))
