"""Text helpers that behave the same for every Unicode blank.

Spark's ``trim`` only strips the ASCII space, but scraped text carries tabs,
no-break spaces and other separators. These helpers use one explicit class of
white space: the characters Python's ``str.split()`` treats as blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as a Java regex character class: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators,
# space, next line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \u0085\u00A0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000]"
)

# The same white space characters as a plain string, for character-set trims.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional point, or a
# point followed by digits. No exponent, no thousands separators.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip Unicode white space from both ends; null stays null.

    A character-set trim (``btrim``), with no regular expression per value.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def norm_name(c: Column | str) -> Column:
    """Trimmed, lower-cased name: the join and grouping form of a label."""
    return F.lower(utrim(c))


def tokens(c: Column | str) -> Column:
    """Array of white-space separated tokens; empty array for blank text."""
    t = utrim(c)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.split(t, f"{WHITESPACE}+")
    )


def first_token(c: Column | str) -> Column:
    """First white-space token, null when the text is null or blank."""
    return F.try_element_at(tokens(c), F.lit(1))


def last_token(c: Column | str) -> Column:
    """Last white-space token, null when the text is null or blank."""
    return F.try_element_at(tokens(c), F.lit(-1))


def is_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number (see DECIMAL_PATTERN)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def to_decimal(c: Column | str) -> Column:
    """Read text as a double when it is a plain decimal number, else null."""
    c = _col(c)
    return F.when(is_decimal(c), c.try_cast("double"))


def to_integer(c: Column | str) -> Column:
    """Read text as an int when it is an integer that fits, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))
