"""Carrier-name normalisation and numbering-plan lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of names and numbers: space, tab, line
# feed, vertical tab, form feed, carriage return, the no-break space U+00A0 that
# some switches append to carrier names, figure and narrow no-break spaces, and
# the byte-order mark.
EDGE_SPACE = " \t\n\u000b\f\r\u00a0\u2007\u202f\ufeff"


def strip_spaces(text: Column) -> Column:
    """Text with white space (no-break space included) removed at both ends."""
    return F.trim(text, F.lit(EDGE_SPACE))


def carrier_key(name: Column) -> Column:
    """Matching key of a carrier name: trimmed and lower-cased."""
    return F.lower(strip_spaces(name))


def ten_digit_number(number: Column) -> Column:
    """The trimmed number if it is exactly ten digits, else NULL."""
    trimmed = strip_spaces(number)
    return F.when(trimmed.rlike(r"^[0-9]{10}$"), trimmed)


def number_prefix(number: Column) -> Column:
    """First three digits of a ten-digit number, else NULL."""
    return F.substring(ten_digit_number(number), 1, 3)


def prefix_of_checked(number: Column) -> Column:
    """First three digits of a number already checked by ``ten_digit_number``."""
    return F.substring(number, 1, 3)
