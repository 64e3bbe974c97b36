"""Lenient parsing of dates and numbers exported as text.

Values that do not follow the expected notation become NULL instead of
failing the job, so one bad row never stops a load.  The rules are strict on
purpose: ``1,5``, ``inf``, ``1d`` or ``3 pcs`` are rejected rather than
guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import normalize_text

# yyyy-M-d: four-digit year, month and day of one or two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Plain decimal notation: optional sign, digits with an optional fraction (or a
# bare fraction such as .05), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def date_from_text(text: Column) -> Column:
    """Parse already normalised text as a yyyy-M-d date naming a real calendar day, else NULL.

    The year 0000 does not exist in the Gregorian calendar and is rejected.
    """
    valid = text.rlike(ISO_DATE_PATTERN) & ~text.startswith("0000")
    return F.when(valid, F.try_to_date(text, "yyyy-M-d"))


def double_from_text(text: Column) -> Column:
    """Parse already normalised text in plain decimal notation as a double, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def lenient_date(col: Column | str) -> Column:
    """Parse raw text as a yyyy-M-d date naming a real calendar day, else NULL."""
    return date_from_text(normalize_text(col))


def lenient_double(col: Column | str) -> Column:
    """Parse raw text in plain decimal notation as a double, else NULL."""
    return double_from_text(normalize_text(col))
