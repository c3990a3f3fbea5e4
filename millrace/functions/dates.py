"""Year and month extraction from unvalidated date text.

Dates are never validated as calendar dates. The year is the text before the
first hyphen, kept verbatim ("text year") or read as an integer after trimming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.fields import as_column
from millrace.functions.numbers import parse_integer

# A date written as YYYY-MM-DD in digits.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def year_text(date: str | Column) -> Column:
    """Text before the first '-', or the whole text when there is none."""
    return F.substring_index(as_column(date), "-", 1)


def year_int(year: str | Column) -> Column:
    """A text year as an int: trimmed, base 10, else null ('01' is year 1)."""
    return parse_integer(year)


def decade(year: str | Column) -> Column:
    """Start of the decade, rounding toward minus infinity (1907 -> 1900, -5 -> -10)."""
    y = as_column(year)
    return (y - F.pmod(y, F.lit(10))).cast("int")


def iso_month(date: str | Column) -> Column:
    """The month of a YYYY-MM-DD date, null for any other shape."""
    d = as_column(date)
    return F.when(d.rlike(ISO_DATE), F.substr(d, F.lit(6), F.lit(2)).cast("int"))
