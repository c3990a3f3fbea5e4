"""Number parsing and rendering.

A numeric field is valid when, trimmed of surrounding white space (every
character up to U+0020), it is a finite decimal number: optional sign, digits with
an optional point, an optional exponent and an optional one-letter suffix f, F, d
or D. Empty text, NaN, Infinity, hexadecimal and any other text are null. Minus
zero reads as zero.

Besides the double, readers keep the value as an exact decimal. Sums and means
are taken over the decimals, so totals are exact and do not change with the
order or partitioning of the rows; values that the decimal can't hold to the last
digit are summed as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.fields import as_column

# Surrounding white space: every character up to U+0020.
WHITE = r"[\x00-\x20]*"
# A finite decimal number with optional sign, point and exponent.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A whole numeric field: the number, an optional type suffix, padding around.
NUMBER_FIELD = "^" + WHITE + "(" + DECIMAL_NUMBER + ")[fFdD]?" + WHITE + r"\z"
# A base-10 integer with optional sign, padding around.
INTEGER_FIELD = "^" + WHITE + "([+-]?[0-9]+)" + WHITE + r"\z"

# Exact type of parsed measures, and the magnitude below which it is used.
EXACT_TYPE = "decimal(38,10)"
EXACT_LIMIT = 1e15
# Exact type for derived per-row ratios (unit prices).
RATIO_EXACT_TYPE = "decimal(38,18)"


def number_text(field: str | Column) -> Column:
    """The number inside a valid numeric field, '' when the field is not one."""
    return F.regexp_extract(as_column(field), NUMBER_FIELD, 1)


def finite(value: Column) -> Column:
    """The value when finite, null for NaN and infinities; minus zero becomes zero."""
    # abs(NaN) < inf is false, so NaN, infinities and null all give null;
    # adding +0.0 turns -0.0 into 0.0 and leaves every other value unchanged.
    return F.when(F.abs(value) < F.lit(float("inf")), value + F.lit(0.0))


def parse_double(field: str | Column) -> Column:
    """The field as a finite double, or null."""
    return finite(number_text(field).try_cast("double"))


def exact_of(text: Column, value: Column) -> Column:
    """Exact decimal of a parsed number, null when absent or when it has too many digits for it."""
    exact = text.try_cast(EXACT_TYPE)
    return F.when((F.abs(value) < EXACT_LIMIT) & (exact.cast("double") == value), exact)


def parse_integer(field: str | Column) -> Column:
    """The field as a base-10 int after trimming, or null (also on overflow)."""
    text = F.regexp_extract(as_column(field), INTEGER_FIELD, 1)
    return F.when(text != "", text.try_cast("int"))


def exact_ratio(value: Column) -> Column:
    """A derived double as a decimal for exact accumulation, null if too large."""
    return F.when(F.abs(value) < EXACT_LIMIT, value.try_cast(RATIO_EXACT_TYPE))


def decimal_text(value: str | Column) -> Column:
    """Plain decimal text (no exponent) that reads back to the same double.

    Spark renders doubles the way Java does: the shortest digits that round-trip,
    switching to ``d.dddEn`` outside [1e-3, 1e7). The exponent form is expanded by
    moving the point, so the digits, and therefore the value, are unchanged.
    """
    v = as_column(value)
    s = v.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    unsigned = F.regexp_replace(mantissa, "^-", "")
    int_part = F.substring_index(unsigned, ".", 1)
    digits = F.regexp_replace(unsigned, r"\.", "")
    point = F.length(int_part) + exponent
    grown = F.concat(
        digits,
        F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))),
    )
    large = F.when(
        F.length(digits) > point,
        F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)),
    ).otherwise(grown)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    expanded = F.concat(sign, F.when(point <= 0, small).otherwise(large))
    return F.when(v.isNull(), F.lit(None).cast("string")).when(s.contains("E"), expanded).otherwise(s)
