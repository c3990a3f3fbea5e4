"""Sales lines: eleven comma-separated fields.

Fields, in order: country, order_method, retailer_type, product_line,
product_type, product, year, quarter, revenue, quantity, gross_margin. A line is
a *sales row* when it has exactly eleven fields (see ``functions.fields``). Text
fields are kept verbatim; revenue and quantity follow ``functions.numbers``.
Header lines are sales rows whose measures are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.fields import (
    count_fields,
    evaluated_once,
    field,
    split_stripped,
    without_trailing_separators,
)
from millrace.functions.numbers import exact_of, finite, number_text

SALES_FIELDS = (
    "country", "order_method", "retailer_type", "product_line", "product_type",
    "product", "year", "quarter", "revenue", "quantity", "gross_margin",
)
TEXT_FIELDS = tuple(f for f in SALES_FIELDS if f not in ("revenue", "quantity"))
SALES_FIELD_COUNT = len(SALES_FIELDS)

# Rejection reasons, in the order they are checked.
FIELD_COUNT, EMPTY_VALUE, BAD_NUMBER = "field_count", "empty_value", "bad_number"
REASONS = (FIELD_COUNT, EMPTY_VALUE, BAD_NUMBER)


def parse_sales_lines(feed: DataFrame) -> DataFrame:
    """Every feed row with its field count, fields, measures and rejection reason.

    Fields are null unless the line has exactly eleven fields. ``revenue`` and
    ``quantity`` are doubles, ``revenue_exact`` and ``quantity_exact`` the same
    values as exact decimals. ``reason`` is null for rows the price reports can
    use (both measures valid), else the first failing check, revenue before
    quantity: a field count other than eleven, then an empty or non-numeric
    revenue, then an empty or non-numeric quantity.
    """
    stripped = feed.select(*feed.columns, without_trailing_separators("line", ",").alias("_stripped"))
    split = stripped.select(*feed.columns, "_stripped", split_stripped("_stripped", ",").alias("_parts"))
    n = count_fields(F.col("_stripped"), F.col("_parts"))
    ok = n == SALES_FIELD_COUNT
    core = split.select(
        *feed.columns,
        n.alias("field_count"),
        F.when(ok, F.col("_parts")).alias("_fields"),
        F.when(ok, field("_parts", 9)).alias("revenue_field"),
        F.when(ok, field("_parts", 10)).alias("quantity_field"),
    )
    with_text = core.select(
        "*",
        number_text("revenue_field").alias("_revenue_text"),
        number_text("quantity_field").alias("_quantity_text"),
    )
    revenue = finite(F.col("_revenue_text").try_cast("double"))
    quantity = finite(F.col("_quantity_text").try_cast("double"))
    measured = with_text.select("*", revenue.alias("revenue"), quantity.alias("quantity"))
    # What filters read is computed once; the rest is derived from it below and
    # pruned by the optimizer when a report does not use it.
    once = evaluated_once(measured, feed.columns)
    reason = (
        F.when(F.col("field_count") != SALES_FIELD_COUNT, F.lit(FIELD_COUNT))
        .when(F.col("revenue_field") == "", F.lit(EMPTY_VALUE))
        .when(F.col("revenue").isNull(), F.lit(BAD_NUMBER))
        .when(F.col("quantity_field") == "", F.lit(EMPTY_VALUE))
        .when(F.col("quantity").isNull(), F.lit(BAD_NUMBER))
    )
    return once.select(
        *feed.columns,
        "field_count",
        *[field("_fields", SALES_FIELDS.index(name) + 1).alias(name) for name in TEXT_FIELDS],
        "revenue_field",
        "quantity_field",
        "revenue",
        "quantity",
        exact_of(F.col("_revenue_text"), F.col("revenue")).alias("revenue_exact"),
        exact_of(F.col("_quantity_text"), F.col("quantity")).alias("quantity_exact"),
        reason.alias("reason"),
    )


def sales_rows(feed: DataFrame) -> DataFrame:
    """Lines with exactly eleven fields, headers and bad measures included."""
    return parse_sales_lines(feed).where(F.col("field_count") == SALES_FIELD_COUNT)


def revenue_rows(feed: DataFrame) -> DataFrame:
    """Sales rows with a valid revenue (quantity may be null)."""
    return sales_rows(feed).where(F.col("revenue").isNotNull())


def priced_rows(feed: DataFrame) -> DataFrame:
    """Sales rows with both revenue and quantity valid."""
    return sales_rows(feed).where(F.col("revenue").isNotNull() & F.col("quantity").isNotNull())


def read_sales_lines(feed: DataFrame) -> DataFrame:
    """The typed table of sales rows with the columns users query."""
    return sales_rows(feed).select(
        "file_name", "line_no", "received_at", "country", "product", "year", "revenue", "quantity"
    )
