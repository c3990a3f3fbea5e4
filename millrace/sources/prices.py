"""Saved price lines: ``PRODUCT-COUNTRY<TAB>PRICE``.

The key joins a product and a country with a hyphen. Products may contain
hyphens themselves, so the key is split at its *last* hyphen; a hyphenated
country therefore cannot be told apart in text ('X-Guinea-Bissau' reads as
product 'X-Guinea', country 'Bissau'). Reports that have the product and country
as columns should pass them as columns rather than through this file.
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
from millrace.functions.numbers import parse_double
from millrace.sources.sales import BAD_NUMBER, FIELD_COUNT

BAD_KEY = "bad_key"
PRICE_REASONS = (FIELD_COUNT, BAD_KEY, BAD_NUMBER)


def parse_price_lines(feed: DataFrame) -> DataFrame:
    """Every price line with product, country, price and rejection reason."""
    stripped = feed.select(*feed.columns, without_trailing_separators("line", "\t").alias("_stripped"))
    split = stripped.select(*feed.columns, "_stripped", split_stripped("_stripped", "\t").alias("_parts"))
    n = count_fields(F.col("_stripped"), F.col("_parts"))
    ok = n == 2
    typed = split.select(
        *feed.columns,
        n.alias("field_count"),
        F.when(ok, field("_parts", 1)).alias("key"),
        F.when(ok, field("_parts", 2)).alias("price_field"),
    )
    has_key = F.col("key").contains("-")
    country = F.substring_index("key", "-", -1)
    product = F.substr(F.col("key"), F.lit(1), F.length("key") - F.length(country) - 1)
    priced = typed.select(
        "*",
        F.when(has_key, product).alias("product"),
        F.when(has_key, country).alias("country"),
        parse_double("price_field").alias("price"),
    )
    reason = (
        F.when(F.col("field_count") != 2, F.lit(FIELD_COUNT))
        .when(~has_key, F.lit(BAD_KEY))
        .when(F.col("price").isNull(), F.lit(BAD_NUMBER))
    )
    parsed = priced.select(*feed.columns, "field_count", "product", "country", "price", reason.alias("reason"))
    return evaluated_once(parsed, feed.columns)


def price_rows(feed: DataFrame) -> DataFrame:
    """Lines with two fields and a hyphenated key; price may be null."""
    parsed = parse_price_lines(feed)
    return parsed.where((F.col("field_count") == 2) & F.col("product").isNotNull())


def read_price_lines(feed: DataFrame) -> DataFrame:
    """The price table: product, country and price of each usable line."""
    return price_rows(feed).select("file_name", "line_no", "received_at", "product", "country", "price")


def valid_prices(feed: DataFrame) -> DataFrame:
    """Price rows with a finite price."""
    return price_rows(feed).where(F.col("price").isNotNull())
