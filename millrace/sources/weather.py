"""Temperature lines: seven comma-separated fields.

Fields, in order: date, temperature, uncertainty, city, country, latitude,
longitude. A line is a *reading* when it has exactly seven fields. Text fields
are verbatim; the year is the date text before its first hyphen; temperature
follows ``functions.numbers``. The raw line is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import year_text
from millrace.functions.fields import (
    count_fields,
    evaluated_once,
    field,
    split_stripped,
    without_trailing_separators,
)
from millrace.functions.numbers import exact_of, finite, number_text
from millrace.sources.sales import BAD_NUMBER, EMPTY_VALUE, FIELD_COUNT

WEATHER_FIELDS = ("date", "temperature", "uncertainty", "city", "country", "latitude", "longitude")
WEATHER_FIELD_COUNT = len(WEATHER_FIELDS)


def parse_temperature_lines(feed: DataFrame) -> DataFrame:
    """Every feed row with field count, fields, temperature and rejection reason.

    ``reason`` is null for readings with a valid temperature, else
    'field_count', 'empty_value' (empty temperature field) or 'bad_number'.
    """
    stripped = feed.select(*feed.columns, without_trailing_separators("line", ",").alias("_stripped"))
    split = stripped.select(*feed.columns, "_stripped", split_stripped("_stripped", ",").alias("_parts"))
    n = count_fields(F.col("_stripped"), F.col("_parts"))
    ok = n == WEATHER_FIELD_COUNT
    core = split.select(
        *feed.columns,
        n.alias("field_count"),
        F.when(ok, F.col("_parts")).alias("_fields"),
        F.when(ok, field("_parts", 2)).alias("temperature_field"),
    )
    with_text = core.select("*", number_text("temperature_field").alias("_temperature_text"))
    temperature = finite(F.col("_temperature_text").try_cast("double"))
    measured = with_text.select("*", temperature.alias("temperature"))
    # What filters read is computed once; the rest is derived from it below and
    # pruned by the optimizer when a report does not use it.
    once = evaluated_once(measured, feed.columns)
    reason = (
        F.when(F.col("field_count") != WEATHER_FIELD_COUNT, F.lit(FIELD_COUNT))
        .when(F.col("temperature_field") == "", F.lit(EMPTY_VALUE))
        .when(F.col("temperature").isNull(), F.lit(BAD_NUMBER))
    )
    named = {name: field("_fields", i + 1) for i, name in enumerate(WEATHER_FIELDS)}
    return once.select(
        *feed.columns,
        "field_count",
        named["date"].alias("date"),
        year_text(named["date"]).alias("year_text"),
        "temperature_field",
        "temperature",
        exact_of(F.col("_temperature_text"), F.col("temperature")).alias("temperature_exact"),
        *[named[c].alias(c) for c in ("uncertainty", "city", "country", "latitude", "longitude")],
        reason.alias("reason"),
    )


def temperature_rows(feed: DataFrame) -> DataFrame:
    """Lines with exactly seven fields, whatever their temperature."""
    return parse_temperature_lines(feed).where(F.col("field_count") == WEATHER_FIELD_COUNT)


def valid_readings(feed: DataFrame) -> DataFrame:
    """Readings with a valid temperature: the input of every temperature report."""
    return temperature_rows(feed).where(F.col("temperature").isNotNull())


def read_temperature_lines(feed: DataFrame) -> DataFrame:
    """The typed readings table with the columns users query, raw line kept."""
    return temperature_rows(feed).select(
        "file_name", "line_no", "received_at", "year_text", "temperature", "city", "country", "line"
    )
