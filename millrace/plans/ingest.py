"""Ingestion: raw landed lines into typed tables, with a quarantine for the rest.

Accepted rows and quarantined raw lines always add up to the input rows. The
writers refuse to write into an existing folder; counts are read back from the
written tables, so they describe what is durably stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sinks.tables import write_table
from millrace.sources.sales import SALES_FIELDS, parse_sales_lines
from millrace.sources.weather import parse_temperature_lines

SALES_TABLE_COLUMNS = ("file_name", "received_at", "line_no", *SALES_FIELDS)
WEATHER_TABLE_COLUMNS = (
    "file_name", "received_at", "line_no", "date", "temperature", "uncertainty",
    "city", "country", "latitude", "longitude", "line",
)
QUARANTINE_COLUMNS = ("file_name", "received_at", "line_no", "line", "reason")
# Partition of the sales table: the year when it is four digits, else 'other'.
YEAR_PARTITION = "year_partition"


def split_sales(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with all eleven fields, quarantined raw lines with reason).

    A row is accepted when it has eleven fields and a valid revenue; a null
    quantity alone does not quarantine it. Revenue is checked before quantity,
    so a quarantined line carries the same reason as in the rejected-lines
    report.
    """
    parsed = parse_sales_lines(feed)
    accepted_cond = (F.col("field_count") == len(SALES_FIELDS)) & F.col("revenue").isNotNull()
    accepted = parsed.where(accepted_cond).select(*SALES_TABLE_COLUMNS)
    quarantine = parsed.where(~accepted_cond).select(
        *QUARANTINE_COLUMNS
    )
    return accepted, quarantine


def ingest_sales_table(feed: DataFrame) -> DataFrame:
    """The accepted sales rows, all eleven fields as columns."""
    return split_sales(feed)[0]


def sales_year_partition(accepted: DataFrame) -> DataFrame:
    """Adds the partition column: four-digit years as-is, anything else 'other'."""
    return accepted.withColumn(
        YEAR_PARTITION, F.when(F.col("year").rlike(r"^[0-9]{4}\z"), F.col("year")).otherwise(F.lit("other"))
    )


def ingest_sales(feed: DataFrame, table_path: str, quarantine_path: str) -> dict[str, int]:
    """Write accepted rows partitioned by year and quarantined lines; return counts.

    The verbatim year stays a column; the partition value is a cleaned copy so
    that years such as '' or ' 2014' survive the round trip unchanged.
    """
    accepted, quarantine = split_sales(feed)
    # Rebalance by year before the partitioned write: adaptive execution splits
    # a year holding a large share of the rows across tasks and merges small
    # ones, so each year gets a few well-sized files instead of one per task.
    by_year = sales_year_partition(accepted).hint("rebalance", YEAR_PARTITION)
    write_table(by_year, table_path, partition_by=[YEAR_PARTITION])
    write_table(quarantine, quarantine_path)
    spark = feed.sparkSession
    return {
        "accepted": spark.read.parquet(table_path).count(),
        "quarantined": spark.read.parquet(quarantine_path).count(),
    }


def split_weather(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings with a usable temperature, quarantined raw lines with reason)."""
    parsed = parse_temperature_lines(feed)
    accepted = parsed.where(F.col("reason").isNull()).select(*WEATHER_TABLE_COLUMNS)
    quarantine = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return accepted, quarantine


def ingest_weather_table(feed: DataFrame) -> DataFrame:
    """The accepted readings with all seven fields and the raw line."""
    return split_weather(feed)[0]


def ingest_weather(feed: DataFrame, table_path: str, quarantine_path: str) -> dict[str, int]:
    """Write accepted readings and quarantined lines; return the stored counts."""
    accepted, quarantine = split_weather(feed)
    write_table(accepted, table_path)
    write_table(quarantine, quarantine_path)
    spark = feed.sparkSession
    return {
        "accepted": spark.read.parquet(table_path).count(),
        "quarantined": spark.read.parquet(quarantine_path).count(),
    }
