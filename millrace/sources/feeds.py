"""Landed line tables and raw landed files.

Every feed has the same shape: one row per line of a delivered file, with
``file_name``, 1-based ``line_no``, the raw ``line`` (final newline removed) and
``received_at``, the time that delivery landed. A delivery is
(``file_name``, ``received_at``); a file delivered twice gives two deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEED_COLUMNS = ("file_name", "line_no", "line", "received_at")
DELIVERY = ("file_name", "received_at")
FEED_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one ``line`` per row; files are split across tasks."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_landed_files(spark: SparkSession, path: str, received_at=None) -> DataFrame:
    """Raw landed text files as a line table with file names and exact line numbers.

    Files are read splittably: lines are split at line feeds only (a carriage
    return stays part of its line, the final newline is dropped), each split
    numbers its own lines, and the line counts of a file's earlier splits are
    added from a small per-split aggregate. A very large file is therefore read
    by many tasks, never whole by one. ``received_at`` defaults to the file's
    modification time.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["file_name", "_split"])
    line_no = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return numbered.select(
        "file_name",
        line_no.cast("bigint").alias("line_no"),
        "line",
        F.coalesce(F.lit(received_at).cast("timestamp"), F.col("_mtime")).alias("received_at"),
    )


def deliveries(feed: DataFrame) -> DataFrame:
    """Distinct deliveries of a feed."""
    return feed.select(*DELIVERY).distinct()
