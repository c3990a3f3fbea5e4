"""Streaming reports over landed files.

Each ``start_*`` function takes a streaming feed (see ``feed_stream``) and a
folder on the shared file system that holds the checkpoint and the output, and
returns the running query. The matching ``read_*`` function returns the current
result as a batch DataFrame. After the whole feed is consumed each result equals
the batch report of the same name; files landing late (old periods arriving
late) still count, because no aggregation here uses a watermark on the period a
line describes. ``start_late_readings`` finalises years by arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import year_int
from millrace.operators.ranking import top_k_rows
from millrace.plans.ingest import split_sales
from millrace.plans.sales import hourly_sales_arrivals
from millrace.plans.temperatures import SURVIVOR_ORDER
from millrace.plans.text import word_occurrences
from millrace.sources.feeds import FEED_SCHEMA
from millrace.sources.prices import valid_prices
from millrace.sources.sales import revenue_rows
from millrace.sources.weather import valid_readings
from millrace.streaming.sinks import latest_versions, start_appends, start_updates


def feed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet line files as a stream, whatever their modification time.

    Each micro-batch takes all new files unless ``files_per_trigger`` limits them.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", "36500d")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _exact_parts(df: DataFrame, value: str):
    return [
        F.sum(f"{value}_exact").alias("_exact"),
        F.sum(F.when(F.col(f"{value}_exact").isNull(), F.col(value))).alias("_large"),
        F.count(value).alias("_n"),
    ]


def _total():
    return F.when(F.col("_n") > 0, F.coalesce(F.col("_exact").cast("double"), F.lit(0.0))
                  + F.coalesce(F.col("_large"), F.lit(0.0)))


# Word counts -------------------------------------------------------------------

def start_word_count(stream: DataFrame, root: str, available_now: bool = True):
    counts = word_occurrences(stream).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return start_updates(counts, root, available_now)


def read_word_count(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(spark, f"{root}/versions", ["word"])


# Revenue per country -----------------------------------------------------------

def start_revenue_by_country(stream: DataFrame, root: str, available_now: bool = True):
    rows = revenue_rows(stream)
    return start_updates(rows.groupBy("country").agg(*_exact_parts(rows, "revenue")), root, available_now)


def read_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    state = latest_versions(spark, f"{root}/versions", ["country"])
    return state.select("country", _total().alias("total_revenue"))


# Yearly mean temperature ---------------------------------------------------------

def start_yearly_mean_temperature(stream: DataFrame, root: str, available_now: bool = True):
    readings = valid_readings(stream).withColumn("year", year_int("year_text")).where(F.col("year").isNotNull())
    parts = readings.groupBy("year").agg(*_exact_parts(readings, "temperature"))
    return start_updates(parts, root, available_now)


def read_yearly_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    state = latest_versions(spark, f"{root}/versions", ["year"])
    return state.select("year", F.try_divide(_total(), F.col("_n").cast("double")).alias("avg_temperature"))


# Hottest readings ----------------------------------------------------------------

def start_hottest_readings(stream: DataFrame, root: str, available_now: bool = True):
    """Keeps one survivor per distinct temperature; the top N is taken on read."""
    readings = valid_readings(stream).withColumn(
        "temperature", F.when(F.col("temperature") == 0, F.lit(0.0)).otherwise(F.col("temperature"))
    )
    survivors = readings.groupBy("temperature").agg(
        F.min(F.struct(*[F.col(c) for c in SURVIVOR_ORDER])).alias("s")
    )
    return start_updates(survivors, root, available_now)


def read_hottest_readings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    state = latest_versions(spark, f"{root}/versions", ["temperature"])
    top = top_k_rows(state, [F.desc("temperature")], n)
    return top.orderBy("rank").select("temperature", "s.line", "s.file_name", "s.line_no")


# Priciest country per product --------------------------------------------------

def start_priciest_country(stream: DataFrame, root: str, available_now: bool = True):
    prices = valid_prices(stream)
    best = prices.groupBy("product").agg(F.min(F.struct((-F.col("price")).alias("neg"), "country")).alias("b"))
    return start_updates(best, root, available_now)


def read_priciest_country(spark: SparkSession, root: str) -> DataFrame:
    state = latest_versions(spark, f"{root}/versions", ["product"])
    return state.select("product", F.col("b.country").alias("country"), (-F.col("b.neg") + 0.0).alias("avg_price"))


# Sales ingest ----------------------------------------------------------------------

def start_sales_ingest(stream: DataFrame, root: str, available_now: bool = True):
    """Two exactly-once appends: accepted rows to ``root``/sales, rejected to ``root``/quarantine."""
    accepted, quarantine = split_sales(stream)
    sales = accepted.select("file_name", "received_at", "line_no", "country", "product", "year", "revenue", "quantity")
    return [
        start_appends(sales, f"{root}/sales", f"{root}/checkpoint-sales", available_now),
        start_appends(quarantine, f"{root}/quarantine", f"{root}/checkpoint-quarantine", available_now),
    ]


def read_ingested_sales(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/sales")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")


# Arrivals per hour ---------------------------------------------------------------

def start_hourly_sales_arrivals(stream: DataFrame, root: str, available_now: bool = True):
    """Tumbling hours of arrival, kept current in update mode.

    Every changed hour is written with its current totals, so the result covers
    every landed row at any time, the open hour included, in whatever order files
    are read.
    """
    return start_updates(hourly_sales_arrivals(stream), root, available_now)


def read_hourly_sales_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(spark, f"{root}/versions", ["window_start", "country"])


# Yearly means, final once corrections stop ----------------------------------------

def start_late_readings(stream: DataFrame, root: str, quiet: str = "30 days", lateness: str = "1 day",
                        available_now: bool = True):
    """Yearly means, finalised when no more readings of the year arrive for ``quiet``.

    A session gathers a year's readings that land less than ``quiet`` apart, however
    old the year is. It is written once, when the watermark on arrival time, which
    trails the newest arrival by ``lateness``, has passed its end. A year's first
    session is its final mean; later sessions hold corrections that came too late.
    """
    readings = valid_readings(stream).withColumn("year", year_int("year_text")).where(F.col("year").isNotNull())
    keyed = readings.withWatermark("received_at", lateness)
    sessions = keyed.groupBy("year", F.session_window("received_at", quiet).alias("w")).agg(*_exact_parts(keyed, "temperature"))
    out = sessions.select(
        "year", F.col("w.start").alias("first_arrival"),
        F.try_divide(_total(), F.col("_n").cast("double")).alias("avg_temperature"),
        F.col("_n").alias("readings"),
    )
    return start_appends(out, f"{root}/years", f"{root}/checkpoint", available_now)


def read_late_readings(spark: SparkSession, root: str) -> DataFrame:
    """The final mean of each year and the number of readings in it."""
    first = F.min(F.struct("first_arrival", "avg_temperature", "readings")).alias("s")
    return spark.read.parquet(f"{root}/years").groupBy("year").agg(first).select("year", "s.avg_temperature", "s.readings")


def read_late_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of readings that arrived after their year was final."""
    sessions = spark.read.parquet(f"{root}/years")
    final = sessions.groupBy("year").agg(F.min("first_arrival").alias("final"))
    return sessions.join(final, "year").where("first_arrival > final").drop("final")
