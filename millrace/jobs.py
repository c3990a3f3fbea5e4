"""Every report bound to a folder of landed tables.

Each function takes a Spark session and the folder holding the landed Parquet
tables (``retail_feed``, ``weather_feed``, ``story_lines``, ``price_lines``,
``report_requests``, ``sales_deliveries``) and returns the report as a DataFrame, without collecting
it. Parameters take their documented defaults; call the functions in
``millrace.plans`` directly to pass others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import decimal_text
from millrace.operators.incremental import new_attempt
from millrace.plans import deliveries, demand, exports, incremental, ingest, prices, quality, requests, sales, temperatures, text
from millrace.session import state_path
from millrace.sinks.tables import write_table
from millrace.sinks.text import key_value_line, write_lines
from millrace.sources.feeds import read_table
from millrace.sources.prices import read_price_lines as _read_price_lines
from millrace.sources.sales import read_sales_lines as _read_sales_lines
from millrace.sources.weather import read_temperature_lines as _read_temperature_lines

# Default arguments of the parameterised reports.
DEFAULT_COUNTRY = "Portugal"
DEFAULT_N = 10
DEFAULT_K = 20


def _retail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_feed")


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_feed")


def _story(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "story_lines")


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_lines")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_requests")


def _fresh_state(spark: SparkSession, name: str) -> str:
    return state_path(spark, name, new_attempt())


def _exported(spark: SparkSession, lines: DataFrame, name: str, order: list[str]) -> DataFrame:
    """The report, after its lines were written in order to a new folder below the checkpoint folder."""
    path = _fresh_state(spark, name)
    lines = lines.checkpoint()
    write_lines(lines, path, order)
    return lines


def _written(spark: SparkSession, report: DataFrame, name: str, order: list, line: Column) -> DataFrame:
    """The report, after it was written as text lines in order to a new folder below the checkpoint folder."""
    path = _fresh_state(spark, name)
    report = report.checkpoint()
    write_lines(report.withColumn("_line", line), path, order, "_line")
    return report


def _written_by_key(spark: SparkSession, report: DataFrame, name: str, keys: list[str], *values: str) -> DataFrame:
    """Written as 'key<TAB>value' lines sorted by key, numbers as plain decimal text."""
    kinds = dict(report.dtypes)
    texts = [decimal_text(v) if kinds[v] == "double" else F.col(v) for v in values]
    return _written(spark, report, name, keys, key_value_line(keys, texts))


# Readers and quality -------------------------------------------------------

def read_sales_lines(spark, tables_dir):
    return _read_sales_lines(_retail(spark, tables_dir))


def read_temperature_lines(spark, tables_dir):
    return _read_temperature_lines(_weather(spark, tables_dir))


def read_price_lines(spark, tables_dir):
    return _read_price_lines(_prices(spark, tables_dir))


def rejected_sales_lines(spark, tables_dir):
    return quality.rejected_sales_lines(_retail(spark, tables_dir))


def rejected_weather_lines(spark, tables_dir):
    return quality.rejected_weather_lines(_weather(spark, tables_dir))


def rejected_price_lines(spark, tables_dir):
    return quality.rejected_price_lines(_prices(spark, tables_dir))


def sales_field_count_profile(spark, tables_dir):
    return quality.sales_field_count_profile(_retail(spark, tables_dir))


def sales_quality_by_file(spark, tables_dir):
    return quality.sales_quality_by_file(_retail(spark, tables_dir))


def dedupe_sales_deliveries(spark, tables_dir):
    return quality.dedupe_sales_deliveries(_retail(spark, tables_dir))


def repeated_line_report(spark, tables_dir):
    return quality.repeated_line_report(_retail(spark, tables_dir))


def country_spelling_variants(spark, tables_dir):
    return quality.country_spelling_variants(_retail(spark, tables_dir), _weather(spark, tables_dir))


def revenue_reconciliation_by_country(spark, tables_dir):
    return quality.revenue_reconciliation_by_country(_retail(spark, tables_dir))


def out_of_order_deliveries(spark, tables_dir):
    return deliveries.out_of_order_deliveries(read_table(spark, tables_dir, "sales_deliveries"))


def _write_counts(spark: SparkSession, counts: dict[str, int], root: str) -> None:
    spark.createDataFrame([counts], "accepted bigint, quarantined bigint").write.json(f"{root}/counts")


def ingest_sales_table(spark, tables_dir):
    """Write the sales table, its quarantine and the counts of both to new folders; return the table as stored."""
    feed, root = _retail(spark, tables_dir), _fresh_state(spark, "sales_table")
    counts = ingest.ingest_sales(feed, f"{root}/table", f"{root}/quarantine")
    _write_counts(spark, counts, root)
    table = ingest.ingest_sales_table(feed)
    return spark.read.schema(table.schema).parquet(f"{root}/table").select(*table.columns)


def ingest_weather_table(spark, tables_dir):
    """Write the readings, their quarantine and the counts of both to new folders; return the readings as stored."""
    feed, root = _weather(spark, tables_dir), _fresh_state(spark, "weather_table")
    counts = ingest.ingest_weather(feed, f"{root}/table", f"{root}/quarantine")
    _write_counts(spark, counts, root)
    return spark.read.schema(ingest.ingest_weather_table(feed).schema).parquet(f"{root}/table")


# Sales -----------------------------------------------------------------------

def revenue_by_country(spark, tables_dir):
    report = sales.revenue_by_country(_retail(spark, tables_dir))
    return _written_by_key(spark, report, "revenue_by_country", ["country"], "total_revenue")


def revenue_by_country_year(spark, tables_dir):
    report = sales.revenue_by_country_year(_retail(spark, tables_dir))
    return _written_by_key(spark, report, "revenue_by_country_year", ["country", "year"], "total_revenue")


def avg_price_by_country(spark, tables_dir):
    report = sales.avg_price_by_country(_retail(spark, tables_dir))
    return _written_by_key(spark, report, "avg_price_by_country", ["country"], "avg_price")


def avg_price_by_product_country(spark, tables_dir):
    report = sales.avg_price_by_product_country(_retail(spark, tables_dir))
    return _written_by_key(spark, report, "avg_price_by_product_country", ["product", "country"], "avg_price")


def mean_row_price_by_country(spark, tables_dir):
    report = sales.mean_row_price_by_country(_retail(spark, tables_dir))
    return _written_by_key(spark, report, "mean_row_price_by_country", ["country"], "mean_row_price")


def priciest_country_by_product_from_sales(spark, tables_dir):
    report = sales.priciest_country_by_product_from_sales(_retail(spark, tables_dir))
    return _written_by_key(spark, report, "priciest_country_by_product_from_sales", ["product"], "country", "avg_price")


def export_avg_price_file(spark, tables_dir):
    return _exported(spark, exports.avg_price_lines(_retail(spark, tables_dir)), "avg_price_file", ["product", "country"])


def export_revenue_by_country_year(spark, tables_dir):
    return _exported(spark, exports.revenue_by_country_year_lines(_retail(spark, tables_dir)), "revenue_by_country_year", ["country", "year"])


def revenue_by_order_method_year(spark, tables_dir):
    return sales.revenue_by_order_method_year(_retail(spark, tables_dir))


def revenue_by_quarter(spark, tables_dir):
    return sales.revenue_by_quarter(_retail(spark, tables_dir))


def sales_line_count_by_country(spark, tables_dir):
    return sales.sales_line_count_by_country(_retail(spark, tables_dir))


def revenue_by_product(spark, tables_dir):
    return sales.revenue_by_product(_retail(spark, tables_dir))


def revenue_by_product_line_year(spark, tables_dir):
    return sales.revenue_by_product_line_year(_retail(spark, tables_dir))


def avg_price_by_product(spark, tables_dir):
    return sales.avg_price_by_product(_retail(spark, tables_dir))


def mean_row_price_by_product_country(spark, tables_dir):
    return sales.mean_row_price_by_product_country(_retail(spark, tables_dir))


def cheapest_country_by_product(spark, tables_dir):
    return sales.cheapest_country_by_product(_retail(spark, tables_dir))


def priciest_product_by_country(spark, tables_dir):
    return sales.priciest_product_by_country(_retail(spark, tables_dir))


def top_country_by_year(spark, tables_dir):
    return sales.top_country_by_year(_retail(spark, tables_dir))


def top_products_by_revenue(spark, tables_dir):
    return sales.top_products_by_revenue(_retail(spark, tables_dir), DEFAULT_N)


def revenue_rollup_country_year(spark, tables_dir):
    return sales.revenue_rollup_country_year(_retail(spark, tables_dir))


def revenue_share_by_country(spark, tables_dir):
    return sales.revenue_share_by_country(_retail(spark, tables_dir))


def yearly_revenue_change_by_country(spark, tables_dir):
    return sales.yearly_revenue_change_by_country(_retail(spark, tables_dir))


def approx_distinct_products_by_country(spark, tables_dir):
    return sales.approx_distinct_products_by_country(_retail(spark, tables_dir))


def sampled_revenue_by_country(spark, tables_dir):
    return sales.sampled_revenue_by_country(_retail(spark, tables_dir))


def revenue_forecast_by_country(spark, tables_dir):
    return sales.revenue_forecast_by_country(_retail(spark, tables_dir))


def gross_margin_by_product_line(spark, tables_dir):
    return sales.gross_margin_by_product_line(_retail(spark, tables_dir))


def revenue_change_drivers(spark, tables_dir):
    return sales.revenue_change_drivers(_retail(spark, tables_dir))


def demand_by_temperature(spark, tables_dir):
    return demand.demand_by_temperature(_retail(spark, tables_dir), _weather(spark, tables_dir))


def sales_at_list_price(spark, tables_dir):
    return prices.sales_at_list_price(_retail(spark, tables_dir), _prices(spark, tables_dir))


def product_name_variants(spark, tables_dir):
    return sales.product_name_variants(_retail(spark, tables_dir))


def hourly_sales_arrivals(spark, tables_dir):
    return sales.hourly_sales_arrivals(_retail(spark, tables_dir))


# Prices ----------------------------------------------------------------------

def priciest_country_by_product(spark, tables_dir):
    report = prices.priciest_country_by_product(_prices(spark, tables_dir))
    return _written_by_key(spark, report, "priciest_country_by_product", ["product"], "country", "avg_price")


def upsert_latest_prices(spark, tables_dir):
    return prices.upsert_latest_prices(_prices(spark, tables_dir))


def priciest_country_from_latest_prices(spark, tables_dir):
    return prices.priciest_country_from_latest_prices(_prices(spark, tables_dir))


# Temperatures ------------------------------------------------------------------

def yearly_mean_temperature(spark, tables_dir):
    report = temperatures.yearly_mean_temperature(_weather(spark, tables_dir))
    return _written_by_key(spark, report, "yearly_mean_temperature", ["year"], "avg_temperature")


def yearly_mean_temperature_text_year(spark, tables_dir):
    report = temperatures.yearly_mean_temperature_text_year(_weather(spark, tables_dir))
    return _written_by_key(spark, report, "yearly_mean_temperature_text_year", ["year"], "avg_temperature")


def yearly_mean_temperature_in_country(spark, tables_dir):
    report = temperatures.yearly_mean_temperature_in_country(_weather(spark, tables_dir), DEFAULT_COUNTRY)
    return _written_by_key(spark, report, "yearly_mean_temperature_in_country", ["year"], "avg_temperature")


def hottest_readings(spark, tables_dir):
    report = temperatures.hottest_readings(_weather(spark, tables_dir), DEFAULT_N)
    return _written(spark, report, "hottest_readings", [F.desc("temperature")], F.col("line"))


def hottest_readings_in_country(spark, tables_dir):
    report = temperatures.hottest_readings_in_country(_weather(spark, tables_dir), DEFAULT_COUNTRY, DEFAULT_N)
    return _written(spark, report, "hottest_readings_in_country", [F.desc("temperature")], F.col("line"))


def export_hottest_readings(spark, tables_dir):
    return _exported(spark, exports.hottest_lines(_weather(spark, tables_dir), DEFAULT_N), "hottest_readings", ["rank"])


def yearly_mean_temperature_by_country(spark, tables_dir):
    return temperatures.yearly_mean_temperature_by_country(_weather(spark, tables_dir))


def hottest_year_by_country(spark, tables_dir):
    return temperatures.hottest_year_by_country(_weather(spark, tables_dir))


def hottest_readings_by_country(spark, tables_dir):
    return temperatures.hottest_readings_by_country(_weather(spark, tables_dir), DEFAULT_N)


def coldest_readings(spark, tables_dir):
    return temperatures.coldest_readings(_weather(spark, tables_dir), DEFAULT_N)


def temperature_extremes_by_country(spark, tables_dir):
    return temperatures.temperature_extremes_by_country(_weather(spark, tables_dir))


def reading_count_by_country_year(spark, tables_dir):
    return temperatures.reading_count_by_country_year(_weather(spark, tables_dir))


def decade_mean_temperature_by_country(spark, tables_dir):
    return temperatures.decade_mean_temperature_by_country(_weather(spark, tables_dir))


def moving_average_yearly_temperature(spark, tables_dir):
    return temperatures.moving_average_yearly_temperature(_weather(spark, tables_dir))


def temperature_anomalies(spark, tables_dir):
    return temperatures.temperature_anomalies(_weather(spark, tables_dir))


def hottest_reading_by_year(spark, tables_dir):
    return temperatures.hottest_reading_by_year(_weather(spark, tables_dir))


def temperature_trend_by_country(spark, tables_dir):
    return temperatures.temperature_trend_by_country(_weather(spark, tables_dir))


def approx_temperature_quantiles_by_country(spark, tables_dir):
    return temperatures.approx_temperature_quantiles_by_country(_weather(spark, tables_dir))


def city_climate(spark, tables_dir):
    return temperatures.city_climate(_weather(spark, tables_dir))


def station_clusters(spark, tables_dir):
    return temperatures.station_clusters(_weather(spark, tables_dir))


def temperature_gap_fill(spark, tables_dir):
    return temperatures.temperature_gap_fill(_weather(spark, tables_dir))


def temperature_uncertainty_by_country(spark, tables_dir):
    return temperatures.temperature_uncertainty_by_country(_weather(spark, tables_dir))


def temperature_records_by_year(spark, tables_dir):
    return temperatures.temperature_records_by_year(_weather(spark, tables_dir))


def warming_since_baseline(spark, tables_dir):
    return temperatures.warming_since_baseline(_weather(spark, tables_dir))


def exact_median_temperature_by_country(spark, tables_dir):
    return temperatures.exact_median_temperature_by_country(_weather(spark, tables_dir))


def neighbour_temperature_check(spark, tables_dir):
    return temperatures.neighbour_temperature_check(_weather(spark, tables_dir))


def station_moves(spark, tables_dir):
    return temperatures.station_moves(_weather(spark, tables_dir))


def validate_report_requests(spark, tables_dir):
    return requests.validate_report_requests(_requests(spark, tables_dir))


def run_report_requests(spark, tables_dir):
    """Write each request's result to a folder of its own; return all results as stored.

    The results are stored as one table first. Both the folders and whoever reads the
    results take them from there, so no one has to open a file for every request.
    """
    results, stored = requests.run_report_requests(_requests(spark, tables_dir), _weather(spark, tables_dir)), _fresh_state(spark, "all_request_results")
    write_table(results, stored)
    results = spark.read.schema(results.schema).parquet(stored)
    requests.write_request_results(results, _fresh_state(spark, "request_results"))
    return results


# Text --------------------------------------------------------------------------

def word_count(spark, tables_dir):
    report = text.word_count(_story(spark, tables_dir))
    return _written_by_key(spark, report, "word_count", ["word"], "count")


def tokenize_lines(spark, tables_dir):
    return text.tokenize_lines(_story(spark, tables_dir))


def top_words(spark, tables_dir):
    return text.top_words(_story(spark, tables_dir), DEFAULT_K)


def word_count_by_file(spark, tables_dir):
    return text.word_count_by_file(_story(spark, tables_dir))


def word_file_frequency(spark, tables_dir):
    return text.word_file_frequency(_story(spark, tables_dir))


def text_corpus_summary(spark, tables_dir):
    return text.text_corpus_summary(_story(spark, tables_dir))


def word_count_folded(spark, tables_dir):
    return text.word_count_folded(_story(spark, tables_dir))


def keywords_by_file(spark, tables_dir):
    return text.keywords_by_file(_story(spark, tables_dir))


def export_word_count(spark, tables_dir):
    return _exported(spark, text.word_count_lines(_story(spark, tables_dir)), "word_count", ["word"])


def approx_distinct_words(spark, tables_dir):
    return text.approx_distinct_words(_story(spark, tables_dir))


def approx_frequent_words(spark, tables_dir):
    return text.approx_frequent_words(_story(spark, tables_dir))


# Incremental -------------------------------------------------------------------

# Number of batches the incremental jobs split a folder's deliveries into.
INCREMENTAL_BATCHES = 3


def incremental_sales_ingest(spark, tables_dir):
    """Ingest every delivery in arrival-ordered batches; return the committed table."""
    feed = read_table(spark, tables_dir, "retail_feed")
    root = _fresh_state(spark, "incremental_sales_ingest")
    incremental.run_until_done(incremental.ingest_sales_increment, feed, root,
                               incremental.deliveries_per_batch(feed, INCREMENTAL_BATCHES))
    return incremental.read_ingested_sales(spark, root)


def upsert_revenue_by_country_year(spark, tables_dir):
    """Merge the deliveries batch by batch into stored totals; return the stored table."""
    feed = read_table(spark, tables_dir, "retail_feed")
    root = _fresh_state(spark, "upsert_revenue_by_country_year")
    incremental.run_until_done(incremental.upsert_revenue_increment, feed, root,
                               incremental.deliveries_per_batch(feed, INCREMENTAL_BATCHES))
    return incremental.read_revenue_totals(spark, root)


def upsert_latest_prices_incrementally(spark, tables_dir):
    """Merge price deliveries batch by batch into the current price table."""
    feed = read_table(spark, tables_dir, "price_lines")
    root = _fresh_state(spark, "upsert_latest_prices")
    incremental.run_until_done(incremental.upsert_prices_increment, feed, root,
                               incremental.deliveries_per_batch(feed, INCREMENTAL_BATCHES))
    return incremental.read_current_prices(spark, root)


def price_history(spark, tables_dir):
    """Merge price deliveries batch by batch into the stored price history."""
    feed = read_table(spark, tables_dir, "price_lines")
    root = _fresh_state(spark, "price_history")
    incremental.run_until_done(incremental.merge_price_history, feed, root,
                               incremental.deliveries_per_batch(feed, INCREMENTAL_BATCHES))
    return incremental.read_price_history(spark, root)
