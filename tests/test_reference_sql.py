"""Reports match their reference SQL exactly on the sample tables."""

from __future__ import annotations

import pytest

from millrace import jobs
from millrace.plans import prices_sql, quality_sql, requests_sql, sales_sql, temperatures_sql, text_sql
from tests.compare import duckdb_rows, mismatches
from tests.conftest import data_dir

CASES = {
    "read_sales_lines": (jobs.read_sales_lines, sales_sql.READ_SALES_LINES_SQL),
    "revenue_by_country": (jobs.revenue_by_country, sales_sql.REVENUE_BY_COUNTRY_SQL),
    "revenue_by_country_year": (jobs.revenue_by_country_year, sales_sql.REVENUE_BY_COUNTRY_YEAR_SQL),
    "revenue_by_product": (jobs.revenue_by_product, sales_sql.REVENUE_BY_PRODUCT_SQL),
    "revenue_by_product_line_year": (jobs.revenue_by_product_line_year, sales_sql.REVENUE_BY_PRODUCT_LINE_YEAR_SQL),
    "sales_line_count_by_country": (jobs.sales_line_count_by_country, sales_sql.SALES_LINE_COUNT_BY_COUNTRY_SQL),
    "revenue_by_order_method_year": (jobs.revenue_by_order_method_year, sales_sql.REVENUE_BY_ORDER_METHOD_YEAR_SQL),
    "revenue_by_quarter": (jobs.revenue_by_quarter, sales_sql.REVENUE_BY_QUARTER_SQL),
    "city_climate": (jobs.city_climate, temperatures_sql.CITY_CLIMATE_SQL),
    "avg_price_by_country": (jobs.avg_price_by_country, sales_sql.AVG_PRICE_BY_COUNTRY_SQL),
    "avg_price_by_product_country": (jobs.avg_price_by_product_country, sales_sql.AVG_PRICE_BY_PRODUCT_COUNTRY_SQL),
    "avg_price_by_product": (jobs.avg_price_by_product, sales_sql.AVG_PRICE_BY_PRODUCT_SQL),
    "mean_row_price_by_country": (jobs.mean_row_price_by_country, sales_sql.MEAN_ROW_PRICE_BY_COUNTRY_SQL),
    "mean_row_price_by_product_country": (
        jobs.mean_row_price_by_product_country, sales_sql.MEAN_ROW_PRICE_BY_PRODUCT_COUNTRY_SQL),
    "priciest_country_by_product_from_sales": (
        jobs.priciest_country_by_product_from_sales, sales_sql.PRICIEST_COUNTRY_BY_PRODUCT_FROM_SALES_SQL),
    "cheapest_country_by_product": (jobs.cheapest_country_by_product, sales_sql.CHEAPEST_COUNTRY_BY_PRODUCT_SQL),
    "priciest_product_by_country": (jobs.priciest_product_by_country, sales_sql.PRICIEST_PRODUCT_BY_COUNTRY_SQL),
    "top_country_by_year": (jobs.top_country_by_year, sales_sql.TOP_COUNTRY_BY_YEAR_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, sales_sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    "revenue_rollup_country_year": (jobs.revenue_rollup_country_year, sales_sql.REVENUE_ROLLUP_COUNTRY_YEAR_SQL),
    "revenue_share_by_country": (jobs.revenue_share_by_country, sales_sql.REVENUE_SHARE_BY_COUNTRY_SQL),
    "yearly_revenue_change_by_country": (
        jobs.yearly_revenue_change_by_country, sales_sql.YEARLY_REVENUE_CHANGE_BY_COUNTRY_SQL),
    "hourly_sales_arrivals": (jobs.hourly_sales_arrivals, sales_sql.HOURLY_SALES_ARRIVALS_SQL),
    "ingest_sales_table": (jobs.ingest_sales_table, sales_sql.INGEST_SALES_TABLE_SQL),
    "read_temperature_lines": (jobs.read_temperature_lines, temperatures_sql.READ_TEMPERATURE_LINES_SQL),
    "ingest_weather_table": (jobs.ingest_weather_table, temperatures_sql.INGEST_WEATHER_TABLE_SQL),
    "yearly_mean_temperature": (jobs.yearly_mean_temperature, temperatures_sql.YEARLY_MEAN_TEMPERATURE_SQL),
    "yearly_mean_temperature_text_year": (
        jobs.yearly_mean_temperature_text_year, temperatures_sql.YEARLY_MEAN_TEMPERATURE_TEXT_YEAR_SQL),
    "yearly_mean_temperature_in_country": (
        jobs.yearly_mean_temperature_in_country, temperatures_sql.YEARLY_MEAN_TEMPERATURE_IN_PORTUGAL_SQL),
    "yearly_mean_temperature_by_country": (
        jobs.yearly_mean_temperature_by_country, temperatures_sql.YEARLY_MEAN_TEMPERATURE_BY_COUNTRY_SQL),
    "reading_count_by_country_year": (
        jobs.reading_count_by_country_year, temperatures_sql.READING_COUNT_BY_COUNTRY_YEAR_SQL),
    "temperature_extremes_by_country": (
        jobs.temperature_extremes_by_country, temperatures_sql.TEMPERATURE_EXTREMES_BY_COUNTRY_SQL),
    "decade_mean_temperature_by_country": (
        jobs.decade_mean_temperature_by_country, temperatures_sql.DECADE_MEAN_TEMPERATURE_BY_COUNTRY_SQL),
    "hottest_year_by_country": (jobs.hottest_year_by_country, temperatures_sql.HOTTEST_YEAR_BY_COUNTRY_SQL),
    "moving_average_yearly_temperature": (
        jobs.moving_average_yearly_temperature, temperatures_sql.MOVING_AVERAGE_YEARLY_TEMPERATURE_SQL),
    "hottest_readings": (jobs.hottest_readings, temperatures_sql.HOTTEST_READINGS_SQL),
    "hottest_readings_in_country": (jobs.hottest_readings_in_country, temperatures_sql.HOTTEST_READINGS_IN_PORTUGAL_SQL),
    "export_hottest_readings": (jobs.export_hottest_readings, temperatures_sql.EXPORT_HOTTEST_READINGS_SQL),
    "coldest_readings": (jobs.coldest_readings, temperatures_sql.COLDEST_READINGS_SQL),
    "hottest_readings_by_country": (jobs.hottest_readings_by_country, temperatures_sql.HOTTEST_READINGS_BY_COUNTRY_SQL),
    "hottest_reading_by_year": (jobs.hottest_reading_by_year, temperatures_sql.HOTTEST_READING_BY_YEAR_SQL),
    "temperature_anomalies": (jobs.temperature_anomalies, temperatures_sql.TEMPERATURE_ANOMALIES_SQL),
    "read_price_lines": (jobs.read_price_lines, prices_sql.READ_PRICE_LINES_SQL),
    "priciest_country_by_product": (jobs.priciest_country_by_product, prices_sql.PRICIEST_COUNTRY_BY_PRODUCT_SQL),
    "upsert_latest_prices": (jobs.upsert_latest_prices, prices_sql.UPSERT_LATEST_PRICES_SQL),
    "priciest_country_from_latest_prices": (
        jobs.priciest_country_from_latest_prices, prices_sql.PRICIEST_COUNTRY_FROM_LATEST_PRICES_SQL),
    "rejected_price_lines": (jobs.rejected_price_lines, prices_sql.REJECTED_PRICE_LINES_SQL),
    "sales_at_list_price": (jobs.sales_at_list_price, sales_sql.SALES_AT_LIST_PRICE_SQL),
    "product_name_variants": (jobs.product_name_variants, sales_sql.PRODUCT_NAME_VARIANTS_SQL),
    "price_history": (jobs.price_history, prices_sql.PRICE_HISTORY_SQL),
    "exact_median_temperature_by_country": (
        jobs.exact_median_temperature_by_country, temperatures_sql.EXACT_MEDIAN_TEMPERATURE_BY_COUNTRY_SQL),
    "word_count": (jobs.word_count, text_sql.WORD_COUNT_SQL),
    "tokenize_lines": (jobs.tokenize_lines, text_sql.TOKENIZE_LINES_SQL),
    "top_words": (jobs.top_words, text_sql.TOP_WORDS_SQL),
    "word_count_by_file": (jobs.word_count_by_file, text_sql.WORD_COUNT_BY_FILE_SQL),
    "word_file_frequency": (jobs.word_file_frequency, text_sql.WORD_FILE_FREQUENCY_SQL),
    "text_corpus_summary": (jobs.text_corpus_summary, text_sql.TEXT_CORPUS_SUMMARY_SQL),
    "export_word_count": (jobs.export_word_count, text_sql.EXPORT_WORD_COUNT_SQL),
    "rejected_sales_lines": (jobs.rejected_sales_lines, quality_sql.REJECTED_SALES_LINES_SQL),
    "rejected_weather_lines": (jobs.rejected_weather_lines, quality_sql.REJECTED_WEATHER_LINES_SQL),
    "sales_field_count_profile": (jobs.sales_field_count_profile, quality_sql.SALES_FIELD_COUNT_PROFILE_SQL),
    "sales_quality_by_file": (jobs.sales_quality_by_file, quality_sql.SALES_QUALITY_BY_FILE_SQL),
    "dedupe_sales_deliveries": (jobs.dedupe_sales_deliveries, quality_sql.DEDUPE_SALES_DELIVERIES_SQL),
    "country_spelling_variants": (jobs.country_spelling_variants, quality_sql.COUNTRY_SPELLING_VARIANTS_SQL),
    "repeated_line_report": (jobs.repeated_line_report, quality_sql.REPEATED_LINE_REPORT_SQL),
    "validate_report_requests": (jobs.validate_report_requests, requests_sql.VALIDATE_REPORT_REQUESTS_SQL),
    "run_report_requests": (jobs.run_report_requests, requests_sql.RUN_REPORT_REQUESTS_SQL),
}


AVERAGED_AS_DOUBLES = {"mean_row_price_by_country", "mean_row_price_by_product_country", "temperature_anomalies"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, tables):
    job, sql = CASES[name]
    folder = data_dir(tables)
    actual = job(spark, folder).collect()
    expected = duckdb_rows(folder, sql)
    digits = 13 if name in AVERAGED_AS_DOUBLES else None
    assert mismatches(actual, expected, digits=digits) == []
