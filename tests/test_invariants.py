"""Laws between reports, checked on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace import jobs
from millrace.plans import ingest, quality, sales, temperatures, text
from millrace.sources.feeds import read_table
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_rollup_subtotals_equal_country_totals(spark, tables):
    rolled = sales.revenue_rollup_country_year(read_table(spark, tables, "retail_feed"))
    subtotals = {r.country: r.total_revenue for r in rolled.where(F.col("level") == "country").collect()}
    totals = {r.country: r.total_revenue for r in jobs.revenue_by_country(spark, tables).collect()}
    assert subtotals == totals
    years = jobs.revenue_by_country_year(spark, tables).groupBy("country").agg(F.sum("total_revenue").alias("s"))
    for r in years.collect():
        assert r.s == pytest.approx(totals[r.country], rel=1e-12, abs=1e-6)


def test_accepted_plus_rejected_is_input(spark, tables):
    feed = read_table(spark, tables, "retail_feed")
    n = feed.count()
    rejected = quality.rejected_sales_lines(feed).count()
    from millrace.sources.sales import priced_rows

    assert priced_rows(feed).count() + rejected == n
    accepted, quarantine = ingest.split_sales(feed)
    assert accepted.count() + quarantine.count() == n
    profile = quality.sales_field_count_profile(feed).agg(F.sum("line_count")).collect()[0][0]
    assert profile == n
    per_file = quality.sales_quality_by_file(feed).collect()
    assert sum(r.total_lines for r in per_file) == n
    assert all(r.accepted + r.field_count + r.empty_value + r.bad_number == r.total_lines for r in per_file)
    weather = read_table(spark, tables, "weather_feed")
    w_accepted, w_quarantine = ingest.split_weather(weather)
    assert w_accepted.count() + w_quarantine.count() == weather.count()


def test_results_do_not_depend_on_partitioning(spark, tables):
    feed = spark.read.parquet(f"{tables}/retail_feed.parquet")
    one = sales.avg_price_by_product_country(feed.repartition(1)).collect()
    many = sales.avg_price_by_product_country(feed.repartition(7, "line")).collect()
    assert sorted(one) == sorted(many)
    w = spark.read.parquet(f"{tables}/weather_feed.parquet")
    assert sorted(temperatures.yearly_mean_temperature(w.repartition(1)).collect()) == sorted(
        temperatures.yearly_mean_temperature(w.repartition(5, "line")).collect())


def test_text_year_agrees_with_integer_year(spark, tables):
    weather = read_table(spark, tables, "weather_feed")
    ints = {str(r.year): r.avg_temperature for r in temperatures.yearly_mean_temperature(weather).collect()}
    texts = {r.year: r.avg_temperature for r in temperatures.yearly_mean_temperature_text_year(weather).collect()}
    plain = {y: v for y, v in texts.items() if y.isdigit() and len(y) == 4 and not y.startswith("0")}
    assert plain and all(ints.get(y) is not None for y in plain)


def test_country_means_equal_single_country_report(spark, tables):
    weather = read_table(spark, tables, "weather_feed")
    all_countries = temperatures.yearly_mean_temperature_by_country(weather)
    one = temperatures.yearly_mean_temperature_in_country(weather, "Portugal").collect()
    assert sorted(one) == sorted(all_countries.where(F.col("country") == "Portugal").drop("country").collect())


def test_word_laws(spark, tables):
    lines = read_table(spark, tables, "story_lines")
    total = text.word_count(lines).agg(F.sum("count")).collect()[0][0]
    assert text.word_count_by_file(lines).agg(F.sum("count")).collect()[0][0] == total
    assert text.word_count_folded(lines).agg(F.sum("count")).collect()[0][0] == total
    assert text.tokenize_lines(lines).count() == total
    summary = text.text_corpus_summary(lines).collect()[0]
    assert summary.words == total and summary.distinct_words == text.word_count(lines).count()


def test_priciest_from_file_equals_two_stage(spark, tables):
    feed = read_table(spark, tables, "retail_feed")
    from millrace.plans import exports, prices
    from millrace.sources.feeds import FEED_COLUMNS

    lines = exports.avg_price_lines(feed).select(
        F.lit("exports/p.tsv").alias("file_name"), F.lit(1).cast("bigint").alias("line_no"), "line",
        F.current_timestamp().alias("received_at")).select(*FEED_COLUMNS)
    from_file = {r.product: (r.country, r.avg_price) for r in prices.priciest_country_by_product(lines).collect()}
    direct = sales.priciest_country_by_product_from_sales(feed)
    kept = direct.where(~F.col("product").contains("-") & ~F.col("country").contains("-")).collect()
    assert kept
    for r in kept:
        assert from_file[r.product] == (r.country, r.avg_price)
