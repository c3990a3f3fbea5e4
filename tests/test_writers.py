"""Every report writer: one new folder, the documented line format, no overwrite."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from millrace.plans import exports, ingest, requests, temperatures
from millrace.sources.feeds import read_table
from tests.conftest import data_dir, feed_of
from tests.test_sales import EDGE
from tests.test_sinks import read_text
from tests.test_temperatures import EDGE as READINGS


def test_sales_writers(spark, scratch):
    feed = feed_of(spark, EDGE)
    cases = {
        "avg_country": (exports.write_avg_price_by_country, {"Brazil\t25.0", "Chile\t", "Portugal\t24.0"}),
        "mean_country": (exports.write_mean_row_price_by_country, {"Portugal\t20.0"}),
        "priciest_sales": (exports.write_priciest_country_by_product_from_sales, {"Dome\tBrazil-30.0", "T-Shirt\tPeru-15.0"}),
        "country_year": (exports.write_revenue_by_country_year, {"Portugal-2013\t1100.0", "Brazil-2012\t500.0"}),
    }
    for name, (writer, expected) in cases.items():
        out = os.path.join(scratch, name)
        writer(feed, out)
        lines = read_text(out)
        assert expected <= set(lines), name
        keys = [ln.split("\t")[0] for ln in lines]
        assert keys == sorted(keys, key=lambda k: k.encode()), name
        with pytest.raises(AnalysisException):
            writer(feed, out)


def test_price_file_writer(spark, scratch):
    out = os.path.join(scratch, "priciest")
    exports.write_priciest_country_by_product(feed_of(spark, ["Dome-Brazil\t30.0", "Dome-Peru\t31.5"]), out)
    assert read_text(out) == ["Dome\tPeru-31.5"]


def test_yearly_mean_writer_orders_years(spark, scratch):
    out = os.path.join(scratch, "years")
    exports.write_yearly_mean_temperature(temperatures.yearly_mean_temperature(feed_of(spark, READINGS)), out)
    assert read_text(out) == ["1900\t20.0", "1901\t17.0", "1902\t12.0"]


def test_ingest_writes_partitioned_table_and_quarantine(spark, scratch):
    feed = read_table(spark, data_dir("odd"), "retail_feed")
    table, quarantine = os.path.join(scratch, "sales"), os.path.join(scratch, "quarantine")
    counts = ingest.ingest_sales(feed, table, quarantine)
    assert counts["accepted"] + counts["quarantined"] == feed.count()
    stored = spark.read.parquet(table)
    assert {r[0] for r in stored.select(ingest.YEAR_PARTITION).distinct().collect()} >= {"other"}
    assert sorted(stored.drop(ingest.YEAR_PARTITION).collect()) == sorted(ingest.ingest_sales_table(feed).collect())
    reasons = {r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons <= {"field_count", "empty_value", "bad_number"}
    with pytest.raises(AnalysisException):
        ingest.ingest_sales(feed, table, os.path.join(scratch, "other"))
    weather = read_table(spark, data_dir("odd"), "weather_feed")
    wc = ingest.ingest_weather(weather, os.path.join(scratch, "readings"), os.path.join(scratch, "wq"))
    assert wc["accepted"] + wc["quarantined"] == weather.count()


def test_each_request_has_a_result_folder(spark, scratch):
    rows = [(1, "2000", 5.0), (1, "2001", 6.0), (2, "2000", 7.0)]
    results = spark.createDataFrame(rows, "request_id long, year string, avg_temperature double")
    path = os.path.join(scratch, "results")
    requests.write_request_results(results, path)
    assert sorted(map(tuple, spark.read.parquet(f"{path}/request=1").collect())) == rows[:2]
    assert sorted(map(tuple, spark.read.parquet(path).select(*results.columns).collect())) == rows
    with pytest.raises(AnalysisException):
        requests.write_request_results(results, path)
