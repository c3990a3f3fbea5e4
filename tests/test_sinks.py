"""Report files: content, order, exact numbers, and refusing existing output."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from millrace.functions.numbers import decimal_text
from millrace.plans import exports, sales
from millrace.sources.prices import read_price_lines
from tests.conftest import data_dir, feed_of
from tests.test_sales import EDGE


def read_text(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_decimal_text_round_trips(spark):
    values = [0.0, 1.5, -2.25, 123.45, 1.2345678e7, 9.87654321e15, 1e21, 1.5e-5, -3.25e-9, 0.001, 1e7,
              12345678.9, 2.5e300, 5e-324]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [(r.v, r.t) for r in df.select("v", decimal_text("v").alias("t")).collect()]
    for value, rendered in got:
        assert "E" not in rendered and "e" not in rendered
        assert float(rendered) == value


def test_revenue_file_sorted_and_refuses_existing(spark, scratch):
    out = os.path.join(scratch, "revenue")
    feed = feed_of(spark, EDGE)
    exports.write_revenue_by_country(feed, out)
    lines = read_text(out)
    assert lines == sorted(lines, key=lambda s: s.split("\t")[0].encode())
    assert {ln.split("\t")[0]: float(ln.split("\t")[1]) for ln in lines} == {
        r.country: r.total_revenue for r in sales.revenue_by_country(feed).collect()}
    with pytest.raises(AnalysisException):
        exports.write_revenue_by_country(feed, out)


def test_price_file_round_trip(spark, scratch):
    out = os.path.join(scratch, "prices")
    feed = feed_of(spark, EDGE)
    exports.write_avg_price_file(feed, out)
    lines = read_text(out)
    assert "Sack-Chile\t" in lines
    back = read_price_lines(feed_of(spark, lines))
    want = {(r.product, r.country, r.avg_price) for r in sales.avg_price_by_product_country(feed).collect()}
    got = {(r.product, r.country, r.price) for r in back.collect()}
    # A null price is written as an empty field, which reads back as a one-field line.
    no_hyphen = {w for w in want if "-" not in w[0] and w[2] is not None}
    assert no_hyphen <= got
    assert not any(g[:2] == ("Sack", "Chile") for g in got)
    assert ("T", "Shirt-Peru", 15.0) not in got and ("T-Shirt", "Peru", 15.0) in got


def test_word_count_file_byte_order(spark, scratch):
    out = os.path.join(scratch, "words")
    feed = feed_of(spark, ["b a Á á z Z ä 10 9"])
    exports.write_word_count(feed, out)
    words = [ln.split("\t")[0] for ln in read_text(out)]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))


def test_hottest_lines_in_rank_order(spark, scratch):
    out = os.path.join(scratch, "hot")
    lines = [f"2000-01-01,{v},0.1,C,X,1N,1E" for v in (5, 30, 12, 30.0, -1)]
    exports.write_hottest_readings(exports.hottest_lines(feed_of(spark, lines), 3), out)
    assert [ln.split(",")[1] for ln in read_text(out)] == ["30", "12", "5"]


def test_key_value_export_lines(spark):
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "retail_feed.parquet"))
    lines = exports.revenue_by_country_year_lines(feed)
    joined = lines.select(F.concat("country", F.lit("-"), "year").alias("k"), F.split("line", "\t")[0].alias("lk"))
    assert joined.where(F.col("k") != F.col("lk")).count() == 0
