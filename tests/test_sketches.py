"""Approximate reports against brute-force answers on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.plans import sales, temperatures, text
from millrace.sources.feeds import read_table
from millrace.sources.sales import revenue_rows
from millrace.sources.weather import valid_readings
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_distinct_words_within_five_percent(spark, tables):
    lines = read_table(spark, tables, "story_lines")
    est = text.approx_distinct_words(lines).collect()[0].distinct_words
    exact = text.word_count(lines).count()
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_products_within_five_percent(spark, tables):
    feed = read_table(spark, tables, "retail_feed")
    est = {r.country: r.products for r in sales.approx_distinct_products_by_country(feed).collect()}
    exact = {r.country: r.n for r in revenue_rows(feed).groupBy("country").agg(F.countDistinct("product").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= max(0.05 * exact[c], 0) for c in exact)


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_frequent_words_guarantees(spark, tables, share):
    lines = read_table(spark, tables, "story_lines")
    counts = {r.word: r["count"] for r in text.word_count(lines).collect()}
    total = sum(counts.values())
    got = {r.word: r["count"] for r in text.approx_frequent_words(lines, share).collect()}
    assert all(w in got for w, c in counts.items() if c >= share * total)
    assert not any(counts[w] < share * total / 2 for w in got)
    assert all(abs(got[w] - counts[w]) <= share * total / 2 for w in got)


def test_quantile_ranks_within_one_percent(spark, tables):
    weather = read_table(spark, tables, "weather_feed")
    q = {r.country: (r.p10, r.p50, r.p90) for r in temperatures.approx_temperature_quantiles_by_country(weather).collect()}
    values = {}
    for r in valid_readings(weather).select("country", "temperature").collect():
        values.setdefault(r.country, []).append(r.temperature)
    assert q.keys() == values.keys()
    for country, temps in values.items():
        temps.sort()
        n = len(temps)
        for p, v in zip((0.1, 0.5, 0.9), q[country]):
            assert v in temps
            lo = sum(t < v for t in temps)
            hi = sum(t <= v for t in temps) - 1
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
        assert q[country][0] <= q[country][1] <= q[country][2]


def test_sample_estimates_large_countries(spark):
    feed = read_table(spark, data_dir("sf0.1"), "retail_feed")
    exact = {r.country: r.total_revenue for r in sales.revenue_by_country(feed).collect()}
    est = {r.country: r.est_revenue for r in sales.sampled_revenue_by_country(feed, 0.5).collect()}
    big = revenue_rows(feed).groupBy("country").count().where(F.col("count") >= 5000).collect()
    assert big
    for r in big:
        assert abs(est[r.country] - exact[r.country]) <= 0.1 * abs(exact[r.country])


def test_frequent_words_refuse_shares_below_the_sketch(spark):
    from tests.conftest import feed_of

    with pytest.raises(ValueError, match="word_count"):
        text.approx_frequent_words(feed_of(spark, ["a a b", "c a"]), 0.00001)
