"""Reports without reference SQL, checked against plain-Python versions."""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.plans import sales, text
from millrace.sources.feeds import read_table
from millrace.streaming import jobs as sj
from tests.conftest import data_dir, feed_of


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_folded_word_counts(spark, tables):
    lines = read_table(spark, tables, "story_lines")
    expected: dict[str, int] = {}
    for r in text.word_count(lines).collect():
        key = unicodedata.normalize("NFC", r.word).lower()
        expected[key] = expected.get(key, 0) + r["count"]
    assert {r.word: r["count"] for r in text.word_count_folded(lines).collect()} == expected


def test_revenue_forecast_matches_least_squares(spark, tables):
    feed = read_table(spark, tables, "retail_feed")
    totals: dict[str, dict[int, float]] = {}
    for r in sales.revenue_by_country_year(feed).collect():
        if len(r.year) == 4 and r.year.isdigit():
            totals.setdefault(r.country, {})[int(r.year)] = r.total_revenue
    got = {r.country: r for r in sales.revenue_forecast_by_country(feed).collect()}
    assert got.keys() == totals.keys()
    for country, points in totals.items():
        years = sorted(points)
        row = got[country]
        assert row.forecast_year == years[-1] + 1 and row.years == len(years)
        if len(years) == 1:
            assert row.forecast_revenue == points[years[0]]
            continue
        slope, intercept = np.polyfit(years, [points[y] for y in years], 1)
        assert row.forecast_revenue == pytest.approx(slope * (years[-1] + 1) + intercept, rel=1e-6, abs=1e-3)


def test_years_are_final_once_corrections_stop(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    arrivals = {
        "2024-01-01": ["1850-06-01,10.0,0.1,A,X,1N,1E", "2000-06-01,1.0,0.1,A,X,1N,1E"],
        "2024-01-20": ["1850-07-01,20.0,0.1,A,X,1N,1E"],  # in time
        "2024-06-01": ["1850-08-01,90.0,0.1,A,X,1N,1E"],  # too late
        "2024-12-01": ["2001-06-01,5.0,0.1,A,X,1N,1E"],  # still open
    }
    for day, lines in arrivals.items():
        feed = feed_of(spark, lines, file_name=f"{day}.csv").withColumn("received_at", F.to_timestamp(F.lit(day)))
        feed.coalesce(1).write.mode("append").parquet(landing)
    sj.start_late_readings(sj.feed_stream(spark, landing), root).awaitTermination()
    final = {r.year: (r.avg_temperature, r.readings) for r in sj.read_late_readings(spark, root).collect()}
    assert final == {1850: (15.0, 2), 2000: (1.0, 1)}
    late = sj.read_late_corrections(spark, root).collect()
    assert [(r.year, r.avg_temperature) for r in late] == [(1850, 90.0)]
