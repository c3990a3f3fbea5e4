"""Validating and running requested temperature reports."""

from __future__ import annotations

import datetime as dt

from millrace.plans import requests, temperatures
from tests.conftest import feed_of

WHEN = dt.datetime(2024, 1, 1)
# Made-up requests with typed arguments as users enter them.
REQUESTS = [
    (1, WHEN, "yearly_mean_temperature_in_country", "Portugal", None, "analyst-a"),
    (2, WHEN, "yearly_mean_temperature_in_country", None, None, "analyst-a"),
    (3, WHEN, "hottest_readings_in_country", "Portugal", " 2 ", "analyst-b"),
    (4, WHEN, "hottest_readings_in_country", "Portugal", "ten", "analyst-b"),
    (5, WHEN, "hottest_readings_in_country", "Portugal", "2.5", "analyst-b"),
    (6, WHEN, "hottest_readings_in_country", "Portugal", "0", "analyst-b"),
    (7, WHEN, "hottest_readings_in_country", "Portugal", None, "analyst-b"),
    (8, WHEN, "hottest_readings_in_country", "portugal ", "3", "analyst-c"),
    (9, WHEN, "hottest_readings_in_country", "Brazil", "-1", "analyst-c"),
]
SCHEMA = "request_id bigint, requested_at timestamp, job string, country string, n string, requested_by string"
READINGS = [
    "1900-01-01,10.0,0.5,Porto,Portugal,41N,8W",
    "1900-07-01,20.0,0.5,Porto,Portugal,41N,8W",
    "1901-07-01,30.0,0.5,Beja,Portugal,38N,7W",
    "1901-07-01,30.00,0.5,Faro,Portugal,37N,7W",
    "1900-07-01,30.0,0.5,Natal,Brazil,5S,35W",
]


def test_validation(spark):
    got = {r.request_id: (r.status, r.n_value) for r in requests.validate_report_requests(spark.createDataFrame(REQUESTS, SCHEMA)).collect()}
    assert got == {1: ("ok", None), 2: ("missing_country", None), 3: ("ok", 2), 4: ("bad_n", None), 5: ("bad_n", None),
                   6: ("ok", 0), 7: ("bad_n", None), 8: ("ok", 3), 9: ("ok", -1)}


def test_run_matches_single_reports(spark):
    feed = feed_of(spark, READINGS)
    out = requests.run_report_requests(spark.createDataFrame(REQUESTS, SCHEMA), feed).collect()
    yearly = sorted((r.year, r.avg_temperature) for r in out if r.request_id == 1)
    assert yearly == sorted((r.year, r.avg_temperature) for r in temperatures.yearly_mean_temperature_in_country(feed, "Portugal").collect())
    top = sorted((r["rank"], r.temperature, r.line) for r in out if r.request_id == 3)
    single = temperatures.hottest_readings_in_country(feed, "Portugal", 2).collect()
    assert top == [(i + 1, r.temperature, r.line) for i, r in enumerate(single)]
    assert {r.request_id for r in out} == {1, 3}
