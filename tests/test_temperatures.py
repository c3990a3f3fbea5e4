"""Temperature parsing rules and reports on hand-made lines."""

from __future__ import annotations

import pytest

from millrace.plans import temperatures as t
from tests.conftest import feed_of

# Made-up readings: header, ties (30.0 and 30.00), empty and bad temperatures,
# an empty last field, a quoted comma, a lower-case country and a non-numeric date.
EDGE = [
    "date,temperature,uncertainty,city,country,latitude,longitude",
    "1900-01-01,10.0,0.5,Porto,Portugal,41N,8W",
    "1900-07-01,20.0,0.5,Porto,Portugal,41N,8W",
    "1900-07-01,30.0,0.5,Natal,Brazil,5S,35W",
    "1901-01-01,-4.0,0.5,Guarda,Portugal,40N,7W",
    "1901-07-01,30.00,0.5,Beja,Portugal,38N,7W",
    "1901-08-01,25.0,,Natal,Brazil,5S,35W",
    "1901-09-01,,,Natal,Brazil,5S,35W",
    "1901-10-01,n/a,0.5,Natal,Brazil,5S,35W",
    "1901-11-01,99.0,0.5,Natal,Brazil,5S,",
    '1901-12-01,98.0,0.5,"Natal, RN",Brazil,5S,35W',
    "1902-01-01,12.0,0.5,Faro,portugal,37N,7W",
    "unknown,5.0,0.5,Porto,Portugal,41N,8W",
]


@pytest.fixture()
def feed(spark):
    return feed_of(spark, EDGE)


def pairs(df, a, b):
    return sorted((r[a], r[b]) for r in df.collect())


def test_yearly_means(feed):
    assert pairs(t.yearly_mean_temperature(feed), "year", "avg_temperature") == [(1900, 20.0), (1901, 17.0), (1902, 12.0)]
    assert pairs(t.yearly_mean_temperature_text_year(feed), "year", "avg_temperature") == [
        ("1900", 20.0), ("1901", 17.0), ("1902", 12.0), ("unknown", 5.0)]
    assert pairs(t.yearly_mean_temperature_in_country(feed, "Portugal"), "year", "avg_temperature") == [
        ("1900", 15.0), ("1901", 13.0), ("unknown", 5.0)]
    assert t.yearly_mean_temperature_in_country(feed, "Atlantis").count() == 0


def test_hottest_distinct_with_survivor_rule(feed):
    top = t.hottest_readings(feed, 10).collect()
    assert [(r.temperature, r.line.split(",")[3]) for r in top] == [
        (30.0, "Natal"), (25.0, "Natal"), (20.0, "Porto"), (12.0, "Faro"), (10.0, "Porto"), (5.0, "Porto"),
        (-4.0, "Guarda")]
    one = t.hottest_readings_in_country(feed, "Portugal", 2).collect()
    assert [(r.temperature, r.line.split(",")[3]) for r in one] == [(30.0, "Beja"), (20.0, "Porto")]
    assert t.hottest_readings_in_country(feed, "Portugal", 0).count() == 0
    assert t.hottest_readings_in_country(feed, "Portugal", -3).count() == 0
    with pytest.raises(ValueError):
        t.hottest_readings_in_country(feed, "Portugal", 2.5)


def test_cutoff_and_minus_zero(spark):
    lines = [f"2000-01-01,{v},0.1,C{i},X,1N,1E" for i, v in enumerate([*range(1, 16), *range(1, 16)])]
    lines += ["2000-01-01,-0.0,0.1,Zero,X,1N,1E", "2000-01-01,0.0,0.1,Alpha,X,1N,1E"]
    feed = feed_of(spark, lines)
    top = t.hottest_readings(feed, 10).collect()
    assert [r.temperature for r in top] == [15.0, 14.0, 13.0, 12.0, 11.0, 10.0, 9.0, 8.0, 7.0, 6.0]
    cold = t.coldest_readings(feed, 1).collect()
    assert [(r["rank"], r.temperature) for r in cold] == [(1, 0.0)]
    assert str(cold[0].temperature) == "0.0"


def test_hottest_by_country_and_year(feed):
    by_country = sorted((r.country, r["rank"], r.temperature) for r in t.hottest_readings_by_country(feed, 2).collect())
    assert by_country == [("Brazil", 1, 30.0), ("Brazil", 2, 25.0), ("Portugal", 1, 30.0), ("Portugal", 2, 20.0),
                          ("portugal", 1, 12.0)]
    by_year = {r.year: (r.temperature, r.city) for r in t.hottest_reading_by_year(feed).collect()}
    assert by_year[1901] == (30.0, "Beja")


def test_country_year_reports(feed):
    extremes = {r.country: (r.readings, r.min_temperature, r.max_temperature) for r in t.temperature_extremes_by_country(feed).collect()}
    assert extremes["Portugal"] == (5, -4.0, 30.0)
    hottest_year = {r.country: r.year for r in t.hottest_year_by_country(feed).collect()}
    assert hottest_year == {"Brazil": 1900, "Portugal": 1900, "portugal": 1902}
    decades = {(r.country, r.decade): r.avg_temperature for r in t.decade_mean_temperature_by_country(feed).collect()}
    assert decades[("Portugal", 1900)] == pytest.approx(14.0)


def test_moving_average_and_trend(spark):
    lines = [f"{y}-01-01,{float(y - 2000)},0.1,C,X,1N,1E" for y in range(2000, 2012)]
    feed = feed_of(spark, lines)
    moving = {r.year: (r.moving_avg, r.years_used) for r in t.moving_average_yearly_temperature(feed).collect()}
    assert moving[2000] == (0.0, 1) and moving[2011] == (6.5, 10)
    trend = t.temperature_trend_by_country(feed).collect()[0]
    assert trend.years == 12 and trend.slope_per_century == pytest.approx(100.0) and trend.r2 == pytest.approx(1.0)


def test_anomalies(spark):
    lines = [f"{1900 + i}-07-01,20.0,0.1,Porto,Portugal,41N,8W" for i in range(30)]
    lines += ["1950-07-01,45.0,0.1,Porto,Portugal,41N,8W", "1950-08-01,20.0,0.1,Faro,Portugal,37N,7W"]
    flagged = t.temperature_anomalies(feed_of(spark, lines)).collect()
    assert [(r.city, r.month, r.temperature) for r in flagged] == [("Porto", 7, 45.0)]
    assert flagged[0].z > 3


def test_gap_fill_against_brute_force(spark):
    # Made-up readings: city A has gaps between Jan 1900 and Feb 1901, city B a single
    # month, and one line has a date in another format.
    lines = [
        "1900-01-01,1.0,0.1,A,X,1N,1E", "1900-03-01,3.0,0.1,A,X,1N,1E", "1900-03-01,5.0,0.1,A,X,1N,1E",
        "1901-02-01,7.0,0.1,A,X,1N,1E", "1950-06-01,9.0,0.1,B,X,1N,1E", "1900/04/01,11.0,0.1,A,X,1N,1E",
    ]
    got = {(r.city, r.year, r.month): (r.estimated_temperature, r.neighbours)
           for r in t.temperature_gap_fill(feed_of(spark, lines)).collect()}
    # Observed months of A: 1900-01 (1), 1900-03 (4), 1901-02 (7); span 1900-01 .. 1901-02.
    assert got[("A", 1900, 2)] == (4.0, 3)           # Jan, Mar and Feb of the next year
    assert got[("A", 1900, 4)] == (4.0, 1)           # neighbour Mar
    assert got[("A", 1901, 1)] == (4.0, 2)           # Feb 1901 and Jan 1900
    assert ("A", 1901, 3) not in got                 # outside the span
    assert ("A", 1900, 6) not in got                 # no observed neighbour
    assert not any(k[0] == "B" for k in got)


def test_station_clusters_cover_every_city(spark):
    lines = [f"2000-01-01,{20 + i % 3},0.1,C{i},X,{i}.5N,{i}.25W" for i in range(12)]
    lines.append("2000-01-01,5.0,0.1,NoPos,X,unknown,1E")
    out = t.station_clusters(feed_of(spark, lines), k=3).collect()
    assert sorted(r.city for r in out) == sorted(f"C{i}" for i in range(12))
    assert {r.cluster for r in out} <= {0, 1, 2}
    again = {r.city: r.cluster for r in t.station_clusters(feed_of(spark, lines), k=3).collect()}
    assert again == {r.city: r.cluster for r in out}


def test_station_clusters_recover_separated_climates(spark):
    # Made-up cities in three distinct climates: cold north, hot tropics, mild south.
    groups = {"north": (60.0, 10.0, 0.0), "tropic": (1.0, 40.0, 30.0), "south": (40.0, 70.0, 15.0)}
    lines = []
    for name, (lat, lon, temp) in groups.items():
        hemi = "S" if name == "south" else "N"
        for i in range(8):
            lines.append(f"2000-01-01,{temp + i * 0.1:.3f},0.1,{name}{i},X,{lat + i * 0.2:.2f}{hemi},{lon + i * 0.2:.2f}E")
    out = t.station_clusters(feed_of(spark, lines), k=3).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.city.rstrip("0123456789"), set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_group.values())
    assert len({next(iter(c)) for c in by_group.values()}) == 3
