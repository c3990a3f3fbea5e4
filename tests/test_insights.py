"""Reports on margins, demand, records, keywords and deliveries against plain-Python versions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from millrace.plans import deliveries, demand, quality, sales, temperatures, text
from millrace.sources.feeds import read_table
from millrace.sources.sales import sales_rows
from millrace.sources.weather import temperature_rows
from tests.conftest import data_dir, feed_of

NUMBER = re.compile(r"[\x00-\x20]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[fFdD]?[\x00-\x20]*", re.A)


def number(field):
    match = NUMBER.fullmatch(field or "")
    return float(match[1]) if match and math.isfinite(float(match[1])) else None


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture()
def retail(spark, folder):
    return read_table(spark, folder, "retail_feed")


@pytest.fixture()
def weather(spark, folder):
    return read_table(spark, folder, "weather_feed")


def same(rows, expected, keys):
    """Rows equal the expected values by key, up to the rounding of sums."""
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=2e-6), key


def dated(weather):
    for r in temperature_rows(weather).collect():
        if r.temperature is not None and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", r.date):
            yield r, int(r.date[:4]), r.date[5:7]


def test_gross_margin(retail):
    sums = defaultdict(lambda: [0.0, 0.0])
    for r in sales_rows(retail).collect():
        margin = number(r.gross_margin)
        if None not in (r.revenue, r.quantity, margin) and margin <= 1:
            sums[r.product_line, r.year][0] += margin * r.quantity
            sums[r.product_line, r.year][1] += r.quantity
    same(sales.gross_margin_by_product_line(retail).collect(), {k: (a / b if b else None,) for k, (a, b) in sums.items()}, 2)


def test_revenue_change_drivers(retail):
    totals = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for r in sales_rows(retail).collect():
        if None not in (r.revenue, r.quantity) and re.fullmatch("[0-9]{4}", r.year):
            total = totals[r.country, int(r.year)][r.product]
            total[0] += r.revenue
            total[1] += r.quantity
    expected = {}
    for (country, year), now in totals.items():
        if before := totals.get((country, year - 1)):
            kept = {p for p in now if p in before and now[p][1] and before[p][1]}
            expected[country, f"{year:04}"] = (
                sum(r for r, _ in now.values()) - sum(r for r, _ in before.values()),
                sum((now[p][0] / now[p][1] - before[p][0] / before[p][1]) * now[p][1] for p in kept),
                sum((now[p][1] - before[p][1]) * before[p][0] / before[p][1] for p in kept),
                sum(r for p, (r, _) in now.items() if p not in kept),
                -sum(r for p, (r, _) in before.items() if p not in kept),
            )
    rows = sales.revenue_change_drivers(retail).collect()
    same(rows, expected, 2)
    assert all(sum(r[3:]) == pytest.approx(r.revenue_change, abs=1e-3) for r in rows)


def outside_quotes(line):
    fields, inside = [""], False
    for sign in line:
        inside ^= sign == '"'
        if sign == "," and not inside:
            fields.append("")
        else:
            fields[-1] += sign
    return fields


def test_revenue_reconciliation(spark, folder, retail):
    first, expected = {}, defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])
    lines = retail.collect()
    for r in lines:
        first[r.file_name] = min(r.received_at, first.get(r.file_name, r.received_at))
    for r in lines:
        plain, again = r.line.rstrip(",").split(","), r.received_at > first[r.file_name]
        reported = len(plain) == 11 and number(plain[8]) is not None
        fields = plain if reported else outside_quotes(r.line)
        if reported or (len(fields) == 11 and number(fields[8]) is not None and not again):
            value, total = number(fields[8]), expected[fields[0].strip().lower()]
            total[0] += value * reported
            total[1] += value * (reported and again)
            total[2] += value * (not reported)
            total[3] += value * (not again)
    same(quality.revenue_reconciliation_by_country(retail).collect(), {(k,): tuple(v) for k, v in expected.items()}, 1)


def test_demand_by_temperature(retail, weather):
    readings, sold = defaultdict(list), defaultdict(float)
    for r, year, month in dated(weather):
        if 1 <= int(month) <= 12:
            readings[r.country, f"Q{(int(month) + 2) // 3} {year:04}"].append(r.temperature)
    for r in sales_rows(retail).collect():
        if r.quantity is not None and (r.country, r.quarter) in readings:
            sold[r.product_line, r.country, r.quarter] += r.quantity
    bands = defaultdict(list)
    for (line, *where), quantity in sold.items():
        bands[line, math.floor(round(fmean(readings[tuple(where)]), 6) / 5) * 5].append(quantity)
    same(demand.demand_by_temperature(retail, weather).collect(), {k: (sum(v), len(v), fmean(v)) for k, v in bands.items()}, 2)


def test_demand_of_one_quarter(spark):
    sold = feed_of(spark, ["X,m,r,Line,t,P,2014,Q3 2014,10.0,4,0.1", "X,m,r,Line,t,P,2014,Q2 2014,10.0,4,0.1"])
    readings = feed_of(spark, ["2014-07-01,-1.0,0.1,A,X,1N,1E", "2014-09-01,0.0,0.1,A,X,1N,1E", "2014-10-01,30.0,0.1,A,X,1N,1E"])
    assert [tuple(r) for r in demand.demand_by_temperature(sold, readings).collect()] == [("Line", -5, 4.0, 1, 4.0)]


def test_temperature_uncertainty(weather):
    values = defaultdict(list)
    for r in temperature_rows(weather).collect():
        year, value = re.fullmatch(r"[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*", r.date.split("-")[0]), number(r.uncertainty)
        if year and value is not None:
            values[r.country, int(year[1]) // 10 * 10].append(value)
    same(temperatures.temperature_uncertainty_by_country(weather).collect(), {k: (fmean(v),) for k, v in values.items()}, 2)


def test_temperature_records(weather):
    series = defaultdict(lambda: defaultdict(list))
    for r, year, month in dated(weather):
        series[r.country, r.city, month][year].append(r.temperature)
    expected = defaultdict(Counter)
    for years in series.values():
        for year in sorted(years)[1:]:
            earlier = [t for y in years if y < year for t in years[y]]
            expected[year].update(series=1, heat=int(max(years[year]) > max(earlier)), cold=int(min(years[year]) < min(earlier)))
    same(temperatures.temperature_records_by_year(weather).collect(), {(y,): (n["series"], n["heat"], n["cold"]) for y, n in expected.items()}, 1)


def test_warming_since_baseline(weather):
    rows = [(year, (r.country, r.city, month), r.temperature) for r, year, month in dated(weather)]
    baseline, above = defaultdict(list), defaultdict(list)
    for year, series, temperature in rows:
        if 1951 <= year <= 1980:
            baseline[series].append(temperature)
    normal = {series: fmean(t) for series, t in baseline.items()}
    for year, series, temperature in rows:
        if series in normal:
            above[year].append(temperature - normal[series])
    same(temperatures.warming_since_baseline(weather).collect(), {(y,): (fmean(a), len(a)) for y, a in above.items()}, 1)


def test_keywords_by_file(spark, folder):
    lines, counts = read_table(spark, folder, "story_lines"), defaultdict(Counter)
    for r in lines.collect():
        counts[r.file_name].update(re.findall(r"[^ \t\n\r\f]+", r.line or ""))
    files = Counter(word for found in counts.values() for word in found)
    expected = {}
    for name, found in counts.items():
        scored = sorted((-round(n * math.log(len(counts) / files[w]), 6), w.encode()) for w, n in found.items())
        expected |= {(name, i + 1): (w.decode(), found[w.decode()], -score) for i, (score, w) in enumerate(scored[:10])}
    got = {(r.file_name, r["rank"]): (r.word, r["count"], r.score) for r in text.keywords_by_file(lines).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][:2] == v[:2] and got[k][2] == pytest.approx(v[2], abs=2e-6) for k, v in expected.items())


def test_out_of_order_deliveries(spark, folder):
    log, landed = read_table(spark, folder, "sales_deliveries"), defaultdict(dict)
    far = [(9, "far", b, "f", t) for b, t in [(-(1 << 62), 50), (-1, 40), (0, 45), (1 << 20, 30), (1 << 40, 35), ((1 << 62) + 1, 33)]]
    log = log.select("delivery_id", "sender", "batch", "file_name", "received_at")
    log = log.union(spark.createDataFrame(far, "i long, s string, b long, f string, t long").selectExpr("i", "s", "b", "f", "timestamp_seconds(t)"))
    for r in log.collect():
        if r.batch is not None:
            landed[r.sender][r.batch] = min(r.received_at, landed[r.sender].get(r.batch, r.received_at))
    expected = {}
    for sender, batches in landed.items():
        earliest = None
        for batch in sorted(batches, reverse=True):
            at = batches[batch]
            if earliest is not None and at > earliest:
                expected[sender, batch] = (at, earliest, (at - earliest).total_seconds())
            earliest = at if earliest is None else min(at, earliest)
    got = {(r.sender, r.batch): tuple(r)[2:] for r in deliveries.out_of_order_deliveries(log).collect()}
    assert got == expected and ("far", -1) in got
