"""The line parsers agree with a plain-Python reading of the same rules on every row."""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from millrace.sources.prices import parse_price_lines
from millrace.sources.sales import parse_sales_lines
from millrace.sources.weather import parse_temperature_lines
from tests.conftest import data_dir

NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?")


def trim(s: str) -> str:
    a, b = 0, len(s)
    while a < b and ord(s[a]) <= 32:
        a += 1
    while b > a and ord(s[b - 1]) <= 32:
        b -= 1
    return s[a:b]


def number(text):
    if text is None or not NUMBER.fullmatch(trim(text)):
        return None
    value = float(trim(text).rstrip("fFdD"))
    return value + 0.0 if math.isfinite(value) else None


def fields(line: str, sep: str) -> list[str]:
    stripped = line.rstrip(sep)
    return [] if stripped == "" else stripped.split(sep)


def by_key(rows):
    out = {}
    for key, value in rows:
        out.setdefault(key, []).append(value)
    return {k: sorted(map(repr, v)) for k, v in out.items()}


CASES = {
    "retail_feed": (parse_sales_lines, ",", 11, {"country": 0, "product": 5, "year": 6}, {"revenue": 8, "quantity": 9}),
    "weather_feed": (parse_temperature_lines, ",", 7, {"country": 4, "city": 3, "date": 0}, {"temperature": 1}),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", sorted(CASES))
def test_parser_matches_plain_python(spark, tables, table):
    parse, sep, n, texts, measures = CASES[table]
    path = os.path.join(data_dir(tables), f"{table}.parquet")
    expected = []
    for r in pq.read_table(path).to_pylist():
        f = fields(r["line"], sep)
        ok = len(f) == n
        row = (len(f), *[f[i] if ok else None for i in texts.values()], *[number(f[i]) if ok else None for i in measures.values()])
        expected.append(((r["file_name"], r["line_no"], r["received_at"].replace(tzinfo=None)), row))
    got = [((r.file_name, r.line_no, r.received_at), (r.field_count, *[r[c] for c in texts], *[r[c] for c in measures]))
           for r in parse(spark.read.parquet(path)).collect()]
    assert by_key(got) == by_key(expected)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_price_parser_matches_plain_python(spark, tables):
    path = os.path.join(data_dir(tables), "price_lines.parquet")
    expected = []
    for r in pq.read_table(path).to_pylist():
        f = fields(r["line"], "\t")
        ok = len(f) == 2 and "-" in f[0]
        product, country = (f[0].rsplit("-", 1) if ok else (None, None))
        expected.append(((r["file_name"], r["line_no"], r["received_at"].replace(tzinfo=None)),
                         (len(f), product, country, number(f[1]) if len(f) == 2 else None)))
    got = [((r.file_name, r.line_no, r.received_at), (r.field_count, r.product, r.country, r.price))
           for r in parse_price_lines(spark.read.parquet(path)).collect()]
    assert by_key(got) == by_key(expected)
