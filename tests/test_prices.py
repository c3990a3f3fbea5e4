"""Saved price lines: key splitting, rejection reasons, latest prices."""

from __future__ import annotations

from millrace.plans import prices, quality
from millrace.sources.prices import read_price_lines
from tests.conftest import feed_of

# Made-up price lines: hyphenated names, a key without hyphen, empty, non-finite
# and suffixed prices, and a third field.
LINES = [
    "Dome-Brazil\t30.0",
    "Dome-Portugal\t25.0",
    "Glow-Brazil\t20.0",
    "Glow-Portugal\t20.0",
    "Leaflet-Spain\t0.0",
    "Leaflet-Chile\t-0.0",
    "Sack-Chile\tInfinity",
    "T-Shirt-Peru\t15.0",
    "X-Guinea-Bissau\t12.5f",
    "nohyphen\t3.0",
    "Lamp-Peru\t",
    "Lamp-Peru\tNaN",
    "Lamp-Peru\t1.0\textra",
]


def test_read_and_reject(spark):
    feed = feed_of(spark, LINES)
    got = [(r.product, r.country, r.price) for r in read_price_lines(feed).orderBy("line_no").collect()]
    assert got[7:9] == [("T-Shirt", "Peru", 15.0), ("X-Guinea", "Bissau", 12.5)]
    assert got[5] == ("Leaflet", "Chile", 0.0) and got[6] == ("Sack", "Chile", None)
    reasons = [(r.line_no, r.reason) for r in quality.rejected_price_lines(feed).orderBy("line_no").collect()]
    assert reasons == [(7, "bad_number"), (10, "bad_key"), (11, "field_count"), (12, "bad_number"), (13, "field_count")]


def test_priciest_country(spark):
    got = sorted((r.product, r.country, r.avg_price) for r in prices.priciest_country_by_product(feed_of(spark, LINES)).collect())
    assert got == [("Dome", "Brazil", 30.0), ("Glow", "Brazil", 20.0), ("Leaflet", "Chile", 0.0),
                   ("T-Shirt", "Peru", 15.0), ("X-Guinea", "Bissau", 12.5)]


def test_latest_price_wins(spark):
    old = feed_of(spark, ["A-X\t5.0", "A-X\t6.0", "B-X\t1.0"], received_at="2024-01-01 00:00:00")
    new = feed_of(spark, ["A-X\t2.0"], file_name="landing/f-001.csv", received_at="2024-02-01 00:00:00")
    current = {(r.product, r.country): r.price for r in prices.upsert_latest_prices(old.unionByName(new)).collect()}
    assert current == {("A", "X"): 2.0, ("B", "X"): 1.0}
    only_old = {(r.product, r.country): r.price for r in prices.upsert_latest_prices(old).collect()}
    assert only_old[("A", "X")] == 6.0
    best = {r.product: (r.country, r.price) for r in prices.priciest_country_from_latest_prices(old.unionByName(new)).collect()}
    assert best == {"A": ("X", 2.0), "B": ("X", 1.0)}
