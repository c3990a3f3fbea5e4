"""Sales parsing rules and reports on hand-made lines, dirty ones included."""

from __future__ import annotations

import pytest

from millrace.plans import quality, sales
from millrace.sources.sales import parse_sales_lines, read_sales_lines
from tests.conftest import feed_of

HEADER = "country,order_method,retailer_type,product_line,product_type,product,year,quarter,revenue,quantity,gross_margin"
# Made-up sales lines covering each rule: header, a price tie, an empty
# quantity, an empty last field, a quoted comma, a zero quantity, a hyphenated
# product and a zero price.
EDGE = [
    HEADER,
    "Portugal,Web,Shop,Camping,Tents,Dome,2012,Q1 2012,100,10,0.3",
    "Portugal,Web,Shop,Camping,Tents,Dome,2013,Q1 2013,900,30,0.3",
    "Portugal,Fax,Shop,Camping,Lamps,Glow,2013,Q2 2013,200,10,0.4",
    "Brazil,Web,Shop,Camping,Tents,Dome,2012,Q1 2012,300,10,0.3",
    "Brazil,E-mail,Shop,Camping,Lamps,Glow,2012,Q3 2012,200,10,0.4",
    "Brazil,Web,Shop,Camping,Lamps,Glow,2013,Q3 2013,50,,0.4",
    "Brazil,Web,Shop,Camping,Lamps,Glow,2013,Q4 2013,70,7,",
    'Brazil,Web,Shop,Camping,Tents,"Dome, XL",2013,Q4 2013,80,8,0.2',
    "Chile,Web,Shop,Camping,Packs,Sack,2012,Q1 2012,40,0,0.1",
    "Peru,Web,Shop,Clothes,Tops,T-Shirt,2012,Q1 2012,60,4,0.5",
    "Spain,Web,Shop,Camping,Maps,Leaflet,2012,Q1 2012,0,5,0.0",
]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_revenue_by_country(spark):
    got = rows(sales.revenue_by_country(feed_of(spark, EDGE)), "country", "total_revenue")
    assert got == [("Brazil", 550.0), ("Chile", 40.0), ("Peru", 60.0), ("Portugal", 1200.0), ("Spain", 0.0)]


def test_revenue_by_country_year(spark):
    got = rows(sales.revenue_by_country_year(feed_of(spark, EDGE)), "country", "year", "total_revenue")
    assert got == [
        ("Brazil", "2012", 500.0), ("Brazil", "2013", 50.0), ("Chile", "2012", 40.0), ("Peru", "2012", 60.0),
        ("Portugal", "2012", 100.0), ("Portugal", "2013", 1100.0), ("Spain", "2012", 0.0),
    ]


def test_weighted_and_unweighted_prices(spark):
    feed = feed_of(spark, EDGE)
    weighted = dict(rows(sales.avg_price_by_country(feed), "country", "avg_price"))
    assert weighted == {"Brazil": 25.0, "Chile": None, "Peru": 15.0, "Portugal": 24.0, "Spain": 0.0}
    unweighted = dict(rows(sales.mean_row_price_by_country(feed), "country", "mean_row_price"))
    assert unweighted == {"Brazil": 25.0, "Chile": None, "Peru": 15.0, "Portugal": 20.0, "Spain": 0.0}


def test_price_per_product_and_country_keeps_hyphens(spark):
    got = rows(sales.avg_price_by_product_country(feed_of(spark, EDGE)), "product", "country", "avg_price")
    assert got == [
        ("Dome", "Brazil", 30.0), ("Dome", "Portugal", 25.0), ("Glow", "Brazil", 20.0), ("Glow", "Portugal", 20.0),
        ("Leaflet", "Spain", 0.0), ("Sack", "Chile", None), ("T-Shirt", "Peru", 15.0),
    ]


def test_priciest_country_ties_zero_and_null(spark):
    got = rows(sales.priciest_country_by_product_from_sales(feed_of(spark, EDGE)), "product", "country", "avg_price")
    assert got == [("Dome", "Brazil", 30.0), ("Glow", "Brazil", 20.0), ("Leaflet", "Spain", 0.0), ("T-Shirt", "Peru", 15.0)]


def test_cheapest_and_priciest_product(spark):
    feed = feed_of(spark, EDGE)
    assert rows(sales.cheapest_country_by_product(feed), "product", "country")[:2] == [("Dome", "Portugal"), ("Glow", "Brazil")]
    assert dict(rows(sales.priciest_product_by_country(feed), "country", "product"))["Portugal"] == "Dome"


def test_field_count_and_reasons(spark):
    lines = [
        "a,b,c,d,e,f,2014,Q1 2014,n/a,,0.1",      # revenue bad, quantity empty: revenue checked first
        "a,b,c,d,e,f,2014,Q1 2014,,n/a,0.1",      # revenue empty
        "a,b,c,d,e,f,2014,Q1 2014,10,n/a,0.1",    # quantity bad
        "a,b,c,d,e,f,2014,Q1 2014,10,,0.1",       # quantity empty
        "a,b,c,d,e,f,2014,Q1 2014,Infinity,1,0.1",
        "a,b,c,d,e,f,2014,Q1 2014,10,1,0.1,,,",   # trailing empty fields removed: 11 fields
        "a,b,c,d,e,f,2014,Q1 2014,10,1,0.1\r",    # carriage return kept in the last field
        "",
        ",,,",
        "x;y;z",
    ]
    parsed = parse_sales_lines(feed_of(spark, lines)).orderBy("line_no").collect()
    assert [r["field_count"] for r in parsed] == [11, 11, 11, 11, 11, 11, 11, 0, 0, 1]
    assert [r["reason"] for r in parsed] == [
        "bad_number", "empty_value", "bad_number", "empty_value", "bad_number", None, None,
        "field_count", "field_count", "field_count",
    ]
    assert parsed[6]["gross_margin"] == "0.1\r"


def test_numbers(spark):
    fields = [" 12.5 ", "1e3", "1.00e+03", "12.5f", "7D", "1.", ".5", "+3", "-0.0", "NaN", "Infinity",
              "-Infinity", "0x10", "1e400", "n/a", "", " ", "1.2.3", "e5", "12,5"]
    lines = [f"c,m,r,l,t,p,2014,Q1 2014,{f},1,0.1" for f in fields]
    got = [r["revenue"] for r in parse_sales_lines(feed_of(spark, lines)).orderBy("line_no").collect()]
    assert got == [12.5, 1000.0, 1000.0, 12.5, 7.0, 1.0, 0.5, 3.0, 0.0, None, None,
                   None, None, None, None, None, None, None, None, None]
    assert str(got[8]) == "0.0"


def test_read_sales_lines_keeps_text_verbatim(spark):
    lines = [HEADER, " Canada ,m,r,l,t,Tent 2-Man,' 2014,Q1,5,1,0.1", "canada,m,r,l,t,Tent,,Q1,5,1,0.1"]
    got = read_sales_lines(feed_of(spark, lines)).orderBy("line_no").collect()
    assert [(r.country, r.product, r.year, r.revenue) for r in got] == [
        ("country", "product", "year", None), (" Canada ", "Tent 2-Man", "' 2014", 5.0), ("canada", "Tent", "", 5.0)]


def test_every_row_counts_including_copies(spark):
    line = "Italy,m,r,l,t,Tent,2014,Q1 2014,10.25,2,0.1"
    first = feed_of(spark, [line, line], received_at="2024-01-01 00:00:00")
    again = feed_of(spark, [line, line], received_at="2024-01-02 00:00:00")
    feed = first.unionByName(again).unionByName(first.limit(1))
    assert rows(sales.revenue_by_country(feed), "country", "total_revenue") == [("Italy", 51.25)]
    assert rows(sales.sales_line_count_by_country(feed), "country", "line_count") == [("Italy", 5)]
    deduped = quality.dedupe_sales_deliveries(feed)
    assert deduped.count() == 3  # both lines (and the copy) of the first delivery only


def test_top_products_rollup_share_change(spark):
    lines = [
        "A,m,r,Gear,t,P1,2013,Q1 2013,100,1,0.1",
        "A,m,r,Gear,t,P2,2014,Q1 2014,300,1,0.1",
        "B,m,r,Gear,t,P1,2014,Q1 2014,100,1,0.1",
        "B,m,r,Gear,t,P3,2015,Q1 2015,-50,1,0.1",
        "B,m,r,Gear,t,P3, 2015,Q1 2015,10,1,0.1",
    ]
    feed = feed_of(spark, lines)
    top = [(r["rank"], r.product, r.total_revenue) for r in sales.top_products_by_revenue(feed, 2).orderBy("rank").collect()]
    assert top == [(1, "P2", 300.0), (2, "P1", 200.0)]
    assert sales.top_products_by_revenue(feed, 0).count() == 0
    rolled = rows(sales.revenue_rollup_country_year(feed), "level", "country", "year", "total_revenue")
    assert ("total", None, None, 460.0) in rolled and ("country", "B", None, 60.0) in rolled
    assert len([r for r in rolled if r[0] == "country_year"]) == 5
    share = dict(rows(sales.revenue_share_by_country(feed), "country", "share"))
    assert abs(share["A"] + share["B"] - 1) < 1e-12
    change = {(r.country, r.year): (r.previous_revenue, r.change) for r in sales.yearly_revenue_change_by_country(feed).collect()}
    assert change[("A", "2014")] == (100.0, 200.0)
    assert change[("B", "2015")] == (100.0, -150.0)
    assert ("B", " 2015") not in change
    best = rows(sales.top_country_by_year(feed), "year", "country")
    assert best == [(" 2015", "B"), ("2013", "A"), ("2014", "A"), ("2015", "B")]


def test_sampled_revenue_full_fraction_is_exact(spark):
    feed = feed_of(spark, EDGE)
    exact = dict(rows(sales.revenue_by_country(feed), "country", "total_revenue"))
    sampled = {r.country: (r.sampled_rows, r.est_revenue) for r in sales.sampled_revenue_by_country(feed, 1.0).collect()}
    assert {c: v[1] for c, v in sampled.items()} == exact


def test_repeated_lines(spark):
    lines = ["a,1", "a,1", "b,2", "a,1", "a,1", "a,1"]
    feed = feed_of(spark, lines)
    copy = feed.where("line_no = 5")
    got = sorted(r.line_no for r in quality.repeated_line_report(feed.unionByName(copy)).collect())
    assert got == [2, 5, 5, 6]


def test_very_small_and_very_large_numbers_keep_their_totals(spark):
    line = "C,m,r,l,t,P,2014,Q1 2014,{},{},0.1"
    small = sales.avg_price_by_country(feed_of(spark, [line.format("4e-11", "2e-11")])).first()
    assert small.avg_price == pytest.approx(2.0)
    large = feed_of(spark, [line.format("9e14", "1")] * 300)
    assert sales.mean_row_price_by_country(large).first()[1] == pytest.approx(9e14)
