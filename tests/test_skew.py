"""Reports stay exact when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.plans import sales, temperatures


def skewed_weather(spark, rows=60000):
    # Made-up readings: half of all rows are from one country, and a third of
    # that country's rows repeat a single temperature value.
    i = F.col("id")
    country = F.when(i % 2 == 0, F.lit("Hotland")).otherwise(F.concat(F.lit("C"), (i % 97).cast("string")))
    temp = F.when((i % 2 == 0) & (i % 3 == 0), F.lit(25.5)).otherwise(((i * 7919) % 60000) / 1000.0 - 20)
    line = F.concat_ws(",", F.lit("1990-06-01"), F.format_string("%.3f", temp), F.lit("0.1"),
                       F.concat(F.lit("City"), (i % 13).cast("string")), country, F.lit("1N"), F.lit("1E"))
    return spark.range(rows).select(
        F.lit("landing/w.csv").alias("file_name"), (i + 1).alias("line_no"), line.alias("line"),
        F.lit("2024-01-01 00:00:00").cast("timestamp").alias("received_at"),
    )


def test_per_country_top_n_under_skew(spark):
    feed = skewed_weather(spark)
    got = {(r.country, r["rank"]): (r.temperature, r.line) for r in temperatures.hottest_readings_by_country(feed, 3).collect()}
    rows = [(r.line.split(",")[4], float(r.line.split(",")[1]), r.line) for r in feed.collect()]
    best = {}
    for country, t, line in rows:
        t = 0.0 if t == 0 else t
        key = (country, t)
        if key not in best or line < best[key]:
            best[key] = line
    expected = {}
    for country in {c for c, _ in best}:
        temps = sorted((t for c, t in best if c == country), reverse=True)[:3]
        for rank, t in enumerate(temps, start=1):
            expected[(country, rank)] = (t, best[(country, t)])
    assert got == expected


def test_argmax_under_skew(spark):
    i = F.col("id")
    country = F.when(i % 3 != 0, F.lit("Bigland")).otherwise(F.concat(F.lit("K"), (i % 11).cast("string")))
    product = F.concat(F.lit("P"), (i % 5).cast("string"))
    line = F.concat_ws(",", country, F.lit("Web"), F.lit("Shop"), F.lit("Gear"), F.lit("Tents"), product,
                       F.lit("2020"), F.lit("Q1 2020"), F.format_string("%.2f", (i % 1000) / 10.0 + 1),
                       (i % 9 + 1).cast("string"), F.lit("0.1"))
    feed = spark.range(50000).select(
        F.lit("landing/s.csv").alias("file_name"), (i + 1).alias("line_no"), line.alias("line"),
        F.lit("2024-01-01 00:00:00").cast("timestamp").alias("received_at"))
    prices = {(r["product"], r.country): r.avg_price for r in sales.avg_price_by_product_country(feed).collect()}
    got = {r["product"]: (r.country, r.avg_price) for r in sales.priciest_country_by_product_from_sales(feed).collect()}
    for product in {p for p, _ in prices}:
        top = max(v for (p, _), v in prices.items() if p == product)
        country = min(c for (p, c), v in prices.items() if p == product and v == top)
        assert got[product] == (country, top)
