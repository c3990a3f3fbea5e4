"""Reports over saved price lines (``PRODUCT-COUNTRY<TAB>PRICE``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ranking import argmax_by
from millrace.operators.timelines import as_of, block_edges
from millrace.session import checkpoint_root
from millrace.sources.prices import valid_prices
from millrace.sources.sales import priced_rows

PAIR = ["product", "country"]


def priciest_country_by_product(feed: DataFrame) -> DataFrame:
    """Per product, the line with the highest price (ties: smallest country).

    Every line is a candidate, zero and negative prices included; lines with no
    usable price are left out.
    """
    best = argmax_by(valid_prices(feed), ["product"], "price", ["country"], ["country", "price"])
    return best.select("product", "country", F.col("price").alias("avg_price"))


def latest_prices(prices: DataFrame) -> DataFrame:
    """Per (product, country), the price of the most recently landed line.

    The latest ``received_at`` wins; within one delivery the highest line number.
    Lines that landed at the same instant in different files are ordered by file
    name so that the pick is deterministic.
    """
    best = prices.groupBy("product", "country").agg(
        F.max(F.struct("received_at", "file_name", "line_no", "price")).alias("_b")
    )
    return best.select(
        "product", "country", F.col("_b.price").alias("price"), F.col("_b.received_at").alias("updated_at")
    )


def upsert_latest_prices(feed: DataFrame) -> DataFrame:
    """The current price table keyed by (product, country) over the whole feed."""
    return latest_prices(valid_prices(feed))


def priciest_country_from_latest_prices(feed: DataFrame) -> DataFrame:
    """Per product, the country with the highest latest price (ties: smallest country)."""
    current = upsert_latest_prices(feed)
    best = argmax_by(current, ["product"], "price", ["country"], ["country", "price"])
    return best.select("product", "country", "price")



def price_points(prices: DataFrame) -> DataFrame:
    """One price per (product, country) and arrival time: of several lines that landed at once, the last file's last."""
    best = prices.groupBy(*PAIR, "received_at").agg(F.max(F.struct("file_name", "line_no", "price")).alias("_b"))
    return best.select(*PAIR, "received_at", F.col("_b.price").alias("price"))


def sales_at_list_price(sales_feed: DataFrame, price_feed: DataFrame) -> DataFrame:
    """Each sale's unit price against the saved price in force when the sale landed.

    In force is the latest price of the same product and country that landed no
    later than the sale. Sales without one stay, with null prices.
    """
    time = F.unix_micros("received_at")
    sold = priced_rows(sales_feed).where(F.col("quantity") != 0).select(
        "file_name", "received_at", "line_no", *PAIR, (F.col("revenue") / F.col("quantity")).alias("unit_price"), time.alias("_time"))
    listed = price_points(valid_prices(price_feed)).select(*PAIR, time.alias("_time"), F.col("price").alias("list_price"))
    priced = as_of(sold, listed, PAIR, "_time", "list_price", block_edges(sales_feed, time))
    ratio = F.when(F.col("list_price") != 0, F.col("unit_price") / F.col("list_price"))
    return priced.drop("_time").withColumn("price_ratio", ratio)


def price_periods(points: DataFrame) -> DataFrame:
    """From when to when each price held, from one price per (product, country) and arrival time.

    A period lasts until a different price lands; `valid_to` is null for the price
    that still holds. Points that repeat the price in force start no new period.
    """
    checkpoint_root(points.sparkSession)
    time = F.unix_micros("received_at")
    edges = block_edges(points, time)
    points = points.withColumn("_time", time)
    known = points.select(*PAIR, "_time", F.col("price").alias("_old"))
    changes = as_of(points, known, PAIR, "_time", "_old", edges, before=True).where("_old IS NULL OR _old != price")
    # The next change is the last one before, with time running backwards.
    changes = changes.select(*PAIR, F.col("received_at").alias("valid_from"), "price", (-F.col("_time")).alias("_time")).checkpoint()
    following = changes.select(*PAIR, "_time", F.col("valid_from").alias("valid_to"))
    periods = as_of(changes, following, PAIR, "_time", "valid_to", sorted(-e for e in edges), before=True)
    return periods.select(*PAIR, "valid_from", "valid_to", "price")


def price_history(feed: DataFrame) -> DataFrame:
    """The periods of every price over the whole feed."""
    return price_periods(price_points(valid_prices(feed)))
