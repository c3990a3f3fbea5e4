"""Report files: each report rendered as text lines and written to a new folder.

Numbers are written as plain decimal text that reads back to the same double;
compound keys are joined with '-' and separated from the value by a tab, as the
saved price file and the key-value reports expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import decimal_text
from millrace.plans import sales, temperatures, text
from millrace.plans import prices as price_plans
from millrace.sinks.text import key_value_line, write_key_values, write_lines


def avg_price_lines(feed: DataFrame) -> DataFrame:
    """The price file: 'product-country<TAB>price' per product and country."""
    prices = sales.avg_price_by_product_country(feed)
    return prices.select("product", "country", key_value_line(["product", "country"], [decimal_text("avg_price")]).alias("line"))


def revenue_by_country_year_lines(feed: DataFrame) -> DataFrame:
    """'country-year<TAB>total' per country and year."""
    totals = sales.revenue_by_country_year(feed)
    return totals.select("country", "year", key_value_line(["country", "year"], [decimal_text("total_revenue")]).alias("line"))


def write_avg_price_file(feed: DataFrame, path: str) -> None:
    """Write the price file ordered by product, then country."""
    write_lines(avg_price_lines(feed), path, order=["product", "country"])


def write_revenue_by_country_year(feed: DataFrame, path: str) -> None:
    write_lines(revenue_by_country_year_lines(feed), path, order=["country", "year"])


def write_revenue_by_country(feed: DataFrame, path: str) -> None:
    write_key_values(sales.revenue_by_country(feed), ["country"], [decimal_text("total_revenue")], path)


def write_avg_price_by_country(feed: DataFrame, path: str) -> None:
    write_key_values(sales.avg_price_by_country(feed), ["country"], [decimal_text("avg_price")], path)


def write_mean_row_price_by_country(feed: DataFrame, path: str) -> None:
    write_key_values(sales.mean_row_price_by_country(feed), ["country"], [decimal_text("mean_row_price")], path)


def priciest_lines(best: DataFrame) -> DataFrame:
    """'product<TAB>country-price' lines of an arg-max result."""
    price = "avg_price" if "avg_price" in best.columns else "price"
    return best.select("product", key_value_line(["product"], [F.col("country"), decimal_text(price)]).alias("line"))


def write_priciest_country_by_product(price_feed: DataFrame, path: str) -> None:
    write_lines(priciest_lines(price_plans.priciest_country_by_product(price_feed)), path, order=["product"])


def write_priciest_country_by_product_from_sales(feed: DataFrame, path: str) -> None:
    write_lines(priciest_lines(sales.priciest_country_by_product_from_sales(feed)), path, order=["product"])


def write_yearly_mean_temperature(means: DataFrame, path: str) -> None:
    """'year<TAB>mean' lines sorted by year (numeric for int years, bytes for text)."""
    write_key_values(means, ["year"], [decimal_text("avg_temperature")], path)


def hottest_lines(feed: DataFrame, n: int = 10) -> DataFrame:
    """Rank and raw line of the hottest distinct readings."""
    return temperatures.ranked_hottest_readings(feed, n)


def write_hottest_readings(ranked: DataFrame, path: str) -> None:
    """Write raw lines in rank order, with no key."""
    write_lines(ranked, path, order=["rank"])


def word_count_lines(lines: DataFrame) -> DataFrame:
    return text.word_count_lines(lines)


def write_word_count(lines: DataFrame, path: str) -> None:
    """Write 'word<TAB>count' lines ordered by word in byte order."""
    write_lines(text.word_count_lines(lines), path, order=["word"])
