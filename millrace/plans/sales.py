"""Sales reports over the retail feed.

Every report starts from the sales rows of ``sources.sales``: verbatim,
byte-exact countries, products and years, so 'Canada', 'canada' and 'Canada '
are three countries. Every row counts, including repeated lines and second
deliveries of a file; use ``plans.quality.dedupe_sales_deliveries`` first to
drop re-deliveries.

Totals need a valid revenue. Prices need both revenue and quantity, and drop a
row missing either so that both sums cover the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import parse_double
from millrace.operators.aggregates import (
    count_by,
    exact_sum,
    mean_of_ratios_by,
    ratio_of_sums_by,
    sum_by,
)
from millrace.operators.edits import pairs_within_two_edits
from millrace.operators.ranking import argmax_by, argmin_by, clamp_n, top_k_rows
from millrace.sources.sales import priced_rows, revenue_rows, sales_rows


def revenue_by_country(feed: DataFrame) -> DataFrame:
    """Total revenue per country over all years (negative returns included)."""
    return sum_by(revenue_rows(feed), ["country"], "revenue", "total_revenue")


def revenue_by_country_year(feed: DataFrame) -> DataFrame:
    """Total revenue per (country, year), both verbatim text."""
    return sum_by(revenue_rows(feed), ["country", "year"], "revenue", "total_revenue")


def revenue_by_product(feed: DataFrame) -> DataFrame:
    """Total revenue per product over all countries and years."""
    return sum_by(revenue_rows(feed), ["product"], "revenue", "total_revenue")


def revenue_by_product_line_year(feed: DataFrame) -> DataFrame:
    """Total revenue per (product line, year)."""
    return sum_by(revenue_rows(feed), ["product_line", "year"], "revenue", "total_revenue")


def revenue_by_order_method_year(feed: DataFrame) -> DataFrame:
    """Total revenue per (order method, year): how sales split across channels."""
    return sum_by(revenue_rows(feed), ["order_method", "year"], "revenue", "total_revenue")


def revenue_by_quarter(feed: DataFrame) -> DataFrame:
    """Total revenue per (country, quarter), both verbatim text ('Q3 2014'): seasonality."""
    return sum_by(revenue_rows(feed), ["country", "quarter"], "revenue", "total_revenue")


def sales_line_count_by_country(feed: DataFrame) -> DataFrame:
    """Sales rows per country, valid measures or not, headers included."""
    return count_by(sales_rows(feed), ["country"], "line_count")


def avg_price_by_country(feed: DataFrame) -> DataFrame:
    """Quantity-weighted unit price per country: sum(revenue) / sum(quantity)."""
    return ratio_of_sums_by(priced_rows(feed), ["country"], "revenue", "quantity", "avg_price")


def avg_price_by_product_country(feed: DataFrame) -> DataFrame:
    """Quantity-weighted unit price per (product, country), kept as two columns."""
    return ratio_of_sums_by(priced_rows(feed), ["product", "country"], "revenue", "quantity", "avg_price")


def avg_price_by_product(feed: DataFrame) -> DataFrame:
    """Quantity-weighted unit price per product over all countries."""
    return ratio_of_sums_by(priced_rows(feed), ["product"], "revenue", "quantity", "avg_price")


def mean_row_price_by_country(feed: DataFrame) -> DataFrame:
    """Unweighted mean of each row's revenue / quantity, per country."""
    return mean_of_ratios_by(priced_rows(feed), ["country"], "revenue", "quantity", "mean_row_price")


def mean_row_price_by_product_country(feed: DataFrame) -> DataFrame:
    """Unweighted mean of row unit prices per (product, country)."""
    return mean_of_ratios_by(priced_rows(feed), ["product", "country"], "revenue", "quantity", "mean_row_price")


def priciest_country_by_product_from_sales(feed: DataFrame) -> DataFrame:
    """Per product, the country with the highest weighted average price.

    The two stages (price per product and country, then the arg-max per product)
    form one plan with no intermediate file, so hyphens inside names are harmless.
    Ties go to the smallest country in byte order; null prices never win.
    """
    prices = avg_price_by_product_country(feed)
    best = argmax_by(prices, ["product"], "avg_price", ["country"], ["country", "avg_price"])
    return best.select("product", "country", "avg_price")


def cheapest_country_by_product(feed: DataFrame) -> DataFrame:
    """Per product, the country with the lowest weighted average price."""
    prices = avg_price_by_product_country(feed)
    best = argmin_by(prices, ["product"], "avg_price", ["country"], ["country", "avg_price"])
    return best.select("product", "country", "avg_price")


def priciest_product_by_country(feed: DataFrame) -> DataFrame:
    """Per country, the product with the highest weighted average price there."""
    prices = avg_price_by_product_country(feed)
    best = argmax_by(prices, ["country"], "avg_price", ["product"], ["product", "avg_price"])
    return best.select("country", "product", "avg_price")


def top_country_by_year(feed: DataFrame) -> DataFrame:
    """Per year, the country with the highest total revenue (ties: smallest country)."""
    totals = revenue_by_country_year(feed)
    best = argmax_by(totals, ["year"], "total_revenue", ["country"], ["country", "total_revenue"])
    return best.select("year", "country", "total_revenue")


def top_products_by_revenue(feed: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest total revenue, ranked 1..n (ties: product)."""
    n = clamp_n(n)
    ranked = top_k_rows(revenue_by_product(feed), [F.desc("total_revenue"), F.asc("product")], n)
    return ranked.select("rank", "product", "total_revenue")


def _partial_revenue(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable partial sums: exact decimal part, oversized double part, count."""
    return rows.groupBy(*keys).agg(
        F.sum("revenue_exact").alias("_exact"),
        F.sum(F.when(F.col("revenue_exact").isNull(), F.col("revenue"))).alias("_large"),
        F.count("revenue").alias("_n"),
    )


def _merged_total(exact: str = "_exact", large: str = "_large", n: str = "_n"):
    total = F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(large), F.lit(0.0))
    return F.when(F.sum(n) > 0, total)


def revenue_rollup_country_year(feed: DataFrame) -> DataFrame:
    """Revenue per (country, year), per country and in total, in one result.

    The raw rows are aggregated once to (country, year) partial sums; the
    subtotals and the grand total roll up from that small result, so the raw
    rows are never expanded three-fold. Subtotals are exact sums of details.
    """
    detail = _partial_revenue(revenue_rows(feed), ["country", "year"])
    rolled = detail.rollup("country", "year").agg(
        _merged_total().alias("total_revenue"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("country_year"))
        .when(F.col("_gid") == 1, F.lit("country"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "country", "year", "total_revenue")


def revenue_share_by_country(feed: DataFrame) -> DataFrame:
    """Each country's total revenue and its share of the grand total.

    The raw rows are aggregated once to per-country partial sums; the grand
    total is a window over that result (one row per country), so the feed is
    scanned once and the grand total stays exact.
    """
    per_country = _partial_revenue(revenue_rows(feed), ["country"])
    everything = Window.partitionBy()
    grand = F.when(
        F.sum("_n").over(everything) > 0,
        F.coalesce(F.sum("_exact").over(everything).cast("double"), F.lit(0.0))
        + F.coalesce(F.sum("_large").over(everything), F.lit(0.0)),
    )
    total = F.coalesce(F.col("_exact").cast("double"), F.lit(0.0)) + F.coalesce(F.col("_large"), F.lit(0.0))
    with_total = per_country.select("country", total.alias("total_revenue"), grand.alias("_grand"))
    share = F.when(F.col("_grand") != 0, F.try_divide(F.col("total_revenue"), F.col("_grand")))
    return with_total.select("country", "total_revenue", share.alias("share"))


def yearly_revenue_change_by_country(feed: DataFrame) -> DataFrame:
    """Year-over-year revenue change per country, for four-digit years.

    The previous year's total is looked up with a lag over each country's yearly
    totals (already aggregated, so each window partition is one row per year).
    """
    totals = revenue_by_country_year(feed).where(F.col("year").rlike(r"^[0-9]{4}\z"))
    years = totals.withColumn("_y", F.col("year").cast("int"))
    w = Window.partitionBy("country").orderBy("_y")
    prev_y = F.lag("_y").over(w)
    prev_total = F.lag("total_revenue").over(w)
    with_prev = years.select(
        "country", "year", "total_revenue",
        F.when(prev_y == F.col("_y") - 1, prev_total).alias("previous_revenue"),
    )
    change = F.col("total_revenue") - F.col("previous_revenue")
    ratio = F.when(F.col("previous_revenue") != 0, F.try_divide(change, F.col("previous_revenue")))
    return with_prev.select(
        "country", "year", "total_revenue", "previous_revenue", change.alias("change"), ratio.alias("change_ratio")
    )


def approx_distinct_products_by_country(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per country (HyperLogLog++, ~1% error)."""
    return revenue_rows(feed).groupBy("country").agg(
        F.approx_count_distinct("product", rsd).alias("products")
    )


def sampled_revenue_by_country(feed: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Revenue per country estimated from a Bernoulli sample of the sales rows.

    Each row is kept independently with probability ``fraction``; the kept
    revenue is scaled by 1 / fraction. ``fraction`` = 1 gives exact totals.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be in (0, 1], got {fraction!r}")
    # Sampling lines before they are parsed gives each row the same chance.
    kept = revenue_rows(feed if fraction == 1 else feed.sample(withReplacement=False, fraction=fraction, seed=seed))
    return kept.groupBy("country").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (exact_sum("revenue", "revenue_exact") / F.lit(float(fraction))).alias("est_revenue"),
    )


def revenue_forecast_by_country(feed: DataFrame) -> DataFrame:
    """Next year's revenue per country from a least-squares line through past years.

    Uses the yearly totals of four-digit years. With one year of history the
    forecast repeats it; a negative fitted value is kept (returns can dominate).
    """
    totals = revenue_by_country_year(feed).where(F.col("year").rlike(r"^[0-9]{4}\z"))
    pts = totals.select("country", F.col("year").cast("int").alias("x"), F.col("total_revenue").alias("y"))
    fit = pts.groupBy("country").agg(
        F.count(F.lit(1)).alias("years"),
        F.max("x").alias("last_year"),
        F.max_by("y", "x").alias("last_revenue"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    next_year = F.col("last_year") + 1
    forecast = F.when(F.col("slope").isNull(), F.col("last_revenue")).otherwise(
        F.col("intercept") + F.col("slope") * next_year
    )
    return fit.select(
        "country", "years", "last_year", "last_revenue",
        next_year.cast("int").alias("forecast_year"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope_per_year"),
        forecast.alias("forecast_revenue"),
    )


def hourly_sales_arrivals(feed: DataFrame) -> DataFrame:
    """Sales rows landed and revenue received per country in each UTC hour of arrival.

    Works on a batch or a streaming feed. There is no watermark: files read out of
    arrival order count as well, and the state is one row per hour and country.
    """
    rows = sales_rows(feed)
    hourly = rows.groupBy(F.window("received_at", "1 hour").alias("w"), "country").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("revenue", "revenue_exact").alias("revenue"),
    )
    return hourly.select(F.col("w.start").alias("window_start"), "country", "lines", "revenue")


def gross_margin_by_product_line(feed: DataFrame) -> DataFrame:
    """Quantity-weighted gross margin per (product line, year), both verbatim text.

    A margin is a fraction of revenue, so one above 1 comes from a line whose fields
    have shifted and is left out. Null where the quantities add up to zero.
    """
    rows = priced_rows(feed).withColumn("margin", parse_double("gross_margin")).where(F.col("margin") <= 1)
    quantity = exact_sum("quantity", "quantity_exact")
    weighted = F.sum(F.col("margin") * F.col("quantity"))
    return rows.groupBy("product_line", "year").agg(F.when(quantity != 0, F.try_divide(weighted, quantity)).alias("gross_margin"))


def revenue_change_drivers(feed: DataFrame) -> DataFrame:
    """Each country's revenue change on the year before, split into four effects that add up to it.

    Products sold in both years with non-zero quantities give the price effect (new
    quantity at the change of unit price) and the volume effect (change of quantity
    at the old price); all others count as new or dropped products. Only four-digit
    years count. Each yearly total of a product is dealt to its own year and, as the
    former total, to the next, so the years meet in an aggregate and not in a join.
    """
    totals = priced_rows(feed).where(F.col("year").rlike(r"^[0-9]{4}\z")).groupBy("country", "product", "year").agg(
        exact_sum("revenue", "revenue_exact").alias("r"), exact_sum("quantity", "quantity_exact").alias("q")
    )
    year, nothing = F.col("year").cast("int"), F.lit(None).cast("double")
    now = F.struct(year.alias("y"), F.col("r").alias("r1"), F.col("q").alias("q1"), nothing.alias("r0"), nothing.alias("q0"))
    later = F.struct((year + 1).alias("y"), nothing.alias("r1"), nothing.alias("q1"), F.col("r").alias("r0"), F.col("q").alias("q0"))
    both = totals.select("country", "product", F.inline(F.array(now, later)))
    products = both.groupBy("country", "product", "y").agg(*[F.max(c).alias(c) for c in ("r1", "q1", "r0", "q0")])
    r1, q1, r0, q0 = (F.col(c) for c in ("r1", "q1", "r0", "q0"))
    kept = F.coalesce((q0 != 0) & (q1 != 0), F.lit(False))

    def total(amount, condition=None):
        amount = amount if condition is None else F.when(condition, amount)
        return F.round(F.coalesce(F.sum(amount), F.lit(0.0)), 6) + F.lit(0.0)

    changes = products.groupBy("country", "y").agg(
        total(F.coalesce(r1, F.lit(0.0)) - F.coalesce(r0, F.lit(0.0))).alias("revenue_change"),
        total((F.try_divide(r1, q1) - F.try_divide(r0, q0)) * q1, kept).alias("price_effect"),
        total((q1 - q0) * F.try_divide(r0, q0), kept).alias("volume_effect"),
        total(r1, ~kept).alias("new_products"),
        total(-r0, ~kept).alias("dropped_products"),
        F.count(r1).alias("_now"), F.count(r0).alias("_before"),
    )
    return changes.where("_now > 0 AND _before > 0").select(
        "country", F.lpad(F.col("y").cast("string"), 4, "0").alias("year"),
        "revenue_change", "price_effect", "volume_effect", "new_products", "dropped_products",
    )


def product_name_variants(feed: DataFrame) -> DataFrame:
    """Product names at most two typing errors apart, with how many sales rows use each.

    Names are compared verbatim: letter case, white space and Unicode composition
    count as differences. `product_a` is the smaller name in byte order.
    """
    names = sales_rows(feed).groupBy("product").agg(F.count("*").alias("rows"))
    pairs = pairs_within_two_edits(names, "product", "rows")
    return pairs.select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "edits", F.col("count_a").alias("rows_a"), F.col("count_b").alias("rows_b"))
