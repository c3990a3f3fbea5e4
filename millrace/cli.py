"""Command-line reports over raw landed text files.

    python -m millrace <report> <input> <output> [arguments]

``input`` is a file or folder of raw text files (sales, temperature or price
lines, or free text), read as landed lines; ``output`` is a new folder that
receives the report as text lines. An existing output folder is an error.
Run with spark-submit on a cluster; the session comes from the environment.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.plans import exports, prices, temperatures
from millrace.sources.feeds import read_landed_files, read_lines


def _word_count(spark, args):
    exports.write_word_count(read_lines(spark, args.input), args.output)


def _sales(write: Callable[[DataFrame, str], None]):
    def run(spark, args):
        write(read_landed_files(spark, args.input), args.output)

    return run


def _priciest_from_file(spark, args):
    exports.write_lines(exports.priciest_lines(prices.priciest_country_by_product(read_landed_files(spark, args.input))),
                        args.output, order=["product"])


def _yearly(text_year: bool, in_country: bool):
    def run(spark, args):
        feed = read_landed_files(spark, args.input)
        if in_country:
            means = temperatures.yearly_mean_temperature_in_country(feed, args.country)
        elif text_year:
            means = temperatures.yearly_mean_temperature_text_year(feed)
        else:
            means = temperatures.yearly_mean_temperature(feed)
        exports.write_yearly_mean_temperature(means, args.output)

    return run


def _hottest(in_country: bool):
    def run(spark, args):
        feed = read_landed_files(spark, args.input)
        if in_country:
            top = temperatures.hottest_readings_in_country(feed, args.country, args.n)
        else:
            top = temperatures.hottest_readings(feed, args.n)
        exports.write_hottest_readings(_with_rank(top), args.output)

    return run


def _with_rank(top: DataFrame) -> DataFrame:
    # ``top`` holds at most n rows; the window only ranks those.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("temperature")))).select("rank", "line")


REPORTS: dict[str, tuple[Callable, str]] = {
    "word-count": (_word_count, "word<TAB>count per word of free text"),
    "revenue-by-country": (_sales(exports.write_revenue_by_country), "country<TAB>total revenue"),
    "revenue-by-country-year": (_sales(exports.write_revenue_by_country_year), "country-year<TAB>total revenue"),
    "avg-price-by-country": (_sales(exports.write_avg_price_by_country), "country<TAB>revenue / quantity"),
    "avg-price-by-product-country": (_sales(exports.write_avg_price_file), "the product-country price file"),
    "mean-row-price-by-country": (_sales(exports.write_mean_row_price_by_country), "country<TAB>mean row price"),
    "priciest-country-by-product": (_priciest_from_file, "product<TAB>country-price from a price file"),
    "priciest-country-by-product-from-sales": (
        _sales(exports.write_priciest_country_by_product_from_sales), "product<TAB>country-price from sales"),
    "yearly-mean-temperature": (_yearly(False, False), "year<TAB>mean, integer years"),
    "yearly-mean-temperature-text-year": (_yearly(True, False), "year<TAB>mean, text years"),
    "yearly-mean-temperature-in-country": (_yearly(True, True), "year<TAB>mean for one country"),
    "hottest-readings": (_hottest(False), "raw lines of the hottest distinct readings"),
    "hottest-readings-in-country": (_hottest(True), "raw lines of one country's hottest readings"),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="millrace", description="Reports over raw landed text files.")
    sub = p.add_subparsers(dest="report", required=True)
    for name, (_, help_text) in REPORTS.items():
        s = sub.add_parser(name, help=help_text)
        s.add_argument("input")
        s.add_argument("output")
        if name.endswith("-in-country"):
            s.add_argument("country")
        if name.startswith("hottest-readings"):
            s.add_argument("n", type=int, nargs="?" if not name.endswith("-in-country") else None, default=10)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"millrace {args.report}").getOrCreate()
    REPORTS[args.report][0](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
