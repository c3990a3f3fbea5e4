"""Column functions on their own: years, decades, months, coordinates, fields."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.functions.dates import decade, iso_month, year_int, year_text
from millrace.functions.fields import count_fields, split_stripped, without_trailing_separators


def values(spark, items, expr, schema="v string"):
    df = spark.createDataFrame([(i,) for i in items], schema)
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_years(spark):
    dates = ["1900-01-01", "01-01-1900", "unknown", "", " 1901-07-01", "1901/07/01", "-5-01-01", "+1900-01-01", "99999999999-01"]
    assert values(spark, dates, year_text) == ["1900", "01", "unknown", "", " 1901", "1901/07/01", "", "+1900", "99999999999"]
    assert values(spark, dates, lambda c: year_int(year_text(c))) == [1900, 1, None, None, 1901, None, None, 1900, None]


def test_decades(spark):
    assert values(spark, [1907, 1900, 1899, 0, -5, -10], decade, "v int") == [1900, 1900, 1890, 0, -10, -10]


def test_months(spark):
    assert values(spark, ["1900-07-01", "1900-13-01", "1900/07/01", "900-07-01", " 1900-07-01"], iso_month) == [
        7, 13, None, None, None]


def test_field_counts(spark):
    def count(c):
        stripped = without_trailing_separators(c, ";")
        return count_fields(stripped, split_stripped(stripped, ";"))

    assert values(spark, ["a;b;c", "a;b;;", ";;", "", "a;;b", ";a", "a;b;\r"], count) == [3, 2, 0, 0, 3, 2, 3]
