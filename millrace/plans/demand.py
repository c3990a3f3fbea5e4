"""Reports that bring sales and weather together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import iso_month
from millrace.operators.aggregates import exact_mean, exact_sum
from millrace.sources.sales import sales_rows
from millrace.sources.weather import valid_readings

#: Width of a temperature band in degrees.
BAND = 5


def demand_by_temperature(sales_feed: DataFrame, weather_feed: DataFrame) -> DataFrame:
    """Units sold per product line and temperature band.

    Both feeds are summed up per country and quarter before they meet. A quarter's
    temperature is the mean of its readings dated YYYY-MM-DD; a band starts at a
    multiple of `BAND`. Sales whose country and quarter have no temperature are left out.
    """
    readings = valid_readings(weather_feed).withColumn("month", iso_month("date")).where(F.col("month").between(1, 12))
    quarter = F.concat(F.lit("Q"), F.ceil(F.col("month") / 3).cast("string"), F.lit(" "), F.left("date", F.lit(4)))
    mean = readings.groupBy("country", quarter.alias("quarter")).agg(exact_mean("temperature", "temperature_exact").alias("temperature"))
    sold = sales_rows(sales_feed).where(F.col("quantity").isNotNull()).groupBy("product_line", "country", "quarter")
    band = (F.floor(F.round("temperature", 6) / BAND) * BAND).cast("int")
    met = sold.agg(exact_sum("quantity", "quantity_exact").alias("sold")).join(mean, ["country", "quarter"])
    bands = met.groupBy("product_line", band.alias("band")).agg(F.sum("sold").alias("quantity"), F.count(F.lit(1)).alias("quarters"))
    return bands.withColumn("avg_quantity", F.col("quantity") / F.col("quarters"))
