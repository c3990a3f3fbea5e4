"""Temperature reports over the weather feed.

Reports start from readings with a valid temperature (``sources.weather``).
Countries and text years are verbatim and case-sensitive; integer-year reports
drop readings whose year text is not an integer. Every row counts, including
repeated lines and second deliveries.

Equal temperatures (30.0 = 30.00, -0.0 = 0.0) count once in the distinct top-N
reports; the surviving reading is the one with the smallest raw line in byte
order, then file name, line number and arrival time, so results never depend on
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.dates import ISO_DATE, decade, iso_month, year_int
from millrace.functions.geo import signed_coordinate, signed_degrees
from millrace.functions.numbers import EXACT_TYPE, exact_of, exact_ratio, number_text, parse_double
from millrace.operators.aggregates import count_by, exact_mean, exact_sum, mean_by
from millrace.operators.changes import level_changes
from millrace.operators.neighbours import nearest_places
from millrace.operators.ranking import argmax_by, clamp_n, top_n_distinct, top_n_distinct_by
from millrace.operators.selection import exact_medians
from millrace.session import checkpoint_root
from millrace.sources.weather import temperature_rows, valid_readings

# Survivor order among readings with an equal temperature.
SURVIVOR_ORDER = ("line", "file_name", "line_no", "received_at")


def _with_int_year(readings: DataFrame) -> DataFrame:
    return readings.withColumn("year", year_int("year_text")).where(F.col("year").isNotNull())


def in_country(readings: DataFrame, country: str) -> DataFrame:
    """Readings whose country equals ``country`` exactly (no trimming or folding)."""
    if country is None:
        raise ValueError("country is required")
    return readings.where(F.col("country") == F.lit(country))


def yearly_mean_temperature(feed: DataFrame) -> DataFrame:
    """Mean temperature per integer year, world-wide."""
    return mean_by(_with_int_year(valid_readings(feed)), ["year"], "temperature", "avg_temperature")


def yearly_mean_temperature_text_year(feed: DataFrame) -> DataFrame:
    """Mean temperature per verbatim text year ('unknown' and '' are years too)."""
    means = mean_by(valid_readings(feed), ["year_text"], "temperature", "avg_temperature")
    return means.withColumnRenamed("year_text", "year")


def yearly_mean_temperature_in_country(feed: DataFrame, country: str) -> DataFrame:
    """Text-year means for one country given exactly as written."""
    readings = in_country(valid_readings(feed), country)
    return mean_by(readings, ["year_text"], "temperature", "avg_temperature").withColumnRenamed("year_text", "year")


def yearly_mean_temperature_by_country(feed: DataFrame) -> DataFrame:
    """Text-year means for every country in one pass."""
    means = mean_by(valid_readings(feed), ["country", "year_text"], "temperature", "avg_temperature")
    return means.withColumnRenamed("year_text", "year")


def reading_count_by_country_year(feed: DataFrame) -> DataFrame:
    """Usable readings per (country, text year)."""
    return count_by(valid_readings(feed), ["country", "year_text"], "readings").withColumnRenamed("year_text", "year")


def temperature_extremes_by_country(feed: DataFrame) -> DataFrame:
    """Per country: reading count, minimum, maximum and mean temperature."""
    return valid_readings(feed).groupBy("country").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        exact_mean("temperature", "temperature_exact").alias("avg_temperature"),
    )


def decade_mean_temperature_by_country(feed: DataFrame) -> DataFrame:
    """Mean of the readings per (country, decade); not a mean of yearly means."""
    readings = _with_int_year(valid_readings(feed)).withColumn("decade", decade("year"))
    return mean_by(readings, ["country", "decade"], "temperature", "avg_temperature")


def _country_year_means(feed: DataFrame) -> DataFrame:
    return mean_by(_with_int_year(valid_readings(feed)), ["country", "year"], "temperature", "avg_temperature")


def hottest_year_by_country(feed: DataFrame) -> DataFrame:
    """Per country, the integer year with the highest mean (ties: earliest year)."""
    means = _country_year_means(feed)
    best = argmax_by(means, ["country"], "avg_temperature", ["year"], ["year", "avg_temperature"])
    return best.select("country", "year", "avg_temperature")


def moving_average_yearly_temperature(feed: DataFrame, years: int = 10) -> DataFrame:
    """Trailing mean of each country's yearly means over years y-9..y that exist.

    The window runs over yearly means (one row per country and year), so no
    window partition grows with the number of readings. Sums are exact.
    """
    if isinstance(years, bool) or not isinstance(years, int) or years < 1:
        raise ValueError(f"years must be a positive integer, got {years!r}")
    means = _country_year_means(feed).withColumn("_exact", exact_ratio(F.col("avg_temperature")))
    w = Window.partitionBy("country").orderBy("year").rangeBetween(-(years - 1), 0)
    total = F.coalesce(F.sum("_exact").over(w).cast("double"), F.lit(0.0)) + F.coalesce(
        F.sum(F.when(F.col("_exact").isNull(), F.col("avg_temperature"))).over(w), F.lit(0.0)
    )
    used = F.count("avg_temperature").over(w)
    return means.select(
        "country", "year", "avg_temperature",
        F.try_divide(total, used.cast("double")).alias("moving_avg"),
        used.cast("int").alias("years_used"),
    )


def temperature_trend_by_country(feed: DataFrame) -> DataFrame:
    """Least-squares warming trend of yearly means against year, per country.

    Countries need at least two distinct years. r2 is null when all yearly means
    are equal (no variation to explain).
    """
    means = _country_year_means(feed).withColumn("x", F.col("year").cast("double"))
    fit = means.groupBy("country").agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope("avg_temperature", "x").alias("_slope"),
        F.regr_intercept("avg_temperature", "x").alias("intercept"),
        F.regr_r2("avg_temperature", "x").alias("_r2"),
        F.min("avg_temperature").alias("_lo"),
        F.max("avg_temperature").alias("_hi"),
    )
    return fit.where(F.col("years") >= 2).select(
        "country", "years",
        (F.col("_slope") * 100).alias("slope_per_century"),
        "intercept",
        F.when(F.col("_lo") != F.col("_hi"), F.col("_r2")).alias("r2"),
    )


def hottest_readings(feed: DataFrame, n: int = 10) -> DataFrame:
    """Whole records of the n highest distinct temperatures, hottest first."""
    top = top_n_distinct(valid_readings(feed), "temperature", n, SURVIVOR_ORDER, SURVIVOR_ORDER)
    return top.orderBy("rank").select("temperature", "line", "file_name", "line_no")


def hottest_readings_in_country(feed: DataFrame, country: str, n: int) -> DataFrame:
    """As ``hottest_readings`` for one country; n must be an integer."""
    n = clamp_n(n)
    readings = in_country(valid_readings(feed), country)
    top = top_n_distinct(readings, "temperature", n, SURVIVOR_ORDER, SURVIVOR_ORDER)
    return top.orderBy("rank").select("temperature", "line", "file_name", "line_no")


def ranked_hottest_readings(feed: DataFrame, n: int = 10) -> DataFrame:
    """Rank and raw line of the n hottest distinct readings (rank 1 = hottest)."""
    top = top_n_distinct(valid_readings(feed), "temperature", n, SURVIVOR_ORDER, SURVIVOR_ORDER)
    return top.orderBy("rank").select("rank", "line")


def coldest_readings(feed: DataFrame, n: int = 10) -> DataFrame:
    """Whole records of the n lowest distinct temperatures, coldest first."""
    top = top_n_distinct(valid_readings(feed), "temperature", n, SURVIVOR_ORDER, SURVIVOR_ORDER, descending=False)
    return top.orderBy("rank").select("rank", "temperature", "line")


def hottest_readings_by_country(feed: DataFrame, n: int = 10) -> DataFrame:
    """The n hottest distinct readings of every country, ranked within country."""
    top = top_n_distinct_by(valid_readings(feed), ["country"], "temperature", n, SURVIVOR_ORDER, SURVIVOR_ORDER)
    return top.select("country", "rank", "temperature", "line")


def hottest_reading_by_year(feed: DataFrame) -> DataFrame:
    """Per integer year, the single hottest reading world-wide."""
    readings = _with_int_year(valid_readings(feed))
    best = argmax_by(readings, ["year"], "temperature", list(SURVIVOR_ORDER), ["temperature", "country", "city", "line"])
    return best.select("year", "temperature", "country", "city", "line")


def approx_temperature_quantiles_by_country(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile temperature per country (rank error ~1/accuracy).

    The quantile sketch is a mergeable aggregate, so each map task ships one
    bounded sketch per country, whatever the country's size.
    """
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    per_country = valid_readings(feed).groupBy("country").agg(q.alias("_q"))
    return per_country.select(
        "country", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def temperature_anomalies(feed: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` standard deviations from their city's month norm.

    The baseline per (country, city, month) is an aggregate;
    readings are then joined to it (the planner broadcasts the baseline when its
    measured size allows, else shuffles both sides). A deviation of zero flags
    nothing.
    """
    readings = valid_readings(feed).withColumn("month", iso_month("date")).where(F.col("month").isNotNull())
    keys = ["country", "city", "month"]
    constant = F.min("temperature") == F.max("temperature")
    baseline = readings.groupBy(*keys).agg(
        F.avg("temperature").alias("_mean"),
        F.when(constant, F.lit(0.0)).otherwise(F.stddev_pop("temperature")).alias("_std"),
    )
    joined = readings.join(baseline, on=keys, how="inner")
    z = (F.col("temperature") - F.col("_mean")) / F.col("_std")
    flagged = joined.where((F.col("_std") > 0) & (F.abs(F.col("temperature") - F.col("_mean")) > threshold * F.col("_std")))
    return flagged.select("file_name", "received_at", "line_no", "country", "city", "month", "temperature", z.alias("z"))


def city_climate(feed: DataFrame) -> DataFrame:
    """Per (country, city): mean position and mean temperature of its readings.

    Readings whose latitude or longitude is not of the form '41.23N' / '8.61W'
    are left out.
    """
    readings = valid_readings(feed).select(
        "country", "city", "temperature", "temperature_exact",
        signed_degrees("latitude").alias("lat"), signed_degrees("longitude").alias("lon"),
        signed_degrees("latitude", EXACT_TYPE).alias("lat_exact"), signed_degrees("longitude", EXACT_TYPE).alias("lon_exact"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return readings.groupBy("country", "city").agg(
        exact_mean("lat", "lat_exact").alias("latitude"), exact_mean("lon", "lon_exact").alias("longitude"),
        exact_mean("temperature", "temperature_exact").alias("avg_temperature"), F.count(F.lit(1)).alias("readings"),
    )


def station_clusters(feed: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Group cities into k climate regions by position and mean temperature.

    Cities are summarised first (one row each), then clustered with Spark ML's
    k-means on standardised (latitude, longitude, mean temperature); the model
    trains on the distributed city table.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # One row per city; kept in memory for the scaler and k-means passes.
    cities = city_climate(feed).persist()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["latitude", "longitude", "avg_temperature"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster"),
    ])
    model = pipeline.fit(cities)
    return model.transform(cities).select(
        "country", "city", "latitude", "longitude", "avg_temperature", "readings", F.col("cluster").cast("int")
    )


def temperature_gap_fill(feed: DataFrame) -> DataFrame:
    """Estimates for months missing inside each city's observed span.

    Monthly means are taken per (country, city, year, month) from YYYY-MM-DD
    dates. Each city's span runs from its first to its last observed month; a
    missing month is estimated as the mean of the observed neighbours among the
    previous and next month and the same month of the previous and next year.
    Months with no observed neighbour stay out.

    Candidates come from the observations themselves (each observed month
    proposes its four neighbours), so the work grows with the readings, not
    with the length of a city's span.
    """
    readings = valid_readings(feed).withColumn("month", iso_month("date")).where(
        F.col("month").between(1, 12)
    )
    idx = F.substr(F.col("date"), F.lit(1), F.lit(4)).cast("int") * 12 + F.col("month") - 1
    monthly = readings.groupBy("country", "city", idx.alias("m")).agg(
        exact_mean("temperature", "temperature_exact").alias("t")
    )
    span = monthly.groupBy("country", "city").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    shifts = F.array(*[F.lit(s) for s in (-12, -1, 1, 12)])
    proposals = monthly.select("country", "city", "t", F.explode(F.transform(shifts, lambda d: F.col("m") + d)).alias("m"))
    missing = proposals.join(monthly.select("country", "city", "m"), ["country", "city", "m"], "left_anti")
    inside = missing.join(span, ["country", "city"]).where(F.col("m").between(F.col("lo"), F.col("hi")))
    estimates = inside.groupBy("country", "city", "m").agg(
        F.avg("t").alias("estimated_temperature"), F.count(F.lit(1)).alias("neighbours")
    )
    return estimates.select(
        "country", "city",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.pmod(F.col("m"), F.lit(12)) + 1).cast("int").alias("month"),
        "estimated_temperature",
        F.col("neighbours").cast("int"),
    )


def temperature_uncertainty_by_country(feed: DataFrame) -> DataFrame:
    """Mean reported measurement uncertainty per (country, decade), whether or not the temperature is valid."""
    uncertainty = parse_double("uncertainty")
    rows = _with_int_year(temperature_rows(feed)).select(
        "country", decade("year").alias("decade"), uncertainty.alias("value"),
        exact_of(number_text("uncertainty"), uncertainty).alias("value_exact"),
    )
    return mean_by(rows.where(F.col("value").isNotNull()), ["country", "decade"], "value", "avg_uncertainty")


def _dated(feed: DataFrame) -> DataFrame:
    """Valid readings dated YYYY-MM-DD, with their `year` and their `month` as text."""
    readings = valid_readings(feed).where(F.col("date").rlike(ISO_DATE))
    return readings.withColumns({"year": F.left("date", F.lit(4)).cast("int"), "month": F.substring("date", 6, 2)})


def temperature_records_by_year(feed: DataFrame) -> DataFrame:
    """Heat and cold records per year over all series of one city and calendar month.

    A record is above, or below, everything the series reported in earlier years. The
    window runs over yearly extremes, so it holds one row per year of a series.
    """
    series = ["country", "city", "month"]
    yearly = _dated(feed).groupBy(*series, "year").agg(F.max("temperature").alias("high"), F.min("temperature").alias("low"))
    earlier = Window.partitionBy(*series).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    compared = yearly.select("year", "high", "low", F.max("high").over(earlier).alias("highest"), F.min("low").over(earlier).alias("lowest"))
    return compared.where(F.col("highest").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("series"),
        F.count_if(F.col("high") > F.col("highest")).alias("heat_records"),
        F.count_if(F.col("low") < F.col("lowest")).alias("cold_records"),
    )


def warming_since_baseline(feed: DataFrame, first_year: int = 1951, last_year: int = 1980) -> DataFrame:
    """Mean difference of each year's readings from their city's normal for the month.

    A normal is the mean of the readings of a city and calendar month in the baseline
    years, both included; readings without one don't count. Readings are summed up
    per series and year first, so the feed is read once and nothing is joined.
    """
    series = ["country", "city", "month"]
    yearly = _dated(feed).groupBy(*series, "year").agg(exact_sum("temperature", "temperature_exact").alias("total"), F.count(F.lit(1)).alias("n"))
    inside = F.col("year").between(first_year, last_year)
    whole = Window.partitionBy(*series)
    normal = F.try_divide(F.sum(F.when(inside, F.col("total"))).over(whole), F.sum(F.when(inside, F.col("n"))).over(whole))
    compared = yearly.select("year", "n", (F.col("total") - F.col("n") * normal).alias("above")).where(F.col("above").isNotNull())
    return compared.groupBy("year").agg(
        (F.round(F.sum("above") / F.sum("n"), 9) + F.lit(0.0)).alias("avg_anomaly"), F.sum("n").alias("readings")
    )


def exact_median_temperature_by_country(feed: DataFrame) -> DataFrame:
    """Number of readings and true median temperature per country, for figures that get published."""
    medians = exact_medians(valid_readings(feed), ["country"], "temperature")
    return medians.select("country", F.col("count").alias("readings"), F.col("median").alias("median_temperature"))


def neighbour_temperature_check(feed: DataFrame, count: int = 5) -> DataFrame:
    """Each place's mean temperature beside that of its `count` nearest places, to find wrong coordinates and faulty series.

    A place is a distinct pair of valid coordinates, whatever its city is called.
    """
    checkpoint_root(feed.sparkSession)
    readings = valid_readings(feed).select(
        signed_coordinate("latitude", "N", "S", 90).alias("latitude"), signed_coordinate("longitude", "E", "W", 180).alias("longitude"),
        "temperature", "temperature_exact",
    ).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    places = readings.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("readings"), exact_mean("temperature", "temperature_exact").alias("avg_temperature")
    ).checkpoint()
    near = nearest_places(places.drop("readings"), count)
    means = near.groupBy("place.latitude", "place.longitude").agg(F.avg("neighbour.avg_temperature").alias("neighbour_temperature"))
    rounded = lambda value: F.round(value, 6) + F.lit(0.0)
    return places.join(means, ["latitude", "longitude"], "left").select(
        "latitude", "longitude", "readings", rounded(F.col("avg_temperature")).alias("avg_temperature"),
        rounded(F.col("neighbour_temperature")).alias("neighbour_temperature"),
        rounded(F.col("avg_temperature") - F.col("neighbour_temperature")).alias("difference"),
    )


def station_moves(feed: DataFrame, penalty: float = 10.0, min_years: int = 5) -> DataFrame:
    """The years in which a city's temperatures jump for good, as when its station moved, with the level before and after.

    A year's value is the mean difference of its readings from the city's normal for
    the month. The values are cut into runs of at least `min_years` so that squared
    deviations from the runs' means plus `penalty` per cut are smallest. A series
    holds one value per year, however many readings a city has.
    """
    if min_years < 1 or penalty < 0:
        raise ValueError(f"min_years must be positive and penalty not negative, got {min_years} and {penalty}")
    city = ["country", "city"]
    monthly = _dated(feed).groupBy(*city, "month", "year").agg(exact_sum("temperature", "temperature_exact").alias("total"), F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy(*city, "month")
    above = F.col("total") - F.col("n") * F.sum("total").over(month) / F.sum("n").over(month)
    yearly = monthly.select(*city, "year", "n", above.alias("above")).groupBy(*city, "year").agg((F.sum("above") / F.sum("n")).alias("value"))
    series = yearly.groupBy(*city).agg(F.sort_array(F.collect_list(F.struct(F.col("year").alias("at"), "value"))).alias("series"))
    jumps = series.where(F.size("series") >= 2 * min_years).select(*city, F.explode(level_changes("series", penalty, min_years)).alias("jump"))
    return jumps.select(
        *city, F.col("jump.at").alias("year"),
        *[(F.round(f"jump.{side}", 6) + F.lit(0.0)).alias(f"level_{side}") for side in ("before", "after")],
    )
