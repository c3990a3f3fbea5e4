"""Requested temperature reports: validate the arguments, then run them in one batch.

All valid requests run together. Each report is computed once per requested
country, not once per request, and the requests are attached to the results by
a join on the (small, aggregated) result tables, so many requests for one
country do not multiply the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.aggregates import mean_by
from millrace.operators.ranking import distinct_survivors, rank_within
from millrace.plans.temperatures import SURVIVOR_ORDER
from millrace.sinks.tables import write_table
from millrace.sources.requests import HOTTEST_JOB, OK, YEARLY_JOB, validate_requests
from millrace.sources.weather import valid_readings

def validate_report_requests(requests: DataFrame) -> DataFrame:
    """Status of each request: 'ok', 'missing_country' or 'bad_n', with parsed n."""
    return validate_requests(requests).select("request_id", "job", "status", "n_value")


def run_report_requests(requests: DataFrame, weather_feed: DataFrame) -> DataFrame:
    """Result rows of every valid request, tagged by request id.

    Yearly requests give (year, avg_temperature); top-N requests give (rank,
    temperature, line) for n > 0. Unknown countries give no rows.
    """
    valid = validate_requests(requests).where(F.col("status") == OK)
    readings = valid_readings(weather_feed)

    yearly_req = valid.where(F.col("job") == YEARLY_JOB).select("request_id", "country")
    yearly_countries = yearly_req.select("country").distinct()
    yearly = mean_by(readings.join(yearly_countries, "country", "left_semi"), ["country", "year_text"],
                     "temperature", "avg_temperature")
    yearly_rows = yearly_req.join(yearly, "country").select(
        "request_id", F.col("year_text").alias("year"), "avg_temperature",
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("double").alias("temperature"),
        F.lit(None).cast("string").alias("line"),
    )

    top_req = valid.where((F.col("job") == HOTTEST_JOB) & (F.col("n_value") > 0)).select("request_id", "country", "n_value")
    # The largest N asked for is a plan parameter: with it as a literal limit,
    # Spark keeps at most that many survivors per country in every task before
    # the ranking shuffle, whatever the size of a country.
    largest_n = top_req.agg(F.max("n_value")).first()[0] or 0
    survivors = distinct_survivors(
        readings.join(top_req.select("country").distinct(), "country", "left_semi"),
        "temperature", SURVIVOR_ORDER, ["line"], partition=["country"],
    )
    ranked = rank_within(survivors, ["country"], "temperature", int(largest_n))
    top_rows = top_req.join(ranked, "country").where(F.col("rank") <= F.col("n_value")).select(
        "request_id", F.lit(None).cast("string").alias("year"), F.lit(None).cast("double").alias("avg_temperature"),
        "rank", "temperature", "line",
    )
    return yearly_rows.unionByName(top_rows)


def write_request_results(results: DataFrame, path: str) -> None:
    """Write each request's rows to a folder of its own, `request=<id>`, below a new folder."""
    write_table(results.withColumn("request", F.col("request_id")).hint("rebalance", "request"), path, partition_by=["request"])
