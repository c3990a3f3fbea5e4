"""Report requests: which temperature report to run, with its arguments as typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import parse_integer

YEARLY_JOB = "yearly_mean_temperature_in_country"
HOTTEST_JOB = "hottest_readings_in_country"
OK, MISSING_COUNTRY, BAD_N = "ok", "missing_country", "bad_n"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Each request with its status and, for accepted top-N requests, parsed n.

    The country is not corrected or checked against known countries; only a
    missing country fails. A top-N request needs an integer n (trimmed, base 10).
    """
    n_value = parse_integer("n")
    status = (
        F.when(F.col("country").isNull(), F.lit(MISSING_COUNTRY))
        .when((F.col("job") == HOTTEST_JOB) & n_value.isNull(), F.lit(BAD_N))
        .otherwise(F.lit(OK))
    )
    return requests.select(
        "request_id", "job", "country", status.alias("status"),
        F.when((status == OK) & (F.col("job") == HOTTEST_JOB), n_value).alias("n_value"),
    )
