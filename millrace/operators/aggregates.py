"""Aggregates over parsed measures.

Every grouped aggregate here is a declarative Spark aggregate, so the planner
runs it in two steps: a partial aggregate in each map task (the combiner) and a
final aggregate after the shuffle. A hot key therefore never ships more than one
partial row per map task.

Sums are exact: each measure carries a decimal twin (``*_exact``) and the sum is
taken over the decimals, then converted to double once. Values that the decimal
can't hold are summed as doubles and added on. Means of ratios are plain double
averages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.fields import as_column


def exact_sum(value: str | Column, exact: str | Column) -> Column:
    """Sum of a double measure using its exact decimal twin; null when no values."""
    v, e = as_column(value), as_column(exact)
    decimal_part = F.sum(e).cast("double")
    double_part = F.sum(F.when(e.isNull(), v))
    total = F.coalesce(decimal_part, F.lit(0.0)) + F.coalesce(double_part, F.lit(0.0))
    return F.when(F.count(v) > 0, total)


def exact_mean(value: str | Column, exact: str | Column) -> Column:
    """Arithmetic mean, every non-null value weighted equally."""
    return F.try_divide(exact_sum(value, exact), F.count(as_column(value)).cast("double"))


def ratio_of_sums(num: str | Column, num_exact: str | Column, den: str | Column, den_exact: str | Column) -> Column:
    """sum(num) / sum(den) over the group; null when sum(den) is zero."""
    n, d = exact_sum(num, num_exact), exact_sum(den, den_exact)
    return F.when(d != 0, F.try_divide(n, d))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact sum of ``value`` (with twin ``value_exact``) per key."""
    return df.groupBy(*keys).agg(exact_sum(value, f"{value}_exact").alias(name))


def mean_by(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact arithmetic mean of ``value`` per key."""
    return df.groupBy(*keys).agg(exact_mean(value, f"{value}_exact").alias(name))


def ratio_of_sums_by(df: DataFrame, keys: Sequence[str], num: str, den: str, name: str) -> DataFrame:
    """Weighted average sum(num) / sum(den) per key, over rows where both are valid.

    A row missing either input is dropped whole, so both sums cover the same rows.
    """
    valid = df.where(F.col(num).isNotNull() & F.col(den).isNotNull())
    return valid.groupBy(*keys).agg(ratio_of_sums(num, f"{num}_exact", den, f"{den}_exact").alias(name))


def mean_of_ratios_by(df: DataFrame, keys: Sequence[str], num: str, den: str, name: str) -> DataFrame:
    """Unweighted mean of the per-row ratio num / den per key.

    Rows where both inputs are valid form the groups; a zero denominator gives a
    null ratio, which the mean skips (null when every ratio is null).
    """
    valid = df.where(F.col(num).isNotNull() & F.col(den).isNotNull())
    ratio = F.when(F.col(den) != 0, F.try_divide(F.col(num), F.col(den)))
    return valid.groupBy(*keys).agg(F.avg(ratio).alias(name))
