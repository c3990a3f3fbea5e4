"""Exact medians by narrowing value ranges, without gathering or sorting a group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import checkpoint_root

#: Ranges that each pass cuts a group's candidates into.
RANGES = 1024
#: Parts that a group's values are dealt to in each pass.
SALTS = 16


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group the number of its values (`count`) and their true `median`.

    With an even number of values it is the mean of the two middle ones. Null
    values don't count; null keys form a group.

    Equal values are counted first. Each pass then cuts what can still hold a
    middle value into ranges, counts them, and keeps the range that the middle
    falls into, until its ends meet. A task sees counts of ranges, never all values
    of a group.
    """
    checkpoint_root(rows.sparkSession)
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_salt", F.pmod(F.xxhash64("_v"), F.lit(SALTS)).cast("int")).checkpoint()
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("count"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    middles = F.array_distinct(F.array(F.expr("(count + 1) div 2"), F.expr("count div 2 + 1")))
    sought = totals.withColumn("_rank", F.explode(middles)).withColumn("_below", F.lit(0).cast("bigint")).checkpoint()
    done = []
    while True:
        done.append(sought.where("_low = _high"))
        sought = sought.where("_low < _high")
        if sought.isEmpty():
            break
        sought = _narrowed(counts, sought, keys).checkpoint()
    found = reduce(DataFrame.unionByName, done)
    return found.groupBy(*keys, "count").agg((F.min("_low") / 2 + F.max("_low") / 2).alias("median"))


def _narrowed(counts: DataFrame, sought: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The range of each group that holds the value of the sought rank, its ends set to values that occur."""
    dealt = sought.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = reduce(lambda a, b: a & b, [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in [*keys, "_salt"]])
    near = counts.alias("c").join(dealt.alias("s"), same & F.col("_v").between(F.col("_low"), F.col("_high")))
    # Halves, so that the width of the range can't overflow.
    share = (F.col("_v") / 2 - F.col("_low") / 2) / (F.col("_high") / 2 - F.col("_low") / 2)
    ranges = near.select(*[F.col(f"s.{k}").alias(k) for k in keys], "count", "_rank", "_below", "_v", "_n", F.least(F.floor(share * RANGES), F.lit(RANGES - 1)).alias("_range"))
    group = [*keys, "count", "_rank", "_below"]
    counted = ranges.groupBy(*group, "_range").agg(F.sum("_n").alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    upto = F.col("_below") + F.sum("_n").over(Window.partitionBy(*group).orderBy("_range"))
    held = counted.withColumn("_upto", upto).where("_rank <= _upto AND _rank > _upto - _n")
    return held.select(*keys, "count", "_low", "_high", "_rank", (F.col("_upto") - F.col("_n")).alias("_below"))
