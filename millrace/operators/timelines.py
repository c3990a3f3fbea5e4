"""As-of lookups: for each row, the value that was in force at its time.

A key's timeline may hold a large share of all rows, so it is never sorted as a
whole. Time is cut into blocks; each (key, block) is a window of its own, and the
last value of each block is carried into the blocks after it as their first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 32


def block_edges(frame: DataFrame, time: Column, blocks: int = BLOCKS) -> list[int]:
    """Times (as integers) that cut the rows into about equal blocks."""
    shares = [i / blocks for i in range(1, blocks)]
    found = frame.agg(F.percentile_approx(time, shares, 1000)).first()[0]
    return sorted(set(found or []))


def as_of(rows: DataFrame, known: DataFrame, keys: Sequence[str], time: str, value: str, edges: Sequence[int], before: bool = False) -> DataFrame:
    """`rows` with the `value` of the latest row of `known` that has the same keys and is no later (with `before`: earlier).

    `time` is an integer column of both; `known` has at most one row per keys and
    time. Null keys equal each other. The value is null where nothing was known yet,
    and rows without a time come before everything.
    """
    last = len(edges)
    block = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<bigint>"), lambda e: e <= F.col(time)))
    block = F.when(F.col(time).isNull(), 0).otherwise(block)
    told = known.where(F.col(time).isNotNull()).select(*keys, time, value, block.alias("_block"))
    closing = told.groupBy(*keys, "_block").agg(F.max(F.struct(time, value))[value].alias(value))
    following = F.lead("_block", 1, last).over(Window.partitionBy(*keys).orderBy("_block"))
    opening = closing.select(*keys, value, "_block", following.alias("_next")).where(F.col("_block") < last)
    opening = opening.select(*keys, value, F.explode(F.sequence(F.col("_block") + 1, F.col("_next"))).alias("_block"))
    # At equal times the order decides whether a row sees the value told there.
    asks = rows.withColumns({"_block": block, "_kind": F.lit(1 if before else 2)})
    told, opening = told.withColumn("_kind", F.lit(2 if before else 1)), opening.withColumn("_kind", F.lit(0))
    timeline = asks.withColumn("_asks", F.lit(True)).unionByName(told.withColumnRenamed(value, "_told"), True).unionByName(opening.withColumnRenamed(value, "_told"), True)
    order = Window.partitionBy(*keys, "_block").orderBy(F.col("_kind") > 0, time, "_kind").rowsBetween(Window.unboundedPreceding, 0)
    seen = timeline.withColumn(value, F.last("_told", ignorenulls=True).over(order))
    return seen.where("_asks").select(*[c for c in rows.columns if c != value], value)
