"""Reports on the log of files that stores send in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Batch numbers are compared in blocks of 2 to this power, blocks of blocks, and so on.
BLOCK_BITS = 16


def out_of_order_deliveries(deliveries: DataFrame) -> DataFrame:
    """Files that landed after a file of the same sender with a higher batch number, with the delay.

    A file is a (sender, batch) pair and lands when it is first delivered; uploads
    without a batch number don't count. `overtaken_at` is the earliest landing among
    the sender's higher batches. It is found block by block: among higher numbers in
    the same block, then among higher blocks in the same block of blocks, up to all
    64 bits. So no task holds more than one block of a sender, however many files it
    sends.
    """
    files = deliveries.where(F.col("batch").isNotNull()).groupBy("sender", "batch").agg(F.min("received_at").alias("landed_at"))
    higher = None
    for shift in reversed(range(0, 64, BLOCK_BITS)):
        number = F.shiftright("batch", shift)
        above = F.shiftright("number", BLOCK_BITS) if shift + BLOCK_BITS < 64 else F.lit(0).cast("long")
        level = files.groupBy("sender", number.alias("number")).agg(F.min("landed_at").alias("landed_at")).withColumn("block", above)
        later = Window.partitionBy("sender", "block").orderBy(F.desc("number")).rowsBetween(Window.unboundedPreceding, -1)
        level = level.withColumn("overtaken_at", F.min("landed_at").over(later))
        if higher is not None:
            level = level.join(higher, ["sender", "block"]).withColumn("overtaken_at", F.least("overtaken_at", "from_above"))
        higher = level.select("sender", F.col("number").alias("block"), F.col("overtaken_at").alias("from_above"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("overtaken_at")) / 1e6
    return level.where(F.col("landed_at") > F.col("overtaken_at")).select(
        "sender", F.col("number").alias("batch"), "landed_at", "overtaken_at", delay.alias("delay_seconds")
    )
