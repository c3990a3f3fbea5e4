"""Restart-safe streaming outputs.

Stateful aggregations run in update mode: each micro-batch emits the full
current value of every key it changed. ``versioned_updates`` appends those rows
to ``<path>/epoch=<batch id>``; ``latest_versions`` reads the newest value per
key. A micro-batch replayed after a failure emits the same rows for the same
epoch, so duplicates cannot change the latest value: the result is exactly-once
although the append itself is at-least-once.

``compact_versions`` writes the current values as a snapshot; readers then load
the newest snapshot and only the epochs after it, so reading stays proportional
to the number of keys plus recent changes. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.incremental import read_parquet_or_none

EPOCH = "epoch"
_SNAPSHOT = re.compile(r"/snapshots/upto=(\d+)/attempt=([^/]+)/")


def versioned_updates(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending each batch's updated rows under its epoch."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(f"{path}/{EPOCH}={epoch}")

    return write


def _newest_snapshot(spark: SparkSession, root: str) -> tuple[int, str] | None:
    snapshots = read_parquet_or_none(spark, f"{root}/snapshots")
    if snapshots is None:
        return None
    found = [(int(m.group(1)), m.group(2)) for p in snapshots.inputFiles() if (m := _SNAPSHOT.search(p))]
    return max(found) if found else None


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Newest value of every key: the newest snapshot plus the epochs after it."""
    root = path.rstrip("/").rsplit("/", 1)[0]
    snapshot = _newest_snapshot(spark, root)
    rows = read_parquet_or_none(spark, path)
    parts = []
    if snapshot is not None:
        upto, attempt = snapshot
        parts.append(spark.read.parquet(f"{root}/snapshots/upto={upto}/attempt={attempt}"))
        if rows is not None:
            rows = rows.where(F.col(EPOCH) > upto)
    if rows is not None:
        parts.append(rows)
    if not parts:
        raise FileNotFoundError(f"no output under {path}")
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in merged.columns if c not in keys and c != EPOCH]
    best = merged.groupBy(*keys).agg(F.max(F.struct(EPOCH, *values)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_versions(spark: SparkSession, root: str, keys: Sequence[str]) -> int | None:
    """Write the current value of every key as a snapshot; returns its epoch."""
    rows = read_parquet_or_none(spark, f"{root}/versions")
    if rows is None:
        return None
    upto = rows.agg(F.max(EPOCH)).first()[0]
    current = latest_versions(spark, f"{root}/versions", keys).withColumn(EPOCH, F.lit(upto).cast("int"))
    current.write.mode("errorifexists").parquet(f"{root}/snapshots/upto={upto}/attempt=a{uuid.uuid4().hex[:12]}")
    return int(upto)


def start_updates(aggregated: DataFrame, root: str, available_now: bool = True, name: str | None = None):
    """Run an aggregating stream in update mode into ``root``/versions.

    ``root``/checkpoint holds the offsets and the aggregation state; restarting
    with the same root resumes exactly where the last committed batch ended.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(versioned_updates(f"{root}/versions"))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_appends(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  partition_by: Sequence[str] = ()):
    """Run an append-only stream into a Parquet folder with Spark's exactly-once file sink."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)
