"""Exactly-once batch application of landed deliveries.

A *delivery* is one landing of a file: (file_name, received_at). Incremental
jobs apply deliveries in batches, in arrival order, and record each applied
batch in a ledger kept on the shared file system:

    <root>/planned/batch=<n>/attempt=<token>/   the deliveries chosen for batch n
    <root>/commits/batch=<n>/attempt=<token>/   written last, one file with one row: batch n is applied

Data of a batch is written into folders named by its batch and attempt before
the commit record. Readers keep only committed (batch, attempt) pairs, so a run
stopped at any point leaves no visible partial batch, and the next run starts a
fresh attempt of the same batch. Nothing is deleted or overwritten; each
Spark write is itself committed atomically by the file output committer.
A ledger has a single writer at a time.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.feeds import DELIVERY

DELIVERY_SCHEMA = "file_name string, received_at timestamp"


def new_attempt() -> str:
    return "a" + uuid.uuid4().hex[:16]


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


class DeliveryLedger:
    """Record of the batches of deliveries applied to one target."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[tuple[int, str]]:
        """(batch, attempt) of every committed batch, oldest first.

        Read from the names of the committed files (a listing, no Spark job);
        should a batch appear twice, its first attempt counts.
        """
        commits = read_parquet_or_none(self.spark, f"{self.root}/commits")
        if commits is None:
            return []
        found: dict[int, str] = {}
        for path in commits.inputFiles():
            match = _COMMITTED.search(path)
            if match:
                batch, attempt = int(match.group(1)), match.group(2)
                found[batch] = min(attempt, found.get(batch, attempt))
        return sorted(found.items())

    def committed_attempts(self) -> DataFrame:
        """The committed (batch, attempt) pairs as a small DataFrame."""
        return self.spark.createDataFrame(self.committed(), "batch int, attempt string")

    def committed_deliveries(self, committed: list[tuple[int, str]] | None = None) -> DataFrame:
        """Deliveries of every committed batch."""
        committed = self.committed() if committed is None else committed
        if not committed:
            return self.spark.createDataFrame([], DELIVERY_SCHEMA)
        paths = [f"{self.root}/planned/batch={b}/attempt={a}" for b, a in committed]
        return self.spark.read.schema(DELIVERY_SCHEMA).parquet(*paths)

    def next_batch(self, committed: list[tuple[int, str]] | None = None) -> int:
        committed = self.committed() if committed is None else committed
        return committed[-1][0] + 1 if committed else 0

    def pending(self, feed: DataFrame, committed: list[tuple[int, str]] | None = None) -> DataFrame:
        """Deliveries of ``feed`` not yet committed, however late they landed."""
        done = self.committed_deliveries(committed)
        landed = feed.select(*DELIVERY).distinct()
        return landed.join(done, list(DELIVERY), "left_anti")

    def plan(self, feed: DataFrame, max_deliveries: int | None) -> tuple[int, str, DataFrame] | None:
        """Choose and record the next batch: the earliest pending deliveries.

        Returns (batch, attempt, deliveries) with the deliveries read back from
        the recorded plan, or None when nothing is pending.
        """
        committed = self.committed()
        pending = self.pending(feed, committed).orderBy("received_at", "file_name")
        chosen = pending.limit(max_deliveries) if max_deliveries else pending
        batch, attempt = self.next_batch(committed), new_attempt()
        path = f"{self.root}/planned/batch={batch}/attempt={attempt}"
        chosen.write.mode("errorifexists").parquet(path)
        planned = self.spark.read.schema(DELIVERY_SCHEMA).parquet(path)
        if planned.isEmpty():
            return None
        return batch, attempt, planned

    def commit(self, batch: int, attempt: str) -> None:
        """Mark a batch applied; must be the last write of the batch.

        The mark is a single file, so it is there or not, but never in part.
        """
        mark = self.spark.range(0, 1, 1, 1).select(F.lit(attempt).alias("attempt"))
        mark.write.mode("errorifexists").parquet(f"{self.root}/commits/batch={batch}/attempt={attempt}")


_COMMITTED = re.compile(r"/commits/batch=(\d+)/attempt=([^/]+)/")


def batch_rows(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows of ``feed`` that belong to the given deliveries.

    The feed is first cut to the deliveries' arrival-time range, a filter the
    Parquet scan applies with its statistics; the semi-join then keeps exactly
    the planned deliveries.
    """
    # As microseconds: local times would be ambiguous when clocks go back.
    lo, hi = deliveries.agg(F.unix_micros(F.min("received_at")), F.unix_micros(F.max("received_at"))).first()
    window = feed.where(F.col("received_at").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))))
    return window.join(deliveries, list(DELIVERY), "left_semi")


def committed_rows(spark: SparkSession, data_path: str, ledger: DeliveryLedger) -> DataFrame | None:
    """Rows of a batch-partitioned table written by committed attempts only."""
    committed = ledger.committed()
    if not committed:
        return None
    paths = [f"{data_path.rstrip('/')}/batch={b}/attempt={a}" for b, a in committed]
    return spark.read.option("basePath", data_path).parquet(*paths)


def latest_committed(spark: SparkSession, data_path: str, ledger: DeliveryLedger) -> DataFrame | None:
    """The newest committed version of a state table written once per batch."""
    committed = ledger.committed()
    if not committed:
        return None
    batch, attempt = committed[-1]
    return read_parquet_or_none(spark, f"{data_path.rstrip('/')}/batch={batch}/attempt={attempt}")
