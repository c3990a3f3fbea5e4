"""Incremental jobs over landed deliveries: ingest, merge totals, keep latest prices.

Each job applies the next batch of pending deliveries (earliest first) and
commits it in a ``DeliveryLedger``; ``run_until_done`` repeats that until every
delivery is applied. Any stop, at any point, is followed by a plain rerun: the
result after all deliveries equals the one-shot batch report, whatever the
batch sizes, with no delivery lost or applied twice.

Each batch reads only its own arrival-time range of the feed; the search for
pending deliveries reads the delivery columns of the whole feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.incremental import (
    DeliveryLedger,
    batch_rows,
    committed_rows,
    latest_committed,
)
from millrace.plans.ingest import split_sales
from millrace.plans.prices import PAIR, price_periods, price_points
from millrace.sources.prices import valid_prices
from millrace.sources.sales import revenue_rows

INCREMENTAL_SALES_COLUMNS = (
    "file_name", "received_at", "line_no", "country", "product", "year", "revenue", "quantity",
)
INCREMENTAL_SALES_SCHEMA = (
    "file_name string, received_at timestamp, line_no bigint, country string, product string, "
    "year string, revenue double, quantity double"
)


def _paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {"ledger": f"{root}/ledger", "data": f"{root}/data", "quarantine": f"{root}/quarantine"}


def ingest_sales_increment(feed: DataFrame, root: str, max_deliveries: int | None = None,
                           commit: bool = True) -> int | None:
    """Ingest the next batch of deliveries into the sales table under ``root``.

    Accepted rows and quarantined lines of the batch are written into folders of
    the batch attempt, then the batch is committed. ``commit=False`` stops just
    before the commit, leaving only invisible data (as a crash would). Returns
    the batch number, or None when no delivery is pending.
    """
    spark = feed.sparkSession
    paths = _paths(root)
    ledger = DeliveryLedger(spark, paths["ledger"])
    planned = ledger.plan(feed, max_deliveries)
    if planned is None:
        return None
    batch, attempt, deliveries = planned
    accepted, quarantine = split_sales(batch_rows(feed, deliveries))
    where = f"batch={batch}/attempt={attempt}"
    accepted.write.mode("errorifexists").parquet(f"{paths['data']}/{where}")
    quarantine.write.mode("errorifexists").parquet(f"{paths['quarantine']}/{where}")
    if commit:
        ledger.commit(batch, attempt)
    return batch


def read_ingested_sales(spark: SparkSession, root: str) -> DataFrame:
    """The committed sales table (accepted rows of every applied delivery)."""
    paths = _paths(root)
    rows = committed_rows(spark, paths["data"], DeliveryLedger(spark, paths["ledger"]))
    if rows is None:
        return spark.createDataFrame([], INCREMENTAL_SALES_SCHEMA)
    return rows.select(*INCREMENTAL_SALES_COLUMNS)


def read_quarantined_sales(spark: SparkSession, root: str) -> DataFrame | None:
    paths = _paths(root)
    rows = committed_rows(spark, paths["quarantine"], DeliveryLedger(spark, paths["ledger"]))
    return None if rows is None else rows.drop("batch", "attempt")


def _revenue_parts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("country", "year").agg(
        F.sum("revenue_exact").cast("decimal(38,10)").alias("exact"),
        F.sum(F.when(F.col("revenue_exact").isNull(), F.col("revenue"))).alias("large"),
        F.count("revenue").alias("n"),
    )


def upsert_revenue_increment(feed: DataFrame, root: str, max_deliveries: int | None = None,
                             commit: bool = True) -> int | None:
    """Merge the next batch's (country, year) revenue into the stored totals.

    The stored table keeps exact partial sums, so merging batches in any split
    gives the same totals as one pass. Each batch writes a new version of the
    (small) totals table; readers use the newest committed one.
    """
    spark = feed.sparkSession
    paths = _paths(root)
    ledger = DeliveryLedger(spark, paths["ledger"])
    current = latest_committed(spark, paths["data"], ledger)
    planned = ledger.plan(feed, max_deliveries)
    if planned is None:
        return None
    batch, attempt, deliveries = planned
    parts = _revenue_parts(revenue_rows(batch_rows(feed, deliveries)))
    if current is not None:
        parts = current.unionByName(parts)
    merged = parts.groupBy("country", "year").agg(
        F.sum("exact").cast("decimal(38,10)").alias("exact"), F.sum("large").alias("large"),
        F.sum("n").alias("n"),
    )
    merged.write.mode("errorifexists").parquet(f"{paths['data']}/batch={batch}/attempt={attempt}")
    if commit:
        ledger.commit(batch, attempt)
    return batch


def read_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    """The stored revenue by country and year."""
    paths = _paths(root)
    state = latest_committed(spark, paths["data"], DeliveryLedger(spark, paths["ledger"]))
    if state is None:
        return spark.createDataFrame([], "country string, year string, total_revenue double")
    total = F.coalesce(F.col("exact").cast("double"), F.lit(0.0)) + F.coalesce(F.col("large"), F.lit(0.0))
    return state.where(F.col("n") > 0).select("country", "year", total.alias("total_revenue"))


_PRICE_STATE = ("product", "country", "price", "received_at", "file_name", "line_no")
_PRICE_SCHEMA = "product string, country string, price double, received_at timestamp, file_name string, line_no bigint"
_HISTORY_SCHEMA = "product string, country string, valid_from timestamp, valid_to timestamp, price double"


def upsert_prices_increment(feed: DataFrame, root: str, max_deliveries: int | None = None,
                            commit: bool = True) -> int | None:
    """Merge the next batch of price deliveries into the current price table.

    Per (product, country) the latest landed price wins (latest arrival, then
    highest line number), so any batch split gives the same table.
    """
    spark = feed.sparkSession
    paths = _paths(root)
    ledger = DeliveryLedger(spark, paths["ledger"])
    current = latest_committed(spark, paths["data"], ledger)
    planned = ledger.plan(feed, max_deliveries)
    if planned is None:
        return None
    batch, attempt, deliveries = planned
    fresh = valid_prices(batch_rows(feed, deliveries)).select(*_PRICE_STATE)
    candidates = fresh if current is None else current.select(*_PRICE_STATE).unionByName(fresh)
    best = candidates.groupBy("product", "country").agg(
        F.max(F.struct("received_at", "file_name", "line_no", "price")).alias("_b")
    )
    merged = best.select("product", "country", "_b.price", "_b.received_at", "_b.file_name", "_b.line_no")
    merged.write.mode("errorifexists").parquet(f"{paths['data']}/batch={batch}/attempt={attempt}")
    if commit:
        ledger.commit(batch, attempt)
    return batch


def read_current_prices(spark: SparkSession, root: str) -> DataFrame:
    """The stored price table: product, country, price, updated_at."""
    paths = _paths(root)
    state = latest_committed(spark, paths["data"], DeliveryLedger(spark, paths["ledger"]))
    if state is None:
        return spark.createDataFrame([], "product string, country string, price double, updated_at timestamp")
    return state.select("product", "country", "price", F.col("received_at").alias("updated_at"))


def merge_price_history(feed: DataFrame, root: str, max_deliveries: int | None = None, commit: bool = True) -> int | None:
    """Merge the next batch of price deliveries into the stored price history.

    A late delivery can split a period or join two, so the prices themselves are
    kept beside the history. Each batch rewrites the periods of those products and
    countries that it names; readers take each pair's newest version.
    """
    spark = feed.sparkSession
    paths = _paths(root)
    ledger = DeliveryLedger(spark, paths["ledger"])
    earlier = committed_rows(spark, f"{paths['data']}/prices", ledger)
    planned = ledger.plan(feed, max_deliveries)
    if planned is None:
        return None
    batch, attempt, deliveries = planned
    where = f"batch={batch}/attempt={attempt}"
    valid_prices(batch_rows(feed, deliveries)).select(*_PRICE_STATE).write.mode("errorifexists").parquet(f"{paths['data']}/prices/{where}")
    prices = fresh = spark.read.schema(_PRICE_SCHEMA).parquet(f"{paths['data']}/prices/{where}")
    if earlier is not None:
        prices = earlier.select(*_PRICE_STATE).join(fresh.select(*PAIR).distinct(), PAIR, "left_semi").unionByName(fresh)
    price_periods(price_points(prices)).write.mode("errorifexists").parquet(f"{paths['data']}/periods/{where}")
    if commit:
        ledger.commit(batch, attempt)
    return batch


def read_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored price history: product, country, valid_from, valid_to, price."""
    paths = _paths(root)
    periods = committed_rows(spark, f"{paths['data']}/periods", DeliveryLedger(spark, paths["ledger"]))
    if periods is None:
        return spark.createDataFrame([], _HISTORY_SCHEMA)
    newest = periods.groupBy(*PAIR).agg(F.max("batch").alias("batch"))
    return periods.join(newest, [*PAIR, "batch"], "left_semi").select(*PAIR, "valid_from", "valid_to", "price")


def run_until_done(step: Callable[..., int | None], feed: DataFrame, root: str,
                   max_deliveries: int | None = None) -> int:
    """Apply batches until no delivery is pending; returns the number applied."""
    applied = 0
    while step(feed, root, max_deliveries) is not None:
        applied += 1
    return applied


def deliveries_per_batch(feed: DataFrame, batches: int) -> int:
    """Batch size that splits the feed's deliveries into about ``batches`` batches."""
    total = feed.select("file_name", "received_at").distinct().count()
    return max(1, -(-total // max(1, batches)))


