"""Incremental jobs: any batch split, stops and reruns give the one-shot result."""

from __future__ import annotations

import os
import time

from millrace.operators.incremental import DeliveryLedger, batch_rows
from millrace.plans import incremental, ingest, prices, sales
from millrace.sources.feeds import read_table
from tests.compare import mismatches
from tests.conftest import data_dir, feed_of

COLUMNS = incremental.INCREMENTAL_SALES_COLUMNS


def test_ingest_survives_a_stop_before_commit(spark, scratch):
    feed = read_table(spark, data_dir("sf0.01"), "retail_feed")
    root = os.path.join(scratch, "sales")
    assert incremental.ingest_sales_increment(feed, root, 2) == 0
    # A run that dies after writing its data but before committing.
    assert incremental.ingest_sales_increment(feed, root, 3, commit=False) == 1
    partial = incremental.read_ingested_sales(spark, root)
    first_two = feed.select("file_name", "received_at").distinct().orderBy("received_at", "file_name").limit(2)
    expected_partial = ingest.ingest_sales_table(feed.join(first_two, ["file_name", "received_at"], "left_semi"))
    assert mismatches(partial.collect(), expected_partial.select(*COLUMNS).collect()) == []
    incremental.run_until_done(incremental.ingest_sales_increment, feed, root, 3)
    done = incremental.read_ingested_sales(spark, root).collect()
    assert mismatches(done, ingest.ingest_sales_table(feed).select(*COLUMNS).collect()) == []
    assert incremental.ingest_sales_increment(feed, root, 3) is None
    quarantined = incremental.read_quarantined_sales(spark, root)
    assert len(done) + quarantined.count() == feed.count()


def test_revenue_merge_any_split(spark, scratch):
    feed = read_table(spark, data_dir("sf0.01"), "retail_feed")
    want = sales.revenue_by_country_year(feed).collect()
    for size in (2, 5):
        root = os.path.join(scratch, f"rev-{size}")
        incremental.upsert_revenue_increment(feed, root, size, commit=False)
        incremental.run_until_done(incremental.upsert_revenue_increment, feed, root, size)
        assert mismatches(incremental.read_revenue_totals(spark, root).collect(), want) == []


def test_latest_prices_any_split(spark, scratch):
    feed = read_table(spark, data_dir("sf0.01"), "price_lines")
    want = prices.upsert_latest_prices(feed).collect()
    root = os.path.join(scratch, "prices")
    incremental.run_until_done(incremental.upsert_prices_increment, feed, root, 2)
    assert mismatches(incremental.read_current_prices(spark, root).collect(), want) == []


def test_empty_before_first_batch(spark, scratch):
    assert incremental.read_ingested_sales(spark, os.path.join(scratch, "nothing")).count() == 0
    assert incremental.read_revenue_totals(spark, os.path.join(scratch, "nothing")).count() == 0


def test_repeated_autumn_hour_loses_nothing(spark, scratch, monkeypatch):
    # Both deliveries land at 01:30 local time in New York, before and after clocks go back.
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        deliveries = spark.sql(
            "SELECT file_name, timestamp_micros(at) AS received_at FROM VALUES "
            "('f1', 1730611800000000), ('f2', 1730615400000000), ('f3', 1730619000000000) AS t(file_name, at)")
        assert batch_rows(deliveries, deliveries).count() == 3
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_batch_without_its_mark_is_pending(spark, scratch):
    ledger = DeliveryLedger(spark, os.path.join(scratch, "ledger"))
    feed = feed_of(spark, ["a", "b"])
    batch, attempt, planned = ledger.plan(feed, None)
    assert ledger.pending(feed).count() == planned.count() == 1
    ledger.commit(batch, attempt)
    assert ledger.pending(feed).count() == 0
    marks = os.path.join(scratch, "ledger", "commits", f"batch={batch}", f"attempt={attempt}")
    assert len([f for f in os.listdir(marks) if f.startswith("part-")]) == 1
