"""Streaming reports: results after all files equal the batch reports, across restarts."""

from __future__ import annotations

import os

from millrace.plans import ingest, sales, text
from millrace.streaming import jobs as sj
from millrace.streaming.sinks import compact_versions, latest_versions, versioned_updates
from tests.compare import mismatches
from tests.conftest import feed_of
from tests.test_sales import EDGE


def land(df, landing, name):
    df.coalesce(1).write.parquet(os.path.join(landing, name))


def test_word_count_restart_and_late_files(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    first = feed_of(spark, ["a b a", "c"], file_name="t/1.txt", received_at="2024-01-02 00:00:00")
    second = feed_of(spark, ["b b", ""], file_name="t/0.txt", received_at="2024-01-01 00:00:00")
    land(first, landing, "g1")
    sj.start_word_count(sj.feed_stream(spark, landing + "/*"), root).awaitTermination()
    land(second, landing, "g2")
    # Restart from the same checkpoint: only the new file is read.
    sj.start_word_count(sj.feed_stream(spark, landing + "/*"), root).awaitTermination()
    got = sj.read_word_count(spark, root).collect()
    assert mismatches(got, text.word_count(first.unionByName(second)).collect()) == []


def test_replayed_batch_does_not_double_count(spark, scratch):
    path = os.path.join(scratch, "versions")
    write = versioned_updates(path)
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "word string, count bigint")
    write(batch, 0)
    write(spark.createDataFrame([("a", 5)], "word string, count bigint"), 1)
    write(spark.createDataFrame([("a", 5)], "word string, count bigint"), 1)  # replay of batch 1
    got = {r.word: r["count"] for r in latest_versions(spark, path, ["word"]).collect()}
    assert got == {"a": 5, "b": 1}
    assert compact_versions(spark, scratch, ["word"]) == 1
    write(spark.createDataFrame([("b", 7), ("c", 1)], "word string, count bigint"), 2)
    got = {r.word: r["count"] for r in latest_versions(spark, path, ["word"]).collect()}
    assert got == {"a": 5, "b": 7, "c": 1}


def test_sales_ingest_and_revenue_streams(spark, scratch):
    landing = os.path.join(scratch, "landing")
    feed = feed_of(spark, EDGE)
    land(feed.where("line_no <= 6"), landing, "g1")
    land(feed.where("line_no > 6"), landing, "g2")
    stream = sj.feed_stream(spark, landing + "/*")
    for q in sj.start_sales_ingest(stream, os.path.join(scratch, "ingest")):
        q.awaitTermination()
    sj.start_revenue_by_country(sj.feed_stream(spark, landing + "/*"), os.path.join(scratch, "rev")).awaitTermination()
    accepted, quarantine = ingest.split_sales(feed)
    cols = ["file_name", "received_at", "line_no", "country", "product", "year", "revenue", "quantity"]
    assert mismatches(sj.read_ingested_sales(spark, os.path.join(scratch, "ingest")).collect(),
                      accepted.select(*cols).collect()) == []
    assert sj.read_quarantine(spark, os.path.join(scratch, "ingest")).count() == quarantine.count()
    assert mismatches(sj.read_revenue_by_country(spark, os.path.join(scratch, "rev")).collect(),
                      sales.revenue_by_country(feed).collect()) == []


def test_hourly_arrivals_stream_equals_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    early = feed_of(spark, EDGE[:6], received_at="2024-03-01 10:15:00")
    late = feed_of(spark, EDGE[6:], file_name="landing/f-001.csv", received_at="2024-03-01 13:40:00")
    land(early, landing, "g1")
    land(late, landing, "g2")
    sj.start_hourly_sales_arrivals(sj.feed_stream(spark, landing + "/*"), os.path.join(scratch, "h")).awaitTermination()
    got = sj.read_hourly_sales_arrivals(spark, os.path.join(scratch, "h")).collect()
    # Every landed row is covered, the newest (still open) hour included.
    want = sales.hourly_sales_arrivals(early.unionByName(late)).collect()
    assert mismatches(got, want) == []
