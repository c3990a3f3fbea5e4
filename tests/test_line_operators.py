"""Generic line operators on a layout other than the built-in feeds."""

from __future__ import annotations


from millrace.operators import aggregates, lines, ranking
from tests.conftest import feed_of

# Made-up station log with three fields: station;date;rainfall.
LOG = ["station;date;rain", "S1;2020-01-03;1.5", "S1;2020-02-01;", "S2;2021-05-05;2.5;;", "S2;x;abc", "S3;2021-01-01"]


def test_field_count_measures_and_rejects(spark):
    feed = feed_of(spark, LOG)
    kept = lines.named_fields(lines.with_field_count(feed, ";", 3), ["station", "date", "rain"])
    assert kept.count() == 4  # the empty last field of line 3 is removed, leaving two fields
    valid = lines.with_valid_measures(kept, ["rain"])
    assert sorted((r.station, r.rain) for r in valid.collect()) == [("S1", 1.5), ("S2", 2.5)]
    yearly = lines.with_year(valid, "date", year_as="int")
    totals = aggregates.sum_by(yearly, ["year"], "rain", "total")
    assert sorted((r.year, r.total) for r in totals.collect()) == [(2020, 1.5), (2021, 2.5)]
    reasons = [(r.line_no, r.reason) for r in lines.rejected_rows(feed, ";", 3, {"rain": 3}).orderBy("line_no").collect()]
    assert reasons == [(1, "bad_number"), (3, "field_count"), (5, "bad_number"), (6, "field_count")]


def test_tokenize_order_and_argmax(spark):
    feed = feed_of(spark, ["b a", "c  a"])
    counted = aggregates.count_by(lines.tokenize(feed), ["word"])
    assert [r.word for r in lines.order_by_key(counted, ["word"]).collect()] == ["a", "b", "c"]
    best = ranking.argmax_by(counted, [], "count", ["word"], ["word", "count"]).collect()
    assert [(r.word, r["count"]) for r in best] == [("a", 2)]
    ratio = aggregates.ratio_of_sums_by(
        lines.with_measures(spark.createDataFrame([("k", "3", "2"), ("k", "1", "0")], "k string, n string, d string"), ["n", "d"]),
        ["k"], "n", "d", "r")
    assert ratio.collect()[0].r == 2.0
