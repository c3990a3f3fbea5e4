"""As-of lookups, exact medians, edit distances and the price history against plain-Python versions."""

from __future__ import annotations

import os
import random
import statistics

import pytest

from millrace.operators.edits import pairs_within_two_edits
from millrace.operators.selection import exact_medians
from millrace.operators.timelines import as_of, block_edges
from millrace.plans import incremental, prices
from tests.compare import mismatches
from tests.conftest import feed_of


@pytest.mark.parametrize("before", [False, True])
@pytest.mark.parametrize("edges", [[], [50], list(range(0, 100, 7))])
def test_as_of_equals_looking_back(spark, before, edges):
    draw = random.Random(2)
    key = lambda: (draw.choice(["a", "a", "a", "b", None]), draw.choice([1, 1, 2]))
    known = {(*key(), draw.randrange(100)): draw.choice([1.5, 2.5, 3.5]) for _ in range(80)}
    rows = [(*key(), draw.choice([None, *range(100)]), i) for i in range(500)]
    frame = spark.createDataFrame(rows, "k string, l int, t long, id int")
    told = spark.createDataFrame([(*k, v) for k, v in known.items()], "k string, l int, t long, v double")
    got = {r.id: r.v for r in as_of(frame, told, ["k", "l"], "t", "v", edges, before).collect()}
    for k, other, t, i in rows:
        seen = [(u, v) for (a, b, u), v in known.items() if (a, b) == (k, other) and t is not None and (u < t or u == t and not before)]
        assert got[i] == (max(seen)[1] if seen else None)


def test_block_edges_of_empty_frames(spark):
    frame = spark.createDataFrame([], "t long")
    assert block_edges(frame, frame.t) == []


def test_medians_equal_sorting(spark):
    draw = random.Random(3)
    value = lambda: draw.choice([draw.uniform(-1e3, 1e3), round(draw.uniform(-3, 3), 1), 1e308, -1e308, None])
    rows = [(draw.choice(["a", "b", None]), value()) for _ in range(2000)] + [("one", 5.5), ("none", None), ("two", 1.0), ("two", 2.0)]
    got = {r.k: (r["count"], r.median) for r in exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()}
    want = {}
    for k in {k for k, _ in rows}:
        values = sorted(v for other, v in rows if other == k and v is not None)
        if values:
            want[k] = (len(values), statistics.median_low(values) / 2 + statistics.median_high(values) / 2)
    assert got == want
    assert exact_medians(spark.createDataFrame([], "k string, v double"), ["k"], "v").count() == 0


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def test_all_pairs_within_two_edits_are_found(spark):
    draw = random.Random(4)
    names = {"".join(draw.choices("abé日", k=draw.randint(0, 7))) for _ in range(150)}
    for _ in range(25):
        base = draw.choices("abcdefgh ", k=draw.randint(8, 40))
        for _ in range(8):
            name = list(base)
            for _ in range(draw.randint(0, 4)):
                at = draw.randrange(len(name))
                name[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "a"])
            names.add("".join(name))
    names = sorted(names, key=str.encode)
    frame = spark.createDataFrame([(n, i) for i, n in enumerate(names)] + [(None, 1)], "n string, c long")
    got = {(r.a, r.b, r.edits, r.count_a, r.count_b) for r in pairs_within_two_edits(frame, "n", "c").collect()}
    pairs = [(a, b, edits_between(a, b), i, j) for i, a in enumerate(names) for j, b in enumerate(names) if i < j and abs(len(a) - len(b)) <= 2]
    assert got == {p for p in pairs if p[2] <= 2} and len(got) > 500


def test_late_prices_split_and_join_periods(spark, scratch):
    """Whatever the order and size of the batches, the stored history is that of the whole feed."""
    draw, feed, days = random.Random(5), None, list(range(1, 13))
    for day in draw.sample(days, len(days)):
        lines = [f"{draw.choice(['Tent', 'Cap'])}-Chile\t{draw.choice(['1.0', '2.0', '-0.0', '0.0', 'n/a'])}" for _ in range(3)]
        landed = feed_of(spark, lines, f"f-{day}", f"2024-03-{day:02} 10:00:00")
        feed = landed if feed is None else feed.unionByName(landed)
    feed = feed.checkpoint()
    want = prices.price_history(feed).collect()
    assert len(want) > 5 and sum(r.valid_to is None for r in want) == 2
    root = os.path.join(scratch, "history")
    # The days land in mixed order: each step sees more of the feed, and one step dies before its commit.
    for number, seen in enumerate((days[5:8], days[2:8], days[2:11], days)):
        part = feed.where(feed.file_name.isin([f"f-{d}" for d in seen]))
        incremental.merge_price_history(part, root, 2, commit=number != 2)
        incremental.run_until_done(incremental.merge_price_history, part, root, 4)
        assert mismatches(incremental.read_price_history(spark, root).collect(), prices.price_history(part).collect()) == []
    assert mismatches(incremental.read_price_history(spark, root).collect(), want) == []
