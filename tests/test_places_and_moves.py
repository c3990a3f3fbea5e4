"""Nearest places and change points against brute-force versions over made-up places and series."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from millrace.operators.changes import best_cuts
from millrace.operators.neighbours import nearest_places
from millrace.plans import temperatures
from tests.conftest import feed_of


def metres(a, b):
    (p, q), (r, s) = ((math.radians(x) for x in c) for c in (a, b))
    share = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(1.0, share))) + 0.5)


@pytest.mark.parametrize("size", [0, 1, 4, 6, 400])
def test_nearest_places_equal_comparing_all(spark, size):
    draw = random.Random(size)
    made = {(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -179.9), (10.0, 179.5)} if size == 400 else set()
    while len(made) < size:
        # Dense towns, ties on a lattice, and places far from all others.
        made.add(draw.choice([
            (round(40 + draw.gauss(0, 0.02), 4), round(-8 + draw.gauss(0, 0.02), 4)), (float(draw.randint(0, 9)), float(draw.randint(0, 9))),
            (round(draw.uniform(-90, 90), 2), round(draw.uniform(-180, 180), 2)), (round(60 + draw.random() / 5000, 6), 179.99999),
        ]))
    frame = spark.createDataFrame([(*p, str(p)) for p in made], "latitude double, longitude double, name string")
    got = {}
    for row in nearest_places(frame, 5).collect():
        got.setdefault((row.place.latitude, row.place.longitude), {})[row["rank"]] = (row.metres, row.neighbour.latitude, row.neighbour.longitude)
    for place in made if len(made) > 1 else ():
        want = sorted((metres(place, other), *other) for other in made if other != place)[:5]
        assert [got[place][i + 1] for i in range(len(got[place]))] == want
    assert len(got) == (len(made) if len(made) > 1 else 0)


def cheapest_cuts(values, penalty, least):
    """All ways to cut a short series, tried one by one."""
    ways = []
    for number in range(len(values) // least):
        for cuts in combinations(range(1, len(values)), number):
            runs = np.split(np.array(values), cuts)
            if all(len(run) >= least for run in runs):
                ways.append((round(sum(((run - run.mean()) ** 2).sum() for run in runs) + penalty * number, 7), number, cuts))
    return list(min(ways)[2]) if ways else []


def test_change_points_equal_trying_all_cuts():
    draw, found = random.Random(9), 0
    for _ in range(400):
        level, values = 0, []
        for _ in range(draw.randint(0, 13)):
            level = draw.choice([level] * 4 + [draw.randint(-3, 3)])
            values.append(level + draw.choice([0, 0, draw.gauss(0, 0.5)]))
        penalty, least = draw.choice([0.0, 0.5, 2.0, 10.0]), draw.randint(1, 4)
        cuts = best_cuts(np.array(values, float), penalty, least)
        assert cuts == cheapest_cuts(values, penalty, least)
        found += len(cuts)
    assert found > 200


def line(year, month, temperature, city="Faro", latitude="37.02N", longitude="7.93W"):
    return f"{year}-{month:02}-01,{temperature},0.3,{city},Portugal,{latitude},{longitude}"


def test_a_moved_station_is_found(spark):
    lines = [line(year, month, 10 + month + (4 if year >= 1920 else 0)) for year in range(1900, 1940) for month in (1, 2, 7) if (year, month) != (1925, 7)]
    lines += [line(year, 1, 12, "Porto") for year in range(1900, 1940)] + ["unknown,12.0,,Porto,Portugal,1N,1E", "", line(1950, 1, "n/a")]
    (row,) = temperatures.station_moves(feed_of(spark, lines)).collect()
    assert (row.country, row.city, row.year) == ("Portugal", "Faro", 1920)
    assert abs(row.level_after - row.level_before - 4) < 0.2
    assert temperatures.station_moves(feed_of(spark, lines[:20])).count() == 0


def test_places_beside_their_neighbours(spark):
    lines = [line(1900, 1, t, "x", lat, lon) for t, lat, lon in (
        (10, "0.0S", "180.0W"), (14, " 0N", "180E "), (20, "1N", "179W"), (30, "2S", "179E"), (40, "91N", "5E"), (40, "1N", "181E"), (40, "1n", "5E"), (40, "5E", "1N"), (40, "", "5E"),
    )]
    got = {(r.latitude, r.longitude): tuple(r)[2:] for r in temperatures.neighbour_temperature_check(feed_of(spark, lines)).collect()}
    assert got == {(0.0, 180.0): (2, 12.0, 25.0, -13.0), (1.0, -179.0): (1, 20.0, 21.0, -1.0), (-2.0, 179.0): (1, 30.0, 16.0, 14.0)}
    (alone,) = temperatures.neighbour_temperature_check(feed_of(spark, lines[:2])).collect()
    assert alone.neighbour_temperature is None and alone.difference is None
