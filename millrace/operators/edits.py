"""Pairs of texts that differ by a few typing errors.

Each text is cut into five parts. Two edits touch at most two of them, so the
other three stand unchanged in the other text, moved by what was inserted or
deleted before them. Those three parts together are the key that pairs meet by:
most of the text, so that names of one family with a common word don't all meet.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDITS = 2
PARTS = EDITS + 3


def _moves(touched: tuple[int, ...], longer: int) -> set[tuple[int | None, ...]]:
    """How far each part can be moved in a text `longer` characters longer, if only the touched parts changed; None for those."""
    found = set()
    for first in range(-EDITS, EDITS + 1):
        if abs(first) + abs(longer - first) <= EDITS:
            shift = lambda part: 0 if part < touched[0] else first if part < touched[1] else longer
            found.add(tuple(None if p in touched else shift(p) for p in range(PARTS)))
    return found


def _keys(texts: DataFrame, patterns: list[tuple[int, tuple[int | None, ...]]]) -> DataFrame:
    """Each text with the `key` of its untouched parts, for each pattern of how much longer it is and how its parts moved."""
    moves = F.array(*[F.struct(F.lit(longer).alias("longer"), F.array(*map(F.lit, moves)).cast("array<int>").alias("moves")) for longer, moves in patterns])
    length = F.length("text") - F.col("pattern.longer")
    edge = lambda part: F.floor(length * part / PARTS).cast("int")
    part = lambda p: F.substring("text", edge(p) + 1 + F.get("pattern.moves", F.lit(p)), edge(p + 1) - edge(p))
    untouched = F.array(*[F.get("pattern.moves", F.lit(p)).isNotNull() for p in range(PARTS)])
    # xxhash64 skips the null parts; which ones they are is part of the key.
    keyed = texts.withColumn("pattern", F.explode(moves)).where(length >= 0)
    return keyed.select("text", "count", F.xxhash64(length, untouched, *map(part, range(PARTS))).alias("key")).distinct()


def pairs_within_two_edits(names: DataFrame, name: str, count: str) -> DataFrame:
    """All pairs of different names at most two edits apart: `a`, `b`, `edits`, `count_a`, `count_b`.

    An edit inserts, deletes or replaces one character (Unicode code point). `a`
    is the smaller name in byte order. `names` has each name once; null is none.
    """
    texts = names.where(F.col(name).isNotNull()).select(F.col(name).alias("text"), F.col(count).alias("count"))
    touched = list(combinations(range(PARTS), EDITS))
    still = [(0, tuple(None if p in t else 0 for p in range(PARTS))) for t in touched]
    moved = [(longer, moves) for longer in range(EDITS + 1) for t in touched for moves in _moves(t, longer)]
    index = _keys(texts, still).select(F.struct("text", "count").alias("x"), "key")
    probe = _keys(texts, moved).select(F.struct("text", "count").alias("y"), "key")
    edits = F.levenshtein(F.col("x.text"), F.col("y.text"), EDITS)
    near = index.join(probe, "key").where(F.col("x.text") != F.col("y.text")).withColumn("edits", edits).where("edits >= 0")
    pair = near.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "edits").distinct()
    return pair.select(F.col("a.text").alias("a"), F.col("b.text").alias("b"), "edits", F.col("a.count").alias("count_a"), F.col("b.count").alias("count_b"))
