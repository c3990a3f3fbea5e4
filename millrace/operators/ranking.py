"""Arg-max, survivors and top-N.

Picking one row per key is written as ``min(struct(order..., payload...))``: a
declarative aggregate with a partial step in every map task, so a key holding a
third of all rows is reduced map-side and never gathered in one task. (With
string fields in the struct Spark runs it as a sort-based aggregate: each map
task sorts its own split, still shipping one row per key.) Windows are used only
over data already reduced to a bounded size per key (distinct scores with a
partial limit, or a top-N result).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Groups that the rows of an overall top-N are dealt to.
DEALT_GROUPS = 32


def _normalised(score: Column) -> Column:
    # -0.0 and 0.0 are one value; keep the ordering key free of the sign of zero.
    return F.when(score == 0, F.lit(0.0)).otherwise(score)


def best_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is smallest, with its payload.

    ``order`` holds ascending sort keys; negate a numeric score to prefer the
    highest. Later elements break ties, so the result is deterministic.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def argmax_by(df: DataFrame, keys: Sequence[str], score: str, tie_break: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key, the row with the highest ``score``; ties go to the smallest tie-break."""
    order = [-_normalised(F.col(score))] + [F.col(t) for t in tie_break]
    return best_by(df.where(F.col(score).isNotNull()), keys, order, payload)


def argmin_by(df: DataFrame, keys: Sequence[str], score: str, tie_break: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key, the row with the lowest ``score``; ties go to the smallest tie-break."""
    order = [_normalised(F.col(score))] + [F.col(t) for t in tie_break]
    return best_by(df.where(F.col(score).isNotNull()), keys, order, payload)


def distinct_survivors(
    df: DataFrame,
    score: str,
    tie_break: Sequence[str],
    payload: Sequence[str],
    partition: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct score (within ``partition``): the smallest tie-break wins.

    Equal values count once (30.0 = 30.00, -0.0 = 0.0). The survivor is picked by a
    partial-then-final ``min``, so repeated values collapse before the shuffle.
    """
    keep = [c for c in dict.fromkeys([*tie_break, *payload]) if c not in (score, *partition)]
    scored = df.where(F.col(score).isNotNull()).withColumn(score, _normalised(F.col(score)))
    best = scored.groupBy(*partition, score).agg(F.min(F.struct(*[F.col(c) for c in keep])).alias("_s"))
    return best.select(*partition, score, *[F.col(f"_s.{c}").alias(c) for c in keep])


def clamp_n(n: int) -> int:
    """A row count argument: must be an integer; zero or negative gives no rows."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise ValueError(f"n must be an integer, got {n!r}")
    return max(n, 0)


def top_n_distinct(
    df: DataFrame,
    score: str,
    n: int,
    tie_break: Sequence[str],
    payload: Sequence[str],
    descending: bool = True,
) -> DataFrame:
    """The N highest (or lowest) distinct scores, one whole row each, with a rank.

    Rows are dealt to groups by their tie-break, and each group keeps those that
    reach its own N highest scores. Spark applies that limit before the shuffle, so
    a task sends few rows, and one frequent score is spread over the groups.
    """
    n = clamp_n(n)
    direction = F.desc(score) if descending else F.asc(score)
    scored = df.where(F.col(score).isNotNull()).withColumn(score, _normalised(F.col(score)))
    group = Window.partitionBy(F.pmod(F.xxhash64(*tie_break), F.lit(DEALT_GROUPS))).orderBy(direction)
    reached = scored.withColumn("_reached", F.dense_rank().over(group)).where(F.col("_reached") <= n).drop("_reached")
    survivors = distinct_survivors(reached, score, tie_break, payload)
    top = survivors.orderBy(direction).limit(n)
    # The window only ever sees the N rows kept by the limit.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(direction)).cast("int"))


def rank_within(
    survivors: DataFrame,
    partition: Sequence[str],
    score: str,
    n: int,
    descending: bool = True,
) -> DataFrame:
    """Rank 1..n of already-distinct scores within each group.

    The rank filter lets Spark apply a partial group limit before the window's
    shuffle, so each task sends at most n rows per group.
    """
    n = clamp_n(n)
    direction = F.desc(score) if descending else F.asc(score)
    w = Window.partitionBy(*partition).orderBy(direction)
    ranked = survivors.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


def top_n_distinct_by(
    df: DataFrame,
    partition: Sequence[str],
    score: str,
    n: int,
    tie_break: Sequence[str],
    payload: Sequence[str],
    descending: bool = True,
) -> DataFrame:
    """Per group, the N highest (or lowest) distinct scores with a rank 1..N.

    Survivors are reduced per (group, value) first; the ranking window is then
    filtered by rank, which Spark turns into a partial group limit before the
    window's shuffle, so each task sends at most N rows per group.
    """
    survivors = distinct_survivors(df, score, tie_break, payload, partition)
    return rank_within(survivors, partition, score, n, descending)


def top_k_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with their 1-based rank (a top-k report)."""
    k = clamp_n(k)
    top = df.orderBy(*order).limit(k)
    # The window only ever sees the k rows kept by the limit.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
