"""Change points: where the level of a series jumps for good."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Costs this close count as equal.
CLOSE = 1e-9


def best_cuts(values: np.ndarray, penalty: float, least: int) -> list[int]:
    """Where to cut a series into runs of at least `least` values, as the positions that the runs after the first begin at.

    The squared deviations from each run's mean plus `penalty` per cut are as small
    as possible; of equal ways the one with the fewest cuts is taken, then that with
    the earliest. The series is solved from its end. A cut that costs more than the
    best way from some position on, even without its penalty, is never looked at
    again from before there.
    """
    n = len(values)
    if n < 2 * least:
        return []
    # Deviations are sums of squares less a square of sums, so keep the values small.
    values = values - values.mean()
    total, squares = np.concatenate([[0.0], np.cumsum(values)]), np.concatenate([[0.0], np.cumsum(values**2)])
    spread = lambda a, b: squares[b] - squares[a] - (total[b] - total[a]) ** 2 / (b - a)
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    dropped = np.full(n + 1, -1)
    for start in range(n - least, -1, -1):
        cost[start] = spread(start, n)
        later = np.arange(start + least, n - least + 1)
        later = later[dropped[later] < start]
        if len(later):
            ways = spread(start, later) + cost[later]
            lowest = min(cost[start], ways.min() + penalty)
            good = later[ways + penalty <= lowest + CLOSE]
            if len(good) and cost[start] > lowest + CLOSE:
                following[start] = good[np.argmin(cuts[good])]
                cuts[start] = cuts[following[start]] + 1
                cost[start] = lowest
            out = later[ways > cost[start] + CLOSE]
            # The run before a cut here needs `least` values too.
            dropped[out] = np.maximum(dropped[out], start - least)
    found, at = [], following[0]
    while at:
        found.append(int(at))
        at = following[at]
    return found


def level_changes(series: Column | str, penalty: float, least: int) -> Column:
    """The jumps of a series, an array of structs of `at` (int) and `value` (double) in order.

    Each jump has the `at` of the first value after it and the mean `before` and
    `after` it, each over the whole run up to the next jump.
    """

    @F.arrow_udf("array<struct<at:int,before:double,after:double>>")
    def jumps(rows: pa.Array) -> pa.Array:
        found = []
        for row in rows:
            row = row.values
            at, values = row.field("at").to_pylist(), row.field("value").to_numpy(zero_copy_only=False)
            cuts = best_cuts(values, penalty, least)
            means = [float(part.mean()) for part in np.split(values, cuts)] if cuts else []
            found.append([{"at": at[cut], "before": means[i], "after": means[i + 1]} for i, cut in enumerate(cuts)])
        return pa.array(found, pa.list_(pa.struct([("at", pa.int32()), ("before", pa.float64()), ("after", pa.float64())])))

    return jumps(series)
