"""Text report files.

Reports are written as plain UTF-8 lines with no header, into a new folder; an
existing folder is an error, never overwritten. Sorted reports are range
partitioned and sorted, so part files follow each other in key order and no
single task sorts everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, order: Sequence[str | Column] = (), line: str = "line") -> None:
    """Write one text line per row into a new folder, in ``order`` if given."""
    out = lines.orderBy(*order) if order else lines
    out.select(F.col(line).alias("value")).write.mode("errorifexists").text(path)


def key_value_line(keys: Sequence[str | Column], values: Sequence[Column]) -> Column:
    """'k1-k2<TAB>v1-v2': compound keys and values joined by '-', null as ''."""
    def text(c):
        return F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))

    return F.concat(
        F.concat_ws("-", *[text(k) for k in keys]),
        F.lit("\t"),
        F.concat_ws("-", *[text(v) for v in values]),
    )


def write_key_values(df: DataFrame, keys: Sequence[str], values: Sequence[Column], path: str) -> None:
    """Write 'key<TAB>value' lines sorted by the key columns (byte order)."""
    lines = df.select(*keys, key_value_line(keys, values).alias("line"))
    write_lines(lines, path, order=list(keys))
