"""Splitting delimited lines into fields.

A line is split at every separator after all trailing empty fields are removed.
Nothing is trimmed, quoted or unescaped: a quoted separator adds a field and an
empty last field removes one. An empty line, or one made only of separators, has
no fields.
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def without_trailing_separators(line: str | Column, sep: str) -> Column:
    """The line with every trailing run of ``sep`` (one character) removed."""
    return F.rtrim(as_column(line), F.lit(sep))


def split_fields(line: str | Column, sep: str) -> Column:
    """Array of the line's fields (one empty field for a field-less line)."""
    return split_stripped(without_trailing_separators(line, sep), sep)


def split_stripped(stripped: str | Column, sep: str) -> Column:
    """Fields of a line whose trailing separators are already removed."""
    return F.split(as_column(stripped), re.escape(sep), -1)


def count_fields(stripped: Column, parts: Column) -> Column:
    """Field count from a stripped line and its split; an empty line has 0 fields."""
    return F.when(stripped == "", F.lit(0)).otherwise(F.size(parts)).cast("int")


def field(parts: str | Column, position: int) -> Column:
    """The field at a 1-based position, or null when the line is shorter."""
    return F.get(as_column(parts), position - 1)


def evaluated_once(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The same rows, with every column except ``keep`` computed exactly once.

    Catalyst pushes filters below projections by substituting the projected
    expressions into the predicate. For parsed columns built from nested regular
    expressions this evaluates the parse again inside the filter, many times
    over. Passing the parsed columns through a one-row generator stops the
    substitution: filters stay above it and read the computed values. The
    ``keep`` columns pass through untouched, so scans still prune them.
    """
    derived = [c for c in df.columns if c not in keep]
    return df.select(*keep, F.inline(F.array(F.struct(*derived))))
