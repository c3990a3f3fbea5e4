"""Generic operators for delimited line tables of any layout.

The feed readers in ``millrace.sources`` are built from the same rules; these
operators apply them to other layouts: keep lines with a given field count,
turn named fields into validated measures, derive a year, split words, order
by key, and report what was dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import year_int, year_text
from millrace.functions.fields import count_fields, evaluated_once, field, split_stripped, without_trailing_separators
from millrace.functions.numbers import exact_of, finite, number_text
from millrace.functions.text import words


def with_fields(lines: DataFrame, sep: str, line: str = "line") -> DataFrame:
    """Adds ``fields`` (array) and ``field_count`` (trailing empty fields removed)."""
    stripped = lines.select("*", without_trailing_separators(line, sep).alias("_stripped"))
    split = stripped.select("*", split_stripped("_stripped", sep).alias("fields"))
    counted = split.select(*lines.columns, "fields", count_fields(F.col("_stripped"), F.col("fields")).alias("field_count"))
    return evaluated_once(counted, lines.columns)


def with_field_count(lines: DataFrame, sep: str, n: int, line: str = "line") -> DataFrame:
    """Lines with exactly ``n`` fields, with the ``fields`` array attached."""
    return with_fields(lines, sep, line).where(F.col("field_count") == n)


def named_fields(df: DataFrame, names: Sequence[str | None]) -> DataFrame:
    """Adds a column per named field position (None skips a position)."""
    return df.select("*", *[field("fields", i + 1).alias(n) for i, n in enumerate(names) if n])


def with_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replaces text columns by finite doubles (null when invalid) plus ``*_exact`` twins."""
    texts = df.select("*", *[number_text(c).alias(f"_{c}_text") for c in cols])
    doubles = texts.select(
        *[c for c in texts.columns if c not in cols],
        *[finite(F.col(f"_{c}_text").try_cast("double")).alias(c) for c in cols],
    )
    exact = doubles.select(
        *[c for c in doubles.columns if not c.startswith("_")],
        *[exact_of(F.col(f"_{c}_text"), F.col(c)).alias(f"{c}_exact") for c in cols],
    )
    return evaluated_once(exact, [])


def with_valid_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose measures are all valid numbers, as doubles with exact twins."""
    measured = with_measures(df, cols)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return measured.where(cond)


def rejected_rows(lines: DataFrame, sep: str, n: int, measures: dict[str, int], line: str = "line") -> DataFrame:
    """Every line that fails the field count or a measure, with the first reason.

    ``measures`` maps a measure name to its 1-based field position, in the order
    the checks run: 'field_count', then per measure 'empty_value' or 'bad_number'.
    """
    split = with_fields(lines, sep, line)
    reason = F.when(F.col("field_count") != n, F.lit("field_count"))
    for name, pos in measures.items():
        text = F.when(F.col("field_count") == n, field("fields", pos))
        value = finite(number_text(text).try_cast("double"))
        reason = reason.when(text == "", F.lit("empty_value")).when(value.isNull(), F.lit("bad_number"))
    flagged = evaluated_once(split.select(*lines.columns, reason.alias("reason")), lines.columns)
    return flagged.where(F.col("reason").isNotNull())


def with_year(df: DataFrame, date_col: str, year_as: str = "string", name: str = "year") -> DataFrame:
    """Adds the year: the date text before its first hyphen, as text or as an int (else dropped)."""
    if year_as == "string":
        return df.withColumn(name, year_text(date_col))
    if year_as == "int":
        return df.withColumn(name, year_int(year_text(date_col))).where(F.col(name).isNotNull())
    raise ValueError("year_as must be 'string' or 'int'")


def tokenize(df: DataFrame, col: str = "line", name: str = "word") -> DataFrame:
    """One row per word of ``col`` (see ``functions.text``), other columns kept."""
    return df.select(*[c for c in df.columns if c != col], F.explode(words(col)).alias(name))


def order_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows in ascending key order: byte order for text, numeric for numbers."""
    return df.orderBy(*keys)
