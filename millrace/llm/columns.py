"""Small helpers shared by the text operators: result columns, row keys, partition counts, packed numbers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(spark: SparkSession, rows: int):
    """What runs in here passes at most `rows` rows at once to Python, whatever the session says; long texts need less memory then."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def shuffles_freed(spark: SparkSession):
    """What runs in here frees the disk of its shuffles as soon as each result is there, not when the driver next collects garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def unused_name(frame: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of the frame is called so."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_fields(frame: DataFrame, result: Column, names: Iterable[str]) -> DataFrame:
    """Adds the named fields of a struct column; they replace columns of the same names."""
    holder = unused_name(frame, "result")
    held = frame.withColumn(holder, result)
    return held.withColumns({name: held[holder][name] for name in names}).drop(holder)


def text_partitions(spark: SparkSession, docs: DataFrame, text: str, bytes_each: int = 32 << 20) -> int:
    """Partitions for data that grows with the text: the session's number, more where a share would exceed `bytes_each`."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // bytes_each))


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes: all first bytes, then all second bytes and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
