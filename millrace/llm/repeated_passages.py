"""Removal of passages that occur more than once in a corpus, by fixed-block anchors.

A window of `window` words holds at least one whole block of
`(window + 1) // 2` words, wherever the blocks of its text begin. So the index
holds only the non-overlapping blocks of each text, and every rolling window of
block length probes it. A block found at a second place is extended: all
windows that hold it are compared by hash, which marks the maximal repeats
exactly as comparing every window of the corpus would, at a fraction of the
traffic.

Only hashes travel, packed by hash range. A hash that a task has seen twice is
settled there and sent on once, so a passage in a third of all texts sends a few
rows per task and never meets in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.columns import pack, text_partitions, unpack, unused_name
from millrace.llm.words import Words, among, find_words, hash_spans, slices, window_hashes, window_starts

#: Entries that a task gathers before it sends them on.
FLUSH_ENTRIES = 2_000_000
#: Bits of a block's hash. A false match only costs a closer look.
ANCHOR_BITS = 48

_CELL = "part int, loose binary, hashes binary, owners binary, places binary"
_NAMES = ["part", "loose", "hashes", "owners", "places"]


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """The rows of `docs` with `n_words`, `n_removed` and `kept_text`.

    A word is removed when a window of `window` consecutive words that covers it
    has the same word sequence as a window that starts anywhere else, in the same
    text or another. `kept_text` joins the other words by one space. Null and
    empty texts have no words and an empty `kept_text`; texts shorter than the
    window lose nothing. A repeated row is a second place, so both copies lose
    the passage. Like-named input columns are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text") if text not in ("n_words", "n_removed", "kept_text") else docs
    key, places = unused_name(docs, "text_key"), unused_name(docs, "places")
    at = docs.columns.index(text)
    parts = text_partitions(spark, docs, text)
    # The key tells copies in different rows apart, so that copies spread over all tasks.
    keyed = docs.withColumn(key, F.xxhash64(*[c for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))]))
    block = (window + 1) // 2
    blocks = _second_places(keyed.select(key, text).mapInArrow(partial(_blocks, block=block, parts=parts), _CELL), parts, key, places)
    near = keyed.join(blocks, key, "left").select(*keyed.columns, places)
    windows = near.mapInArrow(partial(_windows, text=at, block=block, window=window, parts=parts), _CELL)
    repeats = _second_places(windows, parts, key, places)
    out = keyed.join(repeats, key, "left").select(*keyed.columns, places)
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "n_words long, n_removed long, kept_text string"])
    return out.mapInArrow(partial(_without_repeats, text=at, window=window), fields)


def _second_places(cells: DataFrame, parts: int, key: str, places: str) -> DataFrame:
    """For each owner, its places whose hash occurs at least twice among all hashes."""
    found = cells.repartitionById(parts, "part").mapInArrow(partial(_match, parts=parts), _CELL)
    return found.repartitionById(parts, "part").mapInArrow(_gather, f"`{key}` long, `{places}` binary")


class _Sender:
    """Gathers hashes, settles those seen twice, and packs the others by hash range."""

    def __init__(self, parts: int, bits: int):
        self.parts, self.bits, self.held, self.count = parts, bits, [], 0

    def add(self, hashes: np.ndarray, owned: np.ndarray, owners: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
        """`owned` has the indexes of the hashes that want an answer; `owners` and `places` go with it."""
        hashes = hashes >> np.uint64(64 - self.bits)
        self.held.append((np.delete(hashes, owned), hashes[owned], owners, places.astype(np.int64)))
        self.count += len(hashes)
        if self.count >= FLUSH_ENTRIES:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.count:
            return
        loose, hashes, owners, places = (np.concatenate(x) for x in zip(*self.held, strict=True))
        self.held, self.count = [], 0
        both = np.sort(np.concatenate([loose, hashes]))
        again = np.zeros(len(both), bool)
        again[1:] = both[1:] == both[:-1]
        twice = both[again]
        both = both[~again]
        settled = among(hashes, twice)
        yield from _cells(owners[settled], places[settled], self.parts)
        hashes, owners, places = hashes[~settled], owners[~settled], places[~settled]
        order = np.argsort(hashes)
        hashes, owners, places = hashes[order], owners[order], places[order]
        loose = both[~among(both, hashes)]
        edges = (np.arange(1, self.parts, dtype=np.float64) / self.parts * 2.0**self.bits).astype(np.uint64)
        a, b = (np.concatenate([[0], np.searchsorted(x, edges), [len(x)]]) for x in (loose, hashes))
        for i in range(self.parts):
            if a[i] < a[i + 1] or b[i] < b[i + 1]:
                mine = slice(b[i], b[i + 1])
                yield _row(i, _steps(loose[a[i]:a[i + 1]]), _steps(hashes[mine]), owners[mine], places[mine])


def _steps(ordered: np.ndarray) -> np.ndarray:
    return np.diff(ordered, prepend=ordered.dtype.type(0))


def _row(part: int, loose: np.ndarray, hashes: np.ndarray, owners: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([part], pa.int32()), *(pa.array([pack(x)], pa.binary()) for x in (loose, hashes, owners, places.astype(np.int64)))]
    return pa.RecordBatch.from_arrays(columns, _NAMES)


def _cells(owners: np.ndarray, places: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Settled places, packed by their owner's partition; they have no hashes."""
    part = owners % parts
    order = np.lexsort((places, owners, part))
    part, owners, places = part[order], owners[order], places[order]
    edges = np.searchsorted(part, np.arange(parts + 1))
    none = np.zeros(0, np.uint64)
    for i in np.flatnonzero(np.diff(edges)):
        mine = slice(edges[i], edges[i + 1])
        yield _row(int(i), none, none, _steps(owners[mine]), _steps(places[mine]))


def _match(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    held = []
    for batch in batches:
        for row in batch.to_pylist():
            hashes = np.cumsum(unpack(row["hashes"], np.uint64), dtype=np.uint64)
            if not len(hashes) and len(unpack(row["owners"], np.int64)):
                yield pa.RecordBatch.from_pylist([row], batch.schema)
            else:
                loose = np.cumsum(unpack(row["loose"], np.uint64), dtype=np.uint64)
                held.append((loose, hashes, unpack(row["owners"], np.int64), unpack(row["places"], np.int64)))
    if held:
        loose, hashes, owners, places = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        both = np.sort(np.concatenate([loose, hashes]))
        hit = among(hashes, both[1:][both[1:] == both[:-1]])
        yield from _cells(owners[hit], places[hit], parts)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [
        (np.cumsum(unpack(row["owners"], np.int64)), np.cumsum(unpack(row["places"], np.int64)))
        for batch in batches
        for row in batch.select(["owners", "places"]).to_pylist()
    ]
    if held:
        owners, places = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((places, owners))
        owners, places = owners[order], places[order]
        begin = np.flatnonzero(np.diff(owners, prepend=owners[0] - 1))
        packed = [pack(_steps(x)) for x in np.split(places, begin[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(owners[begin]), pa.array(packed, pa.binary())], ["0", "1"])


def _hashed(texts: pa.Array) -> Iterator[tuple[int, int, Words, np.ndarray]]:
    for begin, end in slices(texts):
        words = find_words(texts[begin:end])
        yield begin, end, words, hash_spans(words.data, words.start, words.end)


def _blocks(batches: Iterator[pa.RecordBatch], block: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Every rolling window of block length; those at a multiple of the length are the index."""
    sender = _Sender(parts, ANCHOR_BITS)
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for begin, _, words, hashes in _hashed(batch.column(1)):
            starts = window_starts(words, block)
            text = words.text[starts]
            place = starts - words.first[text]
            owned = np.flatnonzero(place % block == 0)
            yield from sender.add(window_hashes(hashes, block)[starts], owned, keys[begin + text[owned]], place[owned])
    yield from sender.flush()


def _windows(batches: Iterator[pa.RecordBatch], text: int, block: int, window: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The windows that hold a block found at a second place."""
    sender = _Sender(parts, 64)
    for batch in batches:
        batch = batch.filter(batch.column(batch.num_columns - 1).is_valid())
        keys = batch.column(batch.num_columns - 2).to_numpy(zero_copy_only=False)
        found = batch.column(batch.num_columns - 1)
        for begin, end, words, hashes in _hashed(batch.column(text)):
            reach = np.zeros(len(hashes) + 1, np.int64)
            for i, packed in enumerate(found[begin:end].to_pylist()):
                at = words.first[i] + np.unique(np.cumsum(unpack(packed, np.int64)))
                np.add.at(reach, np.maximum(at + block - window, words.first[i]), 1)
                np.add.at(reach, at + 1, -1)
            starts = window_starts(words, window)
            starts = starts[np.cumsum(reach)[starts] > 0]
            owner = words.text[starts]
            yield from sender.add(window_hashes(hashes, window)[starts], np.arange(len(starts)), keys[begin + owner], starts - words.first[owner])
    yield from sender.flush()


def _without_repeats(batches: Iterator[pa.RecordBatch], text: int, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = batch.column(batch.num_columns - 1)
        for begin, end in slices(batch.column(text)):
            words = find_words(batch.column(text)[begin:end])
            reach = np.zeros(len(words.start) + 1, np.int64)
            for i, packed in enumerate(found[begin:end].to_pylist()):
                if packed is not None:
                    at = words.first[i] + np.unique(np.cumsum(unpack(packed, np.int64)))
                    np.add.at(reach, at, 1)
                    np.add.at(reach, at + window, -1)
            keep = np.cumsum(reach)[:-1] == 0
            counts = np.diff(words.first)
            kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
            offsets, data = _joined(words, np.flatnonzero(keep), kept)
            texts = pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())
            rows = batch.slice(begin, end - begin)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-2], pa.array(counts), pa.array(counts - np.diff(kept)), texts],
                [*rows.schema.names[:-2], "n_words", "n_removed", "kept_text"],
            )


def _joined(words: Words, kept: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text joined by one space: where each text starts, and the bytes."""
    sizes = (words.end - words.start)[kept] + 1
    sizes[bounds[1:][np.diff(bounds) > 0] - 1] -= 1  # no space after a text's last word
    begin = np.concatenate([[0], np.cumsum(sizes)])
    # Bytes are taken from a copy in which each word is followed by a space.
    spaced = np.append(words.data, np.uint8(32))
    take = np.repeat(words.start[kept] - begin[:-1], sizes) + np.arange(begin[-1])
    out = spaced[take]
    tail = begin[1:] - 1
    out[tail[sizes > (words.end - words.start)[kept]]] = 32
    return begin[bounds].astype(np.int64), out
