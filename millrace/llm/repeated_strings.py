"""Removal of byte strings that occur more than once in a corpus, by suffix sorting.

A string is repeated when, in the order of all suffixes, it begins one that
shares its first `size` bytes with a neighbour. To sort a corpus in parts, equal
strings must meet in one part: every string of `size` bytes goes where the hash
of its least short gram says. Neighbouring strings mostly share that gram, so
they travel together as one stretch of text, which is about three times shorter
than what overlaps would suggest. Each part then sorts the suffixes of the
stretches whose gram came from more than one place.

A stretch that a task has seen twice is settled there: only one copy travels on,
to be compared with others. So a passage in a third of all texts costs a few
copies a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.columns import pack, unpack, unused_name, with_fields
from millrace.llm.suffix_sort import padded, same_bytes, sort_suffixes, words_of
from millrace.llm.words import SLICE_BYTES, hash_spans, slices, text_bytes

#: Bytes of text for each part of the sort, and of stretches handled at once.
PART_BYTES = 4 << 20
SORT_BYTES = 1 << 20
#: Parts that a task sorts, one after the other; fewer where the session has tasks to spare.
TASK_PARTS = 8
#: Suffixes sorted at once; more are dealt out by a hash of the string, so equal ones stay together.
SORT_SUFFIXES = 1 << 19
#: Longest gram that deals out the strings.
GRAM = 24

_CELL = "part int, sizes binary, grams binary, data binary, content binary, owners binary, places binary, counts binary"
_SPANS = "owner long, begin long, count long"


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, text: str = "text", size: int = 200) -> DataFrame:
    """The rows of `docs` with `n_bytes`, `n_removed`, `n_spans` and `kept`.

    A byte of the UTF-8 text is removed when a string of `size` bytes that covers
    it also starts anywhere else, in the same text or another; overlapping places
    count. `n_spans` counts the maximal removed runs and `kept` has the other
    bytes, which may start or end within a character. Null and empty texts have
    no bytes; texts shorter than `size` lose nothing. A repeated row is a second
    place, so both copies lose their text. Like-named input columns are replaced.
    """
    names = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*[n for n in names if n != text])
    key, spans, copies = (unused_name(docs, n) for n in ("text_key", "spans", "copies"))
    parts = max(1, -(-(docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // PART_BYTES))
    # Rows that differ in any column have keys of their own, so copies of a text spread over all tasks.
    keyed = docs.withColumn(key, F.xxhash64(*[c for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))]))
    cells = keyed.select(key, text).mapInArrow(partial(_stretches, size=size, parts=parts), _CELL)
    # Every task gets as many parts, give or take one; a hash would deal several to some tasks and none to others.
    tasks = min(parts, max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-parts // TASK_PARTS)))
    dealt = cells.withColumn("task", F.col("part") % tasks).repartitionById(tasks, "task")
    found = dealt.groupBy("task", "part").applyInArrow(lambda cells: _repeats(cells, size), _SPANS)
    by_owner = found.groupBy(F.col("owner").alias(key)).agg(F.collect_set(F.struct("begin", "count")).alias(spans))
    held = keyed.join(by_owner, key, "left")
    return with_fields(held, _without(size)(F.col(text), F.col(spans)), names).drop(key, spans, copies)


def _least(values: np.ndarray, count: int) -> np.ndarray:
    """The least of every `count` consecutive values: blocks of that length are scanned from both ends."""
    windows = len(values) - count + 1
    blocks = np.full(-(-len(values) // count) * count, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, count)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:windows], ahead[count - 1:count - 1 + windows])


def _pieces(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of some texts, where each starts, its row and its offset; pieces of one text overlap by `size - 1` bytes."""
    for begin, end in slices(texts, SLICE_BYTES):
        data, offsets = text_bytes(texts[begin:end])
        if len(data) <= SLICE_BYTES:
            yield data, offsets, np.arange(begin, end), np.zeros(end - begin, np.int64)
            continue
        for at in range(0, len(data) - size + 1, SLICE_BYTES - size + 1):
            piece = data[at:at + SLICE_BYTES]
            yield piece, np.array([0, len(piece)]), np.array([begin]), np.array([at])


def _stretches(batches: Iterator[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    gram = min(GRAM, (size + 1) // 2)
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for data, offsets, rows, shifts in _pieces(batch.column(1), size):
            counts = np.maximum(np.diff(offsets) - size + 1, 0)
            if not counts.sum():
                continue
            # Places at which a string of `size` bytes of one text starts, and the least gram of each.
            text = np.repeat(np.arange(len(counts)), counts)
            starts = offsets[text] + np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            grams = np.arange(len(data) - gram + 1)
            hashes = hash_spans(data, grams, grams + gram)
            least = _least(hashes, size - gram + 1)[starts]
            next_ = (np.diff(starts) == 1) & (least[1:] == least[:-1])
            # The least gram comes again right after the string's start: strings of one stretch may be equal.
            again = np.append(next_, False) & (hashes[starts] == least)
            # A text that goes round in a loop is cut once a turn: all turns are copies of one short stretch.
            turns = _turns(data, starts, again, size)
            next_ &= ~turns[:-1]
            again &= ~turns
            first = np.flatnonzero(np.concatenate([[True], ~next_]))
            runs = np.diff(np.append(first, len(starts)))
            owner = text[first]
            yield from _cells(data, starts[first], runs, least[first], np.add.reduceat(again, first) > 0,
                              keys[rows[owner]], starts[first] - offsets[owner] + shifts[owner], size, parts)


def _turns(data: np.ndarray, starts: np.ndarray, again: np.ndarray, size: int) -> np.ndarray:
    """Which of the strings marked in `again` equal the marked one before or after them."""
    turns = np.zeros(len(starts), bool)
    marked = np.flatnonzero(again)
    if len(marked) > 1:
        strings = hash_spans(data, starts[marked], starts[marked] + size)
        equal = strings[1:] == strings[:-1]
        turns[marked] = np.append(equal, False) | np.append(False, equal)
    return turns


def _distinct(data: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each stretch, the first one with the same bytes."""
    _, first, which = np.unique(hash_spans(data, begin, begin + lengths), return_index=True, return_inverse=True)
    first = first[which]
    other = np.flatnonzero(first != np.arange(len(first)))
    # Where only the hashes agree, a stretch stands for itself.
    equal = lengths[other] == lengths[first[other]]
    equal[equal] = same_bytes(words_of(padded(data)), begin[other[equal]], begin[first[other[equal]]], lengths[other[equal]])
    first[other[~equal]] = other[~equal]
    return first


def _gather(data: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of all stretches, one after the other."""
    return data[np.repeat(begin - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())]


def _cells(data, begin, runs, least, loops, owners, places, size, parts) -> Iterator[pa.RecordBatch]:
    """One row for each part: distinct stretches, and who waits for an answer on which.

    A stretch's size is negative when all its strings are known to be repeated.
    """
    lengths = runs + size - 1
    same = _distinct(data, begin, lengths)
    copies = np.bincount(same, minlength=len(same))
    waits = copies[same] == 1
    chosen = np.flatnonzero(copies)
    part = (least[chosen] % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((least[chosen], part))
    chosen, part = chosen[order], part[order]
    settled = np.flatnonzero(~waits)
    # Stretches that follow each other in one text share an answer.
    opens = np.ones(len(settled), bool)
    opens[1:] = (owners[settled[1:]] != owners[settled[:-1]]) | (places[settled[1:]] != (places + runs)[settled[:-1]])
    answered = np.add.reduceat(runs[settled], np.flatnonzero(opens))
    settled = settled[opens]
    at = owners[settled] % parts
    by_part = np.argsort(at, kind="stable")
    settled, answered, at = settled[by_part], answered[by_part], at[by_part]
    edges, ends = np.searchsorted(part, np.arange(parts + 1)), np.searchsorted(at, np.arange(parts + 1))
    for i in np.flatnonzero((np.diff(edges) > 0) | (np.diff(ends) > 0)):
        mine, answers = chosen[edges[i]:edges[i + 1]], slice(ends[i], ends[i + 1])
        done = settled[answers]
        asks = np.flatnonzero(waits[mine])
        flags = np.where(copies[mine] > 1, 2, 0) + loops[mine]
        yield _cell(
            i, np.column_stack([runs[mine], flags]).ravel(), least[mine], _gather(data, begin[mine], lengths[mine]), asks,
            np.concatenate([owners[mine[asks]], owners[done]]), np.concatenate([places[mine[asks]], places[done]]), answered[answers],
        )


def _cell(part: int, sizes, grams, data, content, owners, places, counts) -> pa.RecordBatch:
    packed = [pack(x.astype(kind)) for x, kind in ((sizes, np.int32), (grams, np.uint64))]
    packed += [zstandard.ZstdCompressor(level=3).compress(data.tobytes())]
    packed += [pack(x.astype(kind)) for x, kind in ((content, np.int32), (owners, np.int64), (places, np.int64), (counts, np.int32))]
    columns = [pa.array([part], pa.int32()), *(pa.array([x], pa.binary()) for x in packed)]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _CELL.split(", ")])


def _repeats(cells: pa.Table, size: int) -> pa.Table:
    """The repeated strings of one part: from where in which text, and how many in a row."""
    stretches, waiting, answers, known = [], [], [], 0
    for row in cells.to_pylist():
        sizes = unpack(row["sizes"], np.int32).reshape(-1, 2)
        content, owners, places, counts = (unpack(row[n], kind) for n, kind in (("content", np.int32), ("owners", np.int64), ("places", np.int64), ("counts", np.int32)))
        stretches.append((sizes[:, 0].astype(np.int64), sizes[:, 1], unpack(row["grams"], np.uint64), np.frombuffer(zstandard.ZstdDecompressor().decompress(row["data"]), np.uint8)))
        waiting.append((content.astype(np.int64) + known, owners[:len(content)], places[:len(content)]))
        answers.append((owners[len(content):], places[len(content):], counts.astype(np.int64)))
        known += len(sizes)
    runs, flags, grams, data = (np.concatenate(x) for x in zip(*stretches, strict=True))
    stretches.clear()
    content, owners, places = (np.concatenate(x) for x in zip(*waiting, strict=True))
    lengths = runs + size - 1
    begin = np.cumsum(lengths) - lengths
    # Of each gram's stretches, those that differ are sorted; a lone one only if its own strings may be equal.
    order = np.argsort(grams, kind="stable")
    for some in _groups(grams[order], lengths[order]):
        some = order[some]
        found, at, count = _repeats_among(_gather(data, begin[some], lengths[some]), runs[some], flags[some], grams[some], size)
        spans = np.argsort(found, kind="stable")
        found, at, count = some[found[spans]], at[spans], count[spans]
        place = np.full(known, -1)
        place[some] = np.arange(len(some))
        asks = np.flatnonzero(place[content] >= 0)
        local = np.searchsorted(place[found], [place[content[asks]], place[content[asks]] + 1])
        times = local[1] - local[0]
        pick = np.repeat(local[0] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        who = np.repeat(asks, times)
        answers.append((owners[who], places[who] + at[pick], count[pick]))
    columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*answers, strict=True)]
    return pa.Table.from_arrays(columns, ["owner", "begin", "count"])


def _groups(grams: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Ranges of whole groups with equal grams, of about `SORT_BYTES` in all or one group."""
    opens = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
    ends = np.append(opens, len(grams))[1:]
    total = np.concatenate([[0], np.cumsum(lengths)])
    at = 0
    while at < len(opens):
        to = max(at + 1, int(np.searchsorted(total[ends], total[opens[at]] + SORT_BYTES, side="right")))
        yield np.arange(opens[at], ends[to - 1])
        at = to


def _repeats_among(data, runs, flags, grams, size) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For stretches in a row, ordered by gram: the stretch, first place and number of each run of repeated strings."""
    begin = np.cumsum(runs + size - 1) - (runs + size - 1)
    same = _distinct(data, begin, runs + size - 1)
    copies = np.bincount(same, minlength=len(same))
    repeated = (copies[same] > 1) | (flags >= 2)
    known = np.zeros(len(same), bool)
    np.logical_or.at(known, same, repeated)
    known = known[same]
    whole = np.flatnonzero(known)
    # Copies are settled; one of each still takes part, for the others' sake.
    mine = np.flatnonzero(copies)
    group = np.unique(grams[mine], return_inverse=True)[1]
    mine = mine[(np.bincount(group)[group] > 1) | (flags[mine] % 2 == 1)]
    mine = mine[~known[mine] | np.isin(grams[mine], grams[mine[~known[mine]]])]
    if not len(mine):
        return whole, np.zeros(len(whole), np.int64), runs[whole]
    lengths = runs[mine] + size - 1
    first = np.cumsum(lengths) - lengths
    stretch = np.repeat(np.arange(len(mine)), runs[mine])
    within = np.arange(len(stretch)) - np.repeat(np.cumsum(runs[mine]) - runs[mine], runs[mine])
    starts = first[stretch] + within
    group = np.unique(grams[mine], return_inverse=True)[1]
    data = _gather(data, begin[mine], lengths)
    rounds = -(-len(starts) // SORT_SUFFIXES)
    turn = hash_spans(data, starts, starts + size) % np.uint64(rounds) if rounds > 1 else np.zeros(len(starts), np.uint64)
    hit = np.zeros(len(data) + 1, bool)
    for i in range(rounds):
        some = np.flatnonzero(turn == i)
        order, shared = sort_suffixes(padded(data), starts[some], size, group[stretch[some]])
        again = np.append(shared, 0) == size
        hit[order] = again[:-1] | again[1:]
    hit = hit[starts] & ~known[mine][stretch]
    opens = hit & ~np.concatenate([[False], hit[:-1] & (stretch[1:] == stretch[:-1])])
    closes = hit & ~np.concatenate([hit[1:] & (stretch[1:] == stretch[:-1]), [False]])
    a, b = np.flatnonzero(opens), np.flatnonzero(closes)
    return (np.concatenate([whole, mine[stretch[a]]]), np.concatenate([np.zeros(len(whole), np.int64), within[a]]), np.concatenate([runs[whole], b - a + 1]))


def _without(size: int):
    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for begin, end in slices(texts):
            data, offsets = text_bytes(texts[begin:end])
            some = spans[begin:end]
            counts = pa.compute.fill_null(pa.compute.list_value_length(some), 0).to_numpy(zero_copy_only=False)
            places = some.flatten()
            at = places.field("begin").to_numpy(zero_copy_only=False) + np.repeat(offsets[:-1], counts)
            reach = np.zeros(len(data) + 1, np.int64)
            np.add.at(reach, at, 1)
            np.add.at(reach, at + places.field("count").to_numpy(zero_copy_only=False) + size - 1, -1)
            gone = np.cumsum(reach) > 0
            opens = gone[:-1].copy()
            opens[1:] &= ~gone[:-2]
            starts = offsets[:-1][offsets[:-1] < len(data)]
            opens[starts] = gone[starts]
            removed, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone[:-1], opens))
            kept = data[~gone[:-1]]
            bounds = (offsets - removed).astype(np.int64)
            left = pa.Array.from_buffers(pa.large_binary(), end - begin, [None, pa.py_buffer(bounds), pa.py_buffer(kept)]).cast(pa.binary())
            fields = [pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(runs)), left]
            out.append(pa.StructArray.from_arrays(fields, ["n_bytes", "n_removed", "n_spans", "kept"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return without
