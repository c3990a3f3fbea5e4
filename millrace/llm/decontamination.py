"""Benchmark passages inside texts, edited ones included.

An edited passage still has short runs of characters as they were, and these lie
on nearby diagonals: the place in the text less the place in the item changes by
one at most with each edit. How many runs of an item survive as many edits as
are allowed is tried out beforehand, item by item; the length of its runs and the
number that a text must share follow from that, so that short items get short
runs. What is found is compared character by character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from millrace.llm.columns import unused_name
from millrace.llm.words import ALPHANUMERIC, slices, text_bytes

#: The share of passages to be found among those with all the edits allowed, at random places, evenly spread, or one in each word.
RECALL = 0.99
#: Trials of edits for each item.
TRIALS = 300
#: Characters in a run, the share of an item's runs that is indexed, rarest first, and how many of these must survive; an item takes the first that fits.
RUNS = ((5, 0.5, 7), (4, 0.5, 4), (4, 1.0, 3), (3, 1.0, 2), (2, 1.0, 1), (1, 1.0, 0))
#: Items searched in one pass over the texts; their index takes some tens of megabytes.
BLOCK_ITEMS = 5_000
#: Bytes of text searched at once.
SEARCHED_BYTES = 256 << 10


@dataclass
class PlainTexts:
    """Lower-cased words of consecutive texts, each followed by one space or the next text; text i is at `first[i]` to `first[i + 1]`."""

    text: str = field(repr=False)
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PlainTexts:
        data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
        inside = ALPHANUMERIC[data]
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        # Continuation bytes belong to the character before them.
        begins = np.concatenate([[0], np.cumsum(kept & ((data & 0xC0) != 0x80))])
        return cls(np.where(inside, data, np.uint8(0x20))[kept].tobytes().decode(), begins[offsets])

    def runs(self, size: int) -> np.ndarray:
        """A 32-bit hash of the `size` characters from each place on, across texts as well."""
        letters = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        count = max(0, len(letters) - size + 1)
        hashes = np.zeros(count, np.uint32)
        for i in range(size if count else 0):
            hashes *= np.uint32(0x9E3779B1)
            hashes += letters[i:i + count]
        hashes ^= hashes >> np.uint32(15)
        return hashes * np.uint32(0x85EBCA77)


@dataclass
class RunIndex:
    """Runs of one length: where the entries of each slot begin, slots being the first bits of hashes; and each entry's item and place in it."""

    size: int
    shift: np.uint32
    first: np.ndarray = field(repr=False)
    items: np.ndarray = field(repr=False)
    places: np.ndarray = field(repr=False)

    @classmethod
    def of(cls, size: int, hashes: np.ndarray, items: np.ndarray, places: np.ndarray) -> RunIndex:
        bits = min(22, max(10, len(hashes).bit_length() + 4))
        slots = hashes >> np.uint32(32 - bits)
        order = np.argsort(slots, kind="stable")
        first = np.concatenate([[0], np.cumsum(np.bincount(slots, minlength=1 << bits))]).astype(np.int32)
        return cls(size, np.uint32(32 - bits), first, items[order].astype(np.int32), places[order].astype(np.int32))

    def __post_init__(self) -> None:
        self.filled = self.first[1:] > self.first[:-1]

    def shared(self, texts: PlainTexts) -> tuple[np.ndarray, np.ndarray]:
        """The item of each run that the texts share with it, and the place where the item would start; some by chance."""
        slots = texts.runs(self.size) >> self.shift
        at = np.flatnonzero(self.filled[slots])
        slots = slots[at]
        low = self.first[slots]
        n = self.first[slots + np.uint32(1)] - low
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return self.items[entry], np.repeat(at, n) - self.places[entry]


@dataclass
class ItemIndex:
    """The items' characters and hashed triples of them, the edits allowed in each, the runs a text must share with it, and the indexes of runs."""

    texts: list[str] = field(repr=False)
    triples: list[np.ndarray] = field(repr=False)
    edits: np.ndarray = field(repr=False)
    least: np.ndarray = field(repr=False)
    runs: list[RunIndex] = field(repr=False)

    def candidates(self, texts: PlainTexts) -> Iterator[tuple[int, int, int]]:
        """Items, and the first and last place between which each may be."""
        sizes = np.array([len(t) for t in self.texts], np.int64)
        longest = int(sizes.max(initial=0))
        span = len(texts.text) + longest + 2
        found: list[tuple[int, int, int]] = []
        for index in self.runs:
            items, starts = index.shared(texts)
            # The diagonals of a passage lie in two neighbouring bands.
            bands = (items * np.int64(span)) + ((starts + (longest + 0.5)) * (1 / (self.edits + 1))[items]).astype(np.int64)
            bands.sort()
            edge = np.flatnonzero(np.diff(bands, prepend=-1))
            bands, counts = bands[edge], np.diff(edge, append=len(bands))
            counts[:-1] += np.where(np.diff(bands) == 1, counts[1:], 0)
            bands = bands[counts >= self.least[bands // span]]
            items = bands // span
            edits = self.edits[items]
            begins = bands % span * (edits + 1) - longest - edits
            ends = begins + 2 * (edits + 1) + sizes[items] + 2 * edits
            found += zip(items.tolist(), begins.tolist(), ends.tolist(), strict=True)
        if found:
            # Room for regions that begin before the first text or end after the last.
            triples = np.pad(texts.runs(3), 4 * longest + 8)
            yield from (x for x in found if self._plausible(x[0], triples, x[1] + 4 * longest + 8))

    def _plausible(self, item: int, triples: np.ndarray, begin: int) -> bool:
        """Whether two neighbouring bands share as many triples of characters with an item as its edits must leave."""
        mine, width = self.triples[item], int(self.edits[item]) + 1
        needed = len(mine) - 3 * (width - 1)
        if needed <= 0:
            return True
        # Row i holds the triples from place i on.
        same = np.ndarray((4 * width, len(mine)), np.uint32, triples, 4 * begin, (4, 4)) == mine
        near = same.reshape(4, width, len(mine)).any(axis=1)
        return int((near[:-1] | near[1:]).sum(axis=1).max()) >= needed


def _surviving_runs(item: str, edits: int, size: int, draw: np.random.RandomState) -> np.ndarray:
    """Which runs of an item have no edit, by way of editing, trial and run: at random places, one in each of as many equal stretches, one in each of some words."""
    length = len(item)
    anywhere = np.argsort(draw.random_sample((TRIALS, length)), axis=1)[:, :edits]
    spread = ((np.arange(edits) + draw.random_sample((TRIALS, edits))) * length / max(1, edits)).astype(np.int64)
    sizes = np.array([len(word) for word in item.split(" ")])
    chosen = np.argsort(draw.random_sample((TRIALS, len(sizes))), axis=1)[:, :edits]
    in_words = (np.cumsum(sizes + 1) - sizes - 1)[chosen] + (draw.random_sample(chosen.shape) * sizes[chosen]).astype(np.int64)
    before = np.zeros((3, TRIALS, length + 1), np.int32)
    for way, places in enumerate((anywhere, spread, in_words)):
        np.put_along_axis(before[way, :, 1:], places, 1, axis=1)
    np.cumsum(before, axis=2, out=before)
    return before[:, :, size:] == before[:, :, :length + 1 - size]


def index_items(texts: list[str | None], edits: float = 0.2) -> ItemIndex:
    plain = PlainTexts.of(pa.array(texts, pa.large_string()))
    parts = [plain.text[a:b] for a, b in zip(plain.first[:-1], plain.first[1:], strict=True)]
    items = [part.strip() for part in parts]
    begins = plain.first[:-1] + [len(part) - len(part.lstrip()) for part in parts]
    allowed = np.array([int(edits * len(t)) for t in items], np.int64)
    least, draw = np.zeros(len(items), np.int64), np.random.RandomState(3)
    waiting, indexes = [i for i, t in enumerate(items) if t], []
    for size, share, enough in RUNS:
        hashes = plain.runs(size)
        _, which, often = np.unique(hashes, return_inverse=True, return_counts=True)
        found, left = [], []
        for i in waiting:
            mine = slice(begins[i], begins[i] + max(0, len(items[i]) - size + 1))
            rarest = np.argsort(often[which[mine]], kind="stable")
            places = rarest[:int(np.ceil(share * len(rarest)))]
            survive = 0
            if len(places):
                counts = _surviving_runs(items[i], int(allowed[i]), size, draw)[:, :, places].sum(axis=2)
                survive = int(np.sort(counts, axis=1)[:, int((1 - RECALL) * TRIALS)].min())
            least[i] = max(1, survive)
            if len(places) and survive >= enough:
                found.append((hashes[mine][places], np.full(len(places), i), places))
            else:
                left.append(i)
        waiting = left
        if found:
            indexes.append(RunIndex.of(size, *(np.concatenate(x) for x in zip(*found, strict=True))))
    triples = plain.runs(3)
    return ItemIndex(items, [triples[a:a + max(0, len(t) - 2)] for a, t in zip(begins, items, strict=True)], allowed, least, indexes)


def infix_distance(item: str, text: str, most: int) -> int:
    """The least edit distance between `item` and any part of `text`, or `most` + 1 if it is larger.

    One column of the edit table is two whole numbers, whose bits say where it
    rises and falls.
    """
    masks: dict[str, int] = {}
    for i, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | (1 << i)
    everything = (1 << len(item)) - 1
    top = 1 << max(0, len(item) - 1)
    up, down, now, best = everything, 0, len(item), len(item)
    for letter in text:
        match = masks.get(letter, 0)
        diagonal = ((((match & up) + up) ^ up) | match | down) & everything
        rise = down | (everything & ~(diagonal | up))
        fall = up & diagonal
        now += bool(rise & top) - bool(fall & top)
        best = min(best, now)
        rise, fall = (rise << 1) & everything, (fall << 1) & everything
        up, down = fall | (everything & ~(diagonal | rise)), rise & diagonal
    return min(best, most + 1)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", edits: float = 0.2) -> DataFrame:
    """A row for each text and benchmark item in it: the columns of `docs`, then `item_id`, `item_chars`, `distance`.

    An item is in a text when some part of the text is within `edits` times the
    item's characters of it; letter case, punctuation and white space don't count.
    `distance` is that of the best part found. Texts and items without a letter or
    digit have no match. Repeated rows each give their rows, and like-named input
    columns are replaced. The benchmark is read in blocks of `BLOCK_ITEMS` items,
    each searched in all texts.
    """
    holder = unused_name(docs, "leak")
    found = None
    for leaks in _blocks(benchmark, item_id, item_text, edits):
        part = docs.withColumn(holder, F.explode(leaks(text)))
        found = part if found is None else found.union(part)
    if found is None:
        kind = benchmark.schema[item_id].dataType.simpleString()
        found = docs.withColumn(holder, F.explode(F.array().cast(f"array<struct<item_id:{kind},item_chars:int,distance:int>>")))
    return found.withColumns({name: found[holder][name] for name in ("item_id", "item_chars", "distance")}).drop(holder)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", edits: float = 0.2) -> DataFrame:
    """The rows of `docs` in which `find_benchmark_passages` finds no item."""
    for leaks in _blocks(benchmark, item_id, item_text, edits):
        docs = docs.where(F.size(leaks(text)) == 0)
    return docs


def _blocks(benchmark: DataFrame, item_id: str, item_text: str, edits: float) -> Iterator[Callable[[str], Column]]:
    """For each block of items, the function that lists those in a text."""
    rows, kind = benchmark.select(item_id, item_text).toLocalIterator(), benchmark.schema[item_id].dataType
    while block := list(islice(rows, BLOCK_ITEMS)):
        yield _search(pa.array([r[0] for r in block], to_arrow_type(kind)), index_items([r[1] for r in block], edits), kind.simpleString())


def _search(ids: pa.Array, index: ItemIndex, kind: str) -> Callable[[str], Column]:
    @F.arrow_udf(f"array<struct<item_id:{kind},item_chars:int,distance:int>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out: list[list[dict]] = [[] for _ in range(len(texts))]
            for begin, end in slices(texts, SEARCHED_BYTES):
                plain = PlainTexts.of(texts[begin:end])
                best: dict[tuple[int, int], int] = {}
                for item, low, high in index.candidates(plain):
                    wanted, most = index.texts[item], int(index.edits[item])
                    i = max(0, int(np.searchsorted(plain.first, low, side="right")) - 1)
                    while i < end - begin and plain.first[i] < high:
                        part = plain.text[max(low, int(plain.first[i])):min(high, int(plain.first[i + 1]))]
                        if len(part) >= len(wanted) - most and best.get((i, item), most + 1) > 0:
                            best[i, item] = min(infix_distance(wanted, part, most), best.get((i, item), most + 1))
                        i += 1
                for (i, item), distance in sorted(best.items()):
                    if distance <= index.edits[item]:
                        out[begin + i].append({"item_id": ids[item].as_py(), "item_chars": len(index.texts[item]), "distance": distance})
            yield pa.array(out, pa.list_(pa.struct([("item_id", ids.type), ("item_chars", pa.int32()), ("distance", pa.int32())])))

    return search
