"""Byte-level BPE encoding and decoding with a public rank file.

Each match of the split pattern is encoded on its own: of all adjacent tokens,
the pair of lowest rank is joined, the leftmost of equals first, until no pair
has a rank. A segment tree over a piece's byte positions keeps that pair at its
root, and a join updates the leaves of the live neighbours. The distinct pieces
of a slice of texts are worked on side by side, one tree each.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession

from millrace.llm.words import slices

#: How the rank files' vocabularies split text; contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 4 << 20
_NONE = np.iinfo(np.int64).max
_BITS = 20


@dataclass
class ByteBpe:
    """Encodes and decodes texts by token ranks; a token's id is its rank.

    Ids need not be consecutive, but all single bytes must have one.
    """

    ranks: dict[bytes, int] = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def _split(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _bytes(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that joins to a token, as one sorted number, and the joined rank."""
        pairs = {
            (self.ranks[token[:at]] << _BITS) | self.ranks[token[at:]]: rank
            for token, rank in self.ranks.items()
            for at in range(1, len(token))
            if token[:at] in self.ranks and token[at:] in self.ranks
        }
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        order = np.argsort(keys)
        return keys[order], np.fromiter(pairs.values(), np.int64, len(pairs))[order]

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id: list[bytes | None] = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            by_id[rank] = token
        return pa.array(by_id, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Token ids of each text; null and empty texts have none."""
        parts = []
        for begin, end in slices(texts, SLICE_BYTES):
            split = [self._split.findall(text or "") for text in texts[begin:end].to_pylist()]
            first = np.concatenate([[0], np.cumsum([len(x) for x in split])])
            pieces = pa.array([piece for x in split for piece in x], pa.large_string()).dictionary_encode()
            ids, bounds = self._encode_pieces(pieces.dictionary.cast(pa.large_binary()).to_pylist())
            index = pieces.indices.to_numpy()
            sizes = np.diff(bounds)[index]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            taken = ids[np.repeat(bounds[index] - ends[:-1], sizes) + np.arange(ends[-1])]
            parts.append(pa.LargeListArray.from_arrays(pa.array(ends[first], pa.int64()), pa.array(taken, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.large_list(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids; null lists give no bytes."""
        ids = ids.cast(pa.large_list(pa.int32()))
        tokens = self._tokens.take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        ends = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1, tokens.offset * 8) if len(tokens) else np.zeros(1, np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[first]), tokens.buffers()[2]])

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and where each piece's begin."""
        whole = [self.ranks.get(piece, -1) for piece in pieces]
        known = np.array(whole, np.int64)
        sizes = np.ones(len(pieces), np.int64)
        lengths = np.array([len(x) for x in pieces], np.int64)
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        done = []
        for width in np.unique(widths[known < 0]):
            rows = np.flatnonzero((known < 0) & (widths == width))
            for some in np.array_split(rows, -(-len(rows) * int(width) // (1 << 20))):
                tokens = self._merge([pieces[i] for i in some], lengths[some], int(width))
                sizes[some] = (tokens >= 0).sum(axis=1)
                done.append((some, tokens))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.empty(bounds[-1], np.int64)
        ids[bounds[:-1][known >= 0]] = known[known >= 0]
        for some, tokens in done:
            row, _ = live = np.nonzero(tokens >= 0)
            ids[np.repeat(bounds[some], sizes[some]) + np.arange(len(row)) - np.searchsorted(row, row)] = tokens[live]
        return ids, bounds

    def _merge(self, pieces: list[bytes], lengths: np.ndarray, width: int) -> np.ndarray:
        """The tokens of equally wide pieces, each at the position where it starts, -1 elsewhere."""
        count = len(pieces)
        data = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in pieces), np.uint8).reshape(count, width)
        places = np.arange(width)
        # One more position on the right takes what falls off either end.
        tokens = np.full((count, width + 1), -1, np.int64)
        tokens[:, :width] = np.where(places < lengths[:, None], self._bytes[data], -1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (count, 1))
        before = np.tile(np.concatenate([[width], np.arange(width)]), (count, 1))
        tree = np.full((count, 2 * width), _NONE)
        tree[:, width:] = self._priority(tokens[:, :-1], tokens[:, 1:], places, width)
        for node in (1 << np.arange(width.bit_length() - 2, -1, -1)).tolist():
            tree[:, node:2 * node] = np.minimum(tree[:, 2 * node:4 * node:2], tree[:, 2 * node + 1:4 * node:2])
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], width)
            gone = after[rows, left]
            right, prior = after[rows, gone], before[rows, left]
            tokens[rows, left], tokens[rows, gone] = rank, -1
            after[rows, left], before[rows, right] = right, left
            tree[rows, width + gone] = _NONE
            tree[rows, width + left] = self._priority(rank, tokens[rows, right], left, width)
            has_prior = prior < width
            some, its = rows[has_prior], prior[has_prior]
            tree[some, width + its] = self._priority(tokens[some, its], rank[has_prior], its, width)
            changed = np.stack([left, gone, np.where(has_prior, prior, left)]) + width
            while changed[0, 0] > 1:
                changed >>= 1
                tree[rows, changed] = np.minimum(tree[rows, 2 * changed], tree[rows, 2 * changed + 1])
            rows = rows[tree[rows, 1] < _NONE]
        return tokens[:, :width]

    def _priority(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Joined rank first, then position; _NONE where the pair doesn't join."""
        keys, ranks = self._pairs
        pair = (left << _BITS) | right
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return np.where((keys[at] == pair) & (left >= 0) & (right >= 0), ranks[at] * width + place, _NONE)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The ranks of a `.tiktoken` file: a token in base64 and its rank on each line.

    Read on the driver, as a vocabulary's size is fixed; a plain path without a
    scheme is a local file there.
    """
    if "://" in path:
        lines = [r.value for r in spark.read.text(path).collect()]
    else:
        with open(path) as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines))}
