"""A suffix sort that compares by hashes: neighbours in its order share their longest common beginnings.

Sums of a polynomial over the bytes give the hash of any stretch from two of
them. A binary search over such hashes finds how far two suffixes agree, in
steps that grow with the logarithm of the length, and the byte after that puts
them in order. A mergesort built on these comparisons handles all merges of one
level at once.

A hash can claim that different bytes agree. So every neighbouring pair of the
result is compared byte by byte up to and including its first difference; should
one fail, the sort starts over with another polynomial.
"""

from __future__ import annotations

import numpy as np

#: Words that are compared at once, to bound memory.
BLOCK_WORDS = 1 << 20
_MASKS = np.array([(1 << 8 * i) - 1 for i in range(8)] + [(1 << 64) - 1], np.uint64)


def padded(data: np.ndarray) -> np.ndarray:
    """The bytes with eight zeros after them, so that a whole word can be read anywhere."""
    return np.concatenate([data, np.zeros(8, np.uint8)])


def words_of(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each place of padded data, the first one lowest."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def same_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each i, whether the `sizes[i]` bytes at `a[i]` and at `b[i]` are equal."""
    count = (sizes + 7) // 8
    total = np.cumsum(count)
    if len(sizes) > 1 and total[-1] > BLOCK_WORDS:
        cuts = np.unique(np.searchsorted(total, np.arange(BLOCK_WORDS, total[-1], BLOCK_WORDS)))
        blocks = zip(*(np.split(x, cuts[cuts > 0]) for x in (a, b, sizes)), strict=True)
        return np.concatenate([_same_bytes(words, *block) for block in blocks])
    return _same_bytes(words, a, b, sizes)


def _same_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    count = (sizes + 7) // 8
    same = np.ones(len(sizes), bool)
    some = np.flatnonzero(count)
    if len(some):
        a, b, sizes, count = a[some], b[some], sizes[some], count[some]
        first = np.cumsum(count) - count
        step = 8 * (np.arange(count.sum()) - np.repeat(first, count))
        differ = words[np.repeat(a, count) + step] ^ words[np.repeat(b, count) + step]
        differ[first + count - 1] &= _MASKS[sizes - 8 * (count - 1)]
        same[some] = np.add.reduceat(differ != 0, first) == 0
    return same


class Suffixes:
    """Suffixes of padded data, of which the first `size` bytes count; none may start later than `size` bytes before the padding."""

    def __init__(self, data: np.ndarray, size: int, seed: int = 0):
        draw = np.random.RandomState(seed)
        self.data, self.size = data, size
        base, values = (draw.randint(1, 1 << 62, n, np.uint64) * np.uint64(2) + np.uint64(1) for n in (1, 256))
        self.powers = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.broadcast_to(base, len(data) - 1)]))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * self.powers)])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of their first `size` bytes the suffixes at `a` and `b` share, by binary search over hashes."""
        scale_a, scale_b = self.powers[a], self.powers[b]
        from_a, from_b = self.sums[a], self.sums[b]
        length = np.zeros(len(a), np.int64)
        step = 1 << (self.size.bit_length() - 1)
        while step:
            to = np.minimum(length + step, self.size)
            agree = (self.sums[a + to] - from_a) * scale_b == (self.sums[b + to] - from_b) * scale_a
            length = np.where(agree, to, length)
            step >>= 1
        return length

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffix at `a` sorts before that at `b`."""
        length = self.common(a, b)
        return (length < self.size) & (self.data[a + length] < self.data[b + length])


def _merge_sort(suffixes: Suffixes, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sorts each group of suffixes; group g holds `order[first[g]:first[g + 1]]`."""
    sizes = np.diff(first)
    width = 1
    while True:
        groups = np.flatnonzero(sizes > width)
        if not len(groups):
            return order
        # Pairs of neighbouring runs of `width`; a group's last run may be shorter or alone.
        pairs = (sizes[groups] + width - 1) // (2 * width)
        group = np.repeat(groups, pairs)
        number = np.arange(len(group)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        left = first[group] + 2 * width * number
        middle = left + width
        end = np.minimum(middle + width, first[group + 1])
        # The right runs' suffixes look up their places in the left runs; the others fill what is left.
        counts = end - middle
        pair = np.repeat(np.arange(len(left)), counts)
        within = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
        moved = order[middle[pair] + within]
        low, high = left[pair], middle[pair]
        open_ = np.arange(len(pair))
        while len(open_):
            half = (low[open_] + high[open_]) >> 1
            less = suffixes.before(moved[open_], order[half])
            high[open_] = np.where(less, half, high[open_])
            low[open_] = np.where(less, low[open_], half + 1)
            open_ = open_[low[open_] < high[open_]]
        spots = low + within
        lengths = end - left
        inside = np.repeat(left - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        taken = np.zeros(len(order), bool)
        taken[spots] = True
        stays = np.repeat(left - width * np.arange(len(left)), width) + np.arange(width * len(left))
        kept = order[stays]
        order = order.copy()
        order[inside[~taken[inside]]] = kept
        order[spots] = moved
        width *= 2


def sort_suffixes(data: np.ndarray, starts: np.ndarray, size: int, group: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The starts in order of the `size` bytes from there, and how many of these each shares with the one before it.

    `data` is padded. With `group`, ascending numbers below 2**24, each group is
    sorted by itself, and the first of a group shares nothing with the one before.
    """
    words = words_of(data)
    group = np.zeros(len(starts), np.int64) if group is None else group
    # Group and first bytes settle most places at once; the mergesort orders what they leave equal.
    known = min(5, size)
    heads = (words[starts].astype(np.uint64).byteswap() >> np.uint64(64 - 8 * known)) | (group.astype(np.uint64) << np.uint64(40))
    by_head = np.argsort(heads, kind="stable")
    order, heads = starts[by_head], heads[by_head]
    opens = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1]])) if len(heads) else np.zeros(0, np.int64)
    first = np.append(opens, len(order))
    same_group = np.concatenate([[False], heads[1:] >> np.uint64(40) == heads[:-1] >> np.uint64(40)]) if len(heads) else np.zeros(0, bool)
    for seed in range(99):
        suffixes = Suffixes(data, size, seed)
        done = _merge_sort(suffixes, order, first)
        a, b = done[:-1][same_group[1:]], done[1:][same_group[1:]]
        common = suffixes.common(a, b)
        ordered = (common == size) | (data[a + common] < data[b + common])
        if (ordered & same_bytes(words, a, b, common)).all():
            shared = np.zeros(len(done), np.int64)
            shared[same_group] = common
            return done, shared
    raise RuntimeError("no polynomial tells these bytes apart")
