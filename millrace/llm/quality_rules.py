"""Quality rules for texts: fixed limits on counts, then a logistic regression on hashed n-grams.

The regression is linear in the mean weight of a text's hashed words, word
pairs and runs of three and five characters, so scoring is one table look-up per
n-gram over whole Arrow batches. Its output is calibrated to the probability
that a text is good, and a fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.labelled import fit_probability, probability, sample_labelled
from millrace.llm.words import Words, among, find_words, hash_spans, mix, slices, sums_by_text, window_hashes, window_starts

MIN_WORDS = 10
#: Words in repeated five-word windows, per hundred words.
MAX_REPEATED_SHARE = 20
#: Texts that are good with less than this probability are rejected.
MIN_PROBABILITY = 0.3
TABLE_BITS = 16
REPEAT_WINDOW = 5
#: Pieces of a long text that the fit reads, so that faults further on count as well.
PIECES = 8
_KINDS = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityModel:
    """Weight of each hashed n-gram by kind, and the curve from their summed means to a probability."""

    weights: np.ndarray = field(repr=False)
    slope: float = 0.0
    offset: float = 0.0

    def score(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(words.first) - 1)
        for kind, (slots, first) in enumerate(_ngrams(words, hashes)):
            total += sums_by_text(self.weights[kind][slots], first) / np.maximum(1, np.diff(first))
        return probability(total, self.slope, self.offset)


def _ngrams(words: Words, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram, the table slots of all texts and where each text's begin."""
    shift = np.uint64(64 - TABLE_BITS)
    yield (hashes >> shift).astype(np.int64), words.first
    pairs = window_starts(words, 2)
    yield (window_hashes(hashes, 2)[pairs] >> shift).astype(np.int64), np.searchsorted(pairs, words.first)
    letters = np.frombuffer(words.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    first = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])[words.offsets]
    for size in (3, 5):
        runs = np.zeros(max(0, len(letters) - size + 1), np.uint64)
        for i in range(size if len(runs) else 0):
            runs = runs * _STEP + letters[i:i + len(runs)]
        # Only runs that end in their own text, so that no text's score depends on its neighbours.
        counts = np.maximum(0, np.diff(first) - size + 1)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        own = np.repeat(first[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
        yield (mix(runs[own]) >> shift).astype(np.int64), bounds


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 2000, chars: int = 4096, rounds: int = 150) -> QualityModel:
    """Fits on at most `per_class` labelled texts of each class and `chars` characters of each, in pieces from all of a longer text.

    Every fourth text is kept for the calibration. Without texts of both classes
    every text counts as good.
    """
    texts, classes, shares = sample_labelled(docs, labels, label, per_class, chars, PIECES)
    weights = np.zeros((_KINDS, 1 << TABLE_BITS))
    if len(set(classes.tolist())) < 2:
        return QualityModel(weights, offset=40.0)
    grams = _shares(pa.array(texts, pa.large_string()))
    spare = np.arange(len(texts)) % 4 == 3
    even = np.where(spare, 0, 1 / np.bincount(classes[~spare], minlength=2).clip(1)[classes] / 2)
    score = lambda w: sum(np.bincount(t, w[k][s] * v, len(texts)) for k, (t, s, v) in enumerate(grams))
    offset, memory = 0.0, np.full_like(weights, 1e-8)
    for _ in range(rounds):
        error = even * (probability(score(weights) + offset, 1.0, 0.0) - classes)
        slopes = np.stack([np.bincount(s, error[t] * v, 1 << TABLE_BITS) for t, s, v in grams]) + 1e-7 * weights
        memory += slopes**2
        weights -= 0.5 * slopes / np.sqrt(memory)
        offset -= 2 * error.sum()
    return QualityModel(weights, *fit_probability(score(weights)[spare], classes[spare], shares[spare]))


def _shares(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of n-gram the texts, table slots and the slots' share in the text, slice by slice to save memory."""
    found: list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = [[] for _ in range(_KINDS)]
    for begin, end in slices(texts, 256 << 10):
        words = find_words(texts[begin:end])
        for kind, (slots, first) in enumerate(_ngrams(words, hash_spans(words.data, words.start, words.end))):
            sizes = np.diff(first)
            cell, n = np.unique((np.repeat(np.arange(end - begin), sizes) << TABLE_BITS) + slots, return_counts=True)
            text = cell >> TABLE_BITS
            share = (n / sizes[text]).astype(np.float32)
            found[kind].append(((text + begin).astype(np.int32), (cell & ((1 << TABLE_BITS) - 1)).astype(np.int32), share))
    return [tuple(np.concatenate(x) for x in zip(*parts, strict=True)) for parts in found]


def _repeats(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which values occur more than once in their text."""
    own = mix(values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.sort(own)
    return among(own, order[1:][order[1:] == order[:-1]])


def count_for_rules(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The counts that the rules use, for each text."""
    inside = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    chars = (np.cumsum(inside)[:-1] > 0) & ((words.data & 0xC0) != 0x80)

    breaks = np.flatnonzero(words.data == 0x0A)
    begin = np.union1d(words.offsets[:-1][np.diff(words.offsets) > 0], breaks + 1)
    begin = begin[begin < len(words.data)]
    end = np.minimum(np.append(begin[1:], len(words.data)), np.append(breaks, len(words.data))[np.searchsorted(breaks, begin)])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    begin, end = begin[filled], end[filled]
    text = np.searchsorted(words.offsets, begin, side="right") - 1
    lines = np.stack([text.astype(np.uint64), hash_spans(words.data, begin, end)], axis=1)
    distinct = np.unique(lines, axis=0)[:, 0].astype(np.int64) if len(lines) else np.zeros(0, np.int64)
    count = len(words.first) - 1

    starts = window_starts(words, REPEAT_WINDOW)
    again = starts[_repeats(window_hashes(hashes, REPEAT_WINDOW)[starts], words.text[starts])]
    covered = np.zeros(len(hashes), bool)
    for i in range(REPEAT_WINDOW):
        covered[again + i] = True
    values = (
        np.diff(words.first),
        sums_by_text(chars, words.offsets),
        sums_by_text(_IS_SYMBOL[words.data], words.offsets),
        np.bincount(text, minlength=count) - np.bincount(distinct, minlength=count),
        sums_by_text(covered, words.first),
    )
    return dict(zip(COUNTS, values, strict=True))


def quality_verdict(model: QualityModel, text: Column | str) -> Column:
    """A struct of the rules' counts, `base_failed`, the probability `good` and the verdict `kept`.

    `n_words`, `word_chars` (code points in words), `n_symbols` (#*$%&|<>),
    `n_dup_lines` (lines with a word, equal to an earlier line), `n_repeat_words`
    (words in five-word windows that occur twice or more). A text fails the base
    rules with too few words or too many repeated ones, so null and empty texts
    fail; one that passes is kept if the model finds it good enough.
    """
    kind = ",".join([*(f"{n}:long" for n in COUNTS), "base_failed:boolean", "good:double", "kept:boolean"])

    @F.arrow_udf(f"struct<{kind}>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for begin, end in slices(texts):
                words = find_words(texts[begin:end])
                hashes = hash_spans(words.data, words.start, words.end)
                counts = count_for_rules(words, hashes)
                n = counts["n_words"]
                failed = (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_SHARE * n)
                good = model.score(words, hashes)
                parts.append([*counts.values(), failed, good, ~failed & (good >= MIN_PROBABILITY)])
            columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0)] * (len(COUNTS) + 3)
            kinds = [*[pa.int64()] * len(COUNTS), pa.bool_(), pa.float64(), pa.bool_()]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*COUNTS, "base_failed", "good", "kept"])

    return judge(text)
