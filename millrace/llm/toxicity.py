"""Toxic passages: maximum-scoring segments over token log-odds, calibrated by extreme-value statistics.

Each token scores the log-odds of standing in a toxic text under a Dirichlet
prior, less its standard error and a small drift, so rare tokens prove nothing. A passage
is a maximal segment of that score sequence. Among harmless texts, the best
segment of n tokens follows an extreme-value law, P(S > s) = 1 - exp(-K n e^(-L s));
it says how surprising a passage is in a text of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.labelled import fit_probability, probability, sample_labelled
from millrace.llm.words import ALPHANUMERIC, Words, among, find_words, hash_spans, slices

#: Tokens are the first characters of lower-cased words, which joins the forms of a stem.
STEM = 4
#: Where words aren't spaced, each character begins a token of so many.
RUN = 2
TABLE_BITS = 18
#: The prior counts each token this often, dealt to the classes by their size; a score is the
#: log-odds less so many standard errors, and less what each token costs a passage.
PRIOR_COUNT = 1.0
STANDARD_ERRORS = 1.0
DRIFT = 0.5
#: A passage counts when fewer than this many as good are expected in a harmless text of that length.
EXPECTED_BY_CHANCE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Score of each hashed token, the extreme-value law's constants, and the curve from evidence to probability."""

    scores: np.ndarray = field(repr=False)
    decay: float = 1.0
    density: float = 1.0
    slope: float = 0.0
    offset: float = 0.0

    def passages(self, words: Words) -> list[list[tuple[int, int, float]]]:
        """For each text its significant passages: first word, word after the last, evidence."""
        scores = self.scores[_tokens(words)]
        sums = np.concatenate([[0.0], np.cumsum(scores)])
        rises = np.flatnonzero(scores > 0)
        bounds = np.searchsorted(rises, words.first)
        out: list[list[tuple[int, int, float]]] = []
        for i in range(len(words.first) - 1):
            mine = rises[bounds[i]:bounds[i + 1]]
            chance = np.log(self.density * max(1, words.first[i + 1] - words.first[i]))
            found = []
            for begin, end in maximal_segments(mine, sums):
                evidence = self.decay * (sums[end] - sums[begin]) - chance
                if evidence > -np.log(EXPECTED_BY_CHANCE):
                    found.append((begin - int(words.first[i]), end - int(words.first[i]), float(evidence)))
            out.append(found)
        return out

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The evidence of each text's significant passages together; 0 without any."""
        parts = [
            _summed(found)
            for begin, end in slices(texts)
            for found in self.passages(_words(texts[begin:end]))
        ]
        return np.array(parts, float)


def _summed(found: list[tuple[int, int, float]]) -> float:
    """One passage decides; further ones add less and less."""
    return float(np.log1p(sum(e for _, _, e in found)))


def maximal_segments(rises: np.ndarray, sums: np.ndarray) -> list[tuple[int, int]]:
    """All maximal-scoring segments of a text, in linear time.

    `rises` has the positions with positive scores and `sums` the running sums.
    Each segment keeps the sums at its two ends; a new one joins earlier segments
    while one that starts lower also ends lower.
    """
    found: list[tuple[int, int, float, float, int]] = []  # begin, end, sum before, sum after, last segment that starts lower
    for at in rises.tolist():
        begin, end, low, high = at, at + 1, float(sums[at]), float(sums[at + 1])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            begin, low = found[j][0], found[j][2]
            del found[j:]
        found.append((begin, end, low, high, j))
    return [(begin, end) for begin, end, *_ in found]


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a character of a script without spaces: Chinese, Japanese, Thai, Lao, Burmese and Khmer."""
    after = np.append(data[1:], np.uint8(0))
    return (
        ((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (after >= 0xB8) & (after <= 0xBB))
        | ((data == 0xE1) & ((after <= 0x82) | (after == 0x9E) | (after == 0x9F))) | ((data == 0xF0) & (after >= 0xA0) & (after <= 0xAF))
    )


def _words(texts: pa.Array) -> Words:
    """The tokens of lower-cased texts: word stems, and overlapping character pairs where words aren't spaced."""
    words = find_words(pc.utf8_lower(texts), ALPHANUMERIC)
    letters = np.flatnonzero((words.data & 0xC0) != 0x80)
    unspaced = letters[_unspaced(words.data)[letters]]
    start = np.union1d(words.start, unspaced)
    word_end = words.end[np.searchsorted(words.start, start, side="right") - 1]
    size = np.where(among(start, unspaced), RUN, STEM)
    cut = np.append(letters, len(words.data))[np.minimum(np.searchsorted(letters, start) + size, len(letters))]
    return Words(words.data, words.offsets, start, np.minimum(word_end, cut), np.searchsorted(start, words.offsets))


def _tokens(words: Words) -> np.ndarray:
    return (hash_spans(words.data, words.start, words.end) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3000, chars: int = 16384) -> ToxicityModel:
    """Fits on at most `per_class` labelled texts of each class and `chars` characters of each.

    Every fourth text is kept for the calibration. Without texts of both classes no token scores, and every text is harmless.
    """
    texts, classes, weights = sample_labelled(docs, labels, label, per_class, chars)
    if len(set(classes.tolist())) < 2:
        return ToxicityModel(np.full(1 << TABLE_BITS, -DRIFT), offset=-40.0)
    array = pa.array(texts, pa.large_string())
    found, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for begin, end in slices(array):
        words = _words(array[begin:end])
        found.append(_tokens(words))
        sizes.append(np.diff(words.first))
    tokens, size = np.concatenate(found), np.concatenate(sizes)
    spare = np.arange(len(texts)) % 4 == 3
    first, toxic, fits = np.concatenate([[0], np.cumsum(size)]), np.repeat(classes == 1, size), np.repeat(~spare, size)
    counts = [np.bincount(tokens[fits & (toxic == side)], minlength=1 << TABLE_BITS) for side in (True, False)]
    posterior = [n + PRIOR_COUNT * max(1, n.sum()) / max(1, fits.sum()) for n in counts]
    odds = [np.log(n / (n.sum() - n)) for n in posterior]
    scores = odds[0] - odds[1] - STANDARD_ERRORS * np.sqrt(1 / posterior[0] + 1 / posterior[1]) - DRIFT
    # Where harmless tokens' mean of exp(decay * score) is 1; it rises from below 1 as their mean score is negative.
    share = counts[1] / max(1, counts[1].sum())
    low, high = 1e-3, 20.0
    for _ in range(60):
        decay = (low + high) / 2
        low, high = (decay, high) if np.sum(share * np.exp(np.minimum(decay * scores, 700))) < 1 else (low, decay)
    sums = np.concatenate([[0.0], np.cumsum(scores[tokens])])
    rises = np.flatnonzero(scores[tokens] > 0)
    bounds = np.searchsorted(rises, first)
    best = np.array([max((sums[e] - sums[b] for b, e in maximal_segments(rises[bounds[i]:bounds[i + 1]], sums)), default=0.0) for i in range(len(texts))])
    harmless = classes == 0
    density = harmless.sum() / np.sum(np.maximum(1, size[harmless]) * np.exp(-decay * best[harmless]))
    model = ToxicityModel(scores, decay, float(density))
    return ToxicityModel(scores, decay, float(density), *fit_probability(model.evidence(array.filter(pa.array(spare))), classes[spare], weights[spare]))


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """A struct: `score`, the probability that a text is toxic, and `passages` (first_word, n_words, evidence).

    Every significant passage is listed; words are runs of letters and digits, and
    single characters in scripts without spaces.
    Null and empty texts have none and get the lowest score.
    """
    kind = "struct<score:double,passages:array<struct<first_word:int,n_words:int,evidence:double>>>"
    passage = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("evidence", pa.float64())]))

    @F.arrow_udf(kind)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [x for begin, end in slices(texts) for x in model.passages(_words(texts[begin:end]))]
            score = probability(np.array([_summed(x) for x in found], float), model.slope, model.offset)
            listed = pa.array([[{"first_word": b, "n_words": e - b, "evidence": v} for b, e, v in x] for x in found], passage)
            yield pa.StructArray.from_arrays([pa.array(score), listed], ["score", "passages"])

    return find(text)
