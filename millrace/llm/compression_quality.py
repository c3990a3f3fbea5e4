"""Text quality by compression: which of two dictionaries, of good or of bad text, helps more."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.labelled import fit_probability, probability, sample_labelled

#: A text is compressed in pieces of this size, so that the dictionary counts as much at its end as at its start.
PIECE_BYTES = 512
DICTIONARY_BYTES = 110 << 10
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of good and bad text, and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """A function that gives each text the probability that it is good."""
        difference = self.measure()
        return lambda texts: probability(difference(texts), self.slope, self.offset)

    def measure(self) -> Callable[[pa.Array], np.ndarray]:
        """A function that gives the bytes that the good dictionary saves against the bad one, per byte of text."""
        good, bad = (_compressor(x) for x in (self.good, self.bad))

        def difference(texts: pa.Array) -> np.ndarray:
            out = np.zeros(len(texts))
            for i, text in enumerate(texts.cast(pa.large_binary())):
                whole = text.as_py() or b""
                pieces = [whole[at:at + PIECE_BYTES] for at in range(0, len(whole), PIECE_BYTES)]
                out[i] = sum(len(bad(x)) - len(good(x)) for x in pieces) / (len(whole) + 1)
            return out

        return difference


def _compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False).compress


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [text[at:at + PIECE_BYTES] for text in texts for at in range(0, len(text), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, sum(map(len, pieces)) // 8)), pieces).as_bytes()
    except zstandard.ZstdError:  # too little text for a dictionary
        return b""


def fit_compression_model(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3000, chars: int = 8192) -> CompressionModel:
    """Fits on at most `per_class` labelled texts of each class and `chars` characters of each.

    Three of four texts go into the dictionaries, the others into the calibration.
    With too few labelled texts for a dictionary every score is one half.
    """
    texts, classes, weights = sample_labelled(docs, labels, label, per_class, chars)
    encoded = [t.encode() for t in texts]
    spare = np.arange(len(texts)) % 4 == 3
    model = CompressionModel(*(_dictionary([t for t, c, s in zip(encoded, classes, spare, strict=True) if c == y and not s]) for y in (1, 0)))
    if not (model.good and model.bad and spare.any()):
        return model
    differences = model.measure()(pa.array([t for t, s in zip(encoded, spare, strict=True) if s], pa.large_binary()))
    return CompressionModel(model.good, model.bad, *fit_probability(differences, classes[spare], weights[spare]))


def quality_score(model: CompressionModel, text: Column | str) -> Column:
    """The probability that a text is good. Null and empty texts score as a text without any difference."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = model.scorer()
        for texts in batches:
            yield pa.array(scorer(texts))

    return score(text)
