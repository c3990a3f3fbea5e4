"""Phrases whose words belong together, mined the way Toivonen does.

A phrase can be frequent only if it is so without its first word and without its
last. A sample of the texts proposes phrases. One pass over all texts then counts
the proposals, and with them their negative border: each phrase that was not
proposed though both its parts were. Every border phrase that turns out to be
frequent is a gap in the proposals. If there are any, one more pass counts all that
may follow from them: what it counts itself may be part of longer phrases, so it
need not wait to learn which are frequent. What the sample misses costs time, never
a phrase.

Most of what is counted is rare, so these passes count hashes. Phrases with one hash
can only look more frequent than they are, so no frequent one is lost; a last pass
counts those that look frequent by their text, exactly. Sets of phrases reach the
tasks as filters of fixed size. What a filter lets through by mistake is counted as
well, which changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.checkpoints import new_folder
from millrace.llm.columns import shuffles_freed, small_batches
from millrace.llm.words import find_words, hash_spans, mix, slices, window_hashes

#: Bits of a filter that holds phrases: 8 MB.
FILTER_BITS = 1 << 26
#: Bits of a hash that stands for a phrase; the fewer, the less is shuffled and the more phrases look frequent at first.
CODE_BITS = 40
#: Bytes of text whose phrases are counted at once.
TEXT_BYTES = 1 << 20
#: Texts passed to Python at once.
BATCH_TEXTS = 1000
#: Phrases written out at once.
BLOCK_PHRASES = 1 << 15
#: Bytes that end a piece of text, and those that words consist of.
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_BYTES = ~PIECE_ENDS & ~np.isin(np.arange(256), list(b" \t"))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

def frequent_phrases(spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 30, max_words: int = 4, sample: float = 1 / 16) -> DataFrame:
    """`lang`, `phrase`, `words` and `count` of every phrase of up to `max_words` words found at least `min_count` times in a language.

    A-Z count as lower-case. Phrases lie within pieces between punctuation marks
    and line breaks, their words joined by single spaces; overlapping places all
    count. The row with no phrase and 0 words has the number of all words of its
    language. Null languages are `und`; null and empty texts have no words.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    part = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(sample * (1 << 20)))
    with small_batches(spark, BATCH_TEXTS), shuffles_freed(spark):
        known = _often(part, max(2, int(min_count * sample)), max_words)
        frequent = _often(texts, min_count, max_words, known)
        if (frequent & ~known).any():
            frequent |= _often(texts, min_count, max_words, known | frequent, known)
        path = new_folder(spark, "phrases")
        named = texts.mapInArrow(partial(_count_texts, max_words=max_words, chosen=frequent), "lang string, phrase string, count long")
        counts = named.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= min_count) | (F.col("phrase") == ""))
        counts.write.parquet(path)
    words = F.when(F.col("phrase") == "", 0).otherwise(F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1)
    return spark.read.schema(counts.schema).parquet(path).select("lang", "phrase", words.alias("words"), "count")


def _no_phrases() -> np.ndarray:
    return np.zeros(FILTER_BITS >> 3, np.uint8)


def _often(texts: DataFrame, least: int, max_words: int, known: np.ndarray | None = None, before: np.ndarray | None = None) -> np.ndarray:
    """A filter of the phrases that are counted at least so often."""
    counts = texts.mapInArrow(partial(_count, max_words=max_words, known=known, before=before), "code long, count long")
    often = counts.groupBy("code").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    place = F.expr(f"(code & {FILTER_BITS - 1}) + 1")
    placed = often.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    found = _no_phrases().reshape(-1, 4096)
    for row in placed.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        found[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _among(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = codes & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


@dataclass
class _Slice:
    """Words of some texts: their bytes in lower case, where each begins and ends, its language, and hashes of the phrases of each size that begin with it."""

    names: pa.Array
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lang: np.ndarray
    piece: np.ndarray
    codes: np.ndarray

    def phrases(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size the hashes, and which of the phrases lie within one piece."""
        for size in range(1, min(max_words, len(self.codes)) + 1):
            yield size, window_hashes(self.codes, size), self.piece[:len(self.piece) - size + 1] == self.piece[size - 1:]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        salts = hash_spans(*_spans([n.encode() for n in langs.dictionary.to_pylist()]))
        for begin, end in slices(batch.column(1), TEXT_BYTES):
            words = find_words(batch.column(1)[begin:end], WORD_BYTES)
            if len(words.start):
                data, text = LOWER[words.data], words.text
                lang = langs.indices[begin:end].to_numpy(zero_copy_only=False)[text]
                piece = np.cumsum(PIECE_ENDS[data])[words.start] + text
                yield _Slice(langs.dictionary, data, words.start, words.end, lang, piece, mix(hash_spans(data, words.start, words.end) ^ salts[lang]))


def _count(batches: Iterator[pa.RecordBatch], max_words: int, known: np.ndarray | None, before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts by hash of the phrases that `known` holds both parts of; without `known`, of all.

    With `before`, those that it holds both parts of are left out, and a part may also be a phrase that is counted here.
    """
    for part in _slices(batches):
        shorter = shorter_before = None
        for size, found, chosen in part.phrases(max_words):
            if size > 1 and known is not None:
                chosen &= shorter[:-1] & shorter[1:]
            if before is not None:
                chosen &= ~(shorter_before[:-1] & shorter_before[1:]) if size > 1 else False
                shorter_before = _among(found, before)
            shorter = None if known is None else _among(found, known) if before is None else _among(found, known) | chosen
            codes, counts = np.unique(found[chosen] & np.uint64((1 << CODE_BITS) - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts.astype(np.int64))], ["code", "count"])


def _count_texts(batches: Iterator[pa.RecordBatch], max_words: int, chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts by text of the phrases that `chosen` holds with both their parts, and of all words of each language as the phrase ''."""
    for part in _slices(batches):
        totals = np.bincount(part.lang, minlength=len(part.names))
        some = np.flatnonzero(totals)
        yield _named(part.names.take(pa.array(some)), pa.array([""] * len(some)), totals[some])
        shorter = None
        for size, found, inside in part.phrases(max_words):
            member = _among(found, chosen)
            inside &= member & (shorter[:-1] & shorter[1:] if size > 1 else True)
            shorter, places = member, np.flatnonzero(inside)
            _, first, counts = np.unique(found[places], return_index=True, return_counts=True)
            for at in range(0, len(first), BLOCK_PHRASES):
                begins = places[first[at:at + BLOCK_PHRASES]]
                yield _named(part.names.take(pa.array(part.lang[begins])), _joined(part.data, part.start, part.end, begins, size), counts[at:at + BLOCK_PHRASES])


def _named(langs: pa.Array, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts.astype(np.int64))], ["lang", "phrase", "count"])


def _spans(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    return np.frombuffer(b"".join(parts), np.uint8), ends - [len(p) for p in parts], ends


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray, size: int) -> pa.Array:
    """The `size` words from each of `first`, joined by single spaces."""
    word = (first[:, None] + np.arange(size)).ravel()
    lengths = end[word] - start[word] + 1
    lengths[size - 1::size] -= 1
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    out = data[np.minimum(np.repeat(start[word] - bounds[:-1], lengths) + np.arange(bounds[-1]), len(data) - 1)]
    spaces = np.delete(bounds[1:] - 1, np.s_[size - 1::size])
    out[spaces] = 32
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds[::size].astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())


def collocations(spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 30, max_words: int = 4, top: int = 2000, sample: float = 1 / 16) -> DataFrame:
    """The `top` phrases of two words or more of each language, by how much their parts belong together.

    With `a` places of a phrase, `l` of its first part and `r` of the rest, its
    `score` is floor(2000000 * a / (l + r)), a million if the parts occur only
    together. Of all ways to cut it in two the lowest score counts, of equal ones
    the earliest cut. A phrase is left out when a longer frequent one around it has
    at least 80% as many places. Ties are ranked by `a`, falling, then by phrase in
    byte order; `n` is the number of words of the language.
    """
    counts = frequent_phrases(spark, docs, text, lang, min_count, max_words, sample)
    phrases = counts.where("words > 0").select("lang", "phrase", "words", F.col("count").alias("a"))
    longer = phrases.where("words > 2").withColumn("parts", F.split("phrase", " "))
    inner = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(parts, i, n), ' '))))")
    around = longer.select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    whole = phrases.where("words > 1").join(around, ["lang", "phrase"], "left").where("around IS NULL OR 100 * around < 80 * a")
    cuts = whole.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    # As decimals: the product may pass 64 bits.
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = counts.where("words = 0").groupBy("lang").agg(F.max("count").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
