"""Word-frequency reports over text lines.

Words follow ``functions.text``: maximal runs of anything but space, tab, line
feed, carriage return and form feed, kept verbatim. Counting is a grouped count
with a map-side partial aggregate, so a word making up a third of the text is
combined in every map task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import fold_word, words
from millrace.operators.ranking import clamp_n, top_k_rows


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per word occurrence with its 1-based position in the line."""
    return lines.select(
        "file_name", "received_at", "line_no",
        F.posexplode(words("line")).alias("_pos", "word"),
    ).select("file_name", "received_at", "line_no", (F.col("_pos") + 1).cast("int").alias("position"), "word")


def word_occurrences(lines: DataFrame) -> DataFrame:
    """One row per word occurrence (word only)."""
    return lines.select(F.explode(words("line")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct word."""
    return word_occurrences(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words, ranked 1..k (ties: word in byte order)."""
    k = clamp_n(k)
    return top_k_rows(word_count(lines), [F.desc("count"), F.asc("word")], k).select("rank", "word", "count")


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """Occurrences of every word within each file (all deliveries of the file)."""
    occ = lines.select("file_name", F.explode(words("line")).alias("word"))
    return occ.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))


def word_file_frequency(lines: DataFrame) -> DataFrame:
    """In how many distinct files each word occurs.

    Two grouped aggregates: (word, file) pairs are de-duplicated with a partial
    aggregate first, then counted per word.
    """
    pairs = lines.select("file_name", F.explode(words("line")).alias("word")).select("word", "file_name").distinct()
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def text_corpus_summary(lines: DataFrame) -> DataFrame:
    """One row: lines, blank lines, word occurrences, distinct words, singletons.

    One pass: every line yields its words with their positions, or a single
    null word when it has none. Grouping by word gives the word counts (and,
    in the null group, the blank lines); a line is counted once through its
    first word. The final single-row aggregate runs over the grouped counts.
    """
    occ = lines.select(F.posexplode_outer(words("line")).alias("pos", "word"))
    per_word = occ.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("pos") == 0).alias("starts")
    )
    is_word = F.col("word").isNotNull()
    return per_word.agg(
        (F.sum("starts") + F.coalesce(F.sum(F.when(~is_word, F.col("n"))), F.lit(0))).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(~is_word, F.col("n"))), F.lit(0)).cast("bigint").alias("blank_lines"),
        F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)).cast("bigint").alias("words"),
        F.count_if(is_word).alias("distinct_words"),
        F.count_if(is_word & (F.col("n") == 1)).alias("singletons"),
    ).select(
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "blank_lines", "words",
        "distinct_words", "singletons",
    )


def word_count_folded(lines: DataFrame) -> DataFrame:
    """Word counts ignoring letter case and Unicode composition.

    Words are counted exactly first; only the distinct words go through the
    Python fold (NFC, then full lower case), and the folded counts are summed.
    """
    counts = word_count(lines)
    folded = counts.select(fold_word("word").alias("word"), "count")
    return folded.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, ~1% error, bounded memory)."""
    return word_occurrences(lines).agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


# Largest map size that Spark's frequent-items sketch takes, as a power of two.
MAX_TRACKED_WORDS = 1 << 19


def approx_frequent_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all word occurrences, in bounded memory.

    A mergeable frequent-items sketch is built per task and merged, with a map
    large enough that every estimate is within share * W / 4 of the true count
    (W = all occurrences). Reported are the words whose estimate reaches
    0.75 * share * W: every word with a true share >= ``share`` is in, no word
    under half of it is, and each count is within share * W / 2.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be in (0, 1], got {share!r}")
    tracked = 1 << max(4, math.ceil(math.log2(16.0 / share)))
    if tracked > MAX_TRACKED_WORDS:
        raise ValueError(f"the sketch serves shares of at least {16.0 / MAX_TRACKED_WORDS}; use word_count for {share!r}")
    occ = word_occurrences(lines)
    k = math.ceil(2.0 / share) + 1
    sketch = occ.agg(
        F.expr(f"approx_top_k(word, {k}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_total")
    )
    items = sketch.select(F.inline("_top"), "_total").select(
        F.col("item").alias("word"), F.col("count").cast("bigint"), "_total"
    )
    return items.where(F.col("count") >= F.lit(0.75 * share) * F.col("_total")).select("word", "count")


def word_count_lines(lines: DataFrame) -> DataFrame:
    """Word counts rendered as 'word<TAB>count' lines (plain decimal digits)."""
    return word_count(lines).select("word", F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string")).alias("line"))


def keywords_by_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k words that mark each file most: frequent in it and found in few others.

    The score is the count in the file times ln(files / files with the word); ties go
    to the smallest word in byte order.
    """
    k = clamp_n(k)
    counts = word_count_by_file(lines)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("found_in"))
    files = lines.agg(F.count_distinct("file_name")).scalar()
    score = F.round(F.col("count") * F.log(files / F.col("found_in")), 6)
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), F.asc("word"))
    ranked = counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best).cast("int"))
    return ranked.where(F.col("rank") <= k).select("file_name", "rank", "word", "count", "score")
