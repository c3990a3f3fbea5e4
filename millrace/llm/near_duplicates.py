"""Near-duplicate texts: a Jaccard join on word n-grams by MinHash banding.

Equal texts are joined first, so copies count but aren't compared. Each
distinct text sends its band hashes; texts that share one fall into a group of
candidates. A group's texts are then compared on their whole n-gram sets, in
blocks of bounded size, each pair of blocks in a task of its own. A block
reports each text's number of links and its smallest linked text, never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import unused_name
from millrace.llm.components import connected_components
from millrace.llm.words import find_words, hash_spans, mix, slices, window_hashes, window_starts

#: Texts and bytes of text in one block of a large group of candidates.
BLOCK_TEXTS = 256
BLOCK_BYTES = 8 << 20
_CHUNK = 8192


def choose_bands(similarity: float, recall: float, hashes: int = 128) -> tuple[int, int]:
    """Bands and rows of the most selective banding that finds a pair of that similarity with that probability."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError(f"{hashes} hashes don't reach recall {recall} at similarity {similarity}")


def near_duplicates(docs: DataFrame, text: str = "text", size: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The rows of `docs` with `copy_id`, `class_id`, `n_links`.

    Texts are linked when the Jaccard similarity of their sets of `size`-word
    n-grams is at least `similarity`. `copy_id` is a hash of the text, `class_id` the
    smallest `copy_id` among all texts that links connect, and `n_links` the number
    of other rows linked to this one, copies included. Texts of fewer than `size`
    words, empty and null ones, are linked to their equals only. `recall` is the
    chance that a pair just at the threshold becomes a candidate. Like-named input
    columns are replaced.
    """
    docs = docs.withColumn("copy_id", F.xxhash64(F.coalesce(text, F.lit(""))))
    classes = _classes(docs.select("copy_id", F.coalesce(text, F.lit("")).alias("text")), size, similarity, recall)
    mine = {name: unused_name(docs, name) for name in ("copies", "near", "component")}
    classes = classes.withColumnsRenamed(mine)
    joined = docs.drop("class_id", "n_links").join(classes, "copy_id", "left")
    return joined.withColumns({"class_id": F.coalesce(mine["component"], "copy_id"), "n_links": F.col(mine["copies"]) - 1 + F.coalesce(mine["near"], F.lit(0))}).drop(*mine.values())


def one_of_each_class(docs: DataFrame, text: str = "text", size: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row of `docs` for each class of `near_duplicates`.

    It is the smallest row, in column order, among those with the text that gives
    the class its id. Columns must be orderable.
    """
    copy_id, component = unused_name(docs, "copy_id"), unused_name(docs, "component")
    content = F.coalesce(text, F.lit(""))
    best = docs.groupBy(F.xxhash64(content).alias(copy_id)).agg(F.min(F.struct(*docs.columns)).alias("row"))
    classes = _classes(docs.select(F.xxhash64(content).alias("copy_id"), content.alias("text")), size, similarity, recall)
    classes = classes.select(F.col("copy_id").alias(copy_id), F.col("component").alias(component)).where(F.col(copy_id) != F.col(component))
    return best.join(classes, copy_id, "left_anti").select("row.*")


def _classes(texts: DataFrame, size: int, similarity: float, recall: float) -> DataFrame:
    """For each distinct text its `copies`, `near` rows linked to it, and `component`."""
    bands, rows = choose_bands(similarity, recall)

    def compare(block: pa.Table) -> pa.Table:
        return _links(block, size, similarity)

    signed = texts.select("copy_id", F.octet_length("text").alias("bytes"), band_hashes("text", size, bands, rows).alias("bands"))
    copies = signed.groupBy("copy_id").agg(F.count("*").alias("copies"), F.max("bytes").alias("bytes"), F.min("bands").alias("bands")).checkpoint()
    members = copies.select("copy_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("copy_id").alias("low"), F.max("copy_id").alias("high")).where("low < high")
    groups = connected_components(members.join(shared, "band").select(F.col("copy_id").alias("a"), F.col("low").alias("b")).distinct())
    groups = groups.select(F.col("node").alias("copy_id"), F.col("component").alias("group")).join(copies.drop("bands"), "copy_id").checkpoint()
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES)).cast("int")
    groups = groups.join(groups.groupBy("group").agg(blocks.alias("blocks")), "group")
    whole = texts.groupBy("copy_id").agg(F.min("text").alias("text")).join(groups, "copy_id")
    own = whole.withColumn("own", F.pmod(F.xxhash64("copy_id", "group"), "blocks").cast("int"))
    dealt = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("copy_id", "copies", "text", "own", "group", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    links = dealt.groupBy("group", "first", "second").applyInArrow(compare, "copy_id long, near long, low long").checkpoint()
    near = links.groupBy("copy_id").agg(F.sum("near").alias("near"))
    components = connected_components(links.where("near > 0").select(F.col("copy_id").alias("a"), F.col("low").alias("b")))
    return copies.select("copy_id", "copies").join(near, "copy_id", "left").join(components.withColumnRenamed("node", "copy_id"), "copy_id", "left")


def band_hashes(text: Column | str, size: int, bands: int, rows: int) -> Column:
    """The MinHash band hashes of a text's `size`-word n-grams; none for shorter texts."""
    draw = np.random.RandomState(11).randint(1, 1 << 62, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @F.arrow_udf("array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        parts = []
        for begin, end in slices(texts):
            words = find_words(texts[begin:end])
            starts = window_starts(words, size)
            grams = window_hashes(hash_spans(words.data, words.start, words.end), size)[starts]
            bounds = np.searchsorted(starts, words.first)
            filled = np.flatnonzero(np.diff(bounds))
            signature = np.zeros((bands, len(filled)), np.uint64)
            for i in range(bands * rows if len(filled) else 0):
                band = signature[i // rows]
                band[:] = mix(band + np.minimum.reduceat(mix_once(grams * draw[i]), bounds[filled]) + np.uint64(i // rows + 1))
            offsets = np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)]) * bands
            parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signature.T.ravel().view(np.int64))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return sign(text)


def mix_once(values: np.ndarray) -> np.ndarray:
    """Brings the high bits down, so that products of different factors order values differently."""
    return values ^ (values >> np.uint64(32))


def _links(table: pa.Table, size: int, similarity: float) -> pa.Table:
    """Links between the texts of two blocks, or within one."""
    table = table.combine_chunks()
    ids, copies, own = (table[c].to_numpy() for c in ("copy_id", "copies", "own"))
    grams, text = [], []
    for i, value in enumerate(table["text"].chunk(0)):
        words = find_words(pa.array([value.as_py()], pa.large_string()))
        grams.append(np.unique(window_hashes(hash_spans(words.data, words.start, words.end), size)))
        text.append(np.full(len(grams[-1]), i))
    sizes = np.array([len(x) for x in grams], np.float64)
    grams, text = np.concatenate(grams), np.concatenate(text)
    _, column, count = np.unique(grams, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column, text = np.unique(column[shared], return_inverse=True)[1], text[shared]
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    common = np.zeros((len(ids), len(ids)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _CHUNK):
        part = slice(*np.searchsorted(column, [low, low + _CHUNK]))
        present = np.zeros((len(ids), _CHUNK), np.float32)
        present[text[part], column[part] - low] = 1
        common += present @ present.T
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-9
    linked &= (common > 0) & ~np.eye(len(ids), dtype=bool)
    if table["first"][0] != table["second"][0]:
        linked &= own[:, None] != own
    low, before = ids.copy(), None
    while before is None or (low != before).any():
        before = low
        low = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(axis=1))
    return pa.table({"copy_id": ids, "near": linked @ copies, "low": low})
