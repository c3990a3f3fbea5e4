"""The operators applied to a folder of tables, each to all rows; every function takes (spark, tables)."""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    compression_quality, decontamination, html_text, near_duplicates, phrases, piece_counts, quality_rules, repeated_passages,
    repeated_strings, toxicity, warc, whitening,
)
from millrace.llm.byte_bpe import ByteBpe, read_ranks
from millrace.llm.checkpoints import checkpoint_folder, new_folder
from millrace.llm.columns import with_fields
from millrace.llm.labelled import held_out

RANKS_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer(spark: SparkSession, folder: str | None = None) -> ByteBpe:
    """The byte-level BPE of the rank file in `folder`, by default the one that TOKENIZER_DIR names."""
    return ByteBpe(read_ranks(spark, f"{folder or os.environ['TOKENIZER_DIR']}/{RANKS_FILE}"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages to WARC archives and lists their records as read back from there."""
    path = new_folder(spark, "archives")
    warc.write_archives(_table(spark, tables, "pages"), path, date="2024-01-01T00:00:00Z")
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]*)>$", 1).try_cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "error"
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = _table(spark, tables, "pages").select("page_id", "url", html_text.page_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(bpe: ByteBpe, text: str) -> Column:
    """A struct of a text's `n_tokens` and the SHA-256 of its ids (as 32-bit numbers, low byte first) and of their decoded bytes."""

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        ids = bpe.encode(texts)
        first, flat = ids.offsets.to_numpy(), memoryview(ids.values.to_numpy().astype("<u4").tobytes())
        counts = first[1:] - first[:-1]
        packed = [sha256(flat[4 * a:4 * b]).hexdigest() for a, b in zip(first[:-1], first[1:], strict=True)]
        decoded = [sha256(x.as_buffer() or b"").hexdigest() for x in bpe.decode(ids)]
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(packed, pa.string()), pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return with_fields(docs, token_digests(tokenizer(spark), "text"), ["n_tokens", "ids_sha256", "decoded_sha256"]).drop("text")


def document_piece_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Greedy longest-match piece counts of all documents, to plan batches before any encoding."""
    automaton = piece_counts.piece_automaton(tokenizer(spark).ranks)
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return with_fields(docs, piece_counts.piece_counts(automaton, "text"), ["n_words", "n_pieces", "longest_word"]).drop("text")


def compression_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all documents by compression; 0.3 divides good from bad."""
    docs = _table(spark, tables, "documents")
    model = compression_quality.fit_compression_model(docs, _table(spark, tables, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), compression_quality.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, edited ones included."""
    found = decontamination.find_benchmark_passages(_table(spark, tables, "documents").select("doc_id", "text"), _table(spark, tables, "benchmark"))
    return found.drop("text")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for all documents."""
    docs = _table(spark, tables, "documents")
    model = quality_rules.fit_quality_model(docs, _table(spark, tables, "labels"))
    return with_fields(docs.select("doc_id", "text"), quality_rules.quality_verdict(model, "text"), [*quality_rules.COUNTS, "base_failed", "kept"]).drop("text")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, with the number of toxic passages; 0.5 divides toxic from harmless."""
    docs = _table(spark, tables, "documents")
    model = toxicity.fit_toxicity_model(docs, _table(spark, tables, "labels"))
    scored = with_fields(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), toxicity.toxicity(model, "text"), ["score", "passages"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document stand in repeated passages, and a digest of the others."""
    kept = repeated_passages.remove_repeated_passages(spark, _table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates of each document, and how many documents are linked to it."""
    checkpoint_folder(spark)
    return near_duplicates.near_duplicates(_table(spark, tables, "documents").select("doc_id", "text")).select("doc_id", "class_id", "n_links")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row each, with how much variance they explain."""
    rows = _table(spark, tables, "embeddings").select("vec_id", whitening.integer_vector("embedding", 64, 1_000_000).alias("x")).where("x IS NOT NULL")
    model = whitening.fit_whitening(spark, rows, "x")
    result = with_fields(rows, whitening.whitened(model, "x"), ["deviation", "whitened"]).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return result.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"),
    )


def texts_without_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """How many bytes of each document stand in repeated strings of 200 bytes, and a digest of the others."""
    kept = repeated_strings.remove_repeated_strings(spark, _table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(spark, _table(spark, tables, "documents"))
