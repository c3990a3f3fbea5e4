"""Prepares a corpus for training: five stages from raw documents to token ids.

`run(spark, tables)` applies them to the `documents` table of a folder. Each
stage's result is written as Parquet to the cluster's checkpoint folder and read
from there by the next, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import decontamination, near_duplicates, quality_rules, repeated_passages
from millrace.llm.checkpoints import checkpoint_folder, new_folder
from millrace.llm.queries import tokenizer


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules accept."""
    model = quality_rules.fit_quality_model(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(quality_rules.quality_verdict(model, "text")["kept"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    checkpoint_folder(spark)
    return near_duplicates.one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; those with nothing else go.

    A text that loses words has the others joined by spaces; other texts stay as they are.
    """
    cut = repeated_passages.remove_repeated_passages(spark, docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    left = cut.where("n_removed = 0 OR n_removed < n_words").withColumn("text", text)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their `token_ids` and `n_tokens`."""
    bpe = tokenizer(spark)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return bpe.encode(texts).cast(pa.list_(pa.int32()))

    return docs.withColumn("token_ids", encode("text")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The encoded documents that all stages keep."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
