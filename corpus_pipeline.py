"""From raw documents to training sequences: filter, clean, deduplicate, decontaminate, pack.

``run(spark, folder)`` applies the stages to the ``documents`` table of ``folder``; its ``labels``
teach the quality classifier, and its ``benchmark`` names the passages to keep out of training.
Every stage is written to the shared folder and read again, so a lost executor never costs more
than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.llm import co_training, decontamination, line_dedup, packing, simhash
from flowsieve.llm.jobs import END_OF_DOCUMENT, default_tokenizer
from flowsieve.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return co_training.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that occurred before; documents of which nothing is left go."""
    return line_dedup.keep_new_lines(docs, min_lines=3, min_words=50)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or edited."""
    return decontamination.remove_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut what is left into training sequences of up to 2048 tokens."""
    return packing.pack_documents(docs, default_tokenizer(spark), END_OF_DOCUMENT, longest=2048)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
