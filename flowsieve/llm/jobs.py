"""The corpus jobs over the tables of one data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import (
    co_training, collocations, decontamination, hard_negatives, host_trust, language_model, line_dedup, line_rules, packing,
    repeated_passages, simhash, token_files, token_rollup,
)
from flowsieve.llm.tokens import WordTokenizer
from flowsieve.workspace import run_dir

#: Lower-casing vocabulary of 49 thousand pieces, and the id that ends a document.
VOCABULARY = "word_bpe_49k"
END_OF_DOCUMENT = 1
#: The id that ends a document in token files.
END_OF_STORED_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model learnt from nine tenths of them."""
    return language_model.score_corpus(_table(spark, folder, "documents"), order=3)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50 words or more of an earlier one, and a digest of the rest."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"), min_words=50)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def default_tokenizer(spark: SparkSession, folder: str | None = None) -> WordTokenizer:
    """The job's tokenizer, from ``folder`` or else the one that TOKENIZER_DIR names."""
    return WordTokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY + ".json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), default_tokenizer(spark), END_OF_DOCUMENT, longest=2048)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, loaded as one batch of inserts."""
    counts = token_rollup.count_tokens(_table(spark, folder, "documents"), default_tokenizer(spark), VOCABULARY)
    rollup = token_rollup.TokenRollup(spark, run_dir(spark, "token_rollup"))
    rollup.commit("documents", token_rollup.inserted(counts))
    return rollup.totals()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, exact or edited, with how well and where they match."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without runs of three lines, or of 50 words on fewer lines, that occurred before."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"), min_lines=3, min_words=50).select("doc_id", "lines_removed", "text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return line_rules.judge_documents(_table(spark, folder, "documents")).drop("text")


#: The crawl's standing rules on hosts and paths.
URL_RULES = ["allow org/", "block example.org/es/", "block example.org/en/1", "allow com/fr/", "block com/de/"]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl every page's url: by rule, or by the trust that reaches its host."""
    return host_trust.judge_urls(_table(spark, folder, "pages"), [host_trust.Rule.parse(r) for r in URL_RULES])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, from its text and its metadata."""
    return co_training.classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language, among phrases that occur 100 times or more."""
    return collocations.mine(_table(spark, folder, "documents"), min_count=100, most_words=5, top=2000)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token files and a checksum of its ids, as read back from them."""
    store = run_dir(spark, "token_files")
    token_files.write_tokens(_table(spark, folder, "documents"), default_tokenizer(spark), END_OF_STORED_DOCUMENT, store)
    return token_files.read_documents(spark, store).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def hard_negative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, after moving the label of every seventh one on by one."""
    vectors = _table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
