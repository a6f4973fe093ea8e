"""Token totals by source, language and tokenizer version, maintained by signed changes.

A batch of changes adds, removes or revises documents. It is summed to one row for each group and
written to a folder of its own; one more row in the table of commits then makes it count. A batch
whose writer was lost before that never counts, and one that is committed again, even by two
writers at once, counts once. Totals are sums, so the order of batches doesn't matter.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.tokens import WordTokenizer
from flowsieve.workspace import run_dir

GROUP = ["source", "lang", "tokenizer"]
_COMMITS = "batch_id string, deltas string"


def count_tokens(docs: DataFrame, tokenizer: WordTokenizer, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (``version``) and tokens of every row; a null text has none."""

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([len(tokenizer.encode(t)) // 4 for t in texts], dtype="int64")

    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), tokens(F.col("text").cast("binary")).alias("tokens"))


def inserted(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(1).alias("sign"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(-1).alias("sign"), "tokens")


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Replace counts, also where a document changed its source, language or tokenizer version."""
    return deleted(before).unionByName(inserted(after))


class TokenRollup:
    """The totals kept in ``folder``, a shared folder that may be new."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        spark.createDataFrame([], _COMMITS).write.mode("ignore").parquet(f"{folder}/commits")

    def _commits(self) -> DataFrame:
        """The written deltas that count: one for each batch."""
        found = self.spark.read.schema(_COMMITS).parquet(f"{self.folder}/commits")
        return found.groupBy("batch_id").agg(F.min("deltas").alias("deltas"))

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply signed ``changes`` once; returns False if ``batch_id`` was committed before."""
        if not self._commits().where(F.col("batch_id") == batch_id).isEmpty():
            return False
        deltas = run_dir(self.spark, "token_deltas")
        signed = changes.groupBy(*GROUP).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        signed.write.parquet(deltas)
        self.spark.createDataFrame([(batch_id, deltas)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """documents and tokens of every group in which documents are left; nulls form groups too."""
        kind = "source string, lang string, tokenizer string, documents long, tokens long"
        parts = [self.spark.read.schema(kind).parquet(r.deltas) for r in self._commits().collect()]
        deltas = reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], kind))
        sums = deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 or tokens <> 0")
