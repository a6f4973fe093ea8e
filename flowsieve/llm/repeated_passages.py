"""Removing passages that an earlier document already holds, found among suffixes partitioned by prefix.

A passage repeats when ``min_words`` consecutive words do. All suffixes of a corpus are far too
many to index, so they are thinned and partitioned in three steps.

1. Every window of ``min_words`` words names an anchor: the place of the smallest hash of four
   words in its first part. Equal windows name the same place, and about 16 neighbouring windows
   share one. The words from the anchor on that all its windows hold are the anchor's prefix.
2. Prefixes that occur in one document only can't lead to a repeat. The others are kept as sorted
   arrays in the shared folder, and only stretches of text around those anchors go on.
3. Stretches are partitioned by prefix into groups that fit a task, equal stretches first reduced
   to one with its smallest doc_id. In each group the suffixes are cut to ``min_words`` words and
   sorted; equal ones are the places of one repeat. A prefix with too many different stretches is
   lengthened to ``min_words`` words, which splits its group into one for each repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowsieve.llm.shared_arrays import contained, save_sorted
from flowsieve.llm.storage import checkpointed, stored
from flowsieve.workspace import run_dir

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def _anchors(words: list[bytes], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The prefix hash of each anchor of a text, and the first and last window that name it."""
    windows = len(words) - min_words + 1
    reach = max(1, min_words * 2 // 3 - 1)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    powers = np.cumprod(np.full(len(words), _ODD))
    sums = np.r_[np.uint64(0), np.cumsum(hashes * powers)]
    inverse = np.cumprod(np.full(len(words), _INVERSE))

    def hash_of(at: np.ndarray, length: int) -> np.ndarray:
        mixed = (sums[at + length] - sums[at]) * inverse[at]
        return (mixed ^ (mixed >> np.uint64(32))) * _ODD

    grams = hash_of(np.arange(windows + reach - 1), min(4, min_words - reach + 1))
    named = np.lib.stride_tricks.sliding_window_view(grams, reach).argmin(axis=1) + np.arange(windows)
    first = np.flatnonzero(np.r_[True, np.diff(named) > 0])
    return hash_of(named[first], min_words - reach + 1).view(np.int64), first, np.r_[first[1:], windows] - 1


def _each_text(batch: pd.DataFrame, min_words: int) -> Iterator[tuple]:
    for row in batch.itertuples(index=False):
        words = row.text.split()
        if len(words) >= min_words:
            yield row, words, *_anchors(words, min_words)


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Stretches of text around every anchor whose prefix occurs in two documents or more."""

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(row.doc_id, np.unique(keys)) for row, _, keys, _, _ in _each_text(batch, min_words)]
            if found:
                ids, keys = zip(*found, strict=True)
                yield pd.DataFrame({"prefix": np.concatenate(keys), "doc_id": np.repeat(ids, [len(k) for k in keys])})

    shared = (
        docs.mapInPandas(prefixes, "prefix long, doc_id long").groupBy("prefix")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("prefix")
    )
    files = save_sorted(shared, run_dir(docs.sparkSession, "shared_prefixes"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (row.doc_id, row.text_hash, first[i], keys[i], b" ".join(words[first[i] : last[i] + min_words]))
                for row, words, keys, first, last in _each_text(batch, min_words)
                for i in np.flatnonzero(contained(keys, files))
            ]
            if rows:
                yield pd.DataFrame(rows)

    return docs.mapInPandas(cut, "doc_id long, text_hash long, start int, prefix long, stretch binary")


def _lengthen_hot_prefixes(stretches: DataFrame, min_words: int, group_size: int) -> DataFrame:
    """Where a prefix has more than ``group_size`` different stretches, cut them into single windows."""
    hot = checkpointed(
        stretches.select("prefix", "stretch_hash").distinct().groupBy("prefix").count()
        .where(F.col("count") > group_size).select("prefix")
    )
    if hot.isEmpty():
        return stretches
    words = F.split(F.col("stretch").cast("string"), " ")
    single = F.posexplode(
        F.transform(F.sequence(F.lit(1), F.size("words") - min_words + 1), lambda i: F.array_join(F.slice("words", i, min_words), " "))
    )
    windows = (
        stretches.join(hot, "prefix", "left_semi").withColumn("words", words).select("doc_id", "text_hash", "start", single)
        .select("doc_id", "text_hash", F.expr("start + pos").alias("start"), F.xxhash64("col").alias("prefix"), F.encode("col", "utf-8").alias("stretch"))
        .withColumn("stretch_hash", F.xxhash64("stretch"))
    )
    return stretches.join(hot, "prefix", "left_anti").select(windows.columns).unionByName(windows)


def _first_holders(stretches: list[bytes], holders: list[int], min_words: int) -> list[list[int]]:
    """For every window of every stretch, the smallest doc_id that holds the same words.

    Suffixes are cut to ``min_words`` words and sorted, so that equal ones are neighbours.
    """
    leaves, first = [], []
    for s, stretch in enumerate(stretches):
        at = np.r_[-1, np.flatnonzero(np.frombuffer(stretch, np.uint8) == 32), len(stretch)] + 1
        ends = at[min_words:] - 1
        leaves += [(stretch[a:b], s, i) for i, (a, b) in enumerate(zip(at.tolist(), ends.tolist(), strict=False))]
        first.append([0] * len(ends))
    leaves.sort()
    for _, below in groupby(leaves, key=lambda leaf: leaf[0]):
        places = list(below)
        holder = min(holders[s] for _, s, _ in places)
        for _, s, i in places:
            first[s][i] = holder
    return first


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, group_size: int = 20_000) -> DataFrame:
    """Remove every word in a run of ``min_words`` words that also starts in a document of smaller doc_id.

    Words are what ASCII white space separates, compared exactly. Runs are judged on the texts as
    given, so the removal of one never saves another. ``docs`` needs ``doc_id`` (bigint) and
    ``text``; other columns are ignored. Returns one row per input row: doc_id, n_words, n_removed
    and text, the words that are left, joined by single spaces. A null text has no words. A row
    without a doc_id keeps its whole text and is nobody's earlier copy; repeated rows of one doc_id
    aren't earlier than each other. ``group_size`` bounds the stretches that one task holds.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    whole = rows.where("doc_id is not null and text is not null")
    found = stored(_stretches(whole, min_words).withColumn("stretch_hash", F.xxhash64("stretch")), "stretches")
    found = _lengthen_hot_prefixes(found, min_words, group_size)
    distinct = found.groupBy("prefix", "stretch_hash", "stretch").agg(F.min("doc_id").alias("holder"))
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), found.count() // group_size + 1)

    def trees(group: pd.DataFrame) -> pd.DataFrame:
        firsts = _first_holders(group["stretch"].tolist(), group["holder"].tolist(), min_words)
        return pd.DataFrame({"prefix": group["prefix"], "stretch_hash": group["stretch_hash"], "holders": firsts})

    nodes = (
        distinct.withColumn("group", F.expr(f"pmod(prefix, {groups})")).groupBy("group")
        .applyInPandas(trees, "prefix long, stretch_hash long, holders array<long>")
    )
    earlier = F.filter(F.transform("holders", lambda h, i: F.when(h < F.col("doc_id"), F.col("start") + i)), lambda x: x.isNotNull())
    repeats = (
        found.select("doc_id", "text_hash", "start", "prefix", "stretch_hash").join(nodes, ["prefix", "stretch_hash"])
        .select("doc_id", "text_hash", earlier.alias("windows")).where("size(windows) > 0")
        .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_set("windows")).alias("windows"))
    )

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cleaned(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        out = []
        for text, starts in zip(texts, windows, strict=True):
            words = (text or b"").split()
            kept = words
            if starts is not None:
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + min_words, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "text"])

    return (
        rows.join(checkpointed(repeats), ["doc_id", "text_hash"], "left")
        .select("doc_id", cleaned("text", "windows").alias("cleaned")).select("doc_id", "cleaned.*")
    )
