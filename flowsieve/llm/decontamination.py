"""Finding benchmark passages in training documents, also edited ones.

Each test item is looked for by all its pairs of neighbouring words, however common, also with another word between
them. Where a text holds as many of them close together as any copy that reaches the score must have kept, the item is aligned with the words there
by the Smith-Waterman method, which tolerates replaced, missing and added words.

Test items are read in blocks of bounded size, and each block is one pass over the documents: a
larger benchmark takes more passes, never more memory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from flowsieve.llm.storage import checkpointed

#: Shorter items say too little for an edited copy to count.
SHORT_WORDS = 4
#: Characters of test items that one pass over the documents looks for.
BLOCK_CHARACTERS = 20_000_000
_WORD = re.compile(r"\w+")
_MATCH, _MISMATCH, _GAP = 1.0, -0.5, -0.5


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return _WORD.findall((text or "").lower())


def align(item: list[str], passage: list[str]) -> tuple[float, int, int]:
    """Best local alignment: its score for each word of ``item`` (1: a whole exact copy), and where it lies in ``passage``."""
    columns = np.arange(len(passage) + 1)
    known = {w: i for i, w in enumerate(dict.fromkeys(item))}
    codes = np.array([known.get(w, -1) for w in passage])
    above, starts = np.zeros(len(columns)), columns.copy()
    best = (0.0, 0, 0)
    for word in item:
        diagonal = above[:-1] + np.where(codes == known[word], _MATCH, _MISMATCH)
        row, begun = np.r_[0.0, diagonal], np.r_[0, starts[:-1]]
        skipped = above + _GAP
        begun = np.where(skipped > row, starts, begun)
        row = np.maximum(row, skipped)
        fresh = row <= 0
        row, begun = np.where(fresh, 0.0, row), np.where(fresh, columns, begun)
        shifted = row - _GAP * columns
        reached = np.maximum.accumulate(shifted)
        source = np.maximum.accumulate(np.where(shifted == reached, columns, 0))
        above, starts = reached + _GAP * columns, begun[source]
        end = int(above.argmax())
        best = max(best, (float(above[end]), int(starts[end]), end), key=lambda x: x[0])
    return best[0] / max(len(item), 1), best[1], best[2]


def _least_pairs(length: int, min_score: float) -> int:
    """Pairs of neighbours that any copy of an item still holds, at most one word apart, if it reaches the score.

    Replacing or leaving out a word costs its match and half a word more, and parts two pairs. Adding two words or more
    between neighbours costs a word, and parts one.
    """
    return max(length - 1 - int(2 * (1 - min_score) * length / (_MATCH - _GAP)), 1)


def _places(words: list[str], seeds: dict[tuple[str, str], list[tuple[int, int]]], lengths: dict[int, int], least: dict[int, int]) -> Iterator[tuple[int, int, int]]:
    """Test items that a text may hold, each with the stretch of words to compare."""
    begins = defaultdict(list)
    for apart in (1, 2):
        for at, pair in enumerate(zip(words, words[apart:], strict=False)):
            if pair in seeds:
                for item, offset in seeds[pair]:
                    begins[item].append(at - offset)
    for item, found in begins.items():
        if len(found) < least[item]:
            continue
        found, margin = np.sort(found), lengths[item] // 4 + 2
        for near in np.split(found, np.flatnonzero(np.diff(found) > lengths[item]) + 1):
            if len(near) >= least[item]:
                yield item, max(0, int(near[0]) - margin), int(near[-1]) + lengths[item] + margin


def _find(docs: DataFrame, items: dict[int, list[str]], min_score: float) -> DataFrame:
    seeds = defaultdict(list)
    for item, words in items.items():
        for offset, pair in enumerate(pairwise(words)):
            seeds[pair].append((item, offset))
    lengths = {i: len(w) for i, w in items.items()}
    least = {i: _least_pairs(n, min_score) for i, n in lengths.items()}
    shared = docs.sparkSession.sparkContext.broadcast((dict(seeds), items, lengths, least))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seeds, items, lengths, least = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in batch.itertuples(index=False):
                words = words_of(text)
                for item, low, high in _places(words, seeds, lengths, least):
                    # Every word that aligns adds one at most, so fewer known words can't reach the score.
                    if sum(map(set(words[low:high]).__contains__, items[item])) / lengths[item] < min_score:
                        continue
                    score, start, end = align(items[item], words[low:high])
                    if score >= (min_score if lengths[item] >= SHORT_WORDS else 1):
                        rows.append((doc_id, item, score, low + start, low + end))
            if rows:
                yield pd.DataFrame(rows)

    return docs.select("doc_id", "text").mapInPandas(compare, "doc_id long, item_id long, score double, start long, end long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Test items that documents hold, exactly or edited.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. Returns one row per document and item: doc_id, item_id, score (share of
    the item's words that align, less half a word for every difference), and the words from
    ``start`` to before ``end`` that hold it best. Null and empty texts hold nothing. Items of fewer than
    ``SHORT_WORDS`` words must occur exactly, and those of one word are not looked for. Very long texts take memory for all their words. Rows without an id are left out; repeated rows count once.
    """
    # Blocks are cut by running size, so each one is read by a bounded query of its own.
    usable = benchmark.where("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    sized = checkpointed(usable.withColumn("part", F.expr("pmod(xxhash64(item_id), 1024)")))
    parts = sized.groupBy("part").agg(F.sum(F.length("text")).alias("size")).orderBy("part").collect()
    blocks, size = [[]], 0
    for row in parts:
        if blocks[-1] and size + row["size"] > BLOCK_CHARACTERS:
            blocks.append([])
            size = 0
        blocks[-1].append(row["part"])
        size += row["size"]
    found = None
    for block in blocks:
        rows = sized.where(F.col("part").isin(block)).select("item_id", "text").collect()
        items = {r.item_id: words for r in rows if len(words := words_of(r.text)) >= 2}
        leaks = _find(docs.where("doc_id is not null"), items, min_score)
        found = leaks if found is None else found.unionByName(leaks)
    best = W.partitionBy("doc_id", "item_id").orderBy(F.desc("score"), "start", "end")
    return found.withColumn("rank", F.row_number().over(best)).where("rank = 1").drop("rank")


def remove_leaking(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a test item; rows without a doc_id stay."""
    leaking = checkpointed(find_leaks(docs, benchmark, min_score).select("doc_id").distinct())
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)
