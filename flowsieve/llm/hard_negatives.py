"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products, worked out in single precision, which is what matrix units
are fast at. Vectors are taken modulo several small primes; products of such remainders, summed over
a vector, stay below 2**24 and so are exact. The Chinese remainder theorem then gives the signed score.

Anchors are kept as blocks in the shared folder. Every task goes through them with its own part of the
rows and returns only the best few for each anchor; Spark picks the best of all parts. A first pass
finds the positives, whose scores are the windows in which the second one looks for negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.shared_arrays import map_array, save_array
from flowsieve.llm.storage import checkpointed
from flowsieve.workspace import run_dir

#: Anchors in a file, and scores worked out at a time.
BLOCK_ANCHORS, BLOCK_SCORES = 4096, 1 << 21
#: Stands for a positive that an anchor lacks.
NONE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class ExactProduct:
    """Inner products of integer vectors by remainders modulo ``primes``."""

    primes: tuple[int, ...]

    @classmethod
    def within(cls, bound: int, width: int) -> ExactProduct:
        """For scores of at most ``bound`` either way, between vectors of ``width`` components.

        Takes the largest odd primes whose products of remainders, summed over ``width`` components, are exact in single precision.
        """
        largest, primes, reach = 2 * math.isqrt((1 << 24) // max(width, 1)) + 1, [], 1
        for p in range(min(largest, 4095) | 1, 2, -2):
            if reach > 2 * bound:
                break
            if p <= largest and all(p % q for q in range(3, math.isqrt(p) + 1, 2)):
                primes.append(p)
                reach *= p
        if reach <= 2 * bound or bound >= 1 << 63:
            raise ValueError(f"scores up to {bound} of {width} components can't be worked out exactly")
        return cls(tuple(primes))

    def remainders(self, vectors: np.ndarray) -> list[np.ndarray]:
        """``vectors`` modulo each prime, between -p/2 and p/2."""
        return [(((vectors + p // 2) % p) - p // 2).astype("f4") for p in self.primes]

    def scores(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """All inner products of two sets of vectors, given as ``remainders``."""
        total, unit, digits = None, 1, []
        for i, p in enumerate(self.primes):
            rest = (left[i] @ right[i].T).astype("i8")
            for q, digit in zip(self.primes, digits, strict=False):
                rest = (rest - digit) % p * pow(q, -1, p)
            # Each digit lies around zero, so the sum has the right sign without a last correction.
            digits.append((rest + p // 2) % p - p // 2)
            total = digits[0].copy() if total is None else total + digits[-1] * unit
            unit *= p
        return total


def _best(groups: list[np.ndarray], scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores in each group, ties by smaller id."""
    order = np.lexsort([ids, -scores, *groups])
    if not len(order):
        return order
    new = np.r_[True, np.any([g[order][1:] != g[order][:-1] for g in groups], axis=0)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - first < most]


def _vectors(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), "i8")
    for row, vector in zip(out, column, strict=True):
        row[: len(vector)] = vector
    return out


def _save_anchors(anchors: DataFrame, folder: str, width: int) -> list[str]:
    """Blocks of anchors as matrices: id, label, the scores of their positives, then the vector."""

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK_ANCHORS):
                part = batch.iloc[low : low + BLOCK_ANCHORS]
                columns = [part["id"].to_numpy("i8")[:, None], part["label"].to_numpy("i8")[:, None], np.stack(part["windows"]), _vectors(part["vector"], width)]
                yield pd.DataFrame({"file": [save_array(folder, np.concatenate(columns, axis=1))]})

    return [r.file for r in anchors.select("id", "label", "windows", "vector").mapInPandas(save, "file string").collect()]


_Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _search(rows: DataFrame, files: list[str], product: ExactProduct, width: int, windows: int, find: _Search, most: int) -> DataFrame:
    """The best ``most`` rows for each anchor and window: anchor, window, score, id, rank.

    ``find`` takes a block of scores, its anchors (id, label, windows), and the rows' ids and labels,
    and returns anchor, window and row of those that may be taken. A task holds its part of the rows.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(b["id"].to_numpy("i8"), b["label"].to_numpy("i8"), _vectors(b["vector"], width)) for b in batches if len(b)]
        if not parts:
            return
        ids, labels, vectors = (np.concatenate(p) for p in zip(*parts, strict=True))
        for file in files:
            block = map_array(file, "i8").reshape(-1, 2 + windows + width)
            left, found = product.remainders(block[:, 2 + windows :]), []
            step = max(BLOCK_SCORES // len(block), 1)
            for low in range(0, len(ids), step):
                own = slice(low, low + step)
                scores = product.scores(left, product.remainders(vectors[own]))
                anchor, window, row = find(scores, block[:, : 2 + windows], ids[own], labels[own])
                values, names = scores[anchor, row], ids[own][row]
                kept = _best([anchor, window], values, names, most)
                found.append(np.stack([anchor, window, values, names])[:, kept])
            anchor, window, values, names = np.concatenate(found, axis=1)
            kept = _best([anchor, window], values, names, most)
            yield pd.DataFrame({"anchor": block[anchor[kept], 0], "window": window[kept], "score": values[kept], "id": names[kept]})

    found = rows.select("id", "label", "vector").mapInPandas(search, "anchor long, window int, score long, id long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(
    vectors: DataFrame, is_anchor: Column, *, id: str = "vec_id", label: str = "label", vector: str = "embedding",
    scale: float = 256.0, positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels.

    Vector components become ``floor(scale * x)``, and a score is the inner product of two such vectors.
    A negative scores at most what the positive does, and at least ``least_percent`` of it. Ties go to the smaller id.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. A shorter vector counts as if
    zeros followed. Rows that repeat another's id are rows of their own, but never positives of that id; of anchors that
    share an id only the least by label, then vector, is taken. Other columns are ignored. Raises ValueError
    where scores may pass 64 bits. Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = vectors.sparkSession
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & usable).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"), is_anchor.alias("anchor"),
    )
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = rows.agg(F.max(length), F.max(F.size("vector"))).first()
    # No inner product is larger than the greatest squared length; the margin covers rounding.
    bound, width = int((sizes[0] or 0) * (1 + 1e-9)) + 1, sizes[1] or 0
    product, folder = ExactProduct.within(bound, width), run_dir(spark, "hard_negatives")

    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def same_label(scores, block, ids, labels):
        anchor, row = np.nonzero((block[:, 1, None] == labels) & (block[:, 0, None] != ids))
        return anchor, np.zeros_like(anchor), row

    def just_below(scores, block, ids, labels):
        other, found = block[:, 1, None] != labels, []
        for window in range(positives):
            most = block[:, 2 + window, None]
            # least_percent of the score, rounded up, without passing 64 bits.
            least = most // 100 * least_percent - (-(most % 100) * least_percent // 100)
            anchor, row = np.nonzero(other & (most != NONE) & (scores <= most) & (scores >= least))
            found.append((anchor, np.full_like(anchor, window), row))
        return tuple(np.concatenate(f) for f in zip(*found, strict=True))

    files = _save_anchors(anchors.withColumn("windows", F.array().cast("array<long>")), folder, width)
    chosen = _search(rows, files, product, width, 0, same_label, positives).select(
        F.col("anchor").alias("anchor_id"), (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    chosen = checkpointed(chosen)
    limits = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("window", "positive_score"))).alias("limits"))
    windows = F.array(*[F.coalesce(F.try_element_at("limits", F.lit(w)), F.lit(NONE)) for w in range(positives)])
    files = _save_anchors(anchors.join(limits, "id").withColumn("windows", windows), folder, width)
    found = _search(rows, files, product, width, positives, just_below, negatives)
    return found.withColumnRenamed("anchor", "anchor_id").join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
