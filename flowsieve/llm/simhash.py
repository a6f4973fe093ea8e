"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of near copies differ in few bits. Cut into ``max_bits // 2 + 1`` segments, two
linked fingerprints have a segment that differs in at most one bit, so they share a variant of
it in which one bit is a wildcard. An equality join on these variants finds every fingerprint
with a possible partner.

Verification needs no pairs either: two fingerprints lie within ``max_bits`` exactly when some
64-bit value lies within half of that of both. Each candidate lists the values around itself,
and all that share a value are linked to the smallest of them. A group of n near copies thus
costs a multiple of n, never n squared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowsieve.llm.components import connected_components
from flowsieve.llm.storage import checkpointed

BITS = 64
HASH_SEED = 42


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of one text as a signed 64-bit number: the majority bits of its shingles' hashes.

    A-Z are lower-cased and words end at ASCII white space. A text shorter than a shingle is one
    shingle; a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row of ``docs``; a null text counts as empty."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("fingerprint"))


def _segment_variants(fingerprint: Column, max_bits: int) -> Column:
    """Every segment with each of its bits cleared in turn, tagged with the number of that bit."""
    count = max_bits // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    variants = []
    for low, high in zip(edges, edges[1:], strict=False):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            variants.append(F.struct(F.lit(bit).alias("bit"), fingerprint.bitwiseAND(F.lit(_signed(mask))).alias("rest")))
    return F.array(*variants)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints of ``distinct`` within ``max_bits`` of each other.

    Only even distances have a value half-way, so ``max_bits`` must be 2 or 4.
    """
    if max_bits not in (2, 4):
        raise ValueError("max_bits must be 2 or 4")
    indexed = distinct.select("fingerprint", F.explode(_segment_variants(F.col("fingerprint"), max_bits)).alias("variant"))
    shared = (
        indexed.groupBy("variant").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low < high").select("variant")
    )
    candidates = checkpointed(indexed.join(shared, "variant", "left_semi").select("fingerprint").distinct())
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(BITS), n)]
    around = candidates.select(
        "fingerprint",
        F.explode(F.transform(F.lit([_signed(f) for f in flips]), lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("near"),
    )
    smallest = around.groupBy("near").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("high")).where("b < high")
    return around.join(smallest, "near").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    doc_id of its group. Texts that are null, empty or blank share fingerprint zero, and repeated
    rows are each returned. A group in which no row has a doc_id has a null component_id.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = checkpointed(
        distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest doc_id stays.

    Repeated rows of that document are reduced to one. Rows without a doc_id can't be told
    apart as copies, so all of them stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))
