"""Seeded per-row hashes in [0, 1) that decide splits, samples and caps.

``unit_hash`` reads the first 8 hex digits of md5('<purpose>:<seed>:<key>') as an unsigned
32-bit integer and divides by 2^32. It depends only on the key, so a row lands on the same
side under any partitioning, file order or engine; different purposes give independent
draws, so a sample is not correlated with the split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def hash_prefix_int(purpose: str, seed: int, key: str | Column) -> Column:
    """First 8 hex digits of md5('<purpose>:<seed>:<key>') as a bigint in [0, 2^32)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_hash(purpose: str, seed: int, key: str | Column) -> Column:
    return hash_prefix_int(purpose, seed, key) / F.lit(_TWO_32)
