"""Reproducible splits, samples and caps.

Each decision is a filter on a seeded hash of the flow identity, so it is the same under
any partitioning, file order or rerun, all copies of one ``flow_id`` land on the same side,
and samples at smaller fractions nest inside larger ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.hashing import hash_prefix_int, unit_hash

SPLIT = "split"
TRAIN, TEST = "train", "test"


def assign_split(df: DataFrame, key: str = "flow_id", train_fraction: float = 0.8, seed: int = 42, out: str = SPLIT) -> DataFrame:
    """Add ``split`` = 'train' when unit_hash('split', seed, key) < train_fraction, else 'test'."""
    u = unit_hash("split", seed, key)
    return df.withColumn(out, F.when(u < F.lit(train_fraction), F.lit(TRAIN)).otherwise(F.lit(TEST)))


def train_test_split(df: DataFrame, key: str = "flow_id", train_fraction: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    u = unit_hash("split", seed, key)
    return df.where(u < F.lit(train_fraction)), df.where(u >= F.lit(train_fraction))


def sample_fraction(df: DataFrame, fraction: float = 0.3, key: str = "flow_id", seed: int = 42) -> DataFrame:
    """Rows whose sample hash is below ``fraction``; independent of the split's hash."""
    return df.where(unit_hash("sample", seed, key) < F.lit(fraction))


def limit_rows(df: DataFrame, n: int, key: str = "flow_id", order: tuple[str, ...] = (), seed: int = 42) -> DataFrame:
    """The first ``n`` rows by a seeded hash of ``key``, then ``order`` columns.

    A global order-then-limit runs as a top-n inside every partition followed by one merge
    that sees at most n rows per partition, so the cost is bounded by the cap, not by the
    table; nothing is sorted globally.
    """
    c = hash_prefix_int("cap", seed, key)
    return df.orderBy(c, *[F.col(o) for o in (key, *order)]).limit(n)


def cap_split_rows(df: DataFrame, caps: dict[str, int], split_col: str = SPLIT, key: str = "flow_id", order: tuple[str, ...] = (), seed: int = 42) -> DataFrame:
    """Cap each side of the split at its own row count (e.g. {'train': 15000, 'test': 5000})."""
    parts = [limit_rows(df.where(F.col(split_col) == F.lit(side)), n, key, order, seed) for side, n in caps.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ROW_ID = "_row_id"


def with_row_identity(scan: DataFrame, out: str = ROW_ID) -> DataFrame:
    """Add a stable identity to every stored row of a Parquet scan: its file name and row index.

    It must be taken straight from the scan. It does not depend on partitioning, and copies of
    a row get different identities, so a table without a key can still be split row by row.
    """
    ident = F.concat_ws(":", F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string"))
    return scan.withColumn(out, ident)


def stored_row_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42, row_id: str = ROW_ID) -> tuple[DataFrame, DataFrame]:
    """Seeded train/test split of a table without a key, by the hash of each stored row's identity.

    Every row is drawn on its own, as in a random split, so a large group of identical rows is
    split in the same proportion as the rest rather than landing on one side; unlike a random
    split, the result is the same under any partitioning.
    """
    u = unit_hash("split", seed, row_id)
    return df.where(u < F.lit(train_fraction)).drop(row_id), df.where(u >= F.lit(train_fraction)).drop(row_id)
