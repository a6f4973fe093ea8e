"""Cleaning and labelling of ingested captures.

Order matters: incomplete rows go first, then exact
copies (raw label text included, so rows that differ only in label spelling both stay),
and only then is the class name normalised and the binary label added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.labels import attack_label, attack_type, one_vs_rest_label
from flowsieve.functions.numeric import any_infinite
from flowsieve.schema import ATTACK_TYPE, LABEL, NON_FEATURE_COLUMNS, RAW_LABEL, feature_columns, float_columns


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows with NULL in any column or NaN in any float column; ±Infinity stays."""
    return df.na.drop(how="any")


def drop_infinite(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with ±Infinity in any of ``columns`` (default: every float feature)."""
    cols = columns if columns is not None else [c for c in float_columns(df.schema) if c in feature_columns(df.schema)]
    return df.where(~any_infinite(cols)) if cols else df


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column.

    Spark normalises grouping keys, so NaN equals NaN and -0.0 equals 0.0. The aggregation
    is partial on the map side, so copies that arrive close together collapse before the shuffle.
    """
    return df.dropDuplicates()


def normalize_label(df: DataFrame, raw: str = RAW_LABEL, out: str = ATTACK_TYPE) -> DataFrame:
    return df.withColumn(out, attack_type(raw))


def encode_attack_label(df: DataFrame, normalised: str = ATTACK_TYPE, out: str = LABEL, negative: str = "benign") -> DataFrame:
    return df.withColumn(out, attack_label(normalised, negative))


def encode_one_vs_rest(df: DataFrame, raw: str = RAW_LABEL, out: str = LABEL, positive: str = "Syn") -> DataFrame:
    return df.withColumn(out, one_vs_rest_label(raw, positive))


def select_features(df: DataFrame, exclude: tuple[str, ...] = NON_FEATURE_COLUMNS) -> list[str]:
    """The model's feature columns: every numeric non-identifier column, in schema order."""
    return feature_columns(df.schema, exclude)


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


COPIES = "copies"


def clean_flows(ingested: DataFrame, keep_raw_label: bool = False) -> DataFrame:
    """Drop incomplete rows and exact copies, then add ``attack_type`` and ``label``."""
    df = encode_attack_label(normalize_label(drop_duplicates(drop_missing(ingested))))
    return df if keep_raw_label else df.drop(RAW_LABEL)


def clean_flows_with_copies(ingested: DataFrame, copies: str = COPIES) -> DataFrame:
    """Cleaned flows with ``copies``, the number of complete ingested rows each one stands for.

    It is the same single aggregation as deduplication, so the stage counts come for free:
    the sum of ``copies`` is the number of complete rows and the row count the number of
    distinct ones. Partial aggregation on the map side collapses copies before the shuffle.
    """
    complete = drop_missing(ingested)
    grouped = complete.groupBy(*complete.columns).agg(F.count(F.lit(1)).alias(copies))
    return encode_attack_label(normalize_label(grouped)).drop(RAW_LABEL)


def finite_flows(cleaned: DataFrame) -> DataFrame:
    """Cleaned flows without ±Infinity in any feature: what scaling and model fitting need."""
    return drop_infinite(cleaned)
