"""Cutting lineage through the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowsieve.sources.sinks import write_table
from flowsieve.workspace import ensure_checkpoint_dir, run_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder; for narrow tables."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a compressed table in a fresh shared folder and read back; for wide tables."""
    return write_table(df, run_dir(df.sparkSession, name) + "/table")
