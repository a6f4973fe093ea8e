"""Steps shared by the jobs: where the tables are, ingest, cleaning, rule scoring, and the
prepared table (cleaned flows with copy counts, split and finite flag) that every
model job reads."""

from __future__ import annotations

import hashlib
import inspect
import sys
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.scoring import rule_hits, rule_prediction, rule_score
from flowsieve.functions.numeric import any_infinite
from flowsieve.operators.prepare import COPIES, clean_flows, clean_flows_with_copies
from flowsieve.operators.sampling import SPLIT, assign_split
from flowsieve.schema import feature_columns, float_columns
from flowsieve.sources.captures import capture_files, files_signature, ingest_captures, read_capture
from flowsieve.sources.sinks import write_table
from flowsieve.workspace import run_dir, stable_dir, wide_row_settings


@dataclass(frozen=True)
class Layout:
    """File names of a data folder: the capture files (a glob) and the single tables."""

    captures: str = "flows_day*.parquet"
    training_day: str = "flows_day1.parquet"
    test_day: str = "flows_day2.parquet"
    syn_extract: str = "syn_training.parquet"
    run_log: str = "run_log.parquet"


LAYOUT = Layout()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wide_row_settings(spark)
    return read_capture(spark, table_path(data_dir, name))


def ingested(spark: SparkSession, data_dir: str, layout: Layout = LAYOUT, with_source: bool = False) -> DataFrame:
    wide_row_settings(spark)
    return ingest_captures(spark, data_dir, layout.captures, with_source=with_source)


def cleaned(spark: SparkSession, data_dir: str, keep_raw_label: bool = False, layout: Layout = LAYOUT) -> DataFrame:
    """Cleaned, labelled flows, planned straight from the capture files: nothing is written.

    Jobs that read flows many times, such as model fits, take them from ``prepare`` instead.
    """
    return clean_flows(ingested(spark, data_dir, layout), keep_raw_label=keep_raw_label)


def with_rule_scores(df: DataFrame) -> DataFrame:
    """Add rule_hits, score (hits / 4) and prediction (int, 1 at two or more hits)."""
    return (
        df.withColumn("rule_hits", rule_hits())
        .withColumn("score", rule_score("rule_hits"))
        .withColumn("prediction", rule_prediction("rule_hits"))
    )


def rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rule_scores(cleaned(spark, data_dir))


FINITE = "finite"


def stage_counts(loaded: int, table: DataFrame) -> dict[str, int]:
    """Row counts per preparation stage from a written table of cleaned flows with copies.

    ``loaded`` is the ingested row count (a Parquet count reads only file footers); the other
    counts are one aggregate over the stored table.
    """
    c = F.col(COPIES)
    r = table.agg(
        F.sum(c).alias("complete"), F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col(SPLIT) == "train").alias("train"), F.count_if(F.col(SPLIT) == "test").alias("test"),
    ).first()
    return {"loaded": int(loaded), **{k: int(r[k] or 0) for k in ("complete", "deduplicated", "train", "test")}}


# Bumped whenever the layout of the prepared table changes.
PREPARED_VERSION = "2"


def preparation_digest() -> str:
    """A digest of the code that defines prepared rows: the layout version and the source of
    the modules that read, clean, label and split flows. Any change to them yields a new
    digest, so a table written by other code is never reused."""
    from flowsieve import schema
    from flowsieve.functions import hashing, labels, numeric
    from flowsieve.operators import prepare as prepare_ops
    from flowsieve.operators import sampling
    from flowsieve.sources import captures

    h = hashlib.sha1(PREPARED_VERSION.encode("utf-8"))
    for module in (schema, hashing, labels, numeric, prepare_ops, sampling, captures, sys.modules[__name__]):
        h.update(inspect.getsource(module).encode("utf-8"))
    return h.hexdigest()


@dataclass
class Prepared:
    """Cleaned flows with their split and a finite flag, written once as a table and read back.

    ``table`` holds the finite rows that scaling and fitting use; ``counts`` the row count
    of every preparation stage; ``folder`` is the calling run's own output folder.
    """

    stored: DataFrame
    features: list[str]
    folder: str
    counts: dict[str, int]

    @property
    def table(self) -> DataFrame:
        return self.stored.where(F.col(FINITE)).drop(FINITE, COPIES)

    @property
    def cleaned(self) -> DataFrame:
        """Every cleaned flow (finite or not), without the preparation columns."""
        return self.stored.drop(COPIES, FINITE, SPLIT)

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col(SPLIT) == "train")

    @property
    def test(self) -> DataFrame:
        return self.table.where(F.col(SPLIT) == "test")


_STAGES = ("loaded", "complete", "deduplicated", "train", "test")


def _completed(spark: SparkSession, base: str):
    """The first completed prepared table under ``base``, from its manifests, or None."""
    try:
        manifests = spark.read.parquet(base + "/manifests")
    except AnalysisException:
        return None
    return manifests.orderBy("written_at", "table").first()


def prepare(spark: SparkSession, data_dir: str, job: str, layout: Layout = LAYOUT, reuse: bool = False) -> Prepared:
    """Ingest, clean, flag infinite features, assign the split, and write the result.

    Writing the table cuts the lineage: model fitting, scoring and every metric read the
    stored rows instead of repeating the ingest and the deduplication shuffle. Each call
    prepares the files anew. The table is kept under a folder named by a digest of the capture
    files' names, sizes and times, with a manifest row once it is complete. A caller who knows
    that no file was rewritten in place since may pass ``reuse`` to read that table instead.
    """
    files = capture_files(spark, data_dir, layout.captures)
    base = stable_dir(spark, "prepared", preparation_digest() + ":" + files_signature(files))
    folder = run_dir(spark, job)
    done = _completed(spark, base) if reuse else None
    if done is not None:
        try:
            stored = spark.read.parquet(done["table"])
        except AnalysisException:
            stored = None  # the table was removed from shared storage; prepare it again
        if stored is not None:
            counts = {k: int(done[k]) for k in _STAGES}
            return Prepared(stored, feature_columns(stored.drop(COPIES).schema), folder, counts)
    wide_row_settings(spark)
    raw = ingest_captures(spark, data_dir, layout.captures, files=files)
    loaded = raw.count()
    rows = clean_flows_with_copies(raw)
    features = feature_columns(rows.drop(COPIES).schema)
    finite = ~any_infinite([c for c in float_columns(rows.schema) if c in features])
    rows = assign_split(rows.withColumn(FINITE, finite))
    table = f"{base}/run-{uuid.uuid4().hex[:12]}"
    # Partitioned by side, so jobs that read only the training or test rows skip the others' files.
    stored = write_table(rows, table, partition_by=[SPLIT])
    counts = stage_counts(loaded, stored)
    manifest = [(table, datetime.now(timezone.utc).replace(tzinfo=None), *[counts[k] for k in _STAGES])]
    spark.createDataFrame(
        manifest, "table string, written_at timestamp_ntz, " + ", ".join(f"{k} bigint" for k in _STAGES)
    ).write.mode("append").parquet(base + "/manifests")
    return Prepared(stored, features, folder, counts)
