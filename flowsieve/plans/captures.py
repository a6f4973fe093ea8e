"""Jobs over raw and cleaned captures: reading, harmonising, cleaning, labelling, profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.labels import attack_type
from flowsieve.operators import prepare as prep
from flowsieve.operators import profile
from flowsieve.operators import sampling
from flowsieve.operators.sampling import SPLIT, assign_split
from flowsieve.plans.common import (
    LAYOUT,
    cleaned,
    ingested,
    prepare,
    read_table,
)
from flowsieve.schema import ATTACK_TYPE, LABEL, RAW_LABEL, feature_columns
from flowsieve.sources import captures as cap
from flowsieve.sources.sinks import write_table
from flowsieve.workspace import run_dir


def scan_flow_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training-day capture exactly as stored."""
    return read_table(spark, data_dir, LAYOUT.training_day)


def harmonize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training-day capture with its two unstable counters cast to bigint and int."""
    return cap.harmonize_types(read_table(spark, data_dir, LAYOUT.training_day))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both captures stacked by column name, with Spark's numeric widening and no casts."""
    return cap.union_by_name([read_table(spark, data_dir, LAYOUT.training_day), read_table(spark, data_dir, LAYOUT.test_day)])


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.drop_missing(read_table(spark, data_dir, LAYOUT.training_day))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.drop_duplicates(read_table(spark, data_dir, LAYOUT.training_day))


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    day1 = read_table(spark, data_dir, LAYOUT.training_day)
    return day1.select("flow_id", "flow_start", RAW_LABEL, attack_type(RAW_LABEL).alias(ATTACK_TYPE))


def encode_attack_label(spark: SparkSession, data_dir: str) -> DataFrame:
    day2 = read_table(spark, data_dir, LAYOUT.test_day)
    labelled = prep.encode_attack_label(prep.normalize_label(day2))
    return labelled.select("flow_id", "flow_start", ATTACK_TYPE, LABEL)


def encode_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    syn = read_table(spark, data_dir, LAYOUT.syn_extract)
    return prep.encode_one_vs_rest(syn).select(F.col(RAW_LABEL).alias("raw_label"), LABEL)


def ingest_flow_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir)


def validate_capture_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, column, stored_type, target_type, status) for every capture file and column."""
    return cap.schema_report_table(spark, cap.capture_files(spark, data_dir, LAYOUT.captures))


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, labelled flows, read from the stored prepared table, with the stage counts
    (as loaded, complete, deduplicated) written next to this run's output."""
    prepared = prepare(spark, data_dir, "clean_flows")
    spark.createDataFrame(list(prepared.counts.items()), "stage string, n bigint").write.parquet(
        prepared.folder + "/row_counts"
    )
    return prepared.cleaned


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, feature): the model features of the ingested schema, in stored order."""
    cols = feature_columns(ingested(spark, data_dir).schema)
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(cols)], "position int, feature string")


def project_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned(spark, data_dir)
    return prep.project_columns(df, ["flow_id", LABEL, *feature_columns(df.schema)])


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stage, n) for loaded, complete, deduplicated, train and test rows.

    The captures are prepared, and the rows of each stage counted, for this call;
    ``operators.profile.row_counts`` computes the same from raw rows in one aggregation.
    """
    counts = prepare(spark, data_dir, "row_counts").counts
    stages = ["loaded", "complete", "deduplicated", "train", "test"]
    return spark.createDataFrame([(s, counts[s]) for s in stages], "stage string, n bigint")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw label texts of all capture files (only the label column is read)."""
    files = cap.capture_files(spark, data_dir, LAYOUT.captures)
    labels = cap.union_by_name([df.select(RAW_LABEL) for df in cap.read_capture_groups(spark, files)])
    return profile.distinct_labels(labels)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_counts(cleaned(spark, data_dir))


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_share(cleaned(spark, data_dir))


def attack_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.attack_type_counts(cleaned(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_split(cleaned(spark, data_dir)).select("flow_id", "flow_start", LABEL, SPLIT)


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sample_fraction(cleaned(spark, data_dir), 0.3).select("flow_id", "flow_start", LABEL)


def cap_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 15,000 training and 5,000 test rows, chosen by a fixed hash order."""
    rows = assign_split(cleaned(spark, data_dir)).select("flow_id", "flow_start", LABEL, SPLIT)
    return sampling.cap_split_rows(rows, {"train": 15_000, "test": 5_000}, order=("flow_start", LABEL))


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_balance_by_split(assign_split(cleaned(spark, data_dir)))


def capture_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file, before any cleaning: rows and how many are incomplete, infinite,
    repeated or carry an untidy label."""
    files = cap.capture_files(spark, data_dir, LAYOUT.captures)
    quality = profile.capture_quality(cap.read_capture_groups(spark, files, with_source=True))
    listed = spark.createDataFrame([(f.source,) for f in files], "source string").distinct()
    return listed.join(quality, "source", "left").na.fill(0)  # a file without rows has counts of 0


def quarantine_bad_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that preparation removes, with its reason, written to a table with per-reason counts.

    The ingested rows are grouped once and the grouping is written; the quarantine, the kept
    count and the per-reason counts are all read from it.
    """
    folder = run_dir(spark, "quarantine_bad_flows")
    classified = write_table(profile.classify_rows(ingested(spark, data_dir)), folder + "/classified")
    removed, kept = profile.quarantine(classified)
    table = write_table(removed, folder + "/quarantine", partition_by=[profile.REASON])
    counts = table.groupBy(profile.REASON).agg(F.count(F.lit(1)).alias("n")).unionByName(
        kept.agg(F.count(F.lit(1)).alias("n")).select(F.lit("kept").alias(profile.REASON), "n")
    )
    counts.write.parquet(folder + "/counts")
    return table.select("flow_id", "flow_start", RAW_LABEL, profile.REASON)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_conflicts(prep.drop_missing(ingested(spark, data_dir)))


def victim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which addresses receive how many flows, and how many of these are attacks."""
    return profile.victim_load(cleaned(spark, data_dir))


def attack_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each flood ran on each day, and which others ran at the same time."""
    return profile.attack_windows(cleaned(spark, data_dir))


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents: when each victim was under which flood, for how long and from how many sources."""
    return profile.attack_episodes(cleaned(spark, data_dir), gap_seconds=60)
