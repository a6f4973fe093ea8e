"""The physical plans keep the shape that makes the jobs scale: one shuffle to clean, one
scan of the stored rows per report, pruned partitions and columns."""

from __future__ import annotations

import contextlib
import io
import re

from flowsieve.operators import evaluate as ev
from flowsieve.operators.prepare import clean_flows_with_copies
from flowsieve.plans import captures
from flowsieve.plans.common import ingested, prepare, rule_scored


def _explained(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _plan(df) -> str:
    return _explained(df, "simple")


def _formatted(df) -> str:
    return _explained(df, "formatted")


def test_cleaning_is_one_shuffle_with_map_side_aggregation(spark, small_dir):
    plan = _plan(clean_flows_with_copies(ingested(spark, small_dir)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "partial_count" in plan


def test_confusion_matrix_reads_every_capture_once(spark, small_dir):
    plan = _plan(ev.confusion_matrix(rule_scored(spark, small_dir)))
    assert len(re.findall(r"FileScan parquet", plan)) == 2


def test_test_side_reads_prune_the_training_partition(spark, small_dir):
    text = _formatted(prepare(spark, small_dir, "plan_check").test)
    assert re.search(r"PartitionFilters: \[.*split.*= test", text)
    assert "PushedFilters: [EqualTo(finite,true)]" in text


def test_counting_classes_writes_no_table(spark, small_dir):
    text = _formatted(captures.class_counts(spark, small_dir))
    assert "flows_day1.parquet" in text and "flows_day2.parquet" in text
    assert len(re.findall(r"Location: InMemoryFileIndex", text)) == 2
