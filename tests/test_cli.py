"""The command-line entry point resolves jobs by module.function and writes their result."""

from __future__ import annotations

import tempfile

import pytest

from flowsieve.__main__ import main, resolve
from flowsieve.plans import training


def test_jobs_resolve_by_module_and_function():
    assert resolve("training.detect_attacks_forest") is training.detect_attacks_forest
    with pytest.raises(SystemExit):
        resolve("detect_attacks_forest")
    with pytest.raises(SystemExit):
        resolve("training.no_such_job")


def test_a_job_result_is_written_as_parquet(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/class_counts"
    main(["captures.class_counts", small_dir, "--out", out])
    rows = {r.label: r.n for r in spark.read.parquet(out).collect()}
    assert set(rows) == {0, 1} and sum(rows.values()) > 0
