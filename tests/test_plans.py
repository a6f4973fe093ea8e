"""Laws of the capture jobs: schema checks, stage counts, the quarantine's accounting and the
incremental merge surviving reruns and a stop half way through a file."""

from __future__ import annotations

import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowsieve.operators import prepare
from flowsieve.plans import captures
from flowsieve.plans.common import ingested
from flowsieve.sources import captures as cap


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_schema_report_flags_casts_and_nothing_missing(spark, small_dir):
    rows = {(r.source, r.column): r for r in captures.validate_capture_schemas(spark, small_dir).collect()}
    assert len(rows) == 104
    assert rows[("flows_day1", "fwd_header_length")].status == "cast"
    assert rows[("flows_day1", "fwd_header_length")].target_type == "bigint"
    assert rows[("flows_day2", "fwd_header_length")].stored_type == "double"
    assert rows[("flows_day1", "protocol")].target_type == "bigint"
    assert rows[("flows_day1", "class_label")].status == "ok"
    assert rows[("flows_day1", "flow_start")].stored_type == "timestamp_ntz"
    assert not [r for r in rows.values() if r.status in ("missing", "incompatible", "unexpected")]


def test_schema_report_names_missing_unexpected_and_incompatible_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Two small files made up for the test: one stores a string where a number belongs, the
    # other lacks two columns and has an extra one.
    pq.write_table(pa.table({"a": [1], "b": ["x"], "c": [1.0]}), f"{folder}/one.parquet")
    pq.write_table(pa.table({"a": [2], "z": [3]}), f"{folder}/two.parquet")
    files = cap.capture_files(spark, folder)
    report = {(r[0], r[1]): r[4] for r in cap.schema_report(files, expected=(("a", "int"), ("b", "float"), ("c", "float")))}
    assert report[("one", "b")] == "incompatible"
    assert report[("two", "b")] == "missing" and report[("two", "z")] == "unexpected"
    assert report[("one", "a")] == "ok"
    # The text doesn't hide what the numbers widen to; a whole number beside a float needs a double.
    pq.write_table(pa.table({"a": pa.array([1.0], pa.float32()), "b": pa.array([1.0], pa.float32()), "c": [1.0]}), f"{folder}/three.parquet")
    targets = {r[1]: r[3] for r in cap.schema_report(cap.capture_files(spark, folder), expected=(("a", "int"), ("b", "float"))) if r[0] == "three"}
    assert (targets["a"], targets["b"]) == ("double", "float")
    with pytest.raises(ValueError):
        cap.check_schemas(files, expected=(("a", "int"), ("b", "float"), ("c", "float")))


def test_stage_counts_shrink_and_the_split_covers_the_deduplicated_rows(spark, small_dir):
    n = {r.stage: r.n for r in captures.row_counts(spark, small_dir).collect()}
    assert n["loaded"] >= n["complete"] >= n["deduplicated"] == n["train"] + n["test"]
    assert n["deduplicated"] == captures.clean_flows(spark, small_dir).count()


def test_a_capture_without_rows_is_reported(spark, small_dir, tmp_path):
    pq.write_table(pq.read_table(f"{small_dir}/flows_day1.parquet").slice(0, 0), tmp_path / "flows_day1.parquet")
    pq.write_table(pq.read_table(f"{small_dir}/flows_day2.parquet"), tmp_path / "flows_day2.parquet")
    rows = {r.source: r for r in captures.capture_quality_report(spark, str(tmp_path)).collect()}
    assert tuple(rows["flows_day1"])[1:] == (0,) * 6 and rows["flows_day2"].rows > 0


def test_cleaning_is_idempotent(spark, small_dir):
    # With the raw label kept; without it, rows that differ only in label spelling look alike.
    once = prepare.clean_flows(ingested(spark, small_dir), keep_raw_label=True)
    twice = prepare.drop_duplicates(prepare.drop_missing(once))
    assert _rows(twice) == _rows(once)


def test_quarantine_accounts_for_every_ingested_row(spark, small_dir):
    removed = captures.quarantine_bad_flows(spark, small_dir)
    reasons = {r.reason: r.n for r in removed.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(reasons) <= {"null", "nan", "duplicate", "infinite"}
    finite = prepare.finite_flows(captures.clean_flows(spark, small_dir)).count()
    assert ingested(spark, small_dir).count() == removed.count() + finite


def test_label_conflicts_hold_both_labels(spark, small_dir):
    for r in captures.label_conflicts(spark, small_dir).collect():
        labels = {0 if t.strip(" ").lower() == "benign" else 1 for t in r.labels}
        assert labels == {0, 1} and r.n == len(r.labels) and r.labels == sorted(r.labels)


def test_prepared_table_is_written_once_and_reused(spark, small_dir):
    from flowsieve.plans.common import prepare

    first = prepare(spark, small_dir, "reuse_check", reuse=True)
    again = prepare(spark, small_dir, "reuse_check", reuse=True)
    fresh = prepare(spark, small_dir, "reuse_check")
    assert again.stored.inputFiles() == first.stored.inputFiles()
    assert set(fresh.stored.inputFiles()).isdisjoint(first.stored.inputFiles())
    assert again.counts == first.counts == fresh.counts
    assert _rows(fresh.cleaned) == _rows(first.cleaned)
    assert first.folder != again.folder


def test_schema_table_equals_the_per_file_report_when_files_share_schemas(spark, small_dir):
    import os
    import shutil

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("flows_day1", "flows_day2"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    shutil.copy(os.path.join(small_dir, "flows_day1.parquet"), os.path.join(folder, "flows_day3.parquet"))
    files = cap.capture_files(spark, folder)
    table = {tuple(r) for r in cap.schema_report_table(spark, files).collect()}
    assert table == set(cap.schema_report(files)) and len(table) == 3 * 52


def _copy_with(source: str, target, column: str | None = None, change=None) -> None:
    """Write one capture's rows, with one column changed by the test, as a capture file."""
    table = pq.read_table(source)
    if column:
        at = table.schema.get_field_index(column)
        values = [change(v) for v in table[column].to_pylist()]
        table = table.set_column(at, table.schema.field(at), pa.array(values, table.schema.field(at).type))
    target.parent.mkdir(exist_ok=True)
    pq.write_table(table, target)


def test_a_rewritten_capture_gives_its_new_rows_even_if_none_is_usable(spark, small_dir, tmp_path):
    day, folder = f"{small_dir}/flows_day1.parquet", tmp_path / "in"
    _copy_with(day, folder / "flows_day1.parquet")
    assert captures.clean_flows(spark, str(folder)).count() > 0
    _copy_with(day, folder / "flows_day1.parquet", "idle_mean", lambda v: None)
    assert captures.clean_flows(spark, str(folder)).count() == 0


def test_victims_are_ranked_and_windows_overlap_both_ways(spark, small_dir):
    flows = captures.clean_flows(spark, small_dir).select("destination_ip", "label", "attack_type", "flow_start").collect()
    load = Counter(f.destination_ip for f in flows)
    for r in captures.victim_load(spark, small_dir).collect():
        assert (r.n, r.rank) == (load[r.destination_ip], 1 + sum(n > r.n for n in load.values()))
        assert r.attacks == sum(f.label for f in flows if f.destination_ip == r.destination_ip)
        assert r.load_share == pytest.approx(r.n / len(flows))
    windows = {(r.attack_type, r.flow_date): r for r in captures.attack_window_profile(spark, small_dir).collect()}
    assert sum(r.attack_share for r in windows.values()) == pytest.approx(1)
    for (kind, day), r in windows.items():
        starts = [f.flow_start for f in flows if f.label and f.attack_type == kind and f.flow_start.date() == day]
        assert (r.first_start, r.last_start, r.n) == (min(starts), max(starts), len(starts))
        assert r.overlaps == sorted(
            k for (k, d), o in windows.items()
            if d == day and k != kind and o.first_start <= r.last_start and o.last_start >= r.first_start
        )
