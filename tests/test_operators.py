"""Operators on small rows built by the tests, including the awkward ones: NULL, NaN,
-0.0, infinities, padded labels, absent classes and tied scores."""

from __future__ import annotations

import math
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowsieve.operators import evaluate as ev
from flowsieve.operators import experiments, prepare
from flowsieve.operators.features import assemble_features, fit_scaler
from flowsieve.operators.sampling import assign_split, sample_fraction
from flowsieve.sources import captures as cap


def test_mixed_file_schemas_are_read_per_file_and_widened(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(pa.table({"a": pa.array([1, 2], pa.int16()), "b": pa.array([1.5, 2.5], pa.float32())}), f"{folder}/one.parquet")
    pq.write_table(pa.table({"b": pa.array([3.25], pa.float64()), "a": pa.array([3], pa.int64())}), f"{folder}/two.parquet")
    df = cap.ingest_captures(spark, folder, expected=(("a", "int"), ("b", "float")))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [("a", "bigint"), ("b", "double")]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 1.5), (2, 2.5), (3, 3.25)]


def test_empty_folder_fails_clearly(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(FileNotFoundError):
        cap.capture_files(spark, folder)


def test_file_missing_a_column_fails_before_ingest(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(pa.table({"a": [1]}), f"{folder}/one.parquet")
    pq.write_table(pa.table({"a": [2], "b": [1.0]}), f"{folder}/two.parquet")
    with pytest.raises(ValueError, match="missing"):
        cap.ingest_captures(spark, folder, expected=(("a", "int"), ("b", "float")))


def test_union_by_name_rejects_a_missing_column(spark):
    with pytest.raises(Exception):
        cap.union_by_name([spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(1, 2)], "a int, b int")]).collect()


def test_harmonize_wraps_wide_counters_and_truncates_whole_doubles(spark):
    df = spark.createDataFrame(
        [(2.0, 2**32 + 5), (2.7, 3_000_000_000), (None, None), (-9.0e12, -1)],
        "fwd_header_length double, fwd_act_data_packets bigint",
    )
    out = cap.harmonize_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "int"]
    assert [tuple(r) for r in out.collect()] == [(2, 5), (2, 3_000_000_000 - 2**32), (None, None), (-9_000_000_000_000, -1)]


def test_drop_missing_keeps_infinities(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),)], "x double")
    kept = sorted(r.x for r in prepare.drop_missing(df).collect())
    assert kept == [float("-inf"), 1.0, float("inf")]
    assert prepare.drop_missing(prepare.drop_missing(df)).count() == 3


def test_drop_duplicates_equates_nan_and_signed_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),)], "x double")
    assert prepare.drop_duplicates(df).count() == 2


def test_labels_trim_only_spaces_and_the_two_encodings_differ(spark):
    # Label spellings made up for the test, untidy in the ways meters write them.
    raw = ["BENIGN", "  benign  ", "\tbenign\t", "Syn", "syn", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "i int, class_label string")
    out = prepare.encode_one_vs_rest(
        prepare.encode_attack_label(prepare.normalize_label(df)), out="ovr"
    ).orderBy("i").collect()
    assert [r.label for r in out] == [0, 0, 1, 1, 1, 1]
    assert [r.ovr for r in out] == [0, 0, 0, 1, 0, 0]
    assert out[2].attack_type == "\tbenign\t"


def test_scaler_divides_by_sample_deviation_and_zeroes_constants(spark):
    df = assemble_features(spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double"), ["a", "b"])
    model = fit_scaler(df)
    assert list(model.std.toArray()) == [1.0, 0.0]
    scaled = sorted(tuple(r.features.toArray()) for r in model.transform(df).collect())
    assert scaled == [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]


def _pred(spark, pairs):
    return spark.createDataFrame(pairs, "label int, prediction double")


def test_metrics_when_a_class_is_never_predicted(spark):
    m = ev.evaluate(_pred(spark, [(0, 0.0), (1, 0.0), (1, 0.0), (0, 0.0)])).first()
    assert m.accuracy == 0.5
    assert m.weighted_precision == pytest.approx(0.25)
    assert m.weighted_recall == pytest.approx(0.5)
    assert m.weighted_f1 == pytest.approx(1 / 3)


def test_confusion_matrix_keeps_a_class_that_is_never_actual(spark):
    cells = {(r.label, r.prediction): r.n for r in ev.confusion_matrix(_pred(spark, [(1, 0.0), (1, 1.0), (1, 1.0)])).collect()}
    assert cells == {(0, 0.0): 0, (0, 1.0): 0, (1, 0.0): 1, (1, 1.0): 2}


def _expand(spark, cells):
    parts = [spark.range(n).select(F.lit(a).alias("label"), F.lit(float(p)).alias("prediction")) for a, p, n in cells]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_classification_report_reproduces_published_figures(spark):
    pred = _expand(spark, [(0, 0, 18498), (0, 1, 267), (1, 0, 306), (1, 1, 65790)])
    rows = {r.row: r for r in ev.classification_report(pred).collect()}
    assert rows["0"].precision == pytest.approx(0.983727, abs=1e-6)
    assert rows["1"].recall == pytest.approx(0.995370, abs=1e-6)
    assert rows["macro avg"].f1 == pytest.approx(0.990206, abs=1e-6)
    assert rows["weighted avg"].precision == pytest.approx(0.993253, abs=1e-6)
    assert rows["accuracy"].f1 == pytest.approx(0.993248, abs=1e-6)
    assert rows["accuracy"].precision is None and rows["accuracy"].support == 84861
    summary = {r.metric: r.value for r in ev.metrics_summary(pred).collect()}
    assert summary == {"accuracy": 0.9932, "weighted_precision": 0.9933, "weighted_recall": 0.9932, "weighted_f1": 0.9933}


TIED = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (1, 0.6), (0, 0.4), (1, 0.3), (0, 0.1)]


def test_roc_with_a_tie(spark):
    scored = spark.createDataFrame(TIED, "label int, score double")
    points = sorted(((r.threshold, r.fpr, r.tpr) for r in ev.roc_curve(scored).collect()), reverse=True)
    thresholds = [p[0] for p in points]
    assert thresholds == [math.inf, 0.9, 0.7, 0.6, 0.4, 0.3, 0.1]
    assert points[3] == (0.6, pytest.approx(1 / 3), pytest.approx(4 / 5))
    assert ev.roc_auc(scored).first().auc == pytest.approx(25 / 30)
    full = ev.roc_curve(scored, drop_intermediate=False).count()
    assert full == 8


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_running_totals_over_many_score_ranges_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(int(rnd.random() < 0.4 + 0.2 * (s > 0.5)), s) for s in (round(rnd.random(), 2) for _ in range(600))]
    scored = spark.createDataFrame(rows, "label int, score double")
    counts = ev.score_counts(scored)
    one = {r.score: (r.tp, r.fp) for r in ev.running_totals(counts).collect()}
    many = {r.score: (r.tp, r.fp) for r in ev.running_totals(counts, rows_per_bucket=7).collect()}
    assert one == many
    assert ev.roc_auc(scored).first().auc == pytest.approx(_brute_auc(rows), abs=1e-12)
    approx = ev.approx_roc_auc(scored, bins=1000).first()
    assert approx.n == 600 and abs(approx.auc - _brute_auc(rows)) < 0.005


def test_roc_auc_is_null_with_one_class(spark):
    assert ev.roc_auc(spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, score double")).first().auc is None


def test_split_is_disjoint_complete_and_independent_of_partitioning(spark):
    df = spark.range(2000).select(F.concat(F.lit("f"), F.col("id").cast("string")).alias("flow_id"))
    a = {(r.flow_id, r.split) for r in assign_split(df).collect()}
    b = {(r.flow_id, r.split) for r in assign_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 2000
    share = sum(1 for _, s in a if s == "train") / 2000
    assert 0.75 < share < 0.85


def test_samples_nest(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("flow_id"))
    small = {r.flow_id for r in sample_fraction(df, 0.1).collect()}
    large = {r.flow_id for r in sample_fraction(df, 0.3).collect()}
    assert small <= large and 0.25 < len(large) / 3000 < 0.35


def test_speedup_and_efficiency_reproduce_published_figures(spark):
    # Four published sweep timings, plus made-up rows: a logged copy, a failed run and a
    # second experiment whose runs are out of fraction order.
    runs = spark.createDataFrame(
        [(1, "sweep", 0.25, 4, 30.08), (2, "sweep", 0.5, 4, 30.44), (3, "sweep", 0.75, 4, 28.11),
         (4, "sweep", 1.0, 4, 29.79), (4, "sweep", 1.0, 4, 29.79), (5, "other", 0.5, 4, None), (6, "other", 0.25, 4, 10.0)],
        "run_id bigint, experiment string, fraction double, cores int, seconds double",
    )
    out = {r.run_id: r for r in experiments.speedup_efficiency(runs).collect()}
    assert len(out) == 6
    assert [round(out[i].speedup, 2) for i in (1, 2, 3, 4)] == [1.00, 0.99, 1.07, 1.01]
    assert [round(out[i].efficiency, 2) for i in (1, 2, 3, 4)] == [0.25, 0.25, 0.27, 0.25]
    assert out[5].speedup is None and out[6].speedup == 1.0


def test_stored_row_split_splits_identical_rows_and_ignores_partitioning(spark):
    from flowsieve.operators.sampling import stored_row_split, with_row_identity

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(pa.table({"x": [1.0] * 2000, "class_label": ["Syn"] * 2000}), f"{folder}/same.parquet")
    scan = with_row_identity(spark.read.parquet(f"{folder}/same.parquet"))
    train, test = stored_row_split(scan)
    assert train.count() + test.count() == 2000
    assert 0.75 < train.count() / 2000 < 0.85
    again, _ = stored_row_split(with_row_identity(spark.read.parquet(f"{folder}/same.parquet")).repartition(7))
    assert again.count() == train.count()
