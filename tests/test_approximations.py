"""Jobs without an exact SQL answer, checked against brute force on the smallest folder."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flowsieve.operators.evaluate import approx_roc_auc, roc_auc
from flowsieve.plans import evaluation
from flowsieve.plans.common import cleaned
from flowsieve.operators.prepare import finite_flows
from flowsieve.schema import feature_columns


@pytest.fixture(scope="module")
def finite_rows(spark, small_dir):
    df = finite_flows(cleaned(spark, small_dir))
    cols = feature_columns(df.schema)
    data = np.array([[float(v) for v in r] for r in df.select(*cols).collect()])
    return cols, data


def test_quartiles_are_values_within_one_percent_of_their_rank(spark, small_dir, finite_rows):
    cols, data = finite_rows
    n = len(data)
    for r in evaluation.approx_feature_quantiles(spark, small_dir).collect():
        column = np.sort(data[:, r.position - 1])
        assert cols[r.position - 1] == r.feature
        assert r.q25 <= r.q50 <= r.q75
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert value in column
            lo, hi = np.searchsorted(column, value, "left"), np.searchsorted(column, value, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_scaled_features_are_values_over_sample_deviation(spark, small_dir, finite_rows):
    _, data = finite_rows
    std = data.std(axis=0, ddof=1)
    got = np.array(sorted(tuple(r.features) for r in evaluation.scale_features(spark, small_dir).collect()))
    want = np.where(std > 0, data / np.where(std > 0, std, 1.0), 0.0)
    want = np.array(sorted(tuple(row) for row in want))
    assert got.shape == want.shape
    assert np.allclose(got, want, rtol=1e-9, atol=1e-12)


def test_binned_auc_is_close_to_the_exact_pairwise_auc(spark, small_dir):
    rows = [(r.label, 1.0 / (1.0 + r.flow_duration / 1000.0)) for r in cleaned(spark, small_dir).select("label", "flow_duration").collect()]
    pos = np.array([s for y, s in rows if y == 1])
    neg = np.array([s for y, s in rows if y == 0])
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    exact = wins / (len(pos) * len(neg))
    got = evaluation.approx_roc_auc(spark, small_dir).first()
    assert got.n == len(rows)
    assert math.isclose(got.auc, exact, abs_tol=0.005)


def test_binned_auc_holds_for_a_rare_class_beside_a_heavily_tied_score(spark):
    rare = [(0, 0.5 + i * 1e-6) for i in range(1, 21)]
    tied = [(1, 0.5)] * 10_000
    spread = [(1, i / 9_980) for i in range(9_980)]
    scored = spark.createDataFrame(rare + tied + spread, "label int, score double")
    got = approx_roc_auc(scored).first()
    assert got.n == 20_000
    assert math.isclose(got.auc, roc_auc(scored).first().auc, abs_tol=0.005)


def test_binned_auc_of_one_class_is_null(spark):
    got = approx_roc_auc(spark.createDataFrame([(1, 0.5), (1, float("inf"))], "label int, score double")).first()
    assert got.auc is None and got.n == 2
