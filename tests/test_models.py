"""Invariants of the model jobs on the smallest data folder.

Trained values depend on the data and on partitioning, so these tests assert laws, not
numbers: holdout accuracy beats the majority class, probabilities are consistent with the
prediction, importances form a distribution, and a reloaded model scores identically.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowsieve.plans import training
from flowsieve.plans.common import prepare


def _majority_share(df):
    counts = [r.n for r in df.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()]
    return max(counts) / sum(counts)


def _accuracy(df):
    return df.where(F.col("label") == F.col("prediction")).count() / df.count()


@pytest.mark.parametrize(
    "job",
    ["train_random_forest", "train_logistic_regression", "train_decision_tree", "train_gbt"],
)
def test_classifiers_beat_the_majority_class_and_agree_with_their_probabilities(spark, data_root, job):
    # The one-attack extract leaves a couple of dozen test rows at the smallest scale, too few
    # for the accuracy law, so the classifiers are checked one scale up.
    scored = getattr(training, job)(spark, str(data_root / "sf0.01")).cache()
    assert scored.columns == ["label", "prediction", "attack_probability"]
    assert _accuracy(scored) > _majority_share(scored)
    bad = scored.where(
        (F.col("attack_probability") < 0) | (F.col("attack_probability") > 1)
        | ((F.col("attack_probability") > 0.5) != (F.col("prediction") == 1.0))
    ).count()
    assert bad == 0


def test_scored_flows_have_consistent_votes_and_probabilities(spark, small_dir):
    rows = training.score_flows(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert sum(r.probability) == pytest.approx(1.0)
        assert sum(r.raw_prediction) == pytest.approx(20.0)
        assert r.prediction == (1.0 if r.probability[1] > r.probability[0] else 0.0)


def test_importances_form_a_distribution_and_constants_get_none(spark, small_dir):
    imp = {r.feature: r.importance for r in training.feature_importance(spark, small_dir).collect()}
    assert len(imp) == 45
    assert sum(imp.values()) == pytest.approx(1.0)
    assert min(imp.values()) >= 0
    assert imp["bwd_psh_flags"] == 0 and imp["fwd_urg_flags"] == 0
    top = training.top_features(spark, small_dir).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 16))
    assert all(a.importance >= b.importance for a, b in zip(top, top[1:]))
    assert min(r.importance for r in top) >= sorted(imp.values())[-16]


def test_reloaded_model_scores_the_test_side_identically(spark, small_dir):
    cells = training.save_load_model(spark, small_dir).collect()
    assert sum(r.n for r in cells) == prepare(spark, small_dir, "test").test.count() > 0


def test_main_job_reports_four_sane_metrics(spark, small_dir):
    m = {r.metric: r.value for r in training.detect_attacks_forest(spark, small_dir).collect()}
    assert set(m) == {"accuracy", "weighted_precision", "weighted_recall", "weighted_f1"}
    assert all(0 <= v <= 1 for v in m.values())
    assert m["weighted_recall"] == pytest.approx(m["accuracy"])


def test_forest_roc_runs_from_origin_to_one(spark, small_dir):
    pts = sorted(((r.threshold, r.fpr, r.tpr) for r in training.roc_curve_forest(spark, small_dir).collect()), reverse=True)
    assert pts[0] == (float("inf"), 0.0, 0.0)
    assert pts[-1][1] == 1.0 and pts[-1][2] == 1.0
    assert all(a[1] <= b[1] and a[2] <= b[2] for a, b in zip(pts, pts[1:]))


def test_size_sweep_grows_and_times_every_fraction(spark, small_dir):
    rows = training.training_size_sweep(spark, small_dir).orderBy("fraction").collect()
    assert [r.fraction for r in rows] == [0.25, 0.5, 0.75, 1.0]
    assert all(a.train_rows <= b.train_rows for a, b in zip(rows, rows[1:]))
    assert all(r.seconds > 0 for r in rows)


def test_a_fixed_seed_and_layout_give_the_same_forest(spark, small_dir):
    a = training.feature_importance(spark, small_dir).orderBy("position").collect()
    b = training.feature_importance(spark, small_dir).orderBy("position").collect()
    assert [r.importance for r in a] == [r.importance for r in b]


def test_compared_models_all_beat_the_majority_class(spark, data_root):
    d = str(data_root / "sf0.01")
    _, test, _ = training.syn_split(spark, d)
    majority = _majority_share(test)
    rows = training.compare_models(spark, d).collect()
    assert sorted(r.model for r in rows) == ["Decision Tree", "Gradient Boosted Trees", "Logistic Regression", "Random Forest"]
    assert all(r.accuracy > majority and 0 <= r.f1 <= 1 for r in rows)
