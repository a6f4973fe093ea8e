"""Property tests: evaluation laws on random small inputs built by hypothesis."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowsieve.operators import evaluate as ev

pairs = st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0])), min_size=2, max_size=40)
labelled = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2)), min_size=1, max_size=40)
fast = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@fast
@given(rows=pairs)
def test_auc_is_the_share_of_correctly_ordered_pairs(spark, rows):
    scored = spark.createDataFrame(rows, "label int, score double")
    got = ev.roc_auc(scored).first().auc
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        assert got is None
        return
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)))
    curve = sorted(((r.threshold, r.fpr, r.tpr) for r in ev.roc_curve(scored).collect()), reverse=True)
    assert curve[0][1:] == (0.0, 0.0) and curve[-1][1:] == (1.0, 1.0)
    assert all(a[1] <= b[1] and a[2] <= b[2] for a, b in zip(curve, curve[1:]))


@fast
@given(rows=labelled)
def test_matrix_sums_to_rows_and_weighted_recall_is_accuracy(spark, rows):
    pred = spark.createDataFrame([(a, float(p)) for a, p in rows], "label int, prediction double")
    matrix = ev.confusion_matrix(pred).collect()
    classes = {a for a, _ in rows} | {p for _, p in rows}
    assert len(matrix) == len(classes) ** 2
    assert sum(r.n for r in matrix) == len(rows)
    m = ev.evaluate(pred).first()
    assert m.accuracy == pytest.approx(sum(a == p for a, p in rows) / len(rows))
    assert m.weighted_recall == pytest.approx(m.accuracy)
    assert 0.0 <= m.weighted_precision <= 1.0 and 0.0 <= m.weighted_f1 <= 1.0


labels = st.lists(st.text(alphabet=st.sampled_from(list("BeNiGnSyUDP \t\u00a0")), max_size=12), min_size=1, max_size=30)


@fast
@given(texts=labels)
def test_label_normalisation_ignores_case_and_is_idempotent(spark, texts):
    from flowsieve.functions.labels import attack_label, attack_type

    df = spark.createDataFrame([(t, t.upper(), t.lower()) for t in texts], "raw string, up string, low string")
    rows = df.select(
        attack_type("raw").alias("a"), attack_type("up").alias("b"), attack_type("low").alias("c"),
        attack_type(attack_type("raw")).alias("twice"), attack_label(attack_type("raw")).alias("label"),
    ).collect()
    for t, r in zip(texts, rows):
        assert r.a == r.b == r.c == r.twice == t.strip(" ").lower()
        assert r.label == (0 if t.strip(" ").lower() == "benign" else 1)
