"""Detectors in use: laws of their results, and operators against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from flowsieve.operators.features import feature_drift
from flowsieve.plans import training
from flowsieve.plans.common import  read_table
from flowsieve.sources.captures import harmonize_types

START = dt.datetime(2026, 3, 29, 1, 58)


def episodes(rows, gap):
    groups, out = {}, set()
    for victim, kind, label, source, start, packets in rows:
        if label:
            groups.setdefault((victim, kind), []).append((start, source, packets))
    for key, flows in groups.items():
        flows.sort()
        cuts = [0, *(i for i in range(1, len(flows)) if (flows[i][0] - flows[i - 1][0]).total_seconds() > gap), len(flows)]
        for a, b in zip(cuts, cuts[1:]):
            part = flows[a:b]
            out.add((*key, part[0][0], part[-1][0], len(part), len({s for _, s, _ in part}), sum(p for *_, p in part)))
    return out


def test_drift_equals_brute_force_and_ignores_the_order_of_days(spark):
    draw = random.Random(6)
    days = [[(draw.choice([0.0, -0.0, draw.gauss(m, 1)]), draw.randrange(n), 5) for _ in range(size)] for m, n, size in ((0, 9, 700), (0.5, 4, 300))]
    frames = [spark.createDataFrame(d, "x double, y int, same int").repartition(3) for d in days]
    found = {r.feature: r for r in feature_drift(*frames, ["x", "y", "same"]).collect()}
    back = {r.feature: r for r in feature_drift(*frames[::-1], ["x", "y", "same"]).collect()}
    for i, name in enumerate(["x", "y", "same"]):
        a, b = ([r[i] for r in d] for d in days)
        drift = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})
        assert found[name].position == i + 1
        assert found[name].drift == pytest.approx(drift) == pytest.approx(back[name].drift)
        assert found[name].mean_before == pytest.approx(sum(a) / len(a)) == pytest.approx(back[name].mean_after)
    empty = feature_drift(frames[0], frames[1].limit(0), ["x"]).first()
    assert (empty.mean_after, empty.drift) == (None, None) and empty.mean_before is not None
    nothing = feature_drift(frames[0].limit(0), frames[1].limit(0), ["x", "y"]).collect()
    assert sorted(tuple(r) for r in nothing) == [(1, "x", None, None, None), (2, "y", None, None, None)]


def test_untested_jobs_keep_their_laws(spark, small_dir):
    split = training.prepare_training_split(spark, small_dir)
    assert {r.n for r in split.select(F.size("features").alias("n")).distinct().collect()} == {45}
    report = {r.row: r for r in training.forest_classification_report(spark, small_dir).collect()}
    assert report["accuracy"].support == report["0"].support + report["1"].support == split.where("split = 'test'").count()
    days = training.train_day1_test_day2(spark, small_dir).collect()
    assert "portmap" in {r.attack_type for r in days} and all(r.flagged <= r.n for r in days)
    capped = {r.metric: r.value for r in training.capped_training_run(spark, small_dir).collect()}
    assert capped["train_rows"] <= 15_000 and capped["test_rows"] <= 5_000 and 0.5 < capped["accuracy"] <= 1
