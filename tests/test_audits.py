"""Audits: operators against plain Python and pandas on small made-up rows, and laws of the jobs' results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowsieve.operators import audit
from flowsieve.operators.running import running_sums


def test_running_sums_cross_ranges(spark):
    rows = [(g, i, (i * 7) % 5) for g in "ab" for i in range(300)]
    found = running_sums(spark.createDataFrame(rows, "g string, i int, x long").repartition(4), [F.desc("i")], {"up_to": "x"}, by=("g",)).collect()
    assert len(found) == 600 and all(r.up_to == sum((i * 7) % 5 for i in range(r.i, 300)) for r in found)


def test_rank_correlation_equals_pandas_with_ties_and_a_constant(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(x := draw.choice([0.0, -0.0, draw.gauss(0, 1)]), int(x * 3) + draw.randrange(3), draw.randrange(1 << 40), 7) for _ in range(900)]
    frame = spark.createDataFrame(rows, "x double, y int, z long, same int").repartition(3)
    columns = ["x", "y", "z", "same"]
    expected = pd.DataFrame(rows, columns=columns).replace(-0.0, 0.0).rank().corr()
    for share in (audit.COMMON_SHARE, 0.1, 2):  # all, some and no values joined by broadcast
        monkeypatch.setattr(audit, "COMMON_SHARE", share)
        found = {(r.feature_a, r.feature_b): r.correlation for r in audit.rank_correlation(frame, columns).collect()}
        assert list(found) == list(combinations(columns, 2))
        for (a, b), value in found.items():
            assert value is None if "same" in (a, b) else value == pytest.approx(expected[a][b], abs=1e-6)
    stretched = audit.rank_correlation(frame.withColumn("x", F.exp("x")), columns)
    assert {(r.feature_a, r.feature_b): r.correlation for r in stretched.collect()} == found
    for n in (0, 1):
        assert [r.correlation for r in audit.rank_correlation(frame.limit(n), ["x", "y"]).collect()] == [None]


def test_leaked_rows_are_counted_once_whatever_training_repeats(spark):
    kind = "attack_type string, label int, prediction double, x double, y int"
    train = spark.createDataFrame([(0.0, 1), (0.0, 1), (2.0, 2)], "x double, y int")
    test = spark.createDataFrame([
        ("syn", 1, 1.0, -0.0, 1), ("syn", 1, 1.0, 0.0, 1), ("syn", 1, 0.0, 2.0, 2), ("syn", 1, 0.0, 2.0, 1), ("benign", 0, 0.0, 5.0, 5), ("udp", 1, 1.0, 2.0, 2),
    ], kind)
    expected = {("syn", 4, 3, 0.75, 2 / 3, 0.0), ("benign", 1, 0, 0.0, None, 1.0), ("udp", 1, 1, 1.0, 1.0, None)}
    assert {tuple(r) for r in audit.leaked_rows(train, test, ["x", "y"]).collect()} == expected
    assert {tuple(r) for r in audit.leaked_rows(train.union(train), test, ["x", "y"]).collect()} == expected


def test_blocklist_equals_brute_force(spark):
    draw = random.Random(8)
    days = [[("hot" if draw.random() < 0.3 else f"s{draw.randrange(n)}", int(draw.random() < 0.6)) for _ in range(2000)] for n in (400, 600)]
    frames = [spark.createDataFrame(d, "source_ip string, label int").repartition(3) for d in days]
    first, second = (Counter(d) for d in days)
    listed = sorted({s for s, label in days[0] if label}, key=lambda s: (-first[s, 1], s))
    expected, stopped, lost = [], 0, 0
    attacks = sum(label for _, label in days[1])
    for i, s in enumerate(listed, 1):
        stopped, lost = stopped + second[s, 1], lost + second[s, 0]
        expected.append((i, s, first[s, 1], first[s, 0], second[s, 1], second[s, 0], stopped / attacks, lost / (2000 - attacks)))
    assert sorted(tuple(r) for r in audit.source_blocklist(*frames).collect()) == expected
    alone = audit.source_blocklist(frames[0], frames[1].limit(0)).collect()
    assert len(alone) == len(listed) and all(r.stopped_share is None and r.lost_share is None for r in alone)
    assert audit.source_blocklist(frames[0].limit(0), frames[1]).count() == 0
