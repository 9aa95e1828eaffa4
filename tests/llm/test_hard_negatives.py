"""Hard negatives against a plain loop over all pairs, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvforge.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank long"


def plain_negatives(rows, every):
    """The same by looking at every pair."""
    usable = {i: (label, np.floor(np.array(v, np.float32).astype(float) * 256)) for i, v, label in rows}
    out = []
    for a in sorted(usable):
        if a % every:
            continue
        label, own = usable[a]
        pairs = [(-int(own @ v), i, l) for i, (l, v) in usable.items() if i != a and len(v) == len(own)]
        pairs.sort()
        for falling, positive, _ in [p for p in pairs if p[2] == label][:5]:
            near = [p for p in pairs if p[2] != label and 50 * -falling <= 100 * -p[0] <= 95 * -falling][:3]
            out += [(a, positive, rank, p[1], -falling, -p[0]) for rank, p in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [64, 8192])
def test_every_window_holds_the_first_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", block // 4)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 8)).round(1)  # rounded, so that many scores tie
    vectors[100:180] = vectors[3]
    vectors[200:240] = 0
    labels = rng.choice([0, 0, 0, 1, 2, 3], 700)  # one label holds half of the rows
    labels[650] = 9  # the only row of its label
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(700 + i, [float(i), 1.0], i % 2) for i in range(20)] + [(-10, vectors[5].tolist(), 0)]
    unusable = [
        (1000, None, 1), (1010, [1.0] * 8, None), (None, [1.0] * 8, 1),
        (1020, [float("nan")] * 8, 1), (1030, [float("inf")] * 8, 2), (1040, [None, *[1.0] * 7], 1),
    ]
    table = [(*r, "clash", 7) for r in rows + unusable + rows[:5]]
    df = spark.createDataFrame(table, SCHEMA).repartition(5)
    got = negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 10)
    assert negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_large_components_keep_exact_scores(spark):
    rows = [(0, [3000.5, 1.0], 1), (10, [3000.25, 2.0], 1), (11, [2000.0, 3.0], 2), (12, [2900.0, -1.0], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows, 10)


def test_anchors_repeated_for_every_block_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 16)
    rows = [(i, [float(i % 7), 1.0], i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [dims" in plan and "BroadcastHashJoin [dims" not in plan
