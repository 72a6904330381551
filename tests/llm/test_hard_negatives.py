"""Hard negatives against scoring every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cartpulse.llm import hard_negatives as module
from cartpulse.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank int, v string"


def every_pair(rows, anchors, k=5):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, v, label in usable:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in usable if i != a)
        for minus, positive, _ in [s for s in scored if s[2] == label][:k]:
            band = [(i, -m) for m, i, other in scored if other != label and 80 * -minus <= 100 * -m <= 100 * -minus][:k]
            out += [(a, positive, rank, i, -minus, score) for rank, (i, score) in enumerate(band, 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_matches_scoring_every_pair(spark, monkeypatch, seed):
    monkeypatch.setattr(module, "BLOCK", 150)
    monkeypatch.setattr(module, "ANCHORS", 20)
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(8)]
    rows = []
    for i in range(700):
        centre, size = rng.choice(centres), rng.choice([0.05, 0.3, 1.0])
        v = [0.5] * 12 if i % 10 == 3 else [size * (c + rng.gauss(0, 0.5)) for c in centre]  # every tenth is the same vector
        rows.append((i, v, rng.randint(0, 3), 0, ""))
    rows += [(800, None, 1, 0, ""), (810, [math.nan] * 12, 1, 0, ""), (820, [None] * 12, 1, 0, ""), (830, [math.inf] * 12, 1, 0, ""), (840, [0.1] * 12, None, 0, ""), (850, [0.0] * 12, 2, 0, "")]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = every_pair(rows, set(range(0, 900, 10)))
    assert len(expected) > 500 and sorted(map(tuple, got)) == expected


def test_odd_rows(spark):
    rows = [(0, [1.0, 1.0], 1, 0, ""), (0, [1.0, 1.0], 1, 0, ""), (1, [1.0, 1.0], 1, 0, ""), (2, [1.0], 2, 0, ""), (3, [0.9, 0.9], 2, 0, ""), (3, [0.9, 0.9], 2, 0, ""), (None, [1.0, 1.0], 2, 0, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") == 0).collect()))
    assert got == [(0, 1, 1, 3, 131072, 117760), (0, 1, 2, 3, 131072, 117760)]
    assert hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(vectors, F.lit(False)).count() == 0
