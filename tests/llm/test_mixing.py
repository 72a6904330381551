"""Source targets against step-by-step sharing, and the copies taken."""

import random

import pytest

from cartpulse.llm.mixing import mix_plan, mixed, source_targets


def shared_out(sizes: list[int], weights: list[float]) -> list[float]:
    """Share 150% of the sizes by weight and give what exceeds a cap to the rest, until nothing does."""
    total, full = 1.5 * sum(sizes), [False] * len(sizes)
    while True:
        left = total - sum(2 * s for s, f in zip(sizes, full) if f)
        share = sum(w for w, f in zip(weights, full) if not f)
        targets = [2.0 * s if f else left * w / share for s, w, f in zip(sizes, weights, full)]
        over = [not f and t > 2 * s + 1e-9 for s, t, f in zip(sizes, targets, full)]
        if not any(over):
            return targets
        full = [f or o for f, o in zip(full, over)]


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    rows = [(f"s{i:02}" if i else None, rng.choice([0, 5, 100, 10000, 90000]), rng.choice([1.0, 2.0, 3.0])) for i in range(9)]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, source_size bigint, weight double")).collect()}
    assert [got[s] for s, *_ in rows] == pytest.approx(shared_out([r[1] for r in rows], [r[2] for r in rows]))


def test_taken_words_come_near_the_targets(spark):
    rows = [(i, "w " * (5 + i % 7), f"s{i % 2 if i % 9 else 2}", "x", "y") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, a string, b string")
    plan = mix_plan(docs)
    got = plan.selectExpr("source", "target", "size * copies AS taken", "copies").groupBy("source").agg({"target": "max", "taken": "sum", "copies": "max"}).collect()
    assert len(got) == 3 and all(abs(r["sum(taken)"] / r["max(target)"] - 1) < 0.05 and r["max(copies)"] <= 2 for r in got)
    assert sorted(plan.collect()) == sorted(mix_plan(docs.repartition(7)).collect())
    assert mixed(docs).count() == plan.agg({"copies": "sum"}).first()[0]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (None, "x y", None), (2, "x\x0by z", None), (2, "x\x0by z", None)], "doc_id bigint, text string, source string")
    got = mix_plan(docs).collect()
    assert sorted(r["size"] for r in got) == [0, 2, 3, 3] and {r.source_size for r in got} == {0, 8}
    assert mixed(docs).columns == docs.columns
    assert mix_plan(docs.limit(0)).count() == 0 and mixed(docs.where("doc_id = 1")).count() == 0
