"""Exact duplicates against a dictionary of texts."""

import hashlib
import random

import pytest

from cartpulse.llm.digest_runs import exact_duplicates

SCHEMA = "doc_id bigint, text string, digest string, run int"


@pytest.fixture(params=[4, 10_000])
def batch_rows(spark, request):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("partitions", [1, 20])
def test_matches_a_dictionary(spark, batch_rows, partitions):
    rng = random.Random(partitions)
    docs = {i: rng.choice([None, "", "a", "a ", "A", "é", "x" * 50_000, f"own {i}", "hot", "hot", "hot"]) for i in range(-5, 300)}
    groups: dict[str, list[int]] = {}
    for i, text in docs.items():
        groups.setdefault(text or "", []).append(i)
    got = exact_duplicates(spark.createDataFrame([(i, t, "clash", 1) for i, t in docs.items()], SCHEMA).repartition(partitions), fan_in=2).collect()
    expected = {(i, max(g := groups[t or ""]), len(g), i == max(g), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in docs.items()}
    assert len(got) == len(docs) and {tuple(r) for r in got} == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a", "", 0), (None, "b", "", 0), (4, "a", "", 0), (4, "a", "", 0)], SCHEMA)
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()), key=repr)
    assert got == [(4, 4, 3, True), (4, 4, 3, True), (None, 4, 3, False), (None, None, 1, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0
