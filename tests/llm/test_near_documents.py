"""Near-duplicate documents against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from cartpulse.llm import near_documents as near
from cartpulse.llm.linking import components

SCHEMA = "doc_id bigint, text string, component_id string"


def brute_force(docs: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in docs.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {k: k for k in docs}
    for a in sorted(docs):
        for b in sorted(docs):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in docs}


def edited_copies(seed: int, families: int, copies: int) -> dict[int, str]:
    """Made-up texts: per family one original and copies with some words replaced."""
    rng, docs = random.Random(seed), {}
    for _ in range(families):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 6, 40, 150]))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(7)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(5000)}"
            docs[len(docs) + 1] = " ".join(text)
    return docs


@pytest.mark.parametrize("block", [2048, 7])
def test_components_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    docs = edited_copies(block, families=12, copies=12)
    docs |= {900: None, 901: "", 902: " \n\t", 903: "One two", 904: "one  TWO", 905: "É x y z w", 906: "é x y z w"}
    rows = [(k, v, "clash") for k, v in docs.items()]
    got = near.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(docs, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = "a b c d e f"
    rows = [(5, text, None), (5, text, None), (None, text, None), (3, text, None)]
    got = near.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id or 0), r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (3, 3, True), (5, 3, False), (5, 3, False)]
    assert near.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}


def test_register_estimate_is_close_to_the_true_similarity():
    rng = np.random.default_rng(1)
    for shared in (0, 5000, 9000):
        pool = rng.integers(0, 2**64, 20000 - shared, dtype=np.uint64)
        a, b = np.unique(pool[:10000]), np.unique(pool[10000 - shared : 20000 - shared])
        got, used = near.estimate(near.registers(a), near.registers(b)[None], len(a), np.array([len(b)]))
        assert used[0] == 128 and abs(got[0] - shared / (20000 - shared)) < 0.15


def test_one_document_of_each_group_stays(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(base), "x"), (2, " ".join(["new", *base[1:]]), "y"), (3, "something else", "z"), (None, " ".join(base), None), (4, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).select("text", "doc_id", "component_id")
    kept = near.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4, None}
