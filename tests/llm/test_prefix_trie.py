"""The prefix trie against one built from nested lists of turns."""

import hashlib
import random
import re

import pytest

from cartpulse.llm import prefix_trie as module
from cartpulse.llm.prefix_trie import ends_digests, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth int"


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node as (conv_id, depth, parent's conv_id, members, children, leaves, saved words, digest of the ids that end there)."""
    prefixes: dict[tuple, list[int]] = {}
    for i, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            prefixes.setdefault(tuple(turns[:d]), []).append(i)
    below = lambda p: [q for q in prefixes if q[: len(p)] == p]
    out = []
    for p, ids in prefixes.items():
        under = below(p)
        leaves = sum(not any(len(r) == len(q) + 1 and r[:-1] == q for r in under) for q in under)
        saved = sum((len(prefixes[q]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", q[-1][1])) for q in under if q)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(p))
        out.append((ids[0], len(p), prefixes[p[:-1]][0] if p else None, len(ids), sum(len(q) == len(p) + 1 for q in under), leaves, saved, ends))
    return sorted(out, key=repr)


def nodes_of(trie) -> list[tuple]:
    empty = hashlib.sha256(b"").hexdigest()
    rows = trie.nodes.join(ends_digests(trie.ends), "node", "left").collect()
    return sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_words, r.ends_sha256 or empty) for r in rows), key=repr)


@pytest.mark.parametrize("shard", [1, 7, 4096])
def test_matches_nested_lists(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD", shard)
    rng = random.Random(shard)
    said = ["", "a b", "a  b", "é\x85x y\x0bz", "c " * 40]
    conversations = {i: [(rng.choice(["user", "bot"]), rng.choice(said)) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for i in range(-3, 120)}
    for i in range(20, 60):  # many copies of one conversation, some going on
        conversations[i] = [("user", "hello there"), ("bot", "yes")] + [("user", str(i % 3))] * (i % 2)
    rows = [(i, d, role, text or None, "x", 9) for i, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    trie = prefix_trie(turns, spark.createDataFrame([(i,) for i in conversations], "conv_id bigint"))
    expected = sorted(((*n[:-1], hashlib.sha256(n[-1].encode()).hexdigest()) for n in by_hand(conversations)), key=repr)
    assert nodes_of(trie) == expected


def test_odd_rows(spark):
    turns = spark.createDataFrame([(1, None, None, "first", "", 0), (1, 0, "u", None, "", 0), (1, 0, "u", None, "", 0), (None, 0, "u", "lost", "", 0)], SCHEMA)
    got = nodes_of(prefix_trie(turns))
    assert [n[:7] for n in got] == [(1, 0, None, 1, 1, 1, 0), (1, 1, 1, 1, 1, 1, 0), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0)]
    assert nodes_of(prefix_trie(turns.limit(0))) == []
