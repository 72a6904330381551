"""The edit join on lines against plain edit distances over all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cartpulse.llm import linking, near_lines
from cartpulse.llm.wordhash import Words

SCHEMA = "doc_id bigint, text string, repeated string"


def distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng: random.Random, words: list, edits: int) -> list:
    words = list(words)
    for _ in range(edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = [rng.randrange(9)] * rng.randrange(2)
    return words


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_distance_and_shared_keys(edits):
    rng = random.Random(edits)
    for _ in range(800):
        a = [rng.randrange(9) for _ in range(rng.randrange(8, 20))]
        b = edited(rng, a, rng.randrange(6))
        near = distance(a, b) <= edits
        assert near_lines.within(np.array(a, np.uint64), np.array(b, np.uint64), edits) == near
        if near:
            lines = near_lines.Words(np.array(a + b, np.uint64), np.array([0, len(a), len(a) + len(b)]))
            own, probes = near_lines.segment_keys(lines, edits)
            every = [set(own[i]) | set(probes[i]) for i in (0, 1)]
            assert every[0] & set(own[1]) or every[1] & set(own[0])


@pytest.mark.parametrize("block", [2048, 5])
def test_repeated_lines_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_lines, "BLOCK", block)
    rng = random.Random(7)
    bases = [[rng.randrange(9) for _ in range(14)] for _ in range(6)]
    docs = {i: [" ".join(map(str, edited(rng, rng.choice(bases), rng.randrange(5)))) for _ in range(3)] + ["short", ""] for i in range(30)}
    lines = [(i, n, tuple(x.split())) for i, d in docs.items() for n, x in enumerate(d) if x]
    distinct = sorted({x for *_, x in lines})
    group = {x: x for x in distinct}
    for a in distinct:
        for b in distinct:
            if a < b and min(len(a), len(b)) >= 10 and distance(a, b) <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    seen, expected = {}, {i: [0, 0, []] for i in docs}
    for i, n, x in lines:
        if (first := seen.setdefault(group[x], (i, n, x)))[:2] != (i, n):
            expected[i][0 if first[2] == x else 1] += 1
            expected[i][2].append(n)
    rows = spark.createDataFrame([(i, "\n".join(d), "clash") for i, d in docs.items()], SCHEMA).repartition(4)
    assert {r.doc_id: [r.n_copied, r.n_edited, r.repeated] for r in near_lines.repeated_lines(rows).collect()} == expected
    kept = {r.doc_id: r.text for r in near_lines.without_repeated_lines(rows).collect()}
    left = {i: [x for n, x in enumerate(d) if n not in expected[i][2]] for i, d in docs.items()}
    assert kept == {i: "\n".join(d) for i, d in left.items() if any(d)}


def limit(a: list, b: list) -> int:
    return max(2, max(len(a), len(b)) // 10)


def test_long_lines_with_a_tenth_changed_share_a_key():
    rng = random.Random(11)
    for _ in range(1500):
        a = [rng.randrange(50) for _ in range(rng.randrange(25, 130))]
        b = list(a)
        step = rng.uniform(8, 13)
        for k in range(len(a) // 10, 0, -1):  # evenly spread edits leave the shortest runs
            at = min(int(k * step), len(b) - 1)
            b[at : at + rng.randrange(2)] = [rng.randrange(50)] * rng.randrange(2)
        lines = near_lines.Words(np.array(a + b, np.uint64), np.array([0, len(a), len(a) + len(b)]))
        apart = distance(a, b)
        assert near_lines.within(lines.codes[: len(a)], lines.codes[len(a) :], limit(a, b)) == (apart <= limit(a, b))
        if apart <= limit(a, b):
            line, key = near_lines.line_keys(lines, 2, 10)
            assert set(key[line == 0]) & set(key[line == 1])


@pytest.mark.parametrize("block", [2048, 7])
def test_long_lines_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_lines, "BLOCK", block)
    rng = random.Random(13)
    bases = [[rng.randrange(200) for _ in range(n)] for n in (26, 29, 31, 40, 57, 90, 140)]
    lines = [edited(rng, base, rng.randrange(2 * limit(base, base) + 3)) for base in bases for _ in range(12)]
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if group[i] != group[j] and distance(a, b) <= limit(a, b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(map(str, x)), "") for i, x in enumerate(lines)], SCHEMA).repartition(4)
    found = {r.doc_id for r in near_lines.repeated_lines(docs).collect() if r.repeated}
    assert found == {i for i, g in enumerate(group) if g != i}
    assert any(distance(lines[i], lines[group[i]]) > 2 for i in found)


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", "x"), (None, "same words here", None), (None, "same words here", None), (3, "same  words\there\n\n", None), (4, "same words here", None), (4, "same words here", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = near_lines.without_repeated_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "same words here"), (0, "same words here"), (1, ""), (2, ""), (3, "same  words\there\n\n")]
    assert near_lines.without_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("band", near_lines.BANDS)
def test_banded_distance_equals_the_distance_of_single_pairs(band):
    chance, sequences = random.Random(band), []
    for _ in range(400):
        words = chance.choice([2, 5, 50])
        a = [chance.randint(1, words) for _ in range(chance.randint(0, 90))]
        b = a[:]
        for _ in range(chance.randint(0, band + 4)):
            at = chance.randint(0, len(b))
            b[at : at + chance.randint(0, 1)] = [chance.randint(1, words)] * chance.randint(0, 1)
        sequences += [a, b]
    lines = Words(np.array([word for s in sequences for word in s], np.uint64), np.append(0, np.cumsum([len(s) for s in sequences])))
    a = np.arange(0, len(sequences), 2)
    edits = np.array([chance.randint(0, band) for _ in a])
    usable = np.abs(lines.counts[a] - lines.counts[a + 1]) <= edits
    a, edits = a[usable], edits[usable]
    codes = [lines.codes[lines.first[i] : lines.first[i + 1]] for i in range(len(sequences))]
    expected = [near_lines.within(codes[i], codes[i + 1], int(n)) for i, n in zip(a, edits, strict=True)]
    assert 0 < sum(expected) < len(expected)
    assert near_lines.banded(lines, a, a + 1, edits, band).tolist() == expected


def test_keys_are_shuffled_in_packs_and_meet_whole(spark):
    chance = np.random.default_rng(5)
    key, node = chance.integers(0, 2**64, 300, np.uint64).repeat(3), chance.integers(0, 4, 900).astype(np.uint64)
    key[::7] = chance.integers(0, 2**64, len(key[::7]), np.uint64)
    halves = [linking.packed([(key[i::2], node[i::2])], 4) for i in (0, 1)]
    assert [half.num_rows for half in halves] == [4, 4]
    met = linking.meeting(spark.createDataFrame(pa.Table.from_batches(halves))).collect()
    nodes = {}
    for k, n in zip(key.view(np.int64).tolist(), node.tolist(), strict=True):
        nodes.setdefault(k, set()).add(n)
    assert sorted(map(tuple, met)) == sorted((k, n) for k, found in nodes.items() if len(found) > 1 for n in found)


def test_lines_that_only_share_a_passage_need_no_edit_distance(monkeypatch):
    compared, banded = [], near_lines.banded
    monkeypatch.setattr(near_lines, "banded", lambda lines, a, *rest: compared.extend(a) or banded(lines, a, *rest))
    passage = " ".join(f"shared{i}" for i in range(10))
    texts = [f"{passage} " + " ".join(f"own{n}_{i}" for i in range(30)) for n in range(40)]
    texts.append(texts[0].replace("own0_7 ", "other ").replace("own0_9 ", ""))
    a, b = np.triu_indices(len(texts), 1)
    near = near_lines.verified(2)(pa.table({"line": texts}))(a, b)
    assert list(zip(a[near], b[near], strict=True)) == [(0, 40)]
    assert len(compared) < 10


def test_near_lines_with_most_words_in_place_need_no_edit_table(monkeypatch):
    compared, banded = [], near_lines.banded
    monkeypatch.setattr(near_lines, "banded", lambda lines, a, *rest: compared.extend(a) or banded(lines, a, *rest))
    words = [f"word{i}" for i in range(40)]
    replaced = [f"other{i}" if i in (3, 17, 30) else word for i, word in enumerate(words)]
    shorter = replaced[:9] + replaced[10:]
    table = pa.table({"line": [" ".join(x) for x in (words, replaced, shorter)]})
    assert near_lines.verified(2)(table)(np.array([0, 0, 1]), np.array([1, 2, 2])).tolist() == [True] * 3
    assert compared == []


def test_lines_found_near_place_by_place_are_near():
    chance, sequences = random.Random(3), []
    for _ in range(600):
        words = chance.choice([2, 5, 50])
        a = [chance.randrange(words) for _ in range(chance.randrange(6, 40))]
        sequences += [a, edited(chance, a, chance.randrange(6))]
    lines = Words(np.array([word for s in sequences for word in s], np.uint64), np.append(0, np.cumsum([len(s) for s in sequences])))
    a = np.arange(0, len(sequences), 2)
    edits = np.array([chance.randrange(6) for _ in a])
    near = np.array([distance(sequences[i], sequences[i + 1]) <= n for i, n in zip(a, edits, strict=True)])
    found = near_lines.surely_near(lines, a, a + 1, edits)
    assert near[found].all()
    assert found.sum() > near.sum() // 2
