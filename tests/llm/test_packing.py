"""Packing against the tokenizers library, and the rules that every packed sequence keeps."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartpulse.llm.packing import SMALLEST_GAP, Room, encoding, document_ids, pack, packed_group, vocabulary_ranks

TEXTS = [None, "", "a", "It's 1 test,  isn't it?\n\n", "é́ 数据 \x0b\x85 🙂", "x<|endoftext|> y", "<|endoftext|", " " * 5000, "word " * 9000, "aB" * 40_000]


def test_ids_are_those_of_the_tokenizers_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = encoding(vocabulary_ranks())
    for text in TEXTS:
        ids = np.frombuffer(document_ids(text, encoder), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("seed", range(5))
def test_room_finds_the_first_sequence_that_fits(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, 100) for _ in range(300)]
    room, free = Room(300, 100), [100] * 300
    for size in sizes:
        first = next(i for i, f in enumerate(free) if f >= size)
        assert room.take(size) == first
        free[first] -= size


@pytest.mark.parametrize("lengths", [[1], [1023] * 50, [600] * 101, [random.Random(i).randint(1, 1023) for i in range(3000)], list(range(1, 17))])
def test_groups_hold_every_token_once_with_little_padding(lengths):
    sequences = packed_group(lengths)
    seen = sorted(piece for s in sequences for piece in s)
    for piece, length in enumerate(lengths):
        cuts = [(a, b) for p, a, b in seen if p == piece]
        assert [cuts[0][0], *(b for _, b in cuts)] == [*(a for a, _ in cuts), length]
    sizes = [sum(b - a for _, a, b in s) for s in sequences]
    assert all(1024 - SMALLEST_GAP < n <= 1024 or n & (n - 1) == 0 for n in sizes)


def test_documents_come_back_from_their_sequences(spark):
    rng = random.Random(1)
    texts = {i: rng.choice(TEXTS) if i % 3 else "some words " * rng.randint(0, 900) for i in range(300)}
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], "doc_id bigint, text string, ids string, offset int")
    rows = pack(docs, vocabulary_ranks()).collect()
    encoder, found, sequences = encoding(vocabulary_ranks()), {}, {}
    for r in rows:
        found.setdefault(r.doc_id, []).append((r.start, bytes(r.ids), r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for i, text in texts.items():
        pieces = sorted(found[i])
        ids = b"".join(p[1] for p in pieces)
        assert ids == document_ids(text, encoder) and {p[2] for p in pieces} == {len(ids) // 4}
        assert all(a[0] + len(a[1]) // 4 == b[0] for a, b in zip(pieces, pieces[1:]))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(n for _, n in places) <= 1024
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (None, None), (7, "a b"), (7, "a b")], "doc_id bigint, text string")
    got = sorted((r.doc_id or -1, r.doc_tokens) for r in pack(docs, vocabulary_ranks()).coalesce(1).collect())
    assert got == [(-1, 1), (-1, 1), (7, 3), (7, 3)]
    assert pack(docs.limit(0), vocabulary_ranks()).count() == 0
