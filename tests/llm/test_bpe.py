"""Encoding and decoding against the tokenizers library, and the lexicon against a dictionary."""

import os
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartpulse.llm import bpe
from cartpulse.llm.lexicon import Lexicon, shared_states, write_lexicon

RANGES = [(0, 0x250), (0x250, 0x600), (0x900, 0xA00), (0x1E00, 0x2100), (0x3040, 0x3100), (0x4E00, 0x4E80), (0xAC00, 0xAC40), (0x1F600, 0x1F640), (0x300, 0x370)]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def odd_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    words = ["The", "don't", "I'LL", "<|endoftext|>", "x<|startoftext|>y", "<|ENDOFTEXT|>", "ΟΔΟΣ", "İstanbul", "été", "42nd", "\x1c", "\x85", "\xa0", "​", "aaaaaaaaaaa", "</w>", "Word,", "word...", "it's.", "4.2;", "x).", "É!?", "<|endoftext|>."]
    out = []
    for _ in range(n):
        low, high = rng.choice(RANGES)
        parts = [rng.choice(words) if rng.random() < 0.4 else "".join(chr(rng.randrange(low, high)) for _ in range(rng.randrange(1, 9))) for _ in range(rng.randrange(12))]
        out.append(rng.choice(["", " ", "\n", "  "]).join(parts))
    return out


def test_same_ids_and_text_as_the_library(spark, reference):
    texts = [None, "", "  ", "z" * 30_000, "word " * 9000, *odd_texts(1, 1500)]
    definition = bpe.tokenizer_definition()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string").repartition(4)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, definition, lexicon_words=300), definition).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids, repr(text)
        assert got[i].text == reference.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), definition).count() == 0


def test_signs_capitals_and_accents_as_in_the_library(reference):
    rng = random.Random(3)
    parts = [*"abJIK'.,;!<|>/#-_«×÷éÀß9 \n\x1c\x85\xa0Σσ中", "\u030c", "\u0307", "\u0338", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|eNDOFTEXT|>", "'s", "'LL"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(20_000)]
    got = [ids for lists in bpe.Encoder(bpe.tokenizer_definition()).encode(pa.array(texts)) for ids in lists.to_pylist()]
    assert got == [x.ids for x in reference.encode_batch_fast(texts, add_special_tokens=False)]


def test_each_piece_is_merged_once_for_many_texts(monkeypatch):
    encoder, seen = bpe.Encoder(bpe.tokenizer_definition()), []
    merged = encoder.merged
    monkeypatch.setattr(encoder, "merged", lambda found: seen.extend(found.to_pylist()) or merged(found))
    assert sum(map(len, encoder.encode(pa.array(["The word, a word.", "the word; Été."] * 2000)))) == 4000
    assert sorted(seen) == sorted(["the", " ", "word", ",", "a", ".", ";", "Été"])


def test_an_encoder_keeps_no_words_of_past_texts():
    encoder, texts = bpe.Encoder(bpe.tokenizer_definition()), pa.array([" ".join(f"{i}x{n}" for n in range(100)) for i in range(500)])
    tracemalloc.start()
    try:
        assert sum(map(len, encoder.encode(texts))) == 500
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_the_driver_loads_no_tokenizer(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a word and a word")], "doc_id bigint, text string")
    monkeypatch.setattr(bpe, "Encoder", None)
    assert len(bpe.encode(docs, bpe.tokenizer_definition()).first().ids) == 5


def test_lexicon(scratch):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(7))) + rng.choice(["", "ing", "tion"]): tuple(rng.randrange(9) for _ in range(rng.randrange(4))) for _ in range(500)}
    path = Path(scratch, "lexicon")
    write_lexicon(words, path)
    lexicon = Lexicon(str(path))
    assert all(lexicon.find(w) == ids for w, ids in words.items())
    assert all(lexicon.find(w + x) is None for w in words for x in "abz" if w + x not in words)
    assert len(shared_states([b"cooking", b"looking", b"talking"])) == 10


def test_frequent_words_are_those_of_the_highest_counts(spark):
    docs = spark.createDataFrame([("a a a b b c c d",), ("a b e e",), (None,)], "text string").repartition(3)
    assert sorted(bpe.frequent_words(docs, 4)) == ["a", "b", "c", "e"]
    assert sorted(bpe.frequent_words(docs, 3)) == ["a", "b"]  # c and e are as frequent, and don't both fit
    assert bpe.frequent_words(docs, 0) == bpe.frequent_words(docs.limit(0), 9) == []
