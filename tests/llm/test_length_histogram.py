"""The length histogram against direct sums over all documents."""

import os
import random

from tokenizers import Tokenizer

from cartpulse.llm.bpe import VOCABULARY, tokenizer_definition
from cartpulse.llm.length_histogram import encoded_lengths, length_histogram, length_quantile, limit_report


def test_every_limit(spark):
    rng = random.Random(4)
    lengths = [rng.choice([0, 1, 7, rng.randrange(300), rng.randrange(30_000)]) for _ in range(900)]
    rows = spark.createDataFrame([(x, "clash") for x in lengths] + [(None, "x")], "length bigint, n_docs string").repartition(5)
    histogram = length_histogram(rows).cache()
    got = {r.length: tuple(r)[1:] for r in histogram.collect()}
    assert set(got) == set(lengths)
    for limit, found in got.items():
        longer = [x for x in lengths if x > limit]
        assert found == (lengths.count(limit), limit * lengths.count(limit), len(longer), sum(longer), sum(longer) - limit * len(longer))
    for r in limit_report(histogram, [0, 5, 2048, 50_000]).collect():
        kept = sum(min(x, r.context_limit) for x in lengths)
        assert tuple(r)[1:] == (900, sum(x <= r.context_limit for x in lengths), kept, sum(lengths) - kept)
    for share in (0.25, 0.5, 0.99, 1.0):
        expected = min(x for x in lengths if sum(y <= x for y in lengths) >= share * 900)
        assert length_quantile(histogram, share).first().length == expected


def test_no_documents(spark):
    assert length_histogram(spark.createDataFrame([], "length bigint")).count() == 0


def test_lengths_are_those_of_the_tokenizers_library(spark):
    texts = [None, "", " ", "It's 42 words, isn't it?", "été " * 3000, "x" * 20_000, "<|endoftext|>", "数据 🙂"]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    got = sorted(r.length for r in encoded_lengths(docs, tokenizer_definition()).collect())
    assert got == sorted(len(library.encode(t or "", add_special_tokens=False).ids) for t in texts)
