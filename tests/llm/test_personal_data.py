"""Patterns against the plain expressions, and the model on held-out made-up contact data."""

import random
import re

import numpy as np
import pyarrow as pa

from cartpulse.llm import personal_data as pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list:
    def passes(kind, x):
        digits = [int(c) for c in x if c in "0123456789"]
        if kind == "ip":
            return all(int(p) <= 255 for p in x.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if passes(k, m[0])]


def test_patterns():
    rng = random.Random(8)
    pieces = ["a", "b.c", "@", "@x.y", ".", "1", "12", "255", "300", ".7", "+", "+4", " ", "-", "(", ")", "\n", "é", "4111 1111 1111 1111", "0000000000000000", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert pii.pattern_spans(text) == plain_spans(text), repr(text)


def contact(rng: random.Random) -> tuple[str, str, str]:
    """A made-up word before, a kind and made-up personal data of that kind."""
    n = lambda k: "".join(str(rng.randrange(10)) for _ in range(k))
    kind = rng.choice(pii.KINDS)
    body = {"email": f"u{n(2)}@m{n(1)}.example.com", "ip": ".".join(str(rng.randrange(256)) for _ in range(4)), "phone": f"+1 ({n(3)}) 555-{n(4)}"}.get(kind)
    if body is None:
        digits = n(15)
        body = next(digits + str(d) for d in range(10) if pii.luhn(digits + str(d)))
    return rng.choice(["é", "call", "v. 3.0"]), kind, body


def test_model_finds_what_the_patterns_miss(spark):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        before, kind, body = contact(rng)
        text = f"{before} {body} and section 12.4 of {i} pages"
        rows.append((text, [(kind, len(before) + 1, len(before) + 1 + len(body))]))
    model = pii.train(spark.createDataFrame(rows, "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"))
    held_out = [contact(rng) for _ in range(300)]
    right = 0
    for before, kind, body in held_out:
        (_, words, ranges), *_ = (r for r in pii.word_runs(pa.array([f"{before} {body} and more"])) if body.split()[-1] in r[1])
        right += (kind, len(before) + 1, len(before) + 1 + len(body)) in pii.tagged_spans(words, ranges, model.decode([words])[0])
    assert right > 285
    docs = spark.createDataFrame([(1, "é call (017) 555-7713 now", "x"), (2, None, "x"), (3, "in 2024 we had 12 pages, v. 3.0", "x"), (None, "mail a@b.co, or c@d.ef!", "x")], "doc_id bigint, text string, found string")
    got = {r.doc_id: ([tuple(s) for s in r.found], [tuple(s) for s in r.added]) for r in pii.personal_data(docs, model).collect()}
    assert got == {1: ([], [("phone", 7, 21)]), 2: ([], []), 3: ([], []), None: ([("email", 5, 11), ("email", 16, 22)], [])}
    assert pii.personal_data(docs.limit(0), pii.train(pii.labelled_by_patterns(docs.limit(0)))).count() == 0


def test_best_path_matches_all_paths():
    rng = np.random.default_rng(3)
    runs = [["", "1", "22", "a@b", "x"], ["y", "4", "555", "1", ""]]
    model = pii.fit(runs, [[1, 2, 0], [0, 3, 3]], steps=2)
    model.weights += rng.normal(size=model.weights.shape)
    model.weights[-1] = 0
    pairs = model.pairs + pii.allowed()
    for run, got in zip(runs, model.decode(runs)):
        scores = model.weights[model.features([run])].sum(axis=2)[0]
        value = lambda p: pairs[0, p[0]] + sum(scores[t, x] for t, x in enumerate(p)) + sum(pairs[a, b] for a, b in zip(p, p[1:])) + pairs[p[-1], 0]
        assert tuple(got) == max(((a, b, c) for a in range(9) for b in range(9) for c in range(9)), key=value)
