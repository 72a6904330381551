"""Text statistics against their plain definitions, and the robust estimate on contaminated groups."""

import random
import re

import numpy as np

from cartpulse.llm import outliers

SCHEMA = "doc_id bigint, text string, lang string, source string, cell string, kept string"


def plain_counts(text: str) -> tuple:
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    marked = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)), len(marked)


def test_counts():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a ", "b ", "c\n", "é#", "\x1c", " ", "\t", "\n", "x\r", "<>"]) for _ in range(rng.randrange(60)))
        assert outliers.text_counts(text) == plain_counts(text), repr(text)


def ordinary_text(rng: random.Random) -> str:
    """Made-up prose of 60 to 600 words."""
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(60, 600)))


def test_outliers_go_and_ordinary_documents_stay(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        text, junk = ordinary_text(rng), i % 5 == 0  # a fifth of the rows are junk
        rows.append((i, " ".join(w + "###" for w in text.split()) if junk else text, "en" if i % 3 else None, "a" if i % 2 else None, "x", "y"))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = outliers.quality(docs).collect()
    assert len(got) == 900
    assert not any(r.kept for r in got if r.doc_id % 5 == 0)
    assert np.mean([r.kept for r in got if r.doc_id % 5]) > 0.99
    assert sorted(r.doc_id for r in outliers.ordinary(docs).collect()) == sorted(r.doc_id for r in got if r.kept)


def test_junk_that_makes_up_two_fifths_of_a_group_goes(spark):
    rng = random.Random(8)
    copied = " ".join(w + "#*" for w in ordinary_text(rng).split())
    rows = []
    for i in range(1000):  # made-up junk: different texts in one source, copies of one text in the other
        text, source = ordinary_text(rng), "ab"[i % 2]
        if junk := i % 10 < 4:
            text = copied if source == "b" else " ".join(w + "###" for w in text.split())
        rows.append((i, text, "en", source, "", "junk" if junk else ""))
    got = outliers.quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert not any(r.kept for r in got if r.doc_id % 10 < 4)
    assert np.mean([r.kept for r in got if r.doc_id % 10 >= 4]) > 0.99


def test_a_small_language_beside_a_large_one_is_judged(spark):
    rng = random.Random(9)
    rows = [(i, ordinary_text(rng), "en", "a", "", "") for i in range(400)]
    for i in range(400, 460):  # made-up texts of a language with longer words, a third of them junk
        text = " ".join(w + "inen" for w in ordinary_text(rng).split())
        rows.append((i, " ".join(w + "###" for w in text.split()) if i % 3 == 0 else text, "fi", "a", "", ""))
    kept = {r.doc_id for r in outliers.quality(spark.createDataFrame(rows, SCHEMA)).collect() if r.kept}
    assert not any(i in kept for i in range(400, 460) if i % 3 == 0)
    assert all(i in kept for i in range(400, 460) if i % 3)
    assert len(kept & set(range(400))) > 396


def test_small_groups_nulls_and_empty_tables(spark):
    text = ordinary_text(random.Random(1))
    docs = spark.createDataFrame([(1, None, None, None, "", ""), (None, "", "en", None, "", ""), (2, text, None, "a", "", ""), (2, text, None, "a", "", "")], SCHEMA)
    got = outliers.quality(docs).collect()
    assert sorted((r.n_words > 0, r.base_failed, r.kept) for r in got) == [(False, True, False)] * 2 + [(True, False, True)] * 2
    assert outliers.ordinary(docs).columns == docs.columns and outliers.ordinary(docs).count() == 2
    assert outliers.quality(docs.limit(0)).count() == 0
