"""Personal data: fixed patterns with checks, and a conditional random field for what they miss.

The linear-chain model labels words from the shapes of the word and its neighbours. Only words with a
digit or an @ can be part of personal data; any other word is outside by rule, which cuts the
chain, so runs of such words are decoded by themselves without changing the best path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartpulse.llm.wordhash import chunks, word_bounds

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Digit runs are taken whole: an address that fails from the start of a run fails from inside it too.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
LABELS = 1 + 2 * len(KINDS)  # outside, then first and further words of each kind
TRAINING_ROWS = 400
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """The checks a match of each kind must pass."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15 if kind == "phone" else bool(DOMAIN.search(text))


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find and the checks accept, by kind and start."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (found := DOMAIN.match(text, at)):
            end = found.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for kind, pattern in PATTERNS.items():
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return spans


@lru_cache(maxsize=100_000)
def shape_features(word: str) -> tuple[str, str, str]:
    """A word's shape with digit run lengths, its coarse shape, and its number of digits; empty at the ends of a text."""
    coarse = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]+", "9", word))
    fine = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]+", lambda m: f"<{min(len(m[0]), 20)}>", word))
    return f"shape {fine[:40]}", f"coarse {coarse[:20]}", f"digits {min(sum(c.isdigit() for c in word), 20)} {'@' in word}"


def allowed() -> np.ndarray:
    """Scores of label pairs: none, or impossible where a kind goes on that hasn't begun."""
    scores = np.zeros((LABELS, LABELS))
    for inside in range(2, LABELS, 2):
        scores[[x for x in range(LABELS) if x not in (inside - 1, inside)], inside] = -1e9
    return scores


class Tagger:
    """Weights of features and label pairs; a run of words is given with the word before and after it."""

    def __init__(self, names: dict[str, int]):
        self.names = names
        self.weights = np.zeros((len(names) + 1, LABELS))  # the last row is for unseen features and stays 0
        self.pairs = np.zeros((LABELS, LABELS))

    def features(self, runs: list[list[str]]) -> np.ndarray:
        """Feature numbers of each inner word of runs of one length: (run, word, feature)."""
        rows = [[[self.names.get(f"{role} {f}", -1) for role in range(3) for f in shape_features(run[i + role - 1])] for i in range(1, len(run) - 1)] for run in runs]
        return np.array(rows, np.int64)

    def decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        """Best labels of each run (Viterbi), all runs of one length at a time."""
        labels: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
        lengths, pairs = np.array([len(r) - 2 for r in runs]), self.pairs + allowed()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            scores = self.weights[self.features([runs[i] for i in rows])].sum(axis=2)
            best, back = pairs[0] + scores[:, 0], []
            for t in range(1, length):
                options = best[:, :, None] + pairs
                back.append(options.argmax(axis=1))
                best = options.max(axis=1) + scores[:, t]
            path = [(best + pairs[:, 0]).argmax(axis=1)]
            for step in reversed(back):
                path.append(step[np.arange(len(rows)), path[-1]])
            for i, row in zip(rows, np.stack(path[::-1], axis=1), strict=True):
                labels[i] = row
        return labels


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit(runs: list[list[str]], labels: list[list[int]], steps: int = 150, rate: float = 0.2, decay: float = 1e-3) -> Tagger:
    """Train by gradient steps on the conditional likelihood of the labels, with step sizes per weight."""
    names = dict.fromkeys(f"{role} {f}" for run in runs for i in range(1, len(run) - 1) for role in range(3) for f in shape_features(run[i + role - 1]))
    model = Tagger({name: i for i, name in enumerate(names)})
    groups = []
    for length in {len(x) for x in labels}:
        rows = [i for i, x in enumerate(labels) if len(x) == length]
        groups.append((model.features([runs[i] for i in rows]), np.array([labels[i] for i in rows])))
    seen = [np.full_like(model.weights, 1e-8), np.full_like(model.pairs, 1e-8)]
    fixed, one = allowed(), np.eye(LABELS)
    for _ in range(steps):
        slopes = [-decay * model.weights, -decay * model.pairs]
        for features, truth in groups:
            scores, pairs, length = model.weights[features].sum(axis=2), model.pairs + fixed, truth.shape[1]
            ahead, behind = [pairs[0] + scores[:, 0]], [np.broadcast_to(pairs[:, 0], scores[:, 0].shape)]
            for t in range(1, length):
                ahead.append(log_sum(ahead[-1][:, :, None] + pairs, 1) + scores[:, t])
                behind.append(log_sum(pairs + (scores[:, length - t] + behind[-1])[:, None, :], 2))
            behind.reverse()
            total = log_sum(ahead[-1] + pairs[:, 0], 1)[:, None]
            off = np.stack([one[truth[:, t]] - np.exp(ahead[t] + behind[t] - total) for t in range(length)], axis=1)
            np.add.at(slopes[0], features, off[:, :, None, :])
            slopes[1][0] += off[:, 0].sum(axis=0)
            slopes[1][:, 0] += off[:, -1].sum(axis=0)
            for t in range(1, length):
                joint = np.exp(ahead[t - 1][:, :, None] + pairs + (scores[:, t] + behind[t])[:, None, :] - total[:, :, None])
                slopes[1] += one[truth[:, t - 1]].T @ one[truth[:, t]] - joint.sum(axis=0)
        slopes[0][-1] = 0
        for weights, slope, size in zip((model.weights, model.pairs), slopes, seen, strict=True):
            size += slope**2
            weights += rate * slope / np.sqrt(size)
    return model


def word_runs(texts: pa.Array) -> Iterator[tuple[int, list[str], list[tuple[int, int]]]]:
    """Runs of words with a digit or @: text number, the words with their neighbours, and code point ranges."""
    for row, _, data, starts in chunks(texts):
        start, end = word_bounds(data, starts)
        marks = np.concatenate([[0], np.cumsum(((data >= 0x30) & (data <= 0x39)) | (data == 0x40))])
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        at = np.flatnonzero(marks[end] > marks[start])
        owner = np.searchsorted(starts, start, "right") - 1
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(owner[at]) > 0)) + 1
        word = lambda i, text: data[start[i] : end[i]].tobytes().decode() if 0 <= i < len(start) and owner[i] == text else ""
        for run in np.split(at, breaks) if len(at) else ():
            text = owner[run[0]]
            base = points[starts[text]]
            words = [word(i, text) for i in range(run[0] - 1, run[-1] + 2)]
            yield row + int(text), words, [(int(points[start[i]] - base), int(points[end[i]] - base)) for i in run]


def labels_for(ranges: list[tuple[int, int]], spans: Iterable[Span]) -> list[int]:
    """The label of each word range under known spans."""
    labels = [0] * len(ranges)
    for kind, start, end in spans:
        first = 2 * KINDS.index(kind) + 1
        inside = [i for i, (a, b) in enumerate(ranges) if a < end and start < b]
        for i in inside:
            labels[i] = first + (i != inside[0])
    return labels


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Tagger:
    """Fit a tagger to at most ``rows`` labelled texts (text, spans array<struct<kind, start, end>>).

    The bound holds for training alone. Phone numbers are also learnt without their first word, the
    country code, which the pattern requires.
    """
    examples = labelled.select("text", "spans").limit(rows).collect()
    runs, labels = [], []
    for text, words, ranges in word_runs(pa.array([r.text for r in examples], pa.string())):
        truth = labels_for(ranges, [tuple(s) for s in examples[text].spans or ()])
        runs.append(words)
        labels.append(truth)
        phone = 2 * KINDS.index("phone") + 1
        if phone in truth and phone + 1 in truth:
            cut = truth.index(phone)
            shorter = truth[:cut] + truth[cut + 1 :]
            shorter[cut] = phone
            runs.append(words[: cut + 1] + words[cut + 2 :])
            labels.append(shorter)
    return fit(runs, labels) if runs else Tagger({})


def labelled_by_patterns(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """A small labelled table: documents with a digit or @, in the order of a hash, and what the patterns find in them."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in pattern_spans(x.as_py())] for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["text", "spans"])

    texts = docs.select(F.col("text").cast("string")).where("text RLIKE '[0-9@]' AND length(text) < 20000")
    return texts.orderBy(F.xxhash64("text"), "text").limit(rows).mapInArrow(label, "text string, spans array<struct<kind: string, start: bigint, end: bigint>>")


def tagged_spans(words: list[str], ranges: list[tuple[int, int]], labels: np.ndarray) -> Iterator[Span]:
    """Labelled words as spans without the punctuation around them, where the kind's checks accept them."""
    firsts = [i for i, x in enumerate(labels) if x % 2]
    for i in firsts:
        last = i
        while last + 1 < len(labels) and labels[last + 1] == labels[i] + 1:
            last += 1
        kind = KINDS[(labels[i] - 1) // 2]
        head, tail = words[i + 1], words[last + 1]
        start = ranges[i][0] + len(head) - len(re.sub(r"^[^\w+(]+", "", head))
        end = ranges[last][1] - len(tail) + len(re.sub(r"\W+$", "", tail))
        if start < end and plausible(kind, " ".join(words[i + 1 : last + 2])):
            yield kind, start, end


def personal_data(docs: DataFrame, model: Tagger) -> DataFrame:
    """(doc_id, found, added) for every row of ``docs`` (doc_id, text).

    ``found`` holds the pattern spans, ``added`` the model's spans that overlap none of them; both are
    arrays of (kind, start, end) in code points, by kind and start. Null texts are empty and have
    none. Repeated rows are searched one by one and other columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[Span]] = [[] for _ in range(batch.num_rows)]
            added: list[list[Span]] = [[] for _ in range(batch.num_rows)]
            runs = list(word_runs(batch.column(1)))
            for text in {text for text, *_ in runs}:
                found[text] = pattern_spans(batch.column(1)[text].as_py())
            for (text, words, ranges), labels in zip(runs, shared.value.decode([r[1] for r in runs]), strict=True):
                if labels.any():
                    added[text] += [s for s in tagged_spans(words, ranges, labels) if not any(s[1] < b and a < s[2] for _, a, b in found[text])]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in sorted(x, key=lambda s: (KINDS.index(s[0]), s[1]))] for x in spans], arrow) for spans in (found, added)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "found", "added"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, f"doc_id bigint, found {spans_type}, added {spans_type}")


def personal_data_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern spans, and all spans with the model's."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spans = personal_data(docs, train(labelled_by_patterns(docs)))
    written = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    place = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))
    every = F.array_sort(F.transform(F.concat("found", "added"), place))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, KINDS), F.sha2(written("found"), 256).alias("base_sha256"), written(every).alias("spans"), F.size("added").alias("n_added"))
