"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

Conversations are dealt into shards of neighbouring ids. A shard keeps a vertical bitmap for every turn at every
position: the conversations that have it there. Going down from the root, a node's conversations intersected with
a posting of the next position are one child. Shards report their nodes under a key of the whole path, so
adding up the reports gives the trie of all conversations, and a shared opening costs one row per shard.

Every conversation owns the nodes of which it is the smallest member: the lower end of its path, and each node has
one owner. What a node passes to those above it (leaves, children, saved words) is summed per owner and sent along
that owner's path once, so no pass over the levels of the trie is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cartpulse.llm.stored import stored

SHARD = 4096  # conversations whose bitmaps are held at once
SHARD_TURNS = 200_000
ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"

REPORT = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("path", pa.list_(pa.binary())), ("ends", pa.list_(pa.int64()))])
REPORT_TYPES = "node binary, parent binary, depth bigint, words bigint, n_convs bigint, conv_id bigint, path array<binary>, ends array<bigint>"


class Trie(NamedTuple):
    """``nodes``: node, parent, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_words.

    ``ends``: node, first_id and the ascending ids ``ends`` of conversations that end there, a row per shard; the shards' id ranges don't overlap.
    """

    nodes: DataFrame
    ends: DataFrame


def members(bits: int) -> Iterator[int]:
    """Positions of the set bits, ascending."""
    for at, byte in enumerate(bits.to_bytes((bits.bit_length() + 7) // 8, "little")):
        while byte:
            low = byte & -byte
            yield 8 * at + low.bit_length() - 1
            byte ^= low


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The trie nodes of one shard, in the columns of ``REPORT``: conversations by ascending id, turns as (digest, words)."""
    postings: list[dict[bytes, int]] = []
    going_on: list[int] = []  # for each position, the conversations that have a turn there
    for bit, own in enumerate(turns):
        for position, (digest, _) in enumerate(own):
            if position == len(postings):
                postings.append({})
                going_on.append(0)
            postings[position][digest] = postings[position].get(digest, 0) | 1 << bit
            going_on[position] |= 1 << bit
    everyone = (1 << len(ids)) - 1
    stack, path = [(ROOT, None, 0, 0, everyone)], []
    while stack:
        node, parent, depth, words, held = stack.pop()
        del path[depth:]
        path.append(node)
        left = held & going_on[depth] if depth < len(postings) else 0
        ends = [ids[i] for i in members(held ^ left)]
        yield node, parent, depth, words, held.bit_count(), ids[(held & -held).bit_length() - 1], path[:] if ends else None, ends or None
        while left:
            digest, n = turns[(left & -left).bit_length() - 1][depth]
            child = held & postings[depth][digest]
            stack.append((hashlib.sha256(node + digest).digest()[:16], node, depth + 1, n, child))
            left &= ~child


def shard_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows (conv_id, digest, words), sorted by conversation and turn, into shards and report their nodes."""
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0

    def report() -> Iterator[pa.RecordBatch]:
        rows = []
        for row in shard_nodes(ids, turns):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), REPORT)], schema=REPORT)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), REPORT)], schema=REPORT)

    for batch in batches:
        for conv_id, digest, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not ids or conv_id != ids[-1]:
                if len(ids) >= SHARD or held >= SHARD_TURNS:
                    yield from report()
                    ids, turns, held = [], [], 0
                ids.append(conv_id)
                turns.append([])
            if digest is not None:
                turns[-1].append((digest, words))
                held += 1
    if ids:
        yield from report()


def prefix_trie(turns: DataFrame, without_turns: DataFrame | None = None) -> Trie:
    """The trie over ``turns`` (conv_id, turn, role, text), and over conversations ``without_turns`` (conv_id).

    Turns are equal when role and text are, null counting as empty. They are ordered by ``turn``, null first,
    then by role and the text's start, so repeated rows are repeated turns. Rows without a conv_id take no part, nor do other
    columns. ``saved_words`` are the words that the conversations below a node would repeat if each were stored
    whole: for every node from there down, its last turn's words times its members but one. No
    conversations give an empty trie.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), content.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.substring(text, 1, 64).alias("text"))
    if without_turns is not None:
        rows = rows.unionByName(without_turns.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    near = rows.where("conv_id IS NOT NULL").repartitionByRange("conv_id")
    ordered = near.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "digest")
    reports = stored(ordered.select("conv_id", "digest", "words").mapInArrow(shard_reports, REPORT_TYPES), "trie-shards")

    nodes = reports.groupBy("node").agg(
        *(F.first(c, ignorenulls=True).alias(c) for c in ("parent", "depth", "words")),
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.coalesce(F.sum(F.when(F.col("ends").isNotNull(), F.size("ends"))), F.lit(0)).alias("n_ends"),
    )
    ends = reports.where("ends IS NOT NULL").select("node", F.col("ends")[0].alias("first_id"), "path", "ends")

    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))  # from the lower end of a path to its owner's first node
    chains = nodes.select(
        *("node", "parent", "depth", "conv_id", "n_convs"),
        F.first_value("node").over(up).alias("last"),
        F.lead("depth").over(up).isNull().alias("is_top"),
        (F.row_number().over(up) > 1).cast("long").alias("n_children"),
        F.first_value((F.col("n_convs") == F.col("n_ends")).cast("long")).over(up).alias("n_leaves"),
        F.sum((F.col("n_convs") - 1) * F.col("words")).over(up).alias("saved_words"),
    )
    chains = stored(chains, "trie-nodes")

    counts = ["n_children", "n_leaves", "saved_words"]
    hanging = chains.where("is_top AND depth > 0").select("conv_id", F.col("last").alias("node"), "depth", "n_leaves", "saved_words")
    paths = ends.select(F.col("first_id").alias("conv_id"), "node", "path")
    above = hanging.join(paths, ["conv_id", "node"]).select("depth", "n_leaves", "saved_words", F.posexplode(F.slice("path", F.lit(1), F.col("depth").cast("int"))).alias("at", "node"))
    passed = above.withColumn("n_children", (F.col("at") == F.col("depth") - 1).cast("long")).groupBy("node").agg(*(F.sum(c).alias(f"more_{c}") for c in counts))
    parents = chains.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = chains.join(passed, "node", "left").join(parents, "parent", "left")
    summed = [(F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0))).alias(c) for c in counts]
    return Trie(full.select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", *summed), ends.drop("path"))


def ends_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ascending decimal ids of all conversations that end at a node, joined by commas.

    The parts of a node are hashed as they come by, so its list is never held whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        done: list[tuple[bytes, str]] = []
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if key != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids.as_py())).encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
                done = []
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    ordered = ends.repartition("node").sortWithinPartitions("node", "first_id")
    return ordered.select("node", "ends").mapInArrow(run, "node binary, ends_sha256 string")
