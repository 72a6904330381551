"""Packing documents into training sequences of one length with little padding.

Every document becomes its token ids and a closing id. Runs as long as a sequence fill one each; the rest
of each document is packed by first-fit decreasing, in groups that a hash of the document makes random, so
no group needs to see another and a sequence mixes unrelated documents. Within a group a tournament
tree finds the first sequence with room. What first-fit leaves open is closed by cutting up the emptiest
sequences.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CLOSING = b"\0\0\0\0"
SEQUENCE = 1024
GROUP = 8192  # pieces packed together
SMALLEST_GAP = 16  # gaps below this are padded; closing them would cut documents for nothing
FLUSH = 8 << 20  # bytes of ids held before they are passed on

PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint"
PACKED = f"{PIECES}, sequence_id bigint, offset bigint"

Piece = tuple[int, int, int]  # number of the piece, first token, end


def vocabulary_ranks(folder: str | None = None) -> bytes:
    """The file of byte-level token ranks; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], RANKS).read_bytes()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file, kept by a Python worker from task to task."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})


def document_ids(text: str | None, encoder: tiktoken.Encoding) -> bytes:
    """Ids of a whole text and the closing id, as little-endian 32-bit integers; null is an empty text."""
    text = text or ""
    ids = encoder.encode(text, allowed_special="all") if END_OF_TEXT in text else encoder.encode_ordinary(text)
    return np.array(ids, "<u4").tobytes() + CLOSING


class Room:
    """Tokens free in each sequence of a group, as a tournament tree: a parent holds the larger of its children."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << (sequences - 1).bit_length()
        self.free = [length] * (2 * self.leaves)

    def take(self, tokens: int) -> int:
        """The first sequence with room for so many tokens, which it then holds."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            node += free[node] < tokens
        free[node] -= tokens
        found = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return found


def tokens_of(sequence: list[Piece]) -> int:
    return sum(end - start for _, start, end in sequence)


def moved(source: list[Piece], tokens: int) -> list[Piece]:
    """Take up to ``tokens`` tokens out of a sequence, cutting one piece at most."""
    out = []
    while source and tokens:
        piece, start, end = source.pop()
        cut = min(end, start + tokens)
        out.append((piece, start, cut))
        tokens -= cut - start
        if cut < end:
            source.append((piece, cut, end))
    return out


def closed_up(sequences: list[list[Piece]], length: int) -> list[list[Piece]]:
    """Fill the fullest sequences from the emptiest; cut what is left last at powers of two, which need no padding."""
    waiting, out = deque(sorted(sequences, key=tokens_of, reverse=True)), []
    while waiting:
        sequence = waiting.popleft()
        while waiting and (gap := length - tokens_of(sequence)) >= SMALLEST_GAP:
            sequence += moved(waiting[-1], gap)
            if not waiting[-1]:
                waiting.pop()
        out.append(sequence)
    if out and length - tokens_of(out[-1]) >= SMALLEST_GAP:
        last = out.pop()
        while last:
            out.append(moved(last, 1 << (tokens_of(last).bit_length() - 1)))
    return out


def packed_group(lengths: list[int], length: int = SEQUENCE) -> list[list[Piece]]:
    """Sequences of at most ``length`` tokens that hold every piece of the given lengths once."""
    room = Room(len(lengths), length)
    sequences: dict[int, list[Piece]] = {}
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        sequences.setdefault(room.take(lengths[piece]), []).append((piece, 0, lengths[piece]))
    return closed_up(list(sequences.values()), length)


def token_pieces(docs: DataFrame, ranks: bytes, length: int = SEQUENCE) -> DataFrame:
    """Each document's ids cut into runs of ``length``: doc_id, start, ids, doc_tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, schema = encoding(shared.value), pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())])
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = document_ids(text.as_py(), encoder)
                for start in range(0, len(ids), 4 * length):
                    rows.append((doc_id, start // 4, ids[start : start + 4 * length], len(ids) // 4))
                held += len(ids)
                if held >= FLUSH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def pack(docs: DataFrame, ranks: bytes, length: int = SEQUENCE, seed: int = 0) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences: doc_id, start, ids, doc_tokens, sequence_id, offset.

    A row is a piece of a document: ``ids`` (little-endian 32-bit) stand at ``offset`` of their sequence and
    at ``start`` of the document's ``doc_tokens`` tokens. The pieces of a sequence follow each other
    without gaps. A null or empty text has the closing id alone. Rows repeated under one doc_id are packed
    one by one; an empty table gives no rows; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, group = 0, []

        def rows_of(sequences: list[list[Piece]], pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal made
            out = []
            for sequence in sequences:
                offset = 0
                for piece, start, end in sequence:
                    doc_id, before, ids, doc_tokens, part = pieces[piece]
                    out.append((doc_id, before + start, ids[4 * start : 4 * end], doc_tokens, (part << 40) + made, offset))
                    offset += end - start
                made += 1
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            pieces = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            full = [p for p in pieces if len(p[2]) == 4 * length]
            if full:
                yield rows_of([[(i, 0, length)] for i in range(len(full))], full)
            group += [p for p in pieces if len(p[2]) < 4 * length]
            while len(group) >= GROUP:
                yield rows_of(packed_group([len(p[2]) // 4 for p in group[:GROUP]], length), group[:GROUP])
                group = group[GROUP:]
        if group:
            yield rows_of(packed_group([len(p[2]) // 4 for p in group], length), group)

    shuffled = token_pieces(docs, ranks, length).withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "start")).repartition("place")
    ordered = shuffled.sortWithinPartitions("place", "doc_id", "start").withColumn("part", F.spark_partition_id().cast("long"))
    return ordered.select("doc_id", "start", "ids", "doc_tokens", "part").mapInArrow(run, PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    packed = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_ranks())
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return packed.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
