"""Near-duplicate documents by HyperMinHash.

A document's distinct word shingles are hashed to 64 bits. The top bits choose one of 128
buckets; each bucket keeps its smallest hash, compressed to the count of leading zeros and ten
mantissa bits: a two-byte register. Documents that agree on a band of five registers are
candidates. Their registers then estimate the Jaccard similarity, corrected for registers that
agree by chance, and what may reach the threshold is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartpulse.llm.linking import components, links_in_groups, one_by_one, shared_buckets
from cartpulse.llm.stored import stored
from cartpulse.llm.wordhash import chunks, mix, words_of

BUCKET_BITS, MANTISSA_BITS, BAND = 7, 10, 5
BUCKETS = 1 << BUCKET_BITS
BANDS = BUCKETS // BAND
EMPTY = np.uint16(0xFFFF)
COLLISIONS = 0.169919487159739  # constant of the HyperMinHash paper's collision estimate for large sets
BLOCK = 2048
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle, one without words has none."""
    for _, _, data, starts in chunks(texts):
        found = words_of(data, starts, fold_case=True)
        codes, n = found.codes, max(0, len(found.codes) - words + 1)
        grams = np.zeros(n, np.uint64)
        for i in range(words):
            grams += codes[i : i + n] * _FACTORS[i]
        grams = mix(grams)
        for first, count in zip(found.first, found.counts, strict=False):
            if count >= words:
                yield np.unique(grams[first : first + count - words + 1])
            elif count:
                yield mix(np.array([(codes[first : first + count] * _FACTORS[:count]).sum() + np.uint64(count)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 128 registers of a sorted set; a bucket without a shingle is ``EMPTY``."""
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
    at = np.searchsorted(shingles, edges)
    filled = at < np.append(at[1:], len(shingles))
    rest = (shingles[at[filled]] << np.uint64(BUCKET_BITS)) | np.uint64(1 << (BUCKET_BITS - 1))
    # A float's exponent is the position of the highest bit; clearing the low half keeps it from rounding up.
    high = np.frexp((rest & ~np.uint64(0xFFF)).astype(np.float64) + (rest < 4096) * rest)[1].astype(np.uint64)
    mantissa = (rest << (np.uint64(64) - high) << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    out = np.full(BUCKETS, EMPTY)
    out[filled] = (((np.uint64(64) - high) << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)
    return out


def estimate(one: np.ndarray, many: np.ndarray, size: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collision-corrected Jaccard similarity of one document to many, and the registers it rests on."""
    held = one != EMPTY
    used = (held | (many != EMPTY)).sum(axis=1)
    same = ((many == one) & held).sum(axis=1)
    chance = COLLISIONS * 2.0 ** (BUCKET_BITS - MANTISSA_BITS) * 4 * size * sizes / (size + sizes.astype(float)) ** 2
    return np.maximum(same - chance, 0) / used, used


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, digest of the shingle set, registers) for each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words))
            digests = [s.sum(dtype=np.uint64).tobytes() + mix(s + _FACTORS[0]).sum(dtype=np.uint64).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array([registers(s).tobytes() for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "digest", "registers"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(sign, "doc_id bigint, n_shingles bigint, digest binary, registers binary")


def band_keys(nodes: DataFrame) -> DataFrame:
    """(key, node) for every band in which a document has a register."""

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([np.frombuffer(x.as_py(), np.uint16) for x in batch.column(1)], np.uint16).reshape(-1, BUCKETS)
            bands = rows[:, : BANDS * BAND].reshape(-1, BANDS, BAND)
            keys = mix((bands.astype(np.uint64) * _FACTORS[:BAND]).sum(axis=2, dtype=np.uint64) + _FACTORS[BAND : BAND + BANDS])
            held = (bands != EMPTY).any(axis=2)
            yield pa.RecordBatch.from_arrays([pa.array(keys[held].view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), held.sum(axis=1)))], ["key", "node"])

    return nodes.select("node", "registers").mapInArrow(band, "key bigint, node bigint")


def estimated(percent: int) -> Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]:
    """Test of registers: whether the similarity may reach the threshold, four standard errors allowed."""
    least = percent / 100

    def alike(table: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        marks = np.array([np.frombuffer(x.as_py(), np.uint16) for x in table["registers"]], np.uint16).reshape(-1, BUCKETS)
        sizes = table["n_shingles"].to_numpy()

        def test(i: int, rest: np.ndarray) -> np.ndarray:
            rest = rest[100 * np.minimum(sizes[i], sizes[rest]) >= percent * np.maximum(sizes[i], sizes[rest])]
            near, used = estimate(marks[i], marks[rest], sizes[i], sizes[rest])
            return rest[near >= least - 4 * np.sqrt(least * (1 - least) / used)]

        return test

    return alike


def confirmed(words: int, percent: int) -> Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]:
    """Test of texts: the exact similarity of their full shingle sets."""

    def alike(table: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = list(shingle_sets(table["text"].combine_chunks(), words))
        first = np.cumsum([0, *map(len, sets)])
        sizes, numbers = np.diff(first), np.unique(np.concatenate(sets), return_inverse=True)[1]
        held = np.zeros(len(numbers), bool)

        def test(i: int, rest: np.ndarray) -> np.ndarray:
            low, high = rest.min(), rest.max() + 1
            own = numbers[first[i] : first[i + 1]]
            held[own] = True
            shared = np.append(0, np.cumsum(held[numbers[first[low] : first[high]]]))
            held[own] = False
            both = shared[first[rest + 1] - first[low]] - shared[first[rest] - first[low]]
            return rest[100 * both >= percent * (sizes[i] + sizes[rest] - both)]

        return test

    return alike


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its shingle count, component and whether it stays.

    Documents are linked when their distinct ``words``-word shingles (A-Z lower-cased) have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the smallest doc_id
    reachable over links, and the document of that id is ``kept``. Null and empty texts are
    linked with nothing. Rows repeated under one doc_id are one document and share its verdict.
    Rows without a doc_id are linked with nothing and stay. Other columns are ignored.
    """
    signed = stored(signatures(docs, words), "signatures")
    usable = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    # Documents with the same set are one node, named by the smallest id.
    nodes = stored(usable.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")), "nodes")
    buckets = stored(shared_buckets(band_keys(nodes)), "buckets")
    likely = components(links_in_groups(buckets, nodes.select("node", "n_shingles", "registers"), one_by_one(estimated(percent)), 4 * BLOCK))
    likely = stored(likely.withColumnRenamed("component", "group"), "groups")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    links = links_in_groups(likely, texts, one_by_one(confirmed(words, percent)), BLOCK)
    merged = nodes.select("digest", "node").join(components(links), "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    rows = signed.select("doc_id", "n_shingles", F.when(F.expr("doc_id IS NOT NULL AND n_shingles > 0"), F.col("digest")).alias("digest"))
    rows = rows.join(merged, "digest", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, and all its columns."""
    gone = near_duplicates(docs, words, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(stored(gone, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)
