"""Exact deduplication by merging sorted runs of text digests in binomial rounds.

Each partition of the corpus sorts its text digests into a run that holds every digest once. In each round,
runs with neighbouring numbers meet, are merged in digest order and give one run of the next
level, until one is left. Digests are cut into ranges that are merged apart, so the last round
is as wide as the first. A digest shared by many documents shrinks to one entry per run
before anything is exchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartpulse.llm.stored import stored

FAN_IN = 8
RUN = "slice int, run int, digest binary, length bigint, best bigint, n bigint"


def merge_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each (slice, run, digest) of sorted entries: largest identifier and summed count.

    The last entry of a batch waits for the next one, which may go on with the same digest. Texts
    with one digest must agree in length; anything else is an error, not a duplicate.
    """
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.RecordBatch.from_arrays(batch.columns, batch.schema.names)  # without notes on nulls, so that batches fit together
        table = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks()
        digest, length = table["digest"].chunk(0), table["length"].to_numpy()
        same = pc.equal(digest[1:], digest[:-1]).to_numpy(zero_copy_only=False)
        if (same & (length[1:] != length[:-1])).any():
            raise ValueError("two texts of different length have the same digest")
        for key in ("slice", "run"):
            same &= np.diff(table[key].to_numpy()) == 0
        first = np.flatnonzero(np.append(True, ~same))
        merged = table.take(pa.array(first))
        merged = merged.set_column(4, "best", pa.array(np.maximum.reduceat(table["best"].to_numpy(), first)))
        merged = merged.set_column(5, "n", pa.array(np.add.reduceat(table["n"].to_numpy(), first))).combine_chunks().to_batches()[0]
        yield merged[:-1]
        waiting = merged[-1:]
    if waiting is not None:
        yield waiting


def merged_runs(entries: DataFrame, runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge ``runs`` runs of sorted entries, ``fan_in`` at a time, until each digest slice has one."""
    order = ["slice", "run", "digest"]
    level = entries.sortWithinPartitions(*order).mapInArrow(merge_entries, RUN)
    while runs > 1:
        runs = math.ceil(runs / fan_in)
        met = level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).repartition("slice", "run")
        level = met.sortWithinPartitions(*order).mapInArrow(merge_entries, RUN)
    return level


def exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; null counts as empty. Of equal texts the row with the
    largest doc_id is ``kept``. Rows repeated under one doc_id are one document and stay or go
    together, though each counts in ``group_size``. A missing doc_id ranks below all others.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digests = stored(docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).cast("long").alias("length")), "digests")
    runs = max(1, digests.rdd.getNumPartitions())
    slices = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowest = F.lit(-(1 << 63))
    entries = digests.select(
        F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(slices)).cast("int").alias("slice"),
        F.spark_partition_id().alias("run"),
        "digest",
        "length",
        F.coalesce("doc_id", lowest).alias("best"),
        F.lit(1).cast("long").alias("n"),
    )
    groups = merged_runs(entries, runs, fan_in).select("digest", F.nullif("best", lowest).alias("keep_id"), F.col("n").alias("group_size"))
    return digests.join(groups, "digest").select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
