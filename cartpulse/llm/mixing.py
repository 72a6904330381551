"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cartpulse.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 2.0
VOLUME = 1.5


def n_words(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, volume: float = VOLUME, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target`` to rows (source, source_size, weight), one per source.

    The targets share ``volume`` times the total size by weight. None exceeds ``max_repeats``
    times its source's size; what is above goes to the others by weight until none is. That
    gives every uncapped source the same target per weight, the ``level``: in order of the
    level at which they reach their cap, the first sources are capped, and the rest of the volume
    over the rest of the weights is the level. Works on one row per source, not on documents.
    """
    cap = F.lit(max_repeats) * F.col("source_size")
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("cap", cap)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("rest", F.lit(volume) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.col("weights"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
    )
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return ranked.select("source", "source_size", "weight", target.alias("target"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Give the sources, by code point with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def copies(rate: Column, seed: int, *key: str) -> Column:
    """floor(rate) copies, and one more with the fraction as its probability, by a hash of the key."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("long")


def mix_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with size (its words), source_size, target (both of its source) and copies.

    Repeated runs agree, since the extra copy depends only on ``seed``, doc_id and size. A null
    source is a source, null and empty texts have size 0, and a source without words has
    target 0 and no copies. Rows repeated under one doc_id are decided alike.
    """
    sized = docs.withColumn("size", n_words(docs["text"].cast("string")))
    totals = sized.groupBy(docs["source"].cast("string").alias("source")).agg(F.sum("size").alias("source_size"))
    # A table with one small row per source; written, so that the planner knows it is small.
    targets = stored(source_targets(cycled_weights(totals)), "targets").withColumnRenamed("source", "_source")
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    joined = sized.join(targets, sized["source"].cast("string").eqNullSafe(targets["_source"]))
    return joined.select(*(sized[c] for c in sized.columns), "source_size", "target", copies(rate, seed, "doc_id", "size").alias("copies"))


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixture itself: each document as often as ``mix_plan`` says, with the columns of ``docs``."""
    plan = mix_plan(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source"), seed)
    return plan.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixture takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_plan(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
