"""Token counts for every context limit from one exact histogram of encoded lengths.

Documents are counted by their length in tokens. Sums over all longer lengths then answer, for
any limit, how many documents fit, how many tokens remain when texts are cut there, and which
length a given share of the documents stays below, without reading the corpus again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartpulse.llm.bpe import task_encoder, tokenizer_definition
from cartpulse.llm.stored import stored

SPAN = 4096


def encoded_lengths(docs: DataFrame, definition: str) -> DataFrame:
    """(length) in tokens of every whole text of ``docs``; 0 for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(shared.value)
        for batch in batches:
            for ids in encoder.encode(batch.column(0)):
                yield pa.RecordBatch.from_arrays([ids.value_lengths().cast(pa.int64())], ["length"])

    return docs.select(F.col("text").cast("string")).mapInArrow(measure, "length bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct length, with what holds when the context limit is that length.

    Columns: length, n_docs, n_tokens (of the documents of that length), n_longer and
    longer_tokens (of all longer ones), and lost_tokens, what cutting texts at the limit loses. Null lengths are left out; an empty input gives no rows.

    Running sums are taken within spans of lengths and then over the spans, so they spread over tasks
    however many lengths there are. The counts are stored first, so that the lengths are computed once.
    """
    counts = lengths.where("length IS NOT NULL").groupBy("length").agg(F.count("*").alias("n_docs"), F.sum("length").alias("n_tokens"))
    counts = stored(counts, "lengths").withColumn("span", F.floor(F.col("length") / SPAN))
    after = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.groupBy("span").agg(F.sum("n_docs").alias("docs"), F.sum("n_tokens").alias("tokens"))
    spans = spans.select("span", *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in ("docs", "tokens")))
    longer = Window.partitionBy("span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, rest: F.coalesce(F.sum(column).over(longer), F.lit(0)) + F.col(rest)
    summed = counts.join(spans, "span").withColumn("n_longer", total("n_docs", "docs_after")).withColumn("longer_tokens", total("n_tokens", "tokens_after"))
    lost = F.col("longer_tokens") - F.col("n_longer") * F.col("length")
    return summed.select("length", "n_docs", "n_tokens", "n_longer", "longer_tokens", lost.alias("lost_tokens"))


def limit_report(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """(context_limit, n_docs, n_fitting, kept_tokens, lost_tokens) for any limits, from the histogram alone."""
    cases = F.explode(F.array(*map(F.lit, limits))).alias("context_limit")
    fits = F.col("length") <= F.col("context_limit")
    kept = F.least("length", "context_limit") * F.col("n_docs")
    return histogram.select(cases, "*").groupBy("context_limit").agg(
        F.sum("n_docs").alias("n_docs"), F.sum(F.when(fits, F.col("n_docs")).otherwise(0)).alias("n_fitting"), F.sum(kept).alias("kept_tokens"), F.sum(F.col("n_tokens") - kept).alias("lost_tokens")
    )


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents don't exceed, as one row (length)."""
    docs = histogram.agg(F.sum("n_docs")).scalar()
    return histogram.where(F.col("n_longer") <= (1 - F.lit(share)) * docs).agg(F.min("length").alias("length"))


def token_lengths_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The histogram of token counts over all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return length_histogram(encoded_lengths(docs, tokenizer_definition()))
