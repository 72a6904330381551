"""Quality rules: documents whose text statistics are outliers among their language and source.

Each document is a vector of transformed statistics. Per language and source, the minimum
covariance determinant (MCD) gives a centre and a covariance that outliers cannot pull: it
rests on the half of the documents that lie closest together. Documents whose
squared Mahalanobis distance exceeds a chi-square quantile are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartpulse.llm.stored import stored

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SIZE = 5
# 1 - 1e-6 quantile of the chi-square distribution with 5 degrees of freedom.
CUTOFF = 35.89
# The closest half of a normal sample has a smaller covariance than the whole: cut where chi-square
# (5 degrees) has its median, 4.351, it keeps this share of the full variance.
TRUNCATED = 0.523
HALF = 0.5
# Smallest standard deviation of each statistic, so that one that is the same nearly everywhere
# (no symbols, no repeated lines) still has a scale, and one repeated line is no outlier.
FLOORS = [0.25, 0.05, 0.1, 0.25, 0.1]
# Word length depends on the language, so it doesn't count where documents are judged by those of other languages.
WORD_LENGTH, UNBOUND = 1, 1e6
STEPS = 8
MIN_GROUP = 100
BINS_PER_DOUBLING = 16


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The statistics of one whole text, in the order of ``COUNTS``."""
    raw = text.encode()
    words = raw.split()  # splits bytes at space, tab, line feed, vertical tab, form feed and carriage return
    blanks = sum(raw.count(c) for c in b" \t\n\v\f\r")
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), len(text) - blanks, sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)), repeated


def with_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs``, and the counts of its texts under the names of ``COUNTS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(x.as_py() or "") for x in batch.column(0)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, rows.T)], [*keep, *COUNTS])

    kept = docs.select(*keep).schema.fields
    return docs.select(F.col("text").cast("string"), *keep).mapInArrow(count, StructType([*kept, *(StructField(c, LongType()) for c in COUNTS)]))


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def vector() -> list[Column]:
    """Transformed statistics: each close to symmetric over ordinary documents, and none bound to text length alone."""
    words = F.greatest("n_words", F.lit(1))
    return [F.log1p("n_words"), F.log((F.col("word_chars") + 1) / words), F.sqrt(F.col("n_symbols") / words), F.log1p("n_dup_lines"), F.sqrt(F.col("n_repeat_words") / words)]


def distance() -> Column:
    """Squared Mahalanobis distance of a row's ``vector`` from its ``centre`` under its ``precision`` matrix."""
    off = [x - F.col("centre")[i] for i, x in enumerate(vector())]
    return sum((off[i] * off[j] * F.col("precision")[SIZE * i + j] for i in range(SIZE) for j in range(SIZE)), F.lit(0.0))


def cells(counted: DataFrame, min_group: int) -> DataFrame:
    """(lang, source, cell, own, mixed): the group whose estimate judges each language and source.

    Pairs with under ``min_group`` documents are pooled by language, and languages whose pooled
    documents are still fewer are pooled together. If that pool is too small as well, its cell is ``mixed``:
    the other pairs lend it their documents, in rows of their own where ``own`` is false.
    """
    small, by_lang = F.when(F.col("n") < min_group, F.col("n")), Window.partitionBy("lang")
    level = F.when(F.col("n") >= min_group, 2).when(F.sum(small).over(by_lang) >= min_group, 1).otherwise(0)
    lang, source = (F.when(F.col("level") >= n, F.coalesce(F.concat(F.lit("="), c), F.lit("null"))) for n, c in ((1, "lang"), (2, "source")))
    pairs = counted.groupBy("lang", "source").agg(F.count("*").alias("n")).withColumn("level", level).withColumn("cell", F.xxhash64("level", lang, source))
    few = pairs.where("level = 0").groupBy(F.col("cell").alias("few")).agg(F.sum("n").alias("held")).where(F.col("held") < min_group).select("few")
    own = pairs.join(few, F.col("cell") == F.col("few"), "left").select("lang", "source", "cell", F.lit(True).alias("own"), F.expr("few IS NOT NULL").alias("mixed"))
    lent = pairs.where("level > 0").crossJoin(few).select("lang", "source", F.col("few").alias("cell"), F.lit(False).alias("own"), F.lit(True).alias("mixed"))
    return own.unionByName(lent)


def concentrated(rows: pd.DataFrame) -> pd.DataFrame:
    """A cell's next centre and precision, from sums over its documents by distance: the closest bins that hold ``HALF``."""
    rows = rows.sort_values("bin")
    near = rows[rows["n"].cumsum().shift(fill_value=0) < HALF * rows["n"].sum()]
    n, sums = near["n"].sum(), np.stack(near["sums"]).sum(axis=0)
    centre = sums[:SIZE] / n
    spread = (sums[SIZE:].reshape(SIZE, SIZE) / n - np.outer(centre, centre)) / TRUNCATED + np.diag(np.square(FLOORS))
    if rows["mixed"].iloc[0]:
        spread[WORD_LENGTH, WORD_LENGTH] += UNBOUND
    return pd.DataFrame({"cell": rows["cell"].iloc[:1], "centre": [centre], "precision": [np.linalg.inv(spread).ravel()]})


def estimates(counted: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """(lang, source, centre, precision) of the documents that pass the base rules.

    Starts from medians and median absolute deviations, read off percentiles, and takes ``STEPS`` concentration steps, each of
    which cannot raise the determinant of the covariance. A step sums the vectors and their products
    by cell and distance bin in one map-side combined aggregation; only those sums, at most a
    few hundred bins per cell, meet in one task. There is no estimate if all documents together are under ``min_group``.
    """
    passed = counted.where(~base_failed())
    places = stored(cells(passed, min_group), "cells")
    same = lambda left, right: left["lang"].eqNullSafe(right["lang"]) & left["source"].eqNullSafe(right["source"])
    percentiles = passed.join(places, same(passed, places)).groupBy("cell", "mixed").agg(F.count("*").alias("n"), *(F.percentile_approx(x, [i / 100 for i in range(101)], 1000).alias(f"q{i}") for i, x in enumerate(vector())))
    scales = [F.greatest(F.expr(f"1.4826D * array_sort(transform(q{i}, x -> abs(x - q{i}[50])))[50]"), F.lit(FLOORS[i])) for i in range(SIZE)]
    start = percentiles.where(F.col("n") >= min_group).select(
        "cell",
        F.array(*(F.col(f"q{i}")[50] for i in range(SIZE))).alias("centre"),
        F.array(*(F.when(F.col("mixed") & F.lit(i == WORD_LENGTH), 0.0).otherwise(1 / scales[i] ** 2) if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE))).alias("precision"),
    )
    current = stored(places.join(start, "cell"), "estimates")
    x = vector()
    for _ in range(STEPS):
        placed = passed.join(current, same(passed, current))
        sums = placed.groupBy("cell", "mixed", F.floor(F.log2(distance() + 1e-9) * BINS_PER_DOUBLING).alias("bin")).agg(F.count("*").alias("n"), F.array(*map(F.sum, x), *(F.sum(a * b) for a in x for b in x)).alias("sums"))
        step = sums.groupBy("cell").applyInPandas(concentrated, "cell bigint, centre array<double>, precision array<double>")
        current = stored(places.join(step, "cell"), "estimates")
    return current.where("own").drop("cell", "own", "mixed")


def judged(counted: DataFrame, rules: DataFrame) -> DataFrame:
    """``counted`` with base_failed, distance (null without an estimate) and kept."""
    rules = rules.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = counted.join(rules, counted["lang"].eqNullSafe(rules["_lang"]) & counted["source"].eqNullSafe(rules["_source"]), "left")
    scored = joined.withColumn("base_failed", base_failed()).withColumn("distance", distance())
    return scored.withColumn("kept", F.expr(f"NOT base_failed AND coalesce(distance <= {CUTOFF}, true)")).drop("_lang", "_source", "centre", "precision")


def quality(docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): its counts and verdict.

    Null texts have no words and so fail the base rules. Null languages and sources are groups
    like others. Repeated rows are judged one by one; other columns are ignored.
    """
    counted = stored(with_counts(docs, "doc_id", "lang", "source"), "counts")
    return judged(counted, estimates(counted, min_group))


def ordinary(docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """The rows of ``docs`` that ``quality`` keeps, with all their columns.

    Texts are counted a second time instead of being shuffled to meet their verdict.
    """
    rules = estimates(stored(with_counts(docs, "lang", "source"), "counts"), min_group)
    rows = docs.select("text", "lang", "source", F.struct(*docs.columns).alias("row"))
    return judged(with_counts(rows, "lang", "source", "row"), rules).where("kept").select("row.*")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    found = quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *COUNTS, "base_failed", "kept", "distance")
