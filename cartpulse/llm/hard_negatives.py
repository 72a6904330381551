"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are inner products of vectors with whole-number components, so they are exact. Rows are searched in
blocks. A block sorts its vectors by length into buckets, and each bucket keeps every coordinate
of its unit vectors as a sorted list. The score that an anchor still needs gives the least cosine a row
of the bucket must reach; from it follow the values that the anchor's largest coordinates allow. Only rows
within the allowed range of every such list are scored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cartpulse.llm.stored import stored

BLOCK = 8192  # rows searched at once
ANCHORS = 2048  # anchors that search a block together
BUCKET = 512
FOCUS = 4  # coordinates whose lists are intersected
SLACK = 1e-9  # for rounding in lengths and angles; what passes is scored exactly

POSITIVES = "anchor_id bigint, positive_id bigint, positive_score bigint"
NEGATIVES = f"{POSITIVES}, negative_id bigint, negative_score bigint"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, v): components x as floor(scale * x), without rows that can't be scored.

    Those have a null id, label or vector, or a component that is null, infinite or not a number.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)))
    scorable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    return scorable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` columns; shorter ones end in zeros."""
    vectors = column.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def width_of(*tables: pa.Table) -> int:
    return max(int(np.diff(t["v"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in tables)


class Bucket:
    """Vectors of similar length with a sorted list of values for each coordinate of their unit vectors."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.rows, self.longest = rows, lengths.max()
        units = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(units, axis=0).T
        self.values = np.sort(units, axis=0).T.copy()
        self.places = np.argsort(self.order, axis=1)

    def feasible(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """Rows whose focus coordinates all allow at least this cosine with ``unit``."""
        reach = math.acos(cosine)
        own = np.arccos(np.clip(unit[focus], -1, 1))
        low, high = np.cos(np.minimum(np.pi, own + reach)) - SLACK, np.cos(np.maximum(0, own - reach)) + SLACK
        ranges = [(np.searchsorted(self.values[f], a), np.searchsorted(self.values[f], b, "right"), f) for f, a, b in zip(focus, low, high, strict=True)]
        (start, end, f), *others = sorted(ranges, key=lambda r: r[1] - r[0])
        found = self.order[f, start:end]
        for start, end, f in others:
            place = self.places[f, found]
            found = found[(place >= start) & (place < end)]
        return self.rows[found]


class Block:
    """Searchable rows: ids, labels and vectors in buckets of falling length."""

    def __init__(self, table: pa.Table, width: int):
        self.ids, self.labels, self.vectors = table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix(table["v"], width)
        lengths = np.sqrt((self.vectors.astype(float) ** 2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.buckets = [Bucket(rows, self.vectors[rows], lengths[rows]) for rows in np.split(order, range(BUCKET, len(order), BUCKET)) if len(rows)]

    def search(self, vector: np.ndarray, needed: Callable[[], float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and their scores, bucket by bucket; ``needed()`` is the least score still of use.

        A score of zero or less excludes no angle up to a right one, so then every row is scored.
        """
        length = math.sqrt(float((vector.astype(float) ** 2).sum()))
        focus = np.argsort(-np.abs(vector))[:FOCUS]
        for bucket in self.buckets:
            least, rows = needed(), bucket.rows
            if least > 0:
                cosine = least / max(length * bucket.longest, 1e-300) * (1 - SLACK)
                if cosine > 1:
                    return
                rows = bucket.feasible(vector / length, focus, cosine)
            if len(rows):
                yield rows, self.vectors[rows] @ vector


class Best:
    """The first k rows by falling score, ties by smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        first = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[first], scores[first]

    @property
    def needed(self) -> float:
        """The score below which no row can enter."""
        return self.scores[-1] if len(self.ids) == self.k else -math.inf


def in_blocks(anchors: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search(anchors, rows)`` for every block of anchors and every block of rows.

    Both tables must come from files, so that a row keeps its block when a task runs again. Blocks are
    dealt by position, whatever the rows hold.
    """
    blocks = lambda df, size: max(1, math.ceil(df.count() / size))
    across, down = blocks(rows, BLOCK), blocks(anchors, ANCHORS)
    dealt = lambda df, n, name: df.withColumn(name, F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(n)))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = dealt(anchors, down, "b").select("*", every(across, "a"))
    right = dealt(rows, across, "a").select("*", every(down, "b"))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(search, schema)


def first(found: DataFrame, k: int, per: list[str], score: str, id_: str) -> DataFrame:
    """The first k rows of each group with their ``rank``."""
    order = Window.partitionBy(*per).orderBy(F.desc(score), id_)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_positives(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Each anchor's first k other rows of its label: anchor_id, positive_id, positive_score."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width = width_of(anchors, rows)
        block, out = Block(rows, width), [[], [], []]
        for anchor, label, vector in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["v"], width), strict=True):
            best = Best(k)
            for found, scores in block.search(vector, lambda: best.needed):
                own = (block.labels[found] == label) & (block.ids[found] != anchor)
                best.add(block.ids[found[own]], scores[own])
            for column, values in zip(out, (np.full(len(best.ids), anchor), best.ids, best.scores), strict=True):
                column.append(values)
        return pa.table([np.concatenate([np.zeros(0, np.int64), *c]) for c in out], ["anchor_id", "positive_id", "positive_score"])

    return first(in_blocks(anchors, rows, search, POSITIVES), k, ["anchor_id"], "positive_score", "positive_id").drop("rank")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, floor: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its first ``positives``, the first ``negatives`` rows of other labels
    that score between ``floor`` percent and all of the positive's score.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` picks the anchors among them. Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score; higher scores come
    first, ties by smaller id. Rows without a finite vector, a label or an id take no part; of shorter vectors the
    missing components count as 0. Rows repeated under one id each count as candidates, but are
    one anchor (the smallest label and vector). A positive below zero has no negatives. Inner products must fit into 63 bits.
    """
    rows = stored(whole_vectors(vectors, scale), "vectors")
    anchors = stored(rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*"), "anchors")
    nearest = nearest_positives(anchors, rows, positives).where("positive_score >= 0")
    wanted = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width = width_of(anchors, rows)
        block, out = Block(rows, width), [[] for _ in range(5)]
        for anchor, label, near, vector in zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "positives")), matrix(anchors["v"], width), strict=True):
            bands = [(p["positive_id"], p["positive_score"], -(-floor * p["positive_score"] // 100), Best(negatives)) for p in near]
            needed = lambda bands=bands: min(max(low, best.needed) for _, _, low, best in bands)
            for found, scores in block.search(vector, needed):
                other = (block.labels[found] != label) & (scores >= needed())
                ids, scores = block.ids[found[other]], scores[other]
                for _, high, low, best in bands if len(ids) else ():
                    inside = (scores >= low) & (scores <= high)
                    if inside.any():
                        best.add(ids[inside], scores[inside])
            for positive, score, _, best in bands:
                n = len(best.ids)
                for column, values in zip(out, (np.full(n, anchor), np.full(n, positive), np.full(n, score), best.ids, best.scores), strict=True):
                    column.append(values)
        return pa.table([np.concatenate([np.zeros(0, np.int64), *c]) for c in out], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = in_blocks(stored(anchors.join(wanted, "vec_id"), "anchors-with-positives"), rows, search, NEGATIVES)
    ranked = first(found, negatives, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
