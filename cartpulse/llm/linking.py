"""Groups of alike records: comparison in bounded blocks, and connected components of the links found."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartpulse.llm.stored import stored

LINKS = "a bigint, b bigint"
PACKED = "part bigint, keys binary, nodes binary"
# Pairs of rows that are looked at together.
PAIRS = 1 << 18


def shared_buckets(keys: DataFrame) -> DataFrame:
    """(group, node) for every bucket that holds several nodes, from rows (key, node).

    Alike nodes meet under many keys; of buckets with the same nodes, one is returned.
    """
    content = (F.min("node"), F.max("node"), F.count("*"), F.sum(F.xxhash64("node").cast("decimal(38,0)")))
    held = keys.groupBy("key").agg(*(c.alias(name) for c, name in zip(content, ("low", "high", "n", "total"), strict=True))).where("low < high")
    once = held.groupBy("low", "high", "n", "total").agg(F.min("key").alias("key"))
    return keys.join(once.select("key"), "key").select(F.col("key").alias("group"), "node")


def packed(rows: list[tuple[np.ndarray, np.ndarray]], parts: int) -> pa.RecordBatch:
    """Rows (key, node), both unsigned and keys evenly spread, as one row per part of the keys' range: its keys and nodes as bytes.

    There are many keys per record, so Spark shuffles packs instead of single keys.
    """
    key, node = (np.concatenate(column) for column in zip(*rows, strict=True))
    order = np.argsort(key)
    key, node = key[order], node[order]
    once = np.append(True, (np.diff(key) != 0) | (np.diff(node) != 0))[: len(key)]
    key, node = key[once], node[once]
    part = ((key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, np.diff(part) != 0)[: len(part)])
    bounds = pa.py_buffer((8 * np.append(first, len(part))).astype(np.int32))
    columns = [pa.Array.from_buffers(pa.binary(), len(first), [None, bounds, pa.py_buffer(x)]) for x in (key, node)]
    return pa.RecordBatch.from_arrays([pa.array(part[first]), *columns], ["part", "keys", "nodes"])


def meeting(packs: DataFrame) -> DataFrame:
    """The rows (key, node) whose key another node has too, each once, from packed ones.

    Keys that only one node has, usually nearly all, are never written.
    """

    def several(key: np.ndarray) -> np.ndarray:
        same = np.concatenate([[False], np.diff(key) == 0, [False]])
        return np.flatnonzero(same[:-1] | same[1:])

    def scan(table: pa.Table) -> pa.Table:
        key, node = (np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table[c]]) for c in ("keys", "nodes"))
        order = np.argsort(key)
        order = order[several(key[order])]
        order = order[np.lexsort((node[order], key[order]))]
        key, node = key[order], node[order]
        once = np.append(True, (np.diff(key) != 0) | (np.diff(node) != 0))[: len(key)]
        key, node = key[once], node[once]
        out = several(key) if len(key) else once
        return pa.table({"key": key[out], "node": node[out]})

    return packs.groupBy("part").applyInArrow(scan, "key bigint, node bigint")


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (a, b): rows (node, component), its smallest node.

    Alternates two steps until nothing changes: each node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones and itself. Components become stars around their smallest
    node in a number of passes that grows with the logarithm of their size. Every pass is
    joins and map-side combined minima over the links, written to the shared folder.
    """
    def fingerprint(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, fingerprint(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        wide = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stored(near.where("a <> b").distinct(), "links")
        before, now = now, fingerprint(links)
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


class Forest:
    """Disjoint sets over the rows of one block."""

    def __init__(self, labels: np.ndarray):
        _, first, inverse = np.unique(labels, return_index=True, return_inverse=True)
        self.parent = first[inverse]

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def roots(self, rows: np.ndarray) -> np.ndarray:
        found = self.parent[rows]
        while not np.array_equal(up := self.parent[found], found):
            found = up
        self.parent[rows] = found
        return found

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)


def sorted_rows(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A task's rows by cell, and which of them aren't repeats of the row before."""
    table = table.sort_by([("cell", "ascending"), ("node", "ascending"), ("asks", "ascending")])
    cells, nodes, asks = (table[c].to_numpy() for c in ("cell", "node", "asks"))
    return table, np.append(True, (np.diff(cells) != 0) | (np.diff(nodes) != 0) | (asks[1:] != asks[:-1]))[: len(nodes)]


def one_by_one(alike: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]) -> Callable[[pa.Table], pa.Table]:
    """Compares a task's rows in turn. ``alike(table)`` prepares them and returns a test: given one row
    and candidate rows, the candidates that are alike to it."""

    def compare(table: pa.Table) -> pa.Table:
        table, once = sorted_rows(table)
        cells, nodes, asks, told = (table[c].to_numpy() for c in ("cell", "node", "asks", "told"))
        forest, test, found = Forest(table["label"].to_numpy()), alike(table), []
        for rows in np.split(np.arange(len(cells)), np.flatnonzero(np.diff(cells)) + 1):
            rows = rows[once[rows]]
            targets = rows[told[rows]]
            for i in rows[asks[rows]]:
                rest = targets[forest.roots(targets) != forest.root(i)]
                if told[i]:
                    rest = rest[rest > i]
                for j in test(i, rest) if len(rest) else ():
                    if forest.root(i) != forest.root(j):
                        forest.join(i, j)
                        found.append((nodes[i], nodes[j]))
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return compare


def many_at_once(alike: Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]) -> Callable[[pa.Table], pa.Table]:
    """Compares rows of all of a task's cells together. ``alike(table)`` returns a test of pairs: two arrays of rows to booleans.

    The first row of every cell is compared with the others, then the next two, the next four and so on, so
    pairs that earlier rows connected are left out, and there are few passes even over many small cells.
    """

    def compare(table: pa.Table) -> pa.Table:
        table, once = sorted_rows(table)
        table = table.filter(pa.array(once))
        cells, nodes, asks, told = (table[c].to_numpy() for c in ("cell", "node", "asks", "told"))
        forest, test, found = Forest(table["label"].to_numpy()), alike(table), []
        targets, asking = np.flatnonzero(told), np.flatnonzero(asks)
        rank = np.arange(len(asking)) - np.searchsorted(cells[asking], cells[asking])
        first = np.searchsorted(targets, np.where(told[asking], asking + 1, np.searchsorted(cells, cells[asking])))
        n = np.searchsorted(cells[targets], cells[asking], "right") - first
        turn = np.frexp(rank + 1)[1]
        for t in np.unique(turn):
            now = np.flatnonzero((turn == t) & (n > 0))
            for part in np.split(now, np.flatnonzero(np.diff(np.cumsum(n[now]) // PAIRS)) + 1):
                many = n[part]
                a = np.repeat(asking[part], many)
                b = targets[np.repeat(first[part] - np.cumsum(many) + many, many) + np.arange(many.sum())]
                apart = forest.roots(a) != forest.roots(b)
                a, b = a[apart], b[apart]
                met = test(a, b)
                for i, j in zip(a[met].tolist(), b[met].tolist(), strict=True):
                    if forest.root(i) != forest.root(j):
                        forest.join(i, j)
                        found.append((nodes[i], nodes[j]))
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return compare


def links_in_groups(groups: DataFrame, payload: DataFrame, compare: Callable[[pa.Table], pa.Table], block: int, together: int | None = None) -> DataFrame:
    """Links that connect the alike members of each group, comparing them in blocks.

    ``groups`` has rows (group, node), a node in any number of groups, and ``payload`` what is compared, by ``node``. ``compare``
    (``one_by_one`` or ``many_at_once``) finds the links of a task's rows. It skips pairs that are already
    connected, so a task of n rows gives fewer than n links and never a list of pairs.

    Small groups share tasks, so that one compares about ``together`` rows (``block`` if not given). A group beyond ``block`` members is dealt over several: first each
    block by itself; then what is not yet in the group's largest component meets every block.
    No pair of nodes that could still connect two components is left out, and no task holds a
    whole large group.
    """
    columns = [c for c in payload.columns if c != "node"]
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    large = stored(sizes.where("blocks > 1"), "large-groups")
    tasks = F.lit(groups.count() // (together or block) + 1)
    dealt = groups.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def links(rows: DataFrame, *cell: str) -> DataFrame:
        placed = rows.withColumn("cell", F.xxhash64(*cell)).withColumn("task", F.pmod("cell", tasks))
        joined = placed.select("task", "cell", "node", "label", "asks", "told").join(payload, "node").select("task", "cell", "node", "label", "asks", "told", *columns)
        return stored(joined.groupBy("task").applyInArrow(compare, LINKS), "links")

    yes, no = F.lit(True), F.lit(False)
    within = links(dealt.select("group", "part", "node", F.col("node").alias("label"), yes.alias("asks"), yes.alias("told")), "group", "part")
    if large.isEmpty():
        return within

    labelled = dealt.where("blocks > 1").join(components(within), "node", "left").withColumn("label", F.coalesce("component", "node"))
    main = labelled.groupBy("group", "label").count().groupBy("group").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    labelled = labelled.join(main, "group").withColumn("outside", F.col("label") != F.col("main"))
    outside = labelled.where("outside").groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("query_parts"))
    labelled = labelled.join(outside, "group").withColumn("query_part", F.pmod(F.xxhash64("node", F.lit(1)), F.col("query_parts")).cast("int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    told = labelled.select("group", "part", every("query_parts").alias("query_part"), "node", "label", no.alias("asks"), yes.alias("told"))
    asks = labelled.where("outside").select("group", every("blocks").alias("part"), "query_part", "node", "label", yes.alias("asks"), no.alias("told"))
    return within.unionByName(links(told.unionByName(asks), "group", "part", "query_part"))
