"""Stored tables with all-or-nothing replacement, on any file system Spark can write.

Each write of a table goes to a new folder; only after the folder is complete
is a one-line entry appended to the table's commit log (``_commits``, JSON).
Readers take the folder of the latest log entry. A run that stops midway
leaves an uncommitted folder that no reader ever sees, so a table is always
either its old or its new complete version, and the next run simply writes
again. Nothing is deleted: earlier versions stay readable until an operator
removes them.

A table may also be stored by partition key. A version then writes only the
partitions it replaces, and its log entry lists the folder of every partition
(``parts``), most of them carried over from earlier versions; so an update that
touches a few keys rewrites a few partitions, not the whole table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartpulse.session import shared_dir

LOG_SCHEMA = (
    "version long, folder string, fmt string, tag string, committed_at timestamp, parts string, schema string"
)

# Folder-name column of partitioned tables; it holds an integer key per row.
PART = "part_key"


def source_key(data_dir: str) -> str:
    """A short, stable folder name for one input location."""
    norm = data_dir.rstrip("/")
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{os.path.basename(norm) or 'data'}-{digest}"


def job_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where a job keeps its stored tables for one input location, below the shared folder."""
    return f"{shared_dir(spark)}/cartpulse/{source_key(data_dir)}/{job}"


class TableStore:
    """Named tables below one root folder, each replaced as a whole by committed versions.

    One store object is meant for one writer at a time: it remembers the
    commit entries it has read or written, so repeated lookups in a job cost
    no extra Spark job. Use a new object to see commits made by others.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._heads: dict[str, Row | None] = {}

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _entries(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self._log(name))
        except AnalysisException:
            return None

    def head(self, name: str) -> Row | None:
        """The latest commit entry of a table, or None if it was never committed."""
        if name not in self._heads:
            log = self._entries(name)
            self._heads[name] = (
                None if log is None else log.orderBy(F.col("version").desc(), F.col("committed_at").desc()).first()
            )
        return self._heads[name]

    def _load(self, entry: Row, keys: Iterable[int] | None = None) -> DataFrame:
        if entry["parts"] is not None:
            parts = json.loads(entry["parts"])
            if keys is not None:
                wanted = {str(k) for k in keys}
                parts = {k: v for k, v in parts.items() if k in wanted}
            schema = T.StructType.fromJson(json.loads(entry["schema"]))
            if not parts:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(*[parts[k] for k in sorted(parts)])
        reader = self.spark.read.format(entry["fmt"])
        if entry["fmt"] == "csv":
            reader = reader.option("header", True)
        return reader.load(entry["folder"])

    def read_before(self, name: str, version: int) -> DataFrame | None:
        """The latest committed version older than ``version``, or None."""
        log = self._entries(name)
        row = None if log is None else log.where(F.col("version") < version).orderBy(F.col("version").desc()).first()
        return None if row is None else self._load(row)

    def exists(self, name: str) -> bool:
        return self.head(name) is not None

    def read(self, name: str) -> DataFrame:
        h = self.head(name)
        if h is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self._load(h)

    def write(
        self, name: str, df: DataFrame, fmt: str = "parquet", tag: str | None = None, **options: str
    ) -> Row:
        """Write a complete new version and commit it; returns the commit entry."""
        h = self.head(name)
        version = (h["version"] + 1) if h is not None else 1
        folder = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        df.write.format(fmt).options(**options).mode("errorifexists").save(folder)
        return self._commit(name, version, folder, fmt, tag, None, None)

    def _commit(self, name: str, version: int, folder: str, fmt: str, tag: str | None,
                parts: str | None, schema: str | None) -> Row:
        entry = (version, folder, fmt, tag, dt.datetime.now(dt.timezone.utc), parts, schema)
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").json(self._log(name))
        self._heads[name] = Row(version=version, folder=folder, fmt=fmt, tag=tag, committed_at=entry[4],
                                parts=parts, schema=schema)
        return self._heads[name]

    def partition_keys(self, name: str) -> list[int] | None:
        """The partition keys of a partitioned table's latest version; None if it is not partitioned."""
        h = self.head(name)
        if h is None or h["parts"] is None:
            return None
        return sorted(int(k) for k in json.loads(h["parts"]))

    def read_partitions(self, name: str, keys: Iterable[int]) -> DataFrame:
        """The rows of the given partition keys of a partitioned table's latest version."""
        h = self.head(name)
        if h is None or h["parts"] is None:
            raise ValueError(f"table {name!r} is not stored by partition")
        return self._load(h, keys)

    def write_partitions(self, name: str, df: DataFrame, key: Column, replaced: Iterable[int],
                         tag: str | None = None) -> Row:
        """Commit a version that replaces the partitions ``replaced`` with the rows of ``df``.

        ``key`` gives each row's integer partition key and must map every row of
        ``df`` into ``replaced``, unless the table is new or stored whole, in which
        case ``df`` is the whole table. Partitions not replaced are carried over
        from the latest version; a replaced partition without rows disappears.
        """
        h = self.head(name)
        version = (h["version"] + 1) if h is not None else 1
        folder = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        df.withColumn(PART, key.cast("int")).write.partitionBy(PART).mode("errorifexists").parquet(folder)
        written = [r[0] for r in self.spark.read.schema(f"{PART} int").parquet(folder).select(PART).distinct().collect()]
        carried = json.loads(h["parts"]) if h is not None and h["parts"] is not None else {}
        gone = {str(k) for k in replaced}
        parts = {k: v for k, v in carried.items() if k not in gone}
        for k in written:
            parts[str(k)] = f"{folder}/{PART}={k}"
        return self._commit(name, version, folder, "parquet", tag, json.dumps(parts, sort_keys=True), df.schema.json())
