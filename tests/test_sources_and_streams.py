"""Reading under declared schemas, stored tables, the feed merge, layer reuse, CSV export,
the two streams and the end-to-end run."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from cartpulse.schemas import RAW_TABLES, SHOP_ORDERS
from cartpulse.sources.raw import SchemaMismatch, read_declared, read_raw
from cartpulse.sources.store import TableStore
from tests.conftest import rows_of


def test_missing_file_raises(spark, scratch):
    with pytest.raises(AnalysisException):
        read_raw(spark, scratch, "shop_orders")


def test_wrong_type_and_missing_column_raise(spark, scratch, sf0001):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    orders.withColumn("order_number", F.col("order_number").cast("string")).write.parquet(f"{scratch}/a")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{scratch}/a", SHOP_ORDERS)
    orders.drop("order_dow").write.parquet(f"{scratch}/b")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{scratch}/b", SHOP_ORDERS)


def test_extra_columns_dropped_and_nan_nulled(spark, scratch, sf0001):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    orders.withColumn("extra", F.lit(1)).withColumn(
        "days_since_prior_order", F.lit(float("nan"))
    ).write.parquet(f"{scratch}/c")
    df = read_declared(spark, f"{scratch}/c", SHOP_ORDERS)
    assert df.columns == SHOP_ORDERS.names
    assert df.where(F.col("days_since_prior_order").isNotNull()).count() == 0
    assert df.count() == orders.count()


def test_csv_round_trip(spark, scratch, sf0001):
    parquet = read_raw(spark, sf0001, "lines_prior")
    parquet.write.option("header", True).csv(f"{scratch}/lines")
    back = read_declared(spark, f"{scratch}/lines", RAW_TABLES["lines_prior"], fmt="csv")
    assert rows_of(back) == rows_of(parquet)


def test_store_ignores_uncommitted_folders(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.head("t") is None
    store.write("t", spark.range(3))
    # A folder written without a commit entry, as a stopped run would leave it.
    spark.range(100).write.parquet(f"{scratch}/t/v000002-stopped")
    assert store.read("t").count() == 3
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    assert store.read_before("t", store.head("t")["version"]).count() == 3


def split_feed(spark, feed, folder, parts=4):
    """Write the feed as several files in arrival order, one per micro-batch."""
    bounds = feed.agg(F.percentile_approx("ingested_at", [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for i in range(parts):
        part = feed
        if edges[i] is not None:
            part = part.where(F.col("ingested_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("ingested_at") <= F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def flatten_into(spark, parts, folder):
    """Copy part folders into one folder of files, so a file stream sees them one by one."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(parts):
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                os.link(f"{p}/{f}", f"{folder}/{i:03d}-{f}")


def _feed_rows(spark, rows):
    cols = "order_id long, user_id long, eval_set string, order_number int, order_dow int, " \
           "order_hour_of_day int, days_since_prior_order double, order_ts string, ingested_at string"
    df = spark.createDataFrame(rows, cols)
    return df.withColumn("order_ts", F.col("order_ts").cast("timestamp")).withColumn(
        "ingested_at", F.col("ingested_at").cast("timestamp")
    )
