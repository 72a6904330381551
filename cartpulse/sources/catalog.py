"""Loading the raw inputs as named tables and looking at them: row counts,
a one-row profile, column listings, stable previews and ad-hoc SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.schemas import RAW_TABLES
from cartpulse.sources.raw import line_items_union, read_raw

# The six inputs of the order analysis, in load order.
ANALYSIS_TABLES = ["shop_orders", "lines_prior", "lines_train", "products", "aisles", "departments"]


def load_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read each input under its declared schema and register it as a temporary view under its name.

    ``order_products``, the union of both line tables, is registered too. A
    missing file raises before any view is replaced.
    """
    names = ANALYSIS_TABLES if names is None else names
    tables = {n: read_raw(spark, data_dir, n, fmt) for n in names}
    if "lines_prior" in tables and "lines_train" in tables:
        tables["order_products"] = line_items_union(tables["lines_prior"], tables["lines_train"])
    for n, df in tables.items():
        df.createOrReplaceTempView(n)
    return tables


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and its stored row count, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row: distinct customers, order records, products, departments, aisles, line items and the largest gap.

    ``date_range_days`` is the largest ``days_since_prior_order`` (the name is
    kept for compatibility though it is a gap, not a date span). Each figure is
    a scalar subquery over its own table.
    """
    orders = tables["shop_orders"]

    def count(name: str):
        return tables[name].agg(F.count(F.lit(1))).scalar()

    gap = F.col("days_since_prior_order")
    return orders.sparkSession.range(1).select(
        orders.agg(F.countDistinct("user_id")).scalar().cast("long").alias("total_users"),
        count("shop_orders").cast("long").alias("total_orders"),
        count("products").cast("long").alias("total_products"),
        count("departments").cast("long").alias("total_departments"),
        count("aisles").cast("long").alias("total_aisles"),
        (count("lines_prior") + count("lines_train")).cast("long").alias("total_order_items"),
        orders.agg(F.max(F.when(~F.isnan(gap), gap))).scalar().alias("date_range_days"),
    )


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a loaded table in order: position, column_name and Spark SQL type name; an unknown name is an error."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(spark.table(name).schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def preview(df: DataFrame, n: int = 5, key: str | None = None) -> DataFrame:
    """The n rows with the smallest key (the first column by default), ties in order of the other columns, so every call shows the same rows.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a merge, never a full sort.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    key = key or df.columns[0]
    return df.orderBy(*(F.col(c).asc_nulls_last() for c in [key, *(c for c in df.columns if c != key)])).limit(n)


# Default ad-hoc query: orders, line items and reorder share per department.
DEFAULT_QUERY = """
SELECT d.department, CAST(COUNT(DISTINCT op.order_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS line_items,
       AVG(op.reordered) AS reorder_share
FROM order_products AS op
LEFT JOIN products AS p ON op.product_id = p.product_id
LEFT JOIN departments AS d ON p.department_id = d.department_id
GROUP BY d.department
"""


def sql_query(spark: SparkSession, data_dir: str, text: str | None = None, path: str | None = None, **args) -> DataFrame:
    """Run SQL text, or the text of a SQL file, over the loaded tables; named ``args`` bind ``:name`` markers."""
    if path is not None:
        text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    load_tables(spark, data_dir)
    return spark.sql(text or DEFAULT_QUERY, args=args or None)


# Reference SQL (DuckDB, over views named after the raw tables) for the loading queries.

RAW_SCAN_SQL = """SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       CASE WHEN isnan(days_since_prior_order) THEN NULL ELSE days_since_prior_order END AS days_since_prior_order,
       timezone('UTC', order_ts) AS order_ts, timezone('UTC', ingested_at) AS ingested_at
FROM shop_orders"""

DATASET_LOAD_SQL = """SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM shop_orders
UNION ALL SELECT 'lines_prior', count(*) FROM lines_prior
UNION ALL SELECT 'lines_train', count(*) FROM lines_train
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'aisles', count(*) FROM aisles
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'order_products', (SELECT count(*) FROM lines_prior) + (SELECT count(*) FROM lines_train)"""

DATASET_PROFILE_SQL = """SELECT CAST((SELECT count(DISTINCT user_id) FROM shop_orders) AS BIGINT) AS total_users,
       CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS total_orders,
       CAST((SELECT count(*) FROM products) AS BIGINT) AS total_products,
       CAST((SELECT count(*) FROM departments) AS BIGINT) AS total_departments,
       CAST((SELECT count(*) FROM aisles) AS BIGINT) AS total_aisles,
       CAST((SELECT count(*) FROM lines_prior) + (SELECT count(*) FROM lines_train) AS BIGINT) AS total_order_items,
       (SELECT max(days_since_prior_order) FROM shop_orders WHERE NOT isnan(days_since_prior_order))
         AS date_range_days"""

TABLE_DESCRIBE_SQL = """SELECT * FROM (VALUES
  (1, 'order_id', 'bigint'), (2, 'user_id', 'bigint'), (3, 'eval_set', 'string'), (4, 'order_number', 'int'),
  (5, 'order_dow', 'int'), (6, 'order_hour_of_day', 'int'), (7, 'days_since_prior_order', 'double'),
  (8, 'order_ts', 'timestamp'), (9, 'ingested_at', 'timestamp')
) AS t(position, column_name, data_type)"""

TABLE_PREVIEW_SQL = "SELECT * FROM products ORDER BY product_id LIMIT 5"

SQL_QUERY_SQL = """WITH order_products AS (
  SELECT order_id, product_id, add_to_cart_order, reordered FROM lines_prior
  UNION ALL
  SELECT order_id, product_id, add_to_cart_order, reordered FROM lines_train
)
SELECT department, orders, line_items, round(reorder_share, 6) + 0.0 AS reorder_share FROM (
""" + DEFAULT_QUERY + """) AS q"""
