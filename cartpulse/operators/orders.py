"""Order grain: current orders, the per-order line roll-up and the order fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.functions.columns import clean_label, nan_to_null, safe_div
from cartpulse.functions.sqltext import rounded, with_ctes

ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "order_ts",
    "ingested_at",
]


def current_orders(feed: DataFrame) -> DataFrame:
    """One row per order_id: the record that arrived last (greatest ``ingested_at``).

    Identical repeated records count once, and a re-sent correction replaces the
    earlier version. ``eval_set`` is trimmed and lower-cased and a NaN gap
    becomes NULL. Each column is its own ``max_by``, so columns that a query
    doesn't use are neither read nor shuffled, and each map task keeps only its
    latest values per order. Fixed-width columns need no sort; only queries that
    use the text column ``eval_set`` pay one.
    """
    latest = feed.groupBy("order_id").agg(*(F.max_by(c, "ingested_at").alias(c) for c in ORDER_COLUMNS[1:]))
    return latest.withColumns({"eval_set": clean_label("eval_set"), "days_since_prior_order": nan_to_null("days_since_prior_order")})


def order_item_rollup(lines: DataFrame, distinct_products: bool = True) -> DataFrame:
    """Per order_id in the line items: lines, sum of reorder flags and (optionally) distinct products.

    Counting distinct products takes two partial aggregations instead of
    ``collect_set``: first per (order, product), then per order. Both combine
    map-side, so even an order holding a large share of all lines is never
    gathered as a set in one task. Without the distinct count the roll-up is a
    single map-side-combined aggregation; the user layer and most reports need
    no more. A flag sum stays NULL when every flag of the order is NULL.
    """
    if not distinct_products:
        return lines.groupBy("order_id").agg(
            F.count(F.lit(1)).cast("long").alias("items_in_order"),
            F.sum("reordered").cast("long").alias("reordered_items_in_order"),
        )
    per_product = lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("reordered").alias("r")
    )
    return per_product.groupBy("order_id").agg(
        F.sum("n").cast("long").alias("items_in_order"),
        F.sum("r").cast("long").alias("reordered_items_in_order"),
        F.count("product_id").cast("long").alias("unique_products_in_order"),
    )


def order_facts(orders: DataFrame, rollup: DataFrame, small_limit: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current orders that have lines, with basket size, reorder rate and small-basket flag.

    The inner join drops orders without lines and lines of unknown orders. Both
    sides come out of an aggregation on ``order_id``, so the join reuses that
    partitioning. ``unique_products_in_order`` is carried when the roll-up has
    it. ``keep`` carries extra order columns (such as ``order_ts``) for callers
    that slice by time.
    """
    o = orders.select(
        "order_id",
        "user_id",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
        *keep,
    )
    joined = o.join(rollup, "order_id", "inner")
    distinct = ["unique_products_in_order"] if "unique_products_in_order" in rollup.columns else []
    return joined.select(
        "order_id",
        "user_id",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
        "items_in_order",
        "reordered_items_in_order",
        *distinct,
        safe_div("reordered_items_in_order", "items_in_order", default=None).alias("order_reorder_rate"),
        F.when(F.col("items_in_order") <= small_limit, 1).otherwise(0).cast("int").alias("is_small_basket"),
        *keep,
    )


# Reference SQL (DuckDB, over views named after the raw tables) stating what
# the order-grain queries return. Tests compare the Spark results with it.

CURRENT_ORDERS_CTE = """current_orders AS (
  SELECT order_id, user_id, lower(trim(eval_set)) AS eval_set, order_number, order_dow,
         order_hour_of_day,
         CASE WHEN isnan(days_since_prior_order) THEN NULL ELSE days_since_prior_order END
           AS days_since_prior_order,
         order_ts, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM shop_orders) AS ranked
  WHERE rn = 1
)"""

ORDER_PRODUCTS_CTE = """order_products AS (
  SELECT order_id, product_id, add_to_cart_order, reordered FROM lines_prior
  UNION ALL
  SELECT order_id, product_id, add_to_cart_order, reordered FROM lines_train
)"""

ORDER_ITEM_ROLLUP_CTE = """order_item_rollup AS (
  SELECT order_id,
         CAST(count(*) AS BIGINT) AS items_in_order,
         CAST(sum(reordered) AS BIGINT) AS reordered_items_in_order,
         CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products_in_order
  FROM order_products
  GROUP BY order_id
)"""

ORDER_FACTS_CTE = """order_facts AS (
  SELECT o.order_id, o.user_id, o.order_number, o.order_dow, o.order_hour_of_day,
         o.days_since_prior_order, r.items_in_order, r.reordered_items_in_order,
         r.unique_products_in_order,
         CAST(r.reordered_items_in_order AS DOUBLE) / r.items_in_order AS order_reorder_rate,
         CAST(CASE WHEN r.items_in_order <= 3 THEN 1 ELSE 0 END AS INTEGER) AS is_small_basket,
         o.order_ts
  FROM current_orders AS o
  JOIN order_item_rollup AS r USING (order_id)
)"""

ORDER_LAYER_CTES = (CURRENT_ORDERS_CTE, ORDER_PRODUCTS_CTE, ORDER_ITEM_ROLLUP_CTE, ORDER_FACTS_CTE)

CURRENT_ORDERS_SQL = with_ctes(CURRENT_ORDERS_CTE) + "SELECT * FROM current_orders"

LINE_ITEMS_UNION_SQL = with_ctes(ORDER_PRODUCTS_CTE) + "SELECT * FROM order_products"

ORDER_ITEM_ROLLUP_SQL = with_ctes(ORDER_PRODUCTS_CTE, ORDER_ITEM_ROLLUP_CTE) + "SELECT * FROM order_item_rollup"

ORDER_FACTS_SQL = rounded(
    with_ctes(*ORDER_LAYER_CTES) + "SELECT * EXCLUDE (order_ts) FROM order_facts",
    ["days_since_prior_order", "order_reorder_rate"],
)
