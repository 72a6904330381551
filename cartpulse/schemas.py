"""Declared schemas of the raw inputs and of the derived layers.

Keys and counts are 64-bit; flags and small ordinals are 32-bit integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
        T.StructField("order_ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LINE_ITEMS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.LongType()),
        T.StructField("department_id", T.LongType()),
    ]
)

AISLES = T.StructType([T.StructField("aisle_id", T.LongType()), T.StructField("aisle", T.StringType())])

DEPARTMENTS = T.StructType(
    [T.StructField("department_id", T.LongType()), T.StructField("department", T.StringType())]
)

KPI_TARGETS = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("grain", T.StringType()),
        T.StructField("target_value", T.DoubleType()),
        T.StructField("owner_role", T.StringType()),
    ]
)

# The raw inputs by table name, in load order.
RAW_TABLES: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "lines_prior": LINE_ITEMS,
    "lines_train": LINE_ITEMS,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "kpi_targets": KPI_TARGETS,
}

# Column order of the derived layers.
ORDER_FACTS_COLUMNS = [
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "items_in_order",
    "reordered_items_in_order",
    "unique_products_in_order",
    "order_reorder_rate",
    "is_small_basket",
]

USER_ROLLUP_COLUMNS = [
    "user_id",
    "orders",
    "items",
    "avg_basket_size",
    "reordered_items",
    "avg_order_reorder_rate",
    "small_baskets",
    "mean_days_since_prior",
    "max_order_number",
]

USER_KPIS_COLUMNS = [
    "user_id",
    "orders",
    "items",
    "avg_basket_size",
    "reorder_rate",
    "small_basket_share",
    "median_days_since_prior",
    "orders_per_customer",
    "avg_items_per_order",
]
