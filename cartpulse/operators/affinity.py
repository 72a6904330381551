"""Products bought together: pairs found in many baskets, with support, confidence and lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.functions.frames import bounded_broadcast
from cartpulse.functions.sqltext import rounded, with_ctes
from cartpulse.operators.orders import CURRENT_ORDERS_CTE, ORDER_PRODUCTS_CTE


def baskets(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_id, product_id) once for every product of an order that is in ``orders``.

    Lines are shuffled by order alone, which serves both the distinct products and the join.
    """
    return lines.select("order_id", "product_id").repartition("order_id").distinct().join(orders.select("order_id"), "order_id", "left_semi")


def frequent_pairs(baskets: DataFrame, min_orders: int = 100) -> DataFrame:
    """Product pairs (a < b) found together in at least ``min_orders`` baskets.

    ``baskets`` holds each (order_id, product_id) once and is read several times, so it should be a stored
    table. A pair can't be more frequent than its rarer product, so products in fewer
    baskets go before any pair is made; that is most of a catalog and leaves short baskets. The rest pair up
    inside their order, and counts are combined in every task before they are shuffled: a
    product in nearly every basket adds one row per task and partner, not one per basket. An order with very
    many products is split over tasks by adaptive execution.
    """
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    frequent = bounded_broadcast(per_product)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    left, right = kept.withColumnRenamed("product_id", "product_a"), kept.withColumnRenamed("product_id", "product_b")
    pairs = (
        left.join(right, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    total = baskets.agg(F.countDistinct("order_id")).scalar()
    count_of = lambda side: frequent.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
    together = F.col("orders_together")
    return (
        pairs.join(count_of("a"), "product_a")
        .join(count_of("b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            (together / total).alias("support"),
            (together / F.col("orders_a")).alias("confidence_ab"),
            (together / F.col("orders_b")).alias("confidence_ba"),
            (together / F.col("orders_a") / (F.col("orders_b") / total)).alias("lift"),
        )
    )


# Reference SQL (DuckDB) of the pairs in at least 100 baskets.
CROSS_SELL_PAIRS_SQL = rounded(
    with_ctes(
    CURRENT_ORDERS_CTE,
    ORDER_PRODUCTS_CTE,
    """baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_products WHERE order_id IN (SELECT order_id FROM current_orders)
)""",
    "sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)",
) + """SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       count(*) / any_value(t.n) AS support, count(*) / any_value(sa.n) AS confidence_ab,
       count(*) / any_value(sb.n) AS confidence_ba,
       count(*) / any_value(sa.n) / (any_value(sb.n) / any_value(t.n)) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sizes AS sa ON sa.product_id = a.product_id JOIN sizes AS sb ON sb.product_id = b.product_id
CROSS JOIN (SELECT count(DISTINCT order_id) AS n FROM baskets) AS t
GROUP BY a.product_id, b.product_id HAVING count(*) >= 100""",
    ["support", "confidence_ab", "confidence_ba", "lift"],
    digits=12,
)
