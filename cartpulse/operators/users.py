"""User grain: the per-customer roll-up, the user KPI layer and the company summary.

Every function takes ``by``: extra grouping keys (a period, a department, a
customer type). With ``by=()`` the result is the plain company view; with keys
the same code yields one user layer per key value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.functions.columns import interpolated_quantile, safe_div
from cartpulse.functions.sqltext import rounded, with_ctes
from cartpulse.operators.orders import ORDER_LAYER_CTES


def user_rollup(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per customer (and key): order count, item sum and mean, flag sums, mean gap, last order number.

    All aggregates are sums, counts, means and a maximum, so Spark combines them
    map-side; a customer with very many orders costs no more than one row per
    map task before the shuffle on ``user_id``.
    """
    by = list(by)
    return facts.groupBy(*by, "user_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("items_in_order").cast("long").alias("items"),
        F.avg("items_in_order").alias("avg_basket_size"),
        F.sum("reordered_items_in_order").cast("long").alias("reordered_items"),
        F.avg("order_reorder_rate").alias("avg_order_reorder_rate"),
        F.sum("is_small_basket").cast("long").alias("small_baskets"),
        F.avg("days_since_prior_order").alias("mean_days_since_prior"),
        F.max("order_number").alias("max_order_number"),
    )


def user_kpis(rollup: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The user layer: one KPI row per customer, input of every metric and segment.

    ``median_days_since_prior`` is the customer's *mean* gap; the name is kept
    for compatibility with existing reports.
    """
    return rollup.select(
        *by,
        "user_id",
        "orders",
        "items",
        "avg_basket_size",
        safe_div("reordered_items", "items", default=0.0).alias("reorder_rate"),
        safe_div("small_baskets", "orders", default=0.0).alias("small_basket_share"),
        F.col("mean_days_since_prior").alias("median_days_since_prior"),
        F.col("orders").alias("orders_per_customer"),
        F.col("avg_basket_size").alias("avg_items_per_order"),
    )


def overall_summary(kpis: DataFrame, by: Sequence[str] = (), **extra: Column) -> DataFrame:
    """One summary row (per key): customers, totals, means, VPAC, median gap, one-time and power users.

    ``extra`` aggregates are computed in the same pass and follow under their names.
    """
    by = list(by)
    agg = kpis.groupBy(*by).agg(
        F.countDistinct("user_id").alias("active_customers"),
        F.sum("orders").cast("long").alias("total_orders"),
        F.sum("items").cast("long").alias("total_items"),
        F.avg("orders").alias("orders_per_customer"),
        F.avg("avg_basket_size").alias("items_per_order"),
        F.avg("reorder_rate").alias("avg_reorder_rate"),
        F.avg("small_basket_share").alias("small_basket_share"),
        interpolated_quantile("median_days_since_prior", 0.5).alias("median_days_since_prior"),
        F.count_if(F.col("orders") == 1).alias("one_time_customers"),
        F.count_if(F.col("orders") >= 11).alias("power_users"),
        *[c.alias(name) for name, c in extra.items()],
    )
    return agg.select(
        *by,
        "active_customers",
        "total_orders",
        "total_items",
        "orders_per_customer",
        "items_per_order",
        (F.col("orders_per_customer") * F.col("items_per_order")).alias("vpac"),
        "avg_reorder_rate",
        "small_basket_share",
        "median_days_since_prior",
        "one_time_customers",
        "power_users",
        *extra,
    )


def order_quartiles(kpis: DataFrame, column: str = "orders") -> DataFrame:
    """Interpolated p25, p50 and p75 of a user-layer column (orders by default)."""
    q = kpis.agg(interpolated_quantile(F.col(column).cast("double"), [0.25, 0.5, 0.75]).alias("q"))
    return q.select(F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def approx_quartiles(kpis: DataFrame, column: str = "orders", accuracy: int = 10_000) -> DataFrame:
    """Approximate p25, p50, p75 for very large user layers.

    ``percentile_approx`` keeps a bounded sketch per task and returns stored
    values whose rank is within n / accuracy of the exact rank; there is no
    interpolation.
    """
    q = kpis.agg(F.percentile_approx(F.col(column).cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select(F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def most_active(kpis: DataFrame) -> DataFrame:
    """The KPI row of the customer with the most orders, ties to the smallest user_id."""
    return kpis.orderBy(F.desc("orders"), "user_id").limit(1)


def user_lookup(kpis: DataFrame, user_id: int | DataFrame) -> DataFrame:
    """One customer's KPI row; no rows for an unknown id.

    ``user_id`` is a literal id, or a frame with a ``user_id`` column, semi-joined without a hint: the
    planner broadcasts it when its size estimate is under the broadcast threshold and shuffles otherwise.
    """
    if isinstance(user_id, DataFrame):
        return kpis.join(user_id.select("user_id"), "user_id", "left_semi")
    return kpis.where(F.col("user_id") == F.lit(user_id))


# Reference SQL (DuckDB) for the user-grain queries, built on the order layer CTEs.

USER_ROLLUP_CTE = """user_rollup AS (
  SELECT user_id,
         CAST(count(*) AS BIGINT) AS orders,
         CAST(sum(items_in_order) AS BIGINT) AS items,
         avg(items_in_order) AS avg_basket_size,
         CAST(sum(reordered_items_in_order) AS BIGINT) AS reordered_items,
         avg(order_reorder_rate) AS avg_order_reorder_rate,
         CAST(sum(is_small_basket) AS BIGINT) AS small_baskets,
         avg(days_since_prior_order) AS mean_days_since_prior,
         max(order_number) AS max_order_number
  FROM order_facts
  GROUP BY user_id
)"""

USER_KPIS_CTE = """user_kpis AS (
  SELECT user_id, orders, items, avg_basket_size,
         CASE WHEN items = 0 THEN 0.0 ELSE CAST(reordered_items AS DOUBLE) / items END AS reorder_rate,
         CASE WHEN orders = 0 THEN 0.0 ELSE CAST(small_baskets AS DOUBLE) / orders END
           AS small_basket_share,
         mean_days_since_prior AS median_days_since_prior,
         orders AS orders_per_customer,
         avg_basket_size AS avg_items_per_order
  FROM user_rollup
)"""

USER_LAYER_CTES = (*ORDER_LAYER_CTES, USER_ROLLUP_CTE, USER_KPIS_CTE)

USER_ROLLUP_SQL = rounded(
    with_ctes(*ORDER_LAYER_CTES, USER_ROLLUP_CTE) + "SELECT * FROM user_rollup",
    ["avg_basket_size", "avg_order_reorder_rate", "mean_days_since_prior"],
)

USER_KPIS_SQL = rounded(
    with_ctes(*USER_LAYER_CTES) + "SELECT * FROM user_kpis",
    ["avg_basket_size", "reorder_rate", "small_basket_share", "median_days_since_prior", "avg_items_per_order"],
)

OVERALL_SUMMARY_SQL = rounded(
    with_ctes(*USER_LAYER_CTES)
    + """SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS active_customers,
       CAST(sum(orders) AS BIGINT) AS total_orders,
       CAST(sum(items) AS BIGINT) AS total_items,
       avg(orders) AS orders_per_customer,
       avg(avg_basket_size) AS items_per_order,
       avg(orders) * avg(avg_basket_size) AS vpac,
       avg(reorder_rate) AS avg_reorder_rate,
       avg(small_basket_share) AS small_basket_share,
       quantile_cont(median_days_since_prior, 0.5) AS median_days_since_prior,
       CAST(count(*) FILTER (WHERE orders = 1) AS BIGINT) AS one_time_customers,
       CAST(count(*) FILTER (WHERE orders >= 11) AS BIGINT) AS power_users
FROM user_kpis""",
    ["orders_per_customer", "items_per_order", "vpac", "avg_reorder_rate", "small_basket_share", "median_days_since_prior"],
)

ORDER_QUARTILES_SQL = rounded(
    with_ctes(*USER_LAYER_CTES)
    + """SELECT quantile_cont(orders, 0.25) AS p25, quantile_cont(orders, 0.5) AS p50,
       quantile_cont(orders, 0.75) AS p75
FROM user_kpis""",
    ["p25", "p50", "p75"],
)

USER_LOOKUP_SQL = rounded(
    with_ctes(*USER_LAYER_CTES)
    + """SELECT user_id, orders, items, avg_basket_size, reorder_rate, small_basket_share,
       median_days_since_prior
FROM user_kpis
ORDER BY orders DESC, user_id
LIMIT 1""",
    ["avg_basket_size", "reorder_rate", "small_basket_share", "median_days_since_prior"],
)
