"""Which departments moved items per order from one period to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.functions.frames import bounded_broadcast
from cartpulse.functions.sqltext import rounded, with_ctes
from cartpulse.operators.orders import CURRENT_ORDERS_CTE, ORDER_PRODUCTS_CTE
from cartpulse.operators.trends import PERIOD_KEYS, with_periods


def department_levels(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each department's part of items per order, per week and month: grain, period_start, department_id, level.

    Items per order is the mean over customers of lines per order; a department's level is the same mean
    with only its lines counted, so the levels of a period add up to the metric. Lines are
    counted per order and department before they are shuffled. One department of every order carries
    the order's count, and one row of every customer the customer's, so a single pass gives lines, orders
    and customers.
    """
    prod = bounded_broadcast(products.select("product_id", "department_id"))
    counted = lines.select("order_id", "product_id").join(prod, "product_id", "left").groupBy("order_id", "department_id").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("order_id").orderBy("department_id")
    dated = counted.join(orders.select("order_id", "user_id", "order_ts"), "order_id").withColumn("order_count", (F.row_number().over(in_order) == 1).cast("int"))
    customer = Window.partitionBy(*PERIOD_KEYS, "user_id")
    parts = with_periods(dated).select(
        *PERIOD_KEYS,
        "department_id",
        (F.row_number().over(customer.orderBy("order_id", "department_id")) == 1).cast("int").alias("customer_count"),
        (F.col("n") / F.sum("order_count").over(customer)).alias("lines_per_order"),
    )
    sums = parts.groupBy(*PERIOD_KEYS, "department_id").agg(F.sum("lines_per_order").alias("total"), F.sum("customer_count").alias("customers"))
    return sums.select(*PERIOD_KEYS, "department_id", (F.col("total") / F.sum("customers").over(Window.partitionBy(*PERIOD_KEYS))).alias("level"))


def basket_change_by_department(levels: DataFrame, departments: DataFrame) -> DataFrame:
    """Change of each department's level against the calendar period before, where both periods have orders.

    ``levels`` has a row per period and department. Each row also stands as the prior level of the period after it, so one
    grouping pairs them; a department without lines in one of the two counts as 0 there.
    """
    after = F.when(F.col("grain") == "week", F.date_add("period_start", 7)).otherwise(F.add_months("period_start", 1))
    none = F.lit(None).cast("double")
    as_both = F.array(
        F.struct(F.col("period_start").alias("at"), F.col("level").alias("now"), none.alias("prior")),
        F.struct(after.alias("at"), none.alias("now"), F.col("level").alias("prior")),
    )
    paired = levels.select("grain", "department_id", F.inline(as_both)).groupBy("grain", F.col("at").alias("period_start"), "department_id").agg(
        F.max("now").alias("now"), F.max("prior").alias("before")
    )
    period = Window.partitionBy(*PERIOD_KEYS)
    known = paired.withColumns({"has_now": F.count("now").over(period), "has_before": F.count("before").over(period)}).where("has_now > 0 AND has_before > 0")
    level, prior = F.coalesce("now", F.lit(0.0)), F.coalesce("before", F.lit(0.0))
    changes = known.select(*PERIOD_KEYS, "department_id", prior.alias("prior_level"), level.alias("level"), (level - prior).alias("contribution"))
    names = bounded_broadcast(departments.select("department_id", "department"))
    return changes.join(names, "department_id", "left").select(*PERIOD_KEYS, "department_id", "department", "prior_level", "level", "contribution")


# Reference SQL (DuckDB).
BASKET_CHANGE_BY_DEPARTMENT_SQL = rounded(
    with_ctes(
    CURRENT_ORDERS_CTE,
    ORDER_PRODUCTS_CTE,
    """dated AS (
  SELECT grain, CAST(date_trunc(grain, timezone('UTC', order_ts)) AS DATE) AS p, user_id, order_id, department_id
  FROM order_products JOIN current_orders USING (order_id) LEFT JOIN products USING (product_id)
  CROSS JOIN (VALUES ('week'), ('month')) AS g(grain)
)""",
    "customers AS (SELECT grain, p, user_id, count(DISTINCT order_id) AS orders FROM dated GROUP BY ALL)",
    "periods AS (SELECT grain, p, count(*) AS customers FROM customers GROUP BY ALL)",
    """levels AS (
  SELECT grain, p, department_id, sum(1 / orders) / any_value(periods.customers) AS level
  FROM dated JOIN customers USING (grain, p, user_id) JOIN periods USING (grain, p) GROUP BY ALL
)""",
    """pairs AS (
  SELECT a.grain, a.p, b.p AS q FROM periods AS a JOIN periods AS b
  ON a.grain = b.grain AND b.p = a.p - CASE WHEN a.grain = 'week' THEN INTERVAL 7 DAY ELSE INTERVAL 1 MONTH END
)""",
    """both_levels AS (
  SELECT pairs.grain, pairs.p, department_id, 0.0 AS prior_level, level FROM pairs JOIN levels USING (grain, p)
  UNION ALL
  SELECT pairs.grain, pairs.p, department_id, level, 0.0 FROM pairs JOIN levels ON levels.grain = pairs.grain AND levels.p = q
)""",
) + """SELECT grain, p AS period_start, department_id, any_value(department) AS department, sum(prior_level) AS prior_level,
       sum(level) AS level, sum(level) - sum(prior_level) AS contribution
FROM both_levels LEFT JOIN departments USING (department_id) GROUP BY grain, p, department_id""",
    ["prior_level", "level", "contribution"],
    digits=12,
)
