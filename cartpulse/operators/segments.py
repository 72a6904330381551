"""Customer segmentation over the user layer.

Labels are ``F.when`` chains, so they stay inside generated code. Quantile
cut points are one-row aggregates used as scalar subqueries: Spark runs each
once and hands every task the value, so no customer rows are paired or moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.columns import interpolated_quantile
from cartpulse.functions.sqltext import rounded, with_ctes
from cartpulse.operators.users import USER_LAYER_CTES

# Frequency segments of the segment filter: name -> inclusive order-count range (None = open).
SEGMENT_RANGES: dict[str, tuple[int, int | None]] = {
    "one_time": (1, 1),
    "occasional": (2, 4),
    "regular": (5, 10),
    "power_users": (11, None),
}

# Frequency labels in display order.
FREQUENCY_LABELS = ["One-time", "Occasional", "Regular", "Power User"]

# Basket-size labels by quartile, smallest first.
BASKET_LABELS = ["Small Basket", "Medium Basket", "Large Basket", "XL Basket"]


def segment_filter(kpis: DataFrame, segment: str) -> DataFrame:
    """Customers of one frequency segment (``one_time``, ``occasional``, ``regular``, ``power_users``)."""
    if segment not in SEGMENT_RANGES:
        raise ValueError(f"unknown segment {segment!r}; known: {', '.join(SEGMENT_RANGES)}")
    lo, hi = SEGMENT_RANGES[segment]
    cond = F.col("orders") >= lo
    if hi is not None:
        cond = cond & (F.col("orders") <= hi)
    return kpis.where(cond)


def frequency_label(orders: Column | str = "orders") -> Column:
    """First match: 1 One-time; up to 4 Occasional; up to 10 Regular; else (NULL included) Power User."""
    o = F.col(orders) if isinstance(orders, str) else orders
    return (
        F.when(o == 1, F.lit(FREQUENCY_LABELS[0]))
        .when(o <= 4, F.lit(FREQUENCY_LABELS[1]))
        .when(o <= 10, F.lit(FREQUENCY_LABELS[2]))
        .otherwise(F.lit(FREQUENCY_LABELS[3]))
    )


def frequency_labels(kpis: DataFrame) -> DataFrame:
    """user_id, orders and frequency segment of every customer."""
    return kpis.select("user_id", "orders", frequency_label().alias("segment"))


def label_table(spark: SparkSession, labels: Sequence[str], name: str, order_name: str) -> DataFrame:
    """A small literal table of labels with their 1-based display order."""
    return spark.createDataFrame([(lab, i + 1) for i, lab in enumerate(labels)], f"{name} string, {order_name} int")


def _segment_aggregates(df: DataFrame, key: str) -> DataFrame:
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("orders").cast("long").alias("total_orders"),
        F.sum("items").cast("long").alias("total_items"),
        F.avg("orders").alias("avg_orders_per_customer"),
        F.avg("avg_basket_size").alias("avg_basket_size"),
    )
    return agg.withColumn("vpac", F.col("avg_orders_per_customer") * F.col("avg_basket_size"))


def frequency_segments(kpis: DataFrame) -> DataFrame:
    """Per frequency label: customers, totals, means, VPAC and shares; always four rows.

    The aggregation yields at most four rows, so the share windows and the join
    to the label list work on four rows, never on customers. An empty segment
    keeps its row with NULL measures.
    """
    labelled = kpis.withColumn("segment", frequency_label())
    agg = _segment_aggregates(labelled, "segment")
    labels = label_table(kpis.sparkSession, FREQUENCY_LABELS, "segment", "segment_order")
    full = F.broadcast(labels).join(agg, "segment", "left")
    total = Window.partitionBy()
    return full.select(
        "segment",
        "segment_order",
        "customers",
        "total_orders",
        "total_items",
        "avg_orders_per_customer",
        "avg_basket_size",
        "vpac",
        (F.col("customers") / F.sum("customers").over(total)).alias("customer_share"),
        (F.col("total_orders") / F.sum("total_orders").over(total)).alias("order_share"),
        (F.col("total_items") / F.sum("total_items").over(total)).alias("item_share"),
    )


def basket_labels(kpis: DataFrame) -> DataFrame:
    """Each customer's basket-size quartile label; ties at a cut point take the lower label.

    Not ``ntile``, which would split ties; a NULL size falls to the last label.
    """
    cuts = kpis.agg(interpolated_quantile(F.col("avg_basket_size"), [0.25, 0.5, 0.75])).scalar()
    x = F.col("avg_basket_size")
    label = (
        F.when(x <= cuts[0], F.lit(BASKET_LABELS[0]))
        .when(x <= cuts[1], F.lit(BASKET_LABELS[1]))
        .when(x <= cuts[2], F.lit(BASKET_LABELS[2]))
        .otherwise(F.lit(BASKET_LABELS[3]))
    )
    return kpis.withColumn("basket_segment", label)


def basket_segments(kpis: DataFrame) -> DataFrame:
    """Per basket label that has customers: count, sums, means and VPAC."""
    return _segment_aggregates(basket_labels(kpis), "basket_segment")


def median_split(kpis: DataFrame) -> DataFrame:
    """Low (orders at most the median) and high cohorts, each with VPAC and its components.

    Both rows always exist; an empty cohort has 0 customers and NULL measures. Customers are first
    summed per order count, which leaves a row for each of a few dozen counts; the median and both
    cohorts come from those rows, so the user layer is read once.
    """
    counts = kpis.groupBy("orders").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("avg_basket_size").alias("sizes"), F.count("avg_basket_size").alias("sized")
    )
    everyone, ascending = Window.partitionBy(), Window.orderBy(F.col("orders").asc_nulls_last())
    known = F.when(F.col("orders").isNotNull(), F.col("customers"))
    ranked = counts.withColumns({"rank": F.sum(known).over(ascending), "last": F.sum(known).over(everyone) - 1})
    value_at = lambda place: F.min(F.when(F.col("rank") > place, F.col("orders"))).over(everyone)
    split = ranked.withColumn("median", (value_at(F.floor(F.col("last") / 2)) + value_at(F.ceil(F.col("last") / 2))) / 2)
    is_low = F.coalesce(F.col("orders") <= F.col("median"), F.lit(False))

    def cohort(name: str, order: int, inside: Column) -> tuple[list[Column], Column]:
        total = lambda c: F.sum(F.when(inside, c))
        parts = {
            "n": F.coalesce(total(F.col("customers")), F.lit(0)),
            "f": total(F.col("orders") * F.col("customers")) / total(known),
            "b": total(F.col("sizes")) / F.nullif(total(F.col("sized")), F.lit(0)),
        }
        row = F.struct(
            F.lit(name).alias("cohort"),
            F.lit(order).alias("cohort_order"),
            F.col("median_orders"),
            F.col(f"{name}_n").cast("long").alias("customers"),
            F.col(f"{name}_f").alias("orders_per_customer"),
            F.col(f"{name}_b").alias("items_per_order"),
            (F.col(f"{name}_f") * F.col(f"{name}_b")).alias("vpac"),
        )
        return [c.alias(f"{name}_{part}") for part, c in parts.items()], row

    (low_sums, low), (high_sums, high) = cohort("low", 1, is_low), cohort("high", 2, ~is_low)
    return split.agg(F.max("median").alias("median_orders"), *low_sums, *high_sums).select(F.inline(F.array(low, high)))


def segment_ranking(segments: DataFrame, metric: str = "vpac") -> DataFrame:
    """Frequency segments ranked by a metric column, largest first, NULLs last, ties by display order."""
    w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col("segment_order"))
    return segments.select(
        "segment",
        "segment_order",
        F.col(metric).cast("double").alias("metric_value"),
        F.row_number().over(w).cast("int").alias("rank"),
        (F.col("customer_share") * 100).alias("customer_pct"),
        (F.col("order_share") * 100).alias("order_pct"),
    )


# Reference SQL (DuckDB) for the segment queries, built on the user layer CTEs.

FREQUENCY_LABELLED_CTE = """frequency_labelled AS (
  SELECT *, CASE WHEN orders = 1 THEN 'One-time' WHEN orders <= 4 THEN 'Occasional'
                 WHEN orders <= 10 THEN 'Regular' ELSE 'Power User' END AS segment
  FROM user_kpis
)"""

FREQUENCY_SEGMENTS_CTE = """frequency_segments AS (
  SELECT l.segment, l.segment_order, CAST(a.customers AS BIGINT) AS customers,
         CAST(a.total_orders AS BIGINT) AS total_orders, CAST(a.total_items AS BIGINT) AS total_items,
         a.avg_orders_per_customer, a.avg_basket_size,
         a.avg_orders_per_customer * a.avg_basket_size AS vpac,
         a.customers / sum(a.customers) OVER () AS customer_share,
         a.total_orders / sum(a.total_orders) OVER () AS order_share,
         a.total_items / sum(a.total_items) OVER () AS item_share
  FROM (VALUES ('One-time', 1), ('Occasional', 2), ('Regular', 3), ('Power User', 4))
         AS l(segment, segment_order)
  LEFT JOIN (SELECT segment, count(*) AS customers, sum(orders) AS total_orders,
                    sum(items) AS total_items, avg(orders) AS avg_orders_per_customer,
                    avg(avg_basket_size) AS avg_basket_size
             FROM frequency_labelled GROUP BY segment) AS a USING (segment)
)"""

BASKET_LABELLED_CTE = """basket_labelled AS (
  SELECT k.*, CASE WHEN k.avg_basket_size <= q.c[1] THEN 'Small Basket'
                   WHEN k.avg_basket_size <= q.c[2] THEN 'Medium Basket'
                   WHEN k.avg_basket_size <= q.c[3] THEN 'Large Basket'
                   ELSE 'XL Basket' END AS basket_segment
  FROM user_kpis AS k,
       (SELECT quantile_cont(avg_basket_size, [0.25, 0.5, 0.75]) AS c FROM user_kpis) AS q
)"""

MEDIAN_SPLIT_CTE = """median_split AS (
  SELECT l.cohort, l.cohort_order, m.median_orders, CAST(coalesce(a.customers, 0) AS BIGINT) AS customers,
         a.orders_per_customer, a.items_per_order, a.orders_per_customer * a.items_per_order AS vpac
  FROM (VALUES ('low', 1), ('high', 2)) AS l(cohort, cohort_order)
  CROSS JOIN (SELECT quantile_cont(orders, 0.5) AS median_orders FROM user_kpis) AS m
  LEFT JOIN (SELECT CASE WHEN k.orders <= m2.median_orders THEN 'low' ELSE 'high' END AS cohort,
                    count(*) AS customers, avg(k.orders) AS orders_per_customer,
                    avg(k.avg_basket_size) AS items_per_order
             FROM user_kpis AS k, (SELECT quantile_cont(orders, 0.5) AS median_orders FROM user_kpis) AS m2
             GROUP BY 1) AS a USING (cohort)
)"""

SEGMENT_FILTER_SQL = rounded(
    with_ctes(*USER_LAYER_CTES)
    + "SELECT user_id, orders, items, avg_basket_size, reorder_rate FROM user_kpis WHERE orders BETWEEN 5 AND 10",
    ["avg_basket_size", "reorder_rate"],
)

FREQUENCY_LABELS_SQL = with_ctes(*USER_LAYER_CTES, FREQUENCY_LABELLED_CTE) + "SELECT user_id, orders, segment FROM frequency_labelled"

FREQUENCY_SEGMENTS_SQL = rounded(
    with_ctes(*USER_LAYER_CTES, FREQUENCY_LABELLED_CTE, FREQUENCY_SEGMENTS_CTE) + "SELECT * FROM frequency_segments",
    ["avg_orders_per_customer", "avg_basket_size", "vpac", "customer_share", "order_share", "item_share"],
)

SEGMENT_RANKING_SQL = rounded(
    with_ctes(*USER_LAYER_CTES, FREQUENCY_LABELLED_CTE, FREQUENCY_SEGMENTS_CTE)
    + """SELECT segment, vpac AS metric_value,
       CAST(row_number() OVER (ORDER BY vpac DESC NULLS LAST, segment_order) AS INTEGER) AS rank,
       100 * customer_share AS customer_pct, 100 * order_share AS order_pct
FROM frequency_segments""",
    ["metric_value", "customer_pct", "order_pct"],
)

BASKET_LABELS_SQL = rounded(
    with_ctes(*USER_LAYER_CTES, BASKET_LABELLED_CTE) + "SELECT user_id, avg_basket_size, basket_segment FROM basket_labelled",
    ["avg_basket_size"],
)

BASKET_SEGMENTS_SQL = rounded(
    with_ctes(*USER_LAYER_CTES, BASKET_LABELLED_CTE)
    + """SELECT basket_segment, CAST(count(*) AS BIGINT) AS customers, CAST(sum(orders) AS BIGINT) AS total_orders,
       CAST(sum(items) AS BIGINT) AS total_items, avg(orders) AS avg_orders_per_customer,
       avg(avg_basket_size) AS avg_basket_size, avg(orders) * avg(avg_basket_size) AS vpac
FROM basket_labelled GROUP BY basket_segment""",
    ["avg_orders_per_customer", "avg_basket_size", "vpac"],
)

MEDIAN_SPLIT_SQL = rounded(
    with_ctes(*USER_LAYER_CTES, MEDIAN_SPLIT_CTE)
    + "SELECT cohort, median_orders, customers, orders_per_customer, items_per_order, vpac FROM median_split",
    ["median_orders", "orders_per_customer", "items_per_order", "vpac"],
)
