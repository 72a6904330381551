"""Reference SQL (DuckDB) for the metric and KPI-table queries.

Each constant states, from the raw tables, what the matching query returns;
tests compare the Spark results with it.
"""

from __future__ import annotations

from cartpulse.functions.sqltext import keyed_metric_ctes, rounded, with_ctes
from cartpulse.operators.orders import ORDER_LAYER_CTES
from cartpulse.operators.users import USER_LAYER_CTES

METRIC_WIDE_CTE = """metric_wide AS (
  SELECT avg(orders) * avg(avg_basket_size) AS vpac,
         CAST(count(*) AS DOUBLE) AS active_customers,
         avg(orders) AS orders_per_customer,
         avg(avg_basket_size) AS items_per_order,
         avg(reorder_rate) AS reorder_rate,
         avg(small_basket_share) AS small_basket_share,
         quantile_cont(median_days_since_prior, 0.5) AS median_days_since_prior
  FROM user_kpis
)"""

# Registry metadata: ordinal, name, type, tier, unit, owner role, direction,
# hard min, hard max, warning min, warning max, NULL allowed.
REGISTRY_CTE = """registry AS (
  SELECT * FROM (VALUES
    (1, 'vpac', 'north_star', 'P0', 'items/customer', 'Growth', 'higher_is_better', 0.0, NULL, 100.0, NULL, false),
    (2, 'active_customers', 'driver', 'P0', 'customers', 'Growth', 'higher_is_better', 1.0, NULL, NULL, NULL, false),
    (3, 'orders_per_customer', 'driver', 'P0', 'orders/customer', 'Lifecycle', 'higher_is_better', 1.0, NULL, NULL, NULL, false),
    (4, 'items_per_order', 'driver', 'P0', 'items/order', 'Merchandising', 'higher_is_better', 1.0, NULL, NULL, NULL, false),
    (5, 'reorder_rate', 'guardrail', 'P1', 'rate', 'Lifecycle', 'higher_is_better', 0.0, 1.0, 0.30, NULL, false),
    (6, 'small_basket_share', 'guardrail', 'P1', 'rate', 'Product', 'lower_is_better', 0.0, 1.0, NULL, 0.30, false),
    (7, 'median_days_since_prior', 'guardrail', 'P2', 'days', 'Lifecycle', 'lower_is_better', 1.0, NULL, NULL, 30.0, true)
  ) AS t(ordinal, metric_name, metric_type, tier, unit, owner_role, directionality,
         hard_min, hard_max, warn_min, warn_max, allow_null)
)"""

METRIC_CHECKED_CTE = """metric_checked AS (
  SELECT r.*, v.value,
         CASE WHEN v.value IS NULL THEN CASE WHEN r.allow_null THEN NULL ELSE 'null_not_allowed' END
              WHEN r.hard_min IS NOT NULL AND v.value < r.hard_min THEN 'below_min'
              WHEN r.hard_max IS NOT NULL AND v.value > r.hard_max THEN 'above_max'
         END AS reason,
         CASE WHEN v.value IS NULL THEN 'UNKNOWN'
              WHEN (r.hard_min IS NOT NULL AND v.value < r.hard_min)
                OR (r.hard_max IS NOT NULL AND v.value > r.hard_max) THEN 'CRITICAL'
              WHEN (r.warn_min IS NOT NULL AND v.value < r.warn_min)
                OR (r.warn_max IS NOT NULL AND v.value > r.warn_max) THEN 'WARNING'
              ELSE 'OK'
         END AS rule_status
  FROM registry AS r
  JOIN (SELECT 'vpac' AS metric_name, vpac AS value FROM metric_wide
        UNION ALL SELECT 'active_customers', active_customers FROM metric_wide
        UNION ALL SELECT 'orders_per_customer', orders_per_customer FROM metric_wide
        UNION ALL SELECT 'items_per_order', items_per_order FROM metric_wide
        UNION ALL SELECT 'reorder_rate', reorder_rate FROM metric_wide
        UNION ALL SELECT 'small_basket_share', small_basket_share FROM metric_wide
        UNION ALL SELECT 'median_days_since_prior', median_days_since_prior FROM metric_wide
       ) AS v USING (metric_name)
)"""

KPI_TABLE_CTE = """kpi_table AS (
  SELECT metric_name, metric_type, tier, value, unit, owner_role, directionality, status, layer,
         CAST(row_number() OVER (ORDER BY CASE WHEN layer = 'executive' THEN 0 ELSE 1 END, ordinal)
              AS INTEGER) AS position
  FROM (SELECT metric_name, metric_type, tier, ordinal, unit, owner_role, directionality,
               CASE WHEN reason IS NULL THEN value END AS value,
               CASE WHEN reason IS NOT NULL THEN 'ERROR' ELSE rule_status END AS status,
               CASE WHEN reason IS NULL AND tier IN ('P0', 'P1') THEN 'executive' ELSE 'diagnostic' END
                 AS layer
        FROM metric_checked) AS k
)"""

KPI_CTES = (*USER_LAYER_CTES, METRIC_WIDE_CTE, REGISTRY_CTE, METRIC_CHECKED_CTE, KPI_TABLE_CTE)


def _one_metric(name: str, cast: str = "") -> str:
    expr = f"CAST({name} AS BIGINT)" if cast == "long" else name
    sql = with_ctes(*USER_LAYER_CTES, METRIC_WIDE_CTE) + f"SELECT {expr} AS {name} FROM metric_wide"
    return sql if cast == "long" else rounded(sql, [name])


METRIC_VPAC_SQL = _one_metric("vpac")
METRIC_ACTIVE_CUSTOMERS_SQL = _one_metric("active_customers", "long")
METRIC_ORDERS_PER_CUSTOMER_SQL = _one_metric("orders_per_customer")
METRIC_ITEMS_PER_ORDER_SQL = _one_metric("items_per_order")
METRIC_REORDER_RATE_SQL = _one_metric("reorder_rate")
METRIC_SMALL_BASKET_SHARE_SQL = _one_metric("small_basket_share")
METRIC_MEDIAN_DAYS_SINCE_PRIOR_SQL = _one_metric("median_days_since_prior")

METRIC_VALIDATE_SQL = rounded(
    with_ctes(*USER_LAYER_CTES, METRIC_WIDE_CTE, REGISTRY_CTE, METRIC_CHECKED_CTE)
    + "SELECT metric_name, value, reason IS NULL AS is_valid, reason FROM metric_checked",
    ["value"],
)

METRIC_STATUS_SQL = rounded(
    with_ctes(*USER_LAYER_CTES, METRIC_WIDE_CTE, REGISTRY_CTE, METRIC_CHECKED_CTE)
    + "SELECT metric_name, value, rule_status AS status FROM metric_checked",
    ["value"],
)

METRIC_BY_NAME_SQL = rounded(
    with_ctes(*USER_LAYER_CTES, METRIC_WIDE_CTE, REGISTRY_CTE, METRIC_CHECKED_CTE)
    + "SELECT metric_name, value, reason IS NULL AS is_valid FROM metric_checked WHERE metric_name = 'reorder_rate'",
    ["value"],
)

KPI_TABLE_SQL = rounded(with_ctes(*KPI_CTES) + "SELECT * FROM kpi_table", ["value"])

KPI_EXECUTIVE_SQL = rounded(
    with_ctes(*KPI_CTES) + "SELECT metric_name, tier, value, status, position FROM kpi_table WHERE layer = 'executive'",
    ["value"],
)

KPI_DIAGNOSTIC_SQL = rounded(
    with_ctes(*KPI_CTES) + "SELECT metric_name, tier, value, status, position FROM kpi_table WHERE layer = 'diagnostic'",
    ["value"],
)

KPI_BY_OWNER_SQL = rounded(
    with_ctes(*KPI_CTES) + "SELECT metric_name, owner_role, value, status FROM kpi_table WHERE owner_role = 'Lifecycle'",
    ["value"],
)

NORTH_STAR_SQL = rounded(
    with_ctes(*USER_LAYER_CTES)
    + """SELECT avg(orders) * avg(avg_basket_size) AS vpac, avg(orders) AS orders_per_customer,
       avg(avg_basket_size) AS items_per_order, 'items/customer' AS unit, 'Growth' AS owner_role,
       'P0' AS tier
FROM user_kpis""",
    ["vpac", "orders_per_customer", "items_per_order"],
)

METRIC_SAFE_RATIO_SQL = rounded(
    with_ctes(*ORDER_LAYER_CTES)
    + """SELECT ratio_name, numerator, denominator,
       CASE WHEN denominator = 0 THEN 0.0 WHEN numerator IS NULL THEN NULL
            ELSE numerator / denominator END AS value
FROM (
  SELECT 'items_per_order_pooled' AS ratio_name, CAST(sum(items_in_order) AS DOUBLE) AS numerator,
         CAST(count(*) AS DOUBLE) AS denominator FROM order_facts
  UNION ALL
  SELECT 'reorder_rate_pooled', CAST(sum(reordered_items_in_order) AS DOUBLE),
         CAST(coalesce(sum(items_in_order), 0) AS DOUBLE) FROM order_facts
  UNION ALL
  SELECT 'small_basket_share_pooled', CAST(sum(is_small_basket) AS DOUBLE),
         CAST(count(*) AS DOUBLE) FROM order_facts
) AS ratios""",
    ["numerator", "denominator", "value"],
)

YEAR_FACTS_CTE = """year_facts AS (
  SELECT *, year(timezone('UTC', order_ts)) AS period FROM order_facts
)"""

_YEAR_KPIS, _YEAR_METRICS = keyed_metric_ctes("year", "year_facts", ["period"])

PERIOD_COMPARE_CTE = """period_compare AS (
  SELECT metric_name, metric_order, p1 AS period1_value, p2 AS period2_value, p2 - p1 AS difference,
         CASE WHEN p1 = 0 THEN 0.0 ELSE (p2 - p1) / p1 END AS pct_change
  FROM (SELECT metric_name, metric_order, max(CASE WHEN period = 2024 THEN value END) AS p1,
               max(CASE WHEN period = 2025 THEN value END) AS p2
        FROM (SELECT period, 'vpac' AS metric_name, 1 AS metric_order, vpac AS value FROM year_metrics
              UNION ALL SELECT period, 'active_customers', 2, CAST(active_customers AS DOUBLE) FROM year_metrics
              UNION ALL SELECT period, 'orders_per_customer', 3, orders_per_customer FROM year_metrics
              UNION ALL SELECT period, 'items_per_order', 4, items_per_order FROM year_metrics
              UNION ALL SELECT period, 'reorder_rate', 5, reorder_rate FROM year_metrics
              UNION ALL SELECT period, 'small_basket_share', 6, small_basket_share FROM year_metrics
              UNION ALL SELECT period, 'median_days_since_prior', 7, median_days_since_prior FROM year_metrics) AS l
        GROUP BY metric_name, metric_order) AS p
  WHERE p1 IS NOT NULL AND p2 IS NOT NULL
)"""

PERIOD_COMPARE_CTES = (*ORDER_LAYER_CTES, YEAR_FACTS_CTE, _YEAR_KPIS, _YEAR_METRICS, PERIOD_COMPARE_CTE)

PERIOD_COMPARE_SQL = rounded(
    with_ctes(*PERIOD_COMPARE_CTES)
    + "SELECT metric_name, period1_value, period2_value, difference, pct_change FROM period_compare",
    ["period1_value", "period2_value", "difference", "pct_change"],
)

DATE_RANGE_FACTS_CTE = """date_range_facts AS (
  SELECT *, 1 AS one FROM order_facts
  WHERE CAST(timezone('UTC', order_ts) AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
)"""

_RANGE_KPIS, _RANGE_METRICS = keyed_metric_ctes("range", "date_range_facts", ["one"])

KPI_DATE_RANGE_SQL = rounded(
    with_ctes(
        *ORDER_LAYER_CTES,
        DATE_RANGE_FACTS_CTE,
        _RANGE_KPIS,
        "user_kpis AS (SELECT * EXCLUDE (one), orders AS orders_per_customer FROM range_kpis)",
        METRIC_WIDE_CTE,
        REGISTRY_CTE,
        METRIC_CHECKED_CTE,
        KPI_TABLE_CTE,
    )
    + "SELECT metric_name, value, status, layer, position FROM kpi_table",
    ["value"],
)

KPI_EXPORT_CSV_SQL = rounded(
    with_ctes(*KPI_CTES)
    + "SELECT metric_name, metric_type, tier, value, unit, owner_role, directionality, status FROM kpi_table",
    ["value"],
)

ANALYSIS_RUN_SQL = KPI_TABLE_SQL
