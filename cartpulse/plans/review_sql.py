"""Reference SQL (DuckDB) for the review tables, built on the KPI, segment and attribution CTEs."""

from __future__ import annotations

from cartpulse.functions.sqltext import rounded, with_ctes
from cartpulse.operators.attribution import (
    DRIVER_CONTRIBUTIONS_CTE,
    MEDIAN_SPLIT_CTE,
    VPAC_DECOMPOSITION_CTE,
    WATERFALL_CTE,
)
from cartpulse.operators.segments import FREQUENCY_LABELLED_CTE, FREQUENCY_SEGMENTS_CTE
from cartpulse.operators.users import USER_LAYER_CTES
from cartpulse.plans.kpi_sql import KPI_CTES, PERIOD_COMPARE_CTES

_REVIEW_CTES = (
    *KPI_CTES,
    FREQUENCY_LABELLED_CTE,
    FREQUENCY_SEGMENTS_CTE,
    MEDIAN_SPLIT_CTE,
    VPAC_DECOMPOSITION_CTE,
    DRIVER_CONTRIBUTIONS_CTE,
)

KPI_SCORECARD_SQL = rounded(
    with_ctes(*KPI_CTES)
    + """SELECT metric_name, value, unit, owner_role, metric_type,
       CASE WHEN value IS NULL THEN 'N/A'
            WHEN unit = 'rate' THEN printf('%.1f%%', value * 100)
            WHEN unit IN ('customers', 'orders', 'items') THEN format('{:,.0f}', value)
            WHEN unit = 'days' THEN printf('%.1f days', value)
            ELSE printf('%.2f', value) END AS display_value
FROM kpi_table""",
    ["value"],
)

KPI_HEALTH_GRID_SQL = rounded(
    with_ctes(*KPI_CTES)
    + """SELECT metric_name, value,
       CASE WHEN coalesce(CASE WHEN metric_name = 'small_basket_share' THEN value <= 0.30
                               WHEN metric_name = 'reorder_rate' THEN value >= 0.30 AND value <= 1.0
                               WHEN metric_name = 'median_days_since_prior' THEN value >= 1.0 AND value <= 30.0
                               WHEN metric_name IN ('vpac', 'orders_per_customer', 'items_per_order',
                                                    'active_customers') THEN value > 0
                               ELSE true END, false)
            THEN 'OK' ELSE 'WARNING' END AS health
FROM kpi_table""",
    ["value"],
)

GUARDRAIL_STATUS_SQL = rounded(
    with_ctes(*KPI_CTES)
    + "SELECT metric_name, value, status, status <> 'OK' AS breached FROM kpi_table WHERE metric_type = 'guardrail'",
    ["value"],
)

RECOMMENDED_ACTIONS_SQL = with_ctes(*_REVIEW_CTES) + """, candidates AS (
  SELECT 1 AS grp, position AS ord, 'urgent' AS action_type, metric_name, owner_role,
         'Urgent: ' || metric_name || ' is outside its hard bounds' AS action_text
  FROM kpi_table WHERE status = 'CRITICAL'
  UNION ALL
  SELECT 2, position, 'investigate', metric_name, CAST(NULL AS VARCHAR),
         'Investigate ' || metric_name || ': outside its warning bounds'
  FROM kpi_table WHERE status = 'WARNING'
  UNION ALL
  SELECT 3, 1, CASE driver WHEN 'orders_per_customer' THEN 'retention' ELSE 'basket_depth' END, driver,
         CASE driver WHEN 'orders_per_customer' THEN 'Lifecycle' ELSE 'Merchandising' END,
         CASE driver WHEN 'orders_per_customer'
              THEN 'Drive repeat orders: lifecycle campaigns for the frequency gap'
              ELSE 'Grow basket depth: bundles and recommendations' END
  FROM (SELECT driver FROM driver_contributions
        ORDER BY abs(contribution) DESC NULLS LAST, driver_order LIMIT 1) AS top
  WHERE driver <> 'interaction'
),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY grp ORDER BY ord) AS k FROM candidates) AS c WHERE k <= 2
),
everything AS (
  SELECT grp, ord, action_type, metric_name, owner_role, action_text FROM chosen
  UNION ALL
  SELECT 4, i, 'default', NULL, NULL, t
  FROM (VALUES (1, 'Keep monitoring the north-star metric weekly'),
               (2, 'Review guardrail metrics with their owners'),
               (3, 'Refresh customer segments and compare cohorts')) AS d(i, t)
  WHERE (SELECT count(*) FROM chosen) = 0
)
SELECT CAST(row_number() OVER (ORDER BY grp, ord) AS INTEGER) AS position, action_type, metric_name, owner_role,
       action_text
FROM everything"""

KEY_INSIGHTS_SQL = rounded(
    with_ctes(*_REVIEW_CTES)
    + """SELECT (SELECT order_share FROM frequency_segments WHERE segment = 'Power User') AS power_user_order_share,
       (SELECT customer_share FROM frequency_segments WHERE segment = 'Power User') AS power_user_customer_share,
       (SELECT value FROM kpi_table WHERE metric_name = 'reorder_rate') AS reorder_rate,
       (SELECT value FROM kpi_table WHERE metric_name = 'small_basket_share') AS small_basket_share,
       CASE WHEN (SELECT status FROM kpi_table WHERE metric_name = 'small_basket_share') = 'OK'
            THEN 'healthy' ELSE 'needs_attention' END AS small_basket_verdict""",
    ["power_user_order_share", "power_user_customer_share", "reorder_rate", "small_basket_share"],
)

METRIC_HISTOGRAM_SQL = rounded(
    with_ctes(*USER_LAYER_CTES)
    + """, stats AS (
  SELECT CASE WHEN min(avg_basket_size) = max(avg_basket_size) THEN min(avg_basket_size) - 0.5
              ELSE min(avg_basket_size) END AS lo,
         CASE WHEN min(avg_basket_size) = max(avg_basket_size) THEN max(avg_basket_size) + 0.5
              ELSE max(avg_basket_size) END AS hi,
         avg(avg_basket_size) AS mean, quantile_cont(avg_basket_size, 0.5) AS median
  FROM user_kpis
),
binned AS (
  SELECT least(CAST(floor((k.avg_basket_size - s.lo) / ((s.hi - s.lo) / 50)) AS INTEGER) + 1, 50) AS bin,
         count(*) AS n
  FROM user_kpis AS k, stats AS s WHERE k.avg_basket_size IS NOT NULL GROUP BY 1
)
SELECT CAST(b.i AS INTEGER) AS bin, s.lo + (b.i - 1) * ((s.hi - s.lo) / 50) AS bin_start,
       s.lo + b.i * ((s.hi - s.lo) / 50) AS bin_end, CAST(coalesce(n.n, 0) AS BIGINT) AS count,
       s.mean, s.median
FROM range(1, 51) AS b(i) CROSS JOIN stats AS s LEFT JOIN binned AS n ON n.bin = b.i""",
    ["bin_start", "bin_end", "mean", "median"],
)

METRIC_TREE_SQL = rounded(
    with_ctes(*KPI_CTES, *PERIOD_COMPARE_CTES)
    + """SELECT n.node, n.parent, coalesce(k.value, 0.0) AS value, c.difference AS delta
FROM (VALUES ('vpac', NULL), ('orders_per_customer', 'vpac'), ('items_per_order', 'vpac')) AS n(node, parent)
LEFT JOIN kpi_table AS k ON k.metric_name = n.node
LEFT JOIN period_compare AS c ON c.metric_name = n.node""",
    ["value", "delta"],
)

EXECUTIVE_DASHBOARD_SQL = rounded(
    with_ctes(*_REVIEW_CTES, WATERFALL_CTE)
    + """SELECT 'north_star' AS panel, 1 AS position, 'vpac' AS label, value FROM kpi_table WHERE metric_name = 'vpac'
UNION ALL
SELECT 'drivers', CAST(row_number() OVER (ORDER BY position) AS INTEGER), step, value FROM waterfall
WHERE type = 'driver' AND (step <> 'interaction' OR abs(value) > 0.01)
UNION ALL
SELECT 'segments', CAST(row_number() OVER (ORDER BY vpac DESC NULLS LAST, segment_order) AS INTEGER), segment, vpac
FROM frequency_segments
UNION ALL
SELECT 'key_metrics', position, metric_name, value FROM kpi_table WHERE position <= 6""",
    ["value"],
)
