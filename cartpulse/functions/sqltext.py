"""Helpers for writing the reference SQL that tests compare queries against.

The reference SQL is DuckDB SQL over views named after the raw tables
(``shop_orders``, ``lines_prior``, ``lines_train``, ``products``, ``aisles``,
``departments``, ``kpi_targets``). Layers are shared as CTE snippets so each
query's SQL states the whole computation from the raw tables.
"""

from __future__ import annotations


def with_ctes(*ctes: str) -> str:
    """``WITH a AS (...), b AS (...)`` from CTE snippets, dropping repeats but keeping order."""
    seen: list[str] = []
    for c in ctes:
        if c not in seen:
            seen.append(c)
    return "WITH " + ",\n".join(seen) + "\n"


def rounded(select_sql: str, double_columns: list[str], digits: int = 6) -> str:
    """Wrap a query so that the listed double columns are rounded as the query results are."""
    if not double_columns:
        return select_sql
    repl = ", ".join(f"round({c}, {digits}) + 0.0 AS {c}" for c in double_columns)
    return f"SELECT * REPLACE ({repl}) FROM (\n{select_sql}\n) AS rounded_result"


def keyed_metric_ctes(name: str, source: str, keys: list[str]) -> tuple[str, str]:
    """CTEs ``{name}_kpis`` (user layer per key) and ``{name}_metrics`` (registry metrics per key).

    ``source`` is a relation with the key columns, ``user_id``, ``items_in_order``,
    ``reordered_items_in_order``, ``is_small_basket`` and ``days_since_prior_order``.
    """
    k = ", ".join(keys)
    kp = f"""{name}_kpis AS (
  SELECT {k}, user_id, orders, avg_basket_size,
         CASE WHEN items = 0 THEN 0.0 ELSE CAST(reordered_items AS DOUBLE) / items END AS reorder_rate,
         CASE WHEN orders = 0 THEN 0.0 ELSE CAST(small_baskets AS DOUBLE) / orders END AS small_basket_share,
         mean_gap AS median_days_since_prior
  FROM (SELECT {k}, user_id, count(*) AS orders, sum(items_in_order) AS items,
               avg(items_in_order) AS avg_basket_size, sum(reordered_items_in_order) AS reordered_items,
               sum(is_small_basket) AS small_baskets, avg(days_since_prior_order) AS mean_gap
        FROM {source} GROUP BY {k}, user_id) AS u
)"""
    m = f"""{name}_metrics AS (
  SELECT {k}, CAST(count(*) AS BIGINT) AS active_customers, avg(orders) AS orders_per_customer,
         avg(avg_basket_size) AS items_per_order, avg(orders) * avg(avg_basket_size) AS vpac,
         avg(reorder_rate) AS reorder_rate, avg(small_basket_share) AS small_basket_share,
         quantile_cont(median_days_since_prior, 0.5) AS median_days_since_prior
  FROM {name}_kpis GROUP BY {k}
)"""
    return kp, m
