"""How late and corrected orders change a week's metrics after they were published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.functions.columns import nan_to_null, utc_date, week_start
from cartpulse.functions.sqltext import keyed_metric_ctes, rounded, with_ctes
from cartpulse.operators.orders import ORDER_ITEM_ROLLUP_CTE, ORDER_PRODUCTS_CTE, order_facts
from cartpulse.operators.trends import SERIES_METRICS
from cartpulse.operators.users import user_kpis, user_rollup
from cartpulse.plans.kpi import metric_values

ORDER_FIELDS = ["order_id", "user_id", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order", "order_ts"]


def order_versions(feed: DataFrame) -> DataFrame:
    """Every version of every order, with the time from which it held (``ingested_at``) and until when (``replaced_at``).

    ``replaced_at`` is NULL for the current version. Of identical repeated records one remains.
    """
    arrivals = Window.partitionBy("order_id").orderBy("ingested_at")
    cleaned = feed.withColumn("days_since_prior_order", nan_to_null("days_since_prior_order"))
    versions = cleaned.select(*ORDER_FIELDS, "ingested_at", F.lead("ingested_at").over(arrivals).alias("replaced_at"))
    return versions.where("replaced_at IS NULL OR replaced_at > ingested_at")


def weekly_views(versions: DataFrame) -> DataFrame:
    """Versions by the ``view`` of their week that holds them: ``published``, ``final`` or both.

    A week is published on the Monday after it, at 00:00 UTC, and counts the versions that held at the last
    moment before; the final view counts the current ones. So one pass serves every week.
    """
    week = week_start(utc_date("order_ts"))
    published_at = F.unix_micros(F.timestamp_seconds(F.unix_date(F.date_add(week, 7)).cast("long") * 86_400))
    arrived, replaced = F.unix_micros("ingested_at"), F.unix_micros("replaced_at")
    held = (arrived < published_at) & F.coalesce(replaced >= published_at, F.lit(True))
    views = F.array_compact(F.array(F.when(held, F.lit("published")), F.when(replaced.isNull(), F.lit("final"))))
    return versions.select("*", week.alias("period_start"), F.explode(views).alias("view"))


def kpi_restatements(feed: DataFrame, item_rollup: DataFrame, small_limit: int = 3) -> DataFrame:
    """Each week's metrics as first published, as they are now, and the relative change.

    Line items count as known throughout. A week without orders in one view has NULL there.
    """
    keys = ["period_start", "view"]
    facts = order_facts(weekly_views(order_versions(feed)), item_rollup, small_limit, keep=("period_start", "view"))
    wide, _ = metric_values(user_kpis(user_rollup(facts, keys), keys), keys)
    metrics = F.array(*[F.struct(F.lit(m).alias("metric_name"), F.col(m).cast("double").alias("value")) for m in SERIES_METRICS])
    seen = lambda view: F.max(F.when(F.col("view") == view, F.col("value")))
    both = wide.select(*keys, F.inline(metrics)).groupBy("period_start", "metric_name").agg(
        seen("published").alias("published_value"), seen("final").alias("final_value")
    )
    return both.withColumn("restatement", F.when(F.col("published_value") != 0, F.col("final_value") / F.col("published_value") - 1))


# Reference SQL (DuckDB): each week's orders looked up in the feed as it was at publication.
_FIELDS = "order_id, user_id, CASE WHEN isnan(days_since_prior_order) THEN NULL ELSE days_since_prior_order END AS days_since_prior_order, order_ts"
KPI_RESTATEMENTS_SQL = rounded(
    with_ctes(
    ORDER_PRODUCTS_CTE,
    ORDER_ITEM_ROLLUP_CTE,
    "weeks AS (SELECT DISTINCT date_trunc('week', timezone('UTC', order_ts)) AS week FROM shop_orders)",
    f"""seen AS (
  SELECT 'published' AS view, week, {_FIELDS},
         row_number() OVER (PARTITION BY week, order_id ORDER BY ingested_at DESC) AS rn
  FROM weeks JOIN shop_orders ON timezone('UTC', ingested_at) < week + INTERVAL 7 DAY
  UNION ALL
  SELECT 'final', week, {_FIELDS}, row_number() OVER (PARTITION BY week, order_id ORDER BY ingested_at DESC)
  FROM weeks CROSS JOIN shop_orders
)""",
    """viewed AS (
  SELECT view, CAST(week AS DATE) AS period_start, user_id, items_in_order, reordered_items_in_order,
         CASE WHEN items_in_order <= 3 THEN 1 ELSE 0 END AS is_small_basket, days_since_prior_order
  FROM seen JOIN order_item_rollup USING (order_id)
  WHERE rn = 1 AND date_trunc('week', timezone('UTC', order_ts)) = week
)""",
    *keyed_metric_ctes("view", "viewed", ["view", "period_start"]),
    f"""long AS (
  UNPIVOT (SELECT view, period_start, {', '.join(f'CAST({m} AS DOUBLE) AS {m}' for m in SERIES_METRICS)} FROM view_metrics)
  ON {', '.join(SERIES_METRICS)} INTO NAME metric_name VALUE value
)""",
    """present AS (
  SELECT period_start, metric_name FROM (SELECT DISTINCT period_start FROM view_metrics)
  CROSS JOIN (SELECT unnest(['""" + "', '".join(SERIES_METRICS) + """']) AS metric_name)
)""",
) + """SELECT period_start, metric_name, max(value) FILTER (view = 'published') AS published_value,
       max(value) FILTER (view = 'final') AS final_value,
       max(value) FILTER (view = 'final') / nullif(max(value) FILTER (view = 'published'), 0) - 1 AS restatement
FROM present LEFT JOIN long USING (period_start, metric_name) GROUP BY period_start, metric_name""",
    ["published_value", "final_value", "restatement"],
    digits=12,
)
