"""Metrics over calendar periods: time series, period-over-period change,
attribution of each monthly move, alert rules, anomalies and the flight deck.

Orders are assigned to their UTC week (starting Monday) and month in one pass;
each (grain, period) gets its own user layer through the ``by`` keys of the
roll-ups, so all periods of both grains evaluate in the same aggregations.
Calendars are generated from the first to the last period with orders, so
their size follows the time span, not the data volume; every window below is
partitioned by grain and metric and orders periods only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.functions.columns import month_start, utc_date, week_start
from cartpulse.functions.frames import bounded_broadcast
from cartpulse.functions.sqltext import keyed_metric_ctes, rounded, with_ctes
from cartpulse.operators import attribution as A
from cartpulse.operators.orders import ORDER_LAYER_CTES
from cartpulse.operators.users import user_kpis, user_rollup
from cartpulse.plans.kpi import metric_values, status_rule
from cartpulse.plans.registry import EXECUTIVE_TIERS, REGISTRY

PERIOD_KEYS = ["grain", "period_start"]

SERIES_METRICS = [
    "active_customers",
    "orders_per_customer",
    "items_per_order",
    "vpac",
    "reorder_rate",
    "small_basket_share",
    "median_days_since_prior",
]

GOOD_MOVE = 0.02
BAD_MOVE = -0.02


def with_periods(facts: DataFrame, grains: Sequence[str] = ("week", "month"), ts: str = "order_ts") -> DataFrame:
    """Each order once per grain, with that grain's period start date (UTC)."""
    d = utc_date(ts)
    starts = {"week": week_start(d), "month": month_start(d)}
    arr = F.array(*[F.struct(F.lit(g).alias("grain"), starts[g].alias("period_start")) for g in grains])
    return facts.select("*", F.inline(arr))


def date_range_layer(facts: DataFrame, start: str, end: str) -> DataFrame:
    """The user layer of orders placed between two UTC dates, both inclusive.

    Order numbers and gaps stay as stored. A start after the end raises.
    """
    import datetime as _dt

    lo, hi = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    if lo > hi:
        raise ValueError(f"start {start} is after end {end}")
    d = utc_date("order_ts")
    return user_kpis(user_rollup(facts.where((d >= F.lit(lo)) & (d <= F.lit(hi)))))


def time_series(facts: DataFrame, grains: Sequence[str] = ("week", "month")) -> DataFrame:
    """Registry metrics per (grain, period) with orders, each from that period's own user layer."""
    pf = with_periods(facts, grains)
    kp = user_kpis(user_rollup(pf, PERIOD_KEYS), PERIOD_KEYS)
    wide, _ = metric_values(kp, PERIOD_KEYS)
    return wide.select(
        *PERIOD_KEYS,
        F.col("active_customers").cast("long").alias("active_customers"),
        *[c for c in SERIES_METRICS if c != "active_customers"],
    )


def gap_free(series: DataFrame) -> DataFrame:
    """The series on its calendar: periods without orders appear with NULL metrics.

    Each period is followed by the empty ones up to the next, so the series is read once.
    """
    following = F.lead("period_start").over(Window.partitionBy("grain").orderBy("period_start"))
    weeks = F.sequence("period_start", F.coalesce(F.date_sub("following", 7), "period_start"), F.expr("INTERVAL 7 DAYS"))
    months = F.sequence("period_start", F.coalesce(F.add_months("following", -1), "period_start"), F.expr("INTERVAL 1 MONTH"))
    periods = F.explode(F.when(F.col("grain") == "week", weeks).otherwise(months)).alias("at")
    metrics = [c for c in series.columns if c not in PERIOD_KEYS]
    return series.withColumn("following", following).select("*", periods).select(
        "grain", F.col("at").alias("period_start"), *[F.when(F.col("at") == F.col("period_start"), F.col(c)).alias(c) for c in metrics]
    )


def period_over_period(series: DataFrame) -> DataFrame:
    """Change of each metric against the previous calendar period, with a good / bad / flat verdict.

    The change is value / prior - 1, NULL when either is NULL or the prior is 0;
    it is negated for lower-is-better metrics before the +-2% verdict limits.
    """
    full = gap_free(series)
    structs = [
        F.struct(
            F.lit(m).alias("metric_name"),
            F.lit(i + 1).alias("metric_order"),
            F.col(m).cast("double").alias("value"),
            F.lit(REGISTRY[m].directionality == "lower_is_better").alias("lower_is_better"),
        )
        for i, m in enumerate(SERIES_METRICS)
    ]
    long = full.select(*PERIOD_KEYS, F.inline(F.array(*structs)))
    w = Window.partitionBy("grain", "metric_name").orderBy("period_start")
    prior = F.lag("value").over(w)
    long = long.withColumn("prior_value", prior)
    change = F.when(
        F.col("value").isNotNull() & F.col("prior_value").isNotNull() & (F.col("prior_value") != 0),
        F.col("value") / F.col("prior_value") - 1,
    )
    signed = F.when(F.col("lower_is_better"), -F.col("change")).otherwise(F.col("change"))
    return (
        long.withColumn("change", change)
        .withColumn(
            "verdict",
            F.when(F.col("change").isNull(), F.lit(None).cast("string"))
            .when(signed >= GOOD_MOVE, F.lit("good"))
            .when(signed <= BAD_MOVE, F.lit("bad"))
            .otherwise(F.lit("flat")),
        )
    )


def decomposition_series(series: DataFrame) -> DataFrame:
    """Attribution of each month-over-month VPAC move whose previous calendar month has orders."""
    months = gap_free(series.where(F.col("grain") == "month"))
    w = Window.partitionBy("grain").orderBy("period_start")
    pairs = months.select(
        "period_start",
        F.col("active_customers").alias("n2"),
        F.lag("active_customers").over(w).alias("n1"),
        F.lag("orders_per_customer").over(w).alias("f1"),
        F.lag("items_per_order").over(w).alias("b1"),
        F.lag("vpac").over(w).alias("v1"),
        F.col("orders_per_customer").alias("f2"),
        F.col("items_per_order").alias("b2"),
        F.col("vpac").alias("v2"),
    ).where(F.col("n1").isNotNull() & F.col("n2").isNotNull())
    return A.vpac_decomposition(pairs.drop("n1", "n2"), ["period_start"])


# Alert rules: rule, metric, what is compared (change or value), limit, severity.
ALERT_RULES = [
    ("vpac_drop", "vpac", "change", "below", -0.05, "high"),
    ("customer_drop", "active_customers", "change", "below", -0.02, "high"),
    ("small_basket_high", "small_basket_share", "value", "above", 0.30, "medium"),
    ("reorder_drop", "reorder_rate", "change", "below", -0.03, "medium"),
]


def kpi_alerts(pop: DataFrame) -> DataFrame:
    """Alert rows where a period's move or level crosses a rule; NULL never fires."""
    rules = pop.sparkSession.createDataFrame(
        ALERT_RULES, "rule string, metric_name string, measure string, side string, limit_value double, severity string"
    )
    j = pop.join(F.broadcast(rules), "metric_name")
    x = F.when(F.col("measure") == "change", F.col("change")).otherwise(F.col("value"))
    fires = F.when(F.col("side") == "below", x < F.col("limit_value")).otherwise(x > F.col("limit_value"))
    return j.where(F.coalesce(fires, F.lit(False))).select(
        "grain", "period_start", "rule", "metric_name", "severity", "value", "change"
    )


def kpi_anomalies(
    pop: DataFrame,
    metrics: Sequence[str] = ("vpac", "active_customers"),
    lookback: int = 8,
    z_limit: float = 2.5,
    min_customers: int = 100,
) -> DataFrame:
    """Weeks whose value is an outlier against the preceding ``lookback`` calendar weeks.

    Baseline mean and sample deviation use the non-NULL values of those weeks;
    z is NULL with fewer than two baseline values or zero spread. A week is an
    anomaly only when it also has at least ``min_customers`` active customers.
    """
    customers = F.max(F.when(F.col("metric_name") == "active_customers", F.col("value")))
    weeks = pop.where(F.col("grain") == "week").withColumn("week_customers", customers.over(Window.partitionBy("period_start")))
    rows = weeks.where(F.col("metric_name").isin(*metrics))
    w = Window.partitionBy("metric_name").orderBy("period_start").rowsBetween(-lookback, -1)
    base = rows.select(
        "period_start",
        "metric_name",
        "value",
        "week_customers",
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_samp("value").over(w).alias("baseline_std"),
        F.count("value").over(w).alias("n_base"),
    )
    z = F.when(
        F.col("value").isNotNull() & (F.col("n_base") >= 2) & (F.col("baseline_std") != 0),
        (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std"),
    )
    out = base.withColumn("z", z)
    flag = F.coalesce((F.abs("z") > z_limit) & (F.col("week_customers") >= min_customers), F.lit(False))
    return out.select(
        "period_start",
        "metric_name",
        "value",
        F.when(F.col("n_base") > 0, F.col("baseline_mean")).alias("baseline_mean"),
        "baseline_std",
        "z",
        flag.alias("is_anomaly"),
    )


def kpi_flight_deck(pop: DataFrame, targets: DataFrame, months: int = 12) -> DataFrame:
    """P0/P1 metrics of the latest month with orders: change, target gap, status and a min-max scaled trend.

    The trend holds the last ``months`` calendar months oldest first, each value
    scaled by the minimum and maximum of the non-NULL values (0.5 when they are
    equal); NULL stays NULL.
    """
    exec_metrics = [m.name for m in REGISTRY.values() if m.tier in EXECUTIVE_TIERS]
    month = pop.where((F.col("grain") == "month") & F.col("metric_name").isin(*exec_metrics))
    latest = pop.where(
        (F.col("grain") == "month") & (F.col("metric_name") == "active_customers") & F.col("value").isNotNull()
    ).agg(F.max("period_start")).scalar()
    current = month.where(F.col("period_start") == latest)
    window = month.where(
        (F.col("period_start") <= latest) & (F.col("period_start") > F.add_months(latest, -months))
    )
    trend = window.groupBy("metric_name").agg(
        F.array_sort(F.collect_list(F.struct("period_start", "value"))).alias("pts"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ).select(
        "metric_name",
        F.transform(
            "pts",
            lambda p: F.when(p["value"].isNull(), F.lit(None).cast("double"))
            .when(F.col("hi") == F.col("lo"), F.lit(0.5))
            .otherwise((p["value"] - F.col("lo")) / (F.col("hi") - F.col("lo"))),
        ).alias("trend"),
    )
    t = targets.where(F.col("grain") == "month").groupBy("metric_name").agg(F.first("target_value").alias("target"))
    joined = current.join(bounded_broadcast(t), "metric_name", "left").join(trend, "metric_name", "left")
    gap = F.when(F.col("target").isNotNull() & (F.col("target") != 0), F.col("value") / F.col("target") - 1)
    with_t = joined.join(_threshold_table(pop, exec_metrics), "metric_name", "left")
    return with_t.select(
        "metric_name",
        "metric_order",
        "value",
        "change",
        "target",
        gap.alias("gap_to_target"),
        (gap > -0.05).alias("on_track"),
        status_rule(F.col("value"), F.col("hard_min"), F.col("hard_max"), F.col("warn_min"), F.col("warn_max")).alias("status"),
        "trend",
    )


def target_attainment(pop: DataFrame, targets: DataFrame) -> DataFrame:
    """Every metric in every calendar week and month against its target for that grain.

    ``pop`` is the gap-free long series of ``period_over_period``; targets are
    keyed by (metric_name, grain), so weekly values meet weekly targets and
    monthly values monthly ones. Attainment is value / target (NULL when either
    is NULL or the target is 0). A higher-is-better metric meets its target at
    or above it, a lower-is-better one at or below it; periods without orders
    and metrics without a target leave the verdict NULL. Target names that match
    no metric are ignored. The target table is reduced to one row per key and
    broadcast after a size check.
    """
    t = targets.groupBy("metric_name", "grain").agg(
        F.max("target_value").alias("target"), F.max("owner_role").alias("owner_role")
    )
    j = pop.join(bounded_broadcast(t), ["grain", "metric_name"], "left")
    known = F.col("value").isNotNull() & F.col("target").isNotNull()
    attainment = F.when(known & (F.col("target") != 0), F.col("value") / F.col("target"))
    met = F.when(~known, F.lit(None).cast("boolean")).when(
        F.col("lower_is_better"), F.col("value") <= F.col("target")
    ).otherwise(F.col("value") >= F.col("target"))
    return j.select(
        "grain",
        "period_start",
        "metric_name",
        "metric_order",
        "value",
        "target",
        "owner_role",
        attainment.alias("attainment"),
        (attainment - 1).alias("gap_to_target"),
        met.alias("met_target"),
    )


def _threshold_table(pop: DataFrame, names: Sequence[str]) -> DataFrame:
    """Hard and warning bounds of registry metrics as a small literal table."""
    rows = [(n, REGISTRY[n].hard_min, REGISTRY[n].hard_max, REGISTRY[n].warn_min, REGISTRY[n].warn_max) for n in names]
    return F.broadcast(
        pop.sparkSession.createDataFrame(
            rows, "metric_name string, hard_min double, hard_max double, warn_min double, warn_max double"
        )
    )


# Reference SQL (DuckDB) for the period queries, built on the order layer CTEs.

FACT_PERIODS_CTE = """fact_periods AS (
  SELECT *, 'week' AS grain, CAST(date_trunc('week', timezone('UTC', order_ts)) AS DATE) AS period_start
  FROM order_facts
  UNION ALL
  SELECT *, 'month', CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE) FROM order_facts
)"""

_PERIOD_KPIS, _PERIOD_METRICS = keyed_metric_ctes("period", "fact_periods", ["grain", "period_start"])

SERIES_CALENDAR_CTE = """series_calendar AS (
  SELECT 'week' AS grain, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS period_start
  FROM (SELECT CAST(min(period_start) AS TIMESTAMP) AS lo, CAST(max(period_start) AS TIMESTAMP) AS hi
        FROM period_metrics WHERE grain = 'week') AS b
  UNION ALL
  SELECT 'month', CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE)
  FROM (SELECT CAST(min(period_start) AS TIMESTAMP) AS lo, CAST(max(period_start) AS TIMESTAMP) AS hi
        FROM period_metrics WHERE grain = 'month') AS b
)"""

SERIES_FULL_CTE = """series_full AS (
  SELECT c.grain, c.period_start, m.* EXCLUDE (grain, period_start)
  FROM series_calendar AS c LEFT JOIN period_metrics AS m USING (grain, period_start)
)"""

POP_CTE = """pop AS (
  SELECT *, CASE WHEN change IS NULL THEN NULL
                 WHEN (CASE WHEN lower_is_better THEN -change ELSE change END) >= 0.02 THEN 'good'
                 WHEN (CASE WHEN lower_is_better THEN -change ELSE change END) <= -0.02 THEN 'bad'
                 ELSE 'flat' END AS verdict
  FROM (SELECT *, CASE WHEN value IS NOT NULL AND prior_value IS NOT NULL AND prior_value <> 0
                       THEN value / prior_value - 1 END AS change
        FROM (SELECT *, lag(value) OVER (PARTITION BY grain, metric_name ORDER BY period_start) AS prior_value
              FROM (SELECT grain, period_start, 'active_customers' AS metric_name,
                           CAST(active_customers AS DOUBLE) AS value, false AS lower_is_better FROM series_full
                    UNION ALL SELECT grain, period_start, 'orders_per_customer', orders_per_customer, false FROM series_full
                    UNION ALL SELECT grain, period_start, 'items_per_order', items_per_order, false FROM series_full
                    UNION ALL SELECT grain, period_start, 'vpac', vpac, false FROM series_full
                    UNION ALL SELECT grain, period_start, 'reorder_rate', reorder_rate, false FROM series_full
                    UNION ALL SELECT grain, period_start, 'small_basket_share', small_basket_share, true FROM series_full
                    UNION ALL SELECT grain, period_start, 'median_days_since_prior', median_days_since_prior, true
                    FROM series_full) AS l) AS p) AS c
)"""

_SERIES_CTES = (*ORDER_LAYER_CTES, FACT_PERIODS_CTE, _PERIOD_KPIS, _PERIOD_METRICS)
_POP_CTES = (*_SERIES_CTES, SERIES_CALENDAR_CTE, SERIES_FULL_CTE, POP_CTE)

_SERIES_DOUBLES = [
    "orders_per_customer", "items_per_order", "vpac", "reorder_rate", "small_basket_share", "median_days_since_prior"
]

KPI_TIME_SERIES_SQL = rounded(with_ctes(*_SERIES_CTES) + "SELECT * FROM period_metrics", _SERIES_DOUBLES)

KPI_PERIOD_OVER_PERIOD_SQL = rounded(
    with_ctes(*_POP_CTES)
    + "SELECT grain, period_start, metric_name, value, prior_value, change, verdict FROM pop",
    ["value", "prior_value", "change"],
)

DECOMPOSITION_SERIES_SQL = rounded(
    with_ctes(*_SERIES_CTES, SERIES_CALENDAR_CTE, SERIES_FULL_CTE)
    + """SELECT period_start, v1, v2, v2 - v1 AS total_change,
       CASE WHEN v1 = 0 THEN 0.0 ELSE v2 / v1 - 1 END AS pct_change,
       (f2 - f1) * (b1 + b2) / 2 AS frequency_effect, (b2 - b1) * (f1 + f2) / 2 AS basket_effect,
       (v2 - v1) - (f2 - f1) * (b1 + b2) / 2 - (b2 - b1) * (f1 + f2) / 2 AS interaction
FROM (SELECT period_start, active_customers AS n2, orders_per_customer AS f2, items_per_order AS b2, vpac AS v2,
             lag(active_customers) OVER w AS n1, lag(orders_per_customer) OVER w AS f1,
             lag(items_per_order) OVER w AS b1, lag(vpac) OVER w AS v1
      FROM series_full WHERE grain = 'month'
      WINDOW w AS (ORDER BY period_start)) AS s
WHERE n1 IS NOT NULL AND n2 IS NOT NULL""",
    ["v1", "v2", "total_change", "pct_change", "frequency_effect", "basket_effect", "interaction"],
)

KPI_ALERTS_SQL = rounded(
    with_ctes(*_POP_CTES)
    + """SELECT grain, period_start, rule, metric_name, severity, value, change
FROM pop JOIN (VALUES ('vpac_drop', 'vpac', 'high'), ('customer_drop', 'active_customers', 'high'),
                      ('small_basket_high', 'small_basket_share', 'medium'), ('reorder_drop', 'reorder_rate', 'medium'))
       AS r(rule, metric_name, severity) USING (metric_name)
WHERE (rule = 'vpac_drop' AND change < -0.05) OR (rule = 'customer_drop' AND change < -0.02)
   OR (rule = 'small_basket_high' AND value > 0.30) OR (rule = 'reorder_drop' AND change < -0.03)""",
    ["value", "change"],
)

KPI_ANOMALIES_SQL = rounded(
    with_ctes(*_POP_CTES)
    + """SELECT period_start, metric_name, value,
       CASE WHEN n_base > 0 THEN baseline_mean END AS baseline_mean, baseline_std, z,
       coalesce(abs(z) > 2.5 AND week_customers >= 100, false) AS is_anomaly
FROM (SELECT b.*, CASE WHEN b.value IS NOT NULL AND b.n_base >= 2 AND b.baseline_std <> 0
                       THEN (b.value - b.baseline_mean) / b.baseline_std END AS z,
             a.value AS week_customers
      FROM (SELECT period_start, metric_name, value,
                   avg(value) OVER w AS baseline_mean, stddev_samp(value) OVER w AS baseline_std,
                   count(value) OVER w AS n_base
            FROM pop WHERE grain = 'week' AND metric_name IN ('vpac', 'active_customers')
            WINDOW w AS (PARTITION BY metric_name ORDER BY period_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)) AS b
      LEFT JOIN (SELECT period_start, value FROM pop WHERE grain = 'week' AND metric_name = 'active_customers') AS a
        USING (period_start)) AS s""",
    ["value", "baseline_mean", "baseline_std", "z"],
)

KPI_FLIGHT_DECK_SQL = with_ctes(*_POP_CTES) + """, latest AS (
  SELECT max(period_start) AS m FROM pop
  WHERE grain = 'month' AND metric_name = 'active_customers' AND value IS NOT NULL
),
deck AS (
  SELECT p.* FROM pop AS p, latest
  WHERE p.grain = 'month' AND p.period_start <= latest.m AND p.period_start > latest.m - INTERVAL 12 MONTH
    AND p.metric_name IN ('vpac', 'active_customers', 'orders_per_customer', 'items_per_order',
                          'reorder_rate', 'small_basket_share')
),
trend AS (
  SELECT metric_name, list(value ORDER BY period_start) AS pts, min(value) AS lo, max(value) AS hi
  FROM deck GROUP BY metric_name
),
bounds AS (
  SELECT * FROM (VALUES ('vpac', 0.0, NULL, 100.0, NULL), ('active_customers', 1.0, NULL, NULL, NULL),
                        ('orders_per_customer', 1.0, NULL, NULL, NULL), ('items_per_order', 1.0, NULL, NULL, NULL),
                        ('reorder_rate', 0.0, 1.0, 0.30, NULL), ('small_basket_share', 0.0, 1.0, NULL, 0.30))
    AS b(metric_name, hard_min, hard_max, warn_min, warn_max)
),
tgt AS (SELECT metric_name, max(target_value) AS target FROM kpi_targets WHERE grain = 'month' GROUP BY metric_name)
SELECT d.metric_name, round(d.value, 6) + 0.0 AS value, round(d.change, 6) + 0.0 AS change,
       round(t.target, 6) + 0.0 AS target,
       round(CASE WHEN t.target IS NOT NULL AND t.target <> 0 THEN d.value / t.target - 1 END, 6) + 0.0 AS gap_to_target,
       CASE WHEN t.target IS NOT NULL AND t.target <> 0 THEN d.value / t.target - 1 END > -0.05 AS on_track,
       CASE WHEN d.value IS NULL THEN 'UNKNOWN'
            WHEN (b.hard_min IS NOT NULL AND d.value < b.hard_min) OR (b.hard_max IS NOT NULL AND d.value > b.hard_max)
              THEN 'CRITICAL'
            WHEN (b.warn_min IS NOT NULL AND d.value < b.warn_min) OR (b.warn_max IS NOT NULL AND d.value > b.warn_max)
              THEN 'WARNING'
            ELSE 'OK' END AS status,
       list_transform(tr.pts, lambda x: round(CASE WHEN x IS NULL THEN NULL WHEN tr.hi = tr.lo THEN 0.5
                                                   ELSE (x - tr.lo) / (tr.hi - tr.lo) END, 6) + 0.0) AS trend
FROM deck AS d, latest
JOIN bounds AS b ON true
LEFT JOIN tgt AS t ON t.metric_name = b.metric_name
LEFT JOIN trend AS tr ON tr.metric_name = b.metric_name
WHERE d.period_start = latest.m AND b.metric_name = d.metric_name"""

TARGET_ATTAINMENT_SERIES_SQL = rounded(
    with_ctes(*_POP_CTES)
    + """, tgt AS (
  SELECT metric_name, grain, max(target_value) AS target, max(owner_role) AS owner_role
  FROM kpi_targets GROUP BY metric_name, grain
),
joined AS (
  SELECT p.grain, p.period_start, p.metric_name, p.value, p.lower_is_better, t.target, t.owner_role
  FROM pop AS p LEFT JOIN tgt AS t USING (grain, metric_name)
)
SELECT grain, period_start, metric_name, value, target, owner_role,
       CASE WHEN value IS NOT NULL AND target IS NOT NULL AND target <> 0 THEN value / target END AS attainment,
       CASE WHEN value IS NOT NULL AND target IS NOT NULL AND target <> 0 THEN value / target - 1 END AS gap_to_target,
       CASE WHEN value IS NULL OR target IS NULL THEN NULL
            WHEN lower_is_better THEN value <= target ELSE value >= target END AS met_target
FROM joined""",
    ["value", "target", "attainment", "gap_to_target"],
)
