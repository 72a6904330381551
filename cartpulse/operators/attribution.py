"""Attributing a VPAC change to its drivers: frequency, basket size and interaction.

Every operator takes a table with one row per comparison (columns ``f1``,
``b1``, ``v1`` for side 1 and ``f2``, ``b2``, ``v2`` for side 2, plus any key
columns in ``by``), so one job attributes any number of periods or segments.
Windows are partitioned by the comparison keys and order at most four driver
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.functions.columns import safe_div
from cartpulse.functions.sqltext import rounded, with_ctes
from cartpulse.operators.segments import MEDIAN_SPLIT_CTE
from cartpulse.operators.users import USER_LAYER_CTES

# Drivers in display order, with the decomposition column that holds each.
DRIVERS = [
    ("orders_per_customer", "frequency_effect"),
    ("items_per_order", "basket_effect"),
    ("interaction", "interaction"),
]

INTERACTION_VISIBLE = 0.01


def pair_sides(rows: DataFrame, side_col: str, side1, side2, by: Sequence[str] = ()) -> DataFrame:
    """Two rows per comparison (one per side) to one row with f1, b1, v1, f2, b2, v2.

    Reads columns ``orders_per_customer``, ``items_per_order`` and ``vpac``; a
    missing side gives NULLs.
    """

    def pick(side, c: str) -> Column:
        return F.max(F.when(F.col(side_col) == F.lit(side), F.col(c)))

    return rows.groupBy(*by).agg(
        pick(side1, "orders_per_customer").alias("f1"),
        pick(side1, "items_per_order").alias("b1"),
        pick(side1, "vpac").alias("v1"),
        pick(side2, "orders_per_customer").alias("f2"),
        pick(side2, "items_per_order").alias("b2"),
        pick(side2, "vpac").alias("v2"),
    )


def vpac_decomposition(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total and relative change with midpoint frequency and basket effects and the residual interaction.

    frequency = (f2 - f1)(b1 + b2) / 2, basket = (b2 - b1)(f1 + f2) / 2,
    interaction = total - frequency - basket. VPAC is taken as given rather than
    recomputed as f * b, so a supplied VPAC that is not the product shows up as
    interaction. Swapping sides negates every effect.
    """
    f1, b1, v1, f2, b2, v2 = (F.col(c) for c in ("f1", "b1", "v1", "f2", "b2", "v2"))
    total = v2 - v1
    freq = (f2 - f1) * (b1 + b2) / 2
    basket = (b2 - b1) * (f1 + f2) / 2
    return pairs.select(
        *by,
        *[c for c in pairs.columns if c not in by],
        total.alias("total_change"),
        F.when(v1 == 0, F.lit(0.0)).otherwise(v2 / v1 - 1).alias("pct_change"),
        freq.alias("frequency_effect"),
        basket.alias("basket_effect"),
        (total - freq - basket).alias("interaction"),
    )


def driver_contributions(decomposition: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per driver: contribution and share of the total change (0.0 when the total is 0)."""
    structs = [
        F.struct(F.lit(name).alias("driver"), F.lit(i + 1).alias("driver_order"), F.col(col).alias("contribution"))
        for i, (name, col) in enumerate(DRIVERS)
    ]
    long = decomposition.select(*by, "total_change", F.inline(F.array(*structs)))
    return long.withColumn("pct_of_total", safe_div("contribution", "total_change", 0.0))


def decomposition_check(decomposition: DataFrame, tolerance: float = 0.01, by: Sequence[str] = ()) -> DataFrame:
    """Whether the three effects add up to the total change within a relative tolerance.

    The error is relative to abs(total), or absolute when the total is 0; a NULL
    total or effect fails.
    """
    s = F.col("frequency_effect") + F.col("basket_effect") + F.col("interaction")
    diff = F.abs(s - F.col("total_change"))
    error = F.when(F.col("total_change") == 0, diff).otherwise(diff / F.abs(F.col("total_change")))
    return decomposition.select(
        *by,
        "total_change",
        s.alias("contribution_sum"),
        error.alias("error"),
        F.coalesce(error <= F.lit(tolerance), F.lit(False)).alias("passed"),
    )


def waterfall(contributions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Driver steps with a running total, then a ``Total Change`` row."""
    w = Window.partitionBy(*by).orderBy("driver_order").rowsBetween(Window.unboundedPreceding, 0)
    steps = contributions.select(
        *by,
        F.col("driver_order").cast("int").alias("position"),
        F.col("driver").alias("step"),
        F.col("contribution").alias("value"),
        F.sum("contribution").over(w).alias("cumulative"),
        F.lit("driver").alias("type"),
    )
    totals = contributions.groupBy(*by).agg(F.first("total_change").alias("total_change")).select(
        *by,
        F.lit(len(DRIVERS) + 1).alias("position"),
        F.lit("Total Change").alias("step"),
        F.col("total_change").alias("value"),
        F.col("total_change").alias("cumulative"),
        F.lit("total").alias("type"),
    )
    return steps.unionByName(totals)


def waterfall_bars(steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bar start, end and class of each kept step; interaction is kept only when its size exceeds 0.01.

    A driver bar starts at the running total of the kept steps before it.
    """
    kept = steps.where(
        (F.col("type") == "total") | (F.col("step") != "interaction") | (F.abs("value") > INTERACTION_VISIBLE)
    )
    w_before = Window.partitionBy(*by).orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    w_pos = Window.partitionBy(*by).orderBy("position")
    is_total = F.col("type") == "total"
    start = F.when(is_total, F.lit(0.0)).otherwise(
        F.coalesce(F.sum(F.when(~is_total, F.col("value"))).over(w_before), F.lit(0.0))
    )
    return kept.select(
        *by,
        F.row_number().over(w_pos).cast("int").alias("position"),
        "step",
        "value",
        start.alias("bar_start"),
        F.when(is_total, F.col("value")).otherwise(start + F.col("value")).alias("bar_end"),
        F.when(is_total, F.lit("total")).when(F.col("value") >= 0, F.lit("increase")).otherwise(F.lit("decrease")).alias("class"),
    )


def driver_ranking(contributions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drivers by absolute contribution, ties in driver order; interaction hidden when its size is under 0.01."""
    kept = contributions.where(
        (F.col("driver") != "interaction") | F.col("contribution").isNull() | (F.abs("contribution") >= INTERACTION_VISIBLE)
    )
    w = Window.partitionBy(*by).orderBy(F.abs("contribution").desc(), "driver_order")
    return kept.select(
        *by,
        F.row_number().over(w).cast("int").alias("rank"),
        "driver",
        "driver_order",
        F.initcap(F.regexp_replace("driver", "_", " ")).alias("driver_name"),
        "contribution",
        (safe_div("contribution", "total_change", 0.0) * 100).alias("pct_of_total"),
        F.when(F.col("contribution") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


# Reference SQL (DuckDB) for the attribution of the low-to-high cohort gap.

VPAC_DECOMPOSITION_CTE = """vpac_decomposition AS (
  SELECT 'low' AS period1_label, 'high' AS period2_label, v1, v2, v2 - v1 AS total_change,
         CASE WHEN v1 = 0 THEN 0.0 ELSE v2 / v1 - 1 END AS pct_change,
         (f2 - f1) * (b1 + b2) / 2 AS frequency_effect,
         (b2 - b1) * (f1 + f2) / 2 AS basket_effect,
         (v2 - v1) - (f2 - f1) * (b1 + b2) / 2 - (b2 - b1) * (f1 + f2) / 2 AS interaction
  FROM (SELECT max(CASE WHEN cohort = 'low' THEN orders_per_customer END) AS f1,
               max(CASE WHEN cohort = 'low' THEN items_per_order END) AS b1,
               max(CASE WHEN cohort = 'low' THEN vpac END) AS v1,
               max(CASE WHEN cohort = 'high' THEN orders_per_customer END) AS f2,
               max(CASE WHEN cohort = 'high' THEN items_per_order END) AS b2,
               max(CASE WHEN cohort = 'high' THEN vpac END) AS v2
        FROM median_split) AS sides
)"""

DRIVER_CONTRIBUTIONS_CTE = """driver_contributions AS (
  SELECT driver, driver_order, contribution, total_change,
         CASE WHEN total_change = 0 THEN 0.0 ELSE contribution / total_change END AS pct_of_total
  FROM (SELECT 'orders_per_customer' AS driver, 1 AS driver_order, frequency_effect AS contribution,
               total_change FROM vpac_decomposition
        UNION ALL SELECT 'items_per_order', 2, basket_effect, total_change FROM vpac_decomposition
        UNION ALL SELECT 'interaction', 3, interaction, total_change FROM vpac_decomposition) AS d
)"""

WATERFALL_CTE = """waterfall AS (
  SELECT CAST(driver_order AS INTEGER) AS position, driver AS step, contribution AS value,
         sum(contribution) OVER (ORDER BY driver_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative,
         'driver' AS type
  FROM driver_contributions
  UNION ALL
  SELECT 4, 'Total Change', total_change, total_change, 'total' FROM vpac_decomposition
)"""

ATTRIBUTION_CTES = (*USER_LAYER_CTES, MEDIAN_SPLIT_CTE, VPAC_DECOMPOSITION_CTE, DRIVER_CONTRIBUTIONS_CTE)

VPAC_DECOMPOSITION_SQL = rounded(
    with_ctes(*USER_LAYER_CTES, MEDIAN_SPLIT_CTE, VPAC_DECOMPOSITION_CTE) + "SELECT * FROM vpac_decomposition",
    ["v1", "v2", "total_change", "pct_change", "frequency_effect", "basket_effect", "interaction"],
)

DRIVER_CONTRIBUTIONS_SQL = rounded(
    with_ctes(*ATTRIBUTION_CTES) + "SELECT driver, CAST(driver_order AS INTEGER) AS driver_order, contribution, pct_of_total FROM driver_contributions",
    ["contribution", "pct_of_total"],
)

DECOMPOSITION_CHECK_SQL = rounded(
    with_ctes(*USER_LAYER_CTES, MEDIAN_SPLIT_CTE, VPAC_DECOMPOSITION_CTE)
    + """SELECT total_change, s AS contribution_sum, err AS error, coalesce(err <= 0.01, false) AS passed
FROM (SELECT total_change, frequency_effect + basket_effect + interaction AS s,
             CASE WHEN total_change = 0
                  THEN abs(frequency_effect + basket_effect + interaction - total_change)
                  ELSE abs(frequency_effect + basket_effect + interaction - total_change) / abs(total_change)
             END AS err
      FROM vpac_decomposition) AS c""",
    ["total_change", "contribution_sum", "error"],
)

WATERFALL_SQL = rounded(
    with_ctes(*ATTRIBUTION_CTES, WATERFALL_CTE) + "SELECT * FROM waterfall",
    ["value", "cumulative"],
)

WATERFALL_BARS_SQL = rounded(
    with_ctes(*ATTRIBUTION_CTES, WATERFALL_CTE)
    + """SELECT CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS position, step, value,
       CASE WHEN type = 'total' THEN 0.0
            ELSE coalesce(sum(CASE WHEN type = 'driver' THEN value END)
                          OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)
       END AS bar_start,
       CASE WHEN type = 'total' THEN value
            ELSE coalesce(sum(CASE WHEN type = 'driver' THEN value END)
                          OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + value
       END AS bar_end,
       CASE WHEN type = 'total' THEN 'total' WHEN value >= 0 THEN 'increase' ELSE 'decrease' END AS class
FROM waterfall
WHERE type = 'total' OR step <> 'interaction' OR abs(value) > 0.01""",
    ["value", "bar_start", "bar_end"],
)

DRIVER_RANKING_SQL = rounded(
    with_ctes(*ATTRIBUTION_CTES)
    + """SELECT CAST(row_number() OVER (ORDER BY abs(contribution) DESC, driver_order) AS INTEGER) AS rank,
       driver,
       CASE driver WHEN 'orders_per_customer' THEN 'Orders Per Customer'
                   WHEN 'items_per_order' THEN 'Items Per Order' ELSE 'Interaction' END AS driver_name,
       contribution,
       CASE WHEN total_change = 0 THEN 0.0 ELSE 100 * contribution / total_change END AS pct_of_total,
       CASE WHEN contribution > 0 THEN 'up' ELSE 'down' END AS direction
FROM driver_contributions
WHERE driver <> 'interaction' OR abs(contribution) >= 0.01""",
    ["contribution", "pct_of_total"],
)
