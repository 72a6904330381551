"""Evaluating and governing the registry metrics.

The registry compiles into one ``agg`` over the user layer (one row per group
of ``by``), which ``F.inline`` turns into long rows carrying each metric's
governance data as literals. Validation, status and routing are ``F.when``
chains on those rows, so the KPI table is a single small plan on top of the
user layer; no user rows ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.functions.columns import safe_div
from cartpulse.plans.registry import EXECUTIVE_TIERS, REGISTRY, MetricDefinition, get_metric

KPI_COLUMNS = [
    "metric_name",
    "metric_type",
    "tier",
    "value",
    "unit",
    "owner_role",
    "directionality",
    "status",
    "layer",
    "position",
]


def resolvable(df: DataFrame, expr: Column, by: Sequence[str] = ()) -> bool:
    """Whether an aggregate expression resolves against the frame (analysis only, no job)."""
    try:
        df.groupBy(*by).agg(expr).schema
        return True
    except AnalysisException:
        return False


def metric_values(
    kpis: DataFrame, by: Sequence[str] = (), metrics: Iterable[MetricDefinition] | None = None
) -> tuple[DataFrame, list[str]]:
    """All metrics in one aggregation pass: one row per group, one column per metric.

    A metric whose expression does not resolve against the frame (a missing
    column) is returned as a NULL column and listed as failed, so the other
    metrics still compute.
    """
    by = list(by)
    metrics = list(REGISTRY.values()) if metrics is None else list(metrics)
    failed: list[str] = []
    cols = []
    for m in metrics:
        expr = m.column(kpis.columns)
        if resolvable(kpis, expr, by):
            cols.append(expr)
        else:
            failed.append(m.name)
    wide = kpis.groupBy(*by).agg(*cols) if cols else kpis.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    for name in failed:
        wide = wide.withColumn(name, F.lit(None).cast("double"))
    return wide.select(*by, *[m.name for m in metrics]), failed


def validation_reason(value: Column, hard_min: Column, hard_max: Column, allow_null: Column) -> Column:
    """NULL when the value passes its hard bounds and NULL rule, else the reason it fails."""
    return (
        F.when(value.isNull(), F.when(~allow_null, F.lit("null_not_allowed")))
        .when(hard_min.isNotNull() & (value < hard_min), F.lit("below_min"))
        .when(hard_max.isNotNull() & (value > hard_max), F.lit("above_max"))
    )


def status_rule(value: Column, hard_min: Column, hard_max: Column, warn_min: Column, warn_max: Column) -> Column:
    """First match: NULL -> UNKNOWN; outside hard bounds -> CRITICAL; outside warning bounds -> WARNING; else OK.

    Comparisons are strict, so a value equal to a bound is inside it.
    """
    outside_hard = (hard_min.isNotNull() & (value < hard_min)) | (hard_max.isNotNull() & (value > hard_max))
    outside_warn = (warn_min.isNotNull() & (value < warn_min)) | (warn_max.isNotNull() & (value > warn_max))
    return (
        F.when(value.isNull(), F.lit("UNKNOWN"))
        .when(outside_hard, F.lit("CRITICAL"))
        .when(outside_warn, F.lit("WARNING"))
        .otherwise(F.lit("OK"))
    )


def _sql_literal(v) -> str:
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return f"CAST({float(v)!r} AS DOUBLE)"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _metric_struct_sql(m: MetricDefinition, ordinal: int, failed: bool) -> str:
    """One metric's value and governance data as a ``named_struct`` in Spark SQL."""
    value = "CAST(NULL AS DOUBLE)" if failed else f"CAST(`{m.name}` AS DOUBLE)"
    fields = [
        ("metric_name", _sql_literal(m.name)),
        ("ordinal", str(ordinal)),
        ("value", value),
        ("failed", _sql_literal(failed)),
        ("metric_type", _sql_literal(m.metric_type)),
        ("tier", _sql_literal(m.tier)),
        ("unit", _sql_literal(m.unit)),
        ("owner_role", _sql_literal(m.owner_role)),
        ("directionality", _sql_literal(m.directionality)),
        ("hard_min", _sql_literal(m.hard_min)),
        ("hard_max", _sql_literal(m.hard_max)),
        ("warn_min", _sql_literal(m.warn_min)),
        ("warn_max", _sql_literal(m.warn_max)),
        ("allow_null", _sql_literal(m.allow_null)),
    ]
    return "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in fields) + ")"


def metric_rows(
    wide: DataFrame, by: Sequence[str] = (), failed: Sequence[str] = (), metrics: Iterable[MetricDefinition] | None = None
) -> DataFrame:
    """Wide metric values to long rows with governance data, validation reason and status.

    The governance data enter as one Spark SQL ``inline(array(named_struct(...)))``
    expression, so building the plan costs one parse rather than a call per literal.
    """
    metrics = list(REGISTRY.values()) if metrics is None else list(metrics)
    structs = ", ".join(_metric_struct_sql(m, i + 1, m.name in failed) for i, m in enumerate(metrics))
    long = wide.select(*by, F.expr(f"inline(array({structs}))"))
    v = F.col("value")
    return long.withColumn(
        "reason", validation_reason(v, F.col("hard_min"), F.col("hard_max"), F.col("allow_null"))
    ).withColumn(
        "is_valid", F.col("reason").isNull() & ~F.col("failed")
    ).withColumn(
        "reason", F.when(F.col("failed"), F.lit("not_computable")).otherwise(F.col("reason"))
    ).withColumn(
        "rule_status",
        status_rule(v, F.col("hard_min"), F.col("hard_max"), F.col("warn_min"), F.col("warn_max")),
    )


def registry_metric_rows(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Long metric rows (value, reason, is_valid, rule_status) for the registry over a user layer."""
    wide, failed = metric_values(kpis, by)
    return metric_rows(wide, by, failed)


def metric_validate(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each registry metric's value against its hard bounds and NULL rule."""
    rows = registry_metric_rows(kpis, by)
    return rows.select(*by, "metric_name", "value", "is_valid", "reason", "ordinal")


def metric_status(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Health status of each registry metric from its hard and warning thresholds."""
    rows = registry_metric_rows(kpis, by)
    return rows.select(*by, "metric_name", "value", F.col("rule_status").alias("status"), "ordinal")


def kpi_table(kpis: DataFrame, by: Sequence[str] = (), keep_invalid: bool = False) -> DataFrame:
    """The governed KPI table: every registry metric with metadata, status, layer and position.

    A value failing validation becomes NULL with status ERROR in the diagnostic
    layer, and the other metrics are unaffected. ``keep_invalid=True`` instead
    keeps such a value and reports it through the status rules (CRITICAL).
    Executive rows (P0/P1 that computed) come first, each layer in registry order.
    """
    by = list(by)
    rows = registry_metric_rows(kpis, by)
    if keep_invalid:
        error = F.col("failed")
        value = F.col("value")
    else:
        error = ~F.col("is_valid")
        value = F.when(F.col("is_valid"), F.col("value"))
    rows = rows.select(
        *by,
        "metric_name",
        "ordinal",
        "metric_type",
        "tier",
        value.alias("value"),
        "unit",
        "owner_role",
        "directionality",
        F.when(error, F.lit("ERROR")).otherwise(F.col("rule_status")).alias("status"),
        F.when(~error & F.col("tier").isin(*EXECUTIVE_TIERS), F.lit("executive"))
        .otherwise(F.lit("diagnostic"))
        .alias("layer"),
    )
    # At most seven rows per group: the window orders metrics, never user rows.
    w = Window.partitionBy(*by).orderBy(F.when(F.col("layer") == "executive", 0).otherwise(1), "ordinal")
    return rows.withColumn("position", F.row_number().over(w).cast("int"))


def kpi_layer(table: DataFrame, layer: str) -> DataFrame:
    """Rows of one layer of a KPI table (``executive`` or ``diagnostic``), positions kept."""
    return table.where(F.col("layer") == F.lit(layer))


def kpi_by_owner(table: DataFrame, owner_role: str) -> DataFrame:
    """KPI rows whose owner_role equals the given team exactly."""
    return table.where(F.col("owner_role") == F.lit(owner_role))


def metric_by_name(kpis: DataFrame, metric_name: str) -> DataFrame:
    """One registered metric by exact name, grain-checked and validated.

    An unknown name raises ``KeyError``; a per-customer metric over a frame without ``user_id``
    raises ``ValueError``. A metric of the whole company needs at least one row,
    which is checked when the query runs.
    """
    m = get_metric(metric_name)
    if m.per_customer and "user_id" not in kpis.columns:
        raise ValueError(f"metric {m.name!r} averages customers and needs column 'user_id'")
    wide = kpis.agg(m.column(kpis.columns), F.count(F.lit(1)).alias("_rows"))
    if not m.per_customer:
        wide = wide.withColumn(
            m.name, F.when(F.col("_rows") == 0, F.raise_error(F.lit(f"metric {m.name} needs at least one row")).cast("double")).otherwise(F.col(m.name))
        )
    rows = metric_rows(wide.drop("_rows"), (), (), [m])
    return rows.select("metric_name", "value", "is_valid")


def north_star(kpis: DataFrame) -> DataFrame:
    """VPAC with its two components and governance fields, from one aggregation."""
    m = REGISTRY["vpac"]
    freq = "orders" if "orders" in kpis.columns else "orders_per_customer"
    agg = kpis.agg(
        F.avg(freq).alias("orders_per_customer"),
        F.avg("avg_basket_size").alias("items_per_order"),
    )
    return agg.select(
        (F.col("orders_per_customer") * F.col("items_per_order")).alias("vpac"),
        "orders_per_customer",
        "items_per_order",
        F.lit(m.unit).alias("unit"),
        F.lit(m.owner_role).alias("owner_role"),
        F.lit(m.tier).alias("tier"),
    )


def period_compare(kpis: DataFrame, period_col: str, period1, period2) -> DataFrame:
    """Every registry metric on two periods of one user layer keyed by ``period_col``.

    Both sides evaluate in the same aggregation pass. The result has both values,
    the difference and the relative change (0.0 when the first value is 0). No
    thresholds are applied; a metric NULL on either side is left out.
    """
    wide, failed = metric_values(kpis.where(F.col(period_col).isin(period1, period2)), [period_col])
    rows = metric_rows(wide, [period_col], failed)
    paired = rows.groupBy("metric_name", "ordinal").agg(
        F.max(F.when(F.col(period_col) == F.lit(period1), F.col("value"))).alias("period1_value"),
        F.max(F.when(F.col(period_col) == F.lit(period2), F.col("value"))).alias("period2_value"),
    )
    return (
        paired.where(F.col("period1_value").isNotNull() & F.col("period2_value").isNotNull())
        .select(
            "metric_name",
            "ordinal",
            "period1_value",
            "period2_value",
            (F.col("period2_value") - F.col("period1_value")).alias("difference"),
        )
        .withColumn("pct_change", safe_div("difference", "period1_value", 0.0))
    )


ZERO_DIVISION_RULES = ("error", "return_zero", "return_null")


def evaluate_metric(
    df: DataFrame,
    name: str,
    aggregate: Column | str | None = None,
    *,
    numerator: Column | str | None = None,
    denominator: Column | str | None = None,
    required_columns: Sequence[str] = (),
    allow_empty: bool = False,
    on_zero_division: str = "error",
    allow_null: bool = False,
) -> DataFrame:
    """Evaluate a user-defined aggregate metric under edge rules; one row (metric_name, value, row_count).

    ``aggregate`` is an aggregate ``Column`` or Spark SQL text. A ratio metric
    gives ``numerator`` and ``denominator`` aggregates instead, so that a zero
    denominator is handled by ``on_zero_division``: ``error``, ``return_zero``
    or ``return_null``. Missing ``required_columns`` raise at once. Empty input
    raises when the query runs, or gives 0.0 with ``allow_empty``; a NULL result
    raises unless ``allow_null``. Runtime rules use ``raise_error`` inside the
    plan, so the check costs no extra pass.
    """
    missing = [c for c in required_columns if c not in df.columns]
    if missing:
        raise ValueError(f"metric {name!r} needs missing column(s): {', '.join(missing)}")
    if on_zero_division not in ZERO_DIVISION_RULES:
        raise ValueError(f"on_zero_division must be one of {ZERO_DIVISION_RULES}")

    def as_col(c: Column | str) -> Column:
        return F.expr(c) if isinstance(c, str) else c

    if numerator is not None and denominator is not None:
        parts = df.agg(
            as_col(numerator).cast("double").alias("n"),
            as_col(denominator).cast("double").alias("d"),
            F.count(F.lit(1)).alias("row_count"),
        )
        on_zero = {
            "error": F.raise_error(F.lit(f"metric {name}: division by zero")).cast("double"),
            "return_zero": F.lit(0.0),
            "return_null": F.lit(None).cast("double"),
        }[on_zero_division]
        raw = parts.select(
            F.when(F.col("d") == 0, on_zero).otherwise(F.col("n") / F.col("d")).alias("value"), "row_count"
        )
    elif aggregate is not None:
        raw = df.agg(as_col(aggregate).cast("double").alias("value"), F.count(F.lit(1)).alias("row_count"))
    else:
        raise ValueError("give an aggregate, or a numerator and a denominator")
    empty = (
        F.lit(0.0)
        if allow_empty
        else F.raise_error(F.lit(f"metric {name}: empty input")).cast("double")
    )
    value = F.when(F.col("row_count") == 0, empty).otherwise(F.col("value"))
    if not allow_null:
        value = F.when(
            (F.col("row_count") > 0) & F.col("value").isNull(),
            F.raise_error(F.lit(f"metric {name}: NULL result")).cast("double"),
        ).otherwise(value)
    return raw.select(F.lit(name).alias("metric_name"), value.alias("value"), F.col("row_count").cast("long"))


def pooled_ratios(facts: DataFrame, default: float = 0.0) -> DataFrame:
    """Order-weighted ratios of aggregates, each with ``default`` on a zero denominator.

    One aggregation computes every numerator and denominator; rows are
    (ratio_name, numerator, denominator, value).
    """
    agg = facts.agg(
        F.sum("items_in_order").cast("double").alias("items"),
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.sum("reordered_items_in_order").cast("double").alias("reordered"),
        F.sum("is_small_basket").cast("double").alias("small"),
    )
    spec = [
        ("items_per_order_pooled", "items", "orders"),
        ("reorder_rate_pooled", "reordered", "items"),
        ("small_basket_share_pooled", "small", "orders"),
    ]
    structs = [
        F.struct(
            F.lit(n).alias("ratio_name"),
            F.col(num).alias("numerator"),
            F.coalesce(F.col(den), F.lit(0.0)).alias("denominator"),
        )
        for n, num, den in spec
    ]
    long = agg.select(F.inline(F.array(*structs)))
    return long.withColumn("value", safe_div("numerator", "denominator", default))
