"""Metrics that a governance file declares by name, so that teams change them without changing code.

The file is YAML. Its entry ``metrics`` maps each metric name to:

``formula``       a Spark SQL aggregate over the user layer (``AVG(orders)``); ``×`` and ``÷`` may be used;
``dependencies``  names in the formula that stand for other metrics' values, even where a column has the name;
``tier``, ``owner_role``  carried into the result;
``thresholds``    ``min`` and ``max`` (critical), ``warn_min`` and ``warn_max`` (warning); a missing one never applies.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from graphlib import CycleError, TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.sqltext import rounded, with_ctes
from cartpulse.operators.users import USER_LAYER_CTES
from cartpulse.plans.kpi import status_rule

DEFAULT_FILE = Path(__file__).with_name("metric_catalog.yaml")
THRESHOLDS = ("min", "max", "warn_min", "warn_max")


def parse_metrics(text: str) -> dict[str, dict]:
    """The declared metrics of a YAML text by name."""
    import yaml

    declared = (yaml.safe_load(text) or {}).get("metrics") or {}
    if not isinstance(declared, Mapping):
        raise ValueError("'metrics' must map metric names to their fields")
    for name, fields in declared.items():
        if not isinstance(fields, Mapping) or not str(fields.get("formula") or "").strip():
            raise ValueError(f"metric {name!r} has no formula")
    return {str(name): dict(fields) for name, fields in declared.items()}


def read_metrics(spark: SparkSession, path: str | None = None) -> dict[str, dict]:
    """The metrics of a file on any file system Spark reads; without a path, those that come with this package."""
    if path is None:
        return parse_metrics(DEFAULT_FILE.read_text(encoding="utf-8"))
    return parse_metrics(spark.read.text(path, wholetext=True).first()[0])


def resolved_formulas(metrics: Mapping[str, Mapping]) -> dict[str, str]:
    """Each formula over columns alone, with every dependency replaced by that metric's own formula.

    So all metrics evaluate in a single aggregation, in whatever order they are declared. An undeclared or circular
    dependency raises ``ValueError``.
    """
    needs = {name: [str(d) for d in fields.get("dependencies") or []] for name, fields in metrics.items()}
    for name, others in needs.items():
        if unknown := [d for d in others if d not in metrics]:
            raise ValueError(f"metric {name!r} depends on undeclared {', '.join(unknown)}")
    try:
        order = list(TopologicalSorter(needs).static_order())
    except CycleError as error:
        raise ValueError(f"metrics depend on each other in a circle: {' -> '.join(error.args[1])}") from error
    resolved: dict[str, str] = {}
    for name in order:
        formula = str(metrics[name]["formula"]).replace("×", "*").replace("÷", "/")
        if needs[name]:
            names = re.compile(r"(?<![\w.])`?(" + "|".join(map(re.escape, sorted(needs[name], key=len, reverse=True))) + r")`?(?![\w.(])")
            formula = names.sub(lambda found: f"({resolved[found[1]]})", formula)
        resolved[name] = formula
    return resolved


def evaluate_metrics(kpis: DataFrame, metrics: Mapping[str, Mapping]) -> DataFrame:
    """One row per declared metric: metric_name, tier, owner_role, value and status by the file's thresholds."""
    formulas = resolved_formulas(metrics)
    columns = {name: f"value_{i}" for i, name in enumerate(metrics)}
    text = lambda value: F.lit(None if value is None else str(value)).cast("string")
    rows = []
    for name, fields in metrics.items():
        value, limits = F.col(columns[name]), fields.get("thresholds") or {}
        low, high, warn_low, warn_high = (F.lit(limits.get(t)).cast("double") for t in THRESHOLDS)
        rows.append(
            F.struct(
                text(name).alias("metric_name"),
                text(fields.get("tier")).alias("tier"),
                text(fields.get("owner_role")).alias("owner_role"),
                value.alias("value"),
                status_rule(value, low, high, warn_low, warn_high).alias("status"),
            )
        )
    if not rows:
        return kpis.sparkSession.createDataFrame([], "metric_name string, tier string, owner_role string, value double, status string")
    return kpis.agg(*[F.expr(formulas[n]).cast("double").alias(c) for n, c in columns.items()]).select(F.inline(F.array(*rows)))


# Reference SQL (DuckDB) for the metrics that come with the package.
METRIC_FILE_SQL = rounded(
    with_ctes(
        *USER_LAYER_CTES,
        "means AS (SELECT avg(orders) AS f, avg(avg_basket_size) AS b, avg(reorder_rate) AS r, avg(small_basket_share) AS s FROM user_kpis)",
    )
    + """SELECT metric_name, tier, owner_role, value,
       CASE WHEN value IS NULL THEN 'UNKNOWN' WHEN value < low OR value > high THEN 'CRITICAL'
            WHEN value < warn_low OR value > warn_high THEN 'WARNING' ELSE 'OK' END AS status
FROM (SELECT 'vpac' AS metric_name, 'P0' AS tier, 'Growth' AS owner_role, f * b AS value,
             0 AS low, NULL AS high, 100 AS warn_low, NULL AS warn_high FROM means
      UNION ALL SELECT 'orders_per_customer', 'P0', 'Lifecycle', f, 1, NULL, NULL, NULL FROM means
      UNION ALL SELECT 'items_per_order', 'P0', 'Merchandising', b, 1, NULL, NULL, NULL FROM means
      UNION ALL SELECT 'reorder_rate', 'P1', 'Lifecycle', r, 0, 1, 0.3, NULL FROM means
      UNION ALL SELECT 'small_basket_share', 'P1', 'Product', s, 0, 1, NULL, 0.3 FROM means)""",
    ["value"],
)
