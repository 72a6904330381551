"""Metrics declared in a catalog of named Spark SQL formulas, derived metrics and filters.

A catalog is a list of entries, each a mapping with:

``name``     metric name;
``formula``  a Spark SQL aggregate over the input (``avg(orders)``), or, for
             a derived metric, an expression over earlier metric names
             (``total_items / active_customers``);
``derived``  true for derived metrics (default false);
``filter``   optional Spark SQL condition restricting the rows a base metric sees;
``unit``, ``description``  optional labels carried into the result.

Base metrics sharing a filter evaluate in one aggregation; derived metrics are
a ``select`` over those values. Spark itself parses every formula, so a
catalog may use any built-in aggregate or expression.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The catalog used when none is given: the registry metrics plus a few
# derived and filtered variants, written as Spark SQL.
DEFAULT_CATALOG: list[dict] = [
    {"name": "active_customers", "formula": "count(*)", "unit": "customers"},
    {"name": "orders_per_customer", "formula": "avg(orders)", "unit": "orders/customer"},
    {"name": "items_per_order", "formula": "avg(avg_basket_size)", "unit": "items/order"},
    {"name": "vpac", "formula": "orders_per_customer * items_per_order", "derived": True, "unit": "items/customer"},
    {"name": "reorder_rate", "formula": "avg(reorder_rate)", "unit": "rate"},
    {"name": "small_basket_share", "formula": "avg(small_basket_share)", "unit": "rate"},
    {"name": "median_days_since_prior", "formula": "median(median_days_since_prior)", "unit": "days"},
    {"name": "total_items", "formula": "sum(items)", "unit": "items"},
    {"name": "items_per_customer", "formula": "total_items / active_customers", "derived": True, "unit": "items/customer"},
    {"name": "repeat_customer_share", "formula": "avg(CAST(orders > 1 AS DOUBLE))", "unit": "rate"},
    {"name": "power_user_customers", "formula": "count(*)", "filter": "orders >= 11", "unit": "customers"},
    {"name": "power_user_vpac", "formula": "avg(orders) * avg(avg_basket_size)", "filter": "orders >= 11", "unit": "items/customer"},
    {"name": "power_user_share", "formula": "power_user_customers / active_customers", "derived": True, "unit": "rate"},
]


def load_catalog(spark: SparkSession, path: str) -> list[dict]:
    """A catalog file (JSON list, or YAML when PyYAML is installed) read through Spark's file system."""
    text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    if path.endswith((".yaml", ".yml")):
        import yaml

        entries = yaml.safe_load(text)
    else:
        entries = json.loads(text)
    if isinstance(entries, Mapping):
        entries = entries.get("metrics", [])
    return list(entries)


def evaluate_catalog(df: DataFrame, catalog: Sequence[Mapping] | None = None) -> DataFrame:
    """Evaluate every catalog metric over a frame; one row per metric in catalog order.

    Columns: metric_name, metric_order, kind (base or derived), formula,
    filter, unit, value.
    """
    catalog = list(DEFAULT_CATALOG if catalog is None else catalog)
    names = [e["name"] for e in catalog]
    if len(set(names)) != len(names):
        raise ValueError("catalog metric names must be unique")
    base = [e for e in catalog if not e.get("derived")]
    by_filter: dict[str | None, list[Mapping]] = {}
    for e in base:
        by_filter.setdefault(e.get("filter"), []).append(e)
    columns = []
    for flt, entries in by_filter.items():
        part = df if flt is None else df.where(F.expr(flt))
        agg = part.agg(*[F.expr(e["formula"]).cast("double").alias(e["name"]) for e in entries])
        columns.extend(agg.select(e["name"]).scalar().alias(e["name"]) for e in entries)
    wide = df.sparkSession.range(1).select(*columns) if columns else df.sparkSession.range(1).drop("id")
    for e in catalog:
        if e.get("derived"):
            wide = wide.withColumn(e["name"], F.expr(e["formula"]).cast("double"))
    structs = [
        F.struct(
            F.lit(e["name"]).alias("metric_name"),
            F.lit(i + 1).alias("metric_order"),
            F.lit("derived" if e.get("derived") else "base").alias("kind"),
            F.lit(e["formula"]).alias("formula"),
            F.lit(e.get("filter")).cast("string").alias("filter"),
            F.lit(e.get("unit")).cast("string").alias("unit"),
            F.col(e["name"]).alias("value"),
        )
        for i, e in enumerate(catalog)
    ]
    return wide.select(F.inline(F.array(*structs)))
