"""The seven governed metrics: an aggregate over the user layer each, and how its value is judged.

All aggregates are built in, so any choice of metrics evaluates in a single ``agg`` pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpulse.functions.columns import interpolated_quantile

EXECUTIVE_TIERS = ("P0", "P1")


class MetricDefinition(NamedTuple):
    """A value outside the hard bounds is an error, one outside the warning bounds needs attention."""

    name: str
    metric_type: str
    tier: str
    unit: str
    owner_role: str
    directionality: str
    hard_min: float
    hard_max: float | None = None
    warn_min: float | None = None
    warn_max: float | None = None
    allow_null: bool = False

    @property
    def per_customer(self) -> bool:
        """Whether the metric averages customers, and so needs their ids; the others describe the company as a whole."""
        return self.name not in ("vpac", "active_customers")

    def column(self, columns: Sequence[str]) -> Column:
        """The aggregate over a frame with the given columns; order counts may come as ``orders_per_customer``."""
        frequency = F.avg("orders" if "orders" in columns else "orders_per_customer")
        special = {
            "vpac": lambda: frequency * F.avg("avg_basket_size"),
            "active_customers": lambda: F.count(F.lit(1)),
            "orders_per_customer": lambda: frequency,
            "items_per_order": lambda: F.avg("avg_basket_size"),
            "median_days_since_prior": lambda: interpolated_quantile("median_days_since_prior", 0.5),
        }
        return special.get(self.name, lambda: F.avg(self.name))().cast("double").alias(self.name)


UP, DOWN = "higher_is_better", "lower_is_better"
REGISTRY: dict[str, MetricDefinition] = {
    m.name: m
    for m in (
        MetricDefinition("vpac", "north_star", "P0", "items/customer", "Growth", UP, 0.0, warn_min=100.0),
        MetricDefinition("active_customers", "driver", "P0", "customers", "Growth", UP, 1.0),
        MetricDefinition("orders_per_customer", "driver", "P0", "orders/customer", "Lifecycle", UP, 1.0),
        MetricDefinition("items_per_order", "driver", "P0", "items/order", "Merchandising", UP, 1.0),
        MetricDefinition("reorder_rate", "guardrail", "P1", "rate", "Lifecycle", UP, 0.0, 1.0, warn_min=0.3),
        MetricDefinition("small_basket_share", "guardrail", "P1", "rate", "Product", DOWN, 0.0, 1.0, warn_max=0.3),
        MetricDefinition("median_days_since_prior", "guardrail", "P2", "days", "Lifecycle", DOWN, 1.0, warn_max=30.0, allow_null=True),
    )
}


def get_metric(name: str) -> MetricDefinition:
    """The registry entry for an exact, case-sensitive name; unknown names raise ``KeyError``."""
    if name not in REGISTRY:
        raise KeyError(f"unknown metric {name!r}; registered: {', '.join(REGISTRY)}")
    return REGISTRY[name]
