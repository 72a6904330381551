"""Metrics declared in a file: dependencies, thresholds and errors."""

from __future__ import annotations

import pytest

from cartpulse.plans.metric_file import evaluate_metrics, parse_metrics, read_metrics, resolved_formulas

# Made up for the tests: metric "orders" shares its name with a column, and comes after the one that needs it.
FILE = """
metrics:
  double_orders: {formula: orders × 2 + AVG(items), dependencies: [orders], tier: P1, thresholds: {max: 10}}
  orders: {formula: MAX(orders), owner_role: Growth, thresholds: {warn_min: 4}}
  spread: {formula: double_orders ÷ orders, dependencies: [orders, double_orders], thresholds: {min: 5, max: 5}}
  missing: {formula: AVG(nothing), thresholds: {min: 1}}
"""


@pytest.fixture()
def kpis(spark):
    return spark.createDataFrame([(1, 6, None), (3, 12, None)], "orders long, items long, nothing double")


def test_values_and_statuses(spark, kpis, scratch):
    with open(f"{scratch}/metrics.yaml", "w", encoding="utf-8") as f:
        f.write(FILE)
    got = {r.metric_name: tuple(r[1:]) for r in evaluate_metrics(kpis, read_metrics(spark, f"{scratch}/metrics.yaml")).collect()}
    assert got == {
        "double_orders": ("P1", None, 15.0, "CRITICAL"),
        "orders": (None, "Growth", 3.0, "WARNING"),
        "spread": (None, None, 5.0, "OK"),
        "missing": (None, None, None, "UNKNOWN"),
    }


def test_order_of_entries_does_not_matter(kpis):
    metrics = parse_metrics(FILE)
    backwards = dict(reversed(metrics.items()))
    assert sorted(evaluate_metrics(kpis, metrics).collect()) == sorted(evaluate_metrics(kpis, backwards).collect())


@pytest.mark.parametrize("needs", ["{a: {formula: b, dependencies: [b]}}", "{a: {formula: b, dependencies: [b]}, b: {formula: a, dependencies: [a]}}", "{a: {formula: a, dependencies: [a]}}", "{a: {tier: P0}}", "[a]"])
def test_wrong_files_are_errors(needs):
    with pytest.raises(ValueError):
        resolved_formulas(parse_metrics(f"metrics: {needs}"))


def test_no_metrics(kpis):
    assert evaluate_metrics(kpis, parse_metrics("metrics:")).count() == 0
