"""The quality report: reasons and bad rows, missing columns, and a report that survives a stopped run."""

from __future__ import annotations

import pytest

from cartpulse import jobs
from cartpulse.operators import quality as Q
from cartpulse.schemas import RAW_TABLES
from tests.conftest import duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql_but_for_the_message(spark, data_root, folder):
    report = jobs.quality_report(spark, f"{data_root}/{folder}")
    assert rows_of(report.drop("message")) == sql_rows(duck(f"{data_root}/{folder}"), Q.QUALITY_REPORT_SQL)
    assert report.where("message IS NULL OR length(message) < 10").count() == 0


def test_bad_rows_are_those_behind_each_failure(spark):
    rows = [(1, 5.0), (1, 5.0), (1, 5.0), (2, None), (3, float("nan")), (4, -1.0), (5, 99.0), (6, 0.0), (7, 10.0)]
    contract = Q.DataContract("scores", ("id", "score", "absent"), 100, 0.1, (("score", 0, 10),))
    checks = Q.validate_datasets({"scores": spark.createDataFrame(rows, "id long, score double")}, {"scores": contract})
    got = {r.check: (r.column_name, r.bad_rows, r.gate) for r in Q.quality_report(checks).collect()}
    assert got == {
        "required_columns": (None, None, "FAIL"),
        "min_rows": (None, None, "FAIL"),
        "null_rate": ("score", 2, "FAIL"),
        "value_range": ("score", 2, "FAIL"),
        "duplicates": (None, 2, "FAIL"),
    }
    assert Q.quality_report(checks.where("passed")).count() == 0


@pytest.fixture()
def without_order_number(spark, scratch, sf0001) -> str:
    """A copy of the inputs, made for the test, whose order feed lacks a required column."""
    for name in RAW_TABLES:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        df.drop("order_number" if name == "shop_orders" else "").write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_a_missing_column_fails_the_gate(spark, without_order_number):
    checks = {(r.dataset, r.check): r for r in jobs.dq_contract(spark, without_order_number).collect()}
    missing = checks["orders", "required_columns"]
    assert (missing.passed, missing.severity, missing.observed) == (False, "error", 1.0)
    assert checks["base_events", "required_columns"].passed and not checks["orders", "min_rows"].passed
    gates = {r.dataset: r.gate for r in jobs.dq_gate(spark, without_order_number).collect()}
    assert (gates["orders"], gates["ALL"]) == ("FAIL", "FAIL")
