"""Data-quality contracts and checks, each shown finding a defect planted in a table the test builds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartpulse import jobs
from cartpulse.operators import quality as Q

USER_CONTRACT = Q.BUILTIN_CONTRACTS["user_kpis"]


def users(spark, n):
    return spark.range(1, n + 1).select(
        F.col("id").alias("user_id"), F.lit(5).cast("long").alias("orders"),
        F.lit(20).cast("long").alias("items"), F.lit(0.5).alias("reorder_rate"),
    )


def verdict(checks):
    return {r["dataset"]: r["gate"] for r in Q.quality_gate(checks).collect()}


def test_large_clean_table_passes(spark):
    checks = Q.validate_datasets({"user_kpis": users(spark, 200_000)}, {"user_kpis": USER_CONTRACT})
    rows = checks.collect()
    assert {r["check"] for r in rows} == {"required_columns", "min_rows"}
    assert all(r["passed"] for r in rows)
    assert verdict(checks) == {"user_kpis": "PASS", "ALL": "PASS"}


def test_missing_columns_fail(spark):
    df = users(spark, 1000).select("user_id")
    checks = Q.validate_datasets({"user_kpis": df}, {"user_kpis": USER_CONTRACT})
    req = checks.where(F.col("check") == "required_columns").first()
    assert not req["passed"] and req["severity"] == "error" and req["observed"] == 3.0
    assert Q.required_columns_check(spark, df.columns, USER_CONTRACT).first()["missing_columns"] == "orders, items, reorder_rate"
    assert verdict(checks)["ALL"] == "FAIL"
    with pytest.raises(Q.QualityGateFailed):
        Q.enforce_gate(Q.quality_gate(checks))


def test_small_table_warns(spark):
    checks = Q.validate_datasets({"user_kpis": users(spark, 100)}, {"user_kpis": USER_CONTRACT})
    assert verdict(checks)["ALL"] == "WARN"
    assert Q.enforce_gate(Q.quality_gate(checks)) == "WARN"


def test_planted_nulls_ranges_and_duplicates(spark):
    # Every 17th user gets a NULL reorder rate, an impossible order count, and a copy of itself.
    base = users(spark, 1000)
    bad = base.select(
        "user_id",
        F.when(F.col("user_id") % 17 == 0, F.lit(500)).otherwise(F.col("orders")).cast("long").alias("orders"),
        "items",
        F.when(F.col("user_id") % 17 == 0, F.lit(None)).otherwise(F.col("reorder_rate")).alias("reorder_rate"),
    )
    bad = bad.unionByName(bad.where(F.col("user_id") % 17 == 0))
    contract = USER_CONTRACT.with_min_rows(10)
    result = Q.run_contract(bad, "user_kpis", contract)
    nulls = {r["column_name"]: r for r in result.null_rates.collect()}
    planted = 58 * 2
    assert nulls["reorder_rate"]["null_rate"] == pytest.approx(planted / (1000 + 58))
    assert not nulls["reorder_rate"]["passed"]
    ranges = {r["column_name"]: r for r in result.ranges.collect()}
    assert ranges["orders"]["max_value"] == 500 and not ranges["orders"]["passed"]
    assert ranges["reorder_rate"]["passed"]
    assert result.duplicates.first()["duplicate_rows"] == 58
    rows = Q.contract_rows(result).collect()
    assert {(r["check"], r["column_name"]) for r in rows} == {
        ("required_columns", None), ("min_rows", None), ("null_rate", "reorder_rate"),
        ("value_range", "orders"), ("duplicates", None),
    }
    rng = [r for r in rows if r["check"] == "value_range"][0]
    assert rng["observed"] == 500 and rng["expected"] == 200
    assert verdict(Q.contract_rows(result))["ALL"] == "FAIL"


def test_duplicates_treat_nulls_and_nan_as_equal(spark):
    # Two identical rows with NULL and NaN, plus rows differing only in text case.
    df = spark.createDataFrame(
        [(1, None, float("nan"), "a"), (1, None, float("nan"), "a"), (2, 3, 1.0, "A"), (2, 3, 1.0, "a")],
        "k long, n long, x double, t string",
    )
    assert Q.duplicates_check(df, "t").first()["duplicate_rows"] == 1


def test_null_rate_counts_nan(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 0.5), (4, 0.5)], "user_id long, reorder_rate double")
    contract = Q.DataContract("x", ("user_id", "reorder_rate"), 1, 0.1)
    rates = {r["column_name"]: r["null_rate"] for r in Q.run_contract(df, "x", contract).null_rates.collect()}
    assert rates == {"user_id": 0.0, "reorder_rate": 0.5}


def test_empty_input_has_zero_null_rate_and_passing_ranges(spark):
    df = users(spark, 10).limit(0)
    result = Q.run_contract(df, "user_kpis", USER_CONTRACT)
    assert all(r["null_rate"] == 0.0 for r in result.null_rates.collect())
    assert all(r["passed"] for r in result.ranges.collect())


def test_dataset_without_contract_gets_duplicates_only(spark):
    checks = Q.validate_datasets({"other": users(spark, 5)}, {})
    assert checks.count() == 0
    checks_all = Q.validate_datasets({"other": users(spark, 5)}, {}, include_passed=True)
    assert [r["check"] for r in checks_all.collect()] == ["duplicates"]


def test_invariants_find_planted_rows(spark):
    # Made-up layer rows that break the invariants on purpose.
    kp = spark.createDataFrame(
        [(1, 0, 5, 0.5, 0.2), (2, 3, 2, 1.5, -0.1), (3, 4, 10, None, None)],
        "user_id long, orders long, items long, reorder_rate double, small_basket_share double",
    )
    row = Q.user_invariants(kp).first()
    assert (row["nonpositive_orders"], row["items_below_orders"], row["reorder_rate_out_of_range"],
            row["small_share_out_of_range"]) == (1, 1, 1, 1)


def test_join_coverage_counts(spark):
    orders = spark.createDataFrame([(1,), (2,), (3,)], "order_id long")
    rollup = spark.createDataFrame([(2, 4), (3, 1), (9, 7)], "order_id long, items_in_order long")
    row = Q.join_coverage(orders, rollup).first()
    assert row.asDict() == {
        "orders": 3, "line_orders": 3, "orders_without_lines": 1,
        "line_orders_without_order": 1, "orphan_line_rows": 7, "matched_orders": 2,
    }


def test_outliers_both_methods(spark):
    # Nineteen ordinary baskets and one extreme one.
    kp = spark.createDataFrame([(i, 10.0) for i in range(1, 20)] + [(20, 100.0)], "user_id long, avg_basket_size double")
    rows = {(r["method"], r["user_id"]) for r in Q.outliers(kp).collect()}
    assert rows == {("zscore", 20), ("iqr", 20)}
    flat = spark.createDataFrame([(i, 5.0) for i in range(10)], "user_id long, avg_basket_size double")
    assert Q.outliers(flat).count() == 0


def test_profile_of_grouped_rows_matches_a_row_by_row_count(spark):
    # Repeated rows carry NULLs and NaNs, so every figure must be weighted by its copies.
    rows = [
        (1, None, float("nan")), (1, None, float("nan")), (1, None, float("nan")),
        (2, 7, 0.25), (2, 7, 0.25), (3, 250, None), (4, 0, 1.5),
    ]
    df = spark.createDataFrame(rows, "order_id long, order_number long, score double")
    contract = Q.DataContract("x", ("order_id", "order_number", "score"), 8, 0.5,
                              (("order_number", 1, 200), ("score", 0, 1)))
    p = Q.contract_profile(df, contract).first()
    assert p["row_count"] == len(rows)
    assert p["duplicate_rows"] == len(rows) - len(set(repr(r) for r in rows))
    assert p["nulls__order_id"] == 0
    assert p["nulls__order_number"] == sum(r[1] is None for r in rows)
    assert p["nulls__score"] == sum(r[2] is None or r[2] != r[2] for r in rows)
    assert (p["min__order_number"], p["max__order_number"]) == (0.0, 250.0)
    assert (p["min__score"], p["max__score"]) == (0.25, 1.5)
    checks = {(r["check"], r["column_name"]): r for r in Q.contract_rows(Q.run_contract(df, "x", contract), True).collect()}
    assert checks[("min_rows", None)]["passed"] is False
    assert checks[("null_rate", "score")]["observed"] == 4 / 7
    assert checks[("null_rate", "score")]["severity"] == "error"
    assert checks[("value_range", "order_number")]["observed"] == 0.0
    assert checks[("value_range", "score")]["observed"] == 1.5
    assert checks[("duplicates", None)]["observed"] == 3.0


def test_required_columns_are_looked_up_in_the_files(spark, scratch, sf0001):
    for name in ("shop_orders", "lines_prior", "lines_train"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(5).drop("order_number").write.parquet(f"{scratch}/{name}.parquet")
    rows = {r["dataset"]: r for r in jobs.dq_required_columns(spark, scratch).collect()}
    assert rows["orders"]["missing_columns"] == "order_number" and not rows["orders"]["passed"]
    assert rows["order_products"]["passed"]


def test_counts_do_not_group_rows(spark):
    df = users(spark, 5).withColumn("unused", F.col("user_id") + 1)
    result = Q.run_contract(df, "user_kpis", USER_CONTRACT)
    keys = lambda table: "keys=[user_id" in table._jdf.queryExecution().toString()
    assert keys(result.duplicates)
    assert not any(map(keys, (result.min_rows, result.null_rates, result.ranges)))
