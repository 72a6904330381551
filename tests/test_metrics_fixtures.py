"""Registry metrics, statuses, segments and attribution on small user layers built in the test.

Expected values are computed by hand from the metric definitions.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartpulse.operators import attribution as A
from cartpulse.operators import segments as S
from cartpulse.plans import kpi as K

USER_SCHEMA = (
    "user_id long, orders long, items long, orders_per_customer long, avg_basket_size double, "
    "reorder_rate double, small_basket_share double, median_days_since_prior double"
)

# (orders, items, basket, reorder rate, small share, gap) per user.
LAYERS = {
    "five_users": [
        (10, 100, 10.0, 0.5, 0.1, 7.0),
        (5, 50, 10.0, 0.4, 0.2, 14.0),
        (2, 20, 10.0, 0.3, 0.5, 30.0),
        (1, 5, 5.0, 0.2, 1.0, None),
        (15, 200, 13.33, 0.6, 0.0, 5.0),
    ],
    "single_order": [(1, 5, 5.0, 0.0, 1.0, None)],
    "no_reorders": [(1, 10, 10.0, 0.0, 0.0, None), (1, 8, 8.0, 0.0, 0.0, None), (1, 12, 12.0, 0.0, 0.0, None)],
    "all_reorders": [(10, 100, 10.0, 1.0, 0.0, 7.0), (15, 150, 10.0, 1.0, 0.0, 5.0)],
    "extreme_user": [(1000, 10000, 10.0, 0.9, 0.01, 1.0), (5, 50, 10.0, 0.5, 0.2, 14.0)],
    "all_small": [(5, 15, 3.0, 0.3, 1.0, 10.0), (8, 24, 3.0, 0.4, 1.0, 12.0), (3, 9, 3.0, 0.2, 1.0, 8.0)],
    "mixed_null_gaps": [
        (1, 10, 10.0, 0.0, 0.0, None),
        (5, 50, 10.0, 0.5, 0.2, 14.0),
        (10, 100, 10.0, 0.7, 0.1, 7.0),
        (2, 20, 10.0, 0.3, 0.5, None),
    ],
}

# Registry metrics in order: vpac, customers, orders/customer, items/order, reorder rate, small share, median gap.
EXPECTED = {
    "five_users": (63.7956, 5, 6.6, 9.666, 0.4, 0.36, 10.5),
    "single_order": (5.0, 1, 1.0, 5.0, 0.0, 1.0, None),
    "no_reorders": (10.0, 3, 1.0, 10.0, 0.0, 0.0, None),
    "all_reorders": (125.0, 2, 12.5, 10.0, 1.0, 0.0, 6.0),
    "extreme_user": (5025.0, 2, 502.5, 10.0, 0.7, 0.105, 7.5),
    "all_small": (16.0, 3, 5.333333, 3.0, 0.3, 1.0, 10.0),
    "mixed_null_gaps": (45.0, 4, 4.5, 10.0, 0.375, 0.2, 10.5),
}


def layer(spark, name):
    rows = [(i + 1, o, it, o, b, r, s, g) for i, (o, it, b, r, s, g) in enumerate(LAYERS[name])]
    return spark.createDataFrame(rows, USER_SCHEMA)


def approx(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


@pytest.mark.parametrize("name", sorted(LAYERS))
def test_registry_metrics(spark, name):
    wide, failed = K.metric_values(layer(spark, name))
    assert failed == []
    row = wide.first()
    got = tuple(row[m] for m in K.REGISTRY)
    for g, e in zip(got, EXPECTED[name], strict=True):
        assert approx(g, e), (name, got)


def test_statuses_on_five_users(spark):
    st = {r["metric_name"]: r["status"] for r in K.metric_status(layer(spark, "five_users")).collect()}
    assert st["vpac"] == "WARNING"
    assert st["small_basket_share"] == "WARNING"
    assert {k for k, v in st.items() if v == "OK"} == {
        "active_customers", "orders_per_customer", "items_per_order", "reorder_rate", "median_days_since_prior"
    }


def test_kpi_table_positions_and_layers(spark):
    rows = K.kpi_table(layer(spark, "five_users")).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 8))
    assert [r["layer"] for r in rows] == ["executive"] * 6 + ["diagnostic"]
    assert rows[-1]["metric_name"] == "median_days_since_prior"


def test_invalid_value_becomes_error_row(spark):
    # Reorder rates above 1 are impossible; the metric must fail validation alone.
    bad = layer(spark, "five_users").withColumn("reorder_rate", F.lit(1.5))
    rows = {r["metric_name"]: r for r in K.kpi_table(bad).collect()}
    assert rows["reorder_rate"]["status"] == "ERROR"
    assert rows["reorder_rate"]["value"] is None
    assert rows["reorder_rate"]["layer"] == "diagnostic"
    assert rows["vpac"]["status"] == "WARNING"
    kept = {r["metric_name"]: r for r in K.kpi_table(bad, keep_invalid=True).collect()}
    assert kept["reorder_rate"]["status"] == "CRITICAL"


def test_missing_column_fails_one_metric(spark):
    rows = {r["metric_name"]: r for r in K.kpi_table(layer(spark, "five_users").drop("reorder_rate")).collect()}
    assert rows["reorder_rate"]["status"] == "ERROR"
    assert rows["vpac"]["value"] == pytest.approx(63.7956, rel=1e-4)


def test_empty_layer(spark):
    rows = {r["metric_name"]: r for r in K.kpi_table(layer(spark, "five_users").limit(0)).collect()}
    assert rows["active_customers"]["status"] == "ERROR"
    assert rows["vpac"]["status"] == "ERROR"
    assert rows["median_days_since_prior"]["status"] == "UNKNOWN"


def test_frequency_fallback_column(spark):
    # Three users with 10 orders per customer and basket 5, and no orders column.
    df = spark.createDataFrame([(i, 10, 5.0) for i in range(3)], "user_id long, orders_per_customer long, avg_basket_size double")
    assert K.metric_values(df, (), [K.REGISTRY["vpac"]])[0].first()["vpac"] == pytest.approx(50.0)


@pytest.mark.parametrize(
    ("name", "value", "valid"),
    [
        ("vpac", 10.5, True), ("vpac", -1.0, False), ("vpac", None, False),
        ("reorder_rate", 0.0, True), ("reorder_rate", 0.5, True), ("reorder_rate", 1.0, True),
        ("reorder_rate", -0.1, False), ("reorder_rate", 1.5, False),
        ("median_days_since_prior", None, True), ("median_days_since_prior", 0.5, False),
    ],
)
def test_validation_bounds(spark, name, value, valid):
    m = K.REGISTRY[name]
    df = spark.createDataFrame([(value,)], f"{name} double")
    row = K.metric_rows(df, (), (), [m]).first()
    assert row["is_valid"] is valid


def test_metric_by_name_errors(spark):
    kp = layer(spark, "five_users")
    with pytest.raises(KeyError):
        K.metric_by_name(kp, "Reorder_Rate")
    with pytest.raises(ValueError):
        K.metric_by_name(kp.drop("user_id"), "reorder_rate")
    row = K.metric_by_name(kp, "reorder_rate").first()
    assert row["is_valid"] and row["value"] == pytest.approx(0.4)


def test_frequency_segments_five_users(spark):
    rows = {r["segment"]: r for r in S.frequency_segments(layer(spark, "five_users")).collect()}
    assert [rows[s]["customers"] for s in S.FREQUENCY_LABELS] == [1, 1, 2, 1]
    assert rows["One-time"]["vpac"] == pytest.approx(5.0)
    assert rows["Occasional"]["vpac"] == pytest.approx(20.0)
    assert rows["Regular"]["vpac"] == pytest.approx(75.0)
    assert rows["Power User"]["vpac"] == pytest.approx(199.95)
    assert sum(r["customer_share"] for r in rows.values()) == pytest.approx(1.0)
    assert sum(r["order_share"] for r in rows.values()) == pytest.approx(1.0)


def test_empty_frequency_segment_keeps_row(spark):
    rows = {r["segment"]: r for r in S.frequency_segments(layer(spark, "all_small")).collect()}
    assert len(rows) == 4
    assert rows["One-time"]["customers"] is None and rows["Power User"]["vpac"] is None


def test_basket_segments_ties(spark):
    rows = {r["basket_segment"]: r for r in S.basket_segments(layer(spark, "five_users")).collect()}
    assert set(rows) == {"Small Basket", "XL Basket"}
    assert rows["Small Basket"]["customers"] == 4
    assert rows["Small Basket"]["vpac"] == pytest.approx(39.375)
    assert rows["XL Basket"]["vpac"] == pytest.approx(199.95)


def test_median_split(spark):
    rows = {r["cohort"]: r for r in S.median_split(layer(spark, "five_users")).collect()}
    assert rows["low"]["median_orders"] == 5
    assert rows["low"]["customers"] == 3 and rows["low"]["vpac"] == pytest.approx(22.222222)
    assert rows["high"]["customers"] == 2 and rows["high"]["vpac"] == pytest.approx(145.8125)


def test_median_split_empty_side(spark):
    rows = {r["cohort"]: r for r in S.median_split(layer(spark, "no_reorders")).collect()}
    assert rows["high"]["customers"] == 0 and rows["high"]["vpac"] is None
    d = A.vpac_decomposition(A.pair_sides(S.median_split(layer(spark, "no_reorders")), "cohort", "low", "high")).first()
    assert d["total_change"] is None
    assert A.decomposition_check(A.vpac_decomposition(
        A.pair_sides(S.median_split(layer(spark, "no_reorders")), "cohort", "low", "high"))).first()["passed"] is False


def sides(spark, s1, s2):
    return spark.createDataFrame([(*s1, *s2)], "v1 double, f1 double, b1 double, v2 double, f2 double, b2 double")


@pytest.mark.parametrize(
    ("s1", "s2", "expected"),
    [
        ((50, 5, 10), (60, 6, 10), (10, 0.2, 10, 0, 0)),
        ((100, 10, 10), (120, 11, 11), (20, 0.2, 10.5, 10.5, -1)),
        ((50, 5, 10), (55, 5, 11), (5, 0.1, 0, 5, 0)),
    ],
)
def test_decomposition_cases(spark, s1, s2, expected):
    d = A.vpac_decomposition(sides(spark, [float(x) for x in s1], [float(x) for x in s2])).first()
    got = (d["total_change"], d["pct_change"], d["frequency_effect"], d["basket_effect"], d["interaction"])
    assert got == pytest.approx(expected)
    swapped = A.vpac_decomposition(sides(spark, [float(x) for x in s2], [float(x) for x in s1])).first()
    assert swapped["frequency_effect"] == pytest.approx(-d["frequency_effect"])
    assert swapped["basket_effect"] == pytest.approx(-d["basket_effect"])


def test_decomposition_check_rejects_gap(spark):
    df = spark.createDataFrame([(10.0, 5.0, 3.0, 0.0)], "total_change double, frequency_effect double, basket_effect double, interaction double")
    row = A.decomposition_check(df).first()
    assert row["passed"] is False and row["error"] == pytest.approx(0.2)


def test_waterfall_and_bars(spark):
    d = A.vpac_decomposition(sides(spark, [100.0, 10.0, 10.0], [120.0, 11.0, 11.0]))
    steps = A.waterfall(A.driver_contributions(d)).orderBy("position").collect()
    assert [s["step"] for s in steps] == ["orders_per_customer", "items_per_order", "interaction", "Total Change"]
    assert [s["cumulative"] for s in steps] == pytest.approx([10.5, 21.0, 20.0, 20.0])
    bars = A.waterfall_bars(A.waterfall(A.driver_contributions(d))).orderBy("position").collect()
    assert [b["bar_start"] for b in bars] == pytest.approx([0, 10.5, 21.0, 0])
    assert [b["bar_end"] for b in bars] == pytest.approx([10.5, 21.0, 20.0, 20.0])
    assert [b["class"] for b in bars] == ["increase", "increase", "decrease", "total"]
    ranking = A.driver_ranking(A.driver_contributions(d)).orderBy("rank").collect()
    assert [r["driver"] for r in ranking] == ["orders_per_customer", "items_per_order", "interaction"]
    assert ranking[0]["driver_name"] == "Orders Per Customer"


def test_custom_metric_edge_rules(spark):
    kp = layer(spark, "five_users")
    ok = K.evaluate_metric(kp, "share", numerator=F.count_if(F.col("orders") > 1), denominator=F.count(F.lit(1))).first()
    assert ok["value"] == pytest.approx(0.8)
    with pytest.raises(ValueError):
        K.evaluate_metric(kp, "x", "avg(nope)", required_columns=["nope"])
    with pytest.raises(PySparkException):
        K.evaluate_metric(kp.limit(0), "x", "avg(orders)").collect()
    assert K.evaluate_metric(kp.limit(0), "x", "avg(orders)", allow_empty=True).first()["value"] == 0.0
    zero = K.evaluate_metric(kp, "z", numerator=F.sum("orders"), denominator=F.sum(F.lit(0)), on_zero_division="return_null", allow_null=True)
    assert zero.first()["value"] is None
    zero_as_zero = K.evaluate_metric(kp, "z", numerator=F.sum("orders"), denominator=F.sum(F.lit(0)), on_zero_division="return_zero")
    assert zero_as_zero.first()["value"] == 0.0
    with pytest.raises(PySparkException):
        K.evaluate_metric(kp, "z", numerator=F.sum("orders"), denominator=F.sum(F.lit(0))).collect()
    with pytest.raises(PySparkException):
        K.evaluate_metric(kp, "n", F.max(F.lit(None).cast("double"))).collect()
