"""Pairs, restatements, segment moves and basket changes on small tables made for each case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartpulse import jobs
from cartpulse.model import ShopData
from cartpulse.operators.affinity import baskets, frequent_pairs
from cartpulse.operators.basket_change import department_levels
from cartpulse.operators.orders import order_item_rollup
from cartpulse.operators.restatements import kpi_restatements
from cartpulse.operators.segments import frequency_segments
from cartpulse.schemas import LINE_ITEMS, SHOP_ORDERS

UTC = dt.timezone.utc


def at(*when: int) -> dt.datetime:
    return dt.datetime(*when, tzinfo=UTC)


def order(order_id: int, user_id: int, placed: dt.datetime, arrived: dt.datetime | None = None) -> tuple:
    return (order_id, user_id, "prior", 1, 0, 0, None, placed, arrived or placed)


def test_pairs_need_enough_baskets_and_keep_the_common_product(spark):
    # Product 0 is in every basket, 1 and 2 in the first 4 of 10, and 3 in one only; basket 99 has no order.
    lines = [(o, 0, 1, 0) for o in range(10)] + [(o, p, 2, 0) for o in range(4) for p in (1, 2, 1)] + [(9, 3, 2, 0), (99, 1, 1, 0), (99, 2, 1, 0)]
    orders = spark.createDataFrame([(o,) for o in range(10)], "order_id long")
    held = baskets(spark.createDataFrame(lines, LINE_ITEMS), orders)
    got = {(r.product_a, r.product_b): r[2:] for r in frequent_pairs(held, min_orders=4).collect()}
    assert set(got) == {(0, 1), (0, 2), (1, 2)}
    assert got[0, 1] == pytest.approx((4, 0.4, 0.4, 1.0, 1.0)) and got[1, 2] == pytest.approx((4, 0.4, 1.0, 1.0, 2.5))
    assert frequent_pairs(held, min_orders=11).count() == 0


def test_a_week_is_restated_by_late_and_corrected_orders_only(spark):
    feed = [
        order(1, 1, at(2025, 1, 6, 10)),
        order(1, 1, at(2025, 1, 6, 10)),  # an identical repeat
        order(2, 2, at(2025, 1, 7), at(2025, 1, 13)),  # arrives as the week is published: too late
        order(3, 3, at(2025, 1, 8)),
        order(3, 3, at(2025, 1, 14), at(2025, 1, 15)),  # a correction moves it to the next week
        order(4, 4, at(2025, 1, 21), at(2025, 2, 1)),  # the only order of its week
    ]
    lines = [(o, p, p, 0) for o, n in ((1, 2), (2, 6), (3, 4), (4, 1)) for p in range(n)]
    rollup = order_item_rollup(spark.createDataFrame(lines, LINE_ITEMS), distinct_products=False)
    got = {(r.period_start.day, r.metric_name): r[2:] for r in kpi_restatements(spark.createDataFrame(feed, SHOP_ORDERS), rollup).collect()}
    assert len(got) == 21
    assert got[6, "active_customers"] == (2.0, 2.0, 0.0)
    assert got[6, "items_per_order"] == pytest.approx((3.0, 4.0, 1 / 3))
    assert got[13, "active_customers"] == (1.0, 1.0, 0.0)
    assert got[20, "active_customers"] == (None, 1.0, None) and got[20, "vpac"] == (None, 1.0, None)


def test_department_levels_add_up_to_items_per_order(spark, sf001):
    data = ShopData(spark, sf001)
    levels = department_levels(data.order_products, data.current_orders, data.products).groupBy("grain", "period_start").agg(F.sum("level"))
    series = {(r.grain, r.period_start): r.items_per_order for r in jobs.kpi_time_series(spark, sf001).collect()}
    assert {tuple(r[:2]): r[2] for r in levels.collect()} == pytest.approx(series, abs=1e-6)


def test_baskets_shuffle_their_lines_once(spark):
    lines = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, 5), (3, 7)], "order_id long, product_id long")
    orders = spark.createDataFrame([(1,), (2,), (4,)], "order_id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        held = baskets(lines, orders)
        plan = held._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2  # the lines and the orders
    assert sorted(map(tuple, held.collect())) == [(1, 5), (1, 6), (2, 5)]
