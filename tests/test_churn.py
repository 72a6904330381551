"""Churn scores: what they may know, how well they rank, and histories against a count by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartpulse import jobs
from cartpulse.functions.columns import utc_date
from cartpulse.model import ShopData
from cartpulse.plans.churn import churn_risk, customer_histories
from cartpulse.sources.store import TableStore

AS_OF = dt.date(2025, 11, 30)
ORDERS = "order_id long, user_id long, order_ts timestamp"
LINES = "order_id long, items_in_order long, reordered_items_in_order long"


def area_under_curve(rows, key) -> float:
    """Share of (lapsed, active) pairs in which the lapsed customer has the higher value, ties counting half."""
    lapsed, active = [key(r) for r in rows if r.lapsed], [key(r) for r in rows if not r.lapsed]
    return sum((a > b) + (a == b) / 2 for a in lapsed for b in active) / (len(lapsed) * len(active))


def test_scores_rank_lapsed_customers_and_match_their_share(spark, sf001):
    rows = jobs.churn_risk(spark, sf001).collect()
    assert area_under_curve(rows, lambda r: r.risk) >= area_under_curve(rows, lambda r: r.days_since_last_order) - 0.01
    assert sum(r.risk for r in rows) / len(rows) == pytest.approx(sum(r.lapsed for r in rows) / len(rows), abs=0.05)
    assert all(0 <= r.risk <= 1 for r in rows) and len({r.user_id for r in rows}) == len(rows)


def test_later_orders_do_not_change_the_risk(spark, sf001, scratch):
    data = ShopData(spark, sf001)
    score = lambda orders, name: {r.user_id: r for r in churn_risk(orders, data.basket_rollup, TableStore(spark, f"{scratch}/{name}")).collect()}
    full = score(data.current_orders, "full")
    cut = score(data.current_orders.where(utc_date("order_ts") <= F.lit(AS_OF)), "cut")
    assert {u: r.days_since_last_order for u, r in cut.items()} == {u: r.days_since_last_order for u, r in full.items()}
    assert {u: r.risk for u, r in cut.items()} == pytest.approx({u: r.risk for u, r in full.items()}, abs=1e-6)
    assert {r.lapsed for r in cut.values()} == {None} and {r.lapsed for r in full.values()} == {True, False}


def test_histories_of_two_dates(spark):
    day = lambda n: dt.datetime(2025, 1, n, 12, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame([(1, 1, day(1)), (2, 1, day(9)), (3, 1, day(20)), (4, 2, day(25))], ORDERS)
    lines = spark.createDataFrame([(1, 5, 1), (2, 3, None), (3, 7, 7)], LINES)
    got = customer_histories(orders, lines, [dt.date(2025, 1, 10), dt.date(2025, 1, 20)], 10)
    columns = ("orders", "recency", "age", "orders_14", "items", "reordered", "lapsed", "latest")
    rows = {(r.cutoff.day, r.user_id): tuple(r[c] for c in columns) for r in got.collect()}
    last = dt.date(2025, 1, 20)
    assert rows[10, 1] == (2, 1, 9, 2, 8, 1, False, last) and rows[20, 1] == (3, 0, 19, 2, 15, 8, True, last)
    assert rows[10, 2][0] == 0 and rows[20, 2][6] is False


@pytest.mark.parametrize("placed,risk", [([], None), ([(2025, 11, 20)], 0.5), ([(2025, 10, 1)], 1.0), ([(2025, 10, 1), (2025, 11, 20)], 0.0)])
def test_one_customer_or_none(spark, scratch, placed, risk):
    orders = spark.createDataFrame([(i, 1, dt.datetime(*d, tzinfo=dt.timezone.utc)) for i, d in enumerate(placed)], ORDERS)
    got = churn_risk(orders, spark.createDataFrame([], LINES), TableStore(spark, scratch)).collect()
    assert [r.risk for r in got] == ([] if risk is None else [risk])
