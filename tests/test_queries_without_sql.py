"""Queries without reference SQL, checked against brute-force computations of what they promise."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cartpulse import jobs
from cartpulse.model import ShopData
from cartpulse.plans import catalog
from tests.conftest import duck


@pytest.fixture(scope="module")
def user_rows(spark, sf001):
    return [r.asDict() for r in ShopData(spark, sf001).user_kpis.collect()]


def test_approx_quartiles_are_stored_values_within_rank_error(spark, sf001, user_rows):
    row = jobs.approx_order_quartiles(spark, sf001).first()
    values = sorted(u["orders"] for u in user_rows)
    n = len(values)
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        v = row[name]
        assert v in set(values)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_monthly_customers_within_five_percent(spark, sf001):
    got = {r["month_start"]: r["active_customers"] for r in jobs.approx_monthly_customers(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(
        con.execute(
            """SELECT CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE), count(DISTINCT user_id)
               FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
                     FROM shop_orders) WHERE rn = 1 GROUP BY 1"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def median(xs):
    xs = sorted(x for x in xs if x is not None)
    if not xs:
        return None
    mid = len(xs) // 2
    return xs[mid] if len(xs) % 2 else (xs[mid - 1] + xs[mid]) / 2


def test_metric_catalog_matches_brute_force(spark, sf001, user_rows):
    got = {r["metric_name"]: r["value"] for r in catalog.evaluate_catalog(ShopData(spark, sf001).user_kpis).collect()}
    power = [u for u in user_rows if u["orders"] >= 11]
    f, b = mean(u["orders"] for u in user_rows), mean(u["avg_basket_size"] for u in user_rows)
    expected = {
        "active_customers": len(user_rows),
        "orders_per_customer": f,
        "items_per_order": b,
        "vpac": f * b,
        "reorder_rate": mean(u["reorder_rate"] for u in user_rows),
        "small_basket_share": mean(u["small_basket_share"] for u in user_rows),
        "median_days_since_prior": median(u["median_days_since_prior"] for u in user_rows),
        "total_items": sum(u["items"] for u in user_rows),
        "items_per_customer": sum(u["items"] for u in user_rows) / len(user_rows),
        "repeat_customer_share": mean(1.0 if u["orders"] > 1 else 0.0 for u in user_rows),
        "power_user_customers": len(power),
        "power_user_vpac": mean(u["orders"] for u in power) * mean(u["avg_basket_size"] for u in power),
        "power_user_share": len(power) / len(user_rows),
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-9), k


def test_catalog_rejects_duplicate_names(spark, sf0001):
    with pytest.raises(ValueError):
        catalog.evaluate_catalog(ShopData(spark, sf0001).user_kpis, [{"name": "a", "formula": "count(*)"}] * 2)


def test_metric_custom_matches_brute_force(spark, sf001, user_rows):
    got = {r["metric_name"]: r for r in jobs.metric_custom(spark, sf001).collect()}
    n = len(user_rows)
    assert got["repeat_customer_share"]["value"] == pytest.approx(sum(u["orders"] > 1 for u in user_rows) / n, abs=1e-6)
    assert got["items_per_customer"]["value"] == pytest.approx(sum(u["items"] for u in user_rows) / n, abs=1e-6)
    assert all(r["row_count"] == n for r in got.values())


def test_business_review_sections_agree_with_their_sources(spark, sf001):
    review = jobs.business_review(spark, sf001).collect()
    sections = {r["section"] for r in review}
    assert sections == {"north_star", "kpis", "attribution", "actions", "guardrails", "insights"}
    vpac = [r for r in review if r["section"] == "north_star"][0]["value"]
    assert vpac == jobs.metric_vpac(spark, sf001).first()["vpac"]
    kpis = sorted((r for r in review if r["section"] == "kpis"), key=lambda r: r["position"])
    table = sorted(jobs.kpi_table(spark, sf001).collect(), key=lambda r: r["position"])
    assert [r["label"] for r in kpis] == [r["metric_name"] for r in table]
    for section in sections:
        positions = sorted(r["position"] for r in review if r["section"] == section)
        assert positions == list(range(1, len(positions) + 1))


def test_top_products_limit_is_the_report(spark, sf001):
    rows = jobs.top_products(spark, sf001, 5).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0]["orders"] >= rows[-1]["orders"]
    # The most common product is in most orders (the carry-bag charge).
    assert rows[0]["order_share"] > 0.5


def test_sql_query_binds_parameters(spark, sf0001):
    from cartpulse.sources.catalog import sql_query

    df = sql_query(spark, sf0001, "SELECT count(*) AS n FROM shop_orders WHERE order_number >= :k", k=2)
    assert df.first()["n"] == ShopData(spark, sf0001).feed.where(F.col("order_number") >= 2).count()
