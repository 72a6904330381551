"""Plan shape and invariants: no Python in the hot path, pruned scans, partition-independent
results, and every job running over the odd-row copy of the tables."""

from __future__ import annotations

import inspect
import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from cartpulse import jobs
from cartpulse.model import ShopData
from cartpulse.operators import segments as S
from cartpulse.operators.orders import current_orders, order_item_rollup
from tests.conftest import rows_of

JOBS = {
    name: fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "present"
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["kpi_table", "frequency_segments", "kpi_time_series", "kpi_by_category", "dq_contract", "business_review"])
def test_no_python_in_plans(spark, sf0001, name):
    text = plan_text(JOBS[name](spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.order_item_rollup(spark, sf0001))
    # The line roll-up needs order, product and flag; the cart position is never read.
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("add_to_cart_order" not in s for s in scans)


def test_order_rollup_combines_before_shuffle(spark, sf0001):
    text = plan_text(order_item_rollup(ShopData(spark, sf0001).order_products))
    assert "partial_count" in text and "partial_sum" in text


def test_current_orders_read_only_the_columns_used_and_are_not_sorted(spark, sf0001):
    orders = current_orders(ShopData(spark, sf0001).feed).select("order_id", "user_id")
    text = plan_text(orders)
    assert "max_by" in text and "Sort" not in text and "Window" not in text
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint,ingested_at:timestamp>" in text


def test_user_layer_has_no_window(spark, sf0001):
    assert "Window" not in plan_text(JOBS["user_kpis"](spark, sf0001))


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    data = ShopData(spark, sf0001)
    base = rows_of(jobs.present(S.frequency_segments(data.user_kpis)))
    data2 = ShopData(spark, sf0001)
    data2.__dict__["feed"] = data.feed.repartition(13, "user_id")
    data2.__dict__["lines_prior"] = data.lines_prior.repartition(7)
    assert rows_of(jobs.present(S.frequency_segments(data2.user_kpis))) == base


def test_segments_partition_the_users(spark, sf0001):
    kp = ShopData(spark, sf0001).user_kpis
    seg = S.frequency_segments(kp).agg(F.sum("customers")).first()[0]
    basket = S.basket_segments(kp).agg(F.sum("customers")).first()[0]
    n = kp.count()
    assert seg == n and basket == n
    filtered = sum(S.segment_filter(kp, s).count() for s in S.SEGMENT_RANGES)
    assert filtered == n


@pytest.mark.parametrize("name", sorted(JOBS))
def test_every_job_runs_on_odd_rows(spark, data_root, name):
    df = JOBS[name](spark, f"{data_root}/odd")
    df.collect()
    assert df.columns


@pytest.mark.parametrize(
    "name",
    ["user_lookup", "median_split", "vpac_decomposition", "waterfall_bars", "dq_summary_identity", "kpi_period_over_period", "decomposition_series",
     "kpi_alerts", "kpi_anomalies", "target_attainment_series", "kpi_by_category", "department_basket_mix", "kpi_restatements", "segment_migration",
     "basket_change_by_department", "metric_catalog_file"],
)
def test_line_items_are_read_once(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    df.collect()
    ran = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert ran.count("lines_prior.parquet") == 1
