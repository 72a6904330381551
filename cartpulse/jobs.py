"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``. Every
job reads whole tables and shapes its result for reporting: the documented
columns in order, doubles rounded to six decimals. The operators they call
live in ``cartpulse.operators``, ``cartpulse.plans`` and ``cartpulse.sources``
and can be composed directly for other layouts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartpulse.functions.columns import round_double, utc_date
from cartpulse.model import ShopData
from cartpulse.operators import affinity as AF
from cartpulse.operators import attribution as A
from cartpulse.operators import basket_change as BC
from cartpulse.operators import breakdowns as B
from cartpulse.operators import migration as M
from cartpulse.operators import quality as Q
from cartpulse.operators import restatements as RS
from cartpulse.operators import segments as S
from cartpulse.operators import trends as T_
from cartpulse.operators import users as U
from cartpulse.plans import analysis as RUN
from cartpulse.plans import catalog as CAT
from cartpulse.plans import churn as CH
from cartpulse.plans import kpi as K
from cartpulse.plans import metric_file as MF
from cartpulse.plans import review as R
from cartpulse.schemas import USER_KPIS_COLUMNS, USER_ROLLUP_COLUMNS
from cartpulse.sources import catalog as C
from cartpulse.sources import layers as L
from cartpulse.sources.store import TableStore, job_root
from cartpulse.streaming import feed as ST


def present(df: DataFrame, columns: list[str] | None = None, digits: int = 6) -> DataFrame:
    """Select the documented columns in order and round every double column."""
    if columns is not None:
        df = df.select(*columns)
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(round_double(F.col(f.name), digits).alias(f.name))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.DoubleType):
            cols.append(F.transform(F.col(f.name), lambda x: round_double(x, digits)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# ---------------------------------------------------------------- order and user layers


def line_items_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior and train line items as one table, every row kept."""
    return ShopData(spark, data_dir).order_products


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order in the line items: lines, reorder-flag sum, distinct products."""
    return ShopData(spark, data_dir).item_rollup


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders that have lines, with basket size, reorder rate and small-basket flag."""
    return present(ShopData(spark, data_dir).order_facts)


def user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, items, basket mean, flag sums, mean gap, last order number."""
    return present(ShopData(spark, data_dir).user_rollup, USER_ROLLUP_COLUMNS)


def user_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user layer: one KPI row per customer."""
    return present(ShopData(spark, data_dir).user_kpis, USER_KPIS_COLUMNS)


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row company summary of the user layer."""
    return present(U.overall_summary(ShopData(spark, data_dir).user_kpis))


def order_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated quartiles of orders per customer."""
    return present(U.order_quartiles(ShopData(spark, data_dir).user_kpis))


def approx_order_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of orders per customer, for very large user layers."""
    return present(U.approx_quartiles(ShopData(spark, data_dir).user_kpis))


def user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI row of the customer with the most orders (ties to the smallest id)."""
    kpis = ShopData(spark, data_dir).user_kpis
    return present(
        U.most_active(kpis),
        ["user_id", "orders", "items", "avg_basket_size", "reorder_rate", "small_basket_share", "median_days_since_prior"],
    )


# ---------------------------------------------------------------- metrics


def _single_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    kpis = ShopData(spark, data_dir).user_kpis
    wide, _ = K.metric_values(kpis, (), [K.REGISTRY[name]])
    if name == "active_customers":
        wide = wide.select(F.col(name).cast("long").alias(name))
    return present(wide)


def metric_vpac(spark: SparkSession, data_dir: str) -> DataFrame:
    """North-star metric: mean orders per customer times mean basket size."""
    return _single_metric(spark, data_dir, "vpac")


def metric_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the user layer: customers with at least one order that has lines."""
    return _single_metric(spark, data_dir, "active_customers")


def metric_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean orders per active customer."""
    return _single_metric(spark, data_dir, "orders_per_customer")


def metric_items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of per-customer basket size."""
    return _single_metric(spark, data_dir, "items_per_order")


def metric_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of per-customer reorder rate."""
    return _single_metric(spark, data_dir, "reorder_rate")


def metric_small_basket_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of per-customer small-basket share."""
    return _single_metric(spark, data_dir, "small_basket_share")


def metric_median_days_since_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median over customers of their mean days between orders."""
    return _single_metric(spark, data_dir, "median_days_since_prior")


def metric_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry metric against its hard bounds and NULL rule."""
    return present(K.metric_validate(ShopData(spark, data_dir).user_kpis), ["metric_name", "value", "is_valid", "reason"])


def metric_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each registry metric from its hard and warning thresholds."""
    return present(K.metric_status(ShopData(spark, data_dir).user_kpis), ["metric_name", "value", "status"])


def metric_by_name(spark: SparkSession, data_dir: str, metric_name: str = "reorder_rate") -> DataFrame:
    """One registered metric by name, grain-checked and validated."""
    return present(K.metric_by_name(ShopData(spark, data_dir).user_kpis, metric_name))


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The governed KPI table over the user layer."""
    return present(K.kpi_table(ShopData(spark, data_dir).user_kpis), K.KPI_COLUMNS)


def kpi_executive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executive rows of the KPI table: P0/P1 metrics that computed."""
    table = K.kpi_table(ShopData(spark, data_dir).user_kpis)
    return present(K.kpi_layer(table, "executive"), ["metric_name", "tier", "value", "status", "position"])


def kpi_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnostic rows of the KPI table: P2/P3 metrics and every failed metric."""
    table = K.kpi_table(ShopData(spark, data_dir).user_kpis)
    return present(K.kpi_layer(table, "diagnostic"), ["metric_name", "tier", "value", "status", "position"])


def kpi_by_owner(spark: SparkSession, data_dir: str, owner_role: str = "Lifecycle") -> DataFrame:
    """KPI rows owned by one team."""
    table = K.kpi_table(ShopData(spark, data_dir).user_kpis)
    return present(K.kpi_by_owner(table, owner_role), ["metric_name", "owner_role", "value", "status"])


def north_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """VPAC with its two components and governance fields."""
    return present(
        K.north_star(ShopData(spark, data_dir).user_kpis),
        ["vpac", "orders_per_customer", "items_per_order", "unit", "owner_role", "tier"],
    )


def metric_safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-weighted ratios of aggregates with a default on a zero denominator."""
    return present(K.pooled_ratios(ShopData(spark, data_dir).facts))


# ---------------------------------------------------------------- segments


def segment_filter(spark: SparkSession, data_dir: str, segment: str = "regular") -> DataFrame:
    """Customers of one frequency segment (here regular: 5 to 10 orders)."""
    kpis = ShopData(spark, data_dir).user_kpis
    return present(S.segment_filter(kpis, segment), ["user_id", "orders", "items", "avg_basket_size", "reorder_rate"])


def frequency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's frequency segment."""
    return S.frequency_labels(ShopData(spark, data_dir).user_kpis)


def frequency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four frequency segments with customers, totals, means, VPAC and shares."""
    return present(S.frequency_segments(ShopData(spark, data_dir).user_kpis))


def segment_ranking(spark: SparkSession, data_dir: str, metric: str = "vpac") -> DataFrame:
    """Frequency segments ranked by a metric, with customer and order shares in percent."""
    ranked = S.segment_ranking(S.frequency_segments(ShopData(spark, data_dir).user_kpis), metric)
    return present(ranked, ["segment", "metric_value", "rank", "customer_pct", "order_pct"])


def basket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's basket-size quartile label."""
    return present(S.basket_labels(ShopData(spark, data_dir).user_kpis), ["user_id", "avg_basket_size", "basket_segment"])


def basket_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket-size segments that have customers, with totals, means and VPAC."""
    return present(
        S.basket_segments(ShopData(spark, data_dir).user_kpis),
        ["basket_segment", "customers", "total_orders", "total_items", "avg_orders_per_customer", "avg_basket_size", "vpac"],
    )


def median_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low and high order-count cohorts around the median, each with VPAC and its components."""
    return present(
        S.median_split(ShopData(spark, data_dir).user_kpis),
        ["cohort", "median_orders", "customers", "orders_per_customer", "items_per_order", "vpac"],
    )


# ---------------------------------------------------------------- attribution


def _cohort_decomposition(kpis: DataFrame) -> DataFrame:
    pairs = A.pair_sides(S.median_split(kpis), "cohort", "low", "high")
    return A.vpac_decomposition(
        pairs.select(F.lit("low").alias("period1_label"), F.lit("high").alias("period2_label"), "*")
    )


def vpac_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The VPAC gap from the low to the high order cohort, split into frequency, basket and interaction."""
    return present(
        _cohort_decomposition(ShopData(spark, data_dir).user_kpis),
        ["period1_label", "period2_label", "v1", "v2", "total_change", "pct_change", "frequency_effect", "basket_effect", "interaction"],
    )


def driver_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per VPAC driver with its contribution and share of the total change."""
    d = A.driver_contributions(_cohort_decomposition(ShopData(spark, data_dir).user_kpis))
    return present(d, ["driver", "driver_order", "contribution", "pct_of_total"])


def decomposition_check(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Whether the driver contributions add up to the total change within the tolerance."""
    return present(A.decomposition_check(_cohort_decomposition(ShopData(spark, data_dir).user_kpis), tolerance))


def waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterfall steps of the VPAC change with running totals, then the total."""
    d = A.driver_contributions(_cohort_decomposition(ShopData(spark, data_dir).user_kpis))
    return present(A.waterfall(d))


def waterfall_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar extents and classes for drawing the waterfall."""
    d = A.driver_contributions(_cohort_decomposition(ShopData(spark, data_dir).user_kpis))
    return present(A.waterfall_bars(A.waterfall(d)))


def driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers of the VPAC change ranked by size, with percent of total and direction."""
    d = A.driver_contributions(_cohort_decomposition(ShopData(spark, data_dir).user_kpis))
    return present(A.driver_ranking(d), ["rank", "driver", "driver_name", "contribution", "pct_of_total", "direction"])


# ---------------------------------------------------------------- data quality


def _datasets_to_check(spark: SparkSession, data_dir: str, whole_rows: bool = True) -> dict[str, DataFrame]:
    return Q.quality_datasets(ShopData(spark, data_dir, fill_missing=True), whole_rows)


def _contract_results(spark: SparkSession, data_dir: str, whole_rows: bool = False) -> list[Q.ContractResult]:
    datasets = _datasets_to_check(spark, data_dir, whole_rows)
    return [Q.run_contract(df, name, Q.BUILTIN_CONTRACTS.get(name)) for name, df in datasets.items()]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dq_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns missing from each contracted dataset, as its files are stored."""
    held = Q.stored_columns(spark, data_dir)
    return _union_all([Q.required_columns_check(spark, held[name], c) for name, c in Q.BUILTIN_CONTRACTS.items()]).select(
        "dataset", "missing_columns", "passed", "severity"
    )


def dq_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contracted dataset's row count against its minimum."""
    return _union_all([r.min_rows for r in _contract_results(spark, data_dir)])


def dq_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null rate of each required column against its contract's limit."""
    return present(_union_all([r.null_rates for r in _contract_results(spark, data_dir) if r.null_rates is not None]))


def dq_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of listed columns against inclusive ranges."""
    return present(_union_all([r.ranges for r in _contract_results(spark, data_dir) if r.ranges is not None]))


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row duplicates in each contracted dataset."""
    return _union_all([r.duplicates for r in _contract_results(spark, data_dir, whole_rows=True)])


def dq_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contracted dataset validated: column and row-count checks plus failing null, range and duplicate checks."""
    return present(Q.validate_datasets(_datasets_to_check(spark, data_dir)), Q.CHECK_COLUMNS)


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass, warn or fail verdict per dataset and overall."""
    return Q.quality_gate(Q.validate_datasets(_datasets_to_check(spark, data_dir)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed check of the contracts with its reason and the number of rows behind it, from the stored report."""
    store = TableStore(spark, job_root(spark, data_dir, "quality"))
    checks = Q.validate_datasets(_datasets_to_check(spark, data_dir))
    store.write("quality_report", Q.quality_report(checks), tag="run")
    return present(store.read("quality_report"))


def dq_order_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-layer rows breaking basic invariants."""
    return Q.order_invariants(ShopData(spark, data_dir).facts)


def dq_user_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-layer rows breaking basic invariants."""
    return Q.user_invariants(ShopData(spark, data_dir).user_kpis)


def dq_summary_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company summary against the user layer and the VPAC identity."""
    kpis = ShopData(spark, data_dir).user_kpis
    return present(Q.summary_identity(kpis))


def dq_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How current orders and line items match."""
    data = ShopData(spark, data_dir)
    return Q.join_coverage(data.current_orders, data.basket_rollup)


def dq_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose basket size is an outlier by z-score or interquartile rule."""
    return present(Q.outliers(ShopData(spark, data_dir).user_kpis))


def dq_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering rules between customer, order and item counts."""
    kpis = ShopData(spark, data_dir).user_kpis
    return Q.monotonic_checks(kpis, U.overall_summary(kpis))


# ---------------------------------------------------------------- periods and breakdowns


def _year_layer(data: ShopData) -> DataFrame:
    """User layers of the 2024 and 2025 orders, keyed by ``period``."""
    facts = data.facts.withColumn("period", F.year(utc_date("order_ts")))
    return U.user_kpis(U.user_rollup(facts, ["period"]), ["period"])


def period_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry metric in 2024 against 2025: both values, difference and relative change."""
    cmp = K.period_compare(_year_layer(ShopData(spark, data_dir)), "period", 2024, 2025)
    return present(cmp, ["metric_name", "period1_value", "period2_value", "difference", "pct_change"])


def kpi_date_range(spark: SparkSession, data_dir: str, start: str = "2025-01-01", end: str = "2025-06-30") -> DataFrame:
    """The KPI table over orders placed within an inclusive UTC date range."""
    return present(
        K.kpi_table(T_.date_range_layer(ShopData(spark, data_dir).facts, start, end)),
        ["metric_name", "value", "status", "layer", "position"],
    )


def kpi_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry metrics per calendar week and month."""
    return present(T_.time_series(ShopData(spark, data_dir).facts))


def _pop(spark: SparkSession, data_dir: str) -> DataFrame:
    return T_.period_over_period(T_.time_series(ShopData(spark, data_dir).facts))


def kpi_period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week and month-over-month change of each metric with a verdict."""
    return present(
        _pop(spark, data_dir), ["grain", "period_start", "metric_name", "value", "prior_value", "change", "verdict"]
    )


def decomposition_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution of each month-over-month VPAC move."""
    d = T_.decomposition_series(T_.time_series(ShopData(spark, data_dir).facts))
    return present(
        d, ["period_start", "v1", "v2", "total_change", "pct_change", "frequency_effect", "basket_effect", "interaction"]
    )


def kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows where KPI moves or levels cross the alert rules."""
    return present(T_.kpi_alerts(_pop(spark, data_dir)))


def kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks whose VPAC or active customers are outliers against the preceding eight weeks."""
    return present(T_.kpi_anomalies(_pop(spark, data_dir)))


def kpi_flight_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """P0/P1 metrics for the latest month with change, target gap, status and a twelve-month trend."""
    data = ShopData(spark, data_dir)
    deck = T_.kpi_flight_deck(_pop(spark, data_dir), data.kpi_targets)
    return present(deck, ["metric_name", "value", "change", "target", "gap_to_target", "on_track", "status", "trend"])


def kpi_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core KPIs per product department."""
    data = ShopData(spark, data_dir)
    return present(B.kpi_by_category(data.order_products, data.current_orders, data.products, data.departments))


def kpi_new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """First orders against repeat orders."""
    return present(
        B.kpi_new_vs_returning(ShopData(spark, data_dir).facts),
        ["customer_type", *B.BREAKDOWN_METRICS],
    )


def order_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and basket size by day of week, hour, both and overall."""
    return present(B.order_seasonality(ShopData(spark, data_dir).facts))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first-order cohorts and the share still ordering in each later month."""
    return present(B.cohort_retention(ShopData(spark, data_dir).current_orders))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month of orders."""
    return B.approx_monthly_customers(ShopData(spark, data_dir).current_orders)


def metric_dictionary_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-weighted variants of the KPIs."""
    return present(B.metric_dictionary_variants(ShopData(spark, data_dir).facts), ["metric_name", "value"])


# ---------------------------------------------------------------- review tables


def _stored_user_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user layer written once to the shared folder and read back.

    Reports with several sections over the user layer read the stored table, so
    the line items are aggregated once per report rather than once per section,
    and a lost executor recomputes from the stored files, not from the raw inputs.
    """
    store = TableStore(spark, job_root(spark, data_dir, "reports"))
    store.write("user_kpis", ShopData(spark, data_dir).user_kpis.select(*USER_KPIS_COLUMNS), tag="report")
    return store.read("user_kpis")


def _review_inputs(spark: SparkSession, data_dir: str, stored: bool = False):
    """User layer, KPI table and VPAC driver contributions; ``stored`` for reports with many sections."""
    kpis = _stored_user_layer(spark, data_dir) if stored else ShopData(spark, data_dir).user_kpis
    table = K.kpi_table(kpis)
    contributions = A.driver_contributions(_cohort_decomposition(kpis))
    return kpis, table, contributions


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI rows with a display value formatted by unit."""
    _, table, _ = _review_inputs(spark, data_dir)
    return present(R.kpi_scorecard(table), ["metric_name", "value", "unit", "owner_role", "metric_type", "display_value"])


def kpi_health_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's OK / WARNING health rules per KPI."""
    _, table, _ = _review_inputs(spark, data_dir)
    return present(R.kpi_health_grid(table), ["metric_name", "value", "health"])


def guardrail_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guardrail metrics marked within bounds or breached."""
    _, table, _ = _review_inputs(spark, data_dir)
    return present(R.guardrail_status(table), ["metric_name", "value", "status", "breached"])


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered action items from statuses and the top VPAC driver."""
    _, table, contributions = _review_inputs(spark, data_dir)
    return R.recommended_actions(table, contributions)


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline insights: power users' shares, reorder rate and the small-basket verdict."""
    kpis, table, _ = _review_inputs(spark, data_dir)
    return present(R.key_insights(S.frequency_segments(kpis), table))


def metric_histogram(spark: SparkSession, data_dir: str, column: str = "avg_basket_size", bins: int = 50) -> DataFrame:
    """Equal-width histogram of a user-layer column with mean and median."""
    return present(R.metric_histogram(ShopData(spark, data_dir).user_kpis, column, bins))


def metric_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """North star and drivers as tree nodes with value and 2024-to-2025 change."""
    data = ShopData(spark, data_dir)
    table = K.kpi_table(data.user_kpis)
    cmp = K.period_compare(_year_layer(data), "period", 2024, 2025)
    return present(R.metric_tree(table, cmp), ["node", "parent", "value", "delta"])


def executive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dashboard panels as one long table."""
    kpis, table, contributions = _review_inputs(spark, data_dir, stored=True)
    return present(R.executive_dashboard(K.north_star(kpis), A.waterfall(contributions), S.frequency_segments(kpis), table))


def business_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end business review as sectioned rows."""
    kpis, table, contributions = _review_inputs(spark, data_dir, stored=True)
    return present(
        R.business_review(
            K.north_star(kpis),
            table,
            A.driver_ranking(contributions),
            R.recommended_actions(table, contributions),
            R.guardrail_status(table),
            R.key_insights(S.frequency_segments(kpis), table),
        ),
        R.REVIEW_COLUMNS,
    )


# ---------------------------------------------------------------- sources and stored tables


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed as stored, read under its declared schema (NaN gaps as NULL)."""
    return ShopData(spark, data_dir).feed


def dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six inputs and their union of line items as views; a row count per table."""
    return C.row_counts(C.load_tables(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the loaded data."""
    return present(C.dataset_profile(C.load_tables(spark, data_dir)))


def table_describe(spark: SparkSession, data_dir: str, table: str = "shop_orders") -> DataFrame:
    """Column names and types of a loaded table."""
    C.load_tables(spark, data_dir)
    return C.describe_table(spark, table)


def table_preview(spark: SparkSession, data_dir: str, table: str = "products", n: int = 5) -> DataFrame:
    """The first n rows of a loaded table by its key."""
    return C.preview(C.load_tables(spark, data_dir)[table], n)


def sql_query(spark: SparkSession, data_dir: str, text: str | None = None) -> DataFrame:
    """A caller's SQL over the loaded tables (by default: orders, lines and reorder share per department)."""
    return present(C.sql_query(spark, data_dir, text))


def order_feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order feed into the stored current-orders table and return it."""
    data = ShopData(spark, data_dir)
    store = TableStore(spark, job_root(spark, data_dir, "order_feed"))
    table, _ = L.merge_feed(store, data.feed)
    return table


def layer_materialize(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Build the order and user layers once and reuse them; rebuild on request."""
    data = ShopData(spark, data_dir)
    store = TableStore(spark, job_root(spark, data_dir, "layers"))
    return L.materialize_layers(store, data.feed, data.order_products, refresh=refresh)


def kpi_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the KPI table to a CSV folder with a header row and read it back."""
    table = K.kpi_table(ShopData(spark, data_dir).user_kpis)
    store = TableStore(spark, job_root(spark, data_dir, "exports"))
    back = L.export_kpi_csv(store, table)
    return present(back, K.KPI_COLUMNS[:8])


# ---------------------------------------------------------------- streams


def streaming_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer roll-up kept current from the order feed read as a stream."""
    data = ShopData(spark, data_dir)
    store = TableStore(spark, job_root(spark, data_dir, "stream_user_rollup"))
    store.write("item_rollup", data.basket_rollup, tag="run")  # anew in every run, for the lines of new orders
    handler = ST.user_rollup_handler(store, store.read("item_rollup"))
    ST.run_until_caught_up(ST.read_feed_stream(spark, *ST.feed_files(data.feed, data_dir)), handler, f"{store.root}/_checkpoint")
    result = store.read("user_rollup")
    return present(result, ["user_id", "orders", "items", "avg_basket_size", "small_baskets", "max_order_number"])


def streaming_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly orders and active customers kept current from the order feed read as a stream."""
    store = TableStore(spark, job_root(spark, data_dir, "stream_weekly_activity"))
    handler = ST.weekly_activity_handler(store)
    feed = ST.feed_files(ShopData(spark, data_dir).feed, data_dir)
    ST.run_until_caught_up(ST.read_feed_stream(spark, *feed), handler, f"{store.root}/_checkpoint")
    return store.read("weekly_activity").select("week_start", "orders", "active_customers")


# ---------------------------------------------------------------- custom metrics and the catalog


def metric_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-defined metrics over the user layer, each evaluated under its edge rules."""
    kpis = ShopData(spark, data_dir).user_kpis
    repeat = K.evaluate_metric(
        kpis,
        "repeat_customer_share",
        numerator=F.count_if(F.col("orders") > 1),
        denominator=F.count(F.lit(1)),
        required_columns=["orders"],
        on_zero_division="return_null",
        allow_empty=True,
    )
    items = K.evaluate_metric(
        kpis, "items_per_customer", "sum(items) / count(*)", required_columns=["items"], allow_empty=True
    )
    gap = K.evaluate_metric(
        kpis, "p90_days_since_prior", F.percentile("median_days_since_prior", 0.9), allow_null=True, allow_empty=True
    )
    return present(repeat.unionByName(items).unionByName(gap))


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics declared as named Spark SQL formulas, derived metrics and filters, over the user layer."""
    return present(CAT.evaluate_catalog(ShopData(spark, data_dir).user_kpis))


def metric_catalog_file(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The metrics that a YAML file declares by name, with their value and status (by default, the package's own file)."""
    return present(MF.evaluate_metrics(ShopData(spark, data_dir).user_kpis, MF.read_metrics(spark, path)))


# ---------------------------------------------------------------- the whole analysis


def analysis_run(spark: SparkSession, data_dir: str, min_rows: dict[str, int] | None = None, **selection) -> DataFrame:
    """The whole analysis end to end; returns the KPI table rows.

    See ``cartpulse.plans.analysis.run_analysis``, which also takes ``selection`` (segment, start, end).
    """
    store = TableStore(spark, job_root(spark, data_dir, "analysis"))
    table = RUN.run_analysis(spark, data_dir, store, min_rows=min_rows, **selection)
    return present(table, K.KPI_COLUMNS)


def top_products(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The products found in the most orders, with their order and line shares and reorder rate."""
    data = ShopData(spark, data_dir)
    return present(
        B.top_products(data.order_products, data.facts, data.products, top_n),
        ["rank", "product_id", "product_name", "orders", "line_items", "order_share", "line_share", "reorder_rate"],
    )


def reorder_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, basket size and reorder behaviour by the customer's order number."""
    return present(B.reorder_curve(ShopData(spark, data_dir).facts))


def department_basket_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's share of the items bought by each frequency segment."""
    data = ShopData(spark, data_dir)
    return present(
        B.department_basket_mix(data.order_products, data.current_orders, data.products, data.departments)
    )


def reorder_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reorder curve per first-order cohort month: do newer cohorts reorder less at the same order number?"""
    data = ShopData(spark, data_dir)
    return present(B.reorder_cohorts(data.current_orders, data.facts))


def basket_without_top_products(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Basket size and small-basket share with the 0 to ``top_n`` most common products left out."""
    data = ShopData(spark, data_dir)
    return present(
        B.basket_without_top_products(data.order_products, data.facts, data.products, top_n, data.small_limit)
    )


def target_attainment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric in every calendar week and month against its target for that grain."""
    return present(
        T_.target_attainment(_pop(spark, data_dir), ShopData(spark, data_dir).kpi_targets),
        ["grain", "period_start", "metric_name", "value", "target", "owner_role", "attainment", "gap_to_target",
         "met_target"],
    )


# ---------------------------------------------------------------- customers and products over time


def cross_sell_pairs(spark: SparkSession, data_dir: str, min_orders: int = 100) -> DataFrame:
    """Products bought together in at least ``min_orders`` baskets, with support, confidence and lift."""
    data = ShopData(spark, data_dir)
    store = TableStore(spark, job_root(spark, data_dir, "affinity"))
    store.write("baskets", AF.baskets(data.order_products, data.current_orders), tag="run")
    return present(AF.frequent_pairs(store.read("baskets"), min_orders), digits=12)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between frequency segments, month by month."""
    return present(M.segment_migration(ShopData(spark, data_dir).facts))


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's metrics as first published and as they are now, after late and corrected orders."""
    data = ShopData(spark, data_dir)
    return present(
        RS.kpi_restatements(data.feed, data.basket_rollup, data.small_limit),
        ["period_start", "metric_name", "published_value", "final_value", "restatement"],
        digits=12,
    )


def basket_change_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly changes in items per order, attributed to product departments."""
    data = ShopData(spark, data_dir)
    levels = BC.department_levels(data.order_products, data.current_orders, data.products)
    return present(BC.basket_change_by_department(levels, data.departments), digits=12)


def churn_risk(spark: SparkSession, data_dir: str, as_of: str = "2025-11-30", horizon: int = 30) -> DataFrame:
    """Every customer's probability of placing no order in the ``horizon`` days after ``as_of``."""
    data = ShopData(spark, data_dir)
    store = TableStore(spark, job_root(spark, data_dir, "churn"))
    return present(CH.churn_risk(data.current_orders, data.basket_rollup, store, dt.date.fromisoformat(as_of), horizon))
