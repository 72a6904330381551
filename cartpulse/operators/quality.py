"""Data-quality contracts, checks and the pass / warn / fail gate.

A contract lists a dataset's required columns, minimum row count, null-rate
limit and inclusive value ranges. For each dataset the row count, the
whole-row duplicates, every null count and every minimum and maximum come
from **one** pass: a ``groupBy`` over all columns with map-side combining,
then one aggregation of the groups weighted by their copy counts. Check results are rows, so a gate over many datasets is
an ordinary aggregation, and only the gate's single verdict row is read back
when a job must stop on failure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartpulse.functions.columns import interpolated_quantile, safe_div
from cartpulse.functions.sqltext import rounded, with_ctes
from cartpulse.operators.users import USER_LAYER_CTES, overall_summary, user_kpis, user_rollup
from cartpulse.schemas import ORDER_FACTS_COLUMNS, USER_KPIS_COLUMNS
from cartpulse.sources.raw import table_path

CHECK_COLUMNS = ["dataset", "check", "column_name", "passed", "severity", "observed", "expected"]


@dataclass(frozen=True)
class DataContract:
    """What a dataset must satisfy."""

    dataset: str
    required_columns: tuple[str, ...]
    min_rows: int
    max_null_rate: float
    ranges: tuple[tuple[str, float, float], ...] = ()

    def with_min_rows(self, min_rows: int) -> DataContract:
        return DataContract(self.dataset, self.required_columns, min_rows, self.max_null_rate, self.ranges)


# Built-in contracts: required columns, minimum rows, null-rate limit and
# inclusive (column, low, high) ranges of each dataset.
BUILTIN_CONTRACTS: dict[str, DataContract] = {
    "orders": DataContract(
        "orders",
        ("order_id", "user_id", "order_number"),
        1_000_000,
        0.05,
        (("order_number", 1, 200), ("order_dow", 0, 6), ("order_hour_of_day", 0, 23)),
    ),
    "order_products": DataContract("order_products", ("order_id", "product_id"), 10_000_000, 0.0),
    "base_events": DataContract(
        "base_events",
        ("order_id", "user_id", "items_in_order"),
        1_000_000,
        0.05,
        (("items_in_order", 1, 200), ("order_reorder_rate", 0, 1)),
    ),
    "user_kpis": DataContract(
        "user_kpis",
        ("user_id", "orders", "items", "reorder_rate"),
        100_000,
        0.01,
        (("orders", 1, 200), ("items", 1, 5000), ("reorder_rate", 0, 1)),
    ),
}


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def _missing_value(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(df, name) else c.isNull()


def _number(df: DataFrame, name: str) -> Column:
    """The column as double with NULL for NaN, so minimum and maximum skip both."""
    c = F.col(name)
    if _is_float(df, name):
        c = F.when(~F.isnan(c), c)
    return c.cast("double")


def _copies_name(df: DataFrame) -> str:
    copies = "copies"
    while copies in df.columns:
        copies = "_" + copies
    return copies


def contract_profile(df: DataFrame, contract: DataContract | None, duplicates: bool = True) -> DataFrame:
    """One row: row count, whole-row duplicates, null count per present required column,
    min, max and rows outside per present range column.

    The rows are first grouped over all columns (NULL equals NULL and NaN equals
    NaN, as in grouping), which the duplicate count needs anyway, with map-side
    combining; every other figure is then weighted by the group's copy count.
    So each dataset is scanned, or derived, once, and only distinct rows shuffle.
    Without ``duplicates`` the rows aren't grouped: only partial counts shuffle,
    and only the contract's columns are read.
    """
    if duplicates:
        copies = _copies_name(df)
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(copies))
        w = F.col(copies)
    else:
        groups, w = df, F.lit(1)
    zero = F.lit(0).cast("long")
    present = set(df.columns)
    aggs = [F.coalesce(F.sum(w), zero).cast("long").alias("row_count")]
    if duplicates:
        aggs.append(F.coalesce(F.sum(w - 1), zero).cast("long").alias("duplicate_rows"))
    if contract is not None:
        for c in contract.required_columns:
            if c in present:
                aggs.append(F.coalesce(F.sum(F.when(_missing_value(df, c), w)), zero).alias(f"nulls__{c}"))
        for c, lo, hi in contract.ranges:
            if c in present:
                aggs.append(F.min(_number(df, c)).alias(f"min__{c}"))
                aggs.append(F.max(_number(df, c)).alias(f"max__{c}"))
                outside = (_number(df, c) < lo) | (_number(df, c) > hi)
                aggs.append(F.coalesce(F.sum(F.when(outside, w)), zero).alias(f"outside__{c}"))
    return groups.agg(*aggs)


def required_columns_check(spark: SparkSession, columns: Sequence[str], contract: DataContract) -> DataFrame:
    """One row: the required columns missing from a dataset's columns, in contract order."""
    missing = [c for c in contract.required_columns if c not in columns]
    return spark.range(1).select(
        F.lit(contract.dataset).alias("dataset"),
        F.lit(", ".join(missing)).alias("missing_columns"),
        F.lit(len(missing)).cast("long").alias("missing_count"),
        F.lit(not missing).alias("passed"),
        F.lit("info" if not missing else "error").alias("severity"),
    )


def min_rows_check(profile: DataFrame, contract: DataContract) -> DataFrame:
    passed = F.col("row_count") >= F.lit(contract.min_rows)
    return profile.select(
        F.lit(contract.dataset).alias("dataset"),
        F.col("row_count").cast("long").alias("row_count"),
        F.lit(contract.min_rows).cast("long").alias("min_rows"),
        passed.alias("passed"),
        F.when(passed, F.lit("info")).otherwise(F.lit("warning")).alias("severity"),
    )


def null_rate_checks(profile: DataFrame, contract: DataContract, present: Sequence[str]) -> DataFrame | None:
    cols = [c for c in contract.required_columns if c in present]
    if not cols:
        return None
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            safe_div(F.col(f"nulls__{c}"), F.col("row_count"), 0.0).alias("null_rate"),
        )
        for c in cols
    ]
    rows = profile.select(F.inline(F.array(*structs)))
    passed = F.col("null_rate") <= F.lit(contract.max_null_rate)
    return rows.select(
        F.lit(contract.dataset).alias("dataset"),
        "column_name",
        "null_rate",
        F.lit(float(contract.max_null_rate)).alias("max_null_rate"),
        passed.alias("passed"),
        F.when(passed, F.lit("info")).otherwise(F.lit("error")).alias("severity"),
    )


def value_range_checks(profile: DataFrame, contract: DataContract, present: Sequence[str]) -> DataFrame | None:
    ranges = [(c, lo, hi) for c, lo, hi in contract.ranges if c in present]
    if not ranges:
        return None
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"min__{c}").alias("min_value"),
            F.col(f"max__{c}").alias("max_value"),
            F.lit(float(lo)).alias("range_min"),
            F.lit(float(hi)).alias("range_max"),
        )
        for c, lo, hi in ranges
    ]
    rows = profile.select(F.inline(F.array(*structs)))
    inside = F.coalesce(
        (F.col("min_value") >= F.col("range_min")) & (F.col("max_value") <= F.col("range_max")), F.lit(True)
    )
    return rows.select(
        F.lit(contract.dataset).alias("dataset"),
        "column_name",
        "min_value",
        "max_value",
        "range_min",
        "range_max",
        inside.alias("passed"),
        F.when(inside, F.lit("info")).otherwise(F.lit("warning")).alias("severity"),
    )


def _duplicates_from_profile(profile: DataFrame, dataset: str) -> DataFrame:
    passed = F.col("duplicate_rows") == 0
    return profile.select(
        F.lit(dataset).alias("dataset"),
        "duplicate_rows",
        passed.alias("passed"),
        F.when(passed, F.lit("info")).otherwise(F.lit("warning")).alias("severity"),
    )


def duplicates_check(df: DataFrame, dataset: str) -> DataFrame:
    """Whole-row copies beyond the first; NULLs equal NULLs and NaN equals NaN, as in grouping."""
    return _duplicates_from_profile(contract_profile(df, None), dataset)


@dataclass
class ContractResult:
    """The separate check tables of one dataset under one contract.

    ``profile`` holds every figure in one row; the row-count, null-rate and range tables
    stand on a plain aggregation, as they don't need the grouping that finds duplicates.
    """

    dataset: str
    contract: DataContract | None
    columns: tuple[str, ...]
    profile: DataFrame
    required: DataFrame | None
    min_rows: DataFrame | None
    null_rates: DataFrame | None
    ranges: DataFrame | None
    duplicates: DataFrame


def run_contract(df: DataFrame, dataset: str, contract: DataContract | None) -> ContractResult:
    profile = contract_profile(df, contract)
    duplicates = _duplicates_from_profile(profile, dataset)
    if contract is None:
        return ContractResult(dataset, None, tuple(df.columns), profile, None, None, None, None, duplicates)
    counts = contract_profile(df, contract, duplicates=False)
    return ContractResult(
        dataset,
        contract,
        tuple(df.columns),
        profile,
        required_columns_check(df.sparkSession, df.columns, contract),
        min_rows_check(counts, contract),
        null_rate_checks(counts, contract, df.columns),
        value_range_checks(counts, contract, df.columns),
        duplicates,
    )


def _union(frames: Sequence[DataFrame | None]) -> DataFrame | None:
    frames = [f for f in frames if f is not None]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _check_row(check: str, column: str | None, passed: Column, severity_if_failed: str,
               observed: Column, expected: Column, bad_rows: Column | None = None) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        F.lit(column).cast("string").alias("column_name"),
        passed.alias("passed"),
        F.when(passed, F.lit("info")).otherwise(F.lit(severity_if_failed)).alias("severity"),
        observed.cast("double").alias("observed"),
        expected.cast("double").alias("expected"),
        (F.lit(None) if bad_rows is None else bad_rows).cast("long").alias("bad_rows"),
    )


def contract_rows(result: ContractResult, include_passed: bool = False) -> DataFrame:
    """One dataset's checks as uniform rows: the ``CHECK_COLUMNS``, and ``bad_rows``, the rows behind a failure.

    Column and row-count checks always appear; null-rate, range and duplicate
    checks appear only when they fail, unless ``include_passed``. Every row is
    generated from the dataset's single profile row, so the dataset is read once. Missing
    columns and too few rows aren't the fault of any row, so ``bad_rows`` is NULL there.
    """
    contract, present = result.contract, set(result.columns)
    rows: list[Column] = []
    if contract is not None:
        missing = [c for c in contract.required_columns if c not in present]
        rows.append(_check_row("required_columns", None, F.lit(not missing), "error",
                               F.lit(len(missing)), F.lit(0.0)))
        rows.append(_check_row("min_rows", None, F.col("row_count") >= F.lit(contract.min_rows), "warning",
                               F.col("row_count"), F.lit(contract.min_rows)))
        for c in contract.required_columns:
            if c in present:
                rate = safe_div(F.col(f"nulls__{c}"), F.col("row_count"), 0.0)
                rows.append(_check_row("null_rate", c, rate <= F.lit(contract.max_null_rate), "error",
                                       rate, F.lit(float(contract.max_null_rate)), F.col(f"nulls__{c}")))
        for c, lo, hi in contract.ranges:
            if c in present:
                lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
                mn, mx = F.col(f"min__{c}"), F.col(f"max__{c}")
                below = mn < lo_c
                rows.append(_check_row("value_range", c, F.coalesce((mn >= lo_c) & (mx <= hi_c), F.lit(True)),
                                       "warning", F.when(below, mn).otherwise(mx), F.when(below, lo_c).otherwise(hi_c),
                                       F.col(f"outside__{c}")))
    rows.append(_check_row("duplicates", None, F.col("duplicate_rows") == 0, "warning",
                           F.col("duplicate_rows"), F.lit(0.0), F.col("duplicate_rows")))
    out = result.profile.select(F.inline(F.array(*rows))).select(F.lit(result.dataset).alias("dataset"), "*")
    if not include_passed:
        out = out.where(F.col("check").isin("required_columns", "min_rows") | ~F.col("passed"))
    return out.select(*CHECK_COLUMNS, "bad_rows")


def validate_datasets(
    datasets: Mapping[str, DataFrame],
    contracts: Mapping[str, DataContract | None] | None = None,
    include_passed: bool = False,
) -> DataFrame:
    """Check rows of every dataset under its contract (the built-in one by default)."""
    contracts = BUILTIN_CONTRACTS if contracts is None else contracts
    return _union(
        [contract_rows(run_contract(df, name, contracts.get(name)), include_passed) for name, df in datasets.items()]
    )


def quality_gate(checks: DataFrame) -> DataFrame:
    """Passes, errors, warnings and the verdict per dataset, plus an ``ALL`` row over every check.

    One ``rollup`` gives the per-dataset rows and the total in a single pass over the checks.
    """
    both = checks.rollup("dataset").agg(
        F.count_if(F.col("passed")).cast("long").alias("passes"),
        F.count_if(~F.col("passed") & (F.col("severity") == "error")).cast("long").alias("errors"),
        F.count_if(~F.col("passed") & (F.col("severity") == "warning")).cast("long").alias("warnings"),
        F.grouping("dataset").alias("is_total"),
    ).select(
        F.when(F.col("is_total") == 1, F.lit("ALL")).otherwise(F.col("dataset")).alias("dataset"),
        "passes",
        "errors",
        "warnings",
    )
    verdict = (
        F.when(F.col("errors") > 0, F.lit("FAIL")).when(F.col("warnings") > 0, F.lit("WARN")).otherwise(F.lit("PASS"))
    )
    return both.withColumn("gate", verdict)


REPORT_COLUMNS = ["dataset", "check", "column_name", "severity", "observed", "expected", "bad_rows", "gate", "message"]


def quality_report(checks: DataFrame) -> DataFrame:
    """Why a gate warned or failed: every failed check with its reason and the rows behind it.

    ``checks`` are the rows of ``validate_datasets``. ``gate`` is the verdict on the check's dataset.
    """
    failed = checks.where(~F.col("passed"))
    errors = F.count_if(F.col("severity") == "error").over(Window.partitionBy("dataset"))
    number = lambda c: F.expr(f"format_number({c}, '#,##0.######')")
    reasons = {
        "required_columns": F.concat(number("observed"), F.lit(" required column(s) missing")),
        "min_rows": F.concat(number("observed"), F.lit(" rows, at least "), number("expected"), F.lit(" expected")),
        "null_rate": F.concat(F.col("column_name"), F.lit(" is missing in "), number("bad_rows"), F.lit(" rows, a share of "),
                              number("observed"), F.lit("; allowed is "), number("expected")),
        "value_range": F.concat(F.col("column_name"), F.lit(" is out of range in "), number("bad_rows"), F.lit(" rows, as far as "),
                                number("observed"), F.lit("; the limit is "), number("expected")),
        "duplicates": F.concat(number("bad_rows"), F.lit(" rows repeat another row")),
    }
    message = F.coalesce(*[F.when(F.col("check") == check, reason) for check, reason in reasons.items()])
    gate = F.when(errors > 0, F.lit("FAIL")).otherwise(F.lit("WARN"))
    return failed.select("*", gate.alias("gate"), message.alias("message")).select(*REPORT_COLUMNS)


class QualityGateFailed(RuntimeError):
    """The quality gate found errors; the job must not publish results."""


def enforce_gate(gate: DataFrame) -> str:
    """Read the overall verdict (a single row) and raise ``QualityGateFailed`` on FAIL."""
    row = gate.where(F.col("dataset") == "ALL").select("gate", "errors", "warnings").first()
    verdict = row["gate"] if row is not None else "PASS"
    if verdict == "FAIL":
        raise QualityGateFailed(f"quality gate FAIL: {row['errors']} error(s), {row['warnings']} warning(s)")
    return verdict


# ---------------------------------------------------------------- invariants of the layers


def order_invariants(facts: DataFrame) -> DataFrame:
    """Row count and counts of non-positive baskets and out-of-range order reorder rates."""
    r = F.col("order_reorder_rate")
    return facts.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_if(F.col("items_in_order") <= 0).cast("long").alias("nonpositive_items"),
        F.count_if(r.isNotNull() & ((r < 0) | (r > 1))).cast("long").alias("rate_out_of_range"),
    )


def user_invariants(kpis: DataFrame) -> DataFrame:
    """Row count and counts of user rows breaking the layer's invariants."""

    def out_of_unit(c: str) -> Column:
        x = F.col(c)
        return F.count_if(x.isNotNull() & ((x < 0) | (x > 1))).cast("long")

    return kpis.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_if(F.col("orders") <= 0).cast("long").alias("nonpositive_orders"),
        F.count_if(F.col("items") < F.col("orders")).cast("long").alias("items_below_orders"),
        out_of_unit("reorder_rate").alias("reorder_rate_out_of_range"),
        out_of_unit("small_basket_share").alias("small_share_out_of_range"),
    )


def summary_identity(kpis: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """The summary has one row, its customer count equals the user layer's rows, and VPAC = f * b."""
    s = overall_summary(kpis, user_rows=F.count(F.lit(1))).agg(
        F.count(F.lit(1)).cast("long").alias("summary_rows"),
        F.max(F.col("active_customers") == F.col("user_rows")).alias("customers_match"),
        F.max(F.abs(F.col("vpac") - F.col("orders_per_customer") * F.col("items_per_order"))).alias("vpac_gap"),
    )
    return s.withColumn("identity_ok", F.coalesce(F.col("vpac_gap") < F.lit(tolerance), F.lit(False)))


def join_coverage(orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """How current orders and line-item orders match: what the order-facts join keeps and drops.

    Both inputs hold one row per order_id (current orders and the line roll-up
    are aggregates on it), so one full outer join and a single aggregation of
    the match flags answer every count.
    """
    o = orders.select("order_id", F.lit(True).alias("in_orders"))
    r = rollup.select("order_id", F.lit(True).alias("in_lines"), "items_in_order")
    j = o.join(r, "order_id", "full_outer")
    in_o = F.coalesce(F.col("in_orders"), F.lit(False))
    in_l = F.coalesce(F.col("in_lines"), F.lit(False))
    agg = j.agg(
        F.count_if(in_o).cast("long").alias("orders"),
        F.count_if(in_l).cast("long").alias("line_orders"),
        F.count_if(in_o & ~in_l).cast("long").alias("orders_without_lines"),
        F.count_if(in_l & ~in_o).cast("long").alias("line_orders_without_order"),
        F.coalesce(F.sum(F.when(in_l & ~in_o, F.col("items_in_order"))), F.lit(0)).cast("long").alias("orphan_line_rows"),
    )
    return agg.withColumn("matched_orders", F.col("orders") - F.col("orders_without_lines"))


def outliers(kpis: DataFrame, column: str = "avg_basket_size", z_limit: float = 2.5, iqr_factor: float = 1.5) -> DataFrame:
    """Users whose value is an outlier by z-score or by the interquartile rule; NULLs ignored.

    Statistics are scalar subqueries over the whole layer; flagging is a filter,
    so only flagged users are output.
    """
    x = F.col(column).cast("double")
    stats = kpis.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("s"))
    mean, std = stats.select("m").scalar(), stats.select("s").scalar()
    z = (x - mean) / std
    zs = kpis.where(x.isNotNull() & (std > 0) & (F.abs(z) > z_limit)).select(
        F.lit("zscore").alias("method"), "user_id", x.alias("value"), z.alias("score")
    )
    q = kpis.agg(interpolated_quantile(x, [0.25, 0.75])).scalar()
    iqr = q[1] - q[0]
    lo, hi = q[0] - F.lit(iqr_factor) * iqr, q[1] + F.lit(iqr_factor) * iqr
    iq = kpis.where(x.isNotNull() & ((x < lo) | (x > hi))).select(
        F.lit("iqr").alias("method"), "user_id", x.alias("value"), F.when(x < lo, lo - x).otherwise(x - hi).alias("score")
    )
    return zs.unionByName(iq)


def monotonic_checks(kpis: DataFrame, summary: DataFrame) -> DataFrame:
    """Ordering rules between counts: items at least orders per user; orders at least customers and items at least orders overall."""
    user_rule = kpis.agg(F.count_if(F.col("items") < F.col("orders")).cast("long").alias("v")).select(
        F.lit("user_items_ge_orders").alias("rule"), F.col("v").alias("violations")
    )
    s = summary.agg(
        F.coalesce(F.sum(F.when(F.col("total_orders") < F.col("active_customers"), 1).otherwise(0)), F.lit(0)).cast("long").alias("a"),
        F.coalesce(F.sum(F.when(F.col("total_items") < F.col("total_orders"), 1).otherwise(0)), F.lit(0)).cast("long").alias("b"),
    )
    summary_rules = s.select(
        F.inline(
            F.array(
                F.struct(F.lit("summary_orders_ge_customers").alias("rule"), F.col("a").alias("violations")),
                F.struct(F.lit("summary_items_ge_orders").alias("rule"), F.col("b").alias("violations")),
            )
        )
    )
    return user_rule.unionByName(summary_rules).withColumn("passed", F.col("violations") == 0)


def stored_columns(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Columns of each contracted dataset: of the raw tables those in the files, whatever their declared schema says."""
    held = {name: spark.read.parquet(table_path(data_dir, name)).columns for name in ("shop_orders", "lines_prior", "lines_train")}
    return {
        "orders": held["shop_orders"],
        "order_products": [c for c in held["lines_prior"] if c in held["lines_train"]],
        "base_events": list(ORDER_FACTS_COLUMNS),
        "user_kpis": list(USER_KPIS_COLUMNS),
    }


def raw_datasets(data) -> dict[str, DataFrame]:
    """The contracted raw tables of a ``ShopData``, with the declared columns that their files really have."""
    held = stored_columns(data.spark, data.data_dir)
    tables = {"orders": data.feed, "order_products": data.order_products}
    return {name: df.select(*[c for c in df.columns if c in held[name]]) for name, df in tables.items()}


def quality_datasets(data, whole_rows: bool = True) -> dict[str, DataFrame]:
    """The four contracted datasets of a ``ShopData``: raw orders, line items, order facts, user layer.

    The user layer is derived from the same order facts that are checked, so
    one aggregation of the line items serves both derived datasets. Checks that don't compare ``whole_rows``
    do without the facts' count of distinct products, which groups the line items by product first.
    To have missing columns reported, read the data with ``fill_missing``.
    """
    facts = data.order_facts if whole_rows else data.facts
    return raw_datasets(data) | {
        "base_events": facts,
        "user_kpis": user_kpis(user_rollup(facts)).select(*USER_KPIS_COLUMNS),
    }


# Reference SQL (DuckDB) for the quality queries over the four contracted datasets:
# orders = shop_orders as stored, order_products, base_events = order_facts, user_kpis.

DQ_MIN_ROWS_CTE = """dq_min_rows AS (
  SELECT dataset, row_count, min_rows, row_count >= min_rows AS passed,
         CASE WHEN row_count >= min_rows THEN 'info' ELSE 'warning' END AS severity
  FROM (SELECT 'orders' AS dataset, CAST(count(*) AS BIGINT) AS row_count,
               CAST(1000000 AS BIGINT) AS min_rows FROM shop_orders
        UNION ALL SELECT 'order_products', count(*), 10000000 FROM order_products
        UNION ALL SELECT 'base_events', count(*), 1000000 FROM order_facts
        UNION ALL SELECT 'user_kpis', count(*), 100000 FROM user_kpis) AS c
)"""

DQ_NULL_RATES_CTE = """dq_null_rates AS (
  SELECT dataset, column_name, null_rate, max_null_rate, null_rate <= max_null_rate AS passed,
         CASE WHEN null_rate <= max_null_rate THEN 'info' ELSE 'error' END AS severity
  FROM (
    SELECT 'orders' AS dataset, 'order_id' AS column_name,
           coalesce(count(*) FILTER (WHERE order_id IS NULL) / nullif(count(*), 0), 0.0) AS null_rate,
           CAST(0.05 AS DOUBLE) AS max_null_rate FROM shop_orders
    UNION ALL SELECT 'orders', 'user_id', coalesce(count(*) FILTER (WHERE user_id IS NULL) / nullif(count(*), 0), 0.0), 0.05 FROM shop_orders
    UNION ALL SELECT 'orders', 'order_number', coalesce(count(*) FILTER (WHERE order_number IS NULL) / nullif(count(*), 0), 0.0), 0.05 FROM shop_orders
    UNION ALL SELECT 'order_products', 'order_id', coalesce(count(*) FILTER (WHERE order_id IS NULL) / nullif(count(*), 0), 0.0), 0.0 FROM order_products
    UNION ALL SELECT 'order_products', 'product_id', coalesce(count(*) FILTER (WHERE product_id IS NULL) / nullif(count(*), 0), 0.0), 0.0 FROM order_products
    UNION ALL SELECT 'base_events', 'order_id', coalesce(count(*) FILTER (WHERE order_id IS NULL) / nullif(count(*), 0), 0.0), 0.05 FROM order_facts
    UNION ALL SELECT 'base_events', 'user_id', coalesce(count(*) FILTER (WHERE user_id IS NULL) / nullif(count(*), 0), 0.0), 0.05 FROM order_facts
    UNION ALL SELECT 'base_events', 'items_in_order', coalesce(count(*) FILTER (WHERE items_in_order IS NULL) / nullif(count(*), 0), 0.0), 0.05 FROM order_facts
    UNION ALL SELECT 'user_kpis', 'user_id', coalesce(count(*) FILTER (WHERE user_id IS NULL) / nullif(count(*), 0), 0.0), 0.01 FROM user_kpis
    UNION ALL SELECT 'user_kpis', 'orders', coalesce(count(*) FILTER (WHERE orders IS NULL) / nullif(count(*), 0), 0.0), 0.01 FROM user_kpis
    UNION ALL SELECT 'user_kpis', 'items', coalesce(count(*) FILTER (WHERE items IS NULL) / nullif(count(*), 0), 0.0), 0.01 FROM user_kpis
    UNION ALL SELECT 'user_kpis', 'reorder_rate', coalesce(count(*) FILTER (WHERE reorder_rate IS NULL OR isnan(reorder_rate)) / nullif(count(*), 0), 0.0), 0.01 FROM user_kpis
  ) AS r
)"""

DQ_VALUE_RANGES_CTE = """dq_value_ranges AS (
  SELECT dataset, column_name, min_value, max_value, range_min, range_max,
         coalesce(min_value >= range_min AND max_value <= range_max, true) AS passed,
         CASE WHEN coalesce(min_value >= range_min AND max_value <= range_max, true)
              THEN 'info' ELSE 'warning' END AS severity
  FROM (
    SELECT 'orders' AS dataset, 'order_number' AS column_name, CAST(min(order_number) AS DOUBLE) AS min_value,
           CAST(max(order_number) AS DOUBLE) AS max_value, 1.0 AS range_min, 200.0 AS range_max FROM shop_orders
    UNION ALL SELECT 'orders', 'order_dow', min(order_dow), max(order_dow), 0.0, 6.0 FROM shop_orders
    UNION ALL SELECT 'orders', 'order_hour_of_day', min(order_hour_of_day), max(order_hour_of_day), 0.0, 23.0 FROM shop_orders
    UNION ALL SELECT 'base_events', 'items_in_order', min(items_in_order), max(items_in_order), 1.0, 200.0 FROM order_facts
    UNION ALL SELECT 'base_events', 'order_reorder_rate',
                     min(CASE WHEN isnan(order_reorder_rate) THEN NULL ELSE order_reorder_rate END),
                     max(CASE WHEN isnan(order_reorder_rate) THEN NULL ELSE order_reorder_rate END), 0.0, 1.0 FROM order_facts
    UNION ALL SELECT 'user_kpis', 'orders', min(orders), max(orders), 1.0, 200.0 FROM user_kpis
    UNION ALL SELECT 'user_kpis', 'items', min(items), max(items), 1.0, 5000.0 FROM user_kpis
    UNION ALL SELECT 'user_kpis', 'reorder_rate',
                     min(CASE WHEN isnan(reorder_rate) THEN NULL ELSE reorder_rate END),
                     max(CASE WHEN isnan(reorder_rate) THEN NULL ELSE reorder_rate END), 0.0, 1.0 FROM user_kpis
  ) AS r
)"""

DQ_DUPLICATES_CTE = """dq_duplicates AS (
  SELECT dataset, duplicate_rows, duplicate_rows = 0 AS passed,
         CASE WHEN duplicate_rows = 0 THEN 'info' ELSE 'warning' END AS severity
  FROM (SELECT 'orders' AS dataset,
               CAST((SELECT count(*) FROM shop_orders)
                    - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders) AS d) AS BIGINT) AS duplicate_rows
        UNION ALL SELECT 'order_products', (SELECT count(*) FROM order_products)
                    - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_products) AS d)
        UNION ALL SELECT 'base_events', (SELECT count(*) FROM order_facts)
                    - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (order_ts) FROM order_facts) AS d)
        UNION ALL SELECT 'user_kpis', (SELECT count(*) FROM user_kpis)
                    - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_kpis) AS d)) AS c
)"""

DQ_CONTRACT_CTE = """dq_contract AS (
  SELECT dataset, 'required_columns' AS check, CAST(NULL AS VARCHAR) AS column_name, true AS passed,
         'info' AS severity, 0.0 AS observed, 0.0 AS expected
  FROM (VALUES ('orders'), ('order_products'), ('base_events'), ('user_kpis')) AS d(dataset)
  UNION ALL
  SELECT dataset, 'min_rows', NULL, passed, severity, CAST(row_count AS DOUBLE), CAST(min_rows AS DOUBLE)
  FROM dq_min_rows
  UNION ALL
  SELECT dataset, 'null_rate', column_name, passed, severity, null_rate, max_null_rate
  FROM dq_null_rates WHERE NOT passed
  UNION ALL
  SELECT dataset, 'value_range', column_name, passed, severity,
         CASE WHEN min_value < range_min THEN min_value ELSE max_value END,
         CASE WHEN min_value < range_min THEN range_min ELSE range_max END
  FROM dq_value_ranges WHERE NOT passed
  UNION ALL
  SELECT dataset, 'duplicates', NULL, passed, severity, CAST(duplicate_rows AS DOUBLE), 0.0
  FROM dq_duplicates WHERE NOT passed
)"""

DQ_GATE_CTE = """dq_gate AS (
  SELECT dataset, passes, errors, warnings,
         CASE WHEN errors > 0 THEN 'FAIL' WHEN warnings > 0 THEN 'WARN' ELSE 'PASS' END AS gate
  FROM (SELECT dataset, CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passes,
               CAST(count(*) FILTER (WHERE NOT passed AND severity = 'error') AS BIGINT) AS errors,
               CAST(count(*) FILTER (WHERE NOT passed AND severity = 'warning') AS BIGINT) AS warnings
        FROM dq_contract GROUP BY dataset
        UNION ALL
        SELECT 'ALL', count(*) FILTER (WHERE passed), count(*) FILTER (WHERE NOT passed AND severity = 'error'),
               count(*) FILTER (WHERE NOT passed AND severity = 'warning')
        FROM dq_contract) AS g
)"""

DQ_REQUIRED_COLUMNS_SQL = """SELECT * FROM (VALUES ('orders', '', true, 'info'), ('order_products', '', true, 'info'),
                      ('base_events', '', true, 'info'), ('user_kpis', '', true, 'info'))
  AS t(dataset, missing_columns, passed, severity)"""

DQ_MIN_ROWS_SQL = with_ctes(*USER_LAYER_CTES, DQ_MIN_ROWS_CTE) + "SELECT * FROM dq_min_rows"

DQ_NULL_RATES_SQL = rounded(
    with_ctes(*USER_LAYER_CTES, DQ_NULL_RATES_CTE) + "SELECT * FROM dq_null_rates", ["null_rate", "max_null_rate"]
)

DQ_VALUE_RANGES_SQL = rounded(
    with_ctes(*USER_LAYER_CTES, DQ_VALUE_RANGES_CTE) + "SELECT * FROM dq_value_ranges",
    ["min_value", "max_value", "range_min", "range_max"],
)

DQ_DUPLICATES_SQL = with_ctes(*USER_LAYER_CTES, DQ_DUPLICATES_CTE) + "SELECT * FROM dq_duplicates"

_DQ_CTES = (*USER_LAYER_CTES, DQ_MIN_ROWS_CTE, DQ_NULL_RATES_CTE, DQ_VALUE_RANGES_CTE, DQ_DUPLICATES_CTE, DQ_CONTRACT_CTE)

DQ_CONTRACT_SQL = rounded(with_ctes(*_DQ_CTES) + "SELECT * FROM dq_contract", ["observed", "expected"])

DQ_GATE_SQL = with_ctes(*_DQ_CTES, DQ_GATE_CTE) + "SELECT * FROM dq_gate"

DQ_ORDER_INVARIANTS_SQL = with_ctes(*USER_LAYER_CTES) + """SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE items_in_order <= 0) AS BIGINT) AS nonpositive_items,
       CAST(count(*) FILTER (WHERE order_reorder_rate < 0 OR order_reorder_rate > 1) AS BIGINT) AS rate_out_of_range
FROM order_facts"""

DQ_USER_INVARIANTS_SQL = with_ctes(*USER_LAYER_CTES) + """SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE orders <= 0) AS BIGINT) AS nonpositive_orders,
       CAST(count(*) FILTER (WHERE items < orders) AS BIGINT) AS items_below_orders,
       CAST(count(*) FILTER (WHERE reorder_rate < 0 OR reorder_rate > 1) AS BIGINT) AS reorder_rate_out_of_range,
       CAST(count(*) FILTER (WHERE small_basket_share < 0 OR small_basket_share > 1) AS BIGINT)
         AS small_share_out_of_range
FROM user_kpis"""

DQ_SUMMARY_IDENTITY_SQL = rounded(
    with_ctes(*USER_LAYER_CTES)
    + """SELECT CAST(1 AS BIGINT) AS summary_rows,
       count(DISTINCT user_id) = count(*) AS customers_match,
       abs(avg(orders) * avg(avg_basket_size) - avg(orders) * avg(avg_basket_size)) AS vpac_gap,
       abs(avg(orders) * avg(avg_basket_size) - avg(orders) * avg(avg_basket_size)) < 0.01 AS identity_ok
FROM user_kpis""",
    ["vpac_gap"],
)

DQ_JOIN_COVERAGE_SQL = with_ctes(*USER_LAYER_CTES) + """SELECT
  CAST((SELECT count(*) FROM current_orders) AS BIGINT) AS orders,
  CAST((SELECT count(*) FROM order_item_rollup) AS BIGINT) AS line_orders,
  CAST((SELECT count(*) FROM current_orders WHERE order_id NOT IN (SELECT order_id FROM order_item_rollup))
       AS BIGINT) AS orders_without_lines,
  CAST((SELECT count(*) FROM order_item_rollup WHERE order_id NOT IN (SELECT order_id FROM current_orders))
       AS BIGINT) AS line_orders_without_order,
  CAST((SELECT coalesce(sum(items_in_order), 0) FROM order_item_rollup
        WHERE order_id NOT IN (SELECT order_id FROM current_orders)) AS BIGINT) AS orphan_line_rows,
  CAST((SELECT count(*) FROM order_facts) AS BIGINT) AS matched_orders"""

DQ_OUTLIERS_SQL = rounded(
    with_ctes(*USER_LAYER_CTES)
    + """SELECT 'zscore' AS method, user_id, avg_basket_size AS value,
       (avg_basket_size - s.m) / s.sd AS score
FROM user_kpis, (SELECT avg(avg_basket_size) AS m, stddev_samp(avg_basket_size) AS sd FROM user_kpis) AS s
WHERE avg_basket_size IS NOT NULL AND s.sd > 0 AND abs((avg_basket_size - s.m) / s.sd) > 2.5
UNION ALL
SELECT 'iqr', user_id, avg_basket_size,
       CASE WHEN avg_basket_size < q.lo THEN q.lo - avg_basket_size ELSE avg_basket_size - q.hi END
FROM user_kpis,
     (SELECT c[1] - 1.5 * (c[2] - c[1]) AS lo, c[2] + 1.5 * (c[2] - c[1]) AS hi
      FROM (SELECT quantile_cont(avg_basket_size, [0.25, 0.75]) AS c FROM user_kpis) AS qq) AS q
WHERE avg_basket_size < q.lo OR avg_basket_size > q.hi""",
    ["value", "score"],
)

DQ_MONOTONIC_SQL = with_ctes(*USER_LAYER_CTES) + """SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM (SELECT 'user_items_ge_orders' AS rule, count(*) FILTER (WHERE items < orders) AS violations FROM user_kpis
      UNION ALL
      SELECT 'summary_orders_ge_customers', CASE WHEN sum(orders) < count(DISTINCT user_id) THEN 1 ELSE 0 END
      FROM user_kpis
      UNION ALL
      SELECT 'summary_items_ge_orders', CASE WHEN sum(items) < sum(orders) THEN 1 ELSE 0 END FROM user_kpis) AS r"""

# Rows outside each inclusive range.
OUTSIDE_RANGES_CTE = """outside_ranges AS (
  SELECT 'orders' AS dataset, 'order_number' AS column_name, count(*) FILTER (order_number NOT BETWEEN 1 AND 200) AS n FROM shop_orders
  UNION ALL SELECT 'orders', 'order_dow', count(*) FILTER (order_dow NOT BETWEEN 0 AND 6) FROM shop_orders
  UNION ALL SELECT 'orders', 'order_hour_of_day', count(*) FILTER (order_hour_of_day NOT BETWEEN 0 AND 23) FROM shop_orders
  UNION ALL SELECT 'base_events', 'items_in_order', count(*) FILTER (items_in_order NOT BETWEEN 1 AND 200) FROM order_facts
  UNION ALL SELECT 'base_events', 'order_reorder_rate', count(*) FILTER (order_reorder_rate NOT BETWEEN 0 AND 1) FROM order_facts
  UNION ALL SELECT 'user_kpis', 'orders', count(*) FILTER (orders NOT BETWEEN 1 AND 200) FROM user_kpis
  UNION ALL SELECT 'user_kpis', 'items', count(*) FILTER (items NOT BETWEEN 1 AND 5000) FROM user_kpis
  UNION ALL SELECT 'user_kpis', 'reorder_rate', count(*) FILTER (reorder_rate NOT BETWEEN 0 AND 1) FROM user_kpis
)"""

# The report without its message, whose wording is free.
QUALITY_REPORT_SQL = rounded(
    with_ctes(*_DQ_CTES, DQ_GATE_CTE, OUTSIDE_RANGES_CTE)
    + """SELECT c.dataset, c.check, c.column_name, c.severity, c.observed, c.expected,
       CAST(CASE c.check WHEN 'duplicates' THEN c.observed WHEN 'null_rate' THEN round(c.observed * m.row_count)
                         WHEN 'value_range' THEN o.n END AS BIGINT) AS bad_rows,
       g.gate
FROM dq_contract AS c JOIN dq_min_rows AS m USING (dataset) JOIN dq_gate AS g USING (dataset)
LEFT JOIN outside_ranges AS o ON o.dataset = c.dataset AND o.column_name = c.column_name
WHERE NOT c.passed""",
    ["observed", "expected"],
)
