"""The order data of one source folder, with its derived layers as lazy DataFrames.

``ShopData(spark, data_dir)`` reads each raw table under its declared schema on
first use and derives current orders, line items, order facts and the user
layer from them. Nothing runs until an action; each property builds its plan
once per object, so a job that needs the user layer twice shares one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartpulse.operators.orders import current_orders, order_facts, order_item_rollup
from cartpulse.operators.users import user_kpis, user_rollup
from cartpulse.schemas import ORDER_FACTS_COLUMNS
from cartpulse.sources.raw import line_items_union, read_raw


class ShopData:
    """Raw tables and derived layers of one data folder.

    A raw table that lacks a declared column is an error, or with ``fill_missing`` has NULL there.
    """

    def __init__(self, spark: SparkSession, data_dir: str, small_limit: int = 3, fmt: str = "parquet", fill_missing: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.small_limit = small_limit
        self.fmt = fmt
        self.fill_missing = fill_missing

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name, self.fmt, self.fill_missing)

    @cached_property
    def feed(self) -> DataFrame:
        """The order feed as stored: every record, repeats and corrections included."""
        return self.raw("shop_orders")

    @cached_property
    def lines_prior(self) -> DataFrame:
        return self.raw("lines_prior")

    @cached_property
    def lines_train(self) -> DataFrame:
        return self.raw("lines_train")

    @cached_property
    def order_products(self) -> DataFrame:
        return line_items_union(self.lines_prior, self.lines_train)

    @cached_property
    def products(self) -> DataFrame:
        return self.raw("products")

    @cached_property
    def aisles(self) -> DataFrame:
        return self.raw("aisles")

    @cached_property
    def departments(self) -> DataFrame:
        return self.raw("departments")

    @cached_property
    def kpi_targets(self) -> DataFrame:
        return self.raw("kpi_targets")

    @cached_property
    def current_orders(self) -> DataFrame:
        return current_orders(self.feed)

    @cached_property
    def item_rollup(self) -> DataFrame:
        """Per-order lines, reorder-flag sum and distinct products."""
        return order_item_rollup(self.order_products)

    @cached_property
    def basket_rollup(self) -> DataFrame:
        """Per-order lines and reorder-flag sum: the one-aggregation roll-up the user layer needs."""
        return order_item_rollup(self.order_products, distinct_products=False)

    @cached_property
    def facts(self) -> DataFrame:
        """Order facts without the distinct-product count, plus ``order_ts`` for time slicing.

        This is the input of the user layer and of the period, breakdown and
        review queries; ``order_ts`` is pruned away when unused.
        """
        return order_facts(self.current_orders, self.basket_rollup, self.small_limit, keep=("order_ts",))

    @cached_property
    def order_facts(self) -> DataFrame:
        """The full order fact table, distinct products per order included."""
        return order_facts(self.current_orders, self.item_rollup, self.small_limit).select(*ORDER_FACTS_COLUMNS)

    @cached_property
    def user_rollup(self) -> DataFrame:
        return user_rollup(self.facts)

    @cached_property
    def user_kpis(self) -> DataFrame:
        return user_kpis(self.user_rollup)
