"""The warehouse facade: every layer of one build, defined lazily from one source.

A ``Warehouse`` is created over a raw folder (computing every layer from the
raw tables) or over a written build (reading staging and marts back from
Parquet).  Each property is a lazy DataFrame built once per facade, so the
analyses that share a fact share one definition of it.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.operators import dimensions as dims
from tillroll.operators import facts, staging
from tillroll.session import materialize
from tillroll.sources.raw import RawTables
from tillroll.sources.sinks import layer_path

STAGING_TABLES = ("stg_users", "stg_products", "stg_distribution_centers", "stg_inventory_items", "stg_orders",
                  "stg_order_items", "stg_events")
MART_TABLES = ("dim_date", "dim_products", "dim_distribution_centers", "dim_customers", "dim_customers_current",
               "fact_order_items", "fact_sessions", "fact_inventory_snapshot")


class Warehouse:
    def __init__(self, spark: SparkSession, raw_root: str, cfg: AsOf = DEFAULT_AS_OF,
                 built_root: str | None = None, built: tuple[str, ...] = ()):
        self.spark = spark
        self.cfg = cfg
        self.raw = RawTables(spark, raw_root)
        self.built_root = built_root
        self.built = built

    def over(self, build: str, built: tuple[str, ...]) -> Warehouse:
        """The same warehouse, with the tables ``built`` read from a written build."""
        return Warehouse(self.spark, self.raw.root, self.cfg, built_root=build, built=built)

    def _built(self, layer: str, name: str) -> DataFrame | None:
        if self.built_root and name in self.built:
            return self.spark.read.parquet(layer_path(self.built_root, layer, name))
        return None

    # Staging -----------------------------------------------------------------
    @functools.cached_property
    def stg_users(self) -> DataFrame:
        return self._built("staging", "stg_users") or staging.stg_users(self.raw.users, self.cfg)

    @functools.cached_property
    def stg_products(self) -> DataFrame:
        return self._built("staging", "stg_products") or staging.stg_products(self.raw.products)

    @functools.cached_property
    def stg_distribution_centers(self) -> DataFrame:
        return (self._built("staging", "stg_distribution_centers")
                or staging.stg_distribution_centers(self.raw.distribution_centers))

    @functools.cached_property
    def stg_inventory_items(self) -> DataFrame:
        return (self._built("staging", "stg_inventory_items")
                or staging.stg_inventory_items(self.raw.inventory_items, self.cfg))

    @functools.cached_property
    def stg_orders(self) -> DataFrame:
        return self._built("staging", "stg_orders") or staging.stg_orders(self.raw.order_headers, self.cfg)

    @functools.cached_property
    def stg_order_items(self) -> DataFrame:
        return self._built("staging", "stg_order_items") or staging.stg_order_items(
            self.raw.order_items, self.stg_inventory_items, self.stg_products, self.cfg)

    @functools.cached_property
    def stg_events(self) -> DataFrame:
        return self._built("staging", "stg_events") or staging.stg_events(self.raw.web_events, self.cfg)

    def staging_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAGING_TABLES}

    # Dimensions ----------------------------------------------------------------
    @functools.cached_property
    def dim_date(self) -> DataFrame:
        return self._built("marts", "dim_date") or dims.dim_date(self.spark, self.cfg)

    @functools.cached_property
    def dim_products(self) -> DataFrame:
        return self._built("marts", "dim_products") or dims.dim_products(self.stg_products,
                                                                         self.stg_distribution_centers)

    @functools.cached_property
    def dim_distribution_centers(self) -> DataFrame:
        return self._built("marts", "dim_distribution_centers") or dims.dim_distribution_centers(
            self.stg_distribution_centers, self.stg_inventory_items)

    @functools.cached_property
    def customer_monthly_state(self) -> DataFrame:
        return dims.customer_monthly_state(self.stg_users, self.stg_order_items, self.cfg)

    @functools.cached_property
    def history_state(self) -> DataFrame:
        """The customer month spine, checkpointed: the VIP threshold and the
        segments both read it, and it is the largest intermediate of the build."""
        return materialize(self.customer_monthly_state)

    @functools.cached_property
    def vip_threshold(self) -> DataFrame:
        return dims.vip_threshold(self.history_state)

    @functools.cached_property
    def vip_threshold_approx(self) -> DataFrame:
        return dims.vip_threshold_approx(self.customer_monthly_state)

    @functools.cached_property
    def customer_monthly_segment(self) -> DataFrame:
        return dims.customer_monthly_segment(self.history_state, self.vip_threshold)

    @functools.cached_property
    def dim_customers(self) -> DataFrame:
        return self._built("marts", "dim_customers") or dims.dim_customers(
            self.customer_monthly_segment, self.stg_users, self.cfg)

    @functools.cached_property
    def dim_customers_current(self) -> DataFrame:
        return self._built("marts", "dim_customers_current") or dims.dim_customers_current(self.dim_customers)

    # Facts -------------------------------------------------------------------
    @functools.cached_property
    def fact_order_items(self) -> DataFrame:
        return self._built("marts", "fact_order_items") or facts.fact_order_items(self.stg_order_items)

    @functools.cached_property
    def typed_lines(self) -> DataFrame:
        """The item fact for readers of ``customer_type`` who need no order number."""
        return self._built("marts", "fact_order_items") or facts.typed_lines(self.stg_order_items)

    @functools.cached_property
    def sales_lines(self) -> DataFrame:
        """The item fact for readers of amounts, dates and statuses only."""
        return self._built("marts", "fact_order_items") or facts.sales_lines(self.stg_order_items)

    @functools.cached_property
    def fact_sessions(self) -> DataFrame:
        built = self._built("marts", "fact_sessions")
        if built is not None:
            return built
        if self.built_root and "stg_events" in self.built:
            return facts.fact_sessions(self.stg_events)
        return facts.fact_sessions(staging.stg_events(self.raw.web_events, self.cfg, for_sessions=True))

    @functools.cached_property
    def fact_inventory_snapshot(self) -> DataFrame:
        return self._built("marts", "fact_inventory_snapshot") or facts.fact_inventory_snapshot(
            self.stg_inventory_items, self.stg_order_items, self.cfg)

    @functools.cached_property
    def customer_attributes(self) -> DataFrame:
        """Attributes of every customer's current spell.

        ``dim_customers`` copies these attributes from ``stg_users`` and every
        staged customer has exactly one current spell (the month spine always
        reaches the as-of month), so where no history is built they are read
        from staging.
        """
        customers = self._built("marts", "dim_customers_current") or self.stg_users
        return customers.select("user_id", "age", "gender", "country", "market", "region", "signup_channel")

    def mart_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MART_TABLES}
