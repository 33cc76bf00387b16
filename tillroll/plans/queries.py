"""Named queries: each takes a Spark session and the folder of raw tables and
returns a lazy DataFrame computed from those tables.

These are the entry points a scheduler or notebook calls; every one builds
what it needs from the raw tables through the ``Warehouse`` facade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    baskets,
    bundles,
    catalog,
    customers,
    exceptions,
    funnel,
    geography,
    page_flow as flow,
    quality,
    repurchase,
    segments,
    sessions,
    staging,
    validation,
)
from tillroll.operators.dimensions import DIM_CUSTOMER_COLUMNS
from tillroll.operators.facts import FACT_ORDER_ITEM_COLUMNS, FACT_SESSION_COLUMNS
from tillroll.operators.staging import STG_ORDER_ITEM_COLUMNS
from tillroll.plans.warehouse import Warehouse


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# Staging ----------------------------------------------------------------------
def stg_users(spark, root): return _wh(spark, root).stg_users
def stg_products(spark, root): return _wh(spark, root).stg_products
def stg_distribution_centers(spark, root): return _wh(spark, root).stg_distribution_centers
def stg_inventory_items(spark, root): return _wh(spark, root).stg_inventory_items
def stg_orders(spark, root): return _wh(spark, root).stg_orders
def stg_order_items(spark, root): return _wh(spark, root).stg_order_items.select(*STG_ORDER_ITEM_COLUMNS)
def stg_events(spark, root): return _wh(spark, root).stg_events


# Dimensions and facts -----------------------------------------------------------
def dim_products(spark, root): return _wh(spark, root).dim_products
def dim_distribution_centers(spark, root): return _wh(spark, root).dim_distribution_centers
def customer_monthly_state(spark, root): return _wh(spark, root).customer_monthly_state
def vip_threshold(spark, root): return _wh(spark, root).vip_threshold
def vip_threshold_approx(spark, root): return _wh(spark, root).vip_threshold_approx
def customer_monthly_segment(spark, root): return _wh(spark, root).customer_monthly_segment
def dim_customers(spark, root): return _wh(spark, root).dim_customers.select(*DIM_CUSTOMER_COLUMNS)
def dim_customers_current(spark, root): return _wh(spark, root).dim_customers_current
def fact_order_items(spark, root): return _wh(spark, root).fact_order_items.select(*FACT_ORDER_ITEM_COLUMNS)
def fact_sessions(spark, root): return _wh(spark, root).fact_sessions.select(*FACT_SESSION_COLUMNS)
def fact_inventory_snapshot(spark, root): return _wh(spark, root).fact_inventory_snapshot


# Customers ------------------------------------------------------------------------
def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return customers.cohort_retention(w.sales_lines, w.cfg)


def cohort_retention_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables straight to the cohort table: staging and the item fact are
    planned inline, nothing previously written is read."""
    return cohort_retention(spark, root)


def repeat_purchase_by_cohort(spark, root):
    w = _wh(spark, root)
    return customers.repeat_purchase_by_cohort(w.sales_lines, w.cfg)


def rfm_segments(spark, root):
    w = _wh(spark, root)
    return customers.rfm_segments(w.sales_lines, w.cfg)


def rfm_summary(spark, root): return customers.rfm_summary(rfm_segments(spark, root))


def customer_value_curve(spark, root):
    w = _wh(spark, root)
    return customers.customer_value_curve(w.sales_lines, w.cfg)


def clv_summary(spark, root):
    w = _wh(spark, root)
    curve = customers.customer_value_curve(w.sales_lines, w.cfg)
    return customers.clv_summary(curve)


def first_order_return_effect(spark, root):
    w = _wh(spark, root)
    return customers.first_order_return_effect(w.sales_lines, w.cfg)


# Baskets --------------------------------------------------------------------------
def basket_pairs(spark, root):
    w = _wh(spark, root)
    return baskets.basket_pairs(w.sales_lines, w.dim_products)


def basket_size_distribution(spark, root): return baskets.basket_size_distribution(_wh(spark, root).sales_lines)
def top_basket_affinities(spark, root): return baskets.top_basket_affinities(basket_pairs(spark, root))


def quarterly_exception_report(spark, root):
    w = _wh(spark, root)
    return exceptions.quarterly_exceptions(w.sales_lines, w.dim_products, w.customer_attributes, w.dim_distribution_centers, w.cfg)


# Funnel ---------------------------------------------------------------------------
def funnel_sessions(spark, root): return funnel.funnel_sessions(_wh(spark, root).fact_sessions)
def funnel_reach(spark, root): return funnel.funnel_reach(funnel_sessions(spark, root))
def funnel_by_channel(spark, root): return funnel.funnel_by_channel(funnel_sessions(spark, root))
def funnel_by_browser(spark, root): return funnel.funnel_by_browser(funnel_sessions(spark, root))


def page_flow(spark, root):
    """Steps between pages; only the event columns that tell their order are read."""
    w = _wh(spark, root)
    events = staging.as_of_filter(w.raw.web_events, "created_at", w.cfg).select("id", "session_id", "created_at", "event_type")
    return flow.page_flow(events.distinct().select(
        F.col("id").alias("event_id"), "session_id", F.col("created_at").alias("event_ts"), "event_type"))


# Geography and cancellations ------------------------------------------------------------
def fulfillment_by_market(spark, root):
    w = _wh(spark, root)
    return geography.fulfillment_by_market(w.sales_lines, w.customer_attributes, w.dim_distribution_centers)


def region_scorecard(spark, root):
    w = _wh(spark, root)
    return geography.region_scorecard(fulfillment_by_market(spark, root))


def market_growth(spark, root): return geography.market_growth(fulfillment_by_market(spark, root))


def warehouse_business_case(spark, root):
    w = _wh(spark, root)
    return geography.warehouse_business_case(fulfillment_by_market(spark, root), w.cfg)


# Quality ----------------------------------------------------------------------------
def dq_referential(spark, root): return quality.dq_referential(_wh(spark, root).raw)
def dq_unique_keys(spark, root): return quality.dq_unique_keys(_wh(spark, root).raw)
def dq_header_lines(spark, root): return quality.dq_header_lines(_wh(spark, root).raw)
def dq_timestamps(spark, root): return quality.dq_timestamps(_wh(spark, root).raw)
def dq_future_rows(spark, root): return quality.dq_future_rows(_wh(spark, root).raw)
def dq_money(spark, root): return quality.dq_money(_wh(spark, root).raw)
def dq_dimension_drift(spark, root): return quality.dq_dimension_drift(_wh(spark, root).raw)
def dq_country_values(spark, root): return quality.dq_country_values(_wh(spark, root).raw)
def dq_null_dimensions(spark, root): return quality.dq_null_dimensions(_wh(spark, root).raw)
def dq_purchase_tieout(spark, root): return quality.dq_purchase_tieout(_wh(spark, root).raw)
def data_quality_report(spark, root): return quality.data_quality_report(_wh(spark, root).raw)
def profile_raw(spark, root): return quality.profile_raw(_wh(spark, root).raw)
def ship_timing_investigation(spark, root):
    w = _wh(spark, root)
    return quality.ship_timing_investigation(w.raw, w.cfg)
def schema_inventory(spark, root): return catalog.schema_inventory(_wh(spark, root).raw.all())
def schema_summary(spark, root): return catalog.schema_summary(schema_inventory(spark, root))


# Validation ----------------------------------------------------------------------------
def staging_smoke_report(spark, root):
    w = _wh(spark, root)
    return validation.staging_smoke_report(w.staging_tables())
def mart_grain_checks(spark, root): return validation.mart_grain_checks(_wh(spark, root).mart_tables())
def scd2_integrity(spark, root): return validation.scd2_integrity(_wh(spark, root).dim_customers)


def mart_reconciliation(spark, root):
    w = _wh(spark, root)
    return validation.mart_reconciliation(w.fact_order_items, w.stg_order_items, w.dim_products,
                                          w.dim_customers_current)


def segment_mix(spark, root): return validation.segment_mix(_wh(spark, root).dim_customers_current)
def discount_profile(spark, root): return validation.discount_profile(_wh(spark, root).sales_lines)
def customer_type_mix(spark, root): return validation.customer_type_mix(_wh(spark, root).typed_lines)


def funnel_sanity(spark, root):
    w = _wh(spark, root)
    return validation.funnel_sanity(w.fact_sessions, w.sales_lines)


def stock_status_mix(spark, root): return validation.stock_status_mix(_wh(spark, root).fact_inventory_snapshot)


# Sessions --------------------------------------------------------------------------------
def sessionize_inactivity(spark, root):
    w = _wh(spark, root)
    return sessions.sessionize_inactivity(w.raw.web_events, w.cfg)


# Segments and deliveries ----------------------------------------------------------
def segment_migration(spark, root): return segments.segment_migration(_wh(spark, root).dim_customers)


def revenue_by_prior_segment(spark, root):
    w = _wh(spark, root)
    return segments.revenue_by_prior_segment(w.sales_lines, w.dim_customers, w.cfg)


def delivery_speed_and_returns(spark, root):
    w = _wh(spark, root)
    return segments.delivery_speed_and_returns(w.sales_lines, w.dim_distribution_centers)


# Campaigns --------------------------------------------------------------------------
def product_bundles(spark, root): return bundles.product_bundles(_wh(spark, root).sales_lines)


def repurchase_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's chance to order again: a backtest one year back, and the forecast from the last month end."""
    w = _wh(spark, root)
    now = w.cfg.last_complete_month_end
    return repurchase.repurchase_forecast(w.sales_lines, w.raw.users, now.replace(year=now.year - 1), now)


def repurchase_backtest(spark, root): return repurchase.backtest_quality(repurchase_forecast(spark, root))
