"""Every business question answered from one build of the marts, and the answers published together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.operators import attribution, baskets, cancellations, customers, funnel, geography, stock, trading
from tillroll.plans.jobs import new_warehouse
from tillroll.plans.warehouse import MART_TABLES, Warehouse
from tillroll.session import output_root
from tillroll.sources.builds import counts_table, latest_build, new_build, publish
from tillroll.sources.sinks import layer_path, write_table

#: Each analysis over the marts ``w`` and a function ``of`` that reads an answer written before it.
ANALYSES: dict[str, Callable[[Warehouse, Callable[[str], DataFrame]], DataFrame]] = {
    "cohort_retention": lambda w, of: customers.cohort_retention(w.fact_order_items, w.cfg),
    "repeat_purchase_by_cohort": lambda w, of: customers.repeat_purchase_by_cohort(w.fact_order_items, w.cfg),
    "rfm_segments": lambda w, of: customers.rfm_segments(w.fact_order_items, w.cfg),
    "rfm_summary": lambda w, of: customers.rfm_summary(of("rfm_segments")),
    "customer_value_curve": lambda w, of: customers.customer_value_curve(w.fact_order_items, w.cfg),
    "clv_summary": lambda w, of: customers.clv_summary(of("customer_value_curve")),
    "first_order_return_effect": lambda w, of: customers.first_order_return_effect(w.fact_order_items, w.cfg),
    "stock_position": lambda w, of: stock.stock_position(w.fact_inventory_snapshot, w.dim_products, w.dim_distribution_centers),
    "stock_by_category": lambda w, of: stock.stock_by_category(of("stock_position")),
    "clearance_list": lambda w, of: stock.clearance_list(of("stock_position")),
    "attribution_by_customer": lambda w, of: attribution.attribution_by_customer(
        w.fact_sessions, w.fact_order_items, w.customer_attributes),
    "attribution_by_model": lambda w, of: attribution.attribution_by_model(of("attribution_by_customer")),
    "attribution_channel_roles": lambda w, of: attribution.attribution_channel_roles(of("attribution_by_customer")),
    "basket_pairs": lambda w, of: baskets.basket_pairs(w.fact_order_items, w.dim_products),
    "basket_size_distribution": lambda w, of: baskets.basket_size_distribution(w.fact_order_items),
    "top_basket_affinities": lambda w, of: baskets.top_basket_affinities(of("basket_pairs")),
    "category_performance": lambda w, of: trading.category_performance(w.fact_order_items, w.dim_products, w.cfg),
    "category_growth": lambda w, of: trading.category_growth(of("category_performance")),
    "category_momentum": lambda w, of: trading.category_momentum(of("category_performance")),
    "returns_by_product": lambda w, of: trading.returns_by_product(w.fact_order_items, w.dim_products),
    "margin_leakage_by_category": lambda w, of: trading.margin_leakage_by_category(of("returns_by_product")),
    "weekly_business_review": lambda w, of: trading.weekly_business_review(w.fact_order_items, w.cfg),
    "recent_weeks": lambda w, of: trading.recent_weeks(of("weekly_business_review")),
    "quarterly_business_review": lambda w, of: trading.quarterly_business_review(of("weekly_business_review")),
    "funnel_sessions": lambda w, of: funnel.funnel_sessions(w.fact_sessions),
    "funnel_reach": lambda w, of: funnel.funnel_reach(of("funnel_sessions")),
    "funnel_by_channel": lambda w, of: funnel.funnel_by_channel(of("funnel_sessions")),
    "funnel_by_browser": lambda w, of: funnel.funnel_by_browser(of("funnel_sessions")),
    "fulfillment_by_market": lambda w, of: geography.fulfillment_by_market(
        w.fact_order_items, w.customer_attributes, w.dim_distribution_centers),
    "region_scorecard": lambda w, of: geography.region_scorecard(of("fulfillment_by_market")),
    "market_growth": lambda w, of: geography.market_growth(of("fulfillment_by_market")),
    "warehouse_business_case": lambda w, of: geography.warehouse_business_case(of("fulfillment_by_market"), w.cfg),
    "cancellation_features": lambda w, of: cancellations.cancellation_features(
        w.fact_order_items, w.dim_products, w.dim_distribution_centers, w.customer_attributes),
    "cancellation_cuts": lambda w, of: cancellations.cancellation_cuts(of("cancellation_features")),
    "cancellation_order_types": lambda w, of: cancellations.cancellation_order_types(of("cancellation_features")),
}


def analysis_run(spark: SparkSession, raw_root: str, out_root: str | None = None, cfg: AsOf = DEFAULT_AS_OF,
                 date_grain: str = "month") -> DataFrame:
    """Build the marts once, answer all ``ANALYSES`` from them, publish the answers as one unit; return their row counts.

    Only written marts are read, and answers that rest on another are computed
    from its written table.  Until the last one is written readers keep the
    answers of the run before, also if this one stops part way.
    """
    out = out_root or output_root(spark)
    warehouse, _ = new_warehouse(spark, raw_root, out, cfg, date_grain)
    marts = Warehouse(spark, raw_root, cfg, built_root=warehouse, built=MART_TABLES)
    build = new_build(out, "analyses")

    def answer(name: str) -> DataFrame:
        return spark.read.parquet(layer_path(build, "analyses", name))

    counts = {name: write_table(compute(marts, answer), layer_path(build, "analyses", name), name).rows
              for name, compute in ANALYSES.items()}
    publish(spark, out, "analyses", raw_root, build, cfg.as_of_date)
    return counts_table(spark, counts)


def published_analysis(spark: SparkSession, raw_root: str, name: str, out_root: str | None = None) -> DataFrame:
    """An answer of the latest complete ``analysis_run`` over ``raw_root``."""
    build = latest_build(spark, out_root or output_root(spark), "analyses", raw_root)
    if build is None:
        raise LookupError(f"no analyses have been published for {raw_root}")
    return spark.read.parquet(layer_path(build, "analyses", name))
