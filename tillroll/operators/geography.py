"""International fulfilment: regions, markets and the case for a new warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.functions.numeric import dsum, pct, ratio_round, rnd
from tillroll.operators.patterns import quantile_disc, quantiles_disc


def fulfillment_by_market(items: DataFrame, current_customers: DataFrame, centres: DataFrame) -> DataFrame:
    """Lines of known customers with their current region and market and the shipping centre.

    Lines are unique per ``order_item_id``, so item counts downstream are plain counts.
    """
    cust = current_customers.select("user_id", "region", "market", "country")
    c = centres.select(F.col("distribution_center_id").alias("_dc"), "distribution_center_name", "dc_state")
    joined = items.join(cust, "user_id").join(c, items["distribution_center_id"] == c["_dc"], "left")
    return joined.select(
        "order_item_id", "region", "market", "country", "order_date",
        F.year("order_date").cast("bigint").alias("order_year"),
        "user_id", "sale_price", "net_revenue", "gross_margin", "is_cancelled", "is_returned", "is_net_sale",
        "hours_ship_to_delivery", "hours_order_to_delivery", "has_valid_ship_timeline",
        "distribution_center_name", "dc_state",
    )


def region_scorecard(lines: DataFrame) -> DataFrame:
    net = F.col("is_net_sale") == F.lit(True)
    agg = lines.groupBy("region").agg(
        F.count_distinct("user_id").alias("customers"),
        F.count_if(net).alias("items_sold"),
        dsum("net_revenue").alias("_rev"),
        dsum("gross_margin").alias("_margin"),
        F.count_if(F.col("is_returned") == F.lit(True)).alias("_returned"),
        F.count_if(F.col("is_cancelled") == F.lit(False)).alias("_shipped"),
        F.count_if(F.col("is_cancelled") == F.lit(True)).alias("_cancelled"),
        F.count(F.lit(1)).alias("_lines"),
    )
    delivery = quantiles_disc(lines, ["region"], "hours_ship_to_delivery",
                              {"median_hours_ship_to_delivery": 0.5, "p90_hours_ship_to_delivery": 0.9})
    everyone = Window.partitionBy()
    joined = agg.join(delivery, "region", "left")
    return joined.select(
        "region",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("items_sold").cast("bigint").alias("items_sold"),
        rnd(F.col("_rev"), 0).alias("net_revenue"),
        rnd(F.col("_margin"), 0).alias("gross_margin"),
        pct(F.col("_rev"), F.sum("_rev").over(everyone), 1).alias("pct_of_revenue"),
        ratio_round(F.col("_rev"), F.col("customers"), 2).alias("revenue_per_customer"),
        F.col("median_hours_ship_to_delivery").cast("bigint").alias("median_hours_ship_to_delivery"),
        F.col("p90_hours_ship_to_delivery").cast("bigint").alias("p90_hours_ship_to_delivery"),
        pct(F.col("_returned"), F.col("_shipped"), 1).alias("return_rate_pct"),
        pct(F.col("_cancelled"), F.col("_lines"), 1).alias("cancellation_rate_pct"),
    )


def market_growth(lines: DataFrame, cfg: AsOf = DEFAULT_AS_OF, years: tuple[int, int, int] = (2021, 2023, 2025),
                  top: int = 15) -> DataFrame:
    base, mid, target = years
    upto = lines.where(F.col("order_date") <= F.lit(cfg.last_complete_month_end))
    yearly = upto.groupBy("market", "order_year").agg(
        F.min("region").alias("region"),
        F.round(dsum("net_revenue"), 0).alias("_rev"),
        F.count_distinct("user_id").alias("_customers"),
    )
    zero = F.lit(0).cast("decimal(28,0)")

    def in_year(y, c, default):
        return F.coalesce(F.sum(F.when(F.col("order_year") == y, F.col(c))), default)

    per_market = yearly.groupBy("market", "region").agg(
        in_year(base, "_rev", zero).alias("_r0"), in_year(mid, "_rev", zero).alias("_r1"),
        in_year(target, "_rev", zero).alias("_r2"), in_year(target, "_customers", F.lit(0)).alias("_c2"))
    order = [F.col("_r2").desc(), "market", "region"]
    ranked = per_market.withColumn("rank_by_2025_revenue",
                                   F.rank().over(Window.orderBy(F.col("_r2").desc())).cast("bigint"))
    return ranked.orderBy(*order).limit(top).select(
        "market", "region",
        F.col("_r0").cast("double").alias(f"revenue_{base}"),
        F.col("_r1").cast("double").alias(f"revenue_{mid}"),
        F.col("_r2").cast("double").alias(f"revenue_{target}"),
        pct(F.col("_r2") - F.col("_r0"), F.col("_r0"), 1).alias("growth_2021_to_2025_pct"),
        F.col("_c2").cast("bigint").alias("active_customers_2025"),
        "rank_by_2025_revenue",
    )


def warehouse_business_case(lines: DataFrame, cfg: AsOf = DEFAULT_AS_OF, region: str = "Asia Pacific",
                            baseline: str = "North America", cover_years: float = 3.5,
                            cover_quarter: float = 0.25) -> DataFrame:
    """One row: trailing-year demand in ``region``, stock needed, and the delivery gap."""
    recent = lines.where((F.col("region") == region) & (F.col("order_date") > F.lit(cfg.days_before(365))))
    net = F.col("is_net_sale") == F.lit(True)
    demand = recent.agg(
        F.count_distinct("user_id").alias("customers_last_12m"),
        F.count_if(net).alias("items_last_12m"),
        dsum("net_revenue").alias("_rev"),
        dsum("gross_margin").alias("_margin"),
    )
    medians = quantile_disc(lines.where(F.col("region").isin(region, baseline)), ["region"],
                            "hours_ship_to_delivery", 0.5, "_median")
    gap = medians.agg(
        F.max(F.when(F.col("region") == region, F.col("_median"))).alias("apac_median_hours"),
        F.max(F.when(F.col("region") == baseline, F.col("_median"))).alias("us_median_hours"))
    items = F.col("items_last_12m")
    delta = F.col("apac_median_hours") - F.col("us_median_hours")
    return demand.crossJoin(gap).select(
        F.lit(region).alias("region"),
        F.col("customers_last_12m").cast("bigint").alias("customers_last_12m"),
        items.cast("bigint").alias("items_last_12m"),
        rnd(F.coalesce(F.col("_rev"), F.lit(0)), 0).alias("revenue_last_12m"),
        rnd(F.coalesce(F.col("_margin"), F.lit(0)), 0).alias("margin_last_12m"),
        rnd(F.lit(cover_years) * items, 0).alias("units_at_current_cover"),
        rnd(F.lit(cover_quarter) * items, 0).alias("units_at_90_day_cover"),
        F.col("apac_median_hours").cast("bigint").alias("apac_median_hours"),
        F.col("us_median_hours").cast("bigint").alias("us_median_hours"),
        delta.cast("bigint").alias("delivery_gap_hours"),
        rnd(delta / 24.0, 1).alias("delivery_gap_days"),
    )
