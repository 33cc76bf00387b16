"""Dimensions: calendar, products, centres, and the Type 2 customer history.

The customer history is built month by month: a dense customer x month spine
with running order totals, a monthly VIP cut-off, a lifecycle segment per month,
and runs of equal segments collapsed into spells.  Every window here is
partitioned by customer over at most one row per month, so its size per
customer is bounded by the calendar, not by how much a customer buys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, OPEN_END, AsOf
from tillroll.functions.dates import days_between, month_start
from tillroll.functions.labels import price_band
from tillroll.functions.numeric import dsum, ratio_round, rnd
from tillroll.operators.patterns import quantile_disc


def dim_date(spark, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    d = F.col("date_key")
    month = F.month(d)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(cfg.calendar_start), F.lit(cfg.as_of_date))).alias("date_key"))
    return days.select(
        d,
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        month.cast("bigint").alias("month_number"),
        F.date_format(d, "MMM yyyy").alias("month_label"),
        month_start(d).alias("month_start"),
        F.last_day(d).alias("month_end"),
        F.trunc(d, "week").alias("week_start"),
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer").otherwise("Autumn").alias("retail_season"),
        (((month == 11) & (F.dayofmonth(d) >= 20)) | (month == 12)).alias("is_peak_trading"),
        (d <= F.lit(cfg.as_of_date)).alias("is_complete_day"),
        (month_start(d) <= F.lit(cfg.last_complete_month)).alias("is_complete_month"),
    )


def dim_products(products: DataFrame, dcs: DataFrame) -> DataFrame:
    """``stg_products`` with the home centre's name and a retail price band."""
    names = dcs.select(F.col("distribution_center_id").alias("_dc"), "distribution_center_name")
    joined = products.join(names, products["distribution_center_id"] == names["_dc"], "left")
    return joined.select(
        "product_id", "product_name", "category", "brand", "department", "sku", "list_cost", "retail_price",
        "list_margin_amount", "list_margin_pct", price_band(F.col("retail_price")).alias("price_band"),
        "distribution_center_id", "distribution_center_name", "is_price_suspect", "has_missing_attributes",
    )


def dim_distribution_centers(dcs: DataFrame, units: DataFrame) -> DataFrame:
    """Centres with units on hand, their cost and distinct products ever stocked."""
    stock = units.groupBy("distribution_center_id").agg(
        F.count_if("is_on_hand").alias("_on_hand"),
        F.sum(F.when(F.col("is_on_hand"), F.col("unit_cost").cast("decimal(18,2)"))).alias("_cost"),
        F.count_distinct("product_id").alias("_products"),
    )
    joined = dcs.join(stock, "distribution_center_id", "left")
    return joined.select(
        "distribution_center_id", "distribution_center_name", "dc_city", "dc_state", "latitude", "longitude",
        "dc_geom",
        F.coalesce(F.col("_on_hand"), F.lit(0)).cast("bigint").alias("units_on_hand"),
        F.coalesce(rnd(F.col("_cost"), 2), F.lit(0.0)).alias("stock_value_at_cost"),
        F.coalesce(F.col("_products"), F.lit(0)).cast("bigint").alias("products_stocked"),
    )


def customer_orders(items: DataFrame) -> DataFrame:
    """One row per (user, order) with a line that is not cancelled: date and net revenue."""
    return (items.where((F.col("is_cancelled") == F.lit(False)) & F.col("user_id").isNotNull())
            .groupBy("user_id", "order_id")
            .agg(F.min("order_date").alias("order_date"), dsum("net_revenue").alias("order_revenue")))


def customer_monthly_state(users: DataFrame, items: DataFrame, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Dense customer x month spine with running orders, revenue and last order date.

    ``users`` is ``stg_users`` and ``items`` is ``stg_order_items``.  Orders are
    reduced to customer x month before the spine is joined, so the spine join
    and the running windows see at most one row per customer and month.
    """
    known = users.select("user_id", "signup_date")
    orders = customer_orders(items).join(known.select("user_id"), "user_id", "left_semi")
    monthly = (orders.groupBy("user_id", month_start(F.col("order_date")).alias("month_start"))
               .agg(F.count(F.lit(1)).alias("_orders"), F.sum("order_revenue").alias("_revenue"),
                    F.max("order_date").alias("_last"), F.min("order_date").alias("_first")))
    first = monthly.groupBy("user_id").agg(F.min("_first").alias("_first_order"))
    start = month_start(F.least(F.col("signup_date"), F.col("_first_order")))
    end = F.lit(cfg.as_of_month)
    spine = (known.join(first, "user_id", "left")
             .where(start <= end)
             .select("user_id", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month_start")))
    joined = spine.join(monthly, ["user_id", "month_start"], "left")
    w = Window.partitionBy("user_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revenue = F.coalesce(F.col("_revenue"), F.lit(0).cast("decimal(28,2)"))
    return joined.select(
        "user_id", "month_start",
        F.last_day("month_start").alias("month_end"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders_in_month"),
        revenue.cast("double").alias("revenue_in_month"),
        F.sum(F.coalesce(F.col("_orders"), F.lit(0))).over(w).cast("bigint").alias("cum_orders"),
        rnd(F.sum(revenue).over(w), 2).alias("cum_net_revenue"),
        F.max("_last").over(w).alias("last_order_date"),
    )


def vip_threshold(state: DataFrame, q: float = 0.9) -> DataFrame:
    """Exact monthly cut-off: discrete q-quantile of running revenue among customers with revenue."""
    with_revenue = state.where(F.col("cum_net_revenue") > 0)
    return quantile_disc(with_revenue, ["month_start"], "cum_net_revenue", q, "vip_cutoff", "customers").select(
        "month_start", "customers", "vip_cutoff")


def vip_threshold_approx(state: DataFrame, q: float = 0.9, accuracy: int = 10_000) -> DataFrame:
    """Monthly cut-off from a mergeable quantile sketch: one pass, bounded memory per month."""
    with_revenue = state.where(F.col("cum_net_revenue") > 0)
    return with_revenue.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("cum_net_revenue", q, accuracy).alias("vip_cutoff"),
    )


def customer_monthly_segment(state: DataFrame, threshold: DataFrame, recent_days: int = 90) -> DataFrame:
    """Lifecycle segment of every customer-month, recency measured at month end.

    The threshold has one row per calendar month, so it is broadcast.
    """
    cut = threshold.select("month_start", "vip_cutoff")
    joined = state.join(F.broadcast(cut), "month_start", "left")
    days = days_between(F.col("last_order_date"), F.col("month_end"))
    segment = (F.when(F.col("cum_orders") == 0, "Prospect")
               .when((days <= recent_days) & (F.col("cum_net_revenue") >= F.col("vip_cutoff")), "VIP")
               .when((F.col("cum_orders") == 1) & (days <= recent_days), "New")
               .when(days <= recent_days, "Active")
               .when(days <= 180, "Cooling")
               .when(days <= 365, "At risk")
               .otherwise("Lapsed"))
    return joined.select(
        "user_id", "month_start", "month_end", "orders_in_month", "revenue_in_month", "cum_orders",
        "cum_net_revenue", "last_order_date", days.alias("days_since_last_order"), "vip_cutoff",
        segment.alias("segment"),
    )


DIM_CUSTOMER_COLUMNS = [
    "customer_sk", "user_id", "segment", "valid_from", "valid_to", "is_current", "days_in_segment", "age",
    "gender", "country", "market", "region", "city", "state", "latitude", "longitude", "signup_date",
    "signup_cohort_month", "signup_channel", "signup_channel_is_paid", "orders_to_date", "net_revenue_to_date",
    "last_order_date", "days_since_last_order", "avg_order_value_to_date",
]


def dim_customers(segments: DataFrame, users: DataFrame, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Type 2 history: each run of consecutive months in one segment is one spell."""
    w = Window.partitionBy("user_id").orderBy("month_start")
    changed = F.coalesce(F.lag("segment").over(w) != F.col("segment"), F.lit(True))
    runs = segments.withColumn("_spell", F.sum(changed.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max_by(F.struct("cum_orders", "cum_net_revenue", "last_order_date", "days_since_last_order"),
                    F.col("month_start"))
    spells = runs.groupBy("user_id", "_spell").agg(
        F.min("segment").alias("segment"),
        F.min("month_start").alias("valid_from"),
        F.max("month_end").alias("_end"),
        last.alias("_last"),
    )
    as_of = F.lit(cfg.as_of_date)
    current = F.col("_end") >= as_of
    attrs = users.select("user_id", "age", "gender", "country", "market", "region", "city", "state", "latitude",
                         "longitude", "signup_date", "signup_cohort_month", "signup_channel", "signup_channel_is_paid")
    out = spells.join(attrs, "user_id", "left").select(
        F.xxhash64("user_id", "valid_from").alias("customer_sk"),
        "user_id", "segment", "valid_from",
        F.when(current, F.lit(OPEN_END)).otherwise(F.col("_end")).alias("valid_to"),
        current.alias("is_current"),
        days_between(F.col("valid_from"), F.least(F.col("_end"), as_of)).alias("days_in_segment"),
        "age", "gender", "country", "market", "region", "city", "state", "latitude", "longitude", "signup_date",
        "signup_cohort_month", "signup_channel", "signup_channel_is_paid",
        F.col("_last.cum_orders").alias("orders_to_date"),
        F.col("_last.cum_net_revenue").alias("net_revenue_to_date"),
        F.col("_last.last_order_date").alias("last_order_date"),
        F.col("_last.days_since_last_order").alias("days_since_last_order"),
        ratio_round(F.col("_last.cum_net_revenue"), F.col("_last.cum_orders"), 2).alias("avg_order_value_to_date"),
    )
    return out


def dim_customers_current(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("is_current")).drop("valid_to", "is_current")
