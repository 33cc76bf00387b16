"""Facts: order lines, web sessions and the stock snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.functions.numeric import dsum, money, ratio_round, rnd
from tillroll.operators.patterns import rank_within

FACT_ORDER_ITEM_COLUMNS = [
    "order_item_id", "order_id", "user_id", "product_id", "inventory_item_id", "distribution_center_id",
    "order_date", "order_month", "order_ts", "item_status", "customer_order_seq", "is_first_order",
    "customer_type", "sale_price", "unit_cost", "gross_revenue", "net_revenue", "gross_margin", "discount_amount",
    "is_cancelled", "is_returned", "is_net_sale", "revenue_lost_to_cancellation", "revenue_lost_to_return",
    "margin_lost_to_return", "shipped_at", "delivered_at", "returned_at", "has_valid_ship_timeline",
    "hours_order_to_ship", "hours_ship_to_delivery", "hours_order_to_delivery", "days_delivered_to_return",
]


def live_orders(items: DataFrame) -> DataFrame:
    """Each customer's live orders, those holding a line that is not cancelled, with the earliest date of such a line."""
    return (items.where((F.col("is_cancelled") == F.lit(False)) & F.col("user_id").isNotNull())
            .groupBy("user_id", "order_id").agg(F.min("order_date").alias("_live_date")))


def order_sequence(items: DataFrame) -> DataFrame:
    """Number each customer's live orders 1, 2, ... by (first live line date, order id).

    Orders are numbered month by month, so one customer with a huge order history
    does not end up in a single task.
    """
    return rank_within(live_orders(items), ["user_id"], ["_live_date", "order_id"], "customer_order_seq",
                       F.trunc("_live_date", "month")).drop("_live_date")


def first_orders(items: DataFrame) -> DataFrame:
    """``order_sequence`` for readers that only tell a customer's first order from later ones: 1 or 2."""
    orders = live_orders(items)
    first = orders.groupBy("user_id").agg(F.min(F.struct("_live_date", "order_id")).alias("_first"))
    return (orders.join(first, "user_id")
            .select("user_id", "order_id", F.when(F.col("order_id").eqNullSafe(F.col("_first.order_id")), 1).otherwise(2)
                    .cast("bigint").alias("customer_order_seq")))


def fact_order_items(items: DataFrame) -> DataFrame:
    """``stg_order_items`` with order sequence, new/returning type and loss columns."""
    return _item_columns(items.join(order_sequence(items), ["user_id", "order_id"], "left"))


def typed_lines(items: DataFrame) -> DataFrame:
    """``fact_order_items`` without the order number, for which all orders would have to be ranked."""
    return _item_columns(items.join(first_orders(items), ["user_id", "order_id"], "left")).drop("customer_order_seq")


def sales_lines(items: DataFrame) -> DataFrame:
    """``fact_order_items`` without anything that depends on a customer's other orders."""
    return (_item_columns(items.withColumn("customer_order_seq", F.lit(None).cast("bigint")))
            .drop("customer_order_seq", "is_first_order", "customer_type"))


def _item_columns(joined: DataFrame) -> DataFrame:
    cancelled = F.col("is_cancelled") == F.lit(True)
    returned = F.col("is_returned") == F.lit(True)
    zero = F.lit(0.0)
    return joined.select(
        "order_item_id", "order_id", "user_id", "product_id", "inventory_item_id", "distribution_center_id",
        "order_date", "order_month", "order_ts", "item_status", "customer_order_seq",
        (F.col("customer_order_seq") == 1).alias("is_first_order"),
        F.when(cancelled, "Cancelled").when(F.col("customer_order_seq") == 1, "New").otherwise("Returning")
        .alias("customer_type"),
        "sale_price", "unit_cost", "gross_revenue", "net_revenue", "gross_margin", "discount_amount",
        "is_cancelled", "is_returned", "is_net_sale",
        F.when(cancelled, F.col("sale_price")).otherwise(zero).alias("revenue_lost_to_cancellation"),
        F.when(returned, F.col("sale_price")).otherwise(zero).alias("revenue_lost_to_return"),
        F.when(returned, (money("sale_price") - money("unit_cost")).cast("double")).otherwise(zero)
        .alias("margin_lost_to_return"),
        "shipped_at", "delivered_at", "returned_at", "has_valid_ship_timeline", "hours_order_to_ship",
        "hours_ship_to_delivery", "hours_order_to_delivery", "days_delivered_to_return",
    )


FACT_SESSION_COLUMNS = [
    "session_id", "session_date", "session_month", "session_start_ts", "session_end_ts", "session_seconds",
    "channel", "channel_is_paid", "browser", "state", "city", "user_id", "is_signed_in", "event_count",
    "max_funnel_step", "reached_home", "reached_department", "reached_product", "reached_cart",
    "reached_purchase", "had_cancel_event", "converted", "items_purchased",
]


def session_aggregates() -> list:
    """Aggregates of one session's events; all of them merge partially, so a long
    session or the NULL-id bucket is combined map-side before the shuffle."""
    et = F.col("event_type")
    landing = F.min(F.struct(
        F.col("sequence_number").isNull().alias("no_seq"), F.col("sequence_number").alias("seq"), F.col("event_id").alias("id"), "channel", "channel_is_paid",
        "browser", "state", "city"))
    return [
        F.min("event_ts").alias("session_start_ts"),
        F.max("event_ts").alias("session_end_ts"),
        landing.alias("_landing"),
        F.max("user_id").alias("user_id"),
        F.bool_or("is_signed_in").alias("is_signed_in"),
        F.count(F.lit(1)).alias("event_count"),
        F.max("funnel_step").alias("max_funnel_step"),
        F.bool_or(et == "home").alias("reached_home"),
        F.bool_or(et == "department").alias("reached_department"),
        F.bool_or(et == "product").alias("reached_product"),
        F.bool_or(et == "cart").alias("reached_cart"),
        F.bool_or(et == "purchase").alias("reached_purchase"),
        F.bool_or(et == "cancel").alias("had_cancel_event"),
        F.count_if(et == "purchase").alias("items_purchased"),
    ]


def finish_sessions(agg: DataFrame) -> DataFrame:
    start = F.col("session_start_ts")
    return agg.select(
        "session_id",
        F.to_date(start).alias("session_date"),
        F.trunc(F.to_date(start), "month").alias("session_month"),
        "session_start_ts", "session_end_ts",
        F.timestamp_diff("SECOND", start, F.col("session_end_ts")).cast("bigint").alias("session_seconds"),
        F.col("_landing.channel").alias("channel"),
        F.col("_landing.channel_is_paid").alias("channel_is_paid"),
        F.col("_landing.browser").alias("browser"),
        F.col("_landing.state").alias("state"),
        F.col("_landing.city").alias("city"),
        "user_id",
        F.coalesce(F.col("is_signed_in"), F.lit(False)).alias("is_signed_in"),
        F.col("event_count").cast("bigint").alias("event_count"),
        "max_funnel_step",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in
          ("reached_home", "reached_department", "reached_product", "reached_cart", "reached_purchase",
           "had_cancel_event")],
        F.coalesce(F.col("reached_purchase"), F.lit(False)).cast("bigint").alias("converted"),
        F.col("items_purchased").cast("bigint").alias("items_purchased"),
    )


def fact_sessions(events: DataFrame) -> DataFrame:
    """One row per session of ``stg_events``; all NULL session ids form one session.

    The landing event is the one with the lowest sequence number, then the
    lowest event id; a ``min`` over a struct led by those keys picks its
    attributes without a window.
    """
    return finish_sessions(events.groupBy("session_id").agg(*session_aggregates()))


def fact_inventory_snapshot(units: DataFrame, items: DataFrame, cfg: AsOf = DEFAULT_AS_OF,
                            demand_days: int = 90) -> DataFrame:
    """Stock per (product, holding centre) at the as-of date with recent demand and cover."""
    cost = money("unit_cost")
    held = units.groupBy("product_id", "distribution_center_id").agg(
        F.count_if("is_on_hand").alias("units_on_hand"),
        F.sum(F.when(F.col("is_on_hand"), cost).otherwise(F.lit(0).cast("decimal(18,2)"))).alias("_cost"),
        F.sum(F.when(F.col("is_on_hand"), F.col("days_in_stock"))).alias("_age"),
        F.count(F.when(F.col("is_on_hand"), F.col("days_in_stock"))).alias("_age_n"),
        F.count_if(~F.col("is_on_hand")).alias("units_sold_lifetime"),
    )
    since = F.lit(cfg.days_before(demand_days))
    demand = (items.where((F.col("is_net_sale") == F.lit(True)) & (F.col("order_date") > since))
              .groupBy(F.col("product_id").alias("_p"), F.col("distribution_center_id").alias("_d"))
              .agg(F.count(F.lit(1)).alias("_units90"), dsum("net_revenue").alias("_rev90")))
    joined = held.join(demand, (held["product_id"] == demand["_p"]) & (held["distribution_center_id"] == demand["_d"]),
                        "left")
    units90 = F.col("_units90")
    daily = F.try_divide(units90.cast("double"), F.lit(float(demand_days)))
    # Cover in days is stock / units90; compared as whole numbers, so that exactly 180 days is 180.
    stock = F.col("units_on_hand") * demand_days
    status = (F.when(F.col("units_on_hand") == 0, "Out of stock")
              .when(units90.isNull(), "Dead stock")
              .when(stock < 14 * units90, "Stockout risk")
              .when(stock > 180 * units90, "Overstocked")
              .otherwise("Healthy"))
    return joined.select(
        F.lit(cfg.as_of_date).alias("snapshot_date"),
        "product_id", "distribution_center_id",
        F.col("units_on_hand").cast("bigint").alias("units_on_hand"),
        rnd(F.col("_cost"), 2).alias("stock_value_at_cost"),
        ratio_round(F.col("_age"), F.col("_age_n"), 0).alias("avg_days_in_stock"),
        F.col("units_sold_lifetime").cast("bigint").alias("units_sold_lifetime"),
        F.coalesce(units90, F.lit(0)).cast("bigint").alias("units_sold_90d"),
        F.coalesce(rnd(F.col("_rev90"), 2), F.lit(0.0)).alias("net_revenue_90d"),
        rnd(F.coalesce(daily, F.lit(0.0)), 3).alias("avg_daily_demand"),
        ratio_round(stock, units90, 1).alias("days_of_cover"),
        status.alias("stock_status"),
    )
