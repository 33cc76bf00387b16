"""How customers move between lifecycle segments, and what each segment buys next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.functions.numeric import dsum, pct, rnd


def segment_migration(history: DataFrame) -> DataFrame:
    """Customers moving from one segment to another each month; a first spell is a move from NULL."""
    spells = Window.partitionBy("user_id").orderBy("valid_from")
    moves = history.select(
        F.trunc("valid_from", "month").alias("month_start"),
        F.lag("segment").over(spells).alias("from_segment"),
        F.col("segment").alias("to_segment"),
        F.lag("net_revenue_to_date").over(spells).alias("_left"))
    return moves.groupBy("month_start", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        rnd(F.coalesce(dsum("_left"), F.lit(0)), 2).alias("revenue_to_date"))


def revenue_by_prior_segment(items: DataFrame, history: DataFrame, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Monthly net sales by the segment the customer was in on the last day of the month before.

    The month's own segment already reflects the order.  Lines are reduced to
    one row per customer, month and order before they meet the history.
    """
    orders = (items.where((F.col("is_net_sale") == F.lit(True)) & (F.col("order_date") <= F.lit(cfg.last_complete_month_end)))
              .groupBy("user_id", "order_month", "order_id")
              .agg(F.count(F.lit(1)).alias("_items"), dsum("net_revenue").alias("_rev"), dsum("gross_margin").alias("_margin"))
              .withColumn("_day", F.date_sub("order_month", 1)))
    spells = history.select(F.col("user_id").alias("_user"), F.col("segment").alias("segment_before"), "valid_from", "valid_to")
    joined = orders.join(spells, (F.col("user_id") == F.col("_user")) & F.col("_day").between(F.col("valid_from"), F.col("valid_to")), "left")
    month = Window.partitionBy("order_month")
    return joined.groupBy("order_month", "segment_before").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("customers"),
        F.sum("_items").alias("items"), F.sum("_rev").alias("_rev"), F.sum("_margin").alias("_margin"),
    ).select("order_month", "segment_before", "orders", "customers", "items",
             rnd(F.col("_rev"), 2).alias("net_revenue"), rnd(F.col("_margin"), 2).alias("gross_margin"),
             pct(F.col("_rev"), F.sum("_rev").over(month), 1).alias("pct_of_month_revenue"))


def delivery_speed_and_returns(items: DataFrame, centres: DataFrame) -> DataFrame:
    """Per distribution centre and delivery time in full days: items delivered, returned, and the share delivered so far."""
    delivered = (items.where((F.col("is_cancelled") == F.lit(False)) & F.col("hours_ship_to_delivery").isNotNull())
                 .groupBy("distribution_center_id", F.floor(F.col("hours_ship_to_delivery") / 24).cast("bigint").alias("delivery_days"))
                 .agg(F.count(F.lit(1)).alias("items_delivered"),
                      F.count_if(F.col("is_returned") == F.lit(True)).alias("items_returned")))
    centre = Window.partitionBy("distribution_center_id")
    so_far = F.sum("items_delivered").over(centre.orderBy("delivery_days").rowsBetween(Window.unboundedPreceding, 0))
    names = centres.select("distribution_center_id", "distribution_center_name")
    return (delivered.withColumn("_share", pct(so_far, F.sum("items_delivered").over(centre), 1))
            .join(names, "distribution_center_id", "left")
            .select("distribution_center_id", "delivery_days", "distribution_center_name", "items_delivered", "items_returned",
                    pct(F.col("items_returned"), F.col("items_delivered"), 1).alias("return_rate_pct"),
                    F.col("_share").alias("pct_delivered_so_far")))
