"""Conversion funnel over the session fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import pct, ratio_round, rnd

FUNNEL_SESSION_COLUMNS = [
    "session_id", "session_date", "session_month", "channel", "channel_is_paid", "browser", "is_signed_in",
    "user_id", "event_count", "session_seconds", "reached_home", "reached_department", "reached_product",
    "reached_cart", "reached_purchase", "had_cancel_event", "items_purchased",
]


def funnel_sessions(sessions: DataFrame) -> DataFrame:
    """Deepest funnel flag reached by each session and where the visitor left."""
    step = (F.when(F.col("reached_purchase"), 5).when(F.col("reached_cart"), 4)
            .when(F.col("reached_product"), 3).when(F.col("reached_department"), 2).otherwise(1))
    label = (F.when(F.col("reached_purchase"), "Purchased").when(F.col("reached_cart"), "Abandoned at cart")
             .when(F.col("reached_product"), "Left after product")
             .when(F.col("reached_department"), "Left after department").otherwise("Left at landing"))
    return sessions.select(*FUNNEL_SESSION_COLUMNS, step.cast("bigint").alias("deepest_step"),
                           label.alias("where_they_left"))


def funnel_measures() -> list:
    """(measure, condition) pairs of the funnel reach report."""
    return [
        ("1. Sessions", F.lit(True)),
        ("2. Viewed a department", F.col("reached_department")),
        ("3. Viewed a product", F.col("reached_product")),
        ("4. Added to cart", F.col("reached_cart")),
        ("5. Purchased", F.col("reached_purchase")),
        ("CHECK: product without department", F.col("reached_product") & ~F.col("reached_department")),
        ("CHECK: cart without product", F.col("reached_cart") & ~F.col("reached_product")),
        ("CHECK: purchase without cart", F.col("reached_purchase") & ~F.col("reached_cart")),
        ("CHECK: purchase without department", F.col("reached_purchase") & ~F.col("reached_department")),
        ("CHECK: longer than 8 hours", F.col("session_seconds") > 28800),
    ]


def funnel_reach(funnel: DataFrame) -> DataFrame:
    """Ten measures in one pass over the sessions, then unpivoted."""
    measures = funnel_measures()
    counts = funnel.agg(*[F.count_if(cond).alias(f"m{i}") for i, (_, cond) in enumerate(measures)])
    tall = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"m{i}").alias("sessions"))
        for i, (name, _) in enumerate(measures)])).alias("_m"), F.col("m0").alias("_all"))
    return tall.select(F.col("_m.measure").alias("measure"), F.col("_m.sessions").cast("bigint").alias("sessions"),
                       pct(F.col("_m.sessions"), F.col("_all"), 1).alias("pct_of_all_sessions"))


def _site_conversion() -> F.Column:
    everyone = Window.partitionBy()
    return F.try_divide(F.lit(100.0) * F.sum("_purchasing").over(everyone), F.sum("sessions").over(everyone).cast("double"))


def funnel_by_channel(funnel: DataFrame) -> DataFrame:
    agg = funnel.groupBy("channel", "channel_is_paid").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("reached_product").alias("_product"),
        F.count_if("reached_cart").alias("_cart"),
        F.count_if("reached_purchase").alias("_purchasing"),
        F.sum("event_count").alias("_pages"),
        F.sum("session_seconds").alias("_seconds"),
        F.count_if("is_signed_in").alias("_signed"),
    )
    everyone = Window.partitionBy()
    n = F.col("sessions")
    conversion = F.try_divide(F.lit(100.0) * F.col("_purchasing"), n.cast("double"))
    return agg.select(
        "channel", "channel_is_paid",
        n.cast("bigint").alias("sessions"),
        pct(n, F.sum(n).over(everyone), 1).alias("pct_of_traffic"),
        pct(F.col("_product"), n, 1).alias("pct_reaching_product"),
        pct(F.col("_cart"), n, 1).alias("pct_reaching_cart"),
        rnd(conversion, 1).alias("conversion_pct"),
        pct(F.col("_purchasing"), F.col("_cart"), 1).alias("cart_to_purchase_pct"),
        ratio_round(F.col("_pages"), n, 1).alias("avg_pages_viewed"),
        ratio_round(F.col("_seconds"), n * 60, 1).alias("avg_minutes_on_site"),
        pct(F.col("_signed"), n, 1).alias("pct_signed_in"),
        rnd(conversion - _site_conversion(), 1).alias("conversion_vs_site_avg_pts"),
    )


def funnel_by_browser(funnel: DataFrame) -> DataFrame:
    agg = funnel.groupBy("browser").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("reached_cart").alias("_cart"),
        F.count_if("reached_purchase").alias("_purchasing"),
        F.count_if(F.col("deepest_step") == 1).alias("_landing"),
        F.count_if(F.col("deepest_step") == 4).alias("_at_cart"),
    )
    everyone = Window.partitionBy()
    n = F.col("sessions")
    conversion = F.try_divide(F.lit(100.0) * F.col("_purchasing"), n.cast("double"))
    return agg.select(
        "browser",
        n.cast("bigint").alias("sessions"),
        pct(n, F.sum(n).over(everyone), 1).alias("pct_of_traffic"),
        rnd(conversion, 1).alias("conversion_pct"),
        pct(F.col("_purchasing"), F.col("_cart"), 1).alias("cart_to_purchase_pct"),
        rnd(conversion - _site_conversion(), 1).alias("conversion_vs_site_avg_pts"),
        pct(F.col("_landing"), n, 1).alias("pct_left_at_landing"),
        pct(F.col("_at_cart"), n, 1).alias("pct_abandoned_at_cart"),
    )
