"""Customer analyses: cohorts, repeat rates, RFM segments and lifetime value.

Inputs are the item fact (``fact_order_items``).  Per-customer facts are built
with aggregates (``min`` over a struct for "first"), never with windows over a
customer's lines, so a customer with a huge history is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.functions.dates import month_diff
from tillroll.functions.numeric import dsum, pct, ratio, ratio_round, rnd
from tillroll.operators.patterns import log_range, ntile, quantile_disc
from tillroll.session import materialize


def net_sales(items: DataFrame) -> DataFrame:
    """Net-sale lines that belong to a known customer."""
    return items.where((F.col("is_net_sale") == F.lit(True)) & F.col("user_id").isNotNull())


def cohort_retention(items: DataFrame, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Monthly acquisition cohorts and their activity in each later month."""
    net = net_sales(items)
    activity = net.groupBy("user_id", "order_month").agg(dsum("net_revenue").alias("_rev"))
    cohorts = activity.groupBy("user_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    last = F.lit(cfg.last_complete_month)
    cells = (activity.join(cohorts, "user_id")
             .where((F.col("cohort_month") <= last) & (F.col("order_month") <= last))
             .groupBy("cohort_month", month_diff(F.col("order_month"), F.col("cohort_month"))
                      .alias("months_since_first_purchase"))
             .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_rev").alias("_rev")))
    w = Window.partitionBy("cohort_month").orderBy("months_since_first_purchase").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = cells.join(sizes, "cohort_month")
    size = F.col("cohort_customers")
    return joined.select(
        "cohort_month",
        F.year("cohort_month").cast("bigint").alias("cohort_year"),
        size.cast("bigint").alias("cohort_customers"),
        F.col("months_since_first_purchase").cast("bigint").alias("months_since_first_purchase"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        pct(F.col("active_customers"), size, 1).alias("retention_pct"),
        rnd(F.col("_rev"), 2).alias("net_revenue"),
        ratio_round(F.col("_rev"), size, 2).alias("revenue_per_cohort_customer"),
        ratio_round(F.sum("_rev").over(w), size, 2).alias("cumulative_revenue_per_customer"),
    )


def _orders_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("user_id", "order_id").agg(F.min("order_date").alias("order_date"))


def first_two_orders(net: DataFrame) -> DataFrame:
    """Each buyer's first and second net-sale order, by (date, order id)."""
    orders = _orders_of(net)
    first = orders.groupBy("user_id").agg(F.min(F.struct("order_date", "order_id")).alias("_first"))
    second = (orders.join(first, "user_id")
              .where(~F.col("order_id").eqNullSafe(F.col("_first.order_id")))
              .groupBy("user_id").agg(F.min(F.struct("order_date", "order_id")).alias("_second")))
    return (first.join(second, "user_id", "left")
            .select("user_id", F.col("_first.order_date").alias("first_order_date"),
                    F.col("_second.order_date").alias("second_order_date")))


def repeat_purchase_by_cohort(items: DataFrame, cfg: AsOf = DEFAULT_AS_OF,
                              windows: tuple[int, int, int] = (90, 180, 365)) -> DataFrame:
    """Share of each first-purchase year buying again within 90, 180 and 365 days,
    counting only customers whose window is fully observed."""
    net = net_sales(items)
    timeline = first_two_orders(net)
    year_days = windows[2]
    first_year = (net.select("user_id", "order_date", "net_revenue").join(timeline.select("user_id", "first_order_date"),
                                                                         "user_id")
                  .groupBy("user_id")
                  .agg(F.sum(F.when(F.col("order_date") <= F.date_add("first_order_date", year_days),
                                    F.col("net_revenue").cast("decimal(18,2)"))).alias("_rev12")))
    end = F.lit(cfg.last_complete_month_end)
    gap = F.datediff("second_order_date", "first_order_date")
    t = (timeline.join(first_year, "user_id")
         .withColumn("_gap", gap)
         .withColumn("cohort_year", F.year("first_order_date").cast("bigint")))
    obs = {w: F.date_add("first_order_date", w) <= end for w in windows}
    agg = t.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("customers_acquired"),
        F.count_if(obs[year_days]).alias("customers_with_full_year"),
        *[F.count_if(obs[w] & (F.col("_gap") <= w)).alias(f"_rep{w}") for w in windows],
        *[F.count_if(obs[w]).alias(f"_obs{w}") for w in windows],
        F.sum(F.when(obs[year_days], F.coalesce(F.col("_rev12"), F.lit(0).cast("decimal(28,2)")))).alias("_rev_full"),
    )
    medians = quantile_disc(t.where(obs[year_days] & (F.col("_gap") <= year_days)), ["cohort_year"], "_gap",
                            0.5, "median_days_to_second_order")
    names = ("repeat_by_month_3_pct", "repeat_by_month_6_pct", "repeat_by_month_12_pct")
    return agg.join(medians, "cohort_year", "left").select(
        "cohort_year",
        F.col("customers_acquired").cast("bigint").alias("customers_acquired"),
        F.col("customers_with_full_year").cast("bigint").alias("customers_with_full_year"),
        *[pct(F.col(f"_rep{w}"), F.col(f"_obs{w}"), 1).alias(n) for w, n in zip(windows, names)],
        ratio_round(F.col("_rev_full"), F.col("customers_with_full_year"), 2).alias("revenue_per_customer_first_12m"),
        F.col("median_days_to_second_order").cast("bigint").alias("median_days_to_second_order"),
    )


RFM_SEGMENTS = [
    # (segment, campaign priority); the rules are in ``rfm_segment_rule``.
    ("Champions", 2), ("Loyal", 4), ("Promising newcomers", 5), ("Cannot lose them", 1), ("At risk", 3),
    ("Needs attention", 6), ("Hibernating", 7), ("Lost", 8),
]


def rfm_segment_rule(r, f, m):
    """First matching segment for recency, frequency and monetary scores 1-5."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal")
            .when((r >= 4) & (f <= 2), "Promising newcomers")
            .when((r <= 2) & (f >= 4) & (m >= 4), "Cannot lose them")
            .when((r <= 2) & (f >= 3), "At risk")
            .when(r == 3, "Needs attention")
            .when((r <= 2) & (m >= 3), "Hibernating")
            .otherwise("Lost"))


def buyer_profile(items: DataFrame) -> DataFrame:
    """Per buyer: net-sale orders, revenue, dates, margin and line counts.

    Lines are first reduced to (customer, order), so the distinct order count is
    a plain count and no aggregate expands rows.  A line without an order id adds
    to the amounts but is no order.
    """
    lines = items.where(F.col("user_id").isNotNull())
    net = F.col("is_net_sale") == F.lit(True)
    per_order = lines.groupBy("user_id", "order_id").agg(
        F.bool_or(net).alias("_has_net"),
        dsum("net_revenue").alias("_rev"),
        F.min(F.when(net, F.col("order_date"))).alias("_first"),
        F.max(F.when(net, F.col("order_date"))).alias("_last"),
        dsum("gross_margin").alias("_margin"),
        F.count_if(F.col("is_returned") == F.lit(True)).alias("_returned"),
        F.count_if(F.col("is_cancelled") == F.lit(True)).alias("_cancelled"),
        F.count_if(net).alias("_kept"),
        F.count_if(F.col("is_cancelled") == F.lit(False)).alias("_shipped"),
    )
    per_user = per_order.groupBy("user_id").agg(
        F.count_if(F.col("_has_net") & F.col("order_id").isNotNull()).alias("frequency_orders"),
        F.sum("_rev").alias("_rev"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
        F.sum("_margin").alias("_margin"),
        F.sum("_returned").alias("items_returned"),
        F.sum("_cancelled").alias("items_cancelled"),
        F.sum("_kept").alias("items_kept"),
        F.sum("_shipped").alias("items_shipped"),
    )
    return per_user.where(F.col("items_kept") > 0)


def rfm_segments(items: DataFrame, cfg: AsOf = DEFAULT_AS_OF, tiles: int = 5) -> DataFrame:
    """Quintile scores over all buyers and a named segment with campaign priority.

    The buyers are computed once.  The three tilings are distributed rankings of
    narrow rows over the whole buyer base, joined by customer.
    """
    buyers = materialize(buyer_profile(items).withColumn(
        "recency_days", F.datediff(F.lit(cfg.as_of_date), F.col("last_order_date")).cast("bigint")))
    rankings = {
        "r_score": ([-F.col("recency_days")], -F.col("recency_days"), ["recency_days"]),
        "f_score": (["frequency_orders", "last_order_date"], F.struct("frequency_orders", "last_order_date"),
                    ["frequency_orders", "last_order_date"]),
        "m_score": (["_rev"], log_range(F.col("_rev")), ["_rev"]),
    }
    scored = buyers
    for name, (order, slices, columns) in rankings.items():
        tiled = ntile(buyers.select("user_id", *columns), [*order, "user_id"], tiles, name, slices)
        scored = scored.join(tiled.select("user_id", name), "user_id")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = rfm_segment_rule(r, f, m)
    priority = None
    for name, prio in RFM_SEGMENTS:
        priority = (F.when(segment == name, F.lit(prio)) if priority is None
                    else priority.when(segment == name, F.lit(prio)))
    return scored.select(
        "user_id", "recency_days",
        F.col("frequency_orders").cast("bigint").alias("frequency_orders"),
        rnd(F.col("_rev"), 2).alias("monetary_value"),
        ratio_round(F.col("_rev"), F.col("frequency_orders"), 2).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        *[F.col(c).cast("bigint").alias(c) for c in ("items_returned", "items_cancelled", "items_kept",
                                                      "items_shipped")],
        rnd(F.col("_margin"), 2).alias("gross_margin"),
        r, f, m,
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_cell"),
        (r + f + m).cast("bigint").alias("rfm_total"),
        segment.alias("rfm_segment"),
        priority.cast("bigint").alias("campaign_priority"),
        pct(F.col("items_returned"), F.col("items_shipped"), 1).alias("return_rate_pct"),
    )


def rfm_summary(rfm: DataFrame) -> DataFrame:
    """Size, share, value, recency and return rate of each RFM segment."""
    seg = rfm.groupBy("rfm_segment", "campaign_priority").agg(
        F.count(F.lit(1)).alias("customers"),
        dsum("monetary_value").alias("_rev"),
        F.sum("recency_days").alias("_recency"),
        F.sum("frequency_orders").alias("_orders"),
        F.sum("items_returned").alias("_returned"),
        F.sum("items_shipped").alias("_shipped"),
        dsum("gross_margin").alias("_margin"),
    )
    everyone = Window.partitionBy()
    n = F.col("customers")
    return seg.select(
        "rfm_segment", "campaign_priority",
        n.cast("bigint").alias("customers"),
        pct(n, F.sum(n).over(everyone), 1).alias("pct_of_base"),
        rnd(F.col("_rev"), 0).alias("lifetime_net_revenue"),
        pct(F.col("_rev"), F.sum("_rev").over(everyone), 1).alias("pct_of_revenue"),
        ratio_round(F.col("_rev"), n, 2).alias("avg_customer_value"),
        ratio_round(F.col("_recency"), n, 0).alias("avg_days_since_last_order"),
        ratio_round(F.col("_orders"), n, 2).alias("avg_orders"),
        pct(F.col("_returned"), F.col("_shipped"), 1).alias("return_rate_pct"),
        rnd(F.col("_margin"), 0).alias("lifetime_gross_margin"),
    )


def customer_value_curve(items: DataFrame, cfg: AsOf = DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """Each buyer's first ``months`` months from the cohort month, zero-filled, with running totals."""
    net = net_sales(items)
    per_order = net.groupBy("user_id", "order_month", "order_id").agg(
        dsum("net_revenue").alias("_rev"), dsum("gross_margin").alias("_margin"))
    monthly = per_order.groupBy("user_id", F.col("order_month").alias("tenure_month")).agg(
        F.count("order_id").alias("_orders"), F.sum("_rev").alias("_rev"), F.sum("_margin").alias("_margin"))
    cohorts = monthly.groupBy("user_id").agg(F.min("tenure_month").alias("cohort_month"))
    spine = cohorts.select("user_id", "cohort_month",
                           F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("month_index"))
    spine = spine.withColumn("tenure_month", F.add_months("cohort_month", F.col("month_index")))
    joined = spine.join(monthly, ["user_id", "tenure_month"], "left")
    zero = F.lit(0).cast("decimal(28,2)")
    rev, margin = F.coalesce(F.col("_rev"), zero), F.coalesce(F.col("_margin"), zero)
    orders = F.coalesce(F.col("_orders"), F.lit(0))
    w = Window.partitionBy("user_id").orderBy("month_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "user_id", "cohort_month",
        F.year("cohort_month").cast("bigint").alias("cohort_year"),
        F.col("month_index").cast("bigint").alias("month_index"),
        "tenure_month",
        orders.cast("bigint").alias("orders_in_month"),
        rnd(rev, 2).alias("net_revenue_in_month"),
        rnd(margin, 2).alias("gross_margin_in_month"),
        rnd(F.sum(rev).over(w), 2).alias("cumulative_net_revenue"),
        rnd(F.sum(margin).over(w), 2).alias("cumulative_gross_margin"),
        F.sum(orders).over(w).cast("bigint").alias("cumulative_orders"),
        (F.col("tenure_month") <= F.lit(cfg.last_complete_month)).alias("is_observed"),
    )


def clv_summary(curve: DataFrame, cac_ratio: float = 0.7) -> DataFrame:
    """Average lifetime value by months since first purchase, over observed months."""
    obs = curve.where(F.col("is_observed"))
    agg = obs.groupBy(F.col("month_index").alias("months_since_first_purchase")).agg(
        F.count_distinct("user_id").alias("customers_observed"),
        dsum("cumulative_net_revenue").alias("_rev"),
        dsum("cumulative_gross_margin").alias("_margin"),
        F.sum("cumulative_orders").alias("_orders"),
        F.count(F.lit(1)).alias("_rows"),
    )
    medians = quantile_disc(obs.withColumnRenamed("month_index", "months_since_first_purchase"),
                            ["months_since_first_purchase"], "cumulative_gross_margin", 0.5, "median_cumulative_margin")
    mean_margin = ratio(F.col("_margin"), F.col("_rows"))
    # The best month's sum and number of rows, so that the share is one quotient of exact numbers.
    best = F.max(F.struct(mean_margin, "_margin", "_rows")).over(Window.partitionBy())
    share = pct(F.col("_margin").cast("decimal(24,2)") * best["_rows"].cast("decimal(12,0)"),
                best["_margin"].cast("decimal(24,2)") * F.col("_rows").cast("decimal(12,0)"), 1)
    avg_margin = ratio_round(F.col("_margin"), F.col("_rows"), 2)
    return agg.join(medians, "months_since_first_purchase", "left").select(
        "months_since_first_purchase",
        F.col("customers_observed").cast("bigint").alias("customers_observed"),
        ratio_round(F.col("_rev"), F.col("_rows"), 2).alias("avg_cumulative_revenue"),
        avg_margin.alias("avg_cumulative_margin"),
        rnd(F.col("median_cumulative_margin"), 2).alias("median_cumulative_margin"),
        ratio_round(F.col("_orders"), F.col("_rows"), 2).alias("avg_cumulative_orders"),
        share.alias("pct_of_24_month_value"),
        ratio_round(avg_margin * int(round(cac_ratio * 1000)), F.lit(1000), 2).alias("max_affordable_cac"),
    )


def first_order_return_effect(items: DataFrame, cfg: AsOf = DEFAULT_AS_OF, days: int = 365,
                              include_never_kept: bool = False) -> DataFrame:
    """Do customers who returned part of their first order come back within a year?

    By default only customers with a net sale somewhere are counted, so those who
    returned everything and never bought again drop out; ``include_never_kept``
    keeps them.
    """
    lines = items.where(F.col("user_id").isNotNull())
    live = lines.where(F.col("is_cancelled") == F.lit(False))
    per_order = live.groupBy("user_id", "order_id").agg(
        F.min("order_date").alias("_date"),
        F.bool_or(F.col("is_returned") == F.lit(True)).alias("_returned"),
        dsum("sale_price").alias("_value"))
    first = per_order.groupBy("user_id").agg(
        F.min(F.struct("_date", "order_id", "_returned", "_value")).alias("_f"))
    first = first.select("user_id", F.col("_f._date").alias("first_date"), F.col("_f._returned").alias("returned"),
                         F.col("_f._value").alias("value"))
    net = net_sales(lines).select("user_id", "order_date")
    back = (net.join(first.select("user_id", "first_date"), "user_id")
            .groupBy("user_id")
            .agg(F.bool_or((F.col("order_date") > F.col("first_date")) &
                           (F.col("order_date") <= F.date_add("first_date", days))).alias("came_back")))
    how = "left" if include_never_kept else "inner"
    users = (first.join(back, "user_id", how)
             .where(F.date_add("first_date", days) <= F.lit(cfg.last_complete_month_end)))
    agg = users.groupBy(F.when(F.col("returned"), "Returned").otherwise("Kept").alias("first_order_experience")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("value").alias("_value"),
        F.count_if(F.coalesce(F.col("came_back"), F.lit(False))).alias("came_back_within_a_year"),
    )
    return agg.select(
        "first_order_experience",
        F.col("customers").cast("bigint").alias("customers"),
        ratio_round(F.col("_value"), F.col("customers"), 2).alias("avg_first_order_value"),
        F.col("came_back_within_a_year").cast("bigint").alias("came_back_within_a_year"),
        pct(F.col("came_back_within_a_year"), F.col("customers"), 1).alias("repeat_rate_pct"),
    )
