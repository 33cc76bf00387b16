"""Checks on the built layers: staging smoke test, mart grain, Type 2 integrity,
reconciliation, and the mixes a reviewer reads before trusting the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.functions.numeric import dsum, money, pct, ratio_round, rnd
from tillroll.operators.patterns import quantile_disc
from tillroll.operators.quality import grouped, tall


def _checks(agg: DataFrame, items: list[tuple[str, str]], kind: str = "bigint") -> DataFrame:
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("check_name"), F.col(col).cast(kind).alias("value")) for col, label in items
    ])).alias("_r")).select("_r.*")


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def _surplus(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.agg((F.count(key) - F.count_distinct(key)).alias(alias))


def mart_grain_checks(marts: dict[str, DataFrame]) -> DataFrame:
    """Row counts of every mart and surplus rows on their keys."""
    cust = marts["dim_customers"]
    parts = [
        _count(marts["dim_date"], "a"), _count(marts["dim_products"], "b"),
        _count(marts["dim_distribution_centers"], "c"), _count(cust, "d"),
        cust.agg(F.count_distinct("user_id").alias("e")), _count(marts["fact_order_items"], "f"),
        _count(marts["fact_sessions"], "g"), _count(marts["fact_inventory_snapshot"], "h"),
        _surplus(marts["fact_order_items"], "order_item_id", "i"), _surplus(marts["fact_sessions"], "session_id", "j"),
        _surplus(marts["dim_products"], "product_id", "k"), _surplus(cust, "customer_sk", "l"),
        cust.where(F.col("is_current")).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).agg(F.count(F.lit(1)).alias("m")),
    ]
    agg = reduce(lambda a, b: a.crossJoin(b), parts)
    return _checks(agg, [
        ("a", "dim_date"), ("b", "dim_products"), ("c", "dim_distribution_centers"),
        ("d", "dim_customers (all spells)"), ("e", "dim_customers (distinct customers)"), ("f", "fact_order_items"),
        ("g", "fact_sessions"), ("h", "fact_inventory_snapshot"),
        ("i", "duplicate fact_order_items.order_item_id"), ("j", "duplicate fact_sessions.session_id"),
        ("k", "duplicate dim_products.product_id"), ("l", "duplicate dim_customers.customer_sk"),
        ("m", "customers with more than one current row"),
    ])


def scd2_integrity(customers: DataFrame, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Overlaps, gaps, spells per customer and VIP churn in the Type 2 history.

    The windows are partitioned by customer over that customer's spells, at
    most one per month of history.
    """
    end = F.least(F.col("valid_to"), F.lit(cfg.as_of_date))
    w = Window.partitionBy("user_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    spells = customers.select("user_id", "segment", "is_current", end.alias("_end"), nxt.alias("_next"))
    vip = F.col("segment") == "VIP"
    per_user = spells.groupBy("user_id").agg(
        F.bool_or(vip).alias("_ever"),
        F.bool_or(vip & ~F.col("is_current")).alias("_former"),
        F.bool_or(vip & F.col("is_current")).alias("_now"),
    )
    agg = spells.agg(
        F.count_if(F.col("_next") <= F.col("_end")).alias("a"),
        F.count_if(F.col("_next").isNotNull() & (F.col("_next") != F.date_add("_end", 1))).alias("b"),
        rnd(F.count(F.lit(1)) / F.count_distinct("user_id"), 2).alias("c"),
    ).crossJoin(per_user.agg(F.count_if("_ever").alias("d"), F.count_if(F.col("_former") & ~F.col("_now")).alias("e")))
    return _checks(agg, [("a", "overlapping spells"), ("b", "gaps between spells"), ("c", "avg spells per customer"),
                         ("d", "customers who ever reached VIP"), ("e", "customers who were VIP but are not now")],
                   "double")


def mart_reconciliation(facts: DataFrame, staged_items: DataFrame, products: DataFrame,
                        current_customers: DataFrame) -> DataFrame:
    f = facts.agg(dsum("net_revenue").alias("_fr"), F.count(F.lit(1)).alias("_fn"))
    s = staged_items.agg(dsum("net_revenue").alias("_sr"), F.count(F.lit(1)).alias("_sn"))
    no_product = facts.join(products.select("product_id"), "product_id", "left_anti").agg(F.count(F.lit(1)).alias("c"))
    cust = current_customers.select(F.col("user_id").alias("_u"))
    no_customer = (facts.select("user_id").join(cust, F.col("user_id") == F.col("_u"), "left_anti")
                   .agg(F.count(F.lit(1)).alias("d")))
    agg = (f.crossJoin(s).crossJoin(no_product).crossJoin(no_customer)
           .select((F.col("_fr") - F.col("_sr")).alias("a"), (F.col("_fn") - F.col("_sn")).alias("b"), "c", "d"))
    return _checks(agg, [("a", "net revenue difference vs staging"), ("b", "item count difference vs staging"),
                         ("c", "fact items with no matching product"),
                         ("d", "fact items with no current customer row")], "double")


def segment_mix(current_customers: DataFrame) -> DataFrame:
    return current_customers.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), rnd(dsum("net_revenue_to_date"), 0).alias("lifetime_value"))


def discount_profile(items: DataFrame) -> DataFrame:
    d = F.col("discount_amount")
    agg = items.agg(F.count(F.lit(1)).alias("items"), F.count_if(d > 0).alias("items_below_list"),
                    F.count_if(d == 0).alias("items_at_list"),
                    F.sum(F.when(d > 0, money(d))).alias("_dsum"))
    n = F.col("items")
    return agg.select(
        n.cast("bigint").alias("items"),
        F.col("items_below_list").cast("bigint").alias("items_below_list"),
        pct(F.col("items_below_list"), n, 1).alias("pct_below_list"),
        F.col("items_at_list").cast("bigint").alias("items_at_list"),
        pct(F.col("items_at_list"), n, 1).alias("pct_at_list"),
        ratio_round(F.col("_dsum"), F.col("items_below_list"), 2).alias("avg_discount_where_discounted"),
    )


def customer_type_mix(items: DataFrame) -> DataFrame:
    net = items.where(F.col("is_net_sale") == F.lit(True))
    return net.groupBy("customer_type").agg(F.count(F.lit(1)).alias("items"),
                                            rnd(dsum("net_revenue"), 0).alias("net_revenue"))


def funnel_sanity(sessions: DataFrame, items: DataFrame) -> DataFrame:
    s = sessions.agg(F.count(F.lit(1)).alias("sessions"), F.count_if("reached_purchase").alias("_p"),
                     F.count_if("is_signed_in").alias("_s"), F.sum("items_purchased").alias("_ip"))
    f = items.agg(F.count(F.lit(1)).alias("_rows"))
    return s.crossJoin(f).select(
        F.col("sessions").cast("bigint").alias("sessions"),
        pct(F.col("_p"), F.col("sessions"), 2).alias("conversion_pct"),
        pct(F.col("_s"), F.col("sessions"), 1).alias("signed_in_pct"),
        (F.coalesce(F.col("_ip"), F.lit(0)) - F.col("_rows")).cast("bigint").alias("purchases_minus_fact_rows"),
    )


def stock_status_mix(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("stock_status").agg(F.count(F.lit(1)).alias("lines"),
                                                rnd(dsum("stock_value_at_cost"), 0).alias("stock_value_at_cost"))


def mart_validation_report(marts: dict[str, DataFrame], staged_items: DataFrame, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Grain, history, reconciliation and mixes as one (section, item, value, detail) report."""
    def checks(section, df):
        return df.select(F.lit(section).alias("section"), F.col("check_name").alias("item"),
                         F.col("value").cast("double").alias("value"), F.lit(None).cast("string").alias("detail"))

    facts, current = marts["fact_order_items"], marts["dim_customers_current"]
    parts = [
        checks("grain", mart_grain_checks(marts)),
        checks("scd2", scd2_integrity(marts["dim_customers"], cfg)),
        checks("reconciliation", mart_reconciliation(facts, staged_items, marts["dim_products"], current)),
        grouped("segment mix", segment_mix(current), F.col("segment"), F.col("customers"),
                F.format_string("lifetime value %.0f", F.col("lifetime_value"))),
        tall("discounts", discount_profile(facts), [("items", "items"), ("items_below_list", "items below list"),
                                                   ("pct_below_list", "% below list"),
                                                   ("avg_discount_where_discounted", "mean discount")]),
        grouped("customer type mix", customer_type_mix(facts), F.col("customer_type"), F.col("net_revenue")),
        tall("funnel", funnel_sanity(marts["fact_sessions"], facts),
             [("sessions", "sessions"), ("conversion_pct", "conversion %"), ("signed_in_pct", "signed in %"),
              ("purchases_minus_fact_rows", "purchase events minus fact rows")]),
        grouped("stock status mix", stock_status_mix(marts["fact_inventory_snapshot"]), F.col("stock_status"),
                F.col("lines")),
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("section", "item")


def staging_smoke_report(stg: dict[str, DataFrame], top_markets: int = 8) -> DataFrame:
    """Counts, markets, regions, channel mixes, mapping gaps, money totals,
    timeline share, delivery medians and stock of the staging layer."""
    parts = []
    for name, df in stg.items():
        parts.append(tall("row counts", _count(df, "n"), [("n", name)]))
    users, items, events = stg["stg_users"], stg["stg_order_items"], stg["stg_events"]
    markets = (users.groupBy("market").agg(F.count(F.lit(1)).alias("_n"))
               .orderBy(F.col("_n").desc(), "market").limit(top_markets))
    parts.append(grouped("top markets", markets, F.col("market"), F.col("_n")))
    parts.append(grouped("regions", users.groupBy("region").agg(F.count(F.lit(1)).alias("_n")), F.col("region"),
                         F.col("_n")))
    parts.append(grouped("signup channels", users.groupBy("signup_channel").agg(F.count(F.lit(1)).alias("_n")),
                         F.col("signup_channel"), F.col("_n")))
    parts.append(grouped("visit channels", events.groupBy("channel").agg(F.count(F.lit(1)).alias("_n")),
                         F.col("channel"), F.col("_n")))
    gaps = (users.agg(F.count_if(F.col("signup_channel") == "Unknown").alias("a"))
            .crossJoin(events.agg(F.count_if(F.col("channel") == "Unknown").alias("b"),
                                  F.count_if(F.col("funnel_step").isNull()).alias("c"))))
    parts.append(tall("mapping gaps", gaps, [("a", "unmapped signup channel"), ("b", "unmapped visit channel"),
                                             ("c", "unknown event type")]))
    money_agg = items.agg(
        rnd(dsum("gross_revenue"), 2).alias("gross"), rnd(dsum("net_revenue"), 2).alias("net"),
        rnd(dsum("gross_margin"), 2).alias("margin"),
        pct(dsum("gross_margin"), dsum("net_revenue"), 1).alias("margin_pct"),
        rnd(F.sum(F.when(F.col("is_cancelled"), money("sale_price"))), 2).alias("lost_cancel"),
        rnd(F.sum(F.when(F.col("is_returned"), money("sale_price"))), 2).alias("lost_return"),
        pct(F.count_if("has_valid_ship_timeline"), F.count(F.lit(1)), 1).alias("valid_share"),
    )
    orders = (items.where(F.col("is_net_sale") & F.col("order_id").isNotNull()).select("order_id").distinct().agg(F.count(F.lit(1)).alias("_o")))
    money_agg = money_agg.crossJoin(orders).withColumn("aov", ratio_round(F.col("net"), F.col("_o"), 2))
    parts.append(tall("money", money_agg, [("gross", "gross revenue"), ("net", "net revenue"),
                                           ("margin", "gross margin"), ("margin_pct", "margin %"),
                                           ("lost_cancel", "revenue lost to cancellation"),
                                           ("lost_return", "revenue lost to return"), ("aov", "average order value")]))
    parts.append(tall("fulfilment", money_agg, [("valid_share", "% lines with a valid ship timeline")]))
    m1 = quantile_disc(items, [], "hours_ship_to_delivery", 0.5, "v").select(
        F.lit("median hours ship to delivery").alias("item"), "v")
    m2 = quantile_disc(items, [], "days_delivered_to_return", 0.5, "v").select(
        F.lit("median days delivery to return").alias("item"), "v")
    parts.append(m1.unionByName(m2).select(F.lit("fulfilment").alias("section"), "item",
                                           F.col("v").cast("double").alias("value"),
                                           F.lit(None).cast("string").alias("detail")))
    stock = stg["stg_inventory_items"].agg(F.count_if("is_on_hand").alias("a"), F.count_if(~F.col("is_on_hand")).alias("b"))
    parts.append(tall("stock", stock, [("a", "units on hand"), ("b", "units sold")]))
    return reduce(DataFrame.unionByName, parts)
