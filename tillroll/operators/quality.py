"""Source data quality: 36 checks on the raw tables, a raw profile and a ship-timing diagnosis.

Every check returns rows of ``(check_name, severity, failing_rows, note)``.
Checks only report: a failing check never stops a run.  Checks over the same
table are fused into one aggregate, so each raw table is scanned a few times,
not once per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import AsOf, DEFAULT_AS_OF, as_of_ts_literal
from tillroll.functions.labels import COUNTRY_ALIASES
from tillroll.operators.patterns import quantile_disc

BLOCKER, WATCH, INFO = "BLOCKER", "WATCH", "INFO"
SEVERITY_ORDER = {BLOCKER: 1, WATCH: 2, INFO: 3}


def _rows(agg: DataFrame, checks: list[tuple[str, str, str, str]]) -> DataFrame:
    """Unpivot a one-row aggregate: ``checks`` holds (column, check name, severity, note)."""
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.lit(sev).alias("severity"),
                 F.col(col).cast("bigint").alias("failing_rows"), F.lit(note).alias("note"))
        for col, name, sev, note in checks])).alias("_r")).select("_r.*")


def _keys(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct().withColumn(f"{alias}_hit", F.lit(True))


def dq_referential(raw) -> DataFrame:
    items = raw.order_items.select("order_id", "user_id", "product_id", "inventory_item_id")
    joined = items
    for df, key, alias, col in [(raw.order_headers, "order_id", "_o", "order_id"), (raw.users, "id", "_u", "user_id"),
                                (raw.products, "id", "_p", "product_id"),
                                (raw.inventory_items, "id", "_i", "inventory_item_id")]:
        keys = _keys(df, key, alias)
        joined = joined.join(keys, joined[col] == keys[alias], "left")
    item_agg = joined.agg(*[F.count_if(F.col(f"{a}_hit").isNull()).alias(a) for a in ("_o", "_u", "_p", "_i")])
    dcs = _keys(raw.distribution_centers, "id", "_d")
    prod = raw.products.select("distribution_center_id")
    prod_agg = prod.join(dcs, prod["distribution_center_id"] == dcs["_d"], "left").agg(
        F.count_if(F.col("_d_hit").isNull()).alias("_pd"))
    ev_agg = raw.web_events.agg(F.count_if(F.col("user_id").isNull()).alias("_anon"))
    agg = item_agg.crossJoin(prod_agg).crossJoin(ev_agg)
    return _rows(agg, [
        ("_o", "orphan: order_item without order", BLOCKER, "order_items.order_id not in order_headers"),
        ("_u", "orphan: order_item without user", BLOCKER, "order_items.user_id not in users"),
        ("_p", "orphan: order_item without product", BLOCKER, "order_items.product_id not in products"),
        ("_i", "orphan: order_item without inventory unit", BLOCKER,
         "order_items.inventory_item_id not in inventory_items"),
        ("_pd", "orphan: product without distribution center", WATCH,
         "products.distribution_center_id not in distribution_centers"),
        ("_anon", "events with no user_id", INFO, "anonymous browsing; expected for visitors not signed in"),
    ])


def _repeated_keys(df: DataFrame, key: str, alias: str) -> DataFrame:
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).alias(alias)))


def dq_unique_keys(raw) -> DataFrame:
    parts = [_repeated_keys(raw.users, "id", "_u"), _repeated_keys(raw.order_headers, "order_id", "_o"),
             _repeated_keys(raw.order_items, "id", "_i"), _repeated_keys(raw.products, "id", "_p"),
             _repeated_keys(raw.inventory_items, "id", "_v"),
             _repeated_keys(raw.order_items, "inventory_item_id", "_s")]
    agg = reduce(lambda a, b: a.crossJoin(b), parts)
    return _rows(agg, [
        ("_u", "duplicate key: users.id", BLOCKER, "distinct ids held by more than one row"),
        ("_o", "duplicate key: order_headers.order_id", BLOCKER, "distinct ids held by more than one row"),
        ("_i", "duplicate key: order_items.id", BLOCKER, "distinct ids held by more than one row"),
        ("_p", "duplicate key: products.id", BLOCKER, "distinct ids held by more than one row"),
        ("_v", "duplicate key: inventory_items.id", BLOCKER, "distinct ids held by more than one row"),
        ("_s", "inventory unit sold more than once", BLOCKER, "inventory_item_id on several order_items rows"),
    ])


def dq_header_lines(raw) -> DataFrame:
    headers = raw.order_headers.select("order_id", F.col("status").alias("_hstatus"), "num_of_item")
    lines = raw.order_items.select(F.col("order_id").alias("_oid"), F.col("status").alias("_lstatus"))
    per_order = (headers.select("order_id", "_hstatus")
                 .join(lines, F.col("order_id") == F.col("_oid"))
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"),
                                          F.bool_or(F.col("_lstatus") == F.col("_hstatus")).alias("_any_same")))
    joined = headers.join(per_order, "order_id", "left")
    agg = joined.agg(
        F.count_if(F.col("num_of_item") != F.coalesce(F.col("_lines"), F.lit(0))).alias("_count"),
        F.count_if((F.col("_lines") > 0) & ~F.coalesce(F.col("_any_same"), F.lit(False))).alias("_status"),
    )
    return _rows(agg, [
        ("_count", "order.num_of_item disagrees with line count", WATCH, "header item count against order_items rows"),
        ("_status", "order status disagrees with all its line statuses", WATCH,
         "no line carries the header status; revenue follows the line status"),
    ])


def dq_timestamps(raw) -> DataFrame:
    i = raw.order_items
    created, shipped, delivered, returned, status = (F.col("created_at"), F.col("shipped_at"), F.col("delivered_at"),
                                                     F.col("returned_at"), F.col("status"))
    item_agg = i.agg(
        F.count_if(shipped < created).alias("_a"),
        F.count_if(delivered < shipped).alias("_b"),
        F.count_if(returned < delivered).alias("_c"),
        F.count_if((status == "Returned") & returned.isNull()).alias("_d"),
        F.count_if(returned.isNotNull() & (status != "Returned")).alias("_e"),
        F.count_if((status == "Cancelled") & shipped.isNotNull()).alias("_f"),
    )
    inv_agg = raw.inventory_items.agg(F.count_if(F.col("sold_at") < F.col("created_at")).alias("_g"))
    return _rows(item_agg.crossJoin(inv_agg), [
        ("_a", "shipped before ordered", BLOCKER, "shipped_at earlier than created_at"),
        ("_b", "delivered before shipped", BLOCKER, "delivered_at earlier than shipped_at"),
        ("_c", "returned before delivered", WATCH, "returned_at earlier than delivered_at"),
        ("_d", "status Returned but no returned_at", WATCH, "return without a return time"),
        ("_e", "returned_at set but status is not Returned", WATCH, "return time on a line not returned"),
        ("_f", "status Cancelled but shipped anyway", WATCH, "cancelled line with a ship time"),
        ("_g", "stock unit sold before it arrived", WATCH, "inventory_items.sold_at earlier than created_at"),
    ])


def dq_future_rows(raw, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    ts = as_of_ts_literal(cfg)
    future = raw.order_items.where(F.col("created_at") > ts).select("order_id")
    keys = _keys(raw.order_headers, "order_id", "_o")
    item_agg = future.join(keys, future["order_id"] == keys["_o"], "left").agg(
        F.count(F.lit(1)).alias("_items"), F.count_if(F.col("_o_hit").isNull()).alias("_orphans"))
    ev_agg = raw.web_events.agg(F.count_if(F.col("created_at") > ts).alias("_events"))
    return _rows(item_agg.crossJoin(ev_agg), [
        ("_items", "future-dated order_items", BLOCKER, "created after the as-of time; excluded by staging"),
        ("_events", "future-dated events", BLOCKER, "created after the as-of time; excluded by staging"),
        ("_orphans", "future-dated order_items without a parent order", INFO, "future lines whose order is missing"),
    ])


def dq_money(raw) -> DataFrame:
    items = raw.order_items.select("product_id", "sale_price")
    prices = raw.products.select(F.col("id").alias("_pid"), F.col("retail_price").alias("_retail"))
    item_agg = items.join(prices, items["product_id"] == prices["_pid"], "left").agg(
        F.count_if(F.col("sale_price") <= 0).alias("_a"),
        F.count_if(F.col("sale_price") > 2 * F.col("_retail")).alias("_e"),
    )
    p = raw.products
    prod_agg = p.agg(
        F.count_if(F.col("retail_price") < 1).alias("_b"),
        F.count_if(F.col("cost") > F.col("retail_price")).alias("_c"),
        F.count_if(F.col("cost").isNull() | (F.col("cost") == 0)).alias("_d"),
    )
    return _rows(item_agg.crossJoin(prod_agg), [
        ("_a", "sale_price is zero or negative", BLOCKER, "order_items.sale_price <= 0"),
        ("_b", "product retail_price under $1", WATCH, "suspect list price; flagged in staging"),
        ("_c", "product cost above retail price", WATCH, "negative list margin"),
        ("_d", "product cost is null or zero", WATCH, "margin falls back or is unknown"),
        ("_e", "sale_price more than double retail price", WATCH, "order_items priced above twice list"),
    ])


def dq_dimension_drift(raw) -> DataFrame:
    inv = raw.inventory_items.select("product_id", "product_category", "product_brand", "product_department")
    p = raw.products.select(F.col("id").alias("_pid"), "category", "brand", "department")
    agg = inv.join(p, inv["product_id"] == p["_pid"]).agg(F.count_if(
        (F.col("product_category") != F.col("category")) | (F.col("product_brand") != F.col("brand"))
        | (F.col("product_department") != F.col("department"))).alias("_drift"))
    return _rows(agg, [("_drift", "inventory_items product details disagree with products", WATCH,
                        "copied category, brand or department differs; staging uses the catalogue")])


def dq_country_values(raw, min_market: int = 50) -> DataFrame:
    users = raw.users
    aliases = users.agg(F.count_if(F.col("country").isin(list(COUNTRY_ALIASES))).alias("_alias"))
    small = (users.groupBy("country").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") < min_market)
             .agg(F.count(F.lit(1)).alias("_small")))
    return _rows(aliases.crossJoin(small), [
        ("_alias", "country values needing cleanup", WATCH, "local spellings mapped to English names in staging"),
        ("_small", "countries with under 50 customers", INFO, "grouped into market Other"),
    ])


def dq_null_dimensions(raw) -> DataFrame:
    p = raw.products.agg(F.count_if(F.col("category").isNull() | F.col("brand").isNull()).alias("_p"))
    u = raw.users.agg(F.count_if(F.col("country").isNull()).alias("_u"))
    e = raw.web_events.agg(F.count_if(F.col("session_id").isNull()).alias("_e"))
    return _rows(p.crossJoin(u).crossJoin(e), [
        ("_p", "products with null category or brand", WATCH, "shown as Unknown in reports"),
        ("_u", "users with null country", WATCH, "shown as Unknown in reports"),
        ("_e", "events with null session_id", WATCH, "grouped into one session"),
    ])


def dq_purchase_tieout(raw) -> DataFrame:
    ev = raw.web_events.agg(F.count_if(F.col("event_type") == "purchase").alias("_purchases"))
    it = raw.order_items.agg(F.count(F.lit(1)).alias("_items"))
    agg = ev.crossJoin(it).select((F.col("_purchases") - F.col("_items")).alias("_diff"))
    return _rows(agg, [("_diff", "purchase events vs order_items rows", INFO,
                        "purchase events minus order line rows; signed")])


def data_quality_report(raw, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """All 36 checks, ordered by severity, then failing rows descending, then name."""
    parts = [dq_referential(raw), dq_unique_keys(raw), dq_header_lines(raw), dq_timestamps(raw),
             dq_future_rows(raw, cfg), dq_money(raw), dq_dimension_drift(raw), dq_country_values(raw),
             dq_null_dimensions(raw), dq_purchase_tieout(raw)]
    return order_report(reduce(DataFrame.unionByName, parts))


def order_report(report: DataFrame) -> DataFrame:
    sev = F.when(F.col("severity") == BLOCKER, 1).when(F.col("severity") == WATCH, 2).otherwise(3)
    return report.orderBy(sev, F.col("failing_rows").desc(), "check_name")


# Tall reports -----------------------------------------------------------------

def tall(section: str, agg: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    """Unpivot a one-row aggregate into (section, item, value, detail)."""
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(section).alias("section"), F.lit(label).alias("item"),
                 F.col(col).cast("double").alias("value"), F.lit(None).cast("string").alias("detail"))
        for col, label in items])).alias("_r")).select("_r.*")


def grouped(section: str, df: DataFrame, key: F.Column, value: F.Column, detail: F.Column | None = None) -> DataFrame:
    """One report row per value of ``key``."""
    return df.select(F.lit(section).alias("section"), F.coalesce(key.cast("string"), F.lit("NULL")).alias("item"),
                     value.cast("double").alias("value"),
                     (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))


def profile_raw(raw, cfg: AsOf = DEFAULT_AS_OF, top_countries: int = 15) -> DataFrame:
    """Row counts, date ranges, future rows, value frequencies, catalogue ranges,
    centre list and top countries of the raw layer as one tall report."""
    ts = as_of_ts_literal(cfg)
    parts = []
    for name in ("users", "order_headers", "order_items", "products", "inventory_items", "distribution_centers",
                 "web_events"):
        df = raw.table(name)
        if "created_at" in df.columns:
            agg = df.agg(F.count(F.lit(1)).alias("rows"),
                         F.min("created_at").cast("string").alias("first"),
                         F.max("created_at").cast("string").alias("last"),
                         F.count_if(F.col("created_at") > ts).alias("future"))
            parts.append(agg.select(F.explode(F.array(
                F.struct(F.lit("row counts").alias("section"), F.lit(name).alias("item"),
                         F.col("rows").cast("double").alias("value"), F.lit(None).cast("string").alias("detail")),
                F.struct(F.lit("date ranges").alias("section"), F.lit(name).alias("item"),
                         F.lit(None).cast("double").alias("value"),
                         F.concat_ws(" to ", "first", "last").alias("detail")),
                F.struct(F.lit("future rows").alias("section"), F.lit(name).alias("item"),
                         F.col("future").cast("double").alias("value"), F.lit(None).cast("string").alias("detail")),
            )).alias("_r")).select("_r.*"))
        else:
            parts.append(tall("row counts", df.agg(F.count(F.lit(1)).alias("rows")), [("rows", name)]))
    last_past = raw.order_headers.where(F.col("created_at") <= ts).agg(F.max("created_at").cast("string").alias("d"))
    parts.append(last_past.select(F.lit("date ranges").alias("section"), F.lit("last past order").alias("item"),
                                  F.lit(None).cast("double").alias("value"), F.col("d").alias("detail")))
    for section, df, col in [("order status", raw.order_headers, "status"), ("line status", raw.order_items, "status"),
                             ("event type", raw.web_events, "event_type"),
                             ("signup channel", raw.users, "traffic_source"),
                             ("visit channel", raw.web_events, "traffic_source"),
                             ("department", raw.products, "department"), ("category", raw.products, "category")]:
        counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped(section, counts, F.col(col), F.col("_n")))
    p = raw.products
    cat = p.agg(F.count_distinct("brand").alias("brands"), F.count_distinct("category").alias("categories"),
                F.min("retail_price").alias("min_price"), F.max("retail_price").alias("max_price"),
                (F.lit(100.0) * F.try_divide(F.sum(F.col("retail_price") - F.col("cost")), F.sum("retail_price")))
                .alias("list_margin_pct"))
    parts.append(tall("catalogue", cat, [("brands", "distinct brands"), ("categories", "distinct categories"),
                                         ("min_price", "lowest retail price"), ("max_price", "highest retail price"),
                                         ("list_margin_pct", "list margin %")]))
    parts.append(grouped("centres", raw.distribution_centers, F.col("name"), F.col("id")))
    countries = (raw.users.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
                 .orderBy(F.col("_n").desc(), F.col("country")).limit(top_countries))
    parts.append(grouped("top countries", countries, F.col("country"), F.col("_n")))
    return reduce(DataFrame.unionByName, parts)


def ship_timing_investigation(raw, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Why lines ship before they are ordered: lag buckets, invalid share by status,
    year and the product's home centre, delivery legs on invalid rows, and medians
    on valid rows."""
    ts = as_of_ts_literal(cfg)
    items = raw.order_items.where((F.col("created_at") <= ts) & F.col("shipped_at").isNotNull())
    products = raw.products.select(F.col("id").alias("product_id"), F.col("distribution_center_id").alias("_home"))
    lines = items.join(products, "product_id", "left").withColumn(
        "_lag", F.timestamp_diff("HOUR", F.col("created_at"), F.col("shipped_at")))
    lag = F.col("_lag")
    bucket = (F.when(lag >= 0, "1. on time or later").when(lag >= -1, "2. up to 1 hour early")
              .when(lag >= -24, "3. up to a day early").when(lag >= -168, "4. up to a week early")
              .otherwise("5. more than a week early"))
    invalid = lag < 0
    parts = [grouped("lag buckets", lines.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n")),
                     F.col("_b"), F.col("_n"))]
    for section, key in [("invalid share by status", F.col("status")),
                         ("invalid share by year", F.year("created_at")),
                         ("invalid share by home centre", F.col("_home"))]:
        g = lines.groupBy(key.alias("_k")).agg(F.count_if(invalid).alias("_bad"), F.count(F.lit(1)).alias("_n"))
        parts.append(grouped(section, g, F.col("_k"),
                             F.round(F.lit(100.0) * F.col("_bad") / F.col("_n"), 1),
                             F.format_string("%d of %d", F.col("_bad"), F.col("_n"))))
    bad = lines.where(invalid)
    legs = bad.agg(F.count(F.lit(1)).alias("invalid"),
                   F.count_if(F.col("delivered_at") >= F.col("shipped_at")).alias("sound_ship_to_delivery"),
                   F.count_if(F.col("delivered_at") >= F.col("created_at")).alias("sound_order_to_delivery"))
    parts.append(tall("invalid rows", legs, [("invalid", "invalid lines"),
                                             ("sound_ship_to_delivery", "delivery after ship"),
                                             ("sound_order_to_delivery", "delivery after order")]))
    good = lines.where(~invalid).withColumn(
        "_o2s", lag).withColumn("_s2d", F.when(F.col("delivered_at") >= F.col("shipped_at"),
                                               F.timestamp_diff("HOUR", F.col("shipped_at"), F.col("delivered_at"))))
    m1 = quantile_disc(good, [], "_o2s", 0.5, "v").select(F.lit("median hours order to ship").alias("item"), "v")
    m2 = quantile_disc(good, [], "_s2d", 0.5, "v").select(F.lit("median hours ship to delivery").alias("item"), "v")
    parts.append(m1.unionByName(m2).select(F.lit("valid rows").alias("section"), "item",
                                           F.col("v").cast("double").alias("value"),
                                           F.lit(None).cast("string").alias("detail")))
    return reduce(DataFrame.unionByName, parts)
