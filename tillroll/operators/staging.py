"""Staging: the raw tables cleaned, de-duplicated and cut off at the as-of time.

Every function takes raw DataFrames and returns one cleaned DataFrame.  The
as-of cut-off is a literal, so it is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import AsOf, DEFAULT_AS_OF, as_of_ts_literal
from tillroll.functions.dates import days_between, hours_between, month_start
from tillroll.functions.labels import (
    clean_country,
    funnel_step,
    region_of,
    signup_channel,
    unknown_if_blank,
    visit_channel,
)
from tillroll.functions.numeric import money, pct, rnd
from tillroll.session import sent_if_few


def as_of_filter(df: DataFrame, ts_col: str = "created_at", cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Keep rows created at or before the as-of time; NULL times drop out."""
    return df.where(F.col(ts_col) <= as_of_ts_literal(cfg))


def _first_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple.

    A single ``min`` over a struct keeps every column from the same row and
    aggregates partially before the shuffle, so a repeated key costs nothing.
    """
    payload = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(
        F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload])).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in payload])


def without_copies(df: DataFrame, key: str) -> DataFrame:
    """``df.distinct()`` for a large table in which equal rows share a ``key`` and most keys come once.

    Keys are counted first, so that only rows whose key comes again are held in
    memory and shuffled; the others stay as they lie.
    """
    again = sent_if_few(df.groupBy(F.col(key).alias("_again")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_again"))
    same = F.col(key).eqNullSafe(F.col("_again"))
    return df.join(again, same, "left_anti").unionByName(df.join(again, same, "left_semi").distinct())


USER_COLUMNS = ("id", "age", "gender", "state", "city", "postal_code", "country", "latitude", "longitude", "traffic_source",
                "created_at")


def user_version_order() -> list[Column]:
    """Of an id's differing rows the one that comes first stays: the latest signup, then the smallest city."""
    return [
        -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("created_at")),
        F.col("city").isNull(),
        F.col("city"),
    ]


def stg_users(users: DataFrame, cfg: AsOf = DEFAULT_AS_OF, min_market: int = 50) -> DataFrame:
    # Personal details are dropped before anything else, so they are never read.
    u = as_of_filter(users, "created_at", cfg).select(*USER_COLUMNS)
    u = _first_per_key(u, "id", user_version_order())
    channel, paid = signup_channel(F.col("traffic_source"))
    cleaned = u.select(
        F.col("id").alias("user_id"),
        "age",
        unknown_if_blank(F.col("gender")).alias("gender"),
        clean_country(F.col("country")).alias("country"),
        "state", "city", "postal_code", "latitude", "longitude",
        F.col("created_at").alias("signup_ts"),
        F.to_date("created_at").alias("signup_date"),
        month_start(F.to_date("created_at")).alias("signup_cohort_month"),
        channel.alias("signup_channel"),
        paid.alias("signup_channel_is_paid"),
    )
    # Countries are few; the per-country count is a small aggregate joined back.
    sizes = cleaned.groupBy("country").agg(F.count(F.lit(1)).alias("_country_users"))
    return (cleaned.join(sizes, "country")
            .withColumn("market", F.when(F.col("_country_users") < min_market, F.lit("Other")).otherwise(F.col("country")))
            .withColumn("region", region_of(F.col("country")))
            .select("user_id", "age", "gender", "country", "state", "city", "postal_code", "latitude", "longitude",
                    "signup_ts", "signup_date", "signup_cohort_month", "signup_channel", "signup_channel_is_paid",
                    "market", "region"))


def stg_products(products: DataFrame) -> DataFrame:
    retail, cost = money("retail_price"), money("cost")
    return products.select(
        F.col("id").alias("product_id"),
        unknown_if_blank(F.col("name")).alias("product_name"),
        unknown_if_blank(F.col("category")).alias("category"),
        unknown_if_blank(F.col("brand")).alias("brand"),
        unknown_if_blank(F.col("department")).alias("department"),
        "sku",
        F.col("cost").alias("list_cost"),
        "retail_price",
        rnd(retail - cost, 2).alias("list_margin_amount"),
        pct(retail - cost, retail, 1).alias("list_margin_pct"),
        "distribution_center_id",
        (F.col("retail_price") < 1).alias("is_price_suspect"),
        (F.col("category").isNull() | F.col("brand").isNull()).alias("has_missing_attributes"),
    )


def stg_distribution_centers(dcs: DataFrame) -> DataFrame:
    name = F.col("name")
    return dcs.select(
        F.col("id").alias("distribution_center_id"),
        name.alias("distribution_center_name"),
        F.nullif(F.regexp_extract(name, r"^(.*)\s\S+\s*$", 1), F.lit("")).alias("dc_city"),
        F.nullif(F.regexp_extract(name, r"(\S+)\s*$", 1), F.lit("")).alias("dc_state"),
        "latitude", "longitude",
        F.col("distribution_center_geom").alias("dc_geom"),
    )


def stg_inventory_items(inventory: DataFrame, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    inv = as_of_filter(inventory, "created_at", cfg)
    as_of_ts = as_of_ts_literal(cfg)
    return inv.select(
        F.col("id").alias("inventory_item_id"),
        "product_id",
        F.col("created_at").alias("stocked_ts"),
        F.to_date("created_at").alias("stocked_date"),
        F.col("sold_at").alias("sold_ts"),
        F.to_date("sold_at").alias("sold_date"),
        F.col("cost").alias("unit_cost"),
        F.col("product_distribution_center_id").alias("distribution_center_id"),
        (F.col("sold_at").isNull() | (F.col("sold_at") > as_of_ts)).alias("is_on_hand"),
        days_between(F.to_date("created_at"), F.lit(cfg.as_of_date)).alias("days_in_stock"),
    )


def stg_orders(orders: DataFrame, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    o = as_of_filter(orders, "created_at", cfg)
    return o.select(
        "order_id", "user_id",
        F.col("status").alias("order_status"),
        F.col("created_at").alias("order_ts"),
        F.to_date("created_at").alias("order_date"),
        month_start(F.to_date("created_at")).alias("order_month"),
        "shipped_at", "delivered_at", "returned_at",
        F.col("num_of_item").alias("header_item_count"),
        (F.col("status") == "Cancelled").alias("is_cancelled"),
        (F.col("status") == "Returned").alias("is_returned"),
    )


STG_ORDER_ITEM_COLUMNS = [
    "order_item_id", "order_id", "user_id", "product_id", "inventory_item_id", "distribution_center_id",
    "item_status", "order_ts", "order_date", "order_month", "shipped_at", "delivered_at", "returned_at",
    "sale_price", "unit_cost", "is_cancelled", "is_returned", "is_net_sale", "gross_revenue", "net_revenue",
    "gross_margin", "discount_amount", "has_valid_ship_timeline", "hours_order_to_ship",
    "hours_ship_to_delivery", "hours_order_to_delivery", "days_delivered_to_return",
]


def stg_order_items(order_items: DataFrame, units: DataFrame, products: DataFrame,
                    cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Order lines with the line-status money rules.

    ``units`` is ``stg_inventory_items`` and ``products`` is ``stg_products``.
    Repeated deliveries of a line are exact copies (same id, all columns
    equal), so removing repeated rows leaves one row per id; ``distinct`` is a
    hash aggregate that drops copies map-side before the shuffle.
    """
    items = as_of_filter(order_items, "created_at", cfg).distinct()
    u = units.select(F.col("inventory_item_id").alias("_unit_id"), F.col("unit_cost").alias("_unit_cost"),
                     F.col("distribution_center_id"))
    p = products.select(F.col("product_id").alias("_product_id"), F.col("list_cost").alias("_list_cost"),
                        F.col("retail_price").alias("_retail"))
    joined = (items.join(u, items["inventory_item_id"] == u["_unit_id"], "left")
              .join(p, items["product_id"] == p["_product_id"], "left"))

    status = F.col("status")
    cancelled = status == "Cancelled"
    returned = status == "Returned"
    price = money("sale_price")
    unit_cost = F.coalesce(F.col("_unit_cost"), F.col("_list_cost"))
    created, shipped, delivered = F.col("created_at"), F.col("shipped_at"), F.col("delivered_at")
    zero = F.lit(0.0)
    return joined.select(
        F.col("id").alias("order_item_id"),
        "order_id", "user_id", "product_id", "inventory_item_id", "distribution_center_id",
        status.alias("item_status"),
        created.alias("order_ts"),
        F.to_date(created).alias("order_date"),
        month_start(F.to_date(created)).alias("order_month"),
        "shipped_at", "delivered_at", "returned_at",
        "sale_price",
        unit_cost.alias("unit_cost"),
        cancelled.alias("is_cancelled"),
        returned.alias("is_returned"),
        (~(cancelled | returned)).alias("is_net_sale"),
        F.when(cancelled, zero).otherwise(F.col("sale_price")).alias("gross_revenue"),
        F.when(cancelled | returned, zero).otherwise(F.col("sale_price")).alias("net_revenue"),
        F.when(cancelled | returned, zero).otherwise(rnd(price - money(unit_cost), 2)).alias("gross_margin"),
        rnd(money("_retail") - price, 2).alias("discount_amount"),
        (shipped.isNull() | (shipped >= created)).alias("has_valid_ship_timeline"),
        F.when(shipped >= created, hours_between(created, shipped)).alias("hours_order_to_ship"),
        F.when(delivered >= shipped, hours_between(shipped, delivered)).alias("hours_ship_to_delivery"),
        F.when((delivered >= created) & (shipped >= created), hours_between(created, delivered)).alias("hours_order_to_delivery"),
        F.when(delivered.isNotNull() & F.col("returned_at").isNotNull(),
               F.timestamp_diff("DAY", delivered, F.col("returned_at")).cast("bigint")).alias("days_delivered_to_return"),
    )


SESSION_EVENT_COLUMNS = ("id", "user_id", "session_id", "sequence_number", "created_at", "city", "state", "browser",
                         "traffic_source", "event_type")


def stg_events(events: DataFrame, cfg: AsOf = DEFAULT_AS_OF, for_sessions: bool = False) -> DataFrame:
    """Clickstream events; repeated deliveries of an event are exact copies and count once.

    The IP address is never read.  ``for_sessions`` keeps only the columns the
    session fact needs, so the long URIs are not read or shuffled either.
    """
    keep = SESSION_EVENT_COLUMNS if for_sessions else [c for c in events.columns if c != "ip_address"]
    return clean_events(without_copies(as_of_filter(events.select(*keep), "created_at", cfg), "id"))


def clean_events(e: DataFrame) -> DataFrame:
    """Event columns of ``stg_events`` for already filtered, de-duplicated rows."""
    channel, paid = visit_channel(F.col("traffic_source"))
    return e.select(
        F.col("id").alias("event_id"),
        "user_id", "session_id", "sequence_number",
        F.col("created_at").alias("event_ts"),
        F.to_date("created_at").alias("event_date"),
        month_start(F.to_date("created_at")).alias("event_month"),
        "event_type",
        funnel_step(F.col("event_type")).alias("funnel_step"),
        channel.alias("channel"),
        paid.alias("channel_is_paid"),
        "browser", "city", "state",
        *[c for c in ("postal_code", "uri") if c in e.columns],
        F.col("user_id").isNotNull().alias("is_signed_in"),
    )
