"""Hand-computed cases for staging, the item fact, sessions and the stock snapshot.

All rows are made up for the tests.
"""

import datetime as dt

from tests.builders import FakeRaw, ts
from tillroll import session
from tillroll.config import AsOf
from tillroll.operators import facts, quality, staging
from tillroll.operators.dimensions import dim_products


def _items(spark, raw_tables):
    units = staging.stg_inventory_items(raw_tables.inventory_items)
    products = staging.stg_products(raw_tables.products)
    return staging.stg_order_items(raw_tables.order_items, units, products)


def test_line_status_money_rules(spark):
    product = {"id": 1, "cost": 40.0, "retail_price": 120.0, "category": "Jeans", "brand": "B"}
    lines = [{"id": i, "order_id": i, "user_id": 1, "product_id": 1, "status": s, "sale_price": 100.0,
              "created_at": ts("2025-01-01 10:00:00")} for i, s in enumerate(["Complete", "Returned", "Cancelled"])]
    lines.append(dict(lines[0]))  # an exact repeated delivery of line 0
    raw_tables = FakeRaw(spark, products=[product], order_items=lines)
    fact = facts.fact_order_items(_items(spark, raw_tables))
    got = {r["item_status"]: r for r in fact.collect()}
    assert fact.count() == 3
    assert (got["Complete"]["gross_revenue"], got["Complete"]["net_revenue"], got["Complete"]["gross_margin"]) == (100, 100, 60)
    assert (got["Returned"]["gross_revenue"], got["Returned"]["net_revenue"], got["Returned"]["gross_margin"]) == (100, 0, 0)
    assert (got["Cancelled"]["gross_revenue"], got["Cancelled"]["net_revenue"], got["Cancelled"]["gross_margin"]) == (0, 0, 0)
    assert got["Returned"]["margin_lost_to_return"] == 60
    assert got["Cancelled"]["revenue_lost_to_cancellation"] == 100
    assert got["Complete"]["discount_amount"] == 20


def test_ship_before_order_is_invalid_but_lag_zero(spark):
    line = {"id": 1, "order_id": 1, "user_id": 1, "product_id": 1, "status": "Shipped", "sale_price": 10.0,
            "created_at": ts("2025-01-01 10:10:00"), "shipped_at": ts("2025-01-01 09:40:00")}
    raw_tables = FakeRaw(spark, products=[{"id": 1, "cost": 1.0, "retail_price": 10.0}], order_items=[line])
    row = _items(spark, raw_tables).first()
    assert row["has_valid_ship_timeline"] is False and row["hours_order_to_ship"] is None
    checks = {r["check_name"]: r["failing_rows"] for r in quality.dq_timestamps(raw_tables).collect()}
    assert checks["shipped before ordered"] == 1
    report = {r["item"]: r["value"] for r in quality.ship_timing_investigation(raw_tables).collect()
              if r["section"] == "lag buckets"}
    assert report == {"1. on time or later": 1.0}


def test_centre_name_split(spark):
    raw_tables = FakeRaw(spark, distribution_centers=[
        {"id": 1, "name": "Port Town ST"}, {"id": 2, "name": "Solo"}, {"id": 3, "name": "Kestrel Point  LA"}])
    got = {r["distribution_center_id"]: (r["dc_city"], r["dc_state"])
           for r in staging.stg_distribution_centers(raw_tables.distribution_centers).collect()}
    assert got == {1: ("Port Town", "ST"), 2: (None, "Solo"), 3: ("Kestrel Point ", "LA")}


def test_order_sequence_skips_cancelled_orders(spark):
    lines = [
        {"id": 1, "order_id": 10, "user_id": 7, "product_id": 1, "status": "Cancelled", "sale_price": 5.0,
         "created_at": ts("2025-01-01 10:00:00")},
        {"id": 2, "order_id": 11, "user_id": 7, "product_id": 1, "status": "Complete", "sale_price": 5.0,
         "created_at": ts("2025-02-01 10:00:00")},
    ]
    raw_tables = FakeRaw(spark, products=[{"id": 1, "cost": 1.0, "retail_price": 10.0}], order_items=lines)
    fact = {r["order_item_id"]: r for r in facts.fact_order_items(_items(spark, raw_tables)).collect()}
    assert (fact[1]["customer_order_seq"], fact[1]["customer_type"]) == (None, "Cancelled")
    assert (fact[2]["customer_order_seq"], fact[2]["customer_type"], fact[2]["is_first_order"]) == (1, "New", True)


def test_orders_are_numbered_per_customer(spark):
    lines = [{"id": i, "order_id": 100 + i // 2, "user_id": (1 if i % 3 else None) if i < 60 else i % 5,
              "product_id": 1, "status": "Complete" if i % 7 else "Cancelled", "sale_price": 5.0,
              "created_at": ts(f"2025-01-{1 + i % 28:02d} 10:00:00")} for i in range(120)]
    raw_tables = FakeRaw(spark, products=[{"id": 1, "cost": 1.0, "retail_price": 10.0}], order_items=lines)
    items = _items(spark, raw_tables)
    numbered = {(r["user_id"], r["order_id"]): r["customer_order_seq"] for r in facts.order_sequence(items).collect()}
    by_user = {}
    for r in facts.live_orders(items).collect():
        by_user.setdefault(r["user_id"], []).append((r["_live_date"], r["order_id"]))
    assert numbered == {(u, o): n for u, orders in by_user.items() for n, (_, o) in enumerate(sorted(orders), 1)}


def test_session_with_three_purchases(spark):
    events = [{"id": i, "session_id": "s1", "user_id": 3, "sequence_number": i, "event_type": t,
               "traffic_source": "Email", "created_at": ts(f"2025-01-01 10:0{i}:00")}
              for i, t in enumerate(["home", "cart", "purchase", "purchase", "purchase"])]
    events.append(dict(events[2]))  # repeated delivery
    raw_tables = FakeRaw(spark, web_events=events)
    row = facts.fact_sessions(staging.stg_events(raw_tables.web_events)).first()
    assert (row["converted"], row["items_purchased"], row["event_count"], row["channel"]) == (1, 3, 5, "Email")
    assert row["session_seconds"] == 240


def test_events_that_came_once_are_not_shuffled(spark, monkeypatch):
    events = [{"id": i, "session_id": f"s{i % 7}", "uri": None if i % 5 else "/", "created_at": ts("2025-01-01 10:00:00")} for i in range(60)]
    web_events = FakeRaw(spark, web_events=events + events[:20] + events[:3]).web_events
    staged = staging.stg_events(web_events)
    assert sorted(r.event_id for r in staged.collect()) == list(range(60))
    assert "BroadcastHashJoin" in (plan := staged._jdf.queryExecution().executedPlan().toString()) and "LeftAnti, BuildRight" in plan
    monkeypatch.setattr(session, "FEW_KEYS", 2)
    assert sorted(r.event_id for r in staging.stg_events(web_events).collect()) == list(range(60))


def test_stock_status_rules(spark):
    cases = [(0, 5), (3, None), (1, 9), (14, 90), (180, 90), (3, 1)]
    units, lines = [], []
    uid = 0
    for product, (on_hand, sold) in enumerate(cases, start=1):
        for _ in range(on_hand):
            uid += 1
            units.append({"id": uid, "product_id": product, "created_at": ts("2026-01-01 00:00:00"),
                          "cost": 2.0, "product_distribution_center_id": 1})
        for _ in range(sold or 0):
            uid += 1
            units.append({"id": uid, "product_id": product, "created_at": ts("2026-01-01 00:00:00"),
                          "sold_at": ts("2026-09-01 00:00:00"), "cost": 2.0, "product_distribution_center_id": 1})
            lines.append({"id": uid, "order_id": uid, "user_id": 1, "product_id": product, "inventory_item_id": uid,
                          "status": "Complete", "sale_price": 9.0, "created_at": ts("2026-09-01 00:00:00")})
    raw_tables = FakeRaw(spark, inventory_items=units, order_items=lines,
                         products=[{"id": p, "cost": 2.0, "retail_price": 9.0} for p in range(1, 7)])
    snap = facts.fact_inventory_snapshot(staging.stg_inventory_items(raw_tables.inventory_items),
                                         _items(spark, raw_tables))
    got = {r["product_id"]: r["stock_status"] for r in snap.collect()}
    assert [got[p] for p in range(1, 7)] == ["Out of stock", "Dead stock", "Stockout risk", "Healthy", "Healthy",
                                             "Overstocked"]


def test_price_band_bounds(spark):
    raw_tables = FakeRaw(spark, products=[{"id": i, "retail_price": p} for i, p in
                                          enumerate([24.99, 25.0, 50.0, 100.0, 250.0, None])])
    dims = dim_products(staging.stg_products(raw_tables.products),
                        staging.stg_distribution_centers(raw_tables.distribution_centers))
    bands = [r["price_band"] for r in dims.orderBy("product_id").collect()]
    assert bands == ["1. Under $25", "2. $25-$50", "3. $50-$100", "4. $100-$250", "5. $250+", "5. $250+"]


def test_users_dedup_and_markets(spark):
    users = [{"id": 1, "country": " Brasil ", "created_at": ts("2024-01-01 00:00:00"), "city": "B"},
             {"id": 1, "country": "Brasil", "created_at": ts("2024-01-01 00:00:00"), "city": "A"},
             {"id": 2, "country": "", "gender": " ", "created_at": ts("2024-01-01 00:00:00")},
             {"id": 3, "country": "Peru", "created_at": ts("2027-01-01 00:00:00")}]
    got = {r["user_id"]: r for r in staging.stg_users(FakeRaw(spark, users=users).users).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["city"], got[1]["country"], got[1]["region"], got[1]["market"]) == ("A", "Brazil", "Latin America", "Other")
    assert (got[2]["country"], got[2]["gender"], got[2]["signup_channel"]) == ("Unknown", "Unknown", "Unknown")
    assert AsOf().last_complete_month == dt.date(2026, 8, 1)


def test_cut_off_ignores_session_time_zone(spark, data_dir):
    from tillroll.plans import queries
    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    counts = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            counts.append((queries.stg_order_items(spark, root).count(), queries.stg_events(spark, root).count(),
                           queries.stg_users(spark, root).count()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(set(counts)) == 1
