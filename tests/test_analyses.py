"""Hand-computed cases for the customer history and the analyses.  All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import FakeRaw, ts
from tillroll.config import AsOf
from tillroll.operators import baskets, customers, dimensions, facts, funnel, staging
from tillroll.operators import validation


def _fact(spark, raw_tables, cfg=AsOf()):
    units = staging.stg_inventory_items(raw_tables.inventory_items, cfg)
    products = staging.stg_products(raw_tables.products)
    return facts.fact_order_items(staging.stg_order_items(raw_tables.order_items, units, products, cfg))


def _line(i, order, user, when, status="Complete", price=10.0, product=1):
    return {"id": i, "order_id": order, "user_id": user, "product_id": product, "status": status,
            "sale_price": price, "created_at": ts(when)}


PRODUCT = [{"id": 1, "cost": 1.0, "retail_price": 2000.0, "category": "Jeans", "department": "Men"}]


def test_type2_history_spells(spark):
    cfg = AsOf(as_of_date=dt.date(2021, 7, 15))
    users = [{"id": 1, "created_at": ts("2020-01-10 09:00:00")}, {"id": 2, "created_at": ts("2020-01-01 09:00:00")}]
    lines = [_line(1, 1, 1, "2020-03-15 12:00:00", price=10.0), _line(2, 2, 2, "2020-01-20 12:00:00", price=1000.0)]
    raw_tables = FakeRaw(spark, users=users, order_items=lines, products=PRODUCT)
    stg_users = staging.stg_users(raw_tables.users, cfg)
    units = staging.stg_inventory_items(raw_tables.inventory_items, cfg)
    items = staging.stg_order_items(raw_tables.order_items, units, staging.stg_products(raw_tables.products), cfg)
    state = dimensions.customer_monthly_state(stg_users, items, cfg)
    seg = dimensions.customer_monthly_segment(state, dimensions.vip_threshold(state))
    spells = dimensions.dim_customers(seg, stg_users, cfg).where("user_id = 1").orderBy("valid_from").collect()
    got = [(r["segment"], r["valid_to"]) for r in spells]
    assert got == [("Prospect", dt.date(2020, 2, 29)), ("New", dt.date(2020, 5, 31)), ("Cooling", dt.date(2020, 8, 31)),
                   ("At risk", dt.date(2021, 2, 28)), ("Lapsed", dt.date(9999, 12, 31))]
    assert [r["is_current"] for r in spells] == [False, False, False, False, True]
    integrity = {r["check_name"]: r["value"] for r in validation.scd2_integrity(
        dimensions.dim_customers(seg, stg_users, cfg), cfg).collect()}
    assert integrity["overlapping spells"] == 0 and integrity["gaps between spells"] == 0


def test_monetary_quintiles_of_seven_buyers(spark):
    lines = [_line(i, i, i, "2026-01-05 10:00:00", price=float(10 * i)) for i in range(1, 8)]
    fact = _fact(spark, FakeRaw(spark, order_items=lines, products=PRODUCT))
    rfm = customers.rfm_segments(fact)
    assert [r["m_score"] for r in rfm.orderBy("monetary_value").collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_basket_pair_example(spark):
    products = [{"id": 1, "category": "A"}, {"id": 2, "category": "B"}, {"id": 3, "category": "C"}]
    lines = [_line(1, 1, 1, "2026-01-01 00:00:00", product=1), _line(2, 1, 1, "2026-01-01 00:00:00", product=2),
             _line(3, 2, 1, "2026-01-02 00:00:00", product=1), _line(4, 2, 1, "2026-01-02 00:00:00", product=2),
             _line(5, 2, 1, "2026-01-02 00:00:00", product=2), _line(6, 3, 1, "2026-01-03 00:00:00", product=1),
             _line(7, 4, 1, "2026-01-04 00:00:00", product=3)]
    raw_tables = FakeRaw(spark, order_items=lines, products=products)
    dims = dimensions.dim_products(staging.stg_products(raw_tables.products),
                                   staging.stg_distribution_centers(raw_tables.distribution_centers))
    rows = baskets.basket_pairs(_fact(spark, raw_tables), dims).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["category_a"], r["category_b"], r["orders_with_both"], r["support_pct"], r["confidence_a_to_b_pct"],
            r["expected_if_unrelated"], r["lift"]) == ("A", "B", 2, 50.0, 66.67, 1.5, 1.33)


def test_funnel_reach_example(spark):
    events = [{"id": 1, "session_id": "a", "event_type": "product", "created_at": ts("2026-01-01 00:00:00")}]
    events += [{"id": 10 + i, "session_id": "b", "event_type": t, "created_at": ts("2026-01-01 00:00:00")}
               for i, t in enumerate(["department", "product", "cart", "purchase"])]
    sessions = facts.fact_sessions(staging.stg_events(FakeRaw(spark, web_events=events).web_events))
    reach = {r["measure"]: (r["sessions"], r["pct_of_all_sessions"])
             for r in funnel.funnel_reach(funnel.funnel_sessions(sessions)).collect()}
    assert reach["2. Viewed a department"] == (1, 50.0)
    assert reach["3. Viewed a product"] == (2, 100.0)
    assert reach["CHECK: product without department"] == (1, 50.0)


def test_first_order_return_effect(spark):
    lines = [_line(1, 1, 1, "2024-01-10 00:00:00", status="Returned"),
             _line(2, 2, 1, "2024-04-19 00:00:00"),
             _line(3, 3, 2, "2024-01-10 00:00:00", status="Returned")]
    fact = _fact(spark, FakeRaw(spark, order_items=lines, products=PRODUCT))
    got = {r["first_order_experience"]: r for r in customers.first_order_return_effect(fact).collect()}
    assert (got["Returned"]["customers"], got["Returned"]["repeat_rate_pct"]) == (1, 100.0)
    wide = {r["first_order_experience"]: r
            for r in customers.first_order_return_effect(fact, include_never_kept=True).collect()}
    assert (wide["Returned"]["customers"], wide["Returned"]["repeat_rate_pct"]) == (2, 50.0)


def test_repeat_window_must_be_observed(spark):
    lines = [_line(1, 1, 1, "2026-08-01 00:00:00"), _line(2, 2, 1, "2026-08-06 00:00:00")]
    fact = _fact(spark, FakeRaw(spark, order_items=lines, products=PRODUCT))
    row = customers.repeat_purchase_by_cohort(fact).first()
    assert row["customers_acquired"] == 1
    assert row["repeat_by_month_3_pct"] is None and row["customers_with_full_year"] == 0


def test_surplus_rows_and_repeated_keys(spark):
    from tillroll.operators import quality
    lines = [_line(1, 1, 1, "2026-01-01 00:00:00")] * 3
    raw_tables = FakeRaw(spark, order_items=lines)
    checks = {r["check_name"]: r["failing_rows"] for r in quality.dq_unique_keys(raw_tables).collect()}
    assert checks["duplicate key: order_items.id"] == 1
    dup = spark.createDataFrame([(1,), (1,), (1,)], "order_item_id bigint")
    assert dup.agg((F.count("order_item_id") - F.count_distinct("order_item_id")).alias("s")).first()["s"] == 2
