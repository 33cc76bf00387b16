"""Lines without an order id or a status add to amounts, but are no order.  All rows are made up for the test."""

import pytest

from tests.builders import FakeRaw, ts
from tillroll.operators import customers, dimensions, facts, staging

PRODUCTS = [{"id": 1, "category": "A", "cost": 2.0, "retail_price": 20.0}, {"id": 2, "category": "B", "cost": 2.0, "retail_price": 20.0}]


def line(i, order, day, price, product=1, status="Complete", user=1):
    return {"id": i, "order_id": order, "user_id": user, "product_id": product, "status": status, "sale_price": price,
            "created_at": ts(f"2025-03-{day:02d} 10:00:00")}


@pytest.fixture(scope="module")
def raw(spark):
    return FakeRaw(spark, products=PRODUCTS, order_items=[
        line(1, 10, 3, 5.0), line(2, None, 4, 7.0), line(3, None, 4, 1.0, product=2, user=2), line(4, 11, 5, 9.0),
        line(5, 11, 5, 4.0, product=2), line(6, None, 6, 3.0, status="Cancelled"), line(7, 12, 6, 2.0, status=None)])


@pytest.fixture(scope="module")
def items(raw):
    return staging.stg_order_items(raw.order_items, staging.stg_inventory_items(raw.inventory_items), staging.stg_products(raw.products))


@pytest.fixture(scope="module")
def products(raw):
    return dimensions.dim_products(staging.stg_products(raw.products), staging.stg_distribution_centers(raw.distribution_centers))


def test_buyers_count_orders_with_an_id(items):
    lines = facts.sales_lines(items)
    rfm = {r["user_id"]: r for r in customers.rfm_segments(lines).collect()}
    assert (rfm[1]["frequency_orders"], rfm[1]["monetary_value"]) == (2, 27.0)
    assert (rfm[2]["frequency_orders"], rfm[2]["monetary_value"], rfm[2]["avg_order_value"]) == (0, 1.0, None)
    curve = customers.customer_value_curve(lines).where("user_id = 1 and month_index = 0").first()
    assert (curve["orders_in_month"], curve["net_revenue_in_month"]) == (2, 25.0)
    summary = customers.clv_summary(customers.customer_value_curve(lines)).where("months_since_first_purchase = 0").first()
    assert summary["customers_observed"] == 2


def test_second_order_may_lack_an_id(items):
    orders = {r["user_id"]: r for r in customers.first_two_orders(facts.sales_lines(items).where("is_net_sale")).collect()}
    assert str(orders[1]["first_order_date"]) == "2025-03-03" and str(orders[1]["second_order_date"]) == "2025-03-04"


@pytest.mark.parametrize("on_hand, sold, status, cover", [(26, 13, "Healthy", 180.0), (1, 200, "Stockout risk", 0.5), (27, 13, "Overstocked", 186.9)])
def test_stock_cover_is_exact(spark, on_hand, sold, status, cover):
    units = [{"id": i, "product_id": 1, "created_at": ts("2026-01-01 00:00:00"), "cost": 1.0, "product_distribution_center_id": 1,
              "sold_at": ts("2026-09-01 00:00:00") if i >= on_hand else None} for i in range(on_hand + sold)]
    lines = [{"id": i, "order_id": i, "user_id": 1, "product_id": 1, "inventory_item_id": on_hand + i, "status": "Complete",
              "sale_price": 5.0, "created_at": ts("2026-09-01 00:00:00")} for i in range(sold)]
    raw = FakeRaw(spark, products=PRODUCTS, inventory_items=units, order_items=lines)
    stock = staging.stg_inventory_items(raw.inventory_items)
    row = facts.fact_inventory_snapshot(stock, staging.stg_order_items(raw.order_items, stock, staging.stg_products(raw.products))).first()
    assert (row["units_on_hand"], row["units_sold_90d"], row["stock_status"], row["days_of_cover"]) == (on_hand, sold, status, cover)
