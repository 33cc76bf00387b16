"""Values that a rounding or a NULL could get wrong.  All rows are made up for the test."""


from tests.builders import FakeRaw, ts
from tillroll.operators import baskets, customers, validation
from tillroll.plans import queries
from tillroll.plans.warehouse import Warehouse


def test_lift_rounds_exact_halves_up(spark):
    # Five orders: two with A, four with B, one with both.
    lines = [(1, 1), (1, 2), (2, 1), (3, 2), (4, 2), (5, 2)]
    items = spark.createDataFrame([(order, product, True) for order, product in lines], "order_id long, product_id long, is_net_sale boolean")
    products = spark.createDataFrame([(1, "A"), (2, "B")], "product_id long, category string")
    assert baskets.basket_pairs(items, products).first()["lift"] == 0.63


def test_share_of_lifetime_value_rounds_exact_halves_up(spark):
    curve = spark.createDataFrame([(1, 0, 1.25, 9.0, 1, True), (1, 1, 20.0, 9.0, 1, True)],
                                  "user_id long, month_index long, cumulative_gross_margin double, "
                                  "cumulative_net_revenue double, cumulative_orders long, is_observed boolean")
    found = {row["months_since_first_purchase"]: row["pct_of_24_month_value"] for row in customers.clv_summary(curve).collect()}
    assert found == {0: 6.3, 1: 100.0}


def test_average_order_value_leaves_out_lines_without_an_order(spark):
    raw = FakeRaw(spark, order_items=[{"id": i, "order_id": order, "status": "Complete", "sale_price": 5.0, "created_at": ts("2025-03-01 10:00:00")}
                                      for i, order in enumerate([1, 1, 2, None])])
    w = Warehouse(spark, "unused")
    w.raw = raw
    report = validation.staging_smoke_report(w.staging_tables())
    assert report.where("item = 'average order value'").first()["value"] == 10.0


def test_recency_frequency_and_value_read_the_tables_once(spark, data_dir):
    plan = queries.rfm_segments(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and plan.count("Scan ExistingRDD") <= 12
