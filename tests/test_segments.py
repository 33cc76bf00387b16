"""Segment moves, revenue by earlier segment and delivery times on hand-made rows, and their laws on the odd tables."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import segments
from tillroll.plans import queries

D = dt.date
HISTORY = [(1, "New", D(2025, 1, 1), D(2025, 2, 28), 10.0), (1, "Cooling", D(2025, 3, 1), D(2025, 5, 31), 10.0),
           (1, "VIP", D(2025, 6, 1), D(9999, 12, 31), 95.5), (2, "New", D(2025, 3, 1), D(9999, 12, 31), 4.0)]


def history(spark):
    return spark.createDataFrame(HISTORY, "user_id long, segment string, valid_from date, valid_to date, net_revenue_to_date double")


def test_each_spell_is_one_move(spark):
    moves = {tuple(r) for r in segments.segment_migration(history(spark)).collect()}
    assert moves == {(D(2025, 1, 1), None, "New", 1, 0.0), (D(2025, 3, 1), "New", "Cooling", 1, 10.0),
                     (D(2025, 6, 1), "Cooling", "VIP", 1, 10.0), (D(2025, 3, 1), None, "New", 1, 0.0)}


def test_revenue_counts_under_the_segment_before_the_month(spark):
    rows = [(1, 7, D(2025, 6, 1), D(2025, 6, 9), 30.0), (1, 7, D(2025, 6, 1), D(2025, 6, 9), 10.0), (2, 8, D(2025, 6, 1), D(2025, 6, 2), 5.0),
            (None, None, D(2025, 6, 1), D(2025, 6, 2), 5.0), (1, 9, D(2025, 1, 1), D(2025, 1, 3), 2.0)]
    lines = spark.createDataFrame(rows, "user_id long, order_id long, order_month date, order_date date, net_revenue double") \
        .withColumn("is_net_sale", F.lit(True)).withColumn("gross_margin", F.col("net_revenue") / 2)
    found = {tuple(r) for r in segments.revenue_by_prior_segment(lines, history(spark)).collect()}
    assert found == {(D(2025, 6, 1), "Cooling", 1, 1, 2, 40.0, 20.0, 80.0), (D(2025, 6, 1), "New", 1, 1, 1, 5.0, 2.5, 10.0),
                     (D(2025, 6, 1), None, 0, 0, 1, 5.0, 2.5, 10.0), (D(2025, 1, 1), None, 1, 1, 1, 2.0, 1.0, 100.0)}


def test_delivery_days_are_full_days(spark):
    rows = [(1, 47, False, False), (1, 24, True, False), (1, 48, False, False), (None, 5, False, False), (1, 5, False, True), (1, None, False, False)]
    lines = spark.createDataFrame(rows, "distribution_center_id long, hours_ship_to_delivery long, is_returned boolean, is_cancelled boolean")
    centres = spark.createDataFrame([(1, "Reno NV")], "distribution_center_id long, distribution_center_name string")
    found = {tuple(r) for r in segments.delivery_speed_and_returns(lines, centres).collect()}
    assert found == {(1, 1, "Reno NV", 2, 1, 50.0, 66.7), (1, 2, "Reno NV", 1, 0, 0.0, 100.0), (None, 0, None, 1, 0, 0.0, 100.0)}


def test_moves_add_up_to_the_history(spark, data_dir):
    root = f"{data_dir}/odd"
    moves = queries.segment_migration(spark, root)
    assert moves.where("from_segment = to_segment").count() == 0
    assert moves.agg(F.sum("customers")).first()[0] == queries.dim_customers(spark, root).count()
