"""Product bundles against all subsets of small orders, and the repurchase forecast against made-up buyers."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tillroll.operators import bundles, repurchase
from tillroll.plans import queries


def sold(spark, orders: dict):
    rows = [(order, product, True) for order, products in orders.items() for product in products]
    return spark.createDataFrame(rows, "order_id long, product_id long, is_net_sale boolean")


def found(lines):
    return {r.product_ids: tuple(r)[1:] for r in bundles.product_bundles(lines).collect()}


def test_bundle_example(spark):
    lines = sold(spark, {1: [1, 2, 3, 3], 2: [3, 2, 1], 3: [1, 2], 4: [1], None: [1, 2], 5: [None]})
    dropped = spark.createDataFrame([(9, 1, False), (9, 2, None)], lines.schema)
    assert found(lines.union(dropped)) == {"1,2": (2, 3, 4, pytest.approx(3.0))}
    assert found(lines.where("order_id > 5")) == {}


@pytest.mark.parametrize("part", [500, 2])
def test_bundles_equal_all_subsets(spark, monkeypatch, part):
    monkeypatch.setattr(bundles, "PART", part)
    rng = random.Random(4)
    orders = {i: rng.sample(range(1, 12), rng.choice([1, 2, 3, 4, 7])) for i in range(40)}
    held: dict = {}
    for order, products in orders.items():
        for size in range(1, len(products) + 1):
            for chosen in itertools.combinations(sorted(products), size):
                held.setdefault(chosen, set()).add(order)
    largest = {}
    for chosen, of in held.items():
        largest[frozenset(of)] = max(largest.get(frozenset(of), ()), chosen, key=len)
    expected = {",".join(map(str, chosen)): (len(chosen), len(of), 40, pytest.approx(40 * math.prod(len(held[p,]) / 40 for p in chosen)))
                for of, chosen in largest.items() if len(of) >= 3 and len(chosen) > 1}
    assert len(expected) > 50 and found(sold(spark, orders)) == expected


def test_large_orders_that_agree_are_one_bundle(spark):
    many = list(range(3_000))
    assert found(sold(spark, {1: many, 2: many, 3: many, 4: [5, 6], 5: range(5_000, 15_000)})).keys() == {"5,6", ",".join(map(str, many))}


DAY = dt.date(2025, 8, 31)


def made_up_orders(spark, rng):
    """Users below 300 order about every four months, the others about every four years."""
    rows = []
    for user in range(600):
        day = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(400))
        while day < dt.date(2026, 8, 31):
            rows.append((user, len(rows), day, False))
            day += dt.timedelta(days=1 + int(rng.expovariate(1 / (120 if user < 300 else 1_400))))
    return rows


def test_forecast_ranks_buyers_and_ignores_what_came_later(spark):
    rows = made_up_orders(spark, random.Random(2))
    users = spark.createDataFrame([(u, dt.datetime(2020, 12, 1)) for u in range(0, 600, 2)], "id long, created_at timestamp_ntz")
    schema = "user_id long, order_id long, order_date date, is_cancelled boolean"

    def forecast(rows):
        return repurchase.repurchase_forecast(spark.createDataFrame(rows, schema), users, DAY, DAY + repurchase.YEAR)

    whole = forecast(rows)
    quality = repurchase.backtest_quality(whole).collect()
    assert len(quality) == 1 and quality[0].ranked_right > 0.8
    assert abs(quality[0].mean_probability - quality[0].share_bought_again) < 0.1
    outcome = {r.user_id: r for r in whole.where("bought_again is not null").collect()}
    pairs = [(a.repurchase_probability, b.repurchase_probability) for a in outcome.values() if a.bought_again
             for b in outcome.values() if not b.bought_again]
    assert quality[0].ranked_right == pytest.approx(sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs))
    assert outcome.keys() == {r[0] for r in rows if r[2] <= DAY}
    assert all(r.bought_again == any(u == r.user_id and 0 < (d - DAY).days <= 365 for u, _, d, _ in rows) for r in list(outcome.values())[:50])

    before = forecast([r for r in rows if r[2] <= DAY] + [(7, None, DAY, False), (None, 1, DAY, False), (8_000, 1, DAY, True)])
    again = {r.user_id: r.repurchase_probability for r in before.where("bought_again is not null").collect()}
    assert again == {user: pytest.approx(r.repurchase_probability, abs=1e-9) for user, r in outcome.items()}


def test_forecast_of_a_shop_without_a_past(spark):
    users = spark.createDataFrame([], "id long, created_at timestamp_ntz")
    lines = spark.createDataFrame([(1, 1, DAY, False)], "user_id long, order_id long, order_date date, is_cancelled boolean")
    rows = repurchase.repurchase_forecast(lines, users, DAY, DAY + repurchase.YEAR).collect()
    assert len(rows) == 2 and all(0 <= r.repurchase_probability <= 1 for r in rows)
    assert repurchase.repurchase_forecast(lines.limit(0), users, DAY, DAY + repurchase.YEAR).count() == 0


def count_a_write(spark):
    counted = Observation()
    spark.range(3).observe(counted, F.count("id").alias("rows")).collect()
    assert counted.get == {"rows": 3}


def test_forecast_after_a_counted_write(spark):
    count_a_write(spark)
    test_forecast_of_a_shop_without_a_past(spark)


def test_backtest_after_a_counted_write(spark, data_dir):
    count_a_write(spark)
    (quality,) = queries.repurchase_backtest(spark, f"{data_dir}/sf0.001").collect()
    assert quality.as_of_date == DAY and quality.buyers > 0 and 0 <= quality.mean_probability <= 1
