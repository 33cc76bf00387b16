"""Publishing builds, moving a warehouse, answering everything from one build, and the quarantine."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.builders import raw, ts
from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.operators import active_customers as active
from tillroll.operators.quarantine import left_out_rows
from tillroll.plans import jobs, queries
from tillroll.plans.warehouse import  Warehouse
from tillroll.sources.builds import latest_build, publish


def same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_builds_published_at_once_are_all_kept(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: publish(spark, scratch, f"kind{i}", "source/", f"{scratch}/builds/{i}", dt.date(2026, 1, i + 1)), range(16)))
    assert [latest_build(spark, scratch, f"kind{i}", "source") for i in range(16)] == [f"{scratch}/builds/{i}" for i in range(16)]
    assert latest_build(spark, scratch, "kind3", "source", dt.date(2026, 1, 5)) is None


def test_last_complete_month():
    assert DEFAULT_AS_OF.last_complete_month == dt.date(2026, 8, 1)
    assert AsOf(dt.date(2026, 8, 31)).last_complete_month == dt.date(2026, 8, 1)
    assert AsOf(dt.date(2026, 1, 30)).last_complete_month_end == dt.date(2025, 12, 31)


def test_every_raw_row_has_one_outcome(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    outcomes = {(row["table_name"], row["outcome"]): row["row_count"] for row in jobs.staging_quarantine(spark, root, scratch).collect()}
    w = Warehouse(spark, root)
    build = latest_build(spark, scratch, "quarantine", root)
    staged = {"users": w.stg_users, "order_headers": w.stg_orders, "order_items": w.stg_order_items, "web_events": w.stg_events,
              "products": w.stg_products, "inventory_items": w.stg_inventory_items, "distribution_centers": w.stg_distribution_centers}
    for name, table in staged.items():
        given = w.raw.table(name)
        assert outcomes.get((name, "kept"), 0) == table.count(), name
        set_aside = spark.read.parquet(f"{build}/quarantine/{name}")
        assert set_aside.count() + table.count() == given.count()
        assert set_aside.select(*given.columns).exceptAll(given).count() == 0


def test_quarantine_outcomes(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.quarantine.COPIES", 3)
    old, new = ts("2025-01-01 00:00:00"), ts("2026-01-01 00:00:00")
    users = raw(spark, "users", [
        {"id": 1, "created_at": None}, {"id": 1, "created_at": ts("2026-09-18 00:00:00")},
        *[{"id": 2, "city": "Ghent", "created_at": new}] * 9, {"id": 2, "city": "Antwerp", "created_at": old},
        {"id": 3, "city": None, "created_at": new}, {"id": 3, "city": "Bruges", "created_at": new},
        {"id": 3, "city": "Bruges", "email": "made-up@example.com", "created_at": new},
    ])
    found = left_out_rows("users", users).groupBy("id", "outcome").count().collect()
    assert {tuple(row) for row in found} == {
        (1, "no creation time", 1), (1, "after as-of time", 1), (2, "repeated row", 8), (2, "superseded version", 1),
        (3, "superseded version", 2)}


def test_active_customers_of_longer_periods(spark, scratch):
    def line(user, day, net=True):
        return (user, dt.date.fromisoformat(day), net)

    # Week starts: 2025-12-29 (a Monday in the fourth quarter of 2025), 2026-01-05 and 2026-09-14, which is not complete.
    lines = [line(user, "2026-01-04") for user in range(3_000)] + [line(user, "2026-01-05") for user in range(2_000, 6_000)]
    lines += [line(1, "2026-01-05")] * 50 + [line(9_999, "2026-01-05", False), line(None, "2026-01-05"), line(1, "2026-09-14")]
    items = spark.createDataFrame(lines, "user_id long, order_date date, is_net_sale boolean")
    path = f"{scratch}/weeks"
    active.store_new_weeks(active.weekly_summaries(items.where("order_date < '2026-01-05'")), path)
    first = {name for name in spark.read.parquet(path).inputFiles()}
    weeks = active.store_new_weeks(active.weekly_summaries(items), path)
    assert first < set(weeks.inputFiles()) and weeks.count() == 2
    assert weeks.agg(F.max(F.length("customers"))).first()[0] < 70_000
    expected = {("week", "2025-12-29"): (1, 3_000), ("week", "2026-01-05"): (1, 4_001), ("quarter", "2025-10-01"): (1, 3_000),
                ("quarter", "2026-01-01"): (1, 4_001), ("year", "2025-01-01"): (1, 3_000), ("year", "2026-01-01"): (1, 4_001),
                ("52 weeks", "2025-01-06"): (1, 3_000), ("52 weeks", "2025-01-13"): (2, 6_000)}
    found = {(row["period_type"], str(row["period_start"])): row for row in active.active_customers(weeks).collect()}
    assert found.keys() == expected.keys()
    for period, (weeks_with_lines, customers) in expected.items():
        assert found[period]["weeks"] == weeks_with_lines
        assert abs(found[period]["active_customers"] - customers) <= 0.02 * customers
