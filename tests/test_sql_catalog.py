"""Every layer can be queried by name, and staging views equal the staging tables."""

from tillroll.config import DEFAULT_AS_OF
from tillroll.operators import customers
from tillroll.plans import sql_catalog
from tillroll.plans.warehouse import MART_TABLES, STAGING_TABLES, Warehouse
from tillroll.sources.schemas import RAW_TABLES
from tillroll.sources.sinks import layer_path
from tillroll.staging_views import view_definition


def test_staging_views_equal_staging(spark, data_dir, scratch):
    w = Warehouse(spark, f"{data_dir}/odd")
    spark.sql("CREATE DATABASE IF NOT EXISTS views_test")
    for name in RAW_TABLES:
        w.raw.table(name).write.parquet(f"{scratch}/{name}")
        sql_catalog.publish_table(spark, f"views_test.{name}", f"{scratch}/{name}")
    for name, expected in w.staging_tables().items():
        view = spark.sql(view_definition(name, "views_test", DEFAULT_AS_OF))
        if name != "stg_order_items":
            assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in expected.schema], name
        expected = expected.select(*view.columns)
        assert view.exceptAll(expected).count() == expected.exceptAll(view).count() == 0, name
    counted = spark.sql(view_definition("stg_events", "views_test", DEFAULT_AS_OF)).groupBy().count()
    assert "uri" not in counted._jdf.queryExecution().executedPlan().toString()


def test_every_layer_has_names(spark, data_dir, scratch, monkeypatch, small_build):
    monkeypatch.setattr(sql_catalog, "new_warehouse", lambda *_: (small_build[1], {}))
    root = f"{data_dir}/sf0.001"
    found = {tuple(row)[:2]: tuple(row)[2:] for row in sql_catalog.warehouse_catalog(spark, root, scratch).collect()}
    w = Warehouse(spark, root)
    assert found.keys() == {*(("raw", name) for name in RAW_TABLES), *(("staging", name) for name in STAGING_TABLES),
                            *(("marts", name) for name in MART_TABLES)}
    assert found["staging", "stg_events"] == ("view", w.stg_events.count())
    assert found["marts", "fact_order_items"] == ("table", w.stg_order_items.count())
    assert found["marts", "dim_customers_current"] == ("view", w.stg_users.count())
    assert spark.sql("SELECT count(*) FROM marts.fact_order_items WHERE order_month = DATE'2026-08-01'").first()[0] > 0

    # A view follows its tables at once; staging can become tables, and views again.
    sql_catalog.publish_table(spark, "raw.distribution_centers", _halved(spark, scratch, w))
    assert spark.table("staging.stg_distribution_centers").count() == 5
    again = {tuple(row)[:2]: tuple(row)[2:] for row in sql_catalog.warehouse_catalog(spark, root, scratch, staging_as="table").collect()}
    assert {key: rows for key, (_, rows) in again.items()} == {key: rows for key, (_, rows) in found.items()}
    assert again["staging", "stg_users"][0] == "table"
    sql_catalog.publish_view(spark, "staging.stg_users", "SELECT 1 AS user_id")
    assert spark.table("staging.stg_users").count() == 1


def test_sales_by_customer_need_no_shuffle(spark, scratch, small_build):
    facts = layer_path(small_build[1], "marts", "fact_order_items")
    spark.sql("CREATE DATABASE IF NOT EXISTS marts")
    sql_catalog.publish_table(spark, "marts.fact_order_items", facts)
    sql_catalog.sales_by_customer(spark, scratch, buckets=3)
    by_customer = sql_catalog.sales_by_customer(spark, scratch, buckets=4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large table
    try:
        plans = {}
        for name, lines in (("bucketed", by_customer), ("plain", spark.read.parquet(facts))):
            result = customers.repeat_purchase_by_cohort(lines)
            plans[name] = result._jdf.queryExecution().executedPlan().toString(), sorted(map(tuple, result.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(user_id" in plans["plain"][0] and "hashpartitioning(user_id" not in plans["bucketed"][0]
    assert plans["plain"][1] == plans["bucketed"][1]


def _halved(spark, scratch, w) -> str:
    path = layer_path(scratch, "halved", "distribution_centers")
    w.raw.distribution_centers.limit(5).write.parquet(path)
    return path
