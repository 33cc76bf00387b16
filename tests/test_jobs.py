"""Build jobs write whole tables, survive reruns and match the lazily computed layers."""

from pyspark.sql import functions as F

from tillroll.operators import customers
from tillroll.plans import jobs, queries
from tillroll.sources.builds import latest_build


def test_warehouse_build_twice_gives_same_tables(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = {r["table_name"]: r["row_count"] for r in jobs.warehouse_build(spark, root, scratch).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.warehouse_build(spark, root, scratch).collect()}
    assert first == second
    assert first["fact_order_items"] == queries.fact_order_items(spark, root).count()
    assert first["dim_customers"] == queries.dim_customers(spark, root).count()
    build = latest_build(spark, scratch, "warehouse", root)
    written = spark.read.parquet(f"{build}/marts/fact_order_items")
    lazy = queries.fact_order_items(spark, root)
    assert written.select(lazy.columns).exceptAll(lazy).count() == 0
    report = spark.read.parquet(f"{build}/reports/mart_validation")
    checks = {r["item"]: r["value"] for r in report.where(F.col("section") == "grain").collect()}
    assert checks["duplicate fact_order_items.order_item_id"] == 0
    assert checks["customers with more than one current row"] == 0

    # An analysis reads the built marts alone, with equal rows.
    marts = jobs.built_warehouse(spark, root, scratch)
    from_build, from_raw = customers.cohort_retention(marts.sales_lines), queries.cohort_retention(spark, root)
    assert from_build.exceptAll(from_raw).count() == from_raw.exceptAll(from_build).count() == 0
    assert all("/builds/warehouse" in path for path in from_build.inputFiles())
    assert latest_build(spark, scratch, "warehouse", f"{data_dir}/odd") is None


def test_quality_run_exports_csv(spark, data_dir, scratch):
    report = jobs.data_quality_run(spark, f"{data_dir}/sf0.001", scratch)
    assert report.count() == 36
    csv = spark.read.option("header", True).csv(
        f"{latest_build(spark, scratch, 'quality', f'{data_dir}/sf0.001')}/exports/data_quality_csv")
    assert csv.count() == 36 and "check_name" in csv.columns
    severities = [r["severity"] for r in report.collect()]
    assert severities == sorted(severities, key=["BLOCKER", "WATCH", "INFO"].index)


def test_raw_snapshot_keeps_repeated_rows(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    manifest = {r["table_name"]: r["row_count"] for r in jobs.raw_snapshot_load(spark, root, scratch).collect()}
    assert manifest["order_items"] == spark.read.parquet(f"{root}/order_items.parquet").count()
    jobs.raw_snapshot_load(spark, root, scratch)
    assert spark.read.parquet(f"{latest_build(spark, scratch, 'raw', root)}/raw/order_items").count() == manifest["order_items"]
