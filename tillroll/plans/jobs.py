"""Build jobs: they write layers as Parquet tables and report what they wrote.

Every run writes whole tables into a folder of its own and publishes it last
(``tillroll.sources.builds``), so a rerun, or a rerun after a stop part way,
never mixes with what readers use.  Later layers are built from the tables that
the earlier layers wrote, which cuts lineage between layers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.operators import active_customers as active
from tillroll.operators import customers, feeds, quality, quarantine, stock, trading, validation
from tillroll.operators.dimensions import DIM_CUSTOMER_COLUMNS
from tillroll.operators.facts import FACT_ORDER_ITEM_COLUMNS, FACT_SESSION_COLUMNS
from tillroll.operators.staging import STG_ORDER_ITEM_COLUMNS
from tillroll.plans.warehouse import MART_TABLES, STAGING_TABLES, Warehouse
from tillroll.session import materialize, output_root
from tillroll.sources.builds import counts_table, latest_build, new_build, publish
from tillroll.sources.raw import RawTables
from tillroll.sources.schemas import CREATED_AT_TABLES, RAW_SCHEMAS, RAW_TABLES
from tillroll.sources.sinks import WriteCheckError, export_csv, layer_path, write_table


def raw_snapshot(spark: SparkSession, source_root: str, out: str) -> str:
    """Copy the seven source tables unchanged into a published build and return its folder."""
    build = new_build(out, "raw")
    src = RawTables(spark, source_root)
    for name in RAW_TABLES:
        path = layer_path(build, "raw", name)
        write_table(src.table(name), path, name)
        written = spark.read.parquet(path).schema
        declared = RAW_SCHEMAS[name]
        if [(f.name, f.dataType) for f in written] != [(f.name, f.dataType) for f in declared]:
            raise WriteCheckError(f"{name}: written schema {written.simpleString()} differs from the declared one")
    publish(spark, out, "raw", source_root, build)
    return build


def raw_snapshot_load(spark: SparkSession, source_root: str, out_root: str | None = None) -> DataFrame:
    """Copy the seven source tables unchanged into the raw layer and return a load manifest."""
    build = raw_snapshot(spark, source_root, out_root or output_root(spark))
    parts = []
    for name in RAW_TABLES:
        df = spark.read.parquet(layer_path(build, "raw", name))
        if name in CREATED_AT_TABLES:
            agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.min("created_at").alias("min_created"),
                         F.max("created_at").alias("max_created"))
        else:
            agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                         F.lit(None).cast("timestamp_ntz").alias("min_created"),
                         F.lit(None).cast("timestamp_ntz").alias("max_created"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "row_count", "min_created", "max_created"))
    return reduce(DataFrame.unionByName, parts)


def write_staging(w: Warehouse, build: str) -> dict[str, int]:
    """Write the seven staging tables of ``w`` into a build; return their row counts."""
    frames = w.staging_tables()
    frames["stg_order_items"] = frames["stg_order_items"].select(*STG_ORDER_ITEM_COLUMNS)
    return {name: write_table(df, layer_path(build, "staging", name), name).rows for name, df in frames.items()}


def staging_build(spark: SparkSession, raw_root: str, out_root: str | None = None,
                  cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Write the seven staging tables; return their row counts."""
    out = out_root or output_root(spark)
    build = new_build(out, "staging")
    counts = write_staging(Warehouse(spark, raw_root, cfg), build)
    publish(spark, out, "staging", raw_root, build)
    return counts_table(spark, counts)


def staging_quarantine(spark: SparkSession, raw_root: str, out_root: str | None = None,
                       cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Set aside every raw row that staging leaves out, and return how many rows of each table had which outcome.

    There is one quarantine table for each raw table, with the row's own columns.
    All are published together, in place of those of the run before.
    """
    out = out_root or output_root(spark)
    build = new_build(out, "quarantine")
    outcomes = []
    for name, raw in RawTables(spark, raw_root).all().items():
        path = layer_path(build, "quarantine", name)
        rows = quarantine.left_out_rows(name, raw, cfg)
        write_table(rows, path, f"quarantine_{name}")
        left_out = spark.read.schema(rows.schema).parquet(path).groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
        kept = (raw.select(F.lit(1).alias("each")).agg(F.count("each").alias("_all"))
                .crossJoin(left_out.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("_out")))
                .select(F.lit(quarantine.KEPT).alias("outcome"), (F.col("_all") - F.col("_out")).alias("row_count")))
        outcomes.append(left_out.unionByName(kept).where("row_count > 0")
                        .select(F.lit(name).alias("table_name"), "outcome", "row_count"))
    publish(spark, out, "quarantine", raw_root, build, cfg.as_of_date)
    return reduce(DataFrame.unionByName, outcomes)


def active_customer_counts(spark: SparkSession, raw_root: str, out_root: str | None = None,
                           cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Store a summary of each week's customers, and count the customers of all periods from the summaries."""
    build = new_build(out_root or output_root(spark), "weekly-customers")
    weeks = active.weekly_summaries(Warehouse(spark, raw_root, cfg).sales_lines, cfg)
    return active.active_customers(active.store_new_weeks(weeks, layer_path(build, "summaries", "weekly_customers")))


def write_marts(marts: Warehouse, build: str, date_grain: str = "day", ready: dict[str, DataFrame] | None = None) -> dict[str, int]:
    """Write all marts of a build whose staging tables are written, and then their validation report; return row counts.

    ``marts`` reads the staging tables of ``build``.  Marts in ``ready`` are
    written as they are, all others computed from the ones written before them.
    """
    item_part, session_part = (("order_date", "session_date") if date_grain == "day"
                               else ("order_month", "session_month"))
    layout = {
        "fact_order_items": ([item_part], ["order_date", "product_id", "user_id"]),
        "fact_sessions": ([session_part], ["session_date", "channel"]),
    }
    columns = {"dim_customers": DIM_CUSTOMER_COLUMNS, "fact_order_items": FACT_ORDER_ITEM_COLUMNS,
               "fact_sessions": FACT_SESSION_COLUMNS}
    counts = {}
    for name in MART_TABLES:
        df = (ready or {}).get(name)
        if df is None:
            df = getattr(marts, name)
        if name in columns:
            df = df.select(*columns[name])
        part, cluster = layout.get(name, (None, None))
        counts[name] = write_table(df, layer_path(build, "marts", name), name, partition_by=part, cluster_by=cluster).rows
        marts = marts.over(build, (*STAGING_TABLES, *counts))
    report = validation.mart_validation_report(marts.mart_tables(), marts.stg_order_items, marts.cfg)
    write_table(report, layer_path(build, "reports", "mart_validation"), "mart_validation")
    return counts


def new_warehouse(spark: SparkSession, raw_root: str, out: str, cfg: AsOf, date_grain: str = "day") -> tuple[str, dict[str, int]]:
    """Write and publish staging and marts; return their folder and the row counts of the marts."""
    build = new_build(out, "warehouse")
    source = Warehouse(spark, raw_root, cfg)
    write_staging(source, build)
    counts = write_marts(source.over(build, STAGING_TABLES), build, date_grain)
    publish(spark, out, "warehouse", raw_root, build, cfg.as_of_date)
    return build, counts


def warehouse_build(spark: SparkSession, raw_root: str, out_root: str | None = None,
                    cfg: AsOf = DEFAULT_AS_OF, date_grain: str = "day") -> DataFrame:
    """Staging, dimensions with the Type 2 history, three facts, then the validation report.

    The item fact is partitioned by order date and the session fact by session
    date, in daily folders, or monthly ones with ``date_grain`` "month" where a
    day holds too little to fill files; files are sorted by date and the cluster
    columns so Parquet statistics skip within a folder.  Each mart is read from
    the ones written before it.  A mart whose written row count differs from the
    count observed while writing stops the job, and nothing is published.
    """
    return counts_table(spark, new_warehouse(spark, raw_root, out_root or output_root(spark), cfg, date_grain)[1])


def built_warehouse(spark: SparkSession, raw_root: str, out_root: str | None = None,
                    cfg: AsOf = DEFAULT_AS_OF) -> Warehouse:
    """The latest published marts over ``raw_root``, built now if there are none.

    Analyses take the tables of this facade as they take those of one over the
    raw folder, and then read no raw table.
    """
    out = out_root or output_root(spark)
    build = latest_build(spark, out, "warehouse", raw_root, cfg.as_of_date)
    if build is None:
        build, _ = new_warehouse(spark, raw_root, out, cfg)
    return Warehouse(spark, raw_root, cfg, built_root=build, built=(*STAGING_TABLES, *MART_TABLES))


def data_quality_run(spark: SparkSession, raw_root: str, out_root: str | None = None,
                     cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Run the 36 source checks, write the report table and a CSV export, return the report."""
    out = out_root or output_root(spark)
    report = quality.data_quality_report(RawTables(spark, raw_root), cfg)
    build = new_build(out, "quality")
    path = layer_path(build, "reports", "data_quality")
    write_table(report, path, "data_quality")
    written = spark.read.parquet(path)
    export_csv(written, layer_path(build, "exports", "data_quality_csv"))
    publish(spark, out, "quality", raw_root, build)
    return quality.order_report(written)


def mart_validation_run(spark: SparkSession, raw_root: str, out_root: str | None = None,
                        cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Validate the published marts of this source (building them first if there are none) and return the report."""
    out = out_root or output_root(spark)
    marts = built_warehouse(spark, raw_root, out, cfg)
    build = new_build(out, "validation")
    path = layer_path(build, "reports", "mart_validation")
    write_table(validation.mart_validation_report(marts.mart_tables(), marts.stg_order_items, cfg), path, "mart_validation")
    publish(spark, out, "validation", raw_root, build)
    return spark.read.parquet(path)


FEED_TABLES = ("kpi_scorecard", "weekly_revenue_trend", "new_vs_returning_by_quarter", "cohort_triangle",
               "segment_revenue", "trapped_cash_top", "growth_vs_company")


def dashboard_refresh(spark: SparkSession, raw_root: str, out_root: str | None = None,
                      cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Write the seven dashboard feeds, all derived from one materialised build of the facts."""
    out = out_root or output_root(spark)
    w = Warehouse(spark, raw_root, cfg)
    fact = materialize(w.fact_order_items)
    position = stock.stock_position(materialize(w.fact_inventory_snapshot), w.dim_products, w.dim_distribution_centers)
    weekly = materialize(trading.weekly_business_review(fact, cfg))
    computed = {
        "kpi_scorecard": feeds.kpi_scorecard(weekly),
        "weekly_revenue_trend": feeds.weekly_revenue_trend(weekly),
        "new_vs_returning_by_quarter": feeds.new_vs_returning_by_quarter(weekly),
        "cohort_triangle": feeds.cohort_triangle(customers.cohort_retention(fact, cfg)),
        "segment_revenue": feeds.segment_revenue(customers.rfm_segments(fact, cfg)),
        "trapped_cash_top": feeds.trapped_cash_top(position),
        "growth_vs_company": feeds.growth_vs_company(
            trading.category_growth(trading.category_performance(fact, w.dim_products, cfg))),
    }
    build = new_build(out, "feeds")
    counts = {name: write_table(df, layer_path(build, "feeds", name), name).rows for name, df in computed.items()}
    publish(spark, out, "feeds", raw_root, build)
    return counts_table(spark, counts)
