"""Publish raw tables, staging and marts as SQL databases, so that analysts can query every layer by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.plans.jobs import new_warehouse, raw_snapshot
from tillroll.plans.warehouse import MART_TABLES, STAGING_TABLES
from tillroll.session import output_root
from tillroll.sources.builds import new_build
from tillroll.sources.schemas import RAW_TABLES
from tillroll.sources.sinks import layer_path, write_bucketed
from tillroll.staging_views import view_definition

RAW, STAGING, MARTS = "raw", "staging", "marts"
VIEW, TABLE = "view", "table"


def _drop(spark: SparkSession, name: str) -> None:
    """Forget a view or table; the files of these tables belong to their build and stay."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Let ``name`` stand for the files at ``path``, whatever it stood for before."""
    _drop(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def publish_view(spark: SparkSession, name: str, definition: str) -> None:
    _drop(spark, name)
    spark.sql(f"CREATE VIEW {name} AS {definition}")


def warehouse_catalog(spark: SparkSession, raw_root: str, out_root: str | None = None, cfg: AsOf = DEFAULT_AS_OF,
                      staging_as: str = VIEW, date_grain: str = "month") -> DataFrame:
    """Build the warehouse and name its tables in the databases ``raw``, ``staging`` and ``marts``; return what each name holds.

    Staging consists of views over the raw tables, which follow every change
    there, or of tables with equal rows if ``staging_as`` is "table".  The current
    customers are a view of the customer history.  Tables are the files of one
    build, which is complete before the first name points to it.  Every run
    replaces all names, also where a view takes the place of a table.
    """
    if staging_as not in (VIEW, TABLE):
        raise ValueError(f"staging consists of views or tables, not {staging_as!r}")
    out = out_root or output_root(spark)
    snapshot = raw_snapshot(spark, raw_root, out)
    build, _ = new_warehouse(spark, raw_root, out, cfg, date_grain)
    for database in (RAW, STAGING, MARTS):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    kinds = {}
    for table in RAW_TABLES:
        publish_table(spark, f"{RAW}.{table}", layer_path(snapshot, "raw", table))
        kinds[RAW, table] = TABLE
    for table in STAGING_TABLES:
        if staging_as == VIEW:
            publish_view(spark, f"{STAGING}.{table}", view_definition(table, RAW, cfg))
        else:
            publish_table(spark, f"{STAGING}.{table}", layer_path(build, "staging", table))
        kinds[STAGING, table] = staging_as
    for table in MART_TABLES:
        if table == "dim_customers_current":
            publish_view(spark, f"{MARTS}.{table}", f"SELECT * EXCEPT (valid_to, is_current) FROM {MARTS}.dim_customers WHERE is_current")
        else:
            publish_table(spark, f"{MARTS}.{table}", layer_path(build, "marts", table))
        kinds[MARTS, table] = VIEW if table == "dim_customers_current" else TABLE

    return reduce(DataFrame.unionByName, [
        spark.table(f"{layer}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), "row_count")
        for (layer, name), kind in kinds.items()])


def sales_by_customer(spark: SparkSession, out_root: str | None = None, buckets: int = 200,
                      name: str = f"{MARTS}.sales_by_customer") -> DataFrame:
    """Lay ``marts.fact_order_items`` out by customer under ``name``, for analyses that follow each customer; return the table.

    Grouping it by ``user_id`` or joining two uses of it needs no shuffle.  Choose
    ``buckets`` so that one of them fits a task: about 200 MB each.
    """
    path = layer_path(new_build(out_root or output_root(spark), "sales-by-customer"), "marts", "sales_by_customer")
    _drop(spark, name)
    write_bucketed(spark.table(f"{MARTS}.fact_order_items"), name, path, "user_id", buckets)
    return spark.table(name)
