"""Writing layer tables.

Each table is replaced whole with ``mode('overwrite')``: a rerun, or a rerun
after a stop part way, never appends twice.  The row count is observed in the
same job that writes the data, then checked against the files written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class WriteCheckError(RuntimeError):
    """A written table does not hold the rows that were computed for it."""


@dataclass
class Written:
    name: str
    path: str
    rows: int


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_table(df: DataFrame, path: str, name: str, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None, verify: bool = True) -> Written:
    """Replace the table at ``path`` with ``df`` and return its row count.

    ``partition_by`` lays the table out in folders; rows are range-partitioned on
    the folder columns plus ``cluster_by`` so that each task writes a few
    contiguous folders, and sorted within files for min/max skipping.
    """
    obs = Observation(f"rows_{name}")
    laid_out = df
    if partition_by:
        keys = list(partition_by) + list(cluster_by or [])
        laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    elif cluster_by:
        laid_out = df.sortWithinPartitions(*cluster_by)
    writer = laid_out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get["rows"])
    if verify:
        spark = df.sparkSession
        written = spark.read.parquet(path).count()
        if written != rows:
            raise WriteCheckError(f"{name}: computed {rows} rows but {written} were written to {path}")
    return Written(name, path, rows)


def write_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int) -> None:
    """Write ``df`` to ``path`` as the catalogue table ``name``, one sorted file for each of ``buckets`` hash buckets of ``key``.

    Spark then groups and joins the table by ``key`` without a shuffle.  One task
    reads a bucket, so take a key whose largest value fits a task's time.
    """
    (df.repartition(buckets, key).write.format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Export a small report as one CSV file with a header row."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
