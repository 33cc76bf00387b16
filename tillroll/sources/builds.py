"""Builds: each run of a job writes to a new folder, which is published when it is complete.

Readers look up the latest published build of a source, so they never see part
of a run or a mix of two, and two runs at once do not disturb each other.  The
list of builds consists of small records that are only added to.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUILD_SCHEMA = "kind string, source string, folder string, as_of date, published_at timestamp"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store Spark reads the path from."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def new_build(out: str, kind: str) -> str:
    """A folder of its own for one run."""
    return f"{out.rstrip('/')}/builds/{kind}-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, out: str, kind: str, source: str, folder: str, as_of: dt.date | None = None) -> None:
    """Make ``folder`` the latest build of its kind over ``source``, as of the date that it was computed for.

    Each record is a table in a folder of its own, so runs that publish at the same time never touch each other's files.
    """
    row = [(kind, source.rstrip("/"), folder, as_of, dt.datetime.now(dt.UTC))]
    record = f"{out.rstrip('/')}/published/{folder.rsplit('/', 1)[-1]}"
    spark.createDataFrame(row, BUILD_SCHEMA).coalesce(1).write.parquet(record)


def latest_build(spark: SparkSession, out: str, kind: str, source: str, as_of: dt.date | None = None) -> str | None:
    """The folder of the latest published build of this kind over ``source`` (and of this date, if given), if there is one."""
    published = f"{out.rstrip('/')}/published"
    if not exists(spark, published):
        return None
    builds = (spark.read.schema(BUILD_SCHEMA).option("recursiveFileLookup", "true").parquet(published)
              .where((F.col("kind") == kind) & (F.col("source") == source.rstrip("/"))))
    if as_of:
        builds = builds.where(F.col("as_of") == F.lit(as_of))
    return builds.agg(F.max_by("folder", F.struct("published_at", "folder"))).first()[0]


def counts_table(spark: SparkSession, rows: dict[str, int]) -> DataFrame:
    """(table_name, row_count) of tables just written, as counted while writing them."""
    return spark.createDataFrame(list(rows.items()), "table_name string, row_count long")
