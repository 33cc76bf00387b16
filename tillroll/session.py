"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Up to this many keys are sent to every task; as numbers they take some 50 MB there.
FEW_KEYS = 1_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, from ``spark.checkpoint.dir``.

    On a cluster the folder must be configured (it has to be shared storage);
    only a local session falls back to a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Default folder for written layers: a ``tillroll`` folder in the session's warehouse dir."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillroll"


def materialize(df):
    """Cut a plan's lineage by checkpointing it to the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sent_if_few(keys: DataFrame) -> DataFrame:
    """``keys``, computed now, for a join with a large table: if they are few, the large table is joined where it lies, without a shuffle."""
    keys = materialize(keys)
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys
