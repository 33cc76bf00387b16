"""Keep the session fact current from a clickstream read as an unbounded stream.

Raw events are cut off at the as-of time, counted once per event id and
aggregated per session.  Each micro-batch appends the sessions that it changed
to the session table; readers take the latest version of each.  Now and then a
batch writes all sessions, and what came before it is no longer read.

No watermark is set on purpose: an event that arrives days late must still
update its session, so session state is kept on disk for the life of the query.
Progress and state live beside the session table; a restarted query resumes from
them, and a batch that runs twice replaces its own files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.operators.facts import FACT_SESSION_COLUMNS, fact_sessions, finish_sessions, session_aggregates
from tillroll.operators.staging import SESSION_EVENT_COLUMNS, as_of_filter, clean_events
from tillroll.session import output_root
from tillroll.sources.builds import exists
from tillroll.sources.schemas import RAW_SCHEMAS

#: Every so many batches one writes all sessions, so that readers need not go further back.
WHOLE_EVERY = 100
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state on the executors' disks, not in memory."""
    before = {key: spark.conf.get(key, None) for key in ON_DISK}
    for key, value in ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _source(spark: SparkSession, path: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS["web_events"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A pattern that names just this path reads one file or a folder of parts alike.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def session_updates(events: DataFrame, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Streaming per-session aggregate over raw events; emits changed sessions."""
    fresh = as_of_filter(events.select(*SESSION_EVENT_COLUMNS), "created_at", cfg).dropDuplicates(["id"])
    return clean_events(fresh).groupBy("session_id").agg(*session_aggregates())


def _latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each session as the last batch that changed it wrote it."""
    version = F.max_by(F.struct(*FACT_SESSION_COLUMNS), "batch")
    return spark.read.parquet(folder).groupBy("session_id").agg(version.alias("latest")).select("latest.*")


def _append_to(sink: str):
    """Write a batch's changed sessions to ``<sink>/<era>/batch=<n>``; the first batch of an era adds all others."""
    def append(batch: DataFrame, number: int) -> None:
        changed = finish_sessions(batch).select(*FACT_SESSION_COLUMNS)
        era, place = divmod(number, WHOLE_EVERY)
        if era and not place:
            known = _latest_versions(batch.sparkSession, f"{sink}/{era - 1}")
            ids = changed.select(F.col("session_id").alias("_changed"), F.lit(True).alias("_again"))
            others = known.join(ids, F.col("session_id").eqNullSafe(F.col("_changed")), "left").where("_again IS NULL")
            changed = changed.unionByName(others.select(*FACT_SESSION_COLUMNS))
        changed.write.mode("overwrite").parquet(f"{sink}/{era}/batch={number}")
    return append


def events_stream_sessions(spark: SparkSession, raw_root: str, out_root: str | None = None,
                           source: str | None = None, files_per_trigger: int | None = None,
                           cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Consume every clickstream file not seen before, then return the session table.

    The table and the stream's progress lie in one folder per source under
    ``out_root``; delete both or neither.  A source without events has no sessions.
    """
    source = source or f"{raw_root.rstrip('/')}/web_events.parquet"
    home = f"{out_root or output_root(spark)}/stream/sessions_{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    updates = session_updates(_source(spark, source, files_per_trigger), cfg)
    with state_on_disk(spark):
        query = (updates.writeStream.outputMode("update").option("checkpointLocation", f"{home}/progress")
                 .foreachBatch(_append_to(f"{home}/table")).trigger(availableNow=True).start())
        query.awaitTermination()
    return read_sessions(spark, f"{home}/table")


def read_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """The session table at ``sink``, from the last batch on that wrote all sessions."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(sink)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    eras = [int(f.getPath().getName()) for f in files.listStatus(folder)] if files.exists(folder) else []
    for era in sorted(eras, reverse=True):
        if exists(spark, f"{sink}/{era}/batch={era * WHOLE_EVERY}/_SUCCESS"):
            return _latest_versions(spark, f"{sink}/{era}")
    return fact_sessions(clean_events(spark.createDataFrame([], RAW_SCHEMAS["web_events"])))
