"""The streaming session table equals the batch session fact, across a restart."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tillroll.plans import queries
from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.streaming import sessions
from tillroll.streaming.sessions import events_stream_sessions


@pytest.mark.parametrize("whole_every", [100, 2])
def test_stream_restart_matches_batch(spark, data_dir, scratch, monkeypatch, whole_every):
    monkeypatch.setattr(sessions, "WHOLE_EVERY", whole_every)
    root = f"{data_dir}/odd"
    events = spark.read.parquet(f"{root}/web_events.parquet")
    src = f"{scratch}/events"
    # Deliver the table as files in an order unrelated to event time, plus a file of repeats.
    parts = events.withColumn("_part", F.pmod(F.col("id"), F.lit(4)))
    for p in range(4):
        parts.where(F.col("_part") == p).drop("_part").write.parquet(f"{src}/batch{p}")
    kwargs = dict(out_root=f"{scratch}/out", files_per_trigger=1)
    staged = f"{scratch}/incoming"
    os.makedirs(staged)

    def deliver(folder, tag):
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                shutil.copy(f"{folder}/{name}", f"{staged}/{tag}-{name}")

    # First run sees two deliveries, the second run (a restart) the rest.
    for p in range(2):
        deliver(f"{src}/batch{p}", f"b{p}")
    events_stream_sessions(spark, root, source=staged, **kwargs)
    for p in range(2, 4):
        deliver(f"{src}/batch{p}", f"b{p}")
    events.limit(50).write.parquet(f"{src}/repeats")
    deliver(f"{src}/repeats", "repeats")
    result = events_stream_sessions(spark, root, source=staged, **kwargs)
    batch = queries.fact_sessions(spark, root)
    assert result.count() == batch.count()
    assert result.exceptAll(batch).count() == 0


@pytest.mark.parametrize("files", [0, 1])
def test_stream_without_events_has_no_sessions(spark, data_dir, scratch, files):
    os.makedirs(f"{scratch}/events")
    if files:
        spark.createDataFrame([], RAW_SCHEMAS["web_events"]).write.mode("overwrite").parquet(f"{scratch}/events")
    result = events_stream_sessions(spark, scratch, source=f"{scratch}/events", out_root=f"{scratch}/out")
    assert result.count() == 0
    assert result.schema.names == queries.fact_sessions(spark, f"{data_dir}/odd").schema.names


def test_a_batch_writes_only_the_sessions_it_changed(spark, data_dir, scratch):
    events = spark.read.parquet(f"{data_dir}/sf0.001/web_events.parquet")
    one = events.where("created_at < '2026-01-01' AND session_id IS NOT NULL").select("session_id").first()[0]
    late = events.where(F.col("session_id") == one).limit(1).withColumn("id", F.lit(-1).cast("long"))
    for batch in (events, late):
        batch.coalesce(1).write.mode("append").parquet(f"{scratch}/events")
        found = events_stream_sessions(spark, scratch, source=f"{scratch}/events", out_root=f"{scratch}/out")
    written = spark.read.parquet(*glob.glob(f"{scratch}/out/stream/*/table/0")).where("batch = 1")
    assert [r.session_id for r in written.collect()] == [one]
    count = events.where(F.col("session_id") == one).select("id").distinct().count()
    assert found.where(F.col("session_id") == one).first().event_count == count + 1
