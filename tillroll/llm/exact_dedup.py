"""Exact deduplication of documents with a streaming registry of content digests."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import maybe_in, stage
from tillroll.session import checkpoint_dir

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this every partition of the state claims megabytes of disk ahead of need.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def content() -> Column:
    return F.coalesce("text", F.lit(""))


def content_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The documents at ``path`` as a stream, whether it is one file or a folder of parts."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # a pattern may name a file, a plain stream path may not


def register(stream: DataFrame, progress: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Bring the registry kept under ``progress`` up to date with ``stream`` and return it.

    The registry is the keyed state of a streaming aggregation: per content
    digest the number of documents and the largest ``doc_id``, which is both the
    stable identifier of the text that stays and the locator of its content.
    The state lives on disk (RocksDB, saved under ``progress``) and never
    expires, so a copy is found however late it comes.  A second call with the
    same folder goes on where the first stopped.
    """
    spark = stream.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        counted = (stream.select("doc_id", digest(content()).alias("digest")).groupBy("digest")
                   .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")))
        query = (counted.writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", progress).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    state = spark.read.format("statestore").load(progress)
    keep_id, copies = state.schema["value"].dataType.names
    return state.select(F.col("key.digest").alias("digest"), F.col(f"value.{keep_id}").alias("keep_id"),
                        F.col(f"value.{copies}").alias("group_size"))


def duplicate_groups(docs: DataFrame, registry: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which document of each set of equal texts stays, checked byte by byte.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for
    every row of ``docs``, which ``registry`` must have seen.  Of equal texts the
    largest ``doc_id`` stays.  NULL counts as the empty text; rows that share an
    id and a text form one group and are all marked as kept; an empty table gives
    no rows.

    Only texts whose digest occurs more than once are compared, with the text at
    the group's locator.  Texts that differ in spite of equal digests are grouped
    by their whole content.
    """
    digested = docs.select("doc_id", digest(content()).alias("digest"), content().alias("text"))
    repeated = registry.where("group_size > 1")
    unique = (digested.select("doc_id", "digest")
              .join(registry.where("group_size = 1").select("digest"), "digest")
              .select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"))

    hits = maybe_in(digested, "digest", repeated).where("maybe").drop("maybe").join(repeated, "digest")
    located = (hits.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
               .groupBy("digest").agg(F.min("text").alias("located_text")))
    compared = stage(hits.join(located, "digest")
                     .withColumn("same", F.col("text") == F.col("located_text"))
                     .select("doc_id", "digest", "keep_id", "group_size", F.when(~F.col("same"), F.col("text")).alias("other")),
                     "dedup-compared")
    collided = compared.where("other is not null")
    # The registry counted collided texts with the located one; take them out again.
    strangers = collided.groupBy("digest").agg(F.count(F.lit(1)).alias("strangers"))
    same = (compared.where("other is null").join(strangers, "digest", "left")
            .select("doc_id", "keep_id", (F.col("group_size") - F.coalesce("strangers", F.lit(0))).alias("group_size"), "digest"))
    own = collided.groupBy("digest", "other").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    apart = collided.select("doc_id", "digest", "other").join(own, ["digest", "other"]).select(*same.columns)
    return (unique.unionByName(same).unionByName(apart)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents with identical texts; the largest ``doc_id`` of each group stays."""
    path = f"{folder}/documents.parquet"
    registry = register(content_stream(spark, path), f"{checkpoint_dir(spark)}/content-registry-{uuid.uuid4().hex}")
    return duplicate_groups(spark.read.parquet(path), stage(registry, "dedup-registry")).withColumnRenamed("digest", "text_sha256")
