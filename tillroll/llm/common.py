"""What several corpus operators share: reading tables, staging results, sampling and batches of text."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Bits of the filter in ``maybe_in`` (1 MiB; more would only save shuffling).
FILTER_BITS = 1 << 23


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, whatever
    executors are lost meanwhile, and do not repeat the work behind ``df``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, stratum: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``stratum``, chosen by a hash of ``key``; all of them if there are fewer.

    The choice depends on the rows alone, so every run takes the same sample.
    """
    counts = df.groupBy(stratum).count().withColumnRenamed(stratum, "_stratum")
    share = (F.xxhash64(key).bitwiseAND(F.lit((1 << 32) - 1)) / F.lit(float(1 << 32))) * F.col("count")
    return (df.join(F.broadcast(counts), F.col(stratum).eqNullSafe(F.col("_stratum")))
            .where(share < most).drop("_stratum", "count"))


def crc_part(key: str, parts: int) -> Column:
    """The part, 0 to ``parts`` - 1, that a row belongs to by the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def maybe_in(rows: DataFrame, key: str, keys: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Add ``maybe``: false only where no row of ``keys`` has this value of the column ``key``.

    The answer comes from a bit filter of a fixed size, a power of two, that every executor holds,
    so rows with large texts need not be shuffled to find that they have no match.
    """
    place = F.xxhash64(key).bitwiseAND(F.lit(filter_bits - 1))
    marks = (keys.select(place.alias("place"))
             .select(F.shiftright("place", 6).alias("id"), F.expr("shiftleft(1L, int(place % 64))").alias("bit")))
    bits = (rows.sparkSession.range(filter_bits // 64).join(marks.groupBy("id").agg(F.bit_or("bit").alias("bits")), "id", "left")
            .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("bits"))
            .select(F.col("bits.bits").alias("_bits")))
    hit = F.getbit(F.get("_bits", F.shiftright(place, 6)), (place % 64).cast("int")) == 1
    return rows.crossJoin(F.broadcast(bits)).withColumn("maybe", hit).drop("_bits")


def packed(rows: DataFrame) -> DataFrame:
    """Each row whole as ``row``, beside its ``doc_id``, so that columns added meanwhile cannot clash with its own."""
    return rows.select(F.struct("*").alias("row"), F.col("doc_id"))


def without_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``keys``; only those that may be there are shuffled."""
    asked = maybe_in(packed(docs), "doc_id", keys)
    return (asked.where("not maybe").unionByName(asked.where("maybe").join(keys.select("doc_id"), "doc_id", "left_anti"))
            .select("row.*"))


def releasing(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``step`` for ``mapInArrow``, with freed memory given back to the system before and after it.

    Python workers stay for later tasks.  Allocators keep what was freed, often more than a worker needs,
    and the next task or the JVM beside it cannot count on that memory.
    """
    def release() -> None:
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it; NumPy and Python allocate there
        if trim:
            trim(0)

    @wraps(step)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        yield from step(batches)
        release()

    return run


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of ``batch`` whose texts hold about ``most_bytes`` together; a longer text stands alone."""
    sizes = np.diff(text_offsets(batch.column(column)))
    start, total = 0, 0
    for row, size in enumerate(sizes):
        if total and total + size > most_bytes:
            yield start, row
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Where each text begins in the array's bytes, and where the last one ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and the offsets of each; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = text_offsets(texts)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]
