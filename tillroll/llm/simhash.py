"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tillroll.llm.common import stage, table, text_slices, without_keys
from tillroll.llm.components import components

#: Byte positions that index a fingerprint: any five of the eight hold one of these threes.
INDEXED = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]
#: Each of them with each two of the other five positions, ten in a row.
DIVIDED = [(*three, *two) for three in INDEXED for two in combinations(sorted({*range(8)} - {*three}), 2)]
#: Fingerprints in one entry of the index beyond which it is divided.
CROWDED = 1_000


def fingerprint(text: bytes, words_each: int = 3) -> bytes:
    """The 64-bit SimHash of a text's word shingles, eight bytes, the highest first.

    ASCII letters are lower-cased and words are runs of anything but ASCII white
    space.  A text with fewer words is one shingle; one without words has the
    fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return bytes(8)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(words_each, len(words))))))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[start:start + (1 << 14)], axis=1).sum(0, dtype=np.uint32)
    return np.packbits(2 * ones > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """The fingerprint of every whole text as a signed integer: ``doc_id``, ``fp``; NULL counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch, "text"):
                part = batch.slice(start, end - start)
                texts = part.column("text").cast(pa.binary()).to_pylist()
                found = b"".join(fingerprint(text or b"", words_each) for text in texts)
                yield pa.record_batch([part.column("doc_id"), pa.array(np.frombuffer(found, ">i8").astype(np.int64))],
                                      ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(compute, docs.select("doc_id").schema.add("fp", "long"))


def _masks(positions: list[tuple[int, ...]]) -> Column:
    """For each tuple of positions, a number whose bits are set in the bytes there."""
    masks = [sum(0xFF << 8 * position for position in chosen) for chosen in positions]
    return F.expr(f"array({', '.join(f'{(mask ^ 1 << 63) - (1 << 63)}L' for mask in masks)})")


def _entries(nodes: DataFrame, masks: Column) -> DataFrame:
    """The index entries of each row: the place of each of its ``masks`` as ``number``, and the fingerprint's bytes there."""
    entries = nodes.select("*", F.posexplode(masks).alias("number", "mask"))
    return entries.withColumn("bytes", F.col("fp").bitwiseAND(F.col("mask"))).drop("mask")


def linked_fingerprints(nodes: DataFrame, most_bits: int = 3) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``most_bits`` (0 to 3) bits: nodes ``a`` and ``b``.

    ``nodes`` has one row per fingerprint: ``fp`` and ``node``.  Three bits touch
    at most three bytes, so a pair shares at least five of its eight positional
    bytes, and with them all bytes of an INDEXED entry.  Of the pairs that meet
    in an entry, those that share enough positional bytes in all are kept, and
    their bits compared.  An entry that many fingerprints share is divided by two
    more positions at a time; a linked pair shares at least two of the other five,
    so it meets again, and no entry has to hold the pairs of a crowd.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("the byte index finds pairs that differ in at most three bits")
    index = _entries(nodes.select("fp", "node"), _masks(INDEXED))
    crowded = index.groupBy("number", "bytes").count().where(F.col("count") > CROWDED).select("number", "bytes")
    apart = (index.join(crowded, ["number", "bytes"], "left_semi").select("fp", "node", F.col("number").alias("parent")))
    apart = (_entries(apart, F.slice(_masks(DIVIDED), 10 * F.col("parent") + 1, 10))
             .select("fp", "node", (10 * F.col("parent") + F.col("number") + len(INDEXED)).alias("number"), "bytes"))
    index = index.join(crowded, ["number", "bytes"], "left_anti").select("fp", "node", "number", "bytes").unionByName(apart)

    difference = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    shared = sum((F.shiftright(difference, 8 * p).bitwiseAND(F.lit(0xFF)) == 0).cast("int") for p in range(8))
    near = ((F.col("a.number") == F.col("b.number")) & (F.col("a.bytes") == F.col("b.bytes")) & (F.col("a.fp") < F.col("b.fp"))
            & (shared >= 8 - most_bits) & (F.bit_count(difference) <= most_bits))
    return (index.alias("a").join(index.alias("b"), near)
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, words_each: int = 3, most_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id``, ``fp``, ``component_id``.

    Documents are linked when their fingerprints differ in at most ``most_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  NULL and empty texts share the fingerprint zero and
    are linked like any other.  Rows without an id take part under their
    fingerprint's other ids; an empty table gives no rows.

    Equal fingerprints are one node of the graph, so the pairs within a group of
    copies are never made.
    """
    found = stage(fingerprints(docs, words_each), "simhash")
    nodes = stage(found.groupBy("fp").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    groups = components(linked_fingerprints(nodes, most_bits))
    named = (nodes.join(groups.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
             .select("fp", F.coalesce("component", "node").alias("component_id")))
    return found.join(named, "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, words_each: int = 3, most_bits: int = 3) -> DataFrame:
    """The documents whose id is the smallest of their near-duplicate group, and those without an id."""
    groups = near_duplicates(docs, words_each, most_bits)
    return without_keys(docs, stage(groups.where("doc_id <> component_id").select("doc_id"), "near-copies"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints of three-word shingles at most three bits apart."""
    return (near_duplicates(table(spark, folder, "documents"))
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
