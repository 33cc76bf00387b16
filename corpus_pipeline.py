"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the other tables, and returns a DataFrame.  All stages but the
last return the columns of ``documents``.  ``run`` writes every stage's result
to the shared checkpoint folder before the next one starts, so a lost executor
costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, line_dedup, mixing, quality, simhash
from tillroll.llm.common import stage, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the classifier learned from ``labels`` rejects."""
    return quality.accepted_documents(docs, quality.learned_quality(docs, table(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier line of the corpus, and count characters anew."""
    left = line_dedup.without_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return left.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for, up to twice."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training tokens of each document, and the text that they decode to."""
    return (bpe.encode_documents(docs, decoded=True)
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "text"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
