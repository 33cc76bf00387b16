"""Ranked lexical search: the documents that best match each of many queries, scored exactly.

A document's terms fold into a sketch: each term falls on one of its places by
hash, and a place holds the largest impact there.  What a query's terms find at
their places can only be too high, so documents are rescored in descending order
of this bound until no other can still be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import table, text_bytes, text_slices
from tillroll.llm.words import Words, words

#: ASCII bytes other than digits and letters keep terms apart.
APART = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])
LOWER = np.array([byte + 32 if 0x41 <= byte <= 0x5A else byte for byte in range(256)], np.uint8)
#: Places of a sketch.
PLACES = 1 << 10
#: Queries that are looked up together, in one pass over the documents.
QUERIES = 1_000
#: Groups that the results of one query are first ranked in.
GROUPS = 64


def terms(texts: pa.Array) -> Words:
    """The terms of several texts: runs of digits, letters and all characters beyond ASCII, A-Z lower-cased."""
    data, offsets = text_bytes(texts)
    return words(LOWER[data], offsets, APART)


@dataclass
class Queries:
    """The terms of many queries: their hashes in ascending order, and which query holds which."""

    hashes: np.ndarray
    of_query: list[np.ndarray]

    @classmethod
    def read(cls, texts: list[str | None]) -> Queries:
        found = terms(pa.array(texts, pa.string()))
        hashes = np.unique(found.hash)
        return cls(hashes, [np.unique(np.searchsorted(hashes, found.hash[found.text == i])) for i in range(len(texts))])

    def named(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are terms of a query, and their numbers."""
        number = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[number] == hashes
        return known, number[known]


def document_terms(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different terms of each text: text, hash, occurrences."""
    order = np.lexsort((found.hash, found.text))
    text, hashes = found.text[order], found.hash[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(text)), bool),
                                           (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])]))
    return text[first], hashes[first], np.diff(np.append(first, len(text)))


def collection_counts(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each term of the queries the documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(queries.hashes) + 2, np.int64)
        for batch in batches:
            for start, end in text_slices(batch, "text"):
                found = terms(batch.column("text").slice(start, end - start))
                _, hashes, _ = document_terms(found)
                totals[:-2] += np.bincount(queries.named(hashes)[1], minlength=len(queries.hashes))
                totals[-2:] += len(np.unique(found.text)), len(found.text)
        seen = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(seen), pa.array(totals[seen])], ["number", "times"])

    totals = np.zeros(len(queries.hashes) + 2, np.int64)
    counted = docs.select("text").mapInArrow(count, "number long, times long").groupBy("number").agg(F.sum("times"))
    for number, times in counted.collect():  # one row for each term of the queries at most
        totals[number] = times
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class Ranking:
    """The best documents of each query among those seen so far."""

    def __init__(self, queries: Queries, documents: int, all_terms: int, holding: np.ndarray, most: int):
        self.queries, self.documents, self.all_terms, self.most = queries, documents, all_terms, most
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        place = (queries.hashes % np.uint64(PLACES)).astype(np.int64)
        self.lookup = np.zeros((PLACES, len(queries.of_query)), np.float32)
        for query, numbers in enumerate(queries.of_query):
            np.add.at(self.lookup[:, query], place[numbers], self.weight[numbers])
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.of_query]

    def add(self, texts: pa.Array, ids: np.ndarray) -> None:
        found = terms(texts)
        size = np.bincount(found.text, minlength=len(texts))
        discount = 50 + 50 * size * self.documents // max(1, self.all_terms)
        text, hashes, times = document_terms(found)
        impact = 1_000_000_000 * times // (1000 * times + 20 * discount[text])

        sketch = np.zeros((len(texts), PLACES), np.float32)
        np.maximum.at(sketch.reshape(-1), text * PLACES + (hashes % np.uint64(PLACES)).astype(np.int64), impact.astype(np.float32))
        bound = (sketch @ self.lookup) * np.float32(1.001)  # more than rounding can take away

        known, number = self.queries.named(hashes)
        exact = np.zeros((len(texts), len(self.queries.hashes)), np.int32)
        exact[text[known], number] = impact[known]
        for query in np.flatnonzero(bound.max(0, initial=0) > 0).tolist():
            self._rescore(query, bound[:, query], exact, ids)

    def _rescore(self, query: int, bound: np.ndarray, exact: np.ndarray, ids: np.ndarray) -> None:
        """Score documents in descending order of their bounds until the rest is below the worst of the best."""
        numbers = self.queries.of_query[query]
        order = np.argsort(-bound)
        done, step = 0, self.most
        while done < len(order):
            scores, best = self.best[query]
            least = scores[-1] if len(scores) == self.most else 1
            chosen = order[done:done + step]
            chosen = chosen[bound[chosen] >= least]
            if not len(chosen):
                break
            score = exact[np.ix_(chosen, numbers)].astype(np.int64) @ self.weight[numbers]
            chosen, score = chosen[score >= least], score[score >= least]
            scores, best = np.append(scores, score), np.append(best, ids[chosen])
            first = np.lexsort((best, -scores))[:self.most]
            self.best[query] = scores[first], best[first]
            done, step = done + step, 2 * step


def _best_of_block(docs: DataFrame, texts: list[str | None], most: int) -> DataFrame:
    """The best documents for each of some queries: ``query``, its place among ``texts``, ``doc_id``, ``score``, ``rank``."""
    queries = Queries.read(texts)
    spark = docs.sparkSession
    schema = "query int, doc_id long, score long"
    if not len(queries.hashes):
        return spark.createDataFrame([], schema + ", rank int")
    given = spark.sparkContext.broadcast((queries, *collection_counts(docs, queries)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(*given.value, most)
        for batch in batches:
            ids = np.asarray(batch.column("doc_id"))
            for start, end in text_slices(batch, "text"):
                ranking.add(batch.column("text").slice(start, end - start), ids[start:end])
        query = np.repeat(np.arange(len(ranking.best), dtype=np.int32), [len(ids) for _, ids in ranking.best])
        scores, ids = (np.concatenate(column) for column in zip(*ranking.best))
        yield pa.record_batch([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    found = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(rank, schema)
    order = F.desc("score"), F.asc("doc_id")
    group = F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("query", group).orderBy(*order))).where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= most))


def best_documents(docs: DataFrame, queries: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` documents with the highest scores above zero for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term's weight falls with the number of documents that hold it, and its
    impact grows with its occurrences and falls with the document's length.
    ``queries`` has ``item_id`` and ``text``.  Equal scores rank by ascending
    ``doc_id``.  A NULL or empty text, of a document or a query, has no terms and
    finds nothing; repeated queries count once; documents without an id are
    counted but not returned.  Long texts are scored whole.

    Queries are taken in blocks, each with one pass to count and one to rank.  A
    task keeps only the best documents of each query.
    """
    asked = queries.select("item_id", "text").where("text is not null").distinct()
    blocks = -(-asked.count() // QUERIES)
    results = docs.sparkSession.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, "
                                                    "rank int, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)],
                                                  f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found = _best_of_block(docs, [row["text"] for row in rows], most)
        results = results.unionByName(found.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"))
    return results


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
