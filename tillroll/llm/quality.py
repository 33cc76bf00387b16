"""Score document quality: kernel ridge regression on text statistics, calibrated."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillroll.llm.common import bounded_sample, crc_part, stage, table, text_bytes, text_slices
from tillroll.llm.words import mixed, words

#: Learned documents of each label, about.
SAMPLE = 10_000
#: Random Fourier features, and the width of the kernel they approximate.
FEATURES, WIDTH = 384, 3.0
RIDGE = 1e-3
#: Scores from here on are accepted.
ACCEPTED = 0.3
#: One learned document in so many is kept from the regression to calibrate its scores.
CALIBRATED = 4

#: Kinds of bytes whose shares are measured, each with its bytes; all others are one more kind.
KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
         "space": b" \t\v\f\r", "line": b"\n", "stop": b".?", "comma": b",;:", "quote": b"'\"()-", "shout": b"!",
         "symbol": b"#*$%&", "markup": b"<>|{}[]\\/=_~^@+`", "accented": bytes(range(128, 256))}
KIND = np.full(256, len(KINDS), np.uint8)
for number, members in enumerate(KINDS.values()):
    KIND[list(members)] = number


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text: shares of kinds of bytes, lengths and repetition, scaled to a few units."""
    texts = len(offsets) - 1
    size = np.diff(offsets)
    counts = np.bincount(np.repeat(np.arange(texts), size) * (len(KINDS) + 1) + KIND[data],
                         minlength=texts * (len(KINDS) + 1)).reshape(texts, -1)
    found = words(data, offsets)
    n = np.bincount(found.text, minlength=texts)
    again = np.zeros(len(found.text), bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])
    owner = mixed(found.text.astype(np.uint64))
    _, first = np.unique(found.hash ^ owner, return_index=True)
    distinct = np.bincount(found.text[first], minlength=texts)
    per_word, some = 1 / np.maximum(n, 1), np.maximum(size, 1)[:, None]
    return np.column_stack([
        4 * np.sqrt(counts / some),
        np.log1p(n) / 2,
        np.log1p((size - counts[:, 3] - counts[:, 4]) * per_word),
        4 * np.sqrt(np.bincount(found.text, again, texts) * per_word),
        4 * distinct * per_word,
        np.log1p(n / (1 + counts[:, 4])) / 2,
    ])


def with_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``stats``, the statistics of each whole text; NULL counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch, "text", 1 << 20):
                part = batch.slice(start, end - start)
                stats = text_statistics(*text_bytes(part.column("text")))
                others = [name for name in part.schema.names if name != "text"]
                yield pa.record_batch([*(part.column(name) for name in others),
                                       pa.array(list(stats), pa.list_(pa.float64()))], [*others, "stats"])

    return docs.mapInArrow(measure, docs.drop("text").schema.add("stats", ArrayType(DoubleType())))


@dataclass
class QualityModel:
    """Random Fourier features, ridge weights on them, and the calibration of their sum."""

    mean: np.ndarray
    spread: np.ndarray
    turns: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel between rows of statistics."""
        waves = np.cos((stats - self.mean) / self.spread @ self.turns + self.phase) * np.sqrt(2 / len(self.phase))
        return np.column_stack([waves, np.ones(len(stats))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)


def isotonic(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing steps that fit the labels best: middle of each step, and its height."""
    order = np.argsort(raw, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, number, sum of raw scores
    for x, y in zip(raw[order], label[order], strict=True):
        blocks.append([y, 1, x])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    total, number, place = np.array(blocks).T
    return place / number, total / number


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 7) -> QualityModel | None:
    """Fit the model on about ``sample`` documents of each label (``doc_id``, ``label`` 0 or 1); None without labels.

    The sample's statistics are summed to normal equations in each partition,
    and only those sums and the calibration scores reach the driver.
    """
    chosen = bounded_sample(labels.where("label is not null").select(F.col("doc_id").alias("_id"), F.col("label").cast("double")),
                            "_id", "label", sample)
    learned = with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
                              .select("doc_id", "label", "text"))
    learned = stage(learned.repartition(8), "quality-sample")
    width = len(KINDS) + 6
    moments = learned.agg(F.count(F.lit(1)), *[f(F.col("stats")[k]) for k in range(width) for f in (F.avg, F.stddev_pop)]).first()
    if not moments[0]:
        return None
    random = np.random.default_rng(seed)
    model = QualityModel(np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 0.05),
                         random.normal(size=(width, FEATURES)) / WIDTH, random.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            rows = model.features(np.stack(batch.column("stats").to_numpy(zero_copy_only=False)))
            total += rows.T @ np.column_stack([rows, batch.column("label").to_numpy()])
        yield pa.record_batch([pa.array([total.tobytes()])], ["total"])

    held = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATED)) == 0
    parts = learned.where(~held).select("stats", "label").mapInArrow(sums, "total binary").collect()
    total = sum(np.frombuffer(row["total"]).reshape(FEATURES + 1, FEATURES + 2) for row in parts)
    rows = max(total[-1, -2], 1)
    model.weights = np.linalg.solve(total[:, :-1] / rows + RIDGE * np.eye(FEATURES + 1), total[:, -1] / rows)
    rest = learned.where(held).select("stats", "label").toPandas()
    if len(rest):
        model.raw, model.calibrated = isotonic(model.features(np.stack(rest["stats"])) @ model.weights, rest["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The probability that each whole text is of good quality: ``doc_id``, ``score``.

    NULL and empty texts are scored by their statistics like any other; without
    a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch, "text", 1 << 20):
                part = batch.slice(start, end - start)
                stats = text_statistics(*text_bytes(part.column("text")))
                scores = shared.value.score(stats) if shared.value else np.full(len(stats), 0.5)
                yield pa.record_batch([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, docs.select("doc_id").schema.add("score", "double"))


def learned_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """The model learned from the rows of ``labels`` outside the held-out fifth."""
    learned = labels.where(crc_part("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    return learn_quality(docs, learned)


def accepted_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ACCEPTED, with their columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch, "text", 1 << 20):
                part = batch.slice(start, end - start)
                if shared.value:
                    part = part.filter(pa.array(shared.value.score(text_statistics(*text_bytes(part.column("text")))) >= ACCEPTED))
                yield part

    return docs.mapInArrow(accept, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones; ``held_out`` marks the rest."""
    docs = table(spark, folder, "documents")
    return (score_quality(docs, learned_quality(docs, table(spark, folder, "labels")))
            .select("doc_id", (crc_part("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))
