"""Reject documents whose statistics lie far from those of their language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import stage, table, text_bytes, text_slices
from tillroll.llm.words import SPACE, mixed, spans_hash, words

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
AXES = ["x0", "x1", "x2", "x3"]
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
WINDOW = 5

#: A source's estimate is drawn towards its language's as if that rested on so many documents more.
DRAWN = 50
#: Documents of each group that the first estimate is drawn from, about; later ones use all.
FIRST_ROWS = 1_000
#: Share of a group's documents that the estimate rests on, and how often it is refined over all of them.
CORE, STEPS = 0.75, 2
#: Standard deviation, on the transformed scale, below which no statistic counts as steadier.
FLOOR = 0.1
#: Squared distance that one in 100,000 documents would exceed if the four statistics were normal.
CUTOFF = 28.5


def rule_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Exact counts for each text: words, their characters, symbols, repeated lines, repeated passages, lines with a word."""
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    inside = ~SPACE[data]
    found = words(data, offsets)
    n_words = np.bincount(found.text, minlength=texts)

    # Lines end at a line feed or with their text; those without a word do not count.
    feeds = data == 0x0A
    line = np.cumsum(feeds) - feeds + owner
    kept = ~feeds
    _, begin, size = np.unique(line[kept], return_index=True, return_counts=True)
    worded = np.add.reduceat(inside[kept], begin) > 0 if len(begin) else np.zeros(0, bool)
    of_text = owner[kept][begin][worded]
    hashes = spans_hash(data[kept], size)[worded] ^ mixed(of_text.astype(np.uint64))
    _, first = np.unique(hashes, return_index=True)
    n_lines = np.bincount(of_text, minlength=texts)

    # Windows of words that occur again in their text; each word in one of them counts once.
    repeated = np.zeros(len(found.text) + 1, np.int64)
    if len(found.text) >= WINDOW:
        last = len(found.text) - WINDOW + 1
        whole = np.flatnonzero(found.text[:last] == found.text[WINDOW - 1:])
        passage = mixed(found.text[whole].astype(np.uint64))
        for k in range(WINDOW):
            passage = mixed(passage + found.hash[whole + k])
        _, which, times = np.unique(passage, return_inverse=True, return_counts=True)
        again = whole[times[which] > 1]
        repeated[again] += 1
        repeated[again + WINDOW] -= 1
    covered = np.cumsum(repeated)[:-1] > 0
    return {"n_words": n_words,
            "word_chars": np.bincount(owner, inside & ((data & 0xC0) != 0x80), texts).astype(np.int64),
            "n_symbols": np.bincount(owner, SYMBOL[data], texts).astype(np.int64),
            "n_dup_lines": n_lines - np.bincount(of_text[first], minlength=texts),
            "n_repeat_words": np.bincount(found.text, covered, texts).astype(np.int64),
            "n_lines": n_lines}


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the statistics of every whole text; NULL has no words."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch, "text", 1 << 20):
                part = batch.slice(start, end - start)
                counts = rule_statistics(*text_bytes(part.column("text")))
                yield pa.record_batch([*part.columns[:3], *(pa.array(counts[name].astype(np.int64)) for name in STATISTICS)],
                                      [*part.schema.names[:3], *STATISTICS])

    schema = docs.select("doc_id", "lang", "source").schema
    for name in STATISTICS:
        schema = schema.add(name, "long")
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(measure, schema)


def transformed() -> dict[str, Column]:
    """Statistics on scales where ordinary documents of any length spread alike.

    Some typical words or lines are added to each text, so that a short one needs
    more than a chance word to stand out.
    """
    return {"x0": 4 * F.log((F.col("word_chars") + 300) / (F.col("n_words") + 50)),
            "x1": F.sqrt(F.col("n_symbols") / (F.col("n_words") + 50)),
            "x2": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 10)),
            "x3": F.sqrt(F.col("n_repeat_words") / (F.col("n_words") + 50))}


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its group's ``centre`` under ``precision``."""
    away = [F.col(x) - F.col("centre")[i] for i, x in enumerate(AXES)]
    return sum(away[i] * away[j] * F.col("precision")[i * len(AXES) + j] for i in range(len(AXES)) for j in range(len(AXES)))


def _estimate(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return points.mean(0), np.cov(points.T, bias=True).reshape(len(AXES), -1) + FLOOR ** 2 * np.eye(len(AXES))


def smallest_determinant(points: np.ndarray, starts: int = 20, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the CORE share of ``points`` with the smallest covariance determinant found.

    From several random beginnings, the nearest points under each estimate give
    the next one, which never has a larger determinant.
    """
    core = max(1, int(np.ceil(CORE * len(points))))
    random, best = np.random.default_rng(seed), None
    for _ in range(starts):
        centre, spread = _estimate(points[random.choice(len(points), min(len(points), 2 * len(AXES)), replace=False)])
        for _ in range(10):
            away = points - centre
            near = np.argsort(np.einsum("ni,ij,nj->n", away, np.linalg.inv(spread), away), kind="stable")[:core]
            centre, spread = _estimate(points[near])
        size = np.linalg.det(spread)
        if best is None or size < best[0]:
            best = size, centre, spread
    return best[1], best[2]


def group_estimates(vectors: DataFrame) -> DataFrame:
    """``centre`` and ``precision`` of each ``lang`` and ``pool``: minimum covariance determinant over all its rows.

    A sample of each group gives the first estimate.  Each further step measures
    all rows, takes the CORE share nearest to the estimate, and estimates again
    from their sums.
    """
    keys = ["lang", "pool"]
    share = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 32) - 1)) / F.lit(float(1 << 32))
    sample = vectors.where(share * F.col("group_rows") < FIRST_ROWS).select(*keys, *AXES)

    def first(group: pd.DataFrame) -> pd.DataFrame:
        centre, spread = smallest_determinant(group[AXES].to_numpy())
        return group[keys][:1].assign(centre=[centre], precision=[np.linalg.inv(spread).ravel()])

    schema = "lang string, pool string, centre array<double>, precision array<double>"
    found = stage(sample.groupBy(*keys).applyInPandas(first, schema), "estimates")
    products = [(i, j) for i in range(len(AXES)) for j in range(i, len(AXES))]

    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            precision = []
            for row in batch[[f"c{i}{j}" for i, j in products]].to_numpy():
                spread = np.zeros((len(AXES), len(AXES)))
                for (i, j), value in zip(products, row, strict=True):
                    spread[i, j] = spread[j, i] = value
                precision.append(np.linalg.inv(spread + FLOOR ** 2 * np.eye(len(AXES))).ravel())
            yield batch[[*keys, "centre"]].assign(precision=precision)

    for _ in range(STEPS):
        near = _with_group(vectors, found).select(*keys, *AXES, _distance().alias("distance"))
        limits = stage(near.groupBy(*keys).agg(F.percentile_approx("distance", CORE, 1000).alias("limit")), "limits")
        core = _with_group(near, limits).where("distance <= limit")
        sums = core.groupBy(*keys).agg(F.array(*[F.avg(x) for x in AXES]).alias("centre"),
                                       *[F.covar_pop(AXES[i], AXES[j]).alias(f"c{i}{j}") for i, j in products])
        found = stage(sums.mapInPandas(again, schema), "estimates")
    return found


def drawn_estimates(sources: DataFrame, languages: DataFrame) -> DataFrame:
    """Each source's estimate mixed with its language's; the more documents a source has, the more its own counts.

    ``sources`` has ``group_rows`` beside the columns of ``group_estimates``.
    """
    wide = languages.select(F.col("lang").alias("_lang"), F.col("centre").alias("wide_centre"), F.col("precision").alias("wide_precision"))

    def mix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centres, precisions = [], []
            for row in batch.itertuples():
                own = row.group_rows / (row.group_rows + DRAWN)
                spread, wide_spread = (np.linalg.inv(np.reshape(p, (len(AXES), -1))) for p in (row.precision, row.wide_precision))
                apart = np.subtract(row.centre, row.wide_centre)
                centres.append(own * np.asarray(row.centre) + (1 - own) * np.asarray(row.wide_centre))
                mixed_spread = own * spread + (1 - own) * wide_spread + own * (1 - own) * np.outer(apart, apart)
                precisions.append(np.linalg.inv(mixed_spread).ravel())
            yield batch[["lang", "pool"]].assign(centre=centres, precision=precisions)

    return (sources.join(wide, F.col("lang").eqNullSafe(F.col("_lang"))).drop("_lang")
            .mapInPandas(mix, "lang string, pool string, centre array<double>, precision array<double>"))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    groups = groups.withColumnsRenamed({"lang": "_lang", "pool": "_pool"})
    return (rows.join(groups, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("pool").eqNullSafe(F.col("_pool")))
            .drop("_lang", "_pool"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Base rules, then robust outlier rejection: the statistics, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules with fewer than 10 words or with more than
    a fifth of them in passages that repeat.  The others are kept if their
    transformed statistics are within CUTOFF of the robust centre of their
    language and source, which for a small source leans on that of its language.
    NULL languages and sources are groups like any other.  Repeated rows count each;
    an empty table gives no rows; texts of any length are read whole.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = stage(measured(docs), "rule-statistics").withColumn("base_failed", base_failed)
    counted = counted.withColumns(transformed()).withColumn("pool", F.col("source"))
    sizes = stage(counted.groupBy("lang", "pool").agg(F.count(F.lit(1)).alias("group_rows")), "group-sizes")
    by_source = _with_group(counted, sizes)
    whole = sizes.groupBy("lang").agg(F.sum("group_rows").alias("group_rows")).withColumn("pool", F.lit(""))
    by_language = _with_group(counted.withColumn("pool", F.lit("")), whole)
    estimates = stage(drawn_estimates(_with_group(group_estimates(by_source), sizes), group_estimates(by_language)), "drawn-estimates")
    far = _with_group(counted, estimates).withColumn("distance", _distance())
    return far.select("doc_id", *STATISTICS, "base_failed", "distance",
                      (~F.col("base_failed") & (F.col("distance") <= CUTOFF)).alias("kept"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_documents(table(spark, folder, "documents"))
