"""Identify the language of documents by prediction by partial matching."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import bounded_sample, crc_part, table, text_bytes, text_slices

#: Bytes of context that a prediction uses at most.
ORDER = 3
#: Learned documents of each language, about.
SAMPLE = 4_000
#: A context enters a language's tree once it was seen so often.
LEAST_SEEN = 4


def gram_counts(docs: DataFrame, label: str) -> DataFrame:
    """How often each run of ORDER + 1 bytes occurs in the texts of each label: ``label``, ``gram``, ``n``.

    A text is read as if ORDER zero bytes came before it, so its first bytes count too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in pc.unique(batch.column(0)).to_pylist():
                part = batch.filter(pc.equal(batch.column(0), value))
                for start, end in text_slices(part, "text"):
                    grams, n = np.unique(_grams(*text_bytes(part.column("text")[start:end])), return_counts=True)
                    yield pa.record_batch([pa.array([value] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                                           pa.array(n.astype(np.int64))], ["label", "gram", "n"])

    texts = docs.select(F.col(label).cast("string").alias("label"), "text").dropna()
    return (texts.mapInArrow(count, "label string, gram long, n long")
            .groupBy("label", "gram").agg(F.sum("n").alias("n")))


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, the ORDER bytes before it in its text and the byte itself, as one number."""
    grams = data.astype(np.uint32)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER + 1):
        earlier = np.zeros(len(data), np.uint32)
        earlier[back:] = data[:-back]
        grams |= np.where(place >= back, earlier, 0).astype(np.uint32) << np.uint32(8 * back)
    return grams


class ContextTrees:
    """Byte context trees of several languages with frozen counts, and the code lengths they give.

    A byte is coded in the longest context of its language's tree.  A context
    seen n times with d different bytes gives a byte seen c times the
    probability c / (n + d) and the escape d / (n + d), after which the next
    shorter context is asked; past the empty context all 256 bytes are equally
    likely.  With frozen counts the code length of a byte depends only on the
    ORDER bytes before it, so all of them are worked out once: a table from
    contexts to rows, and a table with a row for each context in any tree and a
    column for each byte.  Bytes never seen in learning share one column.
    """

    def __init__(self, counts: Mapping[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        if not counts:
            return
        seen = np.zeros(256, bool)
        seen[0] = True  # what stands before a text
        for grams, _ in counts.values():
            seen[grams & 0xFF] = True
        self.letter = np.where(seen, np.cumsum(seen), 0).astype(np.int32)
        self.width = int(seen.sum()) + 1
        width = self.width
        contexts = {0: np.zeros(1, np.int64)}
        digits = {name: [self.letter[(grams >> (8 * back)) & 0xFF].astype(np.int64) for back in range(ORDER + 1)]
                  for name, (grams, _) in counts.items()}
        tallies: dict[tuple[str, int], np.ndarray] = {}
        for order in range(1, ORDER + 1):
            kept = []
            for name, (_, n) in counts.items():
                context = sum(digits[name][back] * width ** (back - 1) for back in range(1, order + 1))
                total = np.bincount(context, n, width ** order)
                kept.append(np.flatnonzero(total >= LEAST_SEEN))
            contexts[order] = np.unique(np.concatenate(kept)) if kept else np.zeros(0, np.int64)
        # Bits for each byte, from the empty context to the longest ones.
        before = np.full((1, width, len(counts)), 8.0)
        for order in range(ORDER + 1):
            rows = np.full(width ** order, -1, np.int32)
            rows[contexts[order]] = np.arange(len(contexts[order]))
            bits = np.empty((len(contexts[order]), width, len(counts)), np.float32)
            shorter = before if order == 0 else before[self.rows[contexts[order] % width ** (order - 1)]]
            for k, name in enumerate(self.languages):
                context = sum((digits[name][back] * width ** (back - 1) for back in range(1, order + 1)),
                              np.zeros(len(digits[name][0]), np.int64))
                row = rows[context]
                c = np.zeros((len(bits), width))
                np.add.at(c, (row[row >= 0], digits[name][0][row >= 0]), counts[name][1][row >= 0])
                n, d = c.sum(1, keepdims=True), (c > 0).sum(1, keepdims=True)
                known = n >= (LEAST_SEEN if order else 1)
                with np.errstate(divide="ignore", invalid="ignore"):
                    bits[:, :, k] = np.where(known, np.where(c > 0, -np.log2(c / (n + d)), shorter[:, :, k] - np.log2(d / (n + d))),
                                             shorter[:, :, k])
            if order:  # a context in no tree is read as the next shorter one
                missing = rows < 0
                rows = np.where(missing, self.rows[np.arange(width ** order) % width ** (order - 1)] + len(bits), rows)
                before = np.concatenate([bits, before]).astype(np.float32)
            else:
                before = bits
            self.rows = rows.astype(np.int32)
        self.bits = before.reshape(-1, len(counts))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text: one row per text, one column per language."""
        grams = _grams(data, offsets)
        context = np.zeros(len(data), np.int32)
        for back in range(ORDER, 0, -1):
            context = context * self.width + self.letter[(grams >> np.uint32(8 * back)) & np.uint32(0xFF)]
        bits = self.bits[self.rows[context] * self.width + self.letter[data]]
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(bits, 0, np.float64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> ContextTrees:
    """Context trees from about ``sample`` documents of each value of ``lang``; NULL is no language.

    The counts that reach the driver are bounded by the sample.
    """
    known = bounded_sample(docs.where("lang is not null").select("doc_id", "lang", "text"), "doc_id", "lang", sample)
    counts = gram_counts(known, "lang").toPandas()
    return ContextTrees({name: (part["gram"].to_numpy(np.int64), part["n"].to_numpy(np.float64))
                         for name, part in counts.groupby("label")})


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """The language whose tree codes each whole text shortest: ``doc_id``, ``lang_pred``, ``score``, ``bits_per_byte``.

    ``score`` is the winner's share when each language is weighed by 2 to the
    minus its bits per byte times 16, so that it does not run to 1 on every long
    text.  NULL, empty and letterless texts are ``und`` with score 0, as is every
    text when no language was learned; equal lengths go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            for start, end in text_slices(batch, "text", 1 << 20):
                part = batch.slice(start, end - start)
                data, offsets = text_bytes(part.column("text"))
                letters = pc.match_substring_regex(part.column("text").fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
                if trees.languages:
                    rate = trees.code_lengths(data, offsets) / np.maximum(1, np.diff(offsets))[:, None]
                    best = rate.argmin(1)
                    weight = np.exp2(-16 * (rate - rate.min(1, keepdims=True)))
                    score, least = 1 / weight.sum(1), rate.min(1)
                else:
                    letters = np.zeros(len(letters), bool)
                    best, score, least = np.zeros(len(letters), int), np.zeros(len(letters)), np.zeros(len(letters))
                names = np.array([*trees.languages, "und"], object)
                yield pa.record_batch([part.column("doc_id"), pa.array(names[np.where(letters, best, -1)], pa.string()),
                                       pa.array(np.where(letters, score, 0.0)), pa.array(np.where(letters, least, 0.0))],
                                      ["doc_id", "lang_pred", "score", "bits_per_byte"])

    schema = docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double")
    return docs.select("doc_id", "text").mapInArrow(identify, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = table(spark, folder, "documents")
    held_out = crc_part("doc_id", 3) == 1
    trees = learn_languages(docs.where(~held_out))
    return identify_languages(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")
