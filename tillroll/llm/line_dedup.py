"""Remove lines that nearly repeat an earlier line of the corpus: an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import maybe_in, packed, releasing, stage, table, text_bytes, text_slices
from tillroll.llm.words import mixed, words
from tillroll.session import FEW_KEYS, sent_if_few

#: Lines match when their sets of words have at least this Jaccard similarity, in hundredths.
SIMILAR = 80
#: Words are ranked by how common their hash's class is; any ranking gives the same matches.
CLASSES = 1 << 18
#: Tasks that add up the counts of all others.
ADDERS = 8
#: Entries in a bucket of words, more or less, and pairs of them that are held against each other at a time.
ENTRIES, PAIRS = 1 << 18, 1 << 19
#: Words of a set, the same ones in most variants of a line, by which it looks for the earliest variant.
LEADING = 3
#: Sets of up to so many words have a sketch of 64 bits, larger ones of 128.
SHORT = 64
#: A set as it is found under one of its words.
ENTRY = np.dtype([("word", "<i4"), ("at", "<i8"), ("n", "<i4"), ("place", "<i4"), ("low", "<u8"), ("high", "<u8"), ("settled", "?")])


def class_ranks(docs: DataFrame) -> np.ndarray:
    """The rank of each of CLASSES hash classes by how many words of the corpus fall into it, the rarest first."""
    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for start, end in text_slices(batch, "text", 1 << 20):
                found = words(*text_bytes(batch.column("text")[start:end]), quick=True)
                total += np.bincount((found.hash % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
        yield counted(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield counted(added(part for batch in batches for part in batch.column("counts")))

    def counted(total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([pa.compress(total.tobytes(), "zstd", asbytes=True)], pa.binary())], ["counts"])

    def added(parts: Iterable[pa.BinaryScalar]) -> np.ndarray:
        total = np.zeros(CLASSES, np.int64)
        for part in parts:
            total += np.frombuffer(pa.decompress(part.as_py(), total.nbytes, "zstd"), np.int64)
        return total

    counts = docs.select("text").mapInArrow(count, "counts binary").repartition(ADDERS).mapInArrow(add, "counts binary")
    total = added(counts.toArrow().column("counts"))
    ranks = np.empty(CLASSES, np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(CLASSES, dtype=np.uint64)
    return ranks


def _rarest_first(line: np.ndarray, word: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The order of words by line, the rank of their class, and hash.

    A line's number, a rank and what else matters of a hash mostly fit one number,
    which sorts much faster; if they do not, the columns are sorted one by one.
    """
    rank = ranks[(word % np.uint64(CLASSES)).astype(np.int64)]
    key = line.astype(np.uint64) << np.uint64(42) | rank << np.uint64(24) | word >> np.uint64(40)
    order = np.argsort(key)
    key, sorted_word = key[order], word[order]
    if len(line) and (line[-1] >> 22 or np.any((key[1:] == key[:-1]) & (sorted_word[1:] != sorted_word[:-1]))):
        return np.lexsort((word, rank, line))
    return order


def line_sets(docs: DataFrame) -> DataFrame:
    """One row per line that has a word.

    ``doc_id``, ``line`` (from 0), ``set`` (a hash of its set of words), ``n``
    (their number), ``low`` and ``high`` (a sketch: each word flips one bit), and
    ``prefix``: hashes of the rarest words, so many that similar sets share one.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(class_ranks(docs))

    @releasing
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch, "text", 1 << 20):
                part = batch.slice(start, end - start)
                data, offsets = text_bytes(part.column("text"))
                found = words(data, offsets, quick=True)
                feeds = np.flatnonzero(data == 0x0A)
                line = np.searchsorted(feeds, found.start) + found.text  # texts are apart, as are their lines
                order = _rarest_first(line, found.hash, ranks.value)
                line, word, text = line[order], found.hash[order], found.text[order]
                new = np.ones(len(line), bool)
                new[1:] = (line[1:] != line[:-1]) | (word[1:] != word[:-1])
                line, word, text = line[new], word[new], text[new]
                first = np.flatnonzero(np.diff(line, prepend=-1))
                if not len(first):
                    continue
                n = np.diff(np.append(first, len(line)))
                bit, upper = np.uint64(1) << (word & np.uint64(63)), (word & np.uint64(64)) > 0
                upper &= np.repeat(n > SHORT, n)
                none = np.uint64(0)
                numbers = [np.add.reduceat(mixed(word), first), np.bitwise_xor.reduceat(np.where(upper, none, bit), first),
                           np.bitwise_xor.reduceat(np.where(upper, bit, none), first)]
                length = n + (-SIMILAR * n // 100) + 1
                rank = np.arange(len(line)) - np.repeat(first, n)
                prefix = (word[rank < np.repeat(length, n)] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                owner = text[first]
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(owner)),
                     pa.array((line[first] - owner - np.searchsorted(feeds, offsets[owner])).astype(np.int32)),
                     pa.array(n.astype(np.int32)), *(pa.array(x.view(np.int64)) for x in numbers),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(prefix))],
                    ["doc_id", "line", "n", "set", "low", "high", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, line int, n int, set long, low long, high long, prefix array<int>")


def _plausible(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets ``a`` and ``b`` that share a word can be similar, by length, position and sketch.

    Similar sets of a and b words have at least SIMILAR (a + b) / (100 + SIMILAR)
    in common.  The first shared word leaves only what follows it in either order,
    and every bit in which the sketches differ stands for a word not shared.
    """
    low, high = a["low"] ^ b["low"], a["high"] ^ b["high"]
    folded = (a["n"] > SHORT) != (b["n"] > SHORT)
    apart = np.where(folded, np.bitwise_count(low ^ high), np.bitwise_count(low) + np.bitwise_count(high)).astype(np.int64)
    both = a["n"].astype(np.int64) + b["n"]
    most = np.minimum(np.minimum(a["n"] - a["place"], b["n"] - b["place"]), (both - apart) // 2)
    return (100 + SIMILAR) * most >= SIMILAR * both


def _to_leaders(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each entry with the earliest one of its word and about its size."""
    scale = np.floor(np.log(rows["n"]) / 0.22)
    order = np.lexsort((rows["at"], scale, rows["word"]))
    word, scale = rows["word"][order], scale[order]
    new = np.ones(len(order), bool)
    new[1:] = (word[1:] != word[:-1]) | (scale[1:] != scale[:-1])
    yield order[np.flatnonzero(new)[np.cumsum(new) - 1]][~new], order[~new]


def _to_earlier(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each entry that is not settled with all of its word whose sizes allow a match."""
    order = np.lexsort((rows["n"], rows["word"]))
    word, n = rows["word"][order].astype(np.int64) << 32, rows["n"][order].astype(np.int64)
    left = np.flatnonzero(~rows["settled"][order])
    begin = np.searchsorted(word + n, word[left] - (-SIMILAR * n[left] // 100))
    count = np.searchsorted(word + n, word[left] + 100 * n[left] // SIMILAR, "right") - begin
    total = np.cumsum(count)
    done = 0
    while done < len(left):
        end = max(done + 1, int(np.searchsorted(total, total[done] - count[done] + PAIRS, "right")))
        many = count[done:end]
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        yield order[np.repeat(begin[done:end], many) + place], order[np.repeat(left[done:end], many)]
        done = end


def entries_of(batch: pa.RecordBatch) -> np.ndarray:
    """Each set of a batch under each of its ``words``."""
    lists = batch.column("words")
    many = np.asarray(lists.value_lengths()).astype(np.int64)
    entries = np.empty(many.sum(), ENTRY)
    entries["word"] = lists.flatten()
    entries["place"] = np.arange(len(entries)) - np.repeat(np.cumsum(many) - many, many)
    for column in ("at", "n", "low", "high", "settled"):
        values = batch.column(column).to_numpy(zero_copy_only=False)
        entries[column] = np.repeat(values.view(np.uint64) if column in ("low", "high") else values, many)
    return entries


def packed_entries(entries: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row for each of ``buckets`` of words that has entries: ``bucket``, ``many`` and ``entries``.

    Entries lie byte by byte, first the first bytes of all, then the second ones, which compresses well.
    """
    bucket = entries["word"] % buckets
    order = np.argsort(bucket, kind="stable")
    planes = entries[order].view(np.uint8).reshape(-1, ENTRY.itemsize)
    number, begin = np.unique(bucket[order], return_index=True)
    many = np.diff(np.append(begin, len(planes)))
    parts = [pa.compress(planes[i:i + n].T.tobytes(), "zstd", asbytes=True) for i, n in zip(begin, many, strict=True)]
    return pa.record_batch([pa.array(number.astype(np.int64)), pa.array(many), pa.array(parts, pa.binary())], ["bucket", "many", "entries"])


def unpacked_entries(many: int, part: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(part, many * ENTRY.itemsize, "zstd"), np.uint8).reshape(ENTRY.itemsize, many)
    return np.ascontiguousarray(planes.T).view(ENTRY)[:, 0]


def _candidates(sets: DataFrame, paired, buckets: int, ordered: bool = True) -> DataFrame:
    """Pairs of an earlier set ``a`` and a later set ``b`` that share one of their ``words`` and may be similar.

    Entries travel in ``buckets`` of words, many in a row.  ``ordered`` tells that
    ``words`` are the rarest of a set in order, so that places count.
    """
    @releasing
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for batch in batches:
            kept.append(entries_of(batch))
            if not ordered:
                kept[-1]["place"] = 0
            size += len(kept[-1])
            if size >= 2 * ENTRIES:
                yield packed_entries(np.concatenate(kept), buckets)
                kept, size = [], 0
        if size:
            yield packed_entries(np.concatenate(kept), buckets)

    def compare(rows: np.ndarray) -> pa.RecordBatch:
        found = [np.zeros((0, 2), np.int64)]
        folded, n = rows["low"] ^ rows["high"], rows["n"].copy()
        for a, b in paired(rows):
            near = (100 + SIMILAR) * np.bitwise_count(folded[a] ^ folded[b]).astype(np.int32) <= (100 - SIMILAR) * (n[a] + n[b])
            a, b = a[near], b[near]  # few are left for a closer look
            earlier = rows["at"][a] < rows["at"][b]
            a, b = a[earlier], b[earlier]
            fits = _plausible(rows[a], rows[b])
            found.append(np.unique(np.stack([rows["at"][a[fits]], rows["at"][b[fits]]], 1), axis=0))
        pairs = np.concatenate(found)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    @releasing
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns, strict=True))
        for _, parts in groupby(rows, itemgetter(0)):  # all of a word's entries are compared together
            yield compare(np.concatenate([unpacked_entries(many, part) for _, many, part in parts]))

    return (sets.select("at", "n", "low", "high", "settled", "words").mapInArrow(deal, "bucket long, many long, entries binary")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(match, "a long, b long").distinct())


@releasing
def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All different words of each line, where they make up the set that was asked for."""
    for batch in batches:
        for start, end in text_slices(batch, "text", 1 << 20):
            part = batch.slice(start, end - start)
            found = words(*text_bytes(part.column("text")), quick=True)
            order = np.lexsort((found.hash, found.text))
            value, row = found.hash[order], found.text[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
            value, row = value[new], row[new]
            ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(value), dtype=np.uint64)])
            own = (total[ends[1:]] - total[ends[:-1]]).view(np.int64) == part.column("set").to_numpy()
            bags = pa.ListArray.from_arrays(pa.array(ends), pa.array(value.view(np.int64)))
            yield pa.record_batch([part.column("at"), bags], ["at", "bag"]).filter(pa.array(own))


def _similar(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Which of the ``pairs`` (sets ``a`` and ``b``) are truly similar, by the words of their lines: column ``b``, once."""
    pairs = stage(pairs, "line-pairs")
    asked = sent_if_few(pairs.select(F.explode(F.array("a", "b")).alias("at")).distinct())
    places = stage(sets.select("at", "set", "first").join(asked, "at"), "line-places")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
    lines = maybe_in(lines.select(F.struct("doc_id", "line").alias("first"), "text"), "first", places).where("maybe")
    bags = stage(lines.join(places, "first").select("at", "set", "text").mapInArrow(_bags, "at long, bag array<long>"), "line-words")
    shared = F.size(F.array_intersect("x.bag", "y.bag"))
    return (pairs.join(bags.alias("x"), F.col("a") == F.col("x.at")).join(bags.alias("y"), F.col("b") == F.col("y.at"))
            .where(100 * shared >= SIMILAR * (F.size("x.bag") + F.size("y.bag") - shared)).select("b").distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines that repeat an earlier one: ``doc_id`` and ``lines``, their numbers from 0.

    Lines are ordered by ``doc_id`` and place.  A line goes if the Jaccard
    similarity of its set of words with that of any earlier line is at least
    SIMILAR hundredths, whether that one stays or not.

    Lines with the same set of words are one set, led by the first; ``at`` numbers
    the sets in that order.  Only words in the prefixes of several sets can bring
    sets together.  Each set is first held against the earliest one of about its
    size at each of LEADING of them, which settles the many variants of one line
    without pairing them; the sets left are held against all earlier ones that share
    any word of their prefixes.
    """
    lines = stage(line_sets(docs), "lines")
    sets = (lines.groupBy("set").agg(F.min(F.struct("doc_id", "line", "n", "low", "high", "prefix")).alias("led"))
            .select("set", F.struct("led.doc_id", "led.line").alias("first"), "led.n", "led.low", "led.high", "led.prefix"))
    sets = stage(sets.orderBy("first").withColumn("at", F.monotonically_increasing_id()), "line-sets")
    buckets = 1 + (sets.agg(F.sum(F.size("prefix"))).first()[0] or 0) // ENTRIES
    leading = sets.select("*", F.lit(False).alias("settled"), F.slice(F.sort_array("prefix"), 1, LEADING).alias("words"))
    settled = stage(_similar(docs, sets, _candidates(leading, _to_leaders, buckets, ordered=False)), "lines-settled")
    marked = sets.join(sent_if_few(settled), F.col("at") == F.col("b"), "left").select(
        "at", "n", "low", "high", F.col("b").isNotNull().alias("settled"), F.col("prefix").alias("words"))
    again = settled.unionByName(_similar(docs, sets, _candidates(marked, _to_earlier, buckets)))
    led = sets.select("at", F.col("set").alias("_set"), "first").join(sent_if_few(again), F.col("at") == F.col("b"), "left")
    return (lines.select("doc_id", "line", "set").join(led, F.col("set") == F.col("_set"))
            .where(F.col("b").isNotNull() | ~F.struct("doc_id", "line").eqNullSafe(F.col("first")))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def edited(docs: DataFrame) -> DataFrame:
    """Each document whole as ``row``, its text without the lines that repeat an earlier one, and ``removed``, their numbers."""
    gone = stage(repeated_lines(docs).select(F.col("doc_id").alias("_id"), F.col("lines").alias("removed")), "lines-removed")
    none = F.array().cast("array<int>")
    kept = F.filter(F.split("row.text", "\n", -1), lambda _, place: ~F.array_contains("removed", place))

    def cut(rows: DataFrame, gone: DataFrame) -> DataFrame:
        return (rows.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
                .select(F.when(F.col("removed").isNull(), F.col("row"))
                        .otherwise(F.col("row").withField("text", F.array_join(kept, "\n"))).alias("row"),
                        F.coalesce("removed", none).alias("removed")))

    if gone.count() <= FEW_KEYS:  # sent to all tasks, so no text is shuffled and each is read once
        return cut(packed(docs), F.broadcast(gone))
    asked = maybe_in(packed(docs), "doc_id", gone.withColumnRenamed("_id", "doc_id"))
    return asked.where("not maybe").select("row", none.alias("removed")).unionByName(cut(asked.where("maybe"), gone))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines removed that nearly repeat an earlier line of the corpus.

    A text that loses no line is unchanged; NULL stays NULL, and a text that
    loses all its lines is empty.  Documents that share an id are one document to
    the order of lines, and lose the same line numbers.  Other columns are passed
    on.
    """
    return edited(docs).select("row.*")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one, and the numbers of those lines."""
    return edited(table(spark, folder, "documents").select("doc_id", "text")).select("row.*", "removed")
