"""Passages that occur in several places of a corpus are kept only where they occur first.

Texts are compressed again and again: neighbouring equal symbols, then certain
neighbouring pairs, become one new symbol.  Names depend on what they stand for,
and the choice of pairs on the two symbols alone, so equal passages get equal
symbols in any task, but for a few at their ends.  A short symbol that occurs
once shows that the windows around it occur once; a chain of long symbols that
occurred before settles all windows inside it.  Only what is left is compared
window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import maybe_in, stage, table, text_bytes, text_slices
from tillroll.llm.exact_dedup import sha256
from tillroll.llm.words import Words, mixed, words

#: Words from which on a symbol is looked up by its own name.
MARK = 5
#: Rounds of pairs between two rounds that join equal neighbours.
PAIR_ROUNDS = 8
ROUNDS = 3 * PAIR_ROUNDS
STEP = 0x9E3779B97F4A7C15
FAR = 1 << 40
PLACES = "name long, check int, doc_id long, first int, last int"
#: Rows in the sample that shows which passages are in very many places, and the least number there.
SAMPLE, HOT = 100_000, 100


class Passages:
    """Hashes of any run of words: 64 bits as a name, and 32 others to check it."""

    def __init__(self, hashes: np.ndarray):
        self.power = np.cumprod(np.full(len(hashes) + 1, pow(STEP, -1, 1 << 64), np.uint64))
        weight = np.cumprod(np.full(len(hashes), STEP, np.uint64))
        self.sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(each * weight)]) for each in (hashes, mixed(hashes + np.uint64(1)))]

    def names(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        name, check = (mixed((total[end] - total[start]) * self.power[start] + (end - start).astype(np.uint64)) for total in self.sums)
        return name.view(np.int64), (check >> np.uint64(32)).astype(np.uint32).view(np.int32)


class Symbols:
    """The symbols of several texts in order.

    If asked ``why``, also the words that decide that each is there (``low`` to ``high``).
    """

    def __init__(self, found: Words, frozen: int, why: bool = False):
        self.frozen, self.why = frozen, why
        self.name, self.text = found.hash, found.text
        self.start = np.arange(len(found.hash))
        self.end = self.start + 1
        self.low, self.high = self.start, self.end

    def _depend(self, before: np.ndarray, after: np.ndarray) -> None:
        """These symbols are there only because of what is before, or after, them; a text's end is far away."""
        low, high = self.low.copy(), self.high.copy()
        for which, step in ((before, -1), (after, 1)):
            here = np.flatnonzero(which)
            near = np.clip(here + step, 0, len(which) - 1)
            ends = (near == here) | (self.text[near] != self.text[here])
            low[here] = np.minimum(low[here], np.where(ends, -FAR, self.low[near]))
            high[here] = np.maximum(high[here], np.where(ends, FAR, self.high[near]))
        self.low, self.high = low, high

    def _join(self, first: np.ndarray, name: np.ndarray) -> None:
        """Join each symbol where ``first`` is false to the one before it."""
        begin = np.flatnonzero(first)
        last = np.append(begin[1:], len(first)) - 1
        self.end = self.end[last]
        if self.why and np.all(last - begin < 2):
            self.low, self.high = np.minimum(self.low[begin], self.low[last]), np.maximum(self.high[begin], self.high[last])
        elif self.why:
            self.low, self.high = np.minimum.reduceat(self.low, begin), np.maximum.reduceat(self.high, begin)
        self.name, self.text, self.start = name[begin], self.text[begin], self.start[begin]

    def join_equal(self) -> None:
        growing = self.end - self.start < self.frozen
        if self.why:
            self._depend(growing, growing)
        first = np.ones(len(self.name), bool)
        first[1:] = (self.name[1:] != self.name[:-1]) | (self.text[1:] != self.text[:-1]) | ~growing[1:]
        times = np.diff(np.append(np.flatnonzero(first), len(first)))
        name = self.name.copy()
        name[first] = np.where(times > 1, mixed(self.name[first] + times.astype(np.uint64)), self.name[first])
        self._join(first, name)

    def join_pairs(self, turn: int) -> np.ndarray:
        """Join pairs of a left and a right symbol; which says whether a symbol is new."""
        growing = self.end - self.start < self.frozen
        left = (mixed(self.name + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        second = np.zeros(len(self.name), bool)
        second[1:] = left[:-1] & ~left[1:] & growing[:-1] & growing[1:] & (self.text[:-1] == self.text[1:])
        opening = np.append(second[1:], False)
        if self.why:
            alone = growing & ~second & ~opening
            self._depend(alone & ~left, alone & left)
        name = self.name.copy()
        pair = np.flatnonzero(opening)
        name[pair] = mixed(self.name[pair] * np.uint64(STEP) + mixed(self.name[pair + 1]))
        self._join(~second, name)
        return opening[~second]


def _marks(found: Words, shortest: int) -> list[np.ndarray]:
    """Short symbols whose presence fewer than ``shortest`` words decide: name, check, text, and the bounds of these words."""
    symbols = Symbols(found, shortest, why=True)
    marks = [(np.zeros(0, np.int64),) * 4]
    for turn in range(ROUNDS if len(found.hash) else 0):
        if turn % PAIR_ROUNDS == 0:
            symbols.join_equal()
        size = symbols.end - symbols.start
        short = (size < MARK) & (symbols.high - symbols.low <= shortest)
        if not np.any(short[1:] & short[:-1]):
            break  # symbols only grow, and with them the words that decide them
        new = np.flatnonzero(symbols.join_pairs(turn))
        grown = symbols.end[new] - symbols.start[new]
        begin = new + np.arange(len(new))  # each new symbol before had one part more than it has now
        parts = np.maximum(size[begin], grown - size[begin])
        mark = new[(grown >= MARK) & (parts < MARK) & (symbols.high[new] - symbols.low[new] <= shortest)]
        marks.append((symbols.name[mark].view(np.int64), symbols.text[mark], symbols.low[mark], symbols.high[mark]))
    name, *bounds = (np.concatenate(column) for column in zip(*marks, strict=True))
    return [name, np.zeros(len(name), np.int32), *bounds]


def _chains(found: Words, shortest: int) -> list[np.ndarray]:
    """Chains of long symbols: name, check, text, and the bounds of the places where windows start that lie inside it."""
    symbols = Symbols(found, shortest)
    for turn in range(ROUNDS if len(found.hash) else 0):
        if turn % PAIR_ROUNDS == 0:
            symbols.join_equal()
        symbols.join_pairs(turn)
    borders = np.searchsorted(found.text, symbols.text, "right")
    reach = np.searchsorted(symbols.end, np.minimum(symbols.end + shortest - 1, borders))
    last = np.minimum(symbols.end, borders - shortest + 1)
    whole = np.flatnonzero(last > symbols.start)
    name, check = Passages(found.hash).names(symbols.start[whole], symbols.end[reach[whole]]) if len(whole) else (whole, whole)
    return [name, check, symbols.text[whole], symbols.start[whole], last[whole]]


def _places(docs: DataFrame, shortest: int, named: Callable[[Words, int], list[np.ndarray]]) -> DataFrame:
    """What ``named`` finds in all texts: their short symbols, or their chains of long ones."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch, "text", 1 << 20):
                ids = np.asarray(batch.column("doc_id").slice(start, end - start))
                found = words(*text_bytes(batch.column("text").slice(start, end - start)))
                yield _rows(ids, found, *named(found, shortest))

    return docs.select("doc_id", "text").mapInArrow(compute, PLACES)


def _rows(ids: np.ndarray, found: Words, name, check, text, first, last) -> pa.RecordBatch:
    begin = np.searchsorted(found.text, text)
    columns = [name, check, ids[text], (first - begin).astype(np.int32), (last - begin).astype(np.int32)]
    return pa.record_batch([pa.array(column) for column in columns], ["name", "check", "doc_id", "first", "last"])


def _repeated(places: DataFrame) -> DataFrame:
    """The places whose passage also starts at an earlier one: ``doc_id``, ``first``, ``last``.

    A passage in very many places is looked up in a list of first places, of which
    there are ``SAMPLE`` / ``HOT`` at most; all others meet in a shuffle.  A sample
    tells them apart; the result does not depend on it.
    """
    share = min(1.0, SAMPLE / max(1, places.count()))
    hot = stage(places.sample(share, seed=1).groupBy("name").count().where(F.col("count") >= HOT).select("name"), "hot-passages")
    place = F.struct("doc_id", "first")
    firsts = stage(places.join(F.broadcast(hot), "name").groupBy("name", "check").agg(F.min(place).alias("place")), "first-places")
    often = places.join(F.broadcast(firsts), ["name", "check"]).where(place > F.col("place"))
    number = F.row_number().over(Window.partitionBy("name", "check").orderBy("doc_id", "first"))
    others = places.join(F.broadcast(hot), "name", "left_anti").withColumn("number", number).where("number > 1")
    return others.select("doc_id", "first", "last").unionByName(often.select("doc_id", "first", "last"))


def _spans(batch: pa.RecordBatch, column: str, begin: np.ndarray) -> tuple[np.ndarray, ...]:
    """The spans listed for each text: its number, its first word, and the fields of each span."""
    lists = batch.column(column)
    lists = lists.fill_null([]) if lists.null_count else lists
    owner = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    spans = lists.flatten()
    return owner, begin[owner], *(np.asarray(spans.field(i)) for i in range(spans.type.num_fields))


def _covered(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans."""
    steps = np.bincount(first, minlength=size + 1) - np.bincount(last, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def _open_windows(texts: DataFrame, shortest: int) -> DataFrame:
    """Every window that neither holds a symbol that occurs once nor lies in a chain that occurred before."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch, "text"):
                part = batch.slice(start, end - start)
                found = words(*text_bytes(part.column("text")))
                begin = np.searchsorted(found.text, np.arange(part.num_rows + 1))
                owner, offset, first, last, settled = _spans(part, "spans", begin)
                until = begin[owner + 1]
                low = np.where(settled, first, np.maximum(last - shortest, 0)) + offset
                high = np.where(settled, last, first + 1) + offset
                closed = _covered(len(found.hash), np.minimum(low, until), np.minimum(high, until))
                place = np.flatnonzero(~closed)
                place = place[place + shortest <= begin[found.text[place] + 1]]
                name, check = Passages(found.hash).names(place, place + shortest)
                yield _rows(np.asarray(part.column("doc_id")), found, name, check, found.text[place], place, place + 1)

    return texts.mapInArrow(compute, PLACES)


def without_repeats(docs: DataFrame, shortest: int = 20) -> DataFrame:
    """Every text without the words of repeated windows: ``doc_id``, ``n_words``, ``n_removed``, ``text``.

    A window is ``shortest`` consecutive words; it is repeated if the same words
    also start earlier, in a document with a smaller ``doc_id`` or earlier in the
    same one.  The words that stay are joined by one space.

    NULL and empty texts have no words; repeated rows each lose what either
    repeats, so ids should be unique; rows without an id are not compared and stay
    whole; an empty table gives no rows.  Long texts are compared whole.
    """
    if shortest < 2:
        raise ValueError("a window has at least two words")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    named = texts.where("doc_id is not null and text is not null")
    once = (_places(named, shortest, _marks).groupBy("name")
            .agg(F.count(F.lit(1)).alias("times"), *[F.min(column).alias(column) for column in ("doc_id", "first", "last")])
            .where("times = 1").select("doc_id", "first", "last", F.lit(False).alias("settled")))
    chains = stage(_repeated(stage(_places(named, shortest, _chains), "chains")), "repeated-chains")
    spans = (once.unionByName(chains.withColumn("settled", F.lit(True)))
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "settled")).alias("spans")))
    windows = stage(_open_windows(named.join(spans, "doc_id", "left"), shortest), "windows")
    removed = stage(chains.unionByName(_repeated(windows)).groupBy("doc_id")
                    .agg(F.collect_list(F.struct("first", "last")).alias("spans")), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [text.split() for text in batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()]
            size = np.array([len(each) for each in left], np.int64)
            begin = np.concatenate([[0], np.cumsum(size)])
            owner, offset, first, last = _spans(batch, "spans", begin)
            until = begin[owner + 1]
            gone = _covered(begin[-1], np.minimum(first + offset, until), np.minimum(last + shortest - 1 + offset, until))
            lost = np.diff(np.concatenate([[0], np.cumsum(gone)])[begin])
            for i in np.flatnonzero(lost).tolist():
                left[i] = compress(left[i], (~gone[begin[i]:begin[i + 1]]).tolist())
            yield pa.record_batch([batch.column("doc_id"), pa.array(size), pa.array(lost.astype(np.int64)),
                                   pa.array([b" ".join(each).decode() for each in left], pa.string())],
                                  ["doc_id", "n_words", "n_removed", "text"])

    asked = maybe_in(texts, "doc_id", removed)
    untouched = asked.where("maybe is null or not maybe").select("doc_id", "text", F.lit(None).cast(removed.schema["spans"].dataType).alias("spans"))
    touched = asked.where("maybe").join(removed, "doc_id", "left").select("doc_id", "text", "spans")
    return untouched.unionByName(touched).mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without windows of 20 words that occurred before."""
    return (without_repeats(table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256")))
