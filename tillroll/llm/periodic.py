"""Stretches of a text that repeat the same words over and over, such as a looping generator or a stuck template leaves.

A run is a stretch of consecutive words with a smallest period q that holds
several periods and that no neighbouring word extends.  All runs of a text are
found exactly, in time that grows in proportion to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.common import text_bytes, text_slices
from tillroll.llm.words import mixed, words

#: Words that one pair of suffix trees holds, unless a single stretch is longer.
TREE_WORDS = 1 << 15
STEP = 0x9E3779B97F4A7C15
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def suffix_tree(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree of ``symbols``, whole numbers from 0 of which the last occurs nowhere else.

    Returns the children, by node times the number of symbols plus an edge's first
    symbol, and where the edge into each node starts and ends; node 0 is the root.
    """
    size, width = len(symbols), max(symbols) + 1
    children: dict[int, int] = {}
    begin, end, link = [0], [0], [0]
    node = edge = along = pending = 0  # where the next suffix has to be added: so far along an edge below a node
    for place, symbol in enumerate(symbols):
        pending += 1
        unlinked = 0
        while pending:
            if not along:
                edge = place
            key = node * width + symbols[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(begin)
                begin.append(place), end.append(size), link.append(0)
                inner = node
            else:
                first = begin[child]
                length = min(end[child], place + 1) - first
                if along >= length:
                    edge += length
                    along -= length
                    node = child
                    continue
                if symbols[first + along] == symbol:
                    along += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = len(begin)
                children[key] = inner
                children[inner * width + symbol] = inner + 1
                children[inner * width + symbols[first + along]] = child
                begin += (first, place)
                end += (first + along, size)
                link += (0, 0)
                begin[child] = first + along
            if unlinked:
                link[unlinked] = inner
            unlinked = inner
            pending -= 1
            if node:
                node = link[node]
            elif along:
                along -= 1
                edge = place - pending + 1
    return children, begin, end


class Extensions:
    """How far the suffixes at any two places agree, in constant time for each pair."""

    def __init__(self, symbols: list[int]):
        children, begin, end = suffix_tree(symbols)
        width = max(symbols) + 1
        keys = np.fromiter(children.keys(), np.int64, len(children))
        order = np.argsort(keys)
        below = np.fromiter(children.values(), np.int64, len(children))[order].tolist()
        first = np.searchsorted(keys[order] // width, np.arange(len(begin) + 1)).tolist()
        # An Euler tour from leaf to leaf: the shallowest node between two leaves is their lowest common ancestor.
        size = len(symbols)
        leaves, meeting = [], []
        stack = [(child, 0) for child in reversed(below[first[0]:first[1]])]
        lowest = 0
        while stack:
            node, depth = stack.pop()
            if depth < lowest:
                lowest = depth
            deeper = depth + end[node] - begin[node]
            if end[node] == size:
                leaves.append(size - deeper)
                meeting.append(lowest)
                lowest = size
            else:
                stack += [(child, deeper) for child in reversed(below[first[node]:first[node + 1]])]
        self.rank = np.empty(size, np.int64)
        self.rank[leaves] = np.arange(size)
        self.lowest = [np.array(meeting, np.int32)]
        while 2 * (reach := 1 << len(self.lowest) - 1) <= size:
            self.lowest.append(np.minimum(self.lowest[-1][:-reach], self.lowest[-1][reach:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal symbols from the places ``a`` and ``b`` on; they must differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(a), np.int64)
        for each in np.unique(level):
            here = level == each
            table = self.lowest[each]
            found[here] = np.minimum(table[low[here]], table[high[here] - (1 << int(each))])
        return found


def _next_smaller(values: list[int]) -> np.ndarray:
    """The place of the next smaller value after each, or -1."""
    found = [-1] * len(values)
    waiting: list[int] = []
    for place, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = place
        waiting.append(place)
    return np.array(found, np.int64)


def runs(symbols: list[int], shortest: int, repeats: int) -> np.ndarray:
    """The runs of ``symbols``, from 0 up, with at least ``shortest`` symbols and ``repeats`` periods: start, length, period.

    In one of the two orders of the alphabet, every run holds a Lyndon word of its
    period's length that ends at the next smaller suffix.  So two candidates for
    each place are enough; each is extended in both directions.
    """
    size, last = len(symbols), max(symbols) + 1
    forward, backward = Extensions([*symbols, last]), Extensions([*reversed(symbols), last])
    rank = forward.rank
    place = np.arange(size + 1)
    after = np.concatenate([_next_smaller(rank.tolist()), _next_smaller((-rank).tolist())])
    place = np.concatenate([place, place])
    inside = (after >= 0) & (after < size)
    place, after = place[inside], after[inside]
    # The place before p is number size - p from the end; before the first there is the end mark, which matches nothing.
    start = place - backward.common(size - place, size - after)
    length = after + forward.common(place, after) - start
    period = after - place
    found = np.stack([start, length, period], 1)[length >= np.maximum(shortest, repeats * period)]
    return np.unique(found, axis=0)


def repeated_stretches(hashes: np.ndarray, text: np.ndarray, gram: int) -> list[tuple[int, int]]:
    """The longest stretches all of whose words lie in passages of ``gram`` words that their text holds twice."""
    if len(hashes) < gram:
        return []
    power = np.cumprod(np.full(len(hashes), STEP, np.uint64))
    undo = np.cumprod(np.full(len(hashes), pow(STEP, -1, 1 << 64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power)])
    passage = mixed((total[gram:] - total[:-gram]) * undo[:len(hashes) - gram + 1]) + mixed(text[:len(hashes) - gram + 1].astype(np.uint64))
    whole = np.flatnonzero(text[:len(text) - gram + 1] == text[gram - 1:])
    order = whole[np.argsort(passage[whole])]
    same = passage[order[1:]] == passage[order[:-1]]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, order[twice], 1)
    np.add.at(steps, order[twice] + gram, -1)
    covered = np.cumsum(steps)[:-1] > 0
    border = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    pieces = []
    for start, end in border.reshape(-1, 2).tolist():
        cuts = np.flatnonzero(np.diff(text[start:end])) + start + 1
        pieces += zip([start, *cuts.tolist()], [*cuts.tolist(), end])
    return pieces


def text_runs(data: np.ndarray, offsets: np.ndarray, shortest: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of several texts, ordered by text, start and period, and the text that each belongs to.

    A run holds a passage of ``shortest`` words less one period that recurs one
    period on.  Only stretches with such passages are looked into, several of
    them at once: words that occur nowhere else keep them apart.
    """
    found = words(data, offsets)
    first = np.searchsorted(found.text, np.arange(len(offsets)))
    pieces = repeated_stretches(found.hash, found.text, max(1, shortest * (repeats - 1) // repeats))
    results, owner = [np.zeros((0, 3), np.int64)], [np.zeros(0, np.int64)]
    while pieces:
        names: dict[bytes | int, int] = {}
        symbols: list[int] = []
        places: list[np.ndarray] = []
        while pieces and len(symbols) < TREE_WORDS:
            start, end = pieces.pop()
            for begin, size in zip(found.start[start:end].tolist(), found.size[start:end].tolist()):
                symbols.append(names.setdefault(data[begin:begin + size].tobytes(), len(names)))
            symbols.append(names.setdefault(len(symbols), len(names)))
            places.append(np.arange(start, end + 1))
        here = runs(symbols, shortest, repeats)
        start = np.concatenate(places)[here[:, 0]]
        owner.append(found.text[start])
        here[:, 0] = start - first[owner[-1]]
        results.append(here)
    result, owner = np.concatenate(results), np.concatenate(owner)
    order = np.lexsort((result[:, 2], result[:, 0], owner))
    return result[order], owner[order]


def collapsed(text: bytes, found: np.ndarray) -> bytes:
    """The words of ``text`` joined by one space, without those that a run repeats after its first period."""
    kept = text.split()
    if len(found):
        keep = np.ones(len(kept), bool)
        for start, length, period in found.tolist():
            keep[start + period:start + length] = False
        kept = compress(kept, keep.tolist())
    return b" ".join(kept)


def periodic_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """The runs of every whole text and the text without their repetitions: ``doc_id``, ``runs``, ``collapsed``.

    ``runs`` is in order of start, then period.  NULL, empty texts and texts of
    white space have no runs and an empty ``collapsed``; repeated rows give
    repeated results; an empty table gives no rows.  Only the repeated stretches
    of a very long text need memory beyond a few numbers for each word: about
    1 KB for each of their words.
    """
    if repeats < 2 or shortest < 2:
        raise ValueError("a run has at least two words and two periods")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch, "text"):
                part = batch.slice(start, end - start)
                found, owner = text_runs(*text_bytes(part.column("text")), shortest, repeats)
                first = np.searchsorted(owner, np.arange(part.num_rows + 1))
                texts = part.column("text").cast(pa.binary()).to_pylist()
                left = [collapsed(text or b"", found[a:b]).decode() for text, a, b in zip(texts, first, first[1:])]
                each = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(3)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), each)
                yield pa.record_batch([part.column("doc_id"), lists, pa.array(left, pa.string())], ["doc_id", "runs", "collapsed"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {doc_id}, runs {RUNS}, collapsed string")
