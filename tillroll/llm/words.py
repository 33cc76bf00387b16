"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The first 0 to 8 bytes of a 64-bit number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Bytes of a word that are hashed eight at a time.
SHORT_BYTES = 64
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Words:
    """The words of several texts in order: where each begins, its bytes, its text and a 64-bit hash."""

    start: np.ndarray
    size: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spans_hash(data: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each of the byte runs that lie one after another in ``data``; no run may be empty."""
    if not len(size):
        return np.zeros(0, np.uint64)
    start = np.cumsum(size) - size
    power = np.cumprod(np.full(int(size.max()), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(data)) - np.repeat(start, size)
    return mixed(np.add.reduceat((data + np.uint64(1)) * power[place], start) + size.astype(np.uint64))


def quick_hash(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each run of ``size`` bytes from ``start``, in steps of eight bytes; other numbers than ``spans_hash`` gives."""
    eight = np.ndarray(len(data) + 1, np.dtype("<u8"), np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    factor = np.uint64(0x9E3779B97F4A7C15)
    value = mixed((eight[start] & FIRST_BYTES[np.minimum(size, 8)]) ^ (size.astype(np.uint64) * factor))
    for done in range(8, SHORT_BYTES, 8):
        more = np.flatnonzero(size > done)
        if not len(more):
            return value
        value[more] = mixed(value[more] * factor + (eight[start[more] + done] & FIRST_BYTES[np.minimum(size[more] - done, 8)]))
    more = np.flatnonzero(size > SHORT_BYTES)
    left = size[more] - SHORT_BYTES
    place = np.arange(left.sum()) + np.repeat(start[more] + SHORT_BYTES - (np.cumsum(left) - left), left)
    value[more] = mixed(value[more] * factor + spans_hash(data[place], left))
    return value


def words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE, quick: bool = False) -> Words:
    """Find the words of the texts that ``offsets`` marks in ``data``: runs without the bytes that ``apart`` marks.

    These are ASCII white space unless given otherwise.  With ``quick``, hashes
    are those of ``quick_hash``, for use where only equality counts.
    """
    inside = ~apart[data]
    border = np.zeros(len(data) + 1, bool)  # a text ends before this byte
    border[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | border[1:-1]
    ends[:-1] &= ~inside[1:] | border[1:-1]
    start = np.flatnonzero(begins)
    size = np.flatnonzero(ends) - start + 1
    hashes = quick_hash(data, start, size) if quick else spans_hash(data[inside], size)
    return Words(start, size, np.searchsorted(offsets, start, "right") - 1, hashes)
