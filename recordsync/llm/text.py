"""Word and window fingerprints of whole Arrow text columns, in numpy.

A task handles its rows in groups of about ``GROUP_BYTES``; a longer text forms
a group of its own.  Fingerprints are the same in every process, so tasks can
exchange them.  Word classes are sets of UTF-8 bytes: every byte above 127
belongs to a letter or sign of more than one byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 22
_SLICE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256 + 128, dtype=np.uint64)
_BYTE_CODES, _STEPS = _RANDOM[:256], _RANDOM[256:] | np.uint64(1)

#: Every byte but blank, tab, line feed, vertical tab, form feed and return.
NON_BLANK = np.ones(256, bool)
NON_BLANK[[9, 10, 11, 12, 13, 32]] = False
#: Digits, ASCII letters and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


@dataclass
class Words:
    """The words of rows ``first`` to ``last`` of a column: fingerprints in
    ``code``; row ``first + i`` has ``code[bounds[i]:bounds[i + 1]]``."""

    first: int
    last: int
    code: np.ndarray
    bounds: np.ndarray

    def room(self, n: int) -> np.ndarray:
        """For each word, whether ``n`` words of its row start there."""
        return room(self.bounds, n)


def room(bounds: np.ndarray, n: int) -> np.ndarray:
    """For each item, whether ``n`` items of its row start there."""
    change = np.zeros(int(bounds[-1]) + 1, np.int32)
    np.add.at(change, np.maximum(bounds[:-1], bounds[1:] - n + 1), 1)
    np.add.at(change, bounds[1:], -1)
    return np.cumsum(change[:-1]) == 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread fingerprints evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0 to n - 1 of an odd base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, _SLICE + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def spans_code(values: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Fingerprints of the spans ``values[start:end]``, whose starts and ends
    ascend.  Values are fingerprints themselves, or bytes to look up in ``table``."""
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        lo = int(start[i])
        j = max(i + 1, int(np.searchsorted(end, lo + _SLICE, "right")))
        n = int(end[j - 1]) - lo
        up, down = _power_tables(n + 1)
        part = values[lo:lo + n] if table is None else table[values[lo:lo + n]]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(part * up[:n], out=sums[1:])
        a, b = start[i:j] - lo, end[i:j] - lo
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mixed(out)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fingerprint for each byte."""
    return _BYTE_CODES[data]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the rows' bounds in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def grouped(bounds: np.ndarray, most: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``most`` bytes, at least one row each."""
    i = 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most, "right")) - 1)
        yield i, j
        i = j


def words(texts: pa.Array, is_word: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """The words (longest runs of bytes in ``is_word``) of a text column."""
    data, rows = text_bytes(texts)
    for i, j in grouped(rows):
        part, cuts = data[rows[i]:rows[j]], rows[i:j + 1] - rows[i]
        inside = np.zeros(len(part) + 1, bool)
        inside[:-1] = is_word[part]
        before = np.zeros(len(part) + 1, bool)
        before[1:] = inside[:-1]
        before[cuts] = False
        start = np.flatnonzero(inside & ~before)
        after = np.zeros(len(part) + 1, bool)
        after[:-1] = inside[1:]
        after[cuts[1:][cuts[1:] > 0] - 1] = False
        end = np.flatnonzero(inside & ~after) + 1
        yield Words(i, j, spans_code(part, start, end, _LOWER_CODES if lower else _BYTE_CODES), np.searchsorted(start, cuts))


def windows(code: np.ndarray, n: int, kind: int = 0) -> np.ndarray:
    """Fingerprints of all runs of ``n`` consecutive items, by doubling; run i
    starts at item i.  Another ``kind`` gives an independent fingerprint."""
    if len(code) < n:
        return np.empty(0, np.uint64)
    total, done, part, size, step = None, 0, code, 1, 32 * kind
    while True:
        if n & size:
            more = part[done:done + len(code) - n + 1]
            total = more.copy() if total is None else total[:len(more)] * _STEPS[step] + more
            done += size
        if 2 * size > n:
            return mixed(total + np.uint64(n))
        part = part[:-size] * _STEPS[step + 1] + part[size:]
        size, step = 2 * size, step + 2


def sliding_min(x: np.ndarray, w: int) -> np.ndarray:
    """Smallest of each ``w`` consecutive values."""
    n = len(x) - w + 1
    if n < 1:
        return x[:0]
    pad = np.full(-len(x) % w, np.iinfo(x.dtype).max, x.dtype)
    blocks = np.concatenate([x, pad]).reshape(-1, w)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[w - 1:w - 1 + n])


_PLACE_BITS, _RUNS_AT_ONCE = 26, 1 << 25


def anchors(code: np.ndarray, fits: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of each run of ``n`` items is the run of ``k`` items in it with
    the smallest fingerprint, the first if equal; so equal runs have equal anchors.

    Gives (anchor, first, last): the runs that start at items ``first`` to
    ``last`` share an anchor.  ``fits`` says where a run may start.  There are
    about ``2 * len(code) / (n - k)`` anchors.
    """
    if len(code) < n:
        return (np.empty(0, np.int64),) * 3
    low = np.uint64((1 << _PLACE_BITS) - 1)
    short, found = windows(code, k), []
    for at in range(0, len(code) - n + 1, _RUNS_AT_ONCE):  # places count from here, so that they fit beside a fingerprint
        part = short[at:at + _RUNS_AT_ONCE + n - k]
        least = sliding_min((part & ~low) | np.arange(len(part), dtype=np.uint64), n - k + 1) & low
        found.append(least.astype(np.int64) + at)
    anchor = np.concatenate(found)
    start = np.flatnonzero(fits[:len(anchor)])
    anchor = anchor[start]
    ends = np.flatnonzero((anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1))
    begin, end = np.append(0, ends + 1)[:len(start)], np.append(ends, len(start) - 1)[:len(start)]
    return anchor[begin], start[begin], start[end]


@dataclass
class Edges:
    """Runs of ``n`` items that share an anchor: of row ``row``, those that start
    at its items ``first`` to ``last``.  ``node`` is the anchor's fingerprint and
    ``path`` that of all items from ``first`` to the end of the last run."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    node: np.ndarray
    path: np.ndarray


def edges(code: np.ndarray, bounds: np.ndarray, n: int, k: int) -> Edges:
    at, first, last = anchors(code, room(bounds, n), n, k)
    row = np.searchsorted(bounds, first, "right") - 1
    start = bounds[row]
    node = windows(code, k)[at] if len(at) else np.empty(0, np.uint64)
    return Edges(row, (first - start).astype(np.int32), (last - start).astype(np.int32), (at - start).astype(np.int32),
                 node.view(np.int64), spans_code(code, first, last + n).view(np.int64))
