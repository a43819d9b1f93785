"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of the benchmark's items.  Documents are
streamed through it word by word; it keeps the length of the longest run that
ends at the current word and occurs in an item.  A run of ``window`` words, or a
whole item that is shorter, is a hit.  Only stretches whose neighbouring words
also neighbour in some item are streamed, as no hit can lie elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.tables import corpus_table
from recordsync.llm.text import ALPHANUMERIC, windows, words

#: What ``ALPHANUMERIC`` holds, as a pattern over UTF-8 bytes.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


@dataclass
class SuffixAutomaton:
    """States are sets of word runs that end at the same places of the items."""

    window: int
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state``'s longest run and ``word``, alone."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def add(self, item: list[int]) -> None:
        last = 0
        for word in item:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def finish(self, items: dict[object, list[list[int]]]) -> None:
        """Note at each state which items its windows and short items are from."""
        self.items: dict[int, set] = {}  # by the state of a window
        whole: dict[int, list[tuple[int, object]]] = {}
        for name, texts in items.items():
            for item in texts:
                state = 0
                for k, word in enumerate(item, 1):
                    state = self.next[state][word]
                    if k >= self.window:
                        self.items.setdefault(self._above(state, self.window), set()).add(name)
                if 0 < len(item) < self.window:
                    whole.setdefault(self._above(state, len(item)), []).append((len(item), name))
        self.top = [self._above(s, self.window) if n >= self.window else -1 for s, n in enumerate(self.length)]
        self.short: list[list[tuple[int, object]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = self.short[self.link[state]] + whole.get(state, [])

    def _above(self, state: int, n: int) -> int:
        """The state that holds the last ``n`` words of ``state``'s runs."""
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    def stream(self, run: list[int]) -> Iterator[tuple[int, int, set]]:
        """(end, length, items) of the longest hit that ends at each word."""
        state = matched = 0
        for at, word in enumerate(run, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            found, longest = set(), 0
            if matched >= self.window:
                found, longest = set(self.items.get(self.top[state], ())), self.window
            for n, name in self.short[state]:
                if n <= matched:
                    found.add(name)
                    longest = max(longest, n)
            if longest:
                yield at, longest, found


class Benchmark:
    """Finds windows of benchmark items in text columns."""

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        columns = list(words(pa.array([x for _, x in items], pa.string()), ALPHANUMERIC, lower=True))
        self.codes = np.unique(np.concatenate([w.code for w in columns] or [np.empty(0, np.uint64)]))
        self.automaton, named, pairs = SuffixAutomaton(window), {}, []
        for w in columns:
            pairs.append(windows(w.code, 2)[w.room(2)[:-1]])
            for i in range(w.first, w.last):
                item = np.searchsorted(self.codes, w.code[w.bounds[i - w.first]:w.bounds[i - w.first + 1]]).tolist()
                if item:
                    self.automaton.add(item)
                    named.setdefault(items[i][0], []).append(item)
        self.automaton.finish(named)
        self.pairs = np.unique(np.concatenate(pairs or [np.empty(0, np.uint64)]))
        self.least = min([window, *(len(x) for texts in named.values() for x in texts)])
        self.likely = np.zeros(1 << 22, bool)
        self.likely[(self._mark() >> np.uint64(42)).astype(np.int64)] = True

    def _mark(self) -> np.ndarray:
        return self.codes if self.least < 2 else self.pairs

    def _known(self, code: np.ndarray, among: np.ndarray) -> np.ndarray:
        known = self.likely[(code >> np.uint64(42)).astype(np.int64)] if among is self._mark() else np.ones(len(code), bool)
        at = np.flatnonzero(known)
        place = np.searchsorted(among, code[at])
        known[at] = among[np.minimum(place, len(among) - 1)] == code[at] if len(among) else False
        return known

    def hits(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, dict[int, tuple[np.ndarray, set]]]]:
        """For groups of rows in order: each row's number of words, and for rows
        with hits a flag a word and the items found."""
        for w in words(texts, ALPHANUMERIC, lower=True):
            n, found = len(w.code), {}
            if n:
                joined = np.zeros(n + 1, bool)  # word i - 1 and word i may lie in one hit
                joined[1:n] = self._known(windows(w.code, 2), self.pairs) & w.room(2)[:-1]
                start = np.flatnonzero(~joined[:n])
                end = np.append(start[1:], n)
                if self.least < 2:
                    able = (end - start > 1) | self._known(w.code[start], self.codes)
                else:
                    able = end - start >= self.least
                for a, b in zip(start[able].tolist(), end[able].tolist()):
                    for at, size, items in self.automaton.stream(np.searchsorted(self.codes, w.code[a:b]).tolist()):
                        row = int(np.searchsorted(w.bounds, a, "right")) - 1
                        first = int(w.bounds[row])
                        flags, names = found.setdefault(row, (np.zeros(int(w.bounds[row + 1]) - first, bool), set()))
                        flags[a + at - size - first:a + at - first] = True
                        names |= items
            yield np.diff(w.bounds), found


def load_benchmark(items: DataFrame, window: int = 10, id_col: str = "item_id", text_col: str = "text",
                   most_words: int = 5_000_000) -> Benchmark:
    """Build the automaton from a benchmark table.

    It goes to every task, so a table of more than ``most_words`` words is
    refused: pass its items in parts, and join the results.
    """
    size = items.agg(F.sum(F.size(F.split(text_col, "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+")))).first()[0] or 0
    if size > most_words:
        raise ValueError(f"the benchmark has {size} words, more than {most_words}")
    return Benchmark([tuple(x) for x in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator()], window)


def contamination(df: DataFrame, benchmark: Benchmark, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``n_words``, ``n_hit`` (words inside a hit) and ``items``
    (ids of the items found, as sorted texts).

    A null or empty text has no words.  Items without an id are found but not
    named.  Rows that repeat are reported one by one.
    """
    shared = df.sparkSession.sparkContext.broadcast(benchmark)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hit, names = [], [], []
            for n_words, found in shared.value.hits(batch.column(1)):
                sizes.append(n_words)
                for row in range(len(n_words)):
                    flags, items = found.get(row, (np.zeros(0, bool), set()))
                    hit.append(int(flags.sum()))
                    names.append(sorted(str(x) for x in items if x is not None))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), pa.array(hit, pa.int64()),
                 pa.array(names, pa.list_(pa.string()))], names=[id_col, "n_words", "n_hit", "items"])

    rows = df.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(report, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_words long, n_hit long, items array<string>")


def without_benchmark(df: DataFrame, benchmark: Benchmark, most_share: float = 0.5, text_col: str = "text") -> DataFrame:
    """``df`` without benchmark passages: hits are cut out of the texts, and rows
    with more than ``most_share`` of their words in hits go.  Columns and clean
    rows stay as they are."""
    shared, names = df.sparkSession.sparkContext.broadcast(benchmark), df.columns
    place = names.index(text_col)

    def cut(text: str, flags: np.ndarray) -> str:
        data, parts, at = text.encode(), [], 0
        spans = [m.span() for m in _WORD.finditer(data)]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).tolist()
        for a, b in zip(edges[::2], edges[1::2]):
            parts.append(data[at:spans[a][0]])
            at = spans[b - 1][1]
        return b"".join([*parts, data[at:]]).decode()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, changed, keep = 0, {}, np.ones(batch.num_rows, bool)
            for n_words, found in shared.value.hits(batch.column(place)):
                for row, (flags, _) in found.items():
                    keep[first + row] = flags.mean() <= most_share
                    changed[first + row] = flags
                first += len(n_words)
            if changed:
                texts = batch.column(place).to_pylist()
                for row, flags in changed.items():
                    texts[row] = cut(texts[row], flags)
                columns = list(batch.columns)
                columns[place] = pa.array(texts, columns[place].type)
                batch = pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(pa.array(keep))
            yield batch

    return df.mapInArrow(clean, df.schema)


def benchmark_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = contamination(corpus_table(spark, root, "documents"), load_benchmark(corpus_table(spark, root, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
