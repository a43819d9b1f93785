"""Spelling variants: rare words grouped under the common word they are one letter from.

Words are compared by how many letters they have of each of 16 groups.  One
inserted, deleted or replaced letter changes these counts by at most one letter
too many in one group and one too few in another.  The counts, group after group,
arrange the words in a trie:

1. Spark counts the words below the upper nodes, and splits the trie into parts
   of a bounded number of words.
2. Each word is sent to the parts that it can reach with a budget of one surplus
   and one missing letter, few of them however many words there are.
3. In each part, a depth-first search spends what is left of the budget.  The words
   at the leaves it reaches are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.llm.tables import stored

#: Letter groups, each counted in 4 bits of a word's 64; 15 stands for more, too.
GROUPS = 16
#: Groups whose counts decide a word's part, and the words that a part may hold.
UPPER_GROUPS, PART_WORDS = 6, 20_000
#: Nodes that a search looks at together, and words that a task counts before it passes them on.
FRONT, HELD_WORDS = 1 << 16, 200_000


# --------------------------------------------------------------------------- words

def word_counts(df: DataFrame, text_col: str = "text", letters: int = 7, least: int = 2) -> DataFrame:
    """(word, n): how often each word occurs in all texts.

    Words are runs of Latin letters, accented ones included; only ASCII letters are
    lower-cased.  Words of fewer than ``letters`` letters or ``least`` occurrences
    are left out.  A null text has no words.
    """
    word = re.compile(rf"[a-zÀ-ÿ]{{{letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(word.findall((text.as_py() or "").encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    return df.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_counts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each word's letters per group, the first group in the highest 4 bits.

    ``codes`` are the code points of all words, one after the other."""
    word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    counts = np.bincount(word * GROUPS + codes % GROUPS, minlength=(len(bounds) - 1) * GROUPS)
    shifts = np.arange(4 * GROUPS - 4, -1, -4, dtype=np.uint64)
    return (np.minimum(counts, 15).reshape(-1, GROUPS).astype(np.uint64) << shifts).sum(axis=1, dtype=np.uint64)


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words and the words' bounds in them."""
    texts = words.to_pylist()
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64), np.append(0, np.cumsum([len(x) for x in texts], dtype=np.int64))


# --------------------------------------------------------------------------- trie

class Trie:
    """Nodes by depth: the counts on the way to each, in ascending order, and
    whether it is a leaf."""

    def __init__(self, nodes: list[np.ndarray], leaves: list[np.ndarray]):
        self.nodes, self.leaves = nodes, leaves

    @classmethod
    def of(cls, vectors: np.ndarray) -> Trie:
        """The whole trie of some words; ``vectors`` ascend without repeats."""
        nodes = []
        for depth in range(1, GROUPS + 1):
            node = vectors >> np.uint64(4 * (GROUPS - depth))
            nodes.append(node[np.append(True, node[1:] != node[:-1])[:len(node)]])
        return cls(nodes, [np.full(len(x), depth == GROUPS - 1) for depth, x in enumerate(nodes)])

    @classmethod
    def upper(cls, prefixes: np.ndarray, words: np.ndarray, most: int) -> Trie:
        """The upper nodes, down to those with at most ``most`` words below them.
        ``prefixes`` are the first ``UPPER_GROUPS`` counts and ``words`` how many have them."""
        nodes, leaves = [], []
        for depth in range(1, UPPER_GROUPS + 1):
            node, place = np.unique(prefixes >> np.uint64(4 * (UPPER_GROUPS - depth)), return_inverse=True)
            total = np.bincount(place, words, len(node))
            nodes.append(node)
            leaves.append((total <= most) | (depth == UPPER_GROUPS))
            below = ~leaves[-1][place]
            prefixes, words = prefixes[below], words[below]
        return cls(nodes, leaves)

    def search(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """For each vector, the leaves within one surplus and one missing letter:
        (places in ``vectors``, depth, places among the nodes of that depth)."""
        one, four = np.uint64(1), np.uint64(4)
        stack = [(0, np.arange(a, min(a + FRONT, len(vectors))), None, None, None) for a in range(0, len(vectors), FRONT)]
        while stack:
            depth, who, node, surplus, missing = stack.pop()
            if node is None:
                node, surplus, missing = np.zeros(len(who), np.uint64), np.zeros(len(who), bool), np.zeros(len(who), bool)
            own = (vectors[who] >> np.uint64(4 * (GROUPS - 1 - depth))) & np.uint64(15)
            same = (node << four) | own
            more, less = np.flatnonzero(~surplus & (own < 15)), np.flatnonzero(~missing & (own > 0))
            child = np.concatenate([same, same[more] + one, same[less] - one])
            place = np.searchsorted(self.nodes[depth], child)
            place[place == len(self.nodes[depth])] = 0
            there = np.flatnonzero(self.nodes[depth][place] == child) if len(self.nodes[depth]) else place[:0]
            source = np.concatenate([np.arange(len(who)), more, less])[there]
            place, child, is_more = place[there], child[there], (there >= len(who)) & (there < len(who) + len(more))
            surplus, missing = surplus[source] | is_more, missing[source] | (there >= len(who) + len(more))
            who, leaf = who[source], self.leaves[depth][place]
            if leaf.any():
                yield who[leaf], depth, place[leaf]
            on = np.flatnonzero(~leaf)
            for a in range(0, len(on), FRONT):
                part = on[a:a + FRONT]
                stack.append((depth + 1, who[part], child[part], surplus[part], missing[part]))


def one_edit(codes: np.ndarray, start: np.ndarray, length: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs (a, b) of different words differ by one inserted, deleted or
    replaced letter: all others are in what both start with and what both end with."""
    near = np.flatnonzero(np.abs(length[a] - length[b]) <= 1)
    rest = np.maximum(length[a], length[b]) - 1
    for ends in (False, True):
        left, i = near, 0
        first, second = (start[a] + length[a] - 1, start[b] + length[b] - 1) if ends else (start[a], start[b])
        shorter = np.minimum(length[a], length[b])
        while len(left):
            left = left[shorter[left] > i]
            step = -i if ends else i
            left = left[codes[first[left] + step] == codes[second[left] + step]]
            rest[left] -= 1
            i += 1
    return near[rest[near] <= 0]


# --------------------------------------------------------------------------- pairs

def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(letter_counts(*code_points(batch.column(0))).view(np.int64))],
                                         names=["word", "n", "vector"])


def _send(shared):
    """(word, n, vector) -> the same for each part that the word must be looked up in.

    Two words of different parts meet once, in the later one."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        before = np.append(0, np.cumsum([len(x) for x in trie.nodes]))
        for batch in batches:
            vectors = batch.column(2).to_numpy().view(np.uint64)
            found = [(who, before[depth] + place, trie.nodes[depth][place] == vectors[who] >> np.uint64(4 * (GROUPS - 1 - depth)))
                     for who, depth, place in trie.search(vectors)]
            if found:
                who, part, own = (np.concatenate(x) for x in zip(*found))
                home = np.zeros(len(vectors), np.int64)
                home[who[own]] = part[own]
                keep = np.flatnonzero(part >= home[who])
                yield pa.RecordBatch.from_arrays([pa.array(part[keep]), pa.array(~own[keep]), *(c.take(pa.array(who[keep])) for c in batch.columns)],
                                                 names=["part", "guest", "word", "n", "vector"])
    return send


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each part by vector, then its guests -> pairs of near words."""
    def pairs(home: pa.RecordBatch, trie: Trie, guests: pa.RecordBatch | None) -> Iterator[pa.RecordBatch]:
        """Near pairs among the part's own words, or between these and guests."""
        seekers = home if guests is None else guests
        vectors = home.column(4).to_numpy().view(np.uint64)
        (own, own_bounds), (other, other_bounds) = code_points(home.column(2)), code_points(seekers.column(2))
        codes, start = np.concatenate([own, other]), np.concatenate([own_bounds[:-1], other_bounds[:-1] + len(own)])
        length = np.concatenate([np.diff(own_bounds), np.diff(other_bounds)])
        first = np.append(np.searchsorted(vectors, trie.nodes[-1]), len(vectors))
        for who, _, leaf in trie.search(seekers.column(4).to_numpy().view(np.uint64)):
            size = first[leaf + 1] - first[leaf]
            a = np.repeat(who, size)
            b = np.repeat(first[leaf] - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
            if guests is None:
                a, b = a[a < b], b[a < b]
            near = one_edit(codes, start, length, a + len(home), b)
            a, b = pa.array(a[near]), pa.array(b[near])
            yield pa.RecordBatch.from_arrays([seekers.column(2).take(a), seekers.column(3).take(a), home.column(2).take(b), home.column(3).take(b)],
                                             names=["a", "a_n", "b", "b_n"])

    part, held, home, trie = None, [], None, None
    for batch in batches:
        parts = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[:len(parts)]).tolist()
        for i, j in zip(cuts, [*cuts[1:], len(parts)]):
            rows, guest = batch.slice(i, j - i), parts[i] % 2
            if parts[i] // 2 != part or guest:
                if held:  # the part's own words are complete
                    home = pa.concat_batches(held)
                    trie, held = Trie.of(np.unique(home.column(4).to_numpy().view(np.uint64))), []
                    yield from pairs(home, trie, None)
            if not guest:
                part = parts[i] // 2
                held.append(rows)
            elif parts[i] // 2 == part:
                yield from pairs(home, trie, rows)
    if held:
        home = pa.concat_batches(held)
        yield from pairs(home, Trie.of(np.unique(home.column(4).to_numpy().view(np.uint64))), None)


def near_pairs(counts: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Every two words of ``counts`` (word, n; words without repeats) that differ by
    one inserted, deleted or replaced letter, once: (a, a_n, b, b_n)."""
    words = stored(counts.select("word", "n").mapInArrow(_vectors, "word string, n long, vector long"), "words")
    prefix = F.shiftrightunsigned("vector", 4 * (GROUPS - UPPER_GROUPS))
    upper = words.groupBy(prefix.alias("prefix")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    trie = Trie.upper(upper["prefix"].to_numpy(np.uint64), upper["n"].to_numpy(np.int64), part_words)
    shared = counts.sparkSession.sparkContext.broadcast(trie)
    # Vectors are ordered as unsigned numbers.
    order = F.col("vector").bitwiseXOR(F.lit(-(1 << 63)))
    return (words.mapInArrow(_send(shared), "part long, guest boolean, word string, n long, vector long")
            .repartition("part").sortWithinPartitions("part", "guest", order).mapInArrow(_near_words, "a string, a_n long, b string, b_n long"))


# --------------------------------------------------------------------------- groups

def spelling_groups(counts: DataFrame, times: int = 10, part_words: int = PART_WORDS) -> DataFrame:
    """For every word of ``counts`` (word, n): ``n``, ``n_near`` (how many words are one
    letter away), ``form`` and ``form_n``: the most frequent of these, the first in
    code-point order if equal, when it is at least ``times`` as frequent; else null.
    ``root`` is the last word that forms lead to, the word itself without a form.

    An empty table gives an empty result; other columns are ignored.
    """
    counts = stored(counts.select("word", "n"), "counts")
    pairs = stored(near_pairs(counts, part_words), "near")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = both.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"),
                                                      F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("word"))).alias("best"))
    found = counts.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    has_form = F.col("form_n") >= times * F.col("n")
    found = stored(found.select("word", F.when(has_form, F.col("best.word")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("form_n")).alias("form_n")), "forms")
    # Forms get ``times`` as frequent at each step, so few rounds reach the last.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
