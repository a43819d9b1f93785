"""Groups of similar documents: a set join with adaptive multi-match prefixes.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  With all n-grams in one order, rare ones first, two sets
that share at least ``o`` members share at least one among the first
``size - o + 1`` of either, and at least ``l`` among the first ``size - o + l``.
Each document chooses its own ``l`` by the estimated number of documents that
its prefix would meet: a costlier prefix is made longer, and a pair must then
share more of it before its full sets are compared.

1. Estimate how frequent n-grams are from a table of fixed size over all texts.
2. Bring together the documents whose prefixes hold the same n-gram.  Few of
   them become pairs, whose shared n-grams are counted; many become members of
   one block, named after its smallest.
3. Compare the full sets of each block in one task, in parts if it is large.
   Only the links needed to connect similar sets leave the task.
4. Find connected components.

Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.components import components
from recordsync.llm.tables import corpus_table, stored
from recordsync.llm.text import NON_BLANK, mixed, windows, words

CELL_BITS, PART_BITS = 21, 15
#: The most documents at one n-gram that become pairs, and that meet in one task.
FEW, BLOCK = 8, 800


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each row's distinct word n-grams as sorted fingerprints: the whole text if
    it has fewer words, nothing if it has none."""
    for w in words(texts, NON_BLANK, lower=True):
        code = windows(w.code, n)
        for a, b in zip(w.bounds.tolist(), w.bounds[1:].tolist()):
            yield np.unique(code[a:b - n + 1] if b - a >= n else windows(w.code[a:b], b - a) if b > a else w.code[:0])


def frequency_table(texts: DataFrame, n: int) -> np.ndarray:
    """How many documents hold the n-grams of each cell, over all ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            held: list[np.ndarray] = []
            for found in ngram_sets(batch.column(0), n):
                held.append((found >> np.uint64(64 - CELL_BITS)).astype(np.int32))
                if len(held) == 1000:
                    cells += np.bincount(np.concatenate(held), minlength=len(cells))
                    held = []
            if held:
                cells += np.bincount(np.concatenate(held), minlength=len(cells))
        yield parts(dict(enumerate(cells.reshape(-1, 1 << PART_BITS))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(*batch.columns):
                sums[part.as_py()] = sums.get(part.as_py(), 0) + np.frombuffer(cells.as_py(), np.int64)
        yield parts(sums)

    def parts(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                          names=["part", "cells"])

    table = np.zeros((1 << CELL_BITS - PART_BITS, 1 << PART_BITS), np.int64)
    for row in texts.mapInArrow(count, "part int, cells binary").repartition("part").mapInArrow(add, "part int, cells binary").collect():
        table[row.part] = np.frombuffer(row.cells, np.int64)
    return table.ravel()


def prefix(found: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """A set's prefix and how many members a partner must share of it."""
    counts = frequency[(found >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    order = np.argsort(counts, kind="stable")  # equal counts: by fingerprint
    overlap = -(-len(found) * percent // 100)
    spare = len(found) - overlap
    cost = float(counts[order[:spare + 1]].sum())
    matches = max(1, min(overlap, int(np.log2(1 + cost) / 3)))
    return found[order[:spare + matches]], matches


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (ngram, mark, matches), sorted -> (a, b, need): pairs of few sets
    that meet at an n-gram, or the members ``b`` of a block ``a`` (need 0)."""
    kept: list[np.ndarray] = [np.empty(0, np.int64)] * 3

    def meet(ngram: np.ndarray, mark: np.ndarray, matches: np.ndarray) -> pa.RecordBatch:
        new = np.ones(len(ngram), bool)
        new[1:] = (ngram[1:] != ngram[:-1]) | (mark[1:] != mark[:-1])  # documents with equal sets
        ngram, mark, matches = ngram[new], mark[new], matches[new]
        start = np.flatnonzero(np.append(True, ngram[1:] != ngram[:-1])[:len(ngram)])
        size = np.diff(np.append(start, len(ngram)))
        first, sizes = np.repeat(start, size), np.repeat(size, size)
        many = np.flatnonzero((sizes > FEW) & (first != np.arange(len(ngram))))
        out = [(mark[first[many]], mark[many], np.zeros(len(many), np.int64))]
        for step in range(1, FEW):
            a = np.flatnonzero((sizes <= FEW) & (np.arange(len(ngram)) + step < first + sizes))
            out.append((mark[a], mark[a + step], np.minimum(matches[a], matches[a + step])))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["a", "b", "need"])

    for batch in batches:
        rows = [np.concatenate([k, c.to_numpy()]) for k, c in zip(kept, batch.columns)]
        cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0  # the last n-gram may go on
        if cut:
            yield meet(*(x[:cut] for x in rows))
        kept = [x[cut:] for x in rows]
    yield meet(*kept)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it is connected with by similar sets."""
    sizes = np.array([len(x) for x in sets])
    member = np.repeat(np.arange(len(sets)), sizes)
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member, place = member[count[place] > 1], place[count[place] > 1]
    shared, order = np.diag(sizes).astype(np.float32), np.argsort(place, kind="stable")
    member, place = member[order], place[order]
    np.fill_diagonal(shared, 0)
    width = max(64, (1 << 22) // len(sets))
    names, place = np.unique(place, return_inverse=True)
    for low in range(0, len(names), width):
        a, b = np.searchsorted(place, (low, low + width))
        held = np.zeros((len(sets), min(width, len(names) - low)), np.float32)
        held[member[a:b], place[a:b] - low] = 1
        shared += held @ held.T
    similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(similar, True)
    root = np.arange(len(sets))
    while True:
        least = np.where(similar, root, len(sets)).min(axis=1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compare(percent: int, n: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts sorted by block -> links between sets of one block."""
        def links(marks: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
            root = linked(sets, percent) if len(sets) > 1 else []
            return [(marks[i], marks[r]) for i, r in enumerate(root) if i != r]

        def link_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        block, marks, sets = None, [], []
        for batch in batches:
            found: list[tuple[int, int]] = []
            keys = zip(*(x.to_pylist() for x in batch.columns[:3]))
            for key, mark, own in zip(keys, batch.column(3).to_pylist(), ngram_sets(batch.column(4), n)):
                if key != block:
                    found += links(marks, sets)
                    block, marks, sets = key, [], []
                if not marks or marks[-1] != mark:
                    marks.append(mark)
                    sets.append(own)
            yield link_batch(found)
        yield link_batch(links(marks, sets))
    return compare


def _compared(rows: DataFrame, profiles: DataFrame, places: DataFrame, percent: int, n: int) -> DataFrame:
    """Links (a, b) between the similar sets that meet at a place (block, i, j)."""
    # One row stands for all with the same set.
    source = profiles.groupBy("mark").agg(F.min(F.struct("doc", "copy")).alias("row"))
    wanted = places.groupBy("mark").agg(F.collect_list(F.struct("block", "i", "j")).alias("places")).join(source, "mark").select(
        "mark", "row.doc", "row.copy", "places")
    texts = rows.join(wanted, ["doc", "copy"]).select(F.explode("places").alias("place"), "mark", "text")
    return (texts.select("place.block", "place.i", "place.j", "mark", "text").repartition("block", "i", "j")
            .sortWithinPartitions("block", "i", "j", "mark").mapInArrow(_compare(percent, n), "a long, b long"))


def _block_links(rows: DataFrame, profiles: DataFrame, pairs: DataFrame, percent: int, n: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of each block.

    A block of more than ``BLOCK`` sets is dealt into parts, and its first set goes
    to each.  What a part links with the first set is connected, as near copies
    mostly are, and is not compared again with its like.  Only the sets left open
    then meet the other parts, two parts in a task.
    """
    half = BLOCK / 2
    sizes = pairs.groupBy(F.col("a").alias("block")).agg(F.ceil(F.count(F.lit(1)) / half).cast("int").alias("parts"))
    sizes = sizes.withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")))
    members = pairs.select(F.col("b").alias("mark"), F.col("a").alias("block")).join(sizes, "block")
    part = lambda parts: F.pmod(F.xxhash64("mark"), parts).cast("int")
    places = members.select("mark", "block", part(F.col("parts")).alias("i")).unionByName(
        sizes.select(F.col("block").alias("mark"), "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i")))
    links = stored(_compared(rows, profiles, places.withColumn("j", F.col("i")), percent, n), "links")

    settled = links.select(F.col("a").alias("mark"), F.col("b").alias("block")).distinct().withColumn("settled", F.lit(True))
    large = members.where("parts > 1").join(settled, ["mark", "block"], "left").select(
        "mark", "block", F.col("settled").isNull().alias("open"))
    large = stored(large, "large-blocks")
    counts = large.groupBy("block").agg(F.ceil(F.count_if("open") / half).cast("int").alias("n_open"),
                                        F.ceil(F.count_if(~F.col("open")) / half).cast("int").alias("n_settled")).where("n_open > 0")
    # Parts of open sets come first; each meets all parts, the others only those.
    own = F.when(F.col("open"), part(F.col("n_open"))).otherwise(F.col("n_open") + part(F.greatest("n_settled", F.lit(1))))
    last = F.col("n_open") - 1 + F.when(F.col("open"), F.col("n_settled")).otherwise(0)
    left = large.join(counts, "block").select("mark", "block", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"),
                                              (F.col("n_open") + F.col("n_settled")).alias("parts"))
    left = stored(left.where("own != other or parts = 1").select(
        "mark", "block", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")), "open-places")
    return links if left.isEmpty() else links.unionByName(_compared(rows, profiles, left, percent, n))


def similar_groups(df: DataFrame, percent: int = 75, n: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, ``n_shingles`` (the size of its set of word
    ``n``-grams) and ``component_id``, the smallest id it is linked with, directly
    or through others, its own included.

    Upper and lower case ASCII letters are equal.  A null text, an empty one or
    one without words has an empty set and links with nothing.  Null ids are
    ignored unless a group has no other.  Rows that repeat are linked like any
    others.  Other columns are ignored.
    """
    rows = df.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.lit(1)).alias("doc"), F.xxhash64(text_col).alias("copy"),
                     F.col(text_col).alias("text"))
    context = df.sparkSession.sparkContext
    frequency = context.broadcast(frequency_table(rows.select("text"), n))

    def mark(found: np.ndarray) -> int:
        return int(mixed(np.array([mixed(found).sum() + np.uint64(len(found))], np.uint64)).view(np.int64)[0])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, sizes, matches, prefixes = [], [], [], [np.empty(0, np.uint64)]
            for found in ngram_sets(batch.column(3), n):
                part, least = prefix(found, frequency.value, percent)
                marks.append(mark(found))
                sizes.append(len(found))
                matches.append(least)
                prefixes.append(part)
            ends = pa.array(np.cumsum([len(x) for x in prefixes]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(marks, pa.int64()), pa.array(sizes, pa.int64()), pa.array(matches, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(prefixes).view(np.int64)))],
                names=["id", "doc", "copy", "mark", "size", "matches", "prefix"])

    id_type = rows.schema["id"].dataType.simpleString()
    profiles = stored(rows.mapInArrow(profile, f"id {id_type}, doc long, copy long, mark long, size long, matches long, prefix array<long>"),
                      "profiles")
    meetings = (profiles.select(F.explode("prefix").alias("ngram"), "mark", "matches")
                .repartition("ngram").sortWithinPartitions("ngram", "mark").mapInArrow(_meetings, "a long, b long, need long"))
    pairs = stored(meetings.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("need").alias("need"))
                   .where("n >= need").select("a", "b"), "pairs")
    roots = components(_block_links(rows, profiles, pairs, percent, n))
    sets = profiles.select("id", "mark", "size").join(roots.withColumnRenamed("node", "mark"), "mark", "left")
    sets = sets.select("id", "size", F.coalesce("root", "mark").alias("root"))
    least = sets.where("size > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    named = sets.where("size > 0").join(least, "root").select("id", "size", "component_id")
    return named.unionByName(sets.where("size = 0").select("id", "size", F.col("id").alias("component_id"))).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def without_similar(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with one row of each group of similar texts, the one with the
    smallest id, and all rows whose id is null."""
    gone = similar_groups(df, id_col=id_col, text_col=text_col).where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    return df.join(gone, id_col, "left_anti").select(df.columns)


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(corpus_table(spark, root, "documents"))
