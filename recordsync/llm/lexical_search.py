"""Ranked lexical search: the best documents of every query, skipping most of the rest.

A document's score is a sum of impacts, one for each query term that it holds.
The search never adds up impacts that cannot matter:

1. One pass over all texts keeps the postings of the queries' terms in blocks of
   documents, and counts in how many documents each term occurs.
2. Each query pairs its terms, the commonest with each other.  For every pair,
   a block's intersection list gives the largest *joint* impact.  Few documents
   have the highest impact of two terms at once, so a pair's bound is tighter than
   the sum of two single ones.
3. A block whose summed bounds stay below the query's k-th best score so far is
   skipped.  Elsewhere only documents that hold a term of the leading pairs are
   scored, and the other terms are looked up for those still able to win.

Each task keeps the best documents of its blocks; the last step ranks these few.
All documents count for the statistics and can be found: nothing is sampled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsync.llm.tables import corpus_table, stored
from recordsync.llm.text import ALPHANUMERIC, words

#: The most distinct terms of the queries that go through the documents together.
TERMS_AT_ONCE = 1 << 18


@dataclass
class Queries:
    """Some queries: their ids, the fingerprints of all their terms in ascending
    order, and for each query the places of its terms in that list."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]


def _read_queries(queries: DataFrame, id_col: str, text_col: str, most: int) -> Iterator[Queries]:
    """The queries in groups of about ``most`` distinct terms."""
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(w.code[a:b]).view(np.int64) for w in words(batch.column(1), ALPHANUMERIC, lower=True)
                     for a, b in zip(w.bounds.tolist(), w.bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "terms"])

    def group() -> Queries:
        vocabulary = np.unique(np.concatenate(codes))
        return Queries(ids, vocabulary, [np.searchsorted(vocabulary, x) for x in codes])

    rows = queries.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ids, codes, size = [], [], 0
    for row in rows.mapInArrow(fingerprints, f"id {rows.schema['id'].dataType.simpleString()}, terms array<long>").toLocalIterator():
        if not row.terms:
            continue
        if size and size + len(row.terms) > most:
            yield group()
            ids, codes, size = [], [], 0
        ids.append(row.id)
        codes.append(np.array(row.terms, np.int64).view(np.uint64))
        size += len(row.terms)
    if ids:
        yield group()


def _postings(vocabulary):
    """Texts -> one row for each block of documents with the postings of the
    vocabulary's terms, by term, and a last row with the task's statistics."""
    names = ["ids", "lengths", "terms", "docs", "counts", "holders", "texts", "words"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = vocabulary.value
        holders, texts, total, id_type = np.zeros(len(terms), np.int64), 0, 0, None
        for batch in batches:
            id_type = batch.column(0).type
            for w in words(batch.column(1), ALPHANUMERIC, lower=True):
                lengths, size = np.diff(w.bounds), w.last - w.first
                texts, total = texts + int((lengths > 0).sum()), total + len(w.code)
                place = np.minimum(np.searchsorted(terms, w.code), len(terms) - 1)
                held = terms[place] == w.code
                pair, counts = np.unique(place[held] * size + np.repeat(np.arange(size), lengths)[held], return_counts=True)
                term, doc = pair // size, pair % size
                holders += np.bincount(term, minlength=len(terms))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, size], batch.column(0)[w.first:w.last])]
                    + [pa.array([x], pa.list_(t)) for x, t in ((lengths, pa.int64()), (term, pa.int32()), (doc, pa.int32()), (counts, pa.int64()))]
                    + [pa.nulls(1, t) for t in (pa.list_(pa.int64()), pa.int64(), pa.int64())], names=names)
        if texts:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.list_(t)) for t in (id_type, pa.int64(), pa.int32(), pa.int32(), pa.int64())]
                + [pa.array([holders], pa.list_(pa.int64())), pa.array([texts], pa.int64()), pa.array([total], pa.int64())], names=names)
    return build


class Block:
    """The impacts of one block's postings, and upper bounds of terms and pairs."""

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, docs: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray, texts: int, total: int):
        self.size, self.docs = len(lengths), docs.astype(np.int64)
        slowness = 10 + 90 * lengths * texts // total
        self.impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * slowness[docs]))
        self.keys = terms.astype(np.int64) * self.size + self.docs
        self.start = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.bounds = np.zeros(len(weights), np.int64)
        held = np.flatnonzero(np.diff(self.start))
        if len(held):
            self.bounds[held] = np.maximum.reduceat(self.impacts, self.start[held])

    def impact(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The impact of each term in each document beside it, 0 if not held."""
        keys = terms * self.size + docs
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.impacts[at], 0)

    def postings(self, terms: np.ndarray) -> np.ndarray:
        """The places of all postings of ``terms``, term by term."""
        start, size = self.start[terms], self.start[terms + 1] - self.start[terms]
        return np.repeat(start - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())

    def pair_bounds(self, rarer: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For each pair of terms, the most that both add to one document's score."""
        size = self.start[rarer + 1] - self.start[rarer]
        best = np.maximum(self.bounds[rarer], self.bounds[other])
        if size.sum():
            at = self.postings(rarer)
            partner = np.repeat(np.where(rarer == other, -1, other), size)  # a term beside itself counts once
            joint = self.impacts[at] + np.where(partner < 0, 0, self.impact(np.maximum(partner, 0), self.docs[at]))
            held = np.flatnonzero(size)
            best[held] = np.maximum(best[held], np.maximum.reduceat(joint, (np.cumsum(size) - size)[held]))
        return best


def _best(block: Block, pairs: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the block that score at least ``least``, and their scores.

    ``pairs`` holds the query's terms two by two, an odd one beside itself."""
    none = np.empty(0, np.int64)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # the most that the pairs from here on can add
    if not len(block.keys) or rest[0] < least:
        return none, none
    leading = int(np.searchsorted(-rest, -least, "right"))  # without a term of these pairs, no document gets that far
    at = block.postings(np.unique(pairs[order[:leading]]))
    scores = np.bincount(block.docs[at], block.impacts[at].astype(float), block.size).astype(np.int64)
    docs = np.flatnonzero((scores > 0) & (scores + rest[leading] >= least))
    scores = scores[docs]
    for i in range(leading, len(bounds)):
        for term in np.unique(pairs[order[i]]):
            scores += block.impact(term, docs)
        able = scores + rest[i + 1] >= least
        docs, scores = docs[able], scores[able]
    return docs, scores


def _search(broadcast, k: int, id_type: str):
    """Blocks of postings -> the ``k`` best documents of each query in this task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, texts, total, rarer, other, pairs = broadcast.value
        best: list[list[tuple]] = [[] for _ in queries]
        doc_type = None
        for batch in batches:
            doc_type = batch.column(0).type.value_type
            for row in range(len(batch)):
                ids, *arrays = (batch.column(i)[row].values for i in range(5))
                block = Block(*(x.to_numpy() for x in arrays), weights, texts, total)
                bounds = block.pair_bounds(rarer, other)
                place = np.empty(len(ids), np.int64)
                place[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
                for q, own in enumerate(pairs):
                    least = -best[q][-1][0] if len(best[q]) == k else 1
                    docs, scores = _best(block, np.stack([rarer[own], other[own]], 1), bounds[own], least)
                    if len(docs):
                        first = np.lexsort((place[docs], -scores))[:k]
                        found = ((-s, i is None, 0 if i is None else i) for s, i in
                                 zip(scores[first].tolist(), ids.take(pa.array(docs[first])).to_pylist()))
                        best[q] = sorted([*best[q], *found])[:k]
        if doc_type is not None:
            rows = [(q, -s, None if null else i) for q, found in enumerate(best) for s, null, i in found]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()),
                                              pa.array([r[2] for r in rows], doc_type)], names=["query", "score", "doc"])
    return search


def _paired(terms: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """A query's terms two by two, the rarer first, from the commonest pair on.
    An odd last term stands beside itself."""
    order = terms[np.argsort(-holders[terms], kind="stable")]
    if len(order) % 2:
        order = np.append(order, order[-1])
    return order.reshape(-1, 2)[:, ::-1]


def ranked(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text", terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``k`` best documents of each query: the query's id, ``rank`` from 1, the
    document's id and its ``score``.

    Terms are runs of letters, digits and signs beyond ASCII; ASCII letters are
    lower-cased.  A term's weight falls with the documents that hold it, and its
    impact saturates with its count and falls with the document's length, all in
    whole numbers, so scores are equal on every machine.  Equal scores rank by
    ascending id, null ids last; rows that repeat an id are ranked one by one.

    A null text, an empty one or one without terms is never found and, as a query,
    finds nothing.  Documents that score 0 are left out, so a query can have
    fewer than ``k`` rows, or none.  Other columns are ignored.  Queries with
    very many terms in all go through the documents in several groups.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    doc_type, item_type = rows.schema["id"].dataType.simpleString(), queries.schema[query_id].dataType
    found = []
    for number, group in enumerate(_read_queries(queries, query_id, query_text, terms_at_once)):
        vocabulary = spark.sparkContext.broadcast(group.vocabulary)
        blocks = stored(rows.mapInArrow(_postings(vocabulary), f"ids array<{doc_type}>, lengths array<long>, terms array<int>, "
                                        "docs array<int>, counts array<long>, holders array<long>, texts long, words long"), "postings")
        statistics = blocks.where("texts is not null")
        texts, total = statistics.agg(F.sum("texts"), F.sum("words")).first()
        if not texts:
            break
        holders = np.zeros(len(group.vocabulary), np.int64)
        for row in statistics.select(F.posexplode("holders")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
            holders[row.pos] = row.n
        weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        own = [_paired(x, holders) for x in group.terms]
        pairs, place = np.unique(np.concatenate(own), axis=0, return_inverse=True)  # queries share the pairs of common terms
        places = np.split(place.ravel(), np.cumsum([len(x) for x in own])[:-1])
        shared = spark.sparkContext.broadcast((group.ids, weights, texts, total, pairs[:, 0], pairs[:, 1], places))
        best = (blocks.where("ids is not null").select("ids", "lengths", "terms", "docs", "counts")
                .mapInArrow(_search(shared, k, doc_type), f"query int, score long, doc {doc_type}"))
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc").asc_nulls_last())
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(group.ids)), f"query int, item {item_type.simpleString()}")
        found.append(best.join(names, "query").select(F.col("item").alias(query_id), "rank", F.col("doc").alias(id_col), "score"))
    if not found:
        return spark.createDataFrame([], f"`{query_id}` {item_type.simpleString()}, rank int, `{id_col}` {doc_type}, score long")
    return reduce(DataFrame.unionByName, found)


def ranked_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents of every benchmark item, out of all documents."""
    return ranked(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
