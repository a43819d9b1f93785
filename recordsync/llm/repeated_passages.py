"""Removal of long passages that an earlier document has too.

The corpus is treated as a de Bruijn graph over words.  Keeping every run of k
words as an edge would make a row for each word, so paths are compacted before
they leave a task: of each ``window`` consecutive words only the run of k words
with the smallest fingerprint is a node, and all words between two nodes are one
edge.  Equal passages have equal nodes and edges, wherever they stand.

Joins on nodes drop what occurs in one document only.  An edge that a smaller
document has too lies on a nonbranching repeated path and is settled as a whole.
What is left are edges where a passage branches off: those are looked up at
their place in the source text and compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.tables import corpus_table, stored
from recordsync.llm.text import NON_BLANK, edges, windows, words

NODE_WORDS = 8
#: A document without an id counts as the last one.
_LAST = (1 << 63) - 1


def _edges(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(2), NON_BLANK):
                found = edges(w.code, w.bounds, window, NODE_WORDS)
                row = pa.array(found.row + w.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row),
                     *map(pa.array, (found.first, found.last, found.node, found.path))],
                    names=["doc", "mark", "first", "last", "node", "path"])
    return rows


def _windows(window: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fingerprints of the windows of open edges, from the source text."""
        for batch in batches:
            for w in words(batch.column(2), NON_BLANK):
                codes = [windows(w.code, window, kind).view(np.int64) for kind in (0, 1)]
                for i in range(w.first, w.last):
                    starts = np.concatenate([np.arange(x["first"], x["last"] + 1) for x in batch.column(3)[i].as_py()])
                    at = starts + w.bounds[i - w.first]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column(0)[i], len(at)), pa.repeat(batch.column(1)[i], len(at)),
                         pa.array(starts.astype(np.int32)), pa.array(codes[0][at]), pa.array(codes[1][at])],
                        names=["doc", "mark", "first", "code", "code2"])
    return compare


def repeated_spans(rows: DataFrame, window: int) -> DataFrame:
    """(doc, mark, first, end): spans of words of ``rows`` (doc, mark, text) whose
    windows all start in a row with a smaller ``doc`` too."""
    found = stored(rows.mapInArrow(_edges(window), "doc long, mark long, first int, last int, node long, path long"), "edges")

    def shared(df: DataFrame, *key: str) -> DataFrame:
        """Keys of ``df`` that several documents have, with the smallest one.

        They are stored, so that a join reads both sides as they are: Spark can then
        split the rows of a key that a large share of all documents has."""
        several = df.groupBy(*key).agg(F.min("doc").alias("origin"), F.max("doc").alias("_most")).where("origin < _most")
        return stored(several.select(*key, "origin"), "shared-keys")

    found = stored(found.join(shared(found, "node").select("node"), "node"), "shared-edges")
    found = stored(found.join(shared(found, "node", "path"), ["node", "path"], "left").select(
        "doc", "mark", "first", "last", "node", F.coalesce(F.col("origin") < F.col("doc"), F.lit(False)).alias("settled")), "paths")
    branching = found.where("not settled")
    branching = branching.join(shared(branching, "node").select("node"), "node")
    places = branching.groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "last")).alias("edges"))
    texts = rows.dropDuplicates(["doc", "mark"]).join(places, ["doc", "mark"]).select("doc", "mark", "text", "edges")
    open_ = stored(texts.mapInArrow(_windows(window), "doc long, mark long, first int, code long, code2 long"), "windows")
    late = open_.join(shared(open_, "code", "code2"), ["code", "code2"]).where("origin < doc")
    return (found.where("settled").select("doc", "mark", "first", (F.col("last") + window).alias("end"))
            .unionByName(late.select("doc", "mark", "first", (F.col("first") + window).alias("end"))))


def without_repeated_passages(df: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``n_words``, ``n_removed`` and the words that stay, joined
    by one blank.

    A word goes if it lies in ``window`` consecutive words that also start in a
    row with a smaller id; this is judged on the texts as they came.  A null or
    empty text has no words.  A null id counts as the largest.  Rows that repeat
    an id don't count as earlier than one another.  Other columns are ignored.
    """
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("doc"),
                     F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, texts = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text = (text.as_py() or "").encode().split()
                gone = np.zeros(len(text) + 1, np.int32)
                for span in spans.as_py() or ():
                    gone[span["first"]] += 1
                    gone[span["end"]] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                n_words.append(len(text))
                n_removed.append(int(gone.sum()))
                texts.append(b" ".join([x for x, y in zip(text, gone.tolist()) if not y] if n_removed[-1] else text).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(texts, pa.string())], names=[id_col, "n_words", "n_removed", text_col])

    spans = (repeated_spans(rows.select("doc", "mark", "text"), window)
             .groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "end")).alias("spans")))
    return (rows.join(spans, ["doc", "mark"], "left").select("id", "text", "spans")
            .mapInArrow(keep, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, n_words long, n_removed long, `{text_col}` string"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once passages of 50 words and more that an
    earlier document has are gone."""
    kept = without_repeated_passages(corpus_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
