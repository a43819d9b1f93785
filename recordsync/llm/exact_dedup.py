"""Exact de-duplication by sorting the texts themselves.

Sampled splitters range-partition the texts and each task sorts its range, so
equal texts end up side by side, where neighbours are compared in full.  Of
each group of equal texts, the row with the smallest identifier stays.

The splitters are short (a text's first characters and a fingerprint), so their
sample stays small however long texts are.  The identifier is the last part of
the sort key, so a large group of copies spreads over several tasks; a group's
parts are put together again from one small row for each part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.tables import corpus_table, stored


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one blank; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (text, id) rows -> one row for each run of equal texts."""
    run = TaskContext.get().partitionId() << 33
    for batch in batches:
        texts, ids = batch.columns
        if not len(texts):
            continue
        differs = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[True], differs]))
        bounds = pa.array(np.append(starts, len(texts)), pa.int32())
        yield pa.RecordBatch.from_arrays([
            pa.array(run + np.arange(len(starts))),
            pa.array([hashlib.sha256(texts[i].as_py().encode()).hexdigest() for i in starts.tolist()], pa.string()),
            pa.ListArray.from_arrays(bounds, ids),
        ], names=["run", "digest", "ids"])
        run += len(starts)


def equal_text_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``df``: its id, ``keep_id`` (the id that stays for its
    text), ``group_size``, ``kept`` and ``digest`` (SHA-256 of the normalised text).

    A null text equals the empty one.  A null id counts as larger than any
    other.  Rows that repeat both text and id count one by one, and one of them
    is kept.  An empty table gives an empty result; other columns are ignored.
    """
    rows = df.select(normalised(F.col(text_col)).alias("text"), F.col(id_col).alias("id"))
    head, mark, order = F.substring("text", 1, 24), F.xxhash64("text"), F.col("id").asc_nulls_last()
    runs = (rows.repartitionByRange(head, mark, order).sortWithinPartitions(head, mark, "text", order)
            .mapInArrow(_equal_neighbours, f"run long, digest string, ids array<{rows.schema['id'].dataType.simpleString()}>"))
    runs = stored(runs, "runs")  # splitters are sampled anew each time, so a second pass would number the runs differently
    first = F.struct(F.col("ids")[0].isNull().alias("last"), F.col("ids")[0].alias("id"), "run")
    groups = runs.groupBy("digest").agg(F.min(first).alias("first"), F.sum(F.size("ids")).alias("group_size"))
    return (runs.join(groups, "digest")
            .select("digest", "group_size", "first", "run", F.posexplode("ids").alias("place", id_col))
            .select(id_col, F.col("first.id").alias("keep_id"), "group_size",
                    ((F.col("place") == 0) & (F.col("run") == F.col("first.run"))).alias("kept"), "digest"))


def without_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, with all their columns: one for each distinct text,
    null and empty ones counting as one.  An empty table gives an empty result."""
    def key(row_id: Column, digest: Column) -> Column:
        return F.concat_ws(":", digest, row_id.cast("string"))

    stay = equal_text_groups(df, id_col, text_col).where("kept").select(key(F.col(id_col), F.col("digest")).alias("key"))
    keyed = df.select(key(F.col(id_col), F.sha2(normalised(F.col(text_col)), 256)).alias("key"), F.struct("*").alias("row"))
    return keyed.join(stay, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def exact_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of the copy that stays for its text."""
    groups = equal_text_groups(corpus_table(spark, root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
