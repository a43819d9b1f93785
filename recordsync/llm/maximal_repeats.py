"""Removal of long byte strings that occur anywhere else in the corpus.

A suffix array of a whole corpus can't be sorted in one place, so it is sampled
and split.  Of each ``length`` consecutive bytes only the short string with the
smallest fingerprint is an anchor; equal strings have equal anchors, so suffixes
that start at anchors are enough, and those of one anchor can be sorted apart
from all others.

Stretches that recur as a whole are settled by joins.  For the rest, each
anchor's suffixes are sorted with their common-prefix lengths, and a stack scan
visits the intervals of that enhanced suffix array: groups of occurrences that
agree for so many bytes behind the anchor.  In an interval, the text in front of
the anchor is compared.  Where it differs from one occurrence to the next, the
repeat can't be extended to the left; each such maximal repeat of ``length``
bytes or more marks all of its occurrences.

An anchor with very many different surroundings, as at the ends of a passage that
much of the corpus shares, is never sorted in one place: there, the strings of
``length`` bytes around it are counted one by one, wherever they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.tables import corpus_table, stored
from recordsync.llm.text import byte_codes, edges, grouped, text_bytes, windows

ANCHOR_BYTES = 64
#: The most different surroundings of one anchor that are sorted in one task.
CROWD = 5_000
#: About how many rows of one key a task joins; those of a more frequent key are dealt out.
SHARE = 4_000


def _edges(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(2))
            for i, j in grouped(bounds, 1 << 20):
                found = edges(byte_codes(data[bounds[i]:bounds[j]]), bounds[i:j + 1] - bounds[i], length, ANCHOR_BYTES)
                row = pa.array(found.row + i)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row),
                     *map(pa.array, (found.first, found.last, found.anchor, found.node, found.path))],
                    names=["doc", "mark", "first", "last", "anchor", "node", "path"])
    return rows


def lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """(common prefix length, first, end) of every interval of an enhanced suffix
    array; ``lcp[i]`` belongs to suffixes i and i + 1.  Inner intervals come first."""
    stack: list[tuple[int, int]] = []
    for i, height in enumerate([*lcp, -1]):
        start = i
        while stack and stack[-1][0] > height:
            top, start = stack.pop()
            yield top, start, i + 1
        if height >= 0 and (not stack or stack[-1][0] < height):
            stack.append((height, start))


def _padded(parts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(x.ljust(width, b"\0") for x in parts), np.uint8).reshape(len(parts), width)


def _common(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Common prefix length of each row and the next one."""
    differ = rows[1:] != rows[:-1]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(first, np.minimum(sizes[1:], sizes[:-1]))


def repeats_around(before: list[bytes], behind: list[bytes], need: int) -> list[list[tuple[int, int]]]:
    """For occurrences of one anchor with the text ``before`` (reversed) and
    ``behind`` it, sorted by the latter: per occurrence, the (bytes before, bytes
    behind) that some other occurrence shares and that sum up to ``need`` or more."""
    out: list[list[tuple[int, int]]] = [[] for _ in before]
    sizes = np.array([len(x) for x in before])
    left = _padded(before, max(1, sizes.max()))
    order = np.empty(len(before), np.int64)
    order[sorted(range(len(before)), key=before.__getitem__)] = np.arange(len(before))
    lcp = _common(_padded(behind, max(1, *map(len, behind))), np.array([len(x) for x in behind])).tolist()
    for height, a, b in lcp_intervals(lcp):
        members = a + np.argsort(order[a:b])
        shared = _common(left[members], sizes[members])
        most = np.maximum(np.append(shared, 0), np.append(0, shared))
        for i in np.flatnonzero(most + height >= need).tolist():
            out[members[i]].append((int(most[i]), height))
    return out


def _contexts(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text before and behind each open anchor, as far as its runs reach."""
        for batch in batches:
            rows: list[tuple] = []
            for doc, mark, text, found in zip(*batch.columns):
                doc, mark, data = doc.as_py(), mark.as_py(), text.as_py().encode()
                for x in found.as_py():
                    at = x["anchor"]
                    rows.append((x["node"], doc, mark, at, data[x["first"]:at][::-1], data[at + ANCHOR_BYTES:x["last"] + length]))
                if len(rows) >= 10_000:
                    yield _context_batch(rows)
                    rows = []
            if rows:
                yield _context_batch(rows)
    return cut


def _context_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                      names=["node", "doc", "mark", "anchor", "before", "behind"])


def _scan(length: int):
    need = length - ANCHOR_BYTES

    def spans(group: list[tuple]) -> Iterator[tuple[int, int, int, int]]:
        if len(group) > 1:
            _, docs, marks, at, before, behind = zip(*group)
            for i, found in enumerate(repeats_around(before, behind, need)):
                for more_before, more_behind in found:
                    yield docs[i], marks[i], at[i] - more_before, at[i] + ANCHOR_BYTES + more_behind

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows sorted by anchor and the text behind it."""
        group: list[tuple] = []
        for batch in batches:
            found: list[tuple[int, int, int, int]] = []
            for row in zip(*(x.to_pylist() for x in batch.columns)):
                if group and group[0][0] != row[0]:
                    found += spans(group)
                    group = []
                group.append(row)
            yield _span_batch(found)
        yield _span_batch(list(spans(group)))
    return scan


def _strings(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The fingerprint of every string of ``length`` bytes around each anchor."""
        for batch in batches:
            parts: list[tuple[np.ndarray, ...]] = []
            for doc, mark, text, found in zip(*batch.columns):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                for x in found.as_py():
                    first = np.arange(x["first"], x["last"] + 1, dtype=np.int32)
                    code = windows(byte_codes(data[x["first"]:x["last"] + length]), length).view(np.int64)
                    parts.append((*(np.full(len(first), y, np.int64) for y in (x["node"], doc.as_py(), mark.as_py())), code, first))
                    if len(parts) == 1000:
                        yield string_batch(parts)
                        parts = []
            if parts:
                yield string_batch(parts)

    def string_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], names=["node", "doc", "mark", "string", "first"])
    return cut


def _span_batch(found: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if i < 2 else pa.int32()) for i, x in enumerate(columns)],
                                      names=["doc", "mark", "first", "end"])


def _dealt(rows: DataFrame, counts: DataFrame, *key: str) -> DataFrame:
    """``rows`` with the ``part`` of their key they fall in, of about ``SHARE``
    rows each.  Few keys can have more than one part, so these are broadcast."""
    frequent = counts.where(F.col("n") > SHARE).select(*key, F.ceil(F.col("n") / SHARE).alias("parts"))
    part = F.pmod(F.xxhash64("doc", "mark", "first"), F.col("parts"))
    return rows.join(F.broadcast(frequent), [*key], "left").withColumn("part", F.coalesce(part, F.lit(0))).drop("parts")


def _of_keys(rows: DataFrame, counts: DataFrame, *key: str) -> DataFrame:
    """The ``rows`` whose key is in ``counts``, which has each key once with its
    number ``n`` of rows.  No task reads all rows of a frequent key."""
    parts = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / SHARE) - 1)
    return _dealt(rows, counts, *key).join(counts.select(*key, F.explode(parts).alias("part")), [*key, "part"]).drop("part")


def repeated_strings(rows: DataFrame, length: int) -> DataFrame:
    """(doc, mark, first, end): spans of bytes of ``rows`` (doc, mark, text) that
    are covered by strings of ``length`` bytes that also occur elsewhere."""
    found = stored(rows.mapInArrow(_edges(length), "doc long, mark long, first int, last int, anchor int, node long, path long"), "edges")
    shared = stored(found.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-anchors")
    found = stored(_of_keys(found, shared, "node"), "shared-edges")
    # Of stretches that recur as a whole, one stands for all in what follows.
    place = F.struct("doc", "mark", "first", "last", "anchor")
    paths = stored(found.groupBy("node", "path").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place")), "paths")
    settled = _of_keys(found, paths.where("n > 1").select("node", "path", "n"), "node", "path")
    sizes = paths.groupBy("node").count()
    texts = rows.dropDuplicates(["doc", "mark"])

    def around(nodes: DataFrame) -> DataFrame:
        places = paths.join(nodes.select("node"), "node").groupBy("place.doc", "place.mark").agg(
            F.collect_list(F.struct("node", "place.first", "place.last", "place.anchor")).alias("edges"))
        return texts.join(places, ["doc", "mark"]).select("doc", "mark", "text", "edges")

    contexts = around(sizes.where(F.col("count").between(2, CROWD))).mapInArrow(
        _contexts(length), "node long, doc long, mark long, anchor int, before binary, behind binary")
    spans = (contexts.repartition("node").sortWithinPartitions("node", "behind")
             .mapInArrow(_scan(length), "doc long, mark long, first int, end int"))
    crowded = sizes.where(F.col("count") > CROWD)
    if not crowded.isEmpty():
        # Each has more than CROWD rows, so they are few.
        strings = around(F.broadcast(crowded)).mapInArrow(_strings(length), "node long, doc long, mark long, string long, first int")
        again = strings.groupBy("node", "string").count().where("count > 1").select("node", "string")
        spans = spans.unionByName(strings.join(again, ["node", "string"], "left_semi")
                                  .select("doc", "mark", "first", (F.col("first") + length).alias("end")))
    return settled.select("doc", "mark", "first", (F.col("last") + length).alias("end")).unionByName(spans)


def without_repeated_strings(df: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of bytes that
    went) and ``content``, the bytes that stay.

    A byte of the UTF-8 text goes if ``length`` consecutive bytes around it also
    start anywhere else, in the same row or another; this is judged on the texts
    as they came.  A null text is empty.  Ids may be null or repeated: rows are
    told apart by id and text, and rows equal in both recur in one another.
    """
    rows = df.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.lit(1)).alias("doc"), F.xxhash64(text_col).alias("mark"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, bytes]] = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, parts, at, n_spans = text.as_py().encode(), [], 0, 0
                end = -1  # of the run of removed bytes so far
                for span in sorted((x["first"], x["end"]) for x in spans.as_py() or ()):
                    if span[0] > end:
                        parts.append(data[at:span[0]])
                        n_spans += 1
                    at = end = max(end, span[1])
                parts.append(data[at:])
                kept = b"".join(parts)
                out.append((len(data), len(data) - len(kept), n_spans, kept))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.binary() if i == 3 else pa.int64()) for i, x in enumerate(columns))],
                names=[id_col, "n_bytes", "n_removed", "n_spans", "content"])

    spans = (repeated_strings(rows.select("doc", "mark", "text"), length)
             .groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "end")).alias("spans")))
    return (rows.join(spans, ["doc", "mark"], "left").select("id", "text", "spans")
            .mapInArrow(keep, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, content binary"))


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once strings of 400 bytes and more that
    recur anywhere are gone."""
    kept = without_repeated_strings(corpus_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))
