"""Best-fit packing of documents into training sequences.

Documents longer than a sequence are cut into full ones and a shorter rest at
their start.  The rest of the pieces are packed by vector best-fit: a sequence
has room for tokens, for documents and for attention cost (the sum of squared
piece lengths).  Longest piece first, each piece goes to the open sequence where
it fits in every respect and leaves the smallest weighted norm of free room, or
else to a new one.

Tasks pack separate, evenly mixed shares of the pieces.  Shares are large, so
at most one part-filled sequence in tens of thousands of pieces is due to this.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.tables import corpus_table
from recordsync.llm.tokens import encoder, tokenizer_file

PIECES_PER_SHARE = 60_000
_LEVELS = 3


def best_fit(lengths: np.ndarray, room: tuple[int, int, int],
             weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, for ``room`` in tokens,
    documents and attention cost.

    Open sequences are listed by their free tokens.  The norm is taken over the
    first one that fits at each of the ``_LEVELS`` nearest numbers of free tokens.
    """
    free, documents, cost = [], [], []  # by sequence
    open_: list[list[int]] = [[] for _ in range(room[0] + 1)]
    used = 0  # bit i: some open sequence has i free tokens
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[i]
        if size > room[0] or size * size > room[2] or room[1] < 1:
            raise ValueError(f"a piece of {size} tokens fits in no sequence")
        level, bits, fits = size - 1, used >> size, []
        while bits and len(fits) < _LEVELS:
            step = (bits & -bits).bit_length()
            level, bits = level + step, bits >> step
            at = next((x for x in reversed(open_[level]) if documents[x] and cost[x] >= size * size), None)
            if at is not None:
                left = (level - size, documents[at] - 1, cost[at] - size * size)
                fits.append((sum((w * x / full) ** 2 for w, x, full in zip(weights, left, room)), at))
        if fits:
            at = min(fits)[1]
            open_[free[at]].remove(at)
            if not open_[free[at]]:
                used &= ~(1 << free[at])
        else:
            at = len(free)
            free.append(room[0])
            documents.append(room[1])
            cost.append(room[2])
        sequence[i], offset[i] = at, room[0] - free[at]
        free[at] -= size
        documents[at] -= 1
        cost[at] -= size * size
        if free[at] and documents[at]:
            open_[free[at]].append(at)
            used |= 1 << free[at]
    return sequence, offset


def token_pieces(df: DataFrame, tokenizer: str, end_id: int, most: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids and ``end_id``, in pieces of ``most`` tokens
    after a first one that may be shorter.  A null text is empty."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        with encoder(tokenizer) as held:
            encode = held.encode
            for batch in batches:
                rows: list[tuple] = []
                for row_id, text in zip(*batch.columns):
                    row_id, ids = row_id.as_py(), encode(text.as_py() or "") + end
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % most + 1, n + 1, most)]
                    rows += [(row_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if i == 1 else pa.int64())
                                                  for i, x in enumerate(zip(*rows))] if rows else
                                                 [pa.array([], pa.int32() if i == 1 else pa.int64()) for i in range(5)],
                                                 names=[id_col, "piece", "start", "length", "ids_crc32"])

    return (df.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
            .mapInArrow(pieces, f"`{id_col}` long, piece int, start long, length long, ids_crc32 long"))


def pack(pieces: DataFrame, most: int, most_documents: int | None = None, most_cost: int | None = None,
         shares: int = 1) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in it.

    By default only tokens limit a sequence.  An empty table gives an empty result.
    """
    room = (most, most_documents or most, most_cost or most * most)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            share = pd.concat(parts)
            sequence, offset = best_fit(share["length"].to_numpy(), room)
            yield share.assign(sequence_id=(TaskContext.get().partitionId() << 33) + sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.repartition(shares, F.xxhash64(*pieces.columns))
            .mapInPandas(packed, f"{schema}, sequence_id long, offset long"))


def packed_documents(df: DataFrame, tokenizer: str | None = None, end_id: int = 0, most: int = 2048, text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place in a sequence.

    A null or empty text is a piece with the end id alone; an empty table gives an
    empty result.  Shares are sized by the most pieces that the texts can have: no
    text has more tokens than bytes.
    """
    pieces = 1 + F.floor(F.coalesce(F.octet_length(text_col), F.lit(0)) / most)
    shares = max(1, (df.agg(F.sum(pieces)).first()[0] or 0) // PIECES_PER_SHARE)
    return pack(token_pieces(df, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id, most, text_col=text_col), most, shares=shares)


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed_documents(corpus_table(spark, root, "documents"))
