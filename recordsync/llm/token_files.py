"""Token ids in binary files with Elias-Fano coded document bounds.

A file holds up to a given number of ids of consecutive documents:

* a header of ``HEADER.size`` bytes, big-endian: the magic ``b"TOKS"``, bytes
  per id (2 or 4), number of documents, of documents without an id, of token
  ids, the file's place in the order of all files, and the smallest document id;
* the token ids, one array of little-endian integers, ready to be mapped;
* the end of each document in that array, Elias-Fano coded;
* the document ids less the smallest one, Elias-Fano coded;
* a line feed, which ends the file.

Elias-Fano coding takes about 2 + log2(ids / documents) bits a document, where
a plain table takes 64, and still finds any bound without decoding the others.
Spark's text writer writes the files (a row's bytes as they are), so only those
of finished tasks appear, in any file system that Spark can write to.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsync.llm.tables import corpus_table, stored
from recordsync.llm.tokens import encoder, tokenizer_file
from recordsync.session import fresh_location

HEADER = struct.Struct(">4sIIIQQq")
_CODED = struct.Struct("<QQB")
_STRIDE = 64
#: A worker also holds a whole file, so it remembers fewer pieces than it otherwise
#: would; a dict doubles its room at 699,051.
FREQUENT_PIECES = 690_000


class EliasFano:
    """A non-decreasing list of whole numbers in near-minimal space.

    The low bits of each value are stored as they are.  The high bits are
    stored in unary: value i sets bit ``high + i``.  ``select`` holds the place
    of every 64th set bit, so reading value i scans a short stretch only.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        self.select = np.flatnonzero(np.unpackbits(high, bitorder="little"))[::_STRIDE]

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        high = np.zeros((top >> bits) + n + 1, np.uint8)
        high[(values >> np.uint64(bits)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"))

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = int(self.select[i // _STRIDE])
        byte, left, size = start // 8, i % _STRIDE, 64
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + size], bitorder="little"))
            ones = ones[ones >= start - 8 * byte]
            if len(ones) > left:
                break
            size *= 4
        at = i * self.low_bits
        low = int.from_bytes(self.low[at // 8:(at + self.low_bits + 7) // 8].tobytes(), "little") >> at % 8
        return ((8 * byte + int(ones[left]) - i) << self.low_bits) | (low & ((1 << self.low_bits) - 1))

    def values(self) -> np.ndarray:
        """All values, as unsigned 64-bit integers."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low

    def to_bytes(self) -> bytes:
        return _CODED.pack(self.n, len(self.high), self.low_bits) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        """The list that starts at byte ``at`` and the place behind it."""
        n, n_high, bits = _CODED.unpack_from(data, at)
        at, n_low = at + _CODED.size, (n * bits + 7) // 8
        low = np.frombuffer(data, np.uint8, n_low, at)
        return cls(n, bits, low, np.frombuffer(data, np.uint8, n_high, at + n_low)), at + n_low + n_high


class TokenFile:
    """Reads one file from its bytes: ``ids(i)`` are document i's token ids."""

    def __init__(self, data: bytes | memoryview):
        magic, width, n, self.n_null, n_ids, self.place, first = HEADER.unpack_from(data)
        if magic != b"TOKS":
            raise ValueError("not a token file")
        self.tokens = np.frombuffer(data, f"<u{width}", n_ids, HEADER.size)
        self.ends, at = EliasFano.read(data, HEADER.size + width * n_ids)
        self.doc_ids = [x + first for x in EliasFano.read(data, at)[0].values().tolist()] + [None] * self.n_null

    def __len__(self) -> int:
        return self.ends.n

    def ids(self, i: int) -> np.ndarray:
        return self.tokens[self.ends[i - 1] if i else 0:self.ends[i]]


def file_bytes(doc_ids: list[int | None], tokens: list[bytes], width: int, place: int) -> bytes:
    """One file without its final line feed.  ``doc_ids`` ascend, nulls last;
    ``tokens`` holds little-endian 32-bit ids."""
    known = [x for x in doc_ids if x is not None]
    first = known[0] if known else 0
    ids = np.frombuffer(b"".join(tokens), "<u4")
    return b"".join([
        HEADER.pack(b"TOKS", width, len(doc_ids), len(doc_ids) - len(known), len(ids), place, first),
        ids.astype(f"<u{width}").tobytes(),
        EliasFano.of(np.cumsum([len(x) // 4 for x in tokens], dtype=np.uint64)).to_bytes(),
        EliasFano.of(np.array([x - first for x in known], np.uint64)).to_bytes(),
    ])


def write_token_files(df: DataFrame, path: str, tokenizer: str, end_id: int, width: int = 4,
                      ids_per_file: int = 1 << 22, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending
    order of ``id_col`` to new files below ``path``.

    ``width`` is 2 for vocabularies under 65,536 ids.  A null text is empty; rows
    without an id come last; rows that repeat an id follow each other.  An empty
    table gives a folder without token files.
    """
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = struct.pack("<I", end_id)
        with encoder(tokenizer, most=FREQUENT_PIECES) as held:
            encode = held.encode
            place = TaskContext.get().partitionId() << 32
            ids: list[int | None] = []
            tokens: list[bytes] = []
            size = 0
            for batch in batches:
                for row_id, text in zip(*batch.columns):
                    ids.append(row_id.as_py())
                    tokens.append(encode(text.as_py() or "") + end)
                    size += len(tokens[-1]) // 4
                    if size >= ids_per_file:
                        yield pa.RecordBatch.from_pydict({"content": [file_bytes(ids, tokens, width, place)]})
                        ids, tokens, size, place = [], [], 0, place + 1
            if ids:
                yield pa.RecordBatch.from_pydict({"content": [file_bytes(ids, tokens, width, place)]})

    order = F.col(id_col).asc_nulls_last()
    (df.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
     .repartitionByRange(order).sortWithinPartitions(order)
     .mapInArrow(files, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", "\n").text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files below ``path``: ``doc_id``, ``place`` (of its file
    in the order of all files), ``start`` (ids before it in that file), ``n_tokens``
    and ``tokens`` (32-bit ids, packed)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                ends = file.ends.values().astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                data = file.tokens.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, pa.int64()), pa.array(np.full(len(ends), file.place, np.int64)), pa.array(starts),
                     pa.array(ends - starts), pa.Array.from_buffers(pa.large_binary(), len(ends), [
                         None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(data)]).cast(pa.binary())],
                    names=["doc_id", "place", "start", "n_tokens", "tokens"])

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.select("content").mapInArrow(documents, "doc_id long, place long, start long, n_tokens long, tokens binary")


def with_total_starts(df: DataFrame) -> DataFrame:
    """Documents of token files with ``start`` counted from the first id of the first
    file.  ``df`` is read twice, so store it, and without ``tokens`` if they are not
    needed: its rows meet one row a file, which says how many ids come before."""
    before = (df.groupBy("place").agg(F.sum("n_tokens").alias("n"))
              .select("place", (F.sum("n").over(Window.orderBy("place")) - F.col("n")).alias("before")))
    return df.join(before, "place").withColumn("start", F.col("start") + F.col("before")).drop("place", "before")


def with_crc32(df: DataFrame) -> DataFrame:
    """``tokens`` replaced by ``ids_crc32``, its unsigned CRC-32."""
    return df.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    path = fresh_location(spark, "token-files")
    write_token_files(corpus_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"),
                      end_id=2, width=2)
    return with_total_starts(stored(with_crc32(read_token_files(spark, path)), "token-bounds"))
