"""Archives read back against what was written, with payloads that look like archives."""

import gzip
import os
import random
from hashlib import sha256

import pytest

from recordsync.llm.warc import archived_pages, read_warc, write_warc

SCHEMA = "page_id long, url string, html string, path string, file int"


def record(payload: bytes, kind="resource", number=0) -> bytes:
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\ncontent-length:  {len(payload)}\r\nWARC-Record-ID: <urn:x:{number}>\r\n\r\n".encode()
            + payload + b"\r\n\r\n")


@pytest.fixture
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_pages_round_trip(spark, workdir):
    """Made-up pages: copies, archives inside pages, odd urls, nulls and repeated ids."""
    inner = record(b"inside " * 30).decode()
    texts = ["x" * 99, "x" * 99, "y" * 100, "y" * 100, "y" * 100, "é" * 50, "é" * 50, None, "", inner, inner + "tail", "WARC/1.", "a\r\n\r\nWARC/1.1\r\n\r\n", inner]
    rows = [(20 - i, "http://a/\r\nWARC-Type: x" if i % 3 else None, t, "p", 1) for i, t in enumerate(texts)]
    rows += [rows[2], (None, None, "y" * 100, None, None), (None, None, "alone", None, None)]
    path = os.path.join(workdir, "warc")
    write_warc(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    want = []
    for i, _, text, *_ in rows:
        data = (text or "").encode()
        ids = [r[0] for r in rows if (r[2] or "").encode() == data and r[0] is not None]
        later = len(data) >= 100 and ids and (i is None or i > min(ids))
        want.append((i, len(data), sha256(data).hexdigest(), "revisit" if later else "response", min(ids) if later else None))
    assert sorted(map(tuple, archived_pages(spark, path).collect()), key=str) == sorted(want, key=str)


def test_files_split_anywhere(spark, workdir, small_parts):
    """Payloads that hold records, broken records and whole archives, over many parts of a file."""
    rng = random.Random(4)
    wanted = []
    for name in ("a", "b", "c"):
        payloads = []
        for n in range(40):
            inner = b"".join(record(b"z" * rng.randrange(60)) for _ in range(rng.randrange(4)))
            payloads.append(rng.choice([b"", b"plain " * rng.randrange(90), inner, inner + b"WARC/1.1\r\nContent-Length: 99999\r\n\r\n",
                                        b"\xff\x00WARC/1.", inner * 9, record(inner)[:-30]]))
        with open(os.path.join(workdir, name + ".warc"), "wb") as f:
            f.write(b"".join(record(p, number=n) for n, p in enumerate(payloads)))
        wanted += [(name, f"<urn:x:{n}>", p) for n, p in enumerate(payloads)]
    found = read_warc(spark, workdir).collect()
    assert sorted((r.file[-6], r.record_id, bytes(r.payload)) for r in found) == sorted(wanted)


def test_compressed_damaged_and_empty_files(spark, workdir):
    good = [record(b"one"), record(b"two", number=1)]
    cases = {"zip.warc.gz": b"".join(map(gzip.compress, good)), "cut.warc": b"".join(good)[:-9], "gap.warc": good[0] + b"?" + good[1],
             "other.txt": b"no archive\nWARC/1.0 is a format", "empty.warc": b""}
    for name, data in cases.items():
        with open(os.path.join(workdir, name), "wb") as f:
            f.write(data)
    found = sorted((os.path.basename(r.file), bytes(r.payload)) for r in read_warc(spark, workdir).collect())
    assert found == [("cut.warc", b"one"), ("gap.warc", b"one"), ("zip.warc.gz", b"one"), ("zip.warc.gz", b"two")]


def test_no_pages(spark, workdir):
    path = os.path.join(workdir, "none")
    write_warc(spark.createDataFrame([], SCHEMA), path)
    assert archived_pages(spark, path).collect() == []
