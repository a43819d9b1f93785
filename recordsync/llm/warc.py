"""Web archives (WARC): pages written as records, and archives of any size read.

An archive is a chain: each record's header says how long it is, and so where the
next one starts.  A payload may hold the text that starts a record, even a whole
archive, so a reader that splits files cannot trust what looks like a start:

1. Every task lists the possible starts in its part of a file, with the offset
   of the record that would follow.  Starts that follow each other form a path.
2. Pointer jumping over the paths, from the start of each file, finds those that
   the true chain runs through, in as many rounds as the logarithm of the parts.
3. Possible starts off the chain are payload, and are put back where they belong.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsync.llm.tables import corpus_table, stored
from recordsync.session import fresh_location

#: What every record starts with, before the last digit of the version.
MARK = "WARC/1."
LINE = "\r\n"
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 100
#: Tasks that the copies of one payload are dealt to.
SALTS = 32

_LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)[ \t]*\r?$", re.I | re.M)
_HTTP = re.compile(rb"^content-type:[ \t]*application/http\b", re.I | re.M)


# --------------------------------------------------------------------------- writing

def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines ``name: value``; a field without a value is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(LINE)), F.lit(""))
                      for name, value in fields])


def with_first_copy(df: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """``df`` with ``digest`` and, for a payload that an earlier row has, ``first``:
    the smallest id that has it.

    Only repeated payloads are joined.  Their rows are dealt to ``SALTS`` tasks
    each, so one payload on a large share of all pages floods none.
    """
    digest = F.sha2(F.col(payload_col), 256)
    repeated = stored(df.where(F.octet_length(payload_col) >= LEAST_SHARED).groupBy(digest.alias("digest"))
                      .agg(F.min(id_col).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"), "repeated")
    salted = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = df.withColumns({"digest": digest, "salt": F.pmod(F.xxhash64(id_col), F.lit(SALTS)).cast("int")})
    later = F.col("first").isNotNull() & F.coalesce(F.col(id_col) > F.col("first"), F.lit(True))
    return rows.join(salted, ["digest", "salt"], "left").withColumn("first", F.when(later, F.col("first"))).drop("salt")


def write_warc(df: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record for each row to new archive files below ``path``.

    Of equal payloads of at least ``LEAST_SHARED`` bytes, the one with the smallest
    id is a ``response``; the others are ``revisit`` records that refer to it and
    hold no payload.  A null payload is empty.  A row without an id counts as
    later than any other; rows that repeat the smallest id are all responses.
    """
    pages = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                      F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
    pages = with_first_copy(pages, "id", "payload")
    name = lambda c: F.concat(F.lit("<urn:record:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
                    _lines(("Content-Length", F.octet_length("payload"))), F.lit(LINE))
    content = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(F.col("id"))),
        ("WARC-Date", written),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, name(F.col("first")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("content")))
    records = pages.withColumn("content", content).select(F.concat(F.lit(f"{MARK}1{LINE}"), head, F.lit(LINE), "content"))
    records.write.option("lineSep", LINE * 2).text(path)


# --------------------------------------------------------------------------- reading

_PIECE = "file string, part long, at long, size long, next long, path long, lead long, length long, head binary, body binary"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lies between two marks, in file order -> the same with the offset
    ``next`` of the record that would follow and the ``path`` that it is on.

    Offsets count from the task's first byte of the file's part, and point behind a
    mark.  A path is named after its first offset; where two meet, one goes on.
    """
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in
                        (x.split() for x in _PIECE.split(", "))])
    part, at, ahead = None, 0, {}
    for batch in batches:
        rows = []
        for file, start, value in zip(*(c.to_pylist() for c in batch.columns)):
            if part != (file, start):
                part, at, ahead = (file, start), 0, {}
            size, cut = len(value) + len(MARK), value.find(b"\r\n\r\n") + 4
            head = value[:cut] if cut > 3 and value[1:3] == b"\r\n" else b""
            length = _LENGTH.search(head)
            if length:
                length = int(length[1])
                following, path = at + cut + length + 4 + len(MARK), ahead.pop(at, at)
                if following >= 1 << 62:
                    following = -1
                elif following not in ahead:
                    ahead[following] = path
                lead = value.find(b"\r\n\r\n", cut) + 4 - cut if _HTTP.search(head) else 0
                rows.append((file, start, at, size, following, path, max(lead, 0), length, head, value[cut:]))
            else:
                rows.append((file, start, at, size, None, None, None, None, b"", value))
            at += size
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)] if rows else
                                         [pa.array([], t) for t in schema.types], schema=schema)


def _chain(pieces: DataFrame) -> DataFrame:
    """The paths that the records of each file run through: (file, path, entry),
    ``entry`` being where the chain comes in.  One row for each part of a file."""
    ends = pieces.where("path is not null").groupBy("file", "path").agg(F.max_by("next", "at").alias("next"))
    starts = pieces.select("file").distinct().select("file", F.lit(-1).cast("long").alias("path"), F.lit(len(MARK)).cast("long").alias("next"))
    places = pieces.where("path is not null").select("file", F.col("at").alias("next"), F.col("path").alias("to"))
    links = stored(ends.unionByName(starts).join(places, ["file", "next"]).select("file", "path", "to", F.col("next").alias("entry")), "links")
    jumps, reached, known = links.select("file", "path", "to"), starts.select("file", "path"), 0
    while True:
        reached = stored(reached.unionByName(reached.join(jumps, ["file", "path"]).select("file", F.col("to").alias("path"))), "reached")
        count = reached.count()
        if count == known:
            break
        known = count
        further = jumps.select("file", F.col("path").alias("to"), F.col("to").alias("further"))
        jumps = stored(jumps.join(further, ["file", "to"]).select("file", "path", F.col("further").alias("to")), "jumps")
    return links.join(reached, ["file", "path"], "left_semi").select("file", F.col("to").alias("path"), "entry")


def _completed(pieces: DataFrame, records: DataFrame) -> DataFrame:
    """Records whose payload holds marks, with all pieces of their content."""
    cut = records.where("next > at + size").select("file", "at", "next")
    owner = F.last(F.struct("owner", "end"), True).over(Window.partitionBy("file").orderBy("at"))
    places = (pieces.select("file", "at").join(cut.select("file").distinct(), "file", "left_semi")
              .join(cut.select("file", "at", F.col("at").alias("owner"), F.col("next").alias("end")), ["file", "at"], "left")
              .withColumn("held", F.when(F.col("owner").isNotNull(), F.struct("owner", "end")))
              .withColumn("held", F.last("held", True).over(Window.partitionBy("file").orderBy("at")))
              .where("at < held.end").select("file", "at", F.col("held.owner").alias("owner")))
    text = F.concat(F.when(F.col("at") > F.col("owner"), F.concat(F.lit(MARK), F.col("head").cast("string"))).otherwise(""),
                    F.col("body").cast("string"))
    parts = pieces.join(places, ["file", "at"]).groupBy("file", F.col("owner").alias("at")).agg(
        F.sort_array(F.collect_list(F.struct("at", text.alias("text")))).alias("parts"))
    return records.drop("body").join(parts, ["file", "at"]).withColumn("body", F.array_join("parts.text", "").cast("binary")).drop("parts")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``: its ``file`` and ``offset``, the
    header fields ``record_type``, ``record_id``, ``target_uri``, ``refers_to`` and
    ``payload_digest`` (null where missing), ``stated_bytes`` (the length that a
    stored HTTP header gives its payload), and ``payload`` without that header.

    Files are split among tasks, whatever their size; a compressed one is read by
    one task.  Of a damaged file, the records before the damage are returned, of
    one that does not start with a record, none.  A record must fit in a row (2 GB).
    """
    text = spark.read.option("lineSep", MARK).text(path)
    found = stored(text.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
                   .mapInArrow(_pieces, _PIECE), "pieces", "zstd")
    # One row for each part of a file: how many bytes lie before it.
    parts = found.groupBy("file", "part").agg(F.sum("size").alias("bytes"))
    before = F.coalesce(F.sum("bytes").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = found.join(stored(parts.select("file", "part", before.alias("before")), "parts"), ["file", "part"])
    pieces = pieces.withColumns({c: F.col(c) + F.col("before") for c in ("at", "next", "path")}).drop("before", "part")
    chain = stored(_chain(pieces), "chain")
    records = pieces.join(chain, ["file", "path"]).where("at >= entry")
    whole = records.where("next <= at + size")
    if not records.where("next > at + size").isEmpty():
        whole = whole.unionByName(_completed(pieces, records), allowMissingColumns=True)
    whole = whole.where("octet_length(body) >= length")

    def field(name: str, inside: str = "head") -> Column:
        value = F.regexp_extract(F.col(inside).cast("string"), rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
        return F.when(value != "", value)

    return whole.withColumn("http", F.expr("substring(body, 1, int(lead))")).select(
        "file", (F.col("at") - len(MARK)).alias("offset"), field("WARC-Type").alias("record_type"),
        field("WARC-Record-ID").alias("record_id"), field("WARC-Target-URI").alias("target_uri"),
        field("WARC-Refers-To").alias("refers_to"), field("WARC-Payload-Digest").alias("payload_digest"),
        field("Content-Length", "http").cast("long").alias("stated_bytes"),
        F.expr("substring(body, int(lead) + 1, int(length - lead))").alias("payload"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`write_warc` wrote below ``path``, page by page: ``page_id``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``
    and ``refers_to``, the page that a revisit refers to."""
    page = lambda c: F.regexp_extract(c, r"<urn:record:(.+)>", 1).try_cast("long")
    own = F.col("record_type") == "response"
    return read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(own, F.octet_length("payload")).otherwise(F.col("stated_bytes")).cast("long").alias("payload_bytes"),
        F.when(own, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def page_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and list what the archives hold."""
    path = fresh_location(spark, "warc")
    write_warc(corpus_table(spark, root, "pages"), path)
    return archived_pages(spark, path)
