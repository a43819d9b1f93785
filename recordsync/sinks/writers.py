"""Sinks.  None collects rows to the driver.

File-based writes go through Spark's output committer: task files become
visible only when the whole job commits, so a lost executor or a stopped job
leaves no partial version behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from recordsync.operators.snapshot import ensure_separate, upsert_rows


def write_append(df: DataFrame, target: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> None:
    """Add the rows to a collection."""
    df.write.format(fmt).options(**(options or {})).mode("append").save(target)


def write_overwrite(df: DataFrame, target: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None, reads: str | None = None) -> None:
    """Replace a collection's contents.

    ``reads`` names the location the plan reads its previous version from; a
    target equal to it or nested with it is refused before anything is written.
    """
    ensure_separate(reads, target)
    df.write.format(fmt).options(**(options or {})).mode("overwrite").save(target)


def write_upsert(df: DataFrame, previous: DataFrame, target: str, keys: Sequence[str],
                 fmt: str = "parquet", reads: str | None = None) -> None:
    """Write ``previous`` with rows replaced or inserted by key to a new location.

    File formats have no in-place ``MERGE``; the merged version is the
    previous rows without the new keys plus the new rows, written once.  The
    new keys are checked first, so that a NULL or repeated one leaves what the
    target holds untouched.
    """
    bad = df.groupBy(*keys).count().where(" or ".join(["count > 1", *(f"`{k}` is null" for k in keys)])).first()
    if bad:
        raise ValueError(f"new rows: NULL or repeated key {bad[:-1]}")
    write_overwrite(upsert_rows(previous, df, keys), target, fmt, reads=reads)


def write_table(df: DataFrame, name: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Save rows, nested columns included, as a managed catalog table.

    The default mode fails without writing when the table already exists.
    """
    df.write.format(fmt).mode(mode).saveAsTable(name)


def write_bucketed(df: DataFrame, name: str, keys: Sequence[str], buckets: int, fmt: str = "parquet",
                   mode: str = "errorifexists") -> None:
    """Save rows as a catalog table hashed into ``buckets`` files by ``keys``
    and sorted by them within each bucket.

    Later joins and aggregates on ``keys`` between tables bucketed the same
    way read matching buckets side by side, with no shuffle and no sort.
    """
    keys = list(keys)
    df.write.format(fmt).mode(mode).bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)


def export_json(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace a folder's contents with JSON lines.

    The write stays parallel by default; ``files`` asks for that many files
    (``coalesce``), which funnels the last stage through that many tasks.
    """
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
