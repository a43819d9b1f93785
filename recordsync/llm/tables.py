"""Corpus tables and intermediate results in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordsync.session import fresh_location


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it
    back.  Later steps then start from shared files: a lost executor costs no
    recomputation of what came before, and each step runs once.  Whole texts take
    less room with another ``compression`` than the session's."""
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
