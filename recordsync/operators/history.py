"""Version history of a keyed collection: what every record was, and when.

A collection keeps only the latest state of each record.  Its history adds, at each
run, a version for every record that changed, and closes the version before it:

    <history>/run=<time>-<attempt>/state=open      one open version for each key
    <history>/run=<time>-<attempt>/state=closed    the versions that this run closed

A run reads the open versions of the run before it, not the whole history, so its
cost follows the collection and not the number of runs.  Nothing is changed in place:
an unfinished attempt is ignored, and a run that is repeated finds itself recorded.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsync.operators.snapshot import assert_key, located

#: Name of the state that a history starts from, before any run.
START = "0" * 21


def next_versions(current: DataFrame, state: DataFrame, key: str, columns: Sequence[str], since: str) -> DataFrame:
    """Open versions and those that end now, after ``state`` is compared with the
    open versions ``current``.

    Two records are equal when all ``columns`` are, NULLs included.  A new or changed
    record opens a version that starts at its own ``since``, which also ends the one
    before.  A key that ``state`` lacks keeps its version open.
    """
    columns = [c for c in columns if c != key]
    old = current.select(F.col(key).alias("_old_key"), F.struct("*").alias("old"))
    new = assert_key(state, [key], "state").select(F.col(key).alias("_key"), F.struct(key, *columns).alias("new"), F.col(since).alias("_since"))
    joined = old.join(new, F.col("_old_key") == F.col("_key"), "full_outer")

    def version(record: str, number, start, end):
        return F.struct(F.col(f"{record}.{key}").alias(key), number.cast("int").alias("version"),
                        *[F.col(f"{record}.{c}").alias(c) for c in columns],
                        start.cast("string").alias("valid_from"), end.cast("string").alias("valid_to"))

    same = reduce(and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns], F.lit(True))
    kept = version("old", F.col("old.version"), F.col("old.valid_from"), F.lit(None))
    ended = version("old", F.col("old.version"), F.col("old.valid_from"), F.col("_since"))
    opened = version("new", F.coalesce("old.version", F.lit(0)) + 1, F.col("_since"), F.lit(None))
    rows = (F.when(F.col("_key").isNull() | (F.col("_old_key").isNotNull() & same), F.array(kept))
            .when(F.col("_old_key").isNull(), F.array(opened)).otherwise(F.array(ended, opened)))
    return joined.select(F.explode(rows).alias("row")).select("row.*")


def _recorded(path: str) -> dict[str, str]:
    """The folder of each run whose write finished, in time order."""
    spark = SparkSession.active()
    system, root = located(path)
    if not system.exists(root):
        return {}
    folders = sorted(x.getPath().toString() for x in system.listStatus(root) if x.isDirectory())
    return {f.rsplit("/run=", 1)[-1].split("-")[0]: f for f in folders if system.exists(spark._jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))}


def _versions(spark: SparkSession, folders: list[str], schema: T.StructType, state: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType([*schema.fields, *(T.StructField(c, T.StringType()) for c in ("run", "state"))]))
    rows = stored.option("basePath", folders[0].rsplit("/", 1)[0]).parquet(*folders)
    return rows.where(F.col("state") == state).drop("run", "state")


def version_schema(record: T.StructType, key: str, columns: Sequence[str]) -> T.StructType:
    """The columns of a history of ``record``."""
    text = T.StringType()
    return T.StructType([record[key], T.StructField("version", T.IntegerType()), *[record[c] for c in columns if c != key],
                         T.StructField("valid_from", text), T.StructField("valid_to", text)])


def extend_history(path: str, state: DataFrame, key: str, columns: Sequence[str], run_at: datetime | None, since: str = "updatedDate") -> bool:
    """Add the collection's ``state`` after the run of ``run_at`` to the history at
    ``path``; ``None`` stands for the state before the first run.

    Says whether it was added: a run that is already recorded changes nothing.  Runs
    are recorded in time order; an earlier one than the last is refused.
    """
    run = run_at.strftime("%Y%m%dT%H%M%S%f") if run_at else START
    recorded = _recorded(path)
    if run in recorded:
        return False
    if recorded and run < max(recorded):
        raise ValueError(f"the history at {path!r} already holds a later run than {run_at}")
    schema = version_schema(state.schema, key, columns)
    current = _versions(state.sparkSession, [recorded[max(recorded)]] if recorded else [], schema, "open")
    rows = next_versions(current, state, key, columns, since)
    rows = rows.withColumn("state", F.when(F.col("valid_to").isNull(), "open").otherwise("closed"))
    rows.write.partitionBy("state").parquet(f"{path.rstrip('/')}/run={run}-{uuid.uuid4().hex}")
    return True


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every version of every key, with the time from which and until which it held;
    ``valid_to`` is NULL for the latest."""
    recorded = _recorded(path)
    last = [recorded[max(recorded)]] if recorded else []
    return _versions(spark, list(recorded.values()), schema, "closed").unionByName(_versions(spark, last, schema, "open"))


def versions_at(history: DataFrame, at: str) -> DataFrame:
    """The version of every key that held at the time ``at``, a text in the form of
    ``valid_from``.  A version that ends at that very time no longer holds."""
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
