"""Keyed snapshot maintenance: audit stamps, soft deletes, upserts.

A stored collection holds one record per key.  A run compares the records
built from the source (``current``) with the stored ones (``previous``) and
writes a complete new version; the previous version is never modified, so a
stopped run is simply run again.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Names of the data files that Spark writes: a number, then the id of the write.
SPARK_FILE = re.compile(r"part-\d{5,}-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def assert_key(df: DataFrame, keys: Sequence[str], what: str = "rows") -> DataFrame:
    """Fail the query if a key is NULL or repeated; rows pass unchanged.

    The check runs inside the plan, on a window partitioned by the key, so a
    later join or write on the key reuses the window's partitioning: it costs no
    extra shuffle and no extra pass.  It is a filter, which stays in the plan
    whichever columns are read.
    """
    keys = list(keys)
    bad = F.col("_key_rows") > 1
    for k in keys:
        bad = bad | F.col(k).isNull()
    message = F.concat(F.lit(f"{what}: NULL or repeated key ("),
                       F.concat_ws(",", *[F.col(k).cast("string") for k in keys]), F.lit(")"))
    counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True))).drop("_key_rows")


def empty_like(spark, schema: T.StructType) -> DataFrame:
    """An empty, typed collection: the previous version of a first load."""
    return spark.createDataFrame([], schema)


def located(path: str):
    """The path's file system and its full form there: scheme, host and absolute
    path, so that every spelling of one location compares equal."""
    spark = SparkSession.active()
    plain = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = plain.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system, system.makeQualified(plain)


def ensure_complete(path: str) -> None:
    """Refuse a folder whose last write did not finish.

    A failed or running overwrite by Spark leaves an empty or partial folder without
    the marker that its committer writes last; taken as the previous version, it would
    lose the history of every missing record.  Other programs write no marker: a folder
    that holds only their files is complete unless a write is still under way.
    """
    system, full = located(path)
    if not system.exists(full):
        raise FileNotFoundError(f"PATH_NOT_FOUND: no snapshot at {path!r}")

    def holds(name: str) -> bool:
        return system.exists(SparkSession.active()._jvm.org.apache.hadoop.fs.Path(full, name))

    if not system.getFileStatus(full).isDirectory() or holds("_SUCCESS"):
        return
    names, files = [], system.listFiles(full, True)
    while files.hasNext():
        names.append(files.next().getPath().getName())
    data = [name for name in names if not name.startswith(("_", "."))]
    if not data or holds("_temporary") or any(SPARK_FILE.match(name) for name in data):
        raise ValueError(f"the snapshot at {path!r} was not written to its end")


def ensure_separate(previous: str | None, target: str) -> None:
    """Refuse a target equal to, inside or around the previous location.

    Overwriting a folder that the plan also reads deletes the input before it
    is read; the previous version must stay intact until the new one exists.
    """
    if previous is None:
        return
    a, b = (located(x)[1].toString().rstrip("/") + "/" for x in (previous, target))
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"target {target!r} overlaps the previous snapshot {previous!r}")


def stamp_live(current: DataFrame, previous: DataFrame, key: str, created: str,
               run_value, columns: Sequence[str], created_cast: str | None = None) -> DataFrame:
    """Current rows with audit columns: ``createdDate`` carried over from the
    previous version when it has one there, else the run time; ``updatedDate``
    the run time; ``isDeleted`` false."""
    prev = previous.select(F.col(key).alias("_prev_key"), F.col(created).alias("_prev_created"))
    carried = F.col("_prev_created")
    if created_cast:
        carried = carried.cast(created_cast)
    joined = current.join(prev, current[key] == prev["_prev_key"], "left")
    return joined.select(
        *[F.col(c) for c in columns],
        F.coalesce(carried, run_value).alias("createdDate"),
        run_value.alias("updatedDate"),
        F.lit(False).alias("isDeleted"),
    )


def reconcile(current: DataFrame, previous: DataFrame, key: str, columns: Sequence[str],
              run_value) -> DataFrame:
    """Live rows and tombstones in one pass.

    One full outer join on the key gives, per key:

    * in ``current``: its values, ``createdDate`` kept from ``previous`` when
      non-NULL else the run time, ``isDeleted`` false;
    * only in ``previous``: the stored values unchanged (``createdDate`` too),
      ``isDeleted`` true;

    and ``updatedDate`` the run time for every row.  ``previous`` must have
    unique keys; the check is folded into the join's partitioning.
    """
    prev_cols = [c for c in columns if c != key] + ["createdDate"]
    prev = assert_key(previous, [key], "previous snapshot").select(
        F.col(key), *[F.col(c).alias(f"_p_{c}") for c in prev_cols])
    cur = current.select(*[F.col(c) for c in columns]).withColumn("_live", F.lit(True))
    joined = cur.join(prev, key, "full_outer")
    live = F.coalesce(F.col("_live"), F.lit(False))
    out = [F.col(key)]
    for c in columns:
        if c != key:
            out.append(F.when(live, F.col(c)).otherwise(F.col(f"_p_{c}")).alias(c))
    out += [
        F.when(live, F.coalesce(F.col("_p_createdDate"), run_value))
         .otherwise(F.col("_p_createdDate")).alias("createdDate"),
        run_value.alias("updatedDate"),
        (~live).alias("isDeleted"),
    ]
    return joined.select(*out)


def soft_delete(previous: DataFrame, current: DataFrame, key: str, run_value) -> DataFrame:
    """Tombstones: stored records whose key left the source, with the run
    time as ``updatedDate`` and ``isDeleted`` true."""
    gone = previous.join(current.select(key), key, "left_anti")
    return gone.withColumns({"updatedDate": run_value, "isDeleted": F.lit(True)})


def union_snapshot(live: DataFrame, deleted: DataFrame) -> DataFrame:
    """Live rows and tombstones as one collection; missing columns are NULL."""
    return live.unionByName(deleted, allowMissingColumns=True)


def upsert_rows(previous: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace stored rows that share a key with a new row, insert new keys and
    keep the rest unchanged.  New rows must have non-NULL, unique keys."""
    keys = list(keys)
    checked = assert_key(new, keys, "new rows")
    kept = previous.join(checked.select(*keys), keys, "left_anti")
    return checked.unionByName(kept, allowMissingColumns=True)


def insert_unseen(archive: DataFrame, arriving: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Arriving rows whose key the archive does not hold yet, one per key.

    Repeated copies within the arrivals collapse in a partial aggregate before
    the shuffle, so a large group of copies costs one row per task.
    """
    keys = list(keys)
    fresh = arriving.dropDuplicates(keys)
    return fresh.join(archive.select(*keys), keys, "left_anti")
