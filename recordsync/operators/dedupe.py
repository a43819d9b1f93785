"""Latest row per key and its losers.

The pick is a ``row_number()`` over a window partitioned by the key.  When
only the first row is kept, Spark adds a partial ``WindowGroupLimit`` before
the shuffle, so every task sends at most one row per key: a key that holds a
large share of the rows does not flood one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.  ``order`` must be total for
    the result to be deterministic."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_position", F.row_number().over(window))
            .where(F.col("_position") == 1).drop("_position"))


def ranked_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                name: str = "position") -> DataFrame:
    """Every row with its 1-based place in ``order`` within its key."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def spread_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Every row with its 1-based place in ``order`` within its key, without
    gathering a key's rows in one task.

    Rows are range-partitioned on (key, order), so a key holding a large share
    of the rows spans several partitions, and sorted within each partition.
    A row's global index is its partition's offset (one row per partition,
    broadcast) plus its place in the partition.  Its place within the key is
    that index minus the key's first index.  The key's first index is found
    from one row per (key, partition) pair, so no step handles more than one
    partition's worth of rows for one key.
    """
    spark = df.sparkSession
    keys = list(keys)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc() for k in keys] + list(order)
    numbered = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
                .withColumn("_m", F.monotonically_increasing_id())).checkpoint(eager=True)
    block = F.lit(2 ** 33)
    numbered = numbered.withColumn("_pid", (F.col("_m") / block).cast("long")) \
        .withColumn("_local", F.col("_m") - F.col("_pid") * block)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    indexed = numbered.join(F.broadcast(offsets), "_pid").withColumn("_g", F.col("_offset") + F.col("_local"))
    per_part = indexed.groupBy(*keys, "_pid").agg(F.min("_g").alias("_gp"))
    per_key = per_part.groupBy(*keys).agg(F.min("_gp").alias("_gk"))
    firsts = per_part.join(per_key, keys).select(*keys, "_pid", "_gk")
    ranked = indexed.join(firsts, keys + ["_pid"])
    return ranked.withColumn(name, (F.col("_g") - F.col("_gk") + 1).cast("int")) \
        .drop("_m", "_pid", "_local", "_offset", "_g", "_gk")
