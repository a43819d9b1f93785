"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.llm.tables import stored


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    pairs = near.join(least, "a")
    moved = pairs.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if large else \
        pairs.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), two columns of integers:
    ``root`` is the smallest node it is connected with.

    Each round is written to the shared folder.  A node of many links costs no
    more than its links: they are summed up in part before they meet.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    before, now = None, state(links)
    while now != before:
        links = stored(_stars(_stars(links, True), False), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
