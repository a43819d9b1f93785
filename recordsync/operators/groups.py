"""Groups of records that share keys, directly or through others.

Links are contracted until none is left.  In each round every node joins the smallest
node it is linked with, chains of such joins are followed to their ends by pointer
doubling, and the links are redrawn between what remains.  All steps are
joins and partial aggregates over narrow rows: a key that a large share of all
records carries costs one link for each record, never a pair for each two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ends(steps: DataFrame) -> DataFrame:
    """Follow ``node -> to`` to its end; ``to`` is smaller than ``node`` or equal."""
    while True:
        further = steps.select(F.col("node").alias("to"), F.col("to").alias("further"))
        longer = steps.join(further, "to").select("node", F.col("further").alias("to"), (F.col("further") != F.col("to")).alias("moved"))
        longer = longer.checkpoint(eager=True)
        steps = longer.select("node", "to")
        if longer.where("moved").isEmpty():
            return steps


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, group) for every row of ``nodes`` (node): ``group`` is the smallest node
    that it is connected with by ``links`` (a, b), itself included.

    Repeated links and links to oneself change nothing; the ends of a link must be nodes.
    """
    groups = nodes.select("node", F.col("node").alias("group"))
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(eager=True)
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        steps = _ends(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select("node", F.least("node", "to").alias("to")))
        groups = groups.join(steps.select(F.col("node").alias("group"), "to"), "group", "left").select("node", F.coalesce("to", "group").alias("group"))
        first, second = (steps.select(F.col("node").alias(c), F.col("to").alias(f"_{c}")) for c in ("a", "b"))
        links = (links.join(first, "a").join(second, "b").where("_a != _b")
                 .select(F.greatest("_a", "_b").alias("a"), F.least("_a", "_b").alias("b")).distinct().checkpoint(eager=True))
        groups = groups.checkpoint(eager=True)
    return groups


def groups_by_key(rows: DataFrame, node: str, key: str) -> DataFrame:
    """(node, group, nodes, keys) for every distinct ``node``: records that carry the same
    ``key`` belong together, and so do keys on the same record.  ``group`` is the smallest
    node; ``nodes`` and ``keys`` count the group's distinct ones.  NULL keys link nothing."""
    rows = rows.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint(eager=True)
    first = rows.where("key is not null").groupBy("key").agg(F.min("node").alias("b"))
    links = rows.join(first, "key").select(F.col("node").alias("a"), "b")
    groups = connected_groups(rows.select("node").distinct(), links)
    keys = first.join(groups, F.col("b") == F.col("node")).groupBy("group").agg(F.count(F.lit(1)).alias("keys"))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("nodes")).join(keys, "group", "left")
    return groups.join(sizes, "group").select("node", "group", "nodes", F.coalesce("keys", F.lit(0)).cast("long").alias("keys"))
