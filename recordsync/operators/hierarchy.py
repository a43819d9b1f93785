"""Reporting lines as a graph: each worker has at most one manager.

Chains are walked by pointer doubling: every round, each node jumps to the
ancestor its ancestor had reached, so a chain of length ``d`` resolves in
about ``log2(d)`` rounds of one join each, however deep the organisation.
Nothing is collected: each round is a distributed join, its result is cut
from the lineage with a reliable ``checkpoint()`` (into the shared
checkpoint folder, so it survives executor loss), and only a row count
decides whether to go on.

Cycles (data errors where a reporting line loops) never reach a top; they
are found as the image of a high power of the manager map, which is exactly
the set of nodes on cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's state and drop its lineage."""
    return df.checkpoint(eager=True)


def graph_nodes(links: DataFrame) -> DataFrame:
    """Every id on either end of a link, once."""
    return links.select("node").union(links.select(F.col("parent").alias("node"))).distinct()


def chain_tops(edges: DataFrame) -> DataFrame:
    """Per node, the top of its chain and the number of links to it.

    ``edges`` has one row per node: ``node`` and its ``parent`` (NULL for
    none).  Returns ``node, top, depth, resolved`` for every id in the graph;
    nodes whose chain runs into a cycle stay unresolved with NULL top and
    depth.
    """
    links = edges.where(F.col("parent").isNotNull()).select("node", "parent")
    nodes = edges.select("node").union(links.select(F.col("parent").alias("node"))).distinct()
    has_parent = links.select(F.col("node").alias("_hp"))
    state = (nodes.join(links, "node", "left")
             .select("node", F.coalesce("parent", "node").alias("anc"),
                     F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("dist")))
    state = _cut(state.join(has_parent, state["anc"] == has_parent["_hp"], "left")
                 .select("node", "anc", "dist", F.col("_hp").isNull().alias("done")))
    done_before = state.where("done").count()
    while True:
        pending = state.where(~F.col("done"))
        look = state.select(F.col("node").alias("_n"), F.col("anc").alias("_a"),
                            F.col("dist").alias("_d"), F.col("done").alias("_done"))
        step = pending.join(look, pending["anc"] == look["_n"]).select(
            "node", F.col("_a").alias("anc"), (F.col("dist") + F.col("_d")).alias("dist"),
            F.col("_done").alias("done"))
        state = _cut(state.where("done").unionByName(step))
        done_now = state.where("done").count()
        if done_now == done_before:
            break
        done_before = done_now
    return state.select("node",
                        F.when(F.col("done"), F.col("anc")).alias("top"),
                        F.when(F.col("done"), F.col("dist")).alias("depth"),
                        F.col("done").alias("resolved"))


def chain_paths(edges: DataFrame) -> DataFrame:
    """Per row of ``edges`` (``node`` and its ``parent``, NULL for none), ``path``: the
    nodes above it, its parent first and the top of the chain last.

    Empty without a parent, NULL when the chain runs into a cycle.  Each round
    appends the list of the last node reached to a node's own, so the lists double and
    the rounds grow with the logarithm of the longest chain.
    """
    links = edges.where(F.col("parent").isNotNull()).select("node", "parent")
    above = links.select(F.col("node").alias("parent"), F.lit(True).alias("_above"))
    state = _cut(links.join(above, "parent", "left").select("node", F.array("parent").alias("path"), F.col("_above").isNull().alias("done")))
    done, before = state.where("done").count(), None
    while done != before:
        last = state.select(F.col("node").alias("_last"), F.col("path").alias("_more"), F.col("done").alias("_done"))
        longer = (state.where(~F.col("done")).join(last, F.element_at("path", -1) == F.col("_last"))
                  .select("node", F.concat("path", "_more").alias("path"), F.col("_done").alias("done")))
        state = _cut(state.where("done").unionByName(longer))
        done, before = state.where("done").count(), done
    found = edges.join(state, "node", "left")
    none = F.array().cast(state.schema["path"].dataType)
    return found.select("node", F.when(F.col("parent").isNull(), none).when(F.col("done"), F.col("path")).alias("path"))


def cycle_labels(links: DataFrame) -> DataFrame:
    """Nodes on cycles with the smallest id of their cycle as ``label``.

    ``links`` must hold only nodes whose chains never end (every parent is
    itself a node of ``links``).  The image of f^(2^k) shrinks until it is the
    set of cycle nodes, and stops shrinking exactly then; the cycle minimum is
    then found by doubling a running minimum around each cycle.
    """
    jump = links.select("node", F.col("parent").alias("g"))
    size_before = jump.select("g").distinct().count()
    while True:
        look = jump.select(F.col("node").alias("_n"), F.col("g").alias("_g"))
        jump = _cut(jump.join(look, jump["g"] == look["_n"]).select("node", F.col("_g").alias("g")))
        size = jump.select("g").distinct().count()
        if size == size_before:
            break
        size_before = size
    on_cycle = jump.select(F.col("g").alias("node")).distinct()
    state = _cut(links.join(on_cycle, "node", "left_semi")
                 .select("node", F.col("parent").alias("a"), F.col("node").alias("m")))
    for _ in range(max(size - 1, 0).bit_length()):
        look = state.select(F.col("node").alias("_n"), F.col("a").alias("_a"), F.col("m").alias("_m"))
        state = _cut(state.join(look, state["a"] == look["_n"])
                     .select("node", F.col("_a").alias("a"), F.least("m", "_m").alias("m")))
    return state.select("node", F.col("m").alias("label"))


def subtree_sizes(links: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Per node of a forest, the number of nodes below it (``below``).

    ``links`` (``node, parent``) must be acyclic.  With S_k(m) the number of
    nodes 1..2^k links below m and a_k = f^(2^k):
    S_{k+1}(m) = S_k(m) + sum of S_k(y) over y with a_k(y) = m.  The sums are
    partial aggregates, so a manager with a huge team costs one row per task.
    ``nodes`` lists every node when some have no link at all.
    """
    nodes = graph_nodes(links) if nodes is None else nodes
    children = links.groupBy(F.col("parent").alias("_c")).agg(F.count(F.lit(1)).alias("_k"))
    state = _cut(nodes.join(links, "node", "left")
                 .join(children, F.col("node") == F.col("_c"), "left")
                 .select("node", F.col("parent").alias("anc"),
                         F.coalesce("_k", F.lit(0)).cast("long").alias("below")))
    while not state.where(F.col("anc").isNotNull()).isEmpty():
        add = (state.where(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("_m"))
               .agg(F.sum("below").alias("_add")))
        look = state.select(F.col("node").alias("_n"), F.col("anc").alias("_a"))
        state = _cut(state.join(add, state["node"] == add["_m"], "left")
                     .join(look, state["anc"] == look["_n"], "left")
                     .select("node", F.col("_a").alias("anc"),
                             (F.col("below") + F.coalesce("_add", F.lit(0))).alias("below")))
    return state.select("node", "below")


def reporting_cycles_of(edges: DataFrame, tops: DataFrame | None = None) -> DataFrame:
    """Nodes on reporting loops: ``node, label`` (smallest id of the loop) and
    ``cycle_length``.  Only nodes whose chain never reaches a top can be on a
    loop, so the search starts from those."""
    tops = chain_tops(edges) if tops is None else tops
    links = edges.where(F.col("parent").isNotNull()).select("node", "parent")
    looping = links.join(tops.where(~F.col("resolved")).select("node"), "node", "left_semi")
    labels = cycle_labels(looping)
    lengths = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cycle_length"))
    return labels.join(lengths, "label").select("node", "label", "cycle_length")


def reached_from(edges: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    """Per node, ``total``: the distinct nodes other than itself from which it
    is reached by following parent links.

    Cutting each loop at its label turns the graph into a forest; every node
    on a loop is reached from its whole component, so it gets the label's
    count.
    """
    cycles = reporting_cycles_of(edges) if cycles is None else cycles
    links = edges.where(F.col("parent").isNotNull()).select("node", "parent")
    cut_at = cycles.where(F.col("node") == F.col("label")).select("node")
    forest = links.join(cut_at, "node", "left_anti")
    below = subtree_sizes(forest, graph_nodes(links))
    label_below = below.select(F.col("node").alias("label"), F.col("below").alias("_lb"))
    on_cycle = cycles.join(label_below, "label").select("node", F.col("_lb").alias("_cycle_total"))
    return below.join(on_cycle, "node", "left").select(
        "node", F.coalesce("_cycle_total", "below").alias("total"))


def reporting_structure(edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Chain tops, loops and reachable-report totals for one graph, sharing
    the work between them: ``(tops, cycles, totals)`` as :func:`chain_tops`,
    :func:`reporting_cycles_of` and :func:`reached_from`."""
    tops = chain_tops(edges)
    cycles = reporting_cycles_of(edges, tops)
    return tops, cycles, reached_from(edges, cycles)
