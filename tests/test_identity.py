"""Groups, chains, baskets and as-of joins against plain Python, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from recordsync.operators.groups import connected_groups, groups_by_key
from recordsync.operators.hierarchy import chain_paths
from recordsync.operators.relations import as_of
from recordsync.plans.identity import likely_party_ids
from recordsync.plans.sales import items_bought_together


def union_find(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", range(3))
def test_groups_equal_union_find(spark, seed):
    """Random records, a third of which carry one key."""
    rng = random.Random(seed)
    rows = [(rng.randrange(400), f"k{rng.randrange(400)}" if i % 3 else rng.choice(["hot", "hot", None])) for i in range(500)]
    found = {r.node: (r.group, r.nodes, r["keys"]) for r in groups_by_key(spark.createDataFrame(rows, "n long, k string"), "n", "k").collect()}
    holders = defaultdict(list)
    for n, k in rows:
        if k:
            holders[k].append(n)
    groups = union_find({n for n, _ in rows}, [(x[0], n) for x in holders.values() for n in x])
    sizes, keys = Counter(groups.values()), Counter(groups[x[0]] for x in holders.values())
    assert found == {n: (g, sizes[g], keys[g]) for n, g in groups.items()}


def test_long_chains_of_links_take_few_rounds(spark, monkeypatch):
    """A path in shuffled order: rounds must not grow with its length."""
    order = list(range(300))
    random.Random(1).shuffle(order)
    nodes = spark.createDataFrame([(n,) for n in [*order, 999]], "node long")
    frame, cuts = type(nodes), []
    plain = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, eager=True: cuts.append(1) or plain(self, eager))
    found = connected_groups(nodes, spark.createDataFrame(list(zip(order, order[1:])), "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(n, 0) for n in order} | {(999, 999)}
    assert len(cuts) < 40


def test_chain_paths(spark):
    parents = {n: n - 1 for n in range(1, 40)} | {0: None, 50: 51, 51: 52, 52: 50, 60: 50, 70: 70, 80: 999, 90: None}
    found = {r.node: r.path for r in chain_paths(spark.createDataFrame(list(parents.items()), "node long, parent long")).collect()}
    want = {}
    for node in parents:
        path, at = [], parents[node]
        while at is not None and path is not None:
            path = None if at in path or at == node else [*path, at]
            at = parents.get(at)
        want[node] = path
    assert found == want and want[39] == list(range(38, -1, -1)) and want[60] is None and want[80] == [999]


def test_baskets_with_one_very_common_item(spark):
    rng = random.Random(2)
    baskets = [["bag", *(f"i{rng.randrange(30)}" for _ in range(rng.randrange(5)))] for _ in range(300)] + [[], None, [None], ["I1 ", " i1", "i2"]]
    rows = [(str(i), None if b is None else [(n,) for n in b]) for i, b in enumerate(baskets)]
    docs = spark.createDataFrame(rows + rows[:50], "_id string, items array<struct<name string>>")
    sets = [{n.strip().lower() for n in b or [] if n} for b in baskets]
    single, pairs, n = Counter(x for s in sets for x in s), Counter(p for s in sets for p in combinations(sorted(s), 2)), sum(map(bool, sets))
    found = {(r.item_a, r.item_b): (r.sales_a, r.sales_b, r.sales_together, round(r.lift, 9)) for r in items_bought_together(docs).collect()}
    assert found == {(a, b): (single[a], single[b], k, round(k * n / (single[a] * single[b]), 9)) for (a, b), k in pairs.items()}


def test_as_of_picks_the_version_in_force(spark):
    day = lambda d: None if d is None else dt.date(2020, 1, d)
    versions = [(1, day(5), "b"), (1, day(5), "a"), (1, day(9), "c"), (2, day(1), "z"), (None, day(1), "n"), (3, None, "u")]
    rows = [(1, day(4)), (1, day(5)), (1, day(8)), (1, day(9)), (1, day(9)), (1, None), (2, day(30)), (3, day(3)), (None, day(3)), (7, day(3))]
    found = as_of(spark.createDataFrame(rows, "k int, t date"), spark.createDataFrame(versions, "k int, since date, v string"), "k", "t", "since", [F.col("v")])
    assert found.columns == ["k", "t", "since", "v"]
    want = [None, "a", "a", "c", "c", None, "z", None, None, None]
    assert sorted((str(tuple(r)[:2]), r.v) for r in found.collect()) == sorted(((str((k, t)), v) for (k, t), v in zip(rows, want)), key=str)


def test_hidden_party_ids_are_found_again(spark):
    """Invented people with two records each; the second lost its party id and a letter of the name."""
    rng = random.Random(6)
    names = list({"".join(rng.choice("aeioubcdfgélmnrst") for _ in range(9)) for _ in range(400)})
    rows = [(i, f"P{i} ", n[:4], n[4:]) for i, n in enumerate(names)]
    for i, n in enumerate(names):
        at = rng.randrange(4, 9)
        n = n[:at] + rng.choice(["", "x", n[at] + "y", n[at]]) + n[at + 1:]
        rows.append((1000 + i, rng.choice([None, " "]), n[:4].upper(), f" {n[4:]}"))
    rows += [(5000, None, None, "x"), (5001, None, " ", "x"), (5002, "q1", "twin", "one"), (5003, "q2", "twin", "one"), (5004, None, "twin", "one")]
    personal = spark.createDataFrame(rows, "Worker_ID long, Party_ID string, Legal_First_Name string, Legal_Last_Name string")
    found = {r.worker_id: (r.same_name, r.near_name, r.party_id) for r in likely_party_ids(personal).collect()}
    assert len(found) == len(names) + 3 and found[5000] == found[5001] == (0, 0, None) and found[5004] == (2, 0, None)
    assert all(found[1000 + i][2] == f"p{i}" for i in range(len(names)))
