"""Property tests of the latest-row pick and the path builder against plain
Python on generated rows (all values are generated by the test)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordsync.functions.columns import hierarchy_path
from recordsync.operators.dedupe import latest_per_key

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 5)),
                          st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["x", "y", "Y", " x"]))),
                min_size=1, max_size=25)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_latest_per_key_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, d int, w int, t string")
    order = [F.col("d").desc_nulls_last(), F.col("w").desc(), F.col("t").desc_nulls_last()]
    got = {tuple(r) for r in latest_per_key(df, ["k"], order).collect()}

    def sort_key(r):
        return (r[1] is None, -(r[1] or 0), -r[2], r[3] is None, [-ord(c) for c in (r[3] or "")] + [1])

    expected = set()
    for k in {r[0] for r in rows}:
        best = sorted([r for r in rows if r[0] == k], key=sort_key)[0]
        expected.add(best)
    # Ties beyond the order are exact duplicates, so the sets agree.
    assert got == expected


@SETTINGS
@given(levels=st.lists(st.one_of(st.none(), st.text(alphabet="ab> ", max_size=3)), min_size=5, max_size=5))
def test_hierarchy_path_matches_python(spark, levels):
    df = spark.createDataFrame([tuple(levels)], ", ".join(f"l{i} string" for i in range(5)))
    got = df.select(hierarchy_path([f"l{i}" for i in range(5)]).alias("p")).first().p
    assert got == ">".join(v if v is not None else "" for v in levels)


def _brute_force(parent: dict[int, int | None]):
    n = len(parent) + 5
    tops, cycles, totals = {}, {}, {}
    for w in parent:
        seen, cur, steps = {w}, w, 0
        while parent.get(cur) is not None:
            cur, steps = parent[cur], steps + 1
            if cur in seen:
                cur = steps = None
                break
            seen.add(cur)
        tops[w] = (cur, steps)
        cur, k = parent.get(w), 1
        while cur is not None and cur != w and k <= n:
            cur, k = parent.get(cur), k + 1
        if cur == w:
            cycles[w] = k
    for m in {p for p in parent.values() if p is not None}:
        reached = set()
        for w in parent:
            cur, seen = parent.get(w), set()
            while cur is not None and cur not in seen:
                if cur == m and w != m:
                    reached.add(w)
                seen.add(cur)
                cur = parent.get(cur)
        totals[m] = len(reached)
    return tops, cycles, totals


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parents=st.lists(st.one_of(st.none(), st.integers(0, 14)), min_size=3, max_size=12))
def test_reporting_graph_matches_brute_force(spark, parents):
    from recordsync.operators.hierarchy import reporting_structure

    parent = dict(enumerate(parents))
    edges = spark.createDataFrame(list(parent.items()), "node long, parent long")
    tops, cycles, totals = reporting_structure(edges)
    want_tops, want_cycles, want_totals = _brute_force(parent)
    assert {r.node: (r.top, r.depth) for r in tops.collect() if r.node in parent} == want_tops
    assert {r.node: r.cycle_length for r in cycles.collect()} == want_cycles
    got_totals = {r.node: r.total for r in totals.collect()}
    assert {m: got_totals[m] for m in want_totals} == want_totals
