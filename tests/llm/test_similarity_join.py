"""Groups of similar documents against a comparison of all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from recordsync.llm import similarity_join
from recordsync.llm.components import components
from recordsync.llm.similarity_join import similar_groups, without_similar
from tests.llm.conftest import prose


def expected(rows):
    sets = []
    for r in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "").encode().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            least[find(i)] = min(least.get(find(i), r.doc_id), r.doc_id)
    return sorted(((r.doc_id, len(sets[i]), least.get(find(i))) for i, r in enumerate(rows)), key=str)


def test_matches_comparison_of_all_pairs(odd_documents):
    found = similar_groups(odd_documents).collect()
    assert sorted(map(tuple, found), key=str) == expected(odd_documents.collect())
    assert sum(r.component_id != r.doc_id for r in found if r.doc_id is not None) > 15


def test_many_near_copies(spark, monkeypatch):
    """Large groups, some of whose members are linked through others only, with
    a passage that most texts share; blocks are small so that they are dealt out."""
    monkeypatch.setattr(similarity_join, "BLOCK", 30)
    rng = random.Random(11)
    bases, passage, rows = [prose(rng, 60).split() for _ in range(4)], prose(rng, 30), []
    for i in range(500):
        words = list(bases[i % 4])
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(words) if i % 5 else prose(rng, 15) + " " + passage))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, similar_groups(table).collect()), key=str) == expected(table.collect())


def test_kept_rows(odd_documents):
    kept = without_similar(odd_documents)
    assert kept.columns == odd_documents.columns
    assert 0 < kept.count() < odd_documents.count()
    assert kept.exceptAll(odd_documents).count() == 0


def test_components(spark):
    rng = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (200, 2))] + [(i, i + 1) for i in range(1000, 1060)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.root for r in components(table).collect()}
    assert found == {x: r for x, r in root.items() if x in found} and all(r == x for x, r in root.items() if x not in found)
    assert components(table.where(F.lit(False))).collect() == []


def test_empty_table(no_documents):
    assert similar_groups(no_documents).collect() == [] and without_similar(no_documents).collect() == []
