"""Repeated byte strings against a comparison of all of them."""

import random
from collections import Counter

from pyspark.sql import functions as F

from recordsync.llm import maximal_repeats
from recordsync.llm.maximal_repeats import lcp_intervals, without_repeated_strings
from tests.llm.conftest import prose


def expected(rows, length):
    texts = [(r.doc_id, (r.text or "").encode()) for r in rows]
    counts = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        out.append((doc_id, len(t), sum(gone), runs, bytes(x for x, y in zip(t, gone) if not y)))
    return sorted(out, key=str)


def test_matches_comparison_of_all_strings(odd_documents):
    small = odd_documents.where("text is null or length(text) < 20000")
    rows = small.select("doc_id", "text").collect()
    for length in (400, 90):
        found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.content)) for r in without_repeated_strings(small, length).collect()]
        assert sorted(found, key=str) == expected(rows, length)


def test_passage_with_different_text_around_it(spark, monkeypatch):
    """No task sorts more surroundings of one anchor than it may."""
    monkeypatch.setattr(maximal_repeats, "CROWD", 5, raising=False)
    own_scan = maximal_repeats._scan

    def watched(length):
        own = own_scan(length)

        def scan(batches):
            held = list(batches)
            counts = Counter(x for batch in held for x in batch.column(0).to_pylist())
            assert max(counts.values(), default=0) <= 5
            yield from own(iter(held))
        return scan

    monkeypatch.setattr(maximal_repeats, "_scan", watched)
    rng = random.Random(5)
    passage, line = prose(rng, 200), prose(rng, 30)
    texts = [f"{prose(rng, 90)} {passage[rng.randrange(3) * 150:]} {prose(rng, 90)} {line} {prose(rng, 90)}" for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts + texts[:2])), "doc_id long, text string").repartition(4)
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.content)) for r in without_repeated_strings(table).collect()]
    assert sorted(found, key=str) == expected(table.collect(), 400)


def test_rows_of_a_frequent_key_are_dealt_out(spark, monkeypatch):
    """No task joins all rows of an anchor that much of the corpus has."""
    monkeypatch.setattr(maximal_repeats, "SHARE", 100)
    rows = spark.range(3000).selectExpr("id as doc", "id as mark", "0 as first", "if(id < 2000, -1, id div 2) as node")
    counts = rows.where("node < 1400").groupBy("node").agg(F.count("*").alias("n"))
    dealt = maximal_repeats._dealt(rows, counts, "node").groupBy("node", "part").count()
    assert dealt.agg(F.max("count")).first()[0] < 200
    found = maximal_repeats._of_keys(rows, counts, "node")
    assert sorted(found.select("doc", "node").collect()) == sorted(rows.where("node < 1400").select("doc", "node").collect())


def test_frequent_anchors_lose_no_repeat(spark, monkeypatch):
    monkeypatch.setattr(maximal_repeats, "SHARE", 3)
    rng = random.Random(8)
    passage, line = prose(rng, 150), prose(rng, 12)
    texts = [f"{prose(rng, 60)} {passage} {prose(rng, 60)} {line * (i % 3 * 8)}" for i in range(30)]
    table = spark.createDataFrame(list(enumerate(texts + texts[:9])), "doc_id long, text string").repartition(4)
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.content)) for r in without_repeated_strings(table).collect()]
    assert sorted(found, key=str) == expected(table.collect(), 400)


def test_intervals_hold_all_common_prefixes():
    rng = random.Random(2)
    for _ in range(200):
        lcp = [rng.randrange(4) for _ in range(rng.randrange(12))]
        want = set()
        for i in range(len(lcp)):
            a = b = i
            while a and lcp[a - 1] >= lcp[i]:
                a -= 1
            while b < len(lcp) and lcp[b] >= lcp[i]:
                b += 1
            want.add((lcp[i], a, b + 1))
        found = list(lcp_intervals(lcp))
        assert set(found) == want and len(found) == len(want)


def test_empty_table(no_documents):
    assert without_repeated_strings(no_documents).collect() == []
