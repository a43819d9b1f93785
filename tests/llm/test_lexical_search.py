"""Ranked search against scoring every document for every query in plain Python."""

import math
import random
import re
from collections import Counter

from recordsync.llm.lexical_search import ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    texts, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    found = []
    for item, text in queries:
        scores = []
        for i, count in held:
            m = 10 + 90 * sum(count.values()) * texts // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                        for t in set(terms(text)) if t in count)
            if score:
                scores.append((-score, i is None, i or 0, i))
        found += [(item, rank + 1, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores, key=lambda x: x[:3])[:k])]
    return sorted(found, key=str)


def check(docs, queries, **options):
    k = options.get("k", 10)
    found = sorted(map(tuple, ranked(docs, queries, **options).collect()), key=str)
    assert found == brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in queries.collect()], k)
    return found


def test_odd_documents(spark, odd_documents):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(400)}" for _ in range(n)) for n in (1, 2, 7, 30, 200)]
    texts += [None, "", "?!", "W3 w3 W3", "unseen", "日本語 edit3 a", "same x " + "w1 " * 50]
    queries = spark.createDataFrame([(i if i != 3 else None, t, "x", 1) for i, t in enumerate(texts)], "item_id int, text string, doc_id string, rank int")
    assert check(odd_documents, queries)
    assert check(odd_documents, queries, k=3, terms_at_once=40)


def test_many_blocks_with_ties(spark):
    """Documents made up so that blocks differ in how well they match, with many equal scores."""
    rng = random.Random(5)
    rows = [(i, " ".join(f"t{int(rng.expovariate(.1 if i % 7 else .02))}" for _ in range(rng.randrange(1, 60)))) for i in range(3000)]
    rows += [(5000 - i, "t1 t2 t70 t80") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).cache()
    queries = spark.createDataFrame([(i, " ".join(f"t{rng.randrange(90)}" for _ in range(3 * i + 1))) for i in range(20)] + [(99, "t1 t2 t70 t80")],
                                    "item_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        found = check(docs, queries)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 210


def test_empty_tables(spark, no_documents, odd_documents):
    queries = spark.createDataFrame([(1, "w1 w2")], "item_id long, text string")
    assert ranked(no_documents, queries).collect() == [] == ranked(odd_documents, queries.where("false")).collect()
    assert ranked(no_documents, queries).columns == ["item_id", "rank", "doc_id", "score"]
