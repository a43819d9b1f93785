"""Benchmark hits against a search for every window."""

import re

import pytest

from recordsync.llm.decontaminate import Benchmark, contamination, load_benchmark, without_benchmark


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items, window):
    runs = {}
    for name, text in items:
        words = split(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            runs.setdefault(tuple(words[i:i + window]), set()).add(name)
    out = []
    for r in rows:
        words, hit, names = split(r.text), set(), set()
        for n in {len(x) for x in runs}:
            for i in range(len(words) - n + 1):
                if found := runs.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    names |= found
        out.append((r.doc_id, len(words), len(hit), sorted(str(x) for x in names if x is not None)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def items(odd_documents):
    texts = [r.text for r in odd_documents.collect() if r.text and len(r.text) > 400]
    cut = [(i, " ".join(t.split()[i:i + 14 + i]).upper()) for i, t in enumerate(texts[:25])]
    return cut + [(3, cut[4][1]), (None, cut[9][1]), (70, None), (71, "?!"), (72, "w1 w2 w3 w4"), (73, "same same same"), (74, cut[2][1])]


def test_matches_search_for_every_window(spark, odd_documents, items):
    rows = odd_documents.collect()
    for more in ([], [(75, "w7")]):
        table = spark.createDataFrame(items + more, "item_id long, text string")
        found = contamination(odd_documents, load_benchmark(table)).collect()
        assert sorted(map(tuple, found), key=str) == expected(rows, items + more, 10)


def test_passages_are_cut_out(spark, odd_documents, items):
    table = Benchmark([(i, t) for i, t in items if t and len(t.split()) > 9], 10)
    before = odd_documents.count()
    clean = without_benchmark(odd_documents, table, most_share=0.8)
    assert clean.columns == odd_documents.columns and 0 < before - clean.count() < 20
    assert without_benchmark(clean, table).exceptAll(clean).count() == 0
    touched = contamination(odd_documents, table).where("n_hit > 0").select("doc_id")
    assert odd_documents.join(touched, "doc_id", "left_anti").exceptAll(clean).count() == 0


def test_empty_tables(spark, odd_documents, no_documents, items):
    nothing = load_benchmark(spark.createDataFrame([], "item_id long, text string"))
    assert contamination(odd_documents, nothing).where("n_hit > 0").count() == 0
    assert contamination(no_documents, Benchmark(items[:3], 10)).collect() == []


def test_a_large_benchmark_is_refused(spark, items):
    with pytest.raises(ValueError):
        load_benchmark(spark.createDataFrame(items, "item_id long, text string"), most_words=100)
