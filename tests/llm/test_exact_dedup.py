"""Exact copies against grouping in plain Python, and by reference SQL."""

import re
from collections import defaultdict
from hashlib import sha256

from recordsync.llm.exact_dedup import equal_text_groups, without_copies


def norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups(odd_documents):
    groups = defaultdict(list)
    for r in odd_documents.collect():
        groups[norm(r.text)].append(r.doc_id)
    found = equal_text_groups(odd_documents).collect()
    want = sorted(((i, min((x for x in ids if x is not None), default=None), len(ids), sha256(t.encode()).hexdigest())
                   for t, ids in groups.items() for i in ids), key=str)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.digest) for r in found), key=str) == want
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_kept_rows_keep_their_columns(odd_documents):
    rows = without_copies(odd_documents)
    assert rows.columns == odd_documents.columns
    texts = [norm(r.text) for r in rows.collect()]
    assert len(texts) == len(set(texts)) == len({norm(r.text) for r in odd_documents.collect()})


def test_one_large_group_spreads_over_tasks(spark):
    rows = spark.range(0, 4000, 1, 4).selectExpr("id doc_id", "if(id % 3 = 0, concat('t', id), 'copy  of a text') text")
    found = equal_text_groups(rows).where("group_size > 1").collect()
    assert len(found) == 2666 and {r.keep_id for r in found} == {1} and {r.group_size for r in found} == {2666}
    assert [r.doc_id for r in found if r.kept] == [1]


def test_empty_table(no_documents):
    assert equal_text_groups(no_documents).collect() == [] and without_copies(no_documents).collect() == []


def test_no_text_is_lost_when_exchanges_are_not_reused(spark):
    """Rows enough that splitters differ from one sample to the next."""
    rows = spark.range(0, 200_000, 1, 8).selectExpr("id doc_id", "concat(pmod(hash(id), 50000), ' text ', pmod(hash(id), 7)) text")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        texts = rows.select("text").distinct().count()
        assert equal_text_groups(rows).where("kept").count() == texts == without_copies(rows).select("text").distinct().count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
