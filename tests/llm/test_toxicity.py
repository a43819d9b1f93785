"""Held-out accuracy of the toxicity model on made-up texts."""

import random

from recordsync.llm.toxicity import fit, scored
from tests.llm.conftest import prose


def test_held_out_accuracy(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):  # "vileword" and the pair "you bad" stand in for insults
        words = prose(rng, rng.randrange(3, 80)).split()
        if toxic := rng.random() < 0.3:
            words.insert(rng.randrange(len(words)), rng.choice(["Vileword!", "you bad"]))
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    found = scored(table.where("doc_id >= 600"), fit(table.where("doc_id < 600"))).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in found) > 0.95 * len(found)


def test_odd_rows(spark, odd_documents, no_documents):
    labelled = odd_documents.selectExpr("doc_id", "text", "if(doc_id % 5 = 0, null, doc_id % 2) toxic")
    model = fit(labelled).cache()
    found = scored(odd_documents, model, score_col="id")
    assert set(found.columns) == set(odd_documents.columns)
    assert found.count() == odd_documents.count() == found.where("id between 0 and 1").count()
    assert scored(no_documents, model).collect() == []
    untrained = fit(labelled.limit(0))
    assert {r.score for r in scored(odd_documents, untrained).collect()} == {0.5}
