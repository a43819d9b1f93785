"""Repeated passages against a comparison of all windows."""

import numpy as np

from recordsync.llm import text
from recordsync.llm.repeated_passages import without_repeated_passages


def expected(rows, window):
    last = float("inf")
    firsts = {}
    for r in rows:
        words = (r.text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            firsts[key] = min(firsts.get(key, last), last if r.doc_id is None else r.doc_id)
    out = []
    for r in rows:
        words = (r.text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if firsts[tuple(words[i:i + window])] < (last if r.doc_id is None else r.doc_id):
                gone.update(range(i, i + window))
        out.append((r.doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def test_matches_comparison_of_all_windows(odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    for window in (50, 12):
        found = without_repeated_passages(odd_documents, window).collect()
        assert sorted(map(tuple, found), key=str) == expected(rows, window)
        assert sum(r.n_removed for r in found) > 500


def test_empty_table(no_documents):
    assert without_repeated_passages(no_documents).collect() == []


def test_texts_longer_than_one_block_of_runs(monkeypatch):
    """Anchors must not depend on how a long text is cut."""
    code = text.mixed(np.arange(5000, dtype=np.uint64) % np.uint64(700))
    fits = np.arange(5000) % 997 < 900
    whole = text.anchors(code, fits, 50, 8)
    for runs in (1, 64, 999, 4951):
        monkeypatch.setattr(text, "_RUNS_AT_ONCE", runs)
        assert all((a == b).all() for a, b in zip(whole, text.anchors(code, fits, 50, 8)))
