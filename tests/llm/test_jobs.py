"""The corpus jobs over whole tables, against what their columns must hold."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from recordsync.llm import decontaminate, exact_dedup, packing, repeated_passages, token_files, tokens, toxicity, warc
from recordsync.llm.tables import corpus_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in corpus_table(spark, root, "documents").orderBy("doc_id").collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_exact_copies(spark, root, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub("[ \t-\r]+", " ", text)].append(doc_id)
    want = sorted((i, ids[0], len(ids), i == ids[0], sha256(text)) for text, ids in groups.items() for i in ids)
    found = exact_dedup.exact_copies_job(spark, root).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert rows(found) == want and len(groups) < len(texts)


def test_repeated_passages(spark, root, texts):
    words = {i: re.findall("[^ \t-\r]+", text) for i, text in texts.items()}
    first, want = {}, []
    for i, own in words.items():
        gone = [False] * len(own)
        for at in range(len(own) - 49):
            if first.setdefault(tuple(own[at:at + 50]), i) < i:
                gone[at:at + 50] = [True] * 50
        want.append((i, len(own), sum(gone), sha256(" ".join(w for w, g in zip(own, gone) if not g))))
    found = repeated_passages.repeated_passages_job(spark, root).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert rows(found) == want and any(r[2] for r in want)


def test_benchmark_hits(spark, root, texts):
    def words(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = defaultdict(set)
    for r in corpus_table(spark, root, "benchmark").collect():
        own = words(r.text)
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            items[tuple(own[at:at + size])].add(str(r.item_id))
    sizes, want = {len(x) for x in items}, []
    for i, text in texts.items():
        own, hit, names = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                found = items.get(tuple(own[at:at + size]))
                if found:
                    hit.update(range(at, at + size))
                    names |= found
        want.append((i, len(own), len(hit), len(names), sha256(",".join(sorted(names))), bool(hit)))
    found = decontaminate.benchmark_hits_job(spark, root).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert rows(found) == want and any(r[5] for r in want)


def test_token_files(spark, root, texts):
    whole, start, want = Tokenizer.from_file(tokens.tokenizer_file("word_bpe_49k.json")), 0, []
    for i, text in texts.items():
        ids = np.array(whole.encode(text, add_special_tokens=False).ids + [2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows(token_files.token_files_job(spark, root).select("doc_id", "start", "n_tokens", "ids_crc32")) == want


def pieces_fit(found, texts):
    """Every piece holds its document's ids, and sequences have neither gaps nor overlaps."""
    whole = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, own in pieces.items():
        ids, at = np.array(whole.encode(texts[i], add_special_tokens=False).ids + [0], "<u4"), 0
        for k, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == 2048)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids) and (len(own) == 1) == (at <= 2048)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_packed_documents(spark, root, texts):
    pieces_fit(packing.packed_documents_job(spark, root).collect(), texts)


def test_toxicity(spark, root, texts):
    found = toxicity.toxicity_job(spark, root).collect()
    assert sorted(r.doc_id for r in found) == list(texts)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_page_archives(spark, root):
    first, want = {}, []
    for r in corpus_table(spark, root, "pages").orderBy("page_id").collect():
        payload = (r.html or "").encode()
        response = first.setdefault(payload, r.page_id) if len(payload) >= 100 else r.page_id
        revisit = response != r.page_id
        want.append((r.page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                     response if revisit else None))
    found = warc.page_archives_job(spark, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert rows(found) == want


def test_pipeline_packs_what_its_stages_kept(spark, root, texts, workdir):
    found = corpus_pipeline.run(spark, root, workdir).collect()
    kept = [spark.read.parquet(f"{workdir}/{name.replace(' ', '-')}") for name, _ in corpus_pipeline.STAGES[:-1]]
    columns = corpus_table(spark, root, "documents").columns
    assert all(df.columns == columns for df in kept)
    sizes = [len(texts), *(df.count() for df in kept)]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > len(texts) / 2
    pieces_fit(found, {r.doc_id: r.text or "" for r in kept[-1].collect()})
