"""Token ids, token files, token counts and packing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from recordsync.llm import packing, token_counts, token_files, tokens
from recordsync.session import fresh_location


@pytest.fixture(scope="module")
def odd_texts(odd_documents):
    rng = random.Random(3)
    mixed = ["".join(rng.choice(" \n  ab,.'sé1½αΣ\t -ẞ́the日") for _ in range(rng.randrange(40))) for _ in range(4000)]
    return mixed + [r.text or "" for r in odd_documents.select("text").collect()]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(odd_texts, name):
    path = tokens.tokenizer_file(name)
    whole, own = Tokenizer.from_file(path), tokens.Encoder(path, most=500)
    for text in odd_texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer_for_every_latin_letter(name):
    path = tokens.tokenizer_file(name)
    whole, own = Tokenizer.from_file(path), tokens.Encoder(path)
    for letter in map(chr, range(0xC0, 0x250)):
        for text in (letter, f"{letter}stanbul", f"a {letter}zmir'de, D{letter}YARBAKIR.", f"a{letter}, {letter}1 x{letter}\n{letter}b"):
            assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_encoder_serves_several_tasks_and_goes_when_idle():
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    with tokens.encoder(path, idle_seconds=30) as first:
        pass
    with tokens.encoder(path, idle_seconds=0.1) as second:
        assert second is first
    tokens._releases[-1].join(timeout=10)
    with tokens.encoder(path) as third:
        assert third is not first


def test_counter_equals_a_unigram_tokenizer(odd_texts):
    pieces = token_counts.model_pieces(tokens.tokenizer_file("piece_bpe_32k.model"))
    low = min(pieces.values())
    vocabulary = [("<unk>", low), *((f"<0x{i:02X}>", low) for i in range(256)), *pieces.items()]
    whole, own = Tokenizer(models.Unigram(vocabulary, 0, True)), token_counts.PieceCounter(pieces, most=500)
    for text in odd_texts:
        marked = token_counts.BLANK + text.replace(" ", token_counts.BLANK)
        assert own.count(text) == (len(whole.encode(marked).ids) if text else 0)


def test_counts_keep_other_columns(odd_documents, no_documents):
    model = tokens.tokenizer_file("piece_bpe_32k.model")
    found = token_counts.with_token_counts(odd_documents, model, count_col="id")
    assert set(found.columns) == set(odd_documents.columns) and found.count() == odd_documents.count()
    assert found.where("text is null and id != 0").count() == 0
    assert token_counts.with_token_counts(no_documents, model).collect() == []


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [1, 2, 2, 900, 10**12], list(range(0, 3000, 7)), [3] * 500 + [10**6]])
def test_elias_fano_round_trip(values):
    coded = token_files.EliasFano.of(np.array(values, np.uint64))
    again, end = token_files.EliasFano.read(memoryview(coded.to_bytes() + b"more"), 0)
    assert again.values().tolist() == values and [again[i] for i in range(len(values))] == values
    assert end == len(coded.to_bytes())


def test_token_files_round_trip(spark, odd_documents, no_documents):
    name = tokens.tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(name)
    for width, size in ((2, 3000), (4, 1 << 20)):
        path = fresh_location(spark, "token-files-test")
        token_files.write_token_files(odd_documents, path, name, end_id=2, width=width, ids_per_file=size)
        read = token_files.read_token_files(spark, path)
        found = sorted(token_files.with_total_starts(read).collect(), key=lambda r: r.start)
        want = defaultdict(list)
        for r in odd_documents.collect():
            want[r.doc_id].append(whole.encode(r.text or "", add_special_tokens=False).ids + [2])
        start = 0
        for r in found:
            ids = np.frombuffer(r.tokens, "<u4").tolist()
            want[r.doc_id].remove(ids)
            assert (r.start, r.n_tokens) == (start, len(ids))
            start += len(ids)
        assert not any(want.values())
        ids = [r.doc_id for r in found]
        assert ids == sorted(ids, key=lambda x: (x is None, x))
    path = fresh_location(spark, "token-files-test")
    token_files.write_token_files(no_documents, path, name, end_id=2)
    assert token_files.with_total_starts(token_files.read_token_files(spark, path)).collect() == []


def test_packing(odd_documents, no_documents):
    name = tokens.tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(name)
    found = packing.packed_documents(odd_documents, name, most=256).collect()
    want = sorted(((r.doc_id, zlib.crc32(np.array(whole.encode(r.text or "").ids + [0], "<u4").tobytes()), len(whole.encode(r.text or "").ids) + 1)
                   for r in odd_documents.collect()), key=str)
    assert sum(r.length for r in found) == sum(n for _, _, n in want)
    single = sorted(((i, c) for i, c, n in want if n <= 256), key=str)
    pieces = [r for r in found if r.piece == 0 and r.length < 256]
    assert set(single) - {(r.doc_id, r.ids_crc32) for r in pieces} == {(i, c) for i, c, n in want if n == 256}
    bins = defaultdict(list)
    for r in found:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= 256
    assert len(bins) <= sum(n for _, _, n in want) / 256 * 1.05 + 1
    assert packing.packed_documents(no_documents, name).collect() == []


def test_best_fit_keeps_every_limit():
    lengths = np.array([60, 50, 40, 30, 20, 10, 5, 5, 5, 5])
    sequence, offset = packing.best_fit(lengths, (100, 3, 5000))
    for s in set(sequence.tolist()):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 3 and (own ** 2).sum() <= 5000
    with pytest.raises(ValueError):
        packing.best_fit(lengths, (50, 3, 5000))


def test_few_documents_of_many_pieces_fill_several_shares(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARE", 20)
    docs = spark.createDataFrame([(i, "word, " * 3000 * i) for i in range(5)] + [(9, None)], "doc_id long, text string")
    rows = packing.packed_documents(docs, most=64).collect()
    assert len({r.sequence_id >> 33 for r in rows}) > 5
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 64 and {r.doc_id for r in rows} == {0, 1, 2, 3, 4, 9}
