"""Spelling groups against comparing every two words in plain Python."""

import random
import re
from collections import Counter

import pytest

from recordsync.llm.spelling import near_pairs, spelling_groups, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else len(b) - len(a) == 1 and a[i:] == b[i + 1:])


def brute_force(counts, times):
    forms, found = {}, []
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if one_edit(word, other)]
        form = min(near)[1] if near and -min(near)[0] >= times * n else None
        forms[word] = form
        found.append([word, form, None, n, len(near), counts[form] if form else None])
    for row in found:
        row[2] = row[0]
        while forms[row[2]]:
            row[2] = forms[row[2]]
    return sorted(map(tuple, found))


@pytest.fixture(scope="module")
def made_up_words():
    """Invented words with many slips, anagrams, very long words and steps of ten in frequency."""
    rng = random.Random(8)
    words = {"".join(rng.choice("abcdeéÀÿstn") for _ in range(rng.randrange(3, 9))): rng.choice([1, 5, 40, 700, 9000]) for _ in range(500)}
    words |= {"a" * n: n for n in (14, 15, 16, 17, 18, 3000, 3001)} | {"b" * 40 + "a" * 40: 3, "b" * 39 + "a" * 40: 30}
    for word in list(words):
        i = rng.randrange(len(word))
        words.setdefault(word[:i] + rng.choice(["", "x", word[i] + "ü"]) + word[i + 1:], rng.choice([1, 4, 70]))
    return {w: n for w, n in words.items() if w}


@pytest.mark.parametrize("part_words", [20, 20_000])
def test_groups(spark, made_up_words, part_words):
    counts = spark.createDataFrame([(w, n, "x") for w, n in made_up_words.items()], "word string, n long, form string").repartition(3)
    found = sorted(map(tuple, spelling_groups(counts, part_words=part_words).collect()))
    want = brute_force(made_up_words, 10)
    assert found == want and any(r[1] and r[1] != r[2] for r in want)


def test_words_of_odd_documents(odd_documents):
    wanted = Counter()
    for row in odd_documents.collect():
        wanted.update(re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""))
    found = {r.word: r.n for r in word_counts(odd_documents, letters=3, least=2).collect()}
    assert found == {w: n for w, n in wanted.items() if len(w) >= 3 and n >= 2}


def test_no_words(spark, no_documents):
    counts = word_counts(no_documents)
    assert near_pairs(counts).collect() == [] == spelling_groups(counts).collect()
