"""Made-up documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, _row string, id long, keep_id int"


def prose(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}{rng.choice(['', '', '', '.', ',', 'é'])}" for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Texts made up for the tests: copies, shared passages, nulls, repeated rows
    and ids, empty, tiny and long texts, and columns with unlucky names."""
    rng = random.Random(7)
    passage, line = prose(rng, 130), prose(rng, 60)
    texts = [prose(rng, rng.randrange(5, 300)) for _ in range(60)]
    texts += [f"{prose(rng, 40)} {passage} {prose(rng, 30)}" for _ in range(8)]
    texts += [f"{line}\n{prose(rng, 20)}\n\n{line}\t {prose(rng, 9)}" for _ in range(6)]
    texts += [passage[30:], passage + " " + line, texts[3], texts[3].replace(" ", "  \n"), texts[4] + " end", texts[4], "", " ", "a", "a",
              "same " * 300, "same " * 120, "x" * 5000, prose(rng, 30_000), "日本語 テキスト 𝒳", "  \x1c ok", "Ünï ünï"]
    near = texts[5].split() + prose(rng, 120).split()
    for k in range(12):
        edited = list(near)
        edited[rng.randrange(len(near))] = f"edit{k}"
        texts.append(" ".join(edited))
    rng.shuffle(texts)
    rows = [(i * 3 + 1, t, "en", "r", 5, None) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (rows[6][0], rows[9][1], None, None, None, 1), (None, texts[2], "de", None, 1, 1), (None, None, None, None, None, None),
             (2, None, "en", "", 2, 2), (5, passage, "en", "", 2, 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
