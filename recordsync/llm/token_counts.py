"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text.  For each
place, dynamic programming keeps only the best score of a split up to there and
its number of pieces.  Ties go to the piece that starts first, as in the
tokenizers library.  A character without a piece of its own costs the lowest
score less ten and counts as its UTF-8 bytes.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from recordsync.llm.tables import corpus_table
from recordsync.llm.tokens import tokenizer_file

BLANK = "▁"
_SEGMENT = re.compile(f"{BLANK}+[^{BLANK}]*")


class PieceCounter(dict):
    """``count(text)``: the number of tokens.  As no piece has a blank behind
    another character, texts are counted in blank-led segments; the frequent
    short ones are kept."""

    def __init__(self, pieces: dict[str, float], most: int = 1_500_000):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            if BLANK in piece.lstrip(BLANK):
                raise ValueError(f"a blank inside piece {piece!r}")
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown, self.most = min(pieces.values()) - 10, most

    def __missing__(self, segment: str) -> int:
        n = self.viterbi(segment)
        if len(segment) <= 32 and len(self) < self.most:  # frequent segments come early
            self[segment] = n
        return n

    def viterbi(self, text: str) -> int:
        score, count, at, single = [0.0], [0], 1, False
        best, pieces = None, 0
        # Matches come in order of their end, the longest (earliest start) first.
        for last, (size, own) in chain(self.automaton.iter(text), [(len(text), (0, 0.0))]):
            while at <= last:  # all matches that end at ``at`` have been seen
                if not single and (best is None or score[at - 1] + self.unknown > best):
                    best, pieces = score[at - 1] + self.unknown, count[at - 1] + len(text[at - 1].encode())
                score.append(best)
                count.append(pieces)
                at, single, best = at + 1, False, None
            if size:
                own += score[at - size]
                if best is None or own > best:
                    best, pieces = own, count[at - size] + 1
                single = size == 1
        return count[-1]

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, _SEGMENT.findall(BLANK + text.replace(" ", BLANK)))) if text else 0


def model_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece model, without its special ones."""
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(model_pieces(path))


def with_token_counts(df: DataFrame, model: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``df`` with the token count of each whole text; a null or empty one has 0.

    A column that is named like ``count_col`` is replaced; the others stay.
    """
    kept = [c for c in df.columns if c != count_col]

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(model).count
        for batch in batches:
            numbers = pa.array([count(x.as_py() or "") for x in batch.column(batch.num_columns - 1)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], numbers], names=[*kept, count_col])

    schema = df.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("long").alias(count_col)).schema
    return df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("_text")).mapInArrow(counts, schema)


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document."""
    documents = corpus_table(spark, root, "documents").select("doc_id", "text")
    return with_token_counts(documents, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_tokens")
