"""Whole texts to token ids with the ``tokenizers`` library, word by word.

In byte-level and word-end BPE vocabularies, a single blank between two other
characters always starts a new token.  So the ids of a text are those of its
blank-separated pieces, one after the other, and a worker encodes each frequent
piece only once.
"""

from __future__ import annotations

import gc
import os
import re
import threading
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

from tokenizers import Tokenizer

_NEIGHBOURS = re.compile(r"\s\s")
_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
#: Latin letters but for the capital dotted I (U+0130): in lower case it is two
#: characters, and the second one isn't a letter.
_LATIN = "A-Za-zÀ-ÖØ-öø-\u012f\u0131-ɏ"
_LETTERS = re.compile(f"[{_LATIN}]+")
#: A token also ends where a Latin letter meets an ASCII non-letter, and starts
#: where a letter follows a single line feed.
_INNER = re.compile(rf"(?<=[{_LATIN}])(?=[\x00-@\[-`{{-\x7f])|(?<=\S\n)(?=[{_LATIN}])")


#: Byte-level vocabularies write each byte as a visible character: itself, or the next free one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = dict(zip(sorted(set(range(256)) - _VISIBLE), range(256, 512)))


class _Pieces(dict):
    """Piece -> its ids as little-endian 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer, lead: str, most: int):
        self.tokenizer, self.lead, self.most = tokenizer, lead, most
        self.bare, self.model = self, tokenizer.model
        normalizer = tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        drops_blanks = tokenizer.encode(" a", add_special_tokens=False).ids == tokenizer.encode("a", add_special_tokens=False).ids
        self.letters_lead = "" if drops_blanks else lead

    def ids(self, piece: str) -> list[int]:
        if _LETTERS.fullmatch(piece):  # one word: the vocabulary's merges are all it takes
            word = self.letters_lead + (piece.lower() if self.lower else piece)
            return [x.id for x in self.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]
        return self.tokenizer.encode(self.lead + piece, add_special_tokens=False).ids

    def __missing__(self, piece: str) -> bytes:
        first, *others = _INNER.split(piece)
        if others:
            ids = self[first] + b"".join([self.bare[x] for x in others])
        else:
            ids = array("I", self.ids(piece)).tobytes()
        if len(piece) <= 32 and len(self) < self.most:  # frequent pieces come early
            self[piece] = ids
        return ids


class Encoder:
    """``encode(text)`` gives the ids of ``Tokenizer.encode(text,
    add_special_tokens=False)`` as little-endian 32-bit integers."""

    def __init__(self, path: str, most: int = 1_390_000):  # a dict doubles its room at 1,398,101
        tokenizer = Tokenizer.from_file(path)
        self.bare = _Pieces(tokenizer, "", 100_000)
        self.spaced = _Pieces(tokenizer, " ", most)
        self.spaced.bare = self.bare

    def encode(self, text: str) -> bytes:
        if _NEIGHBOURS.search(text):
            first, *rest = _SINGLE_BLANK.split(text)
        else:
            first, *rest = text.split(" ")
        return self.bare[first] + b"".join(map(self.spaced.__getitem__, rest))


_encoders: dict[str, Encoder] = {}
_releases: list[threading.Timer] = []


def _release() -> None:
    _encoders.clear()
    gc.collect()  # the tables of an encoder refer to each other


@contextmanager
def encoder(path: str, idle_seconds: float = 5, **options: int) -> Iterator[Encoder]:
    """This worker's encoder for a vocabulary file, made with ``options`` if there is none.

    Workers serve many tasks, one after the other, and keep it between them.
    After ``idle_seconds`` without a task that needs it, its memory is free for
    other work.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    while _releases:
        _releases.pop().cancel()
    held = _encoders.get(path) or _encoders.setdefault(path, Encoder(path, **options))
    try:
        yield held
    finally:
        timer = threading.Timer(idle_seconds, _release)
        timer.daemon = True
        _releases.append(timer)
        timer.start()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
