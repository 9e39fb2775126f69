"""Encode whole texts quickly by remembering the ids of words seen before."""

from __future__ import annotations

import re

import numpy as np

from quakelake.llm.byte_vocabulary import ByteVocabulary

#: A space that neither follows nor leads a word; such texts are encoded whole.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


class CachedEncoder:
    """Gives the ids of a text as bytes of the given integer type.

    Merges never cross from a character into the space after it, so the words
    between single spaces can be encoded alone.
    """

    def __init__(self, words: ByteVocabulary, kind: str, room: int = 600_000):
        self.vocabulary, self.kind, self.room = words, kind, room
        self.known = _Words(self)

    def whole(self, text: str) -> bytes:
        return np.array(self.vocabulary.encode(text), self.kind).tobytes()

    def __call__(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.known.__getitem__, rest))


class _Words(dict):
    """Ids of words that follow a space."""

    def __init__(self, encoder: CachedEncoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self.encoder.whole(f" {word}")
        if len(self) < self.encoder.room:
            self[word] = ids
        return ids
