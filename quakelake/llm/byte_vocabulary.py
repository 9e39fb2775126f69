"""Byte-level BPE vocabularies: encode words quickly, look up pieces by id."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import tiktoken
from tokenizers import Tokenizer

#: How these vocabularies cut a text into stretches before any merge.
STRETCHES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteVocabulary:
    """Encodes as the vocabulary's own library does, without added special tokens.

    Special strings inside a text become their special token.  ``pieces`` holds
    the bytes of each id.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in spec["model"]["merges"]]
        if [ids[m] for m in merges] != list(range(256, 256 + len(merges))):
            raise ValueError(f"{path}: ids must follow the order of merges")
        ranks = {bytes(map(letters.__getitem__, w)): i for w, i in ids.items() if w not in special}
        self.encoding = tiktoken.Encoding(path, pat_str=STRETCHES, mergeable_ranks=ranks, special_tokens=special)
        self.size = max(*ids.values(), *special.values()) + 1
        by_id = {i: b for b, i in ranks.items()} | {i: s.encode() for s, i in special.items()}
        self.pieces = [by_id.get(i, b"") for i in range(self.size)]

    def encode(self, text: str) -> list[int]:
        try:
            return self.encoding.encode(text, allowed_special="all")
        except ValueError:  # it gives up on very long white space, which the slower library takes
            return self.library.encode(text, add_special_tokens=False).ids

    @cached_property
    def library(self) -> Tokenizer:
        library = Tokenizer.from_file(self.path)
        library.no_truncation()
        library.no_padding()
        return library


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteVocabulary:
    """The vocabulary of a file, loaded once per Python worker."""
    return ByteVocabulary(path)
