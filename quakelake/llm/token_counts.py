"""Exact token counts of every prefix of a text, stored once and asked often.

Merges of a sentence-piece vocabulary never cross the start of a word, so the
count of a prefix is the count of the prefix one word shorter plus that of the
last word.  The stored counts answer how long a text is, whether it fits a
budget and where to cut it, without encoding it again.
"""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quakelake.llm.rows import map_texts, read_table, texts, tokenizer_file

PROBE = "a　ﬁ\tÅ  b "


class PrefixCounter:
    """Token counts of the prefixes of a text that end before a space or at its end."""

    def __init__(self, model_file: str, room: int = 600_000):
        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = list(map(self.model.id_to_piece, range(self.model.vocab_size())))
        if any(re.search("[^▁]▁", p) for p in pieces) or self.model.normalize(PROBE) != "▁" + PROBE.replace(" ", "▁"):
            raise ValueError(f"{model_file}: words of this vocabulary can't be counted alone")
        self.known = _Counts(self.model, room)
        # Spaces in a row merge into the longest piece of spaces, again and again.
        longest = max(len(p) for p in pieces if not p.strip("▁"))
        self.spaces = [0, 1, *(len(self.model.encode(" " * n)) for n in range(1, 3 * longest))]
        if any(self.spaces[n] + 1 != self.spaces[n + longest] for n in range(1, 2 * longest)):
            raise ValueError(f"{model_file}: runs of spaces of this vocabulary can't be counted by their length")
        self.longest = longest

    def run(self, n: int) -> int:
        """Tokens of ``n`` spaces in a row."""
        more = max(0, n - self.longest) // self.longest
        return self.spaces[n - more * self.longest] + more

    def __call__(self, text: str) -> np.ndarray:
        """One count for each part of ``text.split(" ")``; none for an empty text."""
        if not text:
            return np.empty(0, np.int32)
        words = text.split(" ")
        if "" not in words:
            return np.fromiter(accumulate(map(self.known.__getitem__, words)), np.int32, len(words))
        counts, before, spaces = [], 0, 0
        for word in words:  # spaces in a row belong to the next word
            if word:
                before += self.known[" " * spaces + word]
                spaces = 0
                counts.append(before)
            else:
                spaces += 1
                counts.append(before + self.run(spaces))
        return np.array(counts, np.int32)

    def cut(self, text: str, budget: int) -> str:
        """The text up to where it still fits the budget, inside a word if one doesn't fit."""
        counts = self(text)
        if not len(counts) or counts[-1] <= budget:
            return text if len(counts) else ""
        words, full = text.split(" "), int(np.argmax(counts > budget))
        kept = " ".join(words[:full])
        before = int(counts[full - 1]) if full else 0
        ids = self.model.encode((" " if full and not words[full - 1] else "") + words[full])
        for n in range(budget - before, 0, -1):  # a shorter word may merge otherwise, so the rest is counted anew
            longer = text[: len(kept) + bool(full) + len(self.model.decode(ids[:n]).lstrip(" "))]
            if len(longer) > len(kept) and int(self(longer)[-1]) <= budget:
                return longer
        return kept


class _Counts(dict):
    """Tokens of a word and the space that the model puts before it."""

    def __init__(self, model: SentencePieceProcessor, room: int):
        self.model, self.room = model, room

    def __missing__(self, word: str) -> int:
        count = len(self.model.encode(word))
        if len(self) < self.room and len(word) < 100:
            self[word] = count
        return count


def prefix_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``counts``: tokens up to the end of each word.

    Words are what single spaces separate; element k is the exact token count
    of the first k words and the spaces between them.  Needs ``doc_id`` and
    ``text``; other columns are ignored.  A NULL or empty text has 0 bytes and
    no counts.  Repeated rows each give a row.  ``model_file`` must be readable
    on every executor.
    """

    def start():
        counter = PrefixCounter(model_file)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = [counter(text) for text in texts(batch["text"])]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in counts], dtype=np.int64)]).astype(np.int32)
            flat = np.concatenate(counts) if counts else np.empty(0, np.int32)
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["n_bytes"], pa.ListArray.from_arrays(ends, pa.array(flat, pa.int32()))],
                names=["doc_id", "n_bytes", "counts"],
            )

        return apply

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return map_texts(
        docs.select("doc_id", "text", n_bytes.alias("n_bytes")), "doc_id long, n_bytes long, counts array<int>", start
    )


def n_tokens(counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(counts, F.lit(-1)), F.lit(0)).cast("long")


def truncate(text: Column, counts: Column, budget: int) -> Column:
    """The text up to the last word at which it still fits the budget."""
    fits = F.array_position(F.reverse(F.transform(counts, lambda n: n <= budget)), F.lit(True))
    words = F.when(fits == 0, 0).otherwise(F.size(counts) - fits + 1)
    return F.when(F.size(counts) == 0, "").otherwise(F.array_join(F.slice(F.split(text, " ", -1), F.lit(1), words), " "))


def cut_texts(docs: DataFrame, model_file: str, budget: int) -> DataFrame:
    """``doc_id`` and ``text``, cut so that it has at most ``budget`` tokens.

    Unlike ``truncate``, this also cuts inside words, so texts without spaces
    keep what fits.  A NULL text becomes the empty one.
    """

    def start():
        counter = PrefixCounter(model_file)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            cut = pa.array([counter.cut(text, budget) for text in texts(batch["text"])], pa.string())
            return pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), cut], names=["doc_id", "text"])

        return apply

    return map_texts(docs.select("doc_id", "text"), "doc_id long, text string", start)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every stored document, and whether it exceeds the limit."""
    counted = prefix_counts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    total = n_tokens(F.col("counts"))
    return counted.select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit"))
