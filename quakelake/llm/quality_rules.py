"""Reject poor documents by a cascade of rules that stops at the first failure.

Rules differ in cost and in how much they reject.  Each task runs all of them
on a sample, its first documents, and from then on in the order of rejections
per second, each document only as far as its first failed rule.  The order
decides the work, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quakelake.llm.rows import ASCII_SPACE, map_texts, read_table, texts

SYMBOLS = "#*$%&|<>"
REPORT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, base_failed boolean, kept boolean"
)


class TextFacts:
    """Counts of one text, each computed when a rule first asks for it."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of characters other than ASCII white space, in UTF-8."""
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, ASCII_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [x for x in self.text.split("\n") if x.strip(ASCII_SPACE)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in three-word windows found at least twice."""
        if len(self.words) < 4:
            return 0
        number: dict[bytes, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in self.words), np.int64, len(self.words))
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        windows = pairs[:-1] * len(number) + ids[2:]
        _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
        repeated = count[which] > 1
        covered = np.zeros(len(ids), bool)
        for shift in range(3):
            covered[shift : shift + len(repeated)] |= repeated
        return int(covered.sum())

    @cached_property
    def distinct_share(self) -> float:
        return len(set(self.words)) / max(1, len(self.words))

    @cached_property
    def upper_share(self) -> float:
        """Share of words without a lower-case letter but with an upper-case one."""
        return sum(map(bytes.isupper, self.words)) / max(1, len(self.words))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextFacts], bool]


def base_failed(facts: TextFacts) -> bool:
    """Too short, or mostly made of repeated phrases."""
    n = len(facts.words)
    return n < 50 or 100 * facts.n_repeat_words > 50 * n


#: What ends a sentence in Latin, Chinese, Arabic, Indic, Armenian, Ethiopic, Khmer, Burmese and Tibetan script.
SENTENCE_END = re.compile("[.!?…。！？｡؟۔।॥։።។။།]")

#: Prose passes all of these by a wide margin.
RULES = (
    Rule("symbols", lambda f: f.n_symbols > 0.1 * len(f.words)),
    Rule("word length", lambda f: not 2 <= f.word_chars / max(1, len(f.words)) <= 25),
    Rule("repeated lines", lambda f: f.n_dup_lines > max(5, 0.3 * (f.text.count("\n") + 1))),
    Rule("few distinct words", lambda f: f.distinct_share < 0.02),
    Rule("shouting", lambda f: f.upper_share > 0.5),
    Rule("no sentences", lambda f: len(f.words) > 200 * len(SENTENCE_END.findall(f.text))),
)


class Cascade:
    """Applies rules in the best order found on the first ``sample`` texts."""

    def __init__(self, rules: Sequence[Rule], sample: int):
        self.rules, self.left = list(rules), sample
        self.seconds = dict.fromkeys(self.rules, 1e-9)
        self.verdicts: list[list[bool]] = []

    def rejects(self, facts: TextFacts) -> bool:
        if self.left <= 0:
            return any(rule.rejects(facts) for rule in self.rules)
        verdict = []
        for rule in self.rules:
            began = time.perf_counter()
            verdict.append(rule.rejects(facts))
            self.seconds[rule] += time.perf_counter() - began
        self.verdicts.append(verdict)
        self.left -= 1
        if not self.left:
            self.rules = self.ordered()
        return any(verdict)

    def ordered(self) -> list[Rule]:
        """Greedy order: next comes the rule that rejects most of what is left per second."""
        left, rest, order = np.array(self.verdicts), dict(enumerate(self.rules)), []
        while rest:
            best = max(rest, key=lambda k: (left[:, k].sum() + 1e-3) / self.seconds[rest[k]])
            order.append(rest.pop(best))
            left = left[~left[:, best]]
        return order


def screen(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = 200) -> DataFrame:
    """Word and repetition counts and the verdict for every row of ``docs``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A NULL text
    counts as empty, has no words and fails; a NULL ``doc_id`` stays NULL, and
    each repeated row gets its own result.  ``sample`` is the number of
    documents on which a task measures the rules.
    """

    def start():
        cascade = Cascade(rules, sample)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for text in texts(batch["text"]):
                f = TextFacts(text)
                failed = base_failed(f)
                rows.append((len(f.words), f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words, failed, not failed and not cascade.rejects(f)))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), *map(pa.array, columns, kinds)],
                names=[x.split()[0] for x in REPORT.split(",")],
            )

        return apply

    return map_texts(docs.select("doc_id", "text"), REPORT, start)


def screen_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every stored document."""
    return screen(read_table(spark, data_dir, "documents"))
