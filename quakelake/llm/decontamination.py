"""Find training documents that hold items of a benchmark.

The benchmark becomes a BM25 inverted index whose items lie in blocks.  Every
passage of every document is a query.  For each block, the largest scores of
the passage's terms bound what any of its items can reach, and blocks below the
threshold are skipped unread.  All items above it are retrieved, then verified
by how much of their question and of their answer the passage repeats.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quakelake.llm.rows import map_texts, read_table, row_key, texts
from quakelake.sources.workspace import materialise

WORD = re.compile(r"\w+")
#: Words of an item that are indexed as one piece.
SPAN = 64
#: Pairs of passages and blocks whose bounds a task adds up at a time.
CELLS_AT_ONCE = 4_096
PAIRS = StructType().add("item_id", "long").add("score", "double").add("question_overlap", "double").add("answer_overlap", "double")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words of an item; its last sentence is the answer where it has several."""
    parts = [w for w in map(words_of, re.split(r"(?<=[.!?:])\s+", text)) if w]
    if len(parts) < 2:
        return (parts or [[]])[0], []
    return [w for p in parts[:-1] for w in p], parts[-1]


def shingles(words: Sequence[str], n: int = 5) -> set[tuple[str, ...]]:
    """Runs of ``n`` words; a shorter text is one run."""
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def pieces_of(text: str, span: int) -> list[tuple[int, list[str]]]:
    """The words of an item in pieces of ``span`` words with their offsets; the last one may overlap."""
    whole = [w for part in question_and_answer(text or "") for w in part]
    return [(i, whole[i : i + span]) for i in [*range(0, len(whole) - span, span), max(0, len(whole) - span)]] if whole else []


def spread(begin: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in some lists that lie end to end, list i from begin[i]; first which of ``lists`` each is in."""
    size = begin[lists + 1] - begin[lists]
    which = np.repeat(np.arange(len(lists)), size)
    return which, np.arange(len(which)) + (begin[lists] - np.cumsum(size) + size)[which]


@dataclass(frozen=True)
class PieceCounts:
    """What scores depend on of a whole benchmark: its pieces, their mean length, and how many hold a word."""

    pieces: int
    mean: float
    holders: Mapping[str, int]

    @classmethod
    def of(cls, items: Sequence[tuple[int, str]], span: int = SPAN) -> PieceCounts:
        pieces = [piece for _, text in items for _, piece in pieces_of(text, span)]
        return cls(len(pieces), sum(map(len, pieces)) / max(1, len(pieces)), Counter(w for p in pieces for w in set(p)))


class BenchmarkIndex:
    """BM25 scores of benchmark items, as shares of the score an item gives itself.

    Items longer than ``span`` words are indexed in pieces of that length, so a
    passage of twice the length, every ``span`` words, holds each piece whole.
    Pieces only lead to an item; what counts is how much of its whole question
    and answer the text around the passage repeats.

    ``items`` may be a part of a benchmark; with the ``counts`` of the whole
    one, their scores are the same in any part.
    """

    def __init__(
        self,
        items: Sequence[tuple[int, str]],
        counts: PieceCounts | None = None,
        span: int = SPAN,
        block: int = 16,
        k1: float = 1.2,
        b: float = 0.75,
    ):
        self.span, self.items, self.entries = span, [], []
        for item, text in items:
            question, answer = question_and_answer(text or "")
            if question or answer:
                self.entries += [(len(self.items), *piece) for piece in pieces_of(text, span)]
                self.items.append((item, question, answer))
        self.entries.sort(key=lambda e: (len(e[2]), e[0]))  # like lengths share a block
        counts = counts or PieceCounts.of(items, span)
        n, mean, found = counts.pieces, counts.mean, counts.holders
        self.terms = {w: i for i, w in enumerate(dict.fromkeys(w for *_, piece in self.entries for w in piece))}
        self.n_blocks = -(-len(self.entries) // block)
        postings: dict[tuple[int, int], list[tuple[int, float]]] = defaultdict(list)
        for i, (*_, piece) in enumerate(self.entries):
            times = Counter(piece)
            norm = k1 * (1 - b + b * len(piece) / mean)
            own = {w: np.log(1 + (n - found[w] + 0.5) / (found[w] + 0.5)) * t * (k1 + 1) / (t + norm) for w, t in times.items()}
            total = sum(own.values())
            for w, score in own.items():
                postings[self.terms[w], i // block].append((i, score / total))
        # The blocks that hold a term, with its largest score in each: those of term t begin at first[t].
        held = sorted(postings)
        self.first = np.searchsorted([t for t, _ in held], np.arange(len(self.terms) + 1))
        self.blocks = np.array([b for _, b in held], np.int32)
        self.bounds = np.array([max(score for _, score in postings[at]) for at in held])
        # The entries in them, with their scores: those of the i-th begin at begin[i].
        self.begin = np.cumsum([0, *(len(postings[at]) for at in held)])
        self.entry = np.array([entry for at in held for entry, _ in postings[at]], np.int32)
        self.score = np.array([score for at in held for _, score in postings[at]])

    def retrieve(self, words: Sequence[str], threshold: float) -> Iterator[tuple[int, float, int]]:
        """Entry, score and passage start for all passages and entries above the threshold."""
        ids = np.fromiter((self.terms.get(w, -1) for w in words), np.int64, len(words))
        at = np.flatnonzero(ids >= 0)
        if not len(at):
            return
        half = at // self.span  # a passage is two halves; each half belongs to two passages
        n_terms = len(self.terms) + 1
        seen = np.unique(np.concatenate([half, half[half > 0] - 1]) * n_terms + np.concatenate([ids[at], ids[at[half > 0]]]))
        passage, term = seen // n_terms, seen % n_terms
        starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        ends = np.r_[starts[1:], len(seen)]
        # Some passages at a time, so memory depends neither on the length of a text nor on the benchmark.
        at_once = max(1, CELLS_AT_ONCE // self.n_blocks)
        for low in range(0, len(starts), at_once):
            high = min(low + at_once, len(starts))
            row = np.repeat(np.arange(high - low), ends[low:high] - starts[low:high])
            which, cell = spread(self.first, term[starts[low] : ends[high - 1]])
            row = row[which]
            at = row * self.n_blocks + self.blocks[cell]
            read = (np.bincount(at, self.bounds[cell]) >= threshold - 1e-9)[at]  # other blocks are skipped
            which, posting = spread(self.begin, cell[read])
            scores = np.bincount(row[read][which] * len(self.entries) + self.entry[posting], self.score[posting])
            for at in np.flatnonzero(scores >= threshold).tolist():
                i, entry = divmod(at, len(self.entries))
                yield entry, float(scores[at]), int(passage[starts[low + i]]) * self.span

    def matches(self, text: str, threshold: float, overlap: float) -> list[tuple[int, float, float, float]]:
        """Verified items in a text, each once with its best passage."""
        words, best, overlaps = words_of(text), {}, {}
        for entry, score, start in self.retrieve(words, threshold):
            number, offset, _ = self.entries[entry]
            item, question, answer = self.items[number]
            low, high = self._around(start, offset, len(question) + len(answer))
            if (number, low) not in overlaps:
                around = words[low:high]
                passage = shingles(around)
                overlaps[number, low] = [self._repeated(part, passage, around) for part in (question, answer)]
            asked, answered = overlaps[number, low]
            if min(asked, answered) >= overlap and (asked + answered, score) > best.get(item, ((0, 0), None))[0]:
                best[item] = (asked + answered, score), (item, score, asked, answered)
        return [found for _, (_, found) in sorted(best.items())]

    def _around(self, start: int, offset: int, length: int) -> tuple[int, int]:
        """Where a text holds an item of ``length`` words whose piece at ``offset`` a passage led to."""
        if length <= self.span:
            return start, start + 2 * self.span
        begin = start - offset // self.span * self.span  # the same for all pieces of an item held in one place
        return max(0, begin - 2 * self.span), max(0, begin + length + 2 * self.span)

    @staticmethod
    def _repeated(part: list[str], passage: set, words: list[str]) -> float:
        """Share of a part's runs of words that the passage repeats; 1 for an empty part."""
        own = shingles(part)
        if part and len(part) < 5:
            passage = shingles(words, len(part))
        return len(own & passage) / len(own) if own else 1.0


def piece_words(items: DataFrame) -> tuple[DataFrame, int, int]:
    """Each ``word`` of all items with the number ``n`` of pieces and the ``parts`` that hold it.

    Also the number of pieces and of words in them.
    """

    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [
                (part, word, len(piece) if k == 0 else 0, int(k == 0))
                for part, text in zip(batch["part"].to_pylist(), texts(batch["text"]), strict=True)
                for _, piece in pieces_of(text, SPAN)
                for k, word in enumerate(dict.fromkeys(piece))
            ]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64()
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=["part", "word", "length", "pieces"])

        return apply

    found = map_texts(items.select("part", "text"), "part long, word string, length long, pieces long", start)
    words = materialise(
        found.groupBy("word").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts"), F.sum("length").alias("length"), F.sum("pieces").alias("pieces")),
        "benchmark-words",
    )
    pieces, total = words.agg(F.coalesce(F.sum("pieces"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()
    return words, pieces, total


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.6,
    overlap: float = 0.6,
    index_bytes: int = 4_000_000,
) -> DataFrame:
    """Pairs of documents and benchmark items they hold, with scores and overlaps.

    ``docs`` has ``doc_id``, ``key`` and ``text``; the result has ``doc_id``,
    ``key`` and a row for each item of which the document repeats the share
    ``overlap`` of question and answer.  An item in several passages of a
    document counts once.  Items and documents that are NULL or without words
    match nothing; repeated rows match each.

    Every task holds the index of one part of the benchmark.  Parts have about
    ``index_bytes`` of text; a larger benchmark takes several passes.  Scores
    depend on the whole benchmark and not on its parts.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text").cast("double"))).first()[0] or 0
    parts, found = int(size // index_bytes) + 1, None
    items = items.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts)))
    words, pieces, total = piece_words(items) if parts > 1 else (None, 0, 0)
    for part in range(parts):
        rows = items.where(F.col("part") == part).toArrow().to_pylist()
        counts = None  # one part alone is counted as it is indexed
        if parts > 1:
            holders = words.where(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "n").toArrow().to_pydict()
            counts = PieceCounts(pieces, total / max(1, pieces), dict(zip(holders["word"], holders["n"], strict=True)))
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(sorted(((r["item_id"], r["text"]) for r in rows), key=str), counts)
        )
        pairs = _matched(docs, index, threshold, overlap)
        found = pairs if found is None else found.unionByName(pairs)
    return found


def _matched(docs: DataFrame, index, threshold: float, overlap: float) -> DataFrame:
    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, pairs = [], []
            for i, text in enumerate(texts(batch["text"])):
                for pair in index.value.matches(text, threshold, overlap):
                    rows.append(i)
                    pairs.append(pair)
            columns = list(zip(*pairs, strict=True)) or [()] * 4
            kept = batch.select(["doc_id", "key"]).take(pa.array(rows, pa.int64()))
            kinds = [pa.int64(), *[pa.float64()] * 3]
            return pa.RecordBatch.from_arrays(
                [*kept.columns, *map(pa.array, columns, kinds)],
                names=["doc_id", "key", *PAIRS.names],
            )

        return apply

    schema = StructType([docs.schema["doc_id"], docs.schema["key"], *PAIRS])
    return map_texts(docs.select("doc_id", "key", "text"), schema, start)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    key = row_key(docs["doc_id"], docs["text"])
    hit = find_items(docs.select("doc_id", "text", key.alias("key")), benchmark).select(F.col("key").alias("hit")).distinct()
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(hit, F.col("key") == F.col("hit"), "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document that holds a benchmark item, one row per pair."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_items(docs.withColumn("key", F.lit(0)), read_table(spark, data_dir, "benchmark")).drop("key")
