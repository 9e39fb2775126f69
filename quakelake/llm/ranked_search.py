"""Find the best documents for each of many queries by their words.

Documents are searched in shards.  In a shard, each term has a list of its
documents sorted by what the term adds to their scores.  A query reads its
lists from the top, all at once, and keeps for every document the least and the
most that it can still score ("no random access").  It stops when no document
that could be among the best has an open score.  The best of all shards are
then ranked together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quakelake.llm.rows import map_texts, read_table, texts
from quakelake.sources.workspace import materialise

#: UTF-8 bytes of terms: ASCII letters (as lower case) and digits, and all of other characters; the rest separates.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, numbers) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and the known terms in it with the times each occurs.

    ``numbers`` is the broadcast number of each known term.
    """

    def start():
        number = numbers.value.get

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes, ends, terms, times = [], [0], [], []
            for text in texts(batch["text"]):
                words = terms_of(text)
                known = np.array([i for i in map(number, words) if i is not None], np.int32)
                found, count = np.unique(known, return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                times.append(count)
                ends.append(ends[-1] + len(found))
            flat = [np.concatenate([np.empty(0, np.int32), *x]).astype(np.int32) for x in (terms, times)]
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in flat]
            return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

        return apply

    return map_texts(docs, "doc_id long, n long, terms array<int>, times array<int>", start)


class Shard:
    """Impact-sorted lists of some documents' terms."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, owner: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray, mean: tuple[int, int]):
        self.ids = ids
        documents, total = mean
        length = 50 + 50 * sizes * documents // max(total, 1)
        impact = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[owner]))
        owner, terms, impact = owner[impact > 0], terms[impact > 0], impact[impact > 0]
        order = np.lexsort((-impact, terms))
        self.docs, self.impact = owner[order], impact[order]
        self.ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best documents, equal scores by id."""
        begin, end = self.ends[terms], self.ends[terms + 1]
        begin, end = begin[begin < end], end[begin < end]
        lower = np.zeros(len(self.ids), np.int64)
        seen = np.zeros((len(begin), len(self.ids)), bool)
        at, stretch = begin.copy(), 64
        while (at < end).any():
            for i in np.flatnonzero(at < end):
                stop = min(at[i] + stretch, end[i])
                docs = self.docs[at[i] : stop]
                lower[docs] += self.impact[at[i] : stop]
                seen[i, docs] = True
                at[i] = stop
            going = np.flatnonzero(at < end)
            following = self.impact[at[going]]  # the most that each list still adds to a document
            if not self._open(lower, seen[going], following, k):
                break
            stretch *= 4
        found = np.flatnonzero(lower > 0)
        if len(found) > k:
            found = found[lower[found] >= np.partition(lower[found], -k)[-k]]
        found = found[np.lexsort((self.ids[found], -lower[found]))][:k]
        return found, lower[found]

    @staticmethod
    def _open(lower: np.ndarray, seen: np.ndarray, following: np.ndarray, k: int) -> bool:
        """Whether a document that may be among the ``k`` best can still gain."""
        last = max(1, np.partition(lower, -k)[-k]) if len(lower) >= k else 1
        near = np.flatnonzero(lower >= last - following.sum())
        lower, seen = lower[near], seen[:, near]
        gain = following.sum() - (seen * following[:, None]).sum(axis=0)
        return bool(((gain > 0) & (lower + gain >= last)).any())


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, shard_rows: int = 10_000, item_bytes: int = 16_000_000
) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  A term weighs more the fewer
    documents hold it, and adds less the longer the document.  Items and
    documents that are NULL or without terms find and match nothing.  Equal
    scores are ranked by ``doc_id``; documents that score 0 have no rank.
    Repeated items count once, repeated documents each.

    Tasks hold the terms of up to about ``item_bytes`` of items; more items
    take further passes over the documents, with the same scores.
    """
    wanted = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    size = wanted.agg(F.sum(F.octet_length("text").cast("double"))).first()[0] or 0
    passes, found = int(size // item_bytes) + 1, None
    texts_only = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL")
    for i in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).toArrow()
        ranked = _search(texts_only, part, k, shard_rows)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _search(docs: DataFrame, items: pa.Table, k: int, shard_rows: int) -> DataFrame:
    spark = docs.sparkSession
    numbers: dict[bytes, int] = {}
    queries = [np.array(list({numbers.setdefault(t, len(numbers)) for t in terms_of(text)}), np.int64) for text in items["text"].to_pylist()]
    counted = materialise(term_counts(docs, spark.sparkContext.broadcast(numbers)), "term-counts")
    documents, total = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(numbers), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((weights, queries))

    def start():
        weights, queries = shared.value

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            owner = np.repeat(np.arange(len(ids)), batch["terms"].value_lengths().to_numpy())
            columns = batch["n"].to_numpy(), owner, *(batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            shard = Shard(ids, *columns, weights, (documents, total))
            best = [shard.best(terms, k) for terms in queries]
            rows, scores = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*best, strict=True)) if best else [np.empty(0, np.int64)] * 2
            item = np.repeat(np.arange(len(best), dtype=np.int64), [len(x) for x, _ in best])
            return pa.RecordBatch.from_arrays([pa.array(item), batch["doc_id"].take(pa.array(rows)), pa.array(scores)], names=["item", "doc_id", "score"])

        return apply

    # Spark cuts each task's rows to the k best of an item before they are shuffled.
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = (
        map_texts(counted.where(F.size("terms") > 0), "item long, doc_id long, score long", start, shard_rows)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
    )
    kind = StructType().add("item", "long").add("item_id", spark.createDataFrame(items.slice(0, 1)).schema["item_id"].dataType if items.num_rows else "long")
    names = spark.createDataFrame([(i, x) for i, x in enumerate(items["item_id"].to_pylist())], kind)
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best stored documents for each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
