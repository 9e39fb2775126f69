"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quakelake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked_plainly(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in set(items):
        scored = []
        for i, counts in held:
            m = 50 + 50 * sum(counts.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in set(terms(text))
                if counts[t]
            )
            if score > 0:
                scored.append((-score, i))
        rows += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k])]
    return rows


def made_up_texts():
    rng = random.Random(8)
    words = [f"{rng.choice('abcßéЖ')}{i}" for i in range(300)]
    often = lambda n: [words[min(299, int(rng.expovariate(0.03)))] for _ in range(n)]
    docs = [(i, " ".join(often(rng.randint(1, 120)))) for i in range(1500)]
    docs += [(2000 + i, docs[5][1]) for i in range(90)]  # more equal scores than there are ranks
    docs += [(3000, None), (3001, ""), (3002, " .,; "), (3003, "a1_A1-a1\x00ß2"), (3004, " ".join(often(20_000)))]
    items = [(i, " ".join(often(rng.randint(1, 60)))) for i in range(25)]
    return docs, [*items, (100, docs[5][1].upper()), (101, None), (102, "..."), (103, "neverseen"), (104, "a1 a1 A1"), (3, items[3][1])]


def test_results_equal_scoring_every_document(spark):
    docs, items = made_up_texts()
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumns({c: F.lit("x") for c in ("item_id", "n", "terms", "score")})
    queries = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(0))
    want = Counter(ranked_plainly(docs, items, 50))
    assert Counter(map(tuple, ranked_search.search(table, queries).collect())) == want
    # many small shards, and several passes
    assert Counter(map(tuple, ranked_search.search(table, queries, shard_rows=40, item_bytes=2_000).collect())) == want
    few = ranked_search.search(table, queries, k=3)
    assert Counter(map(tuple, few.collect())) == Counter(ranked_plainly(docs, items, 3))


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (7, "c a")], "item_id long, text string")
    got = [tuple(r)[:3] for r in ranked_search.search(docs, items).orderBy("item_id", "rank").collect()]
    assert got == [(None, 1, None), (None, 2, 1), (None, 3, 1), (7, 1, 2), (7, 2, None), (7, 3, 1), (7, 4, 1)]
    assert ranked_search.search(docs.limit(0), items).isEmpty()
    assert ranked_search.search(docs, items.limit(0)).isEmpty()
