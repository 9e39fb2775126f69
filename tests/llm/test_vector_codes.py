"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quakelake.llm import vector_codes
from quakelake.llm.metric_trees import anchor_tree, assign

SCHEMA = "vec_id long, embedding array<float>, label int"


def compressed_plainly(rows, parts=8, entries=16, rounds=6):
    kept = sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    numbers = np.floor(np.array([v for _, v, _ in kept], np.float32).astype(float) * 4096).astype(np.int64).reshape(len(kept), parts, -1)
    books = numbers[:entries].swapaxes(0, 1).copy()

    def distances():
        return ((numbers.swapaxes(0, 1)[:, :, None] - books[:, None]) ** 2).sum(axis=3)

    for _ in range(rounds):
        nearest = distances().argmin(axis=2)
        for p in range(parts):
            for e in set(nearest[p]):
                books[p, e] = numbers[nearest[p] == e, p].sum(axis=0) // (nearest[p] == e).sum()
    away = distances()
    code = away.argmin(axis=2).T
    error = away.min(axis=2).sum(axis=0)
    by_label = defaultdict(int)
    for (_, _, label), e in zip(kept, error, strict=True):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return [(i, "".join(f"{x:02x}" for x in c), int(e), by_label[label], digest) for (i, _, label), c, e in zip(kept, code, error, strict=True)]


def made_up_vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (30, 64))
    rows = [(i, (centres[i % 30] + rng.normal(0, 0.05, 64)).astype(np.float32).tolist(), i % 4 or None) for i in range(900)]
    rows += [(1000 + i, rows[7][1], 2) for i in range(400)]  # one vector many times
    return rows + [(5000, None, 1), (5001, [None] + [0.5] * 63, 1), (-3, [float("nan")] * 64, 1), (5003, [float("inf")] + [0.0] * 63, 2), (5004, [0.0] * 64, 9)]


@pytest.mark.parametrize("shuffled", [False, True])
def test_codes_equal_comparing_every_part(spark, tmp_path, shuffled):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"ids": F.lit(1), "code": F.lit("x"), "part": F.lit(2)})
    table = table.orderBy(F.hash("vec_id")) if shuffled else table.coalesce(1)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes.embedding_codes(spark, str(tmp_path))
    assert Counter(map(tuple, got.collect())) == Counter(compressed_plainly(rows))


def test_stored_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert Counter(map(tuple, vector_codes.embedding_codes(spark, folder).collect())) == Counter(compressed_plainly(rows))


def test_few_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (None, [3.0, 4.0], 1), (2, [1.0], 1), (3, [1e30, -1e30], 1)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert sorted((r["vec_id"] or 0, r["error"]) for r in coded.collect()) == [(0, 0), (1, 0), (1, 0), (3, 0)]
    assert books.shape == (2, 4, 1)
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None, None)], SCHEMA))
    assert coded.isEmpty() and books.shape[1] == 0


def test_trees_assign_ties_to_the_lower_entry():
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 4, (3000, 2))  # a small grid, so many points are as near to one entry as to another
    order, nodes = anchor_tree(points)
    assert sorted(order) == list(range(3000))
    entries = rng.integers(-3, 4, (9, 2))
    want = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    nearest, counts, sums = assign(points[order], nodes, entries)
    assert (nearest == want[order]).all() and (counts == np.bincount(want, minlength=9)).all()
    assert (sums == [points[want == e].sum(axis=0) for e in range(9)]).all()
