"""Groups of near copies against comparing all pairs of texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quakelake.llm import copy_groups


def shingles(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def grouped_plainly(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for a, s in enumerate(sets):
        for b in range(a):
            if root[a] != root[b] and s and 100 * len(s & sets[b]) >= 80 * len(s | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    first = {}
    for (i, _), r in zip(rows, root, strict=True):
        first[r] = min((x for x in (i, first.get(r)) if x is not None), default=None)
    return [(i, len(s), first[r], i == first[r]) for (i, _), s, r in zip(rows, sets, root, strict=True)]


def made_up_texts():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdéß") for _ in range(rng.randint(3, 8)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(4, 200)))) for i in range(150)]
    for base in range(40):  # copies with some words changed, near the limit and on both sides of it
        for i in range(3):
            own = rows[base][1].split()
            for _ in range(max(1, len(own) * rng.randint(1, 6) // 100)):
                own[rng.randrange(len(own))] = word()
            rows.append((1000 + 3 * base + i, " ".join(own)))
    many = " ".join(word() for _ in range(100)).split()
    for i in range(120):  # one large group, and texts near its edge
        own = list(many)
        for _ in range(1 + 4 * (i % 10 == 0)):
            own[rng.randrange(100)] = word()
        rows.append((2000 - i, " ".join(own)))
    odd = [None, "", " \n", "one", "ONE", "one two", "a b c d", "A b\x0bC  d", "é É", "x\x1cy", rows[3][1].upper(), rows[3][1], " ".join(word() for _ in range(20_000))]
    return rows + [(3000 + i, t) for i, t in enumerate(odd)] + [(3, rows[3][1]), (None, rows[4][1]), (None, None), (None, "only here")]


@pytest.mark.parametrize("limits", [{}, {"part_rows": 15}, {"part_shingles": 1500}])
def test_groups_equal_comparing_all_pairs(spark, limits):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumns({c: F.lit("x") for c in ("row", "size", "root", "kept")})
    assert Counter(map(tuple, copy_groups.copy_groups(docs, **limits).collect())) == Counter(grouped_plainly(rows))


def test_texts_outside_the_largest_group_of_a_long_list_are_compared_with_all(spark):
    # made-up texts on two subjects that share their opening, so that long lists hold two groups
    rng = random.Random(2)
    opening, ends = [f"o{i}" for i in range(50)], [[f"{c}{i}" for i in range(50)] for c in "pq"]
    rows = []
    for i in range(60):
        own = opening + ends[i % 4 == 0]
        own[rng.randrange(100)] = f"new{i}"
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, copy_groups.copy_groups(docs, part_rows=4).collect())) == Counter(grouped_plainly(rows))


def test_empty_table_and_parameters(spark):
    assert copy_groups.copy_groups(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    assert copy_groups.least_matches(0.8, 16, 0.9999) == 6
    with pytest.raises(ValueError):
        copy_groups.least_matches(0.8, 2, 0.9999)
