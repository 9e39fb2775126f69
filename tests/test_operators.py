"""Building blocks: CSV scan, table writes and the column operators."""

from __future__ import annotations

import math

import pytest

from quakelake.operators import cleaning as K
from quakelake.sources.tables import MissingColumnsError, csv_scan, publish, table_scan


def test_csv_scan_reads_text_and_aligns_ragged_rows(spark, tmp_path):
    path = tmp_path / "events.csv"
    # made-up export: a short row, a long row and an empty field
    path.write_text("Date,Latitude,Magnitude\n01/02/2001,10.5,6.1\n02/02/2001,11\n03/02/2001,,5.0,extra\n")
    df = csv_scan(spark, str(path), required=["Date", "Magnitude"])
    assert [f.dataType.simpleString() for f in df.schema] == ["string"] * 3
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("01/02/2001", "10.5", "6.1"), ("02/02/2001", "11", None), ("03/02/2001", None, "5.0")]
    with pytest.raises(MissingColumnsError):
        csv_scan(spark, str(path), required=["Depth"])


def test_overwrite_replaces_the_whole_table(spark, tmp_path):
    target = str(tmp_path / "t")
    publish(spark.createDataFrame([(1,), (2,)], "a int"), target)
    publish(spark.createDataFrame([(3,)], "a int"), target)
    assert [r[0] for r in table_scan(spark, target).collect()] == [3]


def test_column_operators(spark):
    df = spark.createDataFrame(
        [("1.5", "x", "keep"), ("n/a", None, "keep")], "Latitude string, Status string, note string"
    )
    dropped = K.drop_columns(df, ["status", "not_there"])
    assert dropped.columns == ["Latitude", "note"]
    with pytest.raises(MissingColumnsError):
        K.select_columns(df, ["Latitude", "Depth"])
    assert K.select_columns(df, ["note", "Latitude"]).columns == ["note", "Latitude"]
    renamed = K.rename_columns(df, {"Latitude": "latitude"})
    assert renamed.columns[0] == "latitude"
    typed = K.cast_doubles(renamed, ["latitude"])
    assert [r[0] for r in typed.select("latitude").collect()] == [1.5, None]
    stamped = K.constant_columns(typed, {"Year": 2024, "RMSE": 0.5})
    assert {(r["Year"], r["RMSE"]) for r in stamped.collect()} == {(2024, 0.5)}


def test_drop_incomplete_and_failed_columns(spark):
    df = spark.createDataFrame(
        [(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None), (float("inf"), "e")],
        "v double, t string",
    )
    kept = K.drop_incomplete(df).collect()
    assert sorted(r["t"] for r in kept) == ["a", "e"]
    assert any(math.isinf(r["v"]) for r in kept)
    failed = [r[0] for r in df.select(K.failed_columns(df)).collect()]
    assert failed == [[], ["v"], ["v"], ["t"], []]


def test_month_first_catalogues_use_another_date_format(spark):
    df = spark.createDataFrame(
        [("12/25/2001", "1", "2", "3", "4"), ("25/12/2001", "1", "2", "3", "4")],
        "date string, latitude string, longitude string, depth string, magnitude string",
    )
    default = [r["Year"] for r in K.type_history_rows(df).collect()]
    month_first = [r["Year"] for r in K.type_history_rows(df, "MM/dd/yyyy").collect()]
    assert default == [None, 2001] and month_first == [2001, None]


def test_top_k_with_ties_equals_brute_force(spark):
    import random

    from quakelake.operators.ranking import top_ranked_with_ties

    rng = random.Random(5)
    # made-up scores: group "hot" holds most rows and many ties at the cut
    rows = [("hot", float(rng.choice([9, 9, 9, 8, 7, 7, 6, 5, 5, 4])), i) for i in range(3000)]
    rows += [("cold", float(rng.randint(0, 20)), 10_000 + i) for i in range(40)]
    rows += [("tiny", 1.0, 20_000)]
    df = spark.createDataFrame(rows, "g string, v double, k int")
    got = sorted((r["g"], r["k"], r["rank"]) for r in top_ranked_with_ties(df, "g", "v", 10).collect())
    want = []
    for g in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == g]
        for _, v, k in members:
            rank = 1 + sum(1 for _, w, _ in members if w > v)
            if rank <= 10:
                want.append((g, k, rank))
    assert got == sorted(want)


def test_latest_by_orders_null_lowest_and_breaks_ties_by_later_fields(spark):
    from pyspark.sql import functions as F

    from quakelake.operators.versions import latest_by

    # made-up versions: (key, published, text) with NULL publication times and ties
    rows = [
        ("a", None, "z"), ("a", 5, "b"), ("a", 5, "c"), ("a", 3, "zz"),
        ("b", None, "x"), ("b", None, "y"),
        ("c", 1, None), ("c", 1, "a"),
    ]
    df = spark.createDataFrame(rows, "key string, published int, text string")
    got = {r["key"]: (r["published"], r["text"]) for r in
           latest_by(df, "key", [F.col("published"), F.col("text")], ["published", "text"]).collect()}

    def order(r):
        return (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "")

    want = {}
    for r in rows:
        if r[0] not in want or order(r) > order(want[r[0]]):
            want[r[0]] = r
    assert got == {k: (v[1], v[2]) for k, v in want.items()}
