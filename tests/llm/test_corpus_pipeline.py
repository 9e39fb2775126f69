"""Each stage of the corpus pipeline on small tables with odd rows, written and read again in between."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quakelake.llm.rows import tokenizer_file

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, `a.b: c` string, key string, row string"
NOTICE = "All made-up rights reserved by the Arbel Gazette."
ITEM = "Which town lies where the quiet Arbel meets the old stone mill road? It is the town of Lower Tarn."
CLEAN, COPIES, LEAK, POOR = range(300), range(1000, 1012), 2000, range(3000, 3100)


def made_up_documents() -> list[tuple[int | None, str | None]]:
    """Made-up prose, near copies of one text, a text with a benchmark item, texts of symbols, odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioustrnlmd") for _ in range(rng.randint(2, 9)))
    prose = lambda: " ".join(f"{' '.join(word() for _ in range(12))}." for _ in range(rng.randint(6, 20)))
    rows = [(i, f"{prose()}\n{NOTICE}\n{prose()}" if i < 20 else prose()) for i in CLEAN]
    copied = " ".join(prose() for _ in range(4)).split()
    rows += [(i, " ".join([*copied[:i % 40 + 5], word(), *copied[i % 40 + 5 :]])) for i in COPIES]
    rows += [(LEAK, f"{prose()} {ITEM} {prose()}")]
    rows += [(i, " ".join(f"{word()}$%#$%#" for _ in range(100))) for i in POOR]
    return [*rows, (None, prose()), (None, None), (4000, None), (4001, ""), (4002, " \n\n"), rows[50], rows[50], (4003, f"{prose()} " * 300)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with the made-up documents, labels of some of them and one benchmark item."""
    at = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None, "web", None if t is None else len(t), "x", "k", None) for i, t in made_up_documents()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{at}/documents.parquet")
    labels = [*((i, 1, 0) for i in CLEAN if i % 2), *((i, 0, 0) for i in POOR if i % 2), (None, 1, None), (5, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{at}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
    return at


def test_each_stage_does_its_part_and_keeps_the_rest(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
        assert docs.columns == columns
        kept.append({r["doc_id"]: r for r in docs.collect()})
    good, lines, unique, clean = kept
    assert len(good.keys() & set(POOR)) <= 5 and len(good.keys() & set(CLEAN)) >= 285
    assert lines.keys() == good.keys()
    assert not any(NOTICE in (r["text"] or "") for r in lines.values())
    assert all(r["n_chars"] == len(r["text"] or "") for r in lines.values() if r["text"])
    assert len(unique.keys() & set(COPIES)) == 1
    assert lines.keys() - unique.keys() <= {*COPIES}
    assert LEAK in unique and unique.keys() - clean.keys() == {LEAK}

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    digest = lambda text: hashlib.sha256(np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()).hexdigest()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id", "ids_sha256").collect()
    assert sorted(map(str, map(tuple, encoded))) == sorted(str((r["doc_id"], digest(r["text"]))) for r in docs.collect())


def test_a_run_applies_all_stages(spark, folder):
    found = corpus_pipeline.run(spark, folder).where(F.col("doc_id").isin(LEAK, *COPIES)).collect()
    assert len(found) == 1 and found[0]["doc_id"] in COPIES


def test_stages_take_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).isEmpty()
