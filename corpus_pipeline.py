"""Prepare a corpus for training: from stored documents to token ids.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before kept and the data folder, and returns the documents it
keeps with the same columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakelake.llm import decontamination, line_dedup, near_duplicates, quality_classifier, word_encoding
from quakelake.llm.rows import read_table, tokenizer_file
from quakelake.sources.workspace import materialise


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the stored labels."""
    return quality_classifier.keep_good(spark, docs, read_table(spark, data_dir, "labels"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    return line_dedup.without_common_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the stored benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with digests of them and of the text decoded again."""
    return word_encoding.encoding_digests(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("word encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each result written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
