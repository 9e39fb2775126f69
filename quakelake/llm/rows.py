"""Helpers the text operators share: reading tables, row keys, Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The white space that separates words and surrounds lines.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def row_key(doc_id: Column, text: Column) -> Column:
    """A 128-bit key of a document row that is never NULL.

    Joins on it keep rows apart that share a ``doc_id`` but not a text, and
    match rows whose ``doc_id`` or text is NULL.  Rows equal in both get the
    same key, and every operator gives equal rows equal results.
    """
    return F.struct(
        F.xxhash64(doc_id, text).alias("a"), F.xxhash64(F.lit(1), text, doc_id).alias("b")
    )


def map_texts(
    docs: DataFrame,
    schema: str | StructType,
    rows_of: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
    at_once: int = 500,
) -> DataFrame:
    """Apply a function to Arrow batches of ``docs``, set up once per task.

    It gets ``at_once`` rows at a time, which bounds what it holds in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = rows_of()
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                yield apply(batch.slice(start, at_once))

    return docs.mapInArrow(run, schema)


def texts(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow column one at a time, NULL as the empty text."""
    for value in column:
        yield value.as_py() or ""
