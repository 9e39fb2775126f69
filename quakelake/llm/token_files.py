"""Write token ids to flat binary files that a training job can memory-map.

A data set is a folder of shards in ascending ``doc_id`` order.  A shard has
three flat little-endian files: ``.tokens`` (unsigned 16-bit ids, or 32-bit for
vocabularies over 65,536), ``.offsets`` (64-bit, where each document starts
within the shard, and the end) and ``.docs`` (64-bit document ids).  The index
table beside them gives each shard's base, the number of tokens before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.llm.byte_vocabulary import vocabulary
from quakelake.llm.rows import read_table, texts, tokenizer_file
from quakelake.llm.word_table import CachedEncoder
from quakelake.sources.tables import publish
from quakelake.sources.workspace import fresh_dir

#: Stands for a NULL doc_id in the files.
NO_ID = np.iinfo(np.int64).min
SHARDS = "shard int, file string, width int, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` into the new folder ``folder`` and return its index of shards.

    Needs ``doc_id`` and ``text``.  Every document ends with ``end_id``; a NULL
    or empty text is that id alone.  A NULL ``doc_id`` comes first, equal ids
    are in the order of their texts.  A table without rows gives an index
    without rows.  A task that runs again writes new files, and only those of
    the attempt that counted are in the index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer)
        width = 2 if words.size <= 1 << 16 else 4
        encode = CachedEncoder(words, f"<u{width}")
        end = np.array([end_id], f"<u{width}").tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        name, ids, ends = uuid.uuid4().hex, [], [0]
        store.create_dir(root)
        with store.open_output_stream(f"{root}/{name}.tokens") as out:
            for batch in batches:
                ids += batch["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_pylist()
                for text in texts(batch["text"]):
                    tokens = encode(text) + end
                    out.write(tokens)
                    ends.append(ends[-1] + len(tokens) // width)
        for kind, values in (("offsets", ends), ("docs", ids)):
            with store.open_output_stream(f"{root}/{name}.{kind}") as out:
                out.write(np.array(values, "<i8").tobytes())
        if ids:
            shard = [TaskContext.get().partitionId(), name, width, len(ids), ends[-1]]
            kinds = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(shard, kinds, strict=True)],
                names=["shard", "file", "width", "n_docs", "n_tokens"],
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = publish(ordered.mapInArrow(write, SHARDS), f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = written.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return publish(based, f"{folder}/index")


def flat_file(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The values of a flat file, memory-mapped where the store is a mounted folder."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder of token files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the tokens of all documents before it; the checksum is
    that of the ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            path = f"{root}/{shard['file']}"
            tokens = flat_file(store, f"{path}.tokens", f"<u{shard['width']}")
            offsets, ids = flat_file(store, f"{path}.offsets", "<i8"), flat_file(store, f"{path}.docs", "<i8")
            sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64(), mask=np.asarray(ids == NO_ID)),
                    pa.array(offsets[:-1] + shard["base"], pa.int64()),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    index = spark.read.parquet(f"{folder}/index")
    return index.repartition(max(1, index.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every stored document into token files and read their digests back."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, folder)
