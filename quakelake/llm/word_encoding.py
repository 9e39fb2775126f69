"""Encode texts to token ids by way of a table of distinct words, and back.

Spark splits texts into words.  Documents are taken in blocks of bounded size:
a block numbers its distinct words, and a document becomes the numbers of its
words in order.  Equal words of all blocks meet in one place, where each is
encoded once.  The ids then return to the blocks and join every position where
their word stands.  Decoding joins each id with its piece.  However often a
word is said, it moves between tasks only once for each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.byte_vocabulary import vocabulary
from quakelake.llm.rows import read_table, tokenizer_file

#: A word starts where white space follows another character.  No merge of a
#: byte-level vocabulary crosses such a place, so words can be encoded alone.
WORD_START = r"(?<=[^\s\x1c-\x1f\x85\p{Z}])(?=[ \n])"
#: Stands between the words of a list.  It can't occur in one: it holds a WORD_START.
BETWEEN = "\0 "
#: Follows the ids of each word in a list.
END = 2**32 - 1


def pack(values: np.ndarray) -> bytes:
    """32-bit integers, compressed with all first bytes first, then all second ones, and so on."""
    return zstandard.compress(values.astype("<u4").view("u1").reshape(-1, 4).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), "u1").reshape(4, -1).T).view("<u4").ravel()


def pack_words(words: Iterable[str]) -> bytes:
    return zstandard.compress(BETWEEN.join(words).encode())


def unpack_words(data: bytes) -> list[str]:
    return zstandard.decompress(data).decode().split(BETWEEN)


def number_words(docs: DataFrame, block_words: int) -> DataFrame:
    """Rows of up to 500 documents, and one row for each block with its distinct ``words`` in order.

    Documents are the ``numbers`` of their words, one after another, with the ``sizes`` of each.
    """
    kinds = {"block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.binary(), "numbers": pa.binary(), "words": pa.binary()}

    def row(**values: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([values.get(c)], kind) for c, kind in kinds.items()], names=list(kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, numbers, size = TaskContext.get().partitionId() << 32, {}, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                words = part["words"].cast(pa.list_(pa.string()))
                coded = words.flatten().dictionary_encode()
                own = np.array([numbers.setdefault(w, len(numbers)) for w in coded.dictionary.to_pylist()], "<u4")
                found = own[coded.indices.to_numpy()]
                sizes = words.value_lengths().to_numpy()
                yield row(block=block, doc_ids=part["doc_id"].to_pylist(), sizes=pack(sizes), numbers=pack(found))
                size += len(found)
                if size >= block_words:
                    yield row(block=block, words=pack_words(numbers))
                    block, numbers, size = block + 1, {}, 0
        if numbers:
            yield row(block=block, words=pack_words(numbers))

    words = F.split(F.coalesce("text", F.lit("")), WORD_START, -1)
    return docs.select("doc_id", words.alias("words")).mapInArrow(run, "block long, doc_ids array<long>, sizes binary, numbers binary, words binary")


def deal_words(numbered: DataFrame, shares: int) -> DataFrame:
    """The words of each block, dealt by value into ``shares``, with their numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.filter(batch["words"].is_valid())
            for block, joined in zip(lists["block"].to_pylist(), lists["words"].to_pylist(), strict=True):
                words = np.array(unpack_words(joined), object)
                share = np.array([crc32(w.encode()) % shares for w in words])
                order = np.argsort(share, kind="stable")
                parts = [x for x in np.split(order, np.cumsum(np.bincount(share))[:-1]) if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([share[x[0]] for x in parts], pa.int32()),
                        pa.array([block] * len(parts), pa.int64()),
                        pa.array([pack(x) for x in parts], pa.binary()),
                        pa.array([pack_words(words[x]) for x in parts], pa.binary()),
                    ],
                    names=["share", "block", "numbers", "words"],
                )

    return numbered.mapInArrow(run, "share int, block long, numbers binary, words binary")


def encode_words(dealt: DataFrame, tokenizer: str) -> DataFrame:
    """The ``ids`` of all words, each followed by END.  The table of a share holds every word of it once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, share, table = vocabulary(tokenizer).encode, None, {}
        for batch in batches:
            found = []
            for own, joined in zip(batch["share"].to_pylist(), batch["words"].to_pylist(), strict=True):
                if own != share:
                    share, table = own, {}
                words = unpack_words(joined)
                for word in words:
                    if word not in table:
                        table[word] = np.array([*encode(word), END], "<u4").tobytes()
                found.append(pack(np.frombuffer(b"".join([table[w] for w in words]), "<u4")))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["numbers"], pa.array(found, pa.binary())], names=["block", "numbers", "ids"])

    return dealt.repartition("share").sortWithinPartitions("share").mapInArrow(run, "block long, numbers binary, ids binary")


def ids_by_number(words: pa.Table) -> pa.ListArray:
    """The ids of each word of a block, in the order of the words' numbers."""
    numbers = np.concatenate([unpack(x) for x in words["numbers"].to_pylist()])
    ids = np.concatenate([unpack(x) for x in words["ids"].to_pylist()])
    ends = np.flatnonzero(ids == END) - np.arange(len(numbers))
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids[ids != END]))
    return lists.take(pa.array(np.argsort(numbers)))


def encode_texts(docs: DataFrame, tokenizer: str, block_words: int = 4_000_000, shares: int | None = None) -> DataFrame:
    """``doc_id``, the token ``ids`` (32-bit, little-endian) and the text ``decoded`` from them.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A NULL or empty
    text has no ids.  Repeated rows each give a row.  ``tokenizer`` is the path
    of a byte-level BPE file on every executor.

    ``docs`` should be a stored table: a lost task must find the same rows in
    the same order when it runs again.  A block ends once it has
    ``block_words`` words, and distinct words are dealt into ``shares`` (as many
    as the session has shuffle partitions); both bound what a task holds.
    """

    def join_ids(texts: pa.Table, words: pa.Table) -> pa.Table:
        pieces = pa.array(vocabulary(tokenizer).pieces, pa.large_binary())
        by_number, results = ids_by_number(words), []
        for row in texts.filter(texts["numbers"].is_valid()).select(["doc_ids", "sizes", "numbers"]).to_pylist():
            found = by_number.take(pa.array(unpack(row["numbers"])))
            ends = found.offsets.to_numpy()[np.cumsum([0, *unpack(row["sizes"])])]
            ids = found.values
            decoded = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(ids)), pa.scalar(b"", pieces.type))
            results.append(
                pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([x.tobytes() for x in np.split(ids.to_numpy(), ends[1:-1])], pa.binary()),
                        pa.array([x.decode("utf-8", "replace") for x in decoded.to_pylist()], pa.string()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )
            )
        return pa.Table.from_batches(results)

    shares = shares or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = number_words(docs, block_words).repartition("block")  # dealt once, read for its words and for its texts
    words = encode_words(deal_words(numbered, shares), tokenizer)
    return numbered.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(join_ids, "doc_id long, ids binary, decoded string")


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document, its ids, their number and digests of them and of the decoded text."""
    return encode_texts(docs, tokenizer).select(
        "doc_id",
        "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of every stored document with the 50k byte-level vocabulary."""
    docs = read_table(spark, data_dir, "documents")
    return encoding_digests(docs, tokenizer_file("byte_bpe_50k.json")).drop("ids")
