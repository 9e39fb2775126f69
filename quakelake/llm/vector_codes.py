"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Vectors are cut into equal parts, and each part position learns a codebook of
typical parts by rounds of assigning and averaging.  The parts of a block of
vectors are kept in a tree of balls (see ``metric_trees``), built once and
used by every round, so most points are counted ball by ball.  Only codebooks
and sums per entry pass through Spark's driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from quakelake.llm.metric_trees import anchor_tree, assign, node_type
from quakelake.llm.rows import map_texts, read_table
from quakelake.sources.workspace import materialise

#: Components become whole multiples of one in this.
STEPS = 4096
#: Largest whole number a component becomes; keeps all sums within 64 bits.
LARGEST = 1 << 25
SUMS = "part int, entry int, position int, total long"


def whole_numbers(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of integers, ``floor(STEPS * x)``."""
    flat = np.asarray(vectors.flatten(), np.float64).reshape(-1, width)
    return np.clip(np.floor(flat * STEPS), -LARGEST, LARGEST).astype(np.int64)


def vector_blocks(vectors: DataFrame, width: int, parts: int, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors: ids, labels, components and a tree for each part."""
    schema = StructType().add("ids", ArrayType(vectors.schema["vec_id"].dataType)).add("labels", ArrayType(vectors.schema["label"].dataType))
    schema = schema.add("components", "binary").add("orders", ArrayType(BinaryType())).add("trees", ArrayType(BinaryType()))

    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            numbers = whole_numbers(batch["embedding"], width)
            trees = [anchor_tree(p) for p in np.split(numbers, parts, axis=1)]
            whole = pa.array([0, batch.num_rows], pa.int32())
            return pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(whole, batch["vec_id"]),
                    pa.ListArray.from_arrays(whole, batch["label"]),
                    pa.array([numbers.astype("<i4").tobytes()], pa.binary()),
                    pa.array([[order.tobytes() for order, _ in trees]], pa.list_(pa.binary())),
                    pa.array([[nodes.tobytes() for _, nodes in trees]], pa.list_(pa.binary())),
                ],
                names=schema.names,
            )

        return apply

    return map_texts(vectors, schema, start, rows)


def _assigned(block: dict, codebooks: np.ndarray):
    """For each part of a block its points, their nearest entries, and counts and sums by entry."""
    parts, _, width = codebooks.shape
    numbers = np.frombuffer(block["components"], "<i4").reshape(-1, parts, width).astype(np.int64)
    for part in range(parts):
        order, nodes = np.frombuffer(block["orders"][part], "<i4"), np.frombuffer(block["trees"][part], node_type(width))
        points = numbers[order, part]
        yield part, order, points, *assign(points, nodes, codebooks[part])


def entry_sums(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Per part, entry and position the sum of the components assigned; position -1 has their number."""
    parts, entries, width = codebooks.shape
    part, entry, position = (x.ravel() for x in np.indices((parts, entries, width + 1)))

    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            total = np.zeros((parts, entries, width + 1), np.int64)
            for block in batch.to_pylist():
                for k, _, _, _, counts, sums in _assigned(block, codebooks):
                    total[k] += np.column_stack([counts, sums])
            columns = [part.astype("i4"), entry.astype("i4"), position.astype("i4") - 1, total.ravel()]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["part", "entry", "position", "total"])

        return apply

    sums = map_texts(blocks.select("components", "orders", "trees"), SUMS, start, 1)
    return sums.groupBy("part", "entry", "position").agg(F.sum("total").alias("total"))


def learn_codebooks(blocks: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` of assigning and averaging; unused entries stay."""
    for _ in range(rounds):
        found = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for part, entry, position, total in entry_sums(blocks, codebooks).collect():
            found[part, entry, position + 1] = total
        used = found[..., :1]
        codebooks = np.where(used > 0, found[..., 1:] // np.maximum(used, 1), codebooks)
    return codebooks


def codes(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector in the blocks."""
    fields = blocks.schema
    schema = StructType().add("vec_id", fields["ids"].dataType.elementType).add("label", fields["labels"].dataType.elementType)
    schema = schema.add("code", "string").add("error", "long")

    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, labels = batch["ids"].flatten(), batch["labels"].flatten()
            error, code = np.zeros(len(ids), np.int64), np.zeros((len(ids), len(codebooks)), np.uint8)
            for part, order, points, nearest, _, _ in _assigned(batch.select(["components", "orders", "trees"]).to_pylist()[0], codebooks):
                code[order, part] = nearest
                error[order] += ((points - codebooks[part][nearest]) ** 2).sum(axis=1)
            return pa.RecordBatch.from_arrays([ids, labels, pa.array([c.tobytes().hex() for c in code], pa.string()), pa.array(error)], names=schema.names)

        return apply

    return map_texts(blocks, schema, start, 1)


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, block_rows: int = 5_000
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that turn codes back into vectors.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  A codebook starts as the parts of the vectors with the smallest
    ids.  Codes have two hex digits for each part; ``error`` is the squared
    distance between a vector and what its code stands for.

    Vectors that are NULL or hold a NULL or non-finite component are left out,
    and so are those of another length than the first vector.  Repeated rows
    are coded each.  Components beyond ``LARGEST / STEPS`` count as that.
    Without vectors, there are no codes and the codebooks are empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select("vec_id", "embedding", "label").where(F.col("embedding").isNotNull() & finite)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(1).collect()
    width = len(first[0]["embedding"]) if first else parts
    if width % parts or not width:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("embedding") == width)
    begin = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
    if not begin.num_rows:
        schema = StructType([rows.schema["vec_id"], rows.schema["label"]]).add("code", "string").add("error", "long")
        return rows.sparkSession.createDataFrame([], schema), np.empty((parts, 0, width // parts), np.int64)
    codebooks = whole_numbers(begin["embedding"].combine_chunks(), width).reshape(-1, parts, width // parts).swapaxes(0, 1)
    blocks = materialise(vector_blocks(rows, width, parts, block_rows), "vector-blocks")
    codebooks = learn_codebooks(blocks, codebooks, rounds)
    return codes(blocks, codebooks), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every stored embedding, its error, and the error of all vectors with its label."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = materialise(coded, "vector-codes")
    # Stored first, the sums are an input of the join like any other, and Spark can split a frequent label.
    by_label = materialise(coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
