"""Join documents whose five-word shingles overlap by a Jaccard share of 0.8 or more.

MinHash signatures are cut into bands; documents that agree on a band meet in
its bucket, and their full shingle sets decide.  Copies (equal shingle sets)
are reduced to one representative first.  Links are counted where they are
found and never written out as pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.rows import map_texts, read_table, row_key, texts
from quakelake.operators.components import connected_components
from quakelake.sources.workspace import materialise

SHINGLE = 5
SIGNED = "row long, doc_id long, key struct<a: bigint, b: bigint>, content binary, size long, shingles binary, bands array<bigint>"


def choose_bands(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows per band that find pairs at ``similarity`` with probability ``recall``.

    Takes the longest rows, so the fewest chance meetings, that ``hashes``
    hash functions allow.
    """
    best = None
    for rows in range(1, hashes + 1):
        miss = 1 - similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(miss)) if miss else 1
        if bands * rows <= hashes:
            best = bands, rows
    if not best:
        raise ValueError("more hash functions are needed for this recall")
    return best


class Words(dict):
    """A 64-bit hash of each word, remembered while there is room."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(self) < 500_000:
            self[word] = value
        return value


class Signer:
    """Shingle sets and band hashes of texts; the same on every machine."""

    def __init__(self, bands: int, rows: int):
        self.words, self.bands, self.rows = Words(), bands, rows
        numbers = np.random.default_rng(7)
        self.factors = numbers.integers(1, 1 << 32, bands * rows, dtype=np.uint32)[:, None] | np.uint32(1)
        self.shifts = numbers.integers(0, 1 << 32, bands * rows, dtype=np.uint32)[:, None]
        self.powers = numbers.integers(1, 1 << 63, max(rows, SHINGLE), dtype=np.uint64) | np.uint64(1)

    def shingles(self, text: str) -> np.ndarray:
        """Sorted 32-bit hashes of runs of five words; a shorter text is one run."""
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint32)
        x = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        n = min(SHINGLE, len(x))
        mixed = sum(x[i : len(x) - n + 1 + i] * self.powers[i] for i in range(n))
        return np.unique(((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32))

    def band_hashes(self, shingles: np.ndarray) -> np.ndarray:
        low = np.full(self.bands * self.rows, 0xFFFFFFFF, np.uint32)
        for i in range(0, len(shingles), 2048):
            np.minimum(low, (shingles[i : i + 2048] * self.factors + self.shifts).min(axis=1), out=low)
        return (low.reshape(self.bands, self.rows).astype(np.uint64) * self.powers[: self.rows]).sum(axis=1).view(np.int64)


def signed(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Shingles, a digest of them and band hashes of each row with ``row``, ``doc_id``, ``key``, ``text``."""

    def start():
        signer = Signer(bands, rows)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = list(map(signer.shingles, texts(batch["text"])))
            hashes = [signer.band_hashes(s) for s in sets]
            flat = np.concatenate(hashes) if hashes else np.empty(0, np.int64)
            return pa.RecordBatch.from_arrays(
                [
                    *batch.select(["row", "doc_id", "key"]).columns,
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array(list(map(len, sets)), pa.int64()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * bands, pa.array(flat, pa.int64())),
                ],
                names=["row", "doc_id", "key", "content", "size", "shingles", "bands"],
            )

        return apply

    return map_texts(docs, SIGNED, start)


def linked(table: pa.Table, similarity: float) -> pa.Table:
    """Links within one bucket, or between two parts of it: ``node``, ``links``, ``root``.

    Overlaps of all sets come from one matrix product over the shingles that
    two sets or more share.  A pair that also meets in an earlier band is
    counted there.  ``root`` is the smallest node reached from each node here.
    """
    sets = [np.frombuffer(s.as_py(), np.uint32) for s in table["shingles"].combine_chunks()]
    nodes, copies, parts = (table[c].to_numpy() for c in ("node", "copies", "part"))
    band, sizes = table["band"][0].as_py(), np.array(list(map(len, sets)))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = np.repeat(np.arange(len(sets)), sizes)[count[column] > 1], column[count[column] > 1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, (_, column) = owner[order], np.unique(column[order], return_inverse=True)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):  # a slice of shingles at a time
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        shared += held @ held.T
    near = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(near, False)
    if parts.min() != parts.max():
        near &= parts[:, None] != parts
    bands = np.array(table["bands"].combine_chunks().flatten()).reshape(len(sets), -1)
    a, b = np.nonzero(near)
    first = ~(bands[a, :band] == bands[b, :band]).any(axis=1)
    links = np.bincount(a[first], copies[b[first]], len(sets)).astype(np.int64)
    root = nodes.copy()
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, before[b])
        if (before == root).all():
            break
    some = near.any(axis=1)
    return pa.table({"node": nodes[some], "links": links[some], "root": root[some]})


def near_duplicate_classes(
    docs: DataFrame,
    similarity: float = 0.8,
    recall: float = 0.999,
    hashes: int = 128,
    part_rows: int = 512,
    part_shingles: int = 4_000_000,
) -> DataFrame:
    """The class of every row of ``docs``: ``doc_id``, ``key``, ``class_id``, ``links``, ``keep``.

    Rows are linked when their shingle sets have at least the ``similarity``;
    a class is what links connect, directly or over others.  ``class_id`` is
    its smallest ``doc_id``, ``links`` the number of rows that a row is linked
    to, and ``keep`` marks the row with the smallest ``doc_id`` (then key) of
    each class.  A NULL text or one without words is linked to nothing and is
    its own class.  Repeated rows are copies; all of them carry ``keep``.

    Buckets of more than ``part_rows`` different sets, or of more than
    ``part_shingles`` shingles in all, are compared part by part, each pair of
    parts in a group of its own.
    """
    bands, rows = choose_bands(similarity, recall, hashes)
    keyed = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), row_key(docs["doc_id"], docs["text"]).alias("key"), "text"
    )
    sets = materialise(signed(keyed, bands, rows), "shingles")
    member = F.coalesce("content", F.col("row").cast("string").cast("binary")).alias("content")
    copies = sets.select("row", "doc_id", "key", member).groupBy("content").agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")).alias("first")
    )
    copies = materialise(copies, "copies")

    # Buckets with two sets or more; of those with the same members, the first band's.
    heads = sets.where("content IS NOT NULL").select("row", "size", "bands").join(copies.select(F.col("node").alias("row"), "copies"), "row")
    spread = heads.select("row", "size", F.posexplode("bands").alias("band", "hash"))
    parts = F.least("n", F.ceil(F.greatest(F.col("n") / part_rows, F.col("size") / part_shingles)))
    buckets = (
        spread.groupBy("band", "hash")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("row")).alias("members"), F.min("row").alias("low"), F.max("row").alias("high"))
        .where("n > 1")
        .groupBy("n", "size", "members", "low", "high")
        .agg(F.min(F.struct("band", "hash")).alias("bucket"))
        .select("bucket.band", "bucket.hash", parts.alias("parts"))
    )
    met = materialise(spread.drop("size").join(buckets, ["band", "hash"]), "buckets")
    needed = met.select("row").distinct().join(copies.select(F.col("node").alias("row"), "copies"), "row")
    held = sets.select("row", "shingles", "bands").join(needed, "row")
    part = F.pmod(F.xxhash64("row", F.lit(3)), F.col("parts"))
    pairs = met.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    found = (
        pairs.select("band", "hash", "part", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "row")
        .join(held, "row")
        .withColumnRenamed("row", "node")
        .groupBy("band", "hash", "p", "q")
        .applyInArrow(lambda t: linked(t, similarity), "node long, links long, root long")
    )
    found = materialise(found, "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = (
        copies.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    first = grouped.groupBy("root").agg(F.min("first").alias("head"))
    classes = grouped.join(first, "root").select(
        "content", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return sets.select("doc_id", "key", member).join(classes, "content").select(
        "doc_id", "key", F.col("head.doc_id").alias("class_id"), "links", (F.col("key") == F.col("head.key")).alias("keep")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class of near duplicates, with all columns of ``docs``."""
    kept = near_duplicate_classes(docs).where("keep").select(F.col("key").alias("head")).distinct()
    rows = docs.select(F.struct("*").alias("row"), row_key(docs["doc_id"], docs["text"]).alias("key"))
    return rows.join(kept, F.col("key") == F.col("head")).dropDuplicates(["key"]).select("row.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every stored document and its number of links."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs).select("doc_id", "class_id", "links")
