"""Group documents whose four-word shingles overlap by a Jaccard share of 0.8 or more.

Each text has a MinHash signature.  An inverted index lists the texts under
every value of every coordinate.  Two texts above the similarity agree in many
coordinates, so each text is posted only under its rarest values (its prefix),
and whoever meets there but agrees in too few coordinates is skipped.  Shingle
sets decide about the rest, unless the two texts are already in one group.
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

SHINGLE = 4
#: Lower-cases ASCII letters only.
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
SIGNED = "row long, doc_id long, key struct<a: bigint, b: bigint>, content binary, size long, signature array<long>"


def least_matches(similarity: float, coordinates: int, recall: float) -> int:
    """The most matching coordinates that pairs at ``similarity`` reach with probability ``recall``."""
    missed = 0.0
    for n in range(coordinates + 1):
        missed += math.comb(coordinates, n) * similarity**n * (1 - similarity) ** (coordinates - n)
        if missed > 1 - recall:
            if n:
                return n
            break
    raise ValueError("more coordinates are needed for this recall")


class Signer:
    """Shingle sets and MinHash signatures of texts; the same on every machine."""

    def __init__(self, coordinates: int):
        self.hashes: dict[bytes, int] = {}
        numbers = np.random.default_rng(12)
        self.factors, self.shifts = (numbers.integers(1, 1 << 63, (coordinates, 1), dtype=np.uint64) | np.uint64(1) for _ in range(2))
        self.powers = numbers.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)

    def word(self, word: bytes) -> int:
        value = self.hashes.get(word)
        if value is None:
            value = xxhash.xxh3_64_intdigest(word)
            if len(self.hashes) < 500_000:
                self.hashes[word] = value
        return value

    def shingles(self, text: str) -> np.ndarray:
        """Sorted 64-bit hashes of the runs of four words; fewer words are one run."""
        words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
        if not words:
            return np.empty(0, np.uint64)
        x = np.fromiter(map(self.word, words), np.uint64, len(words))
        n = min(SHINGLE, len(x))
        mixed = np.full(len(x) - n + 1, n, np.uint64)
        for i in range(n):
            mixed = (mixed ^ x[i : len(x) - n + 1 + i]) * self.powers[i]
            mixed ^= mixed >> np.uint64(31)
        return np.unique(mixed)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        low = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(shingles), 4096):
            mixed = shingles[i : i + 4096] * self.factors + self.shifts
            np.minimum(low, (mixed ^ (mixed >> np.uint64(32))).min(axis=1), out=low)
        return low.view(np.int64)


def signed(docs: DataFrame, coordinates: int) -> DataFrame:
    """A digest of the shingles of each row with ``row``, ``doc_id``, ``key`` and ``text``, their number and signature."""

    def start():
        signer = Signer(coordinates)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = list(map(signer.shingles, texts(batch["text"])))
            signatures = [signer.signature(s) if len(s) else [] for s in sets]
            return pa.RecordBatch.from_arrays(
                [
                    *batch.select(["row", "doc_id", "key"]).columns,
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array(list(map(len, sets)), pa.int64()),
                    pa.array(signatures, pa.list_(pa.int64())),
                ],
                names=["row", "doc_id", "key", "content", "size", "signature"],
            )

        return apply

    return map_texts(docs, SIGNED, start)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``row`` and the shingles of its ``text``."""

    def start():
        signer = Signer(1)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [signer.shingles(t).tobytes() for t in texts(batch["text"])]
            return pa.RecordBatch.from_arrays([batch["row"], pa.array(sets, pa.binary())], names=["row", "shingles"])

        return apply

    return map_texts(docs.select("row", "text"), "row long, shingles binary", start)


def prefixes(texts_signed: DataFrame, matches: int) -> DataFrame:
    """``row``, ``coordinate`` and ``value`` of the index entries that can lead to another text.

    A value that only one text has leads nowhere.  Of the others, each text
    leaves out its ``matches - 1`` most frequent ones: whoever agrees with it in
    ``matches`` coordinates also agrees in one of the rest, as all texts order
    values alike.
    """
    entries = texts_signed.select("row", F.posexplode("signature").alias("coordinate", "value"))
    # Stored first, the counts are an input of the join like any other, and Spark can split a frequent value.
    counts = materialise(entries.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1"), "value-counts")
    shared = entries.join(counts, ["coordinate", "value"]).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("n", "coordinate", "value"))).alias("held"))
    prefix = F.slice("held", 1, F.greatest(F.size("held") - (matches - 1), F.lit(0)))
    return shared.select("row", F.explode(prefix).alias("entry")).select("row", "entry.coordinate", "entry.value")


def overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many members each two sets have in common."""
    _, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))[count[member] > 1]
    member = (np.cumsum(count > 1) - 1)[member[count[member] > 1]]  # members of one set only are left out
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(member[-1]) + 1 if len(member) else 0, width):
        a, b = np.searchsorted(member, [low, low + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], member[a:b] - low] = 1
        common += held @ held.T
    return common.astype(np.int64)


def joined_texts(table: pa.Table, matches: int, percent: int) -> pa.Table:
    """For the texts that meet here, the smallest one each is connected to: ``node`` and ``root``.

    Pairs that agree in too few coordinates, or are known to be in one group,
    are skipped.  Texts with ``against`` were compared with each other
    elsewhere, and are only compared with the rest.
    """
    rows, against, known = (table[c].to_numpy() for c in ("row", "against", "known"))
    signatures = np.array(table["signature"].combine_chunks().flatten()).reshape(len(rows), -1)
    agree = np.zeros((len(rows), len(rows)), np.int16)
    for column in signatures.T:
        agree += column[:, None] == column
    near = (agree >= matches) & (known[:, None] != known) & ~(against[:, None] & against)
    left = np.flatnonzero(near.any(axis=1))
    group = np.unique(known, return_inverse=True)[1]
    root = np.arange(group.max() + 1)
    if len(left):
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"].take(pa.array(left))]
        sizes, common = np.array(list(map(len, sets))), overlaps(sets)
        a, b = np.nonzero(near[np.ix_(left, left)] & (100 * common >= percent * (sizes[:, None] + sizes - common)))
        a, b = group[left[a]], group[left[b]]
        before = None
        while before is None or (before != root).any():
            before = root.copy()
            np.minimum.at(root, root[a], before[b])
            root = root[root]
    lowest = np.full(len(root), np.iinfo(np.int64).max)
    np.minimum.at(lowest, root[group], rows)
    return pa.table({"node": rows, "root": lowest[root[group]]})


def _joined(meeting: DataFrame, held: DataFrame, keys: list[str], matches: int, percent: int) -> DataFrame:
    """Connections among the texts (``row``, ``against``, ``known``) that meet under the same ``keys``."""
    return (
        meeting.join(held, "row")
        .groupBy(*keys)
        .applyInArrow(lambda t: joined_texts(t, matches, percent), "node long, root long")
        .where("node <> root")
    )


def connected_texts(
    docs: DataFrame, heads: DataFrame, percent: int, matches: int, part_rows: int, part_shingles: int
) -> DataFrame:
    """``node`` and ``root``, the smallest text it is connected to, for all linked texts but the roots.

    ``heads`` has one row for each different set of shingles: ``row``, ``key``,
    ``size``, ``signature``.  Only texts that meet another one in the index are
    read again from ``docs`` (``key``, ``text``).  Lists of the index are compared
    whole, or in random parts where they are long.  Copies of one text find
    each other in the parts of their many lists.  Where a long list still holds
    several groups, all texts outside its largest group are then compared with
    the whole list, so no link is lost and no list costs more than it must.
    """
    bucket = ["coordinate", "value"]
    posted = prefixes(heads, matches).join(heads.select("row", "size"), "row")
    posted = materialise(posted, "index-entries")
    parts = F.ceil(F.greatest(F.col("n") / part_rows, F.col("shingles") / part_shingles))
    lists = (  # of lists with the same texts, one is enough
        posted.groupBy(*bucket)
        .agg(F.count("*").alias("n"), F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("row")).alias("members"), F.min("row").alias("low"), F.max("row").alias("high"))
        .where("n > 1")
        .groupBy("n", "shingles", "members", "low", "high")
        .agg(F.min(F.struct(*bucket)).alias("list"))
        .select("list.*", parts.alias("parts"))
    )
    lists = materialise(lists, "index-lists")
    met = posted.drop("size").join(lists, bucket)
    needed = heads.join(met.select("row").distinct(), "row")
    read = shingle_sets(docs.join(needed.select("row", "key"), "key")).dropDuplicates(["row"])
    held = materialise(read.join(needed.select("row", "signature"), "row"), "shingle-sets")
    part = F.pmod(F.xxhash64("row", *bucket), F.col("parts")).alias("part")
    alone = [F.lit(False).alias("against"), F.col("row").alias("known")]
    found = materialise(_joined(met.select("row", *bucket, part, *alone), held, [*bucket, "part"], matches, percent), "found-copies")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))

    long = materialise(
        met.where("parts > 1").join(groups, F.col("row") == F.col("node"), "left").select("row", *bucket, "parts", F.coalesce("root", "row").alias("known")), "long-lists"
    )
    in_group = long.groupBy(*bucket, "known").agg(F.count("*").alias("n"))
    largest = in_group.groupBy(*bucket).agg(F.max(F.struct("n", "known"))["known"].alias("largest"), F.sum("n").alias("n"), F.max("n").alias("most"))
    largest = materialise(largest.where("n > most"), "divided-lists")
    if largest.isEmpty():
        return groups
    divided = long.join(largest.select(*bucket, "largest", (F.col("n") - F.col("most")).alias("outside")), bucket)
    outside_parts = F.ceil(F.col("outside") / part_rows)
    outside = divided.where("known <> largest").select("row", *bucket, "known", F.pmod(F.xxhash64("row", F.lit(1)), outside_parts).alias("p"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("q"))
    others = divided.select("row", *bucket, "known", F.explode(F.sequence(F.lit(0).cast("long"), outside_parts - 1)).alias("p"), part.alias("q"))
    pairs = outside.withColumn("against", F.lit(False)).unionByName(others.withColumn("against", F.lit(True)))
    pairs = pairs.groupBy(*bucket, "p", "q", "row", "known").agg(F.min("against").alias("against"))
    more = _joined(pairs, held, [*bucket, "p", "q"], matches, percent).unionByName(found)
    return connected_components(more.select(F.col("node").alias("a"), F.col("root").alias("b")))


def copy_groups(
    docs: DataFrame, percent: int = 80, recall: float = 0.9999, coordinates: int = 16, part_rows: int = 500, part_shingles: int = 2_000_000
) -> DataFrame:
    """The group of every row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two rows are linked when their sets share at least ``percent`` of a hundred
    of all shingles in either; a group is what links connect, directly or over
    others.  ``component_id`` is its smallest ``doc_id``, and ``kept`` marks the
    row that has it.  A NULL text or one without words is linked to nothing.
    Repeated rows are copies, all of them ``kept`` if one is.  A NULL
    ``doc_id`` never names a group unless all its rows have none.

    Pairs at exactly the similarity are found with probability ``recall``, those
    above it more surely.  Lists of the index with more than ``part_rows``
    texts or ``part_shingles`` shingles are compared in parts.
    """
    matches = least_matches(percent / 100, coordinates, recall)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key(docs["doc_id"], docs["text"]).alias("key"), "text")
    sets = materialise(signed(keyed.withColumn("row", F.monotonically_increasing_id()), coordinates), "signed-texts")
    content = F.coalesce("content", F.col("row").cast("string").cast("binary")).alias("content")
    copies = sets.select("row", "doc_id", content).groupBy("content").agg(F.min("row").alias("node"), F.min("doc_id").alias("first"))
    copies = materialise(copies, "same-texts")
    heads = sets.where("content IS NOT NULL").join(copies.select("node"), F.col("row") == F.col("node")).select("row", "key", "size", "signature")
    roots = connected_texts(keyed.select("key", "text"), heads, percent, matches, part_rows, part_shingles)
    grouped = copies.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = materialise(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "group-names")
    named = materialise(grouped.join(named, "root").select("content", "component_id"), "text-groups")
    return sets.select("doc_id", F.col("size").alias("n_shingles"), content).join(named, "content").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def document_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every stored document belongs to."""
    return copy_groups(read_table(spark, data_dir, "documents"))
