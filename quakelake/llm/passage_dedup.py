"""Find passages that documents repeat from earlier ones, word for word or with small changes.

Documents share seeds: runs of five words, thinned out by minimisers.  A rare
seed is matched with all its earlier places.  A frequent one is matched with
its first place in the corpus only, so a passage in many documents costs each
of them one set of matches.  Where the first places of neighbouring seeds lie
apart, no earlier text need hold the whole passage, so all runs of full passage
length are matched there too, each with its own first place.  Matches in the
same order on both sides are chained, with a cost for gaps, through a Fenwick
tree.  Of chains over the same words, the one with most matches is aligned word
by word, past changed words at both ends, and the longest stretches with enough
equal words are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.near_duplicates import Words
from quakelake.llm.rows import map_texts, read_table, row_key, texts
from quakelake.sources.tables import publish
from quakelake.sources.workspace import fresh_dir, materialise, remove_own

SEED, WINDOW = 5, 5
#: Words have places on one line through the corpus.  A document starts at a
#: multiple of UNIT and takes as many units as it needs; a task has its own part.
UNIT, PART = 1 << 17, 1 << 43
#: Words beyond a chain's ends that the alignment may add on either side.
MARGIN = 64
#: Largest gap within a chain; documents lie farther apart on the line.
MAX_GAP = 40
#: Seeds with up to so many places are matched with all earlier ones.
RARE = 8
CHAINS = "start long, begin long, end long, source_begin long, source_end long, anchors array<bigint>"
POWERS = np.random.default_rng(11).integers(1, 1 << 63, SEED, dtype=np.uint64) | np.uint64(1)


def word_codes(text: str, words: Words) -> np.ndarray:
    split = text.lower().split()
    return np.fromiter(map(words.__getitem__, split), np.uint64, len(split))


def seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the smallest of every five neighbouring runs of five words."""
    n = len(codes) - SEED + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    runs = sum(codes[i : i + n] * POWERS[i] for i in range(SEED))
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0x94D049BB133111EB)
    width = min(WINDOW, n)
    low = runs[: n - width + 1].copy()
    for i in range(1, width):
        np.minimum(low, runs[i : i + len(low)], out=low)
    chosen = np.zeros(n, bool)
    for i in range(width):
        chosen[i : i + len(low)] |= runs[i : i + len(low)] == low
    same = np.r_[False, runs[1:] == runs[:-1]]  # a word said over and over needs fewer seeds
    since = np.arange(n) - np.maximum.accumulate(np.where(same, 0, np.arange(n)))
    chosen &= since % WINDOW == 0
    at = np.flatnonzero(chosen)
    return runs[at].view(np.int64), at


def chain(at: list[int], source: list[int], cost: float = 0.1, max_gap: int = MAX_GAP) -> list[list[int]]:
    """Split matches, sorted by ``at``, into chains that rise on both sides.

    A match earns its five words and pays ``cost`` for each word skipped on
    either side.  The cost is a sum over both ends of a gap, so the best
    predecessor is a maximum over all smaller source places, which a Fenwick
    tree keeps.  Chains are cut at gaps over ``max_gap`` words.
    """
    rank = {s: i + 1 for i, s in enumerate(sorted(set(source)))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    base_at, base_source = at[0], min(source)
    score, before = [0.0] * len(at), [-1] * len(at)
    for i, (x, y) in enumerate(zip(at, source, strict=True)):
        toll = cost * (x - base_at + y - base_source)
        k, best = rank[y] - 1, (0.0, -1)
        while k:
            best = max(best, tree[k])
            k &= k - 1
        gain = best[0] - toll if best[1] >= 0 else 0.0
        score[i], before[i] = SEED + max(0.0, gain), best[1] if gain > 0 else -1
        k, entry = rank[y], (score[i] + toll, i)
        while k < len(tree):
            tree[k] = max(tree[k], entry)
            k += k & -k
    chains, used = [], [False] * len(at)
    for i in sorted(range(len(at)), key=score.__getitem__, reverse=True):
        path: list[int] = []
        while i >= 0 and not used[i]:
            if path and max(at[path[-1]] - at[i], source[path[-1]] - source[i]) > max_gap:
                chains.append(path[::-1])
                path = []
            used[i] = True
            path.append(i)
            i = before[i]
        if path:
            chains.append(path[::-1])
    return chains


def outward(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Equal blocks of two texts from their start on, to the last end at which most words are equal."""
    x, y = a[:MARGIN].tolist(), b[:MARGIN].tolist()
    blocks = [(m.a, m.b, m.size) for m in SequenceMatcher(None, x, y, autojunk=False).get_matching_blocks() if m.size]
    equal, kept = 0, 0
    for n, (i, j, size) in enumerate(blocks, 1):
        equal += size
        if 2 * equal > max(i, j) + size:
            kept = n
    return blocks[:kept]


def align(a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Equal blocks, as places in ``a`` and ``b`` and words, around chained matches.

    Equal words run on from each match; what lies between two runs is compared
    on its own.  Both ends run on past changed words.
    """

    def run(x: np.ndarray, y: np.ndarray) -> int:
        n = min(len(x), len(y))
        other = np.flatnonzero(x[:n] != y[:n])
        return int(other[0]) if len(other) else n

    i, j = anchors[0]
    back = run(a[:i][::-1], b[:j][::-1])
    begin, source_begin = i - back, j - back
    blocks = [(begin - x - n, source_begin - y - n, n) for x, y, n in outward(a[:begin][::-1], b[:source_begin][::-1])][::-1]
    blocks += [(begin, source_begin, back)] if back else []
    for x, y in anchors:
        if x < i or y < j:
            continue
        if x > i and y > j:
            gap = SequenceMatcher(None, a[i:x].tolist(), b[j:y].tolist(), autojunk=False)
            blocks += [(i + m.a, j + m.b, m.size) for m in gap.get_matching_blocks() if m.size]
        length = run(a[x:], b[y:])
        blocks.append((x, y, length))
        i, j = x + length, y + length
    return blocks + [(i + x, j + y, n) for x, y, n in outward(a[i:], b[j:])]


def passages(blocks: list[tuple[int, int, int]], min_words: int, equal_share: float) -> list[tuple[int, int, int, int, float]]:
    """The longest stretch of blocks with enough equal words, then those beside it.

    Gives ends in both texts and the equal share of each.
    """
    found, left = [], [np.array(blocks).reshape(-1, 3)]
    while left:
        part = left.pop()
        if not len(part):
            continue
        (x, y, size), best = part.T, None
        ends, source_ends, equal = x + size, y + size, np.cumsum(size)
        for s in range(len(part)):
            if ends[-1] - x[s] < (best[0] + 1 if best else min_words):
                break
            share = (equal[s:] - equal[s] + size[s]) / np.maximum(ends[s:] - x[s], source_ends[s:] - y[s])
            enough = np.flatnonzero(share >= equal_share)
            if len(enough) and ends[s + enough[-1]] - x[s] >= (best[0] + 1 if best else min_words):
                e = s + int(enough[-1])
                best = int(ends[e] - x[s]), s, e, float(share[e - s])
        if best:
            _, s, e, share = best
            found.append((int(x[s]), int(ends[e]), int(y[s]), int(source_ends[e]), share))
            left += [part[:s], part[e + 1 :]]
    return found


def mark_seeds(docs: DataFrame) -> DataFrame:
    """Place on the line, number of words and seeds of each row with ``doc_id``, ``key``, ``text``."""

    def start():
        words, free = Words(), [TaskContext.get().partitionId() * PART]

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            starts, sizes, hashes, places = [], [], [], []
            for text in texts(batch["text"]):
                codes = word_codes(text, words)
                found, at = seeds(codes)
                starts.append(free[0])
                sizes.append(len(codes))
                hashes.append(found)
                places.append(at + free[0])
                free[0] += ((len(codes) + MAX_GAP) // UNIT + 1) * UNIT
            ends = pa.array(np.cumsum([0, *map(len, hashes)]), pa.int32())
            flat = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["key"], pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, flat(hashes)), pa.ListArray.from_arrays(ends, flat(places))],
                names=["doc_id", "key", "start", "n_words", "hashes", "places"],
            )

        return apply

    return map_texts(docs, "doc_id long, key struct<a: bigint, b: bigint>, start long, n_words long, hashes array<bigint>, places array<bigint>", start)


def unsettled(places: np.ndarray, first: np.ndarray, n_words: int, length: int) -> np.ndarray:
    """Which runs of ``length`` words of a text may repeat one that its seeds don't lead to.

    ``places`` are those of all seeds that occur more than once.  A run with
    another seed is new.  One amid seeds whose first places follow each other as
    they do here is held whole by the text that has these places.
    """
    n = n_words - length + 1
    if n < 1:
        return np.zeros(0, bool)

    def starts(apart: np.ndarray, reach: int) -> np.ndarray:
        """Run starts within stretches of seeds, which end where ``apart`` says and reach further."""
        cuts = np.flatnonzero(apart) + 1
        low = np.maximum(places[np.r_[0, cuts]] - reach, 0)
        high = np.minimum(places[np.r_[cuts, len(places)] - 1] + SEED + reach, n_words) - length + 1
        fits = high > low
        edges = np.zeros(n + 1, np.int64)
        np.add.at(edges, low[fits], 1)
        np.add.at(edges, high[fits], -1)
        return np.cumsum(edges[:n]) > 0

    steps = np.diff(places)
    return starts(steps > 2 * WINDOW, 2 * WINDOW) & ~starts((steps > SEED) | (np.diff(first) != steps), 0)


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, built from runs of doubling length."""

    def joined(by: int, step: int) -> np.ndarray:
        mixed = hashes[: len(hashes) - by] * POWERS[0] + (hashes[by:] ^ np.uint64(step)) * POWERS[1]
        return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)

    hashes, size = codes, 1
    while 2 * size <= length:
        hashes, size = joined(size, size), 2 * size
    return (joined(length - size, length) if size < length else hashes).view(np.int64)


def spread(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Which runs to keep so that runs repeated within their own length still cover all their words."""
    order = np.lexsort((at, hashes))
    close = (hashes[order][1:] == hashes[order][:-1]) & (np.diff(at[order]) < length)
    kept = np.ones(len(at), bool)
    last = 0
    for i in np.flatnonzero(close) + 1:
        if not close[i - 2] or i == 1:
            last = at[order[i - 1]]
        if at[order[i]] - last >= length or i == len(close) or not close[i]:
            last = at[order[i]]
        else:
            kept[order[i]] = False
    return kept


def whole_runs(matches: DataFrame, marked: DataFrame, keyed: DataFrame, length: int) -> DataFrame:
    """Runs of ``length`` words with their first places, where seeds alone don't settle them."""

    def find():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            starts, spans = [], []
            for start, n_words, found in zip(batch["start"].to_pylist(), batch["n_words"].to_pylist(), batch["matches"], strict=True):
                place, first = (np.array(found.values.field(c)) for c in ("place", "first"))
                order = np.argsort(place)
                open_runs = unsettled(place[order] - start, first[order], n_words, length)
                if open_runs.any():
                    starts.append(start)
                    spans.append(np.flatnonzero(np.diff(np.r_[False, open_runs, False])).tolist())
            return pa.RecordBatch.from_arrays(
                [pa.array(starts, pa.int64()), pa.array(spans, pa.list_(pa.int64()))], names=["start", "spans"]
            )

        return apply

    def hashed():
        words = Words()

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            starts, hashes, places = ([np.empty(0, np.int64)] for _ in range(3))
            for start, spans, text in zip(batch["start"].to_pylist(), batch["spans"].to_pylist(), texts(batch["text"]), strict=True):
                at = np.concatenate([np.arange(*x) for x in zip(spans[::2], spans[1::2], strict=True)])
                found = run_hashes(word_codes(text, words), length)[at]
                kept = spread(found, at, length)
                hashes.append(found[kept])
                places.append(at[kept] + start)
                starts.append(np.full(len(places[-1]), start))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (starts, hashes, places)], names=["start", "hash", "place"])

        return apply

    spans = map_texts(matches, "start long, spans array<bigint>", find).join(marked.select("start", "key"), "start")
    # Equal rows share a key; each text is taken once for each of them.
    asked = spans.join(keyed.select("key", "text").dropDuplicates(["key"]), "key").select("start", "spans", "text")
    return materialise(map_texts(asked, "start long, hash long, place long", hashed), "runs")


def first_places(found: DataFrame) -> DataFrame:
    """Each place of a ``hash`` that occurs more than once, with the hash's first place."""
    first = found.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Stored first, they are an input of the join like any other, and Spark can split a frequent hash.
    return found.join(materialise(first, "first-places"), "hash")


def other_places(found: DataFrame) -> DataFrame:
    """Per document, the matches of its rare seeds with earlier places other than the first."""
    rare = found.where(F.col("n") <= RARE).groupBy("hash").agg(F.collect_list(F.struct("start", "place")).alias("held"), F.min("place").alias("first"))
    pairs = rare.select("held", "first", F.explode("held").alias("here")).select("here.start", "here.place", "first", F.explode("held.place").alias("other"))
    pairs = pairs.where("other < place AND other > first")
    return pairs.groupBy("start").agg(F.collect_list(F.struct("place", F.col("other").alias("first"))).alias("others"))


def run_anchors(place: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Seed-sized matches that stand for matched runs of ``length`` words, close enough to be chained."""
    order = np.lexsort((place, place - first))
    place, first = place[order], first[order]
    cuts = np.flatnonzero((np.diff(place) != 1) | (np.diff(first) != 1)) + 1
    at, shift = [], []
    for low, high in zip(np.r_[0, cuts], np.r_[cuts, len(place)] - 1, strict=True):
        end = place[high] + length - SEED
        at.append(np.r_[np.arange(place[low], end, 4 * SEED), end])
        shift.append(np.full(len(at[-1]), first[low] - place[low]))
    at = np.concatenate(at)
    return at, at + np.concatenate(shift)


def echoes(place: np.ndarray, first: np.ndarray, runs: np.ndarray, length: int) -> np.ndarray:
    """Seeds said again within ``length`` words, where matched runs cover them: they would mislead a chain."""
    order = np.lexsort((place, first))
    again = np.zeros(len(place), bool)
    again[order[1:]] = (np.diff(first[order]) == 0) & (np.diff(place[order]) < length)
    before = np.searchsorted(runs, place, "right") - 1
    return again & (before >= 0) & (place - runs[before] < length)


def leading(chains: list[tuple]) -> list[tuple]:
    """Chains of one document without those whose words another chain with more matches covers."""
    kept: list[tuple] = []
    for c in sorted(chains, key=lambda c: (-len(c[5]), c[3])):
        if not any(min(c[2], k[2]) - max(c[1], k[1]) >= 0.9 * (c[2] - c[1]) for k in kept):
            kept.append(c)
    return kept


def by_source(place: np.ndarray, first: np.ndarray, min_span: int) -> Iterator[tuple[list[int], list[int]]]:
    """Matches, in the order of ``place``, of each stretch of sources without a larger gap than chains bridge."""
    order = np.argsort(first, kind="stable")
    stretch = np.zeros(len(first), np.int64)
    stretch[order[1:]] = np.cumsum(np.diff(first[order]) > MAX_GAP)
    order = np.lexsort((-first, place, stretch))
    place, first, stretch = place[order], first[order], stretch[order]
    starts = np.flatnonzero(np.r_[True, np.diff(stretch) > 0])
    ends = np.r_[starts[1:], len(place)]
    for i in np.flatnonzero(place[ends - 1] - place[starts] + SEED >= min_span):
        yield place[starts[i] : ends[i]].tolist(), first[starts[i] : ends[i]].tolist()


def chained(matches: DataFrame, min_words: int) -> DataFrame:
    """Chains of the matches of each document, in places on the line."""
    min_span = min_words // 5

    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            columns = batch["start"].to_pylist(), batch["n_words"].to_pylist(), batch["matches"], batch["others"], batch["runs"]
            for doc, n_words, found, others, runs in zip(*columns, strict=True):
                place, first = (np.array(found.values.field(c)) for c in ("place", "first"))
                if others.is_valid:
                    place, first = (np.r_[x, np.array(others.values.field(c))] for x, c in ((place, "place"), (first, "first")))
                if runs.is_valid:
                    run_place, run_first = (np.array(runs.values.field(c)) for c in ("place", "first"))
                    kept = ~echoes(place, first, np.sort(run_place), min_words)
                    more = run_anchors(run_place, run_first, min_words)
                    place, first = np.r_[place[kept], more[0]], np.r_[first[kept], more[1]]
                other = (first < doc) | (first > doc + n_words)
                if not other.any():
                    continue
                own = []
                for at, source in by_source(place[other], first[other], min_span):
                    for path in chain(at, source):
                        low, high = path[0], path[-1]
                        if at[high] - at[low] + SEED >= min_span:
                            anchors = [x for i in path for x in (at[i], source[i])]
                            own.append((doc, at[low], at[high] + SEED, source[low], source[high] + SEED, anchors))
                rows += leading(own)
            columns = list(zip(*rows, strict=True)) or [()] * 6
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.list_(pa.int64()))],
                names=[x.split()[0] for x in CHAINS.split(", ")],
            )

        return apply

    return map_texts(matches, CHAINS, start)


def cut_words(asked: DataFrame) -> DataFrame:
    """The word codes of each span (``chain``, ``side``, ``doc_id``, ``start``, ``low``, ``high``) in ``spans`` of a text."""

    def start():
        words = Words()

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for text, spans in zip(texts(batch["text"]), batch["spans"], strict=True):
                codes = word_codes(text, words).astype("<u4")
                rows += [(s["chain"], s["side"], s["doc_id"], s["start"] + s["low"], codes[s["low"] : s["high"]].tobytes()) for s in spans.as_py()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=["chain", "side", "doc_id", "from", "words"])

        return apply

    return map_texts(asked, "chain long, side int, doc_id long, from long, words binary", start)


PASSAGES = "start long, source_start long, doc_id long, begin long, end long, source_doc_id long, source_begin long, source_end long, equal_share double"


def aligned(pairs: DataFrame, min_words: int, equal_share: float) -> DataFrame:
    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for r in batch.to_pylist():
                a, b = (np.frombuffer(r[side]["words"], "<u4") for side in ("here", "there"))
                base = r["here"]["from"], r["there"]["from"]
                anchors = [(x - base[0], y - base[1]) for x, y in zip(r["anchors"][::2], r["anchors"][1::2], strict=True)]
                shift = base[0] - r["here_start"], base[1] - r["there_start"]
                for begin, end, low, high, share in passages(align(a, b, anchors), min_words, equal_share):
                    rows.append((r["here_start"], r["there_start"], r["here"]["doc_id"], begin + shift[0], end + shift[0], r["there"]["doc_id"], low + shift[1], high + shift[1], share))
            columns = list(zip(*rows, strict=True)) or [()] * 9
            kinds = [*[pa.int64()] * 8, pa.float64()]
            return pa.RecordBatch.from_arrays(
                list(map(pa.array, columns, kinds)), names=[x.split()[0] for x in PASSAGES.split(", ")]
            )

        return apply

    return map_texts(pairs, PASSAGES, start)


def repeated_passages(docs: DataFrame, min_words: int = 50, equal_share: float = 0.8) -> DataFrame:
    """Passages of ``docs`` that another row holds too, each with its first source.

    Columns: ``doc_id``, ``begin`` and ``end`` (word positions, white space
    separates words), the same of the source, and ``equal_share``, the share of
    words that are equal in order.  A passage has at least ``min_words`` words.
    A row that only serves as a source appears as such alone.

    NULL and empty texts hold no passage.  Repeated rows are documents of their
    own and repeat each other.  Other columns are ignored.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), row_key(docs["doc_id"], docs["text"]).alias("key"), "text")
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "seeds")
    seeded = publish(mark_seeds(keyed), folder)
    marked = materialise(seeded.drop("hashes", "places"), "places-on-the-line")
    found = seeded.select("start", "n_words", F.explode(F.arrays_zip("hashes", "places")).alias("seed")).select(
        "start", "n_words", F.col("seed.hashes").alias("hash"), F.col("seed.places").alias("place")
    )
    both = F.collect_list(F.struct("place", "first"))
    shared = materialise(first_places(found), "shared-seeds")
    remove_own(spark, folder)  # most seeds occur once and aren't needed any more
    matches = materialise(shared.groupBy("start", "n_words").agg(both.alias("matches")), "matches")
    runs = first_places(whole_runs(matches, marked, keyed, min_words)).groupBy("start").agg(both.alias("runs"))
    chains = materialise(
        chained(matches.join(other_places(shared), "start", "left").join(runs, "start", "left"), min_words).withColumn(
            "chain", F.monotonically_increasing_id()
        ),
        "chains",
    )

    units = marked.select(
        "start", "doc_id", "key", "n_words", F.explode(F.sequence("start", F.col("start") + F.col("n_words"), F.lit(UNIT))).alias("unit")
    )

    def asked(side: int, begin: str, end: str) -> DataFrame:
        unit = F.col(begin) - F.pmod(begin, F.lit(UNIT))
        return chains.select("chain", F.lit(side).alias("side"), F.col(begin).alias("begin"), F.col(end).alias("end"), unit.alias("unit"))

    spans = asked(0, "begin", "end").unionByName(asked(1, "source_begin", "source_end")).join(units, "unit")
    low = F.greatest(F.col("begin") - F.col("start") - MARGIN, F.lit(0))
    spans = spans.select("chain", "side", "doc_id", "start", "key", low.alias("low"), (F.col("end") - F.col("start") + MARGIN).alias("high"))
    # The upper bits of a chain's number name the task that found it, so a text is read once for each task that asks for it.
    by_text = spans.groupBy("key", F.shiftright("chain", 33).alias("task")).agg(F.collect_list(F.struct(*spans.columns)).alias("spans"))
    words = cut_words(by_text.join(keyed.select("key", "text"), "key").select("text", "spans"))
    starts = spans.groupBy("chain").agg(*(F.max(F.when(F.col("side") == i, F.col("start"))).alias(c) for i, c in enumerate(("here_start", "there_start"))))
    side = F.struct("doc_id", "from", "words")
    both = words.groupBy("chain").agg(*(F.max(F.when(F.col("side") == i, side)).alias(c) for i, c in enumerate(("here", "there"))))
    found = aligned(both.join(starts, "chain").join(chains.select("chain", "anchors"), "chain"), min_words, equal_share)
    # Two chains of the same documents can grow into one passage.
    return found.distinct().drop("start", "source_start")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stored documents repeat from others."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
