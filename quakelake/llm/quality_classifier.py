"""Score text quality with a model learned from trusted good texts and unlabelled ones.

Known bad texts are rare and one-sided, so none are used.  The model minimises
the non-negative unbiased risk of positive-unlabelled learning, which needs the
share of good texts among the unlabelled; that share is estimated first.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from quakelake.llm.rows import map_texts, read_table, texts

LETTERS = bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
UPPER, DIGITS, ENDS = bytes(range(0x41, 0x5B)), b"0123456789", b".!?"
SYMBOLS = bytes(set(range(0x21, 0x7F)) - set(LETTERS + DIGITS + b".,;:!?'\"()-"))
N_FEATURES = 11


def features(text: str) -> tuple[float, ...]:
    """Shape of a text in a few numbers that hardly depend on its language or length."""
    raw = text.encode("utf-8", "surrogatepass")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    n, size = len(words) or 1, len(raw) or 1
    count = lambda kind: size - len(raw.translate(None, kind)) if raw else 0
    return (
        np.log1p(len(words)),
        size / n,
        count(SYMBOLS) / n,
        count(UPPER) / size,
        count(DIGITS) / size,
        count(ENDS) / n,
        raw.count(b"!") / n,
        len(lines) / n,
        1 - len(set(lines)) / (len(lines) or 1),
        sum(map(eq, words, words[1:])) / n,
        np.log(len(set(words)) + 1) / np.log(n + 1),
    )


@dataclass(frozen=True)
class Model:
    """A logistic model over features cut into bins; adjoining bins overlap by cumulation."""

    edges: np.ndarray  # per feature
    weights: np.ndarray
    bias: float

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return (x[:, :, None] > self.edges).reshape(len(x), -1).astype(np.float64)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(x) @ self.weights + self.bias, -30, 30)))


def _descend(model: Model, gradient, steps: int, rate: float = 0.05) -> Model:
    """Adam over weights and bias."""
    at, mean, square = np.append(model.weights, model.bias), 0.0, 0.0
    for step in range(1, steps + 1):
        g = gradient(at[:-1], at[-1])
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        at = at - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(model.edges, at[:-1], float(at[-1]))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from scores of a positive-or-unlabelled model.

    Above any cut the unlabelled hold at least that share of what the positives
    hold, so the smallest ratio over all cuts is the estimate; cuts that leave
    few positives are too noisy to count.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.8, 81))
    above = lambda s: 1 - np.searchsorted(np.sort(s), cuts) / len(s)
    return float(np.clip((above(unlabelled) / np.maximum(above(positive), 1e-9)).min(), 0.05, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, per_bin: int = 150, steps: int = 600) -> Model:
    """Fit on feature rows of trusted positives and of unlabelled texts.

    Features are cut into 6 to 20 bins, with ``per_bin`` positives each.
    """
    bins = int(np.clip(len(positive) // per_bin, 6, 20))
    both = np.concatenate([positive, unlabelled])
    edges = np.quantile(both, np.linspace(0, 1, bins + 1)[:-1], axis=0).T
    start = Model(edges, np.zeros(edges.size), 0.0)
    p, u = start.inputs(positive), start.inputs(unlabelled)
    decay = max(5e-4, 1.5 / len(positive))  # few examples say little about a weight

    def told_apart(w, b):
        dp, du = _sigmoid(p @ w + b) - 1, _sigmoid(u @ w + b)
        return np.append(p.T @ dp / len(p) + u.T @ du / len(u) + decay * w, dp.mean() + du.mean())

    first = _descend(start, told_apart, steps // 2)
    prior = estimate_prior(first.score(positive), first.score(unlabelled))

    def risk(w, b):
        zp, zu = p @ w + b, u @ w + b
        sp, su = _sigmoid(zp), _sigmoid(zu)
        good = np.append(p.T @ (sp - 1) / len(p), (sp - 1).mean()) * prior
        bad = np.append(u.T @ su / len(u), su.mean()) - prior * np.append(p.T @ sp / len(p), sp.mean())
        loss = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        # A negative risk of the unseen negatives is over-fitting: step back from it.
        return (good + bad if loss >= 0 else -bad) + np.append(decay * w, 0)

    return _descend(start, risk, steps)


def held_out(doc_id: Column) -> Column:
    """One fifth of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def feature_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` and ``features`` of each row with ``doc_id``, ``key`` and ``text``."""

    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [features(text) for text in texts(batch["text"])]
            flat = pa.array(np.array(rows, np.float64).ravel())
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * N_FEATURES)
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["key"], pa.ListArray.from_arrays(ends, flat)],
                names=["doc_id", "key", "features"],
            )

        return apply

    # A schema and not its text, as columns of ``key`` can have any name.
    schema = StructType([docs.schema["doc_id"], docs.schema["key"], StructField("features", ArrayType(DoubleType()))])
    return map_texts(docs.select("doc_id", "key", "text"), schema, start)


def train(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> Model | None:
    """Learn from up to ``sample`` positives and as many unlabelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for a trusted good text.  The
    sample is drawn by a hash of the id, from documents that aren't held out.
    Without any positive there is no model.
    """
    def drawn(ids: DataFrame, kind: int) -> DataFrame:
        ids = ids.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id").distinct()
        return ids.orderBy(F.xxhash64("doc_id", F.lit(kind)), "doc_id").limit(sample).withColumn("key", F.lit(kind))

    # At most 2 * sample ids by construction, so every task can hold them.
    chosen = F.broadcast(drawn(labels.where("quality = 1"), 1).unionByName(drawn(docs, 0)))
    rows = feature_rows(docs.select("doc_id", "text").join(chosen, "doc_id")).select("key", "features").toArrow()
    x = np.array(rows["features"].combine_chunks().flatten()).reshape(-1, N_FEATURES)
    positive = np.array(rows["key"]) == 1
    order = np.lexsort(x.T)  # the same model however the rows arrive
    x, positive = x[order], positive[order]
    return fit(x[positive], x[~positive]) if positive.any() and not positive.all() else None


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``key`` and ``score`` (0 to 1) of each row with ``doc_id``, ``key`` and ``text``.

    A NULL text is scored as an empty one.  Without a model nothing is known
    against any text and every score is 1.
    """
    x = feature_rows(docs)
    if model is None:
        return x.select("doc_id", "key", F.lit(1.0).alias("score"))

    @F.pandas_udf("double")
    def scores(column):
        return type(column)(model.score(np.stack(column)) if len(column) else [])

    return x.select("doc_id", "key", scores("features").alias("score"))


def keep_good(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    model = train(docs, labels)
    rows = docs.select(F.struct("*").alias("key"), "doc_id", "text")
    return score(rows, model).where(F.col("score") >= threshold).select("key.*")


def score_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and prediction for every stored document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels"))
    return score(docs.withColumn("key", F.lit(0)), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
