"""Toxicity by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features are the presence of words (without punctuation around them, and cut to
their first letters, so that inflected and compound forms count together),
adjacent word pairs and pairs with one word between them, hashed to a fixed
number of slots.  Per-coordinate learning rates
and an L1 penalty leave few non-zero weights, which travel with the scoring
function to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import Words, documents, fold, hashes, in_pieces, mix64
from orderlake.llm.quality_rules import one_label

SLOTS = 1 << 20
STEMS = (4, 5, 7)  # leading letters
TRAINING_ROWS = 8_000


def slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all texts in one array, and the text each slot belongs to."""
    words = Words(texts)
    names = [w.strip(punctuation) for w in words.distinct.to_pylist()]
    h = mix64(hashes(names))[words.codes] if names else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(words)), np.diff(words.starts))
    found, owner = [h], [text]
    for length in STEMS:
        stem = mix64(hashes([w[:length] for w in names]) + np.uint64(length))
        longer = np.array([len(w) > length for w in names] or [False])[words.codes]
        found.append(stem[words.codes[longer]])
        owner.append(text[longer])
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = text[gap:] == text[:-gap]
        found.append(mix64(h[:-gap] * np.uint64(factor) + h[gap:])[same])
        owner.append(text[gap:][same])
    return (np.concatenate(found) & np.uint64(SLOTS - 1)).astype(np.int32), np.concatenate(owner)


def slots_per_text(texts: pa.Array) -> list[list[int]]:
    """The distinct feature slots of each text."""
    slot, owner = slots(texts)
    cuts = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
    return [np.unique(x).tolist() for x in np.split(slot[np.argsort(owner, kind="stable")], cuts)][:len(texts)]


class Ftrl:
    """Logistic regression over binary features with FTRL-proximal updates."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 12.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)  # the last slot is the intercept

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, epochs: int = 6,
                 seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero slots and weights, learnt from at most ``rows`` labelled documents outside fold 2.

    The sample is the first ``rows`` labelled ids in the order of a seeded hash.
    """
    sample = (one_label(labels, "toxic").filter(fold(F.col("doc_id"), 4) != 2)
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [found for piece in in_pieces(batch["text"]) for found in slots_per_text(piece)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(each, pa.list_(pa.int32()))],
                                             ["doc_id", "label", "slots"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    data = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInArrow(run, f"doc_id {kind}, label int, slots array<int>").toArrow())
    model, draw = Ftrl(), np.random.default_rng(seed)
    order = np.argsort(data["doc_id"].to_numpy(), kind="stable")
    label, each = data["label"].to_numpy(), data["slots"].combine_chunks() if len(order) else None
    for _ in range(epochs):
        for i in draw.permutation(order):
            model.learn(np.append(each[i].values.to_numpy(), SLOTS), label[i])
    weights = model.weights()
    used = np.flatnonzero(weights)
    return used.astype(np.int32), weights[used]


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every row of ``docs`` (``doc_id``, ``text``), learnt from ``labels`` (``doc_id``, ``toxic``).

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.  NULL and
    empty texts have no features and get the score of the intercept; without
    labels every score is 0.5.  Other columns are ignored.
    """
    used, values = fit_toxicity(docs, labels)

    def totals(texts: pa.Array, weight: np.ndarray) -> np.ndarray:
        slot, owner = slots(texts)
        heavy = weight[slot] != 0
        # A feature counts once per text however often it occurs.
        pair = np.unique(owner[heavy].astype(np.int64) * SLOTS + slot[heavy])
        return np.bincount(pair // SLOTS, weight[pair % SLOTS], minlength=len(texts)) + weight[SLOTS]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weight = np.zeros(SLOTS + 1)
        weight[used] = values
        total = np.concatenate([totals(piece, weight) for piece in in_pieces(texts)])
        return pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    return docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                       score.asNondeterministic()("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the ``labels`` table."""
    return score_toxicity(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
