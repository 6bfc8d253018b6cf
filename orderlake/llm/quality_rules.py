"""Text quality by a sparse ensemble of rules over text statistics.

Small trees are grown on labelled documents; every path from a root becomes a
conjunction of thresholds.  A lasso logistic regression keeps the few rules
that matter, and the result is one Spark column expression over the statistics.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from orderlake.llm.common import Words, documents, fold, in_pieces, stored

STATISTICS = ("words", "word_length", "distinct_share", "top_word_share", "repeated_next_share", "upper_share",
              "symbol_share", "digit_share", "bare_symbol_words", "marked_word_share", "line_length", "line_end_share")


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """The statistics of each text, one row per text in the order of ``STATISTICS``; all 0 for an empty one."""
    words = Words(texts)
    n = np.diff(words.starts).astype(float)
    per_word = np.maximum(n, 1)
    names = [w.encode() for w in words.distinct.to_pylist()]
    length = np.array([len(w) for w in names] or [0])
    letter = np.array([any(c > 127 or chr(c).isalnum() for c in w) for w in names] or [False])
    marked = np.array([len(w) > 2 and not any(c > 127 or chr(c).isalnum() for c in w[-2:]) for w in names] or [False])
    codes = words.codes
    distinct, top = np.zeros(len(words)), np.zeros(len(words))
    for i, (a, b) in enumerate(zip(words.starts[:-1], words.starts[1:])):
        if b > a:
            times = np.unique(codes[a:b], return_counts=True)[1]
            distinct[i], top[i] = len(times), times.max()
    again = np.zeros(len(codes), bool)
    again[1:] = codes[1:] == codes[:-1]
    again[words.starts[:-1][n > 0]] = False
    raw = [(t or "").encode() for t in texts.to_pylist()]
    size = np.array([len(t) for t in raw], np.int64)
    edges = np.concatenate([[0], np.cumsum(size)])
    chars = np.frombuffer(b"".join(raw), np.uint8)
    upper = (chars >= 65) & (chars <= 90)
    digit = (chars >= 48) & (chars <= 57)
    symbol = (chars > 32) & (chars < 127) & ~upper & ~digit & ~((chars >= 97) & (chars <= 122))
    newline = chars == 10
    per_char = np.maximum(size, 1)
    lines = _per_text(newline, edges)
    columns = (n, _per_text(length[codes], words.starts) / per_word, distinct / per_word, top / per_word,
               _per_text(again, words.starts) / per_word, *(_per_text(x, edges) / per_char for x in (upper, symbol, digit)),
               _per_text(~letter[codes], words.starts) / per_word, _per_text(marked[codes], words.starts) / per_word,
               size / (lines + 1), lines / per_word)
    return np.stack(columns, axis=1)


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    table = np.concatenate([text_statistics(piece) for piece in in_pieces(texts, 1 << 20)])
    return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], table.reshape(-1))


def with_statistics(docs: DataFrame, name: str = "statistics") -> DataFrame:
    """``docs`` with the statistics of its ``text``, computed once per row."""
    return docs.withColumn(name, _statistics.asNondeterministic()("text"))


Rule = tuple[tuple[int, bool, float], ...]  # (statistic, at most?, threshold) for each condition


def _paths(node, path: Rule = ()) -> list[Rule]:
    """All conjunctions on the way from a tree's root to its nodes."""
    if node.numDescendants() == 0:
        return [path] if path else []
    index, threshold = node.split().featureIndex(), node.split().threshold()
    return ([path] if path else []) + _paths(node.leftChild(), (*path, (index, True, threshold))) + \
        _paths(node.rightChild(), (*path, (index, False, threshold)))


def _holds(rule: Rule, statistics: str) -> Column:
    tests = [(F.col(statistics)[i] <= t) if below else (F.col(statistics)[i] > t) for i, below, t in rule]
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out


def fit_rules(rows: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002,
              seed: int = 5) -> tuple[float, list[tuple[Rule, float]]]:
    """Fit on ``rows`` (``statistics``, ``label`` 0 or 1): the intercept and the rules with their weights.

    With no rows, or one label only, there are no rules and the intercept alone gives the label's share.
    """
    share = rows.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return {None: 0.0, 0.0: -5.0, 1.0: 5.0}[share], []
    data = rows.select(array_to_vector("statistics").alias("features"), F.col("label").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird",
                                    minInstancesPerNode=3).fit(data)
    rules = sorted({r for tree in forest.trees for r in _paths(tree._call_java("rootNode"))})
    if not rules:
        return float(np.log(share / (1 - share))), []
    fired = rows.select(array_to_vector(F.array(*[_holds(r, "statistics").cast("double") for r in rules])).alias("features"),
                        F.col("label").cast("double").alias("label"))
    model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(fired)
    weights = model.coefficients.toArray()
    return float(model.intercept), [(r, float(w)) for r, w in zip(rules, weights) if w]


def score_column(model: tuple[float, list[tuple[Rule, float]]], statistics: str = "statistics") -> Column:
    """The fitted rules as one column expression: the probability of label 1."""
    total = F.lit(model[0])
    for rule, weight in model[1]:
        total = total + F.when(_holds(rule, statistics), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def one_label(labels: DataFrame, name: str) -> DataFrame:
    """One label per document id: the majority of its rows; ids or labels that are NULL are left out."""
    return (labels.filter(F.col("doc_id").isNotNull() & F.col(name).isNotNull()).groupBy("doc_id")
            .agg((F.avg(name) >= 0.5).cast("int").alias("label")))


def fit_quality(measured: DataFrame, labels: DataFrame) -> tuple[float, list[tuple[Rule, float]]]:
    """Fit on the labelled documents of the two training folds; fold 1 is held out."""
    training = measured.filter(fold(F.col("doc_id"), 3) != 1).join(one_label(labels, "quality"), "doc_id")
    return fit_rules(stored(training.select("statistics", "label"), "quality-training"))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Quality of every row of ``docs`` (``doc_id``, ``text``), learnt from ``labels`` (``doc_id``, ``quality``).

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.  NULL and
    empty texts have all statistics 0 and are scored like any other; other
    columns are ignored.
    """
    measured = stored(with_statistics(docs.select("doc_id", "text")).drop("text"), "quality-statistics")
    score = score_column(fit_quality(measured, labels))
    return measured.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches the threshold, columns unchanged."""
    labelled = docs.select("doc_id", "text").join(one_label(labels, "quality").select("doc_id"), "doc_id", "left_semi")
    score = score_column(fit_quality(with_statistics(labelled), labels), "_statistics")
    return with_statistics(docs, "_statistics").filter(score >= threshold).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the ``labels`` table."""
    return score_quality(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
