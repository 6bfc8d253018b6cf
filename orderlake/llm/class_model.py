"""Scoring text with a class-based bigram language model.

Exchange clustering moves words between classes while the likelihood of
adjacent classes grows: first the most frequent words, as a start, then every
word seen more than once, all at the same time.  The number of classes grows
with the vocabulary.  A word's probability is that of its class after the last
classed word, times the word's share of its class.  Words seen once share one
class, smoothed so that unseen words fit in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from orderlake.llm.common import Words, documents, fold, stored

SMOOTHING = 0.1
KNOWN = 1_000_000   # words whose counts and classes travel with the tasks; those of rarer ones are joined
LEAST = 2           # words seen less often share one class, which stands for unseen words too
CORE = 1_024        # words that are clustered first, as a start for the others
ROUNDS = 6          # at most so many times all words choose a class
SETTLED = 0.1       # a smaller gain in log likelihood per token ends the rounds; held-out texts gain nothing more
END = np.int64(-1)  # the end mark's place among the word hashes
CODEC = "zstd"      # packs the ranks of a text's words


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _likelihood(moves: np.ndarray) -> float:
    """Log likelihood of the training text under its class transitions, up to a constant."""
    return _entropy(moves).sum() - _entropy(moves.sum(1)).sum() - _entropy(moves.sum(0)).sum()


def class_count(words: int) -> int:
    """How many classes ``words`` words share: twice the cube root, so that transitions stay far fewer than words."""
    return max(1, round(2 * words ** (1 / 3)))


def exchange(pairs: np.ndarray, classes: int, rounds: int = 8) -> np.ndarray:
    """A class for each word, from the matrix of how often word i precedes word j.

    Each round moves every word to the class with the highest likelihood, until none moves.
    """
    size = len(pairs)
    of = np.arange(size) % classes
    member = np.eye(classes)[of]
    between = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for w in range(size):
            self_pairs, old = pairs[w, w], of[w]
            after = np.bincount(of, pairs[w], classes)
            before = np.bincount(of, pairs[:, w], classes)
            after[old] -= self_pairs
            before[old] -= self_pairs
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= self_pairs
            rows, columns, both = between + after, between.T + before, np.diag(between)
            gain = (_entropy(rows) - _entropy(between)).sum(1) + (_entropy(columns) - _entropy(between.T)).sum(1)
            gain -= _entropy(both + after) - _entropy(both) + _entropy(both + before) - _entropy(both)
            gain += _entropy(both + after + before + self_pairs) - _entropy(both)
            for total, own in ((between.sum(1) + before, after.sum() + self_pairs),
                               (between.sum(0) + after, before.sum() + self_pairs)):
                gain -= _entropy(total + own) - _entropy(total)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            of[w] = new
            between[new] += after
            between[:, new] += before
            between[new, new] += self_pairs
            moved += new != old
        if not moved:
            break
    return of


def _token_counts(docs: DataFrame) -> DataFrame:
    """``token`` (word hash) and its ``times`` in the training documents, the end mark included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["text"])
            tokens = np.append(words.hashes.view(np.int64), END)
            times = np.append(np.bincount(words.codes, minlength=len(words.hashes)), len(words))
            yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(times)], ["token", "times"])

    return (docs.filter("not held_out").select("text").mapInArrow(run, "token long, times long")
            .groupBy("token").agg(F.sum("times").alias("times")))


def _known_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, at most ``KNOWN``: hashes and counts by falling count."""
    held, least = 0, 1
    for row in sorted(counts.groupBy("times").count().collect(), reverse=True):
        if held + row["count"] > KNOWN:
            least = row["times"] + 1
            break
        held += row["count"]
    table = counts.filter((F.col("times") >= least) & (F.col("token") != int(END))).toArrow()
    token, times = table["token"].to_numpy(), table["times"].to_numpy()
    order = np.lexsort((token, -times))
    return token[order], times[order]


def _coded(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Per row: its words as packed ranks among the known ones (-1 for others), and the hashes of the others."""
    order = np.argsort(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_hash, codec = known[order], pa.Codec(CODEC)
        for batch in batches:
            words = Words(batch["text"])
            h = words.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(by_hash, h), max(len(by_hash) - 1, 0))
            rank = np.where(by_hash[at] == h, order[at], -1) if len(by_hash) else np.full(len(h), -1)
            codes, cuts = rank[words.codes].astype("<i4"), words.starts[1:-1]
            others = [h[c[r < 0]].tolist() for c, r in zip(np.split(words.codes, cuts), np.split(codes, cuts))]
            packed = [codec.compress(x.tobytes(), asbytes=True) for x in np.split(codes, cuts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(np.diff(words.starts)), pa.array(packed, pa.binary()),
                 pa.array(others, pa.list_(pa.int64()))], ["doc_id", "held_out", "length", "words", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, held_out boolean, length long, words binary, others array<long>")


def _rare_words(counts: DataFrame, known: np.ndarray, times: np.ndarray) -> DataFrame:
    """The words seen ``LEAST`` times that are not known: ``token``, ``times``, an ``id`` and no class yet."""
    rare = counts.filter((F.col("token") != int(END)) & (F.col("times") >= LEAST))
    if len(times):  # words with equal counts are known together
        rare = rare.filter(F.col("times") < int(times[-1]))
    return stored(rare.select("token", "times", (F.monotonically_increasing_id() + len(known)).alias("id"),
                              F.lit(None).cast("int").alias("class")), "rare-words")


def _places(coded: DataFrame, rare: DataFrame) -> DataFrame:
    """Where ``rare`` words occur: the text's ``row``, which of its words that are not known, and what ``rare`` holds."""
    return coded.select("row", F.posexplode("others").alias("at", "token")).join(rare, "token").drop("token")


def _per_text(places: DataFrame) -> DataFrame:
    """The places of each text together."""
    return stored(places.groupBy("row").agg(F.collect_list(F.struct("at", "id", "class", "times")).alias("rare")), "found-words")


def _with_rare(coded: DataFrame, found: DataFrame | None) -> DataFrame:
    """Add to each text what was found of its rare words."""
    return coded if found is None else coded.join(found.hint("shuffle_hash"), "row", "left")


class Sequence:
    """The tokens of a batch of texts in one row, with end marks before the first text and after each.

    ``ids`` are the ranks of known words, the ids of rare ones and -1 for all
    other tokens; ``classes`` and ``times`` go with them.
    """

    def __init__(self, batch: pa.RecordBatch, of: np.ndarray, end: int, times: np.ndarray | None = None):
        """``of`` and ``times`` give class and count by rank; their last entries stand for unseen words."""
        self.lengths, codec = batch["length"].to_numpy(), pa.Codec(CODEC)
        words = np.frombuffer(b"".join(codec.decompress(text, 4 * int(n), asbytes=True) for text, n in
                                       zip(batch["words"].to_pylist(), self.lengths)), "<i4")
        self.marks = np.concatenate([[0], np.cumsum(self.lengths + 1)])
        self.is_word = np.ones(len(words) + len(self.marks), bool)
        self.is_word[self.marks] = False
        ids, classes = words.astype(np.int64), of[words]
        self.times = None if times is None else times[words]
        unknown = np.flatnonzero(words < 0)
        if times is not None:  # a text that was learnt from has no unseen words: those not found were seen once
            learnt = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), self.lengths)
            self.times[unknown] = learnt[unknown]
        if "rare" in batch.schema.names:
            rare, first = batch["rare"].flatten(), np.searchsorted(unknown, np.cumsum(self.lengths) - self.lengths)
            found = batch["rare"].value_lengths().fill_null(0).to_numpy()
            at = unknown[np.repeat(first, found) + rare.field("at").to_numpy()]
            ids[at] = rare.field("id").to_numpy()
            classes[at] = rare.field("class").fill_null(of[-1]).to_numpy()
            if times is not None:
                self.times[at] = rare.field("times").to_numpy()
        self.ids = np.full(len(self.is_word), -1)
        self.ids[self.is_word] = ids
        self.classes = np.full(len(self.is_word), end)
        self.classes[self.is_word] = classes

    def history(self, other: int) -> np.ndarray:
        """For each token after the first mark, the class of the last token before it that is not in ``other``."""
        last = np.maximum.accumulate(np.where(self.classes != other, np.arange(len(self.classes)), 0))
        return self.classes[last[:-1]]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text's tokens, its end mark included."""
        return np.add.reduceat(values, self.marks[:-1]) if len(values) else np.zeros(0)


def _counted(coded: DataFrame, shape: tuple[int, int], cells: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum over the documents a matrix of ``shape``; ``cells`` lists the flat cells that a batch counts in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape[0] * shape[1], np.int64)
        for batch in batches:
            total += np.bincount(cells(batch), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "times"])

    table = (coded.select(*_read(coded)).mapInArrow(run, "cell long, times long")
             .groupBy("cell").agg(F.sum("times").alias("times")).toArrow())
    out = np.zeros(shape[0] * shape[1])
    out[table["cell"].to_numpy()] = table["times"].to_numpy()
    return out.reshape(shape)


def _read(coded: DataFrame) -> list[str]:
    return [c for c in ("length", "words", "rare") if c in coded.columns]


class ClassModel:
    """Classes of all words seen ``LEAST`` times, class transitions and word emissions, as log10 probabilities."""

    def __init__(self, coded: DataFrame, times: np.ndarray, rare: DataFrame | None, distinct: int, classed: int):
        """``times`` counts the known words by rank, ``rare`` holds the others.

        ``distinct`` counts all training tokens that differ, ``classed`` the
        words among them that get a class of their own choice.
        """
        self.classes = class_count(classed)
        self.end, self.other = self.classes, self.classes + 1
        self.choosing = int((times >= LEAST).sum())
        self.core = core = min(CORE, self.choosing)
        self.of = np.full(len(times) + 1, self.other)  # the last entry stands for words that are not known
        if core:
            self.of[:core] = exchange(self._neighbours(coded.filter("not held_out"), core), self.classes)
        if classed == self.choosing:
            rare = None  # nothing but words seen once, which choose no class
        # Texts stay where they are; only what is known of their rare words is looked up again in each round.
        learnt = coded.filter("not held_out")
        self.rare, self.found = rare, None
        if rare is not None:
            places = stored(_places(learnt, rare), "rare-places")
            self.found = _per_text(places)
        self.texts = _with_rare(learnt, self.found)
        moves = self._transitions()
        for _ in range(ROUNDS if classed else 0):
            before = self.of, self.rare, self.found, self.texts, moves
            frequent, chosen = self._choices(moves)
            self.of = self.of.copy()
            self.of[:core] = frequent
            known = chosen.filter(F.col("id") < len(times)).toArrow()
            self.of[known["id"].to_numpy()] = known["class"].to_numpy()
            if rare is not None:
                new = chosen.select(F.col("id").alias("_id"), F.col("class").alias("_class"))
                self.rare = stored(self.rare.join(new, F.col("id") == F.col("_id"), "left").select(
                    "token", "times", "id", F.coalesce("_class", "class").alias("class")), "rare-words")
                self.found = _per_text(places.drop("class").join(self.rare.select("id", "class"), "id"))
                self.texts = _with_rare(learnt, self.found)
            moves = self._transitions()
            gain = _likelihood(moves) - _likelihood(before[-1])
            if gain <= 0:
                self.of, self.rare, self.found, self.texts, moves = before
            if gain < SETTLED * moves.sum():
                break
        self.size = np.log10(np.maximum(moves.sum(0), 1))
        self.size[self.other] = np.log10(moves[:, self.other].sum() + SMOOTHING * max(distinct - classed, 1))
        moves = moves + SMOOTHING
        self.step = np.log10(moves / moves.sum(1, keepdims=True))

    def _neighbours(self, coded: DataFrame, core: int) -> np.ndarray:
        of, end = self.of, self.end

        def pairs(batch: pa.RecordBatch) -> np.ndarray:
            ids = Sequence(batch, of, end).ids
            a, b = ids[:-1], ids[1:]
            both = (a >= 0) & (a < core) & (b >= 0) & (b < core)
            return a[both] * core + b[both]

        return _counted(coded, (core, core), pairs)

    def _transitions(self) -> np.ndarray:
        of, end, other = self.of, self.end, self.other

        def steps(batch: pa.RecordBatch) -> np.ndarray:
            tokens = Sequence(batch, of, end)
            return tokens.history(other) * (other + 1) + tokens.classes[1:]

        return _counted(self.texts, (other + 1, other + 1), steps)

    def _choices(self, moves: np.ndarray) -> tuple[np.ndarray, DataFrame]:
        """The class whose transitions explain the classes around a word best.

        An array for the core, whose words are too frequent to gather their
        places, and a table for all other words seen ``LEAST`` times.
        """
        of, end, other, core, choosing = self.of, self.end, self.other, self.core, self.choosing
        width = 2 * other  # classes and end marks after the word, then those before it; a short holds them for 5e11 words

        def around(batch: pa.RecordBatch, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
            tokens = Sequence(batch, of, end)
            ids, c = tokens.ids, tokens.classes
            chooses = (ids >= first) & ((ids < last) | (ids >= len(of) - 1))
            right, left = np.flatnonzero(chooses[:-1] & (c[1:] != other)), np.flatnonzero(chooses[1:] & (c[:-1] != other))
            return np.concatenate([ids[right], ids[left + 1]]), np.concatenate([c[right + 1], c[left] + other])

        def core_cells(batch: pa.RecordBatch) -> np.ndarray:
            ids, cells = around(batch, 0, core)
            return (ids * width + cells)[ids < core]

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, cells = around(batch, core, choosing)
                seen, times = np.unique(ids * width + cells, return_counts=True)
                ids, cells = seen // width, (seen % width).astype(np.int16)
                starts = np.flatnonzero(np.diff(ids, prepend=-1))
                ends = pa.array(np.append(starts, len(ids)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[starts]), pa.ListArray.from_arrays(ends, pa.array(cells)),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], ["id", "cells", "times"])

        between = moves[:other, :other] + 0.5
        profile = np.log(np.hstack([between / between.sum(1, keepdims=True), (between / between.sum(0)).T]))[:end].T

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, len(whole), 2_000):
                    batch = whole.slice(start, 2_000)
                    row = np.repeat(np.arange(len(batch)), batch["cells"].value_lengths().to_numpy())
                    seen = np.bincount(row * width + batch["cells"].flatten().to_numpy(), batch["times"].flatten().to_numpy(),
                                       minlength=len(batch) * width)
                    best = (seen.reshape(-1, width) @ profile).argmax(1).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([batch["id"], pa.array(best)], ["id", "class"])

        words = (self.texts.select(*_read(self.texts)).mapInArrow(places, "id long, cells array<short>, times array<int>")
                 .groupBy("id").agg(F.collect_list(F.struct("cells", "times")).alias("parts"))
                 .select("id", F.flatten("parts.cells").alias("cells"), F.flatten("parts.times").alias("times")))
        return ((_counted(self.texts, (core, width), core_cells) @ profile).argmax(1),
                stored(words.mapInArrow(choose, "id long, class int"), "word-classes"))

    def score(self, tokens: Sequence) -> np.ndarray:
        """log10 probability of each text."""
        c = tokens.classes
        score = self.step[tokens.history(self.other), c[1:]]
        word = tokens.is_word[1:]
        of = c[1:][word]
        score[word] += np.log10(tokens.times + np.where(of == self.other, SMOOTHING, 0)) - self.size[of]
        return tokens.per_text(score)


def score_texts(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) with a model of the rows outside fold 0.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end mark),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (smoothed unigrams) and ``score`` (the class model), both log10.  NULL and
    empty texts consist of the end mark.  Repeated rows are learnt from and
    scored each time.  Other columns are ignored.
    """
    docs = docs.select("doc_id", (fold(F.col("doc_id"), folds) == 0).alias("held_out"), "text")
    counts = stored(_token_counts(docs), "token-counts")
    known, times = _known_words(counts)
    word = F.col("token") != int(END)
    total = counts.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct"),
                       F.coalesce(F.sum(F.when(~word, F.col("times"))), F.lit(0)).alias("ends"),
                       F.count_if(word).alias("words"), F.count_if(word & (F.col("times") >= LEAST)).alias("classed")).first()
    # Dealt out by row once, with a fixed number of partitions, the texts are joined where they lie.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coded = _coded(docs, known).withColumn("row", F.monotonically_increasing_id()).repartition(parts, "row") \
        .persist(StorageLevel.DISK_ONLY)
    rare = _rare_words(counts, known, times) if total["words"] > len(known) else None
    model = ClassModel(coded, times, rare, total["distinct"], total["classed"])
    found = model.found
    if rare is not None:
        once = counts.filter(word & (F.col("times") < LEAST)).select(
            "token", "times", F.lit(-1).cast("long").alias("id"), F.lit(None).cast("int").alias("class"))
        held = _per_text(_places(coded.filter("held_out"), (model.rare if model.rare is not None else rare).unionByName(once)))
        found = held if found is None else found.unionByName(held)
    texts = _with_rare(coded, found)
    model.rare = model.found = model.texts = None
    space = float(np.log10(total["tokens"] + SMOOTHING * (total["distinct"] + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((model, np.append(times, 0)))
    ends = total["ends"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, times = shared.value
        for batch in batches:
            tokens = Sequence(batch, model.of, model.end, times)
            seen = np.full(len(tokens.is_word) - 1, ends)
            seen[tokens.is_word[1:]] = tokens.times
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(tokens.lengths + 1),
                 pa.array(tokens.per_text((seen > 0).astype(np.int64)).astype(np.int64)),
                 pa.array(tokens.per_text(np.log10(seen + SMOOTHING) - space)), pa.array(model.score(tokens))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(texts.select("doc_id", "held_out", *_read(texts)).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"), "text-scores")
    coded.unpersist()
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total["tokens"]).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_texts(documents(spark, tables_dir))
