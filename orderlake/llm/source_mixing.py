"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is counted in blocks of equal numbers of words.  Blocks go to sources,
and within a source to its shards, by highest quotients target / (2 k + 1), so
every shard gets an integer quota.  Each shard lays its documents end to end in
a seeded order and takes its quota as whole passes plus one run of consecutive
blocks from a seeded start, so all but the documents at the run's two ends are
taken whole.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import WORD_PATTERN, documents, stored

WEIGHTS = (5, 2, 1)  # by source in code-point order, repeating
MAX_REPEATS = 3
MAX_SHARDS = 4096  # about; a large corpus gets larger shards, not more of them


def apportion(votes: np.ndarray, seats: int, caps: np.ndarray) -> np.ndarray:
    """Seats by highest quotients votes / 1, 3, 5, ..., none above its cap; ties go to the earlier entry."""
    votes, caps = np.asarray(votes, float), np.asarray(caps, np.int64)
    seats = min(int(seats), int(caps.sum()))

    def above(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((votes / quotient + 1) / 2), caps).astype(np.int64)

    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    low, high = max(votes.max(), 1.0) * 1e-18, max(votes.max(), 1.0) * 2
    for _ in range(200):  # the largest set of quotients that does not exceed the seats
        middle = (low * high) ** 0.5
        low, high = (middle, high) if above(middle).sum() > seats else (low, middle)
    given = above(high)
    while (left := seats - int(given.sum())) > 0:
        quotient = np.where(given < caps, votes / (2 * given + 1), -1.0)
        given[np.argsort(-quotient, kind="stable")[:min(left, int((given < caps).sum()))]] += 1
    return given


def capped_targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: int) -> np.ndarray:
    """Share the sum of ``sizes`` by weight; what exceeds ``max_repeats`` times a size is shared out again."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    caps, target, free = sizes * max_repeats, np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        share = (sizes.sum() - target[~free].sum()) * weights / weights[free].sum()
        over = free & (share > caps)
        if not over.any():
            target[free] = share[free]
            break
        target[over], free = caps[over], free & ~over
    return target


def _quotas(sizes: DataFrame, weights: tuple, max_repeats: int, block: int, seed: int) -> DataFrame:
    """Per source and shard: the passes and the run of words to take.

    Only totals reach the driver: one row per shard, of which there are about ``MAX_SHARDS`` plus one per source.
    """
    totals = sizes.groupBy("source", "shard").agg(F.sum("size").alias("size")).toPandas()
    totals["source"] = totals["source"].astype(object).where(totals["source"].notna(), None)
    names = sorted({s for s in totals["source"] if s is not None}) + [None] * bool(totals["source"].isna().any())
    place = {s: i for i, s in enumerate(names)}
    totals["place"] = np.array([place[s] for s in totals["source"]], np.int64)
    totals = totals.sort_values(["place", "shard"], ignore_index=True)
    of_source = np.bincount(totals["place"], totals["size"], len(names)).astype(np.int64)
    target = capped_targets(of_source, np.resize(weights, len(names)), max_repeats)
    seats = apportion(target, round(of_source.sum() / block), of_source * max_repeats // block)
    rows = []
    for i, part in totals.groupby("place", sort=True):
        size = part["size"].to_numpy(np.int64)
        quota = apportion(size, seats[i], size * max_repeats // block) * block
        for shard, n, q in zip(part["shard"], size, quota):
            start = xxhash.xxh3_64_intdigest(f"{seed}/{names[i]}/{shard}") % max(1, -(-int(n) // block)) * block
            rows.append((names[i], int(shard), int(of_source[i]), float(target[i]),
                         int(q // n) if n else 0, int(start), int(q % n) if n else 0, int(n)))
    return sizes.sparkSession.createDataFrame(
        rows, "source string, shard long, source_size long, target double, passes long, run_start long, "
              "run_words long, shard_size long")


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = 16,
                shard_words: int = 1 << 18, seed: int = 17) -> DataFrame:
    """How many words of each row of ``docs`` (``doc_id``, ``source``, ``text``) the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    wanted from the source), ``taken`` (repeats counted), ``text_hash`` and
    ``first_word``, the word at which a partly taken document's piece starts.
    A NULL source is a source of its own and comes last; NULL and empty texts
    have size 0 and give nothing; repeated rows count each time.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    sizes = stored(docs.select("doc_id", "source", count.alias("size"), F.xxhash64("text").alias("text_hash"),
                               F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")), "mix-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shard_words = max(shard_words, total // MAX_SHARDS)
    shards = sizes.groupBy("source").agg(F.ceil(F.sum("size") / shard_words).alias("shards"))
    shards = shards.withColumnRenamed("source", "_source")
    # The draw's high bits pick the shard, all of it the order inside.
    sizes = (sizes.join(shards, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("shard", F.pmod(F.shiftright("draw", 20), F.greatest("shards", F.lit(1))))
             .drop("_source", "shards"))
    quotas = _quotas(sizes, weights, max_repeats, block_words, seed)
    for name in ("source", "shard"):
        quotas = quotas.withColumnRenamed(name, f"_{name}")
    order = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size")
    placed = sizes.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    begin, stop = F.col("end") - F.col("size"), F.col("run_start") + F.col("run_words")

    def overlap(a: Column, b: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("end"), b) - F.greatest(begin, a))

    direct = overlap(F.col("run_start"), stop)
    wrapped = overlap(F.lit(0), stop - F.col("shard_size"))  # the run goes on at the shard's first word
    return placed.select(
        "doc_id", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + direct + wrapped).alias("taken"), "text_hash",
        F.when(direct > 0, F.greatest(F.lit(0), F.col("run_start") - begin)).otherwise(0).alias("first_word"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with each document as often as it is taken.

    Whole takes repeat the row; a part, which only documents at the ends of a
    shard's run have, is cut from the text (its words joined by single spaces)
    and ``n_chars`` follows where present.  The columns are those of ``docs``.
    """
    takes = mix_sources(docs, **options).filter("taken > 0")
    takes = takes.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_taken_hash"),
                         F.col("size").alias("_size"), F.col("taken").alias("_taken"), F.col("first_word").alias("_first"))
    # Repeated rows of one document share a key: spread their takes over one row of it.
    takes = takes.groupBy("_id", "_taken_hash").agg(F.max("_size").alias("_size"), F.sum("_taken").alias("_taken"),
                                                    F.max("_first").alias("_first"))
    # The row travels as one column, so that its columns may have any names.
    one = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"))
    repeated = one.groupBy("row_id", "row_hash").count().filter("count > 1").select(
        F.col("row_id").alias("_rid"), F.col("row_hash").alias("_rhash"))
    again = one["row_id"].eqNullSafe(F.col("_rid")) & (one["row_hash"] == F.col("_rhash"))
    one = one.join(repeated, again, "left_anti").unionByName(
        one.join(repeated, again, "left_semi").dropDuplicates(["row_id", "row_hash"]))
    whole, part = F.expr("_taken div _size").cast("int"), (F.col("_taken") % F.col("_size")).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    joined = one.join(takes, one["row_id"].eqNullSafe(F.col("_id")) & (one["row_hash"] == F.col("_taken_hash")))
    text = F.col("row")["text"]
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    # A run that wraps around a shard's only document ends at the words before its start.
    piece = F.array_join(F.slice(F.concat(words, words), F.col("_first").cast("int") + 1, F.col("_part")), " ")
    out = joined.withColumn("_part", F.explode(copies)).withColumn("_text", F.when(F.col("_part") > 0, piece).otherwise(text))
    changed = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_part") > 0, F.char_length("_text")).otherwise(F.col("row")["n_chars"])
    return out.select(*[(changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from each document of the ``documents`` table."""
    return mix_sources(documents(spark, tables_dir)).drop("text_hash", "first_word")
