"""Benchmark passages in documents, found by SimHash over item-sized windows.

A document and a benchmark item are compared if they share one of the item's
rarest word 5-grams.  Windows as long as the item are then cut wherever they
share any 5-gram, aligned with the item.  Windows and items get 64-bit SimHash
fingerprints.  Fingerprints are split into one block more than the allowed
number of differing bits, so any two within that radius agree in a block: an
equality join on blocks finds them all.  The windows found are verified by the
exact similarity of their 5-grams, plain or weighted by how few items share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import WORD_PATTERN, ascii_lower, broadcast_if_small, documents, stored, text_key

RADIUS = 20  # at a similarity of 0.8 fingerprints differ in about 10 bits, with a deviation of 3
_BITS = 64


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``: the hashes of its word 5-grams in order (NULL below five words)."""
    words = texts.withColumn("w", F.transform(F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit(WORD_PATTERN), F.lit(0)), lambda w: F.xxhash64(w)))

    def joined(a: str, b: str, shift: int) -> Column:
        return F.zip_with(a, F.slice(b, F.lit(shift + 1), F.size(b)), lambda x, y: F.xxhash64(x, y))

    fours = words.withColumn("w2", joined("w", "w", 1)).withColumn("w4", joined("w2", "w2", 2))
    count = F.size("w") - 4
    return fours.withColumn("shingles", F.when(count > 0, F.slice(joined("w4", "w", 4), F.lit(1), F.greatest(count, F.lit(0))))) \
        .drop("text", "w", "w2", "w4")


def _each_shingle(texts: DataFrame, position: str) -> DataFrame:
    """One row per 5-gram.

    The outer form of explode keeps Spark from computing all 5-grams once more
    to filter out empty lists; texts without any give a NULL that joins nothing.
    """
    others = [c for c in texts.columns if c != "text"]
    return _with_shingles(texts).select(*others, F.posexplode_outer("shingles").alias(position, "shingle"))


def _fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash per group: each bit is the majority among the hashes' bits."""
    ones = [F.sum(F.getbit("shingle", F.lit(i)).cast("long")).alias(f"b{i}") for i in range(_BITS)]
    counted = shingles.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *ones)
    bits = [F.when(F.col(f"b{i}") * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
            for i in range(_BITS)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return counted.select(*keys, total.alias("print"))


def _blocks(prints: DataFrame, radius: int) -> DataFrame:
    """One row per block of a fingerprint: ``radius`` + 1 runs of neighbouring bits."""
    cuts = [_BITS * i // (radius + 1) for i in range(radius + 2)]
    parts = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("print", a).bitwiseAND((1 << b - a) - 1).alias("bits"))
             for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return prints.select("*", F.explode(F.array(*parts)).alias("part")).select("*", "part.*").drop("part")


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """Documents of ``docs`` (``doc_id``, ``text``) that hold an item of ``benchmark`` (``item_id``, ``text``).

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``first_word`` and ``n_words`` of the most similar window, its
    ``similarity`` and ``text_key``.  The similarity is the higher one of two:
    with equal weights, and with less weight for 5-grams that several items
    share.  Items and documents with fewer than five words, NULL texts and
    items without an id match nothing.  Of an item with several texts each one is
    searched.  Repeated items count once, repeated documents give one row.  Other columns are ignored.
    """
    # Items with equal words are one passage, so that copies of an item do not lower its weight.
    owners = benchmark.filter("item_id is not null").select("item_id", "text").distinct()
    words = F.array_join(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), F.lit(0)), " ")
    owners = stored(owners.select("item_id", "text", F.xxhash64(words).alias("passage")), "benchmark-items")
    items = owners.groupBy("passage").agg(F.min("text").alias("text"))
    items = stored(_each_shingle(items, "at").filter("shingle is not null"), "benchmark-shingles")
    items = items.join(items.groupBy("passage").agg(F.count(F.lit(1)).cast("int").alias("length")), "passage")
    weights = items.groupBy("shingle").agg((1 / F.count_distinct("passage")).alias("weight"))
    # A window that is similar enough holds one of an item's rarest 5-grams: all but a share of ``similarity`` of them,
    # and one more.  Wordings that many items have in common are not among these, so they bring up no pairs.
    rank = F.row_number().over(Window.partitionBy("passage").orderBy(F.desc("weight"), "shingle"))
    distinct = items.select("passage", "shingle").distinct().join(weights, "shingle").withColumn("rank", rank)
    sizes = distinct.groupBy("passage").agg(F.count(F.lit(1)).alias("size"))
    rarest = stored(distinct.join(sizes, "passage").filter(
        F.col("rank") <= F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1).select("passage", "shingle"), "rare-shingles")
    each = docs.select("doc_id", text_key(docs).alias("text_key"), "text")
    pairs = stored(_each_shingle(each, "pos").join(rarest, "shingle").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "passage").distinct(), "leak-pairs")
    # Only documents of such a pair are read a second time, to cut windows at every 5-gram they share with the item.
    held = broadcast_if_small(stored(pairs.select("_id", "_key").distinct(), "leak-documents"))
    again = each.join(held, each["doc_id"].eqNullSafe(F.col("_id")) & (each["text_key"] == F.col("_key")), "left_semi")
    words = stored(_each_shingle(again, "pos").distinct(), "leak-words")
    starts = (words.join(pairs, words["doc_id"].eqNullSafe(F.col("_id")) & (words["text_key"] == F.col("_key")))
              .join(items, ["passage", "shingle"])
              .select("doc_id", "text_key", "passage", "length",
                      F.greatest(F.lit(0), F.col("pos") - F.col("at")).alias("start")).distinct())
    wanted = starts.withColumn("pos", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)))
    words = words.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("pos").alias("_pos"), "shingle")
    key = ["doc_id", "text_key", "passage", "start", "length"]
    windows = stored(wanted.join(words, wanted["doc_id"].eqNullSafe(F.col("_id")) & (wanted["text_key"] == F.col("_key"))
                                 & (wanted["pos"] == F.col("_pos"))).select(*key, "shingle"), "leak-shingles")
    prints = _blocks(_fingerprints(windows, key), radius)
    known = _blocks(_fingerprints(items, ["passage"]), radius).withColumnRenamed("print", "item_print")
    near = (prints.join(known, ["passage", "block", "bits"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius).select(*key).distinct())
    # Exact similarity of the two sets of 5-grams, plain and weighted: the higher one counts.
    own = items.select("passage", "shingle").distinct().join(weights, "shingle")
    full = own.groupBy("passage").agg(F.sum("weight").alias("full"), F.count(F.lit(1)).alias("n_full"))
    near = near.withColumnRenamed("doc_id", "_id")
    same = (windows["doc_id"].eqNullSafe(F.col("_id")) & (windows["text_key"] == near["text_key"])
            & (windows["passage"] == near["passage"]) & (windows["start"] == near["start"]))
    weighed = windows.distinct().join(near, same, "left_semi").join(weights, "shingle", "left")
    common = own.select("passage", "shingle", F.lit(True).alias("common"))
    judged = (weighed.join(common, ["passage", "shingle"], "left").groupBy(*key).agg(
        F.sum(F.coalesce("weight", F.lit(1.0))).alias("window"), F.sum(F.when(F.col("common"), F.col("weight"))).alias("both"),
        F.count(F.lit(1)).alias("n_window"), F.count("common").alias("n_both")).join(full, "passage"))
    plain = F.col("n_both") / (F.col("n_window") + F.col("n_full") - F.col("n_both"))
    weighted = F.col("both") / (F.col("window") + F.col("full") - F.col("both"))
    found = judged.withColumn("similarity", F.greatest(plain, weighted)).filter(F.col("similarity") >= similarity - 1e-9)
    best = found.join(owners.select("item_id", "passage"), "passage").groupBy("doc_id", "text_key", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("back"), "length")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"),
                       (F.col("best.length") + 4).alias("n_words"), F.col("best.similarity").alias("similarity"), "text_key")


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns and all other rows are unchanged."""
    leaks = broadcast_if_small(stored(find_leaks(docs, benchmark, **options).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct(), "leaks"))
    return docs.join(leaks, docs["doc_id"].eqNullSafe(F.col("_id")) & (text_key(docs) == F.col("_key")), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the ``benchmark`` table."""
    return find_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet")).drop("text_key")
