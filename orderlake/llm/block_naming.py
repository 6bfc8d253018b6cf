"""Exact duplicates by deterministic block naming.

Texts are cut into fixed-size blocks.  All distinct blocks are sorted and
numbered, so equal blocks, and only those, share an integer name.  Adjacent
names are then paired and the distinct pairs numbered the same way, halving
each document's names per pass until one is left.  Two documents get the same
last name in the same pass exactly when their texts are equal: no hash decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import ascii_lower, documents, stored


def _named(keys: DataFrame) -> DataFrame:
    """Number the distinct rows of ``keys`` in sorted order within each partition."""
    return (keys.distinct().sortWithinPartitions(*keys.columns)
            .withColumn("name", F.monotonically_increasing_id()))


def _block_names(texts: DataFrame, block_chars: int) -> DataFrame:
    """One row per block: ``row``, position ``pos``, ``name``, and the block count ``n`` of its text."""
    cut = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit("(?s).{1,%d}" % block_chars), F.lit(0)))
    blocks = (texts.select("row", "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("sha"), cut.alias("cut"))
              .select("row", "doc_id", "sha", F.size("cut").alias("n"), F.posexplode_outer("cut").alias("pos", "block"))
              # The document's own columns travel with its first block only.
              .withColumn("doc_id", F.when(F.col("pos") == 0, F.col("doc_id")))
              .withColumn("sha", F.when(F.col("pos") == 0, F.col("sha"))))
    names = _named(texts.select(F.explode_outer(cut).alias("block")))
    return blocks.join(names, "block").drop("block")


def _paired(names: DataFrame) -> DataFrame:
    """Name adjacent pairs; a last name without partner is paired with -1."""
    pairs = (names.groupBy("row", "n", F.expr("pos div 2").cast("int").alias("half"))
             .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                  F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")))
    return (pairs.join(_named(pairs.select("left", "right")), ["left", "right"])
            .select("row", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.col("half").alias("pos"), "name"))


def exact_duplicates(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose texts are equal after lower-casing A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` of the group), ``group_size``, ``kept`` and ``text_sha256``.
    A NULL text counts as empty, and empty texts form a group.  A NULL
    ``doc_id`` is kept only in a group without any other id.  Of repeated
    rows with the same id exactly one is kept.  Other columns are ignored.
    ``docs`` should come from stored files, whose rows a retried task reads
    in the same order.
    """
    texts = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("text")) \
        .withColumn("row", F.monotonically_increasing_id())
    first = stored(_block_names(texts, block_chars), "block-names")
    done, names, level = None, first.select("row", "n", "pos", "name"), 0
    while True:
        single = names.filter("n = 1").select("row", F.lit(level).alias("level"), "name")
        done = single if done is None else done.unionByName(single)
        rest = names.filter("n > 1")
        if rest.isEmpty():
            break
        names, level = stored(_paired(rest), "pair-names"), level + 1
    rows = done.join(first.filter("pos = 0").select("row", "doc_id", "sha"), "row")
    groups = rows.groupBy("level", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                               F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-duplicate groups of the ``documents`` table, one row per document."""
    return exact_duplicates(documents(spark, tables_dir))
