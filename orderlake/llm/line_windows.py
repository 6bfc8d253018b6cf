"""Removal of passages repeated across documents, by overlapping windows of lines.

Every run of three consecutive non-blank lines is a window, and so is a shorter
run that holds more than 50 words.  Windows that occur
more than once keep their first occurrence (smallest document id, then
position); the lines that any later occurrence covers are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import WORD_PATTERN, documents, text_key

_KEY = ["doc_id", "text_key"]


def _windows(docs: DataFrame, lines: int, words: int) -> DataFrame:
    """Each window's digest and the positions of its lines."""
    each = (docs.select(*_KEY, F.posexplode_outer(F.split("text", "\n", -1)).alias("pos", "line"))
            .filter(F.trim(F.translate("line", "\t\r", "  ")) != "")
            .select(*_KEY, "pos", F.unhex(F.md5(F.col("line").cast("binary"))).alias("digest"),
                    F.regexp_count("line", F.lit(WORD_PATTERN)).alias("words")))
    order = Window.partitionBy(*_KEY).orderBy("pos")
    # Repeated rows of one document bring each line again; one is enough.
    each = each.withColumn("before", F.lag("pos").over(order)).filter("before is null or before != pos").drop("before")
    ahead = [F.lead(F.struct("digest", "pos", "words"), k).over(order).alias(f"line{k}") for k in range(1, lines)]
    named = each.select(*_KEY, F.struct("digest", "pos", "words").alias("line0"), *ahead)

    def window(size: int) -> Column:
        run = [F.col(f"line{k}") for k in range(size)]
        whole = run[-1].isNotNull()
        if size < lines:
            whole &= sum((line["words"] for line in run[1:]), run[0]["words"]) > words
        return F.when(whole, F.struct(F.array(*[line["pos"] for line in run]).alias("covers"),
                                      F.unhex(F.md5(F.concat(*[line["digest"] for line in run]))).alias("window")))

    return (named.select(*_KEY, F.explode(F.array(*map(window, range(1, lines + 1)))).alias("run"))
            .filter("run is not null").select(*_KEY, "run.covers", "run.window"))


def drop_repeated_lines(docs: DataFrame, lines: int = 3, words: int = 50) -> DataFrame:
    """Remove later occurrences of repeated windows from ``docs`` (``doc_id``, ``text``).

    A window has ``lines`` lines, or fewer that hold more than ``words`` words.
    Returns ``doc_id``, the remaining ``text``, ``n_lines`` and
    ``removed_lines`` for every input row.  Blank lines never count towards a
    window and stay.  Texts that are NULL, empty or without a window are
    returned unchanged.  Exact repeats of a row (same id and text) are one
    document and get the same result; equal texts under other ids are later
    occurrences.  A NULL id sorts first.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", text_key(docs).alias("text_key"))
    windows = _windows(docs, lines, words)
    spot = F.struct(*_KEY, F.col("covers")[0].alias("pos"))
    first = (windows.groupBy("window").agg(F.min(spot).alias("first"), F.count(F.lit(1)).alias("times"))
             .filter("times > 1").drop("times"))
    covered = (windows.join(first, "window").filter(~spot.eqNullSafe(F.col("first")))
               .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.explode("covers").alias("pos"))
               .groupBy("id", "key").agg(F.collect_set("pos").alias("covered")))
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("covered", i))
    joined = docs.join(covered, docs["doc_id"].eqNullSafe(covered["id"]) & (docs["text_key"] == covered["key"]), "left")
    return joined.select(
        "doc_id",
        F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.coalesce("text", F.lit("")) == "", 0)
        .otherwise(F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table with later occurrences of repeated passages removed."""
    return drop_repeated_lines(documents(spark, tables_dir))
