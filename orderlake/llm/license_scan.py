"""Licence wordings in documents, found by diagonal voting.

Rolling hashes of neighbouring words are joined to their positions in the known
wordings.  Hits of one copy have the same distance between their positions in
document and wording: they lie on one diagonal.  Words that were added or left
out move the rest of a copy to a neighbouring diagonal, so neighbours are
merged before the span they cover is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import ascii_lower, documents, text_key
from orderlake.llm.license_texts import NAMES, NOTICES

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"                   # a-z, digits and all characters beyond ASCII
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # the same words before lower-casing
PAIR, LONG = 2, 4  # words in the hashes for names and for notices
DRIFT = 6          # words that may be added to or left out of a notice at one place
COVERED = 0.9      # more than this share of a wording must stand in the document


def _rolling_hashes(texts: DataFrame) -> DataFrame:
    """``texts`` with a row for each word in place of ``text``: its position ``at``, and the hashes ``pair`` and ``long``
    of the ``PAIR`` and ``LONG`` words from it on.

    Hashes at the end of a text stand for fewer words, which no wording has there.
    """
    others = [c for c in texts.columns if c != "text"]
    words = F.transform(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    pairs = F.zip_with("_words", F.slice("_words", F.lit(2), F.size("_words")), lambda a, b: F.xxhash64(a, b))
    both = F.zip_with("_pairs", F.slice("_pairs", F.lit(PAIR + 1), F.size("_pairs")),
                      lambda a, b: F.struct(a.alias("pair"), F.xxhash64(a, b).alias("long")))
    return (texts.withColumn("_words", words).withColumn("_pairs", pairs)
            .select(*others, F.posexplode_outer(both).alias("at", "_hash")).select(*others, "at", "_hash.*"))


def _wordings(spark: SparkSession, names: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """The hashes of all wordings by position; ``long`` is NULL for names."""
    rows = [(i, label, i < len(names), len(text.split()), text) for i, (label, text) in enumerate([*names, *notices])]
    table = spark.createDataFrame(rows, "wording int, label string, is_name boolean, size int, text string")
    width = F.when(F.col("is_name"), PAIR).otherwise(LONG)
    return (_rolling_hashes(table).filter(F.col("at") <= F.col("size") - width)
            .select("wording", "label", "is_name", "size", F.col("at").alias("place"), F.col("pair").alias("_pair"),
                    F.when(~F.col("is_name"), F.col("long")).alias("_long")))


def find_wordings(docs: DataFrame, names: list[tuple[str, str]] = NAMES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Places in ``docs`` (``doc_id``, ``text``) where a licence is named or its notice stands.

    ``names`` and ``notices`` hold (label, lower-case words) with at least two
    and four words; names have at most nine and must stand word for word.
    Returns one row per place: ``doc_id``, ``text_key``, ``label``, ``is_name``,
    ``first_word`` and ``covered``, the share of the wording found there.
    Repeated rows give their places once; NULL and empty texts have none; other
    columns are ignored.
    """
    known = _wordings(docs.sparkSession, names, notices)  # a few hundred rows, written in the code or by the caller
    words = _rolling_hashes(docs.select("doc_id", text_key(docs).alias("text_key"), "text"))
    hits = words.join(F.broadcast(known), (F.col("pair") == F.col("_pair"))
                      & (F.col("_long").isNull() | (F.col("_long") == F.col("long"))))
    copy = ["doc_id", "text_key", "wording", "label", "is_name", "size"]
    diagonals = hits.groupBy(*copy, (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"))
    by_diagonal = Window.partitionBy(*copy).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.when(F.col("is_name"), 0).otherwise(DRIFT)
    merged = (diagonals.withColumn("_new", apart.cast("int")).withColumn("_copy", F.sum("_new").over(by_diagonal))
              .groupBy(*copy, F.coalesce("_copy", F.lit(0)).alias("_copy"))
              .agg(F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
                   F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")))
    width = F.when(F.col("is_name"), PAIR).otherwise(LONG)
    found = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + width - 1)))))
    return (merged.withColumn("covered", found / F.col("size")).filter(F.col("covered") > COVERED)
            .select("doc_id", "text_key", "label", "is_name", F.col("first_word").cast("long").alias("first_word"), "covered"))


def scan_licenses(docs: DataFrame, **wordings) -> DataFrame:
    """One row per row of ``docs`` with its licences.

    ``n_words`` counts its words, ``n_base`` the places that name a licence;
    ``first_word`` and ``last_word`` are the first and last of these places.
    ``base_labels`` are the licences named, ``labels`` also those whose notice
    was found.  ``score`` is the share of the best notice that was found, 0.5
    for a name alone and 0 without either.  NULL and empty texts have no words.
    """
    def sorted_labels(when: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")

    name = F.col("is_name")
    found = find_wordings(docs, **wordings).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.count_if(name).alias("n_base"), F.min(F.when(name, F.col("first_word"))).alias("first_word"),
        F.max(F.when(name, F.col("first_word"))).alias("last_word"), sorted_labels(name).alias("base_labels"),
        sorted_labels(F.lit(True)).alias("labels"), F.max(F.when(name, 0.5).otherwise(F.col("covered"))).alias("score"))
    count = F.regexp_count("text", F.lit(WORD_ANY_CASE)).cast("long")
    rows = docs.select("doc_id", text_key(docs).alias("_text_key"), F.coalesce(count, F.lit(0)).alias("n_words"))
    return rows.join(found, rows["doc_id"].eqNullSafe(found["_id"]) & (rows["_text_key"] == found["_key"]), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document."""
    return scan_licenses(documents(spark, tables_dir))
