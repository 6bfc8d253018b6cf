"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; it works on
what the stage before it kept.  ``run`` writes every stage's result to the
shared folder and reads it back, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.common import documents, stored
from orderlake.llm.decontaminate import drop_leaking_documents
from orderlake.llm.jaccard_join import keep_one_per_group
from orderlake.llm.quality_rules import keep_good_documents
from orderlake.llm.source_mixing import mixed_documents
from orderlake.llm.token_files import token_file_digests


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the rule ensemble accepts."""
    return keep_good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: five-word n-grams, similarity 0.8 or more."""
    return keep_one_per_group(docs, percent=80, length=5)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix: position, length and checksum per document."""
    return token_file_digests(docs)


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("mixing", mixing), ("token_files", token_files)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
