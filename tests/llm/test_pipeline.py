"""The corpus pipeline on a small made-up corpus: each stage keeps what it should."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm.quality_rules import keep_good_documents
from tests.llm.corpus import frame, prose


def _corpus():
    """Clean texts, junk (marked words), a near copy and a text that holds a benchmark item."""
    draw = random.Random(2)
    clean = [(i, prose(i, 60), draw.choice("abc")) for i in range(150)]
    junk = [(200 + i, " ".join(w + "$$$" for w in prose(i + 300, 40).split()), "a") for i in range(60)]
    copy = (300, clean[5][1] + " more", "b")
    leak = (301, f"{prose(700, 20)} {prose(800, 30)}", "b")
    return clean, junk, copy, leak


def _labels(spark, clean, junk):
    rows = [(r[0], 1, 0) for r in clean[10:]] + [(r[0], 0, 0) for r in junk[10:]]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_good_documents_stay_as_they_are(spark):
    clean, junk, *_ = _corpus()
    docs = frame(spark, clean + junk).withColumn("statistics", F.lit(1))
    kept = keep_good_documents(docs, _labels(spark, clean, junk))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.filter("doc_id < 200").collect()))


def test_all_stages_run_in_order(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    clean, junk, copy, leak = _corpus()
    frame(spark, [*clean, *junk, copy, leak]).drop("text_key", "size", "row").write.parquet(str(tmp_path / "documents.parquet"))
    _labels(spark, clean, junk).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(800, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert kept <= {r[0] for r in clean} and len(kept) > 50  # the mix leaves some documents out
    ends = sorted((r.start, r.start + r.n_tokens) for r in rows)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
