"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from orderlake import cli
from tests.conftest import data_dir


def test_lists_jobs():
    names = cli.job_names()
    assert {"daily_revenue", "refresh_silver", "stream_review_dedup", "declare_layers"} <= set(names)
    assert "Silver" not in names


def test_writes_result(spark, tmp_path):
    out = str(tmp_path / "counts")
    assert cli.main(["bronze_row_counts", data_dir("sf0.001"), "--out", out]) == 0
    rows = {r.table_name: r.row_count for r in spark.read.parquet(out).collect()}
    assert len(rows) == 7 and all(n > 0 for n in rows.values())
