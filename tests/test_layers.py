"""Catalog declarations and session settings."""

from __future__ import annotations

import duckdb

from orderlake import jobs, session
from orderlake.streaming import silver_refresh
from tests.conftest import data_dir


def test_declare_layers_registers_every_table(spark):
    folder = data_dir("sf0.001")
    rows = jobs.declare_layers(spark, folder).collect()
    by_layer = {}
    for r in rows:
        by_layer.setdefault(r.layer, {})[r.table_name.split(".")[1]] = r.row_count
    assert len(by_layer["raw"]) == 8 and by_layer["silver"].keys() >= silver_refresh.SOURCES.keys()
    con = duckdb.connect()
    for table, n in by_layer["raw"].items():
        assert n == con.execute(f"SELECT count(*) FROM '{folder}/{table}.parquet'").fetchone()[0]
    again = jobs.declare_layers(spark, folder).count()
    assert again == len(rows)


def test_recommended_settings_scale_with_input():
    small = session.recommended_settings(16)
    big = session.recommended_settings(16, input_bytes=10 * 1024**4)
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(small["spark.sql.shuffle.partitions"]) == 48
    assert int(big["spark.sql.shuffle.partitions"]) == 10 * 1024**4 // (128 * 1024**2)


def test_apply_missing_keeps_what_the_session_sets(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    applied = session.apply_missing(spark, {"spark.sql.shuffle.partitions": "999"})
    assert "spark.sql.shuffle.partitions" not in applied
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_data_dictionary_describes_every_table(spark):
    folder = data_dir("sf0.001")
    rows = jobs.warehouse_catalog(spark, folder).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r.position):
        found.setdefault((r.layer, r.table_name), []).append(r)
    assert len(found) == 19
    con = duckdb.connect()
    for (layer, table), columns in found.items():
        assert [c.position for c in columns] == list(range(1, len(columns) + 1))
        if layer == "raw":
            names = [d[0] for d in con.execute(f"SELECT * FROM '{folder}/{table}.parquet' LIMIT 0").description]
            filled = con.execute(f"SELECT count(*), {', '.join(f'count({n})' for n in names)} FROM '{folder}/{table}.parquet'").fetchone()
            assert [c.column_name for c in columns] == names
            assert [columns[0].row_count, *(c.filled for c in columns)] == list(filled)
    assert {r.data_type for r in rows} <= {"string", "bigint", "double", "boolean", "timestamp_ntz"}
    assert all(columns[0].row_count > 0 for columns in found.values())
