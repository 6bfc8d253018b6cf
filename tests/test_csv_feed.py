"""Feed CSV files read back exactly, malformed records set aside, new files loaded once.

Every file and value here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import csv_ingest

HEADER = "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
BODY = ('o1,1,"credit, card",3,10.00\n'
        'o2,1,"say ""hi""",1,5.00\n'
        '"o3\nsplit",1,voucher,1,NULL\n'
        '\n'
        'null,1,Null,,1.00\n'
        'o5,1\n'
        'o6,1,voucher,1,2.00,extra\n'
        'o7,1,"back\\",1,3.00\n')


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_stream_loads_each_file_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _write(f"{landing}/payments", "p1.csv", HEADER + BODY)
    wh = Warehouse.fresh(spark, "csv-stream")
    at = dt.datetime(2023, 2, 1, 2, 0)
    csv_ingest.stream_new_files(wh, landing, "payments", at)
    csv_ingest.stream_new_files(wh, landing, "payments", at)
    assert wh.read_raw("raw_payments").count() == 5
    _write(f"{landing}/payments", "p2.csv", HEADER + "o9,1,boleto,1,9.99\n")
    csv_ingest.stream_new_files(wh, landing, "payments", at)
    raw = wh.read_raw("raw_payments")
    assert raw.count() == 6
    assert {r._load_ts for r in raw.collect()} == {at}
    rejects = spark.read.parquet(f"{wh.root}/_quarantine/csv_rejects").collect()
    assert len(rejects) == 2 and all(r.source_file.endswith("p1.csv") for r in rejects)


def test_load_feeds_counts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _write(f"{landing}/payments", "p1.csv", HEADER + BODY)
    wh = Warehouse.fresh(spark, "csv-load")
    counts = csv_ingest.load_feeds(wh, landing, dt.datetime(2023, 2, 1, 2), "first", ("payments",)).collect()
    assert [(r.feed, r.accepted, r.rejected) for r in counts] == [("payments", 5, 2)]
