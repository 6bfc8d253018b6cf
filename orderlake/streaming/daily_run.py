"""The daily run: new landing files into raw tables, silver up to date, reports up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans import gold
from orderlake.plans.audit import row_counts
from orderlake.sources.feeds import RAW_COLUMNS
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import landing_ingest
from orderlake.streaming.report_refresh import refresh_changed_reports
from orderlake.streaming.silver_refresh import SOURCES, read_silver_tables, refresh_silver


def table_counts(wh: Warehouse) -> DataFrame:
    """Row counts of every raw, silver and report table of the warehouse."""
    parts = []
    for layer, tables in (
        ("raw", {t: wh.read_raw(t) for t in RAW_COLUMNS}),
        ("silver", read_silver_tables(wh)),
        ("gold", {t: wh.read_report(t) for t in gold.REPORT_TABLES}),
    ):
        parts.append(row_counts(tables).select(F.lit(layer).alias("layer"), "table_name", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_run(wh: Warehouse, load_ts: dt.datetime, as_of: dt.date | None = None) -> DataFrame:
    """Landing files to raw, raw to silver, silver to reports; then every table's row count.

    Each step resumes from its own checkpoint or log, so rerunning after a
    failure, or with no new file, adds nothing twice.  A load with text that
    does not parse as its type is set aside and its table recorded as FAILED
    in the run log; the reports follow silver as it stands, as of the load's
    date unless ``as_of`` is given.
    """
    landing_ingest.ingest_new_files(wh, load_ts)
    refresh_silver(wh, tuple(SOURCES))
    refresh_changed_reports(wh, as_of or load_ts.date())
    return table_counts(wh)
